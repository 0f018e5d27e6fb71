"""Addresses first seen in the newest week of log files.

A new source is one whose every event lies in files of the newest week. Log
files carry their week in the name (``auth.log-YYYYMMDD``), so "new" follows
the files, not the event clock: a line that arrives late in last week's file
still counts for last week.

One grouped aggregation finds the new addresses with their counts and the time
of their first event. Its buffers hold numbers only, so Spark aggregates by
hash and never sorts events. The new addresses are stored, which tells Spark
how small they are, and the texts of first events are then read from the
newest week's files alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.config import DEFAULT, DetectorConfig
from authtrail.functions.ipv4 import is_internal_ipv4
from authtrail.operators.features import count_columns, failed_ratio
from authtrail.operators.rules import any_rule, file_week
from authtrail.session import cut_lineage

# Stands for "week unknown": a file name without a date never makes an address new.
_NO_WEEK = "0001-01-01"


def newest_file_week(lines: DataFrame) -> DataFrame:
    """One row, ``week``: the newest dated file week of the line table."""
    return lines.agg(F.max(file_week(F.col("source_file"))).alias("week"))


def first_seen_in_newest_week(ev: DataFrame, lines: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """One row per address whose events all lie in the newest week's files.

    ``ev`` are events that kept ``source_file`` and ``line_no``; events without
    an address are ignored. The first event is the earliest valid time (events
    without one come last), then the lowest delivery id, so a redelivered copy
    never wins over the first delivery.
    """
    week = F.coalesce(file_week(F.col("source_file")), F.to_date(F.lit(_NO_WEEK)))
    newest = newest_file_week(lines)
    ev = ev.where(F.col("source_ip").isNotNull())
    per_ip = ev.groupBy("source_ip").agg(
        F.min(week).alias("week"),
        F.count(F.lit(1)).alias("events"),
        *count_columns(),
        F.count_distinct("host").alias("hosts"),
        F.min("timestamp").alias("_time"),
        F.min(F.when(F.col("timestamp").isNull(), F.col("line_id"))).alias("_timeless_id"),
    )
    new = cut_lineage(per_ip.join(F.broadcast(newest), "week"), "new-addresses")
    first_key = F.struct(
        F.col("timestamp").isNull().alias("t_null"),
        "timestamp",
        "line_id",
        "source_file",
        "line_no",
        "host",
        "event_type",
        "message",
    )
    # Events at the first time, or the first of an address without any valid time.
    timeless = F.col("_time").isNull() & F.coalesce(F.col("line_id") <= F.col("_timeless_id"), F.lit(True))
    earliest = (
        ev.where(file_week(F.col("source_file")) == newest.scalar())
        .join(new.select("source_ip", "_time", "_timeless_id"), "source_ip")
        .where((F.col("timestamp") == F.col("_time")) | timeless)
    )
    first = earliest.groupBy("source_ip").agg(F.min(first_key).alias("_first"))
    found = new.join(first, "source_ip").withColumn(
        "failed_ratio", failed_ratio(F.col("failed_count"), F.col("success_count"), F.col("invalid_user_count"))
    )
    return found.select(
        "source_ip",
        "week",
        is_internal_ipv4("source_ip").alias("is_internal"),
        "events",
        "failed_count",
        "success_count",
        "invalid_user_count",
        "hosts",
        "failed_ratio",
        any_rule(cfg).alias("rule_hit"),
        F.col("_first.timestamp").alias("first_timestamp"),
        F.col("_first.line_id").alias("first_line_id"),
        F.col("_first.source_file").alias("first_source_file"),
        F.col("_first.line_no").alias("first_line_no"),
        F.col("_first.host").alias("first_host"),
        F.col("_first.event_type").alias("first_event_type"),
        F.col("_first.message").alias("first_message"),
    )
