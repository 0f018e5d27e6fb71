"""Ingest: raw lines to syslog records, then to typed events.

All of it is one narrow stage (scan, filter, project) built from Spark's own
string and date functions, so it runs inside whole-stage code generation and
scales with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.config import DEFAULT
from authtrail.functions.syslog import (
    LINE_FIELDS,
    classify_event,
    extract_source_ip,
    parse_timestamp,
    pack_syslog,
    strip_line,
    unpack_syslog,
)

EVENT_COLUMNS = (
    "line_id",
    "timestamp",
    "host",
    "process",
    "pid",
    "message",
    "source_ip",
    "event_type",
)


def _stripped(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_line", strip_line("value"))


def _records(lines: DataFrame) -> DataFrame:
    """Lines with ``_line`` (stripped) and ``_rec`` (fields, null when unparsed).

    The one regular-expression pass is its own column, so every field reads
    that result instead of matching the line again.
    """
    packed = _stripped(lines).withColumn("_packed", pack_syslog("_line"))
    return packed.withColumn("_rec", unpack_syslog("_packed", "_line"))


def parse_syslog(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Syslog fields of every line that fits the pattern; other lines are dropped.

    ``lines`` needs ``line_id`` and ``value``; columns named in ``keep`` are
    carried along (for example ``source_file``).
    """
    record = F.col("_rec")
    # One record per matching line, none otherwise, produced by a generator
    # rather than a filter: later filters on the fields (such as "has an
    # address") then stay above the parse instead of being pushed, with the
    # whole parse, into the scan.
    parsed = F.inline(F.when(record.isNotNull(), F.array(record)))
    return _records(lines).select("line_id", *keep, parsed)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The raw lines that ``parse_syslog`` drops, with their original text."""
    s = _records(lines).where(F.col("_rec").isNull())
    return s.select("line_id", "source_file", "line_no", "value")


def normalize_events(records: DataFrame, year: int = DEFAULT.year) -> DataFrame:
    """Typed events: time, source address and event type added, every row kept."""
    return records.withColumns(
        {
            "timestamp": parse_timestamp("timestamp", year),
            "source_ip": extract_source_ip("message"),
            "event_type": classify_event("message"),
        }
    )


def events(lines: DataFrame, year: int = DEFAULT.year, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw lines straight to events, in the standard event column order."""
    ev = normalize_events(parse_syslog(lines, keep), year)
    cols = list(EVENT_COLUMNS)
    return ev.select(cols[0], *keep, *cols[1:])


def ingest_events_table(lines: DataFrame, path: str, year: int = DEFAULT.year) -> DataFrame:
    """Parse and normalize every line and store the events as Parquet at ``path``.

    Fails when no line parses, before anything is written. A rerun replaces
    the stored table instead of appending to it. Returns the stored rows.
    """
    ev = events(lines, year, keep=("source_file", "line_no"))
    if ev.isEmpty():
        raise ValueError("no log line could be parsed; nothing was written")
    ev.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


def events_with_ip(ev: DataFrame) -> DataFrame:
    """Events that name a source address: the input of every per-address step."""
    return ev.where(F.col("source_ip").isNotNull())


def events_without_ip(ev: DataFrame) -> DataFrame:
    """Per event type, how many events name no source address."""
    return (
        ev.where(F.col("source_ip").isNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def parse_quality_by_file(lines: DataFrame, year: int = DEFAULT.year) -> DataFrame:
    """Per file: lines read, parsed, rejected, with unreadable time, without address.

    One pass and one shuffle keyed by file; every count is a conditional count
    over the same scan, so nothing is joined back.
    """
    s = _records(lines).withColumn("_ok", F.col("_rec").isNotNull())
    ts = parse_timestamp(F.col("_rec.timestamp"), year)
    ip = extract_source_ip(F.col("_rec.message"))
    return s.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_ok").alias("parsed"),
        F.count_if(~F.col("_ok")).alias("rejected"),
        F.count_if(F.col("_ok") & ts.isNull()).alias("null_time"),
        F.count_if(F.col("_ok") & ip.isNull()).alias("no_ip"),
    )


def unknown_log_hosts(records: DataFrame, inventory: DataFrame) -> DataFrame:
    """Hosts that log but are not monitored, and monitored hosts that never log.

    Lines are first reduced to one row per host (map-side partial counts), so
    the full outer join is between two host-sized tables.
    """
    seen = records.groupBy(F.col("host").alias("hostname")).agg(F.count(F.lit(1)).alias("lines"))
    known = inventory.select("hostname").distinct().withColumn("_known", F.lit(True))
    both = seen.join(known, "hostname", "full_outer")
    return both.where(F.col("_known").isNull() | F.col("lines").isNull()).select(
        "hostname",
        F.when(F.col("_known").isNull(), F.lit("not_in_inventory")).otherwise(F.lit("silent")).alias("status"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )
