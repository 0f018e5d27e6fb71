"""What a feed said at the time of each event: an as-of join on Spark's ordinary joins.

A plain as-of join puts all events of an address in order, in one task. Here
time is cut into days. The newest response before each day is found on a small
table with a row for each address and day; an event then needs only that
response and those of its own day. So a busy address is spread over its days,
and over more tasks where adaptive execution splits a day's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.session import cut_lineage
from authtrail.sources.reputation import reputation_score

_EVENT_COLUMNS = ("line_id", "timestamp", "source_ip", "event_type")
_RESPONSE_COLUMNS = ("fetch_id", "fetched_at", "abuse_score")


def reputation_at_event_time(ev: DataFrame, feed: DataFrame) -> DataFrame:
    """Every event with an address, and the newest response about that address fetched until then.

    Of responses fetched at the same time, the one with the larger fetch_id counts. A failed response counts too, with
    a null score. Events without a time, or before the first response, have nulls.
    """
    seen = ev.where(F.col("source_ip").isNotNull()).select(*_EVENT_COLUMNS, F.to_date("timestamp").alias("day"))
    # Read twice below; stored, so that lines are parsed once.
    seen = cut_lineage(seen, "event-times")
    response = F.struct("fetched_at", "fetch_id", "abuse_score")
    responses = reputation_score(feed).select("source_ip", F.col("fetched_at").alias("at"), response.alias("r"))

    days = seen.where("day IS NOT NULL").select("source_ip", "day").distinct()
    starts = days.withColumn("at", F.col("day").cast("timestamp"))
    # A day's start comes before responses of the same instant, which are that day's own.
    in_order = Window.partitionBy("source_ip").orderBy("at", F.col("day").isNull(), "r.fetch_id")
    both = starts.unionByName(responses, allowMissingColumns=True)
    before = both.withColumn("r", F.last("r", ignorenulls=True).over(in_order)).where("day IS NOT NULL AND r IS NOT NULL")
    known = before.select("source_ip", "day", "r").union(responses.select("source_ip", F.to_date("at"), "r"))
    known = known.groupBy("source_ip", "day").agg(F.collect_list("r").alias("responses"))

    until = F.filter("responses", lambda r: r["fetched_at"] <= F.col("timestamp"))
    found = seen.join(known, ["source_ip", "day"], "left").withColumn("r", F.array_max(until))
    return found.select(*_EVENT_COLUMNS, *[F.col(f"r.{c}").alias(c) for c in _RESPONSE_COLUMNS])
