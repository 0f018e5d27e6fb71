"""Each address's profile per event day, kept up to date as lines stream in.

State is kept per address, day and account name, by Spark's own streaming
aggregation: distinct names are then exact, and an address that sends a tenth
of all lines is spread over the tasks by the names that it tries. A day's state
goes when the watermark has passed the day's end, since no later event can
count then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authtrail.config import DEFAULT
from authtrail.session import settings
from authtrail.streaming.jobs import EVENT_TIME, STATE_ON_DISK, _shift, _timed_events, _trigger, add_names, name_counts

NAME_SCHEMA = (
    "source_ip STRING, day DATE, username STRING, failed_count BIGINT, success_count BIGINT, invalid_user_count BIGINT, "
    "_events BIGINT, _lo DOUBLE, _hi DOUBLE"
)


def start_daily_features(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    year: int = DEFAULT.year,
    late_hours: int = 96,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the features of every address and event day in ``sink``; ``read_daily_features`` reads them at any time.

    Each micro-batch writes the new state of what it changed to ``sink/batch=<id>``, replacing that folder, so a batch
    replayed after a restart adds nothing. An event is left out only if one that is at least ``late_hours`` newer
    came in an earlier batch.
    """
    seen = _timed_events(lines, year).withWatermark(EVENT_TIME, f"{int(late_hours)} hours")
    changed = name_counts(seen, "1 day")
    rows = changed.withColumn("day", F.to_date(_shift(F.col("w.start"), -1))).select(*[c.split()[0] for c in NAME_SCHEMA.split(", ")])

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch={int(batch_id)}"))

    writer = rows.writeStream.foreachBatch(store).outputMode("update").option("checkpointLocation", checkpoint)
    with settings(lines.sparkSession, STATE_ON_DISK):
        return _trigger(writer, available_now, interval).start()


def read_daily_features(spark: SparkSession, sink: str) -> DataFrame:
    """The six features of every address and day as of the last finished batch, open days included."""
    stored = spark.read.schema(NAME_SCHEMA).parquet(sink)
    counts = ("failed_count", "success_count", "invalid_user_count", "_events")
    span = [F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")]
    # Counts only grow and time ranges only widen from batch to batch, so the newest values are the extreme ones.
    newest = stored.groupBy("source_ip", "day", "username").agg(*[F.max(c).alias(c) for c in counts], *span)
    return add_names(newest, "source_ip", "day")
