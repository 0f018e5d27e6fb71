"""Streaming ingest, per-address state and rule and model alerts.

Every job reads a stream of raw lines (``line_stream``) and writes to a sink
whose commits are tied to the query's checkpoint, so a stopped query that is
started again with the same checkpoint neither loses nor repeats a batch:

* events go to a Parquet file sink, which records each batch it committed;
* the per-address feature state is merged with the batch id as its key, and
  a batch already merged is skipped when it is replayed;
* windowed alerts are emitted in append mode, each window once its event
  time is behind the watermark, so it can no longer change.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authtrail.config import DEFAULT, DetectorConfig
from authtrail.functions.ipv4 import is_internal_ipv4
from authtrail.functions.syslog import extract_username
from authtrail.operators.features import _secs, count_columns, failed_ratio, finish_features
from authtrail.operators.incremental import FeatureStore
from authtrail.operators.network import reconstruction_error
from authtrail.operators.rules import rule_columns
from authtrail.operators.scaling import Scaler, standardize, z_names
from authtrail.operators.verdict import is_anomaly, saved_scores
from authtrail.plans.ingest import events, events_with_ip
from authtrail.session import prepare, settings
from authtrail.sources.params import SavedModel

LINE_SCHEMA = "line_id BIGINT, source_file STRING, line_no BIGINT, received_at TIMESTAMP, value STRING"
_COUNT_FIELDS = "failed_count: bigint, success_count: bigint, invalid_user_count: bigint"
ALERT_COLUMNS = ("source_ip", "window_start", "failed_count", "invalid_user_count", "failed_ratio")
ALERT_SCHEMA = (
    "source_ip STRING, window_start TIMESTAMP, failed_count BIGINT, invalid_user_count BIGINT, "
    "failed_ratio DOUBLE"
)
SESSION_ALERT_SCHEMA = (
    "source_ip STRING, session_start TIMESTAMP, session_end TIMESTAMP, events BIGINT, "
    "failed_count BIGINT, success_count BIGINT, invalid_user_count BIGINT, failed_ratio DOUBLE"
)
MERGE_SESSIONS = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
# Keeps state on local disk with a bounded cache, for queries whose open groups would fill the heap.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
MODEL_ALERT_SCHEMA = (
    "source_ip STRING, window_start TIMESTAMP, model_version STRING, failed_count BIGINT, "
    "invalid_user_count BIGINT, anomaly_score DOUBLE, is_anomaly BOOLEAN"
)


def _source_path(path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders; a single local table file is given as a
    one-file pattern (its last character as a class), which matches only it.
    """
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines of the Parquet files in ``path`` (a folder, or one table file), as a stream.

    Files are taken in arrival order; ``max_files_per_trigger`` bounds the
    size of each micro-batch.
    """
    prepare(spark)
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_source_path(path))


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_event_ingest(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    year: int = DEFAULT.year,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the typed events of every parsed line to the Parquet table ``sink``.

    Unparsed lines produce nothing; the file sink's commit log and the
    checkpoint make each line land exactly once across restarts.
    """
    ev = events(lines, year, keep=("source_file", "line_no"))
    writer = ev.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(sink)


def start_feature_state(
    lines: DataFrame,
    store_dir: str,
    checkpoint: str,
    year: int = DEFAULT.year,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the per-address feature store in ``store_dir``.

    The store knows its batches by their ids, so a batch replayed after a
    restart is recognised and skipped. Late lines of any age still count,
    since the state is per address, not per time window.
    """
    spark = lines.sparkSession
    store = FeatureStore(spark, store_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(int(batch_id), events_with_ip(events(batch, year)))

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


# Syslog times carry no year and default to 1900, before the epoch, where a
# watermark (which starts at the epoch) would count every event as late.
# Windows and watermarks therefore run on the event time moved forward by a
# fixed whole number of days, and results are moved back; whole days keep
# hour (and any divisor-of-a-day) window boundaries where they were.
SHIFT_DAYS = 80_000
EVENT_TIME = "_event_time"


def _shift(c: Column, sign: int = 1) -> Column:
    return c + F.make_dt_interval(F.lit(sign * SHIFT_DAYS))


def _timed_events(lines: DataFrame, year: int) -> DataFrame:
    """Events with an address and a time, plus the shifted event-time column."""
    ev = events_with_ip(events(lines, year)).where(F.col("timestamp").isNotNull())
    return ev.withColumn(EVENT_TIME, _shift(F.col("timestamp")))


def window_counts(ev: DataFrame, window: str) -> DataFrame:
    """Per address and event-time window: the three type counts."""
    return ev.groupBy("source_ip", F.window(EVENT_TIME, window).alias("w")).agg(*count_columns())


def rule_alert_rows(counts: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Windows whose counts break a rule, as alert rows."""
    ratio = failed_ratio(F.col("failed_count"), F.col("success_count"), F.col("invalid_user_count"))
    rows = counts.select(
        "source_ip",
        _shift(F.col("w.start"), -1).alias("window_start"),
        "failed_count",
        "success_count",
        "invalid_user_count",
        ratio.alias("failed_ratio"),
    )
    return rows.where(rule_columns(cfg)["rule"]).select(*ALERT_COLUMNS)


def start_window_rule_alerts(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    year: int = DEFAULT.year,
    window: str = "1 hour",
    delay: str = "2 hours",
    cfg: DetectorConfig = DEFAULT,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Alert rows per (address, window) that break a rule, appended to ``sink``.

    The watermark trails the newest event time by ``delay``: a window is
    emitted once it ends behind the watermark, and only events older than
    the watermark when they arrive are left out.
    """
    ev = _timed_events(lines, year).withWatermark(EVENT_TIME, delay)
    alerts = rule_alert_rows(window_counts(ev, window), cfg)
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(sink)


def open_window_alerts(spark: SparkSession, checkpoint: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Alerts of the windows that a stopped query still holds open, over the events they have so far.

    They are read from the query's state, which has a row for each open window, so no line is parsed again. At the
    end of the input they are final and complete the emitted ones.
    """
    state = spark.read.format("statestore").load(checkpoint)
    # All counts have one name there, in the order of count_columns; a cast names fields by position.
    counts = F.col("value").cast(f"struct<{_COUNT_FIELDS}>")
    return rule_alert_rows(state.select("key.source_ip", F.col("key.window").alias("w"), counts.alias("c")).select("source_ip", "w", "c.*"), cfg)


def session_counts(ev: DataFrame, gap: str) -> DataFrame:
    """Per address and activity session (split by gaps of ``gap``): counts and size."""
    return ev.groupBy("source_ip", F.session_window(EVENT_TIME, gap).alias("s")).agg(
        *count_columns(), F.count(F.lit(1)).alias("events")
    )


def start_session_rule_alerts(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    year: int = DEFAULT.year,
    gap: str = "30 minutes",
    delay: str = "2 hours",
    cfg: DetectorConfig = DEFAULT,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Alerts per address and burst of activity that breaks a rule.

    A burst (session) ends after ``gap`` without an event from the address;
    it is emitted once its end is behind the watermark. Events are joined to
    sessions before the shuffle, so that a busy address sends few rows.
    """
    ev = _timed_events(lines, year).withWatermark(EVENT_TIME, delay)
    rows = session_alert_rows(session_counts(ev, gap), cfg)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    # A query keeps the settings that it was started with.
    with settings(lines.sparkSession, {MERGE_SESSIONS: "true"}):
        return _trigger(writer, available_now, interval).start(sink)


def open_session_alerts(spark: SparkSession, checkpoint: str, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Alerts of the sessions that a stopped query still holds open, from its state like ``open_window_alerts``."""
    state = spark.read.format("statestore").load(checkpoint)
    session = f"struct<source_ip: string, s: struct<start: timestamp, end: timestamp>, {_COUNT_FIELDS}, events: bigint>"
    return session_alert_rows(state.select(F.col("value").cast(session).alias("v")).select("v.*"), cfg)


def session_alert_rows(counts: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    ratio = failed_ratio(F.col("failed_count"), F.col("success_count"), F.col("invalid_user_count"))
    return counts.select(
        "source_ip",
        _shift(F.col("s.start"), -1).alias("session_start"),
        _shift(F.col("s.end"), -1).alias("session_end"),
        "events",
        "failed_count",
        "success_count",
        "invalid_user_count",
        ratio.alias("failed_ratio"),
    ).where(rule_columns(cfg)["rule"])


def name_counts(ev: DataFrame, window: str) -> DataFrame:
    """Counts and time range per address, event-time window (``w``) and account name.

    Rows per name are small and add up exactly to the profile of a window,
    where a sketch of its names would take kilobytes for every open window.
    """
    return ev.groupBy("source_ip", F.window(EVENT_TIME, window).alias("w"), extract_username("message").alias("username")).agg(
        *count_columns(), F.count(F.lit(1)).alias("_events"), F.min(_secs()).alias("_lo"), F.max(_secs()).alias("_hi")
    )


def add_names(counts: DataFrame, *keys: str) -> DataFrame:
    """The six features per ``keys`` from rows per account name."""
    sums = [F.sum(c).alias(c) for c in ("failed_count", "success_count", "invalid_user_count", "_events")]
    users = F.count("username").alias("unique_users_tried")
    whole = counts.groupBy(*keys).agg(*sums, users, F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    return finish_features(whole, keys)


def window_features(counts: DataFrame) -> DataFrame:
    """The six features per address and window from the ``name_counts`` of whole windows."""
    return add_names(counts.withColumn("window_start", _shift(F.col("w.start"), -1)), "source_ip", "window_start")


def score_with_saved_model(features: DataFrame, model: SavedModel, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Score feature rows (per address and window) with a saved version and judge them."""
    if model.feature_mean is None or model.error_min is None or model.cutoff is None:
        raise ValueError(f"model version {model.version!r} lacks a scaler, error range or cutoff")
    scaler = Scaler(tuple(map(float, model.feature_mean)), tuple(map(float, model.feature_std)))
    rules = rule_columns(cfg)
    judged = features.select(
        "*", is_internal_ipv4("source_ip").alias("is_internal"), rules["rule"].alias("rule")
    )
    keep = ("window_start", "failed_count", "invalid_user_count", "is_internal", "rule")
    z = standardize(judged, scaler, keep=keep)
    err = reconstruction_error(z, model.network, z_names(), keep=("source_ip", *keep))
    scored = saved_scores(err, model.error_min, model.error_max)
    return scored.select(
        "source_ip",
        "window_start",
        F.lit(model.version).alias("model_version"),
        "failed_count",
        "invalid_user_count",
        "anomaly_score",
        is_anomaly(model.cutoff, cfg).alias("is_anomaly"),
    )


def start_saved_model_alerts(
    lines: DataFrame,
    model: SavedModel,
    sink: str,
    checkpoint: str,
    year: int = DEFAULT.year,
    window: str = "1 hour",
    delay: str = "2 hours",
    cfg: DetectorConfig = DEFAULT,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each closed (address, window) profile with a saved model; keep the anomalous ones.

    Closed windows arrive in append mode, each with all of its account names
    in one micro-batch; each micro-batch is scored and its
    alerts are written to ``sink/batch=<id>``, replacing that folder, so a
    batch replayed after a restart rewrites the same rows instead of adding
    copies.
    """
    ev = _timed_events(lines, year).withWatermark(EVENT_TIME, delay)
    closed = name_counts(ev, window)

    def score(batch: DataFrame, batch_id: int) -> None:
        alerts = score_with_saved_model(window_features(batch), model, cfg).where(F.col("is_anomaly"))
        alerts.write.mode("overwrite").parquet(os.path.join(sink, f"batch={int(batch_id)}"))

    writer = closed.writeStream.foreachBatch(score).outputMode("append").option("checkpointLocation", checkpoint)
    with settings(lines.sparkSession, STATE_ON_DISK):
        return _trigger(writer, available_now, interval).start()


def read_model_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts written by ``start_saved_model_alerts`` so far (none before the first batch)."""
    try:
        alerts = spark.read.schema(MODEL_ALERT_SCHEMA).parquet(sink)
        alerts.schema  # resolves the path
    except Exception as exc:  # no batch has written yet: the folder does not exist
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], MODEL_ALERT_SCHEMA)
        raise
    return alerts.select(*[f.split()[0] for f in MODEL_ALERT_SCHEMA.split(", ")])
