"""Per-address behaviour profile and other grouped counts over events.

Every profile is one ``groupBy().agg()`` whose partial aggregation runs
map-side, so an address that owns a tenth of all lines costs one small buffer
per task, not one oversized task. Distinct account names are counted exactly:
Spark first reduces to distinct (key, username) pairs, shuffled on both
columns, then counts per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.functions.ipv4 import is_internal_ipv4, is_valid_ipv4
from authtrail.functions.syslog import extract_username

NAN = float("nan")


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def count_columns() -> list[Column]:
    """Failed, successful and invalid-user event counts."""
    return [
        F.count_if(_is("failed_login")).alias("failed_count"),
        F.count_if(_is("successful_login")).alias("success_count"),
        F.count_if(_is("invalid_user")).alias("invalid_user_count"),
    ]


def failed_ratio(failed: Column, success: Column, invalid: Column) -> Column:
    """Share of failures among the three counted types; 0 when there are none."""
    return failed.cast("double") / F.greatest(failed + success + invalid, F.lit(1)).cast("double")


def span_minutes(first_seconds: Column, last_seconds: Column) -> Column:
    return (last_seconds - first_seconds).cast("double") / F.lit(60.0)


def attempt_rate(events: Column, minutes: Column) -> Column:
    """Events per minute with the span floored at one; NaN when no valid time."""
    return F.when(minutes.isNull(), F.lit(NAN)).otherwise(
        events.cast("double") / F.greatest(minutes, F.lit(1.0))
    )


def _secs() -> Column:
    return F.unix_micros("timestamp").cast("double") / F.lit(1e6)


def ip_event_counts(ev: DataFrame) -> DataFrame:
    return ev.groupBy("source_ip").agg(*count_columns())


def ip_unique_users(ev: DataFrame) -> DataFrame:
    user = extract_username("message")
    return ev.groupBy("source_ip").agg(F.count_distinct(user).alias("unique_users_tried"))


def ip_unique_users_approx(ev: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per address: one fixed-size sketch per key."""
    user = extract_username("message")
    est = F.approx_count_distinct(user, rsd=relative_sd)
    return ev.groupBy("source_ip").agg(est.cast("bigint").alias("unique_users_tried"))


def ip_attempt_rate(ev: DataFrame) -> DataFrame:
    agg = ev.groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("events"), F.min(_secs()).alias("_lo"), F.max(_secs()).alias("_hi")
    )
    minutes = span_minutes(F.col("_lo"), F.col("_hi"))
    return agg.select(
        "source_ip",
        "events",
        minutes.alias("span_minutes"),
        attempt_rate(F.col("events"), minutes).alias("attempt_rate"),
    )


def ip_failed_ratio(ev: DataFrame) -> DataFrame:
    c = ip_event_counts(ev)
    return c.select(
        "source_ip",
        failed_ratio(F.col("failed_count"), F.col("success_count"), F.col("invalid_user_count")).alias(
            "failed_ratio"
        ),
    )


def ip_features(
    ev: DataFrame, keys: Sequence[str] = ("source_ip",), extra: Sequence[Column] = ()
) -> DataFrame:
    """The six-feature profile per key (by default per source address).

    ``keys`` can add a grouping column in front of the address, such as
    ``source_file`` or ``host``, to profile an address per file or per host.
    ``extra`` aggregates (aliased) ride along in the same shuffle and are
    kept after the features.
    """
    user = extract_username("message")
    agg = ev.groupBy(*keys).agg(
        *count_columns(),
        F.count_distinct(user).alias("unique_users_tried"),
        F.count(F.lit(1)).alias("_events"),
        F.min(_secs()).alias("_lo"),
        F.max(_secs()).alias("_hi"),
        *extra,
    )
    extra_names = [c for c in agg.columns if c not in _AGG_NAMES and c not in keys]
    return finish_features(agg, keys, extra_names)


_AGG_NAMES = ("failed_count", "success_count", "invalid_user_count", "unique_users_tried", "_events", "_lo", "_hi")


def finish_features(agg: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Six features from summed counts, distinct users, event count and time range."""
    minutes = span_minutes(F.col("_lo"), F.col("_hi"))
    return agg.select(
        *keys,
        F.col("failed_count").cast("bigint").alias("failed_count"),
        F.col("success_count").cast("bigint").alias("success_count"),
        F.col("invalid_user_count").cast("bigint").alias("invalid_user_count"),
        F.col("unique_users_tried").cast("bigint").alias("unique_users_tried"),
        attempt_rate(F.col("_events"), minutes).alias("attempt_rate"),
        failed_ratio(F.col("failed_count"), F.col("success_count"), F.col("invalid_user_count")).alias(
            "failed_ratio"
        ),
        *extra,
    )


def ip_first_last_seen(ev: DataFrame) -> DataFrame:
    return ev.groupBy("source_ip").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
    )


def classify_internal_ip(addresses: DataFrame) -> DataFrame:
    """Validity and internal/external status of each distinct address text."""
    ips = addresses.select("source_ip").distinct()
    return ips.select(
        "source_ip",
        is_valid_ipv4("source_ip").alias("is_valid"),
        is_internal_ipv4("source_ip").alias("is_internal"),
    )


def malformed_source_ips(ev: DataFrame) -> DataFrame:
    """Address texts that are not valid IPv4, with their event counts.

    Counted first, checked after: the validity test runs once per distinct
    text instead of once per event.
    """
    counts = ev.groupBy("source_ip").agg(F.count(F.lit(1)).alias("events"))
    return counts.where(~is_valid_ipv4("source_ip")).select("source_ip", "events")


def host_event_counts(ev: DataFrame) -> DataFrame:
    """Events per (host, day, event type); a null time gives a null day."""
    return ev.groupBy("host", F.to_date("timestamp").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def top_targeted_usernames(ev: DataFrame, k: int = 20) -> DataFrame:
    """The k account names most tried in failed logins, with distinct addresses per name.

    Names are aggregated in a shuffle keyed by name; only the final top-k,
    whose size is the parameter, is ordered in one task.
    """
    failed = ev.where(_is("failed_login")).withColumn("username", extract_username("message"))
    per_name = failed.where(F.col("username").isNotNull()).groupBy("username").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("source_ip").alias("source_ips")
    )
    # Binary order of the UTF-8 bytes is code-point order.
    top = per_name.orderBy(F.desc("attempts"), F.col("username").cast("binary")).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "username",
        "attempts",
        "source_ips",
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("attempts"), F.col("username").cast("binary"))

