"""Detection: per-address profiles, autoencoder scores, cutoffs and verdicts.

The per-address table is built once, written to the shared checkpoint folder
and reused by every later step (scaling, training, scoring, verdicts,
reports), so the events are aggregated once per run. Events meet verdicts in
one left join whose strategy follows the verdict table's proven size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authtrail.config import DEFAULT, DetectorConfig
from authtrail.functions.ipv4 import is_internal_ipv4
from authtrail.operators.features import ip_features
from authtrail.operators.network import reconstruction_error
from authtrail.operators.quantiles import exact_percentiles
from authtrail.operators.rules import rule_columns
from authtrail.operators.scaling import Scaler, fit_scaler, standardize, z_names
from authtrail.operators.training import TrainResult, train_autoencoder
from authtrail.operators.verdict import is_anomaly, saved_scores, with_scores
from authtrail.plans.ingest import events_with_ip
from authtrail.session import cut_lineage
from authtrail.sources.params import Network, SavedModel

VERDICT_COLUMNS = ("anomaly_score", "is_anomaly")
# Per-address columns carried from the address table through scoring.
CARRIED = ("is_internal", "rule", "failed_count", "success_count", "invalid_user_count", "first_seen")


def first_event_key() -> Column:
    """An event's place in first-seen order, as a struct that sorts in that order."""
    return F.struct(
        F.col("timestamp").isNull().alias("t_null"),
        "timestamp",
        "host",
        "process",
        "pid",
        "message",
        "line_id",
    )


def address_profiles(
    ev: DataFrame, cfg: DetectorConfig = DEFAULT, keys: Sequence[str] = ("source_ip",), extra: Sequence[Column] = ()
) -> DataFrame:
    """Features, earliest time, internal status and rules per key, by default per address; ``extra`` as in ``ip_features``."""
    feats = ip_features(events_with_ip(ev), keys, extra=[F.min("timestamp").alias("first_seen"), *extra])
    return feats.select(
        "*",
        is_internal_ipv4("source_ip").alias("is_internal"),
        rule_columns(cfg)["rule"].alias("rule"),
    )


def address_table(ev: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """The profile of every address, materialized once."""
    return cut_lineage(address_profiles(ev, cfg), "addresses")


def partitions_for(rows: int, cfg: DetectorConfig = DEFAULT) -> int:
    return max(1, math.ceil(rows / cfg.rows_per_partition))


def standardized(addresses: DataFrame, scaler: Scaler, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """z-scores of every address, in partitions of the size that the model works on."""
    z = standardize(addresses, scaler, keep=CARRIED)
    return z.repartition(partitions_for(addresses.count(), cfg))


def train(
    z: DataFrame, cfg: DetectorConfig = DEFAULT, start: Network | None = None, steps: int | None = None
) -> TrainResult:
    """Train on the z-scores, which the executors keep while every step reads them."""
    z.persist()
    try:
        return train_autoencoder(z, z_names(), cfg, start=start, steps=steps)
    finally:
        z.unpersist()


@dataclass
class Scored:
    """Per-address scores of one run and what produced them."""

    table: DataFrame  # source_ip, is_internal, rule, z_*, error, raw_score, anomaly_score
    scaler: Scaler
    network: Network


def score(z: DataFrame, scaler: Scaler, net: Network) -> Scored:
    """Reconstruction errors under ``net`` and scores scaled over these addresses."""
    err = reconstruction_error(z, net, z_names(), keep=("source_ip", *CARRIED, *z_names()))
    # Errors are stored once; scores are a projection of them with two constants.
    table = with_scores(cut_lineage(err))
    return Scored(table, scaler, net)


def fit_and_score(
    addresses: DataFrame,
    cfg: DetectorConfig = DEFAULT,
    network: Network | None = None,
    start: Network | None = None,
) -> Scored:
    """Scale the addresses, train (unless ``network`` is given) and score them.

    ``start`` continues training from saved weights instead of fresh ones.
    """
    scaler = fit_scaler(addresses)
    z = standardized(addresses, scaler, cfg)
    if network is None:
        network = train(z, cfg, start).network
    return score(z, scaler, network)


def cutoffs(scored: Scored, ps: Sequence[float]) -> dict[float, float]:
    """Exact percentile cutoffs of the unrounded scores over all addresses."""
    return exact_percentiles(scored.table, "raw_score", ps)


def verdicts(
    scored: Scored, p: float, cfg: DetectorConfig = DEFAULT, cutoff: float | None = None, output: str | None = None
) -> DataFrame:
    """Per-address verdict table at percentile ``p``, stored at ``output`` or as a work table.

    Columns: source_ip, the carried per-address columns, raw_score,
    anomaly_score, cutoff and is_anomaly.
    """
    cut = cutoffs(scored, [p])[p] if cutoff is None else cutoff
    table = scored.table.select(
        "source_ip",
        *CARRIED,
        "raw_score",
        "anomaly_score",
        F.lit(cut).alias("cutoff"),
        is_anomaly(cut, cfg).alias("is_anomaly"),
    )
    if output is None:
        return cut_lineage(table, "verdicts")
    table.write.mode("overwrite").parquet(output)
    return table.sparkSession.read.parquet(output)


def saved_model_verdicts(
    addresses: DataFrame, model: SavedModel, cfg: DetectorConfig = DEFAULT, keep: Sequence[str] = ()
) -> DataFrame:
    """Verdicts entirely from a saved version: its scaler, weights, error range and cutoff.

    Every profile is judged on its own, so ``addresses`` may hold an address
    several times, told apart by the columns in ``keep``.
    """
    if model.feature_mean is None or model.error_min is None or model.cutoff is None:
        raise ValueError(f"model version {model.version!r} lacks a scaler, error range or cutoff")
    scaler = Scaler(tuple(map(float, model.feature_mean)), tuple(map(float, model.feature_std)))
    keep = (*keep, "is_internal", "rule")
    z = standardize(addresses, scaler, keep=keep)
    err = reconstruction_error(z, model.network, z_names(), keep=("source_ip", *keep))
    scored = saved_scores(cut_lineage(err), model.error_min, model.error_max)
    return scored.select(
        "source_ip",
        *keep,
        F.lit(model.version).alias("model_version"),
        "anomaly_score",
        F.lit(float(model.cutoff)).alias("cutoff"),
        is_anomaly(model.cutoff, cfg).alias("is_anomaly"),
    )


def annotate_events(ev: DataFrame, verdict: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Every event with its address's score and verdict; nulls when it has no address.

    The verdict table has one row per address. It is broadcast only when its
    row count is proven below ``cfg.broadcast_max_rows``; otherwise the join
    shuffles on the address and adaptive execution splits the partitions of
    very busy addresses on the event side.
    """
    v = verdict.select("source_ip", *VERDICT_COLUMNS)
    if verdict.count() <= cfg.broadcast_max_rows:
        v = F.broadcast(v)
    return ev.join(v, "source_ip", "left").select(*ev.columns, *VERDICT_COLUMNS)


def flagged_events(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.col("is_anomaly"))


def flagged_ips(flagged: DataFrame) -> DataFrame:
    """First flagged event per address, and the address's position in first-seen order.

    Order: time (nulls last), host, process, pid, message, line_id; positions
    count from 1, ties by address. The first event is a grouped minimum over a
    struct in that order, reduced map-side; only the one-row-per-address
    result is ranked.
    """
    key = F.struct(first_event_key().alias("k"), F.col("anomaly_score"))
    first = flagged.groupBy("source_ip").agg(F.min(key).alias("f"))
    rows = first.select("source_ip", F.col("f.k").alias("first_event"), F.col("f.anomaly_score").alias("anomaly_score"))
    return first_seen_positions(rows)


def first_events(ev: DataFrame, addresses: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """The first event of each address of ``addresses``, as ``first_event`` (see ``first_event_key``).

    ``addresses`` holds the earliest time of each (``first_seen``, null if it
    has none), so one pass finds the events at that time, and only these few
    are compared on host, process, pid, message and line_id.
    """
    keys = addresses.select(F.col("source_ip").alias("_ip"), "first_seen")
    if keys.count() <= cfg.broadcast_max_rows:
        keys = F.broadcast(keys)
    at_first = ev.join(keys, (F.col("source_ip") == F.col("_ip")) & F.col("timestamp").eqNullSafe(F.col("first_seen")))
    return at_first.groupBy("source_ip").agg(F.min(first_event_key()).alias("first_event"))


def flagged_ips_from_addresses(ev: DataFrame, verdict: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """The same rows from the events and a per-address verdict table.

    Every event of an address shares its verdict, so a flagged address's first
    flagged event is its first event.
    """
    flagged = verdict.where(F.col("is_anomaly")).select("source_ip", "anomaly_score", "first_seen")
    firsts = cut_lineage(first_events(ev, flagged, cfg), "first-events")
    return first_seen_positions(firsts.join(flagged, "source_ip"))


def first_seen_positions(rows: DataFrame) -> DataFrame:
    """source_ip, line_id, timestamp, anomaly_score and position from first-event rows."""
    ranked = with_position(rows.withColumn("_order", F.col("first_event")), ["_order", "source_ip"])
    return ranked.select(
        "source_ip",
        F.col("first_event.line_id").alias("line_id"),
        F.col("first_event.timestamp").alias("timestamp"),
        "anomaly_score",
        "position",
    )


def with_position(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number rows 1..n in ``order`` with a distributed sort, as ``position`` (INT).

    The range-partitioned sort is materialized; each sorted partition's row
    count (one row per partition) gives its offset, and each row adds its
    place inside its partition. No step gathers the rows in one task.
    """
    ordered = rows.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
    )
    ordered = cut_lineage(ordered)
    parts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    position = (F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("int")
    out = ordered.join(F.broadcast(offsets), "_part").withColumn("position", position)
    return out.drop("_part", "_mid", "_first", "_before", *[c for c in order if c.startswith("_")])


def flagged_ip_count(flagged: DataFrame) -> DataFrame:
    return flagged.agg(F.count_distinct("source_ip").alias("flagged_ips"))


def flagged_ip_count_from_addresses(verdict: DataFrame) -> DataFrame:
    """The same count from a per-address verdict table (one row per address)."""
    return verdict.agg(F.count_if(F.col("is_anomaly")).alias("flagged_ips"))


def fine_tune_and_score(
    addresses: DataFrame, base: SavedModel, cfg: DetectorConfig = DEFAULT, steps: int | None = None
) -> Scored:
    """Continue training ``base`` on these addresses, on ``base``'s own feature scale."""
    if base.feature_mean is None:
        raise ValueError(f"model version {base.version!r} has no saved scaler")
    scaler = Scaler(tuple(map(float, base.feature_mean)), tuple(map(float, base.feature_std)))
    z = standardized(addresses, scaler, cfg)
    network = train(z, cfg, base.network, steps).network
    return score(z, scaler, network)


def to_saved_model(scored: Scored, version: str, p: float) -> SavedModel:
    """A run's scaler, network, error range and cutoff at ``p`` as one model version."""
    e = F.col("error")
    row = scored.table.agg(F.min(F.when(~F.isnan(e), e)), F.max(F.when(~F.isnan(e), e))).first()
    mean, std = scored.scaler.as_arrays()
    return SavedModel(
        version=version,
        network=scored.network,
        feature_mean=mean,
        feature_std=std,
        error_min=row[0],
        error_max=row[1],
        cutoff=cutoffs(scored, [p])[p],
    )

