"""From reconstruction errors to scores, cutoffs and per-address verdicts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.config import DEFAULT, DetectorConfig


def round4(x: Column) -> Column:
    """Round to four decimals, ties to even."""
    return F.rint(x * F.lit(10_000.0)) / F.lit(10_000.0)


def error_range(scored: DataFrame) -> tuple[float | None, float | None, bool]:
    """Min and max error over all rows, and whether any error is NaN (one aggregate)."""
    e = F.col("error")
    row = scored.agg(
        F.min(F.when(~F.isnan(e), e)).alias("lo"),
        F.max(F.when(~F.isnan(e), e)).alias("hi"),
        F.max(F.isnan(e).cast("int")).alias("nan"),
    ).first()
    return row.lo, row.hi, bool(row.nan)


def with_scores(scored: DataFrame) -> DataFrame:
    """Add raw_score (min-max scaled error) and anomaly_score (rounded to 4 decimals).

    Every raw score is 0 when the errors are all equal or any is NaN.
    """
    lo, hi, any_nan = error_range(scored)
    if lo is None or any_nan or not hi > lo:
        raw = F.lit(0.0)
    else:
        raw = (F.col("error") - F.lit(lo)) / F.lit(hi - lo)
    return scored.withColumn("raw_score", raw).withColumn("anomaly_score", round4(F.col("raw_score")))


def saved_scores(scored: DataFrame, error_min: float, error_max: float) -> DataFrame:
    """Scores against a saved error range, unclipped; a NaN error gives a null score."""
    e = F.col("error")
    raw = (e - F.lit(error_min)) / F.lit(error_max - error_min) if error_max != error_min else F.lit(0.0)
    return scored.withColumn("anomaly_score", F.when(~F.isnan(e), round4(raw)))


def is_anomaly(cutoff: float | Column, cfg: DetectorConfig = DEFAULT) -> Column:
    """Internal: the rules alone. External: above the cutoff, or a rule and above the floor.

    A null score (no usable error) leaves the rules to decide.
    """
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    score = F.col("anomaly_score")
    rule = F.col("rule")
    external = F.when(score.isNull(), rule).otherwise((score > cut) | (rule & (score > F.lit(cfg.score_floor))))
    return F.when(F.col("is_internal"), rule).otherwise(external)


def anomaly_verdicts(scored: DataFrame, cutoffs: dict[float, float], cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """One row per address and percentile with the verdict at that percentile's cutoff."""
    parts = None
    for p, cut in cutoffs.items():
        one = scored.select(
            "source_ip",
            F.lit(int(p)).alias("p"),
            "is_internal",
            "rule",
            "anomaly_score",
            F.lit(cut).alias("cutoff"),
            is_anomaly(cut, cfg).alias("is_anomaly"),
        )
        parts = one if parts is None else parts.unionByName(one)
    return parts


def branch(cfg: DetectorConfig = DEFAULT) -> Column:
    """Which arm of the verdict rule decides an address (see ``is_anomaly``)."""
    score, rule, cut = F.col("anomaly_score"), F.col("rule"), F.col("cutoff")
    above = score > cut
    return (
        F.when(F.col("is_internal") & rule, "internal_rule")
        .when(F.col("is_internal") & above, "internal_above_no_rule")
        .when(F.col("is_internal"), "internal_no_rule")
        .when(above & rule, "external_above_rule")
        .when(above, "external_above_no_rule")
        .when(rule & (score > F.lit(cfg.score_floor)), "external_rule_floor")
        .when(rule, "external_rule_low")
        .otherwise("external_quiet")
    )


def verdict_breakdown(verdicts: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    return verdicts.groupBy("p", branch(cfg).alias("branch")).agg(
        F.count(F.lit(1)).alias("ips"), F.first("is_anomaly").alias("flagged")
    )


def cutoff_sweep(
    spark: SparkSession, scored: DataFrame, cutoffs: dict[float, float], cfg: DetectorConfig = DEFAULT
) -> DataFrame:
    """Cutoff and flagged counts for each percentile, from one pass over the addresses.

    Scores carry four decimals, so there are at most 10,001 distinct values.
    The addresses are reduced to one row per distinct score (counts of
    external addresses, external ones with a rule hit, internal ones with a
    rule hit), and every percentile is evaluated on that small histogram.
    """
    internal, rule, score = F.col("is_internal"), F.col("rule"), F.col("anomaly_score")
    hist = scored.groupBy(score.alias("s")).agg(
        F.count_if(~internal).alias("ext"),
        F.count_if(~internal & rule).alias("ext_rule"),
        F.count_if(internal & rule).alias("int_rule"),
    )
    bins = hist.collect()
    flagged_internal = sum(int(b.int_rule) for b in bins)
    rows = []
    for p, cut in cutoffs.items():
        ext = 0
        for b in bins:
            if b.s is None:
                ext += int(b.ext_rule)
            elif not math.isnan(cut) and b.s > cut:
                ext += int(b.ext)
            elif b.s > cfg.score_floor:
                ext += int(b.ext_rule)
        rows.append((int(p), None if math.isnan(cut) else float(cut), ext, flagged_internal, ext + flagged_internal))
    return spark.createDataFrame(
        rows, "p INT, cutoff DOUBLE, flagged_external BIGINT, flagged_internal BIGINT, flagged BIGINT"
    )


def verdicts_against_reputation(
    scored: DataFrame, latest: DataFrame, cutoffs: dict[float, float], bad_from: int, cfg: DetectorConfig = DEFAULT
) -> DataFrame:
    """For every percentile, how the verdicts on external addresses agree with their abuse scores.

    An address with an abuse score of at least ``bad_from`` is bad; addresses
    without one are left out. Scores have four decimals, so the addresses are
    reduced to a small histogram first, and every cutoff is applied to that.
    """
    known = latest.where("abuse_score is not null").select("source_ip", (F.col("abuse_score") >= bad_from).alias("bad"))
    judged = scored.where(~F.col("is_internal")).join(known, "source_ip")
    bins = judged.groupBy("anomaly_score", "rule", "is_internal", "bad").agg(F.count(F.lit(1)).alias("ips"))
    tried = F.array(*[F.struct(F.lit(int(p)).alias("p"), F.lit(float(c)).alias("cutoff")) for p, c in cutoffs.items()])
    flagged = bins.select("*", F.inline(tried)).withColumn("flagged", is_anomaly(F.col("cutoff"), cfg))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("ips")).otherwise(0))

    counts = flagged.groupBy("p").agg(
        total(F.col("flagged") & F.col("bad")).alias("flagged_bad"),
        total(F.col("flagged") & ~F.col("bad")).alias("flagged_good"),
        total(~F.col("flagged") & F.col("bad")).alias("missed_bad"),
        total(~F.col("flagged") & ~F.col("bad")).alias("passed_good"),
    )
    # Percentiles are listed even if no address has an abuse score.
    every = scored.sparkSession.createDataFrame([(int(p),) for p in cutoffs], "p INT")
    counts = every.join(counts, "p", "left").na.fill(0)
    hits, alarms, misses = F.col("flagged_bad"), F.col("flagged_good"), F.col("missed_bad")
    return counts.withColumns({"precision": F.try_divide(hits, hits + alarms), "recall": F.try_divide(hits, hits + misses)})


def percentile_table(spark: SparkSession, cutoffs: dict[float, float]) -> DataFrame:
    rows = [(int(p), None if math.isnan(c) else float(c)) for p, c in cutoffs.items()]
    return spark.createDataFrame(rows, "p INT, cutoff DOUBLE")


def verdict_order(ps: Sequence[float]) -> list[float]:
    return sorted(ps)
