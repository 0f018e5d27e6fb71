"""Brute-force rules over per-address profiles, pooled and per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.config import DEFAULT, DetectorConfig
from authtrail.operators.features import failed_ratio

RULE_COLUMNS = ("rule_failed", "rule_invalid", "rule_ratio")


def rule_columns(cfg: DetectorConfig = DEFAULT, prefix: str = "") -> dict[str, Column]:
    """The three rules and their OR, as boolean columns over a feature row."""
    failed = F.col(prefix + "failed_count") >= F.lit(cfg.min_failed)
    invalid = F.col(prefix + "invalid_user_count") >= F.lit(cfg.min_invalid)
    ratio = F.col(prefix + "failed_ratio") >= F.lit(cfg.min_failed_ratio)
    return {
        "rule_failed": failed,
        "rule_invalid": invalid,
        "rule_ratio": ratio,
        "rule": failed | invalid | ratio,
    }


def any_rule(cfg: DetectorConfig = DEFAULT) -> Column:
    return rule_columns(cfg)["rule"]


def rule_flags(features: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    rules = rule_columns(cfg)
    return features.select("source_ip", *[c.alias(n) for n, c in rules.items()])


def rule_violators(features: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Addresses that break at least one rule, with the counts behind it."""
    rules = rule_columns(cfg)
    return features.where(rules["rule"]).select(
        "source_ip",
        "failed_count",
        "invalid_user_count",
        "failed_ratio",
        *[rules[n].alias(n) for n in RULE_COLUMNS],
    )


def cross_file_slow_attackers(by_file: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Addresses that break a rule over all files together but in no single file.

    The rules need only counts, and those of all files are the sums of the
    per-file ones, so the lines are read once.
    """
    pooled = by_file.groupBy("source_ip").agg(
        F.count("source_file").alias("files"),
        *[F.sum(c).alias(c) for c in ("failed_count", "success_count", "invalid_user_count")],
        F.max(any_rule(cfg)).alias("_fired_in_file"),
    )
    ratio = failed_ratio(F.col("failed_count"), F.col("success_count"), F.col("invalid_user_count"))
    slow = pooled.withColumn("failed_ratio", ratio).where(any_rule(cfg) & ~F.col("_fired_in_file"))
    return slow.select("source_ip", "files", "failed_count", "invalid_user_count", "failed_ratio")


def file_week(source_file: Column) -> Column:
    """Date in a log file's name after ``auth.log-`` (YYYYMMDD)."""
    return F.try_to_date(F.regexp_extract(source_file, r"auth\.log-([0-9]{8})", 1), "yyyyMMdd")


def file_host_dir(source_file: Column) -> Column:
    """The path of a log file up to its ``/auth.log-`` part."""
    return F.regexp_extract(source_file, r"^(.*)/auth\.log-", 1)


def flagged_ip_history(by_file: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per address, the files and weeks in which it broke a rule on its own."""
    fired = by_file.where(any_rule(cfg)).select(
        "source_ip",
        "source_file",
        file_week(F.col("source_file")).alias("week"),
        file_host_dir(F.col("source_file")).alias("host_dir"),
    )
    return fired.groupBy("source_ip").agg(
        F.count_distinct("source_file").alias("files_flagged"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count_distinct("host_dir").alias("hosts_flagged"),
    )
