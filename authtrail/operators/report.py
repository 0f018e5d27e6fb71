"""Incident outputs: anomaly table, reputation enrichment, summary, digest and report.

Everything here starts from per-address tables (one row per address), never
from the events, so a busy attacker with millions of lines costs one row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ANOMALY_COLUMNS = ("position", "source_ip", "score", "failed", "invalid")
SUMMARY_COLUMNS = ("source_ip", "failed", "invalid", "successful", "score")
REPORT_TITLE = "# SSH Authentication Incident Report"
UNKNOWN_SCORE = "-"


def percent_text(score: Column) -> Column:
    """A score in [0, 1] as a percentage with one decimal, e.g. 0.39 -> '39.0%'."""
    return F.concat(F.format_number(score * F.lit(100.0), 1), F.lit("%"))


def anomaly_table(flagged: DataFrame, counts: DataFrame) -> DataFrame:
    """Flagged addresses in first-seen order with score text and their event counts.

    ``flagged`` is the output of ``flagged_ips``; ``counts`` has one row per
    address with ``failed_count`` and ``invalid_user_count``.
    """
    c = counts.select(
        "source_ip",
        F.col("failed_count").alias("failed"),
        F.col("invalid_user_count").alias("invalid"),
    )
    return flagged.join(c, "source_ip", "left").select(
        "position",
        "source_ip",
        percent_text(F.col("anomaly_score")).alias("score"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce("invalid", F.lit(0)).cast("bigint").alias("invalid"),
    )


def enrich_reputation(anomalies: DataFrame, latest: DataFrame | None) -> DataFrame:
    """The anomaly table plus the newest abuse score as text, '-' when unknown.

    With no feed (``latest`` is None) every address gets '-'.
    """
    if latest is None:
        return anomalies.select(*ANOMALY_COLUMNS, F.lit(UNKNOWN_SCORE).alias("abuse_score"))
    feed = latest.select("source_ip", F.col("abuse_score").alias("_abuse"))
    return anomalies.join(feed, "source_ip", "left").select(
        *ANOMALY_COLUMNS,
        F.coalesce(F.col("_abuse").cast("string"), F.lit(UNKNOWN_SCORE)).alias("abuse_score"),
    )


def incident_summary(flagged_events: DataFrame) -> DataFrame:
    """Per flagged address: failed, invalid-user and successful events, and the top score."""
    t = F.col("event_type")
    return flagged_events.groupBy("source_ip").agg(
        F.count_if(t == "failed_login").alias("failed"),
        F.count_if(t == "invalid_user").alias("invalid"),
        F.count_if(t == "successful_login").alias("successful"),
        F.max("anomaly_score").alias("score"),
    )


def incident_summary_from_addresses(addresses: DataFrame) -> DataFrame:
    """The same summary from a per-address table that carries counts and verdicts.

    Every event of an address shares its verdict, so the flagged events of an
    address are all its events, and its counts are already in the table.
    """
    return addresses.where(F.col("is_anomaly")).select(
        "source_ip",
        F.col("failed_count").alias("failed"),
        F.col("invalid_user_count").alias("invalid"),
        F.col("success_count").alias("successful"),
        F.col("anomaly_score").alias("score"),
    )


def incident_digest(summary: DataFrame, k: int = 50) -> DataFrame:
    """The k highest-scoring incidents, ties by address, ranked 1..k.

    Only the k kept rows (a bounded number) are ranked in one task.
    """
    order = [F.desc("score"), F.col("source_ip")]
    top = summary.orderBy(*order).limit(int(k))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *SUMMARY_COLUMNS
    )


def digest_text(digest: DataFrame) -> str:
    """The digest as plain text, one incident per line, for a written summary."""
    rows = digest.orderBy("rank").collect()
    if not rows:
        return "No incidents."
    return "\n".join(
        f"{r.rank}. {r.source_ip}: score {r.score:.4f}, {r.failed} failed logins, "
        f"{r.invalid} invalid users, {r.successful} successful logins"
        for r in rows
    )


def report_lines(
    spark: SparkSession,
    anomalies: DataFrame,
    flagged_count: int,
    log_name: str,
    generated_at: datetime,
    summary_text: str = "",
    enrich: bool = False,
) -> DataFrame:
    """The Markdown report as ``(line_no, line)`` rows.

    ``anomalies`` is the anomaly table (with ``abuse_score`` when ``enrich``);
    its rows take line numbers from their positions, so they are never
    gathered in one place to be numbered.
    """
    stamp = generated_at.strftime("%Y-%m-%d %H:%M:%S")
    header = [
        REPORT_TITLE,
        "",
        f"**Log file:** `{log_name}`  ",
        f"**Generated:** {stamp}  ",
        f"**Flagged IPs:** {int(flagged_count)}",
        "",
        "## Anomalies",
        "",
        "| IP | Score | Failed logins | Invalid users |" + (" Abuse score |" if enrich else ""),
        "| --- | --- | --- | --- |" + (" --- |" if enrich else ""),
    ]
    summary_lines = summary_text.split("\n") if summary_text else [""]
    footer = ["", "## Summary", "", *summary_lines, ""]
    first_row = len(header) + 1
    fixed = [(i + 1, line) for i, line in enumerate(header)]
    fixed += [(first_row + int(flagged_count) + i, line) for i, line in enumerate(footer)]
    cells = [F.col("source_ip"), F.col("score"), F.col("failed").cast("string"), F.col("invalid").cast("string")]
    if enrich:
        cells.append(F.col("abuse_score"))
    rows = anomalies.select(
        (F.col("position") + F.lit(first_row - 1)).cast("int").alias("line_no"),
        F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |")).alias("line"),
    )
    fixed_df = spark.createDataFrame(fixed, "line_no INT, line STRING")
    return fixed_df.unionByName(rows)


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report lines, in order, as one text file in folder ``path``."""
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("overwrite").text(path)


def write_json_records(anomalies: DataFrame, path: str) -> None:
    """One JSON object per row; an unknown abuse score ('-') is written as null."""
    out = anomalies.withColumn(
        "abuse_score", F.when(F.col("abuse_score") != F.lit(UNKNOWN_SCORE), F.col("abuse_score"))
    )
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
