"""Judge URLs by rules on a host and the start of a path.

A URL is expanded into the expressions that a rule could be written as (every
suffix of its host joined with every path start of a length that some rule
has). Expressions and rules are joined on a short prefix of their digests, so
the join key stays small however long the rules are; the full digest then
confirms a match, and the longest matching rule wins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hex digits of a digest that serve as the join key (32 bits).
KEY_DIGITS = 8
# Rule tables up to this many rows are sent to every task; larger ones are shuffled.
BROADCAST_RULES = 200_000


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path) as a table, for rule lists written in code."""
    return spark.createDataFrame(list(rules), "verdict STRING, host STRING, path STRING")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    ``rules`` has verdict, host and path. A rule fits its host and all
    subdomains of it when the URL's path starts with the rule's path. Of the
    fitting rules the longest (host and path together) wins, then the one with
    the longer host; of equal rules with different verdicts, ``block`` wins.

    - A null URL, or one without ``://``, has an empty host and path and no rule.
    - Rows no rule fits get a null rule and the ``default`` verdict.
    - Rules with a null field are ignored. Repeated rows stay repeated.
    - Columns of ``pages`` named like an added one are replaced.
    """
    judged = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    judged = judged.drop("rule", "verdict")
    known = (
        rules.dropna(subset=["verdict", "host", "path"])
        .select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
        .groupBy("rule_host", "rule_path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            F.concat("rule_host", "rule_path").alias("rule"),
            F.length("rule_host").alias("host_length"),
            F.size(F.split("rule_host", r"\.")).alias("labels"),
            F.length("rule_path").alias("path_length"),
            "verdict",
        )
        .withColumn("rule_digest", F.sha2("rule", 256))
        .withColumn("key", F.substring("rule_digest", 1, KEY_DIGITS))
    )
    # Few values, whatever the number of rules: one per distinct length of a rule's path or host.
    lengths = [r[0] for r in known.select("path_length").distinct().collect()]
    labels = [r[0] for r in known.select("labels").distinct().collect()]
    # Equal URLs are judged once; the verdict goes back to their rows at the end.
    urls = judged.select("host", "path").where("host <> ''").distinct()
    matches = _expressions(urls, labels, lengths).join(_sized(known), "key").where("digest = rule_digest")
    best = matches.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")).alias("best")
    )
    best = best.select("host", "path", "best.rule", "best.verdict")
    out = judged.join(best, ["host", "path"], "left")
    return out.select(
        *[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def _expressions(urls: DataFrame, label_counts: list[int], lengths: list[int]) -> DataFrame:
    """One row per URL and expression that a rule could be written as, with its digest.

    Only host suffixes of as many labels as some rule has are tried, so hosts with very many dots cost no more.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.filter(F.array(*map(F.lit, label_counts)).cast("array<int>"), lambda n: n <= F.size(labels)),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    starts = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    return (
        urls.withColumn("suffix", F.explode(suffixes))
        .withColumn("start", F.explode(starts))
        .withColumn("digest", F.sha2(F.concat("suffix", "start"), 256))
        .select("host", "path", "digest", F.substring("digest", 1, KEY_DIGITS).alias("key"))
    )


def _sized(rules: DataFrame) -> DataFrame:
    """The rules, marked for broadcast when their counted number is small enough."""
    return F.broadcast(rules) if rules.limit(BROADCAST_RULES + 1).count() <= BROADCAST_RULES else rules
