"""Cutoffs over any range of days, from stored summaries of each day's scores.

A profile is an address on one day. The scores of a day's profiles are kept as
one quantile sketch, and the sketches of any days can be merged, so a cutoff
over weeks reads neither lines nor scores. A day's summary is replaced when lines of that day
arrive late or disappear; only the arrival days that hold its lines are read again then.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.operators.incremental import arrival_days, lines_of_days

SUMMARY_SCHEMA = "profiles BIGINT, sketch BINARY, arrivals ARRAY<BIGINT>, day DATE"
SEEN_SCHEMA = "part BIGINT, lines BIGINT, digest BIGINT"
# Size of the sketches: ranks are off by about 0.2 percent of the scores, and exact for fewer scores than this.
SKETCH_SIZE = 2_000


class ScoreHistory:
    """Daily score summaries in folder ``root`` (on shared storage), all by one model."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.summaries = os.path.join(root, "days")
        self.seen = os.path.join(root, "arrivals")

    def _read(self, path: str, schema: str) -> DataFrame:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def refresh(self, lines: DataFrame, to_scores: Callable[[DataFrame, list | None], DataFrame]) -> int:
        """Bring the summaries in line with the table ``lines``; returns how many days were summed up again.

        ``to_scores`` turns lines into profiles with the columns day,
        anomaly_score and arrivals (the arrival days of the profile's lines),
        only for the event days given, or for all.
        """
        found = {r.part: (r.lines, r.digest) for r in arrival_days(lines).collect()}
        seen = {r.part: (r.lines, r.digest) for r in self._read(self.seen, SEEN_SCHEMA).collect()}
        changed = {p for p in found.keys() | seen.keys() if found.get(p) != seen.get(p)}
        if not changed:
            return 0
        stored = {r.day: set(r.arrivals) for r in self._read(self.summaries, SUMMARY_SCHEMA).select("day", "arrivals").collect()}
        days, needed = None, changed
        if stored:
            arrived = to_scores(lines_of_days(lines, sorted(changed & found.keys())), None).select("day").distinct()
            days = {r.day for r in arrived.collect()} | {d for d, arrivals in stored.items() if arrivals & changed}
            needed = changed.union(*[stored.get(d, set()) for d in days])
        scores = to_scores(lines_of_days(lines, sorted(needed & found.keys())), None if days is None else sorted(days))
        summed = scores.groupBy("day").agg(
            F.count("anomaly_score").alias("profiles"),
            F.kll_sketch_agg_double("anomaly_score", SKETCH_SIZE).alias("sketch"),
            F.array_distinct(F.flatten(F.collect_set("arrivals"))).alias("arrivals"),
        )
        if days:
            # A day that has lost all its lines gets an empty summary in place of its old one.
            wanted = self.spark.createDataFrame([(d,) for d in sorted(days)], "day DATE")
            summed = wanted.join(summed, "day", "left").withColumns(
                {"profiles": F.coalesce("profiles", F.lit(0)), "arrivals": F.coalesce("arrivals", F.array().cast("array<bigint>"))}
            )
        if days is None or days:
            summed.select("profiles", "sketch", "arrivals", "day").repartition("day").write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("day").parquet(self.summaries)
        # Written last: a run that stops before this point is done again.
        rows = [(p, *of) for p, of in sorted(found.items())]
        self.spark.createDataFrame(rows, SEEN_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self.seen)
        return self._read(self.summaries, SUMMARY_SCHEMA).count() if days is None else len(days)

    def cutoffs(self, ps: Sequence[int], window_days: int) -> DataFrame:
        """For every day with a profile, the percentiles of all scores of the ``window_days`` days up to it."""
        summaries = self._read(self.summaries, SUMMARY_SCHEMA).where("profiles > 0")
        counts_for = F.explode(F.sequence("day", F.date_add("day", window_days - 1))).alias("day")
        merged = (
            summaries.select(counts_for, "profiles", "sketch")
            .join(summaries.select("day"), "day", "left_semi")
            .groupBy("day")
            .agg(F.sum("profiles").alias("profiles"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        )
        found = [
            F.struct(F.lit(int(p)).alias("p"), "profiles", F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100.0)).alias("cutoff"))
            for p in ps
        ]
        return merged.select("day", F.inline(F.array(*found)))
