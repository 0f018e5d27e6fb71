"""Exact and approximate percentiles of one column, computed across the cluster.

Spark's exact ``percentile`` keeps every distinct value in a single buffer,
which does not survive billions of addresses. Here equal values are counted,
the distinct values are dealt out in ranges, and the sizes of the ranges tell
which of them hold the wanted ranks. Only those ranges are ranked, each in its
own task, and the driver sees one size per range and one value per rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.session import cut_lineage

ACCURACY = 10_000


def _values(df: DataFrame, column: str) -> DataFrame:
    v = F.col(column).cast("double")
    return df.select(v.alias("v")).where(v.isNotNull() & ~F.isnan(v))


def value_ranges(values: DataFrame) -> DataFrame:
    """Every distinct value ``v``, how often it occurs (``c``) and its range ``part``; stored."""
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    return cut_lineage(counts.repartitionByRange("v").withColumn("part", F.spark_partition_id()), "value-ranges")


def order_statistics(ranges: DataFrame, ranks: Iterable[int]) -> dict[int, float]:
    """The k-th smallest value (0-based) for every k in ``ranks``, from ``value_ranges``."""
    sizes = ranges.groupBy("part").agg(F.min("v").alias("first"), F.sum("c").alias("n")).orderBy("first").collect()
    wanted, below = [], 0
    for r in sizes:
        inside = [k for k in sorted(set(ranks)) if below <= k < below + r.n]
        if inside:
            wanted.append((r.part, below, inside))
        below += r.n
    if not wanted:
        return {}
    # One row for each range that holds a rank, so never more rows than ranks.
    chosen = ranges.sparkSession.createDataFrame(wanted, "part INT, below BIGINT, ranks ARRAY<BIGINT>")
    up_to = F.col("below") + F.sum("c").over(Window.partitionBy("part").orderBy("v"))
    ranked = ranges.join(F.broadcast(chosen), "part").withColumn("up_to", up_to)
    held = F.filter("ranks", lambda k: (k < F.col("up_to")) & (k >= F.col("up_to") - F.col("c")))
    return {r.k: r.v for r in ranked.select("v", F.explode(held).alias("k")).collect()}


def exact_percentiles(df: DataFrame, column: str, ps: Sequence[float]) -> dict[float, float]:
    """Linearly interpolated percentiles: h = (n - 1) p / 100 between neighbours.

    Nulls and NaN are left out; no value gives NaN for every p.
    """
    ranges = value_ranges(_values(df, column))
    n = ranges.agg(F.sum("c")).first()[0]
    if not n:
        return {p: math.nan for p in ps}
    plan = {}
    for p in ps:
        h = (n - 1) * p / 100.0
        lo = math.floor(h)
        plan[p] = (lo, min(math.ceil(h), n - 1), h - lo)
    stats = order_statistics(ranges, [x for lo, hi, _ in plan.values() for x in (lo, hi)])
    out = {}
    for p, (lo, hi, frac) in plan.items():
        out[p] = stats[lo] + frac * (stats[hi] - stats[lo])
    return out


def approx_percentiles(df: DataFrame, column: str, ps: Sequence[float], accuracy: int = ACCURACY) -> dict[float, float]:
    """One pass of Spark's quantile sketch; rank error at most n / accuracy."""
    values = _values(df, column)
    row = values.agg(F.percentile_approx("v", [p / 100.0 for p in ps], accuracy).alias("q")).first()
    if row.q is None:
        return {p: math.nan for p in ps}
    return {p: float(q) for p, q in zip(ps, row.q)}
