"""Exact percentiles computed across the cluster, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from authtrail.operators import quantiles as q


@pytest.fixture
def values(spark):
    rng = np.random.default_rng(5)
    v = np.concatenate([rng.random(3000), np.zeros(500), np.full(300, 0.25), rng.random(200).round(2)])
    return v, spark.createDataFrame([(float(x),) for x in v], "raw_score DOUBLE").repartition(4)


def test_exact_percentiles_match_numpy(values):
    v, df = values
    ps = [0, 1, 25, 50, 60, 90, 99, 100]
    got = q.exact_percentiles(df, "raw_score", ps)
    for p in ps:
        assert got[p] == pytest.approx(np.percentile(v, p), abs=1e-15)


def test_a_large_tie_beside_the_wanted_rank(spark):
    v = np.concatenate([np.linspace(0, 0.4, 601), np.full(30_000, 0.5), np.linspace(0.6, 1, 399)])
    df = spark.range(31_000).select(
        F.when(F.col("id") < 601, F.col("id") * (0.4 / 600))
        .when(F.col("id") < 30_601, 0.5)
        .otherwise(0.6 + (F.col("id") - 30_601) * (0.4 / 398))
        .alias("raw_score")
    )
    ps = [100 * k / (len(v) - 1) for k in (0, 600, 601, 30_600, 30_601, 30_999)] + [1.937, 60, 98.71]
    got = q.exact_percentiles(df, "raw_score", ps)
    for p in ps:
        assert got[p] == pytest.approx(np.percentile(v, p), abs=1e-9)


def test_ranks_in_many_ranges(spark):
    v = np.random.default_rng(9).normal(size=5_000)
    df = spark.createDataFrame([(float(x),) for x in v], "v DOUBLE")
    ranges = q.value_ranges(df)
    assert ranges.select("part").distinct().count() >= 1
    ranks = range(0, 5_000, 97)
    assert q.order_statistics(ranges, ranks) == {k: np.sort(v)[k] for k in ranks}


def test_approximate_percentile_is_a_near_rank_value(values):
    v, df = values
    s = np.sort(v)
    n = len(s)
    for p, c in q.approx_percentiles(df, "raw_score", [60, 90]).items():
        ranks = np.flatnonzero(s == c)
        assert len(ranks)
        assert np.min(np.abs(ranks - (n - 1) * p / 100)) <= 0.01 * n + 1


def test_empty_input_gives_nan(spark):
    df = spark.createDataFrame([], "raw_score DOUBLE")
    assert np.isnan(q.exact_percentiles(df, "raw_score", [60])[60])
