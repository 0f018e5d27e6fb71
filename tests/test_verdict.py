"""Scores, verdicts and the cutoff sweep."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from authtrail import jobs
from authtrail.operators import verdict as vd


def test_verdict_rule_table(spark):
    rows = [
        (True, False, 1.0, False),
        (True, True, 0.0, True),
        (False, False, 0.5, False),
        (False, False, 0.5001, True),
        (False, True, 0.2, False),
        (False, True, 0.2001, True),
    ]
    df = spark.createDataFrame(rows, "is_internal BOOLEAN, rule BOOLEAN, anomaly_score DOUBLE, expected BOOLEAN")
    got = df.select("expected", vd.is_anomaly(0.5).alias("v")).collect()
    assert [r.v for r in got] == [r.expected for r in got]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.00015,), (0.00025,), (0.12345,), (1.0,)], "x DOUBLE")
    got = [r.y for r in df.select(vd.round4(F.col("x")).alias("y")).collect()]
    # x * 10000 rounded half to even, then divided: NumPy's rounding, not Python's round().
    assert got == [float(np.rint(x * 10000) / 10000) for x in (0.00015, 0.00025, 0.12345, 1.0)]


def test_scores_are_zero_when_errors_are_equal(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", 2.0)], "source_ip STRING, error DOUBLE")
    assert {r.anomaly_score for r in vd.with_scores(df).collect()} == {0.0}
    nan = spark.createDataFrame([("a", 2.0), ("b", float("nan")), ("c", 5.0)], "source_ip STRING, error DOUBLE")
    assert {r.raw_score for r in vd.with_scores(nan).collect()} == {0.0}


@pytest.fixture(scope="module")
def sweep(spark, small_dir):
    return jobs.cutoff_sweep(spark, small_dir).orderBy("p").collect()


def test_sweep_is_monotone_and_internal_constant(sweep):
    assert [r.p for r in sweep] == list(range(1, 100))
    assert len({r.flagged_internal for r in sweep}) == 1
    flagged = [r.flagged for r in sweep]
    assert all(a >= b for a, b in zip(flagged, flagged[1:]))


def test_sweep_agrees_with_verdicts(spark, small_dir, sweep):
    verdicts = jobs.anomaly_verdict(spark, small_dir).collect()
    by_p = {r.p: r for r in sweep}
    for p in (60, 90):
        rows = [v for v in verdicts if v.p == p]
        ext = sum(1 for v in rows if v.is_anomaly and not v.is_internal)
        inter = sum(1 for v in rows if v.is_anomaly and v.is_internal)
        assert (by_p[p].flagged_external, by_p[p].flagged_internal) == (ext, inter)
        assert all(v.is_anomaly == v.rule for v in rows if v.is_internal)
        assert by_p[p].cutoff == pytest.approx(rows[0].cutoff)


def test_breakdown_counts_every_address(spark, small_dir):
    rows = jobs.verdict_breakdown(spark, small_dir).collect()
    n = jobs.ip_features(spark, small_dir).count()
    for p in (60, 90):
        assert sum(r.ips for r in rows if r.p == p) == n
