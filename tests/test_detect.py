"""Detection end to end on the smallest data folder: laws of the annotated output and reports."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from authtrail import jobs
from authtrail.operators import report as rep


@pytest.fixture(scope="module")
def frozen(spark, small_dir):
    return jobs.detect_with_frozen_weights(spark, small_dir).cache()


def _laws(annotated, events, rules, internal):
    assert annotated.count() == events.count()
    rows = annotated.collect()
    per_ip = {}
    for r in rows:
        assert (r.anomaly_score is None) == (r.source_ip is None) == (r.is_anomaly is None)
        if r.source_ip is not None:
            assert 0.0 <= r.anomaly_score <= 1.0
            assert round(r.anomaly_score, 4) == r.anomaly_score
            per_ip.setdefault(r.source_ip, set()).add((r.anomaly_score, r.is_anomaly))
    assert all(len(v) == 1 for v in per_ip.values())
    scores = [next(iter(v))[0] for v in per_ip.values()]
    assert max(scores) in (0.0, 1.0) and min(scores) == 0.0
    for ip, v in per_ip.items():
        score, flagged = next(iter(v))
        if internal[ip]:
            assert flagged == rules[ip]
        elif score == 0.0:
            assert not flagged


@pytest.fixture(scope="module")
def truth(spark, small_dir):
    rules = {r.source_ip: r.rule for r in jobs.rule_flags(spark, small_dir).collect()}
    internal = {r.source_ip: r.is_internal for r in jobs.classify_internal_ip(spark, small_dir).collect()}
    return rules, internal


def test_frozen_weights_laws(spark, small_dir, frozen, truth):
    _laws(frozen, jobs.normalize_events(spark, small_dir), *truth)


def test_trained_detection_laws(spark, small_dir, truth):
    annotated = jobs.detect_anomalies(spark, small_dir)
    assert {"anomaly_score", "is_anomaly"} <= set(annotated.columns)
    assert dict(annotated.dtypes)["is_anomaly"] == "boolean"
    _laws(annotated, jobs.normalize_events(spark, small_dir), *truth)


def test_flagged_outputs_agree(spark, small_dir, frozen):
    flagged = frozen.where("is_anomaly")
    ips = jobs.flagged_ips(spark, small_dir).orderBy("position").collect()
    assert [r.position for r in ips] == list(range(1, len(ips) + 1))
    assert {r.source_ip for r in ips} == {r.source_ip for r in flagged.select("source_ip").distinct().collect()}
    # Each row is the address's first flagged event in time order (nulls last), then host, ...
    firsts = flagged.groupBy("source_ip").agg(F.min(F.struct(
        F.col("timestamp").isNull(), "timestamp", "host", "process", "pid", "message", "line_id")).alias("f"))
    first_ids = {r.source_ip: r.f["line_id"] for r in firsts.collect()}
    assert all(first_ids[r.source_ip] == r.line_id for r in ips)
    assert jobs.flagged_ip_count(spark, small_dir).first().flagged_ips == len(ips)
    summary = {r.source_ip: r for r in jobs.incident_summary(spark, small_dir).collect()}
    by_events = flagged.groupBy("source_ip").agg(
        F.count_if(F.col("event_type") == "failed_login").alias("failed"),
        F.count_if(F.col("event_type") == "invalid_user").alias("invalid"),
        F.count_if(F.col("event_type") == "successful_login").alias("successful"),
        F.max("anomaly_score").alias("score"),
    ).collect()
    assert {r.source_ip: tuple(r) for r in by_events} == {k: tuple(v) for k, v in summary.items()}
    table = jobs.anomaly_table(spark, small_dir).orderBy("position").collect()
    assert [r.source_ip for r in table] == [r.source_ip for r in ips]
    assert all(r.score.endswith("%") for r in table)


def test_digest_is_top_k(spark, small_dir):
    digest = jobs.incident_digest(spark, small_dir, k=3).orderBy("rank").collect()
    summary = sorted(jobs.incident_summary(spark, small_dir).collect(), key=lambda r: (-r.score, r.source_ip))
    assert [r.source_ip for r in digest] == [r.source_ip for r in summary[:3]]


def test_report_layout(spark, small_dir, tmp_path):
    when = datetime(2026, 3, 1, 12, 0, 0)
    lines = jobs.incident_report(spark, small_dir, log_name="auth.log", generated_at=when,
                                 summary_text="All quiet.", output=str(tmp_path / "r")).orderBy("line_no").collect()
    text = [r.line for r in lines]
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    assert text[2] == "**Log file:** `auth.log`  " and text[3] == "**Generated:** 2026-03-01 12:00:00  "
    n = int(text[4].split()[-1])
    assert text[8] == "| IP | Score | Failed logins | Invalid users |"
    assert len(lines) == 10 + n + 5 and text[-3:] == ["", "All quiet.", ""]
    written = (tmp_path / "r").glob("part-*")
    assert sum(1 for _ in written) == 1


def test_empty_report_keeps_fixed_lines(spark):
    empty = spark.createDataFrame(
        [], "position INT, source_ip STRING, score STRING, failed BIGINT, invalid BIGINT, abuse_score STRING"
    )
    lines = rep.report_lines(spark, empty, 0, "x", datetime(2026, 1, 1), "", enrich=True).orderBy("line_no").collect()
    assert len(lines) == 15
    assert lines[8].line.endswith(" Abuse score |")


def test_no_python_in_ingest_and_features(spark, small_dir):
    for job in (jobs.ip_features, jobs.rule_violators, jobs.parse_quality_by_file):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_feature_scan_reads_only_the_line_text(spark, small_dir):
    plan = jobs.ip_features(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan
