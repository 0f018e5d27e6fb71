"""Streaming jobs: exactly-once results across restarts, and alerts against batch results."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from authtrail import jobs
from authtrail import streaming as st
from authtrail.operators import features as feat
from authtrail.operators.incremental import FeatureStore
from authtrail.operators.rules import rule_columns
from authtrail.plans import ingest as ig
from authtrail.streaming import jobs as stj
from log_lines import make_lines


@pytest.fixture(scope="module")
def odd_lines(spark, odd_dir):
    return spark.read.schema(stj.LINE_SCHEMA).parquet(os.path.join(odd_dir, "syslog_lines.parquet")).cache()


def _land(lines, folder, lo, hi, name):
    """Write lines with lo <= line_id < hi as one new file in the landing folder."""
    part = lines.where((F.col("line_id") >= lo) & (F.col("line_id") < hi)).orderBy("line_id").toPandas()
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pandas(part, preserve_index=False)
    pq.write_table(table, os.path.join(folder, name), coerce_timestamps="us", allow_truncated_timestamps=True)
    time.sleep(1.1)  # files are taken in modification order


def _cuts(lines):
    hi = lines.agg(F.max("line_id")).first()[0] + 1
    return [1, hi // 3, 2 * hi // 3, hi]


def batch_alerts(lines):
    """The alerts of all hours, computed over the lines as a table."""
    events = ig.events_with_ip(ig.events(lines)).where("timestamp IS NOT NULL")
    counts = events.groupBy("source_ip", F.date_trunc("hour", "timestamp").alias("window_start")).agg(*feat.count_columns())
    ratio = feat.failed_ratio(F.col("failed_count"), F.col("success_count"), F.col("invalid_user_count"))
    broken = rule_columns()["rule"]
    return counts.withColumn("failed_ratio", ratio).where(broken).select(*stj.ALERT_COLUMNS)


def test_event_ingest_survives_restart(spark, odd_lines, tmp_path):
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "events"), str(tmp_path / "ck")
    c = _cuts(odd_lines)
    _land(odd_lines, land, c[0], c[1], "a.parquet")
    _land(odd_lines, land, c[1], c[2], "b.parquet")
    st.run_to_end(st.start_event_ingest(st.line_stream(spark, land, 1), sink, ck, available_now=True))
    # Stopped; more lines arrive; the same query is started again on the same checkpoint.
    _land(odd_lines, land, c[2], c[3], "c.parquet")
    st.run_to_end(st.start_event_ingest(st.line_stream(spark, land, 1), sink, ck, available_now=True))
    st.run_to_end(st.start_event_ingest(st.line_stream(spark, land, 1), sink, ck, available_now=True))
    got = spark.read.parquet(sink)
    expected = ig.events(odd_lines, keep=("source_file", "line_no"))
    assert got.count() == expected.count()
    assert got.select("line_id").distinct().count() == got.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_feature_state_survives_restart(spark, odd_lines, tmp_path):
    land, store, ck = str(tmp_path / "land"), str(tmp_path / "store"), str(tmp_path / "ck")
    c = _cuts(odd_lines)
    _land(odd_lines, land, c[0], c[1], "a.parquet")
    st.run_to_end(st.start_feature_state(st.line_stream(spark, land), store, ck, available_now=True))
    _land(odd_lines, land, c[1], c[3], "b.parquet")
    st.run_to_end(st.start_feature_state(st.line_stream(spark, land), store, ck, available_now=True))
    got = FeatureStore(spark, store).table()
    expected = feat.ip_features(ig.events_with_ip(ig.events(odd_lines)))
    key = ["source_ip", "failed_count", "success_count", "invalid_user_count", "unique_users_tried", "failed_ratio"]
    assert got.select(*key).exceptAll(expected.select(*key)).count() == 0
    assert expected.select(*key).exceptAll(got.select(*key)).count() == 0


def test_window_alerts_match_batch_in_one_batch(spark, odd_lines, tmp_path):
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "alerts"), str(tmp_path / "ck")
    c = _cuts(odd_lines)
    _land(odd_lines, land, c[0], c[3], "all.parquet")
    st.run_to_end(st.start_window_rule_alerts(st.line_stream(spark, land), sink, ck, available_now=True))
    emitted = spark.read.schema(stj.ALERT_SCHEMA).parquet(sink)
    got = emitted.unionByName(stj.open_window_alerts(spark, ck))
    expected = batch_alerts(odd_lines)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0
    starts = got.select(F.minute("window_start").alias("m"), F.second("window_start").alias("s")).distinct()
    assert [tuple(r) for r in starts.collect()] == [(0, 0)]


def test_window_alerts_only_drop_late_events(spark, odd_lines, tmp_path):
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "alerts"), str(tmp_path / "ck")
    c = _cuts(odd_lines)
    _land(odd_lines, land, c[0], c[1], "a.parquet")
    _land(odd_lines, land, c[1], c[3], "b.parquet")
    st.run_to_end(st.start_window_rule_alerts(st.line_stream(spark, land, 1), sink, ck, available_now=True))
    emitted = spark.read.schema(stj.ALERT_SCHEMA).parquet(sink)
    got = {(r.source_ip, r.window_start): r for r in emitted.unionByName(
        stj.open_window_alerts(spark, ck)).collect()}
    full = {(r.source_ip, r.window_start): r for r in batch_alerts(odd_lines).collect()}
    for k, r in got.items():
        # Streaming can only leave late events out, never add any.
        if k in full:
            assert r.failed_count <= full[k].failed_count
            assert r.invalid_user_count <= full[k].invalid_user_count
    assert len(set(full) & set(got)) > 0.9 * len(full)


@pytest.mark.parametrize("job, key", [
    (jobs.stream_window_rule_alerts, ["source_ip", "window_start"]),
    (jobs.stream_session_rule_alerts, ["source_ip", "session_start"]),
])
def test_alert_streams_restart_without_repeats(spark, odd_lines, tmp_path, job, key):
    data, land = str(tmp_path), str(tmp_path / "syslog_lines.parquet")
    places = {"sink": str(tmp_path / "alerts"), "checkpoint": str(tmp_path / "ck")}
    c = _cuts(odd_lines)
    _land(odd_lines, land, c[0], c[2], "a.parquet")
    first = job(spark, data, **places).collect()
    again = job(spark, data, **places).collect()
    assert sorted(first) == sorted(again) and first
    _land(odd_lines, land, c[2], c[3], "b.parquet")
    grown = job(spark, data, **places)
    assert grown.count() == grown.select(*key).distinct().count() >= len(first)


def test_only_events_two_hours_late_are_left_out(spark, tmp_path):
    # Made-up lines: 60 failures an hour, then one that is 119 and one that is 181 minutes late.
    def failed(clock):
        return f"May  3 {clock} gw sshd[7]: Failed password for root from 203.0.113.9 port 22 ssh2"

    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "alerts"), str(tmp_path / "ck")
    hours = [failed(f"{h:02}:{m:02}:00") for h in (8, 9, 10) for m in range(60)] + [failed("11:00:00")]
    for i, values in enumerate([hours, [failed("11:00:00")], [failed("09:01:00"), failed("07:59:00")]]):
        _land(make_lines(spark, values, first_id=1000 * i + 1), land, 0, 10_000, f"{i}.parquet")
    st.run_to_end(st.start_window_rule_alerts(st.line_stream(spark, land, 1), sink, ck, available_now=True))
    emitted = spark.read.schema(stj.ALERT_SCHEMA).parquet(sink)
    rows = emitted.unionByName(stj.open_window_alerts(spark, ck)).collect()
    assert {r.window_start.hour: r.failed_count for r in rows} == {8: 60, 9: 61, 10: 60, 11: 2}


def test_open_sessions_come_from_state(spark, tmp_path):
    values = [f"May  3 08:{m:02}:00 gw sshd[7]: Failed password for root from 203.0.113.9 port 22 ssh2" for m in range(9)]
    values += ["May  3 08:09:00 gw sshd[7]: Invalid user x from 203.0.113.9", "May  3 08:10:00 gw sshd[7]: Accepted password for x from 203.0.113.9"]
    _land(make_lines(spark, values), str(tmp_path / "syslog_lines.parquet"), 0, 100, "a.parquet")
    rows = jobs.stream_session_rule_alerts(spark, str(tmp_path)).collect()
    assert [(r.failed_count, r.success_count, r.invalid_user_count, r.events) for r in rows] == [(9, 1, 1, 11)]


def test_open_windows_of_model_alerts_take_few_bytes(spark, small_dir, tmp_path):
    # Made-up lines: 40 names tried within an hour that is still open at the end.
    values = [f"May  3 08:{m:02}:00 gw sshd[7]: Accepted password for u{m} from 203.0.113.9 port 22 ssh2" for m in range(40)]
    _land(make_lines(spark, values), str(tmp_path / "syslog_lines.parquet"), 0, 100, "a.parquet")
    model, ck = jobs._model(spark, small_dir, jobs.SAVED_VERSION), str(tmp_path / "ck")
    assert jobs.stream_saved_model_alerts(spark, str(tmp_path), model, checkpoint=ck).isEmpty()
    state = spark.read.format("statestore").load(ck)
    assert state.count() == 40 and len(state.select("value.*").columns) < 10


def test_model_alerts_get_exact_profiles(spark):
    # Made-up lines: more names in an hour than a sketch would count exactly.
    values = [f"May  3 08:{i % 60:02}:00 gw sshd[7]: Failed password for u{i % 3000} from 203.0.113.9 port 22 ssh2" for i in range(6000)]
    events = stj._timed_events(make_lines(spark, values), 1900)
    found = stj.window_features(stj.name_counts(events, "1 hour")).drop("window_start").collect()
    assert found == feat.ip_features(events).collect() and found[0].unique_users_tried == 3000
