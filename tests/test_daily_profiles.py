"""Profiles per address and day, kept from a stream: restarts, batch sizes, late events and dropped state."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from authtrail import streaming as st
from authtrail.operators.features import ip_features
from authtrail.plans import ingest as ig
from authtrail.streaming import daily
from log_lines import header, make_lines


def follow(spark, land, tmp_path, files_per_batch=1):
    sink, checkpoint = str(tmp_path / "profiles"), str(tmp_path / "checkpoint")
    lines = st.line_stream(spark, land, files_per_batch)
    st.run_to_end(daily.start_daily_features(lines, sink, checkpoint, available_now=True))
    return daily.read_daily_features(spark, sink)


def land(lines, folder):
    """Add the lines as one file of the landing folder."""
    lines.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)  # files are taken in modification order


def rows(features):
    return sorted(tuple(r) for r in features.collect())


def test_restarts_and_late_lines(spark, tmp_path):
    folder = str(tmp_path / "land")
    failed = "Failed password for {} from {} port 1 ssh2"
    monday = [header("May  3", f"10:{i % 60:02d}:00") + failed.format(f"u{i % 20}", "192.0.2.1") for i in range(100)]
    land(make_lines(spark, monday), folder)
    first = follow(spark, folder, tmp_path)
    assert [(r.failed_count, r.unique_users_tried) for r in first.collect()] == [(100, 20)]

    # Still open: lines of the same day from a later batch and after a restart count too.
    late = header("May  3", "09:00:00") + failed.format("u1", "192.0.2.1")
    other = header("May  6", "12:00:00") + failed.format("u1", "192.0.2.2")
    land(make_lines(spark, [late, other], first_id=200), folder)
    everything = make_lines(spark, [*monday, late, other])
    events = ig.events_with_ip(ig.events(everything)).withColumn("day", F.to_date("timestamp"))
    expected = rows(ip_features(events, ("source_ip", "day")))
    assert rows(follow(spark, folder, tmp_path)) == expected

    # More than the allowed time later the day is closed: its state is gone and its profile stays.
    land(make_lines(spark, [header("May 20", "12:00:00") + failed.format("u1", "192.0.2.3")], first_id=300), folder)
    follow(spark, folder, tmp_path)
    land(make_lines(spark, [header("May  3", "11:00:00") + failed.format("new", "192.0.2.1")], first_id=400), folder)
    result = rows(follow(spark, folder, tmp_path))
    assert [r for r in result if r[0] != "192.0.2.3"] == expected
    state = spark.read.format("statestore").load(str(tmp_path / "checkpoint"))
    assert [r.key.source_ip for r in state.select("key").collect()] == ["192.0.2.3"]


def test_batches_change_nothing(spark, odd_dir, tmp_path):
    lines = spark.read.schema(st.LINE_SCHEMA).parquet(os.path.join(odd_dir, "syslog_lines.parquet"))
    folder = str(tmp_path / "land")
    middle = lines.agg(F.median("line_id")).first()[0]
    land(lines.where(F.col("line_id") <= middle), folder)
    land(lines.where(F.col("line_id") > middle), folder)
    events = ig.events_with_ip(ig.events(lines)).where("timestamp IS NOT NULL").withColumn("day", F.to_date("timestamp"))
    expected = {r[:2]: r for r in rows(ip_features(events, ("source_ip", "day")))}
    found = {r[:2]: r for r in rows(follow(spark, folder, tmp_path))}
    newest = events.where(F.col("line_id") <= middle).agg(F.max("timestamp")).first()[0]
    # Only days older than the allowed 96 hours can lack events.
    changed = [k for k in expected if found.get(k) != expected[k]]
    assert all((newest.date() - day).days >= 4 for _, day in changed)
    assert set(found) <= set(expected) and len(changed) < len(expected) / 10


def test_state_is_kept_by_the_built_in_aggregation(spark, tmp_path):
    # State kept in Python would cost several calls for every address and day.
    lines = [header("May  3", f"10:0{i}:00") + f"Invalid user u{i} from 192.0.2.{i}" for i in range(5)]
    land(make_lines(spark, lines), str(tmp_path / "land"))
    follow(spark, str(tmp_path / "land"), tmp_path)
    operators = spark.read.format("state-metadata").load(str(tmp_path / "checkpoint"))
    assert [r.operatorName for r in operators.select("operatorName").distinct().collect()] == ["stateStoreSave"]
