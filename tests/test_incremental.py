"""The stored per-address feature state, merged batch by batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from authtrail.operators import features as feat
from authtrail.operators.incremental import FeatureStore, arrival_day
from authtrail.plans import ingest as ig


def _rows(df):
    return sorted(tuple(r) for r in df.select(
        "source_ip", "failed_count", "success_count", "invalid_user_count", "unique_users_tried",
        F.coalesce(F.round("attempt_rate", 9), F.lit(-1.0)), F.round("failed_ratio", 12),
    ).collect())


def _events(lines):
    return ig.events_with_ip(ig.events(lines))


def _lines(spark, folder):
    return spark.read.parquet(os.path.join(folder, "syslog_lines.parquet"))


def test_the_table_follows_lines_that_come_late_or_go(spark, odd_dir, tmp_path):
    lines = _lines(spark, odd_dir)
    days = sorted(r[0] for r in lines.select(arrival_day()).distinct().collect())
    early, late = days[len(days) // 3], days[2 * len(days) // 3]
    # First the middle without some of its lines, then newer lines, older ones and the missing ones.
    part = F.pmod(F.xxhash64("line_id"), F.lit(9))
    middle = lines.where((arrival_day() >= early) & (arrival_day() < late))
    steps = [(middle.where(part > 0), 5), (lines.where((arrival_day() >= early) & (part > 0)), 20),
             (lines.where(part > 0), 3), (lines, 11), (middle, 7)]
    for known, batch_days in steps:
        # A new store object on the same folder resumes after the last commit.
        store = FeatureStore(spark, str(tmp_path / "store"))
        assert store.refresh(known, _events, batch_days)
        assert _rows(store.table()) == _rows(feat.ip_features(_events(known)))
        assert not store.refresh(known, _events, batch_days + 1)


def test_a_stopped_refresh_goes_on(spark, odd_dir, tmp_path):
    lines = _lines(spark, odd_dir)
    store, calls = FeatureStore(spark, str(tmp_path / "store")), []

    def stops(batch):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return _events(batch)

    try:
        store.refresh(lines, stops, 15)
    except RuntimeError:
        assert len(store.live_commits()) == 1
    assert len(calls) == 2
    store.refresh(lines, _events, 15)
    assert _rows(store.table()) == _rows(feat.ip_features(_events(lines)))


def test_small_batches_store_little_and_compaction_keeps_the_table(spark, odd_dir, tmp_path):
    ev = _events(_lines(spark, odd_dir)).where("line_id is not null")
    store = FeatureStore(spark, str(tmp_path / "store"))
    one = ev.where("source_ip is not null").limit(1).select("line_id").first()[0]
    assert store.merge(0, ev.where(F.col("line_id") != one))
    assert store.merge(1, ev.where(F.col("line_id") == one))
    assert not store.merge(0, ev) and not store.merge(1, ev)
    newest = [c for c in store.live_commits() if c.parts[0].part == 1]
    assert store.current(newest)[0].count() == 1
    store.compact()
    assert len(store.live_commits()) == 1
    assert not store.merge(1, ev)
    assert _rows(store.table()) == _rows(feat.ip_features(ev))
