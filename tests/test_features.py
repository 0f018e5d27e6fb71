"""Per-address profiles against a brute-force pandas computation over the events."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from authtrail.functions import syslog as sx
from authtrail.operators import features as feat
from authtrail.operators import rules as rl
from authtrail.plans import ingest as ig
from log_lines import header, make_lines


@pytest.fixture(scope="module")
def odd_events(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "syslog_lines.parquet"))
    return ig.events_with_ip(ig.events(lines, keep=("source_file",))).cache()


def brute_features(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = {}
    for key, g in pdf.groupby(keys, dropna=False):
        key = key if isinstance(key, tuple) else (key,)
        f = int((g.event_type == "failed_login").sum())
        s = int((g.event_type == "successful_login").sum())
        i = int((g.event_type == "invalid_user").sum())
        users = g.username.dropna().nunique()
        secs = g.timestamp.dropna().map(lambda t: t.timestamp())
        if len(secs):
            rate = len(g) / max((secs.max() - secs.min()) / 60.0, 1.0)
        else:
            rate = math.nan
        out[key] = (f, s, i, users, rate, f / max(f + s + i, 1))
    return out


@pytest.mark.parametrize("keys", [["source_ip"], ["source_file", "source_ip"], ["host", "source_ip"]])
def test_features_match_brute_force(odd_events, keys):
    ev = odd_events.withColumn("username", sx.extract_username("message"))
    pdf = ev.select(*set(keys + ["source_ip"]), "event_type", "username", "timestamp").toPandas()
    expected = brute_features(pdf, keys)
    got = feat.ip_features(odd_events, keys=tuple(keys)).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[tuple(r[k] for k in keys)]
        assert (r.failed_count, r.success_count, r.invalid_user_count, r.unique_users_tried) == e[:4]
        if math.isnan(e[4]):
            assert math.isnan(r.attempt_rate)
        else:
            assert r.attempt_rate == pytest.approx(e[4], rel=1e-12)
        assert r.failed_ratio == pytest.approx(e[5], rel=1e-12)


def test_hand_checked_profile(spark):
    def h(t):
        return header(day="Feb  2", time=t)

    values = [
        h("10:00:00") + "Failed password for root from 5.6.7.8 port 1 ssh2",
        h("10:00:30") + "Failed password for admin from 5.6.7.8 port 1 ssh2",
        h("10:02:00") + "Invalid user bob from 5.6.7.8 port 1",
        h("10:03:00") + "Accepted password for root from 5.6.7.8 port 1 ssh2",
        "Feb 29 10:00:00 gw sshd[7]: Failed password for x from 9.9.9.9 port 1",  # no valid time
        h("11:00:00") + "Failed password for y from 7.7.7.7 port 1",  # one valid time
    ]
    got = {r.source_ip: r for r in feat.ip_features(ig.events(make_lines(spark, values))).collect()}
    a = got["5.6.7.8"]
    assert (a.failed_count, a.success_count, a.invalid_user_count, a.unique_users_tried) == (2, 1, 1, 2)
    assert a.attempt_rate == pytest.approx(4 / 3.0)
    assert a.failed_ratio == pytest.approx(0.5)
    assert math.isnan(got["9.9.9.9"].attempt_rate)
    assert got["7.7.7.7"].attempt_rate == 1.0 and got["7.7.7.7"].failed_ratio == 1.0


def test_rules(spark):
    rows = [(str(i), f, s, n, f / max(f + s + n, 1)) for i, (f, s, n) in enumerate(
        [(8, 8, 0), (0, 0, 3), (1, 0, 0), (9, 1, 0), (7, 1, 0), (0, 0, 2), (0, 0, 0)])]
    df = spark.createDataFrame(rows, "source_ip STRING, failed_count BIGINT, success_count BIGINT, "
                               "invalid_user_count BIGINT, failed_ratio DOUBLE")
    fired = {r.source_ip: r.rule for r in rl.rule_flags(df).collect()}
    assert [fired[str(i)] for i in range(7)] == [True, True, True, True, False, False, False]


def test_approximate_distinct_users_within_tolerance(odd_events):
    exact = {r.source_ip: r.unique_users_tried for r in feat.ip_unique_users(odd_events).collect()}
    approx = {r.source_ip: r.unique_users_tried for r in feat.ip_unique_users_approx(odd_events).collect()}
    assert exact.keys() == approx.keys()
    for ip, n in exact.items():
        assert abs(approx[ip] - n) <= max(1, 0.1 * n)
        if n == 0:
            assert approx[ip] == 0


def test_top_targeted_usernames_brute_force(odd_events):
    ev = odd_events.withColumn("username", sx.extract_username("message")).toPandas()
    failed = ev[(ev.event_type == "failed_login") & ev.username.notna()]
    agg = failed.groupby("username").agg(attempts=("source_ip", "size"), source_ips=("source_ip", "nunique"))
    agg = agg.reset_index()
    agg["key"] = agg.username.map(lambda u: u.encode("utf-8"))
    agg = agg.sort_values(["attempts", "key"], ascending=[False, True]).head(20)
    got = feat.top_targeted_usernames(odd_events, 20).orderBy("rank").collect()
    assert [(r.username, r.attempts, r.source_ips) for r in got] == list(
        zip(agg.username, agg.attempts, agg.source_ips)
    )
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_first_last_seen_and_host_counts(odd_events):
    pdf = odd_events.select("source_ip", "timestamp").toPandas()
    got = {r.source_ip: r for r in feat.ip_first_last_seen(odd_events).collect()}
    for ip, g in pdf.groupby("source_ip"):
        r = got[ip]
        assert r.events == len(g)
        t = g.timestamp.dropna()
        if len(t):
            assert pd.Timestamp(r.first_seen) == t.min() and pd.Timestamp(r.last_seen) == t.max()
        else:
            assert r.first_seen is None and r.last_seen is None
    total = sum(r.events for r in feat.host_event_counts(odd_events).collect())
    assert total == odd_events.count()
    assert np.isfinite(total)
