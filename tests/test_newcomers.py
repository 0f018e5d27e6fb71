"""Addresses first seen in the newest week of files, against a brute-force pandas computation."""

from __future__ import annotations

import os
from datetime import date

import pandas as pd
import pytest

from authtrail.operators import newcomers as nc
from authtrail.plans import ingest as ig
from log_lines import header, make_lines


@pytest.fixture(scope="module")
def odd_lines(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "syslog_lines.parquet")).cache()


def _week(name) -> date:
    m = pd.Series([name]).str.extract(r"auth\.log-([0-9]{8})")[0].iloc[0]
    d = pd.to_datetime(m, format="%Y%m%d", errors="coerce") if isinstance(m, str) else pd.NaT
    return date(1, 1, 1) if pd.isna(d) else d.date()


def brute_first_seen(lines: pd.DataFrame, ev: pd.DataFrame) -> dict:
    newest = max((w for w in lines.source_file.map(_week) if w != date(1, 1, 1)), default=None)
    out = {}
    for ip, g in ev[ev.source_ip.notna()].groupby("source_ip"):
        if newest is None or g.source_file.map(_week).min() != newest:
            continue
        first = g.assign(t_null=g.timestamp.isna()).sort_values(["t_null", "timestamp", "line_id"]).iloc[0]
        out[ip] = (
            len(g),
            int((g.event_type == "failed_login").sum()),
            int((g.event_type == "successful_login").sum()),
            int((g.event_type == "invalid_user").sum()),
            g.host.dropna().nunique(),
            int(first.line_id),
        )
    return out


def test_first_seen_matches_brute_force(odd_lines):
    ev = ig.events(odd_lines, keep=("source_file", "line_no"))
    got = nc.first_seen_in_newest_week(ev, odd_lines).toPandas()
    want = brute_first_seen(
        odd_lines.select("source_file").toPandas(),
        ev.select("source_ip", "source_file", "timestamp", "line_id", "event_type", "host").toPandas(),
    )
    assert len(want) > 0
    assert got.source_ip.is_unique
    have = {
        r.source_ip: (r.events, r.failed_count, r.success_count, r.invalid_user_count, r.hosts, r.first_line_id)
        for r in got.itertuples()
    }
    assert have == want


def test_late_line_in_old_file_keeps_address_old(spark):
    old = "/logs/h1/auth.log-20260202"
    new = "/logs/h1/auth.log-20260209"
    a = make_lines(spark, [header("Feb  9") + "Failed password for root from 198.51.100.7 port 22 ssh2"], new)
    # The same address also appears in last week's file, so it is not new.
    b = make_lines(spark, [header("Feb 10") + "Failed password for root from 198.51.100.7 port 22 ssh2",
                           header("Feb  3") + "Failed password for bob from 203.0.113.9 port 22 ssh2"], old, 10)
    c = make_lines(spark, [header("Feb 11", "09:00:00") + "Invalid user x from 93.184.216.4 port 22",
                           header("Feb 11", "08:00:00") + "Failed password for y from 93.184.216.4 port 22 ssh2",
                           "not a syslog line"], new, 20)
    # Made-up log lines for the test.
    lines = a.unionByName(b).unionByName(c)
    ev = ig.events(lines, keep=("source_file", "line_no"))
    rows = nc.first_seen_in_newest_week(ev, lines).collect()
    assert [r.source_ip for r in rows] == ["93.184.216.4"]
    r = rows[0]
    assert (r.events, r.failed_count, r.invalid_user_count) == (2, 1, 1)
    assert r.first_line_id == 21 and r.first_event_type == "failed_login"
    assert r.week == date(2026, 2, 9) and r.is_internal is False


def test_events_are_aggregated_without_sorting(spark, odd_lines, monkeypatch):
    plans, store = [], nc.cut_lineage

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(nc, "cut_lineage", noted)
    nc.first_seen_in_newest_week(ig.events(odd_lines, keep=("source_file", "line_no")), odd_lines)
    assert len(plans) == 1 and "HashAggregate" in plans[0] and "SortAggregate" not in plans[0]


def test_first_event_of_an_address_without_valid_times(spark):
    # Made-up log lines: February has no 30th day.
    values = [header("Feb 30") + f"Invalid user {name} from 93.184.216.4 port 22" for name in ("b", "a", "c")]
    lines = make_lines(spark, values, "/logs/h1/auth.log-20260209")
    rows = nc.first_seen_in_newest_week(ig.events(lines, keep=("source_file", "line_no")), lines).collect()
    assert [(r.events, r.first_timestamp, r.first_line_id, r.first_line_no) for r in rows] == [(3, None, 1, 1)]
