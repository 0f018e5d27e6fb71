"""Attack campaigns, message templates, rolling cutoffs and comparison with reputation, on log lines made up for the tests."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from authtrail import jobs
from authtrail.operators.attacks import account_country_jumps
from authtrail.operators.campaigns import attack_campaigns
from authtrail.operators.score_history import ScoreHistory
from authtrail.operators.templates import unclassified_message_templates
from authtrail.plans import ingest as ig
from log_lines import header, make_lines


def campaigns_by_hand(tries, limit):
    """Brute force: merge the addresses of every uncommon account and day until nothing changes."""
    by_target = {}
    for user, day, ip in tries:
        by_target.setdefault((user, day), set()).add(ip)
    groups = [ips for ips in by_target.values() if 2 <= len(ips) <= limit]
    merged = True
    while merged:
        merged = False
        for i, a in enumerate(groups):
            for b in groups[i + 1 :]:
                if a & b:
                    groups.remove(b)
                    groups[i] = a | b
                    merged = True
                    break
            if merged:
                break
    return sorted((ip, min(g), len(g)) for g in groups for ip in g)


@pytest.mark.parametrize("limit", [2, 5])
def test_campaigns_equal_brute_force(spark, limit):
    rnd = random.Random(limit)
    tries = [(f"u{rnd.randint(0, 60)}", rnd.randint(1, 4), f"8.8.{rnd.randint(0, 9)}.{rnd.randint(0, 30)}") for _ in range(250)]
    # A chain of addresses, and one name that all try.
    tries += [(f"chain{i // 2}", 5, f"9.9.9.{(i + 1) // 2 + 10}") for i in range(60)] + [("root", 1, ip) for _, _, ip in tries]
    lines = [header(f"May  {day}") + f"Failed password for {user} from {ip} port 1 ssh2" for user, day, ip in tries]
    lines += [header("May  1") + f"Accepted password for chain1 from 7.7.7.{i} port 1 ssh2" for i in range(3)]
    found = attack_campaigns(ig.events(make_lines(spark, lines * 2)), limit)
    assert sorted(map(tuple, found.collect())) == campaigns_by_hand(tries, limit)


def test_no_campaigns_without_attacks(spark):
    assert attack_campaigns(ig.events(make_lines(spark, [header() + "Server listening"]))).count() == 0


def test_templates_leave_varying_words_open(spark):
    names = [f"{chr(97 + i)}user" for i in range(11)]
    values = [header(host=f"h{i % 3}") + f"session opened  for {name} by uid=0" for i, name in enumerate(names)]
    values += [header(proc="cron[1]") + f"session opened for {name} by uid=0" for name in names[:10]]
    values += [header() + "Accepted password for x from 1.2.3.4 port 1 ssh2", header() + "Server up"]
    got = unclassified_message_templates(ig.events(make_lines(spark, values))).collect()
    rows = {(r.process, r.template): (r.events, r.hosts, r.example_line_id) for r in got}
    expected = {("sshd", "session opened for <*> by <*>"): (11, 3, 1), ("sshd", "Server up"): (1, 1, 23)}
    expected |= {("cron", f"session opened for {n} by <*>"): (1, 1, 12 + i) for i, n in enumerate(names[:10])}
    assert rows == expected


def test_a_higher_limit_never_gives_fewer_templates(spark, odd_dir):
    ev = jobs.normalize_events(spark, odd_dir)
    counts = [unclassified_message_templates(ev, k).count() for k in (1, 5, 200)]
    assert counts == sorted(counts)
    assert unclassified_message_templates(ev).agg(F.sum("events")).first()[0] == ev.where("event_type = 'other'").count()


def test_cutoffs_stay_within_the_allowed_ranks(spark, small_dir, tmp_path):
    got = jobs.rolling_score_cutoffs(spark, small_dir, store_dir=str(tmp_path)).collect()
    model = jobs._model(spark, small_dir, jobs.SAVED_VERSION)
    ev = jobs._events(spark, small_dir, 1900).where("timestamp is not null").withColumn("day", F.to_date("timestamp"))
    profiles = jobs.dt.address_profiles(ev, keys=("day", "source_ip"))
    scores = {}
    for r in jobs.dt.saved_model_verdicts(profiles, model, keep=("day",)).collect():
        scores.setdefault(r.day, []).append(r.anomaly_score)
    assert sorted((r.day, r.p) for r in got) == sorted((d, p) for d in scores for p in (60, 90))
    for r in got:
        window = sorted(s for d, of_day in scores.items() if r.day - timedelta(days=28) < d <= r.day for s in of_day)
        ranks = [i for i, s in enumerate(window) if s == r.cutoff]
        assert r.profiles == len(window)
        assert min(abs(i - (len(window) - 1) * r.p / 100) for i in ranks) <= 0.01 * len(window) + 1


def test_late_and_lost_lines_replace_the_summary_of_their_day(spark, tmp_path):
    def lines(rows):
        table = [(i, "f", i, f"2026-05-{arrived:02d} 12:00:00", f"{day}") for i, arrived, day in rows]
        return spark.createDataFrame(table, "line_id BIGINT, source_file STRING, line_no BIGINT, at STRING, value STRING").withColumn(
            "received_at", F.to_timestamp("at")
        )

    read = []

    def to_scores(part, days):
        # Every line is a profile, and its score is its id.
        read.append(sorted(r.line_id for r in part.select("line_id").collect()))
        part = part.select(F.to_date("value").alias("day"), F.col("line_id").cast("double").alias("anomaly_score"), F.array(F.floor(F.unix_seconds("received_at") / 86400)).alias("arrivals"))
        return part if days is None else part.where(F.col("day").isin(days))

    history = ScoreHistory(spark, str(tmp_path / "history"))

    def profiles():
        return {r.day.day: (r.profiles, r.cutoff) for r in history.cutoffs([100], 2).collect()}

    first = [(1, 1, "2026-05-01"), (2, 2, "2026-05-02"), (3, 3, "2026-05-03"), (4, 4, "2026-05-09")]
    assert history.refresh(lines(first), to_scores) == 4 and profiles() == {1: (1, 1), 2: (2, 2), 3: (2, 3), 9: (1, 4)}
    assert history.refresh(lines(first), to_scores) == 0
    read.clear()
    # A late line of the first day: only lines that arrived with that day's are read again.
    late = first + [(5, 6, "2026-05-01")]
    assert history.refresh(lines(late), to_scores) == 1 and read == [[5], [1, 5]]
    assert profiles() == {1: (2, 5), 2: (3, 5), 3: (2, 3), 9: (1, 4)}
    assert history.refresh(lines(late[1:]), to_scores) == 1 and profiles()[1] == (1, 5)
    assert history.refresh(lines([r for r in late[1:] if r[0] != 4]), to_scores) == 1 and sorted(profiles()) == [1, 2, 3]


def test_verdicts_are_compared_with_known_reputation(spark, small_dir):
    got = {r.p: r for r in jobs.verdicts_against_reputation(spark, small_dir).collect()}
    assert sorted(got) == list(range(1, 100))
    bad = {r.source_ip: r.abuse_score >= 50 for r in jobs.latest_reputation(spark, small_dir).collect() if r.abuse_score is not None}
    ps = (1, 60, 99)
    counts = {p: [0, 0, 0, 0] for p in ps}
    for r in jobs.anomaly_verdict(spark, small_dir, ps=ps).collect():
        if not r.is_internal and r.source_ip in bad:
            counts[r.p][(not r.is_anomaly) * 2 + (not bad[r.source_ip])] += 1
    for p, (hits, alarms, misses, passed) in counts.items():
        rates = (hits / (hits + alarms) if hits + alarms else None, hits / (hits + misses) if hits + misses else None)
        assert tuple(got[p]) == (p, hits, alarms, misses, passed, *rates)
    assert sum(counts[60]) > 0


def test_logins_from_two_countries_within_hours(spark):
    rnd = random.Random(6)
    countries = {f"8.8.8.{i}": "ABC"[i % 3] for i in range(9)}
    times = sorted(rnd.randint(0, 86_399) for _ in range(400))
    logins = [(t, rnd.choice(("root", "ann", "bob")), f"8.8.8.{rnd.randint(0, 10)}") for t in times]
    lines = [
        header(time=f"{t // 3600:02d}:{t // 60 % 60:02d}:{t % 60:02d}") + f"Accepted password for {user} from {ip} port 1 ssh2"
        for t, user, ip in logins
    ]
    table = spark.createDataFrame(list(countries.items()), "source_ip STRING, country STRING")
    for hours in (0.05, 2):
        expected, last = [], {}
        for i, (t, user, ip) in enumerate(logins):
            if ip in countries:
                before = last.get(user)
                if before and countries[before[1]] != countries[ip] and t - before[0] <= hours * 3600:
                    expected.append((i + 1, before[1]))
                last[user] = (t, ip)
        found = account_country_jumps(ig.events(make_lines(spark, lines)), table, hours).collect()
        assert expected and sorted((r.line_id, r.previous_source_ip) for r in found) == expected
