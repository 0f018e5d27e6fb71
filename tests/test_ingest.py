"""Line stripping, syslog parsing and event normalization."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import re

import pytest
from pyspark.sql import functions as F

from authtrail.functions import syslog as sx
from authtrail.plans import ingest as ig
from authtrail.sources import lines as src
from log_lines import header, make_lines

H = header()

MESSAGES = [
    # message, event_type, source_ip, username
    ("Failed password for invalid user ops from 8.8.4.4 port 1 ssh2", "failed_login", "8.8.4.4", "ops"),
    ("Invalid user ops from 8.8.4.4 port 1", "invalid_user", "8.8.4.4", None),
    ("Failed publickey for ops from 8.8.4.4 port 1", "other", "8.8.4.4", "ops"),
    ("Connection closed by 8.8.4.4 port 1", "other", None, None),
    ("Disconnected from user ops 8.8.4.4 port 1", "disconnected", None, None),
    ("Failed password for ops from 2001:db8::1 port 1", "failed_login", "2001", "ops"),
    ("Failed password for ops from fe80::1 port 1", "failed_login", None, "ops"),
    ("Invalid user x from 10.0.0.9 from 8.8.4.4", "invalid_user", "10.0.0.9", None),
    ("Failed password for Invalid user from 8.8.4.4", "invalid_user", "8.8.4.4", None),
    ("message repeated 5 times: [ Failed password for ops from 8.8.4.4 port 1]", "failed_login", "8.8.4.4", "ops"),
    ("Accepted publickey for deploy from 10.1.2.3 port 22 ssh2", "successful_login", "10.1.2.3", "deploy"),
    ("Accepted password for Ünïcødé from 10.1.2.3 port 22 ssh2", "successful_login", "10.1.2.3", "Ünïcødé"),
]


def test_messages_give_type_address_and_user(spark):
    lines = make_lines(spark, [H + m for m, *_ in MESSAGES])
    ev = ig.events(lines).withColumn("username", sx.extract_username("message"))
    got = {r.line_id: (r.event_type, r.source_ip, r.username) for r in ev.collect()}
    for i, (_, etype, ip, user) in enumerate(MESSAGES):
        assert got[i + 1] == (etype, ip, user), MESSAGES[i][0]


def test_which_lines_parse(spark):
    values = [
        "\t" + H + "Accepted password for a from 1.2.3.4 port 1  \r",  # stripped and kept
        "May  3 10:00:00 gw CRON[9]: job started",  # kept, other, no address
        "May  3 10:00:00 gw sudo: ops ran ls",  # no pid
        "2024-05-03T10:00:00Z gw sshd[7]: hello",  # ISO time
        "",
        "  \t ",
        "May  3 10:00:00 gw sshd[7]: ",  # empty message
        "May  3 25:00:00 gw sshd[7]: hello",  # kept, impossible hour
    ]
    lines = make_lines(spark, values)
    parsed = {r.line_id: r for r in ig.parse_syslog(lines).collect()}
    assert sorted(parsed) == [1, 2, 8]
    assert parsed[1].message == "Accepted password for a from 1.2.3.4 port 1"
    assert (parsed[2].host, parsed[2].process, parsed[2].pid) == ("gw", "CRON", "9")
    rejected = sorted(r.line_id for r in ig.rejected_lines(lines).collect())
    assert rejected == [3, 4, 5, 6, 7]
    stripped = {r.line_id: r.line for r in src.read_log_lines(lines).collect()}
    assert stripped[6] == "" and stripped[1].startswith("May")


@pytest.mark.parametrize(
    "text, year, expected",
    [
        ("May  3 10:00:00", 1900, dt.datetime(1900, 5, 3, 10, 0, 0)),
        ("may 3 1:2:3", 1900, dt.datetime(1900, 5, 3, 1, 2, 3)),
        ("Feb 29 01:02:03", 1900, None),
        ("Feb 29 01:02:03", 2024, dt.datetime(2024, 2, 29, 1, 2, 3)),
        ("May  3 25:00:00", 1900, None),
        ("May  3 10:00:60", 1900, None),
        ("May 32 10:00:00", 1900, None),
        ("Foo  3 10:00:00", 1900, None),
    ],
)
def test_parse_timestamp(spark, text, year, expected):
    row = spark.range(1).select(sx.parse_timestamp(F.lit(text), year).alias("t")).first()
    got = None if row.t is None else row.t.replace(tzinfo=None)
    if got is not None and row.t.tzinfo is None:
        # Collected timestamps are local wall times of the driver; the session is UTC.
        got = row.t
    assert got == expected


def test_one_pass_parse_equals_group_extraction(spark, odd_dir):
    """The packed single-pass parse gives exactly the groups of the line pattern."""
    lines = spark.read.parquet(os.path.join(odd_dir, "syslog_lines.parquet"))
    s = lines.select("line_id", sx.strip_line("value").alias("l"))
    ok = F.col("l").rlike(sx.LINE_PATTERN)
    rec = sx.syslog_record("l")
    checks = [ok != rec.isNotNull()]
    for i, name in enumerate(sx.LINE_FIELDS):
        expected = F.when(ok, F.regexp_extract("l", sx.LINE_PATTERN, i + 1))
        checks.append(~expected.eqNullSafe(rec[name]))
    bad = s.where(F.greatest(*[F.coalesce(c, F.lit(True)) for c in checks]))
    assert bad.count() == 0


PY_LINE = re.compile(r"^(\w+\s+\d+\s[\d:]+)\s(\S+)\s(\S+)\[(\d+)\]:\s(.+)")


def test_parse_agrees_with_python_regex(spark, odd_dir):
    """Brute force: Python's re over every stripped line of the odd table."""
    lines = spark.read.parquet(os.path.join(odd_dir, "syslog_lines.parquet"))
    rows = lines.select("line_id", sx.strip_line("value").alias("l")).collect()
    parsed = {r.line_id: r for r in ig.parse_syslog(lines).collect()}
    # Python's \s also takes the separators U+001C..U+001F, which Unicode does not count as white space.
    seps = re.compile("[\x1c-\x1f]")
    checked = 0
    for r in rows:
        if seps.search(r.l):
            continue
        m = PY_LINE.match(r.l)
        if m is None:
            assert r.line_id not in parsed
        else:
            p = parsed[r.line_id]
            assert (p.timestamp, p.host, p.process, p.pid, p.message) == m.groups()
        checked += 1
    assert checked > 0.99 * len(rows)


def test_strip_matches_unicode_white_space(spark):
    values = ["   x y 　\r", "\u0085a ", "b"]
    got = [r.line for r in src.read_log_lines(make_lines(spark, values)).orderBy("line_id").collect()]
    assert got == ["x y", "a", "b"]


def test_ingest_table_fails_when_nothing_parses_and_reruns_replace(spark, tmp_path):
    empty = make_lines(spark, ["garbage", ""])
    with pytest.raises(ValueError):
        ig.ingest_events_table(empty, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()
    lines = make_lines(spark, [H + "Invalid user a from 1.2.3.4", "junk"])
    path = str(tmp_path / "events")
    first = ig.ingest_events_table(lines, path).count()
    second = ig.ingest_events_table(lines, path).count()
    assert first == second == 1


def test_text_files_plain_gzip_and_folders(spark, tmp_path):
    folder = tmp_path / "logs" / "h1"
    folder.mkdir(parents=True)
    plain = [H + f"Invalid user u{i} from 1.2.3.{i}" for i in range(5)]
    (folder / "auth.log").write_text("\n".join(["  " + plain[0]] + plain[1:]) + "\n")
    with gzip.open(folder / "auth.log.1.gz", "wt") as f:
        f.write("\n".join(plain[:3]) + "\n")
    out = src.read_log_lines(src.read_text_lines(spark, str(tmp_path / "logs"))).collect()
    by_file = {}
    for r in out:
        by_file.setdefault(os.path.basename(r.source_file), []).append((r.line_no, r.line))
    assert sorted(by_file["auth.log"]) == [(i + 1, plain[i]) for i in range(5)]
    assert sorted(by_file["auth.log.1.gz"]) == [(i + 1, plain[i]) for i in range(3)]
    assert len({r.line_id for r in out}) == len(out) == 8


def test_dedupe_keeps_earliest_delivery(spark):
    base = make_lines(spark, ["a", "b"])
    again = base.where("line_no = 1").select(
        (F.col("line_id") + 10).alias("line_id"), "source_file", "line_no",
        (F.col("received_at") + F.expr("INTERVAL 1 HOUR")).alias("received_at"), F.lit("a2").alias("value"),
    )
    out = src.dedupe_redelivered_lines(base.unionByName(again)).orderBy("line_no").collect()
    assert [(r.line_no, r.line_id, r.value) for r in out] == [(1, 1, "a"), (2, 2, "b")]


def test_parse_quality_counts(spark):
    values = [H + "Invalid user a from 1.2.3.4", "Feb 29 01:02:03 gw sshd[7]: x", "junk", ""]
    row = ig.parse_quality_by_file(make_lines(spark, values)).first()
    assert (row.lines, row.parsed, row.rejected, row.null_time, row.no_ip) == (4, 2, 2, 1, 1)
