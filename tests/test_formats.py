"""Ingest of mixed log formats: which format a line has, its fields, and the quarantine."""

from __future__ import annotations

import gzip
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from authtrail import jobs
from authtrail.plans import formats as fm
from log_lines import header, make_lines

BLOCK = "May  3 10:00:00 gw kernel: [12.5] [UFW BLOCK] IN=eth0 MAC=00 SRC=198.51.100.7 DST=10.0.0.1 SRC=1.1.1.1"
ISO = "2026-05-03T10:00:00.1234567+02:00 gw sshd[7]: Failed password for root from 192.0.2.9 port 22 ssh2"


def test_formats_and_fields(spark):
    values = [
        "\t" + header() + "Failed password for root from 192.0.2.1 port 22 ssh2 \r",
        ISO,
        BLOCK,
        "2026-02-30T10:00:00Z gw sshd[7]: Invalid user x from 192.0.2.2",
        "Feb 29 10:00:00 gw kernel: [UFW BLOCK] IN=eth0 SRC= DST=10.0.0.1 SRC=1.1.1.1",
        "May  3 10:00:00 gw kernel: [UFW ALLOW] SRC=198.51.100.7",
        "May  3 10:00:00 gw kernel:  [UFW BLOCK]",
        "May  3 10:00:00 gw kernel: first\n[UFW BLOCK]",
        "2026-05-03 10:00:00Z gw sshd[7]: no T in the stamp",
        "2026-05-03T10:00:00Z gw sshd: no process id",
        "",
        "\x01- gw kernel May  3 10:00:00|[UFW BLOCK]",
    ]
    rows = {r.line_id: r for r in fm.mixed_events(make_lines(spark, values)).collect()}
    names = ["syslog", "iso", "firewall", "iso", "firewall", *["quarantine"] * 7]
    names[6] = "firewall"
    assert [rows[i + 1].format for i in range(len(values))] == names
    assert rows[1].timestamp == datetime(2026, 5, 3, 10) and rows[1].source_ip == "192.0.2.1"
    assert rows[2].timestamp == datetime(2026, 5, 3, 8, 0, 0, 123456) and rows[2].event_type == "failed_login"
    assert (rows[3].process, rows[3].pid, rows[3].source_ip, rows[3].event_type) == ("kernel", None, "198.51.100.7", "firewall_block")
    assert rows[4].timestamp is None and rows[4].event_type == "invalid_user"
    assert rows[5].timestamp is None and rows[5].source_ip is None
    for i in range(len(values)):
        assert rows[i + 1].value == (values[i] if names[i] == "quarantine" else None)


def test_text_files_and_reruns(spark, tmp_path):
    logs, out = tmp_path / "logs", str(tmp_path / "events")
    logs.mkdir()
    (logs / "auth.log").write_text(f"{ISO}\n{BLOCK}\nnothing known\n")
    with gzip.open(logs / "auth.log.1.gz", "wt") as f:
        f.write(f"{header()}Invalid user x from 192.0.2.2\n\n")
    for _ in range(2):
        events = jobs.ingest_mixed_formats(spark, log_paths=str(logs), output=out)
        assert sorted(r.format for r in events.collect()) == ["firewall", "iso", "syslog"]
        assert sorted(r.value for r in jobs.quarantined_lines(spark, out).collect()) == ["", "nothing known"]
    (logs / "auth.log").write_text("nothing known\n")
    with pytest.raises(ValueError):
        jobs.ingest_mixed_formats(spark, log_paths=str(logs / "auth.log"), output=out)
    assert jobs.quarantined_lines(spark, out).count() == 2


def test_events_and_quarantine_hold_every_line_once(spark, odd_dir, tmp_path):
    out = str(tmp_path / "events")
    events = jobs.ingest_mixed_formats(spark, odd_dir, output=out)
    lines = jobs.read_log_lines(spark, odd_dir)
    ids = events.select("line_id").union(jobs.quarantined_lines(spark, out).select("line_id"))
    assert ids.exceptAll(lines.select("line_id")).isEmpty() and lines.select("line_id").exceptAll(ids).isEmpty()
    classic = jobs.ingest_events_table(spark, odd_dir, year=2026)
    assert events.where("format = 'syslog'").select(*classic.columns).exceptAll(classic).isEmpty()


def test_storing_needs_no_sort_by_format(spark, tmp_path, monkeypatch):
    seen, write = [], DataFrameWriter.parquet

    def noted(self, *args, **options):
        seen.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    fm.ingest_mixed_formats(make_lines(spark, [ISO, BLOCK, "nothing known"]), str(tmp_path / "events"))
    # With a file open for each format, a task writes its rows as they come.
    assert seen == ["4"] and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
