"""Following live text logs: growth, rotation, truncation and restarts lose no line and repeat none."""

from __future__ import annotations

import os

import pytest

from authtrail import streaming as st
from authtrail.streaming.log_files import LogFolderReader, ROTATED, start_live_log_ingest
from log_lines import header


def line(number: int) -> str:
    return header(time=f"10:{number // 60:02d}:{number % 60:02d}") + f"Invalid user u{number} from 192.0.2.1"


def lines_between(reader: LogFolderReader, start: dict, end: dict) -> list[tuple[str, str]]:
    rows = [row for part in reader.partitions(start, end) for batch in reader.read(part) for row in batch.to_pylist()]
    return [(row["log"], row["value"]) for row in rows]


def test_stream_over_growth_rotation_and_restarts(spark, tmp_path):
    logs, sink, checkpoint = tmp_path / "logs" / "gw", str(tmp_path / "events"), str(tmp_path / "checkpoint")
    logs.mkdir(parents=True)
    live = logs / "auth.log"

    def follow() -> list[str]:
        st.run_to_end(start_live_log_ingest(spark, str(tmp_path / "logs"), sink, checkpoint, available_now=True))
        rows = spark.read.parquet(sink).collect()
        assert {r.log for r in rows} <= {"gw/auth.log"}
        return sorted(r.message.split()[2] for r in rows)

    live.write_text(f"{line(1)}\n{line(2)}\r\n\nnot a syslog line\n{line(3)}"[:-5])
    assert follow() == ["u1", "u2"]
    with live.open("a") as f:
        f.write(line(3)[-5:] + "\n" + line(4))
    assert follow() == ["u1", "u2", "u3"]
    # Renamed in mid-line, with a new live file and one that was rotated twice before the restart.
    live.rename(logs / "auth.log.1")
    live.write_text(line(5) + "\n")
    live.rename(logs / "auth.log-20260510")
    live.write_text(line(6) + "\r")
    assert follow() == [f"u{i}" for i in range(1, 7)]
    assert follow() == [f"u{i}" for i in range(1, 7)]


def test_ranges_hold_every_line_once(tmp_path):
    text = b"\n\r\nfirst\rsecond\r\n\n\nthird line\n" + b"x" * 50 + b"\n" + "é\r\nlast\n".encode() + b"open"
    (tmp_path / "a.log").write_bytes(text)
    expected = ["first", "second", "third line", "x" * 50, "é", "last"]
    for size in range(1, len(text) + 2):
        reader = LogFolderReader(str(tmp_path), ROTATED, size)
        end = reader.latestOffset()
        assert [v for _, v in lines_between(reader, {}, end)] == expected
    (tmp_path / "a.log").rename(tmp_path / "a.log.7")
    assert [v for _, v in lines_between(reader, end, reader.latestOffset())] == ["open"]


def test_planned_batches_survive_renames_and_new_files_of_the_same_name(tmp_path):
    reader = LogFolderReader(str(tmp_path), ROTATED, 10)
    live = tmp_path / "a.log"
    live.write_text("one\ntwo\n")
    end = reader.latestOffset()
    live.rename(tmp_path / "a.log.1")
    live.write_text("other\n")
    assert lines_between(reader, {}, end) == [("a.log", "one"), ("a.log", "two")]
    assert lines_between(reader, end, reader.latestOffset()) == [("a.log", "other")]
    # Emptied and written anew under the same inode.
    before = reader.latestOffset()
    os.truncate(live, 0)
    with live.open("a") as f:
        f.write("fresh\n")
    assert lines_between(reader, before, reader.latestOffset()) == [("a.log", "fresh")]
    (tmp_path / "a.log.1").unlink()
    with pytest.raises(FileNotFoundError):
        lines_between(reader, {}, end)
