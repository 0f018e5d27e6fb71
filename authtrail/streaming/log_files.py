"""A streaming source that follows live text logs as they grow and are rotated.

Spark's own file stream takes every file once and never looks at it again, so
lines appended later are lost. This source keeps a byte position for each file.
A file is known by its inode and its first line, not by its name, so it stays
the same file when it is renamed, and a new or truncated one of the same name
or inode is not mistaken for it.

The folder must be one that the driver and all executors see under the same path.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from authtrail.config import DEFAULT
from authtrail.plans.ingest import events
from authtrail.session import prepare
from authtrail.streaming.jobs import _trigger

# What rotation appends to a log's name, such as ".1" or "-20260308".
ROTATED = r"[-.][0-9]+$"
COMPRESSED = (".gz", ".bz2", ".xz", ".zst")
# Bytes of a file that one task reads, about.
RANGE = 16 * 2**20
BLOCK = 2**16
LINE_ENDS = re.compile(rb"[\r\n]")
LINE = re.compile(rb"[^\r\n]+")
SCHEMA = "log STRING, file STRING, position BIGINT, value STRING"


@dataclass
class LogRange(InputPartition):
    """The lines that begin in bytes ``start`` to ``stop`` of a file, of which ``first`` to ``last`` belong to the batch."""

    folder: str
    path: str
    key: str
    log: str
    start: int
    stop: int
    first: int
    last: int


def log_files(folder: str) -> Iterator[str]:
    """Plain files below ``folder``; compressed ones are copies of logs that were read before."""
    for top, _, names in os.walk(folder):
        for name in names:
            if not name.endswith(COMPRESSED):
                yield os.path.join(top, name)


def first_line(file) -> bytes | None:
    """The first line with a character in it, if it has ended; else None."""
    file.seek(0)
    text = b""
    while block := file.read(BLOCK):
        text = (text + block).lstrip(b"\r\n")
        if end := LINE_ENDS.search(text):
            return text[: end.start()]
    return None


def last_line_end(file, size: int) -> int:
    """The position after the last line end in the first ``size`` bytes; 0 without any."""
    stop = size
    while stop:
        start = max(stop - BLOCK, 0)
        file.seek(start)
        block = file.read(stop - start)
        end = max(block.rfind(b"\n"), block.rfind(b"\r"))
        if end >= 0:
            return start + end + 1
        stop = start
    return 0


def identity(file, whole: bool) -> str | None:
    """What a file is known by; None while a live file has no finished line."""
    line = first_line(file)
    if line is None and whole:
        file.seek(0)
        line = file.read().strip(b"\r\n")
    return f"{os.fstat(file.fileno()).st_ino}-{crc32(line)}" if line else None


class LogFolderReader(DataSourceStreamReader):
    def __init__(self, folder: str, rotated: str, range_bytes: int):
        self.folder, self.rotated, self.range_bytes = folder, re.compile(rotated), range_bytes

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """For every file: its path, its log's name and the end of what can be read.

        A live file is read up to its last finished line; a renamed one gets no more, so it is read to its end.
        """
        found = {}
        for path in log_files(self.folder):
            name = self.rotated.sub("", path)
            try:
                with open(path, "rb") as file:
                    size = os.fstat(file.fileno()).st_size
                    key = identity(file, whole=name != path)
                    end = size if name != path else last_line_end(file, size)
            except FileNotFoundError:
                continue  # renamed since it was listed; the next batch finds it
            if key:
                found[key] = {"path": path, "log": os.path.relpath(name, self.folder), "end": end}
        return found

    def partitions(self, start: dict, end: dict) -> list[LogRange]:
        ranges = []
        for key, file in end.items():
            first, last = start.get(key, {}).get("end", 0), file["end"]
            for at in range(first, last, self.range_bytes):
                stop = min(at + self.range_bytes, last)
                ranges.append(LogRange(self.folder, file["path"], key, file["log"], at, stop, first, last))
        return ranges

    def read(self, part: LogRange) -> Iterator[pa.RecordBatch]:
        with _open(part) as file:
            # The byte before tells whether a line begins at the start.
            begin = max(part.start - 1, part.first)
            file.seek(begin)
            text = file.read(part.stop - begin)
            while begin + len(text) < part.last and not LINE_ENDS.search(text, part.stop - begin - 1):
                text += file.read(min(BLOCK, part.last - begin - len(text)))
        lines = [m for m in LINE.finditer(text) if part.start <= begin + m.start() < part.stop]
        if lines and begin < part.start and lines[0].start() == 1 and not LINE_ENDS.match(text):
            lines = lines[1:]
        columns = [
            [part.log] * len(lines),
            [part.key] * len(lines),
            [begin + m.start() for m in lines],
            [m[0].decode("utf-8", "replace") for m in lines],
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], ["log", "file", "position", "value"])


_TYPES = (pa.string(), pa.string(), pa.int64(), pa.string())


def _open(part: LogRange):
    """The file of a range, wherever it has been renamed to since the batch was planned."""
    for path in (part.path, *log_files(part.folder)):
        try:
            file = open(path, "rb")
        except FileNotFoundError:
            continue
        if f"{os.fstat(file.fileno()).st_ino}-" == part.key[: part.key.index("-") + 1] and identity(file, whole=True) == part.key:
            return file
        file.close()
    raise FileNotFoundError(f"{part.path} is gone, and its lines from byte {part.start} on were not read")


class LogFolder(DataSource):
    """Format ``log_folder``: the lines of all logs below ``path``, blank lines left out.

    Columns: log (path without what rotation adds), file (what it is known by), position (the line's first byte) and
    value. Lines end at a line feed, a carriage return or both. Option ``rotated`` is the pattern of what rotation appends to names.
    """

    @classmethod
    def name(cls) -> str:
        return "log_folder"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> LogFolderReader:
        return LogFolderReader(self.options["path"], self.options.get("rotated", ROTATED), int(self.options.get("range_bytes", RANGE)))


def start_live_log_ingest(
    spark: SparkSession,
    folder: str,
    sink: str,
    checkpoint: str,
    year: int = DEFAULT.year,
    available_now: bool = False,
    interval: str | None = None,
    **options: str | int,
) -> StreamingQuery:
    """Append the event of every parsed line below ``folder`` to the Parquet table ``sink``, with its log.

    Positions are part of the checkpoint, so a query that is started again goes on where it stopped. Lines that don't
    parse give nothing. Further options go to the source.
    """
    prepare(spark)
    spark.dataSource.register(LogFolder)
    lines = spark.readStream.format("log_folder").options(**options).load(folder)
    found = events(lines.withColumnRenamed("position", "line_id"), year, keep=("log",)).drop("line_id")
    writer = found.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(sink)
