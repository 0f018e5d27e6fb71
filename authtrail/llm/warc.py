"""Write web pages to WARC archives and read archives of any size in pieces.

Reading splits files wherever Spark likes. A task finds every place in its
piece that looks like the start of a record and works out where the record
after it would start. Following these links from the start of a file reaches
the true records only; text in a payload that merely looks like a record is
never linked to. Inside a piece the links are followed at once, so that only
one jump per piece is left, and those are followed by doubling.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha1

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authtrail.session import cut_lineage, ship_package, work_path

MAGIC = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
# Equal payloads from this many bytes on are stored once.
REVISIT_FROM = 1_000
# Lists of revisits up to this many rows are sent to every task; with longer ones the pages are shuffled.
BROADCAST_REVISITS = 200_000
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> None:
    """Write a record per page into archive files under ``path``, a new folder.

    Of pages with equal payloads of at least REVISIT_FROM bytes, the one with
    the largest id is stored in full as a response; the others become revisits
    that refer to it and hold only the response's header. A null payload counts as empty.

    - Ids are written as record ids. Rows that repeat the largest id with the same payload are all responses.
    - A page without an id refers to an equal one that has an id; if none has, all are responses.
    - A null id or URL is written as an empty field, line breaks in a URL as ``%0D`` and ``%0A``.
    - An empty table gives an archive folder without records.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    records = pages.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
        F.replace(F.replace(F.coalesce(F.col(url_col), F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("digest"),
        F.octet_length(payload).alias("bytes"),
        F.col(id_col).alias("number"),
    )
    repeated = (
        records.where(F.col("bytes") >= REVISIT_FROM)
        .groupBy("digest")
        .agg(F.max("number").alias("first_number"), F.count(F.lit(1)).alias("times"))
        .where("times > 1 and first_number is not null")
        .select("digest", "first_number")
    )
    # Only ids and digests are matched by digest, so a payload that many pages share moves no texts.
    revisits = (
        records.where(F.col("bytes") >= REVISIT_FROM)
        .select("number", "digest")
        .join(repeated, "digest")
        .where("number is null or number < first_number")
        .groupBy("number", "digest")
        .agg(F.max("first_number").cast("string").alias("refers_to"))
        .toDF("of_number", "of_digest", "refers_to")
    )
    revisits = cut_lineage(revisits, "revisits")
    if revisits.limit(BROADCAST_REVISITS + 1).count() <= BROADCAST_REVISITS:
        # Payloads then stay where they were read.
        revisits = F.broadcast(revisits)
    same = F.col("number").eqNullSafe(F.col("of_number")) & (F.col("digest") == F.col("of_digest"))
    known = records.join(revisits, same, "left")
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n")
    )
    header = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "),
        F.when(is_revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.col("id"),
        F.lit(">\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: "),
        F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(
            is_revisit,
            F.concat(F.lit(f"\r\nWARC-Profile: {_IDENTICAL}\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">")),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.length(http) + F.when(is_revisit, 0).otherwise(F.col("bytes")),
        F.lit("\r\n\r\n"),
    )
    record = F.concat(header, http, F.when(is_revisit, "").otherwise(F.col("payload")))
    known.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


_SEGMENTS = (
    "file STRING, piece BIGINT, start BIGINT, following BIGINT, leaves_at BIGINT, piece_bytes BIGINT, whole BOOLEAN, "
    "record_type STRING, record_id STRING, url STRING, refers_to STRING, payload_bytes BIGINT, payload_digest STRING"
)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at everything that looks like the start of a record, with file and piece."""
    text = spark.read.option("lineSep", MAGIC).text(path)
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.col("value").cast("binary").alias("content"),
    )


def _fields(header: bytes) -> dict[bytes, bytes]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in header.split(b"\r\n"))}


def _described(content: bytes) -> tuple[int, bool, list]:
    """Length the record at the head of a segment claims (0: no record), whether all of it is here, and its columns."""
    header, found, block = content.partition(b"\r\n\r\n")
    fields = _fields(header)
    length = fields.get(b"content-length", b"")
    if not (found and length.isdigit() and b"warc-type" in fields):
        return 0, True, [None] * 6
    size = int(length)
    whole = len(block) >= size
    name = lambda key: fields[key].decode("utf-8", "replace").removeprefix("<urn:page:").removesuffix(">") if key in fields else None
    kind = name(b"warc-type")
    http, _, payload = block[:size].partition(b"\r\n\r\n")
    if kind == "revisit":
        full = _fields(http).get(b"content-length", b"0")
        payload_bytes, digest = int(full), (name(b"warc-payload-digest") or "").removeprefix("sha1:")
    else:
        payload_bytes, digest = len(payload), sha1(payload).hexdigest()
    columns = [kind, name(b"warc-record-id"), name(b"warc-target-uri"), name(b"warc-refers-to"), payload_bytes, digest]
    return len(header) + 4 + size + len(RECORD_END), whole, columns


def _scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Candidate records of each piece, with offsets relative to the piece's first segment."""
    key, at, rows = None, 0, []
    for part in parts:
        for file, piece, content in zip(part["file"], part["piece"], part["content"]):
            if key != (file, piece):
                if rows:
                    yield _linked(rows, at)
                key, at, rows = (file, piece), 0, []
            length, whole, columns = _described(content)
            # A segment begins after its magic, which the segment before it ends with.
            rows.append([file, piece, at, at + length + len(MAGIC) if length else None, None, None, whole, *columns])
            at += len(content) + len(MAGIC)
    if rows:
        yield _linked(rows, at)


def _linked(rows: list[list], total: int) -> pd.DataFrame:
    """Fill in where the chain that starts at each candidate leaves the piece."""
    leaves: dict[int, int | None] = {}
    for row in reversed(rows):
        following = row[3]
        # A link to a place in the piece where no record starts is a dead end.
        row[4] = leaves[row[2]] = following if following is None or following >= total else leaves.get(following)
        row[5] = total
    names = [c.split()[0] for c in _SEGMENTS.split(", ")]
    table = pd.DataFrame(rows, columns=names)
    return table.astype({n: "Int64" for n in ("following", "leaves_at", "payload_bytes")})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``.

    Columns: record_id, url, record_type, refers_to, payload_bytes and
    payload_digest, both of the full payload also for revisits. Text inside
    payloads that looks like a record gives no row; a record cut off by the end
    of its file is left out, and so is what follows bytes that are no record.
    """
    ship_package(spark)
    found = cut_lineage(_segments(spark, path).mapInPandas(_scan, _SEGMENTS), "archive-records")
    # Offsets in the file: a piece starts where the pieces before it end. One row per piece.
    pieces = found.groupBy("file", "piece").agg(F.max("piece_bytes").alias("size"))
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("file", "piece", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    placed = found.join(offsets, ["file", "piece"])
    entries = _reached_entries(placed)
    # Inside a piece the chain is followed from the one place where it is entered.
    steps = placed.select("file", "piece", "start", "following", "offset").where("following is not null")
    entered = steps.join(entries, ["file", "piece"])
    true_records = entered.groupBy("file", "piece").applyInPandas(_follow, "file STRING, piece BIGINT, start BIGINT")
    records = found.join(true_records, ["file", "piece", "start"])
    columns = ["record_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    whole = records.where("whole").select(*columns)
    broken = records.where("not whole")
    if broken.isEmpty():
        return whole
    return whole.unionByName(_joined_up(spark, path, broken, offsets).select(*columns))


def _reached_entries(placed: DataFrame) -> DataFrame:
    """Where the chain from the start of each file enters its pieces: file, piece, entry (relative)."""
    # The first segment of a file is what stands before the first magic: nothing, in a sound archive.
    origin = len(MAGIC)
    jumps = placed.where("leaves_at is not null").select(
        "file", (F.col("offset") + F.col("start")).alias("at"), (F.col("offset") + F.col("leaves_at")).alias("to")
    )
    reached = placed.select("file").distinct().withColumn("at", F.lit(origin).cast("long"))
    # Only places that some piece's chain leads to can be entered.
    entered = jumps.select("file", F.col("to").alias("at")).union(reached).distinct()
    jumps = cut_lineage(jumps.join(entered, ["file", "at"]), "archive-jumps")
    count = reached.count()
    while True:
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))
        reached = cut_lineage(reached.union(further).distinct(), "archive-entries")
        now = reached.count()
        if now == count:
            break
        count = now
        # Every jump now spans twice as many pieces.
        second = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("then"))
        jumps = cut_lineage(jumps.join(second, ["file", "to"]).select("file", "at", F.col("then").alias("to")), "archive-jumps")
    starts = placed.select("file", "piece", "start", (F.col("offset") + F.col("start")).alias("at"))
    return starts.join(reached, ["file", "at"]).select("file", "piece", F.col("start").alias("entry"))


def _follow(piece: pd.DataFrame) -> pd.DataFrame:
    following = dict(zip(piece["start"], piece["following"]))
    at, seen = piece["entry"].iloc[0], []
    while at in following:
        seen.append(at)
        at = following[at]
    return pd.DataFrame({"file": piece["file"].iloc[0], "piece": piece["piece"].iloc[0], "start": np.array(seen, np.int64)})


def _joined_up(spark: SparkSession, path: str, broken: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records whose payload holds text that looks like a record, put together from their segments."""
    wanted = broken.join(offsets, ["file", "piece"]).select(
        "file", (F.col("offset") + F.col("start")).alias("begin"), (F.col("offset") + F.col("following")).alias("end")
    )
    segments = (
        _segments(spark, path)
        .mapInPandas(_positions, "file STRING, piece BIGINT, start BIGINT, content BINARY")
        .join(offsets, ["file", "piece"])
        .withColumn("at", F.col("offset") + F.col("start"))
    )
    mine = segments.join(wanted, "file").where("at >= begin and at < end")
    names = ["record_type", "record_id", "url", "refers_to", "payload_bytes", "payload_digest"]

    def whole(record: pd.DataFrame) -> pd.DataFrame:
        content = MAGIC.encode().join(record.sort_values("at")["content"])
        length, complete, columns = _described(content)
        return pd.DataFrame([columns] if complete else [], columns=names)

    schema = "record_type STRING, record_id STRING, url STRING, refers_to STRING, payload_bytes BIGINT, payload_digest STRING"
    return mine.groupBy("file", "begin").applyInPandas(whole, schema)


def _positions(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every segment with its offset relative to the first of its piece."""
    key, at = None, 0
    for part in parts:
        starts = []
        for file, piece, content in zip(part["file"], part["piece"], part["content"]):
            if key != (file, piece):
                key, at = (file, piece), 0
            starts.append(at)
            at += len(content) + len(MAGIC)
        yield part.assign(start=starts)


def store_and_read_back(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write pages to archives (in a new folder of the shared work space, if none is given) and read them back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    spark = pages.sparkSession
    path = path or work_path(spark, "archives")
    write_archives(pages, path)
    return read_archives(spark, path).select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr("try_cast(refers_to as bigint)").alias("refers_to"),
    )
