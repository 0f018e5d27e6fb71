"""Pack tokenized documents into as few training sequences of a fixed length as possible."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.llm.bin_completion import Plan, pack
from authtrail.llm.byte_tokenizer import ByteTokenizer
from authtrail.session import cut_lineage, ship_package

# More than the pieces of one length that a corpus can have.
RANKS = 2**48


def cut(ids: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Pieces of ``capacity`` tokens; the first holds what is left over."""
    first = (len(ids) - 1) % capacity + 1
    return np.split(ids, range(first, len(ids), capacity))


def place_table(plan: Plan) -> pd.DataFrame:
    """Which pieces go where: one row per run of equally long pieces that fill the same place in consecutive sequences.

    ``key`` is length * RANKS plus the rank, among pieces of that length, of the run's first piece. A sequence gets
    ``each`` pieces of the run, the first at ``offset``.
    """
    rows, taken, sequence = [], {}, 0
    for filling, times in plan.fillings:
        offset = 0
        for length, each in filling:
            start = taken.get(length, 0)
            rows.append((length * RANKS + start, sequence, each, offset))
            taken[length] = start + each * times
            offset += length * each
        sequence += times
    return pd.DataFrame(rows, columns=["key", "sequence", "each", "offset"], dtype="int64").sort_values("key", ignore_index=True)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Every document's tokens, and the sequence of at most ``capacity`` tokens that each piece of them lies in.

    A document's tokens are its ids in the byte-level BPE file at ``tokenizer_path`` and then ``end_id``. Strings of
    special tokens become those tokens. Only documents longer than ``capacity`` are cut. Returns one row per piece:

    - the document's id; piece, from 0; start, the document's tokens before the piece; length;
    - ids_crc32, over the ids as little-endian 32-bit numbers; with ``with_ids`` also the ids;
    - sequence_id, from 0, and offset, the tokens before the piece in its sequence, where pieces lie without gaps.

    A null text is packed like an empty one: its end id. Repeated rows and ids are packed each. An empty table gives
    an empty one.

    The search for a packing needs only the number of pieces of each length, which is what the driver gets. Tasks
    number their pieces by length, and sums over tasks turn that into ranks in the whole corpus, so pieces that
    are all equally long need no common task.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ByteTokenizer.load(tokenizer_path))
    id_type = documents.schema[id_col].dataType.simpleString()
    columns = f"id {id_type}, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, task INT, place BIGINT"
    columns += ", ids ARRAY<INT>" if with_ids else ""

    def tokenized(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for part in parts:
            rows = []
            for doc, text in zip(part["id"], part["text"]):
                start = 0
                ids = np.append(shared.value.encode(text, special=True) if text else [], end_id).astype("<u4")
                for number, piece in enumerate(cut(ids, capacity)):
                    n = len(piece)
                    row = (doc, number, start, n, crc32(piece.tobytes()), task, seen[n])
                    rows.append((*row, piece.astype(np.int32)) if with_ids else row)
                    seen[n] += 1
                    start += n
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])

    pieces = cut_lineage(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(tokenized, columns), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    found = by_task.groupBy("length").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(capacity + 1, np.int64)
    counts[found["length"]] = found["n"]
    places = spark.sparkContext.broadcast(place_table(pack(counts, capacity)))

    @F.pandas_udf("sequence_id BIGINT, offset BIGINT")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = places.value
        key = length.to_numpy() * RANKS + rank.to_numpy()
        run = table.iloc[np.searchsorted(table["key"], key, side="right") - 1].reset_index(drop=True)
        inside = key - run["key"]
        return pd.DataFrame({"sequence_id": run["sequence"] + inside // run["each"], "offset": run["offset"] + inside % run["each"] * length})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("at", placed("length", F.col("before") + F.col("place")))
    wanted = ["piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"]
    return ranked.select(F.col("id").alias(id_col), *wanted, *(["ids"] if with_ids else []))
