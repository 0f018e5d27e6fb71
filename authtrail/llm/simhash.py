"""SimHash fingerprints of documents, and all fingerprints near a given one.

Every run of three words is hashed, and its hash votes on each bit of the
fingerprint with a weight that grows with how often the run occurs. Alike texts
differ in few bits. To find all fingerprints within a radius, fingerprints are
cut into blocks. The bits in which two differ are spread over the blocks, so in
some block they differ in no more than its share; looking up every block with up
to that many bits flipped finds each pair by equality.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.llm.near_duplicates import PERCENT, SHINGLE_WORDS
from authtrail.llm.words import mix, shingle_hashes, split_words
from authtrail.session import cut_lineage, ship_package

TERM_WORDS = 3
BITS = 128
# Blocks by which fingerprints are looked up; each lies in one half.
BLOCKS = 8
_BLOCK_BITS = BITS // BLOCKS
# Terms whose votes are counted at once.
_CHUNK = 1 << 15


def radius_of(similarity: float, shingle_words: int) -> int:
    """The bits within which nearly all texts lie whose shingle sets have at least this Jaccard similarity.

    A changed word breaks ``shingle_words`` shingles but only TERM_WORDS terms.
    The share of terms left is the cosine, whose angle gives the expected number
    of different bits; two standard deviations more leave out about one pair in
    fifty at the similarity itself, and fewer above it.
    """
    broken = 1 - 2 * similarity / (1 + similarity)
    share = math.acos(1 - broken * TERM_WORDS / shingle_words) / math.pi
    return math.ceil(BITS * share + 2 * math.sqrt(BITS * share * (1 - share)))


# Near duplicates are texts whose sets of five-word shingles have a similarity of 0.8.
NEAR = radius_of(PERCENT / 100, SHINGLE_WORDS)


def fingerprint_of(text: str | None) -> tuple[int, int]:
    """The two 64-bit halves of a text's fingerprint, as signed numbers; zeros without words."""
    terms, times = np.unique(shingle_hashes(split_words(text), TERM_WORDS), return_counts=True)
    votes = np.zeros(BITS, np.float64)
    weights = (1 + np.log(times)).astype(np.float32)
    for start in range(0, len(terms), _CHUNK):
        some = terms[start : start + _CHUNK]
        bits = np.unpackbits(np.stack([some, mix(some)], axis=1).view(np.uint8), axis=1)
        weight = weights[start : start + _CHUNK]
        votes += 2.0 * (weight @ bits.astype(np.float32)) - weight.sum()
    high, low = np.packbits(votes > 0).view(">i8")
    return int(high), int(low)


def fingerprint(text: Column) -> Column:
    """A struct (high, low) with the 128-bit fingerprint of each whole text; equal texts have equal ones."""

    @F.pandas_udf("high BIGINT, low BIGINT")
    def computed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([fingerprint_of(t) for t in texts], columns=["high", "low"], dtype="int64")

    return computed(text)


def as_hex(mark: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(mark[half]), 16, "0") for half in ("high", "low")]))


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(a["high"].bitwiseXOR(b["high"])) + F.bit_count(a["low"].bitwiseXOR(b["low"]))


def likeness(a: Column, b: Column) -> Column:
    """The cosine of the texts' term vectors that two fingerprints suggest: 1 if equal, 0 for half the bits or more."""
    cosine = F.cos(distance(a, b) * F.lit(np.pi / BITS))
    return F.when(cosine < 0, 0.0).otherwise(cosine)


def _blocks(mark: Column) -> list[Column]:
    """The blocks of a fingerprint, as numbers."""
    return [
        F.shiftrightunsigned(mark[half], shift).bitwiseAND(F.lit(2**_BLOCK_BITS - 1)).cast("int")
        for half in ("high", "low")
        for shift in range(0, BITS // 2, _BLOCK_BITS)
    ]


def _flips(bits: int) -> list[int]:
    """All block values with at most so many bits set; none for a negative number."""
    return [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(_BLOCK_BITS), n)]


def count_near(marks: DataFrame, queries: DataFrame, radius: int = NEAR) -> DataFrame:
    """For every different query fingerprint the number of rows of ``marks`` within ``radius`` bits.

    Both tables have a column ``mark`` of fingerprints. Returns mark and near;
    rows equal to the query count too. Equal fingerprints are compared once,
    whatever their number.
    """
    # Fingerprints that differ in more bits than its share in every block differ in more than the radius.
    shares = [(radius + 1 + i) // BLOCKS - 1 for i in range(BLOCKS)]
    flips = marks.sparkSession.createDataFrame([(i, f) for i, n in enumerate(shares) for f in _flips(n)], "block INT, flip INT")
    index = marks.where("mark is not null").groupBy("mark").agg(F.count(F.lit(1)).alias("rows"))
    index = index.select("mark", "rows", F.posexplode(F.array(*_blocks(F.col("mark")))).alias("block", "value"))
    asked = queries.where("mark is not null").select(F.col("mark").alias("query")).distinct()
    asked = asked.select("query", F.posexplode(F.array(*_blocks(F.col("query")))).alias("block", "own")).join(F.broadcast(flips), "block")
    asked = asked.select("query", F.col("block").alias("asked_block"), F.col("own").bitwiseXOR(F.col("flip")).alias("asked_value"))
    # A pair can meet in several blocks and counts in the first of them.
    pairs = zip(shares, _blocks(F.col("query")), _blocks(F.col("mark")))
    first = F.coalesce(*[F.when(F.bit_count(a.bitwiseXOR(b)) <= n, i) for i, (n, a, b) in enumerate(pairs)])
    near = asked.join(
        index,
        (F.col("asked_block") == F.col("block"))
        & (F.col("asked_value") == F.col("value"))
        & (distance(F.col("query"), F.col("mark")) <= radius)
        & (first == F.col("block")),
    )
    return near.groupBy(F.col("query").alias("mark")).agg(F.sum("rows").alias("near"))


def compare_versions(texts: DataFrame, id_col: str = "doc_id", radius: int = NEAR) -> DataFrame:
    """Fingerprint documents and an edited version of each, and say how alike they are.

    ``texts`` has the id, text, edited_text and next_id, the document to compare with besides.
    Returns the id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness, 0 to 1), and near_documents: for every
    id divisible by 20 the other documents within ``radius`` bits, else null.

    A null text counts as empty. near_next is null if there is no next document.
    """
    ship_package(texts.sparkSession)
    edited = F.coalesce("edited_text", F.lit(""))
    marked = texts.select(
        F.col(id_col).alias("id"),
        "next_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("mark"),
        fingerprint(F.col("edited_text")).alias("edited_mark"),
    )
    marked = cut_lineage(marked, "fingerprints")
    following = marked.groupBy(F.col("id").alias("next_id")).agg(F.min("mark").alias("next_mark"))
    asked = marked.where("id % 20 = 0")
    near = count_near(marked.select("mark"), asked.select("mark"), radius)
    counted = asked.select("id", "mark").join(near, "mark").groupBy("id").agg((F.max("near") - 1).alias("near_documents"))
    return (
        marked.join(following, "next_id", "left")
        .join(counted, "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_chars",
            "edited_sha256",
            as_hex(F.col("mark")).alias("fingerprint"),
            as_hex(F.col("edited_mark")).alias("edited_fingerprint"),
            likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
            likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
            "near_documents",
        )
    )
