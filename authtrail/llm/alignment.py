"""Align the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. Where a token of each ends at the
same byte, the text can be cut; between two neighbouring cuts lies a group of
tokens that belong together. Cuts are found by divide and conquer: find a
common end near the middle, then go on in both halves. A stretch without a
common end stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.llm.byte_tokenizer import ByteTokenizer
from authtrail.llm.piece_tokenizer import BYTE, PieceModel, TextEncoder
from authtrail.session import cut_lineage, ship_package

# Characters of text that are aligned at once; bounds a worker's memory, except for a single longer text.
BLOCK_CHARS = 500_000


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b``, both ascending, of the numbers that they share; both end with the same number.

    All stretches of one depth are halved together. A stretch is a range of places in ``a``.
    """
    low, high = np.zeros(1, np.int64), np.array([len(a)], np.int64)
    found_a, found_b = [], []
    while len(low):
        middle = (low + high) // 2
        place, other = _next_common(a, b, middle, high)
        hit = place < high
        found_a.append(place[hit])
        found_b.append(other[hit])
        # Nothing is shared from the middle up to the place found.
        low, high = np.concatenate([low, place[hit] + 1]), np.concatenate([middle, high[hit]])
        open_ = low < high
        low, high = low[open_], high[open_]
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


def _next_common(a: np.ndarray, b: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range of ``a``, the first place whose number is in ``b`` too, and its place there; ``stop`` if none is."""
    place, other = start.copy(), np.searchsorted(b, a[start])
    open_ = np.flatnonzero(b[other] != a[start])
    while len(open_):
        # Leap to the first number that isn't below the other side's next.
        place[open_] = np.minimum(np.searchsorted(a, b[other[open_]]), stop[open_])
        open_ = open_[place[open_] < stop[open_]]
        other[open_] = np.searchsorted(b, a[place[open_]])
        open_ = open_[b[other[open_]] != a[place[open_]]]
    return place, other


@dataclass(frozen=True)
class TokenizerPair:
    """Two vocabularies, and a number for every pair of tokens that can end at the same byte.

    Of two such tokens, one's bytes end with the other's. So a pair is known by its longer token and the length of
    the shorter one, and there are no more pairs than bytes in both vocabularies, however large the corpus is.
    """

    first: ByteTokenizer
    second: PieceModel

    @cached_property
    def first_lengths(self) -> np.ndarray:
        return np.fromiter(map(len, self.first.token_bytes), np.int64)

    @cached_property
    def second_lengths(self) -> np.ndarray:
        return np.fromiter(map(len, self.second.piece_bytes), np.int64)

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        ends = np.cumsum(np.concatenate([self.first_lengths, self.second_lengths]) + 1)
        starts = np.r_[0, ends[:-1]]
        # A piece for a single byte can have the same bytes as a normal piece; it takes the place of length 0.
        shape = np.where(np.array(self.second.kinds) == BYTE, 0, self.second_lengths)
        return starts[: len(self.first_lengths)], starts[len(self.first_lengths) :], shape, int(ends[-1])

    @property
    def pairs(self) -> int:
        return self._slots[3]

    def pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The numbers of pairs of ids."""
        first_starts, second_starts, shape, _ = self._slots
        shorter = self.first_lengths[first]
        return np.where(self.second_lengths[second] <= shorter, first_starts[first] + shape[second], second_starts[second] + shorter)

    @cached_property
    def second_of_pair(self) -> np.ndarray:
        """The second vocabulary's id in every pair, -1 for numbers that no pair has."""
        out = np.full(self.pairs, -1, np.int64)
        by_bytes = {b: i for i, (b, kind) in enumerate(zip(self.second.piece_bytes, self.second.kinds)) if kind != BYTE and b}
        single = {b: i for i, (b, kind) in enumerate(zip(self.second.piece_bytes, self.second.kinds)) if kind == BYTE}
        first_starts, second_starts, _, _ = self._slots
        for start, entry in zip(first_starts.tolist(), self.first.token_bytes):
            out[start] = single.get(entry[-1:], -1)
            for n in range(1, len(entry) + 1):
                out[start + n] = by_bytes.get(entry[-n:], -1)
        for i, (start, n) in enumerate(zip(second_starts.tolist(), self.second_lengths.tolist())):
            out[start + 1 : start + n] = i
        return out

    @cached_property
    def written(self) -> np.ndarray:
        """Decimal ids with what follows them, as rows of bytes with zeros at the end.

        First ids with a comma, then with a | (after a group's last), second ids with a comma, then with a ; likewise.
        """
        first, second = range(len(self.first_lengths)), range(len(self.second_lengths))
        texts = [f"{i}{mark}" for ids, marks in ((first, ",|"), (second, ",;")) for mark in marks for i in ids]
        width = max(map(len, texts))
        return np.array(texts, f"S{width}").view(np.uint8).reshape(-1, width)


@dataclass(frozen=True)
class Aligned:
    """The tokens of one text: ids on both sides, and for each group the place after its last token."""

    first: np.ndarray
    second: np.ndarray
    first_ends: np.ndarray
    second_ends: np.ndarray

    def groups(self) -> list[tuple[np.ndarray, np.ndarray]]:
        cuts = (np.split(self.first, self.first_ends[:-1]), np.split(self.second, self.second_ends[:-1]))
        return list(zip(*cuts)) if len(self.first_ends) else []

    def links(self, pair: TokenizerPair) -> np.ndarray:
        """The numbers of all pairs of tokens that end together."""
        return pair.pair(self.first[self.first_ends - 1], self.second[self.second_ends - 1])

    def written(self, pair: TokenizerPair) -> bytes:
        """The groups as text: ``a1,a2|b1;a3|b2,b3``."""
        if not len(self.first):
            return b""
        n, m = len(pair.first_lengths), len(pair.second_lengths)
        codes = np.empty(len(self.first) + len(self.second), np.int64)
        first, second = self.first.astype(np.int64), self.second.astype(np.int64) + 2 * n
        first[self.first_ends - 1] += n
        second[self.second_ends - 1] += m
        # Every token comes after all tokens of the groups before its own, a second one also after its group's first ones.
        before_first = np.repeat(np.r_[0, self.second_ends[:-1]], np.diff(self.first_ends, prepend=0))
        before_second = np.repeat(self.first_ends, np.diff(self.second_ends, prepend=0))
        codes[np.arange(len(first)) + before_first] = first
        codes[np.arange(len(second)) + before_second] = second
        rows = pair.written[codes]
        return rows[rows > 0].tobytes()[:-1]


def align_block(texts: list[str | None], pair: TokenizerPair, encoder: TextEncoder) -> list[Aligned]:
    """The aligned tokens of every text; none for a text that is empty or that a tokenizer changes."""
    nothing = np.zeros(0, np.int64)
    out = [Aligned(nothing, nothing, nothing, nothing)] * len(texts)
    encoded = encoder.encode(texts)
    usable, first, second = [], [], []
    for i, text in enumerate(texts):
        if text:
            covered = (" " + text).encode("utf-8", "surrogatepass")
            ids, pieces = pair.first.encode(" " + text, special=False), encoded[i][:-1]
            whole = b"".join(map(pair.second.piece_bytes.__getitem__, pieces.tolist())) == covered
            if whole and pair.first_lengths[ids].sum() == len(covered):
                usable.append(i)
                first.append(ids)
                second.append(pieces)
    if not usable:
        return out
    # The texts lie one after the other, so the end of each is a cut.
    all_first, all_second = np.concatenate(first), np.concatenate(second)
    at_first, at_second = common_ends(np.cumsum(pair.first_lengths[all_first]), np.cumsum(pair.second_lengths[all_second]))
    first_from, second_from = np.cumsum([0, *map(len, first)]), np.cumsum([0, *map(len, second)])
    cuts = np.searchsorted(at_first, first_from)
    for k, i in enumerate(usable):
        own = slice(cuts[k], cuts[k + 1])
        out[i] = Aligned(first[k], second[k], at_first[own] + 1 - first_from[k], at_second[own] + 1 - second_from[k])
    return out


def blocks(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about BLOCK_CHARS characters."""
    block: list[str | None] = []
    size = 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def align_tokens(
    documents: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id", text_col: str = "text", with_groups: bool = False
) -> DataFrame:
    """The tokens of both vocabularies aligned in every whole text, with how usual each link is in all texts.

    ``first_path`` names a byte-level BPE file, which gets a space in front of the text, ``second_path`` a SentencePiece
    model, which adds one itself. A link is a pair of tokens that end at the same byte; its count is how often its
    two ids are linked in all documents. Returns the id and

    - n_a, n_b, n_groups, n_links: numbers of tokens, groups and links;
    - n_best: links whose count is the highest that their second id has; count_sum: the sum of the links' counts;
    - groups_sha256: digest of the ids by group, ``a1,a2|b1;a3|b2,b3``; empty without tokens;
    - with ``with_groups``: the groups themselves, as arrays of ids.

    Null and empty texts, and those whose tokens don't give back the text, have no tokens: zeros. Repeated rows stay
    repeated and count each time. An empty table gives an empty one.

    Every text is encoded once; its links are stored as numbers, counted in tasks and looked up again. What goes through
    the driver are the counts, at most one for each byte of the vocabularies.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(TokenizerPair(ByteTokenizer.load(first_path), PieceModel.load(second_path)))
    columns = "n_a BIGINT, n_b BIGINT, n_groups BIGINT, groups_sha256 STRING, links BINARY"
    columns += ", groups ARRAY<STRUCT<a: ARRAY<INT>, b: ARRAY<INT>>>" if with_groups else ""

    @F.pandas_udf(columns)
    def aligned(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pair = shared.value
        encoder = TextEncoder(pair.second)
        for texts in parts:
            rows = []
            for block in blocks(texts):
                for found in align_block(block, pair, encoder):
                    written = found.written(pair)
                    digest = sha256(written).hexdigest() if written else ""
                    links = found.links(pair).astype(np.int32).tobytes()
                    row = (len(found.first), len(found.second), len(found.first_ends), digest, links)
                    rows.append((*row, [{"a": a, "b": b} for a, b in found.groups()]) if with_groups else row)
            names = ["n_a", "n_b", "n_groups", "groups_sha256", "links", "groups"]
            yield pd.DataFrame(rows, columns=names[: 6 if with_groups else 5])

    stored = cut_lineage(documents.select(F.col(id_col), aligned(F.col(text_col)).alias("t")).select(id_col, "t.*"), "aligned-tokens")

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shared.value.pairs, np.int64)
        for part in parts:
            for links in part["links"]:
                np.add.at(total, np.frombuffer(links, np.int32), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"pair": used, "n": total[used]})

    found = stored.select("links").mapInPandas(counted, "pair BIGINT, n BIGINT").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pair = shared.value
    counts = np.zeros(pair.pairs, np.int64)
    counts[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    highest = np.zeros(len(pair.second_lengths), np.int64)
    used = np.flatnonzero(counts)
    np.maximum.at(highest, pair.second_of_pair[used], counts[used])
    best = np.zeros(pair.pairs, bool)
    best[used] = counts[used] == highest[pair.second_of_pair[used]]
    tables = spark.sparkContext.broadcast((counts, best))

    @F.pandas_udf("n_links BIGINT, n_best BIGINT, count_sum BIGINT")
    def looked_up(column: pd.Series) -> pd.DataFrame:
        counts, best = tables.value
        own = [np.frombuffer(links, np.int32) for links in column]
        return pd.DataFrame([(len(k), int(best[k].sum()), int(counts[k].sum())) for k in own], columns=["n_links", "n_best", "count_sum"])

    result = stored.withColumn("l", looked_up("links"))
    wanted = ["n_a", "n_b", "n_groups", "l.n_links", "l.n_best", "l.count_sum", "groups_sha256"]
    return result.select(id_col, *wanted, *(["groups"] if with_groups else []))
