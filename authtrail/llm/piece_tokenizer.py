"""Encode and decode texts with a SentencePiece BPE model, many words at once.

A text is cut into units no merge can cross. The units of a whole block of
texts lie in flat arrays; in every round each unit merges its pair of best
rank, at all places where that equals merging one pair after the other, and
the arrays are compacted until no pair is left. Ids are those the
sentencepiece library gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.session import ship_package

SPACE = "▁"
NONE = np.int64(2**62)
NORMAL, BYTE = 1, 6
# A run of spaces with the characters after it, or a line break.
_UNITS = re.compile(r" *[^ \n]+| +|\n")
# Encoded units that a worker process remembers before it starts anew (about 200 bytes each).
REMEMBERED = 300_000
# Texts whose units are looked up at once, and new units that are merged at once; both bound a worker's memory.
BLOCK = 200
NEW_UNITS = 20_000


# Size of the table of pair hashes.
HASHES = 2**22


def _pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * 0x9E3779B1 ^ right * 0x2545F491) >> 7 & (HASHES - 1)


@dataclass(frozen=True)
class PieceModel:
    """What encoding and decoding need of a model file."""

    pieces: list[str]
    kinds: list[int]
    scores: list[float]
    end_id: int

    @staticmethod
    def load(path: str) -> PieceModel:
        """Read a BPE model with byte fallback, a space put in front and no other normalisation."""
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        rules = proto.normalizer_spec
        plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
        if not (plain and rules.escape_whitespaces and proto.trainer_spec.byte_fallback):
            raise ValueError(f"{path}: only models with byte fallback and without text normalisation are supported")
        return PieceModel(
            [p.piece for p in proto.pieces],
            [p.type for p in proto.pieces],
            [p.score for p in proto.pieces],
            proto.trainer_spec.eos_id,
        )

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, (p, kind) in enumerate(zip(self.pieces, self.kinds)) if kind == NORMAL}

    @cached_property
    def byte_ids(self) -> list[int]:
        known = {p: i for i, (p, kind) in enumerate(zip(self.pieces, self.kinds)) if kind == BYTE}
        return [known[f"<0x{b:02X}>"] for b in range(256)]

    @cached_property
    def space_runs(self) -> set[int]:
        """Lengths of the pieces made of spaces only, which must merge after everything else."""
        runs = {len(p): self.scores[i] for p, i in self.ids.items() if set(p) == {SPACE}}
        longer = {score for n, score in runs.items() if n > 1}
        others = min(self.scores[i] for p, i in self.ids.items() if set(p) != {SPACE})
        if 1 not in runs or len(longer) > 1 or any(score >= others for score in longer):
            raise ValueError("pieces of several spaces must share one score below all others")
        return set(runs)

    def encode_spaces(self, count: int) -> list[int]:
        """Ids of a run of spaces. All its merges have one rank, so the leftmost possible is always next."""
        lengths: list[int] = []
        for _ in range(count):
            lengths.append(1)
            while len(lengths) > 1 and lengths[-2] + lengths[-1] in self.space_runs:
                lengths[-2:] = [lengths[-2] + lengths[-1]]
        return [self.ids[SPACE * n] for n in lengths]

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of all mergeable pairs, with the rank and the id of what they make."""
        order = {s: r for r, s in enumerate(sorted({s for s in self.scores}, reverse=True))}
        found = []
        for piece, made in self.ids.items():
            if len(piece) > 1 and set(piece) != {SPACE}:
                if SPACE in piece[1:]:
                    raise ValueError("pieces must not hold a space after another character")
                for cut in range(1, len(piece)):
                    left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                    if left is not None and right is not None:
                        found.append((left << 32 | right, order[self.scores[made]], made))
        table = np.array(sorted(found), np.int64).reshape(-1, 3)
        return table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy()

    @cached_property
    def merge_hashes(self) -> np.ndarray:
        """True at the hash of every mergeable pair."""
        keys = self.merges[0]
        table = np.zeros(HASHES, bool)
        table[_pair_hash(keys >> 32, keys & 0xFFFFFFFF)] = True
        return table

    @cached_property
    def character_symbols(self) -> np.ndarray:
        """The id of each code point's piece; one without a piece has its negative code point less one."""
        table = -np.arange(0x110000, dtype=np.int64) - 1
        for piece, i in self.ids.items():
            if len(piece) == 1:
                table[ord(piece)] = i
        return table

    @cached_property
    def piece_bytes(self) -> list[bytes]:
        """What every id decodes to; nothing for control pieces."""
        out = []
        for piece, kind in zip(self.pieces, self.kinds):
            out.append(piece.replace(SPACE, " ").encode() if kind == NORMAL else bytes([int(piece[3:5], 16)]) if kind == BYTE else b"")
        return out

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each pair of symbols; NONE where they don't merge."""
        keys, ranks, made = self.merges
        rank, result = np.full(len(left), NONE), np.zeros(len(left), np.int64)
        # Most neighbours don't merge; a small table of hashes sorts nearly all of them out.
        maybe = np.flatnonzero(self.merge_hashes[_pair_hash(left, right)])
        wanted = left[maybe] << 32 | right[maybe]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        hit = (keys[at] == wanted) & (left[maybe] >= 0) & (right[maybe] >= 0)
        maybe, at = maybe[hit], at[hit]
        rank[maybe], result[maybe] = ranks[at], made[at]
        return rank, result

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Ids, as packed 32-bit numbers, of units: each a run of spaces followed by other characters."""
        bodies = [u.lstrip(" ") for u in units]
        spaces = [len(u) - len(b) for u, b in zip(units, bodies)]
        # The last space may merge with what follows; the others only among themselves.
        out = self._merge_rounds([SPACE + b if n and b else b for n, b in zip(spaces, bodies)])
        alone = np.int32(self.ids[SPACE]).tobytes()
        for i, n in enumerate(spaces):
            if n > 1 or n and not bodies[i]:
                free = n - (len(bodies[i]) > 0)
                if out[i].startswith(alone):
                    free, out[i] = free + 1, out[i][4:]
                out[i] = np.array(self.encode_spaces(free), np.int32).tobytes() + out[i]
        return out

    def _merge_rounds(self, words: list[str]) -> list[bytes]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol = self.character_symbols[points]
        word = np.repeat(np.arange(len(words)), lengths)
        finished_symbols, finished_words = [], []
        rank, made = self._pair_ranks(symbol, word)
        while len(symbol):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            done = best == NONE
            if done.any():
                finished_symbols.append(symbol[done])
                finished_words.append(word[done])
                live = ~done
                symbol, word, rank, made, best = symbol[live], word[live], rank[live], made[live], best[live]
                if not len(symbol):
                    break
            at = self._merge_places(symbol, word, rank, made, best)
            symbol[at] = made[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            # Only pairs that hold a merged symbol have changed.
            touched = np.zeros(len(symbol), bool)
            touched[at] = True
            symbol, word, rank, made, touched = symbol[keep], word[keep], rank[keep], made[keep], touched[keep]
            touched[:-1] |= touched[1:]
            changed = np.flatnonzero(touched)
            rank[changed], made[changed] = self._pair_ranks(symbol, word, changed)
        if not finished_symbols:
            return [b""] * len(words)
        all_words = np.concatenate(finished_words)
        order = np.argsort(all_words, kind="stable")
        return self._expand(np.concatenate(finished_symbols)[order], all_words[order], len(words))

    def _pair_ranks(self, symbol, word, at=None):
        """Rank and result of the pairs that begin at ``at`` (everywhere, if not given)."""
        at = np.arange(len(symbol)) if at is None else at
        after = np.minimum(at + 1, len(symbol) - 1)
        rank, made = self.ranks(symbol[at], symbol[after])
        return np.where((after > at) & (word[at] == word[after]), rank, NONE), made

    def _merge_places(self, symbol, word, rank, made, best) -> np.ndarray:
        """Where pairs merge in this round: the best-ranked of each word, from the left, without overlap."""
        hit = np.flatnonzero(rank == best)
        new_run = np.r_[True, hit[1:] != hit[:-1] + 1]
        begins = np.maximum.accumulate(np.where(new_run, np.arange(len(hit)), 0))
        at = hit[(np.arange(len(hit)) - begins) % 2 == 0]
        # A merged symbol can make a better pair with a neighbour; that pair must go before places further right.
        follows = np.r_[False, at[1:] == at[:-1] + 2]
        before = np.maximum(at - 1, 0)
        left = np.where(follows, np.r_[0, made[at[:-1]]], symbol[before])
        after = np.minimum(at + 2, len(symbol) - 1)
        same_left = (at > 0) & (word[before] == word[at])
        same_right = (at + 2 < len(symbol)) & (word[after] == word[at])
        to_left = np.where(same_left, self.ranks(left, made[at])[0], NONE)
        to_right = np.where(same_right, self.ranks(made[at], symbol[after])[0], NONE)
        better = np.minimum(to_left, to_right) <= rank[at]
        if not better.any():
            return at
        earlier = np.cumsum(better) - better
        starts = np.r_[True, word[at][1:] != word[at][:-1]]
        at_start = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
        return at[earlier == earlier[at_start]]

    def _expand(self, symbol, word, count) -> list[bytes]:
        """Packed ids by word, with characters that have no piece as the ids of their bytes."""
        packed = symbol.astype(np.int32).tobytes()
        cuts = (np.searchsorted(word, np.arange(count + 1)) * 4).tolist()
        out = [packed[a:b] for a, b in zip(cuts, cuts[1:])]
        for i in np.unique(word[symbol < 0]).tolist():
            ids: list[int] = []
            for s in np.frombuffer(out[i], np.int32).tolist():
                ids += [s] if s >= 0 else [self.byte_ids[b] for b in chr(-s - 1).encode("utf-8", "replace")]
            out[i] = np.array(ids, np.int32).tobytes()
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids, without the space that encoding put in front."""
        return b"".join(map(self.piece_bytes.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


class TextEncoder:
    """Encodes the texts of a worker process, each distinct unit once while it is remembered."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of every text, with the end id last; of a null or empty text only that."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        # Encoding puts a space in front, and takes the character it writes for a space as one.
        units = [_UNITS.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        new = list(set().union(*units).difference(self.known))
        for start in range(0, len(new), NEW_UNITS):
            part = new[start : start + NEW_UNITS]
            self.known.update(zip(part, self.model.encode_units(part)))
        end = np.int32(self.model.end_id).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)) + end, np.int32) for own in units]


def encode_and_decode(
    documents: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Token ids of every whole text and the text they decode to, as digests or in full.

    Returns the id, n_tokens, ids_sha256 (of the decimal ids joined by spaces)
    and decoded_sha256 (of the decoded text in UTF-8); ``with_ids`` adds the ids
    themselves. A null text counts as empty and has only the end id. Repeated
    rows stay repeated. The driver reads the model file; tasks get its tables.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(PieceModel.load(model_path))
    columns = "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING" + (", ids ARRAY<INT>" if with_ids else "")

    @F.pandas_udf(columns)
    def coded(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(shared.value)
        written = [str(i).encode() for i in range(len(shared.value.pieces))]
        for texts in parts:
            rows = []
            for start in range(0, len(texts), BLOCK):
                for ids in encoder.encode(list(texts.iloc[start : start + BLOCK])):
                    numbers = ids.tolist()
                    decoded = shared.value.decode(numbers).encode("utf-8", "surrogatepass")
                    digits = b" ".join(map(written.__getitem__, numbers))
                    row = (len(numbers), sha256(digits).hexdigest(), sha256(decoded).hexdigest())
                    rows.append((*row, ids) if with_ids else row)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])

    return documents.select(F.col(id_col), coded(F.col(text_col)).alias("c")).select(id_col, "c.*")
