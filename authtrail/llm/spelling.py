"""Group the spelling variants of words: find all words that differ by one character.

Words are compared in blocks. A block's words become rows of letter counts,
and one matrix product of two blocks gives the squared distance of every two of their words.
One edit changes that by at most two, so few pairs are left to be compared character by character.
Blocks hold words of one length that also have as many letters of each of a few classes;
only blocks that differ by one edit are multiplied.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.session import WorkTables, cut_lineage, ship_package

# Letter classes by which words are dealt into blocks.
CLASSES = 5
# Words of a block, about.
BLOCK = 2_048
# Columns of the letter-count rows; characters beyond a to z share the last ones.
LETTERS = 32
# Different words that a task gathers results for before it passes them on.
GATHERED = 200_000


def count_words(documents: DataFrame, text_col: str = "text", least_length: int = 1) -> DataFrame:
    """Words of all whole texts with their number n, ASCII letters in lower case.

    Words are maximal runs of Latin letters, U+00C0 to U+00FF included, of at least ``least_length`` characters.
    """
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{least_length},}}")

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for part in parts:
            for text in part["text"]:
                # Lower-casing bytes changes only ASCII letters.
                total.update(runs.findall(text.encode().lower().decode()))
                if len(total) > GATHERED:
                    yield pd.DataFrame({"word": total.keys(), "n": total.values()})
                    total = Counter()
        if total:
            yield pd.DataFrame({"word": total.keys(), "n": total.values()})

    texts = documents.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    return texts.mapInPandas(counted, "word STRING, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))


def points(words: str, length: int) -> np.ndarray:
    """The code points of equally long words that follow each other without gaps, a row for each word."""
    return np.frombuffer(words.encode("utf-32-le"), np.uint32).reshape(-1, length)


def spelled(rows: np.ndarray) -> list[str]:
    """The words with these code points."""
    length, text = rows.shape[1], rows.tobytes().decode("utf-32-le")
    return [text[i : i + length] for i in range(0, len(text), length)]


def letter_counts(rows: np.ndarray) -> np.ndarray:
    """How often each letter is in each word; rarer characters share columns, which only brings words closer."""
    column = np.where((rows >= 97) & (rows <= 122), rows - 97, 26 + rows % (LETTERS - 26)).astype(np.int64)
    flat = column + np.arange(len(rows))[:, None] * LETTERS
    return np.bincount(flat.ravel(), minlength=len(rows) * LETTERS).reshape(-1, LETTERS).astype(np.float32)


def close_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs whose letter counts have a squared distance of at most two."""
    a, b = letter_counts(left), letter_counts(right)
    # With squares and ones as further columns, the product is the distance itself.
    one_a, one_b = np.ones((len(a), 1), np.float32), np.ones((len(b), 1), np.float32)
    rows = np.hstack([-2 * a, (a * a).sum(axis=1, keepdims=True), one_a])
    columns = np.hstack([b, one_b, (b * b).sum(axis=1, keepdims=True)])
    return np.divmod(np.flatnonzero(rows @ columns.T < 2.5), len(b))


def one_edit_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For pairs of words of lengths n and n, or n and n + 1: whether one replaced or inserted character tells them apart."""
    n = left.shape[1]
    same = left == right[:, :n]
    if right.shape[1] == n:
        return same.sum(axis=1) == n - 1
    from_start = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    from_end = np.logical_and.accumulate((left == right[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return from_start + from_end >= n


def near_pairs(left: np.ndarray, right: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs that are one edit apart; of a block with itself (``same``), every pair once.

    Many blocks may visit one at the same time. About a block of them is multiplied at once, so that memory stays bounded.
    """
    found = []
    for start in range(0, len(left), BLOCK):
        some = left[start : start + BLOCK]
        i, j = close_pairs(some, right)
        if same:
            i, j = i[start + i < j], j[start + i < j]
        near = one_edit_apart(some[i], right[j])
        found.append((start + i[near], j[near]))
    return tuple(map(np.concatenate, zip(*found)))


def near_words(left: np.ndarray, left_n: np.ndarray, right: np.ndarray, right_n: np.ndarray, same: bool = False) -> Iterator[tuple]:
    """What two blocks tell of each word with a near one: how many there are, the most frequent and its n.

    Of equally frequent ones the first in code-point order counts. ``same`` says that both are the same block.
    """
    i, j = near_pairs(left, right, same)
    for at, partner, words, partners, numbers in ((i, j, left, right, right_n), (j, i, right, left, left_n)) if len(i) else ():
        # Big-endian code points compare like the words themselves.
        _, rank = np.unique(partners[partner].astype(">u4").view(f"S{4 * partners.shape[1]}").ravel(), return_inverse=True)
        order = np.lexsort((rank, -numbers[partner], at))
        at, partner = at[order], partner[order]
        first = np.flatnonzero(np.diff(at, prepend=-1))
        best = partner[first]
        total = np.diff(np.append(first, len(at)))
        yield from zip(spelled(words[at[first]]), total.tolist(), spelled(partners[best]), numbers[best].tolist())


def compare_blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words of rows (place, own, length, words, n) that are sorted by place, the own block of each place first."""
    place, host, host_n = None, None, None
    for part in parts:
        found = []
        rows = part[["place", "own", "length", "words", "n"]].itertuples(index=False)
        for (at, own, length), some in groupby(rows, key=lambda row: row[:3]):
            words, numbers = zip(*(row[3:] for row in some))
            left, left_n = points("".join(words), length), np.concatenate(numbers)
            if own:
                place, host, host_n = at, left, left_n
            assert place == at
            found += near_words(left, left_n, host, host_n, same=own)
            if len(found) > GATHERED:
                yield pd.DataFrame(found, columns=["word", "n_near", "form", "form_n"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["word", "n_near", "form", "form_n"])


def find_near(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n) with near words: n_near, and the near word with the largest n as best (less_n, form).

    ``less_n`` is -n. Within equal class counts, a hash deals words into blocks of about BLOCK. Every block visits all
    blocks that an edit can lead to, so that a task needs a single block and the visitors of one batch at a time.
    """
    letters = F.filter(F.split(F.col("word"), ""), lambda c: c != "")

    def in_class(k: int) -> Column:
        return F.size(F.filter(letters, lambda c: F.ascii(c) % CLASSES == k))

    celled = words.withColumn("cell", F.array(*map(in_class, range(CLASSES))))
    cells = celled.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    dealt = celled.join(cells, "cell").withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    blocks = dealt.groupBy("cell", "part").agg(F.collect_list(F.struct("word", "n")).alias("w"))
    blocks = blocks.select("cell", "part", F.array_join("w.word", "").alias("words"), F.col("w.n").alias("n"))

    def changed(**by: int) -> Column:
        return F.array(*[F.col("cell")[k] + by.get(f"c{k}", 0) for k in range(CLASSES)])

    # Of two cells that an edit leads between, one visits the other: that of shorter words, or that with less of the first class that differs.
    longer = [changed(**{f"c{k}": 1}) for k in range(CLASSES)]
    replaced = [changed(**{f"c{k}": 1, f"c{m}": -1}) for k in range(CLASSES) for m in range(k + 1, CLASSES)]
    with WorkTables(words.sparkSession) as work:
        blocks = work.store(blocks, "word-blocks")
        visits = blocks.select(F.explode(F.array("cell", *longer, *replaced)).alias("at"), "*")
        hosts = blocks.select(F.col("cell").alias("at"), F.col("part").alias("host"))
        met = visits.join(hosts, "at").where("cell <> at OR part <= host").select(
            F.concat_ws(",", "at", "host").alias("place"),
            (F.col("cell").eqNullSafe(F.col("at")) & (F.col("part") == F.col("host"))).alias("own"),
            F.aggregate("cell", F.lit(0), lambda total, c: total + c).alias("length"),
            "words",
            "n",
        )
        met = met.repartition("place").sortWithinPartitions("place", F.desc("own"), "length")
        near = met.mapInPandas(compare_blocks, "word STRING, n_near BIGINT, form STRING, form_n BIGINT")
        near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less_n"), "form")).alias("best"))
        return cut_lineage(near, "near-words")


def group_spellings(documents: DataFrame, text_col: str = "text", least_length: int = 7, least_n: int = 2, times: int = 10) -> DataFrame:
    """Every word of the documents' whole texts with its usual spelling.

    Words (see ``count_words``) have at least ``least_length`` characters and ``least_n`` occurrences, n. Two are near
    if one inserted, deleted or replaced character tells them apart. Returns word, n and

    - n_near: its near words;
    - form: its near word with the largest n (of several, the first in code-point order), if that is at least
      ``times`` its own n, else null; form_n: that word's n;
    - root: where the forms lead, from form to form; the word itself without a form.

    Null and empty texts have no words, and repeated rows count each time. An empty table gives an empty one.
    """
    ship_package(documents.sparkSession)
    words = cut_lineage(count_words(documents, text_col, least_length).where(F.col("n") >= least_n), "words")
    joined = words.join(find_near(words), "word", "left")
    best_n = -F.col("best.less_n")
    usual = best_n >= times * F.col("n")
    found = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"), F.when(usual, best_n).alias("form_n")
    )
    found = cut_lineage(found, "forms")
    roots = follow(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def follow(steps: DataFrame) -> DataFrame:
    """Where chains of steps (word, root) end. Each round doubles how far a word sees, and n grows with each step."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = cut_lineage(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        steps = stepped.select("word", "root")
        if stepped.where("next IS NOT NULL").isEmpty():
            return steps
