"""Judge document quality by statistics of the text and a tree ensemble.

The statistics are computed in one pass over the texts. A gradient-boosted
ensemble, trained on labelled documents, judges them; for features that can
only speak against a document the constraints make sure that more of them
never helps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.llm.boosting import TreeEnsemble, fit_trees
from authtrail.llm.words import split_words
from authtrail.session import cut_lineage, ship_package

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
# Labelled documents used for training; of more, a hashed share of this expected size is taken.
MAX_TRAINING_ROWS = 20_000
# Documents are kept from this chance of good quality on.
KEEP_FROM = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA_COUNTS = ("n_lines", "n_upper", "n_marks", "n_digits")
# Features of the ensemble and the direction in which the chance of good quality may move with each.
CONSTRAINTS = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "upper_share": -1,
    "mark_share": -1,
    "digit_share": 0,
    "words_per_line": 0,
}


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS and EXTRA_COUNTS for one text; zeros for a null or empty one."""
    if not text:
        return (0,) * (len(COUNTS) + len(EXTRA_COUNTS))
    words = split_words(text)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    by_byte = np.bincount(raw, minlength=128)
    return (
        len(words),
        len(text) - sum(text.count(c) for c in WHITE_SPACE),
        sum(int(by_byte[ord(c)]) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        int(by_byte[65:91].sum()),
        int(by_byte[ord("!")]),
        int(by_byte[48:58].sum()),
    )


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of three words that occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    _, pairs = np.unique(codes[:-1] * len(known) + codes[1:], return_inverse=True)
    _, runs, times = np.unique(pairs[:-1] * len(known) + codes[2:], return_inverse=True, return_counts=True)
    repeats = times[runs] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + len(repeats)] |= repeats
    return int(covered.sum())


def document_statistics(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", carried: tuple[str, ...] = ()
) -> DataFrame:
    """The counts of every document: its id, COUNTS, EXTRA_COUNTS and ``carried`` columns, one row for each input row."""
    ship_package(documents.sparkSession)
    names = [*COUNTS, *EXTRA_COUNTS]

    @F.pandas_udf(", ".join(f"{n} BIGINT" for n in names))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=names, dtype="int64")

    return documents.select(F.col(id_col), counts(F.col(text_col)).alias("s"), *carried).select(id_col, "s.*", *carried)


def features(counts: pd.DataFrame) -> np.ndarray:
    """The ensemble's features, in the order of CONSTRAINTS, from a table of counts."""
    c = {n: counts[n].to_numpy(float) for n in (*COUNTS, *EXTRA_COUNTS)}
    words, chars, lines = (np.maximum(c[n], 1) for n in ("n_words", "word_chars", "n_lines"))
    return np.stack(
        [
            np.log1p(c["n_words"]),
            c["word_chars"] / words,
            c["n_symbols"] / chars,
            c["n_dup_lines"] / lines,
            c["n_repeat_words"] / words,
            c["n_upper"] / chars,
            c["n_marks"] / chars,
            c["n_digits"] / chars,
            words / lines,
        ],
        axis=1,
    )


def fit_quality(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> TreeEnsemble:
    """Train the ensemble on labelled documents (label 1: good, 0: bad).

    At most about MAX_TRAINING_ROWS are used, chosen by a hash of the id. Null
    labels are ignored; a document labelled several times counts with each label.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    total = known.count()
    if total > MAX_TRAINING_ROWS:
        part = F.pmod(F.xxhash64(id_col, F.lit("training")), F.lit(total))
        known = known.where(part < MAX_TRAINING_ROWS)
    sample = statistics.join(known, id_col).toPandas()
    # A fixed order of rows makes sums, and so the ensemble, the same in every run.
    sample = sample.sort_values(list(sample.columns), ignore_index=True)
    return fit_trees(features(sample), sample["label"].to_numpy(float), list(CONSTRAINTS.values()))


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    min_words: int = 0,
    max_repeat_percent: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """The counts of every document, its quality (0 to 1) and whether it is kept, with its ``carried`` columns.

    A document fails the base rules with fewer than ``min_words`` words or more
    than ``max_repeat_percent`` of its words in repeated runs. One that passes
    is kept if the trained ensemble finds it good.

    - A null or empty text has zero counts and is never kept.
    - Without usable labels every document that passes the base rules and has a word is kept.
    - Repeated rows are judged alike and stay repeated; an empty table gives no rows.
    """
    statistics = cut_lineage(document_statistics(documents, id_col, text_col, carried), "document-statistics")
    trees = fit_quality(statistics, labels, id_col)
    if not len(trees.roots):
        trees = fit_trees(np.empty((0, len(CONSTRAINTS))), np.empty(0), [])

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.assign(quality=trees.probability(features(part)))

    scored = statistics.mapInPandas(score, f"{statistics.schema.toDDL()}, quality DOUBLE")
    failed = (F.col("n_words") < min_words) | (
        F.lit(100) * F.col("n_repeat_words") > F.lit(max_repeat_percent) * F.col("n_words")
    )
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("n_words") > 0) & (F.col("quality") >= KEEP_FROM)
    )
