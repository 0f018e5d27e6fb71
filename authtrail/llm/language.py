"""Identify languages by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams, weighted by TF-IDF and
normalised. Spherical k-means gives every language several centroids, since
one language is written in several ways; a text gets the language of the
centroid with the largest cosine. Texts that are far from every centroid, for
their length, are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.session import WorkTables, ship_package

UNDETERMINED = "und"
# Hashed n-gram features; a power of two.
BUCKETS = 4096
CENTROIDS = 6
ROUNDS = 12
# Different labelled texts per language that the centroids are fitted on (expected size of a hashed sample).
SAMPLE_PER_LANGUAGE = 1_500
# A text is rejected below this part of a low quantile of the cosines that its language has at its length.
REJECT_BELOW = 0.33
# The quantile: so many labelled texts may be mislabelled or garbage without changing what is rejected.
UNUSUAL = 0.05
# Texts from which a quantile is taken, if there are as many.
USUAL_TEXTS = 20
# One in so many sampled texts is not clustered but shows what cosines are usual.
HELD_OUT = 4
# A centroid with a smaller share of its language's texts stands for mislabelled ones.
LEAST_SHARE = 0.02
# Texts are grouped by the base-2 logarithm of their number of n-grams to learn what cosine is usual.
LENGTH_CLASSES = 16
# Texts whose vectors are compared at once.
BLOCK = 256

_LETTERS: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Which code points are letters; built once per process."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the letter bigrams and trigrams of the whole text; None if it has no letter.

    Case is ignored, and every run of other characters counts as one gap.
    """
    if not text:
        return None
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letter_table()[points]
    if not letters.any():
        return None
    points = np.where(letters, points, 0)
    # One gap between words, and one at either end.
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    points = np.concatenate([[0], points[keep], [0]]).astype(np.uint32)
    two = (points[:-1] * np.uint32(0x9E3779B1)) ^ (points[1:] * np.uint32(0x85EBCA77))
    three = (two[:-1] * np.uint32(0xC2B2AE3D)) ^ (points[2:] * np.uint32(0x27D4EB2F))
    shift = np.uint32(32 - int(math.log2(BUCKETS)))
    hashed = np.concatenate([two * np.uint32(0x165667B1), three * np.uint32(0x165667B1)]) >> shift
    return np.bincount(hashed, minlength=BUCKETS).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (unit rows), the language of each, term weights, and by centroid and length class the least cosine to accept."""

    centroids: np.ndarray
    languages: list[str]
    idf: np.ndarray
    least: np.ndarray

    def judge(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For rows of counts: the index of the nearest centroid, its cosine, and whether it is near enough."""
        cosines = unit_rows(np.log1p(counts) * self.idf) @ self.centroids.T
        nearest = cosines.argmax(axis=1)
        cosine = np.clip(cosines[np.arange(len(cosines)), nearest], 0, 1)
        return nearest, cosine, cosine >= self.least[nearest, length_class(counts)]


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def length_class(counts: np.ndarray) -> np.ndarray:
    return np.clip(np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int), 0, LENGTH_CLASSES - 1)


def cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Unit centroids of at most ``k`` groups of unit rows, started far from each other."""
    chosen = [0]
    closest = rows @ rows[0]
    while len(chosen) < min(k, len(rows)) and closest.min() < 1 - 1e-6:
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, rows @ rows[chosen[-1]])
    centroids = rows[chosen]
    for _ in range(ROUNDS):
        own = (rows @ centroids.T).argmax(axis=1)
        centroids = unit_rows(np.stack([rows[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


def cluster_usual(rows: np.ndarray, k: int) -> np.ndarray:
    """Centroids as by ``cluster``, without rows that only form groups below LEAST_SHARE."""
    smallest = LEAST_SHARE * len(rows)
    while True:
        centroids = cluster(rows, k)
        own = (rows @ centroids.T).argmax(axis=1)
        large = np.bincount(own, minlength=len(centroids)) >= smallest
        if large[own].all() or not large.any():
            return centroids[large] if large.any() else centroids
        rows = rows[large[own]]


def _matrix(counts: list[bytes]) -> np.ndarray:
    """Rows of n-gram counts, from the form in which they are stored."""
    return np.stack([np.frombuffer(c, np.uint32) for c in counts]).astype(np.float32)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn the centroids from labelled texts.

    Uses about SAMPLE_PER_LANGUAGE different whole texts of each language, chosen
    by a hash of the text; copies of a text count once. Rows with a null language or a text without letters teach
    nothing. Each language is clustered in a task of its own, whose input that
    sample size bounds; only centroids and sums come back.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    usable = usable.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col, F.lit("sample")).alias("hash"))
    sizes = {r[0]: r[1] for r in usable.groupBy("lang").agg(F.approx_count_distinct("hash")).collect()}
    if not sizes:
        return _untrained()
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("lang")]
    part = F.pmod("hash", size)

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        found = (ngram_counts(t) for t in texts)
        return pd.Series([None if c is None else c.astype(np.uint32).tobytes() for c in found])

    chosen = usable.where(part < SAMPLE_PER_LANGUAGE).groupBy("lang", "hash").agg(F.min("text").alias("text"))
    chosen = chosen.select("lang", counted("text").alias("counts"))
    with WorkTables(spark) as work:
        sample = work.store(chosen, "language-sample").where("counts is not null")
        texts = sample.count()
        return _fit(sample, texts) if texts else _untrained()


def _untrained() -> LanguageModel:
    return LanguageModel(np.empty((0, BUCKETS), np.float32), [], np.ones(BUCKETS, np.float32), np.zeros((0, LENGTH_CLASSES)))


def _fit(sample: DataFrame, texts: int) -> LanguageModel:
    """The model of a stored sample (lang, counts) of so many texts."""

    def holders(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(BUCKETS, np.int64)
        for part in parts:
            for counts in part["counts"]:
                held += np.frombuffer(counts, np.uint32) > 0
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "texts": held})

    held = sample.select("counts").mapInPandas(holders, "bucket INT, texts BIGINT").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    held = held.toPandas().sort_values("bucket")["texts"].to_numpy()
    idf = (np.log((1 + texts) / (1 + held)) + 1).astype(np.float32)

    def centroids_of(part: pd.DataFrame) -> pd.DataFrame:
        # A fixed order of rows makes the clusters the same in every run.
        counts = _matrix(sorted(part["counts"]))
        rows = unit_rows(np.log1p(counts) * idf)
        apart = np.arange(len(rows)) % HELD_OUT == 0 if len(rows) >= HELD_OUT * USUAL_TEXTS else np.zeros(len(rows), bool)
        found = cluster_usual(rows[~apart], CENTROIDS)
        judged = apart if apart.any() else ~apart
        least = least_cosines(length_class(counts[judged]), (rows[judged] @ found.T).max(axis=1))
        return pd.DataFrame(
            {
                "lang": part["lang"].iloc[0],
                "place": range(len(found)),
                "centroid": [c.astype(np.float32).tobytes() for c in found],
                "least": [least.tobytes()] * len(found),
            }
        )

    fitted = sample.groupBy("lang").applyInPandas(centroids_of, "lang STRING, place INT, centroid BINARY, least BINARY").toPandas()
    fitted = fitted.sort_values(["lang", "place"])
    centroids = np.stack([np.frombuffer(c, np.float32) for c in fitted["centroid"]])
    return LanguageModel(centroids, list(fitted["lang"]), idf, np.stack([np.frombuffer(c, np.float64) for c in fitted["least"]]))


def least_cosines(lengths: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Per length class, the cosine below which a text is rejected; a class with few texts is joined by shorter ones."""
    least = np.zeros(LENGTH_CLASSES)
    for i in range(LENGTH_CLASSES):
        usual = cosines[:0]
        for k in range(i, -1, -1):
            if len(usual) < USUAL_TEXTS:
                usual = np.concatenate([usual, cosines[lengths == k]])
        if len(usual):
            least[i] = REJECT_BELOW * np.quantile(usual, UNUSUAL, method="higher")
    return np.minimum.accumulate(least[::-1])[::-1]


def identify(text: Column, model: LanguageModel, spark) -> Column:
    """A struct for each text: lang_pred, score (cosine, 0 to 1) and accepted.

    - A null text, or one without letters, is ``und`` with score 0 and not accepted.
    - A text far from all centroids keeps the nearest language but is not accepted.
    - Without a trained language every text is ``und``.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred STRING, score DOUBLE, accepted BOOLEAN")
    def judged(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        langs, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        accepted = np.zeros(len(texts), bool)
        for start in range(0, len(texts) if known.languages else 0, BLOCK):
            found = [(i, c) for i, t in enumerate(texts.iloc[start : start + BLOCK], start) if (c := ngram_counts(t)) is not None]
            if found:
                at = np.array([i for i, _ in found])
                nearest, scores[at], accepted[at] = known.judge(np.stack([c for _, c in found]))
                langs[at] = np.array(known.languages, object)[nearest]
        return pd.DataFrame({"lang_pred": langs, "score": scores, "accepted": accepted})

    return judged(text)
