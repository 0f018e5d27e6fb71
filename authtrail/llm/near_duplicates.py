"""Link documents whose sets of word shingles are alike, exactly, and group them.

Documents and shingles form a sparse matrix; two documents overlap by the
number of columns they share. Only the rarest shingles of a document have to be
multiplied out: sets with a Jaccard similarity of 0.8 share one of the rarest
fifth of each (plus one), and where they first meet bounds how much they can
overlap in all. Pairs that reach the bound have their overlap counted in full.

Only groups are returned, so no group is expanded into all its pairs: members
that share a shingle are compared with the most typical of them first, and
only pairs which that leaves in different groups are compared afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.operators.components import connected_components
from authtrail.llm.words import mix, shingle_hashes, split_words
from authtrail.session import WorkTables, cut_lineage, ship_package

SHINGLE_WORDS = 5
PERCENT = 80
# A shingle counts as frequent if so many different texts of one batch hold it.
FREQUENT_IN_BATCH = 2
# The most frequent shingles, which are compared last. More would only make candidates fewer.
FREQUENT_SHINGLES = 500_000
# Lists of texts up to this length are sent to every task when their shingles are read.
BROADCAST_SETS = 1_000_000
_HASHES = 2**22


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of the whole text, A-Z lower-cased; empty without words."""
    return np.unique(shingle_hashes([w.lower() for w in split_words(text)], size)).view(np.int64)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a shingle set; equal sets have equal keys."""
    spread = mix(shingles.view(np.uint64))
    whole = np.array([spread.sum(), np.bitwise_xor.reduce(spread), len(shingles)], np.uint64)
    return int(mix(mix(whole + np.arange(3, dtype=np.uint64)).sum(keepdims=True)).view(np.int64)[0])


def _summaries(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per document with its set's key and size, and rows of shingles frequent in the batch (times > 0)."""
    for part in parts:
        sets = [shingle_set(t) for t in part["text"]]
        keys = np.array([set_key(s) if len(s) else 0 for s in sets], np.int64)
        yield pd.DataFrame({"id": part["id"], "digest": part["digest"], "key": keys, "n": [len(s) for s in sets], "times": 0})
        different = [sets[i] for i in np.unique(keys, return_index=True)[1]] if len(keys) else []
        shingles, times = np.unique(np.concatenate(different) if different else np.empty(0, np.int64), return_counts=True)
        often = times >= FREQUENT_IN_BATCH
        if often.any():
            yield pd.DataFrame({"id": None, "digest": 0, "key": shingles[often], "n": 0, "times": times[often]})


class ShingleOrder:
    """The order in which shingles are compared: unknown ones by hash, then frequent ones, the most frequent last."""

    def __init__(self, shingles: np.ndarray, times: np.ndarray):
        by_value = np.argsort(shingles)
        self.shingles = shingles[by_value]
        self.ranks = np.argsort(np.lexsort((shingles, times)))[by_value]
        self.maybe = np.zeros(_HASHES, bool)
        self.maybe[self.shingles & (_HASHES - 1)] = True

    def rarest(self, shingles: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` shingles of a set in this order."""
        rank = np.full(len(shingles), -1, np.int64)
        if len(self.shingles):
            at = np.flatnonzero(self.maybe[shingles & (_HASHES - 1)])
            found = np.minimum(np.searchsorted(self.shingles, shingles[at]), len(self.shingles) - 1)
            hit = self.shingles[found] == shingles[at]
            rank[at[hit]] = self.ranks[found[hit]]
        return shingles[np.lexsort((shingles, rank))[:count]]


def _rare_shingles(order, percent: int):
    """Rows (key, n, rare) with the shingles by which a set can be found, the rarest first."""

    def emit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            seen: dict[int, np.ndarray] = {}
            sizes = []
            for text in part["text"]:
                shingles = shingle_set(text)
                key = set_key(shingles) if len(shingles) else 0
                if len(shingles) and key not in seen:
                    needed = -(-percent * len(shingles) // 100)
                    seen[key] = order.value.rarest(shingles, len(shingles) - needed + 1)
                    sizes.append(len(shingles))
            yield pd.DataFrame({"key": np.array(list(seen), np.int64), "n": sizes, "rare": pd.Series(list(seen.values()), dtype=object)})

    return emit


def _can_link(n: Column, place: Column, other_n: Column, other_place: Column, percent: int) -> Column:
    """Whether two sets that first meet at these places can still overlap enough.

    A similarity of p percent needs an overlap of p / (100 + p) of both sizes together.
    """
    most = F.least(n - place, other_n - other_place)
    return most * (100 + percent) >= (n + other_n) * percent


def similar_groups(
    documents: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The number of shingles and the group of every document.

    Two documents link when the intersection of their sets of five-word
    shingles has at least ``percent`` of the size of the union. Returns the id,
    n_shingles and component_id: the smallest id that links lead to, its own included.

    - A text with fewer than five words has its whole word sequence as its one shingle.
    - A null text, or one without words, has no shingles and is a group of its own.
    - Repeated rows stay repeated, in one group; a null id never names a group with other members.
    - An empty table gives no rows.
    """
    labelled, alone = _labelled(documents, id_col, text_col, percent)
    # Groups of sets become groups of documents, named by their smallest id.
    names = labelled.groupBy("label").agg(F.min("id").alias("component_id"))
    alone = alone.select("id", "n", F.col("id").alias("component_id"))
    out = labelled.join(names, "label").select("id", "n", "component_id").unionByName(alone)
    return out.select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), "component_id")


def _labelled(documents: DataFrame, id_col: str, text_col: str, percent: int = PERCENT) -> tuple[DataFrame, DataFrame]:
    """The documents with words, with the label of their group, and those without; each with id, digest of the text and n."""
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    digested = texts.withColumn("digest", F.xxhash64("text"))
    read = cut_lineage(digested.mapInPandas(_summaries, f"id {id_type}, digest BIGINT, key BIGINT, n INT, times BIGINT"), "shingle-sets")
    frequent = (
        read.where("times > 0").groupBy("key").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "key").limit(FREQUENT_SHINGLES)
    ).toArrow()
    order = spark.sparkContext.broadcast(ShingleOrder(*(np.array(frequent[c], np.int64) for c in ("key", "times"))))
    sets = read.where("times = 0").select("id", "digest", "key", "n")
    with WorkTables(spark) as work:
        rare = texts.select("text").mapInPandas(_rare_shingles(order, percent), "key BIGINT, n INT, rare ARRAY<BIGINT>")
        groups = connected_components(_links(texts, sets, work.store(rare, "rare-shingles"), percent, work))
    labelled = sets.where("n > 0").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
    return labelled, sets.where("n = 0")


def _meetings(found: DataFrame, work: WorkTables) -> DataFrame:
    """Sets that share a rare shingle with another set, each with the most typical set that holds it."""
    rows = found.select("key", "n", F.posexplode("rare").alias("place", "shingle"))
    # Typical sets have few shingles of their own, so the shared one comes early; bits of the key break ties.
    early = (F.col("place").cast("double") / F.col("n") * 1_000).cast("long") * 2**20 + F.col("key").bitwiseAND(F.lit(2**20 - 1))
    shared = (
        rows.withColumn("early", early)
        .groupBy("shingle")
        .agg(F.min("key").alias("lowest"), F.max("key").alias("highest"), F.min_by("key", "early").alias("typical"))
        .where("lowest < highest")
        .select("shingle", "typical")
    )
    return work.store(rows.join(shared, "shingle"), "meetings")


def _links(texts: DataFrame, sets: DataFrame, found: DataFrame, percent: int, work: WorkTables) -> DataFrame:
    """Links between set keys that join exactly the sets which similar pairs lead to from each other."""
    meetings = _meetings(found, work)
    # A set that shares a good part of its rare shingles with a typical one is compared with it first.
    near = (
        meetings.where("key <> typical")
        .groupBy("key", "typical")
        .agg(F.count(F.lit(1)).alias("shared"), F.first("n").alias("n"))
        .where("shared * 25 >= n")
        .groupBy("key")
        .agg(F.max_by("typical", "shared").alias("typical"))
    )
    near = work.store(near.select(F.col("key").alias("a"), F.col("typical").alias("b")), "typical-pairs")
    first = _similar(near, texts, sets, percent, work)
    # What is linked to a typical set already shares its group; only other pairs are left to compare.
    label = first.select(F.col("a").alias("key"), F.col("b").alias("linked"))
    left = meetings.select("shingle", "key", "n", "place").join(label, "key", "left")
    left = left.withColumn("group", F.coalesce("linked", "key")).drop("linked")
    mixed = left.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    left = work.store(left.join(mixed.select("shingle"), "shingle"), "unsettled")
    other = left.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("key", "n", "place", "group")])
    pairs = left.join(other, "shingle").where(
        (F.col("key") < F.col("other_key"))
        & (F.col("group") != F.col("other_group"))
        & _can_link(F.col("n"), F.col("place"), F.col("other_n"), F.col("other_place"), percent)
    )
    pairs = work.store(pairs.select(F.col("key").alias("a"), F.col("other_key").alias("b")).distinct(), "unsettled-pairs")
    pairs = work.store(_promising(pairs, found, percent), "promising-pairs")
    return first.union(_similar(pairs, texts, sets, percent, work))


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()


def _promising(pairs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs whose rare shingles overlap so much that the whole sets can be similar.

    Of two sets, one has its last rare shingle first in the common order. All
    its rare shingles that the other has are rare ones there too, so the overlap
    is at most the common rare shingles and the rest of that set.
    """
    rare = found.join(_members(pairs), "key", "left_semi").dropDuplicates(["key"])
    left = rare.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("rare").alias("rare_a"))
    right = rare.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("rare").alias("rare_b"))
    rest = F.greatest(F.col("n_a") - F.size("rare_a"), F.col("n_b") - F.size("rare_b"))
    most = F.size(F.array_intersect("rare_a", "rare_b")) + rest
    enough = most * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def _stored_sets(texts: DataFrame, sets: DataFrame, wanted: DataFrame, work: WorkTables) -> DataFrame:
    """The shingles of the wanted sets, each read from one document that has it."""
    # Ids can be null or repeated, so a text is known by its digest too.
    one_each = sets.join(wanted, "key").groupBy("key").agg(F.min(F.struct("id", "digest")).alias("of")).select("key", "of.*")
    one_each = work.store(one_each, "wanted-sets")
    count = one_each.count()
    if count <= BROADCAST_SETS:
        one_each = F.broadcast(one_each)

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [shingle_set(t) for t in part["text"]]
            keys = [set_key(s) if len(s) else 0 for s in found]
            yield pd.DataFrame({"key": part["key"], "shingles": pd.Series(found, dtype=object)})[np.array(keys, np.int64) == part["key"].to_numpy()]

    same = texts["id"].eqNullSafe(one_each["id"]) & (F.xxhash64(texts["text"]) == one_each["digest"])
    found = texts.join(one_each, same).select("key", "text").mapInPandas(read, "key BIGINT, shingles ARRAY<BIGINT>")
    found = work.store(found, "wanted-shingles")
    # Only rows that repeat both id and text give a set twice.
    return found if found.count() == count else work.store(found.dropDuplicates(["key"]), "wanted-shingles")


def _similar(pairs: DataFrame, texts: DataFrame, sets: DataFrame, percent: int, work: WorkTables) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by a full count of their overlap."""
    with WorkTables(pairs.sparkSession) as own:
        shingles = _stored_sets(texts, sets, _members(pairs), own)
        left = shingles.select(F.col("key").alias("a"), F.col("shingles").alias("of_a"))
        right = shingles.select(F.col("key").alias("b"), F.col("shingles").alias("of_b"))
        common = F.size(F.array_intersect("of_a", "of_b"))
        together = F.size("of_a") + F.size("of_b") - common
        similar = pairs.join(left, "a").join(right, "b").where(common * 100 >= together * percent)
        return work.store(similar.select("a", "b"), "similar-pairs")


def keep_one_of_each_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, a null id last.

    Documents without words have no duplicates and stay. Rows that repeat an id
    and its text count as one document, of which one row stays; rows that share
    only an id, or have none, are documents of their own.
    """
    labelled, alone = _labelled(documents, id_col, text_col)
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest")
    first = labelled.groupBy("label").agg(F.min(row).alias("first"))
    surplus = labelled.join(first, "label").where(row != F.col("first")).select("id", "digest").distinct()
    repeated = labelled.select("id", "digest").unionByName(alone.select("id", "digest")).groupBy("id", "digest").count().where("count > 1")
    columns = documents.columns
    marked = documents.withColumn("text_digest", F.xxhash64(text_col))

    def same(rows: DataFrame) -> Column:
        return marked[id_col].eqNullSafe(rows["id"]) & (marked["text_digest"] == rows["digest"])

    kept = marked.join(surplus, same(surplus), "left_anti")
    if repeated.isEmpty():
        return kept.select(*columns)
    again = kept.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(repeated, same(repeated), "left_anti").unionByName(again).select(*columns)
