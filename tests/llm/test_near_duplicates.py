"""Near-duplicate groups against all pairs, and fingerprints against plain comparison."""

from __future__ import annotations

import random
import re

import pytest

from authtrail.llm.near_duplicates import keep_one_of_each_group, similar_groups
from authtrail.llm.simhash import compare_versions, count_near, fingerprint, fingerprint_of


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def shingles_of(text):
    w = words_of(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def groups_by_all_pairs(rows):
    """Brute force: the smallest id that links lead to."""
    sets, group = {i: shingles_of(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and 100 * len(sets[x] & sets[y]) >= 80 * len(sets[x] | sets[y]):
                a, b = sorted((root(x), root(y)))
                group[b] = a
    return {i: (len(sets[i]), root(i)) for i in ids}


def edited(rnd, words, share):
    return [f"new{rnd.random()}" if rnd.random() < share else w for w in words]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_pairs(spark, seed):
    rnd = random.Random(seed)
    common = [f"c{i}" for i in range(60)]
    texts = []
    for size in (8, 40, 120, 300):
        for _ in range(6):
            base = [f"w{rnd.randint(0, 400)}" for _ in range(size)]
            # Copies, copies of copies and shortened ones lie on both sides of the threshold.
            chain = base
            for _ in range(12):
                texts.append(edited(rnd, base, rnd.choice((0, 0.01, 0.02, 0.03))))
                chain = edited(rnd, chain, 0.02)
                texts += [chain, base[: int(size * rnd.uniform(0.75, 1))]]
        # One passage that many otherwise different texts share.
        texts += [[f"u{rnd.random()}" for _ in range(size)] + common for _ in range(25)]
    rows = [" ".join(t) for t in texts] + [None, "", " \t\n", "one two", "One\ttwo", "a b c d e", "A b c d E", "\x1c x", "é É"] * 2
    rnd.shuffle(rows)
    rows = [(i * 3 + 1, t) for i, t in enumerate(rows)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id BIGINT, text STRING, key INT").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(table).collect()}
    assert got == groups_by_all_pairs(rows)


def test_groups_of_odd_tables(spark):
    schema = "doc_id BIGINT, text STRING"
    assert similar_groups(spark.createDataFrame([], schema)).count() == 0
    got = similar_groups(spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "a b"), (None, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 0, 0), (0, 1, 5), (5, 1, 5), (5, 1, 5)]


def test_groups_of_texts_without_ids(spark):
    rnd = random.Random(4)
    bases = [[f"w{rnd.randint(0, 5000)}" for _ in range(200)] for _ in range(30)]
    # Every text differs from its base in one word, and all but one of each base lack an id.
    texts = [(i if k == 0 else None, " ".join(b[:50] + [f"new{k}"] + b[51:])) for i, b in enumerate(bases) for k in range(4)]
    table = spark.createDataFrame(texts * 2, "doc_id BIGINT, text STRING")
    found = [r.component_id for r in similar_groups(table).collect()]
    assert sorted(found) == sorted(i for i in range(30) for _ in range(8))


def test_documents_are_removed_row_by_row(spark):
    rows = [
        (5, "one two three"), (None, "one two three"), (None, "unique without id"), (None, None),
        (7, "first text of seven"), (7, "second text of seven"), (8, "second text of seven"), (6, "first text of seven"),
        (9, "same row twice"), (9, "same row twice"), (None, "only without id"), (None, "Only without id"),
    ]
    got = [tuple(r) for r in keep_one_of_each_group(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()]
    assert sorted((i or 0, (t or "").lower()) for i, t in got) == [
        (0, ""), (0, "only without id"), (0, "unique without id"), (5, "one two three"),
        (6, "first text of seven"), (7, "second text of seven"), (9, "same row twice"),
    ]


def bits(mark):
    return (mark[0] % 2**64) << 64 | mark[1] % 2**64


@pytest.mark.parametrize("radius", [4, 23])
def test_all_fingerprints_within_the_radius(spark, radius):
    rnd = random.Random(5)
    marks = []
    for _ in range(40):
        base = rnd.getrandbits(128)
        marks += [base ^ sum(1 << b for b in rnd.sample(range(128), rnd.randint(0, radius * 3 // 2))) for _ in range(15)]
    signed = [tuple(int.from_bytes(part, "big", signed=True) for part in (m.to_bytes(16)[:8], m.to_bytes(16)[8:])) for m in marks]
    table = spark.createDataFrame([(m,) for m in signed] + [(None,)], "mark STRUCT<high: BIGINT, low: BIGINT>")
    got = {bits(r.mark): r.near for r in count_near(table, table, radius).collect()}
    assert got == {m: sum((m ^ other).bit_count() <= radius for other in marks) for m in marks}


def test_near_copies_are_found_by_fingerprint(spark):
    rnd = random.Random(8)
    rows, similar = [], 0
    for i in range(0, 4000, 20):
        base = [f"w{rnd.randint(0, 5000)}" for _ in range(300)]
        copy = edited(rnd, base, 0.018)
        a, b = shingles_of(" ".join(base)), shingles_of(" ".join(copy))
        if 0.8 <= len(a & b) / len(a | b) < 0.95:
            similar += 1
            rows += [(i, " ".join(base)), (i + 1, " ".join(copy))]
    table = spark.createDataFrame([(i, t, t, None) for i, t in rows], "doc_id BIGINT, text STRING, edited_text STRING, next_id BIGINT")
    near = [r.near_documents for r in compare_versions(table).where("doc_id % 20 = 0").collect()]
    assert similar > 80 and set(near) <= {0, 1} and sum(near) / similar > 0.95


def test_fingerprints_follow_the_edit(spark):
    rnd = random.Random(2)
    texts = [" ".join(f"w{rnd.randint(0, 5000)}" for _ in range(rnd.randint(60, 400))) for _ in range(60)] + [None, "", "one"]
    rows = [(i, t, (t or "")[: len(t or "") * 3 // 4] + (t or "")[: len(t or "") // 4], i + 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, edited_text STRING, next_id BIGINT")
    got = compare_versions(table).orderBy("doc_id").collect()
    assert all(r.near_edited > r.near_next + 0.2 for r in got[:60])
    assert got[60].fingerprint == got[61].fingerprint == "0" * 32 and got[62].near_next is None
    assert [r.near_documents for r in got[:21]] == [0] + [None] * 19 + [0]
    same = spark.createDataFrame([(texts[0],)] * 2, "text STRING").select(fingerprint("text").alias("f")).collect()
    assert tuple(same[0].f) == tuple(same[1].f) == fingerprint_of(texts[0])
