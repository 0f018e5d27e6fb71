"""Spelling variants, compared with a search over all pairs of words."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from authtrail.llm import spelling
from authtrail.llm.spelling import group_spellings


def edits(word: str, alphabet: set[str]) -> set[str]:
    """All words that one inserted, deleted or replaced character makes of a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b}
    made |= {a + c + b for a, b in cuts for c in alphabet}
    made |= {a + c + b[1:] for a, b in cuts if b for c in alphabet}
    return made - {word}


def brute_force(texts: list[str | None], least_length: int = 7, least_n: int = 2, times: int = 10) -> dict[str, tuple]:
    counts: Counter[str] = Counter()
    for text in texts:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        counts.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(w) >= least_length)
    words = {w: n for w, n in counts.items() if n >= least_n}
    alphabet = set("".join(words))
    found = {}
    for word, n in words.items():
        near = sorted((w for w in edits(word, alphabet) if w in words), key=lambda w: (-words[w], w))
        form = near[0] if near and words[near[0]] >= times * n else None
        found[word] = (n, len(near), form, words[form] if form else None)
    rows = {}
    for word, row in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        rows[word] = (*row, root)
    return rows


def result(spark, texts: list[str | None], **options) -> dict[str, tuple]:
    documents = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id LONG, text STRING, word STRING")
    rows = group_spellings(documents, **options).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}


def misspelt_texts(words: int, seed: int) -> list[str | None]:
    """Made-up words, each with rarer misspelt forms, some of which are misspelt again."""
    draw = random.Random(seed)
    letters = "abcdeéÉßxyz"
    out = []
    for _ in range(words):
        word, n = "".join(draw.choice(letters) for _ in range(draw.randint(7, 10))), 200
        while n:
            out += [word] * n
            at = draw.randrange(len(word))
            word, n = word[:at] + draw.choice(["", draw.choice(letters), word[at] + "a"]) + word[at + 1 :], n // draw.choice([8, 10, 12])
    draw.shuffle(out)
    return [" ".join(out[i : i + 500]) for i in range(0, len(out), 500)]


@pytest.mark.parametrize("block", [2_048, 3])
def test_equals_search_over_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    texts = misspelt_texts(60, seed=block)
    expected = brute_force(texts)
    assert sum(row[2] is not None for row in expected.values()) > 30
    assert result(spark, texts) == expected


def test_chains_of_forms_lead_to_the_last(spark):
    texts = ["letters " * 1000, "lettters " * 100, "letttters " * 10, "LETTTTTERS!", None, ""]
    found = result(spark, texts, least_n=1)
    assert found["lettttters"] == (1, 1, "letttters", 10, "letters")
    assert found == brute_force(texts, least_n=1)


def test_ties_take_the_first_word_and_long_words_count_whole(spark):
    long = "a" * 3_000
    texts = ["abcdefgh " * 20 + "abcdefgj " * 20 + "abcdefgé " * 20 + "abcdefg abcdefg", f"{long} " * 30, f"{long}b {long}b"]
    found = result(spark, texts)
    assert found["abcdefg"] == (2, 3, "abcdefgh", 20, "abcdefgh")
    assert found[long + "b"] == (2, 1, long, 30, long)
    assert found == brute_force(texts)


def test_tables_without_words(spark):
    assert result(spark, []) == {}
    assert result(spark, [None, "", "short words 1234567"]) == {}


def test_many_visitors_of_one_block_take_bounded_memory():
    draw = np.random.default_rng(5)
    # Made-up words: a block, and as many visitors as a batch may hold at once.
    host = draw.integers(97, 123, (2_048, 9), dtype=np.uint32)
    visitors = draw.integers(97, 123, (60_000, 9), dtype=np.uint32)
    visitors[-1] = host[7]
    visitors[-1, 4] = ord("é")
    tracemalloc.start()
    found = list(spelling.near_words(visitors, np.arange(60_000), host, np.arange(2_048)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    word, visitor = spelling.spelled(host[7:8])[0], spelling.spelled(visitors[-1:])[0]
    assert (visitor, 1, word, 7) in found and (word, 1, visitor, 59_999) in found
    assert peak < 100e6, f"{peak / 1e6:.0f} MB"
