"""Packed sequences: exact pieces without gaps, and as few bins as a full search finds."""

from __future__ import annotations

import os
from collections import defaultdict
from functools import cache
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from authtrail.llm.bin_completion import best_fit, least_bins, pack
from authtrail.llm.packing import pack_documents

CAPACITY, END = 64, 2


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """By trying every item in every bin."""

    @cache
    def search(rest: tuple[int, ...], spaces: tuple[int, ...]) -> int:
        if not rest:
            return len(spaces)
        item, rest = rest[0], rest[1:]
        options = [search(rest, tuple(sorted((*spaces, capacity - item))))]
        for i, space in enumerate(spaces):
            if space >= item:
                options.append(search(rest, tuple(sorted((*spaces[:i], space - item, *spaces[i + 1 :])))))
        return min(options)

    return search(tuple(sorted(lengths, reverse=True)), ())


def check_plan(fillings, counts, capacity):
    packed = np.zeros_like(counts)
    for filling, times in fillings:
        assert times > 0 and sum(length * number for length, number in filling) <= capacity
        for length, number in filling:
            packed[length] += number * times
    assert packed.tolist() == counts.tolist()


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_packs_as_well_as_a_full_search(lengths):
    counts = np.bincount(lengths, minlength=21)
    plan = pack(counts, 20)
    check_plan(plan.fillings, counts, 20)
    check_plan(best_fit(counts, 20), counts, 20)
    assert least_bins(counts, 20) <= fewest_bins(lengths, 20) == plan.bins


@pytest.mark.parametrize("low, high", [(1, 64), (22, 32), (1, 3), (33, 40), (10, 25)])
def test_large_plans_stay_near_the_lower_bound(low, high):
    counts = np.bincount(np.random.default_rng(low).integers(low, high + 1, 100_000), minlength=65)
    plan = pack(counts, 64)
    check_plan(plan.fillings, counts, 64)
    assert plan.bins <= sum(times for _, times in best_fit(counts, 64))
    assert len(plan.fillings) < 1_000
    if (low, high) in {(1, 64), (1, 3), (33, 40)}:
        assert plan.bins <= 1.001 * plan.least


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_sequences_hold_every_token_once(spark):
    texts = [None, "", "short", "short", "a longer text <|endoftext|> with a special token " * 3, "many words " * 400, " " * 300 + "é" * 200]
    texts += [f"document number {i} " * (i % 40) for i in range(300)] + ["copy of a text"] * 200
    rows = [(i if i % 7 else None, "extra", t) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id LONG, length STRING, text STRING").repartition(5)
    pieces = pack_documents(documents, tokenizer_path(), CAPACITY, END, with_ids=True).collect()

    library = Tokenizer.from_file(tokenizer_path())
    expected = defaultdict(int)
    for i, _, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, END]
        first = (len(ids) - 1) % CAPACITY + 1
        start = 0
        for number, stop in enumerate(range(first, len(ids) + 1, CAPACITY)):
            own = ids[start:stop]
            expected[i, number, start, len(own), crc32(np.array(own, "<u4").tobytes()), tuple(own)] += 1
            start = stop
    found = defaultdict(int)
    sequences = defaultdict(list)
    for p in pieces:
        found[p.doc_id, p.piece, p.start, p.length, p.ids_crc32, tuple(p.ids)] += 1
        sequences[p.sequence_id].append((p.offset, p.length))
    assert found == expected
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= CAPACITY
    counts = np.bincount([p.length for p in pieces], minlength=CAPACITY + 1)
    assert len(sequences) == pack(counts, CAPACITY).bins <= least_bins(counts, CAPACITY) + 1


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert pack_documents(documents, tokenizer_path(), CAPACITY, END).collect() == []
