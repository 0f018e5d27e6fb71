"""Aligned tokens of two vocabularies, compared with a plain walk over all token ends."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from authtrail.llm.alignment import align_tokens, common_ends
from authtrail.llm.byte_tokenizer import byte_alphabet

COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
TEXTS = [
    "Cross-tokenizer alignment isn't hard.",
    "Cross-tokenizer alignment isn't hard.",
    None,
    "",
    " ",
    "  two  spaces\n\n\tand a tab ",
    "Grüße aus 東京 🎉🎉 naïve café",
    "a piece of its own: ▁ changes the bytes",
    "<|endoftext|> and </s> are plain text <0x41>",
    "x" * 5_000 + " " + "é" * 3_000,
    "\x00\x01 odd ​﻿ characters \x85",
    "word " * 3_000,
]


def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """The groups of one text, by both libraries' own encoders and one walk over the bytes."""
    if not text:
        return []
    first, second = Tokenizer.from_file(paths()[0]), sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    first.encode_special_tokens = True
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    alphabet = byte_alphabet()
    a_bytes = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
    pieces = [second.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return []
    groups, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at_a <= at_b and i < len(a):
            groups[-1][0].append(a[i])
            at_a, i = at_a + len(a_bytes[i]), i + 1
        else:
            groups[-1][1].append(b[j])
            at_b, j = at_b + len(b_bytes[j]), j + 1
        if at_a == at_b:
            groups.append(([], []))
    return groups[:-1]


def brute_force(texts: list[str | None]) -> list[tuple]:
    groups = [plain_groups(t) for t in texts]
    links = [[(a[-1], b[-1]) for a, b in own] for own in groups]
    counts = Counter(link for own in links for link in own)
    highest: dict[int, int] = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = []
    for own, linked in zip(groups, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        n_a, n_b = (sum(len(g[side]) for g in own) for side in (0, 1))
        best = sum(counts[link] == highest[link[1]] for link in linked)
        total = sum(counts[link] for link in linked)
        rows.append((n_a, n_b, len(own), len(linked), best, total, sha256(written.encode()).hexdigest() if written else ""))
    return rows


def test_equals_a_walk_over_all_ends(spark):
    documents = spark.createDataFrame([(i, "extra", t) for i, t in enumerate(TEXTS)], "doc_id LONG, links STRING, text STRING")
    rows = sorted(align_tokens(documents, *paths(), with_groups=True).collect())
    expected = brute_force(TEXTS)
    assert [tuple(r[c] for c in [*COUNTS, "groups_sha256"]) for r in rows] == expected
    assert expected[7][0] == 0 and expected[6][0] > 0
    assert [[(g.a, g.b) for g in r.groups] for r in rows] == [plain_groups(t) for t in TEXTS]


def test_repeated_and_null_ids_and_empty_tables(spark):
    documents = spark.createDataFrame([(None, "one text"), (None, "one text"), (3, "one text")], "doc_id LONG, text STRING")
    found = align_tokens(documents, *paths()).collect()
    assert len({tuple(r)[1:] for r in found}) == 1 and len(found) == 3
    assert found[0].count_sum == 3 * found[0].n_links
    assert align_tokens(documents.where("false"), *paths()).collect() == []


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(61, 70))
def test_common_ends_are_all_shared_numbers(a, b, end):
    first, second = np.array(sorted(a | {end})), np.array(sorted(b | {end}))
    at_first, at_second = common_ends(first, second)
    assert first[at_first].tolist() == second[at_second].tolist() == sorted(a & b | {end})
