"""Language and quality models by held-out accuracy, tokens against the sentencepiece library."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece

from authtrail.llm import jobs
from authtrail.llm.boosting import fit_trees
from authtrail.llm.language import fit_languages, identify
from authtrail.llm.piece_tokenizer import encode_and_decode
from authtrail.llm.quality import document_statistics, judge_quality
from corpus_pipeline import apply_quality_rules

ODD_TEXTS = [None, "", " ", "\n\n", "1234 !?", "a", "Ünï", "x" * 50_000, "a b c " * 3000, "\x00\x1c\x85 b\xa0c"]


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_language_of_held_out_documents(spark, small_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = jobs.document_languages(spark, small_dir).collect()
    held_out = [r for r in got if r.held_out]
    assert len(got) == len(truth) and len(held_out) > 200
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) / len(held_out) > 0.97
    assert all(0 <= r.score <= 1 for r in got) and sum(r.accepted for r in got) / len(got) > 0.97


def test_language_of_odd_texts(spark):
    english = ["the cat sat on the mat and the dog ran to the house with them"] * 5
    german = ["der Hund und die Katze sind nicht auf dem Tisch, sondern unter ihm"] * 5
    rows = [(t, "en", 1) for t in english] + [(t, "de", 1) for t in german] + [(t, None, 1) for t in ODD_TEXTS]
    table = spark.createDataFrame(rows, "text STRING, lang STRING, score INT")
    model = fit_languages(table)
    got = [r.f for r in table.select(identify(table["text"], model, spark).alias("f")).collect()]
    assert [r.lang_pred for r in got[:10]] == ["en"] * 5 + ["de"] * 5 and all(r.accepted for r in got[:10])
    assert [r.lang_pred for r in got[10:15]] == ["und"] * 5 and not any(r.accepted for r in got[10:15])
    assert {r.lang_pred for r in got[15:]} <= {"en", "de"}
    # Text in a script that no learned language uses is far from everything.
    strange = spark.createDataFrame([("これは日本語の文章で、学習した言語のどれにも似ていません。" * 5,)], "text STRING")
    assert not strange.select(identify(strange["text"], model, spark).alias("f")).first().f.accepted
    empty = fit_languages(table.limit(0))
    assert {r.f.lang_pred for r in table.select(identify(table["text"], empty, spark).alias("f")).collect()} == {"und"}


def test_mislabelled_texts_are_rejected(spark):
    rnd = random.Random(4)
    words = "the cat dog sat on mat house and ran to with them from there when they were not at home".split()
    # Made up for the test: a few texts that carry the wrong language.
    wrong = ["これは日本語の文章で、学習した言語のどれにも似ていません。" * 3, "zqxj vkqz xxqj wqzk " * 6, "Это предложение написано по-русски. " * 3]
    texts = [" ".join(rnd.choices(words, k=25)) for _ in range(300)] + wrong
    table = spark.createDataFrame([(t, "en") for t in texts], "text STRING, lang STRING")
    model = fit_languages(table)
    got = {r.text: r.f.accepted for r in table.select("text", identify(table["text"], model, spark).alias("f")).collect()}
    assert [got[t] for t in wrong] == [False] * 3 and all(got[t] for t in texts[:300])


def test_copies_teach_a_language_once(spark):
    texts = [f"the {a} sat on the {b} and ran" for a in ("cat", "dog", "bird") for b in ("mat", "house")]
    once = spark.createDataFrame([(t, "en") for t in texts], "text STRING, lang STRING")
    copied = once.unionByName(spark.createDataFrame([(texts[0], "en")] * 3000, once.schema))
    assert np.array_equal(fit_languages(copied).centroids, fit_languages(once).centroids)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_text_counts_equal_plain_ones(spark):
    rnd = random.Random(3)
    parts = ["a", "b", "cc", "É", " ", " ", "\n", "\t", "#", "<é>", "\x1c", "\xa0", "line one\n", "line one\n"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 80))) for _ in range(300)] + [t for t in ODD_TEXTS if len(t or "") < 9999]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id INT, text STRING, n_words INT")
    got = document_statistics(table).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in got] == [plain_counts(t) for t in texts]


def test_quality_of_labelled_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    known = labels.select("doc_id", labels["quality"].alias("label")).where("doc_id % 2 = 1")
    judged = judge_quality(documents, labels.where("doc_id % 2 = 0")).join(known, "doc_id").collect()
    good, bad = [[r.kept for r in judged if r.label == q] for q in (1, 0)]
    assert sum(good) / len(good) > 0.97 and sum(bad) / len(bad) < 0.15


def test_quality_of_odd_tables(spark):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id INT, text STRING")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id INT, quality INT")
    got = judge_quality(table, none, min_words=1).orderBy("doc_id").collect()
    assert [r.kept for r in got] == [False, False, False, False, True, True, True, True, False, True]
    assert judge_quality(table.limit(0), none).count() == 0


def test_quality_rules_reject_row_by_row(spark, tmp_path):
    spark.createDataFrame([], "doc_id INT, quality INT").write.parquet(f"{tmp_path}/labels.parquet")
    bad = "again and again " * 20
    rows = [(None, "a good text"), (None, bad), (3, "another good text"), (3, bad), (4, bad), (None, None)]
    table = spark.createDataFrame(rows, "doc_id INT, text STRING")
    got = apply_quality_rules(spark, table, str(tmp_path))
    assert got.columns == table.columns and {tuple(r) for r in got.collect()} == {rows[0], rows[2]}


def test_constraints_hold():
    rnd = np.random.default_rng(0)
    rows = rnd.random((3000, 3))
    # The second feature helps up to a point and then harms; the constraint allows it only to help.
    labels = ((rows[:, 0] + 2 * np.abs(rows[:, 1] - 0.7) + rnd.normal(0, 0.1, 3000)) < 0.8).astype(float)
    trees = fit_trees(rows, labels, [-1, 1, 0])
    grid = np.tile(rows[:200], (2, 1))
    for feature, sign in ((0, -1), (1, 1)):
        lower, upper = grid[:200].copy(), grid[200:].copy()
        upper[:, feature] += rnd.random(200)
        assert (sign * (trees.probability(upper) - trees.probability(lower)) >= -1e-12).all()
    assert np.mean((trees.probability(rows) > 0.5) == labels) > 0.8


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rnd = random.Random(1)
    parts = ["a", "th", "e", " ", "  ", "\n", "\t", "▁", "ng", "i", "日本", "é", "😀", "12", "\x00", "The", "ing", "   ", "!!", "<s>"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(3000)] + ODD_TEXTS + [" " * 77 + "x", "th" * 3000]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id INT, text STRING, n_tokens INT")
    got = encode_and_decode(table, path, with_ids=True).orderBy("doc_id").collect()
    for text, row in zip(texts, got, strict=True):
        ids = library.encode(text or "", add_eos=True)
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(library.decode(ids).encode()).hexdigest()
