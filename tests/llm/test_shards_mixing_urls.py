"""Sharding, source mixing and URL rules against plain Python versions."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest

from authtrail.llm.mixing import mix_sources, source_rates
from authtrail.llm.shards import balanced_shards
from authtrail.llm.url_filter import judge_urls, rule_table

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def rows(texts, source="a"):
    return [(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)]


def test_shards_are_contiguous_and_balanced(spark):
    texts = ["é" * (i * 37 % 211) for i in range(500)] + [None, "", "same", "same"]
    got = balanced_shards(spark.createDataFrame(rows(texts), DOCUMENTS), 7).orderBy("doc_id").collect()
    assert [r.size for r in got] == [len((t or "").encode()) + 16 for t in texts]
    assert [r.text_crc32 for r in got] == [zlib.crc32((t or "").encode()) for t in texts]
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    total, before = sum(r.size for r in got), 0
    for r in got:
        assert r.shard == before * 7 // total
        before += r.size
    for shard in range(7):
        assert [r.slot for r in got if r.shard == shard] == list(range(sum(r.shard == shard for r in got)))


def test_shards_of_odd_tables(spark):
    assert balanced_shards(spark.createDataFrame([], DOCUMENTS), 4).count() == 0
    # Null and repeated ids, and columns named like the ones that are added.
    odd = spark.createDataFrame([(None, "x", 1), (3, "y", 2), (3, "y", 3)], "doc_id INT, text STRING, shard INT")
    got = balanced_shards(odd, 2).collect()
    assert len(got) == 3 and len({(r.shard, r.slot) for r in got}) == 3


def test_sources_reach_their_weights(spark):
    # One source holds most of the text; one is null.
    table = [(i, f"{i:09d}", "en", "big" if i % 10 else None if i % 20 else "small", 9) for i in range(20_000)]
    documents = spark.createDataFrame(table, DOCUMENTS)
    rates = {r["source"]: r["rate"] for r in source_rates(documents, {"big": 1, "small": 1, None: 2}).collect()}
    assert rates == pytest.approx({"big": 0.25 / 0.9, "small": 5.0, None: 10.0})
    mixed = mix_sources(documents, {"big": 1, "small": 1, None: 2}, seed=3)
    got = mixed.collect()
    counts = Counter(r["source"] for r in got)
    for source, share in (("big", 0.25), ("small", 0.25), (None, 0.5)):
        assert counts[source] / len(got) == pytest.approx(share, abs=0.02)
    # The numbers of copies are Poisson: mean and variance agree, and so does the share of zeros.
    copies = Counter(r.doc_id for r in got if r["source"] == "small")
    drawn = [copies[i] for i in range(0, 20_000, 20)]
    mean = sum(drawn) / len(drawn)
    assert mean == pytest.approx(5, abs=0.3)
    assert sum((d - mean) ** 2 for d in drawn) / len(drawn) == pytest.approx(5, rel=0.2)
    big = Counter(r.doc_id for r in got if r["source"] == "big")
    assert 1 - len(big) / 18_000 == pytest.approx(math.exp(-0.25 / 0.9), abs=0.02)
    # Copies are numbered, and the order is not that of the ids.
    assert all(sorted(r.copy for r in got if r.doc_id == i) == list(range(1, copies[i] + 1)) for i in (0, 20, 40))
    assert sorted(got) == sorted(mix_sources(documents.repartition(3), {"big": 1, "small": 1, None: 2}, seed=3).collect())


def test_mixture_of_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], DOCUMENTS)).count() == 0
    odd = spark.createDataFrame([(None, None, None, 1)] * 3 + [(1, "", "a", 2)], "doc_id INT, text STRING, source STRING, copy INT")
    got = mix_sources(odd, epochs=50).collect()
    assert {r["source"] for r in got} == {None, "a"} and mix_sources(odd).columns == ["doc_id", "text", "source", "copy", "shuffle_key"]


RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("block", "x.net", ""),
    ("allow", "x.net", "/ok"),
]


def plain_verdict(url):
    scheme, found, rest = (url or "").partition("://")
    end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest)) if found else 0
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end]) if found else ""
    path = rest[end:].split("?")[0].split("#")[0] if found else ""
    fits = [r for r in RULES if host and (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
    return host, path, best and best[1] + best[2], best[0] if best else "allow"


def test_url_verdicts(spark):
    urls = [
        "http://WWW.Example.org/en/12?x=/es/", "https://example.org/es/", "https://example.org", "http://badexample.org/es/1",
        "ftp://a.b.org/x#y", "http://x.net", "http://x.net?q", "http://y.x.net/okay", "http://x.net/other", "no scheme", "", None,
        "http:///path", "://org/", "http://ÄB.org/", "http://a..org/z", "http://example.org/es/" + "long" * 5000,
    ]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls * 2)], "page_id INT, url STRING, rule STRING")
    got = judge_urls(pages, rule_table(spark, RULES)).orderBy("page_id").collect()
    assert [tuple(r)[2:] for r in got] == [plain_verdict(u) for u in urls * 2]
    assert judge_urls(pages.limit(0), rule_table(spark, RULES)).count() == 0
    assert {r.verdict for r in judge_urls(pages, rule_table(spark, RULES).limit(0), default="block").collect()} == {"block"}


def test_tiny_sources_stop_at_the_limit_and_leave_their_weight(spark):
    documents = spark.createDataFrame([(1, "", "tiny"), (2, "x" * 99, "small"), (3, "x" * 99_999, "a"), (4, "x" * 99_999, "b")], "doc_id LONG, text STRING, source STRING")
    rates = {r.source: r.rate for r in source_rates(documents, most_copies=50).collect()}
    size = 1 + 100 + 200_000
    assert rates["tiny"] == rates["small"] == 50
    assert rates["a"] == pytest.approx((size - 50 * 101) / 2 / 100_000) == rates["b"]
    assert mix_sources(documents.where("doc_id IN (1, 3)")).where("source = 'tiny'").count() < 11_000


def test_hosts_with_many_dots(spark):
    host = "a." * 100_000
    pages = spark.createDataFrame([(1, f"http://{host}example.org/es/x"), (2, f"http://{host}/x"), (3, "http://org")], "page_id LONG, url STRING")
    rules = rule_table(spark, [("block", "example.org", "/es/"), ("allow", "org", "")])
    found = {r.page_id: r.rule for r in judge_urls(pages, rules).collect()}
    assert found == {1: "example.org/es/", 2: None, 3: "org"}
