"""Web archives by exact round trip, and main text of small pages."""

from __future__ import annotations

import html
import random
import re
import time
from hashlib import sha1

import pytest

from authtrail.llm.main_text import extract_main_text, main_text
from authtrail.llm.warc import store_and_read_back

FAKE = (
    "text\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    "WARC/1.1\r\nno header WARC/1.1\r\n"
)


def expected(pages):
    first = {}
    for number, _, payload in pages:
        first[payload or ""] = max(number, first.get(payload or "", number))
    out = []
    for number, _, payload in pages:
        raw, owner = (payload or "").encode(), first[payload or ""]
        revisit = len(raw) >= 1000 and owner != number
        out.append((number, len(raw), sha1(raw).hexdigest(), "revisit" if revisit else "response", owner if revisit else None))
    return sorted(out)


@pytest.mark.parametrize("piece", ["128m", "9k"])
def test_archives_return_every_page(spark, piece):
    payloads = ["<p>é</p>" * (i * 13 % 300) for i in range(120)] + [None, "", FAKE, FAKE * 40, "x" * 999, "x" * 999]
    payloads += ["y" * 1000] * 30 + [FAKE * 40, "\r\n\r\n", "WARC/1.1\r\n", "z" * 50_000]
    pages = [(i, None if i % 7 == 0 else f"http://a/{i}\r\nX: y", p) for i, p in enumerate(payloads)]
    table = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING").repartition(3)
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Small pieces cut records, and the text that separates them, in the middle.
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    try:
        got = sorted((tuple(r) for r in store_and_read_back(table).collect()), key=lambda r: r[0])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert got == expected(pages)


def test_archives_of_pages_without_or_with_repeated_ids(spark):
    rows = [(None, "a" * 2000), (3, "a" * 2000), (3, "a" * 2000), (1, "a" * 2000), (None, "b" * 2000), (None, "b" * 2000), (3, "c" * 2000)]
    table = spark.createDataFrame([(i, None, p) for i, p in rows], "page_id BIGINT, url STRING, html STRING")
    got = [(r.page_id or 0, r.record_type, r.refers_to or 0) for r in store_and_read_back(table).collect()]
    assert sorted(got) == [
        (0, "response", 0), (0, "response", 0), (0, "revisit", 3), (1, "revisit", 3), (3, "response", 0), (3, "response", 0), (3, "response", 0),
    ]


def test_archives_of_no_pages(spark):
    assert store_and_read_back(spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING")).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>"</p>"</script></head><body class="has-sidebar">
<header>Site</header><div id="top-menu"><a href="/">Home</a></div>{open}<h1>Head&amp;line</h1><p>First   <b>long</b> paragraph&nbsp;with
enough words to be the main text of the page, which is what it is.</p><div class="ad"><div>Buy</div>now</div><p>Short.</p>{close}
<aside>Beside</aside><section class="comments"><p>A reader says a lot of things here, at some length, to be mistaken for text.</p></section>
<form><p>Subscribe</p></form><footer>Foot</footer></body></html>"""
TEXT = "Head&line\nFirst long paragraph with enough words to be the main text of the page, which is what it is.\nShort."


@pytest.mark.parametrize("tags", [("<article>", "</article>"), ("<main>", "</main>"), ("<div>", "</div>"), ("", "")])
def test_main_text_without_furniture(tags):
    assert main_text(PAGE.format(open=tags[0], close=tags[1])) == TEXT


def test_main_text_outside_a_marked_card():
    paragraphs = [f"Paragraph {i} of a long text in plain blocks, with enough words to be what the page is about." for i in range(4)]
    text = "".join(f"<div>{p}</div>" for p in ["Heading", *paragraphs, "End."])
    card = "<article><p>Small card</p></article>"
    for page in (text + card, card + text):
        assert [line for line in main_text(page).split("\n") if line != "Small card"] == ["Heading", *paragraphs, "End."]
    # Short lines beside a marked text are no surge; short lines inside it are no dive.
    marked = ["Title", *paragraphs, *"abcdef", paragraphs[0]]
    page = f"<div>Posted on Monday</div><article>{''.join(f'<p>{p}</p>' for p in marked)}</article><div>All rights reserved</div>"
    assert main_text(page) == "\n".join(marked)


def test_short_article_beside_a_long_notice():
    notice = "<div>We have changed our terms of use, and by reading on you agree to all of them, every day anew. Thank you.</div>"
    for text in ("Short text.", "A text of one line, which says little."):
        assert main_text(f"{notice}<article><p>{text}</p></article>{notice}") == text


def test_blocks_named_after_their_subject():
    blocks = [("related-work", True), ("search-results", True), ("discussion-of-errors", True), ("related-posts", False), ("ad-slot", False), ("share", False)]
    page = "".join(f'<section class="{name}"><p>The part on {name} has a text of its own.</p></section>' for name, _ in blocks)
    assert main_text(f"<article>{page}</article>") == "\n".join(f"The part on {name} has a text of its own." for name, kept in blocks if kept)


@pytest.mark.parametrize("seed", range(20))
def test_generated_pages_return_their_article(seed):
    """Articles of random blocks amid random furniture, made up for the test."""
    rnd = random.Random(seed)

    def words(low, high):
        return " ".join(rnd.choice(("plain", "a &lt; b", "caf\u00e9", "text", "x&amp;y", "<b>bold</b>", "it\n  goes")) for _ in range(rnd.randint(low, high)))

    def furniture():
        kind = rnd.choice(('nav', 'aside', 'footer', 'form', 'div class="ad box"', 'div id=cookie-notice', 'ul class="share-buttons"', "script", "style", "!-- "))
        if kind == "!-- ":
            return f"<!-- {words(1, 30)} <p> -->"
        return f"<{kind}><div>{words(1, 60)}</div></{kind.split()[0]}>"

    blocks = [(rnd.choice(("p", "h2", "li", "blockquote", "div", "pre")), words(1, 40)) for _ in range(rnd.randint(1, 30))]
    body = "".join(f'<{tag} title="a > b">{text}</{tag}>' + (furniture() if rnd.random() < 0.2 else "") for tag, text in blocks)
    page = f"<html><body>{furniture()}<article>{body}</article>{furniture()}{furniture()}</body></html>"
    assert main_text(page) == "\n".join(" ".join(html.unescape(re.sub("</?b>", "", text)).split()) for _, text in blocks)


@pytest.mark.parametrize("broken", ["<a ", "<nav><article>x", '<a x=">"', '<a "> "', "<script></script", '<div class="ad">', "<p class=ad>x", "<!--"])
def test_broken_markup_is_read_in_one_pass(broken):
    # Reading again from every tag would take minutes here.
    start = time.perf_counter()
    main_text(broken * (1_000_000 // len(broken)))
    assert time.perf_counter() - start < 20


def test_main_text_of_odd_pages(spark):
    pages = [None, "", "plain", "<nav>only</nav>", "<p>cut &am", "<article><p>a<p>b<br>c</article>", "<p>x" * 20_000, "<a <b <c"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id INT, html STRING")
    got = [r.text for r in table.select("page_id", extract_main_text(table["html"]).alias("text")).orderBy("page_id").collect()]
    assert got[:6] == ["", "", "plain", "", "cut &am", "a\nb c"]
    assert got[6] == "\n".join("x" * 20_000)
