"""Extract the main text of web pages by the distribution of text over lines.

Markup is stripped to lines, one per block of the page, without menus, adverts
and other page furniture. The text lengths of a few neighbouring lines are
summed. Where the sum dives the text is cut, and of the stretches between, those
in which the sum surges are the main text. Links count as empty. Text that the
page marks as its main text counts several times, and text beside it only if it
is so much longer that the mark must mean something else, such as a teaser.

Pages are read once from start to end, so time grows with their length even
where markup is broken.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import groupby

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lines whose lengths are summed.
WINDOW = 3
# Summed length that a stretch of main text reaches somewhere; on pages with less text, their largest sum.
SURGE = 80
# Summed length below which a stretch ends.
DIVE = 10
# How often text inside a main element counts. Even lines of one letter then stay above the dive.
MARKED_WEIGHT = 4
# How many times longer than all marked text other text must be to count as main text beside it.
CARRIED_BY_OTHERS = 32

# Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe noframes xmp svg math canvas object video audio".split())
# Elements that never hold main text.
FURNITURE = frozenset("head nav aside footer form menu dialog button select datalist".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
# Words in a class or id that name page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs captcha comment comments consent "
    "cookie cookies copyright dialog discussion disqus footer form gdpr legal login masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices notification overlay pager pagination paywall popup promo promotion promoted "
    "recommendations recommended related replies reply respond search share sharing sidebar signup skip social sponsor "
    "sponsored subscribe subscription teaser toolbar topbar widget widgets".split()
)
# Of these, words that also name subjects. Inside a main element they need company from PART_NAMES, or none.
SUBJECT_NAMES = frozenset(
    "copyright dialog discussion form legal login menu notice notices promotion recommendations recommended related replies "
    "reply respond search share sharing social".split()
)
# Words for parts of a page, which say nothing about its subject.
PART_NAMES = frozenset(
    "area article articles bar block body bottom box button buttons container content contents field group icons inner item "
    "items link links list main media module more outer page pages panel post posts row section site stories story top topics "
    "wrap wrapper".split()
)
# With one of these an element only says that it stands beside furniture.
BESIDE = frozenset("has with no without".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())

# Quotes count only after "=", so a stray one doesn't hide the end of a tag.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>")
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME = re.compile(r"[a-z]+")


@dataclass
class Tag:
    """A tag, or anything else that isn't text (with an empty name), and the part of the page that it takes up."""

    start: int
    end: int
    name: str = ""
    closing: bool = False
    attributes: str = ""


@dataclass
class Line:
    """Text of one block; ``linked`` is the length of its links, ``marked`` whether it is inside a main element."""

    marked: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def is_furniture(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether an element is page furniture, by its name, role, class and id."""
    if tag in FURNITURE or tag == "header" and not in_main:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
    if "hidden" in found or found.get("role") in FURNITURE_ROLES:
        return True
    for value in f"{found.get('class', '')} {found.get('id', '')}".split():
        names = set(_NAME.findall(value))
        found_names = names & FURNITURE_NAMES
        if in_main and found_names <= SUBJECT_NAMES and names - found_names - PART_NAMES:
            continue
        if found_names and not names & BESIDE:
            return True
    return False


def page_tags(page: str) -> list[Tag]:
    """Everything on the page that isn't text, in page order: tags, comments, and whole scripts and the like."""
    tags: list[Tag] = []
    pattern, last, position = _TAG, page.rfind(">"), page.find("<")
    while position >= 0:
        end = 0
        if page.startswith("<!--", position):
            end = page.find("-->", position + 4) + 3
            tags.append(Tag(position, end if end > 2 else len(page)))
        elif position > last:
            # Nothing but a comment can begin here: no tag ends any more.
            position = page.find("<!--", position)
            continue
        elif page[position + 1] in "!?":
            tags.append(Tag(position, page.index(">", position) + 1))
        else:
            m = pattern.match(page, position)
            if not m and pattern is _TAG and _PLAIN_TAG.match(page, position):
                # A quoted value takes up the rest of the page. From here on quotes don't count.
                pattern = _PLAIN_TAG
                continue
            if not m:
                position = page.find("<", position + 1)
                continue
            tag = Tag(position, m.end(), m[2].lower(), bool(m[1]), m[3])
            if tag.name in RAW and not tag.closing:
                if not tag.attributes.endswith("/"):
                    closing = re.compile(rf"</{tag.name}(?=[\s/>])", re.I).search(page, tag.end)
                    end = page.find(">", closing.end()) + 1 if closing else 0
                    tag.end = end or len(page)
                tag.name = ""
            tags.append(tag)
        position = page.find("<", tags[-1].end)
    return tags


def element_ends(tags: list[Tag], end: int) -> list[tuple[int, int]]:
    """For every opening tag where to go on after its element: the next tag and the text position.

    An element that is never closed ends before the next main element, or with
    the page; a paragraph or list item also ends before the next block.
    """
    ends = [(len(tags), end)] * len(tags)
    closed_by: dict[int, int] = {}
    opened = defaultdict(list)
    for k, tag in enumerate(tags):
        if tag.closing and opened[tag.name]:
            closed_by[opened[tag.name].pop()] = k
        elif tag.name and not tag.closing:
            opened[tag.name].append(k)
    block = main = len(tags)
    for k in range(len(tags) - 1, -1, -1):
        tag = tags[k]
        after = closed_by.get(k)
        if tag.name in ("p", "li", "dt", "dd"):
            own = block < len(tags) and tags[block].closing and tags[block].name == tag.name
            after, before = (block, None) if own else (None, block)
        else:
            before = main
        if after is not None:
            ends[k] = after + 1, tags[after].end
        elif before < len(tags):
            ends[k] = before, tags[before].start
        if tag.name in BLOCKS:
            block = k
        if tag.name in MAIN and not tag.closing:
            main = k
    return ends


def page_lines(page: str) -> list[Line]:
    """The lines of a page without furniture, in page order."""
    tags = page_tags(page)
    ends = element_ends(tags, len(page))
    lines = [Line()]
    main_depth = link = 0
    position = i = 0

    def add(text: str) -> None:
        if text:
            lines[-1].parts.append(text)
            lines[-1].linked += len(text) if link else 0

    while i < len(tags):
        tag = tags[i]
        add(page[position : tag.start])
        position = tag.end
        i += 1
        if tag.name in MAIN:
            main_depth = max(0, main_depth + (-1 if tag.closing else 1))
        if tag.name and not tag.closing and tag.name not in VOID and is_furniture(tag.name, tag.attributes, main_depth > (tag.name in MAIN)):
            main_depth -= tag.name in MAIN
            i, position = ends[i - 1]
            lines.append(Line(main_depth > 0))
        elif tag.name in BLOCKS:
            lines.append(Line(main_depth > 0))
        elif tag.name == "a":
            link = not tag.closing
        elif tag.name in ("br", "td", "th"):
            lines[-1].parts.append(" ")
    add(page[position:])
    return lines


def window_sums(lengths: list[int]) -> list[int]:
    """For every line the summed length of the WINDOW lines around it; at either end, of the outermost ones."""
    last = max(0, len(lengths) - WINDOW)
    starts = (min(max(0, i - WINDOW // 2), last) for i in range(len(lengths)))
    return [sum(lengths[start : start + WINDOW]) for start in starts]


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by line breaks; empty if there is none."""
    if not page:
        return ""
    lines = [(line, text) for line in page_lines(page) if (text := line.text())]
    stretches = []
    # Windows don't reach across the edge of a main element, so a long text doesn't carry short lines beside it.
    for marked, run in groupby(lines, lambda x: x[0].marked):
        texts, lengths = [], []
        for line, text in run:
            texts.append(text)
            lengths.append(MARKED_WEIGHT * len(text) if marked else max(0, len(text) - 2 * line.linked))
        sums = window_sums(lengths)
        dive = min(DIVE, max(sums)) or 1
        for above, stretch in groupby(zip(texts, lengths, sums), lambda x: x[2] >= dive):
            if above:
                stretches.append((marked, list(stretch)))
    # Marked and other text surge by their own measure, so a notice doesn't outdo a short article.
    kept = {marked: _surging([s for of, s in stretches if of == marked]) for marked in (True, False)}
    size = {marked: sum(length for s in kept[marked] for _, length, _ in s) for marked in kept}
    if size[False] * MARKED_WEIGHT <= CARRIED_BY_OTHERS * size[True]:
        kept[False] = []
    chosen = {id(s) for of_kind in kept.values() for s in of_kind}
    found = []
    for _, stretch in stretches:
        if id(stretch) in chosen:
            # Lines of links at either end are not part of the text.
            full = [i for i, (_, length, _) in enumerate(stretch) if length]
            found += [text for text, *_ in stretch[full[0] : full[-1] + 1]]
    return "\n".join(found)


def _surging(stretches: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int, int]]]:
    """The stretches in which the window sum surges somewhere."""
    highest = [max(total for *_, total in s) for s in stretches]
    return [s for s, total in zip(stretches, highest) if total >= min(SURGE, max(highest))]


def extract_main_text(page: Column) -> Column:
    """The main text of HTML pages, as a column.

    White space inside a block becomes one space, character references are
    decoded, blocks are joined by ``\\n``. A null or empty page, or one of
    furniture only, gives an empty string. Truncated pages and unclosed elements are read as far as they go.
    """

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extracted(page)
