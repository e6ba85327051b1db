"""Extract the main text of web pages.

A page is cut into blocks at its block-level tags. The first pass decides blocks
by where they stand (menus, footers, forms and the like are out) and then by link
density, length and stop-word density. In an article, links only make a block unclear. The second pass gives the short or unclear
blocks the label of the nearest decided block, preferring their own section. On a page with
an article only the article's blocks count for that. Where no block is decided to be
text, all unclear ones are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.quality import STOP_WORDS

#: Elements whose content is never text of the page. What else a head holds is in no
#: need of hiding: any text there ends the head and belongs to the body.
HIDDEN = {
    name: re.compile(rf"</{name}\s*>", re.IGNORECASE)
    for name in "noscript template textarea select button svg iframe object video audio canvas title".split()
}
#: Elements inside a line; every other tag ends a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that hold blocks and so tell where a block stands.
SECTIONS = frozenset("article aside body center details dialog div dl fieldset footer form header main menu nav ol section table ul".split())
OUTSIDE = frozenset("aside dialog footer form header menu nav".split())
MAIN = frozenset("article main".split())
#: Words in class, id or role names of what surrounds a page's text.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disqus footer header masthead menu menubar modal nav navbar navigation newsletter "
    "notice notices notification pagination pager popup promo promotion related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription teaser toolbar widget".split()
)

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
HIDES = re.compile(r"(?:^|\s)hidden(?![^\s=/])", re.IGNORECASE)
QUOTED = re.compile("\"[^\"]*\"|'[^']*'")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")

LONG_WORDS = 15
MOST_LINKED = 0.5
LEAST_STOP_WORDS = 0.1
_STOP = frozenset(STOP_WORDS)


@dataclass
class TextBlock:
    text: str
    linked: int  # characters in links
    section: int  # the innermost section around it
    outside: bool  # stands in a menu, footer, form ...
    main: bool  # stands in an article
    good: bool | None = None


def blocks_of(html: str) -> list[TextBlock]:
    """The non-empty text blocks of a page, in order."""
    blocks: list[TextBlock] = []
    parts: list[str] = []
    # Name, number, whether it is outside the text, in an article, an article's own header.
    open_sections: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]
    linked = in_link = count = at = 0
    hidden = False  # the block that has begun isn't shown
    unclosed: set[str] = set()  # hidden elements that no tag closes any more

    def end_block(heading: bool = False) -> None:
        nonlocal linked, hidden
        if text := " ".join(unescape("".join(parts)).split()):
            _, section, outside, main, header = open_sections[-1]
            outside = outside or hidden or (header and not heading)
            blocks.append(TextBlock(text, linked, section, outside, main, good=True if header and not outside else None))
        parts.clear()
        linked, hidden = 0, False

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * in_link

    while tag := TAG.search(html, at):
        add(html[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag[2], (tag[3] or "").lower(), tag[4]
        if name in HIDDEN:
            if not closing and not attributes.endswith("/") and name not in unclosed:
                if end := HIDDEN[name].search(html, at):
                    at = end.end()
                else:
                    unclosed.add(name)
        elif name == "br":
            add(" ")
        elif name == "a":
            in_link = int(not closing)
        elif name and name not in INLINE:
            end_block(bool(closing) and name in HEADINGS)
            if name not in SECTIONS:
                hidden = not closing and _is_hidden(attributes)
                continue
            in_link = 0
            if not closing:
                count += 1
                _, _, outside, main, header = open_sections[-1]
                around = _surroundings(name, attributes)
                # An article's own header has its headline.
                header = header or (main and around == {"header"})
                outside = outside or bool(around and not (main and around == {"header"})) or _is_hidden(attributes)
                open_sections.append((name, count, outside, main or name in MAIN, header))
            elif any(name == x[0] for x in open_sections):
                while open_sections.pop()[0] != name:
                    pass
        elif name and not closing and _is_hidden(attributes):
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else at
    add(html[at:])
    end_block()
    return blocks


def _is_hidden(attributes: str | None) -> bool:
    """Does an element have the attribute `hidden`?"""
    return bool(attributes) and "hidden" in attributes.lower() and bool(HIDES.search(QUOTED.sub("", attributes)))


def _surroundings(name: str, attributes: str | None) -> set[str]:
    """What an element's name, class, id and role say that it is, if it surrounds the
    text. For an article or the body a whole name must say so: "comment", not
    "has-comments"."""
    around = {name} & OUTSIDE
    if attributes:
        names = " ".join(NAMES.findall(attributes)).replace('"', " ").replace("'", " ")
        words = names.lower().split() if name in MAIN or name == "body" else [w.lower() for w in WORDS.findall(names)]
        around |= SURROUNDINGS.intersection(words)
    return around


def main_text(html: str) -> str:
    """The text of the page's article: its blocks joined by newlines, each with
    single spaces and decoded character references. Empty if there is none."""
    blocks = blocks_of(html)
    inside = [b for b in blocks if not b.outside]
    in_main = sum(len(b.text) for b in inside if b.main)
    has_article = 2 * in_main >= sum(len(b.text) for b in inside)
    for block in blocks:
        words = block.text.split()
        if block.outside or (has_article and not block.main):
            block.good = False
        elif block.good:  # a headline
            continue
        elif block.linked > MOST_LINKED * len(block.text):
            # An article may list links of its own.
            block.good = None if has_article else False
        elif len(words) >= LONG_WORDS and sum(w in _STOP for w in words) >= LEAST_STOP_WORDS * len(words):
            block.good = True
    if not any(b.good for b in blocks):
        return "\n".join(b.text for b in blocks if b.good is None)
    decided = [(i, b.section, b.good) for i, b in enumerate(blocks) if b.good is not None]
    by_section: dict[int, list[tuple[int, bool]]] = {}
    for i, section, good in decided:
        by_section.setdefault(section, []).append((i, good))
    telling = [not b.outside and (b.main or not has_article) for b in blocks]
    labels = _nearest(blocks, by_section, [(i, good) for i, _, good in decided if telling[i]])
    return "\n".join(b.text for b, good in zip(blocks, labels, strict=True) if good)


def _nearest(blocks: list[TextBlock], by_section: dict, others: list) -> list[bool]:
    """Each block's own label, or that of the nearest decided block of its section,
    else of the page; of two as near, a good one. A page with none decided is text."""
    labels = []
    cursor: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.good is not None:
            labels.append(block.good)
            continue
        key = block.section if block.section in by_section else -1
        near = by_section.get(key, others)
        j = cursor.get(key, 0)
        while j < len(near) and near[j][0] < i:
            j += 1
        cursor[key] = j
        around = near[max(0, j - 1) : j + 1]
        labels.append(min(around, key=lambda d: (abs(d[0] - i), not d[1]))[1] if around else True)
    return labels


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text (the main text) of each row of `pages` (page_id, url,
    html). A null page is an empty one, and the text is then empty, never null.
    Rows with equal or null ids are treated alike; other columns are ignored."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(html.as_py() or "") for html in batch.column(2)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    read = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return read.mapInArrow(extract, "page_id long, url string, text string")
