"""Main text of web pages: flat text blocks, kept or dropped by a decision tree.

A page is cut into blocks of text at its block-level tags. A decision tree looks
at each block's word count and link density, those of its neighbours, and what
kind of element the block lies in. It is trained on a small labelled table.
"""

from __future__ import annotations

import functools
import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.llm.trees import Tree

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|svg|title|iframe|select|button)\b[^>]*(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z)|\Z)
      | <(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)
      | (?P<text>[^<]+|<)""",
    re.I | re.S | re.X,
)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_OPTIONAL_END = frozenset("p li dt dd tr td th option thead tbody tfoot colgroup".split())
_MAIN = frozenset(["article", "main"])
_ASIDE = frozenset("nav header footer aside form menu dialog fieldset head figcaption".split())
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)
_QUOTED = re.compile(r"""(?<!style=)(?:"[^"]*"|'[^']*')""", re.I)
# Words in names of elements beside the article, and those that turn such a name round.
_ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb
    breadcrumbs masthead footer sidebar aside widget widgets related share sharing social comment comments replies reply respond
    discussion disqus cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login search""".split()
)
_NOT_ASIDE_WORDS = frozenset("no not non without with has".split())

# One labelled block a line: kept; then words, link density, words and link density
# of the block before and of the one after, inside an article, inside a side element.
BLOCKS = """
1 120 0.00  80 0.0  95 0.0 1 0 | 1  45 0.05 120 0.0  60 0.0 1 0 | 1   2 0.00  40 0.0  30 0.0 1 0 | 1   8 0.00   6 1.0  50 0.0 1 0
1   1 0.00  70 0.0   9 0.0 1 0 | 1  60 0.00   0 0.0   0 0.0 1 0 | 1  14 0.30  90 0.0  80 0.0 1 0 | 1   5 1.00  60 0.0  70 0.0 1 0
1  90 0.02  60 0.0  75 0.0 0 0 | 1  35 0.00   8 0.0  90 0.0 0 0 | 1  18 0.10  80 0.0  70 0.0 0 0 | 1   9 0.00   1 1.0  60 0.0 0 0
1  12 0.00  60 0.0   4 0.0 0 0 | 1  50 0.20  40 0.0   3 1.0 0 0 | 1   3 0.00  45 0.0  55 0.0 0 0 | 1  70 0.00   0 0.0   0 0.0 0 0
1   1 1.00   1 1.0   1 1.0 1 0 | 1  12 1.00   5 1.0   0 0.0 1 0 | 1   3 0.80   2 1.0   9 0.0 1 0 | 1  30 0.95  50 0.0  60 0.0 1 0
1   2 1.00   0 0.0  60 0.0 1 0 | 1   9 0.70  60 0.0   3 1.0 1 0 | 1  20 0.90   9 1.0  12 1.0 1 0 | 1   4 1.00   0 0.0   0 0.0 1 0
0   1 1.00   1 1.0   1 1.0 0 1 | 0   2 1.00   0 0.0   1 1.0 0 1 | 0  12 0.00   9 0.0   0 0.0 0 1 | 0  40 0.00   1 1.0   9 0.0 0 1
0  25 0.00  80 0.0  30 0.0 1 1 | 0   6 0.00  70 0.0  90 0.0 1 1 | 0  90 0.00  80 0.0  70 0.0 1 1 | 0   9 0.50  60 0.0   8 0.0 0 1
0   1 1.00   1 1.0   1 1.0 0 0 | 0   3 1.00   2 1.0   4 1.0 0 0 | 0   4 0.80   3 1.0   9 0.0 0 0 | 0   2 1.00  50 0.0   2 1.0 0 0
0  20 0.90   9 1.0  12 1.0 0 0 | 0  10 0.70  60 0.0   5 0.9 0 0 | 0   6 0.60   0 0.0   3 1.0 0 0 | 0  30 0.95  60 0.0  50 0.0 0 0
"""


@functools.cache
def block_classifier() -> Tree:
    table = np.array([line.split() for row in BLOCKS.strip().splitlines() for line in row.split("|")], dtype=float)
    return Tree(table[:, 1:], table[:, 0], depth=5)


def _names_side(attributes: str, in_article: bool) -> bool:
    """Whether an element's attributes hide it or name it as one beside the article. A
    header inside an article is the headline's."""
    if _HIDDEN.search(_QUOTED.sub("", attributes)):
        return True
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            words = set(re.split(r"[-_]+", name))
            if not words & _NOT_ASIDE_WORDS and (words & _ASIDE_WORDS or ("header" in words and not in_article)):
                return True
    return False


def text_blocks(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """(text, words, link density, inside an article, inside a side element).

    A form counts as a side element unless it holds the article or most of the
    page's words: some sites put one around the whole page.
    """
    blocks, parts, linked = [], [], []
    stack: list[tuple[str, bool, int]] = []  # tag, article, side: 0, 1 or the number of a form
    forms: dict[int, int] = {}  # words by form; very many once it holds an article
    link_at: int | None = None  # depth at which the open link began

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            links = len(html.unescape("".join(linked)).split())
            article, side = stack[-1][1:] if stack else (False, 0)
            if side > 1:
                forms[side] += words
            blocks.append((text, words, min(1.0, links / words), article, side))
        parts.clear()
        linked.clear()

    for token in _TOKEN.finditer(page):
        if (text := token["text"]) is not None:
            parts.append(text)
            if link_at is not None:
                linked.append(text + " ")
            continue
        if not (tag := (token["tag"] or "").lower()):
            continue
        attributes = token["attributes"]
        if tag == "a":
            anchor = attributes.strip() and not re.search(r"\bhref\b", attributes, re.I)
            link_at = None if token["close"] or anchor else len(stack)
        if tag == "br":
            parts.append(" ")
        article, outer = stack[-1][1:] if stack else (False, 0)
        named = bool(attributes) and not token["close"] and tag not in ("html", "body", *_MAIN) and _names_side(attributes, article)
        if tag in _INLINE and not named and not (token["close"] and stack and stack[-1][0] == tag):
            continue
        flush()
        if token["close"]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                del stack[at:]
        elif tag not in _VOID and not attributes.endswith("/"):
            if tag in _OPTIONAL_END and stack and stack[-1][0] == tag:
                stack.pop()
            # A header inside an article holds its headline.
            if named or outer == 1 or (tag in _ASIDE - {"form"} and not (tag in ("header", "figcaption") and article)):
                side = 1
            elif tag == "form" and not outer:
                side = len(forms) + 2
                forms[side] = 0
            else:
                side = outer
            if tag in _MAIN and side > 1:
                forms[side] = len(page)
            stack.append((tag, article or tag in _MAIN, side))
        if link_at is not None and len(stack) < link_at:
            link_at = None
    flush()
    most = sum(block[1] for block in blocks) / 2
    return [(*block[:4], block[4] == 1 or (block[4] > 1 and forms[block[4]] <= most)) for block in blocks]


def main_text(page: str | None) -> str:
    """The page's article: its kept blocks, joined by an empty line. If any of them
    lies in an article element, blocks outside of one are dropped; articles in side
    elements, such as comments and teasers, don't count."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    own = np.array([b[1:] for b in blocks], dtype=float)
    around = np.vstack([np.zeros(2), own[:, :2], np.zeros(2)])
    kept = block_classifier().predict(np.hstack([own[:, :2], around[:-2], around[2:], own[:, 2:]])) > 0.5
    article = (own[:, 2] > 0) & (own[:, 3] == 0)
    if (kept & article).any():
        kept &= own[:, 2] > 0
    return "\n\n".join(block[0] for block, keep in zip(blocks, kept, strict=True) if keep)


def page_text(page: Column | str) -> Column:
    """Main text of each whole page; empty for null, for an empty page and for one without an article."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return F.arrow_udf(extract, "string").asNondeterministic()(page)
