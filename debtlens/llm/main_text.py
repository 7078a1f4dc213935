"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is read into blocks of text. For each block a simple classifier weighs
how much speaks for content or boilerplate: the elements around it, their class
names, its length and its share of links. These weights are the block's
capacities to the two terminals of a flow network. Edges between neighbouring
blocks, on the page and below one parent, make it costly to separate what
belongs together. The cheapest cut labels all blocks at once, so that a short
paragraph follows the article around it and an advert between two paragraphs
does not.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm.texts import measure_texts

#: Comments, declarations, tags (quoted values may hold ">") and text, in this order of preference.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[^<]+|<""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is never text of the page.
UNREAD = set("script style head noscript template svg math iframe object select textarea button canvas audio video".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr link meta source track area base col embed param".split()
)
EMPTY = {"br", "hr"}
#: Elements that end where another block begins.
SOON_OVER = set("p h1 h2 h3 h4 h5 h6".split())
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

ELEMENT_WEIGHTS = {"article": 8, "main": 6, "nav": -30, "footer": -30, "aside": -30, "form": -30, "dialog": -30, "header": -30}
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navigation navbar menu "
    "menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead header footer contentinfo copyright sidebar "
    "aside complementary widget related recommended popular share sharing social follow cookie cookies consent gdpr notice "
    "notices alert popup modal overlay newsletter subscribe subscription signup login search comment comments commentlist "
    "disqus replies reply respond discussion feedback form".split()
)
CONTENT_NAMES = set("article content entry post story main body text".split())
NEIGHBOURS, SIBLINGS = 1, 1


class Block(NamedTuple):
    """A block of text, the number of its characters in links, the open elements around it, and what speaks for these."""

    text: str
    linked: int
    around: tuple[int, ...]
    element: str
    weight: int
    in_list: bool


class Element(NamedTuple):
    """An open element: its tag, number, own weight and the weight of its names."""

    tag: str
    number: int
    weight: int
    names: int


def element_weight(tag: str, attributes: str, inside_content: bool) -> tuple[int, int]:
    """How much an element and its names speak for content (positive) or boilerplate (negative)."""
    weight, named = ELEMENT_WEIGHTS.get(tag, 0), 0
    if tag == "header" and inside_content:
        weight = 0  # the head of an article holds its title
    if attributes:
        names = {w.lower() for found in NAMES.findall(attributes) for w in WORD.findall("".join(found))}
        if names & BOILERPLATE_NAMES and not (inside_content and names & {"header"} and not names & BOILERPLATE_NAMES - {"header"}):
            named = -30
        elif names & CONTENT_NAMES:
            named = 3
        if HIDDEN.search(attributes):
            weight -= 30
    return weight, 0 if tag in ("html", "body") else named


def article_holders(blocks: list[Block], around: list[list[Element]]) -> set[int]:
    """The elements around the longest article and the longest main element; their names don't tell what these are."""
    length: dict[tuple[str, int], int] = {}
    outer: dict[tuple[str, int], tuple[list[Element], int]] = {}
    for block, elements in zip(blocks, around, strict=True):
        for depth, element in enumerate(elements):
            if element.tag in ("article", "main"):
                key = element.tag, element.number
                length[key] = length.get(key, 0) + len(block.text)
                outer[key] = elements, depth
    found = set()
    for tag in ("article", "main"):
        if longest := max((key for key in length if key[0] == tag), key=length.__getitem__, default=None):
            elements, depth = outer[longest]
            found.update(e.number for e in elements[:depth])
    return found


def surroundings(around: list[Element], holders: set[int]) -> int:
    """What the elements around a block say: each by its kind, and the nearest one with a telling name by that."""
    names = next((e.names for e in reversed(around) if e.names and e.number not in holders), 0)
    return sum(e.weight for e in around) + names


def page_blocks(html: str) -> list[Block]:
    """The blocks of text of a page in their order; markup may be broken or cut off."""
    blocks: list[Block] = []
    stack: list[Element] = []
    around: list[list[Element]] = []  # of each block
    parts: list[str] = []
    linked = links = number = at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            in_list = any(e.tag in ("li", "dt", "dd") for e in stack)
            blocks.append(Block(text, linked, tuple(e.number for e in stack), stack[-1].tag if stack else "", 0, in_list))
            around.append(stack[:])
        parts.clear()
        linked = 0

    while found := MARKUP.match(html, at):
        at = found.end()
        ends, tag, attributes = found.groups()
        if tag is None:
            text = found[0]
            if text == "<" and re.match(r"/?[a-zA-Z]", html[at : at + 2]):
                break  # a tag that the end of the page cuts off
            if text[0] != "<" or text == "<":
                parts.append(text)
                linked += len(text) if links else 0
            continue
        tag = tag.lower()
        if tag in UNREAD and not ends:
            over = re.compile(rf"</{re.escape(tag)}\b[^>]*>|\Z", re.IGNORECASE).search(html, at)
            at = over.end() if not attributes.endswith("/") else at
        elif tag == "a":
            links = 0 if ends else 1
        elif tag in EMPTY:
            parts.append(" ")
        elif tag not in INLINE:
            close_block()
            if ends:
                if any(e.tag == tag for e in stack):
                    while stack.pop().tag != tag:
                        pass
                continue
            while stack and stack[-1].tag in SOON_OVER:
                stack.pop()
            while stack and stack[-1].tag in ITEMS.get(tag, ()):
                stack.pop()
            number += 1
            inside_content = any(e.tag in ("article", "main") for e in stack)
            stack.append(Element(tag, number, *element_weight(tag, attributes, inside_content)))
    close_block()
    holders = article_holders(blocks, around)
    return [b._replace(weight=surroundings(e, holders)) for b, e in zip(blocks, around, strict=True)]


def block_weight(block: Block) -> int:
    """What speaks for content, less what speaks for boilerplate."""
    words = block.text.count(" ") + 1
    # Items of a list are short in articles too, so they follow the text around them.
    weight = block.weight + (4 if words >= 20 else 1 if words >= 8 else 0 if block.in_list else -1)
    if 2 * block.linked > len(block.text):
        weight -= 5
    return weight + (2 if block.element == "h1" else 0)


def cheapest_cut(weights: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes lie on the content side of the minimum cut.

    A positive weight is the node's capacity from the content terminal, a
    negative one its capacity to the boilerplate terminal; edges are (node,
    node, capacity) in both directions. Flow is sent along shortest paths until
    none is left; what the content terminal still reaches is content.
    """
    room: list[dict[int, int]] = [{} for _ in weights]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    left = list(weights)
    while True:
        before = {node: node for node, weight in enumerate(left) if weight > 0}
        queue, end = deque(before), None
        while queue and end is None:
            node = queue.popleft()
            for other, capacity in room[node].items():
                if capacity > 0 and other not in before:
                    before[other] = node
                    if left[other] < 0:
                        end = other
                        break
                    queue.append(other)
        if end is None:
            return [node in before for node in range(len(weights))]
        path = [end]
        while before[path[-1]] != path[-1]:
            path.append(before[path[-1]])
        steps = list(zip(path[1:], path, strict=False))
        flow = min(left[path[-1]], -left[end], *(room[a][b] for a, b in steps))
        left[path[-1]] -= flow
        left[end] += flow
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(html: str) -> str:
    """The content blocks of a page, joined by blank lines."""
    blocks = page_blocks(html)
    edges = [(i - 1, i, NEIGHBOURS) for i in range(1, len(blocks))]
    last_below: dict[int, int] = {}
    for i, block in enumerate(blocks):
        parent = block.around[-2] if len(block.around) > 1 else 0
        if parent in last_below:
            edges.append((last_below[parent], i, SIBLINGS))
        last_below[parent] = i
    content = cheapest_cut([block_weight(b) for b in blocks], edges)
    return "\n\n".join(b.text for b, kept in zip(blocks, content, strict=True) if kept)


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (empty if the page has none) and n_chars, its length in code points.

    Null and empty pages have an empty text. Repeated rows are each read; an
    empty table gives an empty result; other columns are ignored.
    """
    source = pages.select(F.struct("page_id", "url").alias("page"), "html")
    texts = measure_texts(source, "page", "html", lambda html: (main_text(html),), "text string")
    return texts.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
