"""Main text of web pages, by a minimum cut between content and boilerplate.

A page is a row of text blocks. What a block's elements, names, links and length
say about it becomes a capacity to one of two terminals; neighbours on the page
and blocks of one element are tied together. The cheapest cut gives each block
its side, so that a short line follows the text around it.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.inputs import read_table

# A quote opens a value only right after "="; a tag or value left open reaches to the end of the page.
VALUE = r"""\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^\s>\"'][^\s>]*"""
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:{VALUE})?)*)(?:>|\Z)|[^<]+|<", re.S)
ATTRIBUTE = re.compile(rf"([a-zA-Z-]+)\s*(?:=\s*({VALUE}))?")
NAME_PARTS = re.compile(r"[a-z]+")

SKIPPED = set("script style noscript template head title svg math textarea select iframe object canvas audio video".split())
# Elements whose contents are plain characters up to their own closing tag.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "title", "textarea", "iframe")}
SCRIPT_PARTS = re.compile(r"<!--|-->|<(/?)script(?=[\s/>])", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that a new one of the same row ends when they were left open.
CLOSES = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

CONTENT_TAGS = {"article": 4.0, "main": 3.0, "blockquote": 0.5, "p": 0.5, "pre": 1.0}
OTHER_TAGS = {"nav": 9.0, "footer": 9.0, "aside": 9.0, "form": 9.0, "menu": 9.0, "dialog": 9.0, "button": 9.0, "header": 5.0}
CONTENT_NAMES = set("article content entry post story body text main".split())
OTHER_NAMES = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer
    hidden menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related share sharing sidebar social
    sponsor sponsored subscribe subscription toolbar widget complementary contentinfo search alert""".split())


@dataclass
class Element:
    tag: str
    parent: "Element | None" = None
    depth: int = 0
    score: float = 0.0  # for content, with all that holds it
    in_text: bool = False


@dataclass
class Block:
    element: Element
    words: list[str] = field(default_factory=list)
    linked: int = 0

    def score(self) -> float:
        size = sum(map(len, self.words))
        density = self.linked / size
        return self.element.score + min(2.0, size / 100) - 0.5 - (3.0 * density if density > 0.5 else 0.0)


def _element(tag: str, attributes: str, parent: Element) -> Element:
    found = Element(tag, parent, parent.depth + 1, parent.score, parent.in_text or tag in ("article", "main"))
    found.score += CONTENT_TAGS.get(tag, 0.0)
    if tag != "header" or not parent.in_text:
        found.score -= OTHER_TAGS.get(tag, 0.0)
    if attributes:
        names: set[str] = set()
        for name, value in ATTRIBUTE.findall(attributes):
            name = name.lower()
            if name in ("class", "id", "role"):
                names.update(NAME_PARTS.findall(value.lower()))
            elif name == "hidden" or name == "style" and "display:none" in value.replace(" ", "").lower():
                names.add("hidden")
        if names & OTHER_NAMES:
            found.score -= 9.0
        elif names & CONTENT_NAMES:
            found.score += 2.0
    return found


def _raw_end(page: str, tag: str, start: int) -> int:
    """Where the closing tag of a raw element begins whose contents start at ``start``; -1 without one.

    Inside a comment of a script, an inner script's closing tag ends only that one.
    """
    if tag == "script":
        comment = inner = False
        part = SCRIPT_PARTS.search(page, start)
        while part:
            after = part.end()
            if part[0] == "<!--":
                comment, after = True, after - 2  # its dashes may also end it
            elif part[0] == "-->":
                comment = inner = False
            elif not part[1]:
                inner = comment
            elif inner:
                inner = False
            else:
                return part.start()
            part = SCRIPT_PARTS.search(page, after)
    end = RAW[tag].search(page, start)
    return end.start() if end else -1


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without those that hold no text."""
    at = Element("")
    blocks, link, skip = [Block(at)], None, ""  # link: the piece that an open link starts with
    pieces: list[str] = []

    def end_link() -> None:
        nonlocal link
        if link is not None:
            blocks[-1].linked += sum(map(len, "".join(pieces[link:]).split()))
        link = None

    def end_block() -> None:
        end_link()
        blocks[-1].words += "".join(pieces).split()
        pieces.clear()

    place, unclosed = 0, set()
    while match := MARKUP.match(page, place):
        place = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            if not skip and match[0][:2] not in ("<!", "<?"):
                pieces.append(html.unescape(match[0]))
            continue
        tag = tag.lower()
        if tag in RAW and not closing and not attributes.endswith("/") and tag not in unclosed:
            end = _raw_end(page, tag, place)
            if end < 0:
                unclosed.add(tag)
            else:
                place = end
        if skip:
            if closing and tag == skip or skip == "head" and tag == "body":
                skip = ""
            if skip or tag != "body":
                continue
        if tag in SKIPPED:
            if not closing and not attributes.endswith("/"):
                skip = tag
            continue
        if tag == "a":
            end_link()
            link = None if closing else len(pieces)
            continue
        if tag in INLINE:
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        end_block()
        if closing:
            up = at
            while up is not None and up.tag != tag:
                up = up.parent
            if up is not None and up.parent is not None:
                at = up.parent
        elif tag not in VOID:
            if at.tag in CLOSES.get(tag, ()) or at.tag == "p":
                at = at.parent
            at = _element(tag, attributes, at)
        if blocks[-1].words:
            blocks.append(Block(at))
        else:
            blocks[-1].element = at
    end_block()
    return [x for x in blocks if x.words]


def _distance(a: Element, b: Element) -> int:
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def cut(scores: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Sides of a minimum cut: a positive score pulls to content, a tie keeps two together.

    A node that its ties can't outweigh is on its own side in every minimum cut,
    and its ties then pull on its neighbours. What is left goes through max-flow.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), tie in ties.items():
        near[a][b] = near[a].get(b, 0.0) + tie
        near[b][a] = near[b].get(a, 0.0) + tie
    pull, side = list(scores), [None] * len(scores)
    waiting = deque(range(len(scores)))
    while waiting:
        k = waiting.popleft()
        if side[k] is None and abs(pull[k]) > sum(near[k].values()):
            side[k] = pull[k] > 0
            for other, tie in near[k].items():
                pull[other] += tie if side[k] else -tie
                del near[other][k]
                waiting.append(other)
    left = [k for k in range(len(scores)) if side[k] is None]
    if left:
        content = _source_side(left, pull, near)
        for k in left:
            side[k] = k in content
    return side


def _source_side(nodes: list[int], pull: list[float], near: list[dict[int, float]]) -> set[int]:
    """Nodes still reached from the source when shortest augmenting paths have filled the network."""
    source, sink = -1, -2
    room = {k: {j: near[k][j] for j in near[k]} for k in nodes} | {source: {}, sink: {}}
    for k in nodes:
        room[source][k], room[k][source] = max(pull[k], 0.0), 0.0
        room[k][sink], room[sink][k] = max(-pull[k], 0.0), 0.0
    while True:
        back, queue = {source: source}, deque([source])
        while queue and sink not in back:
            k = queue.popleft()
            for j, free in room[k].items():
                if free > 1e-9 and j not in back:
                    back[j] = k
                    queue.append(j)
        if sink not in back:
            return set(back) - {source}
        path, k = [], sink
        while k != source:
            path.append((back[k], k))
            k = back[k]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str) -> str:
    """The content blocks of a page, one per line; empty if there are none."""
    blocks = text_blocks(page)
    ties: dict[tuple[int, int], float] = {}
    last_in: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if k:
            ties[k - 1, k] = 1.0 / (1 + _distance(blocks[k - 1].element, block.element))
        parent = id(block.element.parent)
        if last_in.get(parent, k - 1) != k - 1:
            ties[last_in[parent], k] = 0.5
        last_in[parent] = k
    sides = cut([x.score() for x in blocks], ties)
    return "\n".join(" ".join(x.words) for x, content in zip(blocks, sides) if content)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points), one row per row of ``pages``. Null html is an empty page."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(x) for x in batch], dtype=object)

    found = pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
