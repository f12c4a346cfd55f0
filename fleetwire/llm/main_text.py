"""Extract the main text of web pages by a minimum cut.

A page is cut into text blocks. Where a block stands in the document and how it
reads give two costs: of calling it content and of calling it boilerplate. They
become its capacities from the source and to the sink. Blocks that follow each
other, and more so those in the same container, are joined by smoothness edges:
parting them costs something. The minimum cut is the cheapest labelling of the whole
page, so a doubtful block goes with its surroundings.

A class such as "sidebar", or a form, only makes an area doubtful, because themes put
such names on wrappers of whole pages. The doubt is a node of its own in the graph. It
costs once for the area, however much text is inside, so a caption or notice goes and
an article stays.
"""

from __future__ import annotations

import html
import re
from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwire._workers import ship_by_value
from fleetwire.sources.tables import read_table

#: Elements whose text a reader never sees as text.
RAW = "script|style|noscript|template|textarea|title|svg|iframe|select|button|object"
#: Elements that may wrap several blocks.
CONTAINERS = set("html head body nav header footer aside article main section div form ul ol dl table figure fieldset blockquote dialog menu details".split())
#: Elements that start a new block without wrapping others.
BREAKS = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr address caption figcaption summary legend center".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())

BOILERPLATE_TAGS = set("head nav header footer aside menu dialog".split())
CONTENT_TAGS = {"article", "main"}
LISTS = {"ul", "ol", "dl"}
#: Breaks that may hold other blocks, with the tags that end them when left open.
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
#: Words in class, id or role that cast doubt on an element or speak for it.
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb "
    "breadcrumbs header masthead footer foot sidebar aside widget related recommended share sharing social comment comments disqus "
    "respond reply replies cookie cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe signup login "
    "search pagination pager toolbar copyright legal complementary contentinfo".split()
)
CONTENT_NAMES = set("article content post entry story main body maintext articlebody".split())

#: A name that starts like this is an area of readers' comments.
_COMMENTS = re.compile(r"(?:comments?|disqus|respond|repl(?:y|ies))(?![a-z])", re.I)

#: Costs of mislabelling by place: a block in a certain or likely area, and a doubtful area once.
CERTAIN, LIKELY, DOUBT = 12.0, 2.0, 5.0
#: The same for a plain list inside content, whose items may be links only, such as sources.
LISTED = 5.0
#: Cost of parting two neighbours, and further cost if they share a container.
ADJACENT, SAME_CONTAINER = 0.5, 1.0

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _place(tag: str, attributes: str, outer: float, doubtful: bool) -> tuple[float, bool | None]:
    """How strongly an element speaks for (above 0) or against its text, and its doubt.

    The doubt is True for a doubtful area of its own, False for none, and None for that
    of the element around it.
    """
    if outer <= -CERTAIN:
        return outer, False
    names, comments = set(), False
    if attributes and tag not in {"body", "html"}:
        for found in _NAMES.findall(attributes):
            names.update(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(found)).lower()))
            comments = comments or any(map(_COMMENTS.match, "".join(found).split()))
    if comments or tag in BOILERPLATE_TAGS and not (tag == "header" and outer > 0):
        return -CERTAIN, False
    doubt = tag == "form" or tag != "main" and bool(names & BOILERPLATE_NAMES)
    if tag in CONTENT_TAGS:
        return LIKELY, doubt
    if doubt:
        return 0.0, True
    if tag in LISTS and outer > 0 and not doubtful:
        return max(outer, LISTED), None
    return (LIKELY if names & CONTENT_NAMES and not doubtful else outer), None


def text_blocks(page: str) -> list[tuple[str, float, int, int, int]]:
    """Text, place, container, linked characters and doubtful area of every block in page order.

    Containers and areas are numbers; area 0 stands for no doubt.
    """
    blocks: list[tuple[str, float, int, int, int]] = []
    open_tags: list[tuple[str, float, int, int]] = [("", 0.0, 0, 0)]
    text: list[str] = []
    linked = count = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked
        if line := " ".join("".join(text).split()):
            _, place, container, area = open_tags[-1]
            blocks.append((line, place, container, linked, area))
        text.clear()
        linked = 0

    def open_tag(tag: str, attributes: str) -> None:
        nonlocal count
        _, outer, container, area = open_tags[-1]
        place, doubt = _place(tag, attributes, outer, area > 0)
        if tag in CONTAINERS or doubt or place < outer:
            count += 1
            open_tags.append((tag, place, count, area if doubt is None else count * doubt))

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            piece = html.unescape(page[at : token.start()])
            text.append(piece)
            linked += len(piece) * in_link
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["close"]
        elif tag == "br":
            text.append(" ")
        elif tag in BREAKS or tag in CONTAINERS:
            end_block()
            while open_tags[-1][0] in BREAKS and tag in ITEMS.get(open_tags[-1][0], {tag}):
                open_tags.pop()
            if not token["close"]:
                open_tag(tag, token["rest"])
            elif tag in CONTAINERS and any(opened[0] == tag for opened in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
    text.append(html.unescape(page[at:]))
    end_block()
    return blocks


def content_cost(line: str, place: float, linked: int) -> float:
    """What the block says for being content, less what it says against it."""
    words = line.count(" ") + 1
    return place + min(words, 40) / 10 - 1 - 4 * linked / len(line)


def minimum_cut(
    gains: list[float], edges: list[tuple[int, int, float]], one_way: list[tuple[int, int, float]] | None = None
) -> list[bool]:
    """True for nodes on the source side of the cheapest cut.

    A node with positive gain hangs on the source by that capacity, one with a
    negative gain on the sink. An edge costs its weight when its ends are parted, one
    of ``one_way`` only with its first end on the source side. Flow is pushed along
    shortest paths from each node in turn; what a node with flow left can reach stays
    on the source side, since no later path can lead through it.
    """
    n = len(gains)
    room: list[dict[int, float]] = [{} for _ in range(n)]
    both = [(a, b, weight, weight) for a, b, weight in edges] + [(a, b, weight, 0.0) for a, b, weight in one_way or ()]
    for a, b, there, back in both:
        room[a][b] = room[a].get(b, 0) + there
        room[b][a] = room[b].get(a, 0) + back
    supply, demand = [max(g, 0.0) for g in gains], [max(-g, 0.0) for g in gains]
    kept = [False] * n
    for start in range(n):
        while supply[start] > 1e-9 and not kept[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, free in room[a].items():
                    if free > 1e-9 and b not in came and not kept[b]:
                        came[b] = a
                        if demand[b] > 1e-9:
                            end = b
                            break
                        queue.append(b)
            if end is None:
                for i in came:
                    kept[i] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            path.reverse()
            flow = min(supply[start], demand[end], *(room[a][b] for a, b in zip(path, path[1:])))
            supply[start] -= flow
            demand[end] -= flow
            for a, b in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return kept


def main_text(page: str | None) -> str:
    """The content blocks of a page, one a line; empty if it has none."""
    blocks = text_blocks(page or "")
    gains = [content_cost(line, place, linked) for line, place, _, linked, _ in blocks]
    edges = [
        (i, i + 1, ADJACENT + SAME_CONTAINER * (a[2] == b[2])) for i, (a, b) in enumerate(zip(blocks, blocks[1:]))
    ]
    last_in: dict[int, int] = {}
    for i, block in enumerate(blocks):
        # The next block of the same container, when others stand between them.
        if last_in.get(block[2], i) < i - 1:
            edges.append((last_in[block[2]], i, SAME_CONTAINER))
        last_in[block[2]] = i
    areas = {area: len(blocks) + i for i, area in enumerate(sorted({block[4] for block in blocks} - {0}))}
    doubts = [(i, areas[block[4]], DOUBT) for i, block in enumerate(blocks) if block[4]]
    labels = minimum_cut(gains + [-DOUBT] * len(areas), edges, doubts)
    return "\n".join(block[0] for block, keep in zip(blocks, labels) if keep)


@F.pandas_udf(T.StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(page: Column) -> Column:
    """Main text of an HTML column; a missing page gives the empty string."""
    return _main_texts(page)


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length in code points of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


ship_by_value(__name__)
