"""Main text of web pages, separated from boilerplate by a minimum cut."""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from math import inf, log2

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

#: Quotes enclose a value only right after "=", as browsers read them; elsewhere they are part of a name or value.
_ATTRIBUTES = r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+){_ATTRIBUTES}(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
#: Elements within a line of text; all others end a block.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = set("nav header footer aside form article main section div ul ol table menu dialog button blockquote body figure".split())
_BOILERPLATE = set("nav header footer aside form menu dialog button".split())
#: Elements whose names describe the whole page or a headline.
_UNNAMED = set("html body main h1 h2 h3 h4 h5 h6".split())
_BAD_NAMES = re.compile(r"(?:^|[\s_\"'=-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|nav\w*|menu|breadcrumbs?|sidebar|side|footer|header|comments?|disqus|cookies?|consent|notice|popup|modal|newsletter|subscribe|social|share|related|widget|login|search)(?=$|[\s_\"'-])", re.I)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Log-odds of content that elements give what stands in them.
_IN_BOILERPLATE, _IN_ARTICLE = -6.0, 2.0


def score(length: int, linked: int) -> float:
    """Log-odds that a block is content, from its characters and how many of them are links."""
    return min(3.0, 0.6 * log2(1 + (length - linked) / 6)) - 2.2 * linked / length


def blocks(html: str) -> list[tuple[str, int, float, float]]:
    """(text, container, cost of calling it content, cost of calling it boilerplate) in page order."""
    out, parts, linked, at, in_link = [], [], 0, 0, False
    stack, opened, serial = [("", 0, 0.0)], Counter(), 0  # name, container, log-odds that it gives
    own = inf  # of the paragraph, list item or cell itself

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, box, given = stack[-1]
            odds = score(len(text), min(linked, len(text))) + min(given, own)
            box = box if own == inf else -1 - len(out)  # what is marked as boilerplate stands apart from its neighbours
            out.append((text, box, max(0.0, -odds), max(0.0, odds)))
        parts, linked = [], 0

    for m in _MARKUP.finditer(html):
        parts.append(html[at : m.start()])
        linked += (m.start() - at) * in_link
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            in_link = not m[2] if name == "a" else in_link
            parts.append(" " if name == "br" else "")
            continue
        close()
        own = inf
        named_bad = not m[2] and name not in _UNNAMED and any(_BAD_NAMES.search(v.strip("\"'")) for v in _NAMES.findall(m[4]))
        if name not in _CONTAINERS:
            own = _IN_BOILERPLATE if named_bad else inf
        elif m[2]:
            if opened[name]:
                while (last := stack.pop()[0]) != name:
                    opened[last] -= 1
                opened[name] -= 1
        elif not m[4].endswith("/"):
            serial += 1
            given = stack[-1][2]
            bad = name in _BOILERPLATE or named_bad or given == _IN_BOILERPLATE
            stack.append((name, serial, _IN_BOILERPLATE if bad else _IN_ARTICLE if name in ("article", "main") else given))
            opened[name] += 1
    parts.append(html[at:])
    close()
    return out


def content(content_cost: list[float], boilerplate_cost: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of least total cost: a minimum cut between content and boilerplate.

    The maximum flow is found in phases: each measures how far every block is
    from a surplus, then fills all shortest ways at once. Flows end within a few
    neighbours, so few phases are needed and time grows with the number of blocks.
    """
    none = 1e-9
    spare = [b - c for c, b in zip(content_cost, boilerplate_cost)]  # both costs' common part flows straight through
    room: list[dict[int, float]] = [{} for _ in spare]
    for i, j, w in edges:
        room[i][j] = room[i].get(j, 0.0) + w
        room[j][i] = room[j].get(i, 0.0) + w
    near = [list(r) for r in room]
    while True:
        sources = [i for i, x in enumerate(spare) if x > none]
        far = dict.fromkeys(sources, 0)
        queue, met = deque(sources), False
        while queue:
            i = queue.popleft()
            met |= spare[i] < -none
            for j in near[i]:
                if j not in far and room[i][j] > none:
                    far[j] = far[i] + 1
                    queue.append(j)
        if not met:
            return [i in far for i in range(len(spare))]
        tried = [0] * len(spare)
        for source in sources:
            path = [source]
            while path and spare[source] > none:
                i = path[-1]
                if spare[i] < -none:
                    steps = list(zip(path, path[1:]))
                    flow = min(spare[source], -spare[i], *(room[a][b] for a, b in steps))
                    spare[source] -= flow
                    spare[i] += flow
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    full = next((k for k, (a, b) in enumerate(steps) if room[a][b] <= none), len(steps))
                    del path[full + 1 :]
                elif tried[i] == len(near[i]):
                    path.pop()
                    if path:
                        tried[path[-1]] += 1
                else:
                    j = near[i][tried[i]]
                    if far.get(j) == far[i] + 1 and room[i][j] > none:
                        path.append(j)
                    else:
                        tried[i] += 1


def main_text(html: str | None, near: float = 0.15, sibling: float = 1.1) -> str:
    """Content blocks of a page joined by line breaks.

    Neighbours tend to one label, and more so neighbours in one container: a
    paragraph that is only a link stays between paragraphs of text, and a
    plain word in a list of links goes with them.
    """
    found = blocks(html or "")
    last: dict[int, int] = {}
    edges = [(i - 1, i, near) for i in range(1, len(found))]
    for i, (_, box, _, _) in enumerate(found):
        if box in last:
            edges.append((last[box], i, sibling))
        last[box] = i
    keep = content([b[2] for b in found], [b[3] for b in found], edges)
    return "\n".join(b[0] for b, k in zip(found, keep) if k)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each page; NULL and empty pages have an empty text."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [main_text(h) for h in b["html"]]
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(read, "page_id long, url string, text string, n_chars long")


def main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet"))
