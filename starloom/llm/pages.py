"""Main text of web pages, found where the pages of a host agree that it is."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.text import chunks
from starloom.session import scratch_dir

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
#: The same for a page with a quote that never ends: a tag ends at the next bracket.
_UNQUOTED = re.compile(_MARKUP.pattern.replace("""(?:[^>\\"']|\\"[^\\"]*+\\"|'[^']*+')*+""", "[^>]*"), re.S | re.I)
_START = re.compile(r"<(?=[a-z!?/])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin a new block of text.
BLOCKS = set("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td "
             "tfoot th thead tr ul".split())
#: Elements without main text, and words that mark others so as a class, id or role. As part of a longer name
#: (has-sidebar, comments-open) they may also stand at the element around the main text.
SKIPPED = set("aside button dialog footer head nav menu".split())
MARKS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
            "footer legal masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
            "respond share sharing sidebar social sponsor sponsored subscribe".split())


HEADINGS = ["h1", "h2", "h3", "h4", "h5", "h6"]


def markup(html: str) -> Iterator[re.Match]:
    """Comments, elements without text and tags, in one pass whatever is broken."""
    pattern, at, end = _MARKUP, 0, html.rfind(">") + 1
    while start := _START.search(html, at, end):
        found = pattern.match(html, start.start(), end)
        if not found and pattern is _MARKUP:  # there is a bracket to come, so some quote has no end
            pattern = _UNQUOTED
            continue
        if found:
            yield found
        at = found.end() if found else start.end()


def values(pattern: re.Pattern, attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in pattern.findall(attributes)).lower()


class Page:
    """The elements that hold text, and the text blocks, of one page.

    ``parents`` and ``paths`` describe elements in page order; a path stands for the tags and classes
    from the root down, numbers in class names left out. ``blocks`` are (element, text, characters
    inside links, and whether it is a heading, a paragraph or neither).
    """

    def __init__(self, html: str):
        # Elements with a mark in part of a name: the one around each, characters, characters inside links.
        self.marked = [[0, 0, 0]]
        self._read(html, set())
        for around, text, linked in self.marked[:0:-1]:
            self.marked[around][1] += text
            self.marked[around][2] += linked
        total = self.marked[0][1]
        main = {i for i, (_, text, linked) in enumerate(self.marked) if i and 2 * text > total and 2 * linked < text}
        if main:
            self._read(html, main)

    def _read(self, html: str, main: set[int]) -> None:
        """Read the page without marked elements, but for those numbered in ``main``."""
        self.marked = [[0, 0, 0]]
        self.parents, self.paths, self.blocks = [0], [0], []
        self.text, self.linked, self.kind = [], 0, ""
        # Open elements: tag, number of the nearest kept element, whether skipped, nearest marked element.
        stack, self.open, end = [("", 0, False, 0)], Counter(), 0

        def close(size: int) -> None:
            self.open.subtract(x[0] for x in stack[size:])
            del stack[size:]

        for found in markup(html):
            self._add(html[end:found.start()], stack[-1])
            end = found.end()
            closing, tag, attributes = found[2], (found[3] or "").lower(), found[4] or ""
            if not tag:
                continue
            if tag == "br":
                self.text.append(" ")
            if tag in BLOCKS:
                self._end_block(stack[-1][1])
            if closing:
                if self.open[tag] > 0:
                    close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
                continue
            if tag in BLOCKS and (self.open["p"] > 0 or self.open["head"] > 0):
                close(next(i for i, x in enumerate(stack) if x[0] in ("p", "head")))
            if tag in VOID:
                continue
            _, node, skipped, mark = stack[-1]
            if not skipped and tag not in ("html", "body", "main") and (tag in SKIPPED or tag == "form" or attributes):
                names = values(_NAMES, attributes)
                skipped = tag in SKIPPED or not MARKS.isdisjoint(names.split())
                if not skipped and (tag == "form" or not MARKS.isdisjoint(re.split(r"[\s_-]+", names))):
                    self.marked.append([mark, 0, 0])
                    if len(self.marked) - 1 not in main:
                        mark = len(self.marked) - 1
            if tag == "header" and self.open["article"] <= 0 and self.open["main"] <= 0:
                skipped = True
            if tag in BLOCKS and tag != "p" and not skipped and not mark:
                name = f"{self.paths[node]}/{tag}.{re.sub('[0-9]+', '', values(_CLASS, attributes))}"
                self.parents.append(node)
                self.paths.append(xxhash.xxh64_intdigest(name) >> 1)
                node = len(self.paths) - 1
            stack.append((tag, node, skipped, mark))
            self.open[tag] += 1
        self._add(html[end:], stack[-1])
        self._end_block(stack[-1][1])

    def _add(self, text: str, inside: tuple) -> None:
        if not text or inside[2]:
            return
        size, links = len(text.strip()), self.open["a"] > 0
        self.marked[inside[3]][1] += size
        self.marked[inside[3]][2] += size if links else 0
        if not inside[3]:
            self.text.append(unescape(text))
            self.linked += len(text) if links else 0
            self.kind = "h" if any(self.open[h] > 0 for h in HEADINGS) else "p" if self.open["p"] > 0 else ""

    def _end_block(self, node: int) -> None:
        if self.text and (text := " ".join("".join(self.text).split())):
            self.blocks.append((node, text, self.linked, self.kind))
        self.text, self.linked = [], 0

    def best_path(self) -> int:
        """Path of the element with the most text close below it; text in links counts against it.

        An element around it is taken instead as long as what that adds reads like more of the article: text
        outside links that is a heading, or as long as its paragraphs tend to be and marked up like them.
        """
        scores, sizes, alike = ([0.0] * len(self.paths) for _ in range(3))
        for node, text, linked, _ in self.blocks:
            share = float(len(text) - 2 * linked)
            for _ in range(4):
                scores[node] += share
                share /= 2
                if not node:
                    break
                node = self.parents[node]
        best = max(range(len(scores)), key=scores.__getitem__)
        kinds = Counter()
        for node, text, _, kind in self.blocks:
            kinds[kind] += len(text) if node == best else 0
        kind_here = max(("p", ""), key=kinds.__getitem__)
        for node, text, linked, kind in self.blocks:
            sizes[node] += len(text)
            if 2 * linked < len(text) and (kind == "h" or kind == kind_here and len(text) >= 60):
                alike[node] += len(text)
        for node in range(len(scores) - 1, 0, -1):
            sizes[self.parents[node]] += sizes[node]
            alike[self.parents[node]] += alike[node]
        node = best
        while node:
            inner, node = node, self.parents[node]
            if added := sizes[node] - sizes[inner]:
                if 2 * (alike[node] - alike[inner]) <= added:
                    break
                best = node
        return self.paths[best]

    def extract(self, paths: list[int]) -> str:
        """Blocks inside elements of the first of ``paths`` that the page has, else of its own best one."""
        own = set(self.paths)
        path = next((x for x in paths if x in own), None)
        path = self.best_path() if path is None else path
        inside = [False] * len(self.paths)
        for node, parent in enumerate(self.parents):
            inside[node] = self.paths[node] == path or inside[parent]
        return "\n".join(text for node, text, *_ in self.blocks if inside[node])


def main_text(pages: DataFrame, candidates: int = 5) -> DataFrame:
    """Extract each page's main text.

    Every page votes for the path of the element that holds most of its text. Text is then taken from
    the path with the most votes of the page's host (the part of ``url`` between ``//`` and the next
    ``/``), or the next of the ``candidates`` first ones that the page has, or else from its own choice.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Returns ``page_id``, ``url``,
    ``text`` (one block a line) and ``n_chars``. A null or empty page, and one without main text, gives
    an empty text. Pages without url vote together. Repeated rows come back as often as they came; no
    rows give none.
    """
    folder = scratch_dir(pages.sparkSession, "pages")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[^/?#]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))

    def vote(batches):
        for batch in chunks(batches, "html"):
            yield pa.RecordBatch.from_arrays(
                [batch["host"], pa.array([Page(x or "").best_path() for x in batch["html"].to_pylist()], pa.int64())],
                ["host", "path"])

    def extract(batches):
        for batch in chunks(batches, "html"):
            texts = [Page(x or "").extract(paths or [])
                     for x, paths in zip(batch["html"].to_pylist(), batch["paths"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    rank = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    (rows.select("host", "html").mapInArrow(vote, "host string, path long").groupBy("host", "path")
     .agg(F.count("*").alias("votes")).withColumn("rank", F.row_number().over(rank))
     .where(F.col("rank") <= candidates).groupBy("host").agg(F.array_sort(F.collect_list(F.struct("rank", "path"))).alias("paths"))
     .select("host", "paths.path").write.parquet(f"{folder}/paths"))
    winners = pages.sparkSession.read.parquet(f"{folder}/paths").withColumnRenamed("path", "paths")
    kind = pages.schema["page_id"].dataType.simpleString()
    return (rows.join(winners, "host", "left").select("page_id", "url", "html", "paths")
            .mapInArrow(extract, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
