"""The main text of web pages, without what surrounds it.

Two things tell content from the rest. Elements say what they are, by their tag,
role, class or id: menus, footers, adverts, forms and the like go. What does not
say so is found by *wrapper induction*, as the pages of a host come from the
same templates:

1. The tree of a page is folded to its *layout*: siblings of the same kind
   become one node. A host's wrapper is its commonest layout.
2. Every page is aligned with the wrapper by simple tree matching, which finds
   the largest number of nodes that correspond in order.
3. A text that stands in the same node on most pages of the host is constant
   and belongs to the template. What varies is content.

Layouts and hashes of texts are counted over all pages, each once for its
distinct content, so copies of an article do not make it a template.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.html_tree import Element, parse
from barsmith.llm.words import in_slices
from barsmith.sinks.workspace import stage

#: A text is part of the template on this share of a host's different pages, if there are so many.
CONSTANT_SHARE, LEAST_PAGES = 0.8, 5

_TAGS = {"aside", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "menu", "nav", "object", "audio", "video", "select", "svg", "template"}
_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "none", "search", "toolbar"}
#: Words of class names and ids that mark what is not content, and those that say that an element has or lacks such a thing.
_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsense", "sponsor", "sponsored", "promo", "promotion", "banner",
    "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar", "sidebar", "aside", "footer", "masthead", "topbar",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "notification", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "signup", "login",
    "comment", "comments", "disqus", "replies", "share", "sharing", "social", "related", "recommended",
}
_ABOUT = {"has", "with", "no", "without", "open", "closed"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _named(element: Element, wanted: set[str]) -> bool:
    for name in element.names:
        words = {w.lower() for w in _WORD.findall(name)}
        if words & wanted and not words & _ABOUT:
            return True
    return False


def _says_no(element: Element) -> bool:
    return element.tag in _TAGS or element.role in _ROLES


def articles(page: Element) -> list[Element]:
    """The outermost articles other than readers' comments, or else the page's main part, or else none."""
    found, mains, left = [], [], [page]
    while left:
        one = left.pop()
        if one.tag == "article" or one.role == "article":
            found += [] if _named(one, {"comment", "comments", "reply"}) else [one]
        elif not _says_no(one) and not _named(one, {"comments", "related", "recommended"}):
            mains += [one] if one.tag == "main" or one.role == "main" else []
            left += [p for p in reversed(one.parts) if isinstance(p, Element)]
    return found or mains[:1]


def texts(element: Element, inside: bool) -> Iterator[tuple[Element, str]]:
    """The texts of an element that do not say that they are something else than content, in page order.

    ``inside`` an article, the headings of a header and texts that are links count as content.
    """
    linked = iter(element.linked)
    for part in element.parts:
        if isinstance(part, str):
            if not next(linked) or inside:
                yield element, part
        elif part.tag == "header" or _named(part, {"header"}) and part.tag not in _HEADINGS:
            yield from (found for found in texts(part, inside) if inside and found[0].tag in _HEADINGS)
        elif not _says_no(part) and not _named(part, _NAMES):
            yield from texts(part, inside)


def content(page: Element) -> list[tuple[Element, str]]:
    """All texts of a page that may be content, each with its element."""
    found = articles(page)
    return [t for article in found for t in texts(article, True)] if found else list(texts(page, False))


def fold(page: Element) -> tuple[str, dict[int, int]]:
    """A page's layout, a line for each node with its depth and kind, and the node of each element by its ``id``."""
    lines: list[str] = []
    node_of: dict[int, int] = {}

    def place(kind: str, same: list[Element], depth: int) -> None:
        node_of.update(dict.fromkeys(map(id, same), len(lines)))
        lines.append(f"{depth} {kind}")
        groups: dict[str, list[Element]] = {}
        for element in same:
            for part in element.parts:
                if isinstance(part, Element):
                    groups.setdefault(".".join([part.tag, *(n for n in part.names if n.isalpha())]), []).append(part)
        for name, group in groups.items():
            place(name, group, depth + 1)

    place(page.tag, [page], 0)
    return "\n".join(lines), node_of


def _children(layout: str) -> tuple[list[str], list[list[int]]]:
    kinds, inner, above = [], [], []
    for number, line in enumerate(layout.split("\n")):
        depth, kind = line.split(" ", 1)
        kinds.append(kind)
        inner.append([])
        del above[int(depth):]
        if above:
            inner[above[-1]].append(number)
        above.append(number)
    return kinds, inner


@lru_cache(maxsize=10_000)
def align(layout: str, wrapper: str) -> dict[int, int]:
    """Simple tree matching: which node of the wrapper each matched node of the layout corresponds to."""
    if layout == wrapper:
        return {i: i for i in range(layout.count("\n") + 1)}
    (kinds, inner), (other_kinds, other_inner) = _children(layout), _children(wrapper)

    def match(a: int, b: int) -> list[tuple[int, int]]:
        if kinds[a] != other_kinds[b]:
            return []
        # Only the last row of the table is kept: for each prefix of b's children, the best match with a's children so far.
        row: list[list[tuple[int, int]]] = [[] for _ in range(len(other_inner[b]) + 1)]
        for child in inner[a]:
            new = [row[0]]
            for j, other in enumerate(other_inner[b]):
                new.append(max(row[j + 1], new[j], row[j] + match(child, other), key=len))
            row = new
        return [(a, b), *row[-1]]

    return dict(match(0, 0))


def _hash(*parts: object) -> int:
    return int.from_bytes(blake2b("\n".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def extract_text(html: str | None, wrapper: str | None = None, constant: Collection[int] = ()) -> str:
    """A page's content as blocks with an empty line between them, without the constant texts of its host's wrapper."""
    page = parse(html or "")
    found = content(page)
    if constant:
        layout, node_of = fold(page)
        nodes = align(layout, wrapper)
        found = [(e, t) for e, t in found if _hash(nodes.get(node_of[id(e)]), _hash(t)) not in constant]
    return "\n\n".join([text for _, text in found])


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, constant): the commonest layout of each host, and hashes of its nodes' constant texts.

    ``pages`` has the columns host and html. Hosts with fewer than :data:`LEAST_PAGES` different pages have none.
    """
    spark = pages.sparkSession

    def read(batches):
        for batch in batches:
            for part in in_slices(batch, "html"):
                rows = []
                for host, html in zip(part["host"].to_pylist(), part["html"].to_pylist(), strict=True):
                    page = parse(html)
                    found, (layout, node_of) = content(page), fold(page)
                    distinct = dict.fromkeys((node_of[id(e)], _hash(t)) for e, t in found)
                    rows.append((host, _hash(*[t for _, t in found]), layout, [n for n, _ in distinct], [h for _, h in distinct]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _READ, strict=True)], names=["host", "content", "layout", "nodes", "hashes"])

    def place(batches):
        for batch in batches:
            keys = []
            for row in batch.to_pylist():
                nodes = align(row["layout"], row["wrapper"])
                keys.append([_hash(nodes[n], h) for n, h in zip(row["nodes"], row["hashes"], strict=True) if n in nodes])
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(keys, pa.list_(pa.int64()))], names=["host", "keys"])

    seen = pages.where("host is not null and html is not null").mapInArrow(read, "host string, content long, layout string, nodes array<int>, hashes array<long>")
    # One page for each different content.
    different = stage(spark, seen.groupBy("host", "content").agg(F.min(F.struct("layout", "nodes", "hashes")).alias("page")).select("host", "page.*"), "layouts")
    layouts = different.groupBy("host", "layout").agg(F.count("*").alias("n"))
    wrappers = stage(spark, layouts.groupBy("host").agg(F.max_by("layout", F.struct("n", "layout")).alias("wrapper"), F.sum("n").alias("pages")).where(F.col("pages") >= LEAST_PAGES), "wrappers")
    placed = different.join(wrappers, "host").select("host", "layout", "wrapper", "nodes", "hashes").mapInArrow(place, "host string, keys array<long>")
    counted = placed.select("host", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.count("*").alias("n"))
    constant = counted.join(wrappers, "host").where(F.col("n") >= CONSTANT_SHARE * F.col("pages")).groupBy("host").agg(F.collect_list("key").alias("constant"))
    return stage(spark, wrappers.join(constant, "host").select("host", "wrapper", "constant"), "wrappers")


_READ = (pa.string(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64()))


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: its id and url, the text of its content, and n_chars.

    White space within a block is one space, and blocks have an empty line
    between them. A null or empty page, and one without content, has an empty
    text. Pages with a null url, or one without a host, are judged by their
    elements alone. Repeated rows give repeated results.
    """
    host = F.lower(F.regexp_extract(url_col, r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), F.when(host != "", host).alias("host"))
    wrappers = learn_wrappers(rows.select("host", "html"))

    def extract(batches):
        for batch in batches:
            for part in in_slices(batch, "html"):
                constants = [frozenset(c or ()) for c in part["constant"].to_pylist()]
                found = [extract_text(*row) for row in zip(part["html"].to_pylist(), part["wrapper"].to_pylist(), constants, strict=True)]
                part = part.combine_chunks() if isinstance(part, pa.Table) else part
                yield from pa.table({"id": part["id"], "url": part["url"], "text": pa.array(found, pa.string()), "n_chars": pa.array([len(t) for t in found], pa.int64())}).to_batches()

    found = rows.join(wrappers, "host", "left").mapInArrow(extract, f"id {dict(pages.dtypes)[id_col]}, url string, text string, n_chars long")
    return found.withColumnRenamed("id", id_col).withColumnRenamed("url", url_col)
