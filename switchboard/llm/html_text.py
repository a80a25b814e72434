"""The main text of web pages, without the template of the site they come from.

A site repeats its menus, boxes and notices on page after page. Every container element is hashed
with all it holds, Spark counts beside how many different articles of a host each hash occurs, and
elements that recur beside many are deleted. Elements whose tag, role or class names say that they are
not the article go as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from switchboard.llm.ids import map_with_ids
from switchboard.llm.staging import stage

#: A subtree belongs to a host's template if it stands beside so many different articles.
TEMPLATE_PAGES = 10

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("aside details div dl figure footer form header nav ol section table ul".split())
BLOCKS = CONTAINERS | frozenset(
    "address article blockquote body caption center dd dt fieldset figcaption h1 h2 h3 h4 h5 h6 hr html li main p pre "
    "summary tbody tfoot thead tr".split())
MAIN = frozenset(["article", "main"])
NOT_TEXT = frozenset(
    "aside button canvas datalist dialog footer form head iframe input menu nav noscript object script select style "
    "svg template textarea title".split())
NOT_TEXT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Names of blocks that are never an article's text, and those that say so only outside of a marked article:
#: within one, a section may well be named for what it tells of.
NOT_TEXT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|cookies?|consent|gdpr|sidebar|nav|navbar|navigation|breadcrumbs?|"
    r"comments?|disqus|newsletter|subscribe|signup|popup|modal)(?:$|[\s_-])", re.I)
OUTER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:promo\w*|notices?|banner|menu|footer|respond|replies|share|sharing|social|related|recommended|widget)"
    r"(?:$|[\s_-])", re.I)
#: Elements that a start tag closes if they are open, up to the nearest element of the second set.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}


class Element:
    """An element and what it holds: texts and elements in order."""

    __slots__ = ("attrs", "children", "tag")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children = tag, attrs, []


class TreeBuilder(HTMLParser):
    """Builds the tree of a page; end tags may be missing or astray."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]

    def _close(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str] = frozenset()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, MAIN if tag not in MAIN | {"body", "html"} else frozenset())

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    """The tree of a page; a null page is an empty one."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _walk(root: Element) -> list[Element]:
    """All elements, parents first; pages may be nested too deeply for recursion."""
    found = [root]
    for element in found:
        found.extend(child for child in element.children if isinstance(child, Element))
    return found


def subtree_hashes(root: Element) -> dict[int, int]:
    """A hash of each container that holds text, with all it holds, by the element's ``id()``.

    Containers that hold a marked article have none.
    """
    hashes: dict[int, int] = {}
    holds_main: set[int] = set()
    holds_text: set[int] = set()
    elements = _walk(root)
    for element in reversed(elements):
        parts = [element.tag]
        for child in element.children:
            if isinstance(child, Element):
                parts.append(f"<{hashes[id(child)]:x}>")
                holds_main.update([id(element)] if id(child) in holds_main else ())
                holds_text.update([id(element)] if id(child) in holds_text else ())
            elif words := child.split():
                parts.append(" ".join(words))
                holds_text.add(id(element))
        if element.tag in MAIN:
            holds_main.add(id(element))
        hashes[id(element)] = xxh64_intdigest("\0".join(parts).encode("utf-8", "replace")) >> 1
    return {id(x): hashes[id(x)] for x in elements if x.tag in CONTAINERS and id(x) in holds_text and id(x) not in holds_main}


def article_mark(root: Element) -> int | None:
    """A hash of the page's title and main headings, which near copies of an article share; null without any."""
    titles = [" ".join("".join(c for x in _walk(element) for c in x.children if isinstance(c, str)).split())
              for element in _walk(root) if element.tag in ("title", "h1")]
    return xxh64_intdigest("\0".join(titles).encode("utf-8", "replace")) >> 1 if any(titles) else None


def _is_not_text(element: Element, in_main: bool) -> bool:
    if element.tag in NOT_TEXT or (element.tag == "header" and not in_main):
        return True
    if element.tag in MAIN or element.tag in ("html", "body"):
        return False
    names = f"{element.attrs.get('class') or ''} {element.attrs.get('id') or ''}"
    return ((element.attrs.get("role") or "").lower() in NOT_TEXT_ROLES or "hidden" in element.attrs
            or bool(NOT_TEXT_NAMES.search(names)) or (not in_main and bool(OUTER_NAMES.search(names))))


def main_text(root: Element, template: frozenset[int] = frozenset()) -> str:
    """The text of the articles of a page, or of all its body if it marks none; one line for each block."""
    hashes = subtree_hashes(root) if template else {}
    marked = any(element.tag in MAIN for element in _walk(root))
    blocks: list[list[str]] = [[]]
    waiting: list[tuple[Element | str, bool]] = [(root, False)]
    while waiting:
        item, in_main = waiting.pop()
        if isinstance(item, str):
            if item == "\0":
                blocks.append([])
            elif in_main or not marked:
                blocks[-1].append(item)
            continue
        if _is_not_text(item, in_main) or hashes.get(id(item)) in template:
            continue
        in_main = in_main or item.tag in MAIN
        inner = [(child.replace("\0", "\ufffd") if isinstance(child, str) else child, in_main) for child in item.children]
        if item.tag in BLOCKS:
            inner = [("\0", in_main), *inner, ("\0", in_main)]
        elif item.tag in ("br", "td", "th"):
            inner = [(" ", in_main), *inner]
        waiting.extend(reversed(inner))
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def page_templates(pages: DataFrame) -> DataFrame:
    """``(host, page, template)``: the hashes of a page's subtrees that recur beside other articles of its host.

    ``pages`` has ``host``, ``page`` (a hash of the source) and ``html``. Pages with the same title and main headings
    count as one article, so what near copies of an article share stays. A page's list is bounded by its own elements.
    """
    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            trees = [parse(html) for html in batch["html"]]
            marks = [article_mark(tree) for tree in trees]
            yield pd.DataFrame({
                "host": batch["host"], "page": batch["page"],
                "article": [page if mark is None else mark for page, mark in zip(batch["page"], marks)],
                "subtrees": [sorted(set(subtree_hashes(tree).values())) for tree in trees]})

    seen = stage(pages.select("host", "page", "html").mapInPandas(
        mapped, "host string, page long, article long, subtrees array<long>"), "page-subtrees")
    held = seen.select("host", "page", "article", F.explode("subtrees").alias("subtree"))
    articles = held.select("host", "subtree", "article").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n"))
    recurring = stage(articles.where(F.col("n") >= TEMPLATE_PAGES).select("host", "subtree"), "site-templates")
    return held.join(recurring, ["host", "subtree"]).groupBy("host", "page").agg(F.collect_set("subtree").alias("template"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) for every page.

    White space within a block becomes one space; blocks follow each other on lines of their own.
    A null or empty page, or one without an article's text, has an empty text. Pages without a
    readable host share one template. Repeated rows stay repeated.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        F.xxhash64(html_col).alias("page"),
                        F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://([^/?#:]+)", 1)), F.lit("")).alias("host"))
    templates = stage(page_templates(rows), "page-templates")

    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(parse(html), frozenset(() if known is None else known))
                     for html, known in zip(batch["html"], batch["template"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    found = map_with_ids(rows.join(templates, ["host", "page"], "left").select("page_id", "url", "html", "template"),
                         mapped, "page_id long, url string, text string", "page_id")
    return found.withColumn("n_chars", F.length("text").cast("long"))
