"""Main text of web pages by tree scoring.

A page is read into a tree. Every paragraph passes points for its length and
commas to its ancestors, full to the parent and less to those above, and a
container's points are discounted by the share of its text that is links. The
best container is kept with those siblings that belong to it. Menus and the
like are never part of the tree. Forms and elements named like comments or
sidebars are taken out of it, unless they are wrapped around the main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|</?[a-zA-Z!?][^>]*+>""", re.S)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that hold text as it stands, up to their end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that an open element of the same group ends before.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that such an implied end does not reach beyond.
SCOPES = {"html", "body", "table", "ul", "ol", "dl", "td", "th", "article", "section", "main", "div", "select", "template"}
#: Elements and roles that are never main text, and parts of class names and ids that only wrappers of the main text may have.
ASIDE = {"nav", "header", "footer", "aside", "button", "select", "svg", "math", "template", "dialog", "menu", "object", "audio", "video", "canvas", "head"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar", "toolbar"}
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "discussion", "disqus", "footer", "form", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "notification", "overlay", "pager", "pagination", "popup", "promo", "promotion", "recommended", "related", "replies",
    "respond", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
COMMENT_NAMES = {"comment", "comments", "reply", "replies"}
#: Elements that stand for the main text by their meaning.
MAIN = {"article", "main"}
#: An element with such a name is a wrapper if it holds at least this share of the text in articles, or else in main, or else on the page.
WRAPPED = 0.75
#: Within main text, ids are often made from headings ("related-work"). Such an element only goes if at least this share
#: of its text is links, forms or comments, where a form counts as so many characters more.
AGAINST, FORM = 0.5, 200


@dataclass(eq=False)
class Node:
    tag: str
    parent: Node | None
    aside: bool
    in_main: bool
    named: bool = False
    doubtful: bool = False
    points: float = 0.0
    length: int = 0
    linked: int = 0
    children: list[Node] = field(default_factory=list)


def _is_aside(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in ASIDE:
        return not (tag == "header" and in_main)
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for m in _ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if name == "role" and value.lower() in ASIDE_ROLES or name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return True
        if name == "style" and "display:none" in value.lower().replace(" ", ""):
            return True
    return False


def _is_named_aside(tag: str, attributes: str, in_main: bool) -> tuple[bool, bool]:
    """Whether an element is a form or has a name that speaks against main text, and whether that name may come from a heading."""
    if tag == "form":
        return True, False
    if not attributes or tag in ("html", "body", "main"):
        return False, False
    doubtful = False
    names = COMMENT_NAMES if tag == "article" else ASIDE_NAMES - ({"header", "form"} if in_main else set())
    for m in _ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if name in ("class", "id"):
            parts = {p.lower() for p in _PART.findall(value)}
            if parts & names or tag != "article" and {"side", "bar"} <= parts:
                if name == "class" or not in_main or tag == "article" or tag not in HEADINGS | {"section"} and parts <= names:
                    return True, False
                doubtful = tag not in HEADINGS
        elif name == "role" and value.lower() == "form":
            return True, False
    return doubtful, doubtful


def _blocks(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The tree, and the text blocks in page order with the element that holds each."""
    root = at = Node("html", None, False, False)
    blocks: list[tuple[Node, str]] = []
    pieces: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        holder = at
        while holder.tag in INLINE and holder.parent:
            holder = holder.parent
        if text and not holder.aside:
            blocks.append((holder, text))
            holder.length += len(text)
            holder.linked += min(linked, len(text))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not at.aside:
            pieces.append(text := html.unescape(text))
            node = at
            while node.tag in INLINE and node.parent:
                if node.tag == "a":
                    linked += len(text.strip())
                    break
                node = node.parent

    def close(tags: set[str], scopes: set[str]) -> None:
        nonlocal at
        node = at
        while node.parent and node.tag not in tags:
            if node.tag in scopes:
                return
            node = node.parent
        if node.parent:
            end_block()
            at = node.parent

    place = 0
    while m := _TAG.search(page, place):
        add(page[place : m.start()])
        place = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if tag in INLINE:
                node = at
                while node.tag in INLINE and node.tag != tag and node.parent:
                    node = node.parent
                if node.tag == tag and node.parent:
                    at = node.parent
            elif tag not in ("html", "body"):
                close({tag}, set() if tag not in ENDS and tag != "p" else {"table", "article", "body"})
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, place)
            place = end.end() if end else len(page)
            continue
        if tag == "br":
            pieces.append(" ")
        if tag in VOID or tag in ("html", "body"):
            if tag == "hr":
                end_block()
            continue
        if tag not in INLINE:
            close({"p"}, {"table", "td", "th", "html"})
            if tag in ENDS:
                close(ENDS[tag], SCOPES - ENDS[tag])
            end_block()
        in_main = at.in_main or tag in MAIN
        node = Node(tag, at, at.aside or _is_aside(tag, m[3], at.in_main), in_main, *_is_named_aside(tag, m[3], at.in_main))
        if not node.aside:
            at.children.append(node)
        if not m[3].endswith("/") or tag not in INLINE:
            at = node
    add(page[place:])
    end_block()
    return root, blocks


def _above(node: Node | None) -> Iterator[Node]:
    """The node and all that it lies in."""
    while node:
        yield node
        node = node.parent


def _is_against(node: Node) -> bool:
    """Whether an element's text is mostly links, forms or elements that are named like asides."""
    length = against = 0
    rest = [(node, False)]
    for n, aside in rest:
        aside = aside or n.named and not n.doubtful
        form = FORM * (n.tag == "form")
        length += n.length + form
        against += (n.length if aside else n.linked) + form
        rest.extend((child, aside) for child in n.children)
    return against >= AGAINST * length


def _without_named(blocks: list[tuple[Node, str]]) -> list[tuple[Node, str]]:
    """The blocks outside elements with aside names that are no wrappers; those elements leave the tree."""
    named = {id(n): n for holder, _ in blocks for n in _above(holder) if n.named}
    for n in [n for n in named.values() if n.doubtful and not _is_against(n)]:
        n.named = False
        del named[id(n)]
    if not named:
        return blocks
    ranks = [max(("article" in tags) * 2, "main" in tags) for tags in ({n.tag for n in _above(h) if not (n.named and n.tag == "article")} for h, _ in blocks)]
    held, total = dict.fromkeys(named, 0), 0
    for (holder, text), rank in zip(blocks, ranks, strict=True):
        if rank == max(ranks):
            total += len(text)
            for n in _above(holder):
                if n.named:
                    held[id(n)] += len(text)
    gone = {i for i, n in named.items() if held[i] < WRAPPED * total}
    for i in gone:
        named[i].parent.children.remove(named[i])
    return [(holder, text) for holder, text in blocks if not any(id(n) in gone for n in _above(holder))]


def main_text(page: str | None) -> str:
    """The page's main text: its blocks in page order, joined by one space. Empty for a null or empty page."""
    root, blocks = _blocks(page or "")
    blocks = _without_named(blocks)
    for holder, text in blocks:
        if holder.tag in HEADINGS:
            continue
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        node, share = (holder.parent or holder) if holder.tag in ("p", "pre", "li", "td") else holder, 1.0
        while node:
            node.points += points * share
            node, share = node.parent, share / 2 if share == 1 else share / 1.5
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
    for node in reversed(nodes):
        if node.parent:
            node.parent.length += node.length
            node.parent.linked += node.linked
    if not blocks:
        return ""

    def value(node: Node) -> float:
        return node.points * (1 - node.linked / max(node.length, 1)) * (0.5 if node.named else 1)

    best = max(nodes, key=value)
    above = next((n for n in _above(best) if n.tag in MAIN), None)
    if above and above.tag == "article":
        # Several articles in one main element are all main text; articles within an article are part of it.
        outer = next((n for n in _above(above) if n.tag == "main"), above)
        above = outer if any(n.tag == "article" and above not in _above(n) and outer in _above(n) for n in nodes if n.length) else above
    best = above or best
    kept = {id(best)}
    if not above:
        # Sections of one text often lie in containers of their own, so go up until there are others beside this one.
        while best.parent and sum(n.length > 0 and n.tag not in HEADINGS for n in best.parent.children) == 1 and not best.parent.named:
            best = best.parent
        kept.add(id(best))
        kept |= {id(n) for n in (best.parent.children if best.parent else []) if n.linked < 0.5 * n.length}

    def inside(node: Node | None) -> bool:
        while node:
            if id(node) in kept:
                return True
            node = node.parent
        return False

    return " ".join(text for holder, text in blocks if inside(holder))


def extract(page: Column) -> Column:
    """Main text of an HTML column."""

    @F.arrow_udf(T.StringType())
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py()) for p in pages), pa.string())

    return extracted(page)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return pages.select("page_id", "url", extract(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
