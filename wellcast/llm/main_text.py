"""The main text of web pages, by scoring the tree of elements.

Each paragraph earns points for its length and commas and passes them up: all
to its parent, half to its grandparent, less to those above.  An element's
points are then discounted by the share of its text that lies in links.  The
best element is taken as the article, or the article or main element that it
lies in, together with siblings that score well, are prose themselves, or are
headings and short paragraphs without links.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
comments are left out wherever they are, unless an element that is only named like
one of them holds the article.  A null or empty page has no text.  Repeated rows
give repeated results; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wellcast.llm.tables import read_table
from wellcast.llm.words import slices

#: A comment, a declaration, or a tag with its attributes.  A quote opens a value only after an equals sign.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>""", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACE = re.compile(r"\s+")

#: Elements whose content is not markup; they end at their own end tag only.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
#: Elements that never belong to the main text.
LEFT_OUT = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "object",
                  "canvas", "audio", "video"}
#: Elements without content.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run along inside a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
#: An element of the first group is ended by the start of one of the second.
ENDED_BY = {
    "p": {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption", "figure", "footer",
          "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section",
          "table", "ul"},
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"},
}
#: Words in an element's class, id or role that mark it as something beside the article.
BESIDE = {"ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "cookie", "cookies", "consent", "footer",
          "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "pager", "popup",
          "promo", "related", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words that mark what readers say.
COMMENTS = {"comment", "comments", "disqus", "replies"}
#: Words by which a name tells how an element looks or what else is there, as in "has-sidebar".
STATES = {"has", "no", "with", "without", "is", "not", "open", "opened", "closed", "fixed", "sticky", "on", "off", "enabled", "disabled", "hidden",
          "visible", "left", "right", "count", "allowed"}
#: Elements that hold an article by their meaning.
ARTICLE = {"article", "main"}
ARTICLE_POINTS = 25.0
#: Elements that hold a paragraph or heading; their points go to the element around them.
TEXT = {"p", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "li"}


#: An open element that ends inside one of these can't be a mere run of text.
BOUNDS = {"td", "th", "table", "article", "main", "body"}
#: By how much points shrink on the way to the element around, the next one, and so on.
SHARES = (1, 2, 6, 9, 12)


class Element:
    """``number`` counts elements in page order, so it is larger than that of every element around."""

    __slots__ = ("block", "children", "chosen", "gained", "in_article", "in_link", "inline", "left_out", "linked", "name", "number",
                 "parent", "points", "size")

    def __init__(self, name: str, parent: Element | None, number: int):
        self.name, self.parent, self.number = name, parent, number
        self.inline = name in INLINE
        self.block: Element = parent.block if parent and self.inline else self
        self.in_article = name in ARTICLE or parent is not None and parent.in_article
        self.in_link = name == "a" or parent is not None and parent.in_link
        self.children: list[Element | str] = []
        self.gained: list[float] | None = None
        self.left_out = self.chosen = False
        self.points, self.size, self.linked = 0.0, 0, 0


def kind_of(attributes: str) -> str:
    """What an element's names say that it is: "comments", "beside" the article, or nothing."""
    found = ""
    for groups in NAMES.findall(attributes):
        for name in "".join(groups).lower().split():
            words = set(re.split("[_-]+", name))
            if words & STATES:
                continue
            if words & COMMENTS:
                return "comments"
            if words & BESIDE:
                found = "beside"
    return found


def parse(html: str) -> list[Element]:
    """All elements in page order, the first around all others; unclosed and misplaced tags are put right as far as blocks need it."""
    root = here = Element("#root", None, 0)
    elements, named = [root], []
    opened: dict[str, list[Element]] = {}
    bounds: list[Element] = []
    at, raw = 0, None

    def end(element: Element) -> None:
        """Close an element and all that are open in it."""
        nonlocal here
        while here.number >= element.number:
            opened[here.name].pop()
            if bounds and bounds[-1] is here:
                bounds.pop()
            here = here.parent

    for tag in MARKUP.finditer(html):
        if tag.start() < at or raw and not (tag[1] and (tag[2] or "").lower() == raw):
            continue
        if raw is None and tag.start() > at:
            here.children.append(unescape(html[at: tag.start()]))
        at, raw = tag.end(), None
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if tag[1]:
            same = opened.get(name)
            if same and not (name in INLINE and bounds and bounds[-1].number > same[-1].number):
                end(same[-1])
            continue
        if name not in INLINE:
            while name in ENDED_BY.get(here.block.name, ()):
                end(here.block)
        new = Element(name, here, len(elements))
        new.left_out = name in LEFT_OUT
        if name == "header" and not here.in_article:
            named.append((new, "beside"))
        elif tag[3] and name not in ("html", "body", *ARTICLE) and (kind := kind_of(tag[3])):
            named.append((new, kind))
        elements.append(new)
        here.children.append(new)
        if name in EMPTY:
            continue
        here = new
        opened.setdefault(name, []).append(new)
        if name in BOUNDS:
            bounds.append(new)
        if name in RAW:
            raw = name
    if raw is None and at < len(html):
        here.children.append(unescape(html[at:]))
    leave_out(elements, named)
    return elements


def leave_out(elements: list[Element], named: list[tuple[Element, str]]) -> None:
    """Leave out elements by their names, but none that holds the article, nor most of the page's text unless it is comments."""
    if not named:
        return
    text, articles = [0] * len(elements), [0] * len(elements)
    comments = {element.number for element, kind in named if kind == "comments"}
    for element in reversed(elements):
        if not element.left_out:
            if not element.in_link:
                text[element.number] += sum(len(child.strip()) for child in element.children if isinstance(child, str))
            articles[element.number] += element.name in ARTICLE and text[element.number] > 0
            if element.parent:
                text[element.parent.number] += text[element.number] * (element.number not in comments)
                articles[element.parent.number] += articles[element.number]
    for element, kind in named:
        most = kind == "beside" and 2 * text[element.number] > text[0]
        element.left_out |= not articles[element.number] and not most


def blocks(element: Element) -> list[tuple[str, Element, int]]:
    """The blocks of text below an element in page order: text, the element it lies in, characters in links."""
    found: list[tuple[str, Element, int]] = []
    parts: list[str] = []
    linked = 0
    owner = element

    def close() -> None:
        nonlocal linked
        text = SPACE.sub(" ", "".join(parts)).strip()
        if text:
            found.append((text, owner, min(linked, len(text))))
        parts.clear()
        linked = 0

    todo: list[tuple[Element | str | None, Element, bool]] = [(element, element, False)]
    while todo:
        node, block, in_link = todo.pop()
        if node is None:
            close()
            owner = block
        elif isinstance(node, str):
            parts.append(node)
            linked += len(node) if in_link else 0
        elif node.name == "br":
            parts.append("\n")
        elif not node.left_out:
            in_link = in_link or node.name == "a"
            if node.inline:
                todo += [(child, block, in_link) for child in reversed(node.children)]
            else:
                close()
                owner = node
                todo.append((None, block, False))
                todo += [(child, node, in_link) for child in reversed(node.children)]
    close()
    return found


def score(elements: list[Element], found: list[tuple[str, Element, int]]) -> None:
    """Give points to all elements above the blocks, from the innermost ones out."""
    def gain(element: Element, points: list[float]) -> None:
        element.gained = [a + b for a, b in zip(element.gained, points, strict=True)] if element.gained else points

    for text, owner, linked in found:
        points = 1 + text.count(",") + text.count("،") + text.count("、") + min(len(text) / 100, 3)
        gain(owner if owner.name not in TEXT else owner.parent, [points * (1 - linked / len(text)), 0, 0, 0, 0])
        owner.size += len(text)
        owner.linked += linked
    for element in reversed(elements):
        if element.gained:
            element.points = sum(points / share for points, share in zip(element.gained, SHARES, strict=True))
            element.points = (element.points + ARTICLE_POINTS * (element.name in ARTICLE)) * (1 - element.linked / max(element.size, 1))
        if element.parent:
            element.parent.size += element.size
            element.parent.linked += element.linked
            if element.gained:
                near, next_, third, fourth, far = element.gained
                gain(element.parent, [0, near, next_, third, fourth + far])


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by one space."""
    elements = parse(html or "")
    found = blocks(elements[0])
    if not found:
        return ""
    score(elements, found)
    best = max((e for e in elements if e.gained), key=lambda e: e.points)
    bar = max(10.0, best.points / 5)
    around = best
    while around is not None and around.name not in ARTICLE:
        around = around.parent
    best = around or best
    best.chosen = True
    if best.parent is not None and best.name not in ("body", "html"):
        for sibling in best.parent.children:
            if isinstance(sibling, Element) and not sibling.left_out:
                prose = sibling.name == "p" and sibling.size > 80 and sibling.linked < sibling.size / 4
                short = sibling.name in TEXT and sibling.size > 0 and not sibling.linked
                sibling.chosen |= sibling.points >= bar or prose or short
    for element in elements[1:]:
        element.chosen |= element.parent.chosen
    return " ".join(text for text, owner, _ in found if owner.chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id, url, html``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(
        run, "page_id long, url string, text string")


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
