"""Main text of web pages, chosen by composite text density.

Every element's density is its number of characters outside links per tag.
The element whose children's densities add up to the most holds the article.
The smallest density on the way from the body to it is the page's threshold:
other elements that reach it, such as a headline beside the article's text,
belong to the text as well, and so does every top headline.  Menus, forms,
adverts and the like are taken out beforehand by what their tags, roles and
class names say.  A name such as "related-work" leaves it open; such a section
of the article stays if its density reaches the threshold.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.DOTALL)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

#: Elements whose content is never parsed as markup.
_RAW = frozenset(("script", "style", "textarea", "title", "noscript", "template", "iframe", "noembed", "noframes"))
_VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
                   "track", "wbr"))
_INLINE = frozenset(("a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn",
                     "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike",
                     "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"))
_BOILERPLATE = frozenset(("aside", "button", "datalist", "dialog", "footer", "form", "head", "menu", "nav", "object",
                          "select", "svg")) | _RAW
_ROLES = frozenset(("alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu",
                    "menubar", "navigation", "search", "toolbar"))
#: Words of class names and ids that mark an element as no part of the article.
_NAMES = frozenset(("ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb",
                    "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr",
                    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
                    "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
                    "subscribe", "toolbar", "widget"))
#: Those of the names above that also begin the names of an article's own sections,
_TOPICS = frozenset(("banner", "gdpr", "menu", "modal", "navigation", "notice", "promo", "related", "share", "sharing",
                     "social", "toolbar", "widget"))
#: unless only words for parts of a page stand beside them.
_PARTS = frozenset(("area", "article", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "card",
                    "container", "content", "group", "header", "icon", "icons", "inner", "item", "items", "left",
                    "link", "links", "list", "main", "media", "module", "news", "outer", "page", "panel", "post",
                    "posts", "right", "row", "section", "site", "stories", "story", "text", "title", "top", "wrap",
                    "wrapper"))
#: A start tag of the key closes open elements of these kinds, up to the nearest of the named containers.
_CLOSES = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
           "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
           "option": (("option",), ("select",)), "body": (("head",), ())}


@dataclass(slots=True)
class _Element:
    tag: str
    skip: bool = False
    in_doubt: bool = False
    content: list = field(default_factory=list)
    tags: int = 1
    characters: int = 0
    total: float = 0.0

    def density(self) -> float:
        return self.characters / self.tags


def _is_boilerplate(tag: str, attributes: str, is_open: Counter) -> tuple[bool, bool]:
    """Whether an element is no part of the article, and whether only its name says so and may mean a topic."""
    if tag in _BOILERPLATE:
        return True, False
    if tag == "header":
        return not (is_open["article"] or is_open["main"]), False
    if tag in ("html", "body", "article", "main") or not attributes:
        return False, False
    in_doubt = False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "role" and value in _ROLES:
            return True, False
        for one in value.split() if name in ("class", "id") else ():
            words = {word for word in re.split(r"[^a-z]+", one) if word}
            if not _NAMES.isdisjoint(words):
                if words & _NAMES <= _TOPICS and any(len(word) > 2 for word in words - _NAMES - _PARTS):
                    in_doubt = True
                else:
                    return True, False
    return in_doubt, in_doubt


def _close(stack: list[_Element], is_open: Counter, kinds: tuple[str, ...], within: tuple[str, ...]) -> None:
    """Ends the nearest open element of these kinds, unless a container stands before it."""
    if not any(is_open[kind] for kind in kinds):
        return
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in kinds:
            is_open.subtract(e.tag for e in stack[i:])
            del stack[i:]
            return
        if stack[i].tag in within:
            return


def _parse(page: str) -> _Element:
    """The page's elements as a tree; unclosed and stray tags are mended as browsers do for text."""
    root = _Element("html")
    stack, is_open, at = [root], Counter(), 0
    last = page.rfind(">")
    while at < len(page):
        found = _TOKEN.search(page, at) if at <= last else None
        if found is None:
            stack[-1].content.append(page[at:])
            break
        if found.start() > at:
            stack[-1].content.append(page[at:found.start()])
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if found[1]:
            _close(stack, is_open, (tag,), () if tag not in _INLINE else ("p", "div", "li", "td", "article", "section"))
            continue
        if tag not in _INLINE:
            _close(stack, is_open, ("p",), ("table", "td", "th", "button", "object"))
        if tag in _CLOSES:
            _close(stack, is_open, *_CLOSES[tag])
        skip, in_doubt = _is_boilerplate(tag, found[3], is_open)
        if stack[-1].skip and not stack[-1].in_doubt:
            skip, in_doubt = True, False
        element = _Element(tag, skip, in_doubt)
        stack[-1].content.append(element)
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID:
            stack.append(element)
            is_open[tag] += 1
    return root


def _postorder(root: _Element) -> list[_Element]:
    order, todo = [], [root]
    while todo:
        element = todo.pop()
        if not element.skip:
            order.append(element)
            todo += [x for x in element.content if isinstance(x, _Element)]
    return order[::-1]


def _measure(root: _Element) -> list[_Element]:
    """Sets sizes and density sums; returns the kept elements, children first."""
    order = _postorder(root)
    for element in order:
        inner = [x for x in element.content if isinstance(x, _Element) and not x.skip]
        own = 0 if element.tag == "a" else sum(len(x.strip()) for x in element.content if isinstance(x, str))
        element.characters = own + (0 if element.tag == "a" else sum(x.characters for x in inner))
        element.tags = 1 + sum(x.tags for x in inner)
        blocks = [x.density() for x in inner if x.tag not in _INLINE]
        element.total = sum(blocks) if blocks else element.density()
    return order


def _restore_sections(article: _Element, threshold: float) -> bool:
    """Takes back dense sections of the article that are left out for their names; whether there were any."""
    restored, todo = False, [article]
    while todo:
        for x in todo.pop().content:
            if not isinstance(x, _Element):
                continue
            if x.in_doubt:
                x.skip = x.in_doubt = False
                _measure(x)
                x.skip = x.characters == 0 or x.density() < threshold
                restored |= not x.skip
            if not x.skip:
                todo.append(x)
    return restored


def _chosen(root: _Element) -> set[int]:
    """Identities of the elements whose whole text is kept."""
    order = _measure(root)
    blocks = [e for e in order if e.tag not in _INLINE]
    best = max(reversed(blocks), key=lambda e: e.total, default=root)
    above = {id(child): e for e in order for child in e.content if isinstance(child, _Element)}
    threshold, element = best.density(), best
    while id(element) in above:
        element = above[id(element)]
        if element.tag != "html":
            threshold = min(threshold, element.density())
    if _restore_sections(best, threshold):
        return _chosen(root)
    return {id(best)} | {id(e) for e in blocks if e.characters and (e.density() >= threshold or e.tag == "h1")
                         and not any(isinstance(x, _Element) and x.tag not in _INLINE for x in e.content)}


def main_text(page: str | None) -> str:
    """The article's blocks in page order, separated by an empty line; see ``article_text``."""
    if not page:
        return ""
    root = _parse(page)
    chosen = _chosen(root)
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(line))).strip()
        line.clear()
        if text:
            blocks.append(text)

    todo: list[tuple[object, bool]] = [(root, False)]
    while todo:
        item, kept = todo.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            if kept:
                line.append(item)
        elif not item.skip:
            kept = kept or id(item) in chosen
            if item.tag == "br":
                line.append("\n")
            if item.tag not in _INLINE:
                end_block()
                todo.append((None, kept))
            todo += [(x, kept) for x in reversed(item.content)]
    end_block()
    return "\n\n".join(blocks)


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array((main_text(page.as_py()) for page in pages), pa.string())


def article_text(page: Column) -> Column:
    """Main text of each HTML page; empty if it has none or the page is null.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined in page order by an empty line.  The whole
    page is read, however long or broken its markup.
    """
    return _main_texts(page)
