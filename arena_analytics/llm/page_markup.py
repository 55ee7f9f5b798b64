"""Text blocks of a web page, each with the path of containers around it.

The reader goes through the markup once, takes tags as they come and never
fails: end tags without a start are skipped, unclosed elements end with their
parent.  A container's name in the path is its tag with its classes, digits
generalised, so ``post-17`` and ``post-18`` are one path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Comments, elements without text for readers (to their end tag), declarations
# and tags.  Quotes count only after "=", as in browsers.
MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<silent>script|style|template|noscript|svg|math|iframe|object|canvas|audio|video
       |title|textarea|select|button|datalist)\b[^>]*>.*?(?:</(?P=silent)\s*>|\Z)
  | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>
  | <[!?/][^>]*>""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""",
                       re.IGNORECASE)

# Tags that stand inside a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins
    kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr
    """.split())
# Tags that end a block of text, but hold no other blocks worth telling apart.
LINES = frozenset("""p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption hr pre option
    col colgroup link meta base param source track area figcaption legend summary head html
    """.split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

# Elements beside the main text, and words in class, id or role that mark them.
BESIDE = frozenset(("nav", "aside", "footer", "form", "dialog", "menu"))
BESIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertisements advertising sponsor
    sponsored promo promotion banner cookie cookies consent gdpr notice notices alert popup modal
    overlay nav navbar navigation menu menus breadcrumb breadcrumbs pagination pager sidebar aside
    complementary footer contentinfo comment comments respond replies disqus share sharing social
    related recommended newsletter subscribe signup login search toolbar""".split())
HEADER_WORDS = frozenset(("header", "masthead", "topbar"))
ARTICLE_WORDS = frozenset(("article", "post", "entry", "story", "content"))
# "with-sidebar" or "no-comments" describe an element that is none.
NOT_ITSELF = frozenset(("with", "has", "no", "without", "hide"))


class Block(NamedTuple):
    """A block of text, its white space already single."""

    path: str
    text: str
    linked: int  # letters in links, about
    heading: bool  # a page's or article's title


class Open(NamedTuple):
    """An element whose end has not come yet."""

    name: str
    path: str
    beside: str  # the tag that puts its text beside the main text, or ""
    article: bool


def _attributes(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(text) if text else ():
        found.setdefault(name.lower(), value.strip("\"'"))
    return found


def _stands_beside(name: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element holds menus, notices, adverts and the like."""
    if name in BESIDE:
        return True
    if "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    for label in " ".join(attributes.get(k, "") for k in ("class", "id", "role")).split():
        words = re.findall("[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", label).lower())
        words.append("".join(words))
        if NOT_ITSELF.isdisjoint(words) and not BESIDE_WORDS.isdisjoint(words):
            return True
        if not HEADER_WORDS.isdisjoint(words) and ARTICLE_WORDS.isdisjoint(words) \
                and not in_article:
            return True
    return name == "header" and not in_article


def _label(name: str, classes: str) -> str:
    """An element's part of a path."""
    return ".".join([name, *sorted({re.sub(r"\d+", "#", c) for c in classes.split()})])


def blocks(html: str) -> Iterator[Block]:
    """The blocks of main or possibly main text; what certainly stands beside
    it is left out."""
    stack = [Open("", "", "", False)]
    pieces: list[str] = []
    line = ""  # the tag of the current line
    silent_line = False
    linked = 0
    in_link = False
    at = 0

    def closed() -> Iterator[Block]:
        if pieces and not stack[-1].beside and not silent_line:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                yield Block(stack[-1].path, text, linked, line == "h1")

    for tag in MARKUP.finditer(f"{html}>"):  # a tag that is cut off ends here
        if tag.start() > at:
            piece = html[at:tag.start()]
            pieces.append(piece)
            linked += len(piece) if in_link else 0
        at = tag.end()
        if not tag["name"]:
            continue
        name, ends = tag["name"].lower(), bool(tag["end"])
        if name in INLINE:
            if name == "a":
                in_link = not ends
            elif name == "br":
                pieces.append(" ")
            continue
        yield from closed()
        pieces, linked, line, silent_line = [], 0, "", False
        if name in LINES:
            if not ends:
                line = name
                silent_line = name not in HEADINGS and bool(tag["attributes"]) and _stands_beside(
                    name, _attributes(tag["attributes"]), stack[-1].article)
        elif ends:
            in_link = False  # a link without its end tag ends with its container
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), 0)
            if depth and name != "body":
                del stack[depth:]
        elif name != "body" or all(x.name != "body" for x in stack):
            parent, attributes = stack[-1], _attributes(tag["attributes"])
            main = name in ("article", "main") or attributes.get("role") == "main"
            beside = parent.beside
            if main and beside == "form":  # some pages are one form
                beside = ""
            if not beside and name != "body" and not (main and not parent.article) \
                    and _stands_beside(name, attributes, parent.article):
                beside = name
            stack.append(Open(name, f"{parent.path}/{_label(name, attributes.get('class', ''))}",
                              beside, parent.article or main))
    pieces.append(html[at:])
    yield from closed()
