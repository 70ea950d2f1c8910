"""Segment an HTML page into leaf blocks: spans of visible text delimited by block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: void (no content), inline, and skipped (no readable text).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Semantic roles and the keywords that indicate them in an element's tag, class, id, role or itemprop.
ROLE_WORDS = {
    "article": "article",
    "content": "main content entry post story text prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toc skip topbar toolbar",
    "header": "header masthead",
    "footer": "footer contentinfo copyright colophon legal",
    "sidebar": "aside sidebar complementary widget related recommended trending popular share sharing social tags",
    "notice": "dialog cookie cookies consent gdpr notice alert popup modal disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle banner sponsor sponsored promo promotion",
    "form": "form button newsletter subscribe signup login search",
    "comments": "comment comments commentlist reply replies respond discussion",
}
ROLE_BY_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
CONTENT_ROLES = frozenset(("article", "content"))

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ROLE_SUBSTRING_PATTERN = re.compile(
    r"sidebar|footer|cookie|advert|sponsor|comments|menu|nav\b"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``prose`` is its non-link character count; ``titled`` is true if it contains an h1."""

    tag: str
    roles: frozenset[str]
    parent: "Element | None"
    prose: int = 0
    titled: bool = False


class Block(NamedTuple):
    """Whitespace-normalized text, the number of its characters inside links, and its enclosing element."""

    text: str
    linked: int
    element: Element


class Page(NamedTuple):
    """A page's blocks and elements in document order. The first element is the root."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse any string as HTML. Unmatched end tags are ignored, and unclosed elements are closed at end of input."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    for block in parser.page.blocks:
        block.element.prose += len(block.text) - block.linked
    for element in parser.page.elements[:0:-1]:
        element.parent.prose += element.prose
        element.parent.titled |= element.titled or element.tag == "h1"
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Element("body", frozenset(), None)
        self.page = Page([], [self.current])
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False
        self.unread_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE_TAGS:
            self.in_link = (
                any(name == "href" for name, _ in attrs) if tag == "a" else self.in_link
            )
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_block()
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            if tag not in SKIPPED_TAGS:
                self.end_block()
                while self.current.tag == "p" or tag in IMPLICITLY_CLOSED_BY.get(
                    self.current.tag, ()
                ):
                    self._close_current()
            self.current = Element(tag, _infer_roles(tag, attrs), self.current)
            self.page.elements.append(self.current)
            self.open_tags[tag] += 1
            self.unread_depth += tag in SKIPPED_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.open_tags.get(tag):
            while self._close_current() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.unread_depth:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.in_link else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. Some versions of the standard library parser raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self.parts and not self.unread_depth:
            if text := " ".join("".join(self.parts).split()):
                self.page.blocks.append(
                    Block(text, min(self.linked, len(text)), self.current)
                )
            self.parts, self.linked = [], 0

    def close(self) -> None:
        super().close()
        while self.current.parent:
            self._close_current()

    def _close_current(self) -> str:
        self.end_block()
        tag, self.current = self.current.tag, self.current.parent
        self.open_tags[tag] -= 1
        self.unread_depth -= tag in SKIPPED_TAGS
        return tag


def _infer_roles(tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    words, is_hidden = [tag], False
    for name, value in attrs:
        if name in ("class", "id", "role", "itemprop") and value:
            words += [
                *map(str.lower, _NAME_WORD_PATTERN.findall(value)),
                *_ROLE_SUBSTRING_PATTERN.findall(value),
            ]
        is_hidden = (
            is_hidden
            or name == "hidden"
            or (name == "style" and bool(_HIDDEN_STYLE_PATTERN.search(value or "")))
        )
    return frozenset(
        [ROLE_BY_WORD[word] for word in words if word in ROLE_BY_WORD]
        + ["hidden"] * is_hidden
    )
