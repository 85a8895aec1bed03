"""Parse HTML into elements and text blocks, recovering from common markup errors the way browsers do."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Container, Iterator
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser

# Tag categories, following the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp script "
    "small span strike strong style sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# The open elements that each start tag implicitly closes, in addition to a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# The parser fails on character references with thousands of digits. Eight are enough to identify an invalid code point.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
TAG_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element. ``Page.measure`` populates its subtree text statistics, and scoring sets its ``score``."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    unseen: bool = False
    first_block: Block | None = None
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    score: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def ancestors(self) -> Iterator[Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element is not None:
            yield element
            element = element.parent

    def enclosing(self, tag: str) -> Element | None:
        return next(
            (element for element in self.ancestors() if element.tag == tag), None
        )


@dataclass(eq=False)
class Block:
    """Text between two block boundaries, directly inside ``element``."""

    element: Element
    parts: list[str]
    link_chars: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class Page(HTMLParser):
    """A parsed page. ``elements`` and ``blocks`` are in document order: the root first, and parents before children.

    Hidden text is omitted, as is the text of inline elements that match ``skip_inline``.
    """

    def __init__(self, html: str, skip_inline: Callable[[Element], bool]) -> None:
        super().__init__()
        self.elements = [Element("", {}, None)]
        self.blocks: list[Block] = []
        self._skip_inline = skip_inline
        self._open = [self.elements[0]]
        self._open_tags: Counter[str] = Counter()
        self._block: Block | None = None
        self.feed(_repair_html(html))
        self.close()
        self.blocks = [block for block in self.blocks if block.text]

    def measure(self, blocks: list[Block]) -> None:
        """Recompute each element's subtree text statistics using only the given blocks."""
        for element in self.elements:
            element.first_block = None
            element.blocks = element.chars = element.link_chars = 0
        for block in blocks:
            element = block.element
            element.blocks += 1
            element.chars += len(block.text)
            element.link_chars += block.link_chars
            while element is not None and element.first_block is None:
                element.first_block = block
                element = element.parent
        for element in reversed(self.elements[1:]):
            element.parent.blocks += element.blocks
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars

    def subtrees(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements that match ``predicate``, and all their descendants."""
        matches = set()
        for element in self.elements:
            if element.parent in matches or predicate(element):
                matches.add(element)
        return matches

    def above(self, targets: Container[Element]) -> set[Element]:
        """Return the ancestors of the elements in ``targets``."""
        ancestors = set()
        for element in reversed(self.elements):
            if element in ancestors or element in targets:
                ancestors.add(element.parent)
        return ancestors

    def around(self, tag: str) -> set[Element]:
        """Return the ancestors of all elements with the given ``tag``."""
        return self.above({element for element in self.elements if element.tag == tag})

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in ("br", "hr"):
            self._break_line()
        elif tag == "a":
            self.handle_endtag(tag)
        if tag in VOID_TAGS or tag == "a" and "href" not in attributes:
            return
        while tag not in INLINE_TAGS and self._is_ended_by(tag):
            self.handle_endtag(self._container().tag)
        element = Element(tag, attributes, self._container())
        # In code blocks, classes such as 'comment' are for syntax highlighting and do not indicate boilerplate.
        is_skipped = (
            tag in INLINE_TAGS
            and not self._open_tags["pre"]
            and self._skip_inline(element)
        )
        element.unseen = self._open[-1].unseen or is_skipped or _is_hidden(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag not in INLINE_TAGS and not element.unseen:
            self.elements.append(element)
            self._block = None

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag] and tag in ("p", "br"):
            self._break_line()
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag not in INLINE_TAGS and not closed.unseen:
                self._block = None

    def handle_data(self, data: str) -> None:
        if self._open[-1].unseen:
            return
        if self._block is None:
            self._block = Block(self._container(), [])
            self.blocks.append(self._block)
        self._block.parts.append(data)
        if self._open_tags["a"]:
            self._block.link_chars += len(" ".join(data.split()))

    def _break_line(self) -> None:
        if not self._open[-1].unseen:
            self._block = None

    def _container(self) -> Element:
        innermost = self._open[-1]
        return innermost.parent if innermost.tag in INLINE_TAGS else innermost

    def _is_ended_by(self, tag: str) -> bool:
        container_tag = self._container().tag
        return (
            container_tag in IMPLIED_END_TAGS.get(tag, ())
            or container_tag == "p"
            and tag not in HIDDEN_TAGS
        )


def _repair_html(html: str) -> str:
    """Drop a truncated trailing tag, close an unterminated comment, and convert marked sections to comments.

    This matches browser behaviour. The parser would reject some of these inputs and take quadratic time on others.
    """
    if truncated_tag := TAG_START_PATTERN.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    return LONG_CHAR_REF_PATTERN.sub(r"&#\1", html).replace("<![", "<!-[") + "<!---->"


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    if (
        element.tag in HIDDEN_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    return "style" in attributes and bool(
        HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
