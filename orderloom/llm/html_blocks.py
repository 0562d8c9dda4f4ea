"""Parse HTML into text blocks. Accepts any string, including malformed HTML, and runs in linear time."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum
from functools import lru_cache
from html import unescape

# Tags grouped by how they affect text flow.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby
    s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = (
    "script style title textarea noscript noframes iframe template svg".split()
)
# Elements that each start tag implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Tags and class, id or role keywords that commonly indicate an element's role.
_CONTENT_TAGS = frozenset({"article", "main"})
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer login menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)
_HEADER_WORDS = frozenset({"header", "masthead"})

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (?P<opaque>{"|".join(_NON_PROSE_TAGS)})(?![^\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=opaque)\s*>|\Z))
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
        | !--.*?(?:-->|\Z)
        | [!?][^>]*+(?:>|\Z)
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Very long numeric references exceed Python's int conversion limit; they are outside the Unicode range anyway.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class ElementRole(Enum):
    CONTENT = "content"
    HEADER = "header"
    BOILERPLATE = "boilerplate"


@dataclass(slots=True, eq=False)
class Element:
    """A block-level HTML element."""

    tag: str
    parent: Element | None
    depth: int
    purpose: ElementRole | None


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    link_share: float


def parse_text_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the non-empty text blocks and all block-level elements, both in document order.

    Character references are decoded, and consecutive whitespace or line breaks collapse to one space.
    """
    parser = _BlockParser()
    position = 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks, parser.elements


@lru_cache(maxsize=4096)
def _infer_role(tag: str, attributes: str) -> ElementRole | None:
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or _INVISIBLE_STYLE.search(attr_values.get("style", ""))
    ):
        return ElementRole.BOILERPLATE
    # Ignore heading ids: they are usually slugs of the heading text and do not indicate a role.
    role_attrs = (
        ("class", "role", "itemprop")
        if re.fullmatch("h[1-6]", tag)
        else ("class", "role", "itemprop", "id")
    )
    keywords = {
        part.lower()
        for name in role_attrs
        for part in _NAME_PART.findall(attr_values.get(name, ""))
    }
    if tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_WORDS:
        return ElementRole.BOILERPLATE
    if tag in _INLINE_TAGS:
        return None
    if tag == "header" or keywords & _HEADER_WORDS:
        return ElementRole.HEADER
    return (
        ElementRole.CONTENT
        if tag in _CONTENT_TAGS or keywords & _CONTENT_WORDS
        else None
    )


class _BlockParser:
    def __init__(self) -> None:
        self.current = Element("", None, 0, None)
        self.elements = [self.current]
        self.blocks: list[Block] = []
        # Stack of open tags, each paired with the element to restore when it closes.
        self._open: list[tuple[str, Element]] = []
        self._open_counts: Counter[str] = Counter(a=0, pre=0, code=0)
        self._pieces: list[str] = []
        self._linked = 0
        # Stack depth of the open inline boilerplate element, if any. Text is skipped while this is set.
        self._muted_from: int | None = None

    def add_text(self, text: str) -> None:
        if self._muted_from is None:
            text = (
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            if self._open_counts["a"]:
                self._linked += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self.current, min(self._linked / len(text), 1))
                )
            self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag in _INLINE_TAGS:
            self._open_inline(tag, attributes)
        elif tag not in ("html", "head", "body"):
            self.end_block()
            while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close(self.current.tag)
            if tag not in _VOID_TAGS:
                self._push(tag)
                self.current = Element(
                    tag,
                    self.current,
                    self.current.depth + 1,
                    _infer_role(tag, attributes),
                )
                self.elements.append(self.current)

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag, parent = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if len(self._open) == self._muted_from:
                self._muted_from = None
            if parent is not self.current:
                self.end_block()
                self.current = parent

    def _open_inline(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            return
        # Inside code, classes such as "comment" are syntax highlighting and do not indicate boilerplate.
        in_code = self._open_counts["pre"] or self._open_counts["code"]
        if (
            attributes
            and self._muted_from is None
            and not in_code
            and _infer_role(tag, attributes)
        ):
            self._muted_from = len(self._open)
        self._push(tag)

    def _push(self, tag: str) -> None:
        self._open.append((tag, self.current))
        self._open_counts[tag] += 1
