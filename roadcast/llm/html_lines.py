"""Converts standard library HTML parser events into lines of text with per-line tag counts."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that cannot have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, split into text blocks and layout containers.
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr legend li ol p pre "
    "summary ul".split()
)
LAYOUT_BLOCK_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section table tbody "
    "td tfoot th thead tr".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | LAYOUT_BLOCK_TAGS
# Elements whose content is not rendered as page text.
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe".split()
)
# Maps elements that may be left unclosed to the start tags that implicitly close them.
_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Names such as "has-sidebar" describe the layout around the content, not the element itself.
_LAYOUT_FLAG = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Used to truncate numeric character references, since int() rejects thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the lines from `first_line` to `end_line` (exclusive).

    `style` is a hash of the tags and classes of the element and its ancestors. `box` is the nearest
    enclosing layout block (possibly the element itself), or the page root.
    """

    tag: str
    parent: "Element | None" = None
    box: "Element | None" = None
    style: int = 0
    first_line: int = 0
    end_line: int = 0
    is_furniture: bool = False
    is_unseen: bool = False
    is_link: bool = False

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Line:
    """The text between two block boundaries, with its innermost enclosing `block`."""

    text: str
    tags: int
    link_chars: int
    block: Element


class PageLines(HTMLParser):
    """Parses possibly malformed HTML into visible `lines` and `blocks`, in document order."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Element("body")
        self.page.box = self.page
        self.lines: list[Line] = []
        self.blocks: list[Element] = []
        self._open, self._open_blocks, self._open_tags = (
            [self.page],
            [self.page],
            Counter(),
        )
        self._pieces = []
        self._tags = 0
        self._link_chars = 0
        self.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
        self.close()
        self._end_line()
        for element in self._open:
            element.end_line = len(self.lines)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._tags, self._link_chars, self._open_blocks[-1])
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0

    def _close_up_to(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                self._end_line()
                self._open_blocks.pop().end_line = len(self.lines)
            if element.tag == tag:
                return

    def _new_element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        style_hash = hash((parent.style, tag, attributes.get("class")))
        element = Element(tag, parent, parent.box, style_hash, len(self.lines))
        element.is_furniture = tag in BOILERPLATE_TAGS
        element.is_unseen = parent.is_unseen or tag in INVISIBLE_TAGS
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        if attributes:
            attr_text = " ".join(
                attributes.get(key) or "" for key in ("class", "id", "role")
            )
            tokens = map(str.lower, _NAME_WORD.findall(_LAYOUT_FLAG.sub("", attr_text)))
            element.is_furniture |= (
                tag not in HEADING_TAGS and not BOILERPLATE_KEYWORDS.isdisjoint(tokens)
            )
            is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
                attributes.get("style") or ""
            )
            is_standalone_inline = (
                tag not in BLOCK_TAGS
                and self._open_blocks[-1].tag not in TEXT_BLOCK_TAGS
            )
            element.is_unseen |= bool(is_hidden) or (
                element.is_furniture and is_standalone_inline
            )
        if tag in LAYOUT_BLOCK_TAGS:
            element.box = element
        return element

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_line()
        stack = self._open_blocks if tag in BLOCK_TAGS else self._open
        while tag in _CLOSED_BY.get(stack[-1].tag, ()):
            self._close_up_to(stack[-1].tag)
        self._tags += 1
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        element = self._new_element(tag, dict(attrs))
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)
            self.blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_up_to(tag)
        elif tag in BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * element.is_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class would raise."""
        return self.parse_bogus_comment(i, report)
