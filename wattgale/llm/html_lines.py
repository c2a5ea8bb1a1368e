"""Parse an HTML page into lines of text with the standard library's streaming parser.

Each text block becomes one line, regardless of line breaks in the source.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by structural role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
GROUP_TAGS = frozenset(
    "blockquote dd dl figure li ol table tbody tfoot thead tr ul".split()
)
_ROOT_TAGS = frozenset(("html", "body"))
_BLOCK_TAGS = (
    HEADING_TAGS
    | GROUP_TAGS
    | frozenset(
        "address article aside body caption center details dialog div dt fieldset figcaption footer form header hgroup hr "
        "html legend main menu nav p pre section summary td th".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open blocks that each start tag implicitly closes, in addition to an open paragraph.
_TERMS, _CELLS = ("dd", "dt"), ("td", "th")
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS,
}

_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LINK_SEPARATORS = " \t\r\n|·•»›/-"
_LINK_LABEL_CHARS = 20


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the range of lines it spans. `names` holds its class and id attributes."""

    tag: str
    parent: "Element | None" = None
    outer_block: "Element | None" = None
    names: str = ""
    role: str = ""
    is_unseen: bool = False
    is_link: bool = False
    first_line: int = 0
    end_line: int = 0
    # The outermost enclosing block (possibly this one) that is a single line, paragraph, list, table or quotation.
    unit: "Element | None" = None

    @property
    def block(self) -> "Element":
        return self if self.tag in _BLOCK_TAGS else self.outer_block

    @property
    def lines(self) -> range:
        return range(self.first_line, self.end_line)


@dataclass(slots=True)
class Line:
    """A text block with its non-link and link character counts, tag count since the previous line, and element."""

    text: str
    own_chars: int
    link_chars: int
    tags: int
    element: Element

    @property
    def tag(self) -> str:
        return self.element.block.tag

    @property
    def is_links(self) -> bool:
        """Whether the line contains only links, plus at most a short label."""
        return self.own_chars < min(self.link_chars, _LINK_LABEL_CHARS)

    @property
    def flow(self) -> Element:
        """The container element whose text flow includes this line."""
        block = self.element.block
        return block.unit.outer_block if block.unit else block

    @property
    def unit_tag(self) -> str:
        """The tag of the unit that wraps this line in its container, or an empty string for unwrapped text."""
        unit = self.element.block.unit
        return unit.tag if unit else ""


class Page(HTMLParser):
    """A parsed page with its `lines` and `elements` in document order. Tolerates unclosed and unmatched tags."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("html")]
        self._open = self.elements.copy()
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._holder: Element | None = None
        self._own_chars = self._link_chars = self._tags = self._breaks = 0
        # Truncate numeric character references: Python rejects integers with thousands of digits, and anything over
        # seven digits is out of range anyway.
        self.feed(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html))
        self.close()
        self._end_line()
        for element in self._open:
            element.end_line = len(self.lines)
        for element in self.elements:
            is_unit = (
                element.tag == "p"
                or element.tag in GROUP_TAGS
                or len(element.lines) == 1
            )
            if is_unit and element.tag in _BLOCK_TAGS and element.tag not in _ROOT_TAGS:
                element.unit = element.outer_block.unit or element

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and not self._open[-1].is_unseen:
            self._end_line()
        if tag in _BLOCK_TAGS:
            block = self._open[-1].block
            if block.tag == "p" or block.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close(block.tag)
        elif tag == "a":
            self._close("a")
        self._tags += 1
        if tag == "br":
            self._pieces.append(" ")
            self._breaks += 1
            if self._breaks == 2:
                self._end_line()
        elif tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag):
        self._tags += 1
        if tag not in _ROOT_TAGS:
            self._close(tag)

    def handle_data(self, data):
        element = self._open[-1]
        if element.is_unseen:
            return
        self._pieces.append(data)
        if data.isspace():
            return
        self._breaks, self._holder = 0, (
            element if self._holder in (None, element) else element.block
        )
        if element.is_link:
            self._link_chars += len(data.strip())
        else:
            self._own_chars += len(data.strip(_LINK_SEPARATORS))

    def parse_marked_section(self, i, report=True):
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        is_hidden = "hidden" in attributes or bool(
            _INVISIBLE_STYLE.search(attributes.get("style", ""))
        )
        element = Element(
            tag,
            parent,
            parent.block,
            names=(
                ""
                if tag in _ROOT_TAGS
                else f"{attributes.get('class', '')} {attributes.get('id', '')}".strip()
            ),
            role=attributes.get("role", ""),
            is_unseen=parent.is_unseen or is_hidden or tag in _NON_TEXT_TAGS,
            is_link=parent.is_link or (tag == "a" and "href" in attributes),
            first_line=len(self.lines),
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element and its descendants. Inline formatting tags cannot close a block."""
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS:
                if (
                    tag not in _BLOCK_TAGS
                    and tag not in _NON_TEXT_TAGS
                    and tag != "a"
                    and "-" not in tag
                ):
                    return
                if not element.is_unseen:
                    self._end_line()
            self._open.pop().end_line = len(self.lines)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            own_chars = self._own_chars if self._link_chars else len(text)
            self.lines.append(
                Line(
                    text, own_chars, self._link_chars, max(self._tags, 1), self._holder
                )
            )
            self._tags = 0
        self._pieces, self._holder, self._own_chars, self._link_chars = [], None, 0, 0
