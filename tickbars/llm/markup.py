"""Parse an HTML page into a tree of block elements, text blocks and a token sequence.

A token is the hash of a start tag, end tag or text block together with its *role*, i.e. its path
from the root. The same tag therefore produces different tokens in the menu and in the article.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""

# Matches, in order: comments, non-content elements, declarations, and the tags to parse.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe|svg|select|button)(?=[\s/>])"
    rf"{_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|[!?][^>]*+>?"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile("(?<=[a-z])(?=[A-Z])")

# Used to truncate numeric character references. Eight digits already exceed the Unicode range, and
# Python raises an error when converting thousands of digits to an int.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

# Inline elements continue the current text block; void elements have no content.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Body text elements. Their count varies between pages, so siblings of a kind share one role.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p ul ol dl li dt dd blockquote pre figure figcaption".split()
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element spanning the page's text blocks from ``first`` to ``end`` (exclusive).

    ``label`` concatenates its class, id and ARIA role. ``kind`` is its tag name followed by its
    first class with digits removed.
    """

    name: str
    label: str
    kind: str
    role: int
    parent: "Element | None"
    first: int
    end: int = 0
    children: list["Element"] = field(default_factory=list)
    child_kinds: dict[str, int] = field(default_factory=dict)


@dataclass(eq=False, slots=True)
class Block:
    """Text between two block tags. ``prose_chars`` is its length excluding link text."""

    text: str
    prose_chars: int
    token: int
    element: Element


def _hash_token(role: int, content: str) -> int:
    return xxhash.xxh3_64_intdigest(content.encode(errors="replace"), role) >> 1


class Page:
    """A parsed HTML page. As in browsers, unmatched end tags are ignored, missing ones implied."""

    def __init__(self, source: str):
        self.root = Element("", "", "", 0, None, 0)
        self.elements, self.blocks, self.tokens = [self.root], [], [self.root.role]
        self._current = self.root
        self._open_names = Counter()
        self._parts, self._link_chars = [], 0
        self._in_link = self._after_break = False

        segments = _MARKUP_PATTERN.split(source.removeprefix("\ufeff"))
        for index in range(0, len(segments), 5):
            if text := segments[index]:
                self._parts.append(
                    html.unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
                )
                self._link_chars += self._in_link * len(self._parts[-1])
                self._after_break &= text.isspace()
            if index + 1 < len(segments) and segments[index + 3]:
                self._tag(
                    segments[index + 3].lower(),
                    bool(segments[index + 2]),
                    segments[index + 4],
                )
        self._end_block()
        while self._current:
            self._close()

    def _tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            # Two consecutive <br> tags form a blank line, which acts as a paragraph boundary.
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag in ("hr", "html", "head", "body"):
            self._end_block()
        elif tag not in INLINE_TAGS and tag not in _VOID_TAGS:
            self._end_block()
            if not is_end_tag:
                self._open(tag, attributes)
            elif self._open_names[tag]:
                while self._close() != tag:
                    pass

    def _open(self, tag: str, attributes: str) -> None:
        implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (open_tag := self._current.name) == "p"
            or open_tag in implied_end_tags
            or (open_tag in HEADING_TAGS and tag in PROSE_TAGS)
        ):
            self._close()
        attr_pairs = (
            _ATTRIBUTE_PATTERN.findall(
                _CAMEL_CASE_BOUNDARY_PATTERN.sub("-", attributes).lower()
            )
            if attributes
            else ()
        )
        attr_values = {key: value.strip("\"'") for key, value in attr_pairs}
        label, kind = "", tag
        if attr_values:
            label = " ".join(
                attr_values.get(key, "") for key in ("class", "id", "role")
            )
            kind += re.sub(r"\d+", "", "".join(label.split()[:1]))
            if "hidden" in attr_values or "display:none" in attr_values.get(
                "style", ""
            ).replace(" ", ""):
                label += " hidden"
        parent = self._current
        ordinal = parent.child_kinds[kind] = parent.child_kinds.get(kind, 0) + 1
        role = _hash_token(
            parent.role, f"<{kind} {0 if tag in PROSE_TAGS else ordinal}"
        )
        self._current = Element(tag, label, kind, role, parent, len(self.blocks))
        self._open_names[tag] += 1
        parent.children.append(self._current)
        self.elements.append(self._current)
        self.tokens.append(role)

    def _close(self) -> str:
        element, self._current = self._current, self._current.parent
        element.end = len(self.blocks)
        self._open_names[element.name] -= 1
        self._in_link = False
        self.tokens.append(_hash_token(element.role, "</"))
        return element.name

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            token = _hash_token(self._current.role, f" {text}")
            prose_chars = max(len(text) - self._link_chars, 0)
            self.blocks.append(Block(text, prose_chars, token, self._current))
            self.tokens.append(token)
        self._parts, self._link_chars = [], 0
