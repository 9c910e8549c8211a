"""Extract lines of text from HTML, tolerating malformed markup.

Source line breaks are meaningless in minified pages, so lines are rebuilt from the markup. Each
non-boilerplate text block becomes one line, tagged with its enclosing layout box.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by role.
RAW_TEXT_TAGS = _parse_name_set(
    "iframe noembed noframes noscript script style textarea title"
)
VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
LAYOUT_TAGS = _parse_name_set(
    "article aside body center div footer form header main nav section td"
)
BLOCK_TAGS = LAYOUT_TAGS | _parse_name_set(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 "
    "h5 h6 hgroup hr html li menu ol p pre summary table tbody td tfoot th thead tr ul"
)
OPTIONAL_END_TAGS = _parse_name_set("a dd dt li option p td th tr")
BOILERPLATE_TAGS = _parse_name_set(
    "aside audio button canvas dialog footer form header menu nav object select svg template video"
)
NON_BOILERPLATE_TAGS = _parse_name_set("body h1 html main")
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = _parse_name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply share sharing sidebar social sponsor "
    "sponsored subscribe toolbar topbar widget"
)
# Class name prefixes that describe the content or its context, as in "has-sidebar".
MODIFIER_KEYWORDS = _parse_name_set("category has is no tag with without")

# Matches a comment, declaration or tag, any of which may be unterminated in a truncated page.
_MARKUP_RE = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_RE = re.compile(r"(?<=&#)[0-9]{9,}")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Box:
    """A layout element. Layout elements nested in an ``<article>`` share the article's box.

    Boxes have the same ``path`` if they and their ancestors have identical tags and attributes.
    """

    name: str
    attributes: str = ""
    parent: "Box | None" = field(default=None, repr=False)
    in_main: bool = False
    has_blocks: bool = False
    path: int = field(init=False, repr=False)

    def __post_init__(self):
        self.path = hash((self.parent and self.parent.path, self.name, self.attributes))


class Line(NamedTuple):
    """A text block. ``link_chars`` counts the characters inside links."""

    text: str
    link_chars: int
    is_headline: bool
    box: Box


class _Element(NamedTuple):
    name: str
    hidden: bool
    box: Box


def extract_text_lines(page: str) -> list[Line]:
    """Return a page's text blocks with entities decoded and whitespace collapsed.

    Elements whose markup indicates boilerplate, such as menus, ads and comments, are excluded.
    """
    tokens = list(_tokenize_html(page))
    parser = _LineParser()
    parser.read(tokens, wrappers=frozenset())
    if parser.wrappers:
        wrappers, parser = parser.wrappers, _LineParser()
        parser.read(tokens, wrappers)
    return parser.lines


def _tokenize_html(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, tag, is_end_tag, attributes)`` for each tag."""
    position = 0
    while match := _MARKUP_RE.search(page, position):
        end_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield page[position : match.start()], tag, bool(end_slash), attributes
        position = match.end()
        if tag in RAW_TEXT_TAGS and not end_slash and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
    yield page[position:], "html", True, ""


def _is_boilerplate(tag: str, attributes: str, in_main: bool) -> bool:
    """Detect boilerplate by tag and attributes. Article headers are exempt: they hold the headline."""
    indicators = {tag} & BOILERPLATE_TAGS
    for key, *values in _ATTRIBUTE_RE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "hidden" or key == "style" and _HIDDEN_STYLE_RE.search(value):
            return True
        if key in ("class", "id", "role") and tag not in NON_BOILERPLATE_TAGS:
            for token in value.split():
                parts = [part.lower() for part in _NAME_PART_RE.findall(token)]
                if parts and parts[0] not in MODIFIER_KEYWORDS:
                    indicators |= BOILERPLATE_KEYWORDS.intersection(parts)
    return bool(
        indicators - {"header"} if in_main or tag in ("h2", "h3", "h4") else indicators
    )


def _unescape_html(text: str) -> str:
    """Decode character references, including those over Python's integer conversion digit limit."""
    if "&" not in text:
        return text
    return html.unescape(
        _OVERLONG_CHARREF_RE.sub(lambda match: match[0].lstrip("0")[:8] or "0", text)
    )


class _LineParser:
    """Track the stack of open elements in a page and collect its text lines.

    Some sites wrap the whole page in a form or an element named after the sidebar. Elements that
    hide the page's main element, or else its only text, are saved in ``wrappers`` for a second pass.
    """

    def __init__(self):
        self.lines: list[Line] = []
        self.wrappers: frozenset[int] = frozenset()
        self._open = {-1: _Element("", False, Box(""))}
        self._top = self._open[-1]
        self._n_open = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def read(
        self, tokens: list[tuple[str, str, bool, str]], wrappers: frozenset[int]
    ) -> None:
        """Parse a page, exempting the token indices in ``wrappers`` from boilerplate detection."""
        stacks_by_tag = {}
        for index, (text, tag, is_end_tag, attributes) in enumerate(tokens):
            if text and not self._top.hidden:
                self._add_text(_unescape_html(text))
            if tag in BLOCK_TAGS:
                self._end_line()
            if is_end_tag:
                self._close(tag)
            elif (
                tag
                and tag not in VOID_TAGS
                and not (tag not in BLOCK_TAGS and attributes[-1:] == "/")
            ):
                self._enter(index, tag, attributes, index in wrappers)
                if (
                    tag in ("main", "article", "h1")
                    and self._top.hidden
                    and tag not in stacks_by_tag
                ):
                    stacks_by_tag[tag] = dict(self._open)
        if not any(line.box.in_main for line in self.lines):
            self.wrappers = self._find_wrappers(stacks_by_tag)

    def _find_wrappers(
        self, stacks_by_tag: dict[str, dict[int, _Element]]
    ) -> frozenset[int]:
        if "main" in stacks_by_tag:
            return frozenset(stacks_by_tag["main"])
        enclosing = (
            {}
            if self.lines
            else stacks_by_tag.get("article") or stacks_by_tag.get("h1", {})
        )
        tags = {element.name for element in enclosing.values()}
        return frozenset(() if tags & BOILERPLATE_TAGS - {"form"} else enclosing)

    def _add_text(self, text: str) -> None:
        self._parts.append(text)
        if self._n_open["a"]:
            self._link_chars += len(text.strip())

    def _end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._link_chars, self._n_open["h1"] > 0, self._top.box)
            )
        self._parts, self._link_chars = [], 0

    def _enter(self, index: int, tag: str, attributes: str, is_wrapper: bool) -> None:
        if self._top.name == "p" and tag in BLOCK_TAGS:
            self._close("p")
        if self._top.name == tag and tag in OPTIONAL_END_TAGS:
            self._close(tag)
        _, hidden, box = self._top
        hidden = (
            hidden or not is_wrapper and _is_boilerplate(tag, attributes, box.in_main)
        )
        box.has_blocks |= tag in BLOCK_TAGS
        if tag == "article" or tag in LAYOUT_TAGS and box.name != "article":
            box = Box(
                tag, attributes.strip(), box, box.in_main or tag in ("article", "main")
            )
        self._top = _Element(tag, hidden, box)
        self._open[index] = self._top
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block."""
        while self._n_open[tag] and (
            tag in BLOCK_TAGS or self._top.name not in BLOCK_TAGS
        ):
            _, closed = self._open.popitem()
            self._n_open[closed.name] -= 1
            self._top = next(reversed(self._open.values()))
            if closed.name == tag:
                break
