"""Parse HTML into visible text passages and an element tree annotated with markup hints."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from html import unescape
from typing import NamedTuple

# Matches a comment, tag or declaration. As in browsers, an unterminated one extends to the end of
# the page, which avoids rescanning the input.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attrs>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# End tags of raw text elements, inside which "<" does not start a tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Truncate decimal references to eight digits: that already exceeds every code point, and Python
# refuses to parse integers with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")

# HTML tag categories: void elements (no end tag), elements whose text is not rendered as page
# content, and block-level elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hr legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
# Elements that are implicitly closed by a sibling's start tag.
_SIBLING_TAGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
_SIBLING_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Tags, roles and class name tokens that indicate boilerplate. A token may have a position prefix
# or a layout suffix, as in "topnav" or "adbox".
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAME_PATTERN = re.compile(
    "(?:bottom|left|main|page|right|site|sub|top|user)?"
    "(ad|advert|advertisement|advertising|alert|banner|breadcrumb|comment|complementary|consent"
    "|contentinfo|cookie|copyright|dialog|disclaimer|discussion|foot|footer|gdpr|header|login|logo"
    "|masthead|menu|modal|nav|navigation|newsletter|notice|pagination|popup|promo|related|replies"
    "|reply|search|share|sharing|side|signup|social|sponsor|sponsored|subscribe|teaser|toolbar"
    "|widget)s?"
    "(?:area|bar|block|box|bygoogle|links|list|slot|unit|wrap|wrapper)?"
)
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_MODIFIERS = set("category has no tag with without".split())
_BODY_NAMES = set("article content entry main post story".split())
# Strength of an element's main-text hint. A name token ranks below a tag or role.
NAMED, MAIN, ARTICLE = 1, 2, 3
_BODY_RANKS = {"main": MAIN, "article": ARTICLE}


class Element(NamedTuple):
    """An HTML element and its markup hints.

    ``furniture`` (the boilerplate type) and ``body_rank`` come from the element's own markup.
    ``block`` and the boolean flags are also inherited from its ancestors.
    """

    parent: int = 0
    tag: str = ""
    furniture: str = ""
    body_rank: int = 0
    block: str = ""
    is_link: bool = False
    is_code: bool = False
    is_unshown: bool = False


class Passage(NamedTuple):
    """The text between two block boundaries. ``element`` is the index of its containing element."""

    text: str
    linked: int
    unlinked: int
    element: int
    block: str

    @property
    def is_heading(self) -> bool:
        return self.block in _HEADING_TAGS


class Page(NamedTuple):
    """Elements and passages in document order. Element 0 is the document root."""

    elements: list[Element]
    passages: list[Passage]

    def lineage(self, element_idx: int) -> Iterator[int]:
        """Yield the indices of an element and its ancestors, innermost first, excluding the root."""
        while element_idx:
            yield element_idx
            element_idx = self.elements[element_idx].parent

    def holders(self, element_indices: Iterable[int]) -> set[int]:
        """Return the indices of the given elements and all their ancestors, excluding the root."""
        visited = set()
        for element_idx in element_indices:
            for ancestor_idx in self.lineage(element_idx):
                if ancestor_idx in visited:
                    break
                visited.add(ancestor_idx)
        return visited

    def innermost(self, candidates: Container[int]) -> list[int]:
        """Map each element to its nearest ancestor-or-self in ``candidates``, or 0 if none."""
        nearest = [0] * len(self.elements)
        for idx, element in enumerate(self.elements):
            nearest[idx] = idx if idx in candidates else nearest[element.parent]
        return nearest


def parse_page(html: str) -> Page:
    """Split a page's visible text at block-level elements, in linear time even if malformed."""
    builder, position = _PageBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["end"]:
            builder.close(tag)
        elif tag:
            attributes = _ATTRIBUTE_PATTERN.findall(match["attrs"])
            builder.open(
                tag, {key.lower(): value.strip("\"'") for key, value in attributes}
            )
            if match["attrs"][-2:].lstrip() in ("/", '"/', "'/"):
                builder.close_empty(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    builder.add_text(html[position:])
    builder.end_passage()
    return builder.page


class _PageBuilder:
    """Builds a ``Page`` from tag and text events in document order."""

    def __init__(self) -> None:
        self.page = Page([Element()], [])
        self._number, self._open_tags = 0, Counter()
        self._parts, self._linked = [], 0

    @property
    def _current(self) -> Element:
        return self.page.elements[self._number]

    def end_passage(self) -> None:
        if words := "".join(self._parts).split():
            unlinked_chars = sum(map(len, words)) - self._linked
            self.page.passages.append(
                Passage(
                    " ".join(words),
                    self._linked,
                    unlinked_chars,
                    self._number,
                    self._current.block,
                )
            )
        self._parts, self._linked = [], 0

    def add_text(self, text: str) -> None:
        if text and not self._current.is_unshown:
            if "&" in text:
                text = unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
            self._parts.append(text)
            if self._current.is_link:
                self._linked += len("".join(text.split()))

    def open(self, tag: str, attrs: dict[str, str]) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.close("a")
        elif tag in _BLOCK_TAGS:
            self._close_implied(tag)
        element = _create_child_element(self._number, self._current, tag, attrs)
        if _is_block_boundary(element):
            self.end_passage()
        if tag not in _VOID_TAGS:
            self._number = len(self.page.elements)
            self.page.elements.append(element)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if not self._open_tags[tag] and (tag in _BLOCK_TAGS or tag == "br"):
            self.add_text(" ")
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_count, 0):
            element = self._current
            if _is_block_boundary(element):
                self.end_passage()
            self._open_tags[element.tag] -= 1
            self._number = element.parent

    def close_empty(self, tag: str) -> None:
        if tag not in _VOID_TAGS:
            self.close(tag)

    def _close_implied(self, tag: str) -> None:
        if self._current.block == "p":
            self.close("p")
        if self._current.block in _SIBLING_TAGS.get(tag, ()):
            self.close(self._current.block)


def _is_block_boundary(element: Element) -> bool:
    return (
        bool(element.tag in _BLOCK_TAGS or element.furniture) and not element.is_unshown
    )


def _create_child_element(
    parent_idx: int, parent: Element, tag: str, attrs: dict[str, str]
) -> Element:
    """Create a child of ``parent``, the element at index ``parent_idx``."""
    # Inside code blocks, classes such as "comment" are only used for syntax highlighting.
    ignore_names = (
        not attrs
        or tag in ("html", "body")
        or (parent.is_code and tag not in _BLOCK_TAGS)
    )
    name_tokens = set() if ignore_names else _extract_name_tokens(tag, attrs)
    boilerplate_hints = [
        match[1]
        for match in map(_BOILERPLATE_NAME_PATTERN.fullmatch, name_tokens)
        if match
    ]
    if attrs.get("aria-hidden") == "true":
        boilerplate_hints.append("ornament")
    name_rank = NAMED * (tag in _BLOCK_TAGS and not name_tokens.isdisjoint(_BODY_NAMES))
    style = attrs.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
    )
    return Element(
        parent_idx,
        tag,
        furniture=(
            tag if tag in _BOILERPLATE_TAGS else min(boilerplate_hints, default="")
        ),
        body_rank=_BODY_RANKS.get(attrs.get("role") or tag, name_rank),
        block=tag if tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS else parent.block,
        is_link=parent.is_link or (tag == "a" and "href" in attrs),
        is_code=parent.is_code or tag in ("pre", "code"),
        is_unshown=parent.is_unshown or tag in _HIDDEN_TAGS or is_hidden,
    )


def _extract_name_tokens(tag: str, attrs: dict[str, str]) -> set[str]:
    """Tokenize an element's identifying attributes into lowercase words.

    Heading ids and multi-word ARIA labels are skipped because they only repeat the element's text.
    """
    attr_keys = ["class", "role", "itemprop"]
    if tag not in _HEADING_TAGS:
        attr_keys.append("id")
    if " " not in attrs.get("aria-label", ""):
        attr_keys.append("aria-label")
    tokens = set()
    for name in " ".join(attrs.get(key, "") for key in attr_keys).split():
        words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        if _MODIFIERS.isdisjoint(words):
            tokens.update(words)
    return tokens
