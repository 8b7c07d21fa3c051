"""Parse HTML into leaf text blocks and compute structural features for each block."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Tags that delimit a text block, and tags whose content is never rendered as text.
BLOCK_TAGS = (
    """address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu
    nav ol p pre section summary table td th tr ul""".split()
)
_IGNORED_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that a start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Page section roles and the keywords that identify them in tags, classes, ids and ARIA roles.
ROLE_KEYWORDS = {
    "content": "article main content post entry story prose",
    "menu": "nav menu navbar navigation menubar breadcrumb breadcrumbs pagination toolbar skip",
    "header": "header masthead topbar banner logo",
    "footer": "footer foot copyright colophon contentinfo legal",
    "sidebar": "aside sidebar side widget widgets rail complementary",
    "notice": "dialog notice cookie cookies consent gdpr alert popup modal overlay disclaimer",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion",
    "form": "form newsletter subscribe signup login search",
    "comments": "comments comment reply replies responses discussion feedback",
    "teasers": "related recommended trending popular teaser share social tags",
    "hidden": "hidden",
}
ROLE_BITS = {role: 1 << index for index, role in enumerate(ROLE_KEYWORDS)}
_ROLE_BIT_BY_KEYWORD = {
    word: ROLE_BITS[role]
    for role, words in ROLE_KEYWORDS.items()
    for word in words.split()
}
_TAG_BITS = {tag: 1 << index for index, tag in enumerate(BLOCK_TAGS)}
# Modifier classes such as "has-sidebar" and "tag-social" don't indicate the element's own role.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INCOMPLETE_TAG_PATTERN = re.compile("</?[A-Za-z][^<>]*$")
# Role keywords that also appear in compound names, such as "sitefooter" and "cookiebar".
_COMPOUND_ROLE_PATTERN = re.compile(
    "^nav|nav$|menu|header|footer|sidebar|cookie|advert|sponsor|comment(?!ary)"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

PATH_BITS = 2 * len(BLOCK_TAGS) + 2 * len(ROLE_KEYWORDS)
NUM_MEASURES = 13


class Block(NamedTuple):
    """A run of text between block boundaries.

    ``path`` is a bitmask of its ancestor roles and tags, its nearest roles and its own tag.
    ``measures`` holds ``NUM_MEASURES`` features in [0, 1] describing the block and its context.
    """

    text: str
    path: int
    measures: tuple[float, ...]

    @property
    def roles(self) -> int:
        """The combined ``ROLE_BITS`` of all enclosing elements."""
        return self.path & (1 << len(ROLE_KEYWORDS)) - 1

    def lies_in(self, tag: str) -> bool:
        """Return whether the block is nested in an element with this tag."""
        return bool(self.path >> 2 * len(ROLE_KEYWORDS) & _TAG_BITS[tag])


@dataclass(slots=True)
class _Element:
    """An HTML element and its inherited state. Other elements are referenced by list index."""

    tag: str = ""
    tags: int = 0
    roles: int = 0
    nearest_roles: int = 0
    is_link: bool = False
    is_silent: bool = False
    depth: int = 0
    block: int = 0
    container: int = 0
    furniture: int = 0
    content: int = 0
    first_leaf: int = 0
    stop_leaf: int = 0


class _Leaf(NamedTuple):
    text: str
    element: _Element
    link_chars: int
    shared_depth: int


def _infer_roles(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    roles = _ROLE_BIT_BY_KEYWORD.get(tag, 0)
    for name, value in attributes:
        if name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            roles |= ROLE_BITS["hidden"]
        elif value and name in ("class", "id", "role", "itemprop"):
            for token in map(
                str.lower, _NAME_TOKEN_PATTERN.findall(_MODIFIER_PATTERN.sub("", value))
            ):
                for keyword in _COMPOUND_ROLE_PATTERN.findall(token) or [token]:
                    roles |= _ROLE_BIT_BY_KEYWORD.get(keyword, 0)
    return roles


def _is_content_root(roles: int, parent: _Element) -> bool:
    return roles == ROLE_BITS["content"] and not parent.roles & ROLE_BITS["content"]


class _LeafCollector(HTMLParser):
    """Parser that tracks open elements like a browser, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element()]
        self.leaves: list[_Leaf] = []
        self._open = self.elements.copy()
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._holder = self.elements[0]
        self._holder_level = math.inf
        self._link_chars = self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _TAG_BITS and not self._open[-1].is_silent:
            self._end_leaf()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self.elements[self._open[-1].block].tag
            ) == "p" or open_tag in tags_to_close:
                self.handle_endtag(open_tag)
        if tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID_TAGS:
            self._push(tag, 0 if tag in ("html", "body") else _infer_roles(tag, attrs))

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        while True:
            element = self._open.pop()
            if element.tag in _TAG_BITS and not element.is_silent:
                self._end_leaf()
                self._shared_depth = min(self._shared_depth, element.depth - 1)
            element.stop_leaf = len(self.leaves)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_silent:
            return
        self._parts.append(data)
        if element.is_link:
            self._link_chars += len(data.strip())
        if len(self._open) < self._holder_level and not data.isspace():
            self._holder, self._holder_level = element, len(self._open)

    def close(self) -> None:
        # Skip the flush for a page truncated mid-tag, which would emit the partial markup as text.
        if not _INCOMPLETE_TAG_PATTERN.match(self.rawdata):
            super().close()
        self._end_leaf()
        for element in self._open:
            element.stop_leaf = len(self.leaves)

    def _push(self, tag: str, roles: int) -> None:
        parent = self._open[-1]
        index = len(self.elements)
        is_block = tag in _TAG_BITS
        element = _Element(
            tag,
            parent.tags | _TAG_BITS.get(tag, 0),
            parent.roles | roles,
            roles or parent.nearest_roles,
            parent.is_link or tag == "a",
            parent.is_silent or tag in _IGNORED_TAGS,
            parent.depth + is_block,
            index if is_block else parent.block,
            parent.block if is_block else parent.container,
            index if roles > ROLE_BITS["content"] else parent.furniture,
            (
                index
                if tag == "article" or _is_content_root(roles, parent)
                else parent.content
            ),
            len(self.leaves),
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end_leaf(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self.leaves.append(
                _Leaf(text, self._holder, self._link_chars, self._shared_depth)
            )
            self._shared_depth = self._holder.depth
        self._parts, self._link_chars, self._holder_level = [], 0, math.inf


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order, with entities decoded and whitespace collapsed."""
    collector = _LeafCollector()
    collector.feed(html)
    collector.close()
    leaves = collector.leaves
    elements = collector.elements
    if not leaves:
        return []

    non_link_chars = [max(0, len(leaf.text) - leaf.link_chars) for leaf in leaves]
    cumulative_chars = [0, *accumulate(non_link_chars)]
    chars_by_container = Counter()
    for leaf, chars in zip(leaves, non_link_chars):
        chars_by_container[leaf.element.container] += chars
    largest_container = elements[max(chars_by_container, key=chars_by_container.get)]
    total_chars = max(1, cumulative_chars[-1])

    def text_fraction(element: _Element) -> float:
        return (
            cumulative_chars[element.stop_leaf] - cumulative_chars[element.first_leaf]
        ) / total_chars

    content_roots = {
        leaf.element.content
        for leaf in leaves
        if leaf.element.roles == ROLE_BITS["content"]
    }
    main_content_root = max(
        content_roots, key=lambda index: text_fraction(elements[index]), default=None
    )

    blocks, prev_depth = [], 0
    for index, (text, element, link_chars, shared_depth) in enumerate(leaves):
        boilerplate = elements[element.furniture]
        measures = (
            min(1, math.log(len(text)) / 7),
            min(1, link_chars / len(text)),
            text[-1] in ".!?",
            chars_by_container[element.container] / total_chars,
            text_fraction(elements[element.container]),
            largest_container.first_leaf <= index < largest_container.stop_leaf,
            bool(content_roots),
            element.content == main_content_root,
            element.content and text_fraction(elements[element.content]),
            text_fraction(boilerplate),
            (boilerplate.stop_leaf - boilerplate.first_leaf) / len(leaves),
            min(1, (prev_depth - shared_depth) / 4),
            min(1, (element.depth - shared_depth) / 4),
        )
        path = (
            _TAG_BITS.get(elements[element.block].tag, 0) << len(BLOCK_TAGS)
            | element.tags
        )
        path = (path << len(ROLE_KEYWORDS) | element.nearest_roles) << len(
            ROLE_KEYWORDS
        ) | element.roles
        blocks.append(Block(text, path, measures))
        prev_depth = element.depth
    return blocks
