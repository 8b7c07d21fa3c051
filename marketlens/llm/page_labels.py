"""Generate labelled training pages for the block classifier from a sample of unlabelled pages.

Pages that use ``<article>`` can be labelled from their own markup, but they rarely cover every kind
of boilerplate and don't represent sites without semantic markup. The sample's words are therefore
also used to fill synthetic layouts with known labels, using semantic tags, class names, or neither.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from marketlens.llm.html_blocks import (
    BLOCK_TAGS,
    ROLE_BITS,
    ROLE_KEYWORDS,
    Block,
    parse_blocks,
)

LabelledPage = tuple[list[Block], list[bool]]

# Sentinel prefixed to each synthetic article block and stripped after parsing.
_MARKER = ""
# Typical phrases for each boilerplate role.
_BOILERPLATE_PHRASES = {
    "menu": "Home|About us|Contact|News|Products|Blog|Skip to content|Next page",
    "header": "Welcome to our site|Sign in|Register|Your daily news",
    "footer": "©|© All rights reserved.|Privacy policy|Terms of use|Copyright|Powered by",
    "sidebar": "Categories|Archives|Recent posts|About the author|Follow us",
    "notice": "We use cookies to improve your experience.|Accept all|By continuing you agree",
    "advert": "Advertisement|Sponsored|Buy now and save!|Limited offer, click here",
    "form": "Subscribe to our newsletter|Email address|Password|Search|Your name",
    "comments": "Comments|Reply|Leave a comment|wrote:|Thanks, great post!|2 days ago",
    "teasers": "Related articles|Read more|Share this|You may also like",
    "hidden": "Loading|Close",
}
_ROLES_BEFORE_CONTENT = (
    "notice",
    "header",
    "menu",
    "advert",
    "form",
    "sidebar",
    "hidden",
)
_ROLES_WITHIN_CONTENT = (
    "advert",
    "teasers",
    "sidebar",
    "form",
    "notice",
    "menu",
    "hidden",
)
_ROLES_AFTER_CONTENT = (
    "teasers",
    "comments",
    "form",
    "sidebar",
    "advert",
    "menu",
    "footer",
    "notice",
)


def self_labelled(blocks: list[Block]) -> LabelledPage | None:
    """Label blocks as article or boilerplate from markup; return None if ambiguous or no article exists."""
    labels = [
        block.roles == ROLE_BITS["content"] and block.lies_in("article")
        for block in blocks
    ]
    other_blocks = [block for block, label in zip(blocks, labels) if not label]
    is_unambiguous = all(
        block.roles > ROLE_BITS["content"] and not block.lies_in("h1")
        for block in other_blocks
    )
    return (blocks, labels) if any(labels) and is_unambiguous else None


class RandomLayout:
    """Generator for one synthetic page, filled with text sampled from ``words``."""

    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self._words = (
            words or " ".join(_BOILERPLATE_PHRASES.values()).replace("|", " ").split()
        )
        self._random = rng
        self._clutter_named = rng.choice([1, 1, 0.6, 0])
        self._article_named = self._chance(0.8 if self._clutter_named else 0.3)
        self._prefers_tables = 0.9 if self._chance(0.15) else 0.02
        self._prefers_tags = rng.random()
        self._paragraph_tag = "p" if self._chance(0.85) else "div"

    def labelled(self) -> LabelledPage:
        """Generate the page and return its blocks and labels (True for article content)."""
        page = self._article()
        # Inside a semantic wrapper, unmarked boilerplate is only distinguishable if the article has its own tag.
        can_wrap_in_main = page.startswith("<article") or (
            self._article_named and self._clutter_named == 1
        )
        for _ in range(self._random.randint(0, 2)):
            page = (
                self._clutter(_ROLES_BEFORE_CONTENT, 0.08)
                + page
                + self._clutter(_ROLES_AFTER_CONTENT, 0.15)
            )
            main = self._random.choice(
                [
                    _render_element("main", page),
                    _render_element("div", page, " id=main"),
                ]
            )
            page = (
                main
                if can_wrap_in_main and self._chance(0.5)
                else self._wrap("content", page, False)
            )
        page = (
            self._clutter(_ROLES_BEFORE_CONTENT, 0.4)
            + page
            + self._clutter(_ROLES_AFTER_CONTENT, 0.35)
        )
        if self._chance(0.05):
            page = self._wrap(
                self._random.choice(["form", "form", "sidebar"]), page, True
            )
        # Merge adjacent tables into rows or cells of a single table.
        table_boundary = self._random.choice(
            ["</table><table>", "</tr></table><table><tr>"]
        )
        page = page.replace(table_boundary, "")
        blocks = parse_blocks(f"<body>{page}</body>" if self._chance(0.9) else page)
        stripped_blocks = [
            block._replace(text=block.text.removeprefix(_MARKER)) for block in blocks
        ]
        return stripped_blocks, [block.text.startswith(_MARKER) for block in blocks]

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _text(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(len(self._words))
        return escape(
            " ".join(self._words[(start + i) % len(self._words)] for i in range(count))
        )

    def _sentences(self, min_words: int, max_words: int) -> str:
        return self._text(min_words, max_words) + ("." if self._chance(0.85) else "")

    def _phrase(self, role: str) -> str:
        phrase = self._random.choice(_BOILERPLATE_PHRASES[role].split("|"))
        return phrase if self._chance(0.5) else self._text(1, 4)

    def _wrap(self, role: str, inner: str, has_role_hint: bool) -> str:
        keywords = ROLE_KEYWORDS[role].split()
        tags = [keyword for keyword in keywords if keyword in BLOCK_TAGS]
        if has_role_hint and tags and self._chance(self._prefers_tags):
            return _render_element(self._random.choice(tags), inner)
        attributes = (
            f' class="{self._random.choice(keywords)}"' if has_role_hint else ""
        )
        if has_role_hint and self._chance(0.15):
            attributes += ' id="post"'
        if self._chance(self._prefers_tables):
            return f"<table><tr><td{attributes}>{inner}</td></tr></table>"
        return _render_element(
            self._random.choice(["div", "div", "div", "section"]), inner, attributes
        )

    def _clutter(self, roles: Sequence[str], probability: float) -> str:
        return "".join(self._piece(role) for role in roles if self._chance(probability))

    def _piece(self, role: str, has_role_hint: bool = False) -> str:
        has_role_hint = has_role_hint or self._chance(self._clutter_named)
        item_range = range(self._random.randint(1, 6))
        heading = _render_element(
            self._random.choice(["h2", "h3", "h4"]), self._phrase(role)
        )
        links = [f"<a>{self._phrase(role)}</a> " for _ in item_range]
        link_list = _render_element(
            "ul", "".join(_render_element("li", link) for link in links)
        )
        is_unambiguous = has_role_hint or self._article_named
        line = (
            f"{self._phrase(role)} {self._sentences(2, 150 if is_unambiguous else 16)}"
        )
        if has_role_hint and self._chance(0.12):
            tag, inner = self._random.choice(
                [("p", line), ("ul", link_list), ("h3", line)]
            )
            return _render_element(
                tag, inner, f' class="{ROLE_KEYWORDS[role].split()[0]}"'
            )
        if role == "comments":
            variants = [
                heading + "".join(self._comment(has_role_hint) for _ in item_range)
            ]
        elif role == "menu":
            variants = [link_list, "".join(links), "| ".join(links)]
        elif role == "header":
            variants = [
                _render_element("h1", self._phrase(role)) + suffix
                for suffix in ("", line, link_list)
            ]
        else:
            tag, title_tag = self._random.choice(
                ["div", "article"]
            ), self._random.choice(["h2", "h3"])
            teasers = "".join(
                _render_element(
                    tag,
                    _render_element(title_tag, link)
                    + _render_element("p", self._sentences(4, 25)),
                )
                for link in links
            )
            variants = [
                heading + link_list,
                heading + teasers,
                heading + _render_element("p", line),
            ]
        if has_role_hint or role not in ("comments", "menu"):
            variants += [line, _render_element("p", line + links[0])]
        if is_unambiguous and role != "menu":
            variants += [
                "".join(
                    _render_element("p", self._sentences(5, 150)) for _ in item_range
                )
            ]
        inner = self._random.choice(variants + variants[:1])
        if has_role_hint and self._chance(0.2):
            inner = self._wrap(
                self._random.choice(["content", "content", *_BOILERPLATE_PHRASES]),
                inner,
                True,
            )
        return self._wrap(role, inner, has_role_hint)

    def _comment(self, has_role_hint: bool) -> str:
        author = _render_element(
            "div", f"<a>{self._text(1, 2)}</a> {self._phrase('comments')}"
        )
        comment = author * self._chance(0.6 if has_role_hint else 1)
        body = _render_element("p", self._sentences(4, 300 if has_role_hint else 50))
        comment += (
            self._wrap("content", body, has_role_hint) if self._chance(0.3) else body
        )
        tag = self._random.choice(
            ["div", "li", "article", "blockquote"] if has_role_hint else ["div"]
        )
        return _render_element(
            tag, comment, ' class="comment"' * (has_role_hint and self._chance(0.5))
        )

    def _article(self) -> str:
        headline = _render_element(
            self._random.choice(["h1", "h1", "h2"]), _MARKER + self._text(1, 14)
        )
        has_header = self._article_named and self._chance(0.2)
        if has_header:
            byline = _render_element("p", self._text(2, 8)) * self._chance(0.5)
            headline = self._wrap("header", headline + byline, True)
        headline *= self._chance(0.85)
        parts = [self._paragraph()]
        for _ in range(self._random.choice([0, 1, 2, 3, 5, 8, 12])):
            add_boilerplate = self._clutter_named and self._chance(0.12)
            parts += (
                [self._piece(self._random.choice(_ROLES_WITHIN_CONTENT), True)]
                if add_boilerplate
                else []
            )
            parts += [self._paragraph() if self._chance(0.6) else self._inset()]
        if self._clutter_named and self._chance(0.25):
            parts += [
                self._piece(
                    self._random.choice(["footer", "comments", "teasers"]), True
                )
            ]
        body = "".join(parts)
        if self._chance(0.25):
            outer_has_role_hint = has_header or (
                self._article_named and self._chance(0.6)
            )
            body = self._wrap("content", body, self._article_named)
            return self._wrap("content", headline + body, outer_has_role_hint)
        if self._clutter_named == 1 and not self._article_named and self._chance(0.3):
            return headline + body
        return self._wrap("content", headline + body, self._article_named)

    def _paragraph(self) -> str:
        is_unambiguous = self._article_named or self._clutter_named == 1
        text = self._sentences(1 if is_unambiguous and self._chance(0.4) else 15, 150)
        if is_unambiguous and self._chance(0.1):
            text = self._phrase(self._random.choice(list(_BOILERPLATE_PHRASES)))
        link = f" <a>{self._text(1, 8)}</a>" * self._chance(0.2)
        return _render_element(self._paragraph_tag, _MARKER + text + link)

    def _inset(self) -> str:
        """Render a random article element, such as a heading, list, table, quote or code block."""
        tag_paths = "h2 h3 h4 h5 h6 pre blockquote blockquote/p ul/li ol/li dl/dt dl/dd table/tr/td"
        tag_paths += " table/tr/th table/caption figure/figcaption section/p div/p details/summary"
        *parent_tags, tag = self._random.choice(tag_paths.split()).split("/")
        count = self._random.randint(1, 1 + 3 * len(parent_tags))
        texts = [_MARKER + self._text(1, 30) for _ in range(count)]
        if self._article_named and self._chance(0.1):
            texts[0] = _render_element("a", texts[0])
        inner = "".join(_render_element(tag, text) for text in texts)
        for parent_tag in reversed(parent_tags):
            inner = _render_element(parent_tag, inner)
        return inner


def _render_element(tag: str, inner: str, attributes: str = "") -> str:
    return f"<{tag}{attributes}>{inner}</{tag}>"
