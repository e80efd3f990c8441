"""Parse an HTML page into text blocks and the element subtrees that span them. Malformed markup is tolerated."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import xxhash

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements without an end tag, and inline elements whose text is not prose.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar signup social
    sponsor sponsored subscribe toolbar topbar trending""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1[^<>]*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Classes such as has-sidebar or tag-cookies are modifiers and do not identify the element's role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![^\s_-])(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Subtree(NamedTuple):
    """The blocks from ``first`` to ``end`` (exclusive). The hash covers their text, nesting and ancestor tags."""

    hash: int
    first: int
    end: int


@dataclass
class _Element:
    tag: str
    words: set[str]
    path: int
    first: int
    end: int = 0
    children: list[int] = field(default_factory=list)
    holds_title: bool = False
    holds_main: bool = False
    in_article: bool = False


class Outline:
    """A parsed page: ``blocks`` in order, their ``subtrees``, and per-block ``in_article`` and ``furniture`` flags.

    ``furniture`` flags boilerplate: content that the markup separates from the article. If the page declares no
    article, the smallest container holding most of its prose is used. Unless that container also holds the title,
    the match is low-confidence, and only link-only blocks are flagged as boilerplate just for being outside it.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.subtrees: list[Subtree] = []
        self._only_links: list[bool] = []
        self._closed: list[_Element] = []
        self._open = [_Element("", set(), 0, 0)]
        self._open_tags = Counter()
        self._text: list[str] = []
        self._in_link = self._has_prose = False
        self._muted_by, self._muted_depth = "", 0
        self._read(html)
        self._mark()

    def article_hash(self) -> int:
        """Hash the article text, so that pages with the same article match regardless of surrounding content."""
        return _hash(
            " ".join(
                block
                for block, in_article in zip(self.blocks, self.in_article, strict=True)
                if in_article
            )
        )

    def layout_hash(self) -> int:
        """Hash the page layout: the distinct tag paths and attribute keywords of the elements around the article."""
        container_ids = set(map(id, self._article))
        signatures = set()
        container_start = len(self.blocks)
        # In reverse closing order, a container is followed by its descendants and then by the elements before it.
        for element in reversed(self._closed):
            if element.first < container_start:
                signatures.add(
                    (element.path, id(element) in container_ids, *sorted(element.words))
                )
                if id(element) in container_ids:
                    container_start = element.first
        return _hash(repr(sorted(signatures)))

    def covered(self, spans: Iterable[Subtree | _Element]) -> list[bool]:
        """Return a boolean mask of the blocks covered by at least one span."""
        deltas = [0] * (len(self.blocks) + 1)
        for span in spans:
            deltas[span.first] += 1
            deltas[span.end] -= 1
        return [depth > 0 for depth in accumulate(deltas[:-1])]

    def _read(self, html: str) -> None:
        parts = _MARKUP.split(html)
        self._add_text(parts[0].removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if tag and (tag := tag.lower()) not in BLOCK_TAGS:
                self._inline(tag, attributes, bool(closing_slash))
            elif tag:
                self._end_block()
                if closing_slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._muted_depth:
            self._text.append(unescape(text))
            self._has_prose = (
                self._has_prose or not self._in_link and any(map(str.isalnum, text))
            )

    def _inline(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "br":
            self._text.append(" ")
        elif tag == "a":
            self._in_link = not is_end_tag
        if self._muted_depth:
            self._muted_depth += (tag == self._muted_by) * (-1 if is_end_tag else 1)
        elif not (
            is_end_tag
            or tag in VOID_TAGS
            or tag == "html"
            or attributes.endswith("/")
            or self._open_tags["pre"]
        ):
            if tag in CONTROL_TAGS or _has_boilerplate_marker(
                _extract_attribute_keywords(attributes)
            ):
                self._muted_by, self._muted_depth = tag, 1

    def _end_block(self) -> None:
        if self._text and (block := " ".join("".join(self._text).split())):
            parent = self._open[-1]
            block_index = len(self.blocks)
            parent.children.append(_hash(block, parent.path))
            self.subtrees.append(
                Subtree(parent.children[-1], block_index, block_index + 1)
            )
            self.blocks.append(block)
            self._only_links.append(not self._has_prose)
        self._text, self._has_prose = [], False

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        if tag not in VOID_TAGS:
            parent = self._open[-1]
            keywords = _extract_attribute_keywords(attributes)
            if self._muted_depth:
                keywords.add("=in control")
            element = _Element(tag, keywords, _hash(tag, parent.path), len(self.blocks))
            element.holds_title, element.holds_main = tag == "h1", _is_main(element)
            element.in_article = (
                parent.in_article or tag == "article" or element.holds_main
            )
            self._open.append(element)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        while self._open_tags[tag] and self._close() != tag:
            pass

    def _close(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        # An unclosed inline element ends with its enclosing block element.
        if "=in control" not in element.words:
            self._muted_depth = 0
        element.end = len(self.blocks)
        if element.children:
            self._closed.append(element)
            subtree_hash = element.children[0]
            if len(element.children) > 1:
                subtree_hash = _hash(repr(element.children), element.path)
                self.subtrees.append(Subtree(subtree_hash, element.first, element.end))
            for parent in self._open[-1:]:
                parent.children.append(subtree_hash)
                parent.holds_title |= element.holds_title
                parent.holds_main |= (
                    element.holds_main
                    or element.tag == "article"
                    and element.holds_title
                )
        return element.tag

    def _mark(self) -> None:
        char_offsets = [0, *accumulate(map(len, self.blocks))]
        boilerplate_mask = self.covered(
            [
                e
                for e in self._closed
                if _is_boilerplate(
                    e, char_offsets[e.end] - char_offsets[e.first], char_offsets[-1]
                )
            ]
        )
        skip_mask = [
            is_boilerplate or is_link_only
            for is_boilerplate, is_link_only in zip(
                boilerplate_mask, self._only_links, strict=True
            )
        ]
        prose_offsets = [
            0,
            *accumulate(
                0 if skip else len(block)
                for block, skip in zip(self.blocks, skip_mask, strict=True)
            ),
        ]

        def count_prose_chars(element: _Element) -> int:
            return prose_offsets[element.end] - prose_offsets[element.first]

        article, is_confident = _find_article(
            self._closed, count_prose_chars, prose_offsets[-1]
        )
        self._article, self.in_article = article, self.covered(article)
        self.furniture = [
            is_boilerplate or not in_article and (is_confident or is_link_only)
            for is_boilerplate, in_article, is_link_only in zip(
                boilerplate_mask, self.in_article, self._only_links, strict=True
            )
        ]


def _find_article(
    elements: list[_Element],
    count_prose_chars: Callable[[_Element], int],
    page_prose_chars: int,
) -> tuple[list[_Element], bool]:
    """Return the article's elements and whether the match is confident. ``elements`` lists children before parents."""
    articles = [
        element
        for element in elements
        if element.tag == "article" and count_prose_chars(element)
    ]
    if candidate := max(
        articles,
        key=lambda element: (element.holds_title, count_prose_chars(element)),
        default=None,
    ):
        matches = [
            e
            for e in articles
            if (e.path, e.holds_title) == (candidate.path, candidate.holds_title)
        ]
        if (
            candidate.holds_title
            or 5 * sum(map(count_prose_chars, matches)) >= page_prose_chars
        ):
            return matches, True
    if main_elements := [
        element
        for element in elements
        if _is_main(element) and count_prose_chars(element)
    ]:
        return main_elements, True
    for candidate in elements:
        if (
            candidate.tag in ("", "body", "div", "section", "td")
            and 3 * count_prose_chars(candidate) >= 2 * page_prose_chars
        ):
            matches = [
                e
                for e in elements
                if (e.path, e.words) == (candidate.path, candidate.words)
                and count_prose_chars(e)
            ]
            return (
                (matches, True)
                if candidate.holds_title
                else ([candidate] * bool(page_prose_chars), False)
            )
    return [], False


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _extract_attribute_keywords(attributes: str) -> set[str]:
    """Return the keywords in an element's class, id and role, plus derived flags prefixed with ``=``."""
    keywords: set[str] = set()
    for name, *value_groups in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role"):
            parts = re.split(r"[\s_-]+", _DESCRIPTIVE_CLASS.sub("", value))
            word_parts = (part for part in parts if part.rstrip("0123456789").isalpha())
            keywords.update(
                word.lower() for part in word_parts for word in _NAME_PART.findall(part)
            )
        if name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value.lower()):
            keywords.add("=hidden")
        if (name, value) in (("role", "main"), ("itemprop", "articleBody")):
            keywords.add("=main")
    return keywords


def _has_boilerplate_marker(keywords: set[str]) -> bool:
    return "=hidden" in keywords or not keywords.isdisjoint(BOILERPLATE_KEYWORDS)


def _is_main(element: _Element) -> bool:
    return element.tag == "main" or "=main" in element.words


def _is_boilerplate(element: _Element, element_chars: int, page_chars: int) -> bool:
    """Return whether an element is boilerplate, exempting the article's wrappers (however named) and its header."""
    if "=hidden" in element.words:
        return True
    wraps_article = element.holds_title and (
        element.tag == "article" or 2 * element_chars > page_chars
    )
    if (
        wraps_article
        or element.holds_main
        or element.tag == "body"
        or element.tag in HEADING_TAGS
    ):
        return False
    is_header = element.tag == "header" or "header" in element.words
    return (
        element.tag in BOILERPLATE_TAGS
        or _has_boilerplate_marker(element.words)
        or is_header
        and not element.in_article
    )
