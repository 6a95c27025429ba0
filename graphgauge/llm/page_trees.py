"""Parse web pages into compact trees of layout containers and text blocks.

Inline markup is discarded, and plain paragraphs become text blocks of their container. Pages built
from the same template therefore have nearly identical trees, regardless of length. Malformed HTML
is parsed on a best-effort basis.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Containers nested deeper than this are merged into their parent.
_MAX_DEPTH = 64

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    r"|(script|style|title|textarea|iframe|svg)(?=[\s>])[^>]*(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WHITESPACE_RE = re.compile(r"[ \t-\r]+")

# HTML tags grouped by layout function. All other tags are treated as inline.
_BREAK_TAGS = {"br", "hr", "html", "head", "body"}
_PARAGRAPH_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address caption figcaption".split()
)
_CONTAINER_TAGS = set(
    "div section article main center figure details ul ol dl table tr td th".split()
)
_BOILERPLATE_TAGS = set(
    "nav aside header footer form menu dialog button select noscript template".split()
)
_BLOCK_TAGS = _BREAK_TAGS | _PARAGRAPH_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_VOID_TAGS = set("area base col embed img input link meta source track wbr".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)
_HEADER_KEYWORDS = {"banner", "header", "masthead"}
# Classes that describe the page's state or topic, not the element.
_STATE_CLASS_RE = re.compile(r"\b(?:has|with|no|tag|category)-\S*")


class Role(Enum):
    PLAIN = auto()
    MAIN = auto()
    ARTICLE = auto()
    HEADER = auto()
    # Treated as boilerplate unless it contains the page's title or main element.
    DOUBTFUL = auto()
    FURNITURE = auto()


CONTENT_ROLES = (Role.PLAIN, Role.MAIN, Role.ARTICLE)


class Block(NamedTuple):
    place: int
    text: str
    digest: int
    link_chars: int
    is_title: bool


@dataclass(eq=False, slots=True)
class Element:
    label: str
    role: Role = Role.PLAIN
    blocks: list[Block] = field(default_factory=list)
    children: list[Element] = field(default_factory=list)
    classes: str = ""
    is_repeated: bool = False

    def content(self) -> Iterator[Element]:
        """Yield this element and its descendants, skipping boilerplate subtrees."""
        yield self
        for child in self.children:
            if child.role in CONTENT_ROLES:
                yield from child.content()


def parse_page(html: str) -> Element:
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP_RE.finditer(html):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.root


@lru_cache(1024)
def _describe_element(tag: str, attributes: str) -> tuple[str, Role, str]:
    """Return an element's label, role and classes.

    The label is the tag plus the first class, id or role name, with digits removed from that name.
    """
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    names = _STATE_CLASS_RE.sub(
        "", " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    )
    label = ".".join([tag, *re.sub(r"\d+", "", names).split()[:1]])
    matched_keywords = _BOILERPLATE_KEYWORDS.intersection(
        re.findall("[a-z0-9]+", names)
    )
    return label, _infer_role(tag, attrs, matched_keywords), attrs.get("class", "")


def _infer_role(tag: str, attrs: dict[str, str], matched_keywords: set[str]) -> Role:
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return Role.FURNITURE
    if tag == "header" or matched_keywords & _HEADER_KEYWORDS:
        return Role.HEADER
    if tag in _BOILERPLATE_TAGS and tag != "form":
        return Role.FURNITURE
    if matched_keywords or tag == "form":
        return Role.DOUBTFUL
    if tag == "article" or attrs.get("itemprop") == "articlebody":
        return Role.ARTICLE
    return Role.MAIN if "main" in (tag, attrs.get("role")) else Role.PLAIN


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body")
        self._path = [self.root]
        # Stack of open block tags, each with the path length from before it was opened.
        self._open: list[tuple[str, int]] = []
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_blocks = self._link_chars = 0
        self._in_link = False
        # The inline boilerplate tag being skipped, plus one entry per nested tag of the same name.
        self._muted: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muted and self._path[-1].role is not Role.FURNITURE:
            self._parts.append(unescape(text))
            self._link_chars += len(text.strip()) if self._in_link else 0

    def end_block(self) -> None:
        self._muted.clear()
        if not self._parts:
            return
        text = "".join(self._parts)
        if "  " in text or not text.isprintable():
            text = _WHITESPACE_RE.sub(" ", text)
        if (text := text.strip(" ")) and not text.isspace():
            digest = xxh3_64_intdigest(text.encode())
            link_chars = min(self._link_chars, len(text))
            block = Block(
                self._n_blocks, text, digest, link_chars, self._n_open["h1"] > 0
            )
            self._path[-1].blocks.append(block)
            self._n_blocks += 1
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _BLOCK_TAGS:
            self._open_inline(tag, attributes)
            return
        self.end_block()
        if tag in _BREAK_TAGS:
            return
        while self._open and self._open[-1][0] in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.close(self._open[-1][0])
        label, role, classes = _describe_element(tag, attributes)
        if tag == "h1" or role is Role.MAIN:
            self._trust_path()
        self._open.append((tag, len(self._path)))
        self._n_open[tag] += 1
        is_boilerplate = role not in CONTENT_ROLES
        if (is_boilerplate or tag not in _PARAGRAPH_TAGS) and len(
            self._path
        ) < _MAX_DEPTH + is_boilerplate:
            self._path.append(self._child(label, role, classes))

    def _open_inline(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a"
        if self._muted:
            self._muted += [tag] if tag == self._muted[0] else []
        elif tag not in _VOID_TAGS and (
            "class" in attributes or "hidden" in attributes
        ):
            # Keep text inside <pre>, where syntax highlighters emit spans with the class "comment".
            if (
                _describe_element(tag, attributes)[1] not in CONTENT_ROLES
                and not self._n_open["pre"]
            ):
                self._muted.append(tag)

    def _trust_path(self) -> None:
        in_article = False
        for element in self._path:
            if (
                element.role is Role.DOUBTFUL
                or element.role is Role.HEADER
                and in_article
            ):
                element.role = Role.PLAIN
            in_article |= element.role in (Role.ARTICLE, Role.MAIN)

    def _child(self, label: str, role: Role, classes: str) -> Element:
        """Append a child element, or reuse the previous sibling if it matches.

        Consecutive siblings with the same label, role and classes are merged into one element.
        Siblings without classes are merged only if they are plain table rows.
        """
        siblings = self._path[-1].children
        if siblings and (classes or label == "tr"):
            previous = siblings[-1]
            if (previous.label, previous.role, previous.classes) == (
                label,
                role,
                classes,
            ):
                previous.is_repeated = label != "tr"
                return previous
        siblings.append(Element(label, role, classes=classes))
        return siblings[-1]

    def close(self, tag: str) -> None:
        if tag not in _BLOCK_TAGS:
            self._in_link &= tag != "a"
            if self._muted and self._muted[0] == tag:
                self._muted.pop()
            return
        self.end_block()
        while self._n_open[tag]:
            closed_tag, depth = self._open.pop()
            self._n_open[closed_tag] -= 1
            self._in_link &= depth == len(self._path)
            del self._path[depth:]
            if closed_tag == tag:
                break
