"""Tokenize a web page into a sequence of structural elements and text blocks.

A token's hash includes its path from the root, so the same tag or text hashes differently under different paths.
The parser is single-pass and non-recursive, and accepts any input, including missing or unmatched end tags.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Tags whose content is not markup, tags without content, and tags that do not interrupt a run of text.
RAW_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# The open tags that each start tag implicitly closes in the same list or table. Non-inline tags also close a <p>.
SCOPE_TAGS = ("dl", "ol", "table", "ul")
IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Signals that mark an element as boilerplate around an article: its tag, its ARIA role, or a word in its class or id.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar signup social sponsor sponsored subscribe toolbar".split()
)
# A class with one of these prefixes, such as "has-sidebar", is a modifier and does not identify the element's role.
MODIFIER_WORDS = frozenset("category has layout no tag with without".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with boilerplate, article and header flags derived from its own tag and attributes."""

    token: int
    tag: str
    parent: Element | None
    is_furniture: bool = False
    is_article: bool = False
    is_header: bool = False


class Block(NamedTuple):
    """A whitespace-normalized text block. ``prose`` is the number of characters outside links."""

    token: int
    parent: Element
    text: str
    prose: int


def outline(html: str) -> list[Element | Block]:
    """Return the page's tokens in document order, starting with a synthetic root element."""
    builder, position = _OutlineBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        (closing, tag, attributes), position = markup.groups(), markup.end()
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW_TAGS:
            position = (
                position
                if closing
                else _RAW_END_PATTERNS[tag].search(html, position).start()
            )
        elif closing:
            builder.close(tag)
        else:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.tokens


class _OutlineBuilder:
    def __init__(self) -> None:
        self._stack = [("", Element(0, "", None))]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked = 0
        self.tokens: list[Element | Block] = [self._stack[0][1]]

    def add_text(self, raw: str) -> None:
        self._parts.append(
            text := (
                unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw)) if "&" in raw else raw
            )
        )
        if self._depths["a"]:
            self._linked += len(text) + 1

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            parent = self._stack[-1][1]
            self.tokens.append(
                Block(
                    _hash_token(parent, text),
                    parent,
                    text,
                    max(len(text) - self._linked, 0),
                )
            )
        self._parts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            self._parts.append("" if tag in INLINE_TAGS else " ")
            return
        # Inside source code, a class such as "comment" is syntax highlighting, not a boilerplate signal.
        is_highlighting = tag in INLINE_TAGS and (
            self._depths["pre"] or self._depths["code"]
        )
        label, is_boilerplate, *flags = _classify_element(
            tag, "" if is_highlighting else attributes
        )
        if tag not in INLINE_TAGS and self._stack[-1][1].tag == "p":
            self.close("p")
        for sibling in IMPLICIT_END_TAGS.get(tag, ()):
            if self._depths[sibling] and all(
                self._depths[sibling][-1:] > self._depths[s][-1:] for s in SCOPE_TAGS
            ):
                self.close(sibling)
        element = self._stack[-1][1]
        if is_boilerplate or tag not in INLINE_TAGS:
            self.end_block()
            self.tokens.append(
                element := Element(
                    _hash_token(element, label), tag, element, is_boilerplate, *flags
                )
            )
        self._depths[tag].append(len(self._stack))
        self._stack.append((tag, element))
        if attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            self.close(tag)

    def close(self, tag: str) -> None:
        if not (depths := self._depths[tag]):
            self._parts.append("" if tag in INLINE_TAGS else " ")
            return
        depth = depths[-1]
        if self._stack[depth][1] is not self._stack[depth - 1][1]:
            self.end_block()
        elif self._stack[depth][1] is not self._stack[-1][1]:
            # An inline end tag cannot close a block element that was opened inside it.
            self._stack[depths.pop()] = ("", self._stack[depth][1])
            return
        for closed_tag, _ in self._stack[depth:]:
            del self._depths[closed_tag][-1:]
        del self._stack[depth:]


def _hash_token(parent: Element, content: str) -> int:
    return xxh3_64_intdigest(content.encode(errors="replace"), parent.token) >> 1


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """Return an element's role label and its ``Element`` flags. The label omits page-specific numbers."""
    raw_attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    attrs = {name: value.lower() for name, value in raw_attrs.items()}
    # A heading's id is usually a slug of its text, so it does not indicate the heading's role.
    element_id = "" if tag in HEADING_TAGS else raw_attrs.get("id", "")
    names = [
        _split_identifier(name)
        for name in f"{raw_attrs.get('class', '')} {element_id}".split()
    ]
    hints = {
        word
        for words in names
        for word in words
        if word in BOILERPLATE_WORDS and words[0] not in MODIFIER_WORDS
    }
    hints |= BOILERPLATE_TAGS & {tag} | BOILERPLATE_ROLES & {attrs.get("role")}
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        hints.add("hidden")

    is_header = hints == {"header"}
    is_content = tag in ("html", "body", "main") or is_header and tag in HEADING_TAGS
    is_article = (
        tag in ("article", "main")
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articlebody"
    )
    return f"<{tag} {names}>", bool(hints) and not is_content, is_article, is_header


def _split_identifier(name: str) -> list[str]:
    """Split a class or id into words, including camelCase ("cookieBar") unless it is a boilerplate word ("sideBar")."""
    runs = re.findall("[A-Za-z]+", name)
    parts = (
        [run] if run.lower() in BOILERPLATE_WORDS else _NAME_WORD.findall(run)
        for run in runs
    )
    return [word.lower() for words in parts for word in words]
