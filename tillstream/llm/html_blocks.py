"""Parse HTML, including malformed markup, into an element tree and blocks of visible text."""

import re
from collections import defaultdict
from html import unescape
from itertools import batched
from typing import NamedTuple

from tillstream.tasks import register_pickle_by_value

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text structure tags and page layout tags. Both mark block boundaries.
TEXT_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr figure figcaption hgroup".split()
)
BLOCK_TAGS = TEXT_TAGS | frozenset(
    "html body main article section div header footer nav aside form fieldset legend dialog menu search "
    "address center details summary td th br hr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Open elements that each start tag implicitly closes. Other block tags only close an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "p": {"p", *HEADINGS},
}

_TAG_REST = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_TAG_REST}>?(.*?)(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_TAG_REST})>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE,
)
_SEMANTIC_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE
)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\s*=\s*.?true"
)
# Truncate to nine digits: Python rejects integers with thousands of digits, and nine already exceed the Unicode range.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,9})[0-9]*")


class Element:
    """An HTML element. `names` joins its class, id, role and itemprop, and `box` is the nearest block element."""

    __slots__ = ("tag", "names", "parent", "depth", "box", "is_hidden", "is_link")

    def __init__(self, tag: str, attributes: str = "", parent: "Element | None" = None):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.box = parent.box if parent and tag not in BLOCK_TAGS else self
        self.is_hidden = bool(parent) and parent.is_hidden or tag in IGNORED_TAGS
        self.is_link = bool(parent) and parent.is_link
        self.names = ""
        if attributes:
            lowercase_attrs = attributes.lower()
            self.names = " ".join(
                value.strip("\"'") for value in _SEMANTIC_ATTRIBUTE.findall(attributes)
            )
            self.is_link |= tag == "a" and "href" in lowercase_attrs
            if tag not in ("html", "body") and (
                "hidden" in lowercase_attrs or "none" in lowercase_attrs
            ):
                unquoted_tokens = (
                    _QUOTED.sub(" ", lowercase_attrs).replace("= ", " ").split()
                )
                self.is_hidden |= "hidden" in unquoted_tokens or bool(
                    _HIDDEN_STYLE.search(lowercase_attrs)
                )

    def common_ancestor(self, other: "Element") -> "Element":
        node = self
        while node is not other:
            node, other = (
                (node.parent, other)
                if node.depth > other.depth
                else (node, other.parent)
            )
        return node


class Block(NamedTuple):
    """A run of text between block tags, with its innermost enclosing element and its link density."""

    text: str
    element: Element
    link_share: float


def _unescape_html(text: str) -> str:
    return unescape(
        _NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
    )


class Page:
    """A parsed page with its `title`, and its `elements` and `blocks` in document order."""

    def __init__(self, html: str):
        self.title = ""
        self._current = Element("html")
        self.elements: list[Element] = [self._current]
        self.blocks: list[Block] = []
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._pieces: list[tuple[str, Element]] = []
        leading_text, *rest = _MARKUP.split(html.removeprefix("﻿"))
        self._text(leading_text)
        for raw_tag, raw_text, slash, tag, attributes, text in batched(
            rest, _MARKUP.groups + 1
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or " ".join(_unescape_html(raw_text).split())
            self._text(text)
        self._end_block()

    def _text(self, text: str) -> None:
        if text and not self._current.is_hidden:
            self._pieces.append((_unescape_html(text), self._current))

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join([fragment for fragment, _ in fragments]).split())
        ):
            ancestor, link_chars = None, 0
            for fragment, element in fragments:
                if visible_chars := len(fragment.strip()):
                    ancestor = element.common_ancestor(ancestor or element)
                    link_chars += visible_chars * element.is_link
            self.blocks.append(Block(text, ancestor, min(link_chars / len(text), 1.0)))

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._current = self._open[self._current.tag].pop().parent

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while tag != "br" and self._current.box.tag in IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close(self._current.box)
        elif tag == "a":
            self._end(tag)
        if tag not in VOID_TAGS and not (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            self._current = Element(tag, attributes, self._current)
            self._open[tag].append(self._current)
            self.elements.append(self._current)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open[tag]:
            element = self._open[tag][-1]
            # A misnested inline end tag, such as </b> or </i>, must not close block elements opened inside it.
            if (
                tag in BLOCK_TAGS
                or tag in IGNORED_TAGS
                or tag == "a"
                or element.box is self._current.box
            ):
                self._close(element)


register_pickle_by_value(__name__)
