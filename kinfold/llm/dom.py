"""Parse HTML pages into trees of block-level elements and their visible text blocks.

Like a browser, the parser tolerates malformed input: end tags may be missing, unmatched or out of order.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# HTML elements that start a new block. The first represents the page root.
BLOCK_TAGS = (
    *"body address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption".split(),
    *"figure footer form header hgroup legend li main menu nav ol p pre search section summary".split(),
    *"table td th tr ul".split(),
    *HEADINGS,
)
_NON_BODY_BLOCK_TAGS = frozenset(BLOCK_TAGS[1:])
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input label select textarea".split())
_IGNORED_TAGS = _FORM_CONTROL_TAGS | frozenset(
    "audio canvas object svg template video".split()
)

# Open blocks that each start tag implicitly closes. Any other block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("p", *HEADINGS), {"p", *HEADINGS}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (iframe|noscript|script|style|textarea|title)(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_HINT_PATTERN = re.compile("hidden|none", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile("(?<=&#)[0-9]{9,}")


class Node(NamedTuple):
    tag: str
    attributes: str
    parent: int
    depth: int


class Block(NamedTuple):
    """A text block with entities decoded and whitespace collapsed, plus its count of characters inside links."""

    node: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    node: int
    in_link: bool
    unread: bool


@dataclass
class Dom:
    """The nodes and text blocks of a batch of pages in document order, plus each form control's enclosing node."""

    nodes: list[Node] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    controls: list[int] = field(default_factory=list)

    @classmethod
    def parse(cls, pages: Iterable[str]) -> Dom:
        dom = cls()
        for page in pages:
            _PageBuilder(dom).read(page.removeprefix("\ufeff"))
        return dom


def parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }


def _is_hidden(attributes: str) -> bool:
    values = (
        parse_attributes(attributes) if _HIDDEN_HINT_PATTERN.search(attributes) else {}
    )
    return "hidden" in values or bool(
        values and _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Truncate long references to avoid Python's int parsing limit. Eight digits already exceed any code point.
        text = _LONG_CHAR_REF_PATTERN.sub(
            lambda match: match[0].lstrip("0")[:8] or "0", text
        )
    return html.unescape(text)


class _PageBuilder:
    """Builds one page's tree using a stack of open blocks, links and ignored elements. Skips other inline tags."""

    def __init__(self, dom: Dom) -> None:
        self._dom = dom
        self._stack = [_OpenElement("body", len(dom.nodes), False, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        dom.nodes.append(Node("body", "", -1, 0))

    def read(self, page: str) -> None:
        parts = iter(_MARKUP_PATTERN.split(page))
        self._add_text(next(parts))
        for raw_element, slash, tag, attributes, text in zip(
            *[parts] * (_MARKUP_PATTERN.groups + 1)
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_element and raw_element.lower() in _FORM_CONTROL_TAGS:
                self._dom.controls.append(self._stack[-1].node)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].unread:
            self._pieces.append(_decode_entities(text))
            if self._stack[-1].in_link:
                self._link_chars += len(self._pieces[-1])

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._dom.blocks.append(
                    Block(self._stack[-1].node, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        nodes, top = self._dom.nodes, self._stack[-1]
        if tag in _FORM_CONTROL_TAGS:
            self._dom.controls.append(top.node)
        if tag in _NON_BODY_BLOCK_TAGS:
            self._end_block()
            while nodes[top.node].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end(nodes[top.node].tag)
                top = self._stack[-1]
            self._push(
                _OpenElement(
                    tag, len(nodes), top.in_link, top.unread or _is_hidden(attributes)
                )
            )
            nodes.append(Node(tag, attributes, top.node, nodes[top.node].depth + 1))
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and (tag == "a" or not attributes.endswith("/"))
        ):
            is_ignored = top.unread or tag in _IGNORED_TAGS or _is_hidden(attributes)
            if is_ignored or tag == "a":
                self._push(
                    _OpenElement(
                        tag,
                        top.node,
                        top.in_link or "href" in attributes.lower(),
                        is_ignored,
                    )
                )

    def _push(self, element: _OpenElement) -> None:
        self._places[element.tag].append(len(self._stack))
        self._stack.append(element)

    def _end(self, tag: str) -> None:
        positions = self._places.get(tag)
        target_depth = positions[-1] if positions else len(self._stack)
        if tag == "p" or self._stack[target_depth - 1].node != self._stack[-1].node:
            self._end_block()
        while len(self._stack) > target_depth:
            self._places[self._stack.pop().tag].pop()
