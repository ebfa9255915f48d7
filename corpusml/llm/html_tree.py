"""A lenient HTML parser that computes a subtree hash for every element."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from itertools import batched
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Block-level, inline formatting, void and document structure elements.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_STYLING_TAGS = frozenset(
    "a b big code em font i s small span strong sub sup u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})

# The open elements that a start tag implicitly closes, innermost first. Any block tag closes a paragraph.
_CLOSED_BY = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
           | [!?][^>]*+>?
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_OVERLONG_REFERENCE = re.compile(r"&#0*+[0-9]{8,}+;?|&#0{99}[0-9]*+;?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Its ``digest`` hashes the subtree's tags and text, ignoring attributes and whitespace."""

    tag: str
    attributes: str
    parent: Element | None
    in_link: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)


class Run(NamedTuple):
    """Decoded text between two tags. Runs with the same ``block`` number belong to one block of text."""

    element: Element
    block: int
    text: str


class Page:
    """A parsed HTML page. Malformed markup never raises an error, and nesting depth is unlimited.

    Attributes:
        elements: all elements in document order, starting with the root, so parents precede their children.
        runs: all text in document order, excluding scripts, styles, comments and the title.
    """

    def __init__(self, html: str):
        root = Element("", "", None)
        self.elements, self.runs = [root], list[Run]()
        self._open = [root]
        self._open_blocks = [0]
        self._block = 0
        self._depths: dict[str, list[int]] = defaultdict(list)

        leading_text, *parts = _MARKUP.split(html)
        self._add_text(leading_text)
        for _, closing_slash, tag, attributes, text in batched(
            parts, _MARKUP.groups + 1
        ):
            if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
                if closing_slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._close_down_to(0)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
            while self._open[self._open_blocks[-1]].tag in _CLOSED_BY.get(tag, ("p",)):
                self._close_down_to(self._open_blocks[-1])
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        self._depths[tag].append(len(self._open))
        if tag in BLOCK_TAGS:
            self._open_blocks.append(len(self._open))
        self._open.append(
            Element(tag, attributes, parent, parent.in_link or tag == "a")
        )
        self.elements.append(self._open[-1])

    def _end(self, tag: str) -> None:
        depths = self._depths[tag]
        self._block += tag in BLOCK_TAGS
        # Formatting tags are often misnested, so their end tags do not close block elements.
        if depths and (tag not in _STYLING_TAGS or depths[-1] > self._open_blocks[-1]):
            self._close_down_to(depths[-1])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("�", text))
        element = self._open[-1]
        self.runs.append(Run(element, self._block, text))
        if visible_text := "".join(text.split()):
            element.content.append(visible_text)
            element.n_chars += len(visible_text)
            element.n_link_chars += len(visible_text) * element.in_link

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.digest = (
                xxh3_64_intdigest(" ".join([element.tag, *element.content]).encode())
                >> 1
            )
            if self._open_blocks[-1] == len(self._open):
                self._open_blocks.pop()
            if parent := element.parent:
                self._depths[element.tag].pop()
                parent.n_chars += element.n_chars
                parent.n_link_chars += element.n_link_chars
                if element.n_chars:
                    parent.content.append(f"\t{element.digest}")
