"""Parse an HTML page into a tree of block-level elements and their text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Layout elements. Siblings are distinguished by position.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section "
    "table tbody td tfoot tr".split()
)
# Prose elements. Siblings with the same tag and names are merged into one node.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup legend li ol p pre "
    "summary th thead ul".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | _PROSE_TAGS
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_VOID_AND_ROOT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(
        ("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody", "caption"}
    ),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_DIGITS_PATTERN = re.compile(r"\d+")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A name starting with one of these words describes an element's features or topic, not its type.
_QUALIFIERS = frozenset("cat category has hide no show tag topic with without".split())
# Words in a name that mark an element as an advert.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
# Python rejects integers with thousands of digits, and eight digits already exceed any code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Node:
    """An element, with its class, id and role as ``names``. Node 0 is the page root."""

    parent: int
    tag: str
    names: str = ""
    position: int = 0
    style: list[tuple[str, str]] = field(default_factory=list)


class Block(NamedTuple):
    """A run of text between block boundaries, with the number of characters inside links."""

    node: int
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Node], list[Block]]:
    """Return a page's nodes, parents first, and visible blocks in order. Accepts malformed HTML."""
    parser = _PageParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.nodes, parser.blocks


def extract_attribute_words(names: str) -> set[str]:
    """Split classes, ids and roles into lowercase words, skipping names with a qualifier prefix."""
    tokenized_names = (
        [word.lower() for word in _WORD_PATTERN.findall(name)] for name in names.split()
    )
    return {
        word
        for words in tokenized_names
        if _QUALIFIERS.isdisjoint(words[:1])
        for word in words
    }


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_depth: int
    unseen: bool


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes, self.blocks = [Node(0, "body")], []
        self._known: dict[tuple, int] = {}
        self._siblings: dict[tuple, int] = defaultdict(int)
        self._open_depths: dict[str, list[int]] = defaultdict(list)
        self._stack = [_OpenElement("body", 0, 0, False)]
        self._text = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_AND_ROOT_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].unseen:
                # A single line break counts as whitespace; two in a row end the block.
                if tag == "hr" or self._after_break:
                    self.end_block()
                self._text.append(" ")
                self._after_break = True
            return
        if tag in _BLOCK_TAGS and not self._open_depths["template"]:
            tags_to_close = "p", *_IMPLIED_END_TAGS.get(tag, ())
            while (
                block := self._stack[self._stack[-1].block_depth]
            ).tag in tags_to_close:
                self._close(block.block_depth)

        attributes, parent = dict(attrs), self._stack[-1]
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        # Drop inline adverts here: they get no node, so the style tree cannot remove them.
        inline_classes = tag not in _BLOCK_TAGS and attributes.get("class")
        is_advert = (
            inline_classes and extract_attribute_words(inline_classes) & ADVERT_WORDS
        )
        is_excluded = bool(
            parent.unseen or is_hidden or is_advert or tag in _NON_CONTENT_TAGS
        )
        node = (
            self._enter(parent.node, tag, attributes)
            if tag in _BLOCK_TAGS and not is_excluded
            else parent.node
        )
        block_depth = len(self._stack) if tag in _BLOCK_TAGS else parent.block_depth
        self._open_depths[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, node, block_depth, is_excluded))
        if tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        # A misplaced inline end tag must not close its enclosing block.
        current = self._stack[-1]
        depths = self._open_depths[tag]
        boundary_depth = (
            0 if tag in _BLOCK_TAGS or current.unseen else current.block_depth
        )
        if depths and depths[-1] > boundary_depth:
            self._close(depths[-1])

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._text.append(data)
            self._after_break &= data.isspace()
            if self._in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the inherited method may raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.blocks.append(
                Block(self._stack[-1].node, text, min(self._link_chars, len(text)))
            )
        self._text, self._link_chars = [], 0

    def _enter(self, parent: int, tag: str, attributes: dict) -> int:
        self.end_block()
        # Ignore a heading's id, which is an anchor derived from its text.
        name_attrs = ("class",) if tag in HEADING_TAGS else ("class", "id", "role")
        names = (
            " ".join(filter(None, map(attributes.get, name_attrs)))
            if attributes
            else ""
        )
        names = names and " ".join(_DIGITS_PATTERN.sub("", names).split())
        if self.nodes[parent].style[-1:] != [(tag, names)]:
            self.nodes[parent].style.append((tag, names))
        if tag in CONTAINER_TAGS:
            self._siblings[parent, tag, names] += 1
        node_key = parent, tag, names, self._siblings[parent, tag, names]
        if node_key not in self._known:
            self._known[node_key] = len(self.nodes)
            self.nodes.append(Node(*node_key))
        return self._known[node_key]

    def _close(self, depth: int) -> None:
        if self._stack[-1].node != self._stack[depth - 1].node:
            self.end_block()
        for element in self._stack[depth:]:
            self._open_depths[element.tag].pop()
        del self._stack[depth:]
        self._in_link &= bool(self._open_depths["a"])
