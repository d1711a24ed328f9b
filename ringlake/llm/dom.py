"""A lenient, linear-time HTML parser that builds a tree of block elements."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Flags derived from an element's tag or from words in its `class`, `id`, `role` or `itemprop`.
_TAG_FLAGS = {
    "article": "article",
    "main": "main",
    "aside": "nav aside menu dialog search",
    "header": "header hgroup",
    "footer": "footer address",
    "form": "form fieldset",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "inset": "blockquote pre figure figcaption caption details summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "box": "div section center legend",
}
_WORD_FLAGS = {
    "named_content": "article articlebody content entry main post story prose body text",
    "named_header": "header head masthead top topbar",
    "named_chrome": "nav navbar navigation menu breadcrumb breadcrumbs sidebar side aside rail "
    "widget widgets footer foot bottom contentinfo complementary pagination pager toolbar toc "
    "share sharing social related recommended trending popular tags meta byline copyright legal "
    "ad ads adv advert adverts advertisement advertising adsense adslot banner sponsor sponsored "
    "promo promotion cookie cookies consent gdpr notice notification alert popup modal overlay "
    "dialog newsletter subscribe signup login search form disclaimer paywall skip",
    "named_comments": "comment comments commentlist reply replies respond responses discussion "
    "disqus feedback reviews",
}
NODE_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate([*_TAG_FLAGS, *_WORD_FLAGS, "text", "inline", "control"])
}

_FLAG_BY_BLOCK_TAG = {
    tag: NODE_FLAGS[flag] for flag, tags in _TAG_FLAGS.items() for tag in tags.split()
}
_FLAG_BY_WORD = {
    word: NODE_FLAGS[flag]
    for flag, words in _WORD_FLAGS.items()
    for word in words.split()
}
_IGNORED_TAGS = {"html", "head", "body"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = {"input", "textarea", "select", "button"}
_HIDDEN_TAGS = set(
    "select button template svg object canvas audio video datalist".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noembed noframes".split()
}
# Open blocks that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    ("dt", "dd"), {"dt", "dd"}
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/$""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{1,8})\d*+|&#0++")


@dataclass
class Forest:
    """The nodes of a batch of pages in document order. Each page's root has parent -1.

    Nodes are block elements, inline elements named as boilerplate or comments, and text leaves.
    `texts` holds each leaf's text, with a leading space if a block began or ended since the
    previous leaf.
    """

    parents: list[int] = field(default_factory=list)
    marks: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    def add(self, parent: int, flags: int, text: str = "", link_chars: int = 0) -> int:
        """Append a node and return its index."""
        self.parents.append(parent)
        self.marks.append(flags)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1


def parse_pages(pages: list[str]) -> Forest:
    """Parse the visible content of the pages, tolerating unclosed, unmatched and truncated tags."""
    forest = Forest()
    for html in pages:
        _PageParser(forest).read(html)
    return forest


class _OpenElement(NamedTuple):
    """An open element, the node receiving its content, and the stack index of the nearest block."""

    tag: str
    node: int
    block: int
    hidden: bool


class _PageParser:
    def __init__(self, forest: Forest):
        self.forest = forest
        self.stack = [_OpenElement("", forest.add(-1, 0), 0, False)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.run: list[str] = []
        self.link_chars = 0

    def read(self, html: str) -> None:
        position = int(html.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"))
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            closing, name, attributes = markup.groups()
            position, tag = markup.end(), (name or "").lower()
            if closing:
                self._end(tag)
            elif tag and tag not in _IGNORED_TAGS:
                self._start(tag, attributes)
                if tag in _RAW_TEXT_END and not attributes.endswith("/"):
                    position = _RAW_TEXT_END[tag].search(html, position).start()
        self._text(html[position:])
        self._end_run()

    def _text(self, raw: str) -> None:
        if not self.stack[-1].hidden:
            text = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", raw)) if "&" in raw else raw
            )
            self.run.append(text)
            self.link_chars += len(text.strip()) if self.places["a"] else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _CONTROL_TAGS:
            self.forest.marks[self.stack[-1].node] |= NODE_FLAGS["control"]
        if tag in _VOID_TAGS or (
            tag not in _FLAG_BY_BLOCK_TAG and _SELF_CLOSING.search(attributes[-2:])
        ):
            self._text(" " * (tag in ("br", "hr")))
            return
        flags, hidden = _parse_attributes(attributes) if attributes else (0, False)
        if tag in _FLAG_BY_BLOCK_TAG:
            while (block_tag := self.stack[self.stack[-1].block].tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end(block_tag)
        _, node, block, parent_hidden = self.stack[-1]
        if tag in _FLAG_BY_BLOCK_TAG:
            self._end_run(" ")
            node = self.forest.add(node, flags | _FLAG_BY_BLOCK_TAG[tag])
            block = len(self.stack)
        elif (
            flags & (NODE_FLAGS["named_chrome"] | NODE_FLAGS["named_comments"])
            and not self.places["pre"]
        ):
            self._end_run()
            node = self.forest.add(node, flags | NODE_FLAGS["inline"])
        self.places[tag].append(len(self.stack))
        self.stack.append(
            _OpenElement(
                tag, node, block, hidden or parent_hidden or tag in _HIDDEN_TAGS
            )
        )

    def _end(self, tag: str) -> None:
        """Close an element and its open descendants. Formatting-only tags never close a block."""
        if not self.places[tag]:
            self._text(" " * (tag in ("p", "br")))
            return
        stack_idx = self.places[tag][-1]
        innermost = self.stack[-1]
        element = self.stack[stack_idx]
        parent = self.stack[stack_idx - 1]
        if innermost.block > stack_idx and element[1:] == parent[1:]:
            self.places[tag].pop()
            return
        if innermost.node != parent.node:
            self._end_run(" " * (innermost.block >= stack_idx))
        for closed in self.stack[stack_idx:]:
            if self.places[closed.tag] and self.places[closed.tag][-1] >= stack_idx:
                self.places[closed.tag].pop()
        del self.stack[stack_idx:]

    def _end_run(self, separator: str = "") -> None:
        text = "".join(self.run)
        if text and not text.isspace():
            self.forest.add(
                self.stack[-1].node, NODE_FLAGS["text"], text, self.link_chars
            )
            text = ""
        self.run, self.link_chars = [separator or text[:1]], 0


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the flags derived from an element's attributes, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    flags = sum(
        {_FLAG_BY_WORD.get(word.lower(), 0) for word in _NAME_WORD.findall(names)}
    )
    hidden = "hidden" in values or values.get("aria-hidden") == "true"
    return flags, hidden or bool(_HIDDEN_STYLE.search(values.get("style", "")))
