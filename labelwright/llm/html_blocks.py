"""Parse an HTML page into a sequence of leaf text blocks, each with the path of its enclosing elements."""

import html
import re
import zlib
from collections import defaultdict
from typing import NamedTuple

PATH_BITS = 512

# Standard HTML elements, grouped by their role in text extraction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "iframe noembed noframes noscript script select style svg template textarea title".split()
)
LANDMARK_TAGS = ("main", "article")
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class TagPath(NamedTuple):
    """The path from the root to an element, encoded as bitmasks of hashed tags and attribute words.

    The path is split at its innermost ``landmark`` (``<main>`` or ``<article>``), so the same word is a different
    feature inside and outside the article: ``outer`` covers the part above, and ``inner`` the ``steps`` elements below.
    ``own`` covers the last element, and ``near`` the last two.
    """

    landmark: str = ""
    articles: int = 0
    steps: int = 0
    outer: int = 0
    inner: int = 0
    near: int = 0
    own: int = 0

    def down_to(self, tag: str, attribute_mask: int) -> "TagPath":
        mask = path_bit(f"<{tag}>") | attribute_mask
        if tag in LANDMARK_TAGS:
            return TagPath(
                tag,
                self.articles + (tag == "article"),
                0,
                self.outer | self.inner | attribute_mask,
            )
        return TagPath(
            self.landmark,
            self.articles,
            self.steps + 1,
            self.outer,
            self.inner | mask,
            self.own | mask,
            mask,
        )


class Element(NamedTuple):
    """An open element, with the tag, depth and path of the nearest block-level element."""

    tag: str
    block_tag: str
    depth: int
    path: TagPath
    inline_words: int
    in_link: bool


class Block(NamedTuple):
    """A text block and its link density, with HTML entities decoded and whitespace collapsed.

    ``closed`` and ``opened`` count the elements closed and opened since the previous block.
    """

    text: str
    tag: str
    path: TagPath
    link_share: float
    closed: int
    opened: int


def path_bit(name: str) -> int:
    """Hash a tag or attribute word to a single bit of a path bitmask."""
    return 1 << zlib.crc32(name.encode()) % PATH_BITS


def parse_text_blocks(page: str) -> list[Block]:
    """Return the visible text blocks in document order, tolerating unclosed and unmatched tags as browsers do."""
    state, pos = _ParserState(), 0
    while match := _MARKUP.search(page, pos):
        if match.start() > pos:
            state.add_text(page[pos : match.start()])
        pos, (is_end_tag, tag, attributes) = match.end(), match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            state.close(tag)
        elif tag not in NON_CONTENT_TAGS:
            state.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                page, pos
            )
            pos = end_match.end() if end_match else len(page)
    state.add_text(page[pos:])
    state.end_block()
    return state.blocks


class _ParserState:
    """Tracks the stack of open elements and the text of the current block."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.stack = [Element("", "", 0, TagPath(), 0, False)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.parts: list[str] = []
        self.linked = 0
        self.after_break = False
        self.inline_words = -1
        self.last_depth = self.least_depth = 0

    def add_text(self, text: str) -> None:
        self.parts.append(text := html.unescape(text))
        self.linked += len(text) * self.stack[-1].in_link
        if text and not text.isspace():
            self.after_break, self.inline_words = (
                False,
                self.inline_words & self.stack[-1].inline_words,
            )

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            _, tag, depth, path, *_ = self.stack[-1]
            # Include an inline element's attribute words only if it wraps the entire block.
            if self.inline_words:
                path = path._replace(
                    inner=path.inner | self.inline_words,
                    near=path.near | self.inline_words,
                )
            depth_changes = self.last_depth - self.least_depth, depth - self.least_depth
            self.blocks.append(
                Block(
                    text, tag, path, min(self.linked / len(text), 1.0), *depth_changes
                )
            )
            self.last_depth = self.least_depth = depth
        self.parts, self.linked, self.after_break, self.inline_words = [], 0, False, -1

    def open(self, tag: str, attributes: str) -> None:
        # A single <br> counts as whitespace; two consecutive ones end the block.
        if tag == "br" and not self.after_break:
            self.add_text(" ")
            self.after_break = True
            return
        attribute_mask = (
            _attribute_bitmask(attributes)
            if attributes and tag not in ("html", "body")
            else 0
        )
        if tag not in INLINE_TAGS:
            self.end_block()
            auto_closed_tags = ["p", "head", *IMPLIED_END_TAGS.get(tag, "").split()]
            while tag not in VOID_TAGS and self.stack[-1].block_tag in auto_closed_tags:
                self.close(self.stack[-1].block_tag)
        if tag in VOID_TAGS:
            return
        _, block_tag, depth, path, inline_mask, in_link = self.stack[-1]
        if tag in INLINE_TAGS:
            inline_mask |= attribute_mask
        else:
            block_tag = tag
            depth = depth + 1
            path = path.down_to(tag, attribute_mask)
            inline_mask = 0
        self.places[tag].append(len(self.stack))
        self.stack.append(
            Element(tag, block_tag, depth, path, inline_mask, in_link or tag == "a")
        )

    def close(self, tag: str) -> None:
        if not self.places[tag]:
            return
        stack_idx = self.places[tag][-1]
        if self.stack[stack_idx].depth > self.stack[stack_idx - 1].depth:
            self.end_block()
        elif self.stack[-1].depth > self.stack[stack_idx].depth:
            return
        while len(self.stack) > stack_idx:
            self.places[self.stack.pop().tag].pop()
        self.least_depth = min(self.least_depth, self.stack[-1].depth)


def _attribute_bitmask(attributes: str) -> int:
    """Return a bitmask of the words in an element's class, id and role, plus 'hidden' if it is not displayed."""
    mask = 0
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", value):
                mask |= path_bit(word.lower())
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            mask |= path_bit("hidden")
    return mask
