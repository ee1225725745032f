"""Parse possibly malformed HTML into a tree of block elements and their text blocks."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

ROOT_TOKEN = 0

# Elements used for page layout.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_BLOCK_TAGS = CONTAINER_TAGS.union(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary tfoot th thead "
    "ul".split()
)
# <hr> ends a block without opening an element, so it also marks blank lines and the end of a page.
_BREAK_TAG = "hr"
# Elements that contain code, metadata or controls rather than page text.
_SKIPPED_TAGS = (
    "button iframe noscript object script select style svg template textarea title"
)
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in _SKIPPED_TAGS.split()
}
# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][\w:-]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL,
)
_LABEL_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE
)
_LABEL_WORD = re.compile("[A-Z]?[a-z][a-z0-9]*|[A-Z]+")
_HIDDEN = re.compile(
    r"""display\s*:\s*none|(?:^|["'])\s+hidden(?![\w-])""", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level HTML element.

    Attributes:
        labels: the words in its class, id and role attributes, excluding page-specific numbers.
        kind: a hash of its parent's token, its tag and its labels.
        token: its kind plus, for a container, the number of earlier containers of that kind. This
            distinguishes containers that differ only by position, and matches the corresponding
            element on other pages.
        start, end: its span in the page's sequence of elements and text blocks.
    """

    tag: str
    labels: tuple[str, ...]
    parent: "Element | None"
    kind: int
    token: int
    start: int
    end: int = 0


class Block(NamedTuple):
    """Text between two block tags. Its ``token`` is a hash of the text and its parent's token."""

    text: str
    plain_length: int
    parent: Element
    token: int
    start: int


def parse_blocks(page: str) -> tuple[list[Element], list[Block]]:
    """Return the elements, starting with a synthetic root, and the text blocks in document order.

    Character references are decoded and whitespace is collapsed. ``plain_length`` counts the
    characters of a block that are outside links.
    """
    elements = [Element("", (), None, ROOT_TOKEN, ROOT_TOKEN, 0)]
    blocks = []
    stack = elements[:]
    open_tags = Counter()
    container_counts = Counter()
    text_parts, plain_length, in_link = [], 0, False

    def close_element() -> str:
        stack[-1].end = len(elements) + len(blocks)
        open_tags[stack[-1].tag] -= 1
        return stack.pop().tag

    for text, is_end_tag, tag, attributes in _scan(page):
        text_parts.append(text + " " if tag == "br" else text)
        plain_length += 0 if in_link else len(text.strip())
        in_link = not is_end_tag if tag == "a" else in_link
        if tag not in _BLOCK_TAGS:
            continue
        if text := " ".join("".join(text_parts).split()):
            parent = stack[-1]
            pos = len(elements) + len(blocks)
            blocks.append(
                Block(text, plain_length, parent, _hash_token(parent, text), pos)
            )
        text_parts = []
        plain_length = 0
        in_link = in_link and not is_end_tag
        if is_end_tag:
            while open_tags[tag] and close_element() != tag:
                pass
            continue
        while stack[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            close_element()
        if tag != _BREAK_TAG:
            words = _LABEL_WORD.findall(" ".join(_LABEL_ATTRIBUTES.findall(attributes)))
            labels = (
                *map(str.lower, words),
                *["hidden"] * bool(_HIDDEN.search(attributes)),
            )
            parent = stack[-1]
            pos = len(elements) + len(blocks)
            kind = _hash_token(parent, "\n".join(("", tag, *labels)))
            elements.append(
                Element(tag, labels, parent, kind, kind + container_counts[kind], pos)
            )
            container_counts[kind] += tag in CONTAINER_TAGS
            stack.append(elements[-1])
            open_tags[tag] += 1
    while stack:
        close_element()
    return elements, blocks


def _scan(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag_name, attributes)`` for each tag."""
    pos, unclosed_tags, previous_tag = 0, set(), ""
    while match := _MARKUP.search(page, pos):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        text = _unescape_html(page[pos : match.start()])
        is_blank_line = tag == previous_tag == "br" and not text.strip()
        yield text, bool(slash), _BREAK_TAG if is_blank_line else tag, attributes
        pos, previous_tag = match.end(), tag
        if tag in _SKIPPED_TAG_END_PATTERNS and not (
            slash or attributes.endswith("/") or tag in unclosed_tags
        ):
            if end_match := _SKIPPED_TAG_END_PATTERNS[tag].search(page, pos):
                pos = end_match.end()
            elif tag in ("script", "style"):
                pos = len(page)
            else:
                unclosed_tags.add(tag)
    yield _unescape_html(page[pos:]), False, _BREAK_TAG, ""


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        return html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def _hash_token(parent: Element, content: str) -> int:
    return xxhash.xxh3_64_intdigest(content.encode(), parent.token) >> 2
