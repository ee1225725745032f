"""Match a page against its host's template and extract the article from the variable slots.

The template separates static text from data, but ads and comments are data too. The article is
therefore taken to be the template region with most of the host's body text, excluding elements
marked as boilerplate and any trailing repeated records.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from rostermill.llm.html_blocks import (
    CONTAINER_TAGS,
    ROOT_TOKEN,
    Block,
    Element,
    parse_blocks,
)

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_LABELS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header hidden masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe".split()
)
_RECORD_TAGS = ("article", "div", "li")
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Fewer pages than this may share an article paragraph by chance.
_MIN_STATIC_TEXT_PAGES = 4
_MAIN_CONTENT_FRACTION = 0.6
# Maximum number of levels above the main region to search for its title.
_MAX_TITLE_DISTANCE = 2
# A record has at most this many fields, including at least one short one, such as an author or date.
_FIELD_COUNT_THRESHOLD = 6
_SHORT_FIELD_LENGTH = 40
# Weights applied to text when scoring a region, depending on where the text appears.
_TITLED_WEIGHT = 4
_RECORD_WEIGHT = 0.05
_STATIC_TEXT_WEIGHT = 0.01
_BOILERPLATE_WEIGHT = 0.001
# Length bonus for <article> and <main>, so that boilerplate cannot outscore an empty one.
_DECLARED_LENGTH = 20


class TokenClass(NamedTuple):
    """An equivalence class of tokens that share an occurrence vector.

    Attributes:
        support: the number of pages that contain the tokens.
        lengths: the mean length of each token's direct text across those pages.
    """

    support: int
    tokens: list[int]
    lengths: list[float]


def extract_article_text(html: str, classes: Sequence[TokenClass]) -> str:
    """Extract a page's article text, given its classes in descending order of support."""
    elements, blocks = parse_blocks(html)
    page = _Page(
        elements, blocks, _drop_shared_article_classes(elements, blocks, classes)
    )
    return "\n\n".join(block.text for block in page.article())


def _drop_shared_article_classes(
    elements: list[Element], blocks: list[Block], classes: Sequence[TokenClass]
) -> Sequence[TokenClass]:
    """Drop classes that come from versions of the same article rather than from a template.

    Such versions form a class if they share a tag that is unique to them. That class leaves the
    page without a title and covers most of the article extracted without it, either together with
    the title or in elements that contain different text on other pages.
    """
    class_by_token = {
        token: class_id for class_id, c in enumerate(classes) for token in c.tokens
    }
    title_class_ids = {
        class_by_token.get(block.token) for block in blocks if block.parent.tag == "h1"
    }
    if None in title_class_ids:
        return classes
    candidate_by_token = {
        block.token: class_id
        for block in blocks
        if (class_id := class_by_token.get(block.token))
        not in (None, class_by_token.get(ROOT_TOKEN))
        if class_id in title_class_ids
        or class_id != class_by_token.get(block.parent.token)
    }
    if not (candidate_ids := set(candidate_by_token.values())):
        return classes
    other_classes = [
        c for class_id, c in enumerate(classes) if class_id not in candidate_ids
    ]
    text_lengths = Counter()
    for block in _Page(elements, blocks, other_classes).article():
        text_lengths[candidate_by_token.get(block.token)] += block.plain_length
    return [
        c
        for class_id, c in enumerate(classes)
        if 2 * text_lengths[class_id] <= text_lengths.total()
    ]


def select_nested_classes(
    classes: Sequence[TokenClass], nodes: list[Element | Block]
) -> list[TokenClass]:
    """Return the classes that are valid on a page, which make up its template.

    A class is valid if every occurrence has its tokens in class order and none partially overlaps
    an occurrence of a more frequent valid class. Where two overlap, one must nest between
    consecutive tokens of the other.
    """
    class_by_token = {
        token: class_id for class_id, c in enumerate(classes) for token in c.tokens
    }
    nodes_by_class = defaultdict(list)
    for node in nodes:
        nodes_by_class[class_by_token.get(node.token)].append(node)

    valid_classes, markers = [], []
    for class_id, candidate in enumerate(classes):
        size, members = len(candidate.tokens), nodes_by_class[class_id]
        if not members or [m.token for m in members] != candidate.tokens * (
            len(members) // size
        ):
            continue
        if size > 1:
            new_markers = [
                (m.start, class_id, i % size, size) for i, m in enumerate(members)
            ]
            if not _is_well_nested(merged := sorted(markers + new_markers)):
                continue
            markers = merged
        valid_classes.append(candidate)
    return valid_classes


def _is_well_nested(markers: list[tuple[int, int, int, int]]) -> bool:
    stack = []
    for _, class_id, index, size in markers:
        if index == 0:
            stack.append(class_id)
        elif stack[-1] != class_id:
            return False
        elif index == size - 1:
            stack.pop()
    return True


class _Page:
    """A parsed page whose nodes are classified as static text, titles, records or body text."""

    def __init__(
        self,
        elements: list[Element],
        blocks: list[Block],
        classes: Sequence[TokenClass],
    ):
        self.elements, self.blocks = elements, blocks
        nodes = sorted([*self.elements, *self.blocks], key=lambda node: node.start)
        template = select_nested_classes(classes, nodes)
        self.support = {token: c.support for c in template for token in c.tokens}
        self.usual = {
            token: length for c in classes for token, length in zip(c.tokens, c.lengths)
        }
        self.children = defaultdict(list)
        for element in self.elements:
            self.children[element.parent].append(element)

        def is_title(block: Block) -> bool:
            return block.parent.tag == "h1" and block.token not in self.support

        self.last_title = self._gather(max, lambda block: block.start * is_title(block))
        self.fields = self._gather(add, lambda block: 1)
        self.records = self._find_records()

    def article(self) -> list[Block]:
        """Return the article's blocks in document order."""
        region = self._main_region()
        root, start = self._reach_for_title(region)
        included = {root, region}
        record_elements = set()
        link_lists = _find_link_lists(self.blocks)
        for element in self.elements:
            is_reachable = element.parent in included and element is not region
            if is_reachable and not _is_boilerplate(element, root):
                included.add(element)
                if element in self.records or element.parent in record_elements:
                    record_elements.add(element)
        candidates = (
            block for block in self.blocks if start <= block.start < region.end
        )
        content = [
            b
            for b in candidates
            if b.parent in included and b.parent.token not in link_lists
        ]
        slots = self._without_fixed_text(content)
        body_blocks = [
            b
            for b in slots
            if b.parent not in record_elements and b.parent.tag not in _HEADINGS
        ]
        if body_blocks and slots[-1].parent in record_elements:
            return [block for block in slots if block.start <= body_blocks[-1].start]
        return slots

    def _gather(
        self, combine_fn: Callable[[int, int], int], value_fn: Callable[[Block], int]
    ) -> Counter:
        """Aggregate a per-block value over each element's subtree."""
        aggregates = Counter()
        for block in self.blocks:
            aggregates[block.parent] = combine_fn(
                aggregates[block.parent], value_fn(block)
            )
        for element in reversed(self.elements[1:]):
            aggregates[element.parent] = combine_fn(
                aggregates[element.parent], aggregates[element]
            )
        return aggregates

    def _find_records(self) -> set[Element]:
        """Find containers with a short field that repeat on this or other pages, e.g. comments."""
        has_heading = self._gather(max, lambda block: block.parent.tag in _HEADINGS[:3])
        has_short_field = self._gather(
            max, lambda block: len(block.text) <= _SHORT_FIELD_LENGTH
        )
        signatures = {
            element: (
                element.parent,
                element.tag,
                *(child.tag for child in self.children[element]),
            )
            for element in self.elements
            if element.tag in _RECORD_TAGS
            and 1 < self.fields[element] <= _FIELD_COUNT_THRESHOLD
            if has_short_field[element] and not has_heading[element]
        }
        counts = Counter(signatures.values())
        other_page_tokens = self.usual.keys() - {
            element.token for element in self.elements
        }
        return {
            e
            for e, signature in signatures.items()
            if counts[signature] > 1 or e.token + 1 in other_page_tokens
        }

    def _weights(self) -> Counter:
        """Weight each element by body text length, averaging this page with the cross-page mean."""
        variable_lengths = Counter()
        static_lengths = Counter()
        weights = Counter()
        for block in self.blocks:
            lengths = (
                static_lengths if block.token in self.support else variable_lengths
            )
            lengths[block.parent.token] += block.plain_length
        for block in self.blocks:
            path = block.parent.token
            if block.token in self.support:
                weights[block.parent] += block.plain_length * _STATIC_TEXT_WEIGHT
            elif block.plain_length:
                mean_length = (
                    max(self.usual[path] - static_lengths[path], 0)
                    if path in self.usual
                    else variable_lengths[path]
                )
                weights[block.parent] += (
                    block.plain_length * (1 + mean_length / variable_lengths[path]) / 2
                )
        for element in reversed(self.elements[1:]):
            weights[element] += _DECLARED_LENGTH * (element.tag in ("article", "main"))
            if element in self.records:
                weights[element] *= _RECORD_WEIGHT
            # A wrapper around the whole layout may have a boilerplate label, e.g. "with-sidebar".
            wraps_article = any(
                self._is_titled(child) for child in self.children[element]
            )
            if _is_boilerplate(element, self.elements[0]) and not wraps_article:
                weights[element] *= _BOILERPLATE_WEIGHT
            weights[element.parent] += weights[element]
        return weights

    def _is_titled(self, element: Element) -> bool:
        return self.last_title[element] > 0 and self.fields[element] > 1

    def _main_region(self) -> Element:
        """Descend while one container has most of the text and is not just part of the article."""
        weights = self._weights()
        region = self.elements[0]
        while region.tag != "article" and (children := self.children[region]):
            scores = {
                c: weights[c] * _TITLED_WEIGHT ** self._is_titled(c) for c in children
            }
            best = max(scores, key=scores.get)
            siblings = [
                child for child in children if child is not best and weights[child]
            ]
            total_score = weights[region] + sum(
                scores[child] - weights[child] for child in children
            )
            is_paragraph = (
                best.tag == "section" or best.tag == "div" and not self.children[best]
            )
            has_peers = any(
                c.tag == "p" or is_paragraph and c.kind == best.kind for c in siblings
            )
            is_fragment = has_peers and not (
                self._is_titled(best) or best.tag == "article"
            )
            if (
                best.tag not in CONTAINER_TAGS
                or scores[best] <= _MAIN_CONTENT_FRACTION * total_score
                or is_fragment
            ):
                break
            region = best
        return region

    def _reach_for_title(self, region: Element) -> tuple[Element, int]:
        """Return the article's root and start position, including a title just before the region."""
        ancestor = region
        for _ in range(_MAX_TITLE_DISTANCE):
            if ancestor.parent and not self.last_title[ancestor]:
                ancestor = ancestor.parent
        if 0 < self.last_title[ancestor] < region.start:
            return ancestor, self.last_title[ancestor]
        return region, region.start

    def _without_fixed_text(self, content: list[Block]) -> list[Block]:
        """Drop static text, unless it is most of the text, which indicates duplicate articles."""
        slots = [
            b for b in content if self.support.get(b.token, 0) < _MIN_STATIC_TEXT_PAGES
        ]
        total_length, variable_length = (
            sum(block.plain_length for block in blocks) for blocks in (content, slots)
        )
        mean_length = sum(
            self.usual.get(path, 0)
            for path in {block.parent.token for block in content}
        )
        return (
            slots
            if slots
            and 2 * (total_length - variable_length) <= max(mean_length, total_length)
            else content
        )


def _is_boilerplate(element: Element, scope: Element) -> bool:
    matches = _BOILERPLATE_LABELS.intersection(element.labels) | _BOILERPLATE_TAGS & {
        element.tag
    }
    # The page header is boilerplate, but an article's own header contains its title.
    return bool(matches - {"header"} if scope.parent else matches)


def _find_link_lists(blocks: list[Block]) -> set[int]:
    """Find paths whose text is nearly all links, which are menus regardless of their labels."""
    plain_lengths = Counter()
    total_lengths = Counter()
    for block in blocks:
        if block.parent.tag not in _HEADINGS:
            plain_lengths[block.parent.token] += block.plain_length
            total_lengths[block.parent.token] += len(block.text)
    return {
        path
        for path, length in total_lengths.items()
        if plain_lengths[path] < 0.2 * length
    }
