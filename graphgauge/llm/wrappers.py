"""Wrapper induction: merge a host's page trees to separate template text from variable text.

Trees are aligned by simple tree matching (Yang, 1991). A block that appears in the same position on
nearly all pages is part of the template. The slot with the most variable text holds the article.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Set
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush
from typing import NamedTuple

from graphgauge.llm.page_trees import CONTENT_ROLES, Block, Element, Role

# A template block must appear on at least this fraction and this number of its slot's pages.
TEMPLATE_MIN_FRACTION = 0.9
TEMPLATE_MIN_PAGES = 2
# With fewer pages, a block surrounded by variable text may repeat by chance.
_MIN_CONFIDENT_PAGES = 5


@dataclass(eq=False)
class Slot:
    """A node in the layout tree, with statistics aggregated over the ``pages`` that contain it.

    ``blocks`` maps each block's digest to its page count and total non-link text length. After
    ``settle``, the slot is matched by its ``landmarks``, regardless of any counts added later.
    """

    label: str
    pages: int
    chars: int
    link_chars: int
    blocks: dict[int, tuple[int, int]]
    children: list[Slot]
    landmarks: frozenset[int] | None = None

    @classmethod
    def of(cls, element: Element) -> Slot:
        """Build the wrapper for a single page."""
        if element.role not in CONTENT_ROLES:
            return cls(element.label, 1, 0, 0, {}, [])
        blocks: dict[int, tuple[int, int]] = {}
        for block in element.blocks:
            _, prev_length = blocks.get(block.digest, (0, 0))
            blocks[block.digest] = (1, prev_length + len(block.text) - block.link_chars)
        chars = sum(length for _, length in blocks.values())
        link_chars = sum(block.link_chars for block in element.blocks)
        children = [cls.of(child) for child in element.children]
        return cls(element.label, 1, chars, link_chars, blocks, children)

    def to_json(self) -> str:
        def serialize(slot: Slot) -> list:
            totals = slot.pages, slot.chars, slot.link_chars
            blocks = [[digest, *stats] for digest, stats in slot.blocks.items()]
            landmarks = None if slot.landmarks is None else sorted(slot.landmarks)
            return [slot.label, *totals, blocks, slot.children, landmarks]

        return json.dumps(self, default=serialize, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> Slot:
        def deserialize(
            label, pages, chars, link_chars, blocks, children, raw_landmarks
        ) -> Slot:
            block_stats = {digest: (count, length) for digest, count, length in blocks}
            child_slots = [deserialize(*child) for child in children]
            landmarks = None if raw_landmarks is None else frozenset(raw_landmarks)
            return cls(
                label, pages, chars, link_chars, block_stats, child_slots, landmarks
            )

        return deserialize(*json.loads(text))

    @property
    def known_by(self) -> Set[int]:
        """The block digests that distinguish this slot from others with the same label."""
        return self.blocks.keys() if self.landmarks is None else self.landmarks

    def walk(self) -> Iterator[Slot]:
        yield self
        for child in self.children:
            yield from child.walk()

    def absorb(self, other: Slot) -> None:
        """Merge another wrapper for the same host into this one."""
        self._merge(other, match_trees(self, other))

    def _merge(self, other: Slot, match: TreeMatch) -> None:
        self.pages += other.pages
        self.chars += other.chars
        self.link_chars += other.link_chars
        for digest, (count, length) in other.blocks.items():
            prev_count, prev_length = self.blocks.get(digest, (0, 0))
            self.blocks[digest] = (prev_count + count, prev_length + length)
        children, self_pos, other_pos = [], 0, 0
        for i, j, child_match in match.pairs:
            self.children[i]._merge(other.children[j], child_match)
            children += (
                self.children[self_pos:i]
                + other.children[other_pos:j]
                + [self.children[i]]
            )
            self_pos, other_pos = i + 1, j + 1
        self.children = children + self.children[self_pos:] + other.children[other_pos:]

    def reduce_to_layout(self) -> None:
        """Keep only the blocks used for alignment: those on more than half of their slot's pages.

        The template cannot be derived from a layout alone. That requires running
        ``iter_block_stats`` on every page against the layout.
        """
        for slot in self.walk():
            slot.blocks = {
                b: stats
                for b, stats in slot.blocks.items()
                if 2 * stats[0] > slot.pages
            }

    def settle(self) -> None:
        """Freeze how pages align with this layout, and reset its statistics for recounting.

        Labels that no two pages have in the same position are pruned. Such a subtree could only be
        compared with itself, which is equivalent to scoring it without a wrapper.
        """
        for slot in self.walk():
            shared_labels = {child.label for child in slot.children if child.pages > 1}
            slot.children = [
                child for child in slot.children if child.label in shared_labels
            ]
            slot.landmarks, slot.blocks = frozenset(slot.blocks), {}
            slot.pages = slot.chars = slot.link_chars = 0

    @cached_property
    def template(self) -> dict[int, int]:
        """The template blocks of a finished wrapper, mapped to their total length across pages."""
        min_pages = max(TEMPLATE_MIN_PAGES, TEMPLATE_MIN_FRACTION * self.pages)
        constant = {
            digest: size for digest, (n, size) in self.blocks.items() if n >= min_pages
        }
        is_confident = (
            self.pages >= _MIN_CONFIDENT_PAGES or sum(constant.values()) == self.chars
        )
        return constant if is_confident else {}

    @cached_property
    def varying_chars(self) -> float:
        """The mean text length per page, excluding template and link text."""
        return (self.chars - sum(self.template.values())) / self.pages


class TreeMatch(NamedTuple):
    size: int
    pairs: list[tuple[int, int, TreeMatch]]


def match_trees(left: Slot, right: Slot) -> TreeMatch:
    """Return the maximum matching of two trees that preserves labels, parents and sibling order.

    A pair that shares a block counts twice, which disambiguates anonymous containers.
    """
    left_slots = list(left.walk())
    right_slots = list(right.walk())
    right_digests = set().union(*(slot.known_by for slot in right_slots))
    shared_digests = set().union(
        *(slot.known_by & right_digests for slot in left_slots)
    )
    max_scores: dict[Slot, int] = {}
    for slot in reversed(left_slots + right_slots):
        may_share_text = not slot.known_by.isdisjoint(shared_digests)
        max_scores[slot] = 1 + may_share_text + sum(map(max_scores.get, slot.children))
    return _match_subtrees(left, right, max_scores)


def _match_subtrees(left: Slot, right: Slot, max_scores: dict[Slot, int]) -> TreeMatch:
    pairs = _align_siblings(left.children, right.children, max_scores)
    shares_text = not left.known_by.isdisjoint(right.known_by)
    return TreeMatch(
        1 + shares_text + sum(child_match.size for _, _, child_match in pairs), pairs
    )


def _align_siblings(
    left: list[Slot], right: list[Slot], max_scores: dict[Slot, int]
) -> list[tuple[int, int, TreeMatch]]:
    """Return the optimal alignment of two sibling lists, given an upper bound on each slot's score.

    The maximum matching minimizes the score lost relative to ``max_scores``. A* search finds it
    without trying all pairs, so the work scales with the list length times the edit distance.
    """
    if not left or not right:
        return []
    labels = {slot.label for slot in left} & {slot.label for slot in right}
    left_indices = [index for index, slot in enumerate(left) if slot.label in labels]
    right_indices = [index for index, slot in enumerate(right) if slot.label in labels]
    # A* heuristic: the difference between the two lists' remaining scores can never be matched.
    excess = sum(max_scores[left[i]] for i in left_indices) - sum(
        max_scores[right[j]] for j in right_indices
    )
    queue: list[tuple] = []
    best_cost: dict[tuple[int, int], int] = {}

    def relax(i: int, j: int, cost: int, excess: int, path: tuple | None) -> None:
        if cost < best_cost.get((i, j), cost + 1):
            best_cost[i, j] = cost
            heappush(queue, (cost + abs(excess), -i - j, i, j, cost, excess, path))

    relax(0, 0, 0, excess, None)
    while True:
        _, _, i, j, cost, excess, path = heappop(queue)
        if i == len(left_indices) or j == len(right_indices):
            break
        if cost > best_cost[i, j]:
            continue
        a = left[left_indices[i]]
        b = right[right_indices[j]]
        if a.label == b.label:
            child_match = _match_subtrees(a, b, max_scores)
            penalty = max_scores[a] + max_scores[b] - 2 * child_match.size
            next_path = (left_indices[i], right_indices[j], child_match), path
            relax(
                i + 1,
                j + 1,
                cost + penalty,
                excess - max_scores[a] + max_scores[b],
                next_path,
            )
            if not penalty:
                continue
        relax(i + 1, j, cost + max_scores[a], excess - max_scores[a], path)
        relax(i, j + 1, cost + max_scores[b], excess + max_scores[b], path)
    pairs = []
    while path:
        pair, path = path
        pairs.append(pair)
    return pairs[::-1]


def iter_block_stats(
    page_tree: Slot, layout: Slot
) -> Iterator[tuple[int, int | None, int, int]]:
    """Yield ``slot, block, chars, link_chars`` for each block of a page aligned with the layout.

    Each matched slot also yields a totals row whose ``block`` is ``None``. Slots are numbered in
    the order of the layout's ``walk``.
    """
    slot_ids = {slot: index for index, slot in enumerate(layout.walk())}
    stack = [(layout, page_tree, match_trees(layout, page_tree))]
    while stack:
        slot, page_slot, match = stack.pop()
        yield slot_ids[slot], None, page_slot.chars, page_slot.link_chars
        for digest, (_, length) in page_slot.blocks.items():
            yield slot_ids[slot], digest, length, 0
        stack += [
            (slot.children[i], page_slot.children[j], child_match)
            for i, j, child_match in match.pairs
        ]


def extract_article_text(page: Element, wrapper: Slot | None) -> str:
    """Return the article's text, one block per line.

    Elements that the wrapper does not cover are scored from this page alone.
    """
    slots: dict[Element, Slot] = {}

    def assign_slots(element: Element, slot: Slot, match: TreeMatch) -> None:
        if slot.pages:
            slots[element] = slot
        for i, j, child_match in match.pairs:
            assign_slots(element.children[j], slot.children[i], child_match)

    if wrapper is not None:
        assign_slots(page, wrapper, match_trees(wrapper, Slot.of(page)))
    weights: dict[Element, float] = {}
    varying_blocks: dict[Element, list[Block]] = {}
    for element in reversed(list(page.content())):
        if element not in slots:
            slots[element] = Slot.of(Element(element.label, blocks=element.blocks))
        slot = slots[element]
        varying_blocks[element] = [
            block for block in element.blocks if block.digest not in slot.template
        ]
        weights[element] = slot.varying_chars + sum(
            weights.get(c, 0) for c in element.children
        )

    root = _find_article_element(page, slots, weights, varying_blocks)
    blocks = [
        block
        for element in root.content()
        if element is root or slots[element].chars >= slots[element].link_chars
        for block in varying_blocks[element]
    ]
    if not any(block.is_title for block in blocks):
        start = min((block.place for block in blocks), default=0)
        titles = [
            b
            for group in varying_blocks.values()
            for b in group
            if b.is_title and b.place < start
        ]
        blocks += sorted(titles)[-1:]
    return "\n".join(block.text for block in sorted(blocks))


def _find_article_element(
    page: Element,
    slots: dict[Element, Slot],
    weights: dict[Element, float],
    varying_blocks: dict[Element, list[Block]],
) -> Element:
    """Return the element that contains the article.

    This is the highest-weighted element marked up as an article, or else the deepest element with
    most of the variable text. A subtree with the title and substantial text takes precedence over
    a longer one, such as the comments section.
    """
    semantic_elements = [
        element for element in page.content() if element.role is not Role.PLAIN
    ]
    element = max(
        semantic_elements,
        key=lambda e: (e.role is Role.ARTICLE, weights[e]),
        default=page,
    )

    def has_title(node: Element) -> bool:
        return any(block.is_title for block in varying_blocks[node])

    while element.role is not Role.ARTICLE and not has_title(element):
        children = [child for child in element.children if weights.get(child)]
        max_weight = max(map(weights.get, children), default=0)
        candidates = [child for child in children if 2 * weights[child] >= max_weight]
        titled = [child for child in candidates if any(map(has_title, child.content()))]
        best = max(titled or candidates, key=weights.get, default=None)
        if best is None or weights[best] < 5 * slots[element].varying_chars:
            break
        if not titled and (best.is_repeated or 2 * max_weight <= weights[element]):
            break
        element = best
    return element
