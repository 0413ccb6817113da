"""A signature tree for a similarity self-join over a bounded number of sets.

Each leaf represents one set as a bitmap, with a bit for each shingle it shares with another leaf.
An internal node stores the OR of its children's bitmaps and the range of their set sizes. The number
of bits two nodes have in common is an upper bound on the overlap of any two sets below them, and is
exact for two leaves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from epipanel.llm.shingle_sets import TOKEN_DTYPE
from epipanel.llm.stars import DisjointSets


@dataclass
class _Node:
    bitmap: int
    smallest: int
    largest: int
    fewest_unshared: int
    label: int
    children: tuple[_Node, ...] = ()
    leaves: int = 1
    connected: bool = True


class SignatureTree:
    """A signature tree over sets given as (label, size, packed tokens) tuples.

    Sets with the same label are known to be connected. They are kept adjacent, and sets are
    otherwise sorted by size, so that whole subtrees can be pruned.
    """

    def __init__(
        self, sets: Sequence[tuple[int, int, bytes]], similarity: Fraction
    ) -> None:
        size_by_label = {label: size for label, size, _ in sets}
        sorted_sets = sorted(
            sets, key=lambda entry: (size_by_label[entry[0]], *entry[:2])
        )
        labels, sizes, tokens = zip(*sorted_sets, strict=True)
        self._least, self._whole = similarity.as_integer_ratio()
        self._groups = DisjointSets()
        self._root = _merge_leaves(
            [
                _Node(bitmap, size, size, size - bitmap.bit_count(), label)
                for label, size, bitmap in zip(
                    labels, sizes, _build_bitmaps(tokens), strict=True
                )
            ]
        )

    def links(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield the two labels, intersection size and union size of every similar pair."""
        for a, b in self._within(self._root, skip_connected=False):
            overlap = (a.bitmap & b.bitmap).bit_count()
            yield *sorted([a.label, b.label]), overlap, a.largest + b.largest - overlap

    def components(self) -> list[tuple[int, int]]:
        """Return (label, root) for each non-root label, where root is its component's minimum label.

        Already connected nodes are skipped, so near-duplicates take roughly linear time.
        """
        for a, b in self._within(self._root, skip_connected=True):
            self._groups.unite(a.label, b.label)
        return self._groups.stars()

    def _within(
        self, node: _Node, skip_connected: bool
    ) -> Iterator[tuple[_Node, _Node]]:
        if not node.connected and self._may_link(node, node):
            for child in node.children:
                yield from self._within(child, skip_connected)
            yield from self._between(*node.children, skip_connected)
            node.connected = self._connected(*node.children)

    def _between(
        self, a: _Node, b: _Node, skip_connected: bool
    ) -> Iterator[tuple[_Node, _Node]]:
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            if (skip_connected and self._connected(a, b)) or not self._may_link(a, b):
                continue
            if a.leaves < b.leaves:
                a, b = b, a
            if a.children:
                stack += [(child, b) for child in a.children]
            else:
                yield a, b

    def _may_link(self, a: _Node, b: _Node) -> bool:
        """Check whether the upper bound on Jaccard similarity meets the threshold."""
        max_overlap = min((a.bitmap & b.bitmap).bit_count(), a.largest, b.largest)
        only_a = max(a.smallest - max_overlap, a.fewest_unshared)
        only_b = max(b.smallest - max_overlap, b.fewest_unshared)
        return (
            max_overlap * self._whole >= (max_overlap + only_a + only_b) * self._least
        )

    def _connected(self, a: _Node, b: _Node) -> bool:
        find = self._groups.find
        return a.connected and b.connected and find(a.label) == find(b.label)


def _build_bitmaps(packed_sets: Sequence[bytes]) -> Iterator[int]:
    """Yield a bitmap per set, allocating ``weight`` bits to each token shared by two or more sets."""
    all_tokens = np.frombuffer(b"".join(packed_sets), TOKEN_DTYPE)
    _, first_indices, codes, counts = np.unique(
        all_tokens["token"], return_index=True, return_inverse=True, return_counts=True
    )
    bit_widths = np.where(counts > 1, all_tokens["weight"][first_indices], 0)
    start = 0
    for tokens in packed_sets:
        end = start + len(tokens) // TOKEN_DTYPE.itemsize
        is_present = np.zeros(len(bit_widths), bool)
        is_present[codes[start:end]] = True
        yield int.from_bytes(np.packbits(is_present.repeat(bit_widths)).tobytes())
        start = end


def _merge_leaves(leaves: Sequence[_Node]) -> _Node:
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = _merge_leaves(leaves[:middle])
    right = _merge_leaves(leaves[middle:])
    return _Node(
        bitmap=left.bitmap | right.bitmap,
        smallest=min(left.smallest, right.smallest),
        largest=max(left.largest, right.largest),
        fewest_unshared=min(left.fewest_unshared, right.fewest_unshared),
        label=left.label,
        children=(left, right),
        leaves=len(leaves),
        connected=left.connected and right.connected and left.label == right.label,
    )
