"""Similar pairs among a bounded number of sets, found with signature trees.

A node of the tree covers sets of similar size.  It holds the union of their
members as a bitmap, and the smallest and largest size.  Two trees are walked
together from their roots; a pair of nodes whose bitmaps can't share enough
members for any pair of sets below them is left out with all that it covers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF = 16
FANOUT = 4


@dataclass
class Node:
    start: int
    end: int
    smallest: int
    largest: int
    bits: np.ndarray
    children: list[Node]


class Forest:
    """Groups of numbers that have been joined; ``root`` names a number's group."""

    def __init__(self, n: int):
        self.group = np.arange(n)

    def join(self, a: int, b: int) -> None:
        x, y = self.group[a], self.group[b]
        if x != y:
            self.group[self.group == max(x, y)] = min(x, y)

    def joined(self, a: slice, b: slice) -> bool:
        """Whether all numbers of both ranges are in one group."""
        first = self.group[a.start]
        return bool((self.group[a] == first).all() and (self.group[b] == first).all())


def _build(members: list[np.ndarray], sizes: np.ndarray, start: int, end: int, n_bits: int) -> Node:
    def node(lo: int, hi: int, children: list[Node]) -> Node:
        if children:
            bits = np.bitwise_or.reduce([c.bits for c in children])
        else:
            flags = np.zeros(n_bits, np.uint8)
            for m in members[lo:hi]:
                flags[m] = 1
            bits = np.packbits(flags).view(np.uint64)
        return Node(lo, hi, int(sizes[lo:hi].min()), int(sizes[lo:hi].max()), bits, children)

    level = [node(i, min(i + LEAF, end), []) for i in range(start, end, LEAF)]
    while len(level) > 1:
        level = [node(g[0].start, g[-1].end, g) for g in (level[i : i + FANOUT] for i in range(0, len(level), FANOUT))]
    return level[0]


def similar_groups(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """A group number per set; sets linked by a Jaccard similarity of ``percent`` or more share it.

    ``sets`` are sorted arrays without repeats.  ``side`` is 0 or 1 for each: if
    both occur, only pairs of different sides are compared.  Pairs that are
    already in one group are skipped, so the numbers tell groups, not links.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((sizes, side))
    sizes, side = sizes[order], side[order]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, number, count = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    # A member of a single set adds to no overlap, so only the others get a bit.
    shared = count[number] > 1
    place = np.cumsum(count > 1) - 1
    number, owner = place[number[shared]], owner[shared]
    ends = np.searchsorted(owner, np.arange(len(sets) + 1))
    members = [number[ends[i] : ends[i + 1]] for i in range(len(sets))]
    n_bits = -(-(int(number.max()) + 1 if len(number) else 1) // 64) * 64

    forest = Forest(len(sets))
    flag = np.zeros(n_bits + 1, np.int32)

    def compare(x: Node, y: Node) -> None:
        right = np.concatenate([*members[y.start : y.end], [n_bits]])
        cuts = ends[y.start : y.end] - ends[y.start]
        filled = np.diff(ends[y.start : y.end + 1]) > 0
        for a in range(x.start, x.end):
            flag[members[a]] = 1
            overlap = np.where(filled, np.add.reduceat(flag[right], cuts), 0)
            flag[members[a]] = 0
            union = sizes[a] + sizes[y.start : y.end] - overlap
            for b in np.flatnonzero((100 * overlap >= percent * union) & (union > 0)) + y.start:
                forest.join(a, int(b))

    half = int(np.searchsorted(side, 1))
    if 0 < half < len(sets):
        todo = [(_build(members, sizes, 0, half, n_bits), _build(members, sizes, half, len(sets), n_bits))]
    else:
        root = _build(members, sizes, 0, len(sets), n_bits)
        todo = [(root, root)]
    while todo:
        x, y = todo.pop()
        if 100 * min(x.largest, y.largest) < percent * max(x.smallest, y.smallest):
            continue
        overlap = int(np.bitwise_count(x.bits & y.bits).sum())
        if (100 + percent) * overlap < percent * (x.smallest + y.smallest):
            continue
        if forest.joined(slice(x.start, x.end), slice(y.start, y.end)):
            continue
        if not x.children and not y.children:
            compare(x, y)
        elif x is y:
            todo += [(a, b) for i, a in enumerate(x.children) for b in x.children[i:]]
        elif not y.children or x.children and x.end - x.start >= y.end - y.start:
            todo += [(a, y) for a in x.children]
        else:
            todo += [(x, b) for b in y.children]
    out = np.empty(len(sets), np.int64)
    out[order] = forest.group
    return out
