"""An approximate index of unit vectors: a directed graph with robustly pruned edges.

A search starts at a central node and always goes on from the nearest node that
it hasn't expanded, keeping a beam of the best.  To add a node, a search for it
proposes neighbours.  Of these, the nearest one is linked, and all that it covers
are dropped: those that are clearly nearer to it than to the new node.  The next
nearest of the rest follows.  So the edges point in different directions, and
some of them lead far away.
"""

from __future__ import annotations

import numpy as np

# Edges that pruning leaves to a node, and edges at which it is pruned again.
DEGREE, FULL = 32, 48
# Nodes that a search for neighbours keeps in mind.
BEAM = 48
# How much nearer to a linked node than to the own one a node must be to be covered.
RELAX = 1.2
# Nodes added at once, as a share of those in the graph and at most.
GROWTH, BATCH = 0.5, 512


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of each row's vectors in ``b`` (rows, many, width) to its vector in ``a``."""
    return np.maximum(2 - 2 * np.matmul(b, a[:, :, None])[:, :, 0], 0)


class ProximityGraph:
    """The graph over the rows of ``points``, which are unit vectors."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float32)
        n = len(points)
        self.links = np.full((n, FULL), -1, np.int32)
        order = np.random.default_rng(1).permutation(n)
        self.start = int(np.argmax(self.points @ self.points.mean(axis=0))) if n else 0
        order = np.concatenate([[self.start], order[order != self.start]]).astype(np.int32)
        done = 1
        while done < n:
            new = order[done : done + max(1, min(BATCH, int(done * GROWTH)))]
            self._add(new)
            done += len(new)

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for each query, nearest first (-1: none), and all nodes expanded."""
        queries = queries.astype(np.float32)
        rows = len(queries)
        nodes = np.full((rows, beam), -1, np.int32)
        far = np.full((rows, beam), np.inf, np.float32)
        expanded = np.ones((rows, beam), bool)
        nodes[:, 0], expanded[:, 0] = self.start, False
        far[:, 0] = _distances(queries, np.broadcast_to(self.points[self.start], (rows, 1, queries.shape[1])))[:, 0]
        trail = []
        while len(left := np.flatnonzero(~expanded.all(axis=1))):
            at = np.argmin(expanded[left], axis=1)
            current = nodes[left, at]
            expanded[left, at] = True
            trail.append(np.full(rows, -1, np.int32))
            trail[-1][left] = current
            near = self.links[current]
            distance = _distances(queries[left], self.points[near])
            known = (near[:, :, None] == nodes[left][:, None, :]).any(axis=2)
            distance[known | (near < 0)] = np.inf
            both = np.concatenate([far[left], distance], axis=1)
            best = np.argsort(both, axis=1, kind="stable")[:, :beam]
            pick = lambda own, new: np.take_along_axis(np.concatenate([own, new], axis=1), best, axis=1)
            far[left] = np.take_along_axis(both, best, axis=1)
            nodes[left] = np.where(np.isinf(far[left]), -1, pick(nodes[left], near))
            expanded[left] = pick(expanded[left], np.zeros(near.shape, bool)) | np.isinf(far[left])
        return nodes, np.stack(trail, axis=1)

    def _diverse(self, own: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """``DEGREE`` of the nodes proposed to each of ``own`` that don't cover each other (-1: none)."""
        distance = _distances(self.points[own], self.points[proposed])
        distance[(proposed < 0) | (proposed == own[:, None])] = np.inf
        order = np.argsort(distance, axis=1)[:, : 4 * DEGREE]
        proposed, distance = np.take_along_axis(proposed, order, axis=1), np.take_along_axis(distance, order, axis=1)
        vectors = self.points[proposed]
        between = np.maximum(2 - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1)), 0)
        left, rows = np.isfinite(distance), np.arange(len(own))
        out = np.full((len(own), FULL), -1, np.int32)
        for place in range(DEGREE):
            first = left.argmax(axis=1)
            some = left[rows, first]
            if not some.any():
                break
            out[some, place] = proposed[rows, first][some]
            left &= RELAX**2 * between[rows, first] > distance
            left[rows, first] = False
        return out

    def _add(self, new: np.ndarray) -> None:
        self.links[new] = self._diverse(new, self.search(self.points[new])[1])
        # Link back.  A node gets the nearest of its new neighbours, and is pruned once it is full.
        source, place = np.nonzero(self.links[new] >= 0)
        target, source = self.links[new][source, place], new[source]
        near = np.einsum("ij,ij->i", self.points[target], self.points[source])
        order = np.lexsort((-near, target))
        target, source = target[order], source[order]
        first = np.flatnonzero(np.diff(target, prepend=-1))
        count = np.diff(np.append(first, len(target)))
        rank = np.arange(len(target)) - np.repeat(first, count)
        kept = rank < FULL
        back = np.full((len(first), FULL), -1, np.int32)
        back[np.repeat(np.arange(len(first)), count)[kept], rank[kept]] = source[kept]
        owners = target[first]
        for at in range(0, len(owners), BATCH):
            own, added = owners[at : at + BATCH], back[at : at + BATCH]
            both = np.concatenate([self.links[own], added], axis=1)
            both = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)
            over = both[:, FULL] >= 0
            self.links[own] = both[:, :FULL]
            if over.any():
                self.links[own[over]] = self._diverse(own[over], both[over])
