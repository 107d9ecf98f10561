"""Navigable small-world graphs over one shard of vectors, as flat neighbour arrays.

A random share of the nodes forms each higher layer. Within a layer every node links to near nodes
that are closer to it than to each other, and back. A search compares the few nodes of the top
layer with the query and then walks down, keeping the best nodes met so far. Many queries walk at once.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
CANDIDATES = 40
SHRINK = 16
TOP_NODES = 128
BLOCK = 256


class SmallWorld:
    """``vectors`` are unit rows; ``layers`` hold (nodes, neighbours), the neighbours by position in the layer, -1 for none."""

    def __init__(self, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> SmallWorld:
        vectors = vectors.astype(np.float32)
        nodes, layers = np.arange(len(vectors)), []
        random = np.random.default_rng(seed)
        while True:
            layers.append((nodes, _link(vectors[nodes])))
            if len(nodes) <= TOP_NODES:
                return cls(vectors, layers)
            nodes = np.sort(random.choice(nodes, max(1, len(nodes) // SHRINK), replace=False))

    def search(self, queries: np.ndarray, k: int, width: int = 64) -> np.ndarray:
        """Positions of about the ``k`` nearest vectors of each query, nearest first, -1 beyond the last."""
        out = np.full((len(queries), k), -1)
        for at in range(0, len(queries), BLOCK):
            block = queries[at:at + BLOCK].astype(np.float32)
            found = self._descend(block, max(width, k))[:, :k]
            out[at:at + BLOCK, :found.shape[1]] = found
        return out

    def _descend(self, queries: np.ndarray, width: int) -> np.ndarray:
        nodes, _ = self.layers[-1]
        best = np.argsort(-(queries @ self.vectors[nodes].T), axis=1)[:, :width]
        for (above, _), (nodes, links) in zip(self.layers[:0:-1], self.layers[-2::-1], strict=True):
            start = np.where(best >= 0, np.searchsorted(nodes, above[best]), -1)
            best = _walk(queries, self.vectors[nodes], links, start, width)
        return best


def _link(vectors: np.ndarray) -> np.ndarray:
    n = len(vectors)
    near = min(CANDIDATES, n - 1)
    if near < 1:
        return np.full((n, 1), -1)
    ends = []
    for at in range(0, n, BLOCK):
        rows = np.arange(at, min(at + BLOCK, n))
        likeness = vectors[rows] @ vectors.T
        likeness[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
        own = np.take_along_axis(likeness, found, 1)
        order = np.argsort(-own, axis=1, kind="stable")
        found, own = np.take_along_axis(found, order, 1), np.take_along_axis(own, order, 1)
        between = np.einsum("bid,bjd->bij", vectors[found], vectors[found])
        kept = np.zeros(found.shape, bool)
        for i in range(near):  # keep a candidate that is nearer to the node than to any kept one
            hidden = (kept & (between[:, i] > own[:, i, None])).any(axis=1)
            kept[:, i] = ~hidden & (kept.sum(axis=1) < LINKS)
        b, i = np.nonzero(kept)
        ends.append((rows[b], found[b, i], own[b, i]))
    a, b, likeness = (np.concatenate(x) for x in zip(*ends, strict=True))
    a, b, likeness = np.r_[a, b], np.r_[b, a], np.r_[likeness, likeness]
    pair = np.unique(a * n + b, return_index=True)[1]
    a, b, likeness = a[pair], b[pair], likeness[pair]
    order = np.lexsort((-likeness, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    links = np.full((n, 2 * LINKS), -1)
    room = place < 2 * LINKS
    links[a[room], place[room]] = b[room]
    return links


def _walk(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, start: np.ndarray, width: int, step: int = 4) -> np.ndarray:
    rows = np.arange(len(queries))[:, None]
    met = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column stands for "none"
    best = np.full((len(queries), width), -1)
    best[:, :start.shape[1]] = start[:, :width]
    score = np.where(best >= 0, np.einsum("qd,qwd->qw", queries, vectors[best]), -np.inf)
    met[rows, best] = True
    open_ = best >= 0
    while open_.any():
        order = np.argsort(np.where(open_, -score, np.inf), axis=1, kind="stable")[:, :step]
        chosen = np.where(np.take_along_axis(open_, order, 1), np.take_along_axis(best, order, 1), -1)
        np.put_along_axis(open_, order, False, 1)
        ahead = np.where(chosen[..., None] >= 0, links[chosen], -1).reshape(len(queries), -1)
        ahead = np.sort(ahead, axis=1)
        ahead[:, 1:][ahead[:, 1:] == ahead[:, :-1]] = -1
        ahead = np.where(met[rows, ahead], -1, ahead)
        met[rows, ahead] = True
        new = np.where(ahead >= 0, np.einsum("qd,qwd->qw", queries, vectors[ahead]), -np.inf)
        best, score = np.concatenate([best, ahead], 1), np.concatenate([score, new], 1)
        open_ = np.concatenate([open_, ahead >= 0], 1)
        order = np.argsort(-score, axis=1, kind="stable")[:, :width]
        best, score, open_ = (np.take_along_axis(x, order, 1) for x in (best, score, open_))
    return best
