"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches.

Every node of a layer links to near nodes in different directions. Each layer
above holds about one in FANOUT of the nodes below, so a search starts at the top
and enters each layer near its goal. Many queries walk the graph at once, each
with a beam of its best nodes so far.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 16
LINKS = 24
BUILD_BEAM = 64


def _spread_out(vectors: np.ndarray, near: np.ndarray, product: np.ndarray, keep: int) -> np.ndarray:
    """Up to ``keep`` of each row's candidates, nearest first, skipping those nearer to one already kept.

    ``near`` holds node numbers (-1: none) by falling ``product``; free places go to the nearest skipped.
    """
    x = vectors[np.maximum(near, 0)]
    between = x @ x.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        hidden = (chosen[:, :c] & (between[:, c, :c] > product[:, c, None])).any(axis=1)
        chosen[:, c] = (near[:, c] >= 0) & ~hidden
    order = np.argsort(np.where(near < 0, 2, ~chosen), axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(near, order, axis=1)


@dataclass
class ProximityGraph:
    """``layers[0]`` holds all nodes; a layer's links are rows of node numbers, -1 where unused."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> ProximityGraph:
        """Insert the nodes in random order; the first ones also make up the layers above."""
        n = len(vectors)
        order = np.random.default_rng(seed).permutation(n)
        sizes = [n]
        while sizes[-1] > 2 * FANOUT:
            sizes.append(sizes[-1] // FANOUT)
        graph = cls(vectors.astype(np.float32), [])
        for size in reversed(sizes):
            graph.layers.insert(0, np.full((n, LINKS), -1, np.int32))
            done, start = 0, order[:1]
            while done < size:
                new = order[done : min(size, max(2 * done, 64), done + 1024)]
                graph._insert(new, start)
                done += len(new)
        return graph

    def _insert(self, new: np.ndarray, start: np.ndarray) -> None:
        links, x = self.layers[0], self.vectors[new]
        inside = x @ x.T
        np.fill_diagonal(inside, -2)
        near, product = np.tile(new, (len(new), 1)), inside
        if (links[start] >= 0).any():
            found, score = self.search(x, BUILD_BEAM)
            near, product = np.concatenate([near, found], axis=1), np.concatenate([product, score], axis=1)
        product = np.where(near == new[:, None], -2, product)
        top = np.argsort(-product, axis=1, kind="stable")[:, : 2 * LINKS]
        product = np.take_along_axis(product, top, axis=1)
        near = np.where(product > -2, np.take_along_axis(near, top, axis=1), -1)
        links[new] = -1
        chosen = _spread_out(self.vectors, near, product, LINKS)
        links[new, : chosen.shape[1]] = chosen
        self._link_back(new, links)

    def _link_back(self, new: np.ndarray, links: np.ndarray) -> None:
        """Give the nodes that new ones link to a link in return, and prune full ones."""
        target, source = links[new].ravel(), np.repeat(new, LINKS)
        target, source = target[target >= 0], source[target >= 0]
        score = np.einsum("ij,ij->i", self.vectors[target], self.vectors[source])
        order = np.lexsort((-score, target))
        target, source = target[order], source[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        target, source, place = target[place < LINKS], source[place < LINKS], place[place < LINKS]
        nodes, row = np.unique(target, return_inverse=True)
        near = np.full((len(nodes), 2 * LINKS), -1, np.int32)
        near[:, :LINKS] = links[nodes]
        near[row, LINKS + place] = source
        near = np.sort(near, axis=1)[:, ::-1]
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        for part in np.array_split(np.arange(len(nodes)), 1 + len(nodes) // 1024):
            own = near[part]
            product = np.einsum("ij,ikj->ik", self.vectors[nodes[part]], self.vectors[np.maximum(own, 0)])
            product = np.where(own >= 0, product, -2)
            top = np.argsort(-product, axis=1, kind="stable")
            own, product = np.take_along_axis(own, top, axis=1), np.take_along_axis(product, top, axis=1)
            links[nodes[part]] = _spread_out(self.vectors, own, product, LINKS)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, products) of the best ``beam`` nodes found per query, nearest first; -1 and -2 where fewer."""
        queries = queries.astype(np.float32)
        top = next(x for x in reversed(self.layers) if (x >= 0).any() or len(self.vectors) == 1)
        first = np.flatnonzero((top >= 0).any(axis=1))[:1] if len(self.vectors) > 1 else np.zeros(1, int)
        entry = np.tile(first, (len(queries), 1))
        for layer in self.layers[:0:-1]:
            if (layer >= 0).any():
                entry = self._walk(layer, queries, entry, 8)[0][:, :4]
        return self._walk(self.layers[0], queries, entry, beam)

    def _walk(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(self.vectors) + 1), bool)
        seen[:, -1] = True
        nodes, product = np.full((n, beam), -1, np.int32), np.full((n, beam), -2, np.float32)
        width = min(beam, entry.shape[1])
        nodes[:, :width] = entry[:, :width]
        score = np.einsum("ij,ikj->ik", queries, self.vectors[np.maximum(nodes[:, :width], 0)])
        product[:, :width] = np.where(nodes[:, :width] >= 0, score, -2)
        seen[rows, nodes[:, :width]] = True
        open_ = nodes >= 0
        active = np.arange(n)
        while len(active):
            # The best unvisited nodes of each beam open up together.
            order = np.argsort(np.where(open_[active], -product[active], 3), axis=1, kind="stable")[:, : max(4, beam // 16)]
            fresh = np.take_along_axis(open_[active], order, axis=1)
            at = np.where(fresh, np.take_along_axis(nodes[active], order, axis=1), -1)
            open_[active[:, None], order] = False
            found = np.where(at[:, :, None] >= 0, links[at], -1).reshape(len(active), -1)
            found = np.sort(found, axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found = np.where(seen[active[:, None], found], -1, found)
            seen[active[:, None], found] = True
            r, c = np.nonzero(found >= 0)
            score = np.full(found.shape, -2, np.float32)
            score[r, c] = np.einsum("ij,ij->i", queries[active[r]], self.vectors[found[r, c]])
            both = np.concatenate([product[active], score], axis=1)
            top = np.argsort(-both, axis=1, kind="stable")[:, :beam]
            product[active] = np.take_along_axis(both, top, axis=1)
            nodes[active] = np.take_along_axis(np.concatenate([nodes[active], found], axis=1), top, axis=1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], found >= 0], axis=1), top, axis=1)
            active = active[open_[active].any(axis=1)]
        return nodes, product
