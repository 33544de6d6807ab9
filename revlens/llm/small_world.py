"""A hierarchical navigable small-world graph, built and searched for many vectors at once.

Each layer holds a random fraction of the nodes of the one below. A search enters at the top,
walks to the nearest node of each layer and keeps a beam of the best nodes at the bottom.
Queries advance together, so every step is one matrix operation over all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEGREE = 12  # links that a new node gets; a node keeps twice as many
STEP = 4  # beam nodes expanded at a time
NONE = np.float32(-2)  # below any cosine


def search_layer(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query, best first, and their cosines."""
    count = len(queries)
    seen = np.zeros((count, len(vectors)), bool)
    beam = np.full((count, width), -1)
    cosines = np.full((count, width), NONE)
    open_ = np.zeros((count, width), bool)
    beam[:, 0], open_[:, 0] = entries, True
    cosines[:, 0] = np.einsum("qd,qd->q", vectors[entries], queries)
    seen[np.arange(count), entries] = True
    step = min(STEP, width)
    while (active := np.flatnonzero(open_.any(axis=1))).size:
        rows = active[:, None]
        waiting = np.where(open_[active], cosines[active], NONE)
        picks = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
        chosen = np.take_along_axis(waiting, picks, 1) > NONE
        open_[rows, picks] = False
        near = np.where(chosen[:, :, None], links[beam[rows, picks]], -1).reshape(len(active), -1)
        near.sort(axis=1)
        fresh = (near >= 0) & ~seen[rows, near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[np.broadcast_to(rows, near.shape)[fresh], near[fresh]] = True
        found = np.where(fresh, np.einsum("qnd,qd->qn", vectors[near], queries[active]), NONE)
        cosine = np.concatenate([cosines[active], found], axis=1)
        best = np.argpartition(-cosine, width - 1, axis=1)[:, :width]
        cosines[active] = np.take_along_axis(cosine, best, 1)
        beam[active] = np.take_along_axis(np.concatenate([beam[active], near], axis=1), best, 1)
        open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh], axis=1), best, 1)
    order = np.argsort(-cosines, axis=1)
    return np.take_along_axis(beam, order, 1), np.take_along_axis(cosines, order, 1)


def choose_links(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` links per node, nearest first, skipping those nearer to a chosen one.

    Skipped candidates fill the places left, so a tight cluster keeps links to the outside.
    """
    chosen = np.full((len(nodes), degree), -1)
    for at in range(0, len(nodes), 256):
        some = candidates[at : at + 256]
        own = vectors[nodes[at : at + 256]]
        cosine = np.where(some >= 0, np.einsum("qcd,qd->qc", vectors[some], own), NONE)
        order = np.argsort(-cosine, axis=1)
        some, cosine = np.take_along_axis(some, order, 1), np.take_along_axis(cosine, order, 1)
        between = np.matmul(vectors[some], vectors[some].transpose(0, 2, 1))
        kept = np.zeros(some.shape, bool)
        for place in range(some.shape[1]):
            blocked = np.where(kept, between[:, place], NONE).max(axis=1) >= cosine[:, place]
            kept[:, place] = ~blocked & (cosine[:, place] > NONE)
        rank = np.argsort(np.where(kept, 0, np.where(some >= 0, 1, 2)), axis=1, kind="stable")[:, :degree]
        chosen[at : at + 256, : rank.shape[1]] = np.take_along_axis(some, rank, 1)
    return chosen


@dataclass
class SmallWorld:
    """Unit vectors with their layers of links, the bottom one first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, width: int = 32) -> SmallWorld:
        """Link all vectors, whose order should be random. Earlier nodes reach higher layers."""
        graph = cls(vectors, [])
        sizes = [len(vectors)]
        while sizes[-1] > 4 * DEGREE:
            sizes.append(sizes[-1] // DEGREE)
        for size in reversed(sizes):
            graph.layers.insert(0, np.full((size, 2 * DEGREE), -1))
            done = 1
            while done < size:
                batch = np.arange(done, min(size, done + min(done, 512)))
                graph._insert(batch, width)
                done = batch[-1] + 1
        graph._reach_all()
        return graph

    def _insert(self, batch: np.ndarray, width: int) -> None:
        links, queries = self.layers[0], self.vectors[batch]
        entries = self._descend(queries)
        entries = np.where(entries < batch[0], entries, 0)
        near, _ = search_layer(self.vectors, links, queries, entries, width)
        together = queries @ queries.T
        np.fill_diagonal(together, NONE)
        mates = np.argsort(-together, axis=1)[:, :DEGREE]
        mates = np.where(np.take_along_axis(together, mates, 1) > NONE, batch[mates], -1)
        links[batch, :DEGREE] = choose_links(self.vectors, batch, np.concatenate([near, mates], axis=1), DEGREE)
        # Every chosen neighbour considers the new node in turn.
        source, place = np.nonzero(links[batch, :DEGREE] >= 0)
        target = links[batch[source], place]
        order = np.argsort(target, kind="stable")
        target, source = target[order], batch[source[order]]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        incoming = np.full((len(nodes), 2 * DEGREE), -1)
        row, fits = np.repeat(np.arange(len(nodes)), counts), place < 2 * DEGREE
        incoming[row[fits], place[fits]] = source[fits]
        known = (incoming[:, :, None] == links[nodes][:, None, :]).any(axis=2)
        incoming[known] = -1
        links[nodes] = choose_links(self.vectors, nodes, np.concatenate([links[nodes], incoming], axis=1), 2 * DEGREE)

    def _reach_all(self) -> None:
        """Give each bottom node that no path leads to a link from a near node that one does."""
        links = self.layers[0]
        reached, frontier = np.zeros(len(links), bool), np.array([0])
        while frontier.size:
            reached[frontier] = True
            near = np.unique(links[frontier])
            frontier = near[(near >= 0) & ~reached[near]]
        lone = np.flatnonzero(~reached)
        if len(links) > 1 and not (links == 0).any():
            lone = np.append(0, lone)  # paths start at the first node, but searches may not
        extra = np.full(len(links), -1)
        for node in lone:
            sources = links[node][links[node] >= 0]
            sources = sources[reached[sources] & (extra[sources] < 0)]
            if not sources.size:
                sources = np.flatnonzero(reached & (extra < 0))
                sources = sources[np.argsort(-(self.vectors[sources] @ self.vectors[node]))]
            extra[sources[0]] = node
            reached[node] = True
        self.layers[0] = np.column_stack([links, extra])

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        entries = np.zeros(len(queries), int)
        for links in reversed(self.layers[1:]):
            entries = search_layer(self.vectors, links, queries, entries, 4)[0][:, 0]
        return entries

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes found for each unit vector, and their cosines."""
        entries = self._descend(queries)
        return search_layer(self.vectors, self.layers[0], queries, entries, width)

    def audit(self, cosine: float, width: int, sample: int = 512) -> float:
        """Share of sampled nodes that a query at the given cosine from them finds."""
        random = np.random.default_rng(3)
        nodes = random.permutation(len(self.vectors))[:sample]
        aside = random.standard_normal((len(nodes), self.vectors.shape[1])).astype(np.float32)
        own = self.vectors[nodes]
        aside -= np.einsum("qd,qd->q", aside, own)[:, None] * own
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        queries = cosine * own + np.float32(np.sqrt(1 - cosine**2)) * aside
        found, left = np.zeros(len(nodes), bool), np.arange(len(nodes))
        while left.size:
            wider = []
            for at in range(0, left.size, 256):
                some = left[at : at + 256]
                near, cosines = self.search(queries[some], width)
                found[some] = (near == nodes[some, None]).any(axis=1)
                # A beam full of nodes as near as the sampled one is widened, as in a real search.
                wider.append(some[~found[some] & (cosines[:, -1] >= cosine - 1e-4)])
            left = np.concatenate(wider) if width < len(self.vectors) else left[:0]
            width = min(4 * width, len(self.vectors))
        return float(found.mean())
