"""Hierarchical navigable small-world (HNSW) graph for one shard, built and searched in batches.

Vectors must have unit length and be in random order, so each layer can simply hold a prefix of
them. A layer is a matrix with one row of neighbours per node, padded with -1.
"""

from dataclasses import dataclass

import numpy as np

from hazecast.llm.text import distinct

# A beam entry is packed into one sortable integer: distance, then node, then an expanded flag.
_NO_ENTRY = np.iinfo(np.int64).max
_DESCENT_BEAM_WIDTH = 4
_MAX_BLOCK_CELLS = 2**15


@dataclass(frozen=True)
class Graph:
    """HNSW graph over single-precision unit ``vectors``, with ``layers`` ordered bottom to top."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Insert the vectors in growing batches; nodes get ``degree`` links, twice that at most."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > 2 * degree:
            layer_sizes.append(max(layer_sizes[-1] // degree, degree))
        graph = cls(
            vectors, [np.full((size, 2 * degree), -1, np.int32) for size in layer_sizes]
        )
        n_inserted = 0
        while n_inserted < len(vectors):
            stop = min(
                n_inserted + int(np.clip(n_inserted // 2, 2 * degree, 1024)),
                len(vectors),
            )
            graph._insert(np.arange(n_inserted, stop), degree, beam)
            n_inserted = stop
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found per query (padded with -1) and their cosines."""
        nodes = np.tile(np.arange(len(self.layers[-1])), (len(queries), 1))
        for links in self.layers[:0:-1]:
            nodes, _ = self._search_layer(links, queries, nodes, _DESCENT_BEAM_WIDTH)
        return self._search_layer(self.layers[0], queries, nodes, beam)

    def link_cosines(self) -> np.ndarray:
        """Return each node's cosine similarity to its bottom-layer neighbours, padded with -2."""
        links = self.layers[0]
        cosines = [
            self._cosines(self.vectors[block], links[block])
            for block in self._blocks(len(links))
        ]
        return np.where(links < 0, -2, np.vstack(cosines))

    def _blocks(self, count: int) -> list[slice]:
        block_size = int(np.clip(_MAX_BLOCK_CELLS // self.vectors.shape[1], 1, 512))
        return [
            slice(start, start + block_size) for start in range(0, count, block_size)
        ]

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        entries = np.full((len(queries), beam), _NO_ENTRY)
        for block in self._blocks(len(queries)):
            self._fill_beams(entries[block], links, queries[block], entry_points[block])
        is_missing = entries == _NO_ENTRY
        distances = (
            np.where(is_missing, 0, entries >> 32).astype(np.int32).view(np.float32)
        )
        return np.where(is_missing, -1, entries % 2**32 >> 1), np.where(
            is_missing, -2, 1 - distances
        )

    def _fill_beams(
        self,
        beams: np.ndarray,
        links: np.ndarray,
        queries: np.ndarray,
        frontier: np.ndarray,
    ) -> None:
        """Fill ``beams`` in place, expanding each query's nearest unexpanded entry until done."""
        stride = len(links) + 1
        unvisited = np.ones(len(queries) * stride, bool)
        unvisited[::stride] = False
        active = np.arange(len(queries))
        while len(active):
            flat_idx = (active * stride + 1)[:, None] + frontier
            distances = np.abs(1 - self._cosines(queries[active], frontier))
            entries = distances.view(np.int32).astype(np.int64) << 32 | frontier << 1
            merged = np.hstack(
                [beams[active], np.where(unvisited[flat_idx], entries, _NO_ENTRY)]
            )
            merged = np.sort(merged, axis=1)[:, : beams.shape[1]]
            unvisited[flat_idx] = False

            best_idx = (np.arange(len(active)), (merged & 1).argmin(axis=1))
            best_entries = merged[best_idx]
            merged[best_idx] = best_entries | 1
            beams[active] = merged
            is_active = best_entries & 1 == 0
            active = active[is_active]
            frontier = links[best_entries[is_active] % 2**32 >> 1]

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        queries = self.vectors[batch]
        nearest = np.tile(
            np.arange(min(len(self.layers[-1]), batch[0])), (len(batch), 1)
        )
        for links in reversed(self.layers):
            new_nodes = batch[batch < len(links)]
            if batch[0]:
                beam_width = beam if len(new_nodes) else _DESCENT_BEAM_WIDTH
                nearest, _ = self._search_layer(links, queries, nearest, beam_width)
            if len(new_nodes):
                # Nodes in this batch are not reachable yet, so compare them by brute force.
                new_vectors = self.vectors[new_nodes]
                batch_neighbours = new_nodes[
                    np.argsort(-new_vectors @ new_vectors.T, axis=1)[:, : degree + 1]
                ]
                batch_neighbours[batch_neighbours == new_nodes[:, None]] = -1
                candidates = np.hstack([nearest[: len(new_nodes)], batch_neighbours])
                links[new_nodes, :degree] = self._select(new_nodes, candidates, degree)
                self._link_back(links, new_nodes, degree)

    def _link_back(self, links: np.ndarray, new_nodes: np.ndarray, degree: int) -> None:
        """Add reverse links to the new nodes, pruning any neighbour list that overflows."""
        sources = links[new_nodes, :degree].ravel()
        targets = np.repeat(new_nodes, degree)
        is_new_link = (sources >= 0) & (links[sources] != targets[:, None]).all(axis=1)
        sources = sources[is_new_link]
        targets = targets[is_new_link]
        cosines = np.einsum("ij,ij->i", self.vectors[sources], self.vectors[targets])
        order = np.lexsort((-cosines, sources))
        sources, targets = sources[order], targets[order]
        ranks = np.arange(len(sources)) - np.searchsorted(sources, sources)

        nodes = distinct(sources)
        is_top_k = ranks < degree
        reverse_links = np.full((len(nodes), degree), -1, np.int32)
        reverse_links[np.searchsorted(nodes, sources[is_top_k]), ranks[is_top_k]] = (
            targets[is_top_k]
        )
        candidates = -np.sort(-np.hstack([links[nodes], reverse_links]), axis=1)
        links[nodes] = candidates[:, : 2 * degree]
        needs_pruning = candidates[:, 2 * degree] >= 0
        links[nodes[needs_pruning]] = self._select(
            nodes[needs_pruning], candidates[needs_pruning], 2 * degree
        )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select the nearest candidates for each node, preferring diverse neighbours.

        A candidate is ranked last if an already selected one is clearly closer to it than the
        node is, or is almost the same vector. This preserves links out of dense clusters of near
        duplicates.
        """
        selected = np.full((len(nodes), count), -1, np.int32)
        for block in self._blocks(len(nodes)):
            block_candidates = candidates[block]
            distances = 1 - self._cosines(self.vectors[nodes[block]], block_candidates)
            order = np.argsort(
                np.where(block_candidates < 0, np.inf, distances), axis=1
            )[:, : 3 * count]
            block_candidates = np.take_along_axis(block_candidates, order, axis=1)
            thresholds = np.minimum(
                1 - np.take_along_axis(distances, order, axis=1) / 1.1, 0.95
            )
            candidate_vectors = self.vectors[block_candidates]
            occludes = (
                candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
                > thresholds[:, None, :]
            )
            is_occluded = block_candidates < 0
            for rank in range(block_candidates.shape[1] - 1):
                is_occluded[:, rank + 1 :] |= (
                    occludes[:, rank, rank + 1 :] & ~is_occluded[:, rank, None]
                )
            preferred = np.argsort(is_occluded, axis=1, kind="stable")[:, :count]
            selected[block, : preferred.shape[1]] = np.take_along_axis(
                block_candidates, preferred, axis=1
            )
        return selected
