"""Directed nearest-neighbour graph for one shard, with batched construction and search.

Implements the Vamana graph (Subramanya et al., 2019), with points inserted in batches of increasing
size (Manohar et al., 2024). A greedy search finds candidate neighbours for each new point. Robust
pruning repeatedly selects the nearest candidate and drops those much closer to it than to the point.
"""

from dataclasses import dataclass

import numpy as np

from hazecast.llm.text import concat_ranges

NO_NODE = -1

# Each beam entry is packed into one int64 so that a plain sort orders by distance. From high to low
# bits: the squared distance, the node id, and a flag set once the node has been expanded.
_EMPTY_ENTRY = np.iinfo(np.int64).max
_NODE_MASK = 2**31 - 1

_EXPANSIONS_PER_STEP = 4
_BRIDGES_PER_EDGE = 4
_BATCH_POINTS = 256
_BATCH_CELLS = 2**22


@dataclass(frozen=True)
class PrunedGraph:
    """Graph of distinct float32 ``points``, with out-``edges`` and a search ``entry`` node."""

    points: np.ndarray
    edges: np.ndarray
    entry: int

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam: int, relaxation: float
    ) -> "PrunedGraph":
        """Build a graph with at most ``degree`` pruned edges per point, plus one to the next point.

        The extra edges form a ring, so a wide enough beam can reach every point.
        """
        n_points = len(points)
        entry = _find_medoid(points)
        # Extra slots hold reverse edges, so a node is only pruned again once they overflow.
        graph = cls(
            points, np.full((n_points, degree * 3 // 2), NO_NODE, np.int32), entry
        )
        insert_order = np.random.default_rng(n_points).permutation(
            np.delete(np.arange(n_points), entry)
        )
        n_inserted = 0
        while n_inserted < len(insert_order):
            new_nodes = insert_order[
                n_inserted : n_inserted + min(n_inserted // 4 + 1, _BATCH_POINTS)
            ]
            neighbours = graph.prune(
                new_nodes, graph._proposals(new_nodes, beam), degree, relaxation
            )
            graph.edges[new_nodes, :degree] = neighbours
            graph._link_back(new_nodes, neighbours, relaxation)
            n_inserted += len(new_nodes)

        edges = graph.edges[:, :degree]
        overflow_nodes = np.flatnonzero(
            (graph.edges[:, degree:] != NO_NODE).any(axis=1)
        )
        edges[overflow_nodes] = graph.prune(
            overflow_nodes, graph.edges[overflow_nodes], degree, relaxation
        )
        return cls(points, _add_ring_edges(edges), entry)

    def without(self, delete_mask: np.ndarray, relaxation: float) -> "PrunedGraph":
        """Return the graph without the masked points, preserving order. At least one must remain.

        A point that loses a neighbour is pruned again over its remaining neighbours and those of
        the deleted node (Singh et al., 2021), which reconnects the paths through that node.
        """
        edges = self.edges[:, :-1]
        is_deleted = np.r_[delete_mask, False]
        repaired_edges = edges.copy()
        degree = edges.shape[1]
        affected = np.flatnonzero(is_deleted[edges].any(axis=1) & ~delete_mask)
        batch_size = max(_BATCH_CELLS // (degree**2 * self.points.shape[1]), 1)
        for nodes in (
            affected[start : start + batch_size]
            for start in range(0, len(affected), batch_size)
        ):
            two_hop = np.where(
                is_deleted[edges[nodes], None], edges[edges[nodes]], NO_NODE
            )
            candidates = np.sort(
                np.hstack([edges[nodes], two_hop.reshape(len(nodes), -1)]), axis=1
            )
            is_valid = np.diff(candidates, axis=1, prepend=NO_NODE) != 0
            is_valid &= ~is_deleted[candidates] & (candidates != nodes[:, None])
            queries = self.points[nodes.repeat(is_valid.sum(axis=1))]
            entries = np.full(candidates.shape, _EMPTY_ENTRY)
            entries[is_valid] = self._entries(queries, candidates[is_valid])
            nearest = _decode_node_ids(
                np.sort(entries, axis=1)[:, : _BRIDGES_PER_EDGE * degree]
            )
            repaired_edges[nodes] = self.prune(nodes, nearest, degree, relaxation)
        points = self.points[~delete_mask]
        new_ids = np.r_[np.cumsum(~delete_mask) - 1, NO_NODE]
        return PrunedGraph(
            points,
            _add_ring_edges(new_ids[repaired_edges[~delete_mask]]),
            _find_medoid(points),
        )

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to ``beam`` nodes per query, nearest first and padded with ``NO_NODE``."""
        return np.vstack(
            [self._walk(batch, beam)[0] for batch in self._in_batches(queries)]
        )

    def prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, relaxation: float
    ) -> np.ndarray:
        """Select up to ``degree`` neighbours for each node from its row of ``candidates``.

        A candidate is dropped if ``relaxation`` times its distance to a selected neighbour is at
        most its distance to the node. Values above 1 keep some long edges, which shorten searches.
        """
        neighbours = np.full((len(nodes), degree), NO_NODE, np.int32)
        n_candidates = candidates.shape[1]
        batch_size = max(
            _BATCH_CELLS
            // 4
            // (n_candidates * max(n_candidates, self.points.shape[1])),
            1,
        )
        for start in range(0, len(nodes), batch_size):
            batch = candidates[start : start + batch_size]
            selected = neighbours[start : start + batch_size]
            diffs = (
                self.points[batch]
                - self.points[nodes[start : start + batch_size], None]
            )
            sq_dists = _squares(diffs)
            dot_products = diffs @ diffs.transpose(0, 2, 1)
            remaining = np.where(batch == NO_NODE, np.inf, sq_dists)
            rows = np.arange(len(batch))
            for slot in range(degree):
                best = remaining.argmin(axis=1)
                selected[:, slot] = np.where(
                    remaining[rows, best] < np.inf, batch[rows, best], NO_NODE
                )
                sq_dists_to_best = (
                    sq_dists + sq_dists[rows, best, None] - 2 * dot_products[rows, best]
                )
                remaining[relaxation**2 * sq_dists_to_best <= sq_dists] = np.inf
                remaining[rows, best] = np.inf
        return neighbours

    def _in_batches(self, queries: np.ndarray) -> list[np.ndarray]:
        cells_per_query = (
            _EXPANSIONS_PER_STEP * self.edges.shape[1] * self.points.shape[1]
        )
        batch_size = min(
            max(_BATCH_CELLS // max(cells_per_query, len(self.points) // 4), 1),
            _BATCH_POINTS,
        )
        return [
            queries[start : start + batch_size]
            for start in range(0, len(queries), batch_size)
        ]

    def _walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, expanding the nearest nodes until every node in the beam is expanded.

        Returns each query's final beam and all the nodes it expanded.
        """
        beams = np.full((len(queries), min(beam, len(self.points))), _EMPTY_ENTRY)
        beams[:, 0] = self._entries(queries, np.full(len(queries), self.entry))
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, [self.entry, NO_NODE]] = True
        expanded_by_step = []
        while len(active := np.flatnonzero((beams & 1 == 0).any(axis=1))):
            active_beams = beams[active]
            rank = np.cumsum(active_beams & 1 == 0, axis=1)
            row, col = np.nonzero(
                (active_beams & 1 == 0) & (rank <= _EXPANSIONS_PER_STEP)
            )
            active_beams[row, col] |= 1
            expanded_by_step.append(
                np.full((len(queries), _EXPANSIONS_PER_STEP), NO_NODE, np.int32)
            )
            expanded_by_step[-1][active[row], rank[row, col] - 1] = (
                active_beams[row, col] >> 1 & _NODE_MASK
            )

            expanded = expanded_by_step[-1][active]
            neighbours = np.where(
                expanded[:, :, None] == NO_NODE, NO_NODE, self.edges[expanded]
            )
            neighbours = np.sort(neighbours.reshape(len(active), -1), axis=1)
            is_new = ~seen[active[:, None], neighbours]
            is_new[:, 1:] &= neighbours[:, 1:] != neighbours[:, :-1]
            query_indices = active.repeat(is_new.sum(axis=1))
            nodes = neighbours[is_new]
            seen[query_indices, nodes] = True
            new_entries = np.full(neighbours.shape, _EMPTY_ENTRY)
            new_entries[is_new] = self._entries(
                queries.take(query_indices, axis=0), nodes
            )
            beams[active] = np.sort(np.hstack([active_beams, new_entries]), axis=1)[
                :, : beams.shape[1]
            ]
        return _decode_node_ids(beams), np.hstack(expanded_by_step)

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        diffs = self.points.take(nodes, axis=0)
        diffs -= queries
        return (
            _squares(diffs).view(np.int32).astype(np.int64) << 32
            | nodes.astype(np.int64) << 1
        )

    def _proposals(self, nodes: np.ndarray, beam: int) -> np.ndarray:
        """Return candidate neighbours: the nodes expanded while searching for each of ``nodes``."""
        paths = [
            self._walk(batch, beam)[1] for batch in self._in_batches(self.points[nodes])
        ]
        counts = np.concatenate([(path != NO_NODE).sum(axis=1) for path in paths])
        return _to_padded_matrix(
            np.concatenate([path[path != NO_NODE] for path in paths]), counts
        )

    def _link_back(
        self, nodes: np.ndarray, neighbours: np.ndarray, relaxation: float
    ) -> None:
        """Add the reverse of each new edge, pruning nodes whose adjacency lists would overflow."""
        is_edge = neighbours != NO_NODE
        degree = neighbours.shape[1]
        order = np.argsort(neighbours[is_edge], kind="stable")
        sources = nodes.repeat(is_edge.sum(axis=1))[order]
        targets = neighbours[is_edge][order]
        unique_targets, counts = np.unique(targets, return_counts=True)
        out_degrees = (self.edges[unique_targets] != NO_NODE).sum(axis=1)
        has_capacity = out_degrees + counts <= self.edges.shape[1]
        fits = has_capacity.repeat(counts)
        self.edges[targets[fits], concat_ranges(out_degrees, counts)[fits]] = sources[
            fits
        ]

        overflow_nodes = unique_targets[~has_capacity]
        candidates = np.hstack(
            [
                self.edges[overflow_nodes],
                _to_padded_matrix(sources[~fits], counts[~has_capacity]),
            ]
        )
        self.edges[overflow_nodes] = NO_NODE
        self.edges[overflow_nodes, :degree] = self.prune(
            overflow_nodes, candidates, degree, relaxation
        )


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_ENTRY, NO_NODE, entries >> 1 & _NODE_MASK)


def _find_medoid(points: np.ndarray) -> int:
    return int(_squares(points - points.mean(axis=0)).argmin())


def _add_ring_edges(edges: np.ndarray) -> np.ndarray:
    return np.column_stack([edges, np.roll(np.arange(len(edges)), -1)]).astype(np.int32)


def _to_padded_matrix(nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Split ``nodes`` into matrix rows of lengths ``counts``, padded with ``NO_NODE``."""
    matrix = np.full((len(counts), counts.max(initial=0)), NO_NODE, np.int32)
    matrix[np.arange(matrix.shape[1]) < counts[:, None]] = nodes
    return matrix
