"""Approximate nearest neighbour search by Euclidean distance, using one pruned graph per shard.

1. Vectors are hash-partitioned by id into bounded-size shards, which also spreads out duplicates.
2. Each shard's graph is built by one task, and identical vectors share a node. The index is a
   table with one row per shard, so it can be persisted and reused.
3. Queries are broadcast to every shard in bounded-size blocks; the index is never shuffled.
   Each shard doubles its beam width until a sample of the block reaches the target recall against
   brute force, then rescores the candidates in double precision.
4. Spark keeps the top results for each query, first within tasks and then across them.

Cost scales with queries times shards. ``measure_recall`` checks a full result against brute force.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    expr,
    forall,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from hazecast.llm.batches import groups
from hazecast.llm.pruned_graph import PrunedGraph
from hazecast.llm.tables import stored
from hazecast.llm.text import concat_ranges, run_start_mask
from hazecast.operators.batches import as_matrix
from hazecast.operators.dedupe import top_n_per_key
from hazecast.operators.hot_keys import MAX_PIECES, look_up
from hazecast.scratch import materialize_result

INDEX_SCHEMA = "length int, shard long, content binary"

_MAX_DISTANCE_CELLS = 2**21
_SEARCH_RESULT_SCHEMA = (
    "query_id long, vec_id long, score double, audited_recall double"
)


@dataclass(frozen=True)
class IndexSettings:
    """Build settings. Each vector gets up to ``degree`` edges from a search of width ``beam``.

    ``relaxation`` is the pruning factor that allows longer edges to be retained. ``shard_bytes``
    is the approximate size limit for a shard's vectors and edges.
    """

    degree: int = 32
    beam: int = 48
    relaxation: float = 1.2
    shard_bytes: int = 2**25
    min_shards: int = 6

    def __post_init__(self):
        if min(self.degree - 1, self.beam, self.relaxation, self.min_shards) < 1:
            raise ValueError(
                "need a degree above 1, a relaxation of 1 or more, a beam and a shard"
            )


@dataclass(frozen=True)
class SearchSettings:
    """Search settings. Each shard must reach ``target_recall`` at ``count`` on ``audit_queries``
    queries per block. ``beam`` is the initial width; ``block_bytes`` is the target block size.
    """

    count: int = 10
    beam: int = 64
    target_recall: float = 0.95
    audit_queries: int = 48
    block_bytes: int = 2**23

    def __post_init__(self):
        if (
            min(self.count, self.beam, self.audit_queries) < 1
            or not 0 <= self.target_recall <= 1
        ):
            raise ValueError(
                "need a count, a beam, audit queries and a recall from 0 to 1"
            )


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Build a materialized index from ``vec_id`` and ``embedding``; it can be written anywhere.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero, or contain a
    null or non-finite value. Each vector length is sharded separately. Duplicate ids keep the
    greatest vector. Other columns are ignored, and empty input produces an empty index.
    """
    shard_keys = ["length", "shard"]

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, shard_keys):
            rows = rows.filter(run_start_mask(np.asarray(rows["id"])))
            shard = Shard.build(
                np.asarray(rows["id"]), as_matrix(rows["vector"]), settings
            )
            yield rows.select(shard_keys)[:1].append_column(
                "content", pa.array([shard.to_bytes()])
            )

    vectors_df = _filter_valid_vectors(embeddings).withColumn("length", size("vector"))
    estimated_shards = (
        F.count("*")
        * (8 * col("length") + 4 * settings.degree + 20)
        / settings.shard_bytes
    )
    n_shards = greatest(ceil(estimated_shards), lit(settings.min_shards)).alias(
        "shards"
    )
    shard_counts_df = stored(vectors_df.groupBy("length").agg(n_shards), "lengths")
    n_partitions = min(shard_counts_df.agg(F.sum("shards")).first()[0] or 1, MAX_PIECES)
    partitioned_df = (
        look_up(vectors_df, shard_counts_df, ["length"])
        .withColumn("shard", pmod(xxhash64("id"), "shards"))
        .repartitionById(n_partitions, (col("shard") + col("length")).cast("int"))
        .sortWithinPartitions(*shard_keys, "id", desc("vector"))
    )
    return stored(partitioned_df.mapInArrow(build_shards, INDEX_SCHEMA), "index")


def find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find the nearest indexed vectors for each ``vec_id`` and ``embedding`` in ``queries``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id``, the exact distance ``score``, and the
    ``audited_recall`` of the source shard. Ties go to the smaller id. A query is compared only with
    vectors of the same length, excluding its own id, and returns them all if there are too few.
    Queries are filtered as in ``build_index``. Empty queries or an empty index produce no rows.
    """
    return _search_all_shards(index, queries, settings, Shard.audited_beam)


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    results: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Compute the per-query recall of ``results``, which must come from the same index.

    A search audits recall only on the sample used to tune its beam width. This function compares
    every query with every indexed vector, so it validates the full result. For each ``query_id`` it
    returns the true neighbour count ``n_true``, the distance ``radius`` to the farthest of them,
    ``n_found`` and ``recall``. Ties at that distance count as found, and duplicate rows count once.
    Queries with no results have recall 0; invalid queries and those with no candidates are omitted.
    """
    exact_df = _search_all_shards(index, queries, settings, lambda *_: (None, 1.0))
    ground_truth_df = exact_df.groupBy("query_id").agg(
        expr("count(*) n_true"), expr("max(score) radius")
    )
    distinct_results_df = results.select("query_id", "vec_id", "score").distinct()
    counts_df = (
        ground_truth_df.join(distinct_results_df, "query_id", "left")
        .groupBy(ground_truth_df.columns)
        .agg(expr("least(count_if(score <= radius), n_true) AS n_found"))
    )
    return counts_df.selectExpr("*", "n_found / n_true AS recall")


def _search_all_shards(
    index: DataFrame,
    queries: DataFrame,
    settings: SearchSettings,
    choose_beam: Callable,
) -> DataFrame:
    """Return top results across shards. ``choose_beam`` is called like ``Shard.audited_beam``."""
    search_shards = partial(_search_shards, settings=settings, choose_beam=choose_beam)
    unique_queries_df = (
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )

    def search_block(block_df: DataFrame) -> DataFrame:
        packed_df = block_df.groupBy(size("vector").alias("length")).agg(
            sort_array(collect_list(struct("id", "vector"))).alias("queries")
        )
        shard_queries_df = index.join(broadcast(packed_df), "length").select(
            "content", "queries"
        )
        candidates_df = shard_queries_df.mapInArrow(
            search_shards, _SEARCH_RESULT_SCHEMA
        )
        ranked_df = top_n_per_key(
            candidates_df, ["query_id"], "score, vec_id", settings.count, "rank"
        )
        return stored(ranked_df, "nearest")

    def build_result() -> DataFrame:
        blocks = _blocks(stored(unique_queries_df, "queries"), settings.block_bytes)
        neighbours_df = reduce(DataFrame.union, map(search_block, blocks))
        return neighbours_df.select(
            "query_id", "rank", "vec_id", "score", "audited_recall"
        )

    return materialize_result(index.sparkSession, "neighbours", build_result)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    df = embeddings.selectExpr("CAST(vec_id AS BIGINT) AS id", "embedding AS vector")
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.where(df.id.isNotNull() & is_finite & exists("vector", lambda x: x != 0))


def _blocks(queries: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the queries into blocks, choosing the block count from their sizes."""
    query_sizes_df = queries.select(
        "id", (8 * size("vector").cast("long") + 32).alias("bytes")
    )
    total_bytes, max_bytes = (
        value or 0
        for value in query_sizes_df.agg(F.sum("bytes"), F.max("bytes")).first()
    )
    n_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    while True:
        block_id = pmod(xxhash64(lit(n_blocks), "id"), lit(n_blocks))
        block_sizes_df = query_sizes_df.groupBy(block_id).agg(
            F.sum("bytes").alias("bytes")
        )
        if (
            n_blocks == 1
            or block_sizes_df.where(
                block_sizes_df.bytes > 2 * max(block_bytes, max_bytes)
            ).isEmpty()
        ):
            return [queries.where(block_id == i) for i in range(n_blocks)]
        n_blocks *= 2


@dataclass(frozen=True)
class Shard:
    """Distinct ``vectors`` and their graph. Node ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vectors: np.ndarray
    graph: PrunedGraph

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, settings: IndexSettings
    ) -> "Shard":
        """Build a shard from vectors whose ``ids`` are sorted in ascending order."""
        vector_bytes = (
            (vectors + 0.0).view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
        )
        _, first_indices, nodes, id_counts = np.unique(vector_bytes, True, True, True)
        unique_vectors = vectors[first_indices]
        bounds = np.r_[0, id_counts.cumsum()]
        points = _normalise_vectors(unique_vectors, unique_vectors)
        graph = PrunedGraph.build(
            points, settings.degree, settings.beam, settings.relaxation
        )
        return cls(ids[np.argsort(nodes, kind="stable")], bounds, unique_vectors, graph)

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard written by :meth:`to_bytes`."""
        ids, bounds, vectors, edges, entry = np.load(BytesIO(content)).values()
        graph = PrunedGraph(_normalise_vectors(vectors, vectors), edges, int(entry))
        return cls(ids, bounds, vectors, graph)

    def to_bytes(self) -> bytes:
        """Serialize the shard as a NumPy archive."""
        archive = BytesIO()
        np.savez(
            archive,
            self.ids,
            self.bounds,
            self.vectors,
            self.graph.edges,
            self.graph.entry,
        )
        return archive.getvalue()

    @property
    def nodes(self) -> np.ndarray:
        """The node index for each entry in ``ids``."""
        return np.arange(len(self.vectors)).repeat(np.diff(self.bounds))

    def without(self, ids: np.ndarray, relaxation: float) -> "Shard | None":
        """Return the shard without ``ids``, or None if empty. Nodes with no ids left are dropped."""
        keep_mask = ~np.isin(self.ids, ids)
        if not keep_mask.any():
            return None
        id_counts = np.bincount(self.nodes[keep_mask], minlength=len(self.vectors))
        graph = self.graph.without(id_counts == 0, relaxation)
        bounds = id_counts[id_counts > 0].cumsum()
        vectors = self.vectors[id_counts > 0]
        graph = replace(graph, points=_normalise_vectors(vectors, vectors))
        return Shard(self.ids[keep_mask], np.r_[0, bounds], vectors, graph)

    def audited_beam(
        self, queries: np.ndarray, settings: SearchSettings
    ) -> tuple[int, float]:
        """Double the beam width until a sample meets the target recall; return width and recall."""
        sample = np.random.default_rng(0).permutation(queries)[: settings.audit_queries]
        k, beam = min(settings.count + 1, len(self.vectors)), settings.beam
        exact_distances = (
            _euclidean_distances(self.vectors, query) for query in sample
        )
        kth_distances = np.array(
            [np.partition(row, k - 1)[k - 1] for row in exact_distances]
        )
        while True:
            beam = max(beam, k)
            distances = np.vstack(
                [chunk for _, _, chunk in self._measured(sample, beam)]
            )
            recall = (
                np.minimum((distances <= kth_distances[:, None]).sum(axis=1), k).mean()
                / k
            )
            if recall >= settings.target_recall:
                return beam, float(recall)
            beam *= 2

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, beam: int | None, k: int
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield each query's ``k`` nearest neighbours, using brute force if ``beam`` is None.

        Ties go to smaller ids and the query's own id is excluded, so it is enough to consider the
        ``k + 1`` smallest ids of each of the ``k + 1`` nearest nodes.
        """
        for rows, nodes, distances in self._measured(queries, beam):
            top_indices = np.lexsort((self.ids[self.bounds[nodes]], distances))[
                :, : k + 1
            ]
            nodes, scores = (
                np.take_along_axis(a, top_indices, 1).ravel()
                for a in (nodes, distances)
            )
            id_counts = np.minimum(self.bounds[nodes + 1] - self.bounds[nodes], k + 1)
            pair_query_ids = (
                query_ids[rows].repeat(top_indices.shape[1]).repeat(id_counts)
            )
            ids = self.ids[concat_ranges(self.bounds[nodes], id_counts)]
            scores = scores.repeat(id_counts)

            order = np.lexsort((ids, scores, pair_query_ids))
            order = order[ids[order] != pair_query_ids[order]]
            ranks = np.arange(len(order)) - np.searchsorted(
                pair_query_ids[order], pair_query_ids[order]
            )
            order = order[ranks < k]
            yield {
                "query_id": pair_query_ids[order],
                "vec_id": ids[order],
                "score": scores[order],
            }

    def _measured(
        self, queries: np.ndarray, beam: int | None
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice, candidate nodes and exact distances for each chunk of queries."""
        points = _normalise_vectors(queries, self.vectors)
        n_nodes = len(self.vectors)
        chunk_size = max(
            _MAX_DISTANCE_CELLS // (min(beam or n_nodes, n_nodes) * queries.shape[1]), 1
        )
        for rows in (
            slice(start, start + chunk_size)
            for start in range(0, len(queries), chunk_size)
        ):
            if beam is None:
                nodes = np.tile(np.arange(n_nodes), (len(points[rows]), 1))
            else:
                nodes = self.graph.search(points[rows], beam)
            yield rows, nodes, _euclidean_distances(
                self.vectors[nodes], queries[rows, None]
            )


def _search_shards(
    meetings: Iterable[pa.RecordBatch], settings: SearchSettings, choose_beam: Callable
) -> Iterator[pa.RecordBatch]:
    for content, query_block in (
        row for batch in meetings for row in zip(*batch.columns)
    ):
        shard = Shard.from_bytes(content.as_py())
        ids, vectors = query_block.values.flatten()
        queries = as_matrix(vectors)
        beam, recall = choose_beam(shard, queries, settings)
        for neighbours in shard.nearest(np.asarray(ids), queries, beam, settings.count):
            yield pa.record_batch(
                {
                    **neighbours,
                    "audited_recall": np.full(len(neighbours["score"]), recall),
                }
            )


def _normalise_vectors(vectors: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Centre and uniformly scale vectors so that float32 can resolve the ``reference`` vectors."""
    low = reference.min(axis=0) / 2
    high = reference.max(axis=0) / 2
    centre = np.median(reference[:: len(reference) // 64 + 1] / 2, axis=0)
    with np.errstate(over="ignore"):
        scaled = np.ldexp(vectors / 2 - centre, 16 - np.frexp((high - low).max())[1])
    return scaled.clip(-(2.0**40), 2.0**40).astype(np.float32)


def _euclidean_distances(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute float64 Euclidean distances, handling overflow and underflow of the squares."""
    with np.errstate(over="ignore"):
        diffs = vectors - queries
        distances = np.sqrt(np.square(diffs).sum(axis=-1))
        is_extreme = (distances < 1e-140) | (distances > 1e140)
        distances[is_extreme] = np.hypot.reduce(diffs[is_extreme], axis=-1, initial=0.0)
    return distances
