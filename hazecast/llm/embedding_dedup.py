"""Near-duplicate embedding detection using one HNSW graph per shard.

1. Identical vectors are deduplicated, then hash-partitioned into shards of bounded size.
2. A task builds each shard's graph and finds its clusters: the vectors linked within the shard.
3. Every shard queries every other. The beam width doubles until recall, measured against brute
   force, reaches the target.
4. Each hit makes its two clusters a candidate pair, and all their cosines are verified in double
   precision. Dense groups of near duplicates are thus counted in full, whatever the beam width.
5. Tasks emit link counts and a spanning forest, never pairs, and Spark merges the components.

Cost scales with vectors times shards. Shard pairs are compared in batches to bound disk usage.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from io import BytesIO
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from hazecast.llm.batches import groups
from hazecast.llm.components import (
    LINK_SUMMARY_SCHEMA,
    find_local_roots,
    merge_link_summaries,
)
from hazecast.llm.hnsw import Graph
from hazecast.llm.tables import stored
from hazecast.llm.text import distinct
from hazecast.scratch import materialize_result

# Searches run in single precision, so they accept candidates slightly below the threshold.
_ROUNDING_TOLERANCE = 1e-4
_MAX_MATRIX_CELLS = 2**20
_RING_STEPS_PER_BATCH = 4
_MAX_PARTITIONS = 2**17


@dataclass(frozen=True)
class EmbeddingSettings:
    """Settings for near-duplicate embedding detection.

    Each search direction must reach ``target_recall`` on ``audit_queries`` real queries and as
    many synthetic ones at exactly ``threshold``. A link is lost only if both directions miss it.

    A shard's vectors and links take about ``shard_bytes`` at most; a task holds two shards.
    """

    threshold: float = 0.95
    target_recall: float = 0.98
    audit_queries: int = 256
    degree: int = 16
    beam: int = 32
    shard_bytes: int = 2**25
    min_shards: int = 3

    def __post_init__(self):
        if (
            not 0 < self.threshold < 1
            or self.degree < 2
            or min(self.beam, self.min_shards) < 1
        ):
            raise ValueError(
                "need a threshold in (0, 1), a degree above 1, a beam and a shard"
            )


def find_embedding_duplicates(
    embeddings: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Link the rows whose ``embedding`` values have a cosine similarity of at least the threshold.

    Returns one row per ``vec_id`` with ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it is that
    id). Vectors that are null, empty or zero, or contain a null or non-finite value, are never
    linked, nor are vectors of different lengths. Rows with a null id are dropped, and duplicate
    ids resolve to the greatest vector. Empty input returns no rows.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vector = when(is_finite & exists(vector, lambda value: value != 0), vector)
    df = embeddings.select(col("vec_id").cast("long"), valid_vector.alias("vector"))
    df = (
        df.where("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    digest = struct(
        xxhash64("vector").alias("a"), xxhash64(lit(1), "vector").alias("b")
    )

    def build_result() -> DataFrame:
        vectors_df = stored(df.withColumn("digest", digest), "vectors")
        unique_df = vectors_df.where("vector IS NOT NULL").groupBy("digest")
        unique_df = unique_df.agg(F.min("vec_id"), count("*"), first("vector"))
        unique_df = stored(unique_df.toDF("digest", "id", "copies", "vector"), "points")
        components_df = merge_link_summaries(
            _compute_link_summaries(unique_df, settings)
        )
        assignments_df = unique_df.drop("vector").join(components_df, "id", "left")
        component_id = coalesce("component", "id", "vec_id")
        n_links = coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1
        return vectors_df.join(assignments_df, "digest", "left").select(
            "vec_id",
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )

    return materialize_result(
        embeddings.sparkSession, "embedding-duplicates", build_result
    )


@dataclass(frozen=True)
class Shard:
    """Distinct vectors and their graph. ``clusters`` maps each node to its cluster's first node."""

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    clusters: np.ndarray
    graph: Graph

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        copies: np.ndarray,
        vectors: np.ndarray,
        settings: EmbeddingSettings,
    ) -> "Shard":
        """Index the vectors, then query the graph with each of them to find the clusters."""
        # Scaling by a power of two preserves cosines and keeps the squares from overflowing.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        graph = Graph.build(_l2_normalize(vectors), settings.degree, settings.beam)
        neighbours = graph.layers[0]
        sources, ranks = np.nonzero(
            graph.link_cosines() >= settings.threshold - _ROUNDING_TOLERANCE
        )
        initial = cls(
            ids,
            copies,
            vectors,
            find_local_roots(len(ids), sources, neighbours[sources, ranks]),
            graph,
        )
        roots = find_local_roots(
            len(ids), *np.divmod(initial.nominations(initial, settings), 2**32)
        )
        return cls(ids, copies, vectors, roots[initial.clusters], graph)

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard written by :meth:`to_bytes`."""
        ids, copies, vectors, clusters, *layers = np.load(BytesIO(content)).values()
        return cls(
            ids, copies, vectors, clusters, Graph(_l2_normalize(vectors), layers)
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard as a NumPy archive."""
        archive = BytesIO()
        np.savez(
            archive,
            self.ids,
            self.copies,
            self.vectors,
            self.clusters,
            *self.graph.layers
        )
        return archive.getvalue()

    def nominations(
        self, query_shard: "Shard", settings: EmbeddingSettings
    ) -> np.ndarray:
        """Return candidate cluster pairs, each packed into one integer.

        The high 32 bits hold a cluster of ``query_shard``, the low 32 bits its match in this shard.
        """
        beam = self.audited_beam(query_shard.graph.vectors, settings)
        return self._hits(
            query_shard.graph.vectors, query_shard.clusters, beam, settings.threshold
        )

    def audited_beam(self, queries: np.ndarray, settings: EmbeddingSettings) -> int:
        """Return the beam width, doubled until it reaches the target recall against brute force.

        Real links are rare, so the sample also includes synthetic queries whose similarity to a
        vector of this shard equals the threshold.
        """
        rng = np.random.default_rng(len(queries))
        real_queries = queries[rng.permutation(len(queries))[: settings.audit_queries]]
        anchors = self.graph.vectors[
            rng.permutation(len(self.ids))[: settings.audit_queries]
        ]
        orthogonal = rng.standard_normal(anchors.shape)
        orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6
        )
        synthetic_queries = (
            settings.threshold * anchors
            + math.sqrt(1 - settings.threshold**2) * orthogonal
        )
        sample = np.vstack([real_queries, _l2_normalize(synthetic_queries)])

        query_ids = np.arange(len(sample))
        beam = settings.beam
        n_exact_hits = len(
            self._hits(sample, query_ids, len(self.ids), settings.threshold)
        )
        min_hits = min(settings.target_recall, 1) * n_exact_hits
        while len(self._hits(sample, query_ids, beam, settings.threshold)) < min_hits:
            beam *= 2
        return beam

    def _hits(
        self, queries: np.ndarray, labels: np.ndarray, beam: int, threshold: float
    ) -> np.ndarray:
        """Return the distinct (query label, matched cluster) pairs, each packed into one integer.

        Uses a full scan if the beam is as wide as the shard. A query whose beam holds only
        matches also falls back to a full scan, since it may have more matches than fit.
        """
        hits = [np.zeros(0, np.int64)]
        block_size = max(_MAX_MATRIX_CELLS // min(beam, len(self.ids)), 1)
        for start in range(0, len(queries), block_size):
            block = queries[start : start + block_size]
            block_labels = labels[start : start + block_size]
            if beam >= len(self.ids):
                query_idx, node_idx = np.nonzero(
                    block @ self.graph.vectors.T >= threshold - _ROUNDING_TOLERANCE
                )
            else:
                nodes, cosines = self.graph.search(block, beam)
                is_match = cosines >= threshold - _ROUNDING_TOLERANCE
                query_idx = np.nonzero(is_match)[0]
                node_idx = nodes[is_match]
                is_saturated = is_match[:, -1]
                hits.append(
                    self._hits(
                        block[is_saturated],
                        block_labels[is_saturated],
                        len(self.ids),
                        threshold,
                    )
                )
            hits.append(
                distinct(block_labels[query_idx] << 32 | self.clusters[node_idx])
            )
        return distinct(np.concatenate(hits))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _compute_link_summaries(df: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    df = df.withColumn("length", size("vector"))
    required_shards = (
        count("*")
        * (8 * col("length") + 8 * settings.degree + 24)
        / settings.shard_bytes
    )
    n_shards = greatest(ceil(required_shards), lit(settings.min_shards)).alias("shards")
    shard_counts_df = stored(df.groupBy("length").agg(n_shards), "lengths")
    max_shards, total_shards = (
        value or 1
        for value in shard_counts_df.agg(F.max("shards"), F.sum("shards")).first()
    )
    graphs_df = stored(
        _build_shard_graphs(df.join(shard_counts_df, "length"), total_shards, settings),
        "graphs",
    )

    steps = range(max_shards // 2 + 1)
    step_batches = [
        steps[start : start + _RING_STEPS_PER_BATCH]
        for start in steps[::_RING_STEPS_PER_BATCH]
    ]
    summaries = [
        stored(_compare_shard_pairs(graphs_df, batch, total_shards, settings), "links")
        for batch in step_batches
    ]
    return reduce(DataFrame.union, summaries)


def _build_shard_graphs(
    df: DataFrame, n_shards: int, settings: EmbeddingSettings
) -> DataFrame:
    """Return one row per shard, with the serialized shard in ``content``."""
    keys = ["length", "shards", "shard"]

    def build_graphs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, keys):
            vectors = np.asarray(rows["vector"].flatten()).reshape(len(rows), -1)
            ids = np.asarray(rows["id"])
            copies = np.asarray(rows["copies"])
            content = pa.array([Shard.build(ids, copies, vectors, settings).to_bytes()])
            yield rows.select(keys)[:1].append_column("content", content)

    sharded_df = df.withColumn("shard", pmod("digest.a", "shards"))
    sharded_df = sharded_df.repartitionById(
        min(n_shards, _MAX_PARTITIONS),
        (sharded_df.shard + sharded_df["length"]).cast("int"),
    )
    schema = "length int, shards long, shard long, content binary"
    return sharded_df.sortWithinPartitions(*keys, "digest.b").mapInArrow(
        build_graphs, schema
    )


def _compare_shard_pairs(
    graphs_df: DataFrame, steps: range, n_shards: int, settings: EmbeddingSettings
) -> DataFrame:
    """Return link summaries for the shard pairs whose offset on the ring is in ``steps``."""
    keys = ["length", "step", "host"]

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, keys):
            if len(rows) == 2 or rows["step"][0].as_py() == 0:
                yield _verify_candidates(
                    [Shard.from_bytes(content.as_py()) for content in rows["content"]],
                    settings,
                )

    df = graphs_df.withColumn("step", explode(lit(list(steps))))
    hosts = array_distinct(array("shard", pmod(df.shard - df.step, df.shards)))
    df = df.withColumn("host", explode(hosts))
    # Opposite shards of an even-sized ring have the same offset both ways; compare them only once.
    df = df.where("2 * step < shards OR (2 * step = shards AND host < step)")
    partition_id = (df.host + df["length"]) * len(steps) + df.step
    df = df.repartitionById(
        min(n_shards * len(steps), _MAX_PARTITIONS), partition_id.cast("int")
    )
    return df.sortWithinPartitions(*keys, "shard").mapInArrow(
        search_shards, LINK_SUMMARY_SCHEMA
    )


def _verify_candidates(
    shards: list[Shard], settings: EmbeddingSettings
) -> pa.RecordBatch:
    """Verify candidate pairs within one shard or between two, and return their link summary."""
    ids, copies, vectors = (
        np.concatenate([getattr(shard, name) for shard in shards])
        for name in ("ids", "copies", "vectors")
    )
    norms = np.linalg.norm(vectors, axis=1)
    link_counts = np.zeros(len(ids), np.int64)
    spanning_edges = [np.zeros((2, 0), np.int64)]
    for left, right in _iter_candidate_blocks(shards, settings):
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        is_linked = (cosines >= settings.threshold) & (left[:, None] < right)
        link_counts[left] += is_linked @ copies[right]
        link_counts[right] += copies[left] @ is_linked
        nodes, (left_idx, right_idx) = np.r_[left, right], np.nonzero(is_linked)
        spanning_edges.append(
            [
                nodes,
                nodes[find_local_roots(len(nodes), left_idx, right_idx + len(left))],
            ]
        )

    order = np.argsort(ids)
    ranks = np.argsort(order)
    roots = ids[order][find_local_roots(len(ids), *ranks[np.hstack(spanning_edges)])][
        ranks
    ]
    return pa.record_batch({"id": ids, "n_links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _iter_candidate_blocks(
    shards: list[Shard], settings: EmbeddingSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of bounded-size node blocks to compare.

    With two shards, the second shard's node indices are offset by the size of the first.
    """
    left_shard, right_shard = shards[0], shards[-1]
    if left_shard is right_shard:
        clusters = left_shard.clusters
        left_clusters = right_clusters = np.flatnonzero(np.bincount(clusters) > 1)
    else:
        clusters = np.r_[
            left_shard.clusters, right_shard.clusters + len(left_shard.ids)
        ]
        query_clusters, matched_clusters = np.divmod(
            left_shard.nominations(right_shard, settings), 2**32
        )
        pairs = distinct(
            np.r_[
                right_shard.nominations(left_shard, settings),
                matched_clusters << 32 | query_clusters,
            ]
        )
        left_clusters = pairs >> 32
        right_clusters = pairs % 2**32 + len(left_shard.ids)

    order = np.argsort(clusters, kind="stable")
    offsets = np.searchsorted(clusters[order], np.arange(len(clusters) + 1))
    block_size = math.isqrt(_MAX_MATRIX_CELLS)

    def split_cluster(cluster: int) -> list[np.ndarray]:
        members = order[offsets[cluster] : offsets[cluster + 1]]
        return [
            members[start : start + block_size]
            for start in range(0, len(members), block_size)
        ]

    for left, right in zip(left_clusters, right_clusters):
        yield from product(split_cluster(left), split_cluster(right))
