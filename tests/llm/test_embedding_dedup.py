"""Tests for embedding deduplication against the full cosine similarity matrix."""

import numpy as np
import pytest

from hazecast.llm.embedding_dedup import (
    EmbeddingSettings,
    Shard,
    find_embedding_duplicates,
)
from hazecast.llm.hnsw import Graph
from hazecast.session import create_local_df
from tests.llm.corpora import index_by_id, brute_force_components, with_clashing_columns


def table(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Singletons, pairs on both sides of the threshold, a cluster, exact duplicates and a chain."""
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((1500, 32))
    angles = 0.3 * np.arange(15)
    parts = [
        base_vectors,
        3 * base_vectors[:200] + rng.standard_normal((200, 32)),
        base_vectors[200] + 0.2 * rng.standard_normal((700, 32)),
        np.tile(base_vectors[201], (100, 1)),
        np.column_stack([np.cos(angles), np.sin(angles), np.zeros((15, 30))]),
    ]
    return rng.permutation(np.vstack(parts))


@pytest.mark.parametrize("shards", [3, 10])
def test_link_counts_and_components_match_brute_force(spark, vectors, shards):
    edges = np.argwhere(
        np.triu(normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95, 1)
    ).tolist()
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    results = index_by_id(
        find_embedding_duplicates(vectors_df, EmbeddingSettings(min_shards=shards))
    )
    actual = {
        vec_id: (row.n_links, row.component_id) for vec_id, row in results.items()
    }
    assert actual == brute_force_components(range(len(vectors)), edges)


def test_handles_invalid_and_extreme_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [-1.0, -1.0],
        [1.0, 1.0, 0.0],
        [2.0],
        [5.0],
    ]
    rows = [
        *enumerate(valid_vectors + invalid_vectors),
        (0, [1.0, 1.0]),
        (1, None),
        (None, [1.0, 1.0]),
    ]
    actual = sorted(map(tuple, find_embedding_duplicates(table(spark, rows)).collect()))
    expected_duplicates = [
        (0, 2, 0, True),
        (1, 2, 0, False),
        (2, 2, 0, False),
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    assert actual == sorted(
        expected_duplicates + [(n, 0, n, True) for n in (3, 4, *range(7, 19))]
    )


def test_hnsw_graph_finds_nearest_neighbours():
    rng = np.random.default_rng(1)
    points, queries = (
        normalize_vectors(rng.standard_normal((n, 16))).astype(np.float32)
        for n in (5000, 300)
    )
    graph = Graph.build(points, degree=8, beam=32)
    assert [len(layer) for layer in graph.layers] == [5000, 625, 78, 9]
    nodes, _ = graph.search(queries, beam=32)
    assert (nodes[:, 0] == (queries @ points.T).argmax(axis=1)).mean() >= 0.9


def test_beam_widens_until_target_recall_is_met():
    rng = np.random.default_rng(2)
    settings = EmbeddingSettings(degree=3, beam=2)
    points = rng.standard_normal((2000, 24))
    ids = np.arange(2000)
    shard = Shard.build(ids, np.ones_like(ids), points, settings)
    queries = normalize_vectors(
        points + 0.2 * rng.standard_normal(points.shape)
    ).astype(np.float32)
    beam = shard.audited_beam(queries, settings)
    initial_recall, tuned_recall = (
        (shard.graph.search(queries, n)[0][:, 0] == ids).mean() for n in (2, beam)
    )
    assert initial_recall < 0.9 < 0.96 < tuned_recall and beam < 2000


def test_similarity_threshold_is_inclusive(spark):
    # The second vector has norm 20, so its cosine similarity with the first is 19 / 20.
    rows = [
        (1, [1.0, 0, 0, 0, 0]),
        (2, [19.0, 6, 1, 1, 1]),
        (3, [19.0, -6.000001, -1, -1, -1]),
    ]
    results = index_by_id(find_embedding_duplicates(table(spark, rows)))
    assert [results[n].component_id for n in (1, 2, 3)] == [1, 1, 3]
