"""Tests for approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from hazecast.llm.neighbours import (
    IndexSettings,
    SearchSettings,
    build_index,
    measure_recall,
    find_nearest_neighbours,
)
from hazecast.llm.pruned_graph import NO_NODE, PrunedGraph
from hazecast.session import create_local_df
from tests.builders import INF, NAN
from tests.llm.corpora import with_clashing_columns


def table(spark, rows):
    records = [(n, None if vector is None else list(vector)) for n, vector in rows]
    vectors_df = create_local_df(spark, records, "vec_id long, embedding array<double>")
    return with_clashing_columns(vectors_df).selectExpr(
        "*", "1 AS vector", "2 AS length", "3 AS rank"
    )


def group_by_query(neighbours_df) -> dict[int, list[tuple[float, int]]]:
    results = {}
    for row in neighbours_df.orderBy("rank").collect():
        results.setdefault(row.query_id, []).append((row.score, row.vec_id))
        assert row.rank == len(results[row.query_id])
    return results


def brute_force_neighbours(
    vectors: np.ndarray, query_id: int, k: int = 10
) -> list[tuple[float, int]]:
    distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
    return sorted(
        (distance, n) for n, distance in enumerate(distances.tolist()) if n != query_id
    )[:k]


def test_pruning_matches_sequential_reference():
    points = np.random.default_rng(0).standard_normal((60, 3)).astype(np.float32)
    nodes = np.arange(20)
    candidates = np.tile(np.r_[20:60, NO_NODE], (20, 1))
    pruned_edges = PrunedGraph(points, np.zeros((60, 0)), 0).prune(
        nodes, candidates, 8, 1.2
    )
    for node, neighbours in zip(nodes, pruned_edges):
        expected = []
        for candidate in sorted(
            range(20, 60), key=lambda n: math.dist(points[n], points[node])
        ):
            distance = math.dist(points[candidate], points[node])
            if all(
                1.2 * math.dist(points[selected], points[candidate]) > distance
                for selected in expected
            ):
                expected.append(candidate)
        assert list(neighbours[neighbours != NO_NODE]) == expected[:8]
    assert (pruned_edges == NO_NODE).any()


def test_narrow_beam_search_navigates_between_clusters():
    rng = np.random.default_rng(1)
    centres = 20 * rng.standard_normal((12, 8))
    points = (centres.repeat(200, axis=0) + rng.standard_normal((2400, 8))).astype(
        np.float32
    )
    graph = PrunedGraph.build(points, degree=32, beam=48, relaxation=1.2)
    assert (
        graph.edges.shape == (2400, 33)
        and (graph.edges != np.arange(2400)[:, None]).all()
    )
    assert (graph.search(points, 16)[:, 0] == np.arange(2400)).mean() > 0.95


def test_meets_target_recall_when_initial_beam_is_too_narrow(spark):
    vectors = np.random.default_rng(2).standard_normal((4000, 48))
    vectors_df = table(spark, enumerate(vectors))
    index = build_index(vectors_df, IndexSettings(degree=8, beam=12, min_shards=2))
    neighbours_df = find_nearest_neighbours(
        index, vectors_df.where("vec_id % 20 = 0"), SearchSettings(beam=1)
    )
    results = group_by_query(neighbours_df)
    hits = [
        len(set(actual) & set(brute_force_neighbours(vectors, query_id)))
        for query_id, actual in results.items()
    ]
    assert len(hits) == 200 and np.mean(hits) >= 9.3
    assert neighbours_df.where("audited_recall < 0.95").isEmpty()


def test_duplicates_and_ties_resolve_to_smaller_id_across_shards_and_blocks(
    spark, tmp_path
):
    vectors = np.random.default_rng(3).integers(1, 4, (600, 4)).astype(float)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors))
    path = str(tmp_path / "index")
    build_index(
        vectors_df, IndexSettings(shard_bytes=20_000, min_shards=1)
    ).write.parquet(path)
    index = spark.read.parquet(path)
    neighbours_df = find_nearest_neighbours(
        index, vectors_df.where("vec_id < 60"), SearchSettings(block_bytes=1500)
    )
    assert index.count() == 6
    assert group_by_query(neighbours_df) == {
        query_id: brute_force_neighbours(vectors, query_id) for query_id in range(60)
    }


def test_maintains_recall_with_many_near_duplicates(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((1500, 16))
    vectors[::3] = vectors[0] + 1e-9 * rng.standard_normal((500, 16))
    vectors_df = table(spark, enumerate(vectors))
    index = build_index(vectors_df, IndexSettings(min_shards=2))
    results = group_by_query(
        find_nearest_neighbours(index, vectors_df.where("vec_id % 20 = 0"))
    )
    hits = [
        len(set(actual) & set(brute_force_neighbours(vectors, query_id)))
        for query_id, actual in results.items()
    ]
    assert np.mean(hits) >= 9.3


def test_skips_invalid_vectors_and_handles_extreme_magnitudes(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 1.0]]
    rows = [
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (1, [2.0, 9.0]),
        (2, [0.0, 4.0]),
        (None, [3.0, 0.1]),
    ]
    rows += [(3, [3e200, 4e200]), (4, [1.0] * 5000), (5, [2e-200]), (6, [5e-200])]
    vectors_df = table(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    huge_distance = pytest.approx(5e200)
    tiny_distance = pytest.approx(3e-200, abs=0)
    assert group_by_query(
        find_nearest_neighbours(build_index(vectors_df), vectors_df)
    ) == {
        1: [(5.0, 2), (huge_distance, 3)],
        2: [(5.0, 1), (huge_distance, 3)],
        3: [(huge_distance, 1), (huge_distance, 2)],
        5: [(tiny_distance, 6)],
        6: [(tiny_distance, 5)],
    }


def test_returns_no_rows_for_empty_index_or_queries(spark):
    vectors_df = table(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = table(spark, [])
    assert find_nearest_neighbours(build_index(empty_df), vectors_df).isEmpty()
    assert find_nearest_neighbours(build_index(vectors_df), empty_df).isEmpty()


def test_measured_recall_matches_brute_force_for_low_recall_search(spark):
    vectors = np.random.default_rng(5).integers(1, 5, (900, 12)).astype(float)
    vectors_df = table(
        spark, [*enumerate(vectors), (900, None), (930, [1.0]), (None, vectors[0])]
    )
    index = build_index(vectors_df, IndexSettings(degree=2, beam=2, min_shards=2))
    queries_df = vectors_df.where("vec_id % 30 = 0")
    neighbours_df = find_nearest_neighbours(
        index, queries_df, SearchSettings(beam=1, target_recall=0)
    )
    neighbours_df = neighbours_df.where("query_id != 0")
    results = group_by_query(neighbours_df)
    expected = {}
    for query_id in range(0, 900, 30):
        radius, _ = brute_force_neighbours(vectors, query_id)[-1]
        hits = sum(score <= radius for score, _ in results.get(query_id, []))
        expected[query_id] = (10, radius, hits, hits / 10)

    recall_rows = measure_recall(
        index, queries_df, neighbours_df.union(neighbours_df)
    ).collect()
    assert {row.query_id: row[1:] for row in recall_rows} == expected
    assert (
        expected[0][-1] == 0 and 0 < np.mean([row.recall for row in recall_rows]) < 0.9
    )
    assert measure_recall(index, queries_df.limit(0), neighbours_df).isEmpty()
