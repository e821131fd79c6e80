"""Tests for neighbour index upserts and deletes, checking index contents and search recall."""

import numpy as np

from hazecast.llm.index_updates import (
    get_indexed_vectors,
    remove_vectors,
    upsert_vectors,
)
from hazecast.llm.neighbours import IndexSettings, build_index, find_nearest_neighbours
from hazecast.llm.pruned_graph import PrunedGraph
from tests.llm.test_neighbours import group_by_query, table


def collect_indexed_vectors(index) -> list[tuple]:
    return sorted(map(tuple, get_indexed_vectors(index).collect()))


def test_graph_stays_navigable_after_deleting_most_points():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((3000, 8)).astype(np.float32)
    graph = PrunedGraph.build(points, degree=16, beam=32, relaxation=1.2)
    for _ in range(4):
        is_deleted = rng.random(len(points)) < 0.35
        graph = graph.without(is_deleted, 1.2)
        points = points[~is_deleted]
    nodes = np.arange(len(points))
    assert (
        graph.edges.shape == (len(points), 17) and (graph.edges != nodes[:, None]).all()
    )
    assert (graph.search(points, 8)[:, 0] == nodes).mean() > 0.97


def test_update_preserves_recall_and_unaffected_shards(spark):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.standard_normal((1500, 12)).tolist()))
    settings = IndexSettings(shard_bytes=100_000, min_shards=1)
    index = build_index(table(spark, vectors.items()), settings)
    index_after_delete = remove_vectors(index, table(spark, [(7, None)]), settings)
    before, after = (
        {bytes(row.content) for row in df.collect()}
        for df in (index, index_after_delete)
    )
    assert len(before) == 4 and len(before & after) == 3

    updates = dict(enumerate(rng.standard_normal((700, 12)).tolist(), start=1100))
    index = upsert_vectors(index_after_delete, table(spark, updates.items()), settings)
    vectors = {n: vector for n, vector in (vectors | updates).items() if n != 7}
    assert collect_indexed_vectors(index) == sorted(vectors.items())
    assert index.select("length", "shard").distinct().count() == index.count()

    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    queries_df = table(spark, vectors.items()).where("vec_id % 20 = 0")
    hits = []
    for query_id, neighbours in group_by_query(
        find_nearest_neighbours(index, queries_df)
    ).items():
        exact_ids = ids[
            np.linalg.norm(matrix - vectors[query_id], axis=1).argsort()[1:11]
        ]
        hits.append(len(set(exact_ids) & {vec_id for _, vec_id in neighbours}))
    assert len(hits) == 90 and np.mean(hits) >= 9.5


def test_handles_duplicates_nulls_small_shards_and_empty_indexes(spark):
    rows = [
        (1, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (4, [5.0, 5.0]),
        (5, [9.0]),
    ]
    index = upsert_vectors(build_index(table(spark, [])), table(spark, rows))
    index = remove_vectors(index, table(spark, [(n, None) for n in (1, 1, None, 77)]))
    assert collect_indexed_vectors(index) == rows[1:]

    index = upsert_vectors(
        index, table(spark, [(2, None), (5, [3.0, 3.0]), (None, [1.0])])
    )
    assert (
        collect_indexed_vectors(index) == [*rows[2:4], (5, [3.0, 3.0])]
        and index.count() == 1
    )
    assert remove_vectors(index, table(spark, rows)).isEmpty()
