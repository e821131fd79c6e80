"""Tests for the helpers shared by the corpus operators."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.batches import rebatch, groups
from hazecast.llm.components import connected_components, find_local_roots
from hazecast.llm.tables import stratified_sample
from hazecast.llm.text import CodePoints, WordSpans, non_space
from hazecast.session import create_local_df
from tests.llm.corpora import brute_force_components


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbé É\n\t\0霧\u2003", max_size=30), min_size=1, max_size=6
    )
)
def test_word_spans_match_str_split_without_hash_collisions(texts):
    spans = WordSpans(CodePoints(pa.array(texts, pa.string())), non_space)
    expected = [(text or "").lower().split() for text in texts]
    assert list(np.diff(spans.bounds)) == list(map(len, expected))
    word_hashes = set(zip(sum(expected, []), spans.hashes))
    assert len(word_hashes) == len(dict(word_hashes)) == len(set(spans.hashes))


def test_grouping_and_rebatching_preserve_all_rows():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2, 3], [3])
    ]
    assert [group["k"].to_pylist() for group in groups(batches, ["k"])] == [
        [1, 1, 1],
        [2],
        [3, 3],
    ]
    assert [batch["k"].to_pylist() for batch in rebatch(batches, 4)] == [
        [1, 1, 1, 2],
        [3, 3],
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_roots_match_brute_force(edges):
    roots = find_local_roots(30, *np.array(edges, int).reshape(-1, 2).T)
    assert list(roots) == [
        min_id for _, min_id in brute_force_components(range(30), edges).values()
    ]


def test_connected_components_handles_chains_hubs_self_loops_and_nulls(spark):
    chain = random.Random(0).sample(range(-50, 50), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, n) for n in range(100, 400)),
        (500, 501),
        (501, 500),
    ]
    edges_df = create_local_df(
        spark, [*edges, (700, 700), (None, 800)], "a long, b long"
    )
    expected = brute_force_components(
        list({node for edge in edges for node in edge}), edges
    )
    assert dict(connected_components(edges_df).collect()) == {
        k: v[1] for k, v in expected.items()
    }


def test_stratified_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id", "IF(id < 7, 'rare', IF(id < 99, NULL, 'usual')) label"
    )
    sample = stratified_sample(df, 100)
    label_counts = dict(sample.rows.groupBy("label").count().collect())
    assert sample.totals == {"rare": 7, "usual": 2901}
    assert label_counts["rare"] == 7 and 30 < label_counts["usual"] < 93
    assert set(stratified_sample(df.repartition(5), 100).rows.collect()) == set(
        sample.rows.collect()
    )
    assert all(
        stratified_sample(df.where("id > 99"), n).rows.count() <= n for n in (20, 300)
    )
