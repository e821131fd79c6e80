"""Tests for histogram-based quantiles and sketch-based approximate statistics."""

import numpy as np
import pytest

from hazecast.models.dataset import build_example_series
from hazecast.models.evaluation import approximate_medians
from hazecast.operators.cleaning import build_station_series
from hazecast.operators.profiles import approximate_profile
from hazecast.operators.quantiles import FINE_BUCKETS, exact_quantiles, rough_quantiles
from hazecast.operators.splits import split_randomly
from hazecast.session import create_local_df
from tests import builders
from tests.builders import INF, NAN, assert_close, frame

PROBABILITIES = [0, 0.005, 0.25, 0.5, 0.995, 1]


@pytest.mark.parametrize(
    ("find", "method", "tolerance"),
    [(exact_quantiles, "linear", 1e-14), (rough_quantiles, "lower", 1e-3)],
)
def test_quantiles_match_numpy_on_edge_cases(spark, find, method, tolerance):
    rng = np.random.default_rng(0)
    groups = {
        "single": [4.0],
        "ties": [0.0, -0.0, 0.0, 1.0] * 50,
        "signs": rng.normal(0, 1, 501).tolist(),
        "wide": [5e-324, -1e300, 1e300, *np.exp(rng.normal(0, 50, 200)).tolist()],
        "narrow": (1013 + rng.random(400) * 1e-9).tolist(),
    }
    rows = [
        (key, x) for key, values in groups.items() for x in [*values, None, NAN, INF]
    ]
    df = create_local_df(spark, [*rows, ("blank", None)], "key string, x double")
    actual = {
        row.key: row.quantiles
        for row in find(df, ["key"], "array(x)", PROBABILITIES).collect()
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        expected = np.quantile(values, PROBABILITIES, method=method)
        np.testing.assert_allclose(actual[key], expected, rtol=tolerance)


def test_global_quantiles_match_single_group_without_explode(spark):
    rng = np.random.default_rng(0)
    samples = np.column_stack([rng.normal(0, 1, 900), np.exp(rng.normal(0, 50, 900))])
    edge_cases = [
        None,
        [],
        [0.0],
        [-0.0, 5e-324, NAN, 7.0],
        [None, -1e300, INF],
        [-INF, 1e300],
    ]
    rows = [(1, values) for values in samples.tolist() + edge_cases]
    df = create_local_df(spark, rows, "key int, values array<double>").repartition(3)
    for quantile_fn in (exact_quantiles, rough_quantiles):
        global_df, grouped_df = (
            quantile_fn(df, keys, "values", PROBABILITIES) for keys in ([], ["key"])
        )
        assert dict(global_df.collect()) == dict(grouped_df.drop("key").collect())
    assert "posexplode" not in global_df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_exact_quantiles_refine_oversized_bucket(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr("hazecast.operators.quantiles.MAX_PIECES", broadcast_limit)
    row_count = 3 * FINE_BUCKETS
    dense_df = spark.range(row_count).selectExpr("1000 + id * id * 1e-12 AS x")
    (actual,) = exact_quantiles(dense_df, [], "array(x)", PROBABILITIES).collect()
    assert_close(
        actual.quantiles,
        np.quantile(1000 + np.arange(row_count) ** 2 * 1e-12, PROBABILITIES),
        1e-15,
    )


def test_approximate_median_is_null_for_all_null_feature(spark):
    rows = [{**row, "so2": None} for row in builders.generate_hourly_rows({1: 40})]
    medians = approximate_medians(
        build_example_series(builders.stored_features(spark, rows)).rows()
    ).collect()
    assert len(medians) == 96
    assert ("so2", 0, None) in medians


def test_approximate_distinct_counts_ignore_duplicates_and_order(spark):
    readings_df = spark.range(130_000).selectExpr(
        "CASE WHEN id < 50 THEN 1 WHEN id < 60 THEN 2 ELSE 3 END AS station_id",
        "IF(id BETWEEN 50 AND 59, NULL, TIMESTAMP_NTZ'2024-01-01' + id * INTERVAL 1 MINUTE) AS ts",
    )
    baseline = frame(approximate_profile(readings_df.coalesce(1)), "station_id")
    doubled = frame(
        approximate_profile(readings_df.union(readings_df).repartition(7)), "station_id"
    )
    np.testing.assert_allclose(baseline.approx_timestamps, [50, 0, 129_940], rtol=0.05)
    assert list(baseline.approx_dates) == list(doubled.approx_dates) == [1, 0, 91]
    assert list(baseline.approx_timestamps) == list(doubled.approx_timestamps)
    assert list(doubled.approx_surplus_rows) == list(
        doubled.n_rows - doubled.approx_timestamps
    )


@pytest.mark.parametrize("stride", [1, 1000])
def test_random_split_is_unbiased_and_depends_only_on_seed_and_id(spark, stride):
    ids_df = spark.range(0, 20_000 * stride, stride)
    split = frame(split_randomly(ids_df, ["id"]), "id").split
    assert abs(sum(split == "test") - 4000) < 2.5 * 20_000**0.5
    assert split.equals(
        frame(split_randomly(ids_df.repartition(7), ["id"]), "id").split
    )
    assert not split.equals(frame(split_randomly(ids_df, ["id"], seed=1), "id").split)
