"""Tests for minimum-value periods, as-of joins and per-station model serving history."""

import random
from collections import Counter

from hazecast.models.registry import build_serving_history
from hazecast.operators.intervals import (
    as_of_join,
    match_covering_ranges,
    compute_min_value_periods,
)
from hazecast.session import create_local_df
from tests import builders
from tests.builders import INF, NAN, hour

INTERVALS_SCHEMA = "key long, start long, stop long, value long"


def min_active_value(intervals: list[tuple], key: int, point: int) -> int | None:
    key_intervals = (interval[1:] for interval in intervals if interval[0] == key)
    return min(
        (value for start, stop, value in key_intervals if start <= point < stop),
        default=None,
    )


def test_min_value_periods_and_as_of_join_match_brute_force(spark, either_route):
    rng = random.Random(0)
    starts = [(rng.choice([1, 1, 1, 1, 2]), rng.randrange(400)) for _ in range(120)]
    intervals = [
        (key, t, t + rng.randint(-2, 14), rng.randrange(9)) for key, t in starts
    ]
    intervals += [
        *intervals[:10],
        (1, 100, 300, 7),
        (3, 5, 5, 0),
        (4, 0, 3, 1),
        (4, 3, 9, 1),
    ]
    expected = []
    for key in range(1, 5):
        min_values = {t: min_active_value(intervals, key, t) for t in range(-1, 420)}
        change_points = [t for t in range(420) if min_values[t] != min_values[t - 1]]
        stops = [*change_points[1:], None]
        expected += [
            (key, t, stop, min_values[t]) for t, stop in zip(change_points, stops)
        ]
    periods_df = compute_min_value_periods(
        create_local_df(spark, intervals, INTERVALS_SCHEMA), ["key"]
    )
    assert Counter(map(tuple, periods_df.collect())) == Counter(expected)

    lookups = [(key, t) for key in range(1, 5) for t in range(-2, 420)] + [
        (1, 100)
    ] * 300
    rows = [(i, *lookup) for i, lookup in enumerate(lookups)]
    lookups_df = create_local_df(spark, rows, "id long, key long, at long")
    actual = as_of_join(
        lookups_df,
        create_local_df(spark, expected, INTERVALS_SCHEMA),
        ["key"],
        "at",
        "id",
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (*row, min_active_value(intervals, *row[1:])) for row in rows
    ]


def test_nested_intervals_produce_bounded_rows_per_point(spark):
    count = 2**13
    points_df = spark.range(2 * count).selectExpr("1 AS key", "id AS place")
    ranges_df = spark.range(count).selectExpr(
        "1 key", "id first", f"{2 * count} - id stop", "-id value"
    )
    matches = builders.frame(
        match_covering_ranges(points_df, ranges_df, ["key"], 2 * count - 1), "place"
    ).groupby("place")
    assert matches.size().max() <= 15
    assert list(-matches.value.min()) == [*range(count), *reversed(range(count))]


def test_serving_history_falls_back_to_other_models_or_none(spark):
    def make_model_save(name: str, trained_hour: int, rmse: float | None) -> dict:
        return {
            "model_name": name,
            "trained_at": hour(trained_hour),
            "metrics": {"rmse": rmse},
        }

    saves_df = builders.saves(
        spark,
        [
            make_model_save("a", 0, -1.0),
            make_model_save("a", 1, None),
            make_model_save("b", 2, INF),
            make_model_save("c", 3, 5.0),
            make_model_save("d", 4, 5.0),
            make_model_save("c", 5, NAN),
            *(make_model_save(name, 6, 0.0) for name in "abd"),
            make_model_save("a", 9, 1.0),
            make_model_save("a", 8, 7.0),
        ],
    )
    history_df = (
        build_serving_history(saves_df.union(saves_df))
        .drop("station_id")
        .orderBy("served_from")
    )
    assert list(map(tuple, history_df.collect())) == [
        (hour(1), hour(2), "a", 1, None, "latest"),
        (hour(2), hour(3), "b", 2, None, "latest"),
        (hour(3), hour(5), "c", 3, 5.0, "rmse"),
        (hour(5), hour(6), "d", 4, 5.0, "rmse"),
        (hour(6), hour(8), None, None, None, None),
        (hour(8), None, "a", 10, 7.0, "rmse"),
    ]
