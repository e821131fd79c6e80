"""Tests for point-in-time features, checked against a full history replay for each request."""

from datetime import timedelta

import numpy as np
import pytest

from hazecast.jobs import history
from hazecast.jobs.store import delete_where
from hazecast.operators import hindsight, summary_tree
from hazecast.operators.hot_keys import TASK_ROWS_SETTING
from hazecast.session import create_local_df
from tests import builders
from tests.builders import assert_close, hour
from tests.shuffles import shuffles_of_writes

FEATURES = ["aqi", "aqi_lag_24h", "aqi_rolling_max_48h", "aqi_ema_6h", "aqi_ema_24h"]


def build_requests(spark, requests: list[tuple]):
    rows = [(request_id, *request) for request_id, request in enumerate(requests)]
    return create_local_df(
        spark, rows, "request_id long, station_id long, requested_at timestamp_ntz"
    )


def reference_ema(values: list[float | None], span: int) -> float | None:
    alpha, ema, weight = 2 / (span + 1), None, 1.0
    for value in values:
        weight *= 1 - alpha
        if value is not None:
            previous = value if ema is None else ema
            ema = (weight * previous + alpha * value) / (weight + alpha)
            weight = 1.0
    return ema


def replay_features_as_of(rows: list[dict], station_id: int, as_of) -> list | None:
    sorted_rows = sorted(rows, key=lambda row: row["inserted_at"])
    visible_rows = (
        row
        for row in sorted_rows
        if row["station_id"] == station_id and row["inserted_at"] <= as_of
    )
    aqi_by_ts = {
        row["ts"]: row.get("aqi") for row in visible_rows if row["ts"] <= as_of
    }
    if not (values := [aqi_by_ts[ts] for ts in sorted(aqi_by_ts)]):
        return None
    rolling_max = max(
        (value for value in values[-48:] if value is not None), default=None
    )
    lagged = values[-25] if len(values) > 24 else None
    return [
        values[-1],
        lagged,
        rolling_max,
        reference_ema(values, 6),
        reference_ema(values, 24),
    ]


def assert_matches_replay(actual, rows: list[dict], requests: list[tuple]) -> None:
    expected = {
        n: features
        for n, request in enumerate(requests)
        if (features := replay_features_as_of(rows, *request))
    }
    actual = builders.frame(actual, "request_id")
    assert list(actual.request_id) == list(expected)
    assert_close(actual[FEATURES], list(expected.values()), 1e-12)


def generate_revised_rows(rows_per_station: dict[int, int]) -> list[dict]:
    """Generate early, on-time and late-arriving rows with a long AQI gap and repeated revisions."""
    rng, rows = np.random.default_rng(0), builders.generate_hourly_rows(
        rows_per_station
    )
    for row in rows[100:160]:
        row.pop("aqi", None)
    rows += [
        {**row, "aqi": float(n) if n % 3 else None}
        for n, row in enumerate(rows[::9] * 2)
    ]
    delays = rng.choice(
        [-3, 0, 1, 30, 250], len(rows), p=[0.05, 0.5, 0.2, 0.15, 0.1]
    ).tolist()
    return [
        row | {"inserted_at": row["ts"] + timedelta(hours=h)}
        for row, h in zip(rows, delays)
    ]


@pytest.mark.parametrize("task_rows", ["100000", "60"])
def test_point_in_time_features_match_replay_using_bounded_tail(
    spark, monkeypatch, task_rows
):
    rows = generate_revised_rows({1: 400, 2: 30})
    max_tail_sizes = []
    requests = [
        (station, hour(offset))
        for offset in range(-5, 700, 7)
        for station in (1, 1, 2, 3)
    ]

    def last_row_features_spy(tails, keys):
        max_tail_sizes.append(
            max(row["count"] for row in tails.groupBy(keys).count().collect())
        )
        return original_last_row_features(tails, keys)

    original_last_row_features = hindsight.last_row_features
    monkeypatch.setattr(hindsight, "last_row_features", last_row_features_spy)
    with builders.settings(spark, {TASK_ROWS_SETTING: task_rows}):
        result = hindsight.features_as_known(
            builders.stored_features(spark, rows), build_requests(spark, requests)
        )
        assert_matches_replay(result, rows, requests)
    assert max_tail_sizes == [summary_tree.TAIL_ROWS]


def test_ema_includes_oldest_row_of_long_history(spark):
    values = [1e60] + [1.0] * 1500
    store = builders.stored_features(spark, [{"aqi": value} for value in values])
    (result,) = hindsight.features_as_known(
        store, build_requests(spark, [(1, hour(2000))])
    ).collect()
    assert result.aqi_ema_24h == pytest.approx(reference_ema(values, 24), rel=1e-9)
    assert result.aqi_ema_24h > 1000


def test_finalised_days_are_read_from_incrementally_refreshed_summaries(
    spark, workspace, monkeypatch
):
    store = workspace.feature_store
    summaries = workspace.daily_summaries
    scanned_days = []
    rows = generate_revised_rows({1: 600, 2: 30})
    store.replace(builders.stored_features(spark, rows))
    assert len(history.refresh_summaries(store.snapshot(), summaries)) == 26

    correction = {"doc_id": 9999, "station_id": 1, "ts": hour(500), "aqi": 1e9}
    rows.append(correction | {"inserted_at": hour(901)})
    store.append(builders.stored_features(spark, rows[-1:]))
    delete_where(store, "date(ts) = '2024-03-22'")
    rows = [row for row in rows if f"{row['ts']:%m-%d}" != "03-22"]
    assert history.refresh_summaries(store.snapshot(), summaries) == [
        "2024-03-21",
        "2024-03-22",
    ]

    def features_as_known_spy(raw_df, *args):
        scanned_days.extend(
            raw_df.where("station_id = 1").selectExpr("day(ts)").distinct().collect()
        )
        return hindsight.features_as_known(raw_df, *args)

    monkeypatch.setattr(history, "features_as_known", features_as_known_spy)
    requests = [(1, hour(900)), (1, hour(902)), (2, hour(20))]
    result = history.recall_features(
        store.snapshot(), summaries, build_requests(spark, requests)
    )
    assert_matches_replay(result, rows, requests)
    assert sorted(day for (day,) in scanned_days) == [21, 23, 24, 25]


@pytest.mark.parametrize("task_rows", ["100000", "60"])
def test_series_can_span_subtrees_and_arrow_batches(spark, monkeypatch, task_rows):
    rows = generate_revised_rows({1: 400, 2: 30, 3: 5})
    requests = [
        (station, hour(offset)) for offset in range(-5, 700, 7) for station in (1, 2, 3)
    ]
    monkeypatch.setattr(summary_tree, "SUBTREE_LEAVES", 11)
    spark_conf = {
        TASK_ROWS_SETTING: task_rows,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "29",
    }
    with builders.settings(spark, spark_conf):
        result = hindsight.features_as_known(
            builders.stored_features(spark, rows), build_requests(spark, requests)
        )
        assert_matches_replay(result, rows, requests)


def test_short_history_is_summarised_in_one_shuffle(spark):
    leaves = spark.range(1000).selectExpr(
        "1L AS station_id", "id AS _slot", "double(id) AS aqi"
    )
    summary_expr = summary_tree.row_summary_sql(
        "TIMESTAMP_NTZ'2024-01-01'", tail="array(_slot)"
    )
    leaves = leaves.selectExpr("*", f"{summary_expr} AS summary")
    with shuffles_of_writes(spark) as shuffles:
        (root,) = summary_tree.compute_root_summaries(leaves, ["station_id"]).collect()
    assert len(shuffles) == 1
    assert root.summary.tail == list(range(1000 - summary_tree.TAIL_ROWS, 1000))
    assert root.summary.aqi_ema_24h == pytest.approx(
        reference_ema(range(1000), 24), rel=1e-12
    )
