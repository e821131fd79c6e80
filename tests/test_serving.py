"""Tests for forecast serving: feature lookback, invalid requests and incrementally arriving data."""

from datetime import date, timedelta

import numpy as np
import pytest

from hazecast.functions.sql import timestamp
from hazecast.models.dataset import get_source_columns, build_stored_series
from hazecast.operators import features
from hazecast.operators.dedupe import keep_last
from hazecast.schema import REQUESTS_SCHEMA
from hazecast.scratch import checkpoint
from hazecast.session import create_local_df
from hazecast.streaming.serving import serve_requests
from tests import builders
from tests.builders import START, column, hour
from tests.comparison import assert_same_rows


def requests(spark, days_by_id: dict[int, int]):
    rows = [
        (request_id, START, None, None, None, days)
        for request_id, days in days_by_id.items()
    ]
    return create_local_df(spark, rows, REQUESTS_SCHEMA)


def test_lag_and_window_features_use_at_most_48_rows_per_requested_row(
    spark, either_route, monkeypatch
):
    rows = builders.generate_hourly_rows({1: 400, 2: 10})
    store_df = builders.stored_features(spark, rows + rows[380:390])
    all_features_df = checkpoint(
        features.add_features(build_stored_series(store_df), target_days=0).rows()
    )
    row_counts = []
    original_fn = features._features_from_context

    def record_row_count(context, *args):
        row_counts.append(context.rows().count())
        return original_fn(context, *args)

    monkeypatch.setattr(features, "_features_from_context", record_row_count)
    requested_df = all_features_df.where(
        f"ts IN ({timestamp(hour(100))}, {timestamp(hour(300))})"
    )
    actual_df = features.compute_features_for_keys(
        build_stored_series(store_df), requested_df
    )
    assert_same_rows(actual_df.select(requested_df.columns), requested_df)
    latest_df = features.compute_latest_features(store_df, get_source_columns(store_df))
    assert_same_rows(
        latest_df.select(requested_df.columns),
        keep_last(all_features_df, ["station_id"], ["ts"]),
    )
    assert row_counts == [2 * 48, 48 + 10]


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory) -> str:
    """Write on-time, late, corrected and bulk-backfilled rows, plus multiple model versions."""
    rng = np.random.default_rng(5)
    rows = builders.generate_hourly_rows({1: 2600, 2: 60})
    for row_index, row in enumerate(rows):
        delay_hours = rng.choice([0, 1, 300], p=[0.6, 0.3, 0.1])
        arrival_time = row["ts"] + timedelta(hours=int(delay_hours))
        row["inserted_at"] = hour(2300) if 300 <= row_index < 1500 else arrival_time
        row["aqi"] = None if 1550 <= row_index < 2450 else row.get("aqi")
    rows += [
        {**row, "aqi": 400.0, "inserted_at": row["ts"] + timedelta(hours=9)}
        for row in rows[:300:7]
    ]

    model_params = {
        "feature_names": ["aqi_ema_24h", "aqi_rolling_mean_48h", "pressure_change"]
    }
    model_params |= {"weights": [1.0, 0.5, 2.0], "medians": [1.0, 2.0, 3.0]}
    model_saves = [
        {**model_params, "trained_at": hour(20)},
        {**model_params, "trained_at": hour(2000), "intercept": 50.0},
        {**model_params, "trained_at": hour(1000), "intercept": 9.0},
        {"model_name": "better", "trained_at": hour(100), "metrics": {"rmse": 1.0}},
        {"model_name": "better", "trained_at": hour(200), "metrics": {"rmse": -1.0}},
        {"station_id": 2, "trained_at": hour(50)},
    ]
    request_hours = [
        -1,
        5,
        20,
        50,
        100,
        150,
        200,
        290,
        1400,
        1510,
        2299,
        2300,
        2440,
        2599,
        3000,
    ]
    request_rows = [
        (i, hour(t), None, i % 2 * 2, 2, 1)
        for i, t in enumerate(sorted(request_hours * 2))
    ]
    return builders.write_data_folder(
        tmp_path_factory.mktemp("arrivals"),
        stations=builders.stations(spark),
        feature_store=builders.stored_features(spark, rows),
        model_saves=builders.saves(spark, model_saves).union(
            builders.saves(spark, model_saves[:1])
        ),
        forecast_requests=create_local_df(
            spark, request_rows + request_rows[:9], REQUESTS_SCHEMA
        ),
    )
