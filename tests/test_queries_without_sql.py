"""Validate named queries with no SQL equivalent using exact values, brute force or holdout data."""

import numpy as np
import pandas as pd
import pytest
from hazecast.plans import cleaning, forecasting, quality, training
from hazecast.plans.features_sql import (
    NUMERIC_FEATURES,
    calendar_sql,
    build_select_list,
)
from hazecast.plans.forecasting_sql import EVALUATE_REGISTERED_MODELS
from hazecast.plans.storage_sql import UPSERT_FEATURES
from hazecast.plans.training_sql import EXAMPLES
from hazecast.schema import FEATURE_BATCH_SCHEMA, REQUESTS_SCHEMA
from hazecast.session import create_local_df
from tests import builders
from tests.builders import INF, NAN, assert_close, frame, hour
from tests.comparison import run_sql

INPUT_COLUMNS = [*builders.STORED_MEASURES, *NUMERIC_FEATURES]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write two stations whose AQI tracks the previous day's temperature, plus edge-case rows."""
    rows = builders.generate_hourly_rows({1: 600, 2: 300}, missing=0.03)
    rows += [{**row, "pm25": NAN, "o3": INF} for row in rows[::40]]
    rows += [{"station_id": 1, "ts": None, "aqi": 5}, {"station_id": 3, "ts": hour(0)}]
    incoming_rows = builders.generate_hourly_rows({1: 610, 4: 3}, seed=1)[595:]
    batch = [{"batch_seq": i, **row} for i, row in enumerate(incoming_rows)]
    requests = [(i, hour(90 * i - 1), None, i % 3, i % 3, 2) for i in range(6)]
    tables = {
        "feature_store": builders.stored_features(spark, rows),
        "readings": builders.readings(spark, rows),
        "model_saves": builders.saves(spark, [{}]),
        "stations": builders.stations(spark),
        "feature_batch": create_local_df(spark, batch * 2, FEATURE_BATCH_SCHEMA).drop(
            "so2"
        ),
        "forecast_requests": create_local_df(spark, requests, REQUESTS_SCHEMA),
    }
    return builders.write_data_folder(tmp_path_factory.mktemp("learnable"), **tables)


@pytest.fixture(scope="module")
def examples(data_dir) -> pd.DataFrame:
    return run_sql(f"FROM ({EXAMPLES}) ORDER BY station_id, ts", data_dir).to_pandas()


def assert_beats_mean_baseline(
    predictions: pd.DataFrame, examples: pd.DataFrame, prediction_col="prediction"
) -> None:
    example_cols = ["station_id", "ts", "split", "target_aqi"]
    assert predictions[example_cols].equals(examples[example_cols])
    assert np.isfinite(predictions[prediction_col]).all()
    test_set = predictions[predictions.split == "test"]
    assert (
        np.sqrt(((test_set[prediction_col] - test_set.target_aqi) ** 2).mean())
        < 0.6 * test_set.target_aqi.std()
    )


def test_approx_table_profile(spark, data_dir):
    profile = frame(quality.approx_table_profile(spark, data_dir), "station_id")
    assert list(profile.approx_timestamps) == [600, 300, 1]
    assert list(profile.approx_dates) == [26, 13, 1]
    assert list(profile.approx_surplus_rows) == [16, 8, 0]


def test_approx_winsorize(spark, data_dir):
    summary = frame(cleaning.approx_winsorize(spark, data_dir), "station_id", "measure")
    assert list(summary.station_id) == [1] * 11 + [2] * 11
    assert (summary.lower_bound < summary.upper_bound).all()
    assert (
        summary[["n_raised", "n_lowered"]].max(axis=1) <= 0.006 * summary.n_values
    ).all()


def test_approx_training_medians(spark, data_dir, examples):
    medians = (
        training.approx_training_medians(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    train_set = examples.loc[examples.split == "train", medians.index].astype(float)
    assert medians.n_values.equals(train_set.count())
    for deviations in (
        train_set - medians.approx_median,
        medians.approx_median - train_set,
    ):
        assert ((deviations > 1e-6).sum() <= 0.501 * medians.n_values + 1).all()


def test_random_split(spark, data_dir):
    split = frame(training.random_split(spark, data_dir), "doc_id").split
    assert len(split) == 925
    assert abs(sum(split == "test") - 0.2 * len(split)) <= 2.5 * len(split) ** 0.5


def assert_tracks_latest_temperature(forecasts: pd.DataFrame, data_dir: str) -> None:
    latest_temperature_sql = "SELECT station_id, arg_max(temperature, ts) AS degrees FROM feature_store GROUP BY ALL"
    joined = forecasts.merge(
        run_sql(latest_temperature_sql, data_dir).to_pandas()
    ).dropna(subset="degrees")
    assert len(joined) == 6
    assert_close(joined.predicted_aqi, 10 * joined.degrees, 0.1)


def test_train_and_forecast_per_station(spark, data_dir):
    forecasts = forecasting.train_and_forecast_per_station(spark, data_dir).toPandas()
    assert_tracks_latest_temperature(forecasts, data_dir)


def set_time_features_to_noon(source_sql: str) -> str:
    noon_features_sql = build_select_list(
        calendar_sql("(forecast_date + INTERVAL 12 HOURS)")
    )
    return f"SELECT * REPLACE ({noon_features_sql}) FROM ({source_sql})"


def assert_reports_best_model(predictions: pd.DataFrame) -> None:
    test_set = predictions[predictions.split == "test"]
    errors = test_set[["prediction", "ridge_prediction"]].sub(
        test_set.target_aqi, axis=0
    )
    best_mse, ridge_mse = (errors**2).mean()
    assert (
        predictions.model_rmse[0] == pytest.approx(np.sqrt(best_mse))
        and best_mse <= ridge_mse
    )
