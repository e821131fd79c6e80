"""Check that jobs shuffle narrow readings before computing the wide feature rows."""

import pytest
from hazecast.jobs.repair import repair_store
from hazecast.jobs.store import NewRows, append_new_rows, import_readings
from hazecast.models.dataset import build_stored_series
from hazecast.operators.cleaning import clean
from hazecast.operators.features import add_features, compute_features_by_day
from tests import builders
from tests.builders import RUN_TIME
from tests.comparison import assert_same_rows
from tests.shuffles import (
    NO_BROADCAST_SETTINGS,
    get_shuffle_columns,
    shuffles_of_writes,
)

FEATURE = "aqi_rolling_std_48h"


@pytest.mark.parametrize(
    "wanted", ["true", "hour(ts) % 7 = 0 AND day(ts) != 3 AND pm25 > 29"]
)
def test_features_by_day_match_features_by_station(spark, either_route, wanted):
    rows = builders.generate_hourly_rows({1: 170, 2: 15, 3: 1})
    rows += [
        {"station_id": 4, "ts": builders.hour(50 * i), "aqi": i} for i in range(19)
    ]
    series = build_stored_series(builders.stored_features(spark, rows))
    actual_df = compute_features_by_day(series, wanted, target_days=3)
    expected_df = add_features(series).rows()
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df.where(wanted))


def test_repair_does_not_shuffle_feature_columns(spark, workspace):
    workspace.feature_store.replace(
        builders.stored_features(spark, [{"aqi": 150}, {"aqi": 7}])
    )
    raw_df = builders.readings(spark, [{"pm25": 12}] * 3)
    with shuffles_of_writes(spark) as shuffles:
        report = repair_store(
            workspace.feature_store, raw_df, builders.stations(spark), RUN_TIME
        )
    assert (report.deleted, report.appended) == (1, 2)
    assert shuffles and not any(FEATURE in columns for columns in shuffles)


def test_append_rechecks_new_rows_when_store_version_changes(spark, workspace):
    batch_df = builders.readings(spark, [{}, {}])
    new_rows = NewRows(workspace.feature_store.snapshot().version.number, batch_df)
    workspace.feature_store.append(builders.stored_features(spark, [{}]))
    report = append_new_rows(
        workspace.feature_store, batch_df, RUN_TIME, unseen=new_rows
    )
    assert (report.inserted, report.skipped) == (1, 1)


def test_cleaning_station_subset_shuffles_readings_once(spark):
    raw_df = builders.readings(spark, builders.generate_hourly_rows({1: 5, 2: 5}))
    with builders.settings(spark, NO_BROADCAST_SETTINGS):
        cleaned_df = clean(
            raw_df, stations=builders.stations(spark, last=1)
        ).series.rows()
        assert (
            sum("pm25" in columns for columns in get_shuffle_columns(cleaned_df)) == 1
        )
    assert builders.column(cleaned_df, "station_id") == [1] * 5
