"""Compare ridge regression with a closed-form solution on the collected rows."""

import numpy as np
import pytest
from hazecast.models.dataset import build_training_set, build_example_series
from hazecast.models.least_squares import Moments
from hazecast.schema import UnusableDataError
from tests import builders
from tests.builders import assert_close, column, frame, hour


@pytest.fixture(scope="module")
def store(spark):
    """Build a feature store with edge-case stations.

    Station 2 has no so2 values, 3 has one label, 4 has constant labels and 5 has no labels.
    """
    rows = builders.generate_hourly_rows({1: 300, 2: 44, 5: 3})
    rows = [{**row, "so2": None} if row["station_id"] == 2 else row for row in rows]
    rows += [{"station_id": 3, "ts": hour(i), "aqi": i} for i in range(25)]
    rows += [{"station_id": 4, "ts": hour(i), "aqi": 9} for i in range(40)]
    return builders.stored_features(spark, rows)


def test_labels_use_future_aqi_regardless_of_row_order(spark):
    rows = [{"ts": hour(i), "aqi": i} for i in reversed(range(100))]
    training_set = build_training_set(builders.stored_features(spark, rows))
    assert (training_set.train_rows, training_set.test_rows) == (60, 16)
    assert column(training_set.rows, "target_aqi") == list(range(24, 100))
    assert "aqi_lag_1h" in training_set.inputs
    assert not {"aqi", "pm25", "heat_index"} & set(training_set.inputs)


def test_build_training_set_rejects_unusable_data(store):
    cases = {
        "lacks required columns": store.drop("aqi"),
        "no stored row": store.where("station_id = 5"),
        "no input has a value": store.where("station_id = 3"),
        "label is constant": store.where("station_id = 4"),
    }
    for message, df in cases.items():
        with pytest.raises(UnusableDataError, match=message):
            build_training_set(df)


def test_features_varying_only_by_rounding_error_are_treated_as_constant():
    label = np.arange(10.0)
    values = np.column_stack(
        [0.5 + label * 1e-11, 1e6 + label * 1e-5, label * 1e-8, label]
    )
    moments = Moments.from_values(["small", "large", "real"], values)
    assert_close(moments.r2, [0, 0, 1])
    assert list(moments.deviations[:2]) == [1, 1]
