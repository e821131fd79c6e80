"""Tests that job results are unchanged when a station is a hot key, too large for one task."""

import pytest

from hazecast.operators.hot_keys import fits_broadcast, look_up
from hazecast.operators.series import Series
from tests import builders
from tests.comparison import assert_same_rows


def test_hot_station_joins_lookup_table_too_large_to_broadcast(
    spark, segmented, monkeypatch
):
    monkeypatch.setattr("hazecast.operators.hot_keys.MAX_BROADCAST_BYTES", 1000)
    readings = builders.readings(
        spark, [{}] * 90 + [{"station_id": 2}, {"station_id": 3}]
    )
    lookup_df = spark.range(1, 3).selectExpr(
        "id AS station_id", "sequence(1, 500 * id) AS weights"
    )
    assert not fits_broadcast(lookup_df, most_rows=2) and fits_broadcast(
        lookup_df.drop("weights"), 2
    )
    expected = readings.join(lookup_df, "station_id", "left")
    assert_same_rows(look_up(readings, lookup_df, ["station_id"]), expected)
    assert_same_rows(Series.of(readings).look_up(lookup_df).rows(), expected)
