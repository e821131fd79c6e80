"""Tests for how the feature jobs update a workspace, including reruns and interrupted runs."""

from datetime import date

import pytest
from hazecast.jobs.store import import_readings
from hazecast.operators.cleaning import clean
from hazecast.schema import LIVE_PAYLOADS_SCHEMA
from tests import builders
from tests.builders import column, hour


@pytest.fixture
def history(spark, workspace) -> None:
    """Import five readings for station 1, each with a pm25 of 12 (an AQI of 50)."""
    import_readings(builders.readings(spark, [{"pm25": 12}] * 5), workspace)


def sizes(workspace) -> list[int]:
    tables = (workspace.raw_history, workspace.feature_store, workspace.feature_backup)
    return [table.read().count() if table.exists() else 0 for table in tables]


def test_stations_outside_batch_count_towards_sparsity_but_are_not_segmented(
    spark, segmented
):
    rows = [{"station_id": 2, "pm25": 5}] * 100 + [{"pm25": 12, "co": 1}] * 5
    readings = builders.readings(spark, rows)
    cleaned = clean(readings, stations=readings.where("station_id = 1"))
    assert cleaned.series.long is None
    assert column(cleaned.series.rows(), "co") == [None] * 5
