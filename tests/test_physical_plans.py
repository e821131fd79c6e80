"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from hazecast.operators.cleaning import clean
from hazecast.plans import cleaning, forecasting, indexing, storage
from hazecast.plans.tables import load


@pytest.fixture
def plan(spark, small_data, capsys):
    def explain(query) -> str:
        df: DataFrame = query(spark, small_data)
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def cleaned_series(spark, data_dir: str) -> DataFrame:
    return clean(load(spark, data_dir, "readings")).series.rows()


@pytest.mark.parametrize(
    "query",
    [
        cleaned_series,
        indexing.hourly_aqi_trend,
    ],
)
def test_chained_series_transforms_use_single_shuffle(plan, query):
    operator_names = operators(plan(query))
    assert operator_names.count("Exchange") == 1
    assert operator_names.count("MapInArrow") <= 1
    assert "BatchEvalPython" not in operator_names


def test_forecast_shuffles_full_rows_only_for_latest_timestamps(plan):
    plan_text = plan(forecasting.forecast_frame)
    assert re.search(r"dense_rank\(ts#\d+\), 48, Partial", plan_text)
    narrowest_schema = min(re.findall(r"ReadSchema: struct<(.*)>", plan_text), key=len)
    assert set(re.findall(r"(\w+):", narrowest_schema)) == {
        "doc_id",
        "station_id",
        "ts",
        "aqi",
        "inserted_at",
    }


def test_time_range_filter_is_pushed_down(plan):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts", plan(storage.scan_features)
    )


@pytest.mark.parametrize("query", [cleaning.dedupe_keep_last, storage.latest_rows])
def test_window_group_limit_applies_before_shuffle(plan, query):
    operator_names = operators(plan(query))
    assert operator_names.index("WindowGroupLimit") < operator_names.index("Exchange")
