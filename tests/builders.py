"""Builders for small test DataFrames. All stations, locations and readings are synthetic."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from hazecast.schema import (
    MEASURES,
    READINGS_SCHEMA,
    MODEL_SAVES_SCHEMA,
    STORED_ROWS_SCHEMA,
)
from hazecast.session import create_local_df
from hazecast.sources import files

NAN, INF = float("nan"), float("inf")

# Series start just before a month boundary and span a daylight saving time transition.
START = datetime(2024, 2, 29, 12)
RUN_TIME = datetime(2024, 4, 10, 12)

STORED_MEASURES = tuple(name for name in MEASURES if name != "co")
STATIONS_SCHEMA = (
    "station_id bigint, city string, latitude double, longitude double, timezone string, "
    "is_default boolean"
)
ARCHIVE_SCHEMA = (
    "archive_id bigint, station_id bigint, start_date date, end_date date, "
    "fetched_at timestamp_ntz, payload string"
)
BACKUPS_SCHEMA = "file_id bigint, station_id bigint, file_name string, content string"


def hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


@contextmanager
def settings(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark options. They are unset on exit, not restored to earlier values."""
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in options:
            spark.conf.unset(name)


@contextmanager
def failing_commits(
    monkeypatch: pytest.MonkeyPatch, table_name: str, spared: int = 0
) -> Iterator[None]:
    """Fail a table's commits after their data is written, letting the first ``spared`` succeed."""
    original_write_json = files.write_json
    commit_counter = count()

    def failing_write_json(spark: SparkSession, path: str, content: object) -> None:
        if f"/{table_name}/versions/" in path and next(commit_counter) >= spared:
            raise OSError("the disk is full")
        original_write_json(spark, path, content)

    with monkeypatch.context() as patch:
        patch.setattr(files, "write_json", failing_write_json)
        yield


def readings(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Build raw readings, defaulting to station 1, hourly times and increasing ``ingest_seq``."""
    defaults = (
        {"ingest_seq": n, "station_id": 1, "ts": hour(n)} for n in range(len(rows))
    )
    return create_local_df(
        spark, [base | row for base, row in zip(defaults, rows)], READINGS_SCHEMA
    )


def stored_features(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Build feature store rows, with the same station and time defaults as ``readings``."""
    defaults = (
        {"doc_id": n + 1, "station_id": 1, "ts": hour(n), "inserted_at": START}
        for n in range(len(rows))
    )
    return create_local_df(
        spark, [base | row for base, row in zip(defaults, rows)], STORED_ROWS_SCHEMA
    )


def stations(spark: SparkSession, last: int = 3) -> DataFrame:
    """Build stations 1 to ``last``, with coordinates equal to the ID. Station 1 is the default."""
    rows = [
        (n, f"Town {n}", float(n), float(n), "UTC", n == 1) for n in range(1, last + 1)
    ]
    return create_local_df(spark, rows, STATIONS_SCHEMA)


def saves(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Build saved models. The default is ``1 + 2 * pm25`` for station 1, with a median of 10."""
    defaults = {
        "station_id": 1,
        "model_name": "ridge_regression",
        "trained_at": START,
        "model_version": "1.0",
        "metrics": {"rmse": 5.0},
        "feature_names": ["pm25"],
        "intercept": 1.0,
        "weights": [2.0],
        "medians": [10.0],
    }
    records = [{"save_id": n, **defaults, **row} for n, row in enumerate(rows)]
    return create_local_df(spark, records, MODEL_SAVES_SCHEMA)


def generate_hourly_rows(
    row_counts: Mapping[int, int], seed: int = 0, missing: float = 0.1
) -> list[dict]:
    """Generate hourly rows per station with missing values. AQI tracks temperature lagged 24h."""
    rng = np.random.default_rng(seed)
    means = dict(zip(MEASURES, (30, 60, 40, 45, 3, 20, 15, 60, 6, 180, 1000)))
    rows = []
    for station_id, row_count in row_counts.items():
        num_hours = row_count + 24
        series = {
            name: mean + rng.normal(0, 2, num_hours).round(1)
            for name, mean in means.items()
        }
        series["aqi"] = np.roll(series["temperature"], 24) * 10 + rng.normal(
            0, 3, num_hours
        )
        for n in range(row_count):
            measures = {
                k: float(v[n + 24]) for k, v in series.items() if rng.random() > missing
            }
            rows.append({"station_id": station_id, "ts": hour(n), **measures})
    return rows


def write_data_folder(folder: Path, **tables: DataFrame) -> str:
    """Write each table as Parquet into a data folder for the named queries to read."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def frame(df: DataFrame, *order_by: str) -> pd.DataFrame:
    """Convert to pandas, sorted by ``order_by`` (station and timestamp by default)."""
    sort_cols = list(order_by or ("station_id", "ts"))
    return df.toArrow().to_pandas().sort_values(sort_cols, ignore_index=True)


def column(df: DataFrame, name: str, order_by: str = "ts") -> list:
    """Collect one column's values, sorted by ``order_by``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def assert_close(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert approximate numeric equality, treating null and NaN as equal."""
    actual, expected = (
        np.asarray(values, dtype=float) for values in (actual, expected)
    )
    np.testing.assert_allclose(actual, expected, rtol=tolerance, atol=tolerance)
