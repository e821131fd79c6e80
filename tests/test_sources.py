"""Tests for parser rejection reasons and loading backups from folders."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hazecast.schema import LIVE_PAYLOADS_SCHEMA
from hazecast.session import create_local_df
from hazecast.sources.backups import load_backup_folder, load_backups
from tests import builders
from tests.builders import column, hour

# The responses and files below are synthetic, and most are intentionally malformed.


def test_rejected_backups_include_reason(spark):
    reason_by_content = {
        None: "empty file",
        "\r\n\n": "empty file",
        "aqi\n1": "no time column",
        'timestamp,city\n2024-01-01,"open ""': "unclosed quote",
        "timestamp\n2024-01-01,": "a line is longer than the header",
    }
    long_name = "far, " * 20_000
    valid_csv = f'"timestamp",city\n2024-01-01,"{long_name}"\n2024-01-02,5" gauge\n2024-01-03,""'
    files = [
        (i, i, "features.csv", content)
        for i, content in enumerate([*reason_by_content, valid_csv])
    ]
    valid_df, rejected_df = load_backups(
        create_local_df(spark, files, builders.BACKUPS_SCHEMA)
    )
    assert column(rejected_df, "reason", "file_id") == list(reason_by_content.values())
    assert column(valid_df, "city") == [long_name, '5" gauge', None]


def make_station_folder(root: Path, station_id: int) -> Path:
    folder = root / "backups" / f"station_id={station_id}"
    folder.mkdir(parents=True, exist_ok=True)
    return folder


def test_backup_folder_prefers_csv_and_falls_back_to_parquet(spark, tmp_path):
    table = pa.table({"timestamp": [hour(0), hour(0), hour(1)], "aqi": [1, 2, 3]})
    pq.write_table(table, make_station_folder(tmp_path, 1) / "old.parquet")
    assert column(load_backup_folder(spark, str(tmp_path / "backups")).rows, "aqi") == [
        2,
        3,
    ]

    (make_station_folder(tmp_path, 2) / "a.csv").write_text(
        "aqi,timestamp\n4,2024-01-01\n5,2024-01-02"
    )
    (make_station_folder(tmp_path, 2) / "b.csv").write_text(
        "timestamp,aqi\n2024-01-02,6\n"
    )
    loaded_df = load_backup_folder(spark, str(tmp_path / "backups")).rows
    assert column(loaded_df, "aqi") == [4, 6]
    assert column(loaded_df, "station_id") == [2, 2]
