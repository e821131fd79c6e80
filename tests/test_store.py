"""Tests for mutable tables and the jobs that modify them."""

import csv
import json
from dataclasses import astuple
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazecast.jobs import store
from hazecast.jobs.export import STATUS_FILE, export_csv
from hazecast.jobs.repair import repair_store
from hazecast.jobs.reports import check_quality
from hazecast.scratch import get_checkpoint_folder, materialize, scratch_scope
from hazecast.sources import files
from hazecast.sources.table import (
    DAY,
    RETENTION_SETTING,
    ConcurrentWriteError,
    StreamPosition,
    Table,
    read_rows,
)
from tests import builders
from tests.builders import NAN, RUN_TIME, column, hour
from tests.comparison import assert_same_rows

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 15) for month in (1, 2, 3))


@pytest.fixture
def table(spark, workspace) -> Table:
    rows = [
        {"ts": JANUARY, "aqi": 1},
        {"ts": FEBRUARY, "aqi": 150},
        {"ts": MARCH, "aqi": 3, "city": "first"},
        {"ts": MARCH, "aqi": NAN, "city": "second"},
        {"ts": None},
    ]
    workspace.feature_store.replace(builders.stored_features(spark, rows))
    return workspace.feature_store


def ids(df) -> list[int]:
    return column(df, "doc_id", "doc_id")


def test_failed_write_leaves_table_unchanged(table):
    before = table.read().toArrow()
    failing_df = table.read().where(
        "IF(aqi = 3, raise_error('lost an executor'), true)"
    )
    with pytest.raises(Exception, match="lost an executor"):
        table.replace(failing_df)
    assert_same_rows(table.read().drop("metadata"), before.drop("metadata"))
    assert table.replace(table.read().limit(1)).row_count == 1
    assert not table.expired_folders()


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_folders = {
        name for name in table.snapshot().folders if not name.endswith("2024-02-15")
    }
    batch_df = builders.readings(
        spark, [{"ts": FEBRUARY, "co": 2}, {"ts": RUN_TIME, "co": 4}]
    )
    changes_df = store.upsert(table, batch_df)
    assert column(changes_df, "action") == ["updated", "inserted"]
    assert len(unaffected_folders) == 3 and unaffected_folders < set(
        table.snapshot().folders
    )
    merged_df = table.read().where("ts IS NOT NULL")
    assert column(merged_df, "co") == [None, 2, None, None, 4]
    assert column(merged_df, "aqi")[:2] == [1, None]


def test_upsert_creates_table_and_keeps_files_sorted_by_key(spark, workspace):
    rows = builders.generate_hourly_rows({2: 12, 1: 12})[::-1]
    for _ in range(2):
        store.upsert(workspace.raw_history, builders.readings(spark, rows))
    stored_df = workspace.raw_history.read().select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    keys = builders.frame(stored_df, "file_name", "row_index")[["station_id", "ts"]]
    assert keys.equals(
        builders.frame(builders.readings(spark, rows))[["station_id", "ts"]]
    )


def test_append_skips_existing_keys_and_rejects_null_timestamps(spark, table):
    rows = [
        {"ts": JANUARY},
        {"ts": hour(0), "co": 1},
        {"ts": hour(0), "co": 2},
        {"ts": None},
    ]
    batch_df = builders.readings(spark, rows)
    first_report = store.append_new_rows(table, batch_df, RUN_TIME, "ingest_seq DESC")
    rerun_report = store.append_new_rows(table, batch_df, RUN_TIME, "ingest_seq DESC")
    assert (first_report.inserted, first_report.skipped, first_report.refused) == (
        1,
        2,
        1,
    )
    assert (rerun_report.inserted, rerun_report.skipped, rerun_report.refused) == (
        0,
        3,
        1,
    )
    (inserted_row,) = table.read().where("doc_id > 5").collect()
    assert (inserted_row.co, inserted_row.inserted_at) == (2, RUN_TIME)
    assert tuple(inserted_row.metadata) == (False, JANUARY.date(), hour(0).date(), 3)


def test_deduplication_keeps_retained_rows_intact(table):
    report = store.deduplicate_store(table)
    assert (report.rows_before, report.rows_after, report.percent_removed) == (5, 4, 20)
    assert column(table.read(), "city", "doc_id") == [None, None, "second", None]
    assert store.deduplicate_store(table).rows_removed == 0


def test_delete_can_empty_partition_and_keeps_rows_with_missing_values(table):
    assert store.delete_where(table).rows_removed == 1
    assert ids(table.read()) == [1, 3, 4, 5]
    assert store.delete_where(table).rows_removed == 0


def test_truncate_requires_confirmation_and_preserves_schema(spark, table):
    schema = table.read().schema
    with pytest.raises(PermissionError):
        store.truncate(table)
    assert store.truncate(table, confirmed=True).rows_removed == 5
    assert table.read().schema == schema
    store.append_new_rows(table, builders.readings(spark, [{"ts": JANUARY}]), RUN_TIME)
    assert [doc_id > 5 for doc_id in ids(table.read())] == [True]


@pytest.mark.parametrize("layout", ["by day", "undivided", "plain Parquet by day"])
def test_time_range_bounds_are_inclusive_and_optional(spark, table, tmp_path, layout):
    path = str(tmp_path / "copy")
    if layout.startswith("plain"):
        table.snapshot().partitioned.write.partitionBy(DAY).parquet(path)
    else:
        Table(spark, path, time_column="ts" if layout == "by day" else None).replace(
            table.read()
        )
    assert ids(read_rows(spark, path, JANUARY, FEBRUARY)) == [1, 2]
    assert ids(read_rows(spark, path, start=FEBRUARY)) == [2, 3, 4]
    assert ids(read_rows(spark, path, end=JANUARY)) == [1]
    assert ids(read_rows(spark, path)) == [1, 2, 3, 4, 5]


def get_scan_metrics(df) -> tuple[str, int]:
    """Run a single-scan query and return its partition filters and the number of files read."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return (
        scan.metadata().apply("PartitionFilters"),
        scan.metrics().apply("numFiles").value(),
    )


@pytest.fixture
def fortnight(spark, workspace) -> Table:
    """Return a table of two stations' rows spanning 15 dates, written from multiple partitions."""
    df = builders.stored_features(
        spark, builders.generate_hourly_rows({1: 14 * 24, 2: 14 * 24})
    )
    workspace.raw_history.replace(df.repartition(4))
    return workspace.raw_history


def test_time_range_reads_use_partition_pruning(spark, fortnight):
    assert get_scan_metrics(fortnight.read()) == ("[]", 15)
    filters, file_count = get_scan_metrics(fortnight.read_between(hour(30), hour(60)))
    assert f"{DAY}#" in filters and "2024-03-01" in filters and file_count == 3
    assert get_scan_metrics(fortnight.read_between(None, hour(11)))[1] == 1
    batch_df = builders.stored_features(
        spark, [{"ts": hour(0)}, {"ts": hour(200)}, {"ts": RUN_TIME}]
    )
    assert get_scan_metrics(fortnight.snapshot().read_near(batch_df))[1] == 2


def count_rows_on_disk(table: Table) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in Path(table.path).rglob("*.parquet")
    )


def test_single_row_upsert_rewrites_one_partition(spark, fortnight):
    store.upsert(
        fortnight, builders.stored_features(spark, [{"ts": hour(100), "aqi": 7}])
    )
    assert count_rows_on_disk(fortnight) == 2 * 14 * 24 + 2 * 24
    fortnight.free_space()
    assert count_rows_on_disk(fortnight) == fortnight.read().count() == 2 * 14 * 24


def test_skewed_partition_is_written_by_multiple_tasks(spark, workspace):
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id AS station_id", "TIMESTAMP_NTZ'2024-03-01' AS ts", "rand(1) AS aqi"
    )
    with builders.settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        assert workspace.raw_history.replace(skewed_df).row_count == 40_000
    assert len(workspace.raw_history.read().inputFiles()) >= 4


def test_hourly_appends_avoid_rewrites_and_can_be_compacted(spark, table):
    for n in range(4):
        store.append_new_rows(
            table, builders.readings(spark, [{"ts": hour(n)}]), RUN_TIME
        )
    assert count_rows_on_disk(table) == 9
    ids_before = ids(table.read())
    assert (
        ids(
            table.snapshot().read_near(
                builders.stored_features(spark, [{"ts": hour(2)}])
            )
        )
        == ids_before[5:]
    )

    assert store.compact_partitions(table) == ["2024-02-29"]
    assert len(table.snapshot().folders) == 5
    assert ids(table.read()) == ids_before and len(set(ids_before)) == 9


def test_upsert_of_new_keys_is_append_only(spark, fortnight):
    store.upsert(
        fortnight,
        builders.stored_features(spark, [{"ts": hour(100.5)}, {"station_id": 3}]),
    )
    assert count_rows_on_disk(fortnight) == fortnight.read().count() == 2 * 14 * 24 + 2


def test_repair_is_atomic_and_leaves_no_stale_rows_on_disk(spark, table, monkeypatch):
    table.append(
        builders.stored_features(spark, [{"doc_id": 6, "ts": JANUARY, "aqi": 150}])
    )
    raw_df = builders.readings(
        spark, [{"ts": ts, "pm25": 12} for ts in (JANUARY, FEBRUARY, RUN_TIME)]
    )
    repair_args = (table, raw_df, builders.stations(spark), RUN_TIME)
    with builders.failing_commits(monkeypatch, "feature_store"), pytest.raises(OSError):
        repair_store(*repair_args)
    assert ids(table.read()) == [1, 2, 3, 4, 5, 6]

    assert astuple(repair_store(*repair_args)) == (6, 2, 1, 2, 5)
    repaired = table.read().select("doc_id", "ts", "aqi", "city", "aqi_lag1").toArrow()
    assert column(table.read().where("doc_id > 6"), "aqi_lag1") == [50, 50]
    assert ids(table.read())[:3] == [1, 4, 5] and count_rows_on_disk(table) == 5
    assert "aqi_target_day_1" not in table.read().columns

    assert astuple(repair_store(*repair_args)) == (5, 0, 0, 0, 5)
    assert_same_rows(table.read().select(repaired.column_names), repaired)


def test_disk_usage_stays_bounded_across_repeated_upserts(spark, table):
    with builders.settings(spark, {RETENTION_SETTING: "0"}):
        table = Table(spark, table.path)
    for n in range(6):
        changes_df = store.upsert(
            table, builders.stored_features(spark, [{"ts": JANUARY, "aqi": n}])
        )
        assert column(changes_df, "action") == ["updated"]
    assert count_rows_on_disk(table) == 6


def test_expired_folders_from_previous_runs_are_listed_but_not_deleted(
    spark, table, monkeypatch
):
    january_folder = table.snapshot().folders[0]
    monkeypatch.setattr("hazecast.sources.table._own_folders", {})
    with builders.settings(spark, {RETENTION_SETTING: "0"}):
        zero_retention_table = Table(spark, table.path)
    for _ in range(2):
        store.upsert(
            zero_retention_table, builders.stored_features(spark, [{"ts": JANUARY}])
        )
    assert table.expired_folders() == []
    assert zero_retention_table.expired_folders() == [january_folder]


def test_concurrent_append_during_deduplication_is_not_lost(spark, table, monkeypatch):
    original_write_json = files.write_json

    def write_json_after_concurrent_append(*args) -> None:
        monkeypatch.undo()
        store.append_new_rows(
            table, builders.readings(spark, [{"ts": MARCH, "station_id": 2}]), RUN_TIME
        )
        original_write_json(*args)

    stale_snapshot = table.snapshot()
    monkeypatch.setattr(files, "write_json", write_json_after_concurrent_append)
    assert store.deduplicate_store(table).rows_removed == 1
    assert column(table.read_between(MARCH, MARCH), "station_id", "doc_id") == [1, 2]
    with pytest.raises(ConcurrentWriteError):
        stale_snapshot.commit(stale_snapshot.read(), replacing=None)


def test_large_record_count_is_exact_or_null_on_overflow(spark, table):
    def evaluate_record_count(stored_df) -> int | None:
        return spark.sql(f"SELECT {store.record_count_expr(stored_df, 2**40)}").first()[
            0
        ]

    assert (
        evaluate_record_count(table.read().drop("metadata")),
        evaluate_record_count(table.read()),
    ) == (2**40, None)


def test_batch_without_timestamp_column_appends_all_rows_with_labels(spark, table):
    batch_df = builders.readings(spark, [{}, {}]).drop("ts")
    report = store.append_new_rows(
        table, batch_df, RUN_TIME, labels={"origin": "it's by hand"}
    )
    assert column(report.rows, "labels", "doc_id") == [{"origin": "it's by hand"}] * 2


def test_micro_batch_append_is_idempotent(spark, workspace):
    batch_df = builders.readings(spark, [{}])
    log_table = workspace.table("log")
    positions = [("a", 0), ("a", 0), ("a", 1), ("b", 0), ("a", 1), ("a", 2), ("b", 1)]
    rows_written = [
        log_table.append(batch_df, StreamPosition(*position)).row_count
        for position in positions
    ]
    assert rows_written == [1, 0, 1, 1, 0, 1, 1]
    assert log_table.read().count() == 5


def test_export_round_trips_losslessly_and_sorts_newest_first(spark, tmp_path):
    # Synthetic city names covering every case that needs CSV quoting.
    names = [
        ' a, "b" ',
        "x\r\ny",
        "x\ny",
        "x\ry",
        "\r",
        '"',
        '""',
        "\\",
        '\\"',
        "#",
        "霧 ø",
        "null",
    ]
    rows = [
        {"city": name, "ts": hour(n + 1e-6), "aqi": n / 3}
        for n, name in enumerate(names)
    ]
    source_df = builders.stored_features(spark, [*rows, {"ts": None}]).repartition(3)
    (tmp_path / "notes.csv").write_text("ts\n")

    def read_exported_timestamps() -> list[str]:
        timestamps = []
        for file in sorted(tmp_path.rglob("*.csv")):
            with file.open(newline="", encoding="utf-8") as csv_file:
                timestamps += [record["ts"] for record in csv.DictReader(csv_file)]
        return timestamps

    export_csv(source_df.limit(2), str(tmp_path))
    with builders.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exported_df = export_csv(source_df, str(tmp_path))
    assert_same_rows(
        exported_df.drop("metadata"), source_df.drop("doc_id", "metadata"), tolerance=0
    )
    timestamps = read_exported_timestamps()
    assert len(timestamps) == source_df.count() and timestamps == sorted(
        timestamps, reverse=True
    )

    export_csv(source_df.where("doc_id = 12"), str(tmp_path))
    assert read_exported_timestamps() == timestamps[:1]
    assert (tmp_path / "notes.csv").read_text() == "ts\n"


def test_export_is_marked_complete_only_after_publish(spark, tmp_path, monkeypatch):
    def raise_disk_full(*_) -> None:
        raise OSError("the disk is full")

    df = builders.stored_features(spark, [{}])
    status_path = tmp_path / STATUS_FILE
    export_csv(df, str(tmp_path))
    assert json.loads(status_path.read_text())["complete"]
    monkeypatch.setattr(files, "publish", raise_disk_full)
    with pytest.raises(OSError):
        export_csv(df, str(tmp_path))
    assert not json.loads(status_path.read_text())["complete"]


def test_export_of_empty_store_writes_no_files(spark, tmp_path):
    assert export_csv(
        builders.stored_features(spark, []), str(tmp_path / "export")
    ).isEmpty()
    assert not (tmp_path / "export").exists()


def test_quality_check_reports_schema_drift_and_missing_table(spark, table, tmp_path):
    table.append(builders.stored_features(spark, []).selectExpr("*", "1 AS surprise"))
    report = check_quality(spark, table.path, str(tmp_path / "nowhere"))
    assert (report.store.missing_columns, report.store.extra_columns) == (
        ("co",),
        ("surprise",),
    )
    assert not report.raw_history.found
    (station,) = report.stations.collect()
    assert (station.duplicate_rows, station.raw_rows, station.comparison) == (
        1,
        0,
        "MORE",
    )


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    assert get_checkpoint_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    with scratch_scope(spark):
        file = Path(
            materialize(spark.range(3), "numbers")
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert file.is_relative_to(get_checkpoint_folder(spark)) and file.exists()
    assert not file.exists()
