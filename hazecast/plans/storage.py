"""Queries that read the feature store, or modify a temporary copy and return the result."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.sql import column_list
from hazecast.jobs import store
from hazecast.jobs.audit import record_run
from hazecast.jobs.export import export_csv
from hazecast.operators.cleaning import INSERTION_ORDER, deduplicate_by_timestamp
from hazecast.operators.dedupe import top_n_per_key
from hazecast.operators.profiles import find_duplicate_groups
from hazecast.plans.tables import (
    RUN_TIME,
    create_seeded_workspace,
    create_empty_workspace,
    load,
    table_path,
)
from hazecast.schema import RAW_COLUMNS, READING_KEY, STATION, TS, get_existing_columns
from hazecast.scratch import new_scratch_path
from hazecast.sources.table import Table, read_rows


def _with_merge_actions(table: Table, changes: DataFrame) -> DataFrame:
    return (
        table.read().join(changes, list(READING_KEY), "left").fillna("kept", "action")
    )


def export_store_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature store to CSV, newest rows first, and read the export back."""
    return export_csv(
        load(spark, data_dir, "feature_store"), new_scratch_path(spark, "export")
    )


def compact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store and return each remaining row with its count of removed duplicates."""
    table = create_seeded_workspace(spark, data_dir, store=True).feature_store
    groups = find_duplicate_groups(table.read(), list_ids=False)
    store.deduplicate_store(table)
    deduped = table.read()
    join_condition = (deduped[STATION] == groups[STATION]) & deduped[TS].eqNullSafe(
        groups[TS]
    )
    return (
        deduped.join(groups, join_condition, "left")
        .select("doc_id", deduped[STATION], deduped[TS], "aqi", "inserted_at", "n_rows")
        .selectExpr("* EXCEPT (n_rows)", "coalesce(n_rows - 1, 0) AS removed_rows")
    )


def delete_constant_aqi(
    spark: SparkSession, data_dir: str, condition: str = store.PLACEHOLDER_CONDITION
) -> DataFrame:
    """Delete rows matching ``condition`` (the placeholder AQI by default) and return the rest."""
    table = create_seeded_workspace(spark, data_dir, store=True).feature_store
    store.delete_where(table, condition)
    return table.read().select("doc_id", *READING_KEY, "aqi")


def truncate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the store and return one row counting deleted rows, remaining rows and columns."""
    table = create_seeded_workspace(spark, data_dir, store=True).feature_store
    report = store.truncate(table, confirmed=True)
    truncated = table.read()
    return truncated.selectExpr(
        f"{report.rows_removed}L AS rows_deleted",
        "count(*) AS rows_after",
        f"{len(truncated.columns)} AS columns_after",
    )


def upsert_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming text readings and return the raw history with each row's merge action."""
    workspace = create_seeded_workspace(spark, data_dir, raw_history=True)
    changes = store.upsert_text_readings(
        load(spark, data_dir, "incoming_readings"), workspace
    )
    return _with_merge_actions(workspace.raw_history, changes)


def upsert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch with a different schema and return the store with each row's merge action."""
    table = create_empty_workspace(spark).feature_store
    table.replace(
        deduplicate_by_timestamp(
            load(spark, data_dir, "feature_store"), INSERTION_ORDER
        )
    )
    batch = deduplicate_by_timestamp(
        load(spark, data_dir, "feature_batch"), ["batch_seq"]
    )
    merged = _with_merge_actions(table, store.upsert(table, batch))
    return merged.select(
        *get_existing_columns(merged, RAW_COLUMNS),
        "aqi",
        "city",
        "inserted_at",
        "action",
    )


def append_new_features(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Append the batch rows that are not yet in the store and read them back."""
    table = create_seeded_workspace(spark, data_dir, store=True).feature_store
    batch = load(spark, data_dir, "feature_batch")
    appended = store.append_new_rows(
        table, batch, run_time, order="batch_seq DESC"
    ).rows
    return appended.select(
        *get_existing_columns(batch, RAW_COLUMNS), "aqi", "city", "inserted_at"
    )


def scan_features(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = datetime(2024, 2, 15),
    end: datetime | None = datetime(2024, 4, 1),
) -> DataFrame:
    """Return the stored rows in an inclusive time range; either bound may be None."""
    df = read_rows(spark, table_path(data_dir, "feature_store"), start, end)
    return df.drop("doc_id", "metadata")


def scan_updated_store(
    spark: SparkSession, data_dir: str, days: int = 7, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Append the pending batch and return the last ``days`` days, scanning only their files."""
    table = create_seeded_workspace(spark, data_dir, store=True).feature_store
    store.append_new_rows(
        table, load(spark, data_dir, "feature_batch"), run_time, order="batch_seq DESC"
    )
    df = table.read_between(run_time - timedelta(days=days), run_time)
    return df.select(
        *get_existing_columns(df, RAW_COLUMNS), "aqi", "city", "inserted_at"
    )


def latest_rows(
    spark: SparkSession, data_dir: str, count: int = 24, sort_by: str = TS
) -> DataFrame:
    """Return the top ``count`` stored rows per station by ``sort_by`` (latest by default)."""
    order_by = column_list([sort_by, "doc_id"], "DESC NULLS LAST")
    top_rows = top_n_per_key(
        load(spark, data_dir, "feature_store"), [STATION], order_by, count, "row_rank"
    )
    return top_rows.select(STATION, "row_rank", "doc_id", TS, "aqi", "pm25")


def run_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Record two hourly runs over the pending batch and return the run log."""
    run_log = create_empty_workspace(spark).run_log
    batch, stations = (
        load(spark, data_dir, name) for name in ("feature_batch", "stations")
    )
    for executed_at in (run_time, run_time + timedelta(hours=1)):
        record_run(run_log, "hourly_feature_job", executed_at, batch, stations)
    return run_log.read()
