"""Table write operations: upsert, append, deduplicate, compact and delete.

Each function commits atomically, so a failure partway through leaves the table unchanged. If
another writer commits first, the operation is retried against the new snapshot.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazecast.functions.sql import day, text, timestamp, with_columns
from hazecast.operators.cleaning import (
    INSERTION_ORDER,
    nullify_non_finite,
    deduplicate_by_timestamp,
)
from hazecast.operators.dedupe import keep_last, find_existing_keys, filter_new_rows
from hazecast.operators.profiles import aggregate
from hazecast.schema import RAW_COLUMNS, READING_KEY, TS
from hazecast.scratch import materialize
from hazecast.session import run_concurrently
from hazecast.sources.rejects import report_rejects
from hazecast.sources.table import DAY, ROW_ID, Day, Snapshot, StreamPosition, Table
from hazecast.sources.text_readings import LINE_ORDER, validate_lines
from hazecast.workspace import Workspace

log = logging.getLogger(__name__)

# Matches the placeholder AQI that a broken feed writes instead of a measured value.
PLACEHOLDER_CONDITION = "aqi = 150"


def import_readings(readings: DataFrame, workspace: Workspace) -> None:
    """Initialize the raw history from logged readings, keeping the last arrival per timestamp."""
    workspace.raw_history.replace(
        deduplicate_by_timestamp(readings).select(*RAW_COLUMNS)
    )


def upsert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str] = READING_KEY,
    newer_by: Sequence[str] = (),
    position: StreamPosition | None = None,
    is_partitioned: bool = False,
) -> DataFrame:
    """Upsert a batch into a table, adding columns as needed. Both must be unique on ``keys``.

    A batch row replaces the whole stored row; with ``newer_by``, only if it is greater in those
    columns. Only day partitions with a matching key are rewritten, so inserting new hours rewrites
    nothing. Returns the batch's keys with their ``action``, ``inserted`` or ``updated``.
    Set ``is_partitioned`` if the batch is already partitioned by day; it is then written without
    repartitioning, unless ``newer_by`` is given.
    """
    keys, keep_partitioning = list(keys), is_partitioned and not newer_by
    batch_keys_df = batch.select(*(col(key).alias(f"_new_{key}") for key in keys))
    join_condition = [col(key).eqNullSafe(col(f"_new_{key}")) for key in keys]

    def merge(snapshot: Snapshot) -> DataFrame:
        matched_df = snapshot.read_near(batch).join(
            batch_keys_df, join_condition, "left_semi"
        )
        days = snapshot.days_of(matched_df)
        upserts_df = batch
        if newer_by and days:
            upserts_df = keep_last(
                matched_df.unionByName(batch, allowMissingColumns=True), keys, newer_by
            )
        unmatched_df = snapshot.read(days, like=batch).join(
            batch_keys_df, join_condition, "left_anti"
        )
        unmatched_df = (
            snapshot.deal_by_day(unmatched_df) if keep_partitioning else unmatched_df
        )
        merged_df = unmatched_df.unionByName(upserts_df, allowMissingColumns=True)
        snapshot.commit(merged_df, days, position, keys, is_dealt=keep_partitioning)
        return matched_df

    updated_df = find_existing_keys(batch, table.change(merge), keys).selectExpr(
        "*", "'updated' AS action"
    )
    return (
        batch.select(keys).join(updated_df, keys, "left").fillna("inserted", "action")
    )


def upsert_text_readings(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Validate a text batch and upsert it into the raw history; returns the ``upsert`` result."""
    valid_df, rejects_df = validate_lines(lines)
    latest_df = keep_last(valid_df, READING_KEY, LINE_ORDER).select(*RAW_COLUMNS)
    batch, _ = run_concurrently(
        workspace.spark,
        lambda: materialize(latest_df, "corrections"),
        lambda: report_rejects(rejects_df, workspace.rejects("incoming_readings")),
    )
    return upsert(workspace.raw_history, batch)


def insert_audit_columns(run_time: datetime) -> dict[str, str]:
    """Return SQL expressions for ``inserted_at`` and a null row id, which the table assigns."""
    return {ROW_ID: "CAST(NULL AS BIGINT)", "inserted_at": timestamp(run_time)}


@dataclass(frozen=True)
class AppendReport:
    """Counts of a batch's inserted, skipped and rejected rows."""

    inserted: int
    skipped: int
    refused: int
    change: Snapshot = field(repr=False)

    @property
    def rows(self) -> DataFrame:
        """The inserted rows, read back from the store."""
        return self.change.read()


class NewRows(NamedTuple):
    """A batch's timestamped ``rows`` missing from a given store ``version``, partitioned by day."""

    version: int
    rows: DataFrame


def append_new_rows(
    store: Table,
    batch: DataFrame,
    run_time: datetime,
    order: str | None = None,
    backfill: bool = False,
    position: StreamPosition | None = None,
    labels: Mapping[str, str] | None = None,
    unseen: NewRows | None = None,
) -> AppendReport:
    """Append rows whose station and timestamp are not yet stored; existing rows are never updated.

    If the batch has duplicate keys, pass a SQL ``order``; the first row per key is kept.
    Rows with a null timestamp are rejected, but a batch with no timestamp column is appended whole.
    New rows get an id, ``inserted_at``, run metadata, and any ``labels`` as a map.
    Passing precomputed ``unseen`` rows avoids a shuffle if the store has not changed since.
    """
    has_timestamp = TS in batch.columns
    ts_expr = TS if has_timestamp else "CAST(NULL AS TIMESTAMP_NTZ)"
    total_count, non_null_count, start_date, end_date = batch.selectExpr(
        "count(*)",
        f"count({ts_expr})",
        f"date(min({ts_expr}))",
        f"date(max({ts_expr}))",
    ).first()
    valid_df, valid_count = (
        (batch.where(f"{TS} IS NOT NULL"), non_null_count)
        if has_timestamp
        else (batch, total_count)
    )
    map_args = ", ".join(
        text(part) for entry in (labels or {}).items() for part in entry
    )
    label_columns = {"labels": f"map({map_args})"} if labels else {}

    def append(snapshot: Snapshot) -> AppendReport:
        if (
            use_precomputed := unseen is not None
            and unseen.version == snapshot.version.number
        ):
            new_df = unseen.rows
        else:
            new_df = (
                filter_new_rows(
                    valid_df, snapshot.read_near(valid_df), READING_KEY, order
                )
                if has_timestamp
                else valid_df
            )
        metadata_expr = (
            f"struct({backfill} AS backfill, {day(start_date)} AS batch_start, {day(end_date)} AS batch_end, "
            f"{record_count_expr(snapshot.read((), like=valid_df), valid_count)} AS num_records)"
        )
        audit_columns = {
            **label_columns,
            **insert_audit_columns(run_time),
            "metadata": metadata_expr,
        }
        output_df = with_columns(nullify_non_finite(new_df), audit_columns)
        change, inserted_count, _ = snapshot.commit(
            output_df, position=position, is_dealt=use_precomputed
        )
        return AppendReport(
            inserted_count,
            valid_count - inserted_count,
            total_count - valid_count,
            change,
        )

    report = store.change(append)
    log.info("%s: %s", store.path, report)
    return report


def record_count_expr(stored_df: DataFrame, count: int) -> str:
    """Return SQL for a run's row count: bigint, or int (null on overflow) for a legacy schema."""
    is_int_column = "num_records:int" in dict(stored_df.dtypes).get("metadata", "")
    return f"try_cast({count}L AS INT)" if is_int_column else f"{count}L"


@dataclass(frozen=True)
class RemovalReport:
    """A table's row counts before and after a delete."""

    rows_before: int
    rows_after: int

    @property
    def rows_removed(self) -> int:
        """The number of rows deleted."""
        return self.rows_before - self.rows_after

    @property
    def percent_removed(self) -> float:
        """The percentage of rows deleted."""
        return 100 * self.rows_removed / self.rows_before if self.rows_before else 0.0

    def __str__(self) -> str:
        return (
            f"{self.rows_before} rows before, {self.rows_after} after, "
            f"{self.rows_removed} removed ({self.percent_removed:.2f}%)"
        )


class CleanupScan(NamedTuple):
    """Counts of a table's ``rows``, condition ``matches`` and duplicates (``repeats``), plus the
    affected day partitions (``days``) and their total row count."""

    rows: int
    matches: int
    repeats: int
    days: list[Day]
    rows_in_days: int


def scan_for_cleanup(
    snapshot: Snapshot, condition: str = "false", keys: Sequence[str] = ()
) -> CleanupScan:
    """Count in one pass the rows matching a SQL condition and duplicate ``keys`` among the rest."""
    flagged_df = snapshot.partitioned.selectExpr(
        DAY, *keys, f"({condition}) IS TRUE AS _matches"
    )
    key_counts_df = aggregate(
        flagged_df, [DAY, *keys], "count(*) AS size", "count_if(_matches) AS matches"
    )
    duplicates_expr = "sum(greatest(size - matches - 1, 0))" if keys else "0"
    day_stats = aggregate(
        key_counts_df,
        [DAY],
        "sum(size) size",
        "sum(matches) matches",
        f"{duplicates_expr} repeats",
    )
    day_stats = day_stats.withColumn(DAY, col(DAY).cast("string")).collect()
    affected = [row for row in day_stats if row.matches or row.repeats]
    totals = (
        sum(row[name] for row in day_stats) for name in ("size", "matches", "repeats")
    )
    return CleanupScan(
        *totals, [row[DAY] for row in affected], sum(row.size for row in affected)
    )


def _overwrite_affected_days(
    store: Table,
    scan_fn: Callable[[Snapshot], CleanupScan],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> RemovalReport:
    """Overwrite the day partitions found by ``scan_fn`` with the rows that ``filter_fn`` keeps."""

    def overwrite(snapshot: Snapshot) -> RemovalReport:
        scan = scan_fn(snapshot)
        if not scan.days:
            return RemovalReport(scan.rows, scan.rows)
        written = snapshot.commit(filter_fn(snapshot.read(scan.days)), scan.days)
        return RemovalReport(
            scan.rows, scan.rows - scan.rows_in_days + written.row_count
        )

    report = store.change(overwrite)
    log.info("%s: %s", store.path, report)
    return report


def deduplicate_store(store: Table) -> RemovalReport:
    """Keep only the most recently inserted row for each station and timestamp."""
    return _overwrite_affected_days(
        store,
        lambda snapshot: scan_for_cleanup(snapshot, keys=READING_KEY),
        lambda df: keep_last(df, READING_KEY, INSERTION_ORDER),
    )


def delete_where(store: Table, condition: str = PLACEHOLDER_CONDITION) -> RemovalReport:
    """Delete the rows for which a SQL condition is true; rows where it is null are kept."""
    return _overwrite_affected_days(
        store,
        lambda snapshot: scan_for_cleanup(snapshot, condition),
        lambda df: df.where(f"({condition}) IS NOT TRUE"),
    )


def truncate(store: Table, confirmed: bool = False) -> RemovalReport:
    """Delete every row but keep the schema. Raises ``PermissionError`` unless ``confirmed``."""
    if not confirmed:
        raise PermissionError(f"emptying {store.path} needs explicit confirmation")
    return delete_where(store, "true")


def compact_partitions(table: Table) -> list[Day]:
    """Compact each day partition that spans several directories into one; returns those days."""

    def compact(snapshot: Snapshot) -> list[Day]:
        days = [
            partition
            for partition, changes in snapshot.changes.items()
            if len(changes) > 1
        ]
        if days:
            snapshot.commit(snapshot.read(days), days)
        return days

    return table.change(compact)
