"""Day-partitioned Parquet or CSV tables with atomic commits.

Overwriting a partition in place loses it if the job fails midway. Instead, Spark writes each commit
to a new folder, partitioned by day, and a versioned manifest lists the commits for each day::

    data/part_change=00000007-1f3a9c2e/part_day=2024-03-15/part-*.parquet
    versions/7.json

Spark handles file listing, partition pruning and merging rows. Writers use optimistic concurrency:
a commit claims the version after the one it read, and is recomputed and retried on conflict.

A process only deletes superseded folders that it wrote itself. ``expired_folders`` lists
those left by earlier runs.
"""

import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import cached_property
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, expr, monotonically_increasing_id
from pyspark.sql.types import StructType

from hazecast.functions.sql import day, timestamp
from hazecast.schema import READING_KEY, TS, get_existing_columns
from hazecast.sources import files

# Partition columns. A day is identified by its date string, or by None for null timestamps.
CHANGE, DAY = "part_change", "part_day"
Day = str | None
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark config key for how long superseded folders are retained for in-flight readers.
RETENTION_SETTING = "spark.hazecast.retentionSeconds"

# Surrogate key. On write, nulls get an ID higher than any the table has ever contained.
ROW_ID = "doc_id"

# Options for a lossless CSV round trip, preserving whitespace, quotes, newlines and microseconds.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Feature rows are mostly doubles, which the default codec barely compresses.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

_MAX_ATTEMPTS = 8

# Maps each folder written by this process to the time it was superseded, or None if still active.
_own_folders: dict[str, float | None] = {}


class StreamPosition(NamedTuple):
    """Identifies a micro-batch by streaming query ID and batch ID."""

    query_id: str
    batch_id: int


class WriteResult(NamedTuple):
    """The result of a commit: a snapshot of only the written rows, plus the observed metrics."""

    change: "Snapshot"
    row_count: int
    totals: dict[str, Any]

    @property
    def rows(self) -> DataFrame:
        """The written rows, read back from storage."""
        return self.change.read()


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after the table was read. No data was lost or committed."""


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. ``changes`` maps each day to the commits holding its rows."""

    file_format: str
    time_column: str | None
    number: int = 0
    schema: dict | None = None
    changes: dict[str, list[str]] = field(default_factory=dict)
    stream_positions: dict[str, int] = field(default_factory=dict)
    last_row_id: int = 0
    written_at: float = 0.0

    @property
    def options(self) -> dict:
        return CSV_OPTIONS if self.file_format == "csv" else PARQUET_OPTIONS


class Table:
    """A versioned table at ``path``. The format and time column only apply on creation.

    The table is partitioned by the date of ``time_column``, or has one partition without it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: Literal["parquet", "csv"] = "parquet",
        time_column: str | None = TS,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.retention = float(spark.conf.get(RETENTION_SETTING, str(6 * 3600)))
        self._unwritten = _Manifest(file_format, time_column)

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of ``version``. Defaults to the latest, found by binary search."""
        if version is None:
            upper = 1
            while not self._lacks(upper):
                upper *= 2
            version = (
                bisect_left(range(upper), True, lo=upper // 2 + 1, key=self._lacks) - 1
            )
        if not version:
            return Snapshot(self, self._unwritten)
        return Snapshot(
            self,
            _Manifest(**files.read_json(self.spark, _manifest_path(self, version))),
        )

    def change[T](self, transaction: Callable[["Snapshot"], T]) -> T:
        """Run ``transaction`` against the latest snapshot, retrying on write conflicts."""
        for _ in range(_MAX_ATTEMPTS - 1):
            try:
                return transaction(self.snapshot())
            except ConcurrentWriteError:
                continue
        return transaction(self.snapshot())

    def append(
        self, df: DataFrame, position: StreamPosition | None = None
    ) -> WriteResult:
        """Append rows, adding any new columns to the schema."""
        return self.change(lambda snapshot: snapshot.commit(df, position=position))

    def replace(
        self,
        df: DataFrame,
        position: StreamPosition | None = None,
        is_dealt: bool = False,
    ) -> WriteResult:
        """Overwrite the table with ``df``. Use ``change`` if ``df`` is derived from this table."""
        return self.change(
            lambda snapshot: snapshot.commit(df, None, position, is_dealt=is_dealt)
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return not self._lacks(1)

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot; see ``Snapshot.read``."""
        return self.snapshot().read(like=like)

    def read_between(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read an inclusive time range, pruning the partitions outside it."""
        snapshot = self.snapshot()
        if snapshot.version.time_column is None:
            return between(snapshot.read(), start, end)
        return between(
            snapshot.partitioned, start, end, snapshot.version.time_column
        ).drop(DAY)

    def free_space(self, retention_seconds: float = 0.0) -> None:
        """Delete folders that this process wrote and superseded over ``retention_seconds`` ago."""
        cutoff = time.time() - retention_seconds
        for folder, superseded_at in _own_folders.copy().items():
            if (
                folder.startswith(f"{self.path}/data/")
                and (superseded_at or cutoff) < cutoff
            ):
                _own_folders.pop(folder, None)
                files.delete_owned_path(self.spark, folder)

    def expired_folders(self) -> list[str]:
        """List folders unreferenced by the last two versions or any in the retention period."""
        latest = snapshot = self.snapshot()
        retained = set(latest.folders)
        cutoff = time.time() - self.retention
        while snapshot.version.number and (
            snapshot is latest or snapshot.version.written_at > cutoff
        ):
            snapshot = self.snapshot(snapshot.version.number - 1)
            retained.update(snapshot.folders)
        all_folders = (
            f"{self.path}/{p}"
            for p in files.glob_paths(self.spark, self.path, "data/*/*=*")
        )
        pending_prefix = _change_path(self, f"{latest.version.number + 1:08d}")
        return [
            folder
            for folder in all_folders
            if folder < pending_prefix and folder not in retained
        ]

    def _lacks(self, version: int) -> bool:
        return not files.exists(self.spark, _manifest_path(self, version))


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of one table version, isolated from later commits."""

    table: Table
    version: _Manifest

    @property
    def changes(self) -> dict[Day, list[str]]:
        """A mapping from each day partition to the IDs of the commits holding its rows."""
        entries = self.version.changes.items()
        return {None if name == _NULL_PARTITION else name: ids for name, ids in entries}

    @property
    def folders(self) -> list[str]:
        """The partition folders referenced by this snapshot."""
        entries = self.version.changes.items()
        return sorted(
            f"{_change_path(self.table, c)}/{DAY}={d}"
            for d, ids in entries
            for c in ids
        )

    @cached_property
    def partitioned(self) -> DataFrame:
        """All rows, including the ``DAY`` column so that filters can prune partitions."""
        spark, manifest = self.table.spark, self.version
        if not manifest.changes:
            return self.read(()).selectExpr("*", f"{day(None)} AS {DAY}")
        schema = (
            StructType.fromJson(manifest.schema).add(CHANGE, "string").add(DAY, "date")
        )
        options = {**manifest.options, "basePath": f"{self.table.path}/data"}
        return spark.read.load(
            self.folders, manifest.file_format, schema, **options
        ).drop(CHANGE)

    def has_applied(self, position: StreamPosition | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        if position is None:
            return False
        return (
            self.version.stream_positions.get(position.query_id, -1)
            >= position.batch_id
        )

    def read(
        self, days: Collection[Day] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read all or selected days. A missing table reads as empty, with the schema of ``like``."""
        if self.version.schema is None and like is None:
            raise FileNotFoundError(f"there is no table at {self.table.path}")
        if not self.version.changes or not (days is None or days):
            schema = StructType.fromJson(self.version.schema or like.schema.jsonValue())
            return self.table.spark.createDataFrame([], schema).limit(0)
        if days is None:
            return self.partitioned.drop(DAY)
        date_literals = ", ".join(f"DATE'{name}'" for name in days if name) or "NULL"
        null_clause = f" OR {DAY} IS NULL" if None in days else ""
        return self.partitioned.where(f"{DAY} IN ({date_literals}){null_clause}").drop(
            DAY
        )

    def day_of(self, df: DataFrame) -> str:
        """Return the SQL expression for each row's day partition."""
        column = self.version.time_column
        return f"CAST({column} AS DATE)" if column in df.columns else day(None)

    def days_of(self, df: DataFrame) -> list[Day]:
        """List existing partitions that overlap ``df``. Collects only one row per distinct day."""
        stored_days = self.changes
        if not stored_days or self.version.time_column not in df.columns:
            return list(stored_days)
        days_df = (
            df.selectExpr(f"{self.day_of(df)} AS day")
            .distinct()
            .selectExpr("string(day)")
        )
        return [name for (name,) in days_df.collect() if name in stored_days]

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the day partitions that overlap ``df``."""
        return self.read(self.days_of(df), like=df)

    def deal_by_day(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by day, keeping each small day in one task and splitting large ones."""
        partition_cols = [DAY] if self.version.time_column in df.columns else []
        dated_df = df.selectExpr("*", f"{self.day_of(df)} AS {DAY}")
        return dated_df.hint("rebalance", *partition_cols).drop(DAY)

    def commit(
        self,
        df: DataFrame,
        replacing: Collection[Day] | None = (),
        position: StreamPosition | None = None,
        sort_by: Sequence[str] = READING_KEY,
        metrics: Mapping[str, str] | None = None,
        is_dealt: bool = False,
    ) -> WriteResult:
        """Commit ``df`` as the next version, overwriting the days in ``replacing`` (all if None).

        Each file is sorted by ``sort_by``. ``metrics`` maps names to SQL aggregates computed during
        the write. Replaying an already committed micro-batch is a no-op. Raises
        ``ConcurrentWriteError`` if this snapshot is stale. Set ``is_dealt`` to skip the shuffle
        when ``df`` is already partitioned as by ``deal_by_day``.
        """
        table, base = self.table, self.version
        if self.has_applied(position):
            empty_snapshot = Snapshot(table, replace(base, changes={}))
            return WriteResult(empty_snapshot, 0, dict.fromkeys(metrics or ()))
        if ROW_ID in df.columns:
            df = df.withColumn(ROW_ID, col(ROW_ID).cast("bigint"))
        if replacing is not None and base.schema is not None:
            df = _align_to_stored_schema(df, StructType.fromJson(base.schema))
        commit_id = f"{base.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        row_id_expr = ROW_ID if ROW_ID in df.columns else "0L"
        all_metrics = {
            **(metrics or {}),
            "_rows": "count(*)",
            "_last_id": f"max({row_id_expr})",
        }
        balanced_df = df if is_dealt else self.deal_by_day(df)
        days, observed = self._write(
            balanced_df, commit_id, get_existing_columns(df, sort_by), all_metrics
        )

        replaced = (
            base.changes
            if replacing is None
            else {name or _NULL_PARTITION for name in replacing}
        )
        retained = {
            name: ids for name, ids in base.changes.items() if name not in replaced
        }
        manifest = replace(
            base,
            number=base.number + 1,
            schema=df.schema.toNullable().jsonValue(),
            changes=retained
            | {name: [*retained.get(name, ()), commit_id] for name in days},
            stream_positions=base.stream_positions
            | dict([position] if position else []),
            last_row_id=max(base.last_row_id, observed.pop("_last_id") or 0),
            written_at=time.time(),
        )
        try:
            files.write_json(
                table.spark, _manifest_path(table, manifest.number), asdict(manifest)
            )
        except FileExistsError as error:
            files.delete_owned_path(table.spark, _change_path(table, commit_id))
            raise ConcurrentWriteError(
                f"{table.path} changed while it was being updated"
            ) from error
        except OSError:
            if not files.exists(table.spark, _manifest_path(table, manifest.number)):
                files.delete_owned_path(table.spark, _change_path(table, commit_id))
            raise

        added = Snapshot(
            table, replace(manifest, changes={name: [commit_id] for name in days})
        )
        table.free_space(table.retention)
        superseded = set(self.folders).difference(Snapshot(table, manifest).folders)
        _own_folders.update(
            {path: manifest.written_at for path in superseded if path in _own_folders}
        )
        _own_folders.update(dict.fromkeys(added.folders))
        return WriteResult(added, observed.pop("_rows") or 0, observed)

    def _write(
        self,
        df: DataFrame,
        commit_id: str,
        sort_by: Sequence[str],
        metrics: Mapping[str, str],
    ) -> tuple[list[str], dict[str, Any]]:
        """Write a commit's data files and return the days written and the observed metrics.

        Each task writes one file per day that it holds. Row IDs and metrics are computed in the
        write stage, where each task is counted once even if it is retried.
        """
        spark = self.table.spark
        manifest = self.version
        observation = Observation()
        commit_path = _change_path(self.table, commit_id)
        dated_df = df.selectExpr("*", f"{self.day_of(df)} AS {DAY}")
        if ROW_ID in df.columns:
            generated_id = manifest.last_row_id + 1 + monotonically_increasing_id()
            dated_df = dated_df.withColumn(ROW_ID, coalesce(ROW_ID, generated_id))
        metric_cols = (expr(sql).alias(name) for name, sql in metrics.items())
        sorted_df = dated_df.observe(observation, *metric_cols).sortWithinPartitions(
            DAY, *sort_by
        )
        try:
            sorted_df.write.partitionBy(DAY).save(
                commit_path, manifest.file_format, **manifest.options
            )
        except BaseException:
            files.delete_owned_path(spark, commit_path)
            raise
        days = [
            name.partition("=")[2]
            for name in files.glob_paths(spark, commit_path, f"{DAY}=*")
        ]
        return days, observation.get if days else dict.fromkeys(metrics)


def _manifest_path(table: Table, version: int) -> str:
    return f"{table.path}/versions/{version}.json"


def _change_path(table: Table, commit_id: str) -> str:
    return f"{table.path}/data/{CHANGE}={commit_id}"


def _align_to_stored_schema(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Match the stored column order and types, new columns last, so old files stay readable."""
    new_fields = [
        column for column in df.schema if column.name not in stored_schema.names
    ]
    return df.to(StructType([*stored_schema, *new_fields]))


def between(
    df: DataFrame, start: datetime | None, end: datetime | None, column: str = TS
) -> DataFrame:
    """Filter ``df`` to an inclusive time range; either bound may be None.

    Also filters on the partition column ``DAY``, if present, to enable partition pruning.
    """
    for bound, comparison in ((start, ">="), (end, "<=")):
        if bound is not None:
            df = df.where(f"{column} {comparison} {timestamp(bound)}")
            if DAY in df.columns:
                df = df.where(f"{DAY} {comparison} {day(bound.date())}")
    return df


def read_rows(
    spark: SparkSession,
    path: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read a ``Table`` or plain Parquet from ``path``, optionally filtered by time range."""
    table = Table(spark, path)
    if table.exists():
        return table.read_between(start, end)
    if not files.exists(spark, table.path):
        raise FileNotFoundError(f"there is no table at {path}")
    return between(spark.read.parquet(table.path), start, end).drop(DAY)
