"""Streaming ingestion of readings, feature rows and provider responses.

Each stream uses its target table as state, and a micro-batch reads only the days it touches.
Late data is never dropped, but a batch with late rows from many days scans all those partitions.
``append_recent_features`` avoids this with a watermark and leaves late rows to a batch backfill.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from hazecast.functions.sql import to_epoch_micros, with_columns
from hazecast.jobs.store import AppendReport, append_new_rows, upsert
from hazecast.operators.cleaning import ARRIVAL_ORDER, range_checks_sql
from hazecast.operators.dedupe import keep_last, filter_new_rows
from hazecast.operators.indexing import add_index
from hazecast.schema import READING_KEY, STATION, TS
from hazecast.scratch import materialize
from hazecast.session import run_concurrently
from hazecast.sources.payloads import as_partial_readings, decode_snapshots, merge_sides
from hazecast.sources.rejects import report_rejects
from hazecast.sources.table import Snapshot, StreamPosition
from hazecast.sources.text_readings import LINE_ORDER, validate_lines
from hazecast.streaming.feed import start_stream
from hazecast.workspace import Workspace


def ingest_readings(
    feed: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Range-check readings, add the AQI and store the first reading per station and timestamp."""

    def append_readings(
        snapshot: Snapshot, batch_df: DataFrame, position: StreamPosition
    ) -> None:
        valid_df = batch_df.where(f"{TS} IS NOT NULL")
        new_df = filter_new_rows(
            valid_df, snapshot.read_near(valid_df), READING_KEY, order="ingest_seq"
        )
        snapshot.commit(
            add_index(with_columns(new_df, range_checks_sql(new_df.columns))),
            position=position,
        )

    def process_batch(batch_df: DataFrame, position: StreamPosition) -> None:
        null_ts_df = batch_df.where(f"{TS} IS NULL")
        rejects_df = null_ts_df.selectExpr(
            *ARRIVAL_ORDER, STATION, "'no time' AS reason"
        )
        run_concurrently(
            workspace.spark,
            lambda: workspace.indexed_readings.change(
                lambda snapshot: append_readings(snapshot, batch_df, position)
            ),
            lambda: report_rejects(rejects_df, workspace.rejects("readings"), position),
        )

    return start_stream(
        feed, workspace.stream_checkpoint("ingest_readings"), process_batch, every
    )


def append_features(
    feed: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Append incoming rows to the feature store, skipping existing (station, timestamp) keys."""

    def process_batch(batch_df: DataFrame, position: StreamPosition) -> None:
        append_new_rows(
            workspace.feature_store, batch_df, clock(), "batch_seq", position=position
        )

    return start_stream(
        feed, workspace.stream_checkpoint("append_features"), process_batch, every
    )


def append_recent_features(
    feed: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
    lateness: str = "2 days",
) -> StreamingQuery:
    """Like ``append_features``, but only for rows within ``lateness`` of the latest event time.

    The state store holds the first row for each recent key until the watermark evicts it, which
    bounds both the state size and the partitions each micro-batch scans. Event times are capped at
    one day from now, so that one skewed clock cannot make every other station's data late.
    """
    instant_expr = f"timestamp_micros({to_epoch_micros(TS)})"
    event_time_expr = (
        f"least({instant_expr}, current_timestamp() + INTERVAL 1 DAY) AS event_time"
    )
    deduped_df = (
        feed.where(f"{TS} IS NOT NULL")
        .selectExpr(*READING_KEY, event_time_expr, "struct(*) AS arrival")
        .withWatermark("event_time", lateness)
        .groupBy(*READING_KEY, "event_time")
        .agg(expr("min_by(arrival, arrival.batch_seq) AS first"))
        .select("first.*")
    )

    def process_batch(updates_df: DataFrame, position: StreamPosition) -> None:
        # Consume the whole batch once so that Spark commits its state store.
        batch_df = materialize(updates_df, "first-arrivals")
        append_new_rows(
            workspace.feature_store, batch_df, clock(), "batch_seq", position=position
        )

    checkpoint = workspace.stream_checkpoint("append_recent_features")
    return start_stream(
        deduped_df, checkpoint, process_batch, every, output_mode="update"
    )


def recover_late_features(
    landed_df: DataFrame, workspace: Workspace, run_time: datetime
) -> AppendReport:
    """Backfill the landed rows that ``append_recent_features`` dropped as late.

    The watermark is monotonic, so if a key's first row was late, all its later rows were too.
    The store therefore ends up with the same rows that ``append_features`` would have written.
    """
    return append_new_rows(
        workspace.feature_store, landed_df, run_time, "batch_seq", backfill=True
    )


def combine_payloads(
    feed: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Merge air-quality and weather responses into one reading, however far apart they arrive."""

    def merge_readings(
        snapshot: Snapshot, decoded_df: DataFrame, position: StreamPosition
    ) -> None:
        partial_df = as_partial_readings(decoded_df)
        days = snapshot.days_of(partial_df)
        snapshot.commit(
            merge_sides(snapshot.read(days, like=partial_df).unionByName(partial_df)),
            days,
            position,
        )

    def process_batch(batch_df: DataFrame, position: StreamPosition) -> None:
        decoded_df, rejects_df = decode_snapshots(batch_df)
        run_concurrently(
            workspace.spark,
            lambda: workspace.combined_readings.change(
                lambda snapshot: merge_readings(snapshot, decoded_df, position)
            ),
            lambda: report_rejects(
                rejects_df, workspace.rejects("live_payloads"), position
            ),
        )

    return start_stream(
        feed, workspace.stream_checkpoint("combine_payloads"), process_batch, every
    )


def upsert_corrections(
    feed: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Upsert text readings into the raw history, keeping the highest ``line_seq`` per key."""

    def process_batch(batch_df: DataFrame, position: StreamPosition) -> None:
        valid_df, rejects_df = validate_lines(batch_df)
        latest_df = keep_last(valid_df, READING_KEY, LINE_ORDER)
        run_concurrently(
            workspace.spark,
            lambda: upsert(
                workspace.raw_history, latest_df, newer_by=LINE_ORDER, position=position
            ),
            lambda: report_rejects(
                rejects_df, workspace.rejects("incoming_readings"), position
            ),
        )

    return start_stream(
        feed, workspace.stream_checkpoint("upsert_corrections"), process_batch, every
    )
