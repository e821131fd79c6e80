"""Streaming jobs that serve current air quality per station and answer forecast requests."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from hazecast.functions import air_index
from hazecast.functions.sql import with_columns
from hazecast.jobs.forecasting import answer_requests
from hazecast.jobs.history import recall_features
from hazecast.jobs.store import upsert
from hazecast.models.requests import LiveDesk, RequestDesk
from hazecast.operators.cleaning import range_checks_sql
from hazecast.operators.indexing import add_index
from hazecast.schema import POLLUTANTS, STATION, TS
from hazecast.scratch import materialize
from hazecast.session import run_concurrently
from hazecast.sources.table import StreamPosition
from hazecast.streaming.feed import start_stream
from hazecast.workspace import Workspace


def track_current_air(
    feed: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Upsert each station's AQI, category and alert flag from its latest reading.

    State is one row per station, and partial aggregation reduces the data before the shuffle.
    """
    aqi_df = add_index(
        with_columns(feed.where(f"{TS} IS NOT NULL"), range_checks_sql(POLLUTANTS))
    )
    reading_expr = (
        f"struct({TS}, ingest_seq, aqi_calculated AS aqi, dominant_pollutant)"
    )
    latest_df = (
        aqi_df.groupBy(STATION)
        .agg(expr(f"max({reading_expr}) AS newest"))
        .selectExpr(
            STATION,
            "newest.*",
            f"{air_index.category('newest.aqi')} AS category",
            f"coalesce(newest.aqi > {air_index.ALERT_THRESHOLD}, false) AS is_alert",
        )
    )

    def process_batch(updates_df: DataFrame, position: StreamPosition) -> None:
        # Consume the whole batch once so that Spark commits its state store.
        stations_df = materialize(updates_df, "changed-stations")
        upsert(workspace.current_air, stations_df, [STATION], position=position)

    checkpoint = workspace.stream_checkpoint("track_current_air")
    return start_stream(
        latest_df, checkpoint, process_batch, every, output_mode="update"
    )


def serve_requests(
    feed: DataFrame,
    handler_factory: Callable[[], RequestDesk],
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Answer each forecast request exactly once, using the conditions as of the request time.

    The handler is rebuilt for every micro-batch to pick up new rows and models without a restart.
    """

    def process_batch(batch_df: DataFrame, position: StreamPosition) -> None:
        answer_requests(handler_factory(), batch_df, workspace, position)

    return start_stream(
        feed, workspace.stream_checkpoint("serve_requests"), process_batch, every
    )


def serve_live(
    requests_df: DataFrame,
    features_df: DataFrame,
    model_saves_df: DataFrame,
    stations_df: DataFrame,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Store incoming features and models, and answer requests with point-in-time correctness.

    The three streams must arrive in one global time order. A request sees the rows inserted and
    the models trained as of its timestamp, regardless of micro-batch boundaries, so later data
    never changes an answer. Redelivered rows and models are safe, as the handler deduplicates them.
    """
    streams = {"request": requests_df, "row": features_df, "save": model_saves_df}
    tagged_dfs = (
        df.select(struct("*").alias(event_type)) for event_type, df in streams.items()
    )
    events_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    store = workspace.feature_store
    registry = workspace.model_saves

    def select_events(event_type: str, batch_df: DataFrame) -> DataFrame:
        return batch_df.where(col(event_type).isNotNull()).select(f"{event_type}.*")

    def process_batch(batch_df: DataFrame, position: StreamPosition) -> None:
        # Each action rescans the whole micro-batch, mostly feature rows, so materialize the rest.
        non_feature_df = materialize(
            batch_df.where(isnull("row")).drop("row"), "requests-and-saves"
        )
        new_requests_df = select_events("request", non_feature_df)
        new_saves_df = select_events("save", non_feature_df)
        run_concurrently(
            workspace.spark,
            lambda: store.append(select_events("row", batch_df), position),
            lambda: registry.append(new_saves_df, position),
        )
        snapshot = store.snapshot()
        lookup_features = partial(recall_features, snapshot, workspace.daily_summaries)
        handler = LiveDesk(
            stations_df, snapshot.read(), registry.read(), lookup_features
        )
        answer_requests(handler, new_requests_df, workspace, position)

    return start_stream(
        events_df, workspace.stream_checkpoint("serve_live"), process_batch, every
    )
