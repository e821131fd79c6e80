"""Point-in-time features, which exclude rows and corrections that arrived after the request time.

A row version is visible once both its event time and its insertion time have passed. The versions
that become visible between two consecutive requests for a station form an epoch. A versioned
summary tree provides each epoch's EMAs over the full history, and references the 48 rows needed
for its lags and rolling windows. A request reads only those rows, regardless of the length of the
history or the number of revisions.
"""

from pyspark.sql import DataFrame

from hazecast.functions.sql import NULL_DOUBLE, with_columns
from hazecast.operators.cleaning import INSERTION_ORDER, nullify_non_finite
from hazecast.operators.features import AQI_AVERAGES, last_row_features
from hazecast.operators.hot_keys import look_up
from hazecast.operators.series import BoundedWindowSpec, RunningAggregate, Series
from hazecast.operators.summary_tree import (
    EPOCH,
    SLOT,
    SUMMARY,
    compute_root_summaries,
    row_summary_sql,
)
from hazecast.schema import MEASURES, READING_KEY, STATION, TS, get_existing_columns
from hazecast.scratch import materialize

_KNOWN_AT = f"greatest({TS}, inserted_at)"


def daily_summaries(store: DataFrame) -> DataFrame:
    """Return a ``summary`` of the latest row versions per station and day, with ``ts`` at midnight."""
    keys = [STATION, "_day"]
    versions_df = _get_row_versions(store, ()).selectExpr(
        "*", f"CAST({TS} AS DATE) AS _day"
    )
    series = Series.of(versions_df, keys, keep_last_by=INSERTION_ORDER)
    numbered_df = series.with_running({"_count": RunningAggregate("sum", "1")}).rows()
    summary_expr = f"{row_summary_sql('_known_at')} AS {SUMMARY}"
    leaves_df = numbered_df.selectExpr(*keys, f"_count - 1 AS {SLOT}", summary_expr)
    midnight_expr = f"CAST(_day AS TIMESTAMP_NTZ) AS {TS}"
    return compute_root_summaries(leaves_df, keys).selectExpr(
        STATION, midnight_expr, SUMMARY
    )


def features_as_known(
    store: DataFrame, requests_df: DataFrame, settled_days: DataFrame | None = None
) -> DataFrame:
    """Return, per ``request_id``, the features of the station's latest row as of ``requested_at``.

    Only versions inserted by that time are used. Requests with no visible row are omitted.
    ``settled_days`` holds ``daily_summaries`` for days excluded from ``store``. Each such day must
    be fully visible to all of its station's requests, and contain none of their last 48 rows.
    """
    columns = get_existing_columns(store, (*MEASURES, "aqi"))
    versions_df = _get_row_versions(store, columns)
    if settled_days is not None:
        settled_df = settled_days.selectExpr("*", f"{SUMMARY}.known_at AS _known_at")
        versions_df = versions_df.unionByName(settled_df, allowMissingColumns=True)
    timeline_df = materialize(_assign_epochs(versions_df, requests_df), "timeline")
    leaves_df = _build_leaves(
        timeline_df.where(f"request_id IS NULL AND {EPOCH} IS NOT NULL")
    )
    roots_df = compute_root_summaries(leaves_df, [STATION])

    epoch_keys = [STATION, EPOCH]
    tail_refs_df = roots_df.selectExpr(
        *epoch_keys, f"explode({SUMMARY}.tail) AS _version"
    )
    tails_df = look_up(
        tail_refs_df, leaves_df.select("_version", TS, *columns), ["_version"]
    )
    features_df = last_row_features(tails_df.drop("_version"), epoch_keys)
    if "aqi" in columns:
        emas_df = roots_df.select(
            *epoch_keys, *(f"{SUMMARY}.{name}" for name in AQI_AVERAGES.spans)
        )
        features_df = features_df.join(emas_df, epoch_keys)
    request_epochs_df = timeline_df.where(
        f"request_id IS NOT NULL AND {EPOCH} > 0"
    ).select("request_id", *epoch_keys)
    return look_up(request_epochs_df, features_df, epoch_keys).drop(*epoch_keys)


def _get_row_versions(store: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return the timestamped rows with ``columns``, ``aqi`` (null if absent) and ``_known_at``."""
    with_aqi_df = (
        store if "aqi" in store.columns else with_columns(store, {"aqi": NULL_DOUBLE})
    )
    versions_df = with_aqi_df.where(f"{TS} IS NOT NULL").selectExpr(
        *READING_KEY,
        *INSERTION_ORDER,
        *dict.fromkeys(("aqi", *columns)),
        f"{_KNOWN_AT} _known_at",
    )
    return nullify_non_finite(versions_df)


def _assign_epochs(versions_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Union versions and requests, and assign their epochs. A request's epoch is the number of
    versions visible to it. A version takes the epoch of the first request it is visible to.
    """
    request_events_df = requests_df.selectExpr(
        "request_id", STATION, "requested_at AS _known_at"
    )
    events_df = versions_df.unionByName(request_events_df, allowMissingColumns=True)
    next_request_epoch = RunningAggregate(
        "min", "IF(request_id IS NULL, NULL, _known)", from_end=True
    )
    return (
        Series.of(events_df, order=["_known_at", "request_id", "doc_id"])
        .with_running(
            {"_known": RunningAggregate("sum", "CAST(request_id IS NULL AS INT)")}
        )
        .with_running({EPOCH: next_request_epoch})
        .rows()
        .drop("_known")
    )


def _build_leaves(versions_df: DataFrame) -> DataFrame:
    """Keep the latest version per timestamp and epoch; add its slot, summary and ``_version`` ID."""

    def starts_slot_sql(window: str) -> dict[str, str]:
        return {
            "_starts_slot": f"CAST({TS} IS DISTINCT FROM lag({TS}) OVER ({window}) AS INT)"
        }

    numbered_df = (
        Series.of(versions_df, order=[TS, EPOCH], keep_last_by=INSERTION_ORDER)
        .with_nearby(BoundedWindowSpec(starts_slot_sql, [TS], before=1))
        .with_running({"_slots": RunningAggregate("sum", "_starts_slot")})
        .rows()
        .selectExpr(
            "*", f"_slots - 1 AS {SLOT}", "monotonically_increasing_id() AS _version"
        )
    )
    row_summary_expr = row_summary_sql("_known_at", tail="array(_version)")
    summary_expr = (
        f"coalesce({SUMMARY}, {row_summary_expr})"
        if SUMMARY in versions_df.columns
        else row_summary_expr
    )
    return with_columns(materialize(numbered_df, "leaves"), {SUMMARY: summary_expr})
