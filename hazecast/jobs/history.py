"""Incremental daily summaries per station, so serving does not have to rescan the feature store.

A batch of requests scans only the days that changed after each station's first request, plus the
days containing the last 48 rows before that request. All other days are read from their summaries,
with no loss of accuracy.
"""

from pyspark.sql import DataFrame

from hazecast.operators.hindsight import daily_summaries, features_as_known
from hazecast.operators.hot_keys import look_up
from hazecast.operators.profiles import aggregate
from hazecast.operators.summary_tree import SUMMARY, TAIL_ROWS
from hazecast.schema import READING_KEY, STATION, TS
from hazecast.scratch import materialize, scratch_scope
from hazecast.sources.table import Snapshot, StreamPosition, Table

# The summaries table tracks the last processed store version as its offset in this stream.
_STORE_VERSIONS = "store versions"


def refresh_summaries(store: Snapshot, summaries: Table) -> list[str]:
    """Recompute summaries for days changed by any writer since the last refresh; return the days."""

    def refresh(snapshot: Snapshot) -> list[str]:
        position = StreamPosition(_STORE_VERSIONS, store.version.number)
        if snapshot.has_applied(position):
            return []
        previous_store = store.table.snapshot(
            snapshot.version.stream_positions.get(_STORE_VERSIONS, 0)
        )
        old, new = previous_store.changes, store.changes
        changed_days = sorted(
            day for day in old | new if day and old.get(day) != new.get(day)
        )
        snapshot.commit(
            daily_summaries(store.read(changed_days)), changed_days, position
        )
        return changed_days

    with scratch_scope(summaries.spark):
        return summaries.change(refresh)


def recall_features(store: Snapshot, summaries: Table, moments: DataFrame) -> DataFrame:
    """Compute point-in-time features, using daily summaries to prune the store scan.

    The result is the same as running ``features_as_known`` on the whole store.
    """
    refresh_summaries(store, summaries)
    request_bounds_df = aggregate(
        moments, [STATION], "min(requested_at) _first", "max(requested_at) _last"
    )
    is_finalized = f"{SUMMARY}.known_at <= _first"
    later_row_count = (
        f"sum(IF({is_finalized}, {SUMMARY}.rows, 0)) OVER (PARTITION BY {STATION} "
        f"ORDER BY {TS} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    can_skip_scan = f"coalesce({is_finalized} AND {later_row_count} >= {TAIL_ROWS}, false) AS stays_closed"
    days_df = summaries.read().join(request_bounds_df, STATION).where(f"{TS} <= _last")
    days_df = materialize(
        days_df.selectExpr(*READING_KEY, SUMMARY, can_skip_scan), "days"
    )

    scan_days_df = days_df.where("NOT stays_closed")
    day_expr = f"CAST({TS} AS DATE) AS _day"
    scanned_df = look_up(
        store.read_near(scan_days_df).selectExpr("*", day_expr),
        scan_days_df.selectExpr(STATION, day_expr, "true AS _is_opened"),
        [STATION, "_day"],
    )
    summarized_days_df = days_df.where("stays_closed").drop("stays_closed")
    return features_as_known(
        scanned_df.where("_is_opened"), moments, summarized_days_df
    )
