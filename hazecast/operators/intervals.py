"""Point-in-interval matching, minimum-value periods and as-of joins, without range joins.

A range join within a key costs O(points * intervals). Here each interval is decomposed into a few
aligned blocks whose sizes are powers of two, and each point is equi-joined to one block of each
size. This produces about ``n log n`` rows, regardless of interval overlap or key skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.operators.hot_keys import look_up
from hazecast.operators.profiles import aggregate
from hazecast.operators.series import BoundedWindowSpec, RunningAggregate, Series
from hazecast.scratch import materialize


def match_covering_ranges(
    points_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str], max_position: int
) -> DataFrame:
    """Return a few rows per point, whose minimum ``value`` is the minimum over its covering ranges.

    A point has a ``place`` from 0 to ``max_position``. A range has a ``value`` and covers the
    positions ``[first, stop)`` within its key. An uncovered point gets one row with a null value.
    """
    levels_expr = f"explode(sequence(0, {max_position.bit_length()})) AS size"
    boundary_blocks_expr = (
        "array(IF(low % 2 = 1, low, NULL), IF(high % 2 = 1, high - 1, NULL))"
    )
    range_blocks_df = (
        ranges_df.selectExpr(*keys, "value", "first", "stop", levels_expr)
        .selectExpr(
            "*", "-shiftright(-first, size) AS low", "shiftright(stop, size) AS high"
        )
        .where("low < high")
        .selectExpr("*", f"explode(array_compact({boundary_blocks_expr})) AS block")
    )
    block_keys = [*keys, "size", "block"]
    point_blocks_df = points_df.selectExpr("*", levels_expr).selectExpr(
        "*", "shiftright(place, size) AS block"
    )
    joined_df = look_up(
        point_blocks_df,
        aggregate(range_blocks_df, block_keys, "min(value) AS value"),
        block_keys,
    )
    return joined_df.where("value IS NOT NULL OR size = 0").drop("size", "block")


def compute_min_value_periods(
    intervals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return, per key, the maximal periods with a constant minimum ``value`` over active intervals.

    Intervals and periods are half-open, ``[start, stop)``, and empty intervals are ignored. A
    key's periods are contiguous: the value is null where no interval is active, including in the
    last period, which has no ``stop``. ``intervals_df`` is read several times.
    """
    non_empty_df = intervals_df.where("start < stop").select(
        *keys, "start", "stop", "value"
    )
    endpoints_df = non_empty_df.selectExpr(
        *keys, "explode(array(start, stop)) AS start"
    ).distinct()
    numbered = Series.of(endpoints_df, keys, ["start"]).with_running(
        {"place": RunningAggregate("sum", "1")}
    )
    points_df = materialize(numbered.rows(), "interval-ends")
    (max_position,) = points_df.selectExpr("coalesce(max(place), 0)").first()

    ranges_df = look_up(
        non_empty_df, points_df.withColumnRenamed("place", "first"), [*keys, "start"]
    )
    ranges_df = look_up(
        ranges_df, points_df.withColumnRenamed("start", "stop"), [*keys, "stop"]
    )
    ranges_df = ranges_df.selectExpr(*keys, "value", "first", "place AS stop")
    matched_df = match_covering_ranges(points_df, ranges_df, keys, max_position)
    min_values_df = materialize(
        aggregate(matched_df, [*keys, "start"], "min(value) AS value"), "leaders"
    )

    def is_change_sql(window: str) -> dict[str, str]:
        return {"_is_change": f"value IS DISTINCT FROM lag(value) OVER ({window})"}

    def next_start_sql(window: str) -> dict[str, str]:
        return {"stop": f"lead(start) OVER ({window})"}

    return (
        Series.of(min_values_df, keys, ["start"])
        .with_nearby(BoundedWindowSpec(is_change_sql, ["value"], before=1))
        .where("_is_change")
        .with_nearby(BoundedWindowSpec(next_start_sql, ["start"], after=1))
        .rows()
        .select(*keys, "start", "stop", "value")
    )


def as_of_join(
    df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    row_id_col: str,
) -> DataFrame:
    """Add to each row the ``value`` of its key's latest change with ``start <= time_col``.

    The tables are unioned and forward-filled in time order, so each row matches at most one
    change. A key must have one change per start, whose value may be null. ``row_id_col`` must be
    unique and non-null.
    """
    change_events_df = changes_df.selectExpr(
        *keys, f"start AS {time_col}", "struct(value) AS _change"
    )
    merged = Series.of(
        df.unionByName(change_events_df, allowMissingColumns=True),
        keys,
        [time_col, row_id_col],
    )
    filled_df = merged.with_running(
        {"_last": RunningAggregate("nearest", "_change")}
    ).rows()
    return filled_df.where(f"{row_id_col} IS NOT NULL").select(
        *df.columns, "_last.value"
    )
