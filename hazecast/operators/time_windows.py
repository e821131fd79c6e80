"""Time-based AQI window features, for series with gaps or with many readings per hour.

A ``RANGE`` frame rescans its whole window for every row, which is quadratic for a frequently
polled station. Instead, time is split into blocks whose size divides every window length. A
trailing window then consists of a suffix of one earlier block, some full blocks, and a prefix of
the current block. Each is a running aggregate, so the cost is linear however dense the series is.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.sql import MICROS_PER_HOUR, clip, to_epoch_micros, with_columns
from hazecast.operators.features import AQI_LAGS, AQI_WINDOWS, ROWS_PER_DAY
from hazecast.operators.series import RunningAggregate, Series
from hazecast.schema import STATION, TS
from hazecast.scratch import materialize

BLOCK_HOURS = math.gcd(*AQI_WINDOWS)

_BLOCK_MICROS = BLOCK_HOURS * MICROS_PER_HOUR

# Partial aggregates from which the statistics are derived. Maps each column name to its
# per-row expression and the aggregate function that merges it.
_PARTIAL_AGGREGATES = {
    "_count": ("IF(aqi IS NULL, 0L, 1L)", "sum"),
    "_sum": ("aqi", "sum"),
    "_squares": ("aqi * aqi", "sum"),
    "_max": ("aqi", "max"),
    "_min": ("aqi", "min"),
}


def compute_time_windows(df: DataFrame) -> DataFrame:
    """Compute time-based lags, rolling statistics and the next-day target for ``aqi``.

    ``df`` must have one row per station and timestamp. An N-hour lag is the value exactly N hours
    earlier; an N-hour window covers the interval ``(ts - N hours, ts]``.
    """
    bucketed_df = df.selectExpr(
        STATION, TS, "aqi", f"{to_epoch_micros(TS)} AS _micros"
    ).selectExpr(
        "*",
        f"pmod(_micros, {_BLOCK_MICROS}) AS _offset",
        f"(_micros - pmod(_micros, {_BLOCK_MICROS})) DIV {_BLOCK_MICROS} AS _block",
    )
    readings_df = with_columns(
        materialize(bucketed_df, "timed-index"),
        {name: expr for name, (expr, _) in _PARTIAL_AGGREGATES.items()},
    )
    return _add_exact_lags(_add_rolling_stats(readings_df))


def _build_block_lookback(readings_df: DataFrame) -> DataFrame:
    """Build the lookback rows each block needs from earlier blocks, per window length ``_hours``.

    Individual readings are copied to the block one window later, keeping their offset. Block
    totals are copied to the blocks in between, with an offset past the end of the block so that
    every row in it includes them.
    """
    non_null_df = readings_df.where("aqi IS NOT NULL")
    block_totals_df = non_null_df.groupBy(STATION, "_block").agg(
        *(
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, (_, agg_func) in _PARTIAL_AGGREGATES.items()
        )
    )
    blocks_per_window = {hours: hours // BLOCK_HOURS for hours in AQI_WINDOWS}
    intermediate_shifts = [
        (hours, step)
        for hours, n_blocks in blocks_per_window.items()
        for step in range(1, n_blocks)
    ]

    def copy_to_later_blocks(df: DataFrame, offset_expr: str, shifts) -> DataFrame:
        structs = ", ".join(
            f"struct({hours} AS _hours, {step} AS _step)" for hours, step in shifts
        )
        return df.selectExpr("*", f"inline(array({structs}))").selectExpr(
            STATION,
            "_block + _step AS _block",
            f"{offset_expr} AS _offset",
            "_hours",
            *_PARTIAL_AGGREGATES,
        )

    return copy_to_later_blocks(
        non_null_df, "_offset", blocks_per_window.items()
    ).unionByName(
        copy_to_later_blocks(block_totals_df, f"{_BLOCK_MICROS}L", intermediate_shifts)
    )


def _add_rolling_stats(readings_df: DataFrame) -> DataFrame:
    # Lookback rows have a null timestamp, so they sort before a reading at the same offset. This
    # excludes the value exactly one window earlier from that reading's suffix aggregates.
    block_series = Series.of(
        readings_df.unionByName(
            _build_block_lookback(readings_df), allowMissingColumns=True
        ),
        keys=(STATION, "_block"),
        order=("_offset", TS),
    )
    suffix_aggs = {
        f"{name}_{hours}": RunningAggregate(
            agg_func, f"IF(_hours = {hours}, {name}, NULL)", from_end=True
        )
        for hours in AQI_WINDOWS
        for name, (_, agg_func) in _PARTIAL_AGGREGATES.items()
    }
    prefix_aggs = {
        f"{name}_head": RunningAggregate(agg_func, name)
        for name, (_, agg_func) in _PARTIAL_AGGREGATES.items()
    }
    partials_df = (
        block_series.with_running(suffix_aggs)
        .where("_hours IS NULL")
        .with_running(prefix_aggs)
        .rows()
    )
    stat_exprs = (expr for hours in AQI_WINDOWS for expr in _rolling_stats_sql(hours))
    return partials_df.selectExpr(STATION, TS, "aqi", "_micros", *stat_exprs)


def _rolling_stats_sql(hours: int) -> list[str]:
    def window_total_sql(name: str) -> str:
        return f"(coalesce({name}_head, 0) + coalesce({name}_{hours}, 0))"

    count = window_total_sql("_count")
    total = window_total_sql("_sum")
    sum_squares = window_total_sql("_squares")
    max_value = f"greatest(_max_head, _max_{hours})"
    min_value = f"least(_min_head, _min_{hours})"
    # Clamp the sum of squared deviations to the bounds implied by the value range. This removes
    # floating-point error where it matters: in windows whose values are equal or nearly equal.
    squared_range = f"pow({max_value} - {min_value}, 2)"
    sum_sq_dev = clip(
        f"({sum_squares} - {total} * {total} / {count})",
        f"{squared_range} / 2",
        f"{squared_range} * {count} / 4",
    )
    return [
        f"IF({count} > 0, {total} / {count}, NULL) AS aqi_rolling_mean_{hours}h",
        f"IF({count} > 1, sqrt({sum_sq_dev} / ({count} - 1)), NULL) AS aqi_rolling_std_{hours}h",
        f"{max_value} AS aqi_rolling_max_{hours}h",
        f"{min_value} AS aqi_rolling_min_{hours}h",
    ]


def _add_exact_lags(df: DataFrame) -> DataFrame:
    # Readings a whole number of hours apart have the same offset within the hour. Partitioning by
    # that offset gives at most one row per hour in each partition, however often a station reports.
    window_spec = (
        f"PARTITION BY {STATION}, pmod(_micros, {MICROS_PER_HOUR}) ORDER BY _micros"
    )

    def shifted_aqi_sql(hours: int, direction: str) -> str:
        bound = f"{hours * MICROS_PER_HOUR} {direction}"
        return f"max(aqi) OVER ({window_spec} RANGE BETWEEN {bound} AND {bound})"

    return df.selectExpr(
        STATION,
        TS,
        *(
            f"{shifted_aqi_sql(hours, 'PRECEDING')} AS aqi_lag_{hours}h"
            for hours in AQI_LAGS
        ),
        *df.drop(STATION, TS, "aqi", "_micros").columns,
        f"{shifted_aqi_sql(ROWS_PER_DAY, 'FOLLOWING')} AS aqi_target_day_1",
    )
