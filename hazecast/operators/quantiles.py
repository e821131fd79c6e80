"""Exact quantiles for groups of any size, using histogram refinement instead of sorting.

A histogram of each group identifies the bucket containing a target rank. Only that bucket is then
subdivided, until it contains a single value. Each pass is a scan with partial aggregation before
the shuffle, so no task ever collects all of a group's values. Two passes are usually enough.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hazecast.functions.sql import column_list, double, is_finite
from hazecast.operators.hot_keys import MAX_PIECES, look_up
from hazecast.operators.magnitudes import BUCKET_COLUMNS, EXPONENT_OFFSET, bucket_counts
from hazecast.scratch import materialize

# Number of buckets per power of two in the first pass; later passes subdivide one
# bucket into ``FINE_BUCKETS``.
EXACT_RESOLUTION = 64
APPROX_RESOLUTION = 1024
FINE_BUCKETS = 65_536

_IS_UNRESOLVED = "_low < _high"


def _unpivot_finite_values(
    rows: DataFrame, keys: Sequence[str], columns: str
) -> DataFrame:
    unpivoted_df = rows.selectExpr(*keys, f"posexplode({columns}) AS (_column, _value)")
    return unpivoted_df.where(is_finite("_value"))


def _build_histogram(
    values_df: DataFrame, group_keys: Sequence[str], bucket_sql: str
) -> DataFrame:
    """Compute each bucket's count, min and max, plus its group's preceding and total counts."""
    counts_df = values_df.groupBy(*group_keys, expr(f"{bucket_sql} AS _bucket")).agg(
        expr("count(*) AS _size"),
        expr("min(_value) AS _low"),
        expr("max(_value) AS _high"),
    )
    return _add_cumulative_counts(counts_df, group_keys)


def _build_magnitude_histogram(
    rows: DataFrame, keys: Sequence[str], columns: str, resolution: int
) -> DataFrame:
    """Build a log-scale histogram per key and column, in the format of ``_build_histogram``.

    Without keys, all rows in a partition share the same buckets, so each task counts them without
    first exploding to one row per value.
    """
    if keys:
        bucket_sql = f"signum(_value) * floor((log2(abs(_value)) + {EXPONENT_OFFSET}) * {resolution})"
        return _build_histogram(
            _unpivot_finite_values(rows, keys, columns), [*keys, "_column"], bucket_sql
        )
    schema = ", ".join(map(" ".join, BUCKET_COLUMNS.items()))
    arrays_df = rows.selectExpr(f"{columns} AS _values")
    partial_counts_df = arrays_df.mapInArrow(
        partial(bucket_counts, resolution=resolution), schema
    )
    counts_df = partial_counts_df.groupBy("_column", "_bucket").agg(
        expr("sum(_size) AS _size"),
        expr("min(_low) AS _low"),
        expr("max(_high) AS _high"),
    )
    return _add_cumulative_counts(counts_df, ["_column"])


def _add_cumulative_counts(
    counts_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    partition_clause = f"PARTITION BY {column_list(group_keys)}"
    return counts_df.selectExpr(
        "*",
        f"sum(_size) OVER ({partition_clause} ORDER BY _low) - _size AS _below",
        f"sum(_size) OVER ({partition_clause}) AS _total",
    )


def _find_rank_buckets(
    histogram_df: DataFrame, target_columns: Sequence[str]
) -> DataFrame:
    """Find the bucket containing each target rank, and the relative rank within that bucket."""
    return histogram_df.where("_rank >= _below AND _rank < _below + _size").selectExpr(
        *target_columns, "_rank - _below AS _rank", "_size", "_low", "_high"
    )


def _target_columns(keys: Sequence[str]) -> list[str]:
    return [*keys, "_column", "_quantile", "_upper", "_fraction"]


def _bracket_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    columns: str,
    quantiles: Sequence[float],
    resolution: int,
) -> DataFrame:
    """Find the log-scale buckets containing the lower and upper rank of each quantile."""
    bound_structs = ", ".join(
        f"struct({index} AS _quantile, {double(probability)} AS _share, {is_upper} AS _upper)"
        for index, probability in enumerate(quantiles)
        for is_upper in ("false", "true")
    )
    position = "(_share * (_total - 1))"
    targets_df = (
        _build_magnitude_histogram(rows, keys, columns, resolution)
        .selectExpr("*", f"inline(array({bound_structs}))")
        .selectExpr(
            "*",
            f"IF(_upper, ceil({position}), floor({position})) AS _rank",
            f"{position} - floor({position}) AS _fraction",
        )
    )
    return _find_rank_buckets(targets_df, _target_columns(keys))


def _paired(
    values_df: DataFrame,
    brackets_df: DataFrame,
    join_keys: list[str],
    bracket_count: int,
) -> DataFrame:
    """Join each value to its column's few brackets. ``bracket_count`` bounds their total number."""
    if bracket_count <= MAX_PIECES:
        return values_df.join(broadcast(brackets_df), join_keys)
    fields = column_list(name for name in brackets_df.columns if name not in join_keys)
    per_column_df = brackets_df.groupBy(*join_keys).agg(
        expr(f"collect_list(struct({fields})) AS _brackets")
    )
    return look_up(values_df, per_column_df, join_keys).selectExpr(
        *values_df.columns, "inline(_brackets)"
    )


def _refine_brackets(
    values_df: DataFrame,
    brackets_df: DataFrame,
    keys: Sequence[str],
    bracket_count: int,
) -> DataFrame:
    """Subdivide unresolved brackets into finer buckets; small brackets get one bucket per value.

    Adjacent ranks usually share a bracket, so brackets are deduplicated before counting.
    """
    target_columns = _target_columns(keys)
    join_keys = [*keys, "_column"]
    unresolved_df = brackets_df.where(_IS_UNRESOLVED).selectExpr("*", "_low AS _from")
    ranges_df = unresolved_df.select(*join_keys, "_from", "_high", "_size").distinct()
    in_range_df = _paired(values_df, ranges_df, join_keys, bracket_count).where(
        "_value >= _from AND _value <= _high"
    )
    bucket_sql = (
        f"IF(_size <= {FINE_BUCKETS}, _value, "
        f"floor((_value - _from) / (_high - _from) * {FINE_BUCKETS}))"
    )
    histogram_df = _build_histogram(in_range_df, [*join_keys, "_from"], bucket_sql)
    ranks_df = unresolved_df.select(*target_columns, "_from", "_rank")
    ranks_df = broadcast(ranks_df) if bracket_count <= MAX_PIECES else ranks_df
    refined_df = _find_rank_buckets(
        histogram_df.join(ranks_df, [*join_keys, "_from"]), target_columns
    )
    return brackets_df.where(f"NOT {_IS_UNRESOLVED}").unionByName(refined_df)


def _collect_quantiles_per_column(
    brackets_df: DataFrame, keys: Sequence[str], value_sql: str
) -> DataFrame:
    bounds_df = brackets_df.groupBy(*keys, "_column", "_quantile", "_fraction").agg(
        expr("min(_high) AS _below"), expr("max(_high) AS _above")
    )
    quantiles_sql = f"sort_array(collect_list(struct(_quantile, {value_sql} AS value))).value AS quantiles"
    return bounds_df.groupBy(*keys, expr("_column AS position")).agg(
        expr(quantiles_sql)
    )


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], columns: str, quantiles: Sequence[float]
) -> DataFrame:
    """Compute exact quantiles of the finite values per key and column, with linear interpolation.

    ``columns`` is a SQL expression for an array of doubles. Returns the keys, a ``position`` in
    that array and its ``quantiles``; positions without values are omitted. ``rows`` is scanned
    several times, so pass a materialized DataFrame.
    """
    values_df = _unpivot_finite_values(rows, keys, columns)
    brackets_df = _bracket_quantiles(rows, keys, columns, quantiles, EXACT_RESOLUTION)
    while True:
        brackets_df = materialize(brackets_df, "quantile-brackets")
        unresolved_count, max_size = (
            brackets_df.where(_IS_UNRESOLVED)
            .selectExpr("count(*)", "max(_size)")
            .first()
        )
        if unresolved_count:
            brackets_df = _refine_brackets(
                values_df, brackets_df, keys, unresolved_count
            )
        if not unresolved_count or max_size <= FINE_BUCKETS:
            return _collect_quantiles_per_column(
                brackets_df, keys, "_below + (_above - _below) * _fraction"
            )


def rough_quantiles(
    rows: DataFrame, keys: Sequence[str], columns: str, quantiles: Sequence[float]
) -> DataFrame:
    """Approximate ``exact_quantiles`` in a single pass.

    Returns observed values within 0.1% of the values at the target ranks. Unlike a sketch,
    the result does not depend on how the rows are partitioned.
    """
    brackets_df = _bracket_quantiles(rows, keys, columns, quantiles, APPROX_RESOLUTION)
    return _collect_quantiles_per_column(brackets_df, keys, "_below")
