"""Skew-aware window functions over keyed series.

A standard window puts all rows of a key in one task. ``Series`` counts the rows per key first.
Keys that fit in a task (short series) are shuffled once and then use standard windows, however
many steps follow. Hot keys (long series) are range-partitioned into segments that are processed
in parallel. Each segment gets its context from a few boundary rows copied from other segments,
or from one summary row per segment, so both code paths give the same results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, spark_partition_id

from hazecast.functions.sql import column_list, double, double_array, with_columns
from hazecast.operators.dedupe import top_n_per_key, keep_last
from hazecast.operators.hot_keys import (
    MAX_BROADCAST_BYTES,
    MAX_PIECES,
    KeyStats,
    HotKeys,
    fits_broadcast,
    collect_key_stats,
    get_task_count,
)
from hazecast.operators.quantiles import exact_quantiles
from hazecast.schema import STATION, TS
from hazecast.scratch import materialize
from hazecast.session import parallelism

SEGMENT = "_segment"

# Window functions cost far more than their input size suggests, so even small tasks are worthwhile.
_MIN_ROWS_PER_TASK = 2048

# SQL templates that combine a segment's running aggregate with that of the preceding segments.
_COMBINE = {
    "sum": "coalesce({own} + {carried}, {own}, {carried})",
    "min": "least({own}, {carried})",
    "max": "greatest({own}, {carried})",
    "nearest": "coalesce({own}, {carried})",
}


class BoundedWindowSpec(NamedTuple):
    """Window functions that read at most ``before`` preceding and ``after`` following rows.

    ``build`` takes the window's PARTITION BY and ORDER BY clauses and returns SQL by column name.
    ``inputs`` lists the columns that it reads from other rows.
    """

    build: Callable[[str], Mapping[str, str]]
    inputs: Sequence[str]
    before: int = 0
    after: int = 0

    def over(
        self, partition_by: Sequence[str], order: Sequence[str]
    ) -> Mapping[str, str]:
        """Return the window expressions, keyed by output column name."""
        return self.build(
            f"PARTITION BY {column_list(partition_by)} ORDER BY {column_list(order)}"
        )


class RunningAggregate(NamedTuple):
    """A cumulative aggregate of ``value`` from the start or end of a series to the current row.

    ``nearest`` is the non-null value closest to the current row.
    """

    function: Literal["sum", "min", "max", "nearest"]
    value: str
    from_end: bool = False
    include_current: bool = True

    def over(self, partition_by: Sequence[str], order: Sequence[str]) -> str:
        """Return the window expression. It uses an expanding frame, so it runs in linear time."""
        agg_sql = (
            f"last({self.value}, true)"
            if self.function == "nearest"
            else f"{self.function}({self.value})"
        )
        order_by = column_list(order, "DESC" if self.from_end else "")
        frame_end = "CURRENT ROW" if self.include_current else "1 PRECEDING"
        return (
            f"{agg_sql} OVER (PARTITION BY {column_list(partition_by)} ORDER BY {order_by} "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        )

    def total(self, order: Sequence[str]) -> str:
        """Return SQL for the aggregate over an entire group."""
        if self.function != "nearest":
            return f"{self.function}({self.value})"
        sort_key = (
            column_list(order) if len(order) == 1 else f"struct({column_list(order)})"
        )
        agg_function = "min_by" if self.from_end else "max_by"
        return (
            f"{agg_function}({self.value}, IF({self.value} IS NULL, NULL, {sort_key}))"
        )


@dataclass(frozen=True)
class PartitionLayout:
    """Describes how a table's series are partitioned across tasks.

    The ``hot`` keys are split into ``segments`` ranges, numbered in ascending order. ``pieces``
    lists the distinct (key, segment) pairs, of which there are at most ``2 * MAX_PIECES``.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    short_tasks: int
    hot: HotKeys | None = None
    segments: int = 0
    pieces: DataFrame | None = None

    @property
    def segment_keys(self) -> list[str]:
        """The columns that identify a segment of a long series."""
        return [*self.keys, SEGMENT]

    def by_key(self, short_df: DataFrame) -> DataFrame:
        """Repartition short series by key. Spark skips the shuffle if it is redundant."""
        return short_df.repartition(self.short_tasks, *self.keys)

    def by_segment(self, long_df: DataFrame) -> DataFrame:
        """Repartition long series into exactly one partition per segment."""
        return long_df.repartitionById(self.segments, SEGMENT)

    def per_piece(self, summaries_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a per-(key, segment) summary table if it is small enough."""
        estimated_bytes = (
            32 * len(summaries_df.columns) * (self.segments + self.hot.values.num_rows)
        )
        return (
            broadcast(summaries_df)
            if estimated_bytes <= MAX_BROADCAST_BYTES
            else summaries_df
        )

    def padded(
        self, df: DataFrame, long_df: DataFrame, spec: BoundedWindowSpec
    ) -> DataFrame:
        """Partition ``df`` by segment, padded with the ``long_df`` rows within the window bounds.

        Padding rows contain only the key, order and input columns; their other columns are null.
        """
        source_df = long_df.select(
            *dict.fromkeys([*self.segment_keys, *self.order, *spec.inputs])
        )
        for overlap, forward in ((spec.before, True), (spec.after, False)):
            if overlap:
                padding_df = self._edge_rows(source_df, overlap, forward)
                df = df.unionByName(padding_df, allowMissingColumns=True)
        return self.by_segment(df)

    def _edge_rows(self, long_df: DataFrame, overlap: int, forward: bool) -> DataFrame:
        """Copy each segment's last ``overlap`` rows to the later segments that need them.

        Rows go to the next segment, and to further ones while the segments in between total fewer
        than ``overlap`` rows. If ``forward`` is false, the first rows go to earlier segments.
        """
        direction, reverse_direction = ("", "DESC") if forward else ("DESC", "")
        partition_clause = f"PARTITION BY {column_list(self.keys)}"
        target_segments_df = (
            long_df.groupBy(*self.segment_keys)
            .count()
            .selectExpr(
                *self.segment_keys,
                f"sum(count) OVER ({partition_clause} ORDER BY {SEGMENT} {direction}) AS _end",
                f"lead({SEGMENT}) OVER ({partition_clause} ORDER BY {SEGMENT} {direction}) AS _next",
            )
            .selectExpr(
                *self.segment_keys,
                f"collect_list(_next) OVER ({partition_clause} ORDER BY _end "
                f"RANGE BETWEEN CURRENT ROW AND {overlap - 1} FOLLOWING) AS _borrowers",
            )
        )
        boundary_df = top_n_per_key(
            long_df,
            self.segment_keys,
            column_list(self.order, reverse_direction),
            overlap,
            "_depth",
        )
        return (
            boundary_df.join(broadcast(target_segments_df), self.segment_keys)
            .withColumn(SEGMENT, explode("_borrowers"))
            .drop("_depth", "_borrowers")
        )


@dataclass(frozen=True)
class Series:
    """Rows partitioned into ordered series, one per key. Create instances with ``Series.of``.

    ``short`` holds the keys that fit in a task. ``long`` holds the hot keys, if there are any,
    with their segment numbers.
    """

    layout: PartitionLayout
    short: DataFrame
    long: DataFrame | None = None
    long_is_stored: bool = True

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = (STATION,),
        order: Sequence[str] = (TS,),
        keep_last_by: Sequence[str] = (),
        census: KeyStats | None = None,
    ) -> Self:
        """Partition ``df`` into series. Pass ``census`` to reuse precomputed key statistics.

        With ``keep_last_by``, rows are deduplicated on key and order, keeping the row with the
        greatest ``keep_last_by`` values; short series need no extra shuffle for that.
        """

        def deduplicate(subset_df: DataFrame) -> DataFrame:
            return (
                keep_last(subset_df, [*keys, *order], keep_last_by)
                if keep_last_by
                else subset_df
            )

        spark = df.sparkSession
        row_count, hot_keys, _ = census or collect_key_stats(df, keys)
        layout = PartitionLayout(
            tuple(keys),
            tuple(order),
            get_task_count(spark, row_count, _MIN_ROWS_PER_TASK),
        )
        if hot_keys is None:
            return cls(layout, deduplicate(layout.by_key(df)))

        num_segments = min(
            max(math.ceil(hot_keys.row_count / hot_keys.limit), parallelism(spark)),
            MAX_PIECES,
        )
        partitioned_df = deduplicate(hot_keys.only(df)).repartitionByRange(
            num_segments, *keys, *order
        )
        # Range bounds are sampled, so materialize the result to keep them stable in later steps.
        long_df = materialize(
            partitioned_df.withColumn(SEGMENT, spark_partition_id()), "segments"
        )
        segment_keys_df = long_df.select(layout.segment_keys).distinct()
        short_df = deduplicate(layout.by_key(hot_keys.without(df)))
        return cls(
            replace(
                layout, hot=hot_keys, segments=num_segments, pieces=segment_keys_df
            ),
            short_df,
            long_df,
        )

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return self.short.columns

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop(SEGMENT))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a row-wise transformation, which must preserve the other columns."""
        long_df = None if self.long is None else func(self.long)
        return replace(self, short=func(self.short), long=long_df)

    def with_columns(self, expressions: Mapping[str, str]) -> Self:
        """Add or replace columns using row-wise SQL expressions."""
        return self.transform(lambda df: with_columns(df, expressions))

    def where(self, condition: str) -> Self:
        """Filter rows by a SQL condition; later windows do not see the removed rows."""
        return self.transform(lambda df: df.where(condition))

    def drop(self, *columns: str) -> Self:
        """Remove columns."""
        return self.transform(lambda df: df.drop(*columns))

    def settled(self) -> Self:
        """Materialize the long series, if needed, so that repeated reads are cheap."""
        if self.long_is_stored:
            return self
        return replace(
            self, long=materialize(self.long, "segments"), long_is_stored=True
        )

    def step(
        self,
        transform_short: Callable[[DataFrame], DataFrame],
        transform_long: Callable[[DataFrame], DataFrame],
    ) -> Self:
        """Apply separate transformations to the short and long series.

        ``transform_long`` receives a materialized DataFrame, so it can read it repeatedly.
        """
        if self.long is None:
            return replace(self, short=transform_short(self.short))
        long_df = transform_long(self.settled().long)
        return replace(
            self, short=transform_short(self.short), long=long_df, long_is_stored=False
        )

    def with_nearby(self, spec: BoundedWindowSpec) -> Self:
        """Add bounded window functions, such as lags and leads."""
        layout = self.layout

        def transform_long(long_df: DataFrame) -> DataFrame:
            padded_df = layout.padded(
                long_df.selectExpr("*", "true AS _own"), long_df, spec
            )
            windowed_df = with_columns(
                padded_df, spec.over(layout.segment_keys, layout.order)
            )
            return windowed_df.where("_own").drop("_own")

        window_exprs = spec.over(layout.keys, layout.order)
        return self.step(
            lambda short_df: with_columns(short_df, window_exprs), transform_long
        )

    def with_running(self, aggregates: Mapping[str, RunningAggregate]) -> Self:
        """Add cumulative aggregates from the start or end of each series to the current row."""
        layout = self.layout

        def build_window_exprs(partition_by: Sequence[str]) -> dict[str, str]:
            return {
                name: agg.over(partition_by, layout.order)
                for name, agg in aggregates.items()
            }

        def transform_long(long_df: DataFrame) -> DataFrame:
            total_exprs = []
            carry_exprs = {}
            combined_exprs = {}
            for name, segment_expr in build_window_exprs(layout.segment_keys).items():
                agg = aggregates[name]
                carry_column = f"_carried_{name}"
                total_exprs.append(expr(f"{agg.total(layout.order)} AS {carry_column}"))
                cross_segment_agg = agg._replace(
                    value=carry_column, include_current=False
                )
                carry_exprs[carry_column] = cross_segment_agg.over(
                    layout.keys, [SEGMENT]
                )
                combined_exprs[name] = _COMBINE[agg.function].format(
                    own=segment_expr, carried=carry_column
                )
            segment_totals_df = long_df.groupBy(layout.segment_keys).agg(*total_exprs)
            carry_df = with_columns(segment_totals_df, carry_exprs)
            joined_df = layout.by_segment(long_df).join(
                layout.per_piece(carry_df), layout.segment_keys
            )
            return with_columns(joined_df, combined_exprs).drop(*carry_exprs)

        if not aggregates:
            return self
        return self.step(
            lambda short_df: with_columns(short_df, build_window_exprs(layout.keys)),
            transform_long,
        )

    def with_first_marked(self, flag_column: str) -> Self:
        """Add ``flag_column``, true on the first row of each short series and each segment."""
        layout = self.layout

        def flag_first_row(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
            window = f"PARTITION BY {column_list(partition_by)} ORDER BY {column_list(layout.order)}"
            return with_columns(df, {flag_column: f"row_number() OVER ({window}) = 1"})

        return self.step(
            lambda short_df: flag_first_row(short_df, layout.keys),
            lambda long_df: flag_first_row(
                layout.by_segment(long_df), layout.segment_keys
            ),
        )

    def with_totals(self, aggregates: Mapping[str, str]) -> Self:
        """Add aggregates of the whole series, such as ``avg(pm25)``, to each of its rows."""

        def aggregate_by_key(long_df: DataFrame) -> DataFrame:
            agg_exprs = (
                expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregates.items()
            )
            return long_df.groupBy(*self.layout.keys).agg(*agg_exprs)

        return self._with_series_facts(aggregates, aggregate_by_key)

    def with_quantiles(
        self, columns: Mapping[str, str], quantiles: Sequence[float]
    ) -> Self:
        """Add arrays of each series' exact quantiles. ``columns`` maps output to input columns."""
        keys = self.layout.keys
        probabilities_sql = f"array({', '.join(map(double, quantiles))})"

        def aggregate_by_key(long_df: DataFrame) -> DataFrame:
            quantiles_df = exact_quantiles(
                long_df, keys, double_array(columns.values()), quantiles
            )
            return quantiles_df.groupBy(*keys).agg(
                *(
                    expr(f"max(IF(position = {position}, quantiles, NULL)) AS {name}")
                    for position, name in enumerate(columns)
                )
            )

        aggregates = {
            name: f"percentile({column}, {probabilities_sql})"
            for name, column in columns.items()
        }
        return self._with_series_facts(aggregates, aggregate_by_key)

    def look_up(self, lookup_df: DataFrame, how: str = "left") -> Self:
        """Join a lookup table with one row per key, broadcasting its hot-key rows if they fit."""
        keys = list(self.layout.keys)
        long_df = self.long
        hot_keys = self.layout.hot
        if long_df is not None and fits_broadcast(
            hot_keys.only(lookup_df), hot_keys.values.num_rows
        ):
            long_df = long_df.join(broadcast(hot_keys.only(lookup_df)), keys, how)
        elif long_df is not None:
            long_df = self._long_joined(lookup_df, how)
        return replace(self, short=self.short.join(lookup_df, keys, how), long=long_df)

    def join(self, other_df: DataFrame) -> DataFrame:
        """Inner-join a table with any number of rows per key."""
        long_df = None if self.long is None else self._long_joined(other_df, "inner")
        return replace(
            self, short=self.short.join(other_df, list(self.layout.keys)), long=long_df
        ).rows()

    def _long_joined(self, other_df: DataFrame, how: str) -> DataFrame:
        """Join the long series with ``other_df``, replicating its rows for each segment."""
        replicated_df = other_df.join(
            self.layout.per_piece(self.layout.pieces), list(self.layout.keys)
        )
        return self.long.join(replicated_df, self.layout.segment_keys, how)

    def _with_series_facts(
        self,
        aggregates: Mapping[str, str],
        aggregate_by_key: Callable[[DataFrame], DataFrame],
    ) -> Self:
        """Add ``aggregates`` via a window for short series and ``aggregate_by_key`` for long ones."""
        over_clause = f"OVER (PARTITION BY {column_list(self.layout.keys)})"
        short_df = with_columns(
            self.short,
            {name: f"{agg_sql} {over_clause}" for name, agg_sql in aggregates.items()},
        )
        if self.long is None or not aggregates:
            return replace(self, short=short_df)
        materialized = self.settled()
        stats_df = self.layout.per_piece(
            materialize(aggregate_by_key(materialized.long), "series-facts")
        )
        long_df = materialized.long.join(stats_df, list(self.layout.keys), "left")
        return replace(materialized, short=short_df, long=long_df)
