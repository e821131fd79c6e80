"""Rolling statistics and exponential moving averages (EMAs) of series, in a single Arrow pass."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from hazecast.functions.sql import NULL_DOUBLE, column_list, with_columns
from hazecast.operators.batches import iter_last_rows
from hazecast.operators.ema import (
    MISSING_RUN,
    EmaSpec,
    compute_ema_batches,
    compute_segment_start_states,
)
from hazecast.operators.series import BoundedWindowSpec, Series
from hazecast.operators.stretches import (
    PERIOD,
    PLACE,
    ROWS,
    packed,
    unpacked,
    value_lists,
    with_values,
)
from hazecast.operators.trailing import RollingStat, compute_rolling_batches

_IS_OUTPUT = "_is_output"
_IS_EMITTED = "_is_emitted"
_EMPTY_WINDOW_SPEC = BoundedWindowSpec(lambda window: {}, inputs=())


def with_moving_statistics(
    series: Series,
    rolling_stats: Mapping[str, RollingStat],
    ema_spec: EmaSpec | None = None,
    nearby: BoundedWindowSpec = _EMPTY_WINDOW_SPEC,
    resume_at: str | None = None,
    emit: str | None = None,
) -> Series:
    """Add rolling statistics, keyed by output column name, and optional EMAs.

    The window functions in ``nearby`` are computed in the same pass to avoid an extra shuffle.

    ``resume_at`` enables incremental processing. It is the SQL condition that identifies the new
    rows; earlier rows only provide window lookback and are not returned. The EMA columns and
    ``MISSING_RUN`` must then exist and hold the state to resume from.

    ``emit`` is a SQL condition that filters the output; all rows still contribute to the statistics.
    """
    layout = series.layout
    needs_initial_state = ema_spec is not None and resume_at is None
    input_exprs = {_IS_OUTPUT: resume_at or "true"}
    if needs_initial_state:
        input_exprs |= _initial_state_sql(ema_spec)

    def scan(partitioned_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if rolling_stats:
                batches = compute_rolling_batches(batches, group_keys, rolling_stats)
            output_batches = (batch.filter(batch[_IS_OUTPUT]) for batch in batches)
            batches = (batch for batch in output_batches if batch.num_rows)
            if ema_spec:
                batches = compute_ema_batches(batches, group_keys, ema_spec)
            return (
                (batch.filter(batch[_IS_EMITTED]) for batch in batches)
                if emit
                else batches
            )

        df = with_columns(partitioned_df, nearby.over(group_keys, layout.order))
        df = with_columns(df, {_IS_EMITTED: emit} if emit else {})
        schema = with_columns(
            df, dict.fromkeys(rolling_stats, NULL_DOUBLE)
        ).schema.toNullable()
        return df.sortWithinPartitions(*group_keys, *layout.order).mapInArrow(
            process_batches, schema
        )

    result = _apply_scan(
        series.with_columns(input_exprs), scan, rolling_stats, ema_spec, nearby
    )
    result = result.drop(_IS_OUTPUT, _IS_EMITTED)
    return result.drop(MISSING_RUN) if needs_initial_state else result


def moving_statistics_by_period(
    series: Series,
    period_expr: str,
    emit: str,
    rolling_stats: Mapping[str, RollingStat],
    ema_spec: EmaSpec | None = None,
    nearby: BoundedWindowSpec = _EMPTY_WINDOW_SPEC,
) -> DataFrame:
    """Return the output of ``with_moving_statistics``, partitioned by the SQL ``period_expr``.

    A small period stays in one partition and a large one is split across several. Rows are
    shuffled before their rolling statistics are computed. ``rolling_stats`` must not be empty.
    """
    layout = series.layout
    list_cols = value_lists(rolling_stats)
    added_cols = [
        *(ema_spec.spans if ema_spec else ()),
        *nearby.over(layout.keys, layout.order),
    ]
    columns = list(dict.fromkeys([*series.columns, *added_cols]))
    struct_fields = [name for name in columns if name not in list_cols]
    control_exprs = {
        _IS_EMITTED: f"coalesce({_IS_OUTPUT} AND ({emit}), false)",
        PERIOD: period_expr,
    }

    def scan(partitioned_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batches = with_values(batches, group_keys, rolling_stats, _IS_EMITTED)
            batches = filter(
                len, (batch.filter(batch[_IS_OUTPUT]) for batch in batches)
            )
            if ema_spec:
                batches = compute_ema_batches(batches, group_keys, ema_spec)
            emitted_batches = (batch.filter(batch[_IS_EMITTED]) for batch in batches)
            return packed(emitted_batches, rolling_stats, struct_fields)

        df = with_columns(
            partitioned_df, {**nearby.over(group_keys, layout.order), **control_exprs}
        )
        schema = df.selectExpr(
            PERIOD,
            *(f"array({column}) AS {name}" for column, name in list_cols.items()),
            f"array(struct({column_list(struct_fields)}, 0 AS {PLACE})) AS {ROWS}",
        ).schema.toNullable()
        return df.sortWithinPartitions(*group_keys, *layout.order).mapInArrow(
            process_batches, schema
        )

    prepared = series.with_columns({_IS_OUTPUT: "true", **_initial_state_sql(ema_spec)})
    placeholders = _typed_placeholders_sql(rolling_stats)
    schema_template_df = with_columns(
        prepared.short, {**nearby.over(layout.keys, layout.order), **placeholders}
    )
    output_cols = list(dict.fromkeys([*columns, *rolling_stats]))
    rebalanced_df = (
        _apply_scan(prepared, scan, rolling_stats, ema_spec, nearby)
        .rows()
        .hint("rebalance", PERIOD)
    )
    return rebalanced_df.mapInArrow(
        lambda batches: unpacked(batches, rolling_stats, output_cols),
        schema_template_df.selectExpr(
            *(column_list([name]) for name in output_cols)
        ).schema.toNullable(),
    )


def last_row_statistics(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rolling_stats: Mapping[str, RollingStat],
) -> DataFrame:
    """Return each key's last row with its rolling statistics. Each key must fit in one task."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_last_rows(
            (
                compute_rolling_batches(batches, keys, rolling_stats)
                if rolling_stats
                else batches
            ),
            keys,
        )

    schema = with_columns(
        df, _typed_placeholders_sql(rolling_stats)
    ).schema.toNullable()
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_batches, schema)
    )


def _typed_placeholders_sql(rolling_stats: Mapping[str, RollingStat]) -> dict[str, str]:
    """Return a placeholder SQL expression with the output type of each statistic."""
    return {
        name: stat.column if stat.statistic == "oldest" else NULL_DOUBLE
        for name, stat in rolling_stats.items()
    }


def _initial_state_sql(ema_spec: EmaSpec | None) -> dict[str, str]:
    return (
        {**dict.fromkeys(ema_spec.spans, NULL_DOUBLE), MISSING_RUN: "0L"}
        if ema_spec
        else {}
    )


def _apply_scan(
    series: Series,
    scan: Callable[[DataFrame, Sequence[str]], DataFrame],
    rolling_stats: Mapping[str, RollingStat],
    ema_spec: EmaSpec | None,
    nearby: BoundedWindowSpec,
) -> Series:
    """Apply ``scan`` per short series, and per long-series segment with EMA state and overlap rows."""
    layout = series.layout

    def scan_short(short_df: DataFrame) -> DataFrame:
        return scan(layout.by_key(short_df), layout.keys)

    def scan_long(long_df: DataFrame) -> DataFrame:
        df = long_df
        if ema_spec:
            start_states_df = layout.per_piece(
                compute_segment_start_states(
                    layout, long_df.where(_IS_OUTPUT), ema_spec
                )
            )
            df = long_df.drop(*ema_spec.spans, MISSING_RUN).join(
                start_states_df, layout.segment_keys, "left"
            )
        overlap_spec = nearby._replace(
            inputs=[*nearby.inputs, *(stat.column for stat in rolling_stats.values())],
            before=max(
                [nearby.before, *(stat.rows - 1 for stat in rolling_stats.values())]
            ),
        )
        return scan(layout.padded(df, long_df, overlap_spec), layout.segment_keys)

    return series.step(scan_short, scan_long)
