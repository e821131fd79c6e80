"""Exponential moving averages (EMAs) over whole series.

Each average depends on the previous one, which no Spark window function can express, so this
step runs as vectorised NumPy over Arrow batches. With ``a = 2 / (span + 1)``, a value ``x`` that
follows ``g`` missing values updates the average ``y`` to ``(w*y + a*x) / (w + a)``, where
``w = (1 - a) ** (g + 1)``. Rows with a missing value carry the average forward.

The update is linear in ``y``, so each segment of a long series can be summarised by a few
numbers, from which the average at the start of every segment is derived exactly.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hazecast.operators.batches import to_float_array, find_series_starts
from hazecast.operators.series import SEGMENT, PartitionLayout

# Pickle by value because executors may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of rows since the last non-missing value; part of the state that a series resumes from.
MISSING_RUN = "_missing_run"

# Segment summary: the leading and trailing missing-row counts and the first non-missing value.
# Per span, it also holds the final EMA assuming no prior history, and the cumulative decay: the
# fraction of a change to the first EMA that carries through to the last.
_SUMMARY_FIELDS = "_leading bigint, _trailing bigint, _first double, _ends array<double>, _memory array<double>"


class EmaSpec(NamedTuple):
    """The EMAs to compute for ``column``; ``spans`` maps each output column to its span."""

    column: str
    spans: Mapping[str, int]


def compute_segment_start_states(
    layout: PartitionLayout, long_series_df: DataFrame, spec: EmaSpec
) -> DataFrame:
    """Compute the EMA state before the first row of each segment of the long series."""
    column, spans = spec
    order_cols = layout.order
    state_df = long_series_df.select(*layout.segment_keys, *spans, MISSING_RUN)
    state_cols = state_df.columns
    summary_schema = StructType(
        [*state_df.schema, *StructType.fromDDL(_SUMMARY_FIELDS)]
    )

    def summarise(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by([(name, "ascending") for name in order_cols])
        summary = _summarise_segment(
            to_float_array(segment[column]), list(spans.values())
        )
        first_row = segment.select(state_cols).slice(0, 1)
        return pa.table(
            dict(zip(state_cols, first_row.columns))
            | {k: [v] for k, v in summary.items()}
        )

    def propagate_states(summaries: pa.Table) -> pa.Table:
        return _propagate_segment_states(summaries.sort_by(SEGMENT), spans).select(
            state_cols
        )

    return (
        layout.by_segment(long_series_df.select(*state_cols, *order_cols, column))
        .groupBy(*layout.segment_keys)
        .applyInArrow(summarise, summary_schema.toNullable())
        .groupBy(*layout.keys)
        .applyInArrow(propagate_states, state_df.schema.toNullable())
    )


def _compute_decay(span: int, num_missing: np.ndarray | int) -> np.ndarray:
    """Return the weight of the previous EMA for a value that follows ``num_missing`` missing rows."""
    alpha = 2 / (span + 1)
    weight = (1 - alpha) ** (num_missing + 1.0)
    return weight / (weight + alpha)


def _solve_ema_recurrence(values: np.ndarray, decay: np.ndarray) -> np.ndarray:
    """Solve ``y[i] = x[i] + decay[i] * (y[i-1] - x[i])`` with a recursive-doubling prefix scan.

    Solving for ``y - x`` keeps a constant series free of rounding error.
    """
    factor = decay.copy()
    offset = decay * (np.roll(values, 1) - values)
    stride = 1
    while stride < len(values):
        offset[stride:] += factor[stride:] * offset[:-stride]
        factor[stride:] = factor[stride:] * factor[:-stride]
        stride *= 2
    return values + offset


def compute_ema_batches(
    batches: Iterator[pa.RecordBatch], group_cols: Sequence[str], spec: EmaSpec
) -> Iterator[pa.RecordBatch]:
    """Compute EMAs over sorted batches. A batch holds many series, and a series may span batches.

    On input, the EMA columns and ``MISSING_RUN`` hold the state before the series' first row.
    On output, they hold the state after each row.
    """
    last_row = None
    for batch in batches:
        first_key = batch.select(group_cols).slice(0, 1)
        is_same_series = last_row is not None and last_row.select(group_cols).equals(
            first_key
        )
        state = _compute_batch_ema(
            batch, group_cols, *spec, last_row if is_same_series else None
        )
        for name, values in state.items():
            field_index = batch.schema.get_field_index(name)
            batch = batch.set_column(
                field_index, name, pa.array(values, from_pandas=True)
            )
        last_row = batch.slice(batch.num_rows - 1)
        yield batch


def _compute_batch_ema(
    batch: pa.RecordBatch,
    group_cols: Sequence[str],
    column: str,
    spans: Mapping[str, int],
    previous_row: pa.RecordBatch | None,
) -> dict[str, np.ndarray]:
    """Compute the state after each row, resuming the first series from ``previous_row`` if given."""
    starts = find_series_starts(batch, group_cols)

    def get_initial_state(name: str) -> np.ndarray:
        initial = to_float_array(batch[name])[starts]
        if previous_row is not None:
            initial[0] = to_float_array(previous_row[name])[0]
        return initial

    # The recurrence runs over points: the non-missing rows, plus a seed before each series that
    # holds its prior EMA at the position of its last observed value. Each row then takes the
    # EMA of its most recent point.
    row_indices = np.arange(batch.num_rows)
    initial_gaps = np.nan_to_num(get_initial_state(MISSING_RUN)).astype(np.int64)
    positions = np.insert(row_indices, starts, starts - 1 - initial_gaps)
    is_row = np.insert(np.ones(len(row_indices), bool), starts, False)
    values = np.insert(to_float_array(batch[column]), starts, 0.0)
    is_point = ~np.isnan(values)
    latest_point = (np.cumsum(is_point) - 1)[is_row]
    positions = positions[is_point]
    values = values[is_point]
    is_seed = ~is_row[is_point]
    num_missing = np.maximum(np.diff(positions, prepend=positions[0]) - 1, 0)

    state = {MISSING_RUN: row_indices - positions[latest_point]}
    for name, span in spans.items():
        values[is_seed] = get_initial_state(name)
        has_no_history = np.isnan(values)
        is_reset = is_seed | np.roll(has_no_history, 1)
        decay = np.where(is_reset, 0.0, _compute_decay(span, num_missing))
        ema = _solve_ema_recurrence(np.where(has_no_history, 0.0, values), decay)
        state[name] = np.where(has_no_history, np.nan, ema)[latest_point]
    return state


def _summarise_segment(values: np.ndarray, spans: Sequence[int]) -> dict:
    valid_indices = np.flatnonzero(~np.isnan(values))
    if not len(valid_indices):
        placeholder = [0.0] * len(spans)
        return dict(
            _leading=0,
            _trailing=len(values),
            _first=np.nan,
            _ends=placeholder,
            _memory=placeholder,
        )
    decays = [_compute_decay(span, np.diff(valid_indices) - 1) for span in spans]
    return dict(
        _leading=valid_indices[0],
        _trailing=len(values) - 1 - valid_indices[-1],
        _first=values[valid_indices[0]],
        _ends=[
            _solve_ema_recurrence(values[valid_indices], np.append(0.0, decay))[-1]
            for decay in decays
        ],
        _memory=[decay.prod() for decay in decays],
    )


def _propagate_segment_states(
    summaries: pa.Table, spans: Mapping[str, int]
) -> pa.Table:
    """Propagate the EMA state through one series' segment summaries (at most ``MAX_PIECES``)."""
    segments = summaries.to_pylist()
    state = {name: segments[0][name] for name in spans}
    gap = segments[0][MISSING_RUN] or 0
    for segment in segments:
        segment.update(state, **{MISSING_RUN: gap})
        first_value = segment["_first"]
        if np.isnan(first_value):
            gap += segment["_trailing"]
            continue
        for (name, span), end_ema, total_decay in zip(
            spans.items(), segment["_ends"], segment["_memory"]
        ):
            prior_offset = 0.0 if state[name] is None else state[name] - first_value
            state[name] = (
                end_ema
                + total_decay
                * _compute_decay(span, gap + segment["_leading"])
                * prior_offset
            )
        gap = segment["_trailing"]
    return pa.Table.from_pylist(segments, summaries.schema)
