"""Rolling mean, standard deviation, min and max over sorted Arrow batches.

Spark recomputes a sliding frame for every row, about 700 operations per row for the model
features. Here each window is merged from its two halves, which are shared with shorter windows,
so all features together take 26 vectorised merges. Each result depends, bit for bit, only on the
values in its window, and a constant window has a standard deviation of exactly zero.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from hazecast.operators.batches import to_float_array, find_series_starts

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RollingStat(NamedTuple):
    """A statistic over a column's non-null values in the ``rows`` rows ending at the current row.

    ``oldest`` is the value in the window's first row, or null if the window extends past the
    start of the series.
    """

    column: str
    statistic: Literal["mean", "std", "max", "min", "oldest"]
    rows: int


class _Windows(NamedTuple):
    """Aggregation state for the window ending at each row.

    ``scatter`` is the sum of squared deviations from the mean (M2).
    """

    count: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray
    max: np.ndarray
    min: np.ndarray

    def merged(self, other: "_Windows") -> "_Windows":
        """Merge the states of two disjoint windows using Chan's parallel variance algorithm."""
        count = self.count + other.count
        delta = other.mean - self.mean
        mean_shift = delta * (other.count / np.maximum(count, 1))
        return _Windows(
            count,
            self.mean + mean_shift,
            self.scatter + other.scatter + self.count * delta * mean_shift,
            np.maximum(self.max, other.max),
            np.minimum(self.min, other.min),
        )

    def report(self, statistic: str) -> pa.Array:
        if statistic == "std":
            stddev = np.sqrt(self.scatter / np.maximum(self.count - 1, 1))
            return pa.array(stddev, mask=self.count < 2)
        return pa.array(getattr(self, statistic), mask=self.count < 1)


_EMPTY = _Windows(0.0, 0.0, 0.0, -np.inf, np.inf)


def compute_rolling_batches(
    batches: Iterator[pa.RecordBatch],
    group_cols: Sequence[str],
    stats: Mapping[str, RollingStat],
) -> Iterator[pa.RecordBatch]:
    """Append the requested rolling statistics to each batch.

    A batch may contain several series, and a series may span batches.
    """
    input_cols = list(
        dict.fromkeys([*group_cols, *(stat.column for stat in stats.values())])
    )
    max_lookback = max(stat.rows for stat in stats.values()) - 1
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch.select(input_cols)])
        n_carryover = combined.num_rows - batch.num_rows
        stat_arrays = [
            values.slice(n_carryover)
            for values in _compute_statistics(combined, group_cols, stats.values())
        ]
        yield pa.record_batch(
            [*batch.columns, *stat_arrays], names=[*batch.schema.names, *stats]
        )
        carryover = [combined.slice(max(combined.num_rows - max_lookback, 0))]


def _compute_statistics(
    batch: pa.RecordBatch, group_cols: Sequence[str], stats
) -> list[pa.Array]:
    starts = find_series_starts(batch, group_cols)
    series_position = np.arange(batch.num_rows) - starts.repeat(
        np.diff(starts, append=batch.num_rows)
    )

    @cache
    def aggregate_windows(column: str, window_size: int) -> _Windows:
        if window_size == 1:
            values = to_float_array(batch[column])
            row_state = (1.0, values, 0.0, values, values)
            return _Windows(
                *map(np.where, [np.isnan(values)] * len(row_state), _EMPTY, row_state)
            )
        half_size = window_size // 2
        older_half = _Windows(
            *(
                np.roll(field, half_size)
                for field in aggregate_windows(column, window_size - half_size)
            )
        )
        out_of_bounds = np.flatnonzero(series_position < half_size)
        for field, identity in zip(older_half, _EMPTY):
            field[out_of_bounds] = identity
        return aggregate_windows(column, half_size).merged(older_half)

    def compute_statistic(column: str, statistic: str, window_size: int) -> pa.Array:
        if statistic != "oldest":
            return aggregate_windows(column, window_size).report(statistic)
        lag = window_size - 1
        return batch[column].take(
            pa.array(np.arange(batch.num_rows) - lag, mask=series_position < lag)
        )

    results = [compute_statistic(*stat) for stat in stats]
    aggregate_windows.cache_clear()
    return results
