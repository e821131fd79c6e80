"""Arrow batch and NumPy conversion helpers for the few steps that run in Python."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle by value because executors may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_float_array(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a float array, with nulls as NaN."""
    return values.cast(pa.float64()).to_numpy(zero_copy_only=False)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists of doubles to a matrix, with nulls as NaN."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return to_float_array(lists.flatten()).reshape(len(lists), -1)


def find_series_starts(batch: pa.RecordBatch, group_cols: Sequence[str]) -> np.ndarray:
    """Return the index of each series' first row in a batch sorted by ``group_cols``."""
    codes = np.array(
        [batch[key].dictionary_encode("encode").indices for key in group_cols]
    )
    return np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))


def iter_series_tables(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield one table per value of ``key``. Rows with the same key must be contiguous."""
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise([*find_series_starts(batch, [key]), batch.num_rows])
    )
    for _, series_slices in groupby(
        slices, lambda batch_slice: batch_slice[key][0].as_py()
    ):
        yield pa.Table.from_batches(list(series_slices))


def iter_last_rows(
    batches: Iterable[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the last row of each series from batches sorted by ``group_cols``."""
    pending = []
    for batch in batches:
        ends = np.append(find_series_starts(batch, group_cols)[1:], batch.num_rows)
        candidates = pa.concat_batches([*pending, batch.take(ends - 1)])
        yield candidates.take(find_series_starts(candidates, group_cols)[1:] - 1)
        pending = [candidates.slice(candidates.num_rows - 1)]
    yield from pending
