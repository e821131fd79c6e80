"""Vectorized per-task histograms with logarithmic buckets."""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from hazecast.operators.batches import as_matrix

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Offset that makes the base-2 logarithm of every positive double positive.
EXPONENT_OFFSET = 1100

BUCKET_COLUMNS = {
    "_column": "int",
    "_bucket": "double",
    "_size": "bigint",
    "_low": "double",
    "_high": "double",
}

# A task flushes its buffer once it holds this many values.
_MAX_BUFFERED_VALUES = 2**22


def bucket_counts(
    batches: Iterable[pa.RecordBatch], resolution: int
) -> Iterator[pa.RecordBatch]:
    """Count the finite values in an array column by array position and logarithmic bucket.

    ``resolution`` is the number of buckets per power of two. A bucket may be emitted more than once.
    """
    for buffers in _buffer_columns(batches):
        for position, chunks in buffers.items():
            values = np.concatenate(chunks)
            values = np.sort(values[np.isfinite(values)])
            if not len(values):
                continue
            exponents = np.log(np.abs(values) + (values == 0)) / math.log(2)
            buckets = np.sign(values) * np.floor(
                (exponents + EXPONENT_OFFSET) * resolution
            )
            starts = np.flatnonzero(np.diff(buckets, prepend=-np.inf))
            counts = np.diff(starts, append=len(values))
            bucket_stats = (
                buckets[starts],
                counts,
                values[starts],
                values[starts + counts - 1],
            )
            positions = np.full(len(starts), position, np.int32)
            yield pa.record_batch(
                [positions, *bucket_stats], names=list(BUCKET_COLUMNS)
            )


def _buffer_columns(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[int, list[np.ndarray]]]:
    buffers, count = defaultdict(list), 0
    for batch in batches:
        (list_array,) = batch.columns
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        for length in np.unique(lengths[lengths > 0]):
            has_length = lengths == length
            values = as_matrix(
                list_array if has_length.all() else list_array.filter(has_length)
            )
            count += values.size
            for position, column in enumerate(values.T.copy()):
                buffers[position].append(column)
        if count >= _MAX_BUFFERED_VALUES:
            yield buffers
            buffers, count = defaultdict(list), 0
    yield buffers
