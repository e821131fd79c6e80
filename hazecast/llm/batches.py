"""Utilities for slicing and regrouping Arrow batches to bound a task's memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Slice limits: row indices fit in this many bits, and a slice's arrays fit in the CPU cache.
SLICE_ROW_BITS = 10
MAX_SLICE_BYTES = 2**18


def iter_slice_bounds(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``; a longer text gets its own slice."""
    end_offsets = np.cumsum(
        np.asarray(pc.binary_length(texts).fill_null(0)), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        max_stop = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = int(np.clip(max_stop, start + 1, start + 2**SLICE_ROW_BITS))
        yield slice(start, stop)
        start = stop


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by applying :func:`iter_slice_bounds` to their ``text`` column."""
    for batch in batches:
        for row_slice in iter_slice_bounds(batch["text"], max_bytes):
            yield batch[row_slice]


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF that returns ``return_type``."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slice_bounds(texts)]
        )

    return arrow_udf(apply, return_type)(text.cast("string"))


def rebatch(
    batches: Iterable[pa.RecordBatch], max_rows: int, max_bytes: float = np.inf
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``max_rows``, flushing early once one reaches ``max_bytes``."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            chunk = batch[: max_rows - n_rows]
            batch = batch[max_rows - n_rows :]
            buffer.append(chunk)
            n_rows = n_rows + len(chunk)
            n_bytes = n_bytes + chunk.nbytes
            if n_rows == max_rows or n_bytes >= max_bytes:
                yield pa.concat_batches(buffer)
                buffer, n_rows, n_bytes = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer)


def groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of equal integer ``keys``. The caller must bound the run size."""
    buffer, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key] for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            if buffer and tuple(key_values[start]) != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:stop])
            current_key = tuple(key_values[start])
    if buffer:
        yield pa.concat_batches(buffer)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_list_array(
    row_indices: np.ndarray, values: pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``n_rows`` lists by ``row_indices``, which must be sorted."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
