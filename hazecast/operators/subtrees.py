"""Vectorized merging of the lowest levels of a ``summary_tree``, for many series per task.

These levels contain nearly all of a tree's nodes, and most series need no others. Siblings merge
pairwise, level by level, and a node gets a version for each epoch in which a leaf below it changes.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from hazecast.operators.batches import find_series_starts

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Summaries in columnar form: one array per field, excluding the tail.
_Fields = dict[str, np.ndarray]


def compute_subtree_roots(
    batches: Iterable[pa.RecordBatch], spans: Mapping[str, int], tail_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield every version of each subtree's root, given leaves sorted by subtree and epoch.

    The input columns are the subtree keys, epoch, summary and the leaf's position in the subtree;
    the output omits the position. Only the latest version of each leaf is kept between batches.
    """
    carried_leaves, pending_roots = [], []
    for batch in batches:
        *key_columns, epoch_column, _, position_column = batch.schema.names
        leaves = pa.concat_batches([*carried_leaves, batch])
        starts = find_series_starts(leaves, key_columns)
        roots = _build_root_batch(leaves, starts, spans, tail_rows)
        yield roots.slice(0, roots.num_rows - 1)
        pending_roots = [roots.slice(roots.num_rows - 1)]

        _, offsets_from_end = np.unique(
            leaves[position_column][starts[-1] :].to_numpy()[::-1], return_index=True
        )
        latest_leaves = leaves.take(leaves.num_rows - 1 - offsets_from_end)
        current_epochs = pa.repeat(leaves[epoch_column][-1], latest_leaves.num_rows)
        carried_leaves = [
            latest_leaves.set_column(
                len(key_columns), latest_leaves.field(epoch_column), current_epochs
            )
        ]
    yield from pending_roots


def _build_root_batch(
    leaves: pa.RecordBatch, starts: np.ndarray, spans: Mapping[str, int], tail_rows: int
) -> pa.RecordBatch:
    *key_arrays, epochs, summaries, positions = leaves.columns
    epochs = epochs.to_numpy()
    positions = positions.to_numpy()
    subtree_ids = starts.repeat(np.diff(starts, append=leaves.num_rows))
    columns = dict(zip(summaries.type.names, summaries.flatten()))
    tails = columns.pop("tail")
    nodes = {
        name: values.to_numpy(zero_copy_only=False) for name, values in columns.items()
    }

    for _ in range(max(int(positions.max()).bit_length(), 1)):
        left, right, changed = _children(subtree_ids, positions, epochs)
        subtree_ids, positions, epochs = (
            subtree_ids[changed],
            positions[changed] >> 1,
            epochs[changed],
        )
        a, b = (
            {name: values[indices] for name, values in nodes.items()}
            for indices in (left, right)
        )
        merged = _merge_summaries(a, b, spans)
        nodes = {name: np.where(left == right, a[name], merged[name]) for name in nodes}
        tails = _merge_tails(tails, left, right, tail_rows)

    null_masks = dict.fromkeys(["first", *spans], np.isnan(nodes["first"]))
    root_arrays = {
        name: pa.array(nodes[name], columns[name].type, null_masks.get(name))
        for name in nodes
    }
    field_arrays = [
        root_arrays.get(field.name, tails).cast(field.type) for field in summaries.type
    ]
    roots = pa.StructArray.from_arrays(field_arrays, fields=list(summaries.type))
    root_keys = [column.take(subtree_ids) for column in key_arrays]
    return pa.record_batch(
        [*root_keys, pa.array(epochs), roots], names=leaves.schema.names[:-1]
    )


def _children(
    subtree_ids: np.ndarray, positions: np.ndarray, epochs: np.ndarray
) -> Sequence[np.ndarray]:
    """Return the indices of each parent version's left child, right child and a changed child.

    If a parent has only one child, it is returned as both the left and the right child.
    """
    order = np.lexsort((epochs, positions >> 1, subtree_ids))
    parents, is_right = np.divmod(positions[order], 2)
    is_parent_start = (np.diff(subtree_ids[order], prepend=-1) != 0) | (
        np.diff(parents, prepend=-1) != 0
    )
    version_ends = np.flatnonzero(
        np.append(is_parent_start[1:] | (np.diff(epochs[order]) != 0), True)
    )
    parent_starts, left, right = (
        np.maximum.accumulate(np.where(mask, np.arange(len(order)), -1))[version_ends]
        for mask in (is_parent_start, is_right == 0, is_right == 1)
    )
    left, right = np.where(left < parent_starts, right, left), np.where(
        right < parent_starts, left, right
    )
    return order[left], order[right], order[version_ends]


def _merge_summaries(a: _Fields, b: _Fields, spans: Mapping[str, int]) -> _Fields:
    """Merge summaries element-wise, where each row range in ``a`` precedes the one in ``b``."""
    a_all_null = np.isnan(a["first"])
    b_all_null = np.isnan(b["first"])

    def merge_nullable(name: str, merged: np.ndarray) -> np.ndarray:
        return np.where(a_all_null, b[name], np.where(b_all_null, a[name], merged))

    fields = {
        "rows": a["rows"] + b["rows"],
        "leading": np.where(a_all_null, a["rows"] + b["leading"], a["leading"]),
        "trailing": np.where(b_all_null, a["trailing"] + b["rows"], b["trailing"]),
        "first": np.where(a_all_null, b["first"], a["first"]),
        "known_at": np.maximum(a["known_at"], b["known_at"]),
    }
    for name, span in spans.items():
        alpha = 2 / (span + 1)
        memory_field = f"{name}_memory"
        weight = (1 - alpha) ** (a["trailing"] + b["leading"] + 1)
        decay = b[memory_field] * weight / (weight + alpha)
        fields[name] = merge_nullable(name, b[name] + decay * (a[name] - b["first"]))
        fields[memory_field] = merge_nullable(memory_field, a[memory_field] * decay)
    return fields


def _merge_tails(
    tails: pa.Array, left: np.ndarray, right: np.ndarray, max_length: int
) -> pa.Array:
    """Concatenate each left and right tail, keeping the last ``max_length`` row references."""
    ends = tails.offsets.to_numpy()[1:]
    lengths = tails.value_lengths().to_numpy()
    left_counts = np.where(
        left == right, 0, np.minimum(lengths[left], max_length - lengths[right])
    )
    counts = np.column_stack([left_counts, lengths[right]]).ravel()
    new_ends = counts.cumsum()
    shifts = np.column_stack([ends[left], ends[right]]).ravel() - new_ends
    references = tails.values.take(np.arange(new_ends[-1]) + shifts.repeat(counts))
    return pa.ListArray.from_arrays(
        np.append(0, new_ends[1::2]).astype(np.int32), references
    )
