"""Build suffix arrays for one bucket of suffixes and use them to find repeated windows."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hazecast.llm.text import concat_ranges


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows, using Bentley-Sedgewick three-way quicksort.

    Each range is partitioned on one column into rows less than, equal to and greater than a pivot.
    Only the equal partition advances to the next column. Each pass processes all active ranges.
    """
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = concat_ranges(starts, sizes)
        rows = order[positions]
        values = keys[rows, np.repeat(depths, sizes)]
        pivots = np.repeat(keys[order[starts + rng.integers(sizes)], depths], sizes)
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (values >= pivots)
            + (values > pivots)
        )
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]

        counts = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + np.cumsum(counts, axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array (``order``) and its longest common prefix (LCP) array (``common``).

    ``common`` holds the prefix length in bytes shared with the previous entry, or -1 for the first.
    """

    order: np.ndarray
    common: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "SuffixArray":
        """Sort the given substrings of ``data``, comparing eight bytes at a time."""
        width = 8 * (int(lengths.max()) // 8 + 2)
        padded = sliding_window_view(np.r_[data, np.zeros(width, np.uint8)], width)[
            starts
        ]
        padded *= np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
        keys = padded.view(">u8").astype(np.uint64)
        # Break ties by length to distinguish padding from real zero bytes.
        keys[:, -1] = lengths
        order = multikey_quicksort(keys)

        padded, lengths = padded[order], lengths[order]
        mismatches = padded[1:] != padded[:-1]
        mismatches[:, -1] = True
        lcp = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        return cls(order, np.r_[-1, lcp].astype(np.int32))


def find_repeat_extents(
    data: np.ndarray,
    anchors: np.ndarray,
    prefix_lengths: np.ndarray,
    suffix_lengths: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the backward and forward extents of the repeated windows around each anchor.

    The forward extent is 0 if the anchor has no repeated window.

    A window of ``window_size`` bytes that starts ``shift`` bytes before its anchor is repeated if
    another anchor has the same ``shift`` bytes before it and the same remainder after it. Anchors
    with the same remainder form a run in the suffix array, and those with the same prefix form a
    run in the array of reversed prefixes, so the window is repeated if two anchors share both runs.
    ``prefix_lengths`` and ``suffix_lengths`` limit the bytes read before and after each anchor.
    """
    forward = SuffixArray.of(data, anchors, suffix_lengths)
    backward = SuffixArray.of(data[::-1], len(data) - anchors, prefix_lengths)
    backward_rank = np.argsort(backward.order)[forward.order]
    max_forward_lcp = np.maximum(forward.common, np.roll(forward.common, -1))
    max_backward_lcp = np.maximum(backward.common, np.roll(backward.common, -1))[
        backward_rank
    ]

    backward_extents, forward_extents = np.zeros((2, len(anchors)), np.int64)
    for shift in range(int(max_backward_lcp.max()) + 1):
        candidates = np.flatnonzero(
            (max_forward_lcp >= window_size - shift) & (max_backward_lcp >= shift)
        )
        if not len(candidates):
            continue
        forward_run_ids = np.cumsum(forward.common < window_size - shift)[candidates]
        backward_run_ids = np.cumsum(backward.common < shift)[backward_rank[candidates]]
        window_keys = forward_run_ids * (len(anchors) + 1) + backward_run_ids
        order = np.argsort(window_keys, kind="stable")
        is_duplicate = np.diff(window_keys[order]) == 0
        repeated = forward.order[
            candidates[
                np.concatenate([order[1:][is_duplicate], order[:-1][is_duplicate]])
            ]
        ]
        backward_extents[repeated] = shift
        forward_extents[repeated] = np.maximum(
            forward_extents[repeated], window_size - shift
        )
    return backward_extents, forward_extents
