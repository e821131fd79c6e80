"""Task-side computations for gradient boosting: histograms, residuals and validation errors.

Features are binned, with bin 0 reserved for missing values. Residuals are summed as fixed-point
integers, and rows are sampled by a hash of their key. This makes the sums, and therefore the
trees, deterministic regardless of partitioning or task retries.

Bins are stored in column-major order, so every step scans contiguous memory for one feature.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial, reduce
from itertools import batched, starmap
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle by value because executors may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_COUNTED = -1

# Each block zeroes and merges its own histograms, so blocks are large to amortize that cost.
_COUNT_BITS = 19

MAX_BLOCK_ROWS = 2**_COUNT_BITS - 1

# Limits memory use: Spark buffers each full row until its prediction is returned.
_SCORING_BATCH_ROWS = 2**17

# Encode joint bins for a whole block only if more than this fraction of its rows is counted.
_DENSE_FRACTION = 0.4

# Unpack bitsets for a whole block only if more than this fraction of its rows is selected.
_UNPACK_FRACTION = 0.1

# A working block caches a bitset for every split if that takes at most this many bits per row.
_MAX_CACHED_SPLITS = 512

# It also caches this many recent row samples, since each one is reused across many passes.
_MAX_CACHED_SAMPLES = 16

_MEMORY_REUSE_BYTES = 31 * 2**20

# Sentinel tree count for a working block that is being updated. A killed task leaves it set.
_UPDATE_IN_PROGRESS = -1

# A block of rows: binned features, key hashes, holdout mask and labels.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# A tree as arrays: ``features``, ``transitions``, ``values`` and depth. A row at node ``n`` moves
# to ``transitions[n, its bin of features[n]]``. Leaves point to themselves and output ``values``.
Routes = tuple[np.ndarray, np.ndarray, np.ndarray, int]

# Row counts and residual sums per request, and the holdout sum of squared errors per fit.
HistogramSums = tuple[list[np.ndarray], list[np.ndarray], list[int]]

# The seed, sampling fraction, insertion order and row bitset of each cached sample.
SampleCache = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# A block, its residuals, its holdout squared errors, its split bitsets (if small enough), its
# sample cache, and a one-element array holding the number of trees applied to the residuals.
WorkingBlock = tuple[
    Block, np.ndarray, np.ndarray, np.ndarray | None, SampleCache, np.ndarray
]


class HistogramRequest(NamedTuple):
    """A request for histograms by leaf, candidate feature and bin over one round's row sample.

    ``routes`` maps each leaf to its histogram index, or to ``NOT_COUNTED``. Predictions of the
    trees in ``assumed`` are subtracted from the fit's residuals first.
    """

    fit: int
    holds_out: bool
    row_seed: int
    row_share: float
    candidates: np.ndarray
    routes: Routes
    assumed: Sequence[Routes]


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be valid, skipping the bounds check for speed."""
    return values.take(indices, mode="wrap")


def to_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to its bin index: the number of its feature's edges below it."""
    filled = np.where(np.isfinite(values), values, -np.inf)
    bins = [
        np.searchsorted(feature_edges, column)
        for feature_edges, column in zip(edges, filled.T)
    ]
    return np.array(bins, np.uint8).T


def build_split_bitsets(bins: np.ndarray) -> np.ndarray | None:
    """Build a bitset of the rows below each threshold of each feature, or None if too many."""
    thresholds = range(int(bins.max()) + 2)
    if len(thresholds) * bins.shape[1] > _MAX_CACHED_SPLITS:
        return None
    return np.array(
        [
            [np.packbits(column < threshold) for threshold in thresholds]
            for column in bins.T
        ]
    )


class TreeRouter:
    """Routes rows through trees, evaluating splits shared by several trees only once.

    The rows at a node are stored as a bitset, so a cached split processes eight rows per byte.
    Pass the result of ``build_split_bitsets`` to have all splits precomputed.
    """

    def __init__(self, bins: np.ndarray, split_bitsets: np.ndarray | None = None):
        self._columns = bins.T
        self._rows = len(bins)
        self._by_cut = split_bitsets
        self._tests = {}

    def descend(self, routes: Routes) -> np.ndarray:
        """Return the leaf value for each row."""
        return take_unchecked(routes[2], self.numbers(self.places(routes)))

    def places(self, routes: Routes) -> list[np.ndarray]:
        """Return the node index of each row's leaf, encoded as bit planes."""
        return self.marks(routes, np.arange(len(routes[1])))

    def marks(self, routes: Routes, leaf_codes: np.ndarray) -> list[np.ndarray]:
        """Encode each row's leaf code as bit planes, least significant bit first."""
        features, transitions, *_ = routes
        # The bins that lead to a different child than the last bin form a contiguous range.
        in_range = transitions != transitions[:, -1:]
        first_bins = in_range.argmax(axis=1)
        children = (
            transitions[np.arange(len(transitions)), first_bins],
            transitions[:, -1],
        )
        nodes = np.column_stack(
            [features, first_bins, in_range.sum(axis=1), *children, leaf_codes]
        ).tolist()

        all_rows = np.full(math.ceil(self._rows / 8), 255, np.uint8)
        planes = [
            np.zeros_like(all_rows) for _ in range(int(leaf_codes.max()).bit_length())
        ]
        stack = [(0, all_rows)]
        while stack:
            node, node_rows = stack.pop()
            *split, match_child, default_child, code = nodes[node]
            if default_child != node:
                matched = node_rows & self._turning(*split)
                stack += ((match_child, matched), (default_child, node_rows ^ matched))
                continue
            for bit, plane in enumerate(planes):
                if code >> bit & 1:
                    plane |= node_rows
        return planes

    def numbers(
        self, planes: Sequence[np.ndarray], rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Decode bit planes into integers, for all rows or only the given row indices."""
        is_sparse = rows is not None and len(rows) <= _UNPACK_FRACTION * self._rows
        if is_sparse:
            byte_indices = rows >> 3
            shifts = ~rows.astype(np.uint8) & 7
            bits = (
                take_unchecked(plane, byte_indices) >> shifts & 1
                for plane in reversed(planes)
            )
        else:
            bits = (
                np.unpackbits(plane, count=self._rows) for plane in reversed(planes)
            )
        size = len(rows) if is_sparse else self._rows
        decoded = np.zeros(size, np.min_scalar_type(2 ** len(planes) - 1))
        for bit in bits:
            decoded += decoded
            decoded += bit
        return decoded if is_sparse or rows is None else take_unchecked(decoded, rows)

    def _turning(self, feature: int, first_bin: int, num_bins: int) -> np.ndarray:
        """Return a bitset of the rows whose bin is in ``[first_bin, first_bin + num_bins)``."""
        if self._by_cut is not None:
            bitsets = self._by_cut[feature]
            low, high = (
                bitsets[min(bound, len(bitsets) - 1)]
                for bound in (first_bin, first_bin + num_bins)
            )
            return low ^ high if first_bin else high
        if (split := (feature, first_bin, num_bins)) not in self._tests:
            # Unsigned subtraction wraps around, moving bins below the range above all others.
            shifted = (
                self._columns[feature] - first_bin
                if first_bin
                else self._columns[feature]
            )
            self._tests[split] = np.packbits(shifted < num_bins)
        return self._tests[split]


def predict_batches(
    batches: Iterable[np.ndarray], trees: Sequence[Routes], base_score: float
) -> Iterator[np.ndarray]:
    """Yield predictions for each batch of bins: ``base_score`` plus the output of every tree.

    The cost per node barely depends on the row count, so batches are scored in groups.
    """
    enable_memory_reuse()
    for group in group_blocks(
        ((bins, np.full(len(bins), base_score)) for bins in batches),
        _SCORING_BATCH_ROWS,
    ):
        bins, predictions = joined(group)
        router = TreeRouter(bins)
        for tree in trees:
            predictions += router.descend(tree)
        yield from np.split(
            predictions, np.cumsum([len(batch) for batch, _ in group[:-1]], dtype=int)
        )


def mix_hashes(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Rehash with ``seed``, producing hashes whose high bits are pseudorandom."""
    bits = hashes ^ np.uint64(seed)
    bits *= np.uint64(0x9E3779B97F4A7C15)
    bits ^= bits >> np.uint64(32)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    return bits


def is_sampled(row_hashes: np.ndarray, seed: int, share: float) -> np.ndarray:
    """Return a mask of the rows sampled for a boosting round."""
    return mix_hashes(row_hashes, seed) < math.ceil(share * 2**32) << 32


def _build_sample_bitset(row_hashes: np.ndarray, seed: int, share: float) -> np.ndarray:
    return np.packbits(is_sampled(row_hashes, seed, share))


def _get_cached_sample(
    row_hashes: np.ndarray, kept: SampleCache, seed: int, share: float
) -> np.ndarray:
    """Return a sample's row bitset. On a cache miss, build it and evict the oldest entry."""
    seeds, shares, insertion_order, bitsets = kept
    for slot in np.flatnonzero((seeds == seed) & (shares == share)):
        return bitsets[slot]
    slot = insertion_order.argmin()
    bitsets[slot] = _build_sample_bitset(row_hashes, seed, share)
    seeds[slot], shares[slot], insertion_order[slot] = (
        seed,
        share,
        insertion_order.max() + 1,
    )
    return bitsets[slot]


def _bitset_to_indices(bitset: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits."""
    if np.count_nonzero(bitset) > _UNPACK_FRACTION * len(bitset):
        return np.flatnonzero(np.unpackbits(bitset).view(bool))
    byte_indices = np.flatnonzero(bitset > 0)
    bit_indices = np.flatnonzero(np.unpackbits(bitset[byte_indices]).view(bool))
    return byte_indices[bit_indices >> 3] << 3 | bit_indices & 7


def _sum_squared_errors(residuals: np.ndarray, holdout_mask: np.ndarray) -> np.ndarray:
    return (residuals.take(np.flatnonzero(holdout_mask), axis=-1) ** 2).sum(axis=-1)


def update_residuals(
    router: TreeRouter, residuals: np.ndarray, trees: Iterable[tuple[int, Routes]]
) -> np.ndarray:
    """Return a copy of a block's residuals with each tree's predictions subtracted from its fit."""
    residuals = residuals.copy()
    for fit, routes in trees:
        residuals[fit] -= router.descend(routes)
    return residuals


def group_blocks(items: Iterable[tuple], max_rows: int) -> Iterator[list[tuple]]:
    """Group consecutive blocks, or (block, residuals) pairs, into lists of up to ``max_rows`` rows."""
    group, group_rows = [], 0
    for item in items:
        item_rows = item[1].shape[-1]
        if group and group_rows + item_rows > max_rows:
            yield group
            group, group_rows = [], 0
        group.append(item)
        group_rows += item_rows
    if group:
        yield group


def joined(blocks: Iterable[Block]) -> Block:
    """Concatenate blocks into a single block."""
    bins, *other_fields = zip(*blocks)
    return np.hstack([block_bins.T for block_bins in bins]).T, *map(
        np.concatenate, other_fields
    )


def enable_memory_reuse() -> None:
    """Make the allocator retain the memory of freed arrays for later allocations."""
    # Once glibc has freed an array this large, it keeps the memory of smaller ones for reuse.
    # Otherwise it releases a block's pages after every pass, causing page faults in the next one.
    np.empty(_MEMORY_REUSE_BYTES, np.uint8)


def merge_blocks(
    pairs: Iterable[tuple[Block, np.ndarray]],
) -> Iterator[tuple[Block, np.ndarray]]:
    """Merge small blocks and their residuals into blocks of up to ``MAX_BLOCK_ROWS`` rows."""
    enable_memory_reuse()
    for group in group_blocks(pairs, MAX_BLOCK_ROWS):
        blocks, residuals = zip(*group)
        yield joined(blocks), np.hstack(residuals)


def build_working_blocks(
    pairs: Iterable[tuple[Block, np.ndarray]], num_trees: int
) -> Iterator[WorkingBlock]:
    """Build merged working blocks from residuals that reflect the first ``num_trees`` trees."""
    for block, residuals in merge_blocks(pairs):
        bins, _, holdout_mask, _ = block
        cache_metadata = (
            np.zeros(_MAX_CACHED_SAMPLES, dtype) for dtype in (np.uint64, float, int)
        )
        sample_cache = (
            *cache_metadata,
            np.zeros((_MAX_CACHED_SAMPLES, math.ceil(len(bins) / 8)), np.uint8),
        )
        cached_state = (
            _sum_squared_errors(residuals, holdout_mask),
            build_split_bitsets(bins),
            sample_cache,
        )
        yield block, np.ascontiguousarray(residuals), *cached_state, np.array(
            [num_trees]
        )


def update_residuals_per_block(
    pairs: Iterable[tuple[Block, np.ndarray]], trees: Sequence[tuple[int, Routes]]
) -> Iterator[np.ndarray]:
    """Apply ``update_residuals`` to many small blocks, yielding one array per input block."""
    for group in group_blocks(pairs, MAX_BLOCK_ROWS):
        ((block, merged_residuals),) = merge_blocks(group)
        end_offsets = np.cumsum([residuals.shape[1] for _, residuals in group])
        yield from np.hsplit(
            update_residuals(TreeRouter(block[0]), merged_residuals, trees),
            end_offsets[:-1],
        )


def compute_histograms(
    blocks: Iterable[tuple[Block, np.ndarray]],
    trees: Sequence[tuple[int, Routes]],
    requests: Sequence[tuple],
    num_fits: int,
) -> HistogramSums:
    """Compute a task's sums per ``HistogramRequest``, first applying ``trees`` to its residuals."""

    def aggregate_block(block: Block, stored_residuals: np.ndarray) -> tuple:
        router = TreeRouter(block[0])
        get_sample = cache(partial(_build_sample_bitset, block[1]))
        residuals = (
            update_residuals(router, stored_residuals, trees)
            if trees
            else stored_residuals
        )
        packed = _compute_packed_histograms(
            block, router, get_sample, residuals, requests
        )
        return packed, _sum_squared_errors(residuals, block[2])

    return _aggregate_task_sums(starmap(aggregate_block, blocks), requests, num_fits)


def compute_histograms_in_place(
    blocks: Sequence[WorkingBlock] | None,
    num_trees: int,
    trees: Sequence[tuple[int, Routes]],
    requests: Sequence[tuple],
    num_fits: int,
) -> HistogramSums | None:
    """Like ``compute_histograms``, but apply ``trees`` (the last of ``num_trees``) in place.

    A retried task never applies a tree twice. Returns None if the blocks are missing or stale.
    """
    num_previous = num_trees - len(trees)
    if blocks is None or any(
        num_applied[0] not in (num_previous, num_trees) for *_, num_applied in blocks
    ):
        return None

    def aggregate_block(working_block: WorkingBlock) -> tuple:
        block, residuals, squared_errors, split_bitsets, sample_cache, num_applied = (
            working_block
        )
        router = TreeRouter(block[0], split_bitsets)
        get_sample = partial(_get_cached_sample, block[1], sample_cache)
        pending_trees, num_applied[0] = (
            trees if num_applied[0] != num_trees else ()
        ), _UPDATE_IN_PROGRESS
        for fit, routes in pending_trees:
            residuals[fit] -= router.descend(routes)
            squared_errors[fit] = _sum_squared_errors(residuals[fit], block[2])
        packed = _compute_packed_histograms(
            block, router, get_sample, residuals, requests
        )
        num_applied[0] = num_trees
        return packed, squared_errors

    enable_memory_reuse()
    return _aggregate_task_sums(map(aggregate_block, blocks), requests, num_fits)


def _aggregate_task_sums(
    block_results: Iterable[tuple], requests: Sequence[tuple], num_fits: int
) -> HistogramSums:
    """Unpack and sum the histograms and squared errors of a task's blocks."""
    counts, sums, errors = [], [], [0] * num_fits
    for *_, candidates, (_, transitions, slots, _), _ in requests:
        counts.append(
            np.zeros((slots.max() + 1, len(candidates), transitions.shape[1]), np.int64)
        )
        sums.append(np.zeros_like(counts[-1]))
    for packed_histograms, squared_errors in block_results:
        for fit, squared_error in enumerate(squared_errors):
            errors[fit] += int(squared_error)
        for i, packed in enumerate(packed_histograms):
            counts[i] += packed & MAX_BLOCK_ROWS
            sums[i] += packed >> _COUNT_BITS
    return list(map(narrowed, counts)), list(map(narrowed, sums)), errors


def add_sums(
    left: HistogramSums | None, right: HistogramSums | None
) -> HistogramSums | None:
    """Combine two tasks' sums, returning None if either is None."""
    if left is None or right is None:
        return None
    counts, sums = (
        [np.add(*pair, dtype=np.int64) for pair in zip(left[i], right[i])]
        for i in (0, 1)
    )
    return counts, sums, list(map(sum, zip(left[2], right[2])))


def _compute_packed_histograms(
    block: Block,
    router: TreeRouter,
    get_sample: Callable[[int, float], np.ndarray],
    residuals: np.ndarray,
    requests: Sequence[tuple],
) -> list[np.ndarray]:
    """Compute each request's packed histograms for one block.

    Row samples, assumed trees and the joint bins of feature pairs are reused across requests.
    """
    bins, _, holdout_mask, _ = block
    train_bitset = ~np.packbits(holdout_mask)
    trees = {id(tree): tree for *_, assumed in requests for tree in assumed}
    leaf_planes = {key: router.places(tree) for key, tree in trees.items()}
    accumulators = []
    accumulators_by_group = defaultdict(list)
    for fit, use_holdout, row_seed, row_share, candidates, routes, assumed in requests:
        _, transitions, slots, _ = routes
        slot_planes = router.marks(routes, slots - NOT_COUNTED)
        selected = get_sample(row_seed, row_share) & reduce(np.bitwise_or, slot_planes)
        rows = _bitset_to_indices(selected & train_bitset if use_holdout else selected)
        row_residuals = take_unchecked(residuals[fit], rows)
        if assumed:
            predictions = (
                take_unchecked(tree[2], router.numbers(leaf_planes[id(tree)], rows))
                for tree in assumed
            )
            row_residuals -= reduce(np.add, predictions)
        # Pack the row count in the low bits and the residual above it, so one add updates both.
        weights = np.rint(row_residuals, out=row_residuals).astype(np.int64)
        weights <<= _COUNT_BITS
        weights |= 1
        shape = (len(candidates), int(slots.max()) + 1, transitions.shape[1])
        acc = _HistogramAccumulator(
            candidates, rows, router.numbers(slot_planes, rows) - 1, weights, shape
        )
        accumulators.append(acc)
        for features in acc.input_groups():
            accumulators_by_group[features, acc.bin_count].append(acc)
    for (features, bin_count), group_accumulators in sorted(
        accumulators_by_group.items()
    ):
        columns = [bins.T[feature] for feature in features]
        if sum(len(acc.rows) for acc in group_accumulators) > _DENSE_FRACTION * len(
            bins
        ):
            columns = [_encode_joint_bins(columns, bin_count)]
        for acc in group_accumulators:
            selected_bins = [take_unchecked(column, acc.rows) for column in columns]
            acc.count(features, _encode_joint_bins(selected_bins, bin_count))
    return [acc.sums.swapaxes(0, 1) for acc in accumulators]


def _encode_joint_bins(columns: Sequence[np.ndarray], bin_count: int) -> np.ndarray:
    """Encode each row's bins in one or two columns as a single integer."""
    if len(columns) == 1:
        return columns[0]
    codes = columns[0].astype(np.uint16)
    codes *= bin_count
    codes += columns[1]
    return codes


class _HistogramAccumulator:
    """Accumulates row weights into ``sums`` by candidate feature, leaf and bin.

    With more than one row per two joint-histogram cells, features are accumulated in pairs by
    their joint bin. Each feature's histogram is then a marginal of the joint histogram.
    """

    def __init__(
        self,
        candidates: np.ndarray,
        rows: np.ndarray,
        leaf_indices: np.ndarray,
        weights: np.ndarray,
        shape: tuple[int, int, int],
    ):
        _, leaf_count, self.bin_count = shape
        self.sums = np.zeros(shape, np.int64)
        self._by_input = dict(zip(candidates.tolist(), self.sums))
        self.rows, self._weights = rows, weights
        self._is_paired = 2 * len(rows) > leaf_count * self.bin_count**2
        index_dtype = np.min_scalar_type(
            leaf_count * self.bin_count ** (1 + self._is_paired)
        )
        self._starts = leaf_indices.astype(index_dtype) * self.bin_count
        self._joint_starts = self._starts * self.bin_count if self._is_paired else None

    def input_groups(self) -> list[tuple[int, ...]]:
        """Group the features, pairing adjacent ones first so accumulators share the same pairs."""
        adjacent_first = sorted(
            self._by_input, key=lambda feature: feature ^ 1 not in self._by_input
        )
        return list(batched(adjacent_first, 1 + self._is_paired))

    def count(self, features: tuple[int, ...], codes: np.ndarray) -> None:
        """Accumulate one of the ``input_groups``, given each selected row's bin or joint bin."""
        sums = [self._by_input[feature] for feature in features]
        if len(features) == 1:
            np.add.at(
                sums[0].ravel(), (codes + self._starts).astype(np.intp), self._weights
            )
            return
        joint = np.zeros((*sums[0].shape, self.bin_count), np.int64)
        np.add.at(
            joint.ravel(), (codes + self._joint_starts).astype(np.intp), self._weights
        )
        np.einsum("lab->la", joint, out=sums[0])
        np.einsum("lab->lb", joint, out=sums[1])


def narrowed(sums: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest dtype that fits, to reduce network transfer."""
    return sums.astype(np.min_scalar_type(min(int(sums.min()), -int(sums.max()) - 1)))
