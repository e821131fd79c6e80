"""Training rows for gradient boosting, binned once and cached on the executors.

The rows are an RDD of numpy blocks rather than a DataFrame, because boosting scans them thousands
of times and reduces arrays, not rows. The bins are cached once. Only the residuals are re-cached,
every few trees; each pass applies any newer trees on the fly. Both are checkpointed to the shared
folder, so losing an executor only requires recomputing a few trees for that executor's rows.

Large tasks would spend most of a pass receiving their blocks, so they use a local copy instead and
update its residuals in place. If a task finds no up-to-date copy, the pending trees are applied to
the cached residuals, which then serve the next few passes.
"""

import logging
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, CPickleSerializer, StorageLevel
from pyspark.sql import Row

from hazecast.functions.sql import column_list, double, hash_uniform
from hazecast.models.dataset import TrainingSet
from hazecast.models.preprocessing import compute_input_quantiles
from hazecast.models.tree_statistics import (
    MAX_BLOCK_ROWS,
    Block,
    HistogramRequest,
    Routes,
    HistogramSums,
    add_sums,
    group_blocks,
    compute_histograms,
    compute_histograms_in_place,
    joined,
    merge_blocks,
    update_residuals_per_block,
    to_bins,
    build_working_blocks,
)
from hazecast.operators.batches import as_matrix
from hazecast.operators.hot_keys import get_task_count
from hazecast.operators.local_copies import LocalCopies
from hazecast.operators.passes import RepeatedSum
from hazecast.operators.splits import LABEL
from hazecast.scratch import get_checkpoint_folder
from hazecast.session import parallelism
from hazecast.sources.files import delete_owned_path

log = logging.getLogger(__name__)

TREES_PER_UPDATE = 6
UPDATES_PER_CHECKPOINT = 12

# Tasks with more rows than this work on a local copy of them.
IN_PLACE_TASK_ROWS = 8192

# Tasks that moved to another executor may soon move again, so wait before recreating local copies.
PASSES_BEFORE_RECACHE = 8

# Residuals are quantised for summing, in steps of about this fraction of the label's stddev.
RESIDUAL_STEP = 2**-20

_MIN_TASK_ROWS = 8192

# A task holds one block at a time, so only the size of a cached partition limits its rows.
_MAX_TASK_ROWS = 2**20

# Up to this many rows, task startup and result transfer are a large part of a task's cost.
_SHORT_TASK_ROWS = 2**18

# An executor transfers multi-megabyte records to Python several times slower than the same bytes
# in small records. Blocks are therefore cached at about this size and concatenated on every pass.
RECORD_BYTES = 2**18

# Binned rows are shuffled in this many chunks per record, which balances the partition sizes.
_CHUNKS_PER_RECORD = 8


def compute_bin_edges(quantiles: Sequence[Sequence[float]]) -> np.ndarray:
    """Return each input's inclusive upper bin edges, except the last. No reading falls in bin 0."""
    return np.insert(np.array(quantiles), 0, -sys.float_info.max, axis=1)


class BinnedRows:
    """Binned training rows with one residual per fit, in multiples of ``unit``.

    ``uses_holdout`` specifies for each fit whether it excludes the holdout rows. A fit starts from
    the mean label of its training rows, stored in ``bases``. Trees, requests and errors are indexed
    by the fit's position in ``fits``. ``concurrent_passes`` is the number of passes that will run
    at once; see ``apart``. Call ``close`` after use.
    """

    def __init__(
        self,
        training: TrainingSet,
        uses_holdout: Sequence[bool],
        holdout_fraction: float,
        bins: int,
        seed: int,
        concurrent_passes: int = 1,
    ):
        if not 3 <= bins <= 256 or not 0 < holdout_fraction < 1:
            raise ValueError(
                "need from 3 to 256 bins, and a held-out share between 0 and 1"
            )
        self._spark = training.rows.sparkSession
        get_checkpoint_folder(self._spark)
        is_held_out = (
            f"{hash_uniform(training.keys, seed)} < {double(holdout_fraction)}"
        )
        non_holdout_mean, mean, stddev, self._holdout_rows = training.train.selectExpr(
            f"avg({LABEL}) FILTER (WHERE NOT {is_held_out})",
            f"avg({LABEL})",
            f"stddev_pop({LABEL})",
            f"count_if({is_held_out})",
        ).first()
        if self._holdout_rows in (0, training.train_rows):
            log.warning(
                "too few train rows to hold some out; boosting keeps its first round"
            )
            is_held_out, non_holdout_mean = "false", mean

        self.bins = bins
        self.unit = 2.0 ** round(math.log2(stddev or 1)) * RESIDUAL_STEP
        # Round the means, because their least significant bits depend on row order.
        precision = self.unit / 1024
        self.bases = [
            round((non_holdout_mean if holdout else mean) / precision) * precision
            for holdout in uses_holdout
        ]
        self.quantiles = compute_input_quantiles(
            training, np.linspace(0, 1, bins)[1:-1]
        )

        bin_fn = partial(to_bins, edges=compute_bin_edges(self.quantiles))
        n_tasks = get_tasks_per_pass(training, concurrent_passes)
        self._blocks = _cache_blocks(
            build_binned_blocks(training, bin_fn, n_tasks, is_held_out)
        )
        self._blocks.checkpoint()
        self._blocks.count()
        self.task_rows = training.train_rows // self._blocks.getNumPartitions()
        self._start(range(len(uses_holdout)))

    @contextmanager
    def apart(self, fits: Sequence[int]) -> Iterator[Self]:
        """Yield a view of the cached rows with new residuals for ``fits``, for concurrent use."""
        view = copy(self)
        view._start(fits)
        try:
            yield view
        finally:
            view._drop_residuals()

    def add_tree(self, fit: int, routes: Routes) -> None:
        """Subtract a finished tree's predictions from a fit's residuals, from the next pass on."""
        self._trees.append((fit, routes))

    def sum_up(
        self, requests: Sequence[HistogramRequest]
    ) -> tuple[list[np.ndarray], list[float]]:
        """Compute each request's histograms and each fit's holdout RMSE in one pass."""
        pass_args = (list(map(tuple, requests)), len(self.fits))
        counts, sums, squared_errors = self._pass_over_copies(
            pass_args
        ) or self._pass_over_cache(pass_args)
        self.passes += 1
        histograms = [
            np.stack(parts, axis=1, dtype=np.int64) for parts in zip(counts, sums)
        ]
        return histograms, [
            math.sqrt(sse / max(self._holdout_rows, 1)) * self.unit
            for sse in squared_errors
        ]

    def close(self) -> None:
        """Release the local copies, cached RDDs and checkpoints."""
        self._drop_residuals()
        self._blocks.unpersist()
        delete_owned_path(self._spark, self._blocks.getCheckpointFile())

    def _start(self, fits: Sequence[int]) -> None:
        """Set up the initial residuals for ``fits``; the first pass computes them lazily."""
        self.fits, self.passes = list(fits), 0
        bases = np.array(self.bases)[self.fits, None]
        unit = self.unit
        self._residuals = _cache_blocks(
            self._blocks.map(lambda block: (block[3] - bases) / unit)
        )
        self._paired = self._blocks.zip(self._residuals)
        self._sum = RepeatedSum(
            lambda partition, *args: compute_histograms(merge_blocks(partition), *args),
            add_sums,
        )
        self._trees: list[tuple[int, Routes]] = []
        self._updates, self._stored_trees, self._checkpoint = 0, 0, None

        self._copies = copies = LocalCopies()
        self._sum_copies = RepeatedSum(
            lambda partition, *args: compute_histograms_in_place(
                copies.read(partition), *args
            ),
            add_sums,
        )
        self._handles, self._sent_trees = None, 0
        self._copy_at_pass = 0 if self.task_rows > IN_PLACE_TASK_ROWS else math.inf

    def _drop_residuals(self) -> None:
        self._drop_copies()
        self._residuals.unpersist()
        self._drop_checkpoint()

    def _pass_over_copies(self, pass_args: tuple) -> HistogramSums | None:
        """Aggregate over the local copies, sending only new trees; return None if any is absent."""
        if self.passes < self._copy_at_pass:
            return None
        if self._handles is None:
            copies = self._copies
            n_stored_trees = self._stored_trees
            handles = self._paired.mapPartitions(
                lambda partition: copies.write(
                    build_working_blocks(partition, n_stored_trees)
                )
            )
            self._handles, self._sent_trees = _cache_blocks(handles), 0
        new_trees, self._sent_trees = self._trees[self._sent_trees :], len(self._trees)
        n_trees = self._stored_trees + len(self._trees)
        result = self._sum_copies(self._handles, n_trees, new_trees, *pass_args)
        if result is None:
            log.info(
                "a task found no copy of its rows; boosting reads Spark's cache for a while"
            )
            self._drop_copies()
            self._copy_at_pass = self.passes + PASSES_BEFORE_RECACHE
        return result

    def _pass_over_cache(self, pass_args: tuple) -> HistogramSums:
        stale_residuals = (
            self._update() if len(self._trees) >= TREES_PER_UPDATE else None
        )
        result = self._sum(self._paired, self._trees, *pass_args)
        if stale_residuals is not None:
            stale_residuals.unpersist()
            if self._residuals.isCheckpointed():
                self._drop_checkpoint()
                self._checkpoint = self._residuals.getCheckpointFile()
        return result

    def _drop_copies(self) -> None:
        handles, self._handles = self._handles, None
        if handles is not None:
            handles.foreachPartition(self._copies.remove)
            handles.unpersist()

    def _drop_checkpoint(self) -> None:
        if self._checkpoint:
            delete_owned_path(self._spark, self._checkpoint)

    def _update(self) -> RDD:
        """Schedule updated residuals to be cached by the next pass; return the RDD they replace."""
        stale_residuals = self._residuals
        trees = self._trees
        updated = self._paired.mapPartitions(
            lambda partition: update_residuals_per_block(partition, trees)
        )
        self._residuals = _cache_blocks(updated)
        self._paired = self._blocks.zip(self._residuals)
        self._stored_trees += len(trees)
        self._trees, self._updates = [], self._updates + 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._residuals.checkpoint()
        return stale_residuals


def build_binned_blocks(
    training: TrainingSet,
    bin_fn: Callable[[np.ndarray], np.ndarray],
    n_partitions: int,
    is_held_out: str = "false",
) -> RDD:
    """Build the RDD of blocks. Binning precedes the shuffle, so each input value is one byte."""
    n_inputs = len(training.inputs)
    dtypes = {
        "bins": np.uint8,
        "hashes": np.uint64,
        "held_out": np.bool_,
        "labels": np.float64,
    }
    row_bytes = (
        n_inputs - 1 + sum(np.dtype(dtype).itemsize for dtype in dtypes.values())
    )
    record_rows = min(math.ceil(RECORD_BYTES / row_bytes), MAX_BLOCK_ROWS)
    chunk_rows = max(record_rows // _CHUNKS_PER_RECORD, 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, *other_columns = batch.columns
            arrays = [bin_fn(as_matrix(values)).T, *map(np.asarray, other_columns)]
            split_points = range(chunk_rows, len(batch), chunk_rows)
            chunks = [
                [chunk.tobytes() for chunk in np.hsplit(array, split_points)]
                for array in arrays
            ]
            yield pa.record_batch(chunks, names=list(dtypes))

    def decode_block(chunk: Row) -> Block:
        bins, *other_arrays = map(np.frombuffer, chunk, dtypes.values())
        return bins.reshape(n_inputs, -1).T, *other_arrays

    def unpack(chunks: Iterator[Row]) -> Iterator[Block]:
        return map(joined, group_blocks(map(decode_block, chunks), record_rows))

    rows = training.train.selectExpr(
        "values",
        f"xxhash64({column_list(training.keys)}) AS row_hash",
        f"{is_held_out} AS is_held_out",
        LABEL,
    )
    packed = rows.mapInArrow(pack, ", ".join(f"{name} binary" for name in dtypes))
    return packed.repartition(n_partitions).rdd.mapPartitions(unpack)


def get_tasks_per_pass(training: TrainingSet, concurrent_passes: int = 1) -> int:
    """Return the task count per pass, in full waves because a pass waits for its last task.

    Concurrent passes divide the cores among themselves, as long as their tasks stay short.
    """
    spark = training.rows.sparkSession
    n_tasks = get_task_count(spark, training.train_rows, _MIN_TASK_ROWS, _MAX_TASK_ROWS)
    cores_per_pass = max(parallelism(spark) // concurrent_passes, 2)
    if (
        concurrent_passes > 1
        and training.train_rows <= cores_per_pass * _SHORT_TASK_ROWS
    ):
        return min(n_tasks, cores_per_pass)
    wave_size = min(n_tasks, parallelism(spark))
    return math.ceil(n_tasks / wave_size) * wave_size


def _cache_blocks(blocks: RDD) -> RDD:
    """Cache one block per record, which lets ``zip`` pair two RDDs without rebatching them.

    Records are stored deserialised; Spark would otherwise decompress them on every pass.
    """
    return blocks._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
