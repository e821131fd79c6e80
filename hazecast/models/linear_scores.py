"""Executor-side scoring of Arrow batches with linear models already available to the task."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from hazecast.operators.batches import as_matrix, to_float_array

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns holding each row's input array and the models for a run of consecutive rows.
# The models are set only on the first row of the run.
INPUTS, MODELS = "_inputs", "_models"

# Maximum number of (run, model) pairs per output batch.
_RUNS_PER_BATCH = 64


def to_matrix_and_null_mask(inputs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length input lists to a matrix and a mask of its null cells."""
    values = as_matrix(inputs)
    return values, inputs.flatten().is_null().to_numpy(zero_copy_only=False).reshape(
        values.shape
    )


def compute_linear_scores(
    values: np.ndarray,
    null_mask: np.ndarray,
    intercept: float,
    input_indices: Sequence[int],
    weights: Sequence[float],
    medians: Sequence[float],
) -> np.ndarray:
    """Sum each row's intercept and terms in model order, imputing nulls with the median."""
    with np.errstate(over="ignore", invalid="ignore"):
        terms = (
            np.where(null_mask[:, input_indices], medians, values[:, input_indices])
            * weights
        )
        return np.insert(terms, 0, intercept, axis=1).cumsum(axis=1)[:, -1].copy()


def score_batches(
    batches: Iterable[pa.RecordBatch],
    passthrough_cols: Sequence[str],
    model_cols: Sequence[str],
    output_col: str,
) -> Iterator[pa.RecordBatch]:
    """Score each row with every model attached to its run.

    The output has one row per (row, model) pair, with the row's ``passthrough_cols``, the
    model's ``model_cols`` and the score in ``output_col``.
    """
    models = None

    def score_runs(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, pa.Array, pa.Array]]:
        nonlocal models
        (values, null_mask), model_lists = (
            to_matrix_and_null_mask(batch[INPUTS]),
            batch[MODELS],
        )
        run_starts = np.flatnonzero(
            model_lists.is_valid().to_numpy(zero_copy_only=False)
        )
        for start, end in pairwise(sorted({0, *run_starts.tolist(), batch.num_rows})):
            models = (
                model_lists[start].values if model_lists[start].is_valid else models
            )
            for model_index, model in enumerate(models):
                scores = _apply_model(values[start:end], null_mask[start:end], model)
                yield np.arange(start, end), models.slice(model_index, 1), scores

    for batch in filter(len, batches):
        for chunk in batched(score_runs(batch), _RUNS_PER_BATCH):
            row_indices, run_models, scores = zip(*chunk)
            model_indices = np.arange(len(run_models)).repeat(
                list(map(len, row_indices))
            )
            model_arrays = (
                pa.concat_arrays([m.field(name) for m in run_models])
                for name in model_cols
            )
            columns = (
                batch.select(passthrough_cols).take(np.concatenate(row_indices)).columns
            )
            columns += [
                *(array.take(model_indices) for array in model_arrays),
                pa.concat_arrays(scores),
            ]
            yield pa.record_batch(
                columns, names=[*passthrough_cols, *model_cols, output_col]
            )


def _apply_model(
    values: np.ndarray, null_mask: np.ndarray, model: pa.StructScalar
) -> pa.Array:
    if not model["_intercept"].is_valid:
        return pa.nulls(len(values), pa.float64())
    input_indices, weights, medians = model["_terms"].values.flatten()
    terms = (input_indices.to_numpy(), to_float_array(weights), to_float_array(medians))
    return pa.array(
        compute_linear_scores(values, null_mask, model["_intercept"].as_py(), *terms)
    )
