"""Scaling, feature selection and ridge regression computed from one small Gram matrix.

All inputs and the label are centered on their medians, which makes a missing input zero and
keeps the sums well conditioned. Gram matrices are additive across tasks, so a single pass over
any number of rows yields the sufficient statistics for all three steps.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazecast.operators.batches import as_matrix

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_SELECTED_INPUTS = 40
RIDGE_PENALTY = 1.0

# Squared correlations within this tolerance are tied. A standard deviation this small relative
# to the median is treated as rounding error.
ZERO_TOLERANCE = 1e-12

# An input is constant if its range is at most this fraction of max(magnitude, 1).
EQUALITY_TOLERANCE = 1e-9

# A task flushes its partial sums once it has buffered this many groups.
_MAX_OPEN_GROUPS = 256


def _compute_gram_matrix(values: np.ndarray, medians: np.ndarray) -> np.ndarray:
    centered = np.where(np.isfinite(values), values - medians, 0.0)
    design_matrix = np.column_stack([np.ones(len(values)), centered])
    return design_matrix.T @ design_matrix


def aggregate_gram_matrices(df: DataFrame) -> DataFrame:
    """Compute the Gram matrix of ``values``, centered on ``medians``, for each ``group_id``.

    The matrix is returned flattened as ``products``. Tasks compute partial sums over their
    unsorted rows as they stream in, so a group can be of any size.
    """

    def to_record_batch(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            {"group_id": list(sums), "products": list(sums.values())}
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            values = as_matrix(batch["values"])
            group_ids = batch["group_id"].to_numpy()
            order = np.argsort(group_ids, kind="stable")
            unique_ids, starts = np.unique(group_ids[order], return_index=True)
            medians = as_matrix(batch["medians"].take(order[starts]))
            for group_id, row_indices, group_medians in zip(
                unique_ids.tolist(), np.split(order, starts[1:]), medians
            ):
                sums[group_id] = (
                    sums.get(group_id, 0)
                    + _compute_gram_matrix(values[row_indices], group_medians).ravel()
                )
                if len(sums) >= _MAX_OPEN_GROUPS:
                    yield to_record_batch(sums)
                    sums = {}
        if sums:
            yield to_record_batch(sums)

    return (
        df.select("group_id", "values", "medians")
        .mapInArrow(compute_partial_sums, "group_id bigint, products array<double>")
        .selectExpr("group_id", "posexplode(products)")
        .groupBy("group_id", "pos")
        .agg(expr("sum(col) AS total"))
        .groupBy("group_id")
        .agg(expr("sort_array(collect_list(struct(pos, total))).total AS products"))
    )


@dataclass(frozen=True)
class Moments:
    """Medians, means and covariances of the median-imputed inputs, with the label last."""

    inputs: tuple[str, ...]
    count: int
    medians: np.ndarray
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_products(
        cls, inputs: Sequence[str], medians, gram_matrix, min_max=None
    ) -> Self:
        """Build moments from a Gram matrix, dropping inputs with no median (all values missing).

        If given, ``min_max`` holds the column minimums and maximums, which are used to detect
        constant inputs exactly.
        """
        medians = np.array(medians, dtype=float)
        gram_matrix = np.reshape(gram_matrix, (len(medians) + 1, -1))
        valid_indices = np.flatnonzero(~np.isnan(medians))
        count = gram_matrix[0, 0]
        mean_offsets = gram_matrix[0, valid_indices + 1] / count
        covariance = gram_matrix[
            np.ix_(valid_indices + 1, valid_indices + 1)
        ] / count - np.outer(mean_offsets, mean_offsets)
        variances = np.diag(covariance)
        has_variance = variances > (ZERO_TOLERANCE * medians[valid_indices]) ** 2
        if min_max is not None:
            mins, maxs = np.asarray(min_max)[:, valid_indices[:-1]]
            has_variance[:-1] = maxs - mins > EQUALITY_TOLERANCE * np.maximum(
                np.maximum(maxs, -mins), 1
            )
        has_variance &= np.isfinite(variances)
        return cls(
            inputs=tuple(inputs[index] for index in valid_indices[:-1]),
            count=round(count),
            medians=medians[valid_indices],
            means=medians[valid_indices] + mean_offsets,
            covariance=np.where(np.outer(has_variance, has_variance), covariance, 0.0),
        )

    @classmethod
    def from_values(cls, inputs: Sequence[str], values: np.ndarray) -> Self:
        """Build moments from rows held in memory by a single task."""
        sorted_values = np.sort(np.where(np.isfinite(values), values, np.nan), axis=0)
        finite_counts = np.isfinite(values).sum(axis=0)
        ranks = np.array(
            [
                (finite_counts - 1) // 2,
                finite_counts // 2,
                np.zeros_like(finite_counts),
                finite_counts - 1,
            ]
        )
        middle_values, min_max = np.split(
            np.take_along_axis(sorted_values, ranks, axis=0), 2
        )
        medians = middle_values.mean(axis=0)
        return cls.from_products(
            inputs, medians, _compute_gram_matrix(values, medians), min_max
        )

    @property
    def deviations(self) -> np.ndarray:
        """Population standard deviations; 1 for a constant column."""
        variances = np.diag(self.covariance)
        return np.sqrt(np.where(variances > 0, variances, 1.0))

    @property
    def r2(self) -> np.ndarray:
        """Each input's squared correlation with the label; 0 if either is constant."""
        std_devs = self.deviations
        return np.minimum(
            (self.covariance[:-1, -1] / (std_devs[:-1] * std_devs[-1])) ** 2, 1
        )

    def ranking(self) -> list[int]:
        """Return input indices by descending R2 with the label, breaking ties by name."""
        r2 = self.r2
        sorted_indices = np.argsort(-r2, kind="stable")
        dense_ranks = np.cumsum(
            np.diff(r2[sorted_indices], prepend=np.inf) < -ZERO_TOLERANCE
        )
        names = [self.inputs[index] for index in sorted_indices]
        return [
            int(index)
            for _, _, index in sorted(zip(dense_ranks, names, sorted_indices))
        ]

    def ridge(
        self, top_k: int = NUM_SELECTED_INPUTS, penalty: float = RIDGE_PENALTY
    ) -> dict:
        """Fit ridge regression on the ``top_k`` highest-ranked inputs, standardized.

        Minimizes the sum of squared errors plus ``penalty`` times the sum of squared weights. The
        scaling is folded into the returned ``weights`` and ``intercept``, so they apply to raw
        inputs once nulls are imputed with ``medians``.
        """
        selected = self.ranking()[:top_k]
        std_devs = self.deviations[selected]
        correlation = self.covariance[np.ix_(selected, selected)] / np.outer(
            std_devs, std_devs
        )
        regularized = correlation + np.eye(len(selected)) * penalty / self.count
        weights = (
            np.linalg.solve(regularized, self.covariance[selected, -1] / std_devs)
            / std_devs
        )
        return {
            "feature_names": [self.inputs[index] for index in selected],
            "intercept": float(self.means[-1] - weights @ self.means[selected]),
            "weights": weights.tolist(),
            "medians": self.medians[selected].tolist(),
            "means": self.means[selected].tolist(),
            "deviations": std_devs.tolist(),
        }
