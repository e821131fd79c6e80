"""Tune the ridge penalty (alpha) with k-fold cross-validation.

Each fold needs its own medians, scaling and feature selection, fitted on the other folds. All of
these are derived from one Gram matrix per fold, and the fold's validation error for any weights
from a second one. Evaluating more alphas therefore needs no extra pass over the data.
"""

from collections.abc import Sequence
from datetime import datetime
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit

from hazecast.jobs.training import compare_and_register
from hazecast.models.dataset import VALUES_AND_LABEL, TrainingSet, build_training_set
from hazecast.models.least_squares import Moments, aggregate_gram_matrices
from hazecast.models.ridge import RidgeModel, group_products
from hazecast.operators.splits import FOLD, TEST_SHARE
from hazecast.schema import UnusableDataError
from hazecast.scratch import materialize, scratch_scope
from hazecast.session import create_local_df
from hazecast.workspace import Workspace

RIDGE_ALPHAS = (0.1, 0.5, 1.0, 5.0, 10.0, 50.0, 100.0)
NUM_FOLDS = 5

# Group id of the full training set. Every other group holds out the fold with the same number.
_NO_FOLD = 0

_RESULT_SCHEMA = (
    "alpha double, fold int, n_rows bigint, mse double, mean_mse double, is_best boolean, "
    "test_rmse double"
)


def tune_ridge(
    store: DataFrame,
    workspace: Workspace,
    run_time: datetime,
    alphas: Sequence[float] = RIDGE_ALPHAS,
    num_folds: int = NUM_FOLDS,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Return the MSE per alpha and fold; refit the best alpha on all training rows and register it.

    Each station's training rows are split into contiguous folds, with any remainder going to the
    earlier folds. The alpha with the lowest mean MSE is selected; ties go to the smallest alpha.
    """
    if not alphas or min(alphas) <= 0 or num_folds < 2:
        raise ValueError(
            "need one or more penalties above zero, and at least two folds"
        )
    training_set = build_training_set(store, test_share, folds=num_folds)
    with scratch_scope(workspace.spark):
        moments, validation_grams = _compute_fold_statistics(training_set)

    def compute_fold_mse(alpha: float, fold: int) -> float:
        model = RidgeModel(**moments[fold].ridge(penalty=alpha))
        return _mean_squared_error(
            model, moments[fold], training_set.inputs, validation_grams[fold]
        )

    errors = {
        float(alpha): {fold: compute_fold_mse(alpha, fold) for fold in validation_grams}
        for alpha in alphas
    }
    mean_errors = {
        alpha: fmean(fold_errors.values()) for alpha, fold_errors in errors.items()
    }
    best_alpha = min(sorted(mean_errors), key=mean_errors.get)
    best_model = RidgeModel(
        **moments[_NO_FOLD].ridge(penalty=best_alpha), penalty=best_alpha
    )
    run = compare_and_register(
        {"ridge_regression": best_model}, training_set, workspace, run_time
    )
    test_rmse = {best_alpha: run.leaderboard.first().rmse}
    rows = [
        (
            alpha,
            fold,
            int(validation_grams[fold][0, 0]),
            mse,
            mean_errors[alpha],
            alpha == best_alpha,
            test_rmse.get(alpha),
        )
        for alpha, fold_errors in errors.items()
        for fold, mse in fold_errors.items()
    ]
    return create_local_df(workspace.spark, rows, _RESULT_SCHEMA)


def _compute_fold_statistics(
    training_set: TrainingSet,
) -> tuple[dict[int, Moments], dict[int, np.ndarray]]:
    """Return each fold's training moments and its Gram matrix centered on the training medians."""
    train_df = training_set.train.selectExpr(
        f"{FOLD} AS fold", f"{VALUES_AND_LABEL} AS values"
    )
    non_empty_folds = sorted(
        fold for (fold,) in train_df.select("fold").distinct().collect()
    )
    if len(non_empty_folds) < 2:
        raise UnusableDataError("fewer than two folds have rows")

    group_id_col = explode(
        lit([_NO_FOLD, *non_empty_folds]).cast("array<bigint>")
    ).alias("group_id")
    train_splits_df = (
        train_df.select("*", group_id_col).where("group_id != fold").drop("fold")
    )
    stats_df = materialize(
        group_products(train_splits_df, len(training_set.inputs) + 1), "folds"
    )
    moments = {
        row.group_id: Moments.from_products(
            training_set.inputs,
            row.medians,
            row.products,
            np.array([row.lows, row.highs], float),
        )
        for row in stats_df.collect()
    }
    medians_df = broadcast(stats_df.select("group_id", "medians"))
    grams_df = aggregate_gram_matrices(
        train_df.withColumnRenamed("fold", "group_id").join(medians_df, "group_id")
    )
    dim = len(training_set.inputs) + 2
    return moments, {
        fold: np.reshape(sums, (dim, dim)) for fold, sums in sorted(grams_df.collect())
    }


def _mean_squared_error(
    model: RidgeModel,
    train_moments: Moments,
    input_names: Sequence[str],
    gram: np.ndarray,
) -> float:
    """Compute the MSE from a Gram matrix, since residuals are linear in (1, features, label)."""
    weights = np.array(model.weights)
    centered_intercept = (
        model.intercept + weights @ model.medians - train_moments.medians[-1]
    )
    coefs = np.r_[centered_intercept, weights, -1]
    indices = np.r_[
        0, [input_names.index(name) + 1 for name in model.feature_names], -1
    ].astype(int)
    coefs, indices = coefs[coefs != 0], indices[coefs != 0]
    return max(float(coefs @ gram[np.ix_(indices, indices)] @ coefs / gram[0, 0]), 0.0)
