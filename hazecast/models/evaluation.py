"""Forecast evaluation metrics, plus checks for target leakage and low label variance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.functions.sql import NULL_DOUBLE, double, double_array, text, string_array
from hazecast.models.dataset import get_input_names, build_split_labels
from hazecast.models.regressor import PREDICTION
from hazecast.operators.outliers import SKETCH_ACCURACY
from hazecast.operators.profiles import aggregate, compute_variation
from hazecast.operators.splits import IS_TEST, IS_TRAIN, LABEL
from hazecast.schema import STATION
from hazecast.scratch import materialize

TEST_METRICS = ("rmse", "mae", "r2", "mape")
METRICS = (*TEST_METRICS, "train_r2", "overfitting_gap")

# A model is flagged as overfit if its train R2 exceeds its test R2 by more than this.
OVERFITTING_GAP_THRESHOLD = 0.2

# Avoids division by zero in MAPE when the label is zero.
MAPE_EPSILON = 1e-8

# Marks inputs lagged by exactly one horizon, which would match a label shifted the wrong way.
LEAKAGE_NAME_MARKER = "lag_24"

_RESIDUAL_SQL = f"({LABEL} - {PREDICTION})"


def _r2_sql(split_condition: str) -> str:
    split_filter = f"FILTER (WHERE {split_condition})"
    unexplained_ratio = f"try_divide(avg({_RESIDUAL_SQL} * {_RESIDUAL_SQL}) {split_filter}, var_pop({LABEL}) {split_filter})"
    return f"IF(min({LABEL}) {split_filter} < max({LABEL}) {split_filter}, 1 - {unexplained_ratio}, NULL)"


def evaluate(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute test metrics and the gap between train and test R2 for each key."""
    test_filter = f"FILTER (WHERE {IS_TEST})"
    return aggregate(
        predictions,
        keys,
        f"count_if({IS_TRAIN}) AS train_rows",
        f"count_if({IS_TEST}) AS test_rows",
        f"sqrt(avg({_RESIDUAL_SQL} * {_RESIDUAL_SQL}) {test_filter}) AS rmse",
        f"avg(abs({_RESIDUAL_SQL})) {test_filter} AS mae",
        f"100 * avg(abs(try_divide({_RESIDUAL_SQL}, {LABEL} + {double(MAPE_EPSILON)}))) {test_filter} AS mape",
        f"{_r2_sql(IS_TEST)} AS r2",
        f"{_r2_sql(IS_TRAIN)} AS train_r2",
    ).selectExpr(
        *keys,
        "train_rows",
        "test_rows",
        *TEST_METRICS,
        "train_r2",
        "train_r2 - r2 AS overfitting_gap",
        f"coalesce(train_r2 - r2 > {double(OVERFITTING_GAP_THRESHOLD)}, false) AS is_overfit",
    )


def evaluate_baselines(labels: DataFrame) -> DataFrame:
    """Compute per-station test metrics for the persistence and pooled train mean baselines."""
    labels = materialize(labels, "labels")
    (mean,) = labels.where(IS_TRAIN).selectExpr(f"avg({LABEL})").first()
    train_mean_sql = NULL_DOUBLE if mean is None else double(mean)
    forecasts = labels.where(IS_TEST).selectExpr(
        "*",
        f"stack(2, 'same_as_now', aqi, 'train_mean', {train_mean_sql}) AS (forecaster, {PREDICTION})",
    )
    keys = [STATION, "forecaster"]
    metrics_df = evaluate(forecasts.where(f"{PREDICTION} IS NOT NULL"), keys)
    return metrics_df.selectExpr(*keys, "test_rows AS n_rows", *TEST_METRICS)


def _aggregate_per_input(
    examples: DataFrame, count_col: str, *agg_exprs: str
) -> DataFrame:
    """Return one row per input, aggregating over the rows where its ``value`` is not null."""
    input_names = get_input_names(examples)
    values_df = examples.selectExpr(
        LABEL, f"posexplode({double_array(input_names)}) AS (pos, value)"
    )
    stats_df = aggregate(
        values_df.where("value IS NOT NULL"),
        ["pos"],
        f"count(*) AS {count_col}",
        *agg_exprs,
    )
    inputs_df = examples.sparkSession.sql(
        f"SELECT posexplode({string_array(input_names)}) AS (pos, feature)"
    )
    return inputs_df.join(stats_df, "pos", "left").drop("pos").fillna(0, count_col)


def audit_leakage(examples: DataFrame) -> DataFrame:
    """Report how closely each input matches the label and whether its name suggests leakage."""
    both_vary = f"min(value) < max(value) AND min({LABEL}) < max({LABEL})"
    return _aggregate_per_input(
        examples,
        "n_rows",
        f"IF({both_vary}, regr_r2({LABEL}, value), NULL) AS r2",
        f"avg(IF(abs(value - {LABEL}) <= 1e-9, 1D, 0D)) AS equal_share",
    ).selectExpr("*", f"contains(feature, {text(LEAKAGE_NAME_MARKER)}) AS name_flag")


def approximate_medians(examples: DataFrame) -> DataFrame:
    """Compute the approximate median of each input over the train rows in a single pass."""
    return _aggregate_per_input(
        examples.where(IS_TRAIN),
        "n_values",
        f"approx_percentile(value, 0.5, {SKETCH_ACCURACY}) AS approx_median",
    )


def compute_label_variation(feature_store: DataFrame) -> DataFrame:
    """Compute per-station variation of the stored AQI and of the train and test labels."""
    stored_aqi = feature_store.selectExpr(STATION, "'stored' AS subset", "aqi")
    labels = build_split_labels(feature_store).select(STATION, "split", LABEL)
    return compute_variation(stored_aqi.union(labels), [STATION, "subset"], "aqi")
