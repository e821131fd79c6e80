"""Queries for training data preparation, model training and model comparison."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.sql import text, with_columns
from hazecast.jobs.retraining import DEGRADATION_THRESHOLD, retrain_degraded
from hazecast.jobs.training import (
    load_training_rows,
    rebuild_and_train,
    register_saves,
    run_training,
    train_from_backups,
    train_station_models,
)
from hazecast.jobs.tuning import NUM_FOLDS, RIDGE_ALPHAS, tune_ridge
from hazecast.models import dataset, evaluation, preprocessing
from hazecast.models.boosting import (
    HOLDOUT_SETTINGS,
    REFIT_SETTINGS,
    BoostingSettings,
    fit_boosted,
    fit_boosters,
)
from hazecast.models.dataset import EXAMPLE_COLUMNS, TrainingSet
from hazecast.models.ensemble import EnsembleModel, TrainingSettings, fit_members
from hazecast.models.forest import ForestSettings, fit_forest
from hazecast.models.regressor import PREDICTION, Regressor
from hazecast.models.ridge import fit_ridge
from hazecast.models.trained import TrainedModel, list_trained
from hazecast.operators import splits
from hazecast.operators.cleaning import build_station_series
from hazecast.operators.features import packed
from hazecast.plans.tables import RUN_TIME, create_empty_workspace, load, table_path
from hazecast.schema import (
    MEASURES,
    READING_KEY,
    TS,
    UnusableDataError,
    get_existing_columns,
)
from hazecast.scratch import new_scratch_path
from hazecast.session import create_local_df
from hazecast.sources.backups import Backups, load_backups
from hazecast.workspace import Workspace

log = logging.getLogger(__name__)

_SCORED_EXAMPLES_SCHEMA = (
    "station_id bigint, ts timestamp_ntz, split string, target_aqi double, n_features int, "
    "ridge_prediction double, prediction double, model_name string, model_rmse double"
)


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return dataset.build_training_set(load(spark, data_dir, "feature_store"))


def _save_and_reload(spark: SparkSession, model: Regressor) -> Regressor:
    model_path = new_scratch_path(spark, "model")
    model.save(spark, model_path)
    return Regressor.load(spark, model_path)


def _predict_with_reloaded_model(
    training_data: TrainingSet, model: Regressor
) -> DataFrame:
    reloaded_model = _save_and_reload(training_data.rows.sparkSession, model)
    return reloaded_model.predict(training_data.rows).select(
        *EXAMPLE_COLUMNS, PREDICTION
    )


def _train_and_predict_boosted(
    training_data: TrainingSet, settings: BoostingSettings, refit: bool
) -> DataFrame:
    model = fit_boosted(training_data, settings, refit).model
    return _predict_with_reloaded_model(training_data, model).selectExpr(
        "*", f"{len(model.trees)} AS n_rounds"
    )


def _predict_with_ridge_and_best(
    training_data: TrainingSet, workspace: Workspace
) -> DataFrame:
    ridge = TrainedModel.load(workspace.model_registry, "ridge_regression")
    best = TrainedModel.load(workspace.model_registry)
    scored_df = best.model.predict(
        ridge.model.predict(training_data.rows, "ridge_prediction")
    )
    annotated_df = with_columns(
        scored_df, {"n_features": str(len(training_data.inputs)), **best.details()}
    )
    result_columns = ("n_features", "ridge_prediction", PREDICTION, *best.details())
    return annotated_df.select(
        *training_data.keys, "split", splits.LABEL, *result_columns
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled examples and their features, split chronologically per station."""
    df = _load_training_set(spark, data_dir).rows
    return df.selectExpr(
        *EXAMPLE_COLUMNS, "aqi", *get_existing_columns(df, MEASURES), packed()
    )


def pooled_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows of all stations chronologically at a single global cutoff."""
    labelled_series = splits.add_label(
        build_station_series(load(spark, data_dir, "feature_store"), ["aqi"])
    )
    return splits.split_at_global_cutoff(labelled_series.rows().drop("aqi"))


def random_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Return a seeded, reproducible random split of the feature store."""
    df = load(spark, data_dir, "feature_store").select("doc_id", *READING_KEY)
    return splits.split_randomly(df, ["doc_id"], seed=seed)


def approx_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median of each feature over the train split."""
    examples_df = dataset.build_example_series(
        load(spark, data_dir, "feature_store")
    ).rows()
    return evaluation.approximate_medians(examples_df)


def impute_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize features using statistics fitted on the train split."""
    training_data = _load_training_set(spark, data_dir)
    path = new_scratch_path(spark, "standardizer")
    moments = preprocessing.compute_pooled_moments(training_data)
    preprocessing.Standardizer.from_moments(moments).save(spark, path)
    scaled_df = preprocessing.Standardizer.load(spark, path).transform(
        training_data.rows
    )
    return scaled_df.selectExpr(
        *READING_KEY, "split", *get_existing_columns(scaled_df, MEASURES), packed()
    )


def select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by strength of linear correlation with the label and flag the top 40."""
    moments = preprocessing.compute_pooled_moments(_load_training_set(spark, data_dir))
    return preprocessing.rank_inputs(spark, moments)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station test metrics for the two naive baselines that any model must beat."""
    labels_df = dataset.build_split_labels(load(spark, data_dir, "feature_store"))
    return evaluation.evaluate_baselines(labels_df)


def train_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one ridge regression across all stations and return its predictions."""
    training_data = _load_training_set(spark, data_dir)
    return _predict_with_reloaded_model(training_data, fit_ridge(training_data))


def train_ridge_per_station(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Train a separate ridge regression for each station and return the predictions."""
    features_df = load(spark, data_dir, "feature_store")
    return train_station_models(features_df, create_empty_workspace(spark), run_time)


def train_random_forest(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train a random forest across all stations and return its predictions."""
    training_data = _load_training_set(spark, data_dir)
    return _predict_with_reloaded_model(
        training_data, fit_forest(training_data, settings)
    )


def train_boosted_refit(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = REFIT_SETTINGS
) -> DataFrame:
    """Predict with boosted trees refitted on the full train split for the best round count."""
    return _train_and_predict_boosted(
        _load_training_set(spark, data_dir), settings, refit=True
    )


def train_boosted_holdout(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = HOLDOUT_SETTINGS
) -> DataFrame:
    """Predict with smaller boosted trees, truncated at their best round and not refitted."""
    return _train_and_predict_boosted(
        _load_training_set(spark, data_dir), settings, refit=False
    )


def early_stopping(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = REFIT_SETTINGS
) -> DataFrame:
    """Return the holdout RMSE of each boosting round until early stopping triggers."""
    result = fit_boosted(_load_training_set(spark, data_dir), settings, refit=False)
    learning_curve = [
        (boost_round, rmse, boost_round == len(result.model.trees))
        for boost_round, rmse in enumerate(result.holdout_rmse, start=1)
    ]
    return create_local_df(
        spark, learning_curve, "boost_round int, holdout_rmse double, is_best boolean"
    )


def voting_ensemble(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return the predictions of the four ensemble members and their mean."""
    training_data = _load_training_set(spark, data_dir)
    ensemble = _save_and_reload(
        spark, EnsembleModel(fit_members(training_data, settings))
    )
    return ensemble.votes(training_data.rows).selectExpr(
        *EXAMPLE_COLUMNS,
        "random_forest AS forest_prediction",
        "ridge_regression AS ridge_prediction",
        "boosted_refit AS refit_prediction",
        "boosted_holdout AS holdout_prediction",
        PREDICTION,
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = REFIT_SETTINGS,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` most important features of the refitted boosted model."""
    importances = fit_boosted(
        _load_training_set(spark, data_dir), settings, refit=True
    ).model.importances()
    top_features = sorted(importances, key=lambda name: (-importances[name], name))[
        :top_n
    ]
    ranked_rows = [
        (rank, name, importances[name])
        for rank, name in enumerate(top_features, start=1)
    ]
    return create_local_df(
        spark, ranked_rows, "feature_rank int, feature string, importance double"
    )


def export_boosted_trees(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Export all tree nodes of both saved boosted models so predictions can be reproduced."""
    results = fit_boosters(
        _load_training_set(spark, data_dir), settings.boosters, settings.seed
    )
    reloaded_models = {
        name: _save_and_reload(spark, result.model) for name, result in results.items()
    }
    node_dfs = (
        model.nodes(spark).selectExpr(f"{text(name)} AS model_name", "*")
        for name, model in reloaded_models.items()
    )
    return reduce(DataFrame.union, node_dfs)


def training_job(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the daily training job, register all its models and return the leaderboard."""
    features_df = load_training_rows(
        spark,
        table_path(data_dir, "feature_store"),
        lambda: load_backups(load(spark, data_dir, "backup_files")).rows,
    )
    return run_training(
        features_df, create_empty_workspace(spark), run_time, settings
    ).leaderboard


def list_trained_models(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """List registered models after a full training run and a forest-and-ridge run a day later."""
    features_df = load(spark, data_dir, "feature_store")
    workspace = create_empty_workspace(spark)
    run_training(features_df, workspace, run_time - timedelta(days=1), settings)
    subset_settings = replace(
        settings, algorithms=("random_forest", "ridge_regression")
    )
    run_training(features_df, workspace, run_time, subset_settings)
    return list_trained(workspace.model_registry.read())


def rebuild_and_train_job(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    start: datetime | None = datetime(2024, 1, 1),
    end: datetime | None = datetime(2024, 4, 10),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Train on rebuilt features for a time range and return ridge and best-model predictions."""
    workspace = create_empty_workspace(spark)
    source_dfs = (load(spark, data_dir, name) for name in ("readings", "stations"))
    _, training_data = rebuild_and_train(
        *source_dfs, workspace.feature_store, workspace, run_time, start, end, settings
    )
    return _predict_with_ridge_and_best(training_data, workspace)


def train_from_backups_job(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Train on the columns found in the CSV backups and return ridge and best-model predictions."""
    workspace = create_empty_workspace(spark)
    backups = Backups.from_table(load(spark, data_dir, "backup_files"))
    try:
        _, training_data = train_from_backups(backups, workspace, run_time, settings)
    except UnusableDataError as error:
        log.warning("nothing can be trained from the backups: %s", error)
        return create_local_df(spark, [], _SCORED_EXAMPLES_SCHEMA)
    return _predict_with_ridge_and_best(training_data, workspace)


def train_without_times_job(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Train on the feature store without timestamps and return ridge and best-model predictions."""
    features_df = load(spark, data_dir, "feature_store").drop(TS)
    workspace = create_empty_workspace(spark)
    return _predict_with_ridge_and_best(
        run_training(features_df, workspace, run_time, settings).examples, workspace
    )


def tune_ridge_job(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = RIDGE_ALPHAS,
    num_folds: int = NUM_FOLDS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return each ridge alpha's cross-validation error per fold and the best alpha's test error."""
    features_df = load(spark, data_dir, "feature_store")
    return tune_ridge(
        features_df, create_empty_workspace(spark), run_time, alphas, num_folds
    )


def retrain_on_degradation_job(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEGRADATION_THRESHOLD,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Evaluate each station's serving model on current data and report whether it was replaced."""
    workspace = create_empty_workspace(spark)
    features_df = load(spark, data_dir, "feature_store")
    register_saves(load(spark, data_dir, "model_saves"), workspace)
    return retrain_degraded(features_df, workspace.station_models, run_time, threshold)
