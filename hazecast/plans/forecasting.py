"""Queries for model selection, scoring and forecasting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.sql import text
from hazecast.jobs.backtest import run_backtest
from hazecast.jobs.forecasting import (
    answer_requests,
    run_forecast,
    run_pooled_forecast,
    score_batch,
)
from hazecast.jobs.training import register_saves, run_training, train_station_models
from hazecast.models import forecast, registry, scoring
from hazecast.models.dataset import build_split_series, build_stored_series
from hazecast.models.ensemble import ALGORITHMS, ENSEMBLE, TrainingSettings
from hazecast.models.evaluation import TEST_METRICS, evaluate
from hazecast.models.regressor import PREDICTION
from hazecast.models.requests import (
    ANSWER_COLUMNS,
    RequestDesk,
    StationDesk,
    TrainedDesk,
)
from hazecast.models.trained import TrainedModel
from hazecast.operators.features import FORECAST_DAYS, packed
from hazecast.operators.splits import IS_LABELLED
from hazecast.plans.tables import RUN_TIME, create_empty_workspace, load
from hazecast.schema import MEASURES, READING_KEY, STATION, get_existing_columns
from hazecast.sources.rejects import report_rejects
from hazecast.workspace import Workspace

_RECORDED_METRICS = tuple(f"metrics.{name}" for name in TEST_METRICS)


def _load_store_and_saves(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "feature_store"), load(spark, data_dir, "model_saves")


def register_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all model saves and return the registry, with one row per station and model name."""
    workspace = create_empty_workspace(spark)
    register_saves(load(spark, data_dir, "model_saves"), workspace)
    return workspace.station_models.read().select(
        *registry.STATION_MODEL_KEY,
        "save_id",
        "trained_at",
        "model_version",
        *_RECORDED_METRICS,
        "feature_names",
        "intercept",
        "weights",
        "medians",
    )


def list_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's usable models, ranked newest first, and flag the latest valid one."""
    models_df = registry.list_models(
        registry.get_current_models(load(spark, data_dir, "model_saves"))
    )
    return models_df.select(
        *registry.STATION_MODEL_KEY,
        "list_position",
        "trained_at",
        *_RECORDED_METRICS,
        "is_valid",
        "is_latest",
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's serving model and the criterion used to select it."""
    return forecast.serving_models(load(spark, data_dir, "model_saves")).select(
        *registry.STATION_MODEL_KEY,
        "save_id",
        "trained_at",
        "metrics.rmse",
        "chosen_by",
    )


def model_serving_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's best model per time interval, including those with no valid model."""
    return registry.build_serving_history(load(spark, data_dir, "model_saves"))


def score_with_model(
    spark: SparkSession, data_dir: str, model_name: str = "ridge_regression"
) -> DataFrame:
    """Score each station's full history with its current version of the named model."""
    store_df, saves_df = _load_store_and_saves(spark, data_dir)
    models_df = registry.get_current_models(
        saves_df.where(f"model_name = {text(model_name)}")
    )
    unserved_df = scoring.find_unserved_stations(store_df, models_df)
    report_rejects(unserved_df, create_empty_workspace(spark).rejects("scoring"))
    scored_df = scoring.score_series(
        build_stored_series(store_df), models_df, keep=["save_id"]
    )
    return scored_df.select(*READING_KEY, "save_id", PREDICTION)


def evaluate_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each well-formed current model on its station's examples and flag overfitting."""
    store_df, saves_df = _load_store_and_saves(spark, data_dir)
    models_df = registry.get_current_models(saves_df).where(scoring.IS_WELL_FORMED)
    scored_df = scoring.score_series(
        build_split_series(store_df), models_df, keep=["model_name"]
    )
    return evaluate(scored_df.where(IS_LABELLED), registry.STATION_MODEL_KEY)


def forecast_frame(
    spark: SparkSession,
    data_dir: str,
    days: int = FORECAST_DAYS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the model inputs for each station and forecast day."""
    inputs_df = forecast.forecast_frame(
        load(spark, data_dir, "feature_store"), run_time.date(), days
    )
    context_cols = ("day", "forecast_date", "current_ts", "current_aqi")
    return inputs_df.selectExpr(
        STATION, *context_cols, *get_existing_columns(inputs_df, MEASURES), packed()
    )


def forecast_job(
    spark: SparkSession,
    data_dir: str,
    days: int = FORECAST_DAYS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Forecast the next ``days`` days for each station using its best saved model."""
    return run_forecast(
        *_load_store_and_saves(spark, data_dir),
        create_empty_workspace(spark),
        run_time,
        days,
    )


def threshold_alerts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the stations and days whose current or forecast AQI exceeds the alert threshold."""
    store_df, saves_df = _load_store_and_saves(spark, data_dir)
    inputs_df = forecast.forecast_frame(store_df, run_time.date())
    return forecast.alerts(
        store_df,
        forecast.forecast_stations(inputs_df, forecast.serving_models(saves_df)),
    )


def stations_without_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations in the feature store whose serving model is missing or malformed."""
    store_df, saves_df = _load_store_and_saves(spark, data_dir)
    return scoring.find_unserved_stations(store_df, forecast.serving_models(saves_df))


def _build_station_handler(spark: SparkSession, data_dir: str) -> RequestDesk:
    return StationDesk(
        load(spark, data_dir, "stations"), *_load_store_and_saves(spark, data_dir)
    )


def _answer_requests(
    handler: RequestDesk, data_dir: str, workspace: Workspace
) -> DataFrame:
    answer_requests(
        handler, load(workspace.spark, data_dir, "forecast_requests"), workspace
    )
    return workspace.answers.read().select(*ANSWER_COLUMNS)


def answer_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each logged request using its station's features as of the request time."""
    return _answer_requests(
        _build_station_handler(spark, data_dir), data_dir, create_empty_workspace(spark)
    )


def refused_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged requests that cannot be served, with the rejection reason."""
    return _build_station_handler(spark, data_dir).refusals(
        load(spark, data_dir, "forecast_requests")
    )


def train_and_forecast_per_station(
    spark: SparkSession,
    data_dir: str,
    days: int = FORECAST_DAYS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the daily pipeline per station: train and register its model, then forecast."""
    store_df = load(spark, data_dir, "feature_store")
    workspace = create_empty_workspace(spark)
    train_station_models(store_df, workspace, run_time)
    return run_forecast(
        store_df, workspace.station_models.read(), workspace, run_time, days
    )


def train_and_forecast_job(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    days: int = FORECAST_DAYS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the daily pipeline: train and register all models, then reload the best and forecast."""
    store_df = load(spark, data_dir, "feature_store")
    workspace = create_empty_workspace(spark)
    run_training(store_df, workspace, run_time, settings)
    return run_pooled_forecast(store_df, workspace, run_time, days).drop("generated_at")


def train_and_answer_job(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Train the models, then serve all logged requests with the best one."""
    store_df = load(spark, data_dir, "feature_store")
    workspace = create_empty_workspace(spark)
    run_training(store_df, workspace, run_time, settings)
    serving_model = TrainedModel.load(workspace.model_registry)
    handler = TrainedDesk(load(spark, data_dir, "stations"), store_df, serving_model)
    return _answer_requests(handler, data_dir, workspace)


def _train_and_reload(
    store_df: DataFrame, model_name: str
) -> tuple[TrainedModel, DataFrame]:
    """Train, register and reload the named model, and return it with its examples."""
    workspace = create_empty_workspace(store_df.sparkSession)
    settings = TrainingSettings(ALGORITHMS if model_name == ENSEMBLE else [model_name])
    _, examples = run_training(store_df, workspace, RUN_TIME, settings)
    return TrainedModel.load(workspace.model_registry, model_name), examples.rows


def score_with_trained_model(
    spark: SparkSession, data_dir: str, model_name: str = "ridge_regression"
) -> DataFrame:
    """Train the named model and use it to score a new batch with schema drift."""
    store_df = load(spark, data_dir, "feature_store")
    model, _ = _train_and_reload(store_df, model_name)
    return score_batch(load(spark, data_dir, "feature_batch"), store_df, model)


def forecast_backtest_job(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "ridge_regression",
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Compare a model's test-period errors with the naive baseline, per station and horizon."""
    store_df = load(spark, data_dir, "feature_store")
    model, examples_df = _train_and_reload(store_df, model_name)
    return run_backtest(store_df, model, days, examples_df)
