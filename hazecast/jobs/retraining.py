"""Evaluate each station's serving model on current data and retrain degraded models."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from hazecast.functions.sql import double, is_finite
from hazecast.jobs.store import upsert
from hazecast.jobs.training import as_saves
from hazecast.models.dataset import StoredExamples
from hazecast.models.evaluation import evaluate
from hazecast.models.forecast import serving_models
from hazecast.models.registry import STATION_MODEL_KEY
from hazecast.models.ridge import fit_ridge_per_station
from hazecast.models.scoring import IS_WELL_FORMED, score_table
from hazecast.operators.hot_keys import look_up
from hazecast.operators.splits import TEST_SHARE
from hazecast.schema import STATION
from hazecast.scratch import materialize
from hazecast.sources.table import Table

# A model is degraded when its RMSE exceeds the recorded RMSE by more than this fraction.
DEGRADATION_THRESHOLD = 0.1

MODEL_NAME = "ridge_regression"


def check_models(
    examples: StoredExamples, registry_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the serving model's status and recorded and current RMSE per station with examples."""
    serving_df = materialize(serving_models(registry_df), "serving-models")
    metrics_df = evaluate(
        score_table(examples.rows(), serving_df.where(IS_WELL_FORMED)), [STATION]
    )
    model_info_df = serving_df.selectExpr(
        STATION, "model_name", "model_rmse", f"{IS_WELL_FORMED} AS is_sound"
    )
    status_expr = (
        "CASE WHEN model_name IS NULL THEN 'no_model' WHEN NOT is_sound THEN 'broken' "
        f"WHEN NOT {is_finite('model_rmse')} THEN 'unrated' "
        f"WHEN rmse > model_rmse * {double(1 + threshold)} THEN 'degraded' ELSE 'ok' END AS status"
    )
    return (
        examples.packed.select(STATION)
        .distinct()
        .join(model_info_df, STATION, "left")
        .join(metrics_df, STATION, "left")
        .selectExpr(
            STATION,
            "model_name",
            "model_rmse recorded_rmse",
            "rmse current_rmse",
            status_expr,
        )
    )


def retrain_degraded(
    store: DataFrame,
    registry: Table,
    run_time: datetime,
    threshold: float = DEGRADATION_THRESHOLD,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Fit a ridge model for every station that is not ``ok``, and promote it if its RMSE is lower.

    Returns the ``check_models`` output plus ``new_rmse`` and ``is_promoted``. Serving models are
    selected by recorded RMSE, so a promotion clears the metrics of any of the station's older
    models that would still outrank the new one.
    """
    examples = StoredExamples.of(store, test_share)
    status_df = materialize(
        check_models(examples, registry.read(), threshold), "checked-models"
    )
    with_status_df = look_up(
        examples.packed, status_df.select(STATION, "status"), [STATION]
    )
    retrain_examples = replace(
        examples,
        packed=with_status_df.where("status != 'ok'").drop("status"),
        layout=None,
    )

    models_df = materialize(fit_ridge_per_station(retrain_examples), "station-models")
    metrics_df = materialize(
        evaluate(score_table(retrain_examples.rows(), models_df), [STATION]),
        "new-errors",
    )
    is_promoted = (
        "coalesce(new_rmse > 0 AND coalesce(current_rmse > new_rmse, true), false)"
    )
    result_df = status_df.join(
        metrics_df.selectExpr(STATION, "rmse AS new_rmse"), STATION, "left"
    )
    result_df = result_df.selectExpr("*", f"{is_promoted} AS is_promoted")

    promoted_df = result_df.where("is_promoted").select(STATION, "new_rmse")
    entries_df = as_saves(
        models_df, metrics_df.join(promoted_df, STATION), registry, MODEL_NAME, run_time
    )
    outranking_df = (
        look_up(registry.read(), promoted_df, [STATION])
        .where((col("model_name") != MODEL_NAME) & expr("metrics.rmse > 0"))
        .where("metrics.rmse <= new_rmse")
    )
    demoted_df = outranking_df.withColumn(
        "metrics", lit(None).cast(entries_df.schema["metrics"].dataType)
    )
    updates_df = entries_df.unionByName(
        demoted_df.drop("new_rmse"), allowMissingColumns=True
    )
    upsert(registry, materialize(updates_df, "promotions"), STATION_MODEL_KEY)
    return result_df
