"""Per-station model registry: resolves current versions and selects the model to serve."""

from datetime import datetime

from pyspark.sql import DataFrame

from hazecast.functions.sql import (
    to_epoch_micros,
    finite_or_null,
    timestamp,
    with_columns,
)
from hazecast.operators.dedupe import first_row_per_key, keep_last
from hazecast.operators.intervals import compute_min_value_periods
from hazecast.operators.series import RunningAggregate, Series
from hazecast.schema import STATION
from hazecast.scratch import materialize

STATION_MODEL_KEY = (STATION, "model_name")

# A zero, negative or NaN RMSE indicates a failed training run. A null RMSE is still valid.
IS_VALID = "coalesce(metrics.rmse > 0 AND NOT isnan(metrics.rmse), true)"

_FINITE_RMSE = finite_or_null("metrics.rmse")
_MAX_TIMESTAMP = timestamp(datetime.max)

# Ascending sort keys for ranking a station's valid models, best first.
_RANKING_KEYS = {
    "lacks_rmse": f"{_FINITE_RMSE} IS NULL",
    "rmse": _FINITE_RMSE,
    "age": f"IF({_FINITE_RMSE} IS NULL, -({to_epoch_micros('trained_at')}), 0)",
    "model_name": "model_name",
}


def get_current_models(model_versions: DataFrame) -> DataFrame:
    """Return the latest version per station and model name; it fully replaces earlier ones."""
    return keep_last(model_versions, STATION_MODEL_KEY, ["save_id"])


def tenures(model_versions: DataFrame) -> DataFrame:
    """Deduplicate model versions and add ``replaced_at``, the end of each validity interval.

    A version is valid from its ``trained_at`` until the earliest ``trained_at`` of any later
    version with the same station and name. Versions never replaced get the maximum timestamp.
    """
    min_later_trained_at = RunningAggregate(
        "min", "trained_at", from_end=True, include_current=False
    )
    version_series = Series.of(
        model_versions, STATION_MODEL_KEY, ["save_id"], keep_last_by=["trained_at"]
    )
    intervals_df = version_series.with_running(
        {"replaced_at": min_later_trained_at}
    ).rows()
    return with_columns(
        intervals_df, {"replaced_at": f"coalesce(replaced_at, {_MAX_TIMESTAMP})"}
    )


def list_models(registry: DataFrame) -> DataFrame:
    """List each station's valid models, newest first, or all its models if none is valid."""
    derived_cols = {
        "is_valid": IS_VALID,
        "_age": "TIMESTAMP_NTZ'9999-12-31' - trained_at",
    }
    return (
        Series.of(with_columns(registry, derived_cols), order=["_age", "model_name"])
        .with_totals({"_any_valid": "bool_or(is_valid)"})
        .where("is_valid OR NOT _any_valid")
        .with_running({"_place": RunningAggregate("sum", "1")})
        .with_columns(
            {"list_position": "int(_place)", "is_latest": "is_valid AND _place = 1"}
        )
        .rows()
        .drop("_age", "_any_valid", "_place")
    )


def select_best_models(registry: DataFrame) -> DataFrame:
    """Select each station's valid model with the lowest RMSE, falling back to the newest."""
    best_models = first_row_per_key(
        registry.where(IS_VALID), [STATION], ", ".join(_RANKING_KEYS.values())
    )
    return best_models.selectExpr(
        "*", f"IF({_FINITE_RMSE} IS NULL, 'latest', 'rmse') AS chosen_by"
    )


def compute_serving_periods(intervals_df: DataFrame) -> DataFrame:
    """Compute each station's best model per ``start`` to ``stop`` period from ``tenures`` output.

    ``value`` identifies the model by ``model_name`` and ``save_id``. Periods begin with a
    station's first valid model, and ``value`` is null for any later period without one. The
    current period has a null ``stop``.
    """
    ranking_sql = ", ".join(f"{expr} AS {name}" for name, expr in _RANKING_KEYS.items())
    candidates = intervals_df.where(IS_VALID).selectExpr(
        STATION,
        "trained_at AS start",
        "replaced_at AS stop",
        f"struct({ranking_sql}, save_id) value",
    )
    periods = compute_min_value_periods(candidates, [STATION]).where(
        f"start < {_MAX_TIMESTAMP}"
    )
    return with_columns(periods, {"stop": f"nullif(stop, {_MAX_TIMESTAMP})"})


def build_serving_history(model_versions: DataFrame) -> DataFrame:
    """Build each station's serving periods, with the model (if any) and why it was selected."""
    metadata_df = model_versions.select(
        *STATION_MODEL_KEY, "save_id", "trained_at", "metrics"
    )
    return compute_serving_periods(
        materialize(tenures(metadata_df), "tenures")
    ).selectExpr(
        STATION,
        "start AS served_from",
        "stop AS served_until",
        "value.model_name",
        "value.save_id",
        "value.rmse",
        "CASE WHEN value.lacks_rmse THEN 'latest' WHEN value IS NOT NULL THEN 'rmse' END chosen_by",
    )
