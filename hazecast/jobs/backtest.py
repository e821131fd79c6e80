"""Backtesting of a trained model's forecasts over the test period."""

from pyspark.sql import DataFrame

from hazecast.functions.sql import NULL_DOUBLE, double
from hazecast.models.dataset import StoredExamples
from hazecast.models.forecast import expand_days, publish
from hazecast.models.trained import TrainedModel
from hazecast.operators.cleaning import INSERTION_ORDER, deduplicate_by_timestamp
from hazecast.operators.features import FORECAST_DAYS
from hazecast.operators.profiles import aggregate
from hazecast.operators.splits import IS_TEST, IS_TRAIN, LABEL
from hazecast.schema import STATION, TS, get_existing_columns


def run_backtest(
    store_df: DataFrame,
    trained_model: TrainedModel,
    days: int = FORECAST_DAYS,
    examples_df: DataFrame | None = None,
) -> DataFrame:
    """Compare model errors with persistence and training-mean baselines per station and horizon.

    Every test row with a non-null AQI produces one forecast per day ahead. The actual value is the
    station's mean AQI in [12:00, 13:00) on the forecast date. Pass ``examples_df`` to reuse
    precomputed examples.
    """
    if examples_df is None:
        examples_df = StoredExamples.of(
            store_df, extra_inputs=trained_model.extra_inputs
        ).rows()
    (train_mean,) = examples_df.where(IS_TRAIN).selectExpr(f"avg({LABEL})").first()
    inputs_df = expand_days(
        examples_df.where(f"{IS_TEST} AND aqi IS NOT NULL"), f"date({TS})", str(days)
    )

    order_columns = get_existing_columns(store_df, INSERTION_ORDER) or [TS]
    noon_df = deduplicate_by_timestamp(
        store_df.where(f"hour({TS}) = 12"), order_columns
    )
    noon_aqi_df = noon_df.where("aqi IS NOT NULL").selectExpr(
        "*", f"date({TS}) AS forecast_date"
    )
    actuals_df = aggregate(
        noon_aqi_df, [STATION, "forecast_date"], "avg(aqi) AS outcome"
    )

    def rmse(forecast: str) -> str:
        return f"sqrt(avg(pow(outcome - {forecast}, 2)))"

    return aggregate(
        publish(trained_model.model.predict(inputs_df)).join(
            actuals_df, [STATION, "forecast_date"]
        ),
        [STATION, "day"],
        "count(*) AS n_forecasts",
        f"{rmse('predicted_aqi')} AS rmse",
        "avg(abs(outcome - predicted_aqi)) AS mae",
        f"{rmse('aqi')} AS same_as_now_rmse",
        f"{rmse(NULL_DOUBLE if train_mean is None else double(train_mean))} AS train_mean_rmse",
    )
