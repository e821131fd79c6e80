"""Batch scoring of feature rows with each station's saved linear model.

A model lists its inputs by name. The names are resolved once per model to indices into each
row's input array, so the cost per row depends only on the number of terms in the model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hazecast.functions.sql import (
    column_list,
    double_array,
    is_finite,
    string_array,
    with_columns,
)
from hazecast.models.dataset import get_input_names
from hazecast.models.linear_scores import INPUTS, MODELS, score_batches
from hazecast.models.regressor import PREDICTION
from hazecast.operators.features import add_features, feature_names
from hazecast.operators.hot_keys import look_up
from hazecast.operators.profiles import aggregate
from hazecast.operators.series import Series
from hazecast.schema import MEASURES, STATION, get_existing_columns

IS_WELL_FORMED = (
    f"coalesce({is_finite('intercept')} AND forall(feature_names, n -> n IS NOT NULL) "
    f"AND forall(weights, w -> {is_finite('w')}) AND forall(medians, m -> {is_finite('m')}) "
    "AND size(weights) = size(feature_names) AND size(medians) = size(feature_names), false)"
)


def align_models(
    models: DataFrame, inputs: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Resolve each model's terms to indices into ``inputs``, with their weights and medians.

    Features not in ``inputs`` are ignored. A malformed model gets a null intercept, which makes
    all its scores null. ``keep`` lists the model columns to pass through.
    """
    term_sql = (
        f"struct(int(array_position({string_array(inputs)}, name)) - 1 AS slot, "
        "get(weights, i) AS weight, get(medians, i) AS median)"
    )
    return models.selectExpr(
        STATION,
        *keep,
        f"IF({IS_WELL_FORMED}, intercept, NULL) AS _intercept",
        f"filter(transform(feature_names, (name, i) -> {term_sql}), t -> t.slot >= 0) AS _terms",
    )


def with_input_array(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Add the input array column expected by models aligned to the same ``inputs``."""
    return with_columns(df, {INPUTS: double_array(inputs)})


def add_score(
    df: DataFrame, output_col: str = PREDICTION, intercept_sql: str = "_intercept"
) -> DataFrame:
    """Add ``output_col`` as ``intercept_sql`` plus the sum of the weighted inputs.

    ``df`` must have the input array column and already be joined to aligned models.
    """
    value_sql = "coalesce(get(_inputs, t.slot), t.median)"
    score_sql = f"aggregate(_terms, {intercept_sql}, (so_far, t) -> so_far + t.weight * {value_sql})"
    return with_columns(df, {output_col: score_sql}).drop(
        "_inputs", "_intercept", "_terms"
    )


def score_series(
    series: Series, models: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive features and compute a ``prediction`` for each row with each of its station's models.

    The result has the series' non-input columns and the model columns listed in ``keep``.
    Models are joined before the features are added and kept only on the first row of each series
    or segment, which avoids shuffling the features or a per-row copy of the models.
    """
    inputs = (
        *get_existing_columns(series.short, MEASURES),
        *feature_names(series.columns),
    )
    passthrough_cols = [name for name in series.columns if name not in inputs]
    model_cols = list(keep)
    aligned_models = align_models(models, inputs, model_cols)
    collect_models_sql = f"collect_list(struct({column_list([*model_cols, '_intercept', '_terms'])})) AS {MODELS}"
    series_with_models = (
        series.with_first_marked("_is_first")
        .look_up(
            aggregate(
                series.layout.by_key(aligned_models), [STATION], collect_models_sql
            ),
            "inner",
        )
        .with_columns({MODELS: f"IF(_is_first, {MODELS}, NULL)"})
    )
    features_df = with_input_array(
        add_features(series_with_models, target_days=0).rows(), inputs
    )
    fields = [
        *(series.short.schema[name] for name in passthrough_cols),
        *(aligned_models.schema[n] for n in model_cols),
    ]
    return features_df.select(*passthrough_cols, INPUTS, MODELS).mapInArrow(
        lambda batches: score_batches(
            batches, passthrough_cols, model_cols, PREDICTION
        ),
        StructType(fields).add(PREDICTION, "double").toNullable(),
    )


def score_table(features: DataFrame, models: DataFrame) -> DataFrame:
    """Score a stored feature table with one model per station, dropping stations without one."""
    inputs = get_input_names(features)
    aligned_models = align_models(models, inputs, keep=["true AS _has_model"])
    joined_df = look_up(with_input_array(features, inputs), aligned_models, [STATION])
    return add_score(joined_df.where("_has_model").drop("_has_model"))


def find_unserved_stations(df: DataFrame, models: DataFrame) -> DataFrame:
    """Return the stations in ``df`` whose model is missing or malformed, with the ``reason``."""
    model_status_df = models.selectExpr(STATION, f"{IS_WELL_FORMED} AS is_sound")
    return (
        df.select(STATION)
        .distinct()
        .join(model_status_df, STATION, "left")
        .where("is_sound IS NOT TRUE")
        .selectExpr(
            STATION, "IF(is_sound IS NULL, 'no model', 'broken model') AS reason"
        )
    )
