"""Imputation, scaling and feature ranking, fitted on the pooled train rows of all stations."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.parsing import parse_number
from hazecast.functions.sql import (
    NULL_DOUBLE,
    column_list,
    double,
    finite_or_null,
    with_columns,
)
from hazecast.models.dataset import (
    VALUES_AND_LABEL,
    TrainingSet,
    get_input_column,
    get_input_names,
)
from hazecast.models.least_squares import (
    ZERO_TOLERANCE,
    NUM_SELECTED_INPUTS,
    Moments,
    aggregate_gram_matrices,
)
from hazecast.operators.quantiles import exact_quantiles, rough_quantiles
from hazecast.session import create_local_df
from hazecast.sources import files


def compute_train_medians(training_set: TrainingSet) -> list[float]:
    """Compute the exact median of each input over all train rows, with the label's median last."""
    quantiles_by_index = dict(
        exact_quantiles(training_set.train, [], VALUES_AND_LABEL, [0.5]).collect()
    )
    return [
        quantiles_by_index[index][0] for index in range(len(training_set.inputs) + 1)
    ]


def compute_pooled_moments(
    training_set: TrainingSet, medians: list[float] | None = None
) -> Moments:
    """Compute exact medians, means and covariances over all train rows.

    Pass the result of ``compute_train_medians`` as ``medians`` to avoid recomputing it.
    """
    medians = medians or compute_train_medians(training_set)
    train_df = training_set.train.selectExpr(
        "0L AS group_id",
        f"{VALUES_AND_LABEL} AS values",
        f"array({', '.join(map(double, medians))}) AS medians",
    )
    (gram_row,) = aggregate_gram_matrices(train_df).collect()
    return Moments.from_products(training_set.inputs, medians, gram_row.products)


def compute_input_quantiles(
    training_set: TrainingSet, quantiles: Sequence[float]
) -> list[list[float]]:
    """Compute deterministic approximate quantiles of each input in one pass over the train rows."""
    quantiles_by_index = dict(
        rough_quantiles(training_set.train, [], "values", quantiles).collect()
    )
    return [
        quantiles_by_index.get(index, [0.0] * len(quantiles))
        for index in range(len(training_set.inputs))
    ]


def aligned_inputs_sql(df: DataFrame, inputs: Sequence[str]) -> list[str]:
    """Return a SQL expression for each of a model's inputs, in model order.

    String columns are parsed as numbers, and inputs missing from ``df`` become null.
    """
    dtypes = dict(df.dtypes)

    def input_sql(name: str) -> str:
        column = get_input_column(name) if get_input_column(name) in dtypes else name
        if column not in dtypes:
            return NULL_DOUBLE
        quoted = column_list([column])
        return parse_number(quoted) if dtypes[column] == "string" else quoted

    return list(map(input_sql, inputs))


def imputed_inputs_sql(
    df: DataFrame, inputs: Sequence[str], medians: Sequence[float]
) -> list[str]:
    """Like ``aligned_inputs_sql``, but impute null and non-finite values with the train median."""
    return [
        f"coalesce({finite_or_null(expr)}, {double(median)})"
        for expr, median in zip(aligned_inputs_sql(df, inputs), medians)
    ]


@dataclass(frozen=True)
class Standardizer:
    """Imputes missing inputs with the train median and scales to zero mean and unit variance."""

    inputs: list[str]
    medians: list[float]
    means: list[float]
    deviations: list[float]

    @classmethod
    def from_moments(cls, moments: Moments) -> Self:
        """Build a standardizer from the input statistics in ``moments``."""
        statistics = (moments.medians, moments.means, moments.deviations)
        return cls(
            list(moments.inputs), *(values[:-1].tolist() for values in statistics)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardize every input column; inputs with no training values become null."""
        scaled_exprs = dict.fromkeys(get_input_names(df), NULL_DOUBLE)
        imputed_exprs = imputed_inputs_sql(df, self.inputs, self.medians)
        for name, expr, mean, std_dev in zip(
            self.inputs, imputed_exprs, self.means, self.deviations
        ):
            scaled_exprs[name] = f"({expr} - {double(mean)}) / {double(std_dev)}"
        return with_columns(df, scaled_exprs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics to a JSON file."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read statistics written by ``save``."""
        return cls(**files.read_json(spark, path))


def rank_inputs(
    spark: SparkSession, moments: Moments, top_k: int = NUM_SELECTED_INPUTS
) -> DataFrame:
    """Rank inputs by squared correlation with the label and flag the ``top_k`` as selected."""
    r2 = moments.r2.tolist()

    def compute_f_score(explained: float) -> float | None:
        unexplained = 1 - explained
        return (
            explained * (moments.count - 2) / unexplained
            if unexplained > ZERO_TOLERANCE
            else None
        )

    return create_local_df(
        spark,
        [
            (
                moments.inputs[index],
                r2[index],
                compute_f_score(r2[index]),
                rank,
                rank <= top_k,
            )
            for rank, index in enumerate(moments.ranking(), start=1)
        ],
        "feature string, r2 double, f_score double, feature_rank int, is_selected boolean",
    )
