"""Queries that clean the raw readings."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import cleaning, gaps, outliers
from hazecast.operators.series import Series
from hazecast.plans.tables import create_empty_workspace, load
from hazecast.schema import MEASURES, RAW_COLUMNS, READING_KEY
from hazecast.scratch import materialize

log = logging.getLogger(__name__)


def _load_measure_series(spark: SparkSession, data_dir: str) -> Series:
    return cleaning.build_station_series(load(spark, data_dir, "readings"), MEASURES)


def _apply_to_measures(
    spark: SparkSession,
    data_dir: str,
    operator: Callable[[Series, Sequence[str]], Series],
) -> DataFrame:
    return operator(_load_measure_series(spark, data_dir), MEASURES).rows()


def clean_readings(
    spark: SparkSession,
    data_dir: str,
    steps: cleaning.CleaningSteps = cleaning.CleaningSteps(),
) -> DataFrame:
    """Clean the readings of sparse measures, duplicates, out-of-range values, gaps and outliers."""
    result = cleaning.clean(load(spark, data_dir, "readings"), steps)
    cleaned_df = materialize(result.series.rows().select(*RAW_COLUMNS), "cleaned")
    result.report(cleaned_df.count())
    return cleaned_df


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings without sparse measures and return null statistics per measure."""
    readings_df = load(spark, data_dir, "readings")
    sparsity_df = materialize(cleaning.sparseness(readings_df), "sparseness")
    pruned_df = cleaning.drop_sparse_measures(readings_df, sparsity_df)
    create_empty_workspace(spark).table("readings").replace(pruned_df)
    return sparsity_df


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by station and timestamp, keeping the last one ingested."""
    latest_df = cleaning.deduplicate_by_timestamp(load(spark, data_dir, "readings"))
    return latest_df.select(*READING_KEY, "ingest_seq", "source", *MEASURES)


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set out-of-range values to null and count them for each distinct reading."""
    readings_df = load(spark, data_dir, "readings").select(
        "ingest_seq", *READING_KEY, *MEASURES
    )
    distinct_df = readings_df.dropDuplicates(["ingest_seq"])
    log.info(
        "impossible values per measure: %s", cleaning.count_out_of_range(distinct_df)
    )
    return cleaning.nullify_out_of_range(distinct_df)


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls in each station's series with the last non-null value."""
    return _apply_to_measures(spark, data_dir, gaps.fill_forward)


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill nulls in each station's series with the next non-null value."""
    return _apply_to_measures(spark, data_dir, gaps.fill_backward)


def fill_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in each station's series by linear interpolation."""
    return _apply_to_measures(spark, data_dir, gaps.fill_interpolate)


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls with the per-station mean."""
    return _apply_to_measures(spark, data_dir, gaps.fill_mean)


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls with the exact per-station median."""
    return _apply_to_measures(spark, data_dir, gaps.fill_median)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings, then drop rows with any null measure."""
    return (
        dedupe_keep_last(spark, data_dir)
        .where(gaps.is_complete(MEASURES))
        .drop("source")
    )


def flag_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in each measure using the per-station interquartile range (IQR)."""
    return _apply_to_measures(spark, data_dir, outliers.flag_outliers).drop(*MEASURES)


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each station's series to its exact 0.5th and 99.5th percentiles."""
    return _apply_to_measures(spark, data_dir, outliers.winsorize)


def approx_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings clipped to approximate percentiles; return bounds per station and measure."""
    winsorized = outliers.winsorize_approximately(
        _load_measure_series(spark, data_dir), MEASURES
    )
    create_empty_workspace(spark).table("capped_readings").replace(winsorized.rows)
    return winsorized.bounds
