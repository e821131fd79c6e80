"""Queries that compute and categorize the air quality index (AQI)."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions import air_index
from hazecast.operators import indexing
from hazecast.operators.band_lookup import look_up_bands
from hazecast.operators.cleaning import range_checks_sql, build_station_series
from hazecast.operators.features import add_daily_mean
from hazecast.operators.gaps import fill_interpolate
from hazecast.plans.tables import load
from hazecast.schema import POLLUTANTS, READING_KEY


def _index_readings(
    spark: SparkSession, data_dir: str, value_expr: Callable[[str], str]
) -> DataFrame:
    readings = load(spark, data_dir, "readings").select(
        "ingest_seq", *READING_KEY, *POLLUTANTS
    )
    return indexing.add_index(readings.dropDuplicates(["ingest_seq"]), value_expr).drop(
        *POLLUTANTS
    )


def add_aqi_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six sub-indices, overall AQI and dominant pollutant per distinct reading."""
    return _index_readings(spark, data_dir, indexing.as_measured)


def aqi_without_band_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI columns from values truncated to breakpoint precision to avoid band gaps."""
    return _index_readings(spark, data_dir, indexing.as_truncated)


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct sample to the unit used by its pollutant's breakpoints."""
    samples = indexing.convert_samples(
        load(spark, data_dir, "pollutant_samples").distinct()
    )
    return samples.select(
        "sample_id", *READING_KEY, "pollutant", "band_unit", "band_value"
    )


def overall_aqi_from_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI per station and timestamp from long-format samples in mixed units and casing."""
    return indexing.index_samples(load(spark, data_dir, "pollutant_samples")).drop(
        *POLLUTANTS
    )


def breakpoint_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each distinct sample's band in ``index_bands`` and compute its sub-index."""
    samples = load(spark, data_dir, "pollutant_samples")
    distinct_samples = samples.select(
        "sample_id", "pollutant", "concentration"
    ).distinct()
    return look_up_bands(distinct_samples, load(spark, data_dir, "index_bands"))


def ensure_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's AQI, computing it only for stations with no supplied AQI values."""
    aqi_df = indexing.ensure_index(load(spark, data_dir, "feature_store"))
    return aqi_df.select("doc_id", *READING_KEY, "aqi", "is_computed")


def aqi_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored AQI value with its category, color and feature band."""
    return indexing.add_categories(
        load(spark, data_dir, "feature_store").select("doc_id", "aqi")
    )


def hourly_aqi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AQI, dominant pollutant, category and 24h rolling mean per station reading."""
    series = build_station_series(load(spark, data_dir, "readings"), POLLUTANTS)
    interpolated = fill_interpolate(
        series.with_columns(range_checks_sql(POLLUTANTS)), POLLUTANTS
    )
    aqi_series = (
        interpolated.transform(lambda df: indexing.add_index(df, indexing.as_computed))
        .with_columns({"aqi": "aqi_calculated"})
        .drop(*POLLUTANTS, *indexing.SUB_INDEX_COLUMNS)
    )
    return (
        add_daily_mean(aqi_series)
        .rows()
        .selectExpr(
            *READING_KEY,
            "aqi",
            "dominant_pollutant",
            f"{air_index.category('aqi')} AS category",
            "aqi_rolling_mean_24h",
        )
    )
