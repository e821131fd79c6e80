"""Queries that run data quality checks on the stored data."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs import reports
from hazecast.models.dataset import build_example_series
from hazecast.models.evaluation import audit_leakage
from hazecast.operators import profiles
from hazecast.plans.tables import load, table_path
from hazecast.schema import MEASURES, READING_KEY, TS, get_existing_columns


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics per station.

    Covers time range, completeness, duplicates, sparse columns and a row count comparison
    with the raw readings.
    """
    paths = (table_path(data_dir, name) for name in ("feature_store", "readings"))
    return reports.check_quality(spark, *paths).stations


def overfitting_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each station's stored AQI and labels have enough variance for training."""
    return reports.check_overfitting(spark, table_path(data_dir, "feature_store"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per station and feature store column."""
    store = load(spark, data_dir, "feature_store")
    return profiles.count_missing_values(
        store, get_existing_columns(store, (TS, "source", "city", "aqi", *MEASURES))
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate (station, timestamp) keys in the feature store with their row IDs."""
    groups = profiles.find_duplicate_groups(load(spark, data_dir, "feature_store"))
    return groups.select(
        "first_doc_id", *READING_KEY, "n_rows", "doc_ids", "last_inserted_at"
    )


def top_aqi_values(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most frequent AQI values to help detect placeholders and stuck feeds."""
    return profiles.find_frequent_values(
        load(spark, data_dir, "feature_store"), "aqi", count
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feature for target leakage by measuring how closely it matches the label."""
    return audit_leakage(
        build_example_series(load(spark, data_dir, "feature_store")).rows()
    )


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw readings per station.

    Reports the row count, time range and approximate distinct counts of timestamps and dates.
    """
    return profiles.approximate_profile(load(spark, data_dir, "readings"))
