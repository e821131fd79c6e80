"""Queries that parse provider API responses, text batches and backup files."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.features import backfill_ranges
from hazecast.jobs.training import load_with_fallback
from hazecast.plans.tables import RUN_TIME, create_empty_workspace, load, table_path
from hazecast.schema import STATION
from hazecast.sources import backups, payloads
from hazecast.sources.rejects import ValidationResult, report_rejects
from hazecast.sources.text_readings import conform_lines


def _report_and_drop_rejects(result: ValidationResult, source: str) -> DataFrame:
    report_rejects(
        result.rejects, create_empty_workspace(result.rows.sparkSession).rejects(source)
    )
    return result.rows


def live_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the current reading from each valid live response."""
    decoded = payloads.decode_snapshots(load(spark, data_dir, "live_payloads"))
    return _report_and_drop_rejects(decoded, "live_payloads")


def combine_air_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the latest air and weather responses into one raw reading per station and hour."""
    decoded = payloads.decode_snapshots(
        load(spark, data_dir, "live_payloads"), store=False
    )
    return payloads.combine_snapshots(decoded.rows)


def unnest_hourly_payload(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Explode each valid archived weather response into one row per hour before the run date."""
    decoded = payloads.decode_archives(
        load(spark, data_dir, "archive_payloads"), run_time.date()
    )
    return _report_and_drop_rejects(decoded, "archive_payloads")


def estimate_from_weather(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Convert archived hourly weather to raw readings with estimated pollutant values."""
    archives = load(spark, data_dir, "archive_payloads")
    decoded = payloads.decode_archives(archives, run_time.date(), store=False)
    return payloads.estimate_readings(decoded.rows)


def unusable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected live and archived responses with their rejection reasons."""
    live_df, archive_df = (
        load(spark, data_dir, f"{kind}_payloads") for kind in ("live", "archive")
    )
    live_rejects = payloads.decode_snapshots(live_df, store=False).rejects
    archive_rejects = payloads.decode_archives(
        archive_df, date.max, store=False
    ).rejects
    return live_rejects.union(
        archive_rejects.selectExpr("archive_id", STATION, "'archive'", "reason")
    )


def backfill_range(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the date range to backfill for each station that is not up to date."""
    stations, readings = (
        load(spark, data_dir, name) for name in ("stations", "readings")
    )
    return backfill_ranges(stations, readings, run_time.date())


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the incoming text readings to the typed raw schema."""
    return conform_lines(load(spark, data_dir, "incoming_readings"))


def load_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV backups into one typed table, deduplicated by station and timestamp."""
    return _report_and_drop_rejects(
        backups.load_backups(load(spark, data_dir, "backup_files")), "backup_files"
    )


def load_features_with_fallback(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = datetime(2024, 1, 1),
    end: datetime | None = datetime(2024, 4, 10),
) -> DataFrame:
    """Load training rows from the feature store, falling back to CSV backups per station."""
    backup_files = load(spark, data_dir, "backup_files")
    return load_with_fallback(
        table_path(data_dir, "feature_store"), backup_files, start, end
    )


def check_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each backup file's dimensions, missing and unexpected columns, and validity."""
    return backups.check_backups(load(spark, data_dir, "backup_files"))
