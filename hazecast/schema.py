"""Column names and table schemas shared by every job."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

STATION = "station_id"
TS = "ts"
READING_KEY = (STATION, TS)

POLLUTANTS = ("pm25", "pm10", "no2", "o3", "co", "so2")
WEATHER = ("temperature", "humidity", "wind_speed", "wind_direction", "pressure")
MEASURES = POLLUTANTS + WEATHER

RAW_COLUMNS = (*READING_KEY, "source", *MEASURES)


def _ddl_fields(names: Iterable[str], sql_type: str) -> str:
    return ", ".join(f"{name} {sql_type}" for name in names)


READINGS_SCHEMA = (
    "ingest_seq bigint, station_id bigint, ts timestamp_ntz, source string, "
    + _ddl_fields(MEASURES, "double")
)
TEXT_READINGS_SCHEMA = f"line_seq bigint, station_id bigint, ts string, source string, {_ddl_fields(MEASURES, 'string')}"
FEATURE_BATCH_SCHEMA = (
    "batch_seq bigint, station_id bigint, ts timestamp_ntz, source string, "
    f"{_ddl_fields(MEASURES, 'double')}, aqi double, city string"
)
LIVE_PAYLOADS_SCHEMA = (
    "payload_id bigint, station_id bigint, endpoint string, fetched_at timestamp_ntz, "
    "payload string"
)
STORED_ROWS_SCHEMA = (
    "doc_id bigint, station_id bigint, ts timestamp_ntz, source string, "
    f"{_ddl_fields((name for name in MEASURES if name != 'co'), 'double')}, aqi double, city string, "
    "inserted_at timestamp_ntz, "
    "metadata struct<backfill boolean, batch_start date, batch_end date, num_records int>"
)
MODEL_SAVES_SCHEMA = (
    "save_id bigint, station_id bigint, model_name string, trained_at timestamp_ntz, "
    "model_version string, metrics struct<rmse double, mae double, r2 double, mape double, "
    "train_r2 double, overfitting_gap double>, feature_names array<string>, intercept double, "
    "weights array<double>, medians array<double>"
)
REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, city string, latitude double, "
    "longitude double, forecast_days int"
)


class UnusableDataError(ValueError):
    """Raised when a job's input lacks the required columns, rows, variance or model."""


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> tuple[str, ...]:
    """Return the ``names`` that are columns of ``df``, preserving their order."""
    columns = set(df.columns)
    return tuple(name for name in names if name in columns)


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise ``UnusableDataError`` unless ``df`` has every column in ``names``."""
    columns = set(df.columns)
    missing_columns = [name for name in names if name not in columns]
    if missing_columns:
        raise UnusableDataError(
            f"{description} lacks required columns: {', '.join(missing_columns)}"
        )


def require_rows(df: DataFrame, description: str) -> None:
    """Raise ``UnusableDataError`` if ``df`` is empty."""
    if df.isEmpty():
        raise UnusableDataError(f"{description} has no rows")
