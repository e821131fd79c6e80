"""Health checks for the stored tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazecast.models.evaluation import LEAKAGE_NAME_MARKER, compute_label_variation
from hazecast.operators.features import NUMERIC_FEATURES, TARGETS
from hazecast.operators.indexing import INDEX_COLUMNS
from hazecast.operators.profiles import profile_station_quality
from hazecast.schema import RAW_COLUMNS, READING_KEY, STATION, TS
from hazecast.session import create_local_df
from hazecast.sources.table import read_rows

log = logging.getLogger(__name__)

STORE_COLUMNS = (*RAW_COLUMNS, "aqi", "city", "doc_id", "inserted_at", "metadata")

# Only some jobs add these columns, so neither their presence nor their absence is schema drift.
OPTIONAL_STORE_COLUMNS = frozenset(
    (
        *INDEX_COLUMNS,
        *NUMERIC_FEATURES,
        *TARGETS,
        "aqi_category",
        "run_date",
        "backfill_date",
    )
    + ("ingest_seq", "line_seq", "batch_seq")
)


@dataclass(frozen=True)
class SchemaCheck:
    """Whether a table exists, and how its columns differ from the expected schema."""

    path: str
    found: bool
    n_columns: int = 0
    missing_columns: tuple[str, ...] = ()
    extra_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class QualityReport:
    """Per-station quality metrics, plus schema checks for the feature store and raw history."""

    stations: DataFrame
    store: SchemaCheck
    raw_history: SchemaCheck


def _read_and_check_schema(
    spark: SparkSession, path: str, expected_columns: Sequence[str]
) -> tuple[DataFrame, SchemaCheck]:
    """Read a table and check its schema; treat it as empty if it or a key column is missing."""
    empty_df = create_local_df(spark, [], f"{STATION} bigint, {TS} timestamp_ntz")
    try:
        df = read_rows(spark, path)
    except FileNotFoundError:
        log.warning("there is no table at %s", path)
        return empty_df, SchemaCheck(path, found=False)
    missing = tuple(name for name in expected_columns if name not in df.columns)
    extra = tuple(
        name
        for name in df.columns
        if name not in OPTIONAL_STORE_COLUMNS.union(expected_columns)
    )
    check = SchemaCheck(path, True, len(df.columns), missing, extra)
    log.log(logging.WARNING if missing or extra else logging.INFO, "%s", check)
    return (empty_df if set(missing) & set(READING_KEY) else df), check


def check_quality(spark: SparkSession, store_path: str, raw_path: str) -> QualityReport:
    """Check the store for gaps, duplicates and schema drift, and reconcile it with raw history."""
    features_df, store_check = _read_and_check_schema(spark, store_path, STORE_COLUMNS)
    raw_df, raw_check = _read_and_check_schema(spark, raw_path, RAW_COLUMNS)
    return QualityReport(
        profile_station_quality(features_df, raw_df), store_check, raw_check
    )


def check_overfitting(spark: SparkSession, store_path: str) -> DataFrame:
    """Report whether each station's labels vary enough, and warn about possible label leakage."""
    suspect_features = [
        name for name in NUMERIC_FEATURES if LEAKAGE_NAME_MARKER in name
    ]
    log.warning(
        "these inputs lie exactly one forecast horizon back and would equal a label that was "
        "shifted the wrong way; the leakage audit measures it: %s",
        ", ".join(suspect_features),
    )
    return compute_label_variation(read_rows(spark, store_path))
