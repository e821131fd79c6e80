"""Data-quality profiles. All use aggregations that Spark partially computes before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from hazecast.functions.sql import (
    MICROS_PER_HOUR,
    double,
    to_epoch_micros,
    finite_or_null,
    is_finite,
    text,
)
from hazecast.schema import MEASURES, READING_KEY, STATION, TS, get_existing_columns

ROWS_PER_FULL_DAY = 24

# A station within this many rows of a complete hourly series is rated GOOD.
COMPLETENESS_TOLERANCE = 50

HIGH_MISSING_PERCENT = 50
LOW_STDDEV_THRESHOLD = 0.01

# Distinct counts are exact up to 2 ** 14 values, with about 0.8% error above that.
SKETCH_BITS = 14


def aggregate(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute SQL aggregates."""
    return df.groupBy(*keys).agg(*map(F.expr, aggregates))


def profile_station_quality(features_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Profile each station's features: time span, completeness, duplicates and sparse columns.

    Also compares the feature row count with the raw reading count.
    """
    numeric_columns = get_existing_columns(features_df, (*MEASURES, "aqi"))
    timestamp_counts_df = aggregate(
        features_df,
        READING_KEY,
        "count(*) AS copies",
        *(f"count({finite_or_null(name)}) AS {name}" for name in numeric_columns),
    )
    sparse_count_sql = " + ".join(
        f"CAST(2 * sum({name}) < sum(copies) AS INT)" for name in numeric_columns
    )
    feature_stats_df = aggregate(
        timestamp_counts_df,
        [STATION],
        "sum(copies) AS feature_rows",
        f"min({TS}) AS first_ts",
        f"max({TS}) AS last_ts",
        f"count(DISTINCT CAST({TS} AS DATE)) AS n_dates",
        f"count({TS}) AS n_timestamps",
        "sum(copies - 1) AS duplicate_rows",
        f"{sparse_count_sql or 0} AS sparse_columns",
    )
    raw_stats_df = aggregate(
        raw_df,
        [STATION],
        "count(*) AS raw_rows",
        f"count(DISTINCT CAST({TS} AS DATE)) AS raw_dates",
    )
    elapsed_micros = f"{to_epoch_micros('last_ts')} - {to_epoch_micros('first_ts')}"
    row_diff = f"feature_rows - {ROWS_PER_FULL_DAY} * n_dates"
    joined_df = feature_stats_df.join(raw_stats_df, STATION, "full").fillna(0)
    return joined_df.selectExpr(
        STATION,
        "feature_rows",
        "first_ts",
        "last_ts",
        f"({elapsed_micros}) DIV {24 * MICROS_PER_HOUR} AS days_span",
        "n_dates",
        "n_timestamps",
        "duplicate_rows",
        f"{ROWS_PER_FULL_DAY} * n_dates AS expected_rows",
        f"{row_diff} AS difference",
        "coalesce(try_divide(feature_rows, n_dates), 0D) AS rows_per_day",
        f"CASE WHEN feature_rows = 0 THEN NULL WHEN {row_diff} > {COMPLETENESS_TOLERANCE} THEN 'HIGHER' "
        f"WHEN {row_diff} < -{COMPLETENESS_TOLERANCE} THEN 'LOWER' ELSE 'GOOD' END AS verdict",
        "sparse_columns",
        "raw_rows",
        "raw_dates",
        "CASE WHEN feature_rows > raw_rows THEN 'MORE' WHEN feature_rows < raw_rows THEN 'FEWER' "
        "ELSE 'MATCH' END AS comparison",
    )


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count missing values per station and column, treating NaN and infinities as missing."""
    dtypes = dict(df.dtypes)
    entries = ", ".join(
        f"struct({text(name)} AS column_name, count(*) AS n_rows, "
        f"count(*) - count({finite_or_null(name) if dtypes[name] == 'double' else name}) AS n_missing)"
        for name in columns
    )
    # Round in hundredths of a percent so that ties are represented exactly, as x.5.
    missing_pct = "rint(n_missing * 10000 / n_rows) / 100"
    return (
        aggregate(df, [STATION], f"array({entries}) AS entries")
        .selectExpr(STATION, "inline(entries)")
        .selectExpr(
            "*",
            f"{missing_pct} AS missing_pct",
            f"{missing_pct} > {HIGH_MISSING_PERCENT} AS is_high",
        )
    )


def find_duplicate_groups(store_df: DataFrame, list_ids: bool = True) -> DataFrame:
    """Find duplicate (station, timestamp) keys. A station's null timestamps form one group.

    ``doc_ids`` grows with the group size. Set ``list_ids=False`` to get fixed-size rows.
    """
    return aggregate(
        store_df,
        READING_KEY,
        "min(doc_id) AS first_doc_id",
        "count(*) AS n_rows",
        *(["sort_array(collect_list(doc_id)) AS doc_ids"] if list_ids else []),
        "max(inserted_at) AS last_inserted_at",
    ).where("n_rows > 1")


def find_frequent_values(df: DataFrame, column: str, top_n: int) -> DataFrame:
    """Return a column's ``top_n`` most frequent finite values; smaller values rank first on ties."""
    counts_df = aggregate(df.where(is_finite(column)), [column], "count(*) AS n_rows")
    return (
        counts_df.orderBy(desc("n_rows"), column)
        .limit(top_n)
        .selectExpr(
            f"sort_array(collect_list(struct(-n_rows, {column}, n_rows))) AS leaders"
        )
        .selectExpr("posexplode(leaders)")
        .selectExpr("pos + 1 AS value_rank", f"col.{column}", "col.n_rows")
    )


def approximate_profile(readings_df: DataFrame) -> DataFrame:
    """Profile each station: exact row count and span, approximate distinct timestamps and dates."""

    def approx_distinct_sql(expr: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg({expr}, {SKETCH_BITS}))"

    return aggregate(
        readings_df,
        [STATION],
        "count(*) AS n_rows",
        f"min({TS}) AS first_ts",
        f"max({TS}) AS last_ts",
        f"{approx_distinct_sql(to_epoch_micros(TS))} AS approx_timestamps",
        f"{approx_distinct_sql(f'unix_date(CAST({TS} AS DATE))')} AS approx_dates",
    ).selectExpr("*", "greatest(n_rows - approx_timestamps, 0) AS approx_surplus_rows")


def compute_variation(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute a column's dispersion per key; ``status`` says if it varies enough to train on."""
    return aggregate(
        df.selectExpr(*keys, f"{finite_or_null(column)} AS value"),
        keys,
        "count(*) AS n_rows",
        "count(DISTINCT value) AS n_distinct",
        "avg(value) AS mean_value",
        "stddev_samp(value) AS std_value",
        "min(value) AS min_value",
        "max(value) AS max_value",
    ).selectExpr(
        "*",
        "CASE WHEN n_distinct = 0 THEN 'empty' WHEN n_distinct = 1 THEN 'constant' "
        f"WHEN std_value < {double(LOW_STDDEV_THRESHOLD)} THEN 'low_variance' ELSE 'ok' END AS status",
    )
