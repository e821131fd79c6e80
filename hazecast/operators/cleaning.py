"""Clean raw readings into series with one row per station and timestamp and validated values."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hazecast.functions.sql import (
    NULL_DOUBLE,
    column_list,
    double,
    finite_or_null,
    is_finite,
    text,
    with_columns,
)
from hazecast.operators.dedupe import keep_last
from hazecast.operators.gaps import GAP_STRATEGIES
from hazecast.operators.hot_keys import KeyStats, key_stats_from_counts, fits_broadcast
from hazecast.operators.outliers import CAP_QUANTILES, winsorize
from hazecast.operators.series import Series
from hazecast.schema import MEASURES, READING_KEY, STATION, TS, get_existing_columns

log = logging.getLogger(__name__)

# Inclusive measurement range of each sensor. Wind direction is not range-checked.
VALID_RANGES = {
    "pm25": (0, 500),
    "pm10": (0, 600),
    "o3": (0, 500),
    "no2": (0, 2000),
    "co": (0, 50),
    "so2": (0, 1000),
    "temperature": (-50, 60),
    "humidity": (0, 100),
    "pressure": (800, 1100),
    "wind_speed": (0, 100),
}

SPARSITY_THRESHOLD = 0.5

# Tie-breakers for rows with the same station and timestamp, in raw history and in the store.
ARRIVAL_ORDER = ("ingest_seq",)
INSERTION_ORDER = ("inserted_at", "doc_id")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null. Spark orders NaN highest, so it would read as hazardous."""
    return with_columns(
        df,
        {
            name: finite_or_null(name)
            for name in get_existing_columns(df, (*MEASURES, "aqi"))
        },
    )


def deduplicate_by_timestamp(
    df: DataFrame, order_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the last row by ``order_cols`` per station and timestamp, dropping null timestamps."""
    return nullify_non_finite(
        keep_last(df.where(f"{TS} IS NOT NULL"), READING_KEY, order_cols)
    )


def build_station_series(
    df: DataFrame,
    columns: Sequence[str],
    key: str = STATION,
    census: KeyStats | None = None,
) -> Series:
    """Build each station's series of ``columns``, keeping the latest row per timestamp.

    Accepts raw readings or stored features. A table with no arrival or insertion order columns
    is assumed to be deduplicated already.
    """
    order_cols = get_existing_columns(df, INSERTION_ORDER + ARRIVAL_ORDER)
    required_cols = (
        column_list([name]) for name in dict.fromkeys([key, TS, *columns, *order_cols])
    )
    timestamped_df = df.where(f"{TS} IS NOT NULL").select(*required_cols)
    series = Series.of(
        nullify_non_finite(timestamped_df),
        [key],
        keep_last_by=order_cols,
        census=census,
    )
    return series.drop(*(name for name in order_cols if name not in columns))


def _in_range_sql(name: str) -> str:
    low, high = VALID_RANGES[name]
    return f"({name} >= {double(low)} AND {name} <= {double(high)})"


def _is_invalid_sql(name: str) -> str:
    return f"{is_finite(name)} AND NOT {_in_range_sql(name)}"


def range_checks_sql(columns: Sequence[str]) -> dict[str, str]:
    """Return a SQL expression per measure in ``columns`` that sets invalid values to null."""
    return {
        name: (
            f"IF({_in_range_sql(name)}, {name}, NULL)"
            if name in VALID_RANGES
            else finite_or_null(name)
        )
        for name in MEASURES
        if name in columns
    }


def nullify_out_of_range(df: DataFrame) -> DataFrame:
    """Set out-of-range values to null, keeping their rows, and count them in ``n_invalid``."""
    flags = [
        f"CAST({_is_invalid_sql(name)} AS INT)"
        for name in get_existing_columns(df, VALID_RANGES)
    ]
    return with_columns(
        df, {"n_invalid": " + ".join(flags) or "0", **range_checks_sql(df.columns)}
    )


def count_out_of_range(df: DataFrame) -> dict[str, int]:
    """Count the finite, out-of-range values of each measure."""
    count_exprs = [
        f"count_if({_is_invalid_sql(name)}) AS {name}"
        for name in get_existing_columns(df, VALID_RANGES)
    ]
    return df.selectExpr(*count_exprs).first().asDict() if count_exprs else {}


def sparseness(df: DataFrame, threshold: float = SPARSITY_THRESHOLD) -> DataFrame:
    """Return one row per measure with its missing fraction and whether it exceeds ``threshold``."""
    struct_exprs = ", ".join(
        f"struct({text(name)} AS column_name, count(*) AS n_rows, "
        f"count(*) - count({finite_or_null(name)}) AS n_missing)"
        for name in get_existing_columns(df, MEASURES)
    )
    missing_fraction = "try_divide(n_missing, n_rows)"
    return (
        df.selectExpr(f"array({struct_exprs}) AS measures")
        .selectExpr("inline(measures)")
        .selectExpr(
            "*",
            f"{missing_fraction} AS missing_share",
            f"coalesce({missing_fraction} > {double(threshold)}, false) AS is_dropped",
        )
    )


def drop_sparse_measures(
    df: DataFrame, sparsity_df: DataFrame | None = None
) -> DataFrame:
    """Drop mostly missing measure columns, reusing a precomputed ``sparseness`` result if given."""
    sparsity_df = sparseness(df) if sparsity_df is None else sparsity_df
    return df.drop(
        *(row.column_name for row in sparsity_df.collect() if row.is_dropped)
    )


@dataclass(frozen=True)
class CleaningSteps:
    """The five cleaning steps in execution order. ``False`` or ``None`` disables a step."""

    drop_sparse: bool = True
    dedupe: bool = True
    check_ranges: bool = True
    fill_gaps: str | None = "interpolate"
    cap_extremes: tuple[float, float] | None = CAP_QUANTILES


@dataclass(frozen=True)
class CleaningReport:
    """Row and column counts before and after cleaning."""

    rows_before: int
    rows_after: int
    columns_before: int
    columns_after: int
    dropped: tuple[str, ...]


@dataclass(frozen=True)
class CleaningResult:
    """Cleaned series. Measures in ``dropped`` remain as null columns, so schemas stay stable."""

    series: Series
    dropped: tuple[str, ...]
    rows_before: int

    def report(self, rows_after: int) -> CleaningReport:
        """Log and return a cleaning report, given the output row count."""
        num_columns = len(self.series.columns)
        counts = (
            self.rows_before,
            rows_after,
            num_columns,
            num_columns - len(self.dropped),
        )
        report = CleaningReport(*counts, self.dropped)
        log.info("%s", report)
        return report


def _collect_reading_stats(readings: DataFrame, stations: DataFrame | None) -> KeyStats:
    """Collect key stats for the selected stations and overall row and value counts in one pass."""
    value_counts = (
        expr(f"count({finite_or_null(name)}) AS {name}")
        for name in get_existing_columns(readings, MEASURES)
    )
    counts_df = readings.groupBy(STATION).agg(expr("count(*) AS rows"), *value_counts)
    if stations is None:
        return key_stats_from_counts(
            counts_df.selectExpr("*", "rows AS count"), [STATION]
        )
    flagged_df = counts_df.join(
        stations.selectExpr("*", "1 AS stations"), STATION, "full"
    )
    return key_stats_from_counts(
        with_columns(flagged_df, {"count": "coalesce(stations * rows, 0)"}), [STATION]
    )


def clean(
    readings: DataFrame,
    steps: CleaningSteps = CleaningSteps(),
    stations: DataFrame | None = None,
) -> CleaningResult:
    """Drop sparse measures, deduplicate, check ranges, fill gaps and cap outliers in raw readings.

    If ``stations`` is given, only those series are cleaned; sparsity is still based on all rows.
    """
    stations = None if stations is None else stations.select(STATION).distinct()
    key_stats = _collect_reading_stats(readings, stations)
    row_count = key_stats.totals["rows"]
    dropped = tuple(
        name
        for name in get_existing_columns(readings, MEASURES)
        if steps.drop_sparse
        and row_count - key_stats.totals[name] > SPARSITY_THRESHOLD * row_count
    )
    df = readings.drop(*dropped)
    if stations is not None:
        # Spark cannot estimate the station count and would shuffle all readings without a hint.
        can_broadcast = fits_broadcast(stations, key_stats.totals["stations"])
        df = df.join(
            broadcast(stations) if can_broadcast else stations, STATION, "left_semi"
        )
    measures = get_existing_columns(df, MEASURES)
    if steps.dedupe:
        series = build_station_series(df, df.columns, census=key_stats)
    else:
        order_cols = (TS, *get_existing_columns(df, ARRIVAL_ORDER))
        series = Series.of(nullify_non_finite(df), order=order_cols, census=key_stats)
    if steps.check_ranges:
        series = series.with_columns(range_checks_sql(measures))
    if steps.fill_gaps:
        series = GAP_STRATEGIES[steps.fill_gaps](series, measures)
    if steps.cap_extremes:
        series = winsorize(series, measures, steps.cap_extremes)
    return CleaningResult(
        series.with_columns(dict.fromkeys(dropped, NULL_DOUBLE)), dropped, row_count
    )
