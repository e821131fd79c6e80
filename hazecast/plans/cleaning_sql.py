"""DuckDB reference SQL for the cleaning queries."""

from hazecast.operators.cleaning import VALID_RANGES
from hazecast.plans.shared_sql import (
    STATION_TIME_WINDOW,
    DISTINCT_READINGS,
    LATEST_READINGS,
    READINGS,
    expand_template,
)
from hazecast.schema import MEASURES

_MEASURE_COLUMNS = expand_template("#", MEASURES)


def range_filter_sql(source_sql: str) -> str:
    """Build a query that sets out-of-range values to null."""
    range_checks = ", ".join(
        f"CASE WHEN {name} BETWEEN {low} AND {high} THEN {name} END AS {name}"
        for name, (low, high) in VALID_RANGES.items()
    )
    return f"SELECT * REPLACE ({range_checks}) FROM ({source_sql})"


def forward_fill_sql(source_sql: str) -> str:
    """Build a query that forward-fills null measures."""
    fill_exprs = expand_template(
        f"last_value(# IGNORE NULLS) OVER ({STATION_TIME_WINDOW}) AS #", MEASURES
    )
    return f"SELECT * REPLACE ({fill_exprs}) FROM ({source_sql})"


def interpolate_sql(source_sql: str) -> str:
    """Build a query that fills null measures by linear interpolation on row position."""
    prev_val, next_val = (
        "last_value(# IGNORE NULLS) OVER back",
        "first_value(# IGNORE NULLS) OVER ahead",
    )
    prev_pos, next_pos = (
        expr.replace("#", "CASE WHEN # IS NOT NULL THEN p END")
        for expr in (prev_val, next_val)
    )
    fill_template = f"coalesce(#, {prev_val} + ({next_val} - {prev_val}) * (p - {prev_pos}) / ({next_pos} - {prev_pos}), {prev_val}) AS #"
    return f"""
        SELECT * EXCLUDE (p) REPLACE ({expand_template(fill_template, MEASURES)})
        FROM (SELECT *, row_number() OVER ({STATION_TIME_WINDOW}) AS p FROM ({source_sql}))
        WINDOW back AS ({STATION_TIME_WINDOW}),
               ahead AS ({STATION_TIME_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""


def _quantile(probability: float) -> str:
    return f"quantile_cont(#, {probability}) OVER (PARTITION BY station_id)"


def _winsorize_sql(source_sql: str) -> str:
    clip_template = f"least(greatest(#, {_quantile(0.005)}), {_quantile(0.995)})"
    clip_exprs = expand_template(
        f"CASE WHEN # IS NOT NULL THEN {clip_template} END AS #", MEASURES
    )
    return f"SELECT * REPLACE ({clip_exprs}) FROM ({source_sql})"


def cleaned(deduped_sql: str, all_rows_sql: str) -> str:
    """Build a query that fully cleans ``deduped_sql``, measuring sparsity on ``all_rows_sql``."""
    mask_exprs = expand_template("CASE WHEN keeps_# THEN # END AS #", MEASURES)
    keep_flags = expand_template("2 * count(#) >= count(*) AS keeps_#", MEASURES)
    masked_sql = f"""
        SELECT r.* REPLACE ({mask_exprs})
        FROM ({deduped_sql}) r, (SELECT {keep_flags} FROM ({all_rows_sql}))"""
    return _winsorize_sql(interpolate_sql(range_filter_sql(masked_sql)))


def _fill_nulls_sql(fill_value: str) -> str:
    fill_exprs = expand_template(f"coalesce(#, {fill_value}) AS #", MEASURES)
    return f"SELECT station_id, ts, {fill_exprs} FROM ({LATEST_READINGS})"


CLEAN_READINGS = f"""
    SELECT station_id, ts, source, {_MEASURE_COLUMNS} FROM ({cleaned(LATEST_READINGS, READINGS)})"""

_MISSING_COUNT_TEMPLATE = "SELECT '#' AS column_name, count(*) AS n_rows, count(*) - count(#) AS n_missing FROM r"

DROP_SPARSE_COLUMNS = f"""
    WITH r AS ({READINGS})
    SELECT *, n_missing / nullif(n_rows, 0) AS missing_share, 2 * n_missing > n_rows AS is_dropped
    FROM ({expand_template(_MISSING_COUNT_TEMPLATE, MEASURES, " UNION ALL ")})"""

DEDUPE_KEEP_LAST = f"SELECT station_id, ts, ingest_seq, source, {_MEASURE_COLUMNS} FROM ({LATEST_READINGS})"

_NON_NULL_COUNT = expand_template("(# IS NOT NULL)::INT", MEASURES, " + ")

NULL_OUT_OF_RANGE = f"""
    SELECT ingest_seq, station_id, ts, {_MEASURE_COLUMNS}, known_before - ({_NON_NULL_COUNT}) AS n_invalid
    FROM ({range_filter_sql(f"SELECT *, {_NON_NULL_COUNT} AS known_before FROM ({DISTINCT_READINGS})")})"""

FILL_FORWARD = f"SELECT station_id, ts, {_MEASURE_COLUMNS} FROM ({forward_fill_sql(LATEST_READINGS)})"
FILL_BACKWARD = _fill_nulls_sql(
    f"last_value(# IGNORE NULLS) OVER ({STATION_TIME_WINDOW} DESC)"
)
FILL_INTERPOLATE = f"SELECT station_id, ts, {_MEASURE_COLUMNS} FROM ({interpolate_sql(LATEST_READINGS)})"
FILL_MEAN = _fill_nulls_sql("avg(#) OVER (PARTITION BY station_id)")
FILL_MEDIAN = _fill_nulls_sql(_quantile(0.5))

DROP_INCOMPLETE_ROWS = f"""
    SELECT station_id, ts, ingest_seq, {_MEASURE_COLUMNS} FROM ({LATEST_READINGS})
    WHERE {expand_template("# IS NOT NULL", MEASURES, " AND ")}"""

_IQR_MARGIN = f"1.5 * ({_quantile(0.75)} - {_quantile(0.25)})"
_OUTLIER_DISTANCE = f"greatest({_quantile(0.25)} - {_IQR_MARGIN} - #, # - {_quantile(0.75)} - {_IQR_MARGIN})"

FLAG_OUTLIERS_IQR = f"""
    SELECT station_id, ts, {expand_template(f"coalesce({_OUTLIER_DISTANCE} > 1e-9, false)::INT AS #_outlier", MEASURES)}
    FROM ({LATEST_READINGS})"""

WINSORIZE = f"SELECT station_id, ts, {_MEASURE_COLUMNS} FROM ({_winsorize_sql(LATEST_READINGS)})"
