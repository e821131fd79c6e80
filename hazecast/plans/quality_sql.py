"""DuckDB reference SQL for the data quality checks."""

from hazecast.plans.shared_sql import STORE, STORED_MEASURES, expand_template
from hazecast.plans.training_sql import UNPIVOTED_EXAMPLES, INPUT_NAMES, LABELS

_NUMERIC_COLUMNS = (*STORED_MEASURES, "aqi")
_COUNT_COLUMNS = (
    "feature_rows",
    "n_dates",
    "n_timestamps",
    "duplicate_rows",
    "sparse_columns",
    "raw_rows",
    "raw_dates",
)

DATA_QUALITY_REPORT = f"""
    WITH stored AS (
        SELECT station_id, count(*) AS feature_rows, min(ts) AS first_ts, max(ts) AS last_ts,
               count(DISTINCT ts::DATE) AS n_dates, count(DISTINCT ts) AS n_timestamps,
               count(*) - count(DISTINCT ts) - bool_or(ts IS NULL)::INT AS duplicate_rows,
               {expand_template("(2 * count(#) < count(*))::INT", _NUMERIC_COLUMNS, " + ")} AS sparse_columns
        FROM ({STORE}) GROUP BY ALL),
    arrived AS (
        SELECT station_id, count(*) AS raw_rows, count(DISTINCT ts::DATE) AS raw_dates
        FROM readings GROUP BY ALL),
    counted AS (
        SELECT * REPLACE ({expand_template("coalesce(#, 0) AS #", _COUNT_COLUMNS)})
        FROM stored FULL JOIN arrived USING (station_id))
    SELECT station_id, feature_rows, first_ts, last_ts,
           (epoch_us(last_ts) - epoch_us(first_ts)) // 86400000000 AS days_span,
           n_dates, n_timestamps, duplicate_rows, 24 * n_dates AS expected_rows,
           feature_rows - expected_rows AS difference,
           IF(n_dates = 0, 0, feature_rows / n_dates) AS rows_per_day,
           CASE WHEN difference > 50 THEN 'HIGHER' WHEN difference < -50 THEN 'LOWER'
                WHEN feature_rows > 0 THEN 'GOOD' END AS verdict,
           sparse_columns, raw_rows, raw_dates,
           ['FEWER', 'MATCH', 'MORE'][2 + sign(feature_rows - raw_rows)] AS comparison
    FROM counted"""

OVERFITTING_CHECK = f"""
    SELECT station_id, subset, count(*) AS n_rows, count(DISTINCT aqi) AS n_distinct,
           avg(aqi) AS mean_value, stddev_samp(aqi) AS std_value,
           min(aqi) AS min_value, max(aqi) AS max_value,
           CASE WHEN n_distinct = 0 THEN 'empty' WHEN n_distinct = 1 THEN 'constant'
                WHEN std_value < 0.01 THEN 'low_variance' ELSE 'ok' END AS status
    FROM (SELECT station_id, 'stored' AS subset, aqi FROM ({STORE})
          UNION ALL SELECT station_id, split, target_aqi FROM ({LABELS}))
    GROUP BY station_id, subset"""

_NULL_COUNT_TEMPLATE = """
    SELECT station_id, '#' AS column_name, count(*) AS n_rows, count(*) - count(#) AS n_missing
    FROM stored GROUP BY station_id"""

MISSING_VALUE_PROFILE = f"""
    WITH stored AS ({STORE})
    SELECT *, round_even(10000 * n_missing / n_rows, 0) / 100 AS missing_pct,
           missing_pct > 50 AS is_high
    FROM ({expand_template(_NULL_COUNT_TEMPLATE, ("ts", "source", "city", *_NUMERIC_COLUMNS), " UNION ALL ")})"""

DUPLICATE_GROUPS = """
    SELECT min(doc_id) AS first_doc_id, station_id, ts, count(*) AS n_rows,
           list(doc_id ORDER BY doc_id) AS doc_ids, max(inserted_at) AS last_inserted_at
    FROM feature_store GROUP BY station_id, ts HAVING count(*) > 1"""

TOP_AQI_VALUES = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, aqi)::INT AS value_rank, aqi,
           count(*) AS n_rows
    FROM feature_store WHERE isfinite(aqi) GROUP BY aqi QUALIFY value_rank <= 10"""

LEAKAGE_AUDIT = f"""
    SELECT feature, count(value) AS n_rows,
           CASE WHEN min(value) < max(value)
                 AND count(DISTINCT target_aqi) FILTER (value IS NOT NULL) > 1
                THEN pow(corr(value, target_aqi), 2) END AS r2,
           avg((abs(value - target_aqi) <= 1e-9)::INT) AS equal_share,
           contains(feature, 'lag_24') AS name_flag
    FROM (SELECT unnest({INPUT_NAMES}) AS feature) LEFT JOIN ({UNPIVOTED_EXAMPLES}) USING (feature)
    GROUP BY feature"""
