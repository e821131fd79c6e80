"""DuckDB SQL equivalents of the training data preparation queries."""

from hazecast.plans.features_sql import (
    FEATURE_VALUES,
    NUMERIC_FEATURES,
    STORED_FEATURES,
    packed,
)
from hazecast.plans.shared_sql import (
    STATION_TIME_WINDOW,
    LATEST_STORED,
    STORED_MEASURES,
    expand_template,
)

_INPUT_COLUMNS = (*STORED_MEASURES, *NUMERIC_FEATURES)

INPUT_NAMES = "[" + expand_template("'#'", _INPUT_COLUMNS) + "]"
INPUT_VALUES = packed(_INPUT_COLUMNS)


def _labelled(source_sql: str) -> str:
    return f"""
        SELECT *, lead(aqi, 24) OVER ({STATION_TIME_WINDOW}) AS target_aqi FROM ({source_sql})
        QUALIFY target_aqi IS NOT NULL"""


def _label_and_split(source_sql: str) -> str:
    return f"""
        SELECT *,
               IF(5 * row_number() OVER ({STATION_TIME_WINDOW}) <= 4 * count(*) OVER (PARTITION BY station_id),
                  'train', 'test') AS split
        FROM ({_labelled(source_sql)})"""


def r2(split: str) -> str:
    """Build a SQL expression for the R-squared of ``prediction`` on the given split."""
    split_filter = f"FILTER (split = '{split}')"
    return f"""
        CASE WHEN count(DISTINCT target_aqi) {split_filter} > 1
             THEN 1 - avg(pow(target_aqi - prediction, 2)) {split_filter} / var_pop(target_aqi) {split_filter}
        END"""


TEST_METRICS = f"""
    sqrt(avg(pow(target_aqi - prediction, 2)) FILTER (split = 'test')) AS rmse,
    avg(abs(target_aqi - prediction)) FILTER (split = 'test') AS mae,
    {r2("test")} AS r2,
    100 * avg(abs((target_aqi - prediction) / (target_aqi + 1e-8))) FILTER (split = 'test')
        AS mape"""

LABELS = _label_and_split(LATEST_STORED)
EXAMPLES = _label_and_split(STORED_FEATURES)

UNPIVOTED_EXAMPLES = f"""
    SELECT station_id, ts, split, target_aqi,
           unnest({INPUT_NAMES}) AS feature, unnest({INPUT_VALUES}) AS value
    FROM ({EXAMPLES})"""

TRAINING_SET = f"""
    SELECT station_id, ts, split, target_aqi, aqi, {expand_template("#", STORED_MEASURES)}, {FEATURE_VALUES}
    FROM ({EXAMPLES})"""

POOLED_TIME_SPLIT = f"""
    SELECT station_id, ts, target_aqi, row_number() OVER (ORDER BY ts, station_id) AS row_position,
           IF(5 * row_position <= 4 * count(*) OVER (), 'train', 'test') AS split
    FROM ({_labelled(LATEST_STORED)})"""

_IMPUTED_VALUES = f"""
    WITH cells AS MATERIALIZED ({UNPIVOTED_EXAMPLES})
    SELECT cells.* REPLACE (IF(middle IS NULL, NULL, coalesce(value, middle)) AS value)
    FROM cells LEFT JOIN (
        SELECT feature, median(value) AS middle FROM cells WHERE split = 'train' GROUP BY ALL
    ) USING (feature)"""

IMPUTE_AND_STANDARDIZE = f"""
    WITH filled AS MATERIALIZED ({_IMPUTED_VALUES}),
    learned AS (
        SELECT feature, avg(value) AS centre,
               IF(min(value) = max(value), 1, stddev_pop(value)) AS spread
        FROM filled WHERE split = 'train' GROUP BY ALL),
    scaled AS (SELECT *, (value - centre) / spread AS z FROM filled JOIN learned USING (feature))
    SELECT station_id, ts, split, {expand_template("max(z) FILTER (feature = '#') AS #", STORED_MEASURES)},
           list(z ORDER BY feature) FILTER (feature NOT IN ({expand_template("'#'", STORED_MEASURES)}))
               AS feature_values
    FROM scaled GROUP BY ALL"""

SELECT_K_BEST = f"""
    WITH related AS (
        SELECT feature, count(*) AS n,
               IF(min(value) < max(value) AND min(target_aqi) < max(target_aqi),
                  pow(corr(value, target_aqi), 2), 0) AS r2
        FROM ({_IMPUTED_VALUES}) WHERE split = 'train' AND value IS NOT NULL GROUP BY ALL),
    stepped AS (
        SELECT *, coalesce(lag(r2) OVER (ORDER BY r2 DESC) - r2 > 1e-12, false) AS is_weaker
        FROM related),
    tiered AS (SELECT *, sum(is_weaker::INT) OVER (ORDER BY r2 DESC) AS tier FROM stepped)
    SELECT feature, r2, IF(1 - r2 > 1e-12, r2 * (n - 2) / (1 - r2), NULL) AS f_score,
           row_number() OVER (ORDER BY tier, feature)::INT AS feature_rank,
           feature_rank <= 40 AS is_selected
    FROM tiered"""

REGRESSION_METRICS = f"""
    WITH examples AS ({LABELS}),
    forecasts AS (
        SELECT *, 'same_as_now' AS forecaster, aqi AS prediction FROM examples
        UNION ALL
        SELECT *, 'train_mean', (SELECT avg(target_aqi) FROM examples WHERE split = 'train')
        FROM examples)
    SELECT station_id, forecaster, count(*) AS n_rows, {TEST_METRICS}
    FROM forecasts WHERE split = 'test' AND prediction IS NOT NULL GROUP BY ALL"""
