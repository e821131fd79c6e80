"""DuckDB reference SQL for the model registry and forecast queries."""

from hazecast.plans.features_sql import (
    FEATURE_VALUES,
    STORED_FEATURES,
    calendar_sql,
    build_select_list,
    with_features,
)
from hazecast.plans.indexing_sql import category
from hazecast.plans.shared_sql import (
    LATEST_STORED,
    RUN_DATE,
    RUN_TIME,
    STORE,
    STORED_MEASURES,
    expand_template,
    deduplicate_by_reading_key,
)
from hazecast.plans.training_sql import (
    EXAMPLES,
    INPUT_NAMES,
    INPUT_VALUES,
    TEST_METRICS,
    r2,
)


def _current_models_sql(saves_sql: str) -> str:
    return f"""
        SELECT station_id, model_name, save_id, trained_at, model_version,
               metrics.rmse, metrics.mae, metrics.r2, metrics.mape,
               feature_names, intercept, weights, medians
        FROM ({saves_sql})
        QUALIFY row_number() OVER (PARTITION BY station_id, model_name ORDER BY save_id DESC) = 1"""


def _validate_models_sql(models_sql: str) -> str:
    return f"""
        SELECT *, rmse IS NULL OR (rmse > 0 AND NOT isnan(rmse)) AS is_valid,
               [list_position({INPUT_NAMES}, name) FOR name IN feature_names] AS slots,
               coalesce(isfinite(intercept) AND list_count(feature_names) = len(feature_names)
                        AND len(weights) = len(feature_names) AND len(medians) = len(feature_names)
                        AND len([x FOR x IN weights || medians IF isfinite(x)]) = 2 * len(weights),
                        false) AS is_sound
        FROM ({models_sql})"""


def _best_models_sql(registry_sql: str) -> str:
    return f"""
        SELECT *, IF(isfinite(rmse), 'rmse', 'latest') AS chosen_by FROM ({registry_sql}) WHERE is_valid
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY
            chosen_by DESC, IF(isfinite(rmse), rmse, -epoch_us(trained_at)), model_name) = 1"""


REGISTER_MODEL = _current_models_sql("FROM model_saves")

_REGISTRY = _validate_models_sql(REGISTER_MODEL)

LIST_MODELS = f"""
    SELECT station_id, model_name,
           row_number() OVER (PARTITION BY station_id ORDER BY trained_at DESC, model_name)::INT
               AS list_position,
           trained_at, rmse, mae, r2, mape, is_valid, is_valid AND list_position = 1 AS is_latest
    FROM (FROM ({_REGISTRY}) QUALIFY is_valid = max(is_valid) OVER (PARTITION BY station_id))"""

_SERVING = _best_models_sql(_REGISTRY)

BEST_MODEL = f"""
    SELECT station_id, model_name, save_id, trained_at, rmse, chosen_by FROM ({_SERVING})"""

_SAVES_AS_OF = "FROM model_saves s WHERE s.station_id = m.station_id AND s.trained_at <= m.served_from"

MODEL_SERVING_HISTORY = f"""
    WITH changes AS (
        SELECT m.*, model_name, save_id, IF(isfinite(rmse), rmse, NULL) AS rmse, chosen_by
        FROM (SELECT DISTINCT station_id, trained_at AS served_from FROM model_saves) m
        LEFT JOIN LATERAL ({_best_models_sql(_validate_models_sql(_current_models_sql(_SAVES_AS_OF)))}) ON true
        QUALIFY save_id IS DISTINCT FROM
            lag(save_id) OVER (PARTITION BY m.station_id ORDER BY served_from))
    SELECT station_id, served_from,
           lead(served_from) OVER (PARTITION BY station_id ORDER BY served_from) AS served_until,
           model_name, save_id, rmse, chosen_by
    FROM changes"""


def _score_rows(source_sql: str, models_sql: str) -> str:
    feature_value = "IF(slots[i] IS NULL, 0, coalesce(inputs[slots[i]], medians[i]))"
    weighted_terms = (
        f"[weights[i] * {feature_value} FOR i IN generate_series(1, len(slots))]"
    )
    return f"""
        SELECT *, IF(is_sound, intercept + coalesce(list_sum({weighted_terms}), 0), NULL) AS prediction
        FROM (SELECT *, {INPUT_VALUES} AS inputs FROM ({source_sql}))
        JOIN (SELECT station_id, model_name, save_id, rmse AS model_rmse, is_sound, slots,
                     intercept, weights, medians FROM ({models_sql})) USING (station_id)"""


def _set_time_features_to_noon(source_sql: str) -> str:
    noon_features = calendar_sql("(forecast_date + INTERVAL 12 HOURS)")
    return f"SELECT * REPLACE ({build_select_list(noon_features)}) FROM ({source_sql})"


def _latest_per_station(source_sql: str) -> str:
    return f"FROM ({source_sql}) QUALIFY ts = max(ts) OVER (PARTITION BY station_id)"


SCORE_WITH_MODEL = f"""
    SELECT station_id, ts, save_id, prediction FROM ({_score_rows(STORED_FEATURES, _REGISTRY)})
    WHERE model_name = 'ridge_regression'"""

EVALUATE_REGISTERED_MODELS = f"""
    SELECT *, train_r2 - r2 AS overfitting_gap, coalesce(train_r2 - r2 > 0.2, false) AS is_overfit
    FROM (SELECT station_id, model_name, count(*) FILTER (split = 'train') AS train_rows,
                 count(*) FILTER (split = 'test') AS test_rows, {TEST_METRICS},
                 {r2("train")} AS train_r2
          FROM ({_score_rows(EXAMPLES, _REGISTRY)}) WHERE is_sound GROUP BY ALL)"""

_FORECAST_INPUTS = _set_time_features_to_noon(
    f"""
    SELECT *, {RUN_DATE} + day AS forecast_date
    FROM (SELECT *, unnest([1, 2, 3]) AS day FROM ({_latest_per_station(STORED_FEATURES)}))"""
)

FORECAST_FRAME = f"""
    SELECT station_id, day, forecast_date, ts AS current_ts, aqi AS current_aqi,
           {expand_template("#", STORED_MEASURES)}, {FEATURE_VALUES}
    FROM ({_FORECAST_INPUTS})"""

_FORECAST_COLUMNS = f"""
    day, forecast_date, IF(prediction < 0, 0, prediction) AS predicted_aqi,
    {category("prediction")} AS category, aqi AS current_aqi, model_name, model_rmse"""

FORECAST_JOB = f"""
    SELECT station_id, {_FORECAST_COLUMNS}, {RUN_TIME} AS generated_at FROM ({_score_rows(_FORECAST_INPUTS, _SERVING)})"""

THRESHOLD_ALERTS = f"""
    SELECT *, alert_date || ': Unhealthy AQI (' || round_even(aqi, 0)::HUGEINT || ')' AS message
    FROM (SELECT station_id, 0 AS day, ts::DATE AS alert_date, aqi FROM ({_latest_per_station(LATEST_STORED)})
          UNION ALL SELECT station_id, day, forecast_date, predicted_aqi FROM ({FORECAST_JOB}))
    WHERE aqi > 200"""

_REQUESTS_WITH_STATION = """
    SELECT request_id, requested_at, forecast_days, min(station_id) AS station_id
    FROM forecast_requests r LEFT JOIN stations s ON IF(
        coalesce(r.latitude, 0) = 0 OR coalesce(r.longitude, 0) = 0, is_default,
        r.latitude = s.latitude AND r.longitude = s.longitude)
    GROUP BY ALL"""

REFUSED_FORECAST_REQUESTS = f"""
    SELECT request_id, requested_at,
           CASE WHEN station_id IS NULL THEN 'unknown place'
                WHEN first_ts IS NULL OR first_ts > requested_at THEN 'no current data'
                WHEN model_name IS NULL THEN 'no model' END AS reason
    FROM ({_REQUESTS_WITH_STATION})
    LEFT JOIN (SELECT station_id, min(ts) AS first_ts FROM feature_store GROUP BY ALL)
        USING (station_id)
    LEFT JOIN ({_SERVING}) USING (station_id)
    WHERE reason IS NOT NULL"""

STATIONS_WITHOUT_FORECAST = f"""
    SELECT DISTINCT station_id, IF(model_name IS NULL, 'no model', 'broken model') AS reason
    FROM feature_store LEFT JOIN ({_SERVING}) USING (station_id) WHERE is_sound IS NOT TRUE"""

_REQUEST_FORECAST_INPUTS = _set_time_features_to_noon(f"""
    WITH days AS (
        SELECT *, unnest(range(1, coalesce(forecast_days, 3) + 1))::INT AS day
        FROM ({_REQUESTS_WITH_STATION}))
    SELECT f.*, request_id, day, requested_at::DATE + day AS forecast_date
    FROM days ASOF JOIN ({STORED_FEATURES}) f
      ON days.station_id = f.station_id AND days.requested_at >= f.ts""")

ANSWER_FORECAST_REQUESTS = f"""
    SELECT request_id, station_id, ts AS current_ts, {_FORECAST_COLUMNS}
    FROM ({_score_rows(_REQUEST_FORECAST_INPUTS, _SERVING)})"""


def _join_as_of_request(source_sql: str, condition: str) -> str:
    """Build a point-in-time join that selects the rows visible to each request.

    ``request_id`` is aliased as ``station_id`` so that per-station queries run per request.
    """
    return f"""
        SELECT s.* REPLACE (request_id AS station_id)
        FROM ({source_sql}) s JOIN placed r ON s.station_id = r.station_id AND {condition}"""


_AS_OF_ROWS = deduplicate_by_reading_key(
    _join_as_of_request(STORE, "ts <= requested_at AND inserted_at <= requested_at"),
    "inserted_at DESC, doc_id DESC",
)
_AS_OF_MODEL_SAVES = _join_as_of_request(
    "FROM model_saves", "trained_at <= requested_at"
)
_AS_OF_FORECAST_INPUTS = _set_time_features_to_noon(f"""
    SELECT *, requested_at::DATE + day AS forecast_date
    FROM (SELECT f.*, requested_at, unnest(range(1, coalesce(forecast_days, 3) + 1))::INT AS day
          FROM ({_latest_per_station(with_features(_AS_OF_ROWS))}) f
          JOIN placed ON f.station_id = request_id)""")

POINT_IN_TIME_FORECASTS = f"""
    WITH placed AS MATERIALIZED ({_REQUESTS_WITH_STATION})
    SELECT request_id, placed.station_id, ts AS current_ts, day, forecast_date,
           IF(prediction < 0, 0, prediction) AS predicted_aqi, {category("prediction")} AS category,
           aqi AS current_aqi, model_name, save_id, model_rmse
    FROM ({_score_rows(_AS_OF_FORECAST_INPUTS, _best_models_sql(_validate_models_sql(_current_models_sql(_AS_OF_MODEL_SAVES))))}) scored
    JOIN placed ON scored.station_id = request_id"""
