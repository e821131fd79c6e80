"""DuckDB reference SQL for the feature queries."""

from hazecast.plans.indexing_sql import feature_band_expr
from hazecast.plans.shared_sql import (
    STATION_TIME_WINDOW,
    LATEST_STORED,
    STORE,
    STORED_MEASURES,
    expand_template,
)

_STATISTICS = {"mean": "avg", "std": "stddev_samp", "max": "max", "min": "min"}
_SPANS = (6, 12, 24)


def build_select_list(expressions: dict[str, str]) -> str:
    """Build a SELECT list from a mapping of column aliases to SQL expressions."""
    return ", ".join(f'{sql} AS "{name}"' for name, sql in expressions.items())


def calendar_sql(ts_expr: str) -> dict[str, str]:
    """Return SQL expressions for the twelve calendar features of a timestamp, keyed by name."""
    features = {
        "hour": f"hour({ts_expr})::INT",
        "day_of_week": f"(isodow({ts_expr}) - 1)::INT",
        "day_of_month": f"day({ts_expr})::INT",
        "month": f"month({ts_expr})::INT",
        "quarter": f"quarter({ts_expr})::INT",
        "is_weekend": f"(isodow({ts_expr}) > 5)::INT",
    }
    for name, period in (("hour", 24), ("day_of_week", 7), ("month", 12)):
        for trig_func in ("sin", "cos"):
            features[f"{name}_{trig_func}"] = (
                f"{trig_func}(2 * pi() * {features[name]} / {period})"
            )
    return features


_INTERACTIONS = {
    "pm25_pm10_ratio": "pm25 / nullif(pm10 + 1e-6, 0)",
    "heat_index": "temperature * humidity / 100",
    "comfort_index": "temperature - humidity / 10",
    "temp_humidity_interaction": "temperature * humidity",
    "temp_humidity_ratio": "temperature / nullif(humidity + 1e-6, 0)",
    "pm25_no2_interaction": "pm25 * no2",
    "pm10_o3_interaction": "pm10 * o3",
    "pm25_o3_interaction": "pm25 * o3",
}


def _wind_sql(direction_expr: str) -> dict[str, str]:
    return {
        "wind_speed_squared": "pow(wind_speed, 2)",
        "wind_speed_cubed": "pow(wind_speed, 3)",
        "wind_temp_interaction": "wind_speed * temperature",
        "wind_humidity_interaction": "wind_speed * humidity",
        "wind_direction_sin": "sin(radians(wind_direction))",
        "wind_direction_cos": "cos(radians(wind_direction))",
        "wind_direction_category": f"floor(({direction_expr} % 360 + 382.5) / 45) % 8",
    }


def _changes_sql(column: str) -> dict[str, str]:
    previous = f"lag({column}) OVER ({STATION_TIME_WINDOW})"
    return {
        f"{column}_change": f"{column} - {previous}",
        f"{column}_change_rate": f"({column} - {previous}) / nullif({previous} + 1e-6, 0)",
    }


def _rolling_sql(column: str, statistics, window_sizes) -> dict[str, str]:
    return {
        f"{column}_rolling_{name}_{window_size}h": (
            f"{_STATISTICS[name]}({column}) OVER ({STATION_TIME_WINDOW} ROWS {window_size - 1} PRECEDING)"
        )
        for window_size in window_sizes
        for name in statistics
    }


_LAGS = {
    **{
        f"aqi_lag_{lag}h": f"lag(aqi, {lag}) OVER ({STATION_TIME_WINDOW})"
        for lag in (1, 3, 6, 12, 24)
    },
    "aqi_lag1": f"lag(aqi) OVER ({STATION_TIME_WINDOW})",
    **_changes_sql("aqi"),
}
_ROLLING = _rolling_sql("aqi", _STATISTICS, (6, 12, 24, 48))
_TRENDS = {
    name: sql
    for column in ("pressure", "temperature", "humidity", "wind_speed")
    for name, sql in (
        _changes_sql(column) | _rolling_sql(column, ("mean", "std"), _SPANS)
    ).items()
}
_TARGETS = {
    f"aqi_target_day_{day}": f"lead(aqi, {24 * day}) OVER ({STATION_TIME_WINDOW})"
    for day in (1, 2, 3)
}

TARGETS = expand_template("#", _TARGETS)
HISTORY_FEATURES = sorted(
    [*_LAGS, *_ROLLING, *_TRENDS, *(f"aqi_ema_{span}h" for span in _SPANS)]
)
NUMERIC_FEATURES = sorted(
    [*HISTORY_FEATURES, *calendar_sql("ts"), *_INTERACTIONS, *_wind_sql("0")]
)


def packed(feature_names) -> str:
    """Build an expression that packs the feature columns into a list of doubles."""
    return "[" + expand_template('"#"::DOUBLE', feature_names) + "]"


FEATURE_VALUES = f"{packed(NUMERIC_FEATURES)} AS feature_values"


def _ema_sql(source_sql: str) -> str:
    decay = "pow(1 - 2 / (# + 1), known.p - previous.p)"
    ema_update = f"({decay} * y# + 2 / (# + 1) * known.aqi) / ({decay} + 2 / (# + 1))"
    return f"""
        WITH RECURSIVE
        numbered AS MATERIALIZED (SELECT *, row_number() OVER ({STATION_TIME_WINDOW}) AS p FROM ({source_sql})),
        known AS MATERIALIZED (
            SELECT station_id, p, aqi, row_number() OVER ({STATION_TIME_WINDOW}) AS k
            FROM numbered WHERE aqi IS NOT NULL),
        averages AS (
            SELECT station_id, p, k, {expand_template("aqi AS y#", _SPANS)} FROM known WHERE k = 1
            UNION ALL
            SELECT known.station_id, known.p, known.k,
                   {expand_template(f"IF(y# = known.aqi, y#, {ema_update})", _SPANS)}
            FROM averages previous
            JOIN known ON known.station_id = previous.station_id AND known.k = previous.k + 1)
        SELECT numbered.* EXCLUDE (p),
               {expand_template(f"last_value(y# IGNORE NULLS) OVER ({STATION_TIME_WINDOW}) AS aqi_ema_#h", _SPANS)}
        FROM numbered LEFT JOIN averages USING (station_id, p)"""


def with_features(source_sql: str, direction_expr: str = "wind_direction") -> str:
    """Build a query that adds a column for every feature and target."""
    features = (
        calendar_sql("ts")
        | _INTERACTIONS
        | _wind_sql(direction_expr)
        | _LAGS
        | _ROLLING
        | _TRENDS
    )
    return f"""
        SELECT *, {build_select_list(features | _TARGETS)}, {feature_band_expr("aqi")} AS aqi_category
        FROM ({_ema_sql(source_sql)})"""


STORED_FEATURES = with_features(LATEST_STORED)

CALENDAR_FEATURES = (
    f"SELECT doc_id, ts, {build_select_list(calendar_sql('ts'))} FROM feature_store"
)
INTERACTION_FEATURES = (
    f"SELECT doc_id, {build_select_list(_INTERACTIONS)} FROM ({STORE})"
)
WIND_FEATURES = (
    f"SELECT doc_id, {build_select_list(_wind_sql('wind_direction'))} FROM ({STORE})"
)
AQI_LAGS = (
    f"SELECT station_id, ts, aqi, {build_select_list(_LAGS)} FROM ({LATEST_STORED})"
)
AQI_ROLLING_STATS = (
    f"SELECT station_id, ts, {build_select_list(_ROLLING)} FROM ({LATEST_STORED})"
)
AQI_EMA = f"SELECT station_id, ts, {expand_template('aqi_ema_#h', _SPANS)} FROM ({_ema_sql(LATEST_STORED)})"
WEATHER_TRENDS = (
    f"SELECT station_id, ts, {build_select_list(_TRENDS)} FROM ({LATEST_STORED})"
)
HORIZON_TARGETS = (
    f"SELECT station_id, ts, aqi, {build_select_list(_TARGETS)} FROM ({LATEST_STORED})"
)


def _range_window_sql(agg_func: str, frame_start: str, frame_end: str) -> str:
    return f"{agg_func}(aqi) OVER ({STATION_TIME_WINDOW} RANGE BETWEEN {frame_start} AND {frame_end})"


_TIME_WINDOW_FEATURES = {
    **{
        f"aqi_lag_{hours}h": _range_window_sql(
            "max", *[f"INTERVAL {hours} HOURS PRECEDING"] * 2
        )
        for hours in (1, 3, 6, 12, 24)
    },
    **{
        f"aqi_rolling_{name}_{hours}h": _range_window_sql(
            agg_func,
            f"to_microseconds({hours * 3_600_000_000 - 1}) PRECEDING",
            "CURRENT ROW",
        )
        for hours in (6, 12, 24, 48)
        for name, agg_func in _STATISTICS.items()
    },
    "aqi_target_day_1": _range_window_sql("max", *["INTERVAL 24 HOURS FOLLOWING"] * 2),
}

AQI_WINDOWS_BY_TIME = f"SELECT station_id, ts, {build_select_list(_TIME_WINDOW_FEATURES)} FROM ({LATEST_STORED})"

ENGINEER_FEATURES = f"""
    SELECT station_id, ts, {expand_template("#", STORED_MEASURES)}, aqi, {FEATURE_VALUES}, aqi_category,
           {TARGETS}
    FROM ({STORED_FEATURES})"""
