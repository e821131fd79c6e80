"""DuckDB reference SQL for the ingestion queries."""

from hazecast.plans.shared_sql import (
    BATCH_MEASURES,
    LATEST_STORED,
    RUN_DATE,
    expand_template,
    deduplicate_by_reading_key,
)
from hazecast.schema import MEASURES, POLLUTANTS, WEATHER
from hazecast.sources.payloads import PAYLOAD_FIELDS

_MEASURE_COLUMNS = expand_template("#", MEASURES)
_AIR_FIELDS = tuple(PAYLOAD_FIELDS[name] for name in POLLUTANTS)
_WEATHER_FIELDS = tuple(PAYLOAD_FIELDS[name] for name in WEATHER)


def _parse_json_number(element: str) -> str:
    is_number = f"json_type({element}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({element} AS DOUBLE) END"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return f"IF(regexp_full_match({text}, '{pattern}'), TRY_CAST({text} AS {sql_type}), NULL)"


def _parse_minute_timestamp(text: str) -> str:
    return _cast_if_matches(text, r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d", "TIMESTAMP")


def _parse_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?)?"
    return _cast_if_matches(f"trim({text}, ' ')", pattern, "TIMESTAMP")


def _parse_double(text: str) -> str:
    value = _cast_if_matches(
        f"trim({text}, ' ')", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "DOUBLE"
    )
    return f"IF(isfinite({value}), {value}, NULL)"


def _parse_payloads(table: str) -> str:
    return f"SELECT DISTINCT *, IF(json_valid(payload), payload, NULL)::JSON AS body FROM {table}"


def _extract_first_values(endpoint: str, columns, fields) -> str:
    value_exprs = (
        _parse_json_number(f"json_extract(body, '$.hourly.{field}[0]')")
        for field in fields
    )
    return ", ".join(
        f"IF(endpoint = '{endpoint}', {value_expr}, NULL) AS {column}"
        for column, value_expr in zip(columns, value_exprs)
    )


LIVE_SNAPSHOTS = f"""
    SELECT payload_id, station_id, endpoint,
           {_parse_minute_timestamp("json_extract_string(body, '$.hourly.time[0]')")} AS ts,
           {_extract_first_values("air_quality", POLLUTANTS, _AIR_FIELDS)},
           {_extract_first_values("weather", WEATHER, _WEATHER_FIELDS)}
    FROM ({_parse_payloads("live_payloads")})
    WHERE endpoint IN ('air_quality', 'weather') AND ts IS NOT NULL"""

COMBINE_AIR_WEATHER = f"""
    WITH winners AS (
        SELECT * FROM ({LIVE_SNAPSHOTS})
        QUALIFY payload_id = max(payload_id) OVER (PARTITION BY station_id, ts, endpoint))
    SELECT station_id, ts, 'combined' AS source, {expand_template("a.#", POLLUTANTS)}, {expand_template("w.#", WEATHER)},
           a.payload_id AS air_payload_id, w.payload_id AS weather_payload_id
    FROM (FROM winners WHERE endpoint = 'air_quality') a
    FULL JOIN (FROM winners WHERE endpoint = 'weather') w USING (station_id, ts)"""

_HOURLY_WEATHER_COLUMNS = ", ".join(
    f"{_parse_json_number(f'{field}[pos + 1]')} AS {name}"
    for name, field in zip(WEATHER, _WEATHER_FIELDS)
)

_PARSED_ARCHIVES = f"""
    SELECT *, [{_parse_minute_timestamp("t")} FOR t IN json_extract_string(body, '$.hourly.time[*]')] AS times,
           {expand_template("json_extract(body, '$.hourly.#[*]') AS #", _WEATHER_FIELDS)}
    FROM ({_parse_payloads("archive_payloads")})"""

UNNEST_HOURLY_PAYLOAD = f"""
    WITH positions AS (
        SELECT *, unnest(range(len(times)))::INT AS pos FROM ({_PARSED_ARCHIVES})
        WHERE list_count(times) = len(times)
          AND {expand_template("len(#) = len(times)", _WEATHER_FIELDS, " AND ")})
    SELECT archive_id, pos, station_id, times[pos + 1] AS ts, 'historical' AS source, {_HOURLY_WEATHER_COLUMNS}
    FROM positions WHERE ts < {RUN_DATE}"""

ESTIMATE_FROM_WEATHER = f"""
    SELECT station_id, ts, 'historical_estimated' AS source,
           greatest(5, least(150, greatest(10, 30 + 0.5 * (coalesce(temperature, 20) - 20)
                                               - 2 * (coalesce(wind_speed, 10) - 10)))
                       + 5 * sin(2 * pi() * hour(ts) / 24)) AS pm25,
           1.15 * pm25 AS pm10, 0.8 * pm25 AS no2,
           greatest(0, 20 + 0.3 * (coalesce(temperature, 20) - 20)) AS o3,
           NULL::DOUBLE AS co, NULL::DOUBLE AS so2, {expand_template("#", WEATHER)}
    FROM ({deduplicate_by_reading_key(UNNEST_HOURLY_PAYLOAD, "archive_id DESC, pos DESC")})"""

_INVALID_BODY_CASES = "WHEN coalesce(payload, '') = '' THEN 'empty body' WHEN body IS NULL THEN 'not JSON'"
_MISSING_ARRAY_TEMPLATE = "json_type(body, '$.hourly.#') IS DISTINCT FROM 'ARRAY'"

UNUSABLE_PAYLOADS = f"""
    SELECT payload_id, station_id, endpoint,
           CASE WHEN endpoint NOT IN ('air_quality', 'weather') THEN 'unknown endpoint'
                {_INVALID_BODY_CASES} ELSE 'no readable first hour' END AS reason
    FROM ({_parse_payloads("live_payloads")}) ANTI JOIN ({LIVE_SNAPSHOTS}) USING (payload_id)
    UNION ALL
    SELECT archive_id, station_id, 'archive',
           CASE {_INVALID_BODY_CASES}
                WHEN {expand_template(_MISSING_ARRAY_TEMPLATE, ("time", *_WEATHER_FIELDS), " OR ")}
                    THEN 'an hourly array is absent'
                WHEN {expand_template("len(#) != len(times)", _WEATHER_FIELDS, " OR ")}
                    THEN 'arrays differ in length'
                WHEN list_count(times) < len(times) THEN 'unreadable time' END AS reason
    FROM ({_PARSED_ARCHIVES}) WHERE reason IS NOT NULL"""

BACKFILL_RANGE = f"""
    SELECT station_id, last_date, coalesce(last_date + 1, {RUN_DATE} - 366) AS start_date,
           {RUN_DATE} - 1 AS end_date, (end_date - start_date + 1)::INT AS n_days
    FROM stations
    LEFT JOIN (SELECT station_id, max(ts)::DATE AS last_date FROM readings GROUP BY ALL)
        USING (station_id)
    WHERE start_date <= end_date"""

CONFORM_SCHEMA = f"""
    SELECT line_seq, station_id, ts, source, {_MEASURE_COLUMNS}
    FROM (SELECT line_seq, station_id, {_parse_timestamp("ts")} AS ts, source, NULL::DOUBLE AS so2,
                 {expand_template(_parse_double("#") + " AS #", BATCH_MEASURES)}
          FROM incoming_readings)"""

_CELL_TEMPLATE = "cells[list_position(header, '#')]"

_BACKUP_LINES = rf"""
    WITH chosen AS (
        SELECT * FROM backup_files WHERE file_name LIKE '%.csv'
        QUALIFY file_name = 'features.csv'
             OR NOT bool_or(file_name = 'features.csv') OVER (PARTITION BY station_id)),
    parsed AS (
        SELECT file_id, station_id,
               [[IF(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                 FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1)]
                FOR line IN regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')] AS records
        FROM chosen WHERE (length(content) - length(replace(content, '"', ''))) % 2 = 0),
    lines AS (
        SELECT file_id, station_id, records[1] AS header, unnest(records) AS cells,
               generate_subscripts(records, 1) AS line_number
        FROM parsed WHERE list_max([len(r) FOR r IN records]) = len(records[1]))
    SELECT station_id, {_parse_timestamp(expand_template(_CELL_TEMPLATE, ["timestamp"]))} AS ts, file_id, line_number,
           {expand_template(f"nullif({_CELL_TEMPLATE}, '') AS #", ["source", "city"])},
           {expand_template(_parse_double(_CELL_TEMPLATE) + " AS #", (*MEASURES, "aqi"))}
    FROM lines WHERE line_number > 1"""

LOAD_FEATURE_FILES = f"""
    SELECT station_id, ts, file_id, source, {_MEASURE_COLUMNS}, aqi, city
    FROM ({deduplicate_by_reading_key(_BACKUP_LINES, "file_id DESC, line_number DESC")})"""

_IN_RANGE = "ts BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-04-10'"

LOAD_FEATURES_WITH_FALLBACK = f"""
    WITH stored AS (SELECT *, NULL::DOUBLE AS co FROM ({LATEST_STORED}) WHERE {_IN_RANGE})
    SELECT station_id, ts, 'store' AS origin, source, {_MEASURE_COLUMNS}, aqi FROM stored
    UNION ALL
    SELECT station_id, ts, 'files', source, {_MEASURE_COLUMNS}, aqi FROM ({LOAD_FEATURE_FILES})
    WHERE {_IN_RANGE} AND station_id NOT IN (SELECT station_id FROM stored)"""

_EXPECTED_HEADERS = (
    "["
    + expand_template("'#'", ("timestamp", "source", "city", "aqi", *MEASURES))
    + "]"
)

CHECK_FILE_SCHEMAS = rf"""
    WITH split AS (
        SELECT file_id, station_id,
               [l FOR l IN regexp_split_to_array(coalesce(content, ''), '\r?\n') IF l != '']
                   AS lines,
               coalesce(string_split(lines[1], ','), []) AS header
        FROM backup_files)
    SELECT file_id, station_id, len(header)::INT AS n_columns,
           greatest(len(lines) - 1, 0) AS n_rows,
           list_sort([c FOR c IN {_EXPECTED_HEADERS} IF NOT list_contains(header, c)]) AS missing_columns,
           list_sort(list_distinct([c FOR c IN header IF NOT list_contains({_EXPECTED_HEADERS}, c)]))
               AS extra_columns,
           list_has_all(header, ['timestamp', 'aqi']) AND len(lines) > 1 AS is_valid
    FROM split"""
