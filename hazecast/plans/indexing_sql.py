"""DuckDB reference SQL for the AQI queries."""

from hazecast.functions.air_index import (
    BREAKPOINT_DECIMALS,
    CATEGORIES,
    CONCENTRATION_BREAKPOINTS,
    AQI_RANGES,
)
from hazecast.plans.cleaning_sql import range_filter_sql, interpolate_sql
from hazecast.plans.shared_sql import (
    STATION_TIME_WINDOW,
    DISTINCT_READINGS,
    LATEST_READINGS,
    STORE,
    expand_template,
)

_AQI_POLLUTANTS = tuple(CONCENTRATION_BREAKPOINTS)

INDEX_COLUMNS = (
    expand_template("#_aqi", _AQI_POLLUTANTS) + ", aqi_calculated, dominant_pollutant"
)


def _sub_index_expr(name: str) -> str:
    branches = []
    for (conc_low, conc_high), (aqi_low, aqi_high) in zip(
        CONCENTRATION_BREAKPOINTS[name], AQI_RANGES
    ):
        linear_expr = f"({aqi_high - aqi_low}e0 / ({conc_high}e0 - {conc_low}e0)) * ({name} - {conc_low}e0) + {aqi_low}"
        branches.append(
            f"WHEN {name} BETWEEN {conc_low}e0 AND {conc_high}e0 THEN round_even({linear_expr}, 0)"
        )
    return f"(CASE {' '.join(branches)} WHEN {name} > {conc_high}e0 THEN 500 END)::INT AS {name}_aqi"


def with_aqi(query: str) -> str:
    """Build SQL that adds the sub-indices, overall AQI and dominant pollutant to ``query``."""
    dominant_cases = expand_template(
        "WHEN #_aqi = aqi_calculated THEN '#'", _AQI_POLLUTANTS, " "
    )
    return f"""
        SELECT *, greatest({expand_template("#_aqi", _AQI_POLLUTANTS)}) AS aqi_calculated,
               CASE {dominant_cases} END AS dominant_pollutant
        FROM (SELECT *, {", ".join(map(_sub_index_expr, _AQI_POLLUTANTS))} FROM ({query}))"""


def with_aqi_after_rounding(query: str) -> str:
    """Apply ``with_aqi`` to values rounded to six decimals, keeping the originals in the output."""
    rounded_query = f"""
        SELECT * REPLACE ({expand_template("round(#, 6) AS #", _AQI_POLLUTANTS)}), {expand_template("# AS own_#", _AQI_POLLUTANTS)}
        FROM ({query})"""
    return f"""
        SELECT * EXCLUDE ({expand_template("own_#", _AQI_POLLUTANTS)}) REPLACE ({expand_template("own_# AS #", _AQI_POLLUTANTS)})
        FROM ({with_aqi(rounded_query)})"""


def _category_field_expr(aqi: str, field: str) -> str:
    branches = (
        f"WHEN {aqi} <= '{c.limit}'::DOUBLE THEN '{getattr(c, field)}'"
        for c in CATEGORIES
    )
    return f"CASE {' '.join(branches)} END"


def category(aqi: str) -> str:
    """Return a SQL expression that maps an AQI value to its display label."""
    return f"coalesce({_category_field_expr(aqi, 'label')}, 'Unknown')"


def feature_band_expr(aqi: str) -> str:
    """Return a SQL expression that maps an AQI value to its feature band."""
    return f"IF({aqi} > 0, {_category_field_expr(aqi, 'band')}, NULL)"


def _truncate_expr(name: str) -> str:
    pattern = r"^\d+\.\d" if BREAKPOINT_DECIMALS[name] else r"^\d+"
    return f"""
        CASE WHEN {name} < 0 THEN NULL WHEN {name} < 0.01 THEN 0 WHEN {name} > 1e6 THEN {name}
             ELSE regexp_extract({name}::VARCHAR, '{pattern}')::DOUBLE END AS {name}"""


ADD_AQI_COLUMNS = f"""
    SELECT ingest_seq, station_id, ts, {INDEX_COLUMNS} FROM ({with_aqi(DISTINCT_READINGS)})"""

_TRUNCATED_READINGS = f"SELECT * REPLACE ({', '.join(map(_truncate_expr, _AQI_POLLUTANTS))}) FROM ({DISTINCT_READINGS})"

AQI_WITHOUT_BAND_GAPS = f"""
    SELECT ingest_seq, station_id, ts, {INDEX_COLUMNS} FROM ({with_aqi(_TRUNCATED_READINGS)})"""

_LOWERCASE_TEMPLATE = (
    "translate(#, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS #"
)
_NORMALIZED_SAMPLES = f"""
    SELECT DISTINCT sample_id, station_id, ts, {expand_template(_LOWERCASE_TEMPLATE, ["pollutant", "unit"])},
           CASE WHEN isfinite(concentration) THEN concentration END AS level
    FROM pollutant_samples"""

CONVERT_UNITS = f"""
    SELECT sample_id, station_id, ts, pollutant,
           CASE WHEN pollutant IN ('pm25', 'pm10') THEN 'ug/m3'
                WHEN pollutant IN ('o3', 'no2', 'so2') THEN 'ppb'
                WHEN pollutant = 'co' THEN 'ppm' END AS band_unit,
           CASE WHEN unit = band_unit THEN level
                WHEN unit = 'ppb' AND pollutant = 'co' THEN level / 1000
                WHEN unit IN ('ug/m3', 'µg/m³') THEN level / CASE pollutant
                    WHEN 'pm25' THEN 1e0 WHEN 'pm10' THEN 1e0 WHEN 'o3' THEN 1.96e0
                    WHEN 'no2' THEN 1.88e0 WHEN 'so2' THEN 2.62e0
                    WHEN 'co' THEN 1000 * 28.01e0 / 24.45e0 END END AS band_value
    FROM ({_NORMALIZED_SAMPLES})"""

_WIDE_SAMPLES = f"""
    SELECT station_id, ts, {expand_template("max(band_value) FILTER (pollutant = '#') AS #", _AQI_POLLUTANTS)}
    FROM (
        SELECT * FROM ({CONVERT_UNITS}) WHERE ts IS NOT NULL AND band_unit IS NOT NULL
        QUALIFY sample_id = max(sample_id) OVER (PARTITION BY station_id, ts, pollutant))
    GROUP BY ALL"""

OVERALL_AQI_FROM_SAMPLES = f"""
    SELECT station_id, ts, {INDEX_COLUMNS},
           {expand_template("(#_aqi IS NOT NULL)::INT", _AQI_POLLUTANTS, " + ")} AS n_pollutants
    FROM ({with_aqi_after_rounding(_WIDE_SAMPLES)})"""

BREAKPOINT_LOOKUP = f"""
    SELECT sample_id, band_id,
           (CASE WHEN conc_low = conc_high THEN index_low
                 WHEN band_id IS NOT NULL THEN round_even(
                     ((index_high - index_low) / (conc_high - conc_low)) * (level - conc_low)
                     + index_low, 0)
                 WHEN level >= 0 AND level > ceiling THEN 500 END)::INT AS sub_index
    FROM ({_NORMALIZED_SAMPLES}) s
    LEFT JOIN (SELECT pollutant, arg_max(conc_high, band_id) AS ceiling
               FROM index_bands GROUP BY ALL) USING (pollutant)
    LEFT JOIN index_bands b
      ON b.pollutant = s.pollutant AND level >= 0 AND level BETWEEN conc_low AND conc_high
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY band_id) = 1"""

ENSURE_AQI = f"""
    SELECT doc_id, station_id, ts, IF(is_computed, aqi_calculated, aqi) AS aqi, is_computed
    FROM (SELECT *, count(aqi) OVER (PARTITION BY station_id) = 0 AS is_computed
          FROM ({with_aqi(f"SELECT *, NULL::DOUBLE AS co FROM ({STORE})")}))"""

AQI_CATEGORIES = f"""
    SELECT doc_id, aqi, {category("aqi")} AS category,
           {_category_field_expr("aqi", "color")} AS color,
           {feature_band_expr("aqi")} AS aqi_category
    FROM ({STORE})"""

HOURLY_AQI_TREND = f"""
    SELECT station_id, ts, aqi_calculated AS aqi, dominant_pollutant,
           {category("aqi_calculated")} AS category,
           avg(aqi_calculated) OVER ({STATION_TIME_WINDOW} ROWS 23 PRECEDING) AS aqi_rolling_mean_24h
    FROM ({with_aqi_after_rounding(interpolate_sql(range_filter_sql(LATEST_READINGS)))})"""
