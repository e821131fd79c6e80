"""Row-level model features that do not depend on other rows."""

import math
from collections.abc import Callable, Collection, Mapping
from string import Formatter

from hazecast.functions.sql import clip, double, round_float_noise

# Added to denominators to avoid division by zero.
EPSILON = 1e-6

# Period of each cyclical calendar feature.
CYCLE_PERIODS = {"hour": 24, "day_of_week": 7, "month": 12}

WIND_SECTORS = 8


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide by ``denominator + EPSILON``, returning null if that sum is zero."""
    adjusted = f"({denominator} + {double(EPSILON)})"
    return f"({numerator}) / IF({adjusted} = 0, NULL, {adjusted})"


def wind_sector(degrees: str) -> str:
    """Bucket a bearing into a compass sector, from 0 (north) to 7 (north-west)."""
    width = 360 / WIND_SECTORS
    boundaries_crossed = " + ".join(
        f"CAST(pmod({degrees}, 360D) >= {double(width * (sector + 0.5))} AS INT)"
        for sector in range(WIND_SECTORS)
    )
    return f"CAST(({boundaries_crossed}) % {WIND_SECTORS} AS DOUBLE)"


def _cyclical_encoding(
    trig_fn: Callable[[float], float], part: str, period: int
) -> str:
    """Evaluate ``trig_fn(2 * pi * part / period)`` using a precomputed lookup table.

    Rounding makes mathematically equal values identical, such as the cosines for Thursday and
    Friday. Feature scaling would otherwise amplify their floating-point error into a false signal.
    """
    values = (
        round(trig_fn(math.tau * step / period), 14) + 0.0 for step in range(period + 1)
    )
    return f"get(array({', '.join(map(double, values))}), {part})"


def calendar_features(ts: str) -> dict[str, str]:
    """Build six calendar features, plus sine and cosine encodings of the three cyclical ones."""
    parts = {
        "hour": f"hour({ts})",
        "day_of_week": f"weekday({ts})",
        "day_of_month": f"dayofmonth({ts})",
        "month": f"month({ts})",
        "quarter": f"quarter({ts})",
        "is_weekend": f"CAST(weekday({ts}) >= 5 AS INT)",
    }
    encodings = {
        f"{part}_{trig_fn.__name__}": _cyclical_encoding(trig_fn, parts[part], period)
        for part, period in CYCLE_PERIODS.items()
        for trig_fn in (math.sin, math.cos)
    }
    return parts | encodings


CALENDAR_FEATURES = tuple(calendar_features("ts"))

# SQL templates keyed by feature name. Placeholders name the required input columns.
INTERACTION_FORMULAS = {
    "pm25_pm10_ratio": safe_ratio("{pm25}", "{pm10}"),
    "heat_index": "{temperature} * {humidity} / 100",
    "comfort_index": "{temperature} - {humidity} / 10",
    "temp_humidity_interaction": "{temperature} * {humidity}",
    "temp_humidity_ratio": safe_ratio("{temperature}", "{humidity}"),
    "pm25_no2_interaction": "{pm25} * {no2}",
    "pm10_o3_interaction": "{pm10} * {o3}",
    "pm25_o3_interaction": "{pm25} * {o3}",
}
WIND_FORMULAS = {
    "wind_speed_squared": "{wind_speed} * {wind_speed}",
    "wind_speed_cubed": "{wind_speed} * {wind_speed} * {wind_speed}",
    "wind_temp_interaction": "{wind_speed} * {temperature}",
    "wind_humidity_interaction": "{wind_speed} * {humidity}",
    "wind_direction_sin": "sin(radians({wind_direction}))",
    "wind_direction_cos": "cos(radians({wind_direction}))",
    "wind_direction_category": wind_sector("{wind_direction}"),
}


def _resolve_formulas(
    formulas: Mapping[str, str], columns: Collection[str]
) -> dict[str, str]:
    resolved = {}
    for name, formula in formulas.items():
        required_columns = {
            field for _, field, _, _ in Formatter().parse(formula) if field
        }
        if required_columns.issubset(columns):
            resolved[name] = formula.format_map(
                {column: column for column in required_columns}
            )
    return resolved


def interaction_features(columns: Collection[str]) -> dict[str, str]:
    """Build the pollutant, temperature and humidity interactions computable from ``columns``."""
    return _resolve_formulas(INTERACTION_FORMULAS, columns)


def wind_features(
    columns: Collection[str], round_direction: bool = False
) -> dict[str, str]:
    """Build the wind features computable from ``columns``.

    Set ``round_direction`` when the wind direction was interpolated or clipped, so that
    floating-point error does not change its sector.
    """
    features = _resolve_formulas(WIND_FORMULAS, columns)
    if round_direction and "wind_direction" in columns:
        features["wind_direction_category"] = wind_sector(
            round_float_noise("wind_direction")
        )
    return features


def estimate_pollutants(ts: str, temperature: str, wind_speed: str) -> dict[str, str]:
    """Estimate pollutant levels heuristically for an hour that has only weather data.

    PM2.5 rises with temperature, falls with wind speed and follows a daily cycle. PM10 and NO2
    are proportional to PM2.5, and O3 rises with temperature. Missing temperature and wind speed
    default to 20 and 10 respectively.
    """
    temp_delta = f"(coalesce({temperature}, 20D) - 20)"
    wind_delta = f"(coalesce({wind_speed}, 10D) - 10)"
    base_pm25 = clip(f"(30 + 0.5D * {temp_delta} - 2 * {wind_delta})", "10D", "150D")
    pm25 = f"greatest({base_pm25} + 5 * sin(2 * pi() * hour({ts}) / 24), 5D)"
    return {
        "pm25": pm25,
        "pm10": f"1.15D * {pm25}",
        "no2": f"0.8D * {pm25}",
        "o3": f"greatest(20 + 0.3D * {temp_delta}, 0D)",
    }
