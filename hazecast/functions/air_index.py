"""US EPA air quality index (AQI): sub-indices, categories and breakpoint unit conversions."""

from collections.abc import Sequence
from typing import NamedTuple

from hazecast.functions.sql import INFINITY, double, finite_or_null, text

MAX_AQI = 500

# The EPA's six AQI ranges and the inclusive concentration breakpoints for each.
# Pollutant order breaks ties when selecting the dominant pollutant.
AQI_RANGES = ((0, 50), (51, 100), (101, 150), (151, 200), (201, 300), (301, 500))
CONCENTRATION_BREAKPOINTS = {
    "pm25": (
        (0, 12),
        (12.1, 35.4),
        (35.5, 55.4),
        (55.5, 150.4),
        (150.5, 250.4),
        (250.5, 500.4),
    ),
    "pm10": ((0, 54), (55, 154), (155, 254), (255, 354), (355, 424), (425, 604)),
    "o3": ((0, 54), (55, 70), (71, 85), (86, 105), (106, 200), (201, 500)),
    "no2": ((0, 53), (54, 100), (101, 360), (361, 649), (650, 1249), (1250, 2049)),
    "co": ((0, 4.4), (4.5, 9.4), (9.5, 12.4), (12.5, 15.4), (15.5, 30.4), (30.5, 50.4)),
    "so2": ((0, 35), (36, 75), (76, 185), (186, 304), (305, 604), (605, 1004)),
}

# Unit and decimal precision of each pollutant's breakpoints.
BREAKPOINT_UNITS = {
    "pm25": "ug/m3",
    "pm10": "ug/m3",
    "o3": "ppb",
    "no2": "ppb",
    "co": "ppm",
    "so2": "ppb",
}
BREAKPOINT_DECIMALS = {"pm25": 1, "pm10": 0, "o3": 0, "no2": 0, "co": 1, "so2": 0}

# Divisors that convert a gas concentration to its breakpoint unit, at 25 C and 1 atm.
UNIT_DIVISORS = {
    ("o3", "ug/m3"): 1.96,
    ("no2", "ug/m3"): 1.88,
    ("so2", "ug/m3"): 2.62,
    ("co", "ug/m3"): 1000 * 28.01 / 24.45,
    ("co", "ppb"): 1000,
}


class AqiCategory(NamedTuple):
    """An AQI category with its inclusive upper bound, display label, color and feature value."""

    limit: float
    label: str
    color: str
    band: str


CATEGORIES = (
    AqiCategory(50, "Good", "green", "Good"),
    AqiCategory(100, "Moderate", "yellow", "Moderate"),
    AqiCategory(150, "Unhealthy for Sensitive Groups", "orange", "Unhealthy_Sensitive"),
    AqiCategory(200, "Unhealthy", "red", "Unhealthy"),
    AqiCategory(300, "Very Unhealthy", "purple", "Very_Unhealthy"),
    AqiCategory(float("inf"), "Hazardous", "maroon", "Hazardous"),
)

ALERT_THRESHOLD = 200


def sub_index(pollutant: str, value: str) -> str:
    """Compute the sub-index for a concentration in breakpoint units, rounded half to even.

    The result is null if the value is missing, negative or between two breakpoint ranges.
    """
    breakpoints = CONCENTRATION_BREAKPOINTS[pollutant.lower()]
    branches = " ".join(
        f"WHEN {value} <= {double(high)} THEN IF({value} < {double(low)}, NULL, "
        f"{double((aqi_high - aqi_low) / (high - low))} * ({value} - {double(low)}) + {double(aqi_low)})"
        for (low, high), (aqi_low, aqi_high) in zip(breakpoints, AQI_RANGES)
    )
    return f"CAST(rint(CASE {branches} WHEN {value} < {INFINITY} THEN {double(MAX_AQI)} END) AS INT)"


def truncate_to_breakpoint_precision(pollutant: str, value: str) -> str:
    """Truncate a concentration to breakpoint precision so it cannot fall between two ranges."""
    scale = double(10 ** BREAKPOINT_DECIMALS[pollutant.lower()])
    rounded = f"rint({value} * {scale})"
    truncated = f"IF({rounded} / {scale} > {value}, {rounded} - 1, {rounded}) / {scale}"
    return f"IF(abs({value}) < 1e9, {truncated}, {value})"


def overall_aqi(sub_indices: Sequence[str]) -> str:
    """Return the maximum sub-index, or null if all are null."""
    return f"greatest({', '.join(sub_indices)}, NULL)"


def dominant_pollutant(sub_indices: dict[str, str], aqi: str) -> str:
    """Return the first pollutant whose sub-index equals the overall AQI."""
    branches = " ".join(
        f"WHEN {index} THEN {text(name)}" for name, index in sub_indices.items()
    )
    return f"CASE {aqi} {branches} END"


def _category_case_expr(aqi: str, field: str) -> str:
    branches = " ".join(
        f"WHEN {aqi} <= {double(entry.limit)} THEN {text(getattr(entry, field))}"
        for entry in CATEGORIES
    )
    return f"CASE {branches} END"


def category(aqi: str) -> str:
    """Return the category's display label, or ``Unknown`` if the AQI is missing."""
    return f"coalesce({_category_case_expr(aqi, 'label')}, 'Unknown')"


def category_color(aqi: str) -> str:
    """Return the category's display color, or null if the AQI is missing."""
    return _category_case_expr(aqi, "color")


def category_feature(aqi: str) -> str:
    """Return the category as a model feature, or null unless the AQI is positive."""
    return f"IF({aqi} > 0, {_category_case_expr(aqi, 'band')}, NULL)"


def band_unit(pollutant: str) -> str:
    """Return the breakpoint unit for a lowercase pollutant name, or null if it is unknown."""
    branches = " ".join(
        f"WHEN {text(name)} THEN {text(unit)}"
        for name, unit in BREAKPOINT_UNITS.items()
    )
    return f"CASE {pollutant} {branches} END"


def convert_to_breakpoint_unit(pollutant: str, unit: str, concentration: str) -> str:
    """Convert a concentration from a lowercase ``unit`` to breakpoint units; null if unsupported."""
    unit = f"IF({unit} = 'µg/m³', 'ug/m3', {unit})"
    branches = " ".join(
        f"WHEN {pollutant} = {text(gas)} AND {unit} = {text(source_unit)} THEN {double(divisor)}"
        for (gas, source_unit), divisor in UNIT_DIVISORS.items()
    )
    divisor = f"CASE WHEN {unit} = {band_unit(pollutant)} THEN 1D {branches} END"
    return f"{finite_or_null(concentration)} / {divisor}"
