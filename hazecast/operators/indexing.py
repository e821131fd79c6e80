"""Air quality index (AQI) computation for wide-format readings and long-format samples."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazecast.functions import air_index
from hazecast.functions.parsing import ascii_lower
from hazecast.functions.sql import (
    NULL_DOUBLE,
    finite_or_null,
    text,
    with_columns,
    round_float_noise,
)
from hazecast.operators.hot_keys import look_up
from hazecast.schema import READING_KEY, STATION, TS

INDEXED_POLLUTANTS = tuple(air_index.CONCENTRATION_BREAKPOINTS)
SUB_INDEX_COLUMNS = tuple(f"{name}_aqi" for name in INDEXED_POLLUTANTS)
INDEX_COLUMNS = (*SUB_INDEX_COLUMNS, "aqi_calculated", "dominant_pollutant")


def as_measured(pollutant: str) -> str:
    """Return SQL for the unmodified concentration."""
    return pollutant


def as_computed(pollutant: str) -> str:
    """Return SQL that rounds floating-point error off an interpolated or converted concentration."""
    return round_float_noise(pollutant)


def as_truncated(pollutant: str) -> str:
    """Return SQL that truncates a concentration to breakpoint precision, avoiding gaps between bands."""
    return air_index.truncate_to_breakpoint_precision(pollutant, pollutant)


def _get_pollutant_columns(columns: Collection[str]) -> list[str]:
    return [name for name in INDEXED_POLLUTANTS if name in columns]


def add_index(
    df: DataFrame, concentration_sql: Callable[[str], str] = as_measured
) -> DataFrame:
    """Add ``<pollutant>_aqi`` for each pollutant, ``aqi_calculated`` and ``dominant_pollutant``.

    A DataFrame without pollutant columns is returned unchanged.
    """
    pollutants = _get_pollutant_columns(df.columns)
    if not pollutants:
        return df
    concentration_exprs = {
        f"_{name}_level": concentration_sql(name) for name in pollutants
    }
    sub_index_cols = {name: f"{name}_aqi" for name in pollutants}
    steps = (
        concentration_exprs,
        {
            sub_index_cols[name]: air_index.sub_index(name, f"_{name}_level")
            for name in pollutants
        },
        {"aqi_calculated": air_index.overall_aqi(list(sub_index_cols.values()))},
        {
            "dominant_pollutant": air_index.dominant_pollutant(
                sub_index_cols, "aqi_calculated"
            )
        },
    )
    for step in steps:
        df = with_columns(df, step)
    return df.drop(*concentration_exprs)


def ensure_index(df: DataFrame) -> DataFrame:
    """Keep a station's supplied ``aqi``; compute it for stations that have none on any row.

    ``is_computed`` flags the latter. Supplied and computed values never mix within a station,
    because the provider's formula differs from ours.
    """
    supplied_df = with_columns(
        df, {"aqi": finite_or_null("aqi") if "aqi" in df.columns else NULL_DOUBLE}
    )
    station_flags_df = supplied_df.groupBy(STATION).agg(
        expr("count(aqi) = 0 AS is_computed")
    )
    sub_indices = [
        air_index.sub_index(name, name) for name in _get_pollutant_columns(df.columns)
    ]
    aqi_expr = air_index.overall_aqi(sub_indices) if sub_indices else "NULL"
    flagged_df = look_up(supplied_df, station_flags_df, [STATION])
    return with_columns(
        flagged_df, {"aqi": f"IF(is_computed, CAST({aqi_expr} AS DOUBLE), aqi)"}
    )


def add_categories(df: DataFrame) -> DataFrame:
    """Add the display ``category``, its ``color`` and the ``aqi_category`` feature."""
    return with_columns(
        with_columns(df, {"aqi": finite_or_null("aqi")}),
        {
            "category": air_index.category("aqi"),
            "color": air_index.category_color("aqi"),
            "aqi_category": air_index.category_feature("aqi"),
        },
    )


def convert_samples(samples_df: DataFrame) -> DataFrame:
    """Lowercase each sample's pollutant and unit, and add its ``band_unit`` and ``band_value``."""
    normalized_df = with_columns(
        samples_df, {name: ascii_lower(name) for name in ("pollutant", "unit")}
    )
    return with_columns(
        normalized_df,
        {
            "band_unit": air_index.band_unit("pollutant"),
            "band_value": air_index.convert_to_breakpoint_unit(
                "pollutant", "unit", "concentration"
            ),
        },
    )


def index_samples(samples_df: DataFrame) -> DataFrame:
    """Compute the AQI per station and timestamp from the latest sample of each known pollutant."""
    latest_value_aggs = [
        expr(
            f"max_by(band_value, IF(pollutant = {text(name)}, sample_id, NULL)) AS {name}"
        )
        for name in INDEXED_POLLUTANTS
    ]
    readings_df = (
        convert_samples(samples_df)
        .where(f"{TS} IS NOT NULL AND band_unit IS NOT NULL")
        .groupBy(*READING_KEY)
        .agg(*latest_value_aggs)
    )
    pollutant_count_expr = " + ".join(
        f"CAST({name} IS NOT NULL AS INT)" for name in SUB_INDEX_COLUMNS
    )
    return with_columns(
        add_index(readings_df, as_computed), {"n_pollutants": pollutant_count_expr}
    )
