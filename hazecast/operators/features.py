"""Model features: lags, rolling statistics, exponential moving averages (EMAs) and targets.

Names end in ``h`` because stations report hourly, but the windows are row-based. See
``time_windows`` for time-based windows.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from hazecast.functions import air_index, row_features
from hazecast.functions.sql import column_list, double_array, with_columns
from hazecast.operators.cleaning import build_station_series
from hazecast.operators.ema import EmaSpec
from hazecast.operators.hot_keys import collect_key_stats
from hazecast.operators.moving import (
    last_row_statistics,
    moving_statistics_by_period,
    with_moving_statistics,
)
from hazecast.operators.series import BoundedWindowSpec, Series
from hazecast.operators.trailing import RollingStat
from hazecast.schema import MEASURES, READING_KEY, STATION, TS

ROWS_PER_DAY = 24
FORECAST_DAYS = 3

# Lags, window lengths and spans, in rows.
AQI_LAGS = (1, 3, 6, 12, 24)
AQI_WINDOWS = (6, 12, 24, 48)
WEATHER_WINDOWS = (6, 12, 24)
AQI_AVERAGES = EmaSpec("aqi", {f"aqi_ema_{span}h": span for span in (6, 12, 24)})

TRENDED_WEATHER = ("pressure", "temperature", "humidity", "wind_speed")

# Maximum lookback of any lag or rolling statistic, in rows.
HISTORY_ROWS = max(*AQI_LAGS, max(AQI_WINDOWS + WEATHER_WINDOWS) - 1)

_IS_WANTED = "_is_wanted"


def _get_trend_columns(columns: Collection[str]) -> list[str]:
    return [name for name in ("aqi", *TRENDED_WEATHER) if name in columns]


def _lags_sql(columns: Collection[str], window: str) -> dict[str, str]:
    return _build_lag_expressions(
        columns, lambda name, offset: f"lag({name}, {offset}) OVER ({window})"
    )


def _build_lag_expressions(
    columns: Collection[str], lag_sql: Callable[[str, int], str]
) -> dict[str, str]:
    """Build lag and change expressions, using ``lag_sql(column, offset)`` for lagged values."""
    lags = {}
    if "aqi" in columns:
        lags = {f"aqi_lag_{offset}h": lag_sql("aqi", offset) for offset in AQI_LAGS}
        lags["aqi_lag1"] = lags["aqi_lag_1h"]
    for name in _get_trend_columns(columns):
        previous = lag_sql(name, 1)
        lags[f"{name}_change"] = f"{name} - {previous}"
        lags[f"{name}_change_rate"] = row_features.safe_ratio(
            f"{name} - {previous}", previous
        )
    return lags


def _lags_from_rolling_stats(
    columns: Collection[str],
) -> tuple[dict[str, str], dict[str, RollingStat]]:
    """Return lag and change SQL without window functions, and the rolling statistics it needs."""
    lag_stats = {}

    def register_lag(name: str, offset: int) -> str:
        lag_stats[f"_{name}_{offset}_back"] = RollingStat(name, "oldest", offset + 1)
        return f"_{name}_{offset}_back"

    return _build_lag_expressions(columns, register_lag), lag_stats


def _trailing(columns: Collection[str]) -> dict[str, RollingStat]:
    return {
        f"{name}_rolling_{statistic}_{window_size}h": RollingStat(
            name, statistic, window_size
        )
        for name in _get_trend_columns(columns)
        for window_size in (AQI_WINDOWS if name == "aqi" else WEATHER_WINDOWS)
        for statistic in (
            ("mean", "std", "max", "min") if name == "aqi" else ("mean", "std")
        )
    }


def _targets_sql(days: int, window: str) -> dict[str, str]:
    return {
        f"aqi_target_day_{day}": f"lead(aqi, {day * ROWS_PER_DAY}) OVER ({window})"
        for day in range(1, days + 1)
    }


def _base_row_features_sql(
    columns: Collection[str], computed_values: bool = False
) -> dict[str, str]:
    return (
        row_features.calendar_features(TS)
        | row_features.interaction_features(columns)
        | row_features.wind_features(columns, computed_values)
    )


def trend_names(column: str) -> list[str]:
    """Return the names of a column's lag, change and rolling features."""
    return [*_lags_sql([column], ""), *_trailing([column])]


# Feature names in code-point order, which is the layout of packed ``feature_values`` arrays.
HISTORY_FEATURES = tuple(
    sorted(
        sum(map(trend_names, ("aqi", *TRENDED_WEATHER)), start=list(AQI_AVERAGES.spans))
    )
)
NUMERIC_FEATURES = tuple(sorted([*HISTORY_FEATURES, *_base_row_features_sql(MEASURES)]))
TARGETS = tuple(_targets_sql(FORECAST_DAYS, ""))


def feature_names(columns: Collection[str]) -> tuple[str, ...]:
    """Return the names of the numeric features that can be derived from the given columns."""
    names = {
        *_lags_sql(columns, ""),
        *_trailing(columns),
        *_base_row_features_sql(columns),
    }
    return tuple(sorted(names.union(AQI_AVERAGES.spans if "aqi" in columns else ())))


def packed(names: Sequence[str] = NUMERIC_FEATURES) -> str:
    """Return the select expression that packs feature columns into the ``feature_values`` array."""
    return f"{double_array(names)} AS feature_values"


def _build_lag_target_spec(
    columns: Collection[str], target_days: int = 0
) -> BoundedWindowSpec:
    days = target_days if "aqi" in columns else 0
    return BoundedWindowSpec(
        lambda window: _lags_sql(columns, window) | _targets_sql(days, window),
        _get_trend_columns(columns),
        before=max(AQI_LAGS),
        after=days * ROWS_PER_DAY,
    )


def add_lags(series: Series) -> Series:
    """Add AQI lags and the row-over-row changes of the AQI and weather columns."""
    return series.with_nearby(_build_lag_target_spec(series.columns))


def add_rolling_stats(series: Series) -> Series:
    """Add rolling statistics for the AQI and weather columns present in the series."""
    return with_moving_statistics(series, _trailing(series.columns))


def add_emas(series: Series) -> Series:
    """Add exponential moving averages of the AQI over the full history."""
    return with_moving_statistics(series, {}, AQI_AVERAGES)


def add_daily_mean(series: Series) -> Series:
    """Add only ``aqi_rolling_mean_24h``; a sliding window frame is cheaper for a single mean."""
    preceding_rows = ROWS_PER_DAY - 1

    def mean_sql(window: str) -> dict[str, str]:
        return {
            "aqi_rolling_mean_24h": f"avg(aqi) OVER ({window} ROWS {preceding_rows} PRECEDING)"
        }

    return series.with_nearby(
        BoundedWindowSpec(mean_sql, ["aqi"], before=preceding_rows)
    )


def add_targets(series: Series, days: int = FORECAST_DAYS) -> Series:
    """Add AQI targets for 1 to ``days`` days ahead. A series without ``aqi`` is unchanged."""
    if "aqi" not in series.columns:
        return series
    return series.with_nearby(
        BoundedWindowSpec(
            partial(_targets_sql, days), ["aqi"], after=days * ROWS_PER_DAY
        )
    )


def add_history_features(
    series: Series, target_days: int = 0, resume_at: str | None = None
) -> Series:
    """Add all lookback features. See ``with_moving_statistics`` for ``resume_at``."""
    columns = series.columns
    ema_spec = AQI_AVERAGES if "aqi" in columns else None
    lag_spec = _build_lag_target_spec(columns, target_days)
    return with_moving_statistics(
        series, _trailing(columns), ema_spec, lag_spec, resume_at
    )


def add_window_features(series: Series, emit: str) -> Series:
    """Return the rows matching the SQL condition ``emit``, with lags and rolling statistics."""
    columns = series.columns
    return with_moving_statistics(
        series, _trailing(columns), nearby=_build_lag_target_spec(columns), emit=emit
    )


def add_features(
    series: Series, target_days: int = FORECAST_DAYS, computed_values: bool = False
) -> Series:
    """Add the targets and every feature (up to 87) whose input columns are present.

    ``target_days=0`` omits the targets. Set ``computed_values`` for cleaned measures.
    """
    return _add_row_features(add_history_features(series, target_days), computed_values)


def _add_row_features(series: Series, computed_values: bool = False) -> Series:
    return series.with_columns(_row_features_sql(series.columns, computed_values))


def _row_features_sql(
    columns: Collection[str], computed_values: bool
) -> dict[str, str]:
    category_expr = (
        {"aqi_category": air_index.category_feature("aqi")} if "aqi" in columns else {}
    )
    return _base_row_features_sql(columns, computed_values) | category_expr


def _features_from_context(context: Series, computed_values: bool = False) -> DataFrame:
    """Compute non-EMA features for the flagged rows. ``context`` must include their lookback."""
    selected = add_window_features(context, emit=_IS_WANTED)
    return _add_row_features(selected.drop(_IS_WANTED), computed_values).rows()


def last_row_features(tails: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute non-EMA features for each key's latest row, given the key's most recent rows."""
    lags, lag_stats = _lags_from_rolling_stats(tails.columns)
    latest_df = last_row_statistics(
        tails, keys, [TS], _trailing(tails.columns) | lag_stats
    )
    lagged_df = with_columns(latest_df, lags).drop(*lag_stats)
    return with_columns(
        lagged_df, _row_features_sql(tails.columns, computed_values=False)
    )


def compute_features_where(
    series: Series, condition: str, computed_values: bool = False
) -> DataFrame:
    """Return the ``add_features`` output, without targets, for rows matching a SQL condition.

    EMAs run over the full history, but most rows carry only their key, timestamp and AQI.
    Lags and rolling statistics use only the matching rows and the ``HISTORY_ROWS`` before each.
    """
    flagged = series.with_columns({_IS_WANTED: f"coalesce({condition}, false)"})
    ema_input_cols = {*series.layout.keys, *series.layout.order, "aqi"}
    payload_cols = [name for name in flagged.columns if name not in ema_input_cols]

    def payload_sql(window: str) -> dict[str, str]:
        lookahead = f"{window} ROWS BETWEEN CURRENT ROW AND {HISTORY_ROWS} FOLLOWING"
        payload = f"array(struct({column_list(payload_cols)}))"
        return {
            "_luggage": f"IF(max({_IS_WANTED}) OVER ({lookahead}), {payload}, NULL)"
        }

    context = flagged.with_nearby(
        BoundedWindowSpec(payload_sql, [_IS_WANTED], after=HISTORY_ROWS)
    ).drop(*payload_cols)
    if "aqi" in series.columns:
        context = with_moving_statistics(
            context, {}, AQI_AVERAGES, emit="_luggage IS NOT NULL"
        )
    context = context.transform(lambda df: df.selectExpr("*", "inline(_luggage)"))
    return _features_from_context(context.drop("_luggage"), computed_values)


def compute_features_by_day(
    series: Series, condition: str, computed_values: bool = False, target_days: int = 0
) -> DataFrame:
    """Return the ``add_features`` output for rows matching a SQL condition, partitioned by day.

    EMAs and targets are computed over the full series. Matching rows are then shuffled by day
    with their ``HISTORY_ROWS`` preceding values, and all other features are added afterwards. The
    result can be written without repartitioning, and no row is shuffled at its full width.
    """
    columns = series.columns
    if not _get_trend_columns(columns):
        return _add_row_features(series.where(condition), computed_values).rows()

    ema_spec, days = (AQI_AVERAGES, target_days) if "aqi" in columns else (None, 0)
    (lags, lag_stats), rolling_stats = _lags_from_rolling_stats(columns), _trailing(
        columns
    )
    target_spec = BoundedWindowSpec(
        partial(_targets_sql, days),
        _get_trend_columns(columns),
        after=days * ROWS_PER_DAY,
    )
    df = moving_statistics_by_period(
        series,
        f"CAST({TS} AS DATE)",
        condition,
        rolling_stats | lag_stats,
        ema_spec,
        target_spec,
    )
    names = (
        *columns,
        *(ema_spec.spans if ema_spec else ()),
        *lags,
        *_targets_sql(days, ""),
        *rolling_stats,
    )
    select_exprs = {
        n: f"{lags[n]} AS {n}" if n in lags else column_list([n]) for n in names
    }
    return with_columns(
        df.selectExpr(*select_exprs.values()),
        _row_features_sql(columns, computed_values),
    )


def compute_features_for_keys(series: Series, keys: DataFrame) -> DataFrame:
    """Run ``compute_features_where`` for the station and timestamp pairs in ``keys``."""
    keys_df = keys.select(*READING_KEY).distinct().selectExpr("*", "true AS _is_chosen")
    flagged = series.transform(lambda df: df.join(keys_df, list(READING_KEY), "left"))
    return compute_features_where(flagged, "_is_chosen").drop("_is_chosen")


def compute_latest_features(
    store: DataFrame, columns: Sequence[str], key: str = STATION
) -> DataFrame:
    """Return ``columns`` and their features for the latest row of each ``key``.

    Only the most recent timestamps are shuffled with all their columns, since Spark also applies
    the rank limit before the shuffle. EMAs read the full history, but only its AQI values.
    """
    timestamped_df = store.where(f"{TS} IS NOT NULL")
    key_stats = collect_key_stats(timestamped_df, [key])
    rank_expr = f"dense_rank() OVER (PARTITION BY {key} ORDER BY {TS} DESC) AS _age"
    recent_df = timestamped_df.selectExpr("*", rank_expr).where(
        f"_age <= {HISTORY_ROWS + 1}"
    )
    flagged_df = recent_df.selectExpr("*", f"_age = 1 AS {_IS_WANTED}")
    context = build_station_series(
        flagged_df, [*columns, _IS_WANTED], key, key_stats._replace(hot=None)
    )
    features_df = _features_from_context(context)
    if "aqi" not in columns:
        return features_df

    next_ts_spec = BoundedWindowSpec(
        lambda window: {"_next": f"lead({TS}) OVER ({window})"}, [TS], after=1
    )
    history = build_station_series(timestamped_df, ["aqi"], key, key_stats)
    emas = with_moving_statistics(
        history, {}, AQI_AVERAGES, next_ts_spec, emit="_next IS NULL"
    )
    return features_df.join(emas.rows().select(key, *AQI_AVERAGES.spans), key)
