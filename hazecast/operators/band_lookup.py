"""Range lookup of concentrations against any number of custom, possibly overlapping bands.

Band endpoints split each pollutant's scale into elementary intervals: each endpoint and the open
interval after it. No band ends inside an interval, so its first matching band can be precomputed.
Samples are then matched to intervals by traversing a search tree, with one equi-join per level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from hazecast.functions import air_index
from hazecast.functions.parsing import ascii_lower
from hazecast.functions.sql import double, is_finite
from hazecast.operators.hot_keys import look_up
from hazecast.operators.intervals import match_covering_ranges
from hazecast.operators.profiles import aggregate
from hazecast.operators.series import RunningAggregate, Series
from hazecast.scratch import materialize

# Search tree levels with at most this many entries are broadcast.
MAX_BROADCAST_ENTRIES = 200_000

FAN_OUT = 32

_NODE = ["pollutant", "node"]


def look_up_bands(samples: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each sample's ``band_id`` and ``sub_index`` on a custom scale.

    Where bands overlap, the first takes precedence. Values above the pollutant's last band get the
    maximum index, and values in a gap get null. Samples without a pollutant or a valid
    concentration bypass the joins and get nulls.
    """
    is_valid = (
        f"pollutant IS NOT NULL AND {is_finite('concentration')} AND concentration >= 0"
    )
    valid_df = samples.where(is_valid).selectExpr(
        "sample_id",
        f"{ascii_lower('pollutant')} AS pollutant",
        "concentration AS level",
    )
    matched_df = _with_interval(valid_df, build_elementary_intervals(bands)).selectExpr(
        "sample_id",
        "level",
        "IF(level = found.start, found.band_at, found.band_after) AS b",
        "level > found.top AS is_above",
    )
    slope_expr = (
        "(CAST(b.index_high AS DOUBLE) - b.index_low) / (b.conc_high - b.conc_low)"
    )
    index_expr = (
        f"CASE WHEN b IS NULL THEN IF(is_above, {double(air_index.MAX_AQI)}, NULL) "
        "WHEN b.conc_low = b.conc_high THEN b.index_low "
        f"ELSE rint({slope_expr} * (level - b.conc_low) + b.index_low) END"
    )
    indexed_df = matched_df.selectExpr(
        "sample_id", "b.band_id", f"try_cast({index_expr} AS INT) AS sub_index"
    )
    invalid_df = samples.where(f"NOT ({is_valid})").select("sample_id")
    return indexed_df.unionByName(invalid_df, allowMissingColumns=True)


def build_elementary_intervals(bands: DataFrame) -> DataFrame:
    """Return one row per pollutant and band endpoint (``start``), with a zero-based ``rank``.

    ``band_at`` is the first band containing the endpoint, and ``band_after`` the first containing
    the values between it and the next. ``top`` is the upper bound of the pollutant's last band.
    Intervals are numbered ``2 * rank`` and ``2 * rank + 1``. Each band's range is decomposed into
    a few aligned power-of-two blocks, so a wide band costs no more than a narrow one.
    """
    endpoints = bands.selectExpr("*", "explode(array(conc_low, conc_high)) AS start")
    endpoints = aggregate(
        endpoints,
        ["pollutant", "start"],
        "max(struct(band_id, conc_high)) AS last_band",
    )
    ranked = (
        Series.of(endpoints, ["pollutant"], ["start"])
        .with_running({"count": RunningAggregate("sum", "1")})
        .with_totals({"last_of_all": "max(last_band)"})
        .rows()
        .selectExpr(
            "pollutant", "start", "count - 1 AS rank", "last_of_all.conc_high AS top"
        )
    )
    starts = materialize(ranked, "band-ends")

    ranges = bands
    for bound_col, position_expr in (
        ("conc_low", "2 * rank AS first"),
        ("conc_high", "2 * rank + 1 AS stop"),
    ):
        ranges = ranges.join(
            starts.selectExpr("pollutant", f"start {bound_col}", position_expr),
            ["pollutant", bound_col],
        )
    ranges = ranges.selectExpr(
        "*", "struct(band_id, conc_low, conc_high, index_low, index_high) value"
    )
    points = starts.selectExpr("*", "explode(array(2 * rank, 2 * rank + 1)) AS place")
    matched_df = match_covering_ranges(
        points, ranges, ["pollutant"], 2 * _get_max_rank(starts) + 1
    )
    first_band_exprs = (
        "min(value) FILTER (WHERE place % 2 = 0) AS band_at",
        "min(value) FILTER (WHERE place % 2 = 1) AS band_after",
    )
    return materialize(
        aggregate(matched_df, starts.columns, *first_band_exprs), "intervals"
    )


def _get_max_rank(df: DataFrame) -> int:
    return df.agg(F.max("rank")).first()[0] or 0


def _with_interval(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``found``: the last of the pollutant's intervals that starts at or below ``level``."""
    strides, max_rank = [1], _get_max_rank(intervals)
    while strides[-1] * FAN_OUT <= max_rank:
        strides.append(strides[-1] * FAN_OUT)

    df = samples.selectExpr("*", "0L AS node")
    for stride in reversed(strides):
        fields = "start, top, band_at, band_after" if stride == 1 else "start"
        entries = intervals.where(f"rank % {stride} = 0").selectExpr(
            "pollutant",
            f"rank div {stride * FAN_OUT} AS node",
            f"struct(rank, {fields}) AS entry",
        )
        nodes = aggregate(
            entries, _NODE, "sort_array(collect_list(entry), false) AS entries"
        )
        if entries.count() <= MAX_BROADCAST_ENTRIES:
            df = df.join(broadcast(nodes), _NODE, "left")
        else:
            df = look_up(materialize(df, "samples"), nodes, _NODE)
        match_expr = "get(filter(entries, entry -> entry.start <= level), 0) AS found"
        child_expr = f"coalesce(found.rank, 0) div {stride} AS node"
        df = df.selectExpr(*samples.columns, match_expr).selectExpr("*", child_expr)
    return df
