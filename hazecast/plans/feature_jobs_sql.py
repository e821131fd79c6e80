"""DuckDB reference SQL for the feature jobs."""

from hazecast.plans.cleaning_sql import cleaned
from hazecast.plans.features_sql import FEATURE_VALUES, TARGETS, with_features
from hazecast.plans.indexing_sql import INDEX_COLUMNS, with_aqi_after_rounding
from hazecast.plans.ingest_sql import (
    BACKFILL_RANGE,
    COMBINE_AIR_WEATHER,
    ESTIMATE_FROM_WEATHER,
)
from hazecast.plans.shared_sql import (
    LATEST_READINGS,
    READINGS,
    RUN_TIME,
    expand_template,
)
from hazecast.plans.storage_sql import merged
from hazecast.schema import MEASURES

_COLUMNS = f"""
    station_id, ts, source, {expand_template("#", MEASURES)}, {INDEX_COLUMNS}, aqi, {FEATURE_VALUES},
    aqi_category, city, {RUN_TIME} AS run_date"""


def _features_sql(cleaned_sql: str) -> str:
    aqi_sql = f"SELECT *, aqi_calculated::DOUBLE AS aqi FROM ({with_aqi_after_rounding(cleaned_sql)})"
    return f"""
        SELECT f.*, city FROM ({with_features(aqi_sql, "round(wind_direction, 6)")}) f
        LEFT JOIN stations USING (station_id)"""


def _incremental_load_sql(batch_sql: str) -> str:
    return f"""
        WITH history AS MATERIALIZED ({merged(LATEST_READINGS, batch_sql)})
        SELECT f.*, NOT EXISTS (
            FROM feature_store s WHERE s.station_id = f.station_id AND s.ts = f.ts) AS inserted
        FROM ({_features_sql(cleaned("FROM history", "FROM history"))}) f WHERE is_new"""


HOURLY_FEATURE_JOB = (
    f"SELECT {_COLUMNS}, inserted FROM ({_incremental_load_sql(COMBINE_AIR_WEATHER)})"
)

BACKFILL_JOB = f"""
    SELECT {_COLUMNS}, ts AS backfill_date, inserted
    FROM ({_incremental_load_sql(f"FROM ({ESTIMATE_FROM_WEATHER}) WHERE ts >= DATE '2023-04-10'")})"""

_PENDING_BACKFILL_ROWS = f"""
    SELECT e.* FROM ({ESTIMATE_FROM_WEATHER}) e JOIN ({BACKFILL_RANGE}) USING (station_id)
    WHERE ts::DATE BETWEEN start_date AND end_date"""

RESUME_BACKFILL_JOB = f"""
    SELECT station_id, start_date, end_date, count(ts) AS loaded_rows,
           count(*) FILTER (inserted) AS inserted_rows, max(ts) AS last_loaded_ts,
           avg(aqi) AS mean_aqi, arg_max_null(aqi_rolling_mean_48h, ts) AS last_mean_48h,
           coalesce(max(ts)::DATE + 1, start_date) AS next_start_date
    FROM ({BACKFILL_RANGE}) LEFT JOIN ({_incremental_load_sql(_PENDING_BACKFILL_ROWS)}) USING (station_id)
    GROUP BY station_id, start_date, end_date"""

REBUILD_FEATURES_JOB = f"""
    SELECT {_COLUMNS}, {TARGETS} FROM ({_features_sql(cleaned(LATEST_READINGS, READINGS))})"""

REPAIR_STORE_JOB = f"""
    WITH survivors AS (
        FROM feature_store WHERE aqi IS DISTINCT FROM 150
        QUALIFY row_number() OVER (
            PARTITION BY station_id, ts ORDER BY inserted_at DESC, doc_id DESC) = 1)
    SELECT station_id, ts, source, aqi, city, inserted_at, 'kept' AS action FROM survivors
    UNION ALL
    SELECT station_id, ts, source, aqi, city, {RUN_TIME},
           IF(EXISTS (FROM feature_store s WHERE s.station_id = r.station_id AND s.ts = r.ts),
              'replaced', 'added')
    FROM ({REBUILD_FEATURES_JOB}) r ANTI JOIN survivors USING (station_id, ts)"""
