"""DuckDB reference SQL for the output tables of the streaming queries."""

from hazecast.plans.cleaning_sql import forward_fill_sql, range_filter_sql
from hazecast.plans.features_sql import HISTORY_FEATURES, packed, with_features
from hazecast.plans.forecasting_sql import (
    ANSWER_FORECAST_REQUESTS,
    POINT_IN_TIME_FORECASTS,
)
from hazecast.plans.indexing_sql import INDEX_COLUMNS, category, with_aqi
from hazecast.plans.ingest_sql import COMBINE_AIR_WEATHER
from hazecast.plans.shared_sql import (
    BATCH,
    BATCH_MEASURES,
    DISTINCT_READINGS,
    LATEST_READINGS,
    READINGS,
    expand_template,
    deduplicate_by_reading_key,
)
from hazecast.plans.storage_sql import UPSERTED_RAW_HISTORY
from hazecast.schema import MEASURES

STREAM_INGEST = f"""
    SELECT station_id, ts, ingest_seq, source, {expand_template("#", MEASURES)}, {INDEX_COLUMNS}
    FROM ({with_aqi(range_filter_sql(deduplicate_by_reading_key(READINGS, "ingest_seq")))})"""

STREAM_DEDUPE = f"""
    SELECT station_id, ts, batch_seq, source, {expand_template("#", BATCH_MEASURES)}, aqi, city
    FROM ({deduplicate_by_reading_key(BATCH, "batch_seq")}) ANTI JOIN feature_store USING (station_id, ts)"""

STREAM_DEDUPE_WITH_RECOVERY = STREAM_DEDUPE

_AQI_SERIES = f"""
    SELECT *, aqi_calculated::DOUBLE AS aqi
    FROM ({with_aqi(forward_fill_sql(range_filter_sql("FROM arrivals WHERE NOT is_late")))})"""

STREAM_FEATURES = f"""
    WITH arrivals AS (
        SELECT *, coalesce(ts <= max(ts) OVER (PARTITION BY station_id ORDER BY ingest_seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_late
        FROM ({DISTINCT_READINGS}) WHERE ts IS NOT NULL)
    SELECT ingest_seq, a.station_id, a.ts, a.is_late, aqi,
           {packed(HISTORY_FEATURES)} AS feature_values
    FROM arrivals a LEFT JOIN ({with_features(_AQI_SERIES)}) USING (ingest_seq)"""

STREAM_COMBINE_PAYLOADS = COMBINE_AIR_WEATHER

STREAM_UPSERT_RAW = f"""
    SELECT station_id, ts, line_seq, source, {expand_template("#", MEASURES)} FROM ({UPSERTED_RAW_HISTORY})"""

STREAM_CURRENT_AQI = f"""
    SELECT station_id, ts, ingest_seq, aqi_calculated AS aqi, dominant_pollutant,
           {category("aqi_calculated")} AS category,
           coalesce(aqi_calculated > 200, false) AS is_alert
    FROM ({with_aqi(range_filter_sql(LATEST_READINGS))})
    QUALIFY ts = max(ts) OVER (PARTITION BY station_id)"""

STREAM_FORECAST_REQUESTS = ANSWER_FORECAST_REQUESTS

STREAM_LIVE_SERVING = POINT_IN_TIME_FORECASTS
