"""DuckDB reference SQL for the expected result of each storage operation."""

from hazecast.plans.ingest_sql import CONFORM_SCHEMA
from hazecast.plans.shared_sql import (
    BATCH_MEASURES,
    LATEST_BATCH,
    LATEST_READINGS,
    LATEST_STORED,
    RUN_TIME,
    STORE,
    STORED_MEASURES,
    expand_template,
    deduplicate_by_reading_key,
)
from hazecast.schema import MEASURES


def merged(target: str, source: str) -> str:
    """Build SQL that upserts ``source`` into ``target`` and adds each row's merge ``action``.

    Columns are matched by name, and the source row takes precedence on a key conflict.
    """
    return f"""
        SELECT *, CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER same_time > 1 THEN 'updated'
                       ELSE 'inserted' END AS action
        FROM (SELECT *, false AS is_new FROM ({target})
              UNION ALL BY NAME SELECT *, true AS is_new FROM ({source}))
        WINDOW same_time AS (PARTITION BY station_id, ts)
        QUALIFY is_new = max(is_new) OVER same_time"""


EXPORT_STORE_CSV = f"""
    SELECT station_id, ts, nullif(source, '') AS source, {expand_template("#", STORED_MEASURES)}, aqi,
           nullif(city, '') AS city, inserted_at,
           json_merge_patch('{{}}', to_json(metadata))::VARCHAR AS metadata
    FROM ({STORE})"""

COMPACT_DUPLICATES = """
    SELECT doc_id, station_id, ts, aqi, inserted_at,
           count(*) OVER (PARTITION BY station_id, ts) - 1 AS removed_rows
    FROM feature_store
    QUALIFY row_number() OVER (
        PARTITION BY station_id, ts ORDER BY inserted_at DESC, doc_id DESC) = 1"""

DELETE_CONSTANT_AQI = """
    SELECT doc_id, station_id, ts, aqi FROM feature_store WHERE aqi IS DISTINCT FROM 150"""

TRUNCATE_STORE = """
    SELECT count(*) AS rows_deleted, 0::BIGINT AS rows_after,
           (SELECT count(*) FROM (DESCRIBE feature_store))::INT AS columns_after
    FROM feature_store"""

UPSERTED_RAW_HISTORY = merged(
    LATEST_READINGS, deduplicate_by_reading_key(CONFORM_SCHEMA, "line_seq DESC")
)

UPSERT_RAW = f"""
    SELECT station_id, ts, source, {expand_template("#", MEASURES)}, action FROM ({UPSERTED_RAW_HISTORY})"""

UPSERT_FEATURES = f"""
    SELECT station_id, ts, source, {expand_template("#", MEASURES)}, aqi, city, inserted_at, action
    FROM ({merged(LATEST_STORED, LATEST_BATCH)})"""

APPEND_NEW_FEATURES = f"""
    SELECT station_id, ts, source, {expand_template("#", BATCH_MEASURES)}, aqi, city, {RUN_TIME} AS inserted_at
    FROM ({LATEST_BATCH}) ANTI JOIN feature_store USING (station_id, ts)"""

SCAN_FEATURES = """
    SELECT * EXCLUDE (doc_id, metadata) FROM feature_store
    WHERE ts BETWEEN TIMESTAMP '2024-02-15' AND TIMESTAMP '2024-04-01'"""

SCAN_UPDATED_STORE = f"""
    SELECT station_id, ts, source, {expand_template("#", MEASURES)}, aqi, city, inserted_at
    FROM (FROM feature_store UNION ALL BY NAME {APPEND_NEW_FEATURES})
    WHERE ts BETWEEN {RUN_TIME} - INTERVAL 7 DAYS AND {RUN_TIME}"""

LATEST_ROWS = """
    SELECT station_id,
           row_number() OVER (PARTITION BY station_id ORDER BY ts DESC NULLS LAST, doc_id DESC)::INT
               AS row_rank,
           doc_id, ts, aqi, pm25
    FROM feature_store QUALIFY row_rank <= 24"""

RUN_AUDIT = f"""
    SELECT 'hourly_feature_job' AS job_name,
           unnest([{RUN_TIME}, {RUN_TIME} + INTERVAL 1 HOUR]) AS executed_at, station_id, city,
           num_records, (SELECT count(*) FROM (DESCRIBE feature_batch))::INT AS num_features
    FROM (SELECT station_id, count(*) AS num_records FROM feature_batch GROUP BY ALL)
    LEFT JOIN stations USING (station_id)"""
