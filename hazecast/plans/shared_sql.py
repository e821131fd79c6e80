"""Shared helpers for the DuckDB reference SQL of the named queries.

The SQL modules reuse the library's constants but none of its logic, so they can validate it
independently.
"""

from collections.abc import Iterable

from hazecast.schema import MEASURES

STORED_MEASURES = tuple(name for name in MEASURES if name != "co")
BATCH_MEASURES = tuple(name for name in MEASURES if name != "so2")

RUN_TIME = "TIMESTAMP '2024-04-10 12:00:00'"
RUN_DATE = "DATE '2024-04-10'"
STATION_TIME_WINDOW = "PARTITION BY station_id ORDER BY ts"


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", str(name)) for name in names)


def nullify_non_finite(table: str, columns: Iterable[str]) -> str:
    """Build SQL that replaces NaN and infinite values in ``columns`` with NULL."""
    return f"SELECT * REPLACE ({expand_template('IF(isfinite(#), #, NULL) AS #', columns)}) FROM {table}"


def deduplicate_by_reading_key(query: str, order_by: str) -> str:
    """Build SQL that keeps the first row by ``order_by`` per station and non-null timestamp."""
    return f"""
        SELECT * FROM ({query}) WHERE ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY {order_by}) = 1"""


READINGS = nullify_non_finite("readings", MEASURES)
STORE = nullify_non_finite("feature_store", (*STORED_MEASURES, "aqi"))
BATCH = nullify_non_finite("feature_batch", (*BATCH_MEASURES, "aqi"))

DISTINCT_READINGS = f"SELECT DISTINCT * FROM ({READINGS})"
LATEST_READINGS = deduplicate_by_reading_key(READINGS, "ingest_seq DESC")
LATEST_STORED = deduplicate_by_reading_key(STORE, "inserted_at DESC, doc_id DESC")
LATEST_BATCH = deduplicate_by_reading_key(BATCH, "batch_seq DESC")
