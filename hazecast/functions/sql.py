"""Helpers for building Spark SQL literals and numeric expressions."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

NULL_DOUBLE = "CAST(NULL AS DOUBLE)"
INFINITY = "CAST('Infinity' AS DOUBLE)"
MICROS_PER_HOUR = 3_600_000_000


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection, given SQL expressions keyed by name."""
    if not expressions:
        return df
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def column_list(names: Iterable[str], suffix: str = "") -> str:
    """Quote and comma-separate column names, appending ``suffix`` (e.g. ``DESC``) to each."""
    return ", ".join(f"`{name.replace('`', '``')}` {suffix}".rstrip() for name in names)


def double(value: float) -> str:
    """Return a full-precision double literal."""
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def text(value: str) -> str:
    """Return an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def timestamp(value: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"


def day(value: date | None) -> str:
    """Return a date literal."""
    return "CAST(NULL AS DATE)" if value is None else f"DATE'{value.isoformat()}'"


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return f"array({', '.join(map(text, values))})"


def double_array(values: Iterable[str]) -> str:
    """Build an array of the expressions cast to double, preserving nulls."""
    return f"array({', '.join(f'CAST({value} AS DOUBLE)' for value in values)})"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced tree to limit expression depth."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def is_finite(value: str) -> str:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"coalesce(abs({value}) < {INFINITY}, false)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < {INFINITY}, {value}, NULL)"


def clip(value: str, low: str, high: str) -> str:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def round_float_noise(value: str) -> str:
    """Round to six decimals so floating-point error cannot push a value across a bin boundary."""
    return f"IF(abs({value}) < 1e9, rint({value} * 1e6) / 1e6, {value})"


def to_epoch_micros(ts: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds, independent of the session time zone."""
    seconds = f"unix_date(CAST({ts} AS DATE)) * 86400L + hour({ts}) * 3600L + minute({ts}) * 60L"
    return f"(({seconds}) * 1000000L + CAST(extract(SECOND FROM {ts}) * 1000000 AS BIGINT))"


def from_epoch_micros(micros: str) -> str:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ``; the inverse of ``to_epoch_micros``."""
    return f"(TIMESTAMP_NTZ'1970-01-01' + INTERVAL '0.000001' SECOND * {micros})"


def hash_uniform(columns: Iterable[str], seed: int) -> str:
    """Hash the seed and column values to a deterministic number in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({seed}L, {column_list(columns)}), 11) / {double(2**53)})"
