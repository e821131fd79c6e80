"""Strict parsing of timestamps, numbers and names from strings. Invalid input becomes null."""

from string import ascii_lowercase, ascii_uppercase

from hazecast.functions.sql import finite_or_null, text

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"[0-9]{2}:[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"([T ]" + _HOUR_MINUTE_PATTERN + r"(:[0-9]{2}(\.[0-9]{1,6})?)?)?"
)
_NUMBER_PATTERN = r"[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?"


def matches(value: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    anchored = text(rf"\A(?:{pattern})\z")
    return f"({value} RLIKE {anchored})"


def parse_timestamp(value: str) -> str:
    """Trim and parse a valid date with an optional time of minute to microsecond precision."""
    trimmed = f"trim({value})"
    return f"IF({matches(trimmed, _TIMESTAMP_PATTERN)}, try_cast({trimmed} AS TIMESTAMP_NTZ), NULL)"


def parse_minute_timestamp(value: str) -> str:
    """Parse a valid timestamp in the exact format ``yyyy-MM-ddTHH:mm``."""
    return f"IF({matches(value, f'{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}')}, try_cast({value} AS TIMESTAMP_NTZ), NULL)"


def parse_number(value: str) -> str:
    """Trim and parse a finite number with an optional sign, decimal point and exponent."""
    trimmed = f"trim({value})"
    return f"IF({matches(trimmed, _NUMBER_PATTERN)}, {finite_or_null(f'try_cast({trimmed} AS DOUBLE)')}, NULL)"


def ascii_lower(value: str) -> str:
    """Lowercase ASCII letters only, so Unicode case mapping cannot produce a known name."""
    return f"translate({value}, '{ascii_uppercase}', '{ascii_lowercase}')"
