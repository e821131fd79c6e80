"""Assemble CSV records from lines read in parallel, with support for multiline quoted fields.

Whether a line break ends a record depends on all preceding quotes. However, a line can only
preserve the in-quotes state, toggle it, or reset it to a fixed value, which can happen with a stray
quote in an unquoted field. The state after a line therefore follows from the parity of the toggles
since the last reset, which running aggregates can compute in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.functions.parsing import matches
from hazecast.functions.sql import text
from hazecast.operators.hot_keys import look_up
from hazecast.operators.profiles import aggregate
from hazecast.operators.series import RunningAggregate, Series
from hazecast.scratch import materialize

# Cap the lines per intermediate file so that even a single task's output is parsed in parallel.
LINES_PER_FILE = 2**16

# A field may start with a quoted section, in which a doubled quote is an escaped quote. Possessive
# quantifiers prevent backtracking, so matching runs in linear time without growing the stack.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'
_CLOSED = rf"{_FIELD}(?:,{_FIELD})*+"


def split_fields(record_expr: str) -> str:
    """Build SQL that splits a record into unquoted fields. Most have no quotes and skip parsing."""
    quoted_pattern = text(r'(?s)\A"((?:[^"]++|"")*+)"(.*)')
    unquote_expr = (
        f"""IF(startswith(cell, '"'), replace(regexp_extract(cell, {quoted_pattern}, 1), '""', '"') """
        f"|| regexp_extract(cell, {quoted_pattern}, 2), cell)"
    )
    fields_expr = f"regexp_extract_all({record_expr} || ',', {text(f'({_FIELD}),')}, 1)"
    return (
        f"""IF(contains({record_expr}, '"'), transform({fields_expr}, cell -> {unquote_expr}), """
        f"split({record_expr}, ','))"
    )


def assemble_records(lines_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return every non-empty ``record`` and its ``place``, backed by a materialized table.

    ``lines_df`` holds each file's ``line`` values, split on line feeds, with a ``place`` sort key
    of any orderable type. If a file ends inside a quoted field, its last record is null.
    """
    keys = list(file_keys)
    opens_quote_expr = (
        f"""contains(line, '"') AND NOT {matches("line", _CLOSED)} AS _opens"""
    )
    lines_df = materialize(
        lines_df.selectExpr(*keys, "place", "line", opens_quote_expr),
        "lines",
        LINES_PER_FILE,
    )
    open_quote_df = lines_df.where("_opens")
    if not open_quote_df.isEmpty():
        flagged_df = look_up(
            lines_df, open_quote_df.selectExpr(*keys, "true AS _spans").distinct(), keys
        )
        single_line_df = flagged_df.where("_spans IS NULL").select(
            *keys, "place", "line"
        )
        merged_df = _merge_multiline_records(
            flagged_df.where("_spans").drop("_spans"), keys
        )
        lines_df = materialize(
            single_line_df.union(merged_df), "records", LINES_PER_FILE
        )
    record_expr = (
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
    )
    return lines_df.selectExpr(*keys, "place", record_expr).where(
        "record IS DISTINCT FROM ''"
    )


def _merge_multiline_records(lines_df: DataFrame, keys: list[str]) -> DataFrame:
    """Concatenate each record's lines into one row, keeping the ``place`` of its last line."""
    stays_open_expr = f"NOT {matches("""'"' || line""", _CLOSED)}"
    reset_offset_expr = "IF(_opens = _stays_open, int(_opens) - _flips, NULL)"
    record_end_expr = "IF((coalesce(_settled, 0) + _flips) % 2 = 0, place, NULL)"
    with_record_end_df = (
        Series.of(lines_df, keys, ["place"])
        .with_columns({"_stays_open": stays_open_expr})
        .with_running(
            {"_flips": RunningAggregate("sum", "int(_opens AND NOT _stays_open)")}
        )
        .with_running({"_settled": RunningAggregate("nearest", reset_offset_expr)})
        .with_running(
            {"_end": RunningAggregate("nearest", record_end_expr, from_end=True)}
        )
        .rows()
    )
    collect_lines_expr = "collect_list(IF(_end IS NULL, NULL, struct(place, line)))"
    merged_line_expr = rf"IF(_end IS NULL, NULL, array_join(sort_array({collect_lines_expr}).line, '\n')) AS line"
    return aggregate(
        with_record_end_df, [*keys, "_end"], "max(place) AS place", merged_line_expr
    ).drop("_end")
