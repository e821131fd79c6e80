"""Parse text readings into the typed raw schema."""

from pyspark.sql import DataFrame

from hazecast.functions.parsing import parse_number, parse_timestamp
from hazecast.functions.sql import NULL_DOUBLE
from hazecast.schema import MEASURES, STATION, TS
from hazecast.scratch import materialize
from hazecast.sources.rejects import ValidationResult

LINE_ORDER = ("line_seq",)


def _build_cast_exprs(lines_df: DataFrame) -> list[str]:
    columns = set(lines_df.columns)
    return [
        *LINE_ORDER,
        STATION,
        f"{parse_timestamp(TS)} AS {TS}",
        "source" if "source" in columns else "CAST(NULL AS STRING) AS source",
        *(
            f"{parse_number(name) if name in columns else NULL_DOUBLE} AS {name}"
            for name in MEASURES
        ),
    ]


def conform_lines(lines_df: DataFrame) -> DataFrame:
    """Cast to the raw schema, dropping extra columns. Unparseable or missing values become null."""
    return lines_df.selectExpr(*_build_cast_exprs(lines_df))


def validate_lines(lines_df: DataFrame) -> ValidationResult:
    """Cast to the raw schema and reject lines without a parseable timestamp."""
    typed_df = materialize(
        lines_df.selectExpr(f"{TS} AS ts_text", *_build_cast_exprs(lines_df)), "lines"
    )
    return ValidationResult(
        typed_df.where(f"{TS} IS NOT NULL").drop("ts_text"),
        typed_df.where(f"{TS} IS NULL").selectExpr(
            *LINE_ORDER, STATION, "ts_text", "'no readable time' AS reason"
        ),
    )
