"""Readers for station CSV backups, whose schemas vary between files.

Spark's CSV reader applies one column order to all files, cannot reject a file as a whole, and
reads each multiline file in a single task. Backups are therefore read as text lines, from a
directory or from a table of files, and parsed with built-in string functions.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hazecast.functions.parsing import parse_number, parse_timestamp
from hazecast.functions.sql import text, string_array, with_columns
from hazecast.operators.cleaning import deduplicate_by_timestamp
from hazecast.operators.hot_keys import look_up
from hazecast.operators.profiles import aggregate
from hazecast.schema import (
    MEASURES,
    READING_KEY,
    STATION,
    TS,
    UnusableDataError,
    get_existing_columns,
)
from hazecast.scratch import materialize
from hazecast.sources.csv_records import assemble_records, split_fields
from hazecast.sources.rejects import ValidationResult, repartition_for_parsing

MAIN_BACKUP = "features.csv"
TIME_HEADER = "timestamp"
NUMERIC_HEADERS = (*MEASURES, "aqi")
TEXT_HEADERS = ("source", "city")
EXPECTED_HEADERS = (TIME_HEADER, *TEXT_HEADERS, *NUMERIC_HEADERS)
REQUIRED_HEADERS = (TIME_HEADER, "aqi")

BACKUP_COLUMNS = (*READING_KEY, "file_id", "source", *NUMERIC_HEADERS, "city")

# Limit on distinct column names; a wider schema is impractical for Spark.
MAX_HEADERS = 4096

_FILE_KEY = ["file_id", STATION]


def select_backup_files(backups_df: DataFrame) -> DataFrame:
    """Select each station's main backup, falling back to all its CSV files if it has none."""
    csv_files_df = backups_df.where("endswith(file_name, '.csv')")
    is_main = f"file_name = {text(MAIN_BACKUP)}"
    stations_df = csv_files_df.groupBy(STATION).agg(
        expr(f"bool_or({is_main}) AS _has_main")
    )
    selected_df = look_up(csv_files_df, stations_df, [STATION]).where(
        f"{is_main} OR NOT _has_main"
    )
    return selected_df.drop("_has_main")


@dataclass(frozen=True)
class Backups:
    """The chosen ``files``, each with its ``header`` or the ``reason`` to skip it, and their
    ``records``. A file that is empty, has no time column or is not well-formed is skipped whole.
    """

    files: DataFrame
    records: DataFrame

    @classmethod
    def from_table(cls, backups_df: DataFrame) -> Self:
        """Parse a table with ``file_id``, ``station_id``, ``file_name`` and ``content`` columns."""
        selected_df = materialize(
            select_backup_files(backups_df.drop("content")), "chosen-files"
        )
        contents_df = repartition_for_parsing(backups_df).join(
            selected_df, _FILE_KEY, "left_semi"
        )
        lines_df = contents_df.selectExpr(
            *_FILE_KEY, r"posexplode(split(content, '\n')) AS (place, line)"
        )
        return cls._from_lines(selected_df, lines_df)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Parse the CSV files under ``<folder>/station_id=<id>/``, splitting each across tasks.

        The file name serves as ``file_id``, so on conflict the name that sorts last wins.
        """
        selected_df = materialize(
            select_backup_files(_list_csv_files(spark, folder)), "chosen-files"
        )
        reader = spark.read.schema(f"line string, {STATION} bigint")
        lines_df = reader.text(folder, lineSep="\n", pathGlobFilter="*.csv").selectExpr(
            "*",
            "_metadata.file_name AS file_id",
            "struct(_metadata.file_block_start, monotonically_increasing_id() AS line) AS place",
        )
        return cls._from_lines(
            selected_df,
            look_up(lines_df, selected_df, _FILE_KEY).where("file_name IS NOT NULL"),
        )

    @classmethod
    def _from_lines(cls, selected_df: DataFrame, lines_df: DataFrame) -> Self:
        records_df = assemble_records(lines_df, _FILE_KEY)
        file_stats_df = aggregate(
            records_df,
            _FILE_KEY,
            "min_by(record, place) AS first",
            f"max(size({split_fields('record')})) AS widest",
            "bool_or(record IS NULL) AS is_unclosed",
        ).selectExpr("*", f"{split_fields('first')} AS header")
        reason_expr = (
            "CASE WHEN is_unclosed THEN 'unclosed quote' WHEN header IS NULL THEN 'empty file' "
            f"WHEN NOT array_contains(header, {text(TIME_HEADER)}) THEN 'no time column' "
            "WHEN widest > size(header) THEN 'a line is longer than the header' END AS reason"
        )
        files_df = selected_df.join(file_stats_df, _FILE_KEY, "left").selectExpr(
            *_FILE_KEY, "file_name", "header", reason_expr
        )
        return cls(materialize(files_df, "backup-files"), records_df)

    @property
    def rejects(self) -> DataFrame:
        """The rejected files, each with its ``reason``."""
        return self.files.where("reason IS NOT NULL").drop("header")

    def headers(self) -> list[str]:
        """Return the distinct column names of the valid files, sorted by code point."""
        names_df = self.files.where("reason IS NULL").selectExpr(
            "explode(header) AS name"
        )
        distinct_names = (
            names_df.where("name != ''").distinct().limit(MAX_HEADERS + 1).collect()
        )
        if len(distinct_names) > MAX_HEADERS:
            raise UnusableDataError(
                f"the backups have over {MAX_HEADERS} different column names"
            )
        return sorted(name for (name,) in distinct_names)

    def rows(self, numeric_columns: Mapping[str, str] | None = None) -> DataFrame:
        """Return typed rows deduplicated by station and timestamp, keeping the last file and line.

        ``numeric_columns`` maps output columns to CSV headers and defaults to the measures and AQI.
        """
        numeric_columns = numeric_columns or dict(zip(NUMERIC_HEADERS, NUMERIC_HEADERS))
        header_by_column = {
            TS: TIME_HEADER,
            "source": "source",
            **numeric_columns,
            "city": "city",
        }
        positions_expr = f"transform({string_array(header_by_column.values())}, h -> int(array_position(header, h)))"
        valid_files_df = self.files.where("reason IS NULL").selectExpr(
            *_FILE_KEY, f"{positions_expr} AS slots"
        )
        lines_df = (
            look_up(self.records, valid_files_df, _FILE_KEY)
            .where("slots IS NOT NULL")
            .selectExpr(
                *_FILE_KEY,
                "place AS line",
                "slots",
                f"{split_fields('record')} AS cells",
            )
        )
        field_exprs = {
            name: f"get(cells, slots[{index}] - 1)"
            for index, name in enumerate(header_by_column)
        }
        parse_exprs = {
            TS: parse_timestamp(TS),
            **{name: parse_number(name) for name in numeric_columns},
            **{name: f"nullif({name}, '')" for name in TEXT_HEADERS},
        }
        # Header lines are dropped here because their timestamp fails to parse.
        deduplicated_df = deduplicate_by_timestamp(
            with_columns(with_columns(lines_df, field_exprs), parse_exprs),
            ["file_id", "line"],
        )
        return deduplicated_df.select(
            *READING_KEY, "file_id", "source", *numeric_columns, "city"
        )


def load_backups(backups_df: DataFrame) -> ValidationResult:
    """Parse a table of backups into typed rows and rejected files; see ``Backups``."""
    parsed = Backups.from_table(backups_df)
    return ValidationResult(parsed.rows(), parsed.rejects)


def _list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the CSV files in a backup directory without opening them."""
    schema = f"path string, modificationTime timestamp, length long, content binary, {STATION} long"
    files_df = spark.read.load(folder, "binaryFile", schema, pathGlobFilter="*.csv")
    return files_df.selectExpr(
        "_metadata.file_name AS file_id", STATION, "_metadata.file_name"
    )


def load_backup_folder(spark: SparkSession, folder: str) -> ValidationResult:
    """Load the backups under ``<folder>/station_id=<id>/``, using Parquet if there are no CSVs."""
    csv_files_df = _list_csv_files(spark, folder)
    if csv_files_df.inputFiles():
        parsed = Backups.from_folder(spark, folder)
        return ValidationResult(parsed.rows(), parsed.rejects)
    column_types = {
        STATION: "bigint",
        **dict.fromkeys((TIME_HEADER, TS), "timestamp_ntz"),
        **dict.fromkeys(TEXT_HEADERS, "string"),
        **dict.fromkeys(NUMERIC_HEADERS, "double"),
    }
    parquet_df = spark.read.parquet(
        folder, mergeSchema=True, pathGlobFilter="*.parquet"
    )
    source_exprs = dict.fromkeys(column_types, "NULL") | {
        name: name for name in get_existing_columns(parquet_df, column_types)
    }
    typed_df = parquet_df.selectExpr(
        *(
            f"try_cast({source_exprs[name]} AS {sql_type}) AS {name}"
            for name, sql_type in column_types.items()
        ),
        "_metadata.file_name AS file_id",
        "_metadata.row_index AS line",
    )
    timestamped_df = with_columns(typed_df, {TS: f"coalesce({TS}, `{TIME_HEADER}`)"})
    deduplicated_df = deduplicate_by_timestamp(
        timestamped_df, ["file_id", "line"]
    ).select(*BACKUP_COLUMNS)
    return ValidationResult(
        deduplicated_df, csv_files_df.limit(0).selectExpr("*", "'' AS reason")
    )


def check_backups(backups_df: DataFrame) -> DataFrame:
    """Report each file's row and column counts, missing and extra columns, and validity."""
    lines_expr = r"array_remove(split(coalesce(content, ''), r'\r?\n'), '')"
    expected_headers = string_array(EXPECTED_HEADERS)
    return (
        backups_df.selectExpr("file_id", STATION, f"{lines_expr} AS lines")
        .selectExpr(
            "file_id",
            STATION,
            "coalesce(split(get(lines, 0), ','), array()) AS header",
            "CAST(greatest(size(lines) - 1, 0) AS BIGINT) AS n_rows",
        )
        .selectExpr(
            "file_id",
            STATION,
            "size(header) AS n_columns",
            "n_rows",
            f"sort_array(array_except({expected_headers}, header)) AS missing_columns",
            f"sort_array(array_except(header, {expected_headers})) AS extra_columns",
            f"size(array_except({string_array(REQUIRED_HEADERS)}, header)) = 0 AND n_rows > 0"
            " AS is_valid",
        )
    )
