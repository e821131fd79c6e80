"""Export of stored rows to portable CSV files."""

import json
import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last
from pyspark.sql.types import AtomicType, DoubleType, StringType

from hazecast.functions.sql import column_list, finite_or_null, with_columns
from hazecast.schema import TS, get_existing_columns
from hazecast.sources import files
from hazecast.sources.table import CSV_OPTIONS, ROW_ID

log = logging.getLogger(__name__)

STATUS_FILE = "_export.json"

_FILE_NAME_TEMPLATE = "feature-export-{:06d}.csv"
_FILE_GLOB = f"feature-export-{'[0-9]' * 6}.csv"


def export_csv(df: DataFrame, output_dir: str) -> DataFrame:
    """Export rows to sequentially numbered CSV files, newest first and without row ids.

    Nested values are serialized as JSON. Files are written to a staging directory and then moved
    to their final names, overwriting any previous export. Leftover files from a larger previous
    export are truncated to the header. ``STATUS_FILE`` reports ``complete`` only after all these
    steps finish. Unrelated files are left untouched, and nothing is written for empty input.
    Returns the exported rows as read back from CSV.
    """
    spark, output_dir = df.sparkSession, str(output_dir).rstrip("/")
    # Break ties by row id so that a heavily skewed timestamp still spreads across many files.
    flat_df = _flatten_for_csv(
        df.orderBy(*map(desc_nulls_last, get_existing_columns(df, (TS, ROW_ID))))
    )
    if df.isEmpty():
        log.warning("there is nothing to export to %s", output_dir)
        return flat_df

    staging_dir = f"{output_dir}/_staging-{uuid.uuid4().hex}"
    try:
        flat_df.write.save(staging_dir, "csv", **CSV_OPTIONS)
        part_files = files.glob_paths(spark, staging_dir, "part-*.csv")
        part_files.sort(key=lambda name: (len(name), name))
        file_names = [
            _FILE_NAME_TEMPLATE.format(index) for index in range(len(part_files))
        ]
        header = files.read_first_line(spark, f"{staging_dir}/{part_files[0]}")
        files.write_text(
            spark, f"{output_dir}/{STATUS_FILE}", json.dumps({"complete": False})
        )
        for part_file, name in zip(part_files, file_names):
            files.publish(spark, f"{staging_dir}/{part_file}", f"{output_dir}/{name}")
        for stale_file in set(
            files.glob_paths(spark, output_dir, _FILE_GLOB)
        ).difference(file_names):
            files.write_text(spark, f"{output_dir}/{stale_file}", f"{header}\n")
        status = json.dumps({"complete": True, "files": file_names})
        files.write_text(spark, f"{output_dir}/{STATUS_FILE}", status)
    finally:
        files.delete_owned_path(spark, staging_dir)
    log.info("exported %d files to %s", len(file_names), output_dir)
    paths = [f"{output_dir}/{name}" for name in file_names]
    return spark.read.load(paths, "csv", flat_df.schema, **CSV_OPTIONS)


def _flatten_for_csv(df: DataFrame) -> DataFrame:
    """Drop row ids, encode nested values as JSON, and null out empty strings, NaN and infinity."""
    expressions = {}
    for field in df.drop(ROW_ID).schema:
        quoted_name = column_list([field.name])
        if isinstance(field.dataType, DoubleType):
            expressions[field.name] = finite_or_null(quoted_name)
        elif isinstance(field.dataType, StringType):
            expressions[field.name] = f"nullif({quoted_name}, '')"
        elif not isinstance(field.dataType, AtomicType):
            expressions[field.name] = f"to_json({quoted_name})"
    return with_columns(df.drop(ROW_ID), expressions)
