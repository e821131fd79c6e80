"""Quarantine invalid input so that it never fails a job."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from hazecast.functions.sql import timestamp
from hazecast.session import parallelism
from hazecast.sources.table import Snapshot, StreamPosition, Table

log = logging.getLogger(__name__)

REPORTED_AT = "reported_at"


class ValidationResult(NamedTuple):
    """The valid ``rows`` of an input and its ``rejects``, each with a ``reason``."""

    rows: DataFrame
    rejects: DataFrame


def report_rejects(
    rejects_df: DataFrame,
    table: Table,
    position: StreamPosition | None = None,
    run_time: datetime | None = None,
) -> int:
    """Append rejects to a quarantine table for inspection, then log and return their count.

    Idempotent: replaying a micro-batch or rerunning with the same ``run_time`` adds no duplicates.
    """
    reported_at = run_time or datetime.now()
    timestamped_df = rejects_df.selectExpr(
        "*", f"{timestamp(reported_at)} AS {REPORTED_AT}"
    )

    def append_rejects(snapshot: Snapshot) -> int:
        if (partition_date := str(reported_at.date())) not in snapshot.changes:
            return snapshot.commit(timestamped_df, position=position).row_count
        existing_df = snapshot.read([partition_date]).to(
            timestamped_df.schema.toNullable()
        )
        snapshot.commit(timestamped_df.exceptAll(existing_df), position=position)
        return timestamped_df.count()

    reject_count = table.change(append_rejects)
    if reject_count:
        log.warning(
            "%d inputs were set aside; their reasons are in %s",
            reject_count,
            table.path,
        )
    return reject_count


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores, skipping the shuffle if it has enough partitions."""
    num_cores = parallelism(df.sparkSession)
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
