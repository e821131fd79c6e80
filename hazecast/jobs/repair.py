"""Atomic feature store repair: delete placeholders, deduplicate and backfill missing timestamps."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from hazecast.functions.sql import timestamp, with_columns
from hazecast.jobs.features import features_from_history
from hazecast.jobs.store import (
    PLACEHOLDER_CONDITION,
    insert_audit_columns,
    scan_for_cleanup,
)
from hazecast.operators.cleaning import INSERTION_ORDER
from hazecast.operators.dedupe import keep_last
from hazecast.schema import READING_KEY
from hazecast.scratch import scratch_scope
from hazecast.sources.table import Snapshot, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairReport:
    """Row counts before and after a repair, and the number each step removed or added."""

    rows_before: int
    deleted: int
    compacted: int
    appended: int
    rows_after: int


def repair_store(
    store: Table,
    readings: DataFrame,
    stations: DataFrame,
    run_time: datetime,
    condition: str = PLACEHOLDER_CONDITION,
) -> RepairReport:
    """Delete rows matching ``condition``, deduplicate the rest, and backfill from raw history.

    The delete runs first, so an older valid row is kept over a newer placeholder. Features are then
    rebuilt, without targets, for every station and timestamp in the raw history that is missing
    from the store. All three steps form one commit, which rewrites only the day partitions that
    lose rows. Superseded files written by this process are deleted immediately, so let other
    readers finish first.
    """

    def apply_repair(snapshot: Snapshot) -> RepairReport:
        keep_condition = f"({condition}) IS NOT TRUE"
        scan = scan_for_cleanup(snapshot, condition, READING_KEY)
        retained_df = snapshot.read().where(keep_condition)
        missing_df = features_from_history(
            readings, stations, target_days=0, unless_in=retained_df
        )
        lineage = {"run_date": timestamp(run_time), **insert_audit_columns(run_time)}
        deduped_df = keep_last(
            snapshot.read(scan.days).where(keep_condition), READING_KEY, INSERTION_ORDER
        )
        backfill_df = with_columns(missing_df, lineage)
        output_df = snapshot.deal_by_day(deduped_df).unionByName(
            backfill_df, allowMissingColumns=True
        )
        written = snapshot.commit(output_df, scan.days, is_dealt=True)
        rows_after = scan.rows - scan.rows_in_days + written.row_count
        appended = rows_after - (scan.rows - scan.matches - scan.repeats)
        return RepairReport(scan.rows, scan.matches, scan.repeats, appended, rows_after)

    with scratch_scope(store.spark):
        report = store.change(apply_repair)
    store.free_space()
    log.info("%s: %s", store.path, report)
    return report
