"""Detection of hot keys, which have too many rows for one task, and skew-aware joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, when
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from hazecast.functions.sql import column_list
from hazecast.session import parallelism

# Spark config key that overrides the maximum number of rows per key in a task.
TASK_ROWS_SETTING = "spark.hazecast.taskRows"

MIN_TASK_ROWS = 32_768
MAX_TASK_ROWS = 500_000

# Maximum number of splits per table, which bounds the size of per-split metadata broadcasts.
MAX_PIECES = 200_000

# Up to this many hot keys are listed in an IN filter, so predicate pushdown can skip row groups.
MAX_LISTED_KEYS = 100

MAX_BROADCAST_BYTES = 2**26


def task_rows(
    spark: SparkSession, total_rows: int, max_task_rows: int = MAX_TASK_ROWS
) -> int:
    """Return a task's row limit for one key: by default the rows per core, clamped to bounds."""
    default_limit = min(
        max(total_rows // parallelism(spark), MIN_TASK_ROWS), max_task_rows
    )
    limit = int(spark.conf.get(TASK_ROWS_SETTING, None) or default_limit)
    return max(limit, math.ceil(total_rows / MAX_PIECES))


def get_task_count(
    spark: SparkSession,
    total_rows: int,
    least_rows: int,
    most_rows: int = MAX_TASK_ROWS,
) -> int:
    """Return the number of tasks to use for ``total_rows`` rows.

    Use one per core as long as each gets ``least_rows``, and more if they would exceed ``most_rows``.
    """
    usable_cores = min(parallelism(spark), math.ceil(total_rows / least_rows))
    return min(max(usable_cores, math.ceil(total_rows / most_rows), 2), MAX_PIECES)


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table with more than ``limit`` rows each; there are at most ``MAX_PIECES``."""

    values: pa.Table
    row_count: int
    limit: int

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return self._select(rows, is_hot=True)

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not have a hot key."""
        return self._select(rows, is_hot=False)

    def _select(self, rows: DataFrame, is_hot: bool) -> DataFrame:
        keys = self.values.column_names
        if len(keys) == 1 and self.values.num_rows <= MAX_LISTED_KEYS:
            is_listed = col(keys[0]).isin(self.values[0].to_pylist())
            return rows.where(is_listed if is_hot else ~is_listed | isnull(keys[0]))
        hot_keys_df = broadcast(rows.sparkSession.createDataFrame(self.values))
        return rows.join(
            hot_keys_df, keys, "left_semi" if is_hot else "left_anti"
        ).select(rows.columns)


class KeyStats(NamedTuple):
    """A table's row count, its hot keys (``None`` if there are none) and any other totals."""

    row_count: int
    hot: HotKeys | None
    totals: dict[str, int]


def collect_key_stats(
    rows: DataFrame, keys: Sequence[str], max_task_rows: int = MAX_TASK_ROWS
) -> KeyStats:
    """Count rows per key, reading only the key columns. Lower ``max_task_rows`` for wide rows."""
    return key_stats_from_counts(rows.groupBy(*keys).count(), keys, max_task_rows)


def key_stats_from_counts(
    counts_df: DataFrame, keys: Sequence[str], max_task_rows: int = MAX_TASK_ROWS
) -> KeyStats:
    """Build ``KeyStats`` from one ``count`` row per key, also summing all other non-key columns.

    One pass collects the totals and the candidate keys that could be hot at any table size. A
    second pass is needed only if there are too many candidates to collect.
    """
    spark = counts_df.sparkSession
    count_cols = counts_df.drop(*keys).columns
    sums = [F.sum(name).alias(name) for name in count_cols]

    def aggregate_above(limit: int) -> DataFrame:
        """Return one row per key above the limit, and one null-keyed row totaling the rest."""
        masked_keys = (when(col("count") > limit, col(key)).alias(key) for key in keys)
        return counts_df.groupBy(*masked_keys).agg(*sums)

    candidates = (
        aggregate_above(task_rows(spark, 0, max_task_rows))
        .limit(MAX_PIECES + 1)
        .toArrow()
    )
    if candidates.num_rows > MAX_PIECES:
        candidates = aggregate_above(
            task_rows(spark, counts_df.agg(F.sum("count")).first()[0], max_task_rows)
        ).toArrow()
    totals = {name: pc.sum(candidates[name]).as_py() or 0 for name in count_cols}
    limit = task_rows(spark, totals["count"], max_task_rows)
    hot_counts = (
        candidates.select([*keys, "count"])
        .filter(pc.greater(candidates["count"], limit))
        .drop_null()
    )
    hot_row_count = pc.sum(hot_counts["count"]).as_py()
    hot_keys = (
        HotKeys(hot_counts.select(keys), hot_row_count, limit)
        if hot_row_count
        else None
    )
    return KeyStats(totals.pop("count"), hot_keys, totals)


def fits_broadcast(facts: DataFrame, most_rows: int) -> bool:
    """Whether a table of at most ``most_rows`` rows is within ``MAX_BROADCAST_BYTES``.

    That follows from the schema if all columns have a fixed width. Otherwise it is measured.
    """
    fixed_width_types = (NumericType, BooleanType, DateType, TimestampNTZType)
    variable_width_cols = [
        column.name
        for column in facts.schema
        if not isinstance(column.dataType, fixed_width_types)
    ]
    size_bytes = 8 * (len(facts.columns) + 2) * most_rows
    if variable_width_cols and size_bytes <= MAX_BROADCAST_BYTES:
        json_size_expr = (
            f"octet_length(to_json(struct({column_list(variable_width_cols)})))"
        )
        size_bytes += 2 * (facts.selectExpr(f"sum({json_size_expr})").first()[0] or 0)
    return size_bytes <= MAX_BROADCAST_BYTES


def look_up(rows: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join the lookup table ``facts``, which has one row per key, while avoiding skew.

    Hot keys use a broadcast join or, if their lookup rows are too large to broadcast, a salted
    join. Spark picks the join strategy for all other keys.
    """
    keys = list(keys)
    hot_keys = collect_key_stats(rows, keys).hot
    if hot_keys is None:
        return rows.join(facts, keys, "left")
    hot_df = hot_keys.only(rows)
    hot_lookup_df = hot_keys.only(facts)
    if fits_broadcast(hot_lookup_df, hot_keys.values.num_rows):
        hot_df = hot_df.join(broadcast(hot_lookup_df), keys, "left")
    else:
        num_salts = math.ceil(hot_keys.row_count / hot_keys.limit)
        replicated_df = hot_lookup_df.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS _slice"
        )
        salted_df = hot_df.selectExpr("*", f"pmod(hash(*), {num_salts}) AS _slice")
        hot_df = salted_df.join(replicated_df, [*keys, "_slice"], "left").drop("_slice")
    return hot_keys.without(rows).join(facts, keys, "left").unionByName(hot_df)
