"""Mergeable summaries of an AQI series, organized in a versioned segment tree.

The exponential moving average (EMA) update is linear, so a few numbers capture the effect of any
range of rows, and two adjacent ranges merge exactly (see ``ema``). A summary contains:

- ``rows``, the row count, and the number of ``leading`` and ``trailing`` nulls;
- ``first``, the first non-null value, or null if there is none;
- per EMA, its final value assuming no prior history, and ``memory``, the fraction of a change
  to its first value that remains at the end of the range;
- ``known_at``, the latest time at which any of its rows became available;
- ``tail``, references to its last rows, as many as lags and windows require.

Each tree node merges consecutive children. A late or corrected row creates one new version of each
ancestor and leaves other nodes unchanged, so its cost is logarithmic in the series length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.functions.sql import column_list, double
from hazecast.operators.features import AQI_AVERAGES, HISTORY_ROWS
from hazecast.operators.profiles import aggregate
from hazecast.operators.series import RunningAggregate, Series
from hazecast.operators.subtrees import compute_subtree_roots
from hazecast.scratch import materialize

# Columns for a leaf's 0-based position in its series, the version number and the summary struct.
SLOT = "_slot"
EPOCH = "_epoch"
SUMMARY = "summary"

TAIL_ROWS = HISTORY_ROWS + 1
FAN_OUT = 16

# Number of consecutive leaves merged in one task; only longer series need the upper levels.
SUBTREE_LEAVES = 1024


def _named_struct_sql(fields: dict[str, str]) -> str:
    return (
        f"named_struct({', '.join(f"'{name}', {sql}" for name, sql in fields.items())})"
    )


def row_summary_sql(known_at: str, tail: str = "array()") -> str:
    """Return SQL for the summary of a single row."""
    value_column = AQI_AVERAGES.column
    null_count = f"bigint({value_column} IS NULL)"
    fields = {
        "rows": "1L",
        "leading": null_count,
        "trailing": null_count,
        "first": value_column,
    }
    for name in AQI_AVERAGES.spans:
        fields |= {name: value_column, f"{name}_memory": "1D"}
    return _named_struct_sql(
        fields | {"known_at": known_at, "tail": f"CAST({tail} AS ARRAY<BIGINT>)"}
    )


def _merge_summaries_sql(summaries: str) -> str:
    """Return SQL that merges an array of consecutive summaries, where ``a`` precedes ``b``."""

    def merge_nullable(name: str, merged: str) -> str:
        return f"IF(a.first IS NULL, b.{name}, IF(b.first IS NULL, a.{name}, {merged}))"

    fields = {
        "rows": "a.rows + b.rows",
        "leading": "IF(a.first IS NULL, a.rows + b.leading, a.leading)",
        "trailing": "IF(b.first IS NULL, a.trailing + b.rows, b.trailing)",
        "first": "coalesce(a.first, b.first)",
    }
    for name, span in AQI_AVERAGES.spans.items():
        alpha = 2 / (span + 1)
        memory_field = f"{name}_memory"
        weight = f"pow({double(1 - alpha)}, a.trailing + b.leading + 1)"
        decay = f"b.{memory_field} * {weight} / ({weight} + {double(alpha)})"
        fields[name] = merge_nullable(
            name, f"b.{name} + {decay} * (a.{name} - b.first)"
        )
        fields[memory_field] = merge_nullable(
            memory_field, f"a.{memory_field} * {decay}"
        )
    fields["known_at"] = "greatest(a.known_at, b.known_at)"
    excess_rows = f"greatest(size(a.tail) + size(b.tail) - {TAIL_ROWS}, 0)"
    fields["tail"] = f"slice(concat(a.tail, b.tail), {excess_rows} + 1, {TAIL_ROWS})"
    remaining = f"slice({summaries}, 2, {FAN_OUT})"
    return (
        f"aggregate({remaining}, {summaries}[0], (a, b) -> {_named_struct_sql(fields)})"
    )


def compute_root_summaries(leaves_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's leaves, ordered by their ``SLOT`` column, into a root ``SUMMARY``.

    If the leaves have an ``EPOCH``, each is valid from that epoch until its slot's next version,
    and the result has a row for every epoch in which one of the key's leaves changes.
    """
    version_columns = [EPOCH] if EPOCH in leaves_df.columns else []
    nodes_df = materialize(_compute_subtree_summaries(leaves_df, keys), "summaries")
    max_slot = nodes_df.selectExpr(f"max({SLOT})").first()[0]
    if not max_slot:
        return nodes_df.select(*keys, *version_columns, SUMMARY)
    keyed_df = nodes_df.selectExpr("*", f"struct({column_list(keys)}) AS _key")
    long_keys_df = materialize(
        keyed_df.where(f"{SLOT} > 0").select("_key").distinct(), "long-keys"
    )
    roots_df = keyed_df.join(long_keys_df, "_key", "left_anti").select(
        *keys, *version_columns, SUMMARY
    )
    unmerged_df = keyed_df.join(long_keys_df, "_key", "left_semi")
    return roots_df.union(
        _merge_upper_levels(unmerged_df, keys, version_columns, max_slot)
    )


def _compute_subtree_summaries(leaves_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute all root versions of each ``SUBTREE_LEAVES``-leaf subtree; ``SLOT`` is its index."""
    spans = dict(AQI_AVERAGES.spans)
    indexed_df = leaves_df.selectExpr(
        *keys,
        f"{SLOT} div {SUBTREE_LEAVES} AS _subtree",
        EPOCH if EPOCH in leaves_df.columns else f"0L AS {EPOCH}",
        SUMMARY,
        f"{SLOT} % {SUBTREE_LEAVES} AS _place",
    )
    sorted_df = indexed_df.repartition(*keys, "_subtree").sortWithinPartitions(
        *keys, "_subtree", EPOCH
    )
    schema = indexed_df.drop("_place").schema.toNullable()
    roots_df = sorted_df.mapInArrow(
        lambda batches: compute_subtree_roots(batches, spans, TAIL_ROWS), schema
    )
    return roots_df.withColumnRenamed("_subtree", SLOT)


def _merge_upper_levels(
    nodes_df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    max_slot: int,
) -> DataFrame:
    """Merge nodes level by level up to their roots. One node's versions may span multiple tasks."""
    while max_slot:
        child_sql = f"struct(int({SLOT} % {FAN_OUT}), {SUMMARY}) AS _child"
        indexed_df = nodes_df.selectExpr(
            *keys, *version_columns, f"{SLOT} div {FAN_OUT} AS {SLOT}", child_sql
        )
        changes_df = aggregate(
            indexed_df,
            [*keys, SLOT, *version_columns],
            "map_from_entries(collect_list(_child)) AS _changed",
        )
        child_exprs = {
            f"_child_{n}": f"try_element_at(_changed, {n})" for n in range(FAN_OUT)
        }
        if version_columns:
            forward_fills = {
                name: RunningAggregate("nearest", sql)
                for name, sql in child_exprs.items()
            }
            changes_df = (
                Series.of(changes_df, [*keys, SLOT], version_columns)
                .with_running(forward_fills)
                .rows()
            )
        children_sql = ", ".join(
            child_exprs if version_columns else child_exprs.values()
        )
        children_df = changes_df.selectExpr(
            "*", f"array_compact(array({children_sql})) AS _children"
        )
        parents_df = children_df.selectExpr(
            *keys,
            SLOT,
            *version_columns,
            f"{_merge_summaries_sql('_children')} AS {SUMMARY}",
        )
        nodes_df = materialize(parents_df, "summaries")
        max_slot = max_slot // FAN_OUT
    return nodes_df.select(*keys, *version_columns, SUMMARY)
