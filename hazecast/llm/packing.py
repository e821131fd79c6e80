"""Best-fit sequence packing, run within each partition and then merged hierarchically.

Each partition packs its own pieces, longest first, without a shuffle. Nearly full bins are final.
Underfilled bins become single items that are repacked with those of a few adjacent partitions,
then with those of a few such groups, and so on. Only each bin's id and size are shuffled. Oversized
groups are split across several tasks, so the root of the merge tree is not a bottleneck.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from hazecast.llm.batches import rebatch, groups
from hazecast.llm.tables import stored
from hazecast.scratch import materialize_result

_CHUNK_BYTES = 2**26


@dataclass(frozen=True)
class PackingSettings:
    """Packing configuration. A bin is final once filled to ``full_share`` of ``capacity``, each
    tree level merges ``fan_in`` groups, and a task packs at most ``chunk_rows`` items at a time.
    """

    capacity: int = 2048
    full_share: float = 0.98
    fan_in: int = 8
    chunk_rows: int = 250_000

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.chunk_rows:
            raise ValueError(
                "capacity must be positive and fan_in from 2 to chunk_rows"
            )


def pack(pieces: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    All columns are preserved; existing columns with those two names are overwritten. Offsets are
    contiguous from 0, and no sequence exceeds the capacity. Duplicate rows are placed separately,
    rows of equal length are placed in input order, and a null length counts as 0. Empty input
    returns no rows. A length that is negative or above the capacity raises an error.
    """
    # Ids are materialized together with the bin assignments, so task retries cannot mismatch them.
    items = pieces.select(
        struct("*").alias("row"),
        spark_partition_id().alias("group"),
        monotonically_increasing_id().alias("id"),
        coalesce(col("length").cast("long"), lit(0)).alias("size"),
    )
    assignments = _assign_bins(items, settings)
    moves = materialize_result(
        pieces.sparkSession,
        "moves",
        lambda: _merge_bins_hierarchically(assignments, settings),
    )
    packed = _apply_bin_moves(assignments, moves)
    row = packed.row.withField("sequence_id", packed.bin).withField(
        "offset", packed["offset"]
    )
    return packed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin (the index of that bin's first item) and its offset in the bin."""
    if len(sizes) and not 0 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"lengths must be from 0 to {capacity}")
    bin_indices = np.arange(len(sizes))
    offsets = np.zeros(len(sizes), np.int64)
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = {}
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_idx, free_size = item, capacity
        if (best_fit_idx := bisect_left(free_sizes, size)) < len(free_sizes):
            free_size = free_sizes[best_fit_idx]
            bin_idx = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del bins_by_free_size[free_size], free_sizes[best_fit_idx]
        bin_indices[item], offsets[item] = bin_idx, capacity - free_size
        if free_size - size not in bins_by_free_size:
            insort(free_sizes, free_size - size)
        bins_by_free_size.setdefault(free_size - size, []).append(bin_idx)
    return bin_indices, offsets


def _assign_bins(items: DataFrame, settings: PackingSettings) -> DataFrame:
    """Add each item's ``bin`` (the id of that bin's first item) and its ``offset`` in the bin.

    The first item of an underfilled bin stores the bin's size in ``residual`` for the next level.
    """
    assignment_schema = StructType.fromDDL("bin long, offset long, residual long")
    schema = StructType([*items.schema, *assignment_schema])

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, settings.chunk_rows, _CHUNK_BYTES):
            for batch in groups([chunk], ["group"]):
                sizes = np.asarray(batch["size"])
                bin_indices, offsets = best_fit_decreasing(sizes, settings.capacity)
                bin_sizes = np.bincount(bin_indices, sizes, len(sizes)).astype(np.int64)
                is_full = bin_sizes >= settings.full_share * settings.capacity
                is_final = is_full | (bin_indices != np.arange(len(sizes)))
                new_columns = [
                    batch["id"].take(bin_indices),
                    offsets,
                    pa.array(bin_sizes, mask=is_final),
                ]
                yield pa.record_batch([*batch.columns, *new_columns], schema.names)

    return stored(items.mapInArrow(pack_partition, schema), "bins")


def _merge_bins_hierarchically(
    assignments: DataFrame, settings: PackingSettings
) -> DataFrame:
    """Return the final ``bin`` and ``offset`` of each local bin (``id``) merged into another."""
    moves_by_level = []
    max_group_id = assignments.agg(F.max("group")).first()[0] or 0
    while max_group_id or not moves_by_level:
        items = assignments.where("residual IS NOT NULL").select(
            expr(f"`group` div {settings.fan_in}").alias("group"),
            "id",
            col("residual").alias("size"),
        )
        max_group_id //= settings.fan_in
        n_salts = items.count() // ((max_group_id + 1) * settings.chunk_rows) + 1
        salt = pmod(xxhash64("id", lit(len(moves_by_level))), lit(n_salts))
        repartitioned = items.repartition("group", salt).sortWithinPartitions(
            "group", "id"
        )
        assignments = _assign_bins(repartitioned, settings)
        moves_by_level.append(
            assignments.where("id != bin").select("id", "bin", "offset")
        )

    moves = moves_by_level.pop()
    for level_moves in reversed(moves_by_level):
        moves = stored(_apply_bin_moves(level_moves, moves).unionByName(moves), "moves")
    return moves


def _apply_bin_moves(assignments: DataFrame, moves: DataFrame) -> DataFrame:
    """Update the ``bin`` and ``offset`` of items whose bin was merged into another."""
    joined = assignments.join(
        moves.select("id", "bin", "offset").toDF("bin", "to", "by"), "bin", "left"
    )
    new_offset = col("offset") + coalesce("by", lit(0))
    return joined.withColumns(
        {"bin": coalesce("to", "bin"), "offset": new_offset}
    ).drop("to", "by")
