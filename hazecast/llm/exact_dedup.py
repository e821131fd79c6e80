"""Exact deduplication using an extendible hash index on shared files and only DataFrame functions.

The first pass measures the data size per hash key. The directory starts as one bucket, splits each
oversized bucket on the next bit of the key, and doubles when a split exceeds its global depth. The
second pass shuffles each bucket's key range to one task, which chains the rows of each key,
resolves hash collisions by comparing the texts byte for byte, and writes its part of the index.

A hot key, one that alone would fill much of a bucket, cannot be split on more bits. Its rows are
salted across overflow buckets, and only one head row per bucket and text is compared again.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    first,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sha2,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from hazecast.llm.tables import (
    filter_by_row_keys,
    lower_ascii,
    row_key,
    get_shuffle_partitions,
    stored,
    text_or_empty,
)
from hazecast.scratch import materialize_result

# The directory has at most 2**MAX_DEPTH slots. Beyond that, buckets grow and tasks spill to disk.
MAX_DEPTH = 20

_ENTRY_BYTES = 64
_MIN_BUCKET_BYTES = 2**16


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = 2**27, key_bits: int = 63
) -> DataFrame:
    """Group texts that are identical after lower-casing A-Z, keeping the largest ``doc_id``.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the
    ``text_sha256`` of its normalised text, and its row ``key``. Null and empty texts form one
    group, and long texts are compared in full. Exactly one row per group is kept, even if rows or
    ids are duplicated; a null id ranks below all others. Empty input returns no rows.

    ``bucket_bytes`` is the target maximum text size per task, and ``key_bits`` is the width of
    the hash key. Neither affects the result.
    """
    df = docs.select(row_key().alias("key"), lower_ascii(text_or_empty()).alias("text"))
    df = df.withColumn("hash", shiftrightunsigned(xxhash64("text"), 64 - key_bits))

    def build_result() -> DataFrame:
        index = stored(
            _build_hash_chains(_partition_by_bucket(df, bucket_bytes, key_bits)),
            "hash-index",
        )
        return _merge_overflow(index)

    return materialize_result(docs.sparkSession, "exact-duplicates", build_result)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    groups_df = find_exact_duplicates(docs)
    return filter_by_row_keys(
        docs, groups_df.where("kept"), groups_df.where("NOT kept").select("doc_id")
    )


def build_hash_directory(cell_loads: list[int], capacity: int) -> list[int]:
    """Return the bucket id of each directory slot, given the loads of 2**n equal key ranges.

    The list has 2**global_depth entries, and a bucket with a smaller local depth spans several
    adjacent slots. Buckets are numbered in key order.
    """
    prefix_sums = [0, *accumulate(cell_loads)]

    def needs_split(low: int, high: int) -> bool:
        return high - low > 1 and prefix_sums[high] - prefix_sums[low] > capacity

    slots = [(0, len(cell_loads))]
    while any(needs_split(*bucket) for bucket in slots):
        doubled_slots = []
        for low, high in slots:
            middle = (low + high) // 2
            doubled_slots += (
                [(low, middle), (middle, high)]
                if needs_split(low, high)
                else [(low, high)] * 2
            )
        slots = doubled_slots
    bucket_ids = {
        bucket: bucket_id for bucket_id, bucket in enumerate(dict.fromkeys(slots))
    }
    return [bucket_ids[bucket] for bucket in slots]


def _partition_by_bucket(df: DataFrame, bucket_bytes: int, key_bits: int) -> DataFrame:
    """Assign each row a ``bucket`` and repartition to one bucket per partition."""

    def hash_prefix(depth: int) -> Column:
        return shiftrightunsigned("hash", key_bits - depth).cast("int")

    load = F.sum(octet_length("text").cast("long") + _ENTRY_BYTES).alias("load")
    key_loads_df = stored(
        df.groupBy("hash").agg(load, count("*").alias("copies")), "key-loads"
    )
    total_bytes = key_loads_df.agg(F.sum("load")).first()[0] or 0
    partition_bytes = max(
        2 * total_bytes // get_shuffle_partitions(df), _MIN_BUCKET_BYTES
    )
    capacity = max(
        min(bucket_bytes, partition_bytes), 4 * total_bytes // 2**MAX_DEPTH + 1
    )

    is_hot = (col("load") > capacity / 2) & (col("copies") > 1)
    cell_depth = min(
        math.ceil(math.log2(total_bytes / capacity + 1)) + 3, MAX_DEPTH, key_bits
    )
    cell = when(~is_hot, hash_prefix(cell_depth)).alias("cell")
    cell_loads = dict(key_loads_df.groupBy(cell).agg(F.sum("load")).collect())
    slots = build_hash_directory(
        [cell_loads.get(cell_id, 0) for cell_id in range(2**cell_depth)], capacity
    )
    n_buckets = slots[-1] + 1
    n_overflow = math.ceil(2 * cell_loads.get(None, 0) / capacity)

    slots_array = split(lit(",".join(map(str, slots))), ",").cast("array<int>")
    directory_df = df.sparkSession.range(0, 1, 1, 1).select(posexplode(slots_array))
    directory_df = stored(directory_df.toDF("slot", "bucket"), "hash-directory")
    # Fewer than 2 * total_bytes / capacity keys are hot, so both broadcast tables have at most
    # 2**MAX_DEPTH rows.
    hot_keys_df = key_loads_df.where(is_hot).select(
        "hash", ceil(col("load") * 4 / capacity).alias("lanes")
    )
    bucketed_df = df.withColumn("slot", hash_prefix(len(slots).bit_length() - 1))
    bucketed_df = bucketed_df.join(broadcast(directory_df), "slot", "left")
    bucketed_df = bucketed_df.join(broadcast(hot_keys_df), "hash", "left")

    is_overflow = col("lanes").isNotNull()
    salted_hash = col("hash") % 2**32 + pmod(xxhash64("key"), col("lanes"))
    bucket = when(is_overflow, n_buckets + salted_hash % max(n_overflow, 1)).otherwise(
        col("bucket")
    )
    bucketed_df = bucketed_df.select(
        "key",
        "text",
        "hash",
        is_overflow.alias("overflows"),
        bucket.cast("int").alias("bucket"),
    )
    return bucketed_df.repartitionById(n_buckets + n_overflow, "bucket")


def _build_hash_chains(bucketed_df: DataFrame) -> DataFrame:
    """Build the index entries: group each key's rows by bucket and text, with one head row each."""
    group_window = Window.partitionBy("hash", "bucket", "text").orderBy(desc("key"))
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries_df = bucketed_df.withColumns(
        {
            "is_head": row_number().over(group_window) == 1,
            "head": first("key").over(unbounded_window),
            "size": count("*").over(unbounded_window),
        }
    )
    entries_df = entries_df.withColumn("text_sha256", sha2("text", 256))
    return entries_df.withColumn(
        "text", when(col("is_head") & col("overflows"), col("text"))
    )


def _merge_overflow(index: DataFrame) -> DataFrame:
    heads_df = index.where("is_head AND overflows")
    merged_df = heads_df.groupBy("hash", "text").agg(
        F.max(struct("head", "bucket")).alias("winner"), F.sum("size").alias("total")
    )
    resolved_df = heads_df.join(merged_df, ["hash", "text"]).select(
        "bucket", "head", "winner", "total"
    )
    is_winning_bucket = coalesce(col("winner.bucket") == col("bucket"), lit(True))
    return index.join(resolved_df, ["bucket", "head"], "left").select(
        "key.doc_id",
        coalesce("winner.head", "head")["doc_id"].alias("keep_id"),
        coalesce("total", "size").alias("group_size"),
        (col("is_head") & is_winning_bucket).alias("kept"),
        "text_sha256",
        "key",
    )
