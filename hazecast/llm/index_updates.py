"""Incremental deletes and upserts for a nearest-neighbour index, without a full rebuild.

Only ids are shuffled to find the shards that contain vectors to delete. Those shards repair their
graphs around the deleted nodes, and all others are copied unchanged. New vectors go into new
shards, and undersized shards are compacted with them, so many small updates leave few shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, length

from hazecast.llm.neighbours import INDEX_SCHEMA, IndexSettings, Shard, build_index
from hazecast.llm.tables import split_by_ids, stored
from hazecast.scratch import materialize_result

_SHARD_KEYS = ["length", "shard"]

# Shards below this fraction of the maximum size are compacted by the next upsert.
_MIN_FILL_RATIO = 0.25


def get_indexed_vectors(index: DataFrame) -> DataFrame:
    """Return every ``vec_id`` in the index with its exact ``embedding`` in double precision."""

    def extract_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in _iter_shards(batches):
            nodes, dim = shard.nodes, shard.vectors.shape[1]
            offsets = np.arange(len(nodes) + 1, dtype=np.int32) * dim
            vectors = pa.ListArray.from_arrays(
                offsets, shard.vectors[nodes].astype(float).ravel()
            )
            yield pa.record_batch({"vec_id": shard.ids, "embedding": vectors})

    return index.mapInArrow(extract_vectors, "vec_id long, embedding array<double>")


def remove_vectors(
    index: DataFrame, ids: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return a new materialized index without the vectors whose ``vec_id`` is in ``ids``.

    Null, duplicate and unknown ids are allowed, and other columns are ignored. Removing every
    vector leaves an empty index.
    """
    return materialize_result(
        index.sparkSession,
        "index",
        lambda: _remove_ids_from_shards(index, ids, settings),
    )


def upsert_vectors(
    index: DataFrame, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return a new materialized index with ``embeddings`` upserted by ``vec_id``.

    Rows are validated as in ``build_index``, so an invalid vector only deletes its id.
    """

    def build_result() -> DataFrame:
        remaining_df = stored(
            _remove_ids_from_shards(index, embeddings, settings), "index"
        )
        is_undersized = length("content") < _MIN_FILL_RATIO * settings.shard_bytes
        updates_df = embeddings.selectExpr("bigint(vec_id)", "embedding::array<double>")
        to_index_df = get_indexed_vectors(remaining_df.where(is_undersized)).union(
            updates_df
        )
        new_shards_df = build_index(to_index_df, replace(settings, min_shards=1))
        (next_shard_id,) = remaining_df.selectExpr(
            "coalesce(max(shard) + 1, 0)"
        ).first()
        return remaining_df.where(~is_undersized).union(
            new_shards_df.withColumn("shard", new_shards_df.shard + next_shard_id)
        )

    return materialize_result(index.sparkSession, "index", build_result)


def _iter_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Shard]]:
    for batch in batches:
        for i, content in enumerate(batch["content"]):
            yield batch[i : i + 1], Shard.from_bytes(content.as_py())


def _remove_ids_from_shards(
    index: DataFrame, ids: DataFrame, settings: IndexSettings
) -> DataFrame:
    def list_vector_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, shard in _iter_shards(batches):
            shard_keys = row.select(_SHARD_KEYS).take(np.zeros(len(shard.ids), np.intp))
            yield shard_keys.append_column("vec_id", pa.array(shard.ids))

    def apply_deletes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, shard in _iter_shards(batches):
            if updated_shard := shard.without(
                np.asarray(row["gone"].flatten()), settings.relaxation
            ):
                yield row.select(_SHARD_KEYS).append_column(
                    "content", pa.array([updated_shard.to_bytes()])
                )

    index = index.select(*_SHARD_KEYS, "content")
    indexed_ids_df = index.mapInArrow(
        list_vector_ids, "length int, shard long, vec_id long"
    )
    matched_df = indexed_ids_df.join(
        ids.select(col("vec_id").cast("long")).distinct(), "vec_id", "semi"
    )
    deletes_df = stored(
        matched_df.groupBy(*_SHARD_KEYS).agg(collect_list("vec_id").alias("gone")),
        "losses",
    )
    candidates_df, unchanged_df = split_by_ids(
        index, "shard", deletes_df.select("shard")
    )
    return unchanged_df.union(
        candidates_df.join(deletes_df, _SHARD_KEYS, "left").mapInArrow(
            apply_deletes, INDEX_SCHEMA
        )
    )
