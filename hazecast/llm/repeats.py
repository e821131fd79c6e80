"""Exact deduplication of long substrings using a distributed sparse suffix array.

Sorting every suffix would shuffle each byte hundreds of times. Instead, each window of the minimum
length is represented by its anchor (minimizer): the suffix in it whose leading token has the
smallest hash. Identical windows select the same anchor, and adjacent windows usually share one.

1. Anchors whose leading token hash occurs only once cannot be in a repeat and are filtered out.
2. The remaining suffixes are shuffled as fragments: the bytes of the windows they represent.
3. Fragments are range-partitioned by leading token with sampled bounds; hot tokens span buckets.
4. Each bucket is sorted with multikey quicksort, and repeats are detected by comparing bytes.
5. A bucket's first and last tokens may continue into adjacent buckets. Their distinct fragments
   are compared across bucket boundaries in another pass, using longer leading tokens to split
   skewed ranges. Once a token covers a whole window, a bucket forwards at most two fragments.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    substring,
    xxhash64,
)

from hazecast.llm.batches import (
    rebatch,
    build_list_array,
    map_texts,
    get_bytes_and_offsets,
    slice_text_batches,
)
from hazecast.llm.split_words import TokenizedTexts
from hazecast.llm.suffix_sort import find_repeat_extents
from hazecast.llm.tables import (
    row_key,
    get_shuffle_partitions,
    split_by_ids,
    stored,
    text_or_empty,
)
from hazecast.llm.text import SubstringHashes, distinct, run_start_mask, sliding_minimum
from hazecast.scratch import materialize_result

_KEY_FIELD = "key struct<doc_id: long, text_hash: long>"
# The byte range [start, stop) of a document. If data is set, the row is a fragment whose suffix
# begins at offset lead_in. If data is null, the row is a match: the whole range is repeated.
_SEGMENT_SCHEMA = f"{_KEY_FIELD}, start int, stop int, lead_in int, data binary"
_SPANS_FIELD = "spans array<struct<start: int, stop: int>>"
_WINDOWS_PER_BLOCK = 2**16
_FRAGMENT_CACHE_SIZE = 2**15
_MAX_PARTITIONS = 2**17


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for finding repeats of at least ``min_length`` bytes. The initial ``token_length``
    and ``bucket_rows`` (the number of suffixes a task sorts at a time) do not affect the result.
    """

    min_length: int = 400
    token_length: int = 64
    bucket_rows: int = 20_000

    def __post_init__(self):
        if not 1 <= self.token_length <= self.min_length or self.bucket_rows < 16:
            raise ValueError(
                "token_length must be from 1 to min_length, bucket_rows 16 or more"
            )


def remove_repeated_substrings(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (UTF-8 offsets
    ``start`` and ``stop``) and the remaining bytes as ``kept``, which may be cut mid-character.
    All occurrences are removed, including overlapping ones within a document; matches never cross
    document boundaries. Nothing is removed from null or short texts. Each row is a separate
    document regardless of its id, so duplicate rows count as repeats; ``key`` identifies distinct
    rows. Empty input returns no rows.
    """
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    spans = materialize_result(
        docs.sparkSession, "repeats", lambda: _find_repeated_spans(texts, settings)
    )
    affected, unaffected = split_by_ids(texts, "key.doc_id", spans.select("key.doc_id"))
    with_spans = affected.join(spans.hint("merge"), "key", "left")
    with_spans = with_spans.unionByName(unaffected, allowMissingColumns=True)
    with_spans = with_spans.withColumn("spans", coalesce("spans", array()))
    return with_spans.select("key.doc_id", "text", "spans", "key").mapInArrow(
        _remove_spans,
        f"doc_id long, n_bytes long, {_SPANS_FIELD}, kept binary, {_KEY_FIELD}",
    )


def find_repeated_passages(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Find repeated passages of at least ``min_words`` words, regardless of their byte length.

    Runs the same suffix array over a four-byte hash of each word, so case and spacing are ignored.
    Returns the row ``key`` and the maximal ``passages`` (word positions ``start`` and ``stop``) for
    documents that have any. Edge cases are handled as in :func:`remove_repeated_substrings`.
    """

    def encode_words(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        hashes_by_doc = np.split(words.hashes().astype(np.uint32), words.bounds[1:-1])
        return pa.array([hashes.tobytes() for hashes in hashes_by_doc], pa.binary())

    def build() -> DataFrame:
        encoded = docs.select(
            row_key().alias("key"), map_texts(docs.text, encode_words, "binary")
        )
        settings = RepeatSettings(4 * min_words, token_length=4 * min(min_words, 12))
        return _find_repeated_spans(
            stored(encoded.toDF("key", "text"), "word-codes"), settings
        ).selectExpr(
            "key",
            "transform(spans, s -> struct((s.start + 3) div 4 AS start, s.stop div 4 AS stop))"
            " AS passages",
        )

    return materialize_result(docs.sparkSession, "passages", build)


def _find_repeated_spans(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the repeated ``spans`` of each document that has any."""
    passes = [
        stored(
            _extract_fragments(texts, _find_candidate_anchors(texts, settings)),
            "fragments",
        )
    ]
    reach = settings.min_length - settings.token_length + 1
    while n_fragments := (fragments := passes[-1].where("lead_in IS NOT NULL")).count():
        passes.append(
            stored(
                _run_comparison_pass(fragments, n_fragments, reach, settings),
                "fragments",
            )
        )
        reach = _next_reach(reach)

    matches = reduce(DataFrame.union, passes).where("lead_in IS NULL")
    sorted_spans = array_sort(collect_set(struct("start", "stop"))).alias("spans")
    spans_by_doc = matches.groupBy("key").agg(sorted_spans)
    return spans_by_doc.mapInArrow(_merge_spans, f"{_KEY_FIELD}, {_SPANS_FIELD}")


def _next_reach(reach: int) -> int:
    """Return the next pass's ``reach``: the maximum number of windows one suffix represents."""
    return math.ceil(reach / 7)


def _find_candidate_anchors(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return each document's ``anchors`` whose leading token hash occurs more than once."""

    def find_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rebatch(
                _select_anchors(batch, settings.min_length, settings.token_length),
                2**15,
            )

    schema = f"{_KEY_FIELD}, token long, start int, stop int, lead_in int"
    anchors = stored(texts.mapInArrow(find_anchors, schema), "anchors")
    repeated_tokens = (
        anchors.groupBy("token").count().where("count > 1").select("token")
    )
    candidates = anchors.join(
        stored(repeated_tokens, "tokens"), "token", "semi"
    ).groupBy("key")
    sorted_anchors = array_sort(collect_set(struct("start", "stop", "lead_in")))
    return stored(candidates.agg(sorted_anchors.alias("anchors")), "suspects")


def _select_anchors(
    batch: pa.RecordBatch, min_length: int, token_length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows in the same text that share an anchor."""
    data, offsets = get_bytes_and_offsets(batch["text"])
    boundaries = np.sort(
        np.r_[offsets, np.maximum(offsets[1:] - min_length + 1, offsets[:-1])]
    )
    position_mask = np.uint64(2**32 - 1)
    for base in range(0, len(data) - min_length + 1, _WINDOWS_PER_BLOCK):
        block = data[base : base + _WINDOWS_PER_BLOCK + min_length - 1]
        token_hashes = SubstringHashes(block).sliding(token_length)
        sort_keys = (token_hashes & ~position_mask) | np.arange(
            len(token_hashes), dtype=np.uint64
        )
        minimizers = sliding_minimum(sort_keys, min_length - token_length + 1)

        block_boundaries = (
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(minimizers)]))
            ]
            - base
        )
        starts = distinct(
            np.r_[np.flatnonzero(run_start_mask(minimizers)), block_boundaries]
        )
        stops = base + np.r_[starts[1:], len(minimizers)] - 1 + min_length
        row_indices = np.searchsorted(offsets, base + starts, "right") - 1
        in_bounds = stops <= offsets[row_indices + 1]
        starts = starts[in_bounds]
        stops = stops[in_bounds]
        row_indices = row_indices[in_bounds]
        anchors = (minimizers[starts] & position_mask).astype(np.int64)
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "token": token_hashes[anchors].view(np.int64),
                "start": (base + starts - offsets[row_indices]).astype(np.int32),
                "stop": (stops - offsets[row_indices]).astype(np.int32),
                "lead_in": (anchors - starts).astype(np.int32),
            }
        )


def _build_segment_batch(keys: pa.Array, records: list[tuple]) -> pa.RecordBatch:
    """Build a ``_SEGMENT_SCHEMA`` batch from tuples that start with an index into ``keys``."""
    key_indices, *columns = zip(*records) if records else [()] * 5
    types = [pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    arrays = [
        keys.take(pa.array(key_indices, pa.int64())),
        *map(pa.array, columns, types),
    ]
    return pa.record_batch(arrays, ["key", "start", "stop", "lead_in", "data"])


def _extract_fragments(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract candidate fragments. Any that a task has already emitted twice become matches."""

    def slice_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragment_counts = Counter()
        for batch in slice_text_batches(batches, 2**20):
            if len(fragment_counts) > _FRAGMENT_CACHE_SIZE:
                fragment_counts.clear()
            contents, records = batch["text"].to_pylist(), []
            columns = [
                batch["anchors"].value_parent_indices(),
                *batch["anchors"].flatten().flatten(),
            ]
            for row_idx, start, stop, lead_in in np.column_stack(columns).tolist():
                data = contents[row_idx][start:stop]
                fragment_counts[data] += 1
                payload = (
                    (lead_in, data) if fragment_counts[data] <= 2 else (None, None)
                )
                records.append((row_idx, start, stop, *payload))
            yield _build_segment_batch(batch["key"], records)

    candidate_texts, _ = split_by_ids(
        texts, "key.doc_id", candidates.select("key.doc_id")
    )
    return candidate_texts.join(candidates.hint("merge"), "key").mapInArrow(
        slice_fragments, _SEGMENT_SCHEMA
    )


def _run_comparison_pass(
    fragments: DataFrame, n_fragments: int, reach: int, settings: RepeatSettings
) -> DataFrame:
    """Return the matches within each bucket and the boundary fragments for the next pass."""
    min_length = settings.min_length
    is_single_bucket = n_fragments <= settings.bucket_rows

    def sort_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in rebatch(batches, settings.bucket_rows):
            yield _find_bucket_repeats(bucket, min_length)
            if not is_single_bucket:
                yield _extract_boundary_fragments(bucket, min_length, reach)

    if is_single_bucket:
        return (
            stored(fragments, "last-bucket")
            .coalesce(1)
            .mapInArrow(sort_buckets, _SEGMENT_SCHEMA)
        )
    token = substring("data", col("lead_in") + 1, lit(min_length - reach + 1))
    min_partitions = min(
        get_shuffle_partitions(fragments), math.ceil(n_fragments / 256)
    )
    n_partitions = min(
        max(math.ceil(n_fragments / settings.bucket_rows / 4), min_partitions),
        _MAX_PARTITIONS,
    )
    keyed = fragments.withColumns({"token": token, "tie": xxhash64("key", "start")})
    # Spark's sort, which can spill to disk, only groups equal tokens within a large partition.
    partitioned = keyed.repartitionByRange(
        n_partitions, "token", "tie"
    ).sortWithinPartitions("token")
    return partitioned.drop("token", "tie").mapInArrow(sort_buckets, _SEGMENT_SCHEMA)


def _find_bucket_repeats(bucket: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    data, offsets = get_bytes_and_offsets(bucket["data"])
    lead_in = np.asarray(bucket["lead_in"])
    suffix_lengths = np.diff(offsets) - lead_in
    left_extents, right_extents = find_repeat_extents(
        data, offsets[:-1] + lead_in, lead_in, suffix_lengths, min_length
    )
    anchors = np.asarray(bucket["start"]) + lead_in
    matches = {
        "key": bucket["key"],
        "start": (anchors - left_extents).astype(np.int32),
        "stop": (anchors + right_extents).astype(np.int32),
        "lead_in": pa.nulls(len(bucket), pa.int32()),
        "data": pa.nulls(len(bucket), pa.binary()),
    }
    return pa.record_batch(matches).filter(right_extents > 0)


def _extract_boundary_fragments(
    bucket: pa.RecordBatch, min_length: int, reach: int
) -> pa.RecordBatch:
    """Split the distinct fragments with the bucket's first or last token for the next pass.

    New anchors are at fixed offsets before the old one, so identical windows still share an anchor.
    """
    contents = bucket["data"].to_pylist()
    lead_ins = bucket["lead_in"].to_numpy().tolist()
    starts = bucket["start"].to_numpy().tolist()
    step = _next_reach(reach)
    boundary_tokens = tuple(
        contents[row_idx][lead_ins[row_idx] :][: min_length - reach + 1]
        for row_idx in (0, -1)
    )
    distinct_fragments = {
        (data, lead_in): row_idx
        for row_idx, (data, lead_in) in enumerate(zip(contents, lead_ins))
        if data.startswith(boundary_tokens, lead_in)
    }
    records = []
    for (data, lead_in), row_idx in distinct_fragments.items():
        for anchor in range(lead_in, -1, -step):
            start = max(anchor - step + 1, 0)
            stop = min(anchor + min_length, len(data))
            if stop - start >= min_length:
                span = (starts[row_idx] + start, starts[row_idx] + stop)
                records.append((row_idx, *span, anchor - start, data[start:stop]))
    return _build_segment_batch(bucket["key"], records)


def _merge_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge adjacent or overlapping spans in each document's sorted span list."""
    for batch in filter(len, batches):
        row_indices = np.asarray(batch["spans"].value_parent_indices())
        starts, stops = row_indices << 32 | np.array(batch["spans"].flatten().flatten())
        max_stops = np.maximum.accumulate(stops)
        is_new_span = np.r_[True, starts[1:] > max_stops[:-1]]
        endpoints = [
            starts[is_new_span].astype(np.int32),
            max_stops[np.roll(is_new_span, -1)].astype(np.int32),
        ]
        spans = pa.StructArray.from_arrays(endpoints, ["start", "stop"])
        merged = build_list_array(row_indices[is_new_span], spans, len(batch))
        yield pa.record_batch({"key": batch["key"], "spans": merged})


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 2**22):
        contents = batch["text"].to_pylist()
        deduplicated = []
        for text, spans in zip(contents, batch["spans"].to_pylist()):
            boundaries = [
                0,
                *(offset for span in spans for offset in span.values()),
                len(text),
            ]
            deduplicated.append(
                b"".join(text[start:stop] for start, stop in batched(boundaries, 2))
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": list(map(len, contents)),
                "spans": batch["spans"],
                "kept": deduplicated,
                "key": batch["key"],
            }
        )
