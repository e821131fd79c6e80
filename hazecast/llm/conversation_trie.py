"""Build a prefix trie of conversations by bottom-up reduction.

The reduction starts at the maximum depth. At each depth, conversations that end there are combined
with the nodes carried up from the level below, and equal prefixes are merged. Each node is then
emitted and regrouped under its parent, so one pass both finds nodes and aggregates their subtrees.

Turns are reduced to a digest and a size before any shuffle. Conversations are range-partitioned by
their turns, which keeps partitions balanced however many share a prefix or are duplicates. A range
contains all members of a node unless the node is on the path to the range's first or last
conversation. Partial aggregates along these two boundary paths (``seam``) are reduced again with
those of other ranges, with a few hundred times fewer rows each round. Depths are processed in
fixed-size bands, deepest first, so no row holds an entire long conversation.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.llm.batches import iter_slice_bounds
from hazecast.llm.tables import stored, text_or_empty
from hazecast.operators.hot_keys import look_up, get_task_count
from hazecast.operators.series import RunningAggregate, Series

BAND_TURNS = 4096

# A turn is encoded as the SHA-224 of its role and text, followed by the text size in four bytes.
_TURN_BYTES = 32
_RANGE_BYTES = 2**22
_LEAST_TASK_STRANDS = 1024

_TALLY = "depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
# Segment schema: a ``path`` of turns below node ``anchor``, with partial aggregates for some nodes.
_STRAND = f"anchor binary, path binary, conv_id long, ends boolean, tallies array<struct<{_TALLY}>>"
_PEELED = (
    f"node struct<node binary, parent binary, parent_conv_id long, {_TALLY}>, "
    "ending struct<node binary, conv_ids array<long>>, "
    f"survivor struct<{_TALLY}>, seam struct<{_STRAND}>"
)


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, and the conversations that end at each node (``endings``).

    A node has a digest ``node``, its ``parent``'s digest, its ``depth``, the minimum ``conv_id`` of
    its members and of its parent's, and counts of its members, children and descendant leaves.
    ``saved_tokens`` is the number of UTF-8 text bytes saved by storing its subtree only once.
    ``endings`` lists a node's ``conv_ids`` in ascending order; long lists span several rows.
    """

    nodes: DataFrame
    endings: DataFrame


class NodeAggregate(NamedTuple):
    """Partial aggregate over a node's conversations and finalized children."""

    depth: int
    conv_id: int
    n_convs: int = 1
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    band_turns: int = BAND_TURNS,
) -> PrefixTrie:
    """Build a prefix trie from a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct prefix of turns is a node, with the root at depth 0. ``conversations`` may list
    additional ``conv_id`` values; those without turns end at the root. Turns are ordered by
    ``turn``, nulls first, with ties broken by digest; duplicate rows count as separate turns. A
    null role or text is treated as empty, and texts are never truncated. Rows with a null id are
    dropped and other columns are ignored. With no conversations the trie is empty, without a root.
    """
    if not 0 < band_turns * _TURN_BYTES * 16 <= _RANGE_BYTES:
        raise ValueError(
            f"a band needs from 1 to {_RANGE_BYTES // _TURN_BYTES // 16} turns"
        )
    segments = _build_path_segments(turns, band_turns)
    if conversations is not None:
        segments = segments.unionByName(
            stored(_empty_conversation_segments(conversations, segments), "turnless")
        )
    (max_band,) = segments.agg(F.max("band")).first()

    band_results, carryover = [], None
    for band in range(max_band or 0, -1, -1):
        band_segments = segments.where(col("band") == band).drop("band")
        band_input = band_segments.where("ends").selectExpr(
            "*", f"array()::array<struct<{_TALLY}>> AS tallies"
        )
        if carryover is not None:
            carried_aggs = carryover.selectExpr(
                "conv_id", "array(struct(*)) AS tallies"
            )
            band_input = band_input.unionByName(
                stored(band_segments.join(carried_aggs, "conv_id"), "survivors")
            )
        band_results.append(_reduce_band(band_input, floor=band * band_turns))
        carryover = _extract_struct(band_results[-1], "survivor")

    combined = reduce(DataFrame.union, band_results)
    return PrefixTrie(
        _fill_parent_conv_ids(_extract_struct(combined, "node")),
        _extract_struct(combined, "ending"),
    )


def summarise_trie(trie: PrefixTrie) -> DataFrame:
    """Return each node's statistics and ``ends_sha256``, a digest of the ids that end there.

    The ids are comma-joined in ascending order. They are formatted in parallel, but SHA-256 is
    sequential, so each node's chunks are then streamed through a single task, one at a time.
    """

    def hash_endings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        digests = (
            (node, _digest_chunks(group))
            for node, group in groupby(chunks, itemgetter(0))
        )
        for rows in batched(digests, 2**13):
            yield pa.record_batch(list(zip(*rows)), ["node", "ends_sha256"])

    digests = (
        trie.endings.selectExpr(
            "node", "conv_ids[0] AS first", "array_join(conv_ids, ',') AS ids"
        )
        .repartition("node")
        .sortWithinPartitions("node", "first")
        .drop("first")
        .mapInArrow(hash_endings, "node binary, ends_sha256 string")
    )
    return trie.nodes.join(digests, "node", "left").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        *NodeAggregate._fields[2:],
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def _digest_chunks(pieces: Iterator[tuple[bytes, str]]) -> str:
    digest = hashlib.sha256(next(pieces)[1].encode())
    for _, ids in pieces:
        digest.update(f",{ids}".encode())
    return digest.hexdigest()


def add_step_digests(turns: DataFrame) -> DataFrame:
    """Drop turns with a null id and add ``step``, a digest of each turn's ``role`` and ``text``."""
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    normalized = turns.select(
        col("conv_id").cast("long"), "turn", role, text_or_empty().alias("text")
    )
    digest_expr = "sha2(concat(string(octet_length(role)), ':', role, text), 224)"
    step_expr = f"concat({digest_expr}, lpad(hex(octet_length(text)), 8, '0')) AS step"
    return normalized.where("conv_id IS NOT NULL").selectExpr("*", step_expr)


def number_steps(turns: DataFrame) -> DataFrame:
    """Return each conversation's steps with a 1-based ``depth``, dropping ``role`` and ``text``."""
    steps = stored(add_step_digests(turns).drop("role", "text"), "steps")
    ordered = Series.of(steps, keys=["conv_id"], order=["turn", "step"])
    return ordered.with_running({"depth": RunningAggregate("sum", "1")}).rows()


def _build_path_segments(turns: DataFrame, band_turns: int) -> DataFrame:
    """Split each conversation into one path segment per ``band``; ``ends`` flags the last one."""
    numbered = number_steps(turns)
    paths = numbered.groupBy(
        "conv_id", expr(f"(depth - 1) div {band_turns} AS band")
    ).agg(
        expr(
            "unhex(array_join(sort_array(collect_list(struct(depth, step))).step, '')) AS path"
        )
    )
    return _chain_segments(stored(paths, "paths"), band_turns)


def _chain_segments(paths: DataFrame, band_turns: int) -> DataFrame:
    """Add ``anchor`` and ``ends``. Multi-band conversations collect only digests, not paths."""
    is_short = f"band = 0 AND length(path) < {band_turns * _TURN_BYTES}"
    long_paths = paths.where(f"NOT ({is_short})")
    window = "PARTITION BY conv_id ORDER BY band"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    anchor_expr = (
        "aggregate(earlier, X'', (above, own) -> unhex(sha2(concat(above, own), 256)))"
    )
    anchors = long_paths.selectExpr(
        "conv_id",
        "band",
        f"collect_list(unhex(sha2(path, 256))) OVER ({preceding_window}) AS earlier",
        f"lead(band) OVER ({window}) IS NULL AS ends",
    ).selectExpr("* EXCEPT (earlier)", f"{anchor_expr} AS anchor")
    short_paths = paths.where(is_short).selectExpr("*", "true AS ends", "X'' AS anchor")
    return short_paths.unionByName(
        stored(long_paths.join(anchors, ["conv_id", "band"]), "long-paths")
    )


def _empty_conversation_segments(
    conversations: DataFrame, segments: DataFrame
) -> DataFrame:
    ids = conversations.select(col("conv_id").cast("long")).dropna().distinct()
    return ids.join(segments, "conv_id", "left_anti").selectExpr(
        "conv_id", "0L AS band", "X'' AS path", "true AS ends", "X'' AS anchor"
    )


def _extract_struct(df: DataFrame, name: str) -> DataFrame:
    return df.where(col(name).isNotNull()).select(f"{name}.*")


def _reduce_band(segments: DataFrame, floor: int) -> DataFrame:
    """Reduce sorted ranges to depth ``floor``, then their boundaries until they fit one range."""
    schema = to_arrow_schema(StructType.fromDDL(_PEELED))
    sort_columns = ["anchor", "path", "conv_id"]
    results = []
    while True:
        n_rows, n_bytes = segments.agg(
            count("*"), F.sum(length("path") + _TURN_BYTES)
        ).first()
        is_whole = bool(results) and (n_bytes or 0) <= _RANGE_BYTES
        n_partitions = (
            1
            if is_whole
            else get_task_count(segments.sparkSession, n_rows, _LEAST_TASK_STRANDS)
        )
        reduce_partition = partial(
            _reduce_ranges, floor=floor, is_whole=is_whole, schema=schema
        )
        ranges = segments.repartitionByRange(
            n_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        results.append(stored(ranges.mapInArrow(reduce_partition, _PEELED), "peeled"))
        if is_whole:
            return reduce(DataFrame.union, results)
        segments = _extract_struct(results[-1], "seam")


def _reduce_ranges(
    batches: Iterable[pa.RecordBatch], floor: int, is_whole: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    ranges = (
        batch[row_slice].to_pylist()
        for batch in batches
        for row_slice in iter_slice_bounds(batch["path"], _RANGE_BYTES)
    )
    for segments in filter(None, [list(chain(*ranges))] if is_whole else ranges):
        records = [
            {kind: values} for kind, values in _reduce_range(segments, floor, is_whole)
        ]
        yield pa.RecordBatch.from_pylist(records, schema)


def _compute_node_digests(anchor: bytes, path: bytes) -> list[bytes]:
    """Return the digests of the nodes along a segment. The last one is the next band's anchor."""
    digests, prefix_hash = [anchor], hashlib.sha256()
    for start in range(0, len(path), _TURN_BYTES):
        prefix_hash.update(path[start : start + _TURN_BYTES])
        digests.append(hashlib.sha256(anchor + prefix_hash.digest()).digest())
    return digests


def _reduce_range(
    segments: list[dict], floor: int, is_whole: bool
) -> Iterator[tuple[str, tuple]]:
    """Reduce one range bottom-up and yield ``(kind, values)`` records.

    The kinds are ``node``, ``ending``, ``survivor`` (an aggregate at depth ``floor``, carried over
    to the next band) and ``seam`` (a boundary segment with its partial aggregates).
    """
    digests = [
        _compute_node_digests(segment["anchor"], segment["path"])
        for segment in segments
    ]
    boundary_by_node = (
        {}
        if is_whole
        else {node: boundary for boundary in (0, -1) for node in digests[boundary]}
    )
    pending_by_depth = defaultdict(list)
    endings = defaultdict(list)
    boundary_aggs = defaultdict(list)
    for row, segment in enumerate(segments):
        aggs = [NodeAggregate(**agg) for agg in segment["tallies"]]
        if segment["ends"]:
            aggs.append(
                NodeAggregate(floor + len(digests[row]) - 1, segment["conv_id"])
            )
            endings[digests[row][-1]].append(segment["conv_id"])
        for agg in aggs:
            pending_by_depth[agg.depth].append((row, agg))

    finalized = {}
    for depth in range(max(pending_by_depth), floor - 1, -1):
        level = depth - floor
        partials_by_node = defaultdict(list)
        for row, agg in pending_by_depth.pop(depth, ()):
            partials_by_node[digests[row][level]].append((row, *agg))
        for node, partials in partials_by_node.items():
            (row, *_), _, ids, *counts = zip(*partials)
            agg = NodeAggregate(depth, min(ids), *map(sum, counts))
            if depth and not level:
                yield "survivor", agg
            elif node in boundary_by_node:
                boundary_aggs[boundary_by_node[node]].append(agg)
            else:
                end_offset = level * _TURN_BYTES
                text_bytes = int.from_bytes(
                    segments[row]["path"][end_offset - 4 : end_offset]
                )
                agg = agg._replace(
                    n_leaves=agg.n_leaves or 1,
                    saved_tokens=agg.saved_tokens + (agg.n_convs - 1) * text_bytes,
                )
                finalized[node] = (digests[row][level - 1] if depth else None, agg)
                pending_by_depth[depth - 1].append(
                    (row, agg._replace(depth=depth - 1, n_children=1))
                )

    for node, (parent, agg) in finalized.items():
        parent_conv_id = finalized[parent][1].conv_id if parent in finalized else None
        yield "node", (node, parent, parent_conv_id, *agg)
    yield from (("ending", ending) for ending in endings.items())
    for boundary, aggs in boundary_aggs.items():
        segment = segments[boundary]
        yield "seam", (
            segment["anchor"],
            segment["path"],
            segment["conv_id"],
            False,
            aggs,
        )


def _fill_parent_conv_ids(nodes: DataFrame) -> DataFrame:
    """Fill in ``parent_conv_id`` where the parent was finalized in a later range than its child."""
    is_unresolved = col("parent").isNotNull() & col("parent_conv_id").isNull()
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    resolved = look_up(
        nodes.where(is_unresolved).drop("parent_conv_id"), parents, ["parent"]
    )
    return nodes.where(~is_unresolved).unionByName(resolved)
