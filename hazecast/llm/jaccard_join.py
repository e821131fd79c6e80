"""Self-join on the Jaccard similarity of word shingles, using a MinHash LSH forest.

1. Documents with identical words are deduplicated to one representative.
2. Each tree in the forest is a prefix trie of MinHash labels, stored as its sorted paths.
3. The required common prefix starts at full length and is shortened until the target recall is
   met. Recall is measured with one probe per text: a simulated match exactly at the threshold.
4. Texts under the same trie node are candidates. A candidate cluster too large for one block is
   first compared with its most central text, the pivot. Texts close to the pivot form the
   cluster's core. Jaccard distance satisfies the triangle inequality, so links within a core can
   be inferred without pairwise comparisons.
5. Candidates are partitioned into size-bounded blocks. Two blocks that share a node form a tile,
   whose similarity matrix is computed in one task from the actual words rather than hashes.
   Pairs of blocks from the same core are skipped.

Tasks emit link counts and a spanning forest, never pairs. The work for a very large cluster of
near-duplicates is spread over many tasks, and scales with the cluster size times the number of
texts outside its core.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    struct,
    substring,
    xxhash64,
)

from hazecast.llm.batches import (
    rebatch,
    groups,
    get_bytes_and_offsets,
    slice_text_batches,
)
from hazecast.llm.components import (
    LINK_SUMMARY_SCHEMA,
    find_local_roots,
    merge_link_summaries,
)
from hazecast.llm.minhash import ShingleSets, fingerprints
from hazecast.llm.split_words import TokenizedTexts
from hazecast.llm.tables import (
    select_corpus_columns,
    filter_by_row_keys,
    row_key,
    get_shuffle_partitions,
    split_by_ids,
    stored,
)
from hazecast.scratch import materialize_result
from hazecast.session import create_local_df

_SKETCH = (
    "key struct<doc_id: long, text_hash: long>, fingerprint binary, n_shingles long, "
    "probe_depth int, paths binary"
)
_CORE_MEMBER = "id long, copies long, core long"
_ROUNDING = 1e-9


@dataclass(frozen=True)
class JaccardJoinSettings:
    """Configuration for the Jaccard self-join.

    ``target_recall`` applies to pairs exactly at ``threshold``; recall is much higher for more
    similar pairs. Blocks are limited to roughly ``block_rows`` texts or ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9995
    trees: int = 20
    max_depth: int = 8
    block_rows: int = 1024
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.expected_recall(1) < self.target_recall:
            raise ValueError(
                "the threshold must be in (0, 1], with enough trees for the recall"
            )

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold matches to ``depth`` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees


def jaccard_join(
    docs: DataFrame, settings: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Link documents whose Jaccard similarity meets the threshold and find connected components.

    Returns one row per document with ``doc_id``, ``class_id`` (the minimum id in its component),
    ``n_links`` (the number of other directly linked documents, including exact duplicates),
    ``kept`` (whether it has the minimum id in its component) and its row ``key``.

    Texts are lowercased, split on whitespace and never truncated. A text shorter than a shingle
    counts as one shingle; a null text or one without words has no links. Rows with a null id are
    dropped. Rows that share an id are treated as one document, represented by the text with the
    largest hash. Empty input returns no rows. Tasks load each text in full, using about 10 bytes
    of memory per byte of text.
    """
    # By the triangle inequality, texts within half the maximum distance of a pivot are all linked.
    return _cluster_documents(
        docs, settings, core_similarity=(1 + settings.threshold) / 2 + _ROUNDING
    )


def jaccard_classes(
    docs: DataFrame, settings: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Return the output of :func:`jaccard_join` without ``n_links``.

    This is cheaper for large, loosely connected clusters: texts linked to a pivot belong to its
    component whether or not they are linked to each other.
    """
    return _cluster_documents(docs, settings, core_similarity=settings.threshold).drop(
        "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Keep one document per :func:`jaccard_join` component, preserving all columns."""
    classes = jaccard_classes(docs, settings)
    duplicate_or_null_ids = (
        docs.groupBy("doc_id")
        .count()
        .where("count > 1 OR doc_id IS NULL")
        .select("doc_id")
    )
    ids_to_check = stored(
        classes.where("NOT kept").select("doc_id").union(duplicate_or_null_ids),
        "doubted-ids",
    )
    return filter_by_row_keys(docs, classes.where("kept"), ids_to_check)


def choose_prefix_depth(
    probe_depth_counts: Mapping[int, int], settings: JaccardJoinSettings
) -> int:
    """Shorten the prefix length until both measured and expected recall meet the target.

    ``probe_depth_counts`` is a histogram of the longest prefix each probe shares with its text.
    """
    for depth in range(settings.max_depth, 0, -1):
        num_missed = sum(
            count
            for probe_depth, count in probe_depth_counts.items()
            if probe_depth < depth
        )
        measured_recall = 1 - num_missed / (sum(probe_depth_counts.values()) or 1)
        if (
            min(measured_recall, settings.expected_recall(depth))
            >= settings.target_recall
        ):
            break
    logging.getLogger(__name__).info(
        "prefixes of %d labels recall %.5f", depth, measured_recall
    )
    return depth


def _cluster_documents(
    docs: DataFrame, settings: JaccardJoinSettings, core_similarity: float
) -> DataFrame:
    """Run the join, treating texts with at least ``core_similarity`` to the same pivot as linked."""
    texts = (
        select_corpus_columns(docs)
        .where("doc_id IS NOT NULL")
        .select(row_key().alias("key"), "text")
    )

    def build_classes() -> DataFrame:
        sketches = stored(_compute_sketches(texts, settings), "sketches")
        unique_sketches = stored(_deduplicate_sketches(sketches), "shingle-sets")
        depth = choose_prefix_depth(
            dict(unique_sketches.groupBy("probe_depth").count().collect()), settings
        )
        leaves = stored(
            _find_candidate_leaves(unique_sketches, depth, settings), "leaves"
        )
        candidates = stored(
            _candidates(leaves, unique_sketches, settings), "candidates"
        )
        cores = _find_cluster_cores(texts, candidates, settings, core_similarity)
        blocks = stored(_blocks(candidates, cores), "blocks")
        summaries = _verified(texts, _assign_candidate_blocks(blocks), settings).union(
            _summarise_core_links(cores)
        )
        return _assign_classes(
            sketches, unique_sketches, merge_link_summaries(stored(summaries, "links"))
        )

    return materialize_result(docs.sparkSession, "jaccard-classes", build_classes)


def _compute_sketches(texts: DataFrame, settings: JaccardJoinSettings) -> DataFrame:
    """Compute one MinHash sketch per id. ``paths`` holds each tree's index, then its labels."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2**19):
            tokens = TokenizedTexts(batch["text"])
            shingle_sets = ShingleSets.hashed(tokens, settings.shingle_words)
            shape = (len(batch), settings.trees, settings.max_depth)
            labels, probes = shingle_sets.labels(
                settings.trees * settings.max_depth, settings.threshold
            )
            prefix_matches = np.logical_and.accumulate(
                (labels == probes).reshape(shape), axis=2
            )
            paths = np.insert(
                labels.reshape(shape), 0, np.arange(settings.trees), axis=2
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "fingerprint": fingerprints(tokens),
                    "n_shingles": shingle_sets.sizes,
                    "probe_depth": prefix_matches.sum(axis=2, dtype=np.int32).max(
                        axis=1
                    ),
                    "paths": [doc_paths.tobytes() for doc_paths in paths],
                }
            )

    grouped_by_id = texts.mapInArrow(sketch_batches, _SKETCH).groupBy("key.doc_id")
    return grouped_by_id.agg(F.max(struct("*")).alias("sketch")).select("sketch.*")


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the lowest-id sketch of each distinct text with words, and count its ``copies``."""
    grouped_by_fingerprint = sketches.where("n_shingles > 0").groupBy("fingerprint")
    unique_sketches = grouped_by_fingerprint.agg(
        F.min(struct("*")).alias("sketch"), F.count("*").alias("copies")
    )
    return unique_sketches.select(
        "sketch.*", col("sketch.key.doc_id").alias("id"), "copies"
    )


def _find_candidate_leaves(
    unique_sketches: DataFrame, depth: int, settings: JaccardJoinSettings
) -> DataFrame:
    """Return the ``id`` and trie ``node`` at ``depth`` of each leaf that may share that node.

    Leaves under the same node are adjacent when sorted, so one pass drops the singletons. The
    first and last leaf of each batch are always kept, as they may match a leaf in another batch.
    """
    path_bytes = 2 * (1 + settings.max_depth)
    prefix_bytes = 2 * (1 + depth)

    def drop_singletons(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            prefixes = get_bytes_and_offsets(batch["path"])[0].reshape(-1, path_bytes)[
                :, :prefix_bytes
            ]
            same_prefix = (prefixes[1:] == prefixes[:-1]).all(axis=1)
            yield batch.filter(np.r_[True, same_prefix] | np.r_[same_prefix, True])

    paths = [
        substring("paths", tree * path_bytes + 1, path_bytes)
        for tree in range(settings.trees)
    ]
    forest = unique_sketches.select("id", explode(array(*paths)).alias("path"))
    forest = forest.repartitionByRange("path", "id").sortWithinPartitions("path")
    candidate_leaves = forest.mapInArrow(drop_singletons, forest.schema)
    return candidate_leaves.select(
        "id", xxhash64(substring("path", 1, prefix_bytes)).alias("node")
    )


def _candidates(
    leaves: DataFrame, unique_sketches: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    """Return the texts that share at least one trie node with another text.

    ``nodes`` lists the shared nodes, ``home`` is the minimum id under them (the cluster key) and
    ``company`` is their total leaf count. ``share`` is the fraction of a block the text occupies.
    """
    node_stats = leaves.groupBy("node").agg(
        F.min("id").alias("home"), F.count("*").alias("leaves")
    )
    # Spark only splits a skewed join key if the join's stage contains no aggregation.
    members = leaves.join(stored(node_stats.where("leaves > 1"), "nodes"), "node")
    candidates = members.groupBy("id").agg(
        F.min("home").alias("home"),
        collect_list("node").alias("nodes"),
        F.sum("leaves").alias("company"),
    )
    block_fraction = greatest(
        unique_sketches.n_shingles / settings.block_shingles,
        lit(1 / settings.block_rows),
    )
    return candidates.join(
        unique_sketches.select("id", "key", "copies", block_fraction.alias("share")),
        "id",
    )


def _find_cluster_cores(
    texts: DataFrame,
    candidates: DataFrame,
    settings: JaccardJoinSettings,
    min_similarity: float,
) -> DataFrame:
    """Return the members of oversized clusters with at least ``min_similarity`` to their pivot.

    ``core`` is the pivot's id. The pivot is the member with the most LSH collisions (``company``),
    so its labels are the most representative of the cluster.
    """

    def filter_core_members(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, ["core", "part"]):
            is_pivot = np.asarray(tile["id"]) == np.asarray(tile["core"])
            shingle_sets = ShingleSets.exact(tile["text"], settings.shingle_words)
            pivot_similarity = shingle_sets.similarities(
                np.arange(len(tile)), np.flatnonzero(is_pivot)
            )[:, 0]
            # The pivot is replicated to every part, so emit it only from the first.
            is_member = np.where(
                is_pivot,
                np.asarray(tile["part"]) == 0,
                pivot_similarity >= min_similarity,
            )
            yield tile.select(["id", "copies", "core"]).filter(is_member)

    clusters = candidates.groupBy("home").agg(
        ceil(F.sum("share")).alias("parts"),
        max_by("id", struct("company", "id")).alias("core"),
    )
    clusters = stored(clusters.where("parts > 1"), "crowds")
    if clusters.isEmpty():
        return create_local_df(texts.sparkSession, [], _CORE_MEMBER)
    part_ids = expr(
        "IF(id = core, sequence(0, parts - 1), array(pmod(xxhash64(id), parts)))"
    )
    members = candidates.join(clusters, "home").withColumn("part", explode(part_ids))
    members = stored(
        members.select("key", "id", "copies", "core", "part"), "crowd-members"
    )
    return stored(
        _build_tiles(texts, members, "core", "part").mapInArrow(
            filter_core_members, _CORE_MEMBER
        ),
        "cores",
    )


def _summarise_core_links(cores: DataFrame) -> DataFrame:
    """Build link summaries for the cores, treating each core as a clique."""
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    members = cores.join(stored(totals, "core-totals"), "core")
    return members.selectExpr("id", "total - copies AS n_links", "root")


def _blocks(candidates: DataFrame, cores: DataFrame) -> DataFrame:
    """Assign each candidate a ``block``, along with its ``nodes`` and ``core`` (null if none).

    Candidates with the same ``home`` share blocks, so a cluster of near-duplicates is shuffled
    once rather than once per tree. Each core gets its own blocks.
    """
    members = candidates.join(cores.select("id", "core"), "id", "left")
    members = members.withColumn("group", xxhash64("home", isnull("core")))
    # Split groups that span only a few blocks more finely to increase parallelism.
    num_blocks = ceil(greatest(F.sum("share"), least(4 * F.sum("share"), lit(16))))
    block_counts = stored(
        members.groupBy("group").agg(num_blocks.alias("parts")), "parts"
    )
    block_id = xxhash64("group", pmod(xxhash64("id"), col("parts"))).alias("block")
    return members.join(block_counts, "group").select(
        "key", "copies", "nodes", "group", "core", block_id
    )


def _assign_candidate_blocks(blocks: DataFrame) -> DataFrame:
    """Pair each candidate with every block (``other``) outside its core that shares a node with it."""
    node_blocks = blocks.select(
        explode("nodes").alias("node"), "group", "core", "block"
    ).distinct()
    other_blocks = node_blocks.selectExpr(
        "node", "`group` AS other_group", "block AS other"
    )
    # Join at group level first to avoid generating block pairs within the same core.
    block_pairs = node_blocks.join(other_blocks.drop("other").distinct(), "node")
    block_pairs = block_pairs.where("core IS NULL OR `group` != other_group")
    block_pairs = block_pairs.join(other_blocks, ["node", "other_group"]).groupBy(
        "block", "other"
    )
    block_pairs = block_pairs.agg(collect_list("node").alias("shared"))
    assignments = blocks.join(block_pairs, "block").where(
        arrays_overlap("nodes", "shared")
    )
    return stored(assignments.select("key", "copies", "block", "other"), "visits")


def _verified(
    texts: DataFrame, visits: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    """Verify candidates with exact Jaccard similarity and return link summaries.

    ``visits`` is the output of :func:`_assign_candidate_blocks`. A pair of texts is only compared
    in the tile formed by their two blocks.
    """

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = (
            _compare_tile(tile, settings) for tile in groups(batches, ["low", "high"])
        )
        yield from rebatch(summaries, 2**12)

    tile_assignments = visits.select(
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        col("key.doc_id").alias("id"),
        "key",
        "block",
        "copies",
    )
    return _build_tiles(texts, tile_assignments, "low", "high").mapInArrow(
        compare_tiles, LINK_SUMMARY_SCHEMA
    )


def _build_tiles(
    texts: DataFrame, tile_assignments: DataFrame, *tile_cols: str
) -> DataFrame:
    """Join texts to ``tile_assignments`` on ``key``, partition by tile and sort each tile by ``id``."""
    matched_texts, _ = split_by_ids(texts, "key.doc_id", tile_assignments.select("id"))
    tiles = (
        matched_texts.dropDuplicates(["key"]).join(tile_assignments, "key").drop("key")
    )
    tiles = tiles.repartitionByRange(get_shuffle_partitions(tiles), *tile_cols)
    return tiles.sortWithinPartitions(*tile_cols, "id")


def _compare_tile(
    tile: pa.RecordBatch, settings: JaccardJoinSettings
) -> pa.RecordBatch:
    ids, blocks, copies = (np.asarray(tile[name]) for name in ("id", "block", "copies"))
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    left_rows = np.flatnonzero(blocks == low_block)
    right_rows = np.flatnonzero(blocks == high_block)
    shingle_sets = ShingleSets.exact(tile["text"], settings.shingle_words)
    is_linked = shingle_sets.similarities(left_rows, right_rows) >= settings.threshold
    src, dst = np.nonzero(
        np.triu(is_linked, 1) if low_block == high_block else is_linked
    )
    src, dst = left_rows[src], right_rows[dst]

    link_counts = np.bincount(np.r_[src, dst], copies[np.r_[dst, src]], len(ids))
    roots = ids[find_local_roots(len(ids), src, dst)]
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "id": ids[has_links],
            "n_links": link_counts[has_links].astype(np.int64),
            "root": roots[has_links],
        }
    )


def _assign_classes(
    sketches: DataFrame, unique_sketches: DataFrame, components: DataFrame
) -> DataFrame:
    representatives = unique_sketches.select("fingerprint", "id", "copies").join(
        components, "id", "left"
    )
    class_id = coalesce("component", "id", "key.doc_id")
    n_links = coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1
    return (
        sketches.select("key", "fingerprint")
        .join(representatives, "fingerprint", "left")
        .select(
            "key.doc_id",
            class_id.alias("class_id"),
            n_links.alias("n_links"),
            (class_id == col("key.doc_id")).alias("kept"),
            "key",
        )
    )
