"""Group spelling variants at edit distance 1 under their much more frequent canonical forms.

1. Count words, with partial aggregation before the shuffle.
2. Block words by length, so that a block holds words of length L and L + 1. A single edit leaves
   the first or second half of a word intact, so oversized blocks are split on each half, then
   recursively on the halves of the remainder. Every pair at edit distance 1 still shares a block
   of bounded size.
3. Within each block, compute squared distances by multiplying letter-count matrices. A single edit
   gives a squared distance of at most 2, so only those candidates are compared letter by letter.
4. Select each word's canonical form, then resolve chains of forms to roots by pointer doubling.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    when,
)

from hazecast.llm.batches import groups
from hazecast.llm.tables import (
    select_corpus_columns,
    lower_ascii,
    stored,
    split_into_passages,
)
from hazecast.llm.text import run_start_mask
from hazecast.operators.hot_keys import look_up, get_task_count
from hazecast.scratch import materialize_result

LATIN_LETTERS = "A-Za-zÀ-ÿ"

_WORDS_PER_BATCH = 2**14
_WORDS_PER_STRIP = 128
_MAX_COMPARED_LETTERS = 2**22

# Letters of larger alphabets share columns; one edit still gives a squared distance of at most 2.
_MAX_COLUMNS = 128

# ``length`` is the length of the shorter words in a block. Words may differ only in the window
# ``[start, stop)``, and ``frame`` is a hash of the prefix and suffix outside that window.
_BLOCKING_KEYS = ["length", "start", "stop", "frame"]
_PAIRS_SCHEMA = "word string, n long, near string, near_n long"


@dataclass(frozen=True)
class SpellingSettings:
    """A word needs ``min_length`` code points and ``min_count`` occurrences, and its canonical form
    must be at least ``min_ratio`` times as frequent. ``block_words`` affects performance only.
    """

    min_length: int = 5
    min_count: int = 3
    min_ratio: float = 2
    block_words: int = 1024

    def __post_init__(self):
        if self.min_ratio <= 1 or min(self.min_length, self.block_words) < 1:
            raise ValueError(
                "need a ratio above 1, and a length and a block size of at least 1"
            )


def extract_word_occurrences(
    docs: DataFrame, letter_class: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``letter_class``, with A-Z lowercased.

    Null or empty texts yield no words. Duplicate rows count again, and long texts are read in full.
    """
    words = regexp_extract_all(
        lower_ascii(col("passage")), lit(f"[{letter_class}]++"), 0
    )
    passages_df = select_corpus_columns(docs).select(
        "doc_id", explode(split_into_passages(f"[{letter_class}]")).alias("passage")
    )
    return passages_df.select("doc_id", explode(words).alias("word"))


def group_spelling_variants(
    occurrences_df: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Group spelling variants, given a DataFrame with one row per occurrence of a ``word``.

    Returns one row per word with its count ``n`` and ``n_near``, the number of neighbours one code
    point insertion, deletion or substitution away. ``form`` is the most frequent neighbour (ties
    broken by code-point order), provided it is frequent enough, and ``form_n`` is its count.
    ``root`` is the last word in the chain of forms. Null, short and rare words are dropped, other
    columns are ignored, and empty input returns no rows.
    """
    words_df = occurrences_df.select(col("word").cast("string"))
    counts_df = (
        words_df.where(F.length("word") >= settings.min_length).groupBy("word").count()
    )

    def build_variants() -> DataFrame:
        frequent_df = counts_df.toDF("word", "n").where(col("n") >= settings.min_count)
        vocab_df = stored(frequent_df, "vocabulary")
        pairs_df = stored(near_words(vocab_df, settings.block_words), "near-words")
        symmetric_pairs_df = pairs_df.union(
            pairs_df.select("near", "near_n", "word", "n")
        )
        neighbours_df = symmetric_pairs_df.groupBy("word").agg(
            count("*").alias("n_near"),
            F.min(struct(-col("near_n"), "near", "near_n")).alias("best"),
        )
        form = when(col("best.near_n") >= settings.min_ratio * col("n"), col("best"))
        forms_df = vocab_df.join(neighbours_df, "word", "left").select(
            "word",
            form["near"].alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            form["near_n"].alias("form_n"),
        )
        forms_df = stored(forms_df, "forms")
        root = coalesce("root", "word").alias("root")
        with_roots_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
        return with_roots_df.select("word", "form", root, "n", "n_near", "form_n")

    return materialize_result(
        occurrences_df.sparkSession, "spelling-variants", build_variants
    )


def near_words(
    vocab_df: DataFrame, max_block_size: int = SpellingSettings.block_words
) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once.

    ``vocab_df`` must be materialized and hold each distinct ``word`` with its count ``n``.
    """
    blocks_df = _blocks(vocab_df, max_block_size)
    row_count = blocks_df.count()
    num_tasks = get_task_count(
        blocks_df.sparkSession, row_count, least_rows=_WORDS_PER_BATCH
    )
    num_buckets = num_tasks * max(
        math.ceil(row_count / _WORDS_PER_BATCH / num_tasks), 1
    )
    return (
        blocks_df.withColumn("bundle", pmod(F.hash(*_BLOCKING_KEYS), lit(num_buckets)))
        .repartitionById(num_tasks, "bundle")
        .sortWithinPartitions("bundle", *_BLOCKING_KEYS, F.length("word"))
        .mapInArrow(_compare_blocks, _PAIRS_SCHEMA)
    )


def _blocks(vocab_df: DataFrame, max_block_size: int) -> DataFrame:
    """Assign blocking keys to words, dropping blocks that cannot contain a pair.

    Single-letter windows are not split further; the alphabet bounds the size of those blocks.
    """
    frame_expr = "xxhash64(left(word, start), right(word, length - stop)) AS frame"
    lengths_expr = "explode(array(char_length(word) - 1, char_length(word))) AS length"
    midpoint_expr = "int((start + stop) div 2)"
    halves_expr = (
        f"inline(array(named_struct('start', start, 'stop', {midpoint_expr}), "
        f"named_struct('start', {midpoint_expr}, 'stop', stop)))"
    )
    pending_df = vocab_df.selectExpr("word", "n", lengths_expr).selectExpr(
        "*", "0 AS start", "length stop"
    )
    finished_dfs = []
    while True:
        pending_df = pending_df.selectExpr("*", frame_expr)
        sizes_df = pending_df.groupBy(*_BLOCKING_KEYS).agg(
            count("*").alias("size"), F.min(F.length("word")).alias("shortest")
        )
        candidate_blocks_df = sizes_df.where(
            "size > 1 AND shortest = length"
        ).selectExpr(
            *_BLOCKING_KEYS,
            f"size > {max_block_size} AND stop - start > 1 AS is_crowded",
        )
        flagged_df = look_up(
            pending_df, stored(candidate_blocks_df, "block-sizes"), _BLOCKING_KEYS
        )
        flagged_df = stored(flagged_df.where("is_crowded IS NOT NULL"), "blocks")
        finished_dfs.append(flagged_df.where("NOT is_crowded").drop("is_crowded"))
        oversized_df = flagged_df.where("is_crowded")
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, finished_dfs)
        pending_df = oversized_df.selectExpr("word", "n", "length", halves_expr)


def _compare_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the pairs at edit distance 1 from batches sorted by block.

    To avoid duplicates, a pair is emitted only by the block whose window contains the edit.
    """
    for batch in groups(batches, ["bundle", "length"]):
        length = batch["length"][0].as_py()
        padded_words = np.array(batch["word"].to_pylist(), f"<U{length + 1}")
        code_points = padded_words.view(np.uint32).reshape(len(batch), -1)
        is_longer = np.asarray(pc.utf8_length(batch["word"])) > length
        starts, stops, frames = (np.asarray(batch[name]) for name in _BLOCKING_KEYS[1:])
        block_ids = np.cumsum(
            run_start_mask(starts) | run_start_mask(stops) | run_start_mask(frames)
        )

        matches = [np.zeros((2, 0), np.intp)]
        for pairs in _find_candidate_pairs(code_points, is_longer, block_ids):
            left, right = pairs
            edit_pos = _find_edit_positions(
                code_points[left], code_points[right], is_longer[right]
            )
            matches.append(
                pairs[:, (starts[left] <= edit_pos) & (edit_pos < stops[left])]
            )
        left, right = (
            batch.select(["word", "n"]).take(indices) for indices in np.hstack(matches)
        )
        yield pa.record_batch(
            left.columns + right.columns, ["word", "n", "near", "near_n"]
        )


def _find_candidate_pairs(
    code_points: np.ndarray, is_longer: np.ndarray, block_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield same-block row pairs whose letter-count vectors have a squared distance of at most 2.

    The Gram matrix is computed in strips along its diagonal, so small blocks share one matmul.
    """
    num_words, width = code_points.shape
    alphabet, letter_ids = np.unique(code_points, return_inverse=True)
    num_columns = min(len(alphabet), _MAX_COLUMNS)
    flat_indices = (
        np.arange(num_words)[:, None] * num_columns
        + letter_ids.reshape(num_words, width) % num_columns
    )
    flat_indices = np.r_[flat_indices[:, :-1].ravel(), flat_indices[is_longer, -1]]
    letter_counts = (
        np.bincount(flat_indices, minlength=num_words * num_columns)
        .reshape(num_words, -1)
        .astype(float)
    )
    half_sq_norms = (letter_counts**2).sum(axis=1) / 2
    block_ends = np.searchsorted(block_ids, block_ids, "right")

    for strip_start in range(0, num_words, _WORDS_PER_STRIP):
        query_rows = strip_start + np.flatnonzero(
            ~is_longer[strip_start : strip_start + _WORDS_PER_STRIP]
        )
        if not len(query_rows):
            continue
        candidate_rows = slice(query_rows[0], block_ends[query_rows[-1]])
        gram = letter_counts[query_rows] @ letter_counts[candidate_rows].T
        gram -= half_sq_norms[candidate_rows]
        row_idx, col_idx = np.nonzero(gram >= half_sq_norms[query_rows, None] - 1)
        left = query_rows[row_idx]
        right = col_idx + query_rows[0]
        pairs = np.array([left, right])[
            :, (left < right) & (block_ids[left] == block_ids[right])
        ]
        yield from np.array_split(
            pairs, pairs.shape[1] * width // _MAX_COMPARED_LETTERS + 1, axis=1
        )


def _find_edit_positions(
    left: np.ndarray, right: np.ndarray, is_longer: np.ndarray
) -> np.ndarray:
    """Return the position of the single edit that turns each left word into the right one, or -1.

    This is the first mismatch; an appended letter is attributed to the left word's last position.
    """
    length = left.shape[1] - 1
    mismatches = left[:, :-1] != right[:, :-1]
    edit_pos = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), length)
    shifted_mismatches = (left[:, :-1] != right[:, 1:]) & (
        np.arange(length) >= edit_pos[:, None]
    )
    is_one_edit = np.where(
        is_longer, ~shifted_mismatches.any(axis=1), mismatches.sum(axis=1) == 1
    )
    return np.where(is_one_edit, np.minimum(edit_pos, length - 1), -1)


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form, using pointer doubling.

    Counts strictly increase along a chain, so there are no cycles.
    """
    roots_df = forms_df.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hop_df = look_up(roots_df, roots_df.toDF("root", "further"), ["root"])
        next_hop_df = stored(next_hop_df, "roots")
        roots_df = next_hop_df.selectExpr("word", "coalesce(further, root) AS root")
        if next_hop_df.where("further IS NOT NULL").isEmpty():
            return roots_df
