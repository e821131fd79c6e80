"""Tests for tokenisation and sequence packing: lossless round trip and packing efficiency."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hazecast.llm.packing import (
    PackingSettings,
    assemble_sequences,
    best_fit_decreasing,
    pack,
)
from hazecast.llm.tokens import tokenize_pieces
from tests.llm.corpora import documents, generate_text, with_clashing_columns


def sequence_lengths(packed_rows: list) -> list[int]:
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length or 0
    return sorted(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packed_sequences_round_trip_all_tokens(spark, name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        " ",
        "  ",
        "\n",
        "a",
        "é",
        "'s",
        "'",
        "1",
        "!",
        "\u00a0",
        "\u2003",
        "霧",
        "<|endoftext|>",
    ]
    fragments += ["×", "ß", "The", "ll", "\t", ".", "-", "\0"]
    fuzzed_texts = [
        "".join(random.Random(n).choices(fragments, k=40)) for n in range(200)
    ]
    texts = [
        None,
        "",
        " a" * 2047,
        " a" * 2048,
        generate_text(30_000, 1),
        generate_text(900, 2, "east"),
        *fuzzed_texts,
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    packed_df = pack(tokenize_pieces(documents(spark, rows), tokenizer_path))
    pieces = packed_df.collect()
    assert max(sequence_lengths(pieces)) == 2048

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, stop in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(stop - 2048, 0)
            expected[doc_id, piece, start, tuple(token_ids[start:stop])] += 1
    sequences = {
        row[0]: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length]),
        )
        for row in pieces
    )


def test_best_fit_assigns_item_to_tightest_bin():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 7, 5, 4, 3]), capacity=10)
    assert (list(bin_ids), list(offsets)) == ([2, 1, 2, 2, 1], [9, 0, 0, 5, 7])
    with pytest.raises(ValueError, match="from 0 to 10"):
        best_fit_decreasing(np.array([11]), capacity=10)


def test_underfull_bins_merge_across_all_tree_levels(spark):
    pieces_df = spark.range(0, 17, numPartitions=16).selectExpr(
        "IF(id < 16, 8, NULL) AS length"
    )
    packed_rows = pack(
        with_clashing_columns(pieces_df), PackingSettings(capacity=128, fan_in=2)
    ).collect()
    assert sequence_lengths(packed_rows) == [128]
    assert [row.bin for row in packed_rows] == ["other"] * 17


def test_packing_is_near_optimal_with_many_small_chunks(spark):
    pieces_df = spark.range(0, 4000, numPartitions=9).selectExpr(
        "1 + pmod(hash(id), 900) AS length"
    )
    lengths = sequence_lengths(
        pack(pieces_df, PackingSettings(fan_in=3, chunk_rows=200)).collect()
    )
    assert max(lengths) <= 2048 and sum(lengths) == pieces_df.groupBy().sum().first()[0]
    assert len(lengths) <= 1.01 * sum(lengths) / 2048


def test_best_fit_matches_brute_force():
    sizes = np.random.default_rng(0).integers(1, 101, 600)
    expected_loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            n for n, load in enumerate(expected_loads) if load + size <= 100
        ]
        if candidate_bins:
            expected_loads[max(candidate_bins, key=expected_loads.__getitem__)] += size
        else:
            expected_loads.append(size)
    actual_loads = np.bincount(best_fit_decreasing(sizes, capacity=100)[0], sizes)
    assert sorted(actual_loads[actual_loads > 0]) == sorted(expected_loads)


def test_all_underfull_bins_propagate_to_next_level(spark):
    large_pieces_df = spark.range(45, numPartitions=1).selectExpr("6 AS length")
    small_pieces_df = spark.range(45, numPartitions=45).selectExpr("2 AS length")
    settings = PackingSettings(capacity=8, fan_in=50, chunk_rows=100)
    assert (
        sequence_lengths(
            pack(large_pieces_df.union(small_pieces_df), settings).collect()
        )
        == [8] * 45
    )
