"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import pyarrow as pa
import pytest

from hazecast.llm import jaccard_join as join_module
from hazecast.llm.jaccard_join import (
    JaccardJoinSettings,
    choose_prefix_depth,
    jaccard_classes,
    jaccard_join,
)
from hazecast.llm.minhash import ShingleSets
from hazecast.llm.split_words import TokenizedTexts
from tests.llm.corpora import (
    index_by_id,
    documents,
    brute_force_components,
    generate_text,
    words,
)


def get_shingles(text: str | None) -> set:
    tokens = (text or "").lower().split()
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}


def replace_tokens(tokens: list[str], *positions: int) -> str:
    return " ".join(
        f"edit{n}" if n in positions else token for n, token in enumerate(tokens)
    )


def build_corpus() -> list[str | None]:
    cluster_tokens = words(150, 1)
    chain_tokens = words(400, 2)
    long_tokens = words(60_000, 3)
    unique_tokens = [f"w{n}" for n in range(104)]
    return [
        *(
            None,
            "",
            " \n",
            "",
            "two words",
            "Two\tWORDS",
            "two words!",
            "la " * 40,
            "la " * 9,
        ),
        *(" ".join(unique_tokens[:count]) for count in (104, 84, 83)),
        *(replace_tokens(cluster_tokens, n, 7 * n % 150) for n in range(120)),
        *[" ".join(cluster_tokens)] * 30,
        *(" ".join(chain_tokens[start : start + 200]) for start in range(0, 200, 20)),
        *(
            " ".join(long_tokens),
            replace_tokens(long_tokens, *range(0, 60_000, 99)),
            " ".join(long_tokens[:30_000]),
        ),
        *(f"{generate_text(60, 4)} {generate_text(40, n)}" for n in range(10, 60)),
    ]


def brute_force_clusters(rows: list[tuple]) -> dict:
    """Return the link count and cluster ID of each document by comparing all pairs."""
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b)) and 5 * overlap >= 4 * (len(a) + len(b) - overlap)
    ]
    return brute_force_components(shingle_sets, edges)


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record how many texts each join sends to pairwise verification."""
    counts = []
    original_verified = join_module._verified

    def spy_verified(texts, visits, settings):
        counts.append(visits.count())
        return original_verified(texts, visits, settings)

    monkeypatch.setattr(join_module, "_verified", spy_verified)
    return counts


@pytest.mark.parametrize("block_rows", [512, 16], ids=["whole groups", "split groups"])
def test_link_counts_and_clusters_match_brute_force(spark, block_rows):
    rows = [(1000 - 7 * n, text) for n, text in enumerate(build_corpus())]
    rows_with_duplicates = [*rows, *rows[4:20], (None, rows[12][1])]
    results = index_by_id(
        jaccard_join(
            documents(spark, rows_with_duplicates),
            JaccardJoinSettings(block_rows=block_rows),
        )
    )
    assert {
        k: (row.n_links, row.class_id) for k, row in results.items()
    } == brute_force_clusters(rows)
    assert all(row.kept == (row.doc_id == row.class_id) for row in results.values())


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, shipped):
    base_tokens = words(100, 1)
    outlier = replace_tokens(base_tokens, 20, 50, 80)
    borderline = replace_tokens(base_tokens, 20, 50)
    cluster = [f"{' '.join(base_tokens)} serial{n % 380}" for n in range(400)]
    rows = list(enumerate([outlier, borderline, *cluster]))
    results = index_by_id(
        jaccard_join(documents(spark, rows), JaccardJoinSettings(block_rows=16))
    )
    assert {
        k: (row.n_links, row.class_id) for k, row in results.items()
    } == brute_force_clusters(rows)
    assert shipped[0] < 3 * len(rows)


def test_groups_loose_cluster_without_pairwise_comparison(spark, shipped):
    base_tokens = words(100, 1)
    cluster = [replace_tokens(base_tokens, n % 100, n * 37 // 100) for n in range(250)]
    chain = [
        replace_tokens(base_tokens, 50, 18, 70),
        replace_tokens(base_tokens, 50, 18, 70, 90),
    ]
    rows = list(
        enumerate(
            [
                *cluster,
                " ".join(base_tokens),
                *chain,
                replace_tokens(base_tokens, *range(9, 99, 15)),
            ]
        )
    )
    results = index_by_id(
        jaccard_classes(documents(spark, rows), JaccardJoinSettings(block_rows=16))
    )
    expected = {
        doc_id: class_id for doc_id, (_, class_id) in brute_force_clusters(rows).items()
    }
    assert {doc_id: row.class_id for doc_id, row in results.items()} == expected
    assert len(set(expected.values())) == 2 and shipped[0] < 3 * len(rows)


def test_polynomial_hash_collisions_do_not_create_links(spark):
    # The Thue-Morse word and its complement collide under every polynomial hash modulo 2**64.
    colliding_words = [
        "".join(alphabet[n.bit_count() % 2] for n in range(1024))
        for alphabet in ("ab", "ba")
    ]
    texts = [
        *colliding_words,
        *(
            f"{generate_text(20, 1)} {word} {generate_text(21, 2)}"
            for word in colliding_words
        ),
    ]
    result_df = jaccard_join(documents(spark, enumerate(texts)))
    assert [row.n_links for row in result_df.collect()] == [0] * 4


def test_invalid_utf8_decodes_to_one_replacement_character():
    # The first text is deliberately invalid UTF-8.
    texts = pa.array([b"Caf\xe9  au\xc2\xa0lait ", None, b" "]).view(pa.string())
    assert list(TokenizedTexts(texts).joined()) == [
        "caf\ufffd au lait".encode(),
        b"",
        b"",
    ]


def test_prefix_depth_decreases_until_target_recall_is_met():
    settings = JaccardJoinSettings()
    assert (
        choose_prefix_depth({}, settings)
        == choose_prefix_depth({8: 900, 5: 100}, settings)
        == 5
    )
    assert choose_prefix_depth({8: 990, 3: 10}, settings) == 3
    assert choose_prefix_depth({8: 1000}, JaccardJoinSettings(threshold=0.95)) == 8
    with pytest.raises(ValueError, match="enough trees"):
        JaccardJoinSettings(trees=2)


def test_probe_minhash_agreement_rate_matches_threshold():
    texts = TokenizedTexts(pa.array([generate_text(104, n) for n in range(300)]))
    signatures, probes = ShingleSets.hashed(texts, 5).labels(160, 0.8)
    assert (signatures == probes).mean() == pytest.approx(0.8, abs=0.01)
    assert (signatures == probes).reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        0.8**5, abs=0.02
    )
    assert (signatures[1:] == signatures[:-1]).mean() < 0.001
