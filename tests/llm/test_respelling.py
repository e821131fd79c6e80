"""Tests for replacing spelling variants with their roots. All words and typos are synthetic."""

import random
from collections import Counter

from hazecast.llm.respelling import normalise_spelling
from hazecast.llm.spelling import group_spelling_variants, extract_word_occurrences
from hazecast.session import create_local_df
from tests.llm.corpora import documents

VARIANTS_SCHEMA = "word string, root string"


def test_corrects_injected_typos_and_preserves_other_text(spark):
    rng = random.Random(0)
    typos = {
        "station": "staton",
        "Weather": "Weathher",
        "PRESSURE": "PRESSORE",
        "fumée": "fumee",
    }
    rows, expected = [], []
    for doc_id in range(200):
        words = rng.choices([*typos, "of", "3.5,\n"], k=12)
        noisy_words = [
            typos.get(word, word) if rng.random() < 0.1 else word for word in words
        ]
        rows.append((doc_id, " ".join(noisy_words)))
        expected.append(
            (doc_id, " ".join(words), sum(a != b for a, b in zip(words, noisy_words)))
        )
    docs = documents(spark, rows)
    result = normalise_spelling(
        docs, group_spelling_variants(extract_word_occurrences(docs))
    )
    assert sorted(map(tuple, result.collect())) == expected


def test_handles_nulls_duplicates_long_texts_and_partial_word_matches(spark, segmented):
    variants = [
        ("hazey", "hazy"),
        ("hazey", "lazy"),
        ("hazy", "hazy"),
        (None, "x"),
        ("fog", None),
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, "hazey"),
        (3, "hazeyé hazeys fog"),
        (4, "Hazey-" * 30_000),
    ]
    expected = [(1, "", 0), (2, "", 0), (None, "hazy", 1), (3, "hazeyé hazeys fog", 0)]
    expected += [(4, "Hazy-" * 30_000, 30_000), *[(5, "HAZY!", 1)] * 50]
    docs = documents(spark, rows + [(5, "HAZEY!")] * 50).selectExpr("*", "1 AS roots")
    result = normalise_spelling(docs, create_local_df(spark, variants, VARIANTS_SCHEMA))
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_handles_empty_tables(spark):
    empty_variants = create_local_df(spark, [], VARIANTS_SCHEMA)
    assert normalise_spelling(documents(spark, []), empty_variants).isEmpty()
    assert tuple(
        normalise_spelling(documents(spark, [(1, "hazey")]), empty_variants).first()
    ) == (1, "hazey", 0)
