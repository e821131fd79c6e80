"""Tests for spelling variants against an all-pairs reference. Words and typos are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from hazecast.llm import spelling
from hazecast.llm.spelling import (
    SpellingSettings,
    group_spelling_variants,
    extract_word_occurrences,
)
from hazecast.session import create_local_df
from tests.llm.corpora import documents, generate_text, with_clashing_columns


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    is_one_char_longer = len(longer) == len(shorter) + 1
    return is_one_char_longer and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def brute_force_variants(words, settings=SpellingSettings()) -> set[tuple]:
    counts = Counter(
        word for word in words if word and len(word) >= settings.min_length
    )
    counts = {word: n for word, n in counts.items() if n >= settings.min_count}
    neighbours = {word: [] for word in counts}
    for first, second in combinations(counts, 2):
        if is_one_edit_apart(first, second):
            neighbours[first].append(second)
            neighbours[second].append(first)
    parents = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = (
            best if best and counts[best] >= settings.min_ratio * counts[word] else None
        )

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return {
        (w, p, find_root(w), counts[w], len(neighbours[w]), counts.get(p))
        for w, p in parents.items()
    }


def collect_variant_groups(spark, words, settings=SpellingSettings()) -> list[tuple]:
    words_df = with_clashing_columns(
        create_local_df(spark, [(word,) for word in words], "word string")
    )
    clashing_df = words_df.selectExpr(
        "*", "1 AS n", "2 AS length", "3 AS form", "4 AS root"
    )
    return [
        tuple(row) for row in group_spelling_variants(clashing_df, settings).collect()
    ]


@pytest.mark.parametrize("block_words", [1024, 6])
def test_variants_match_brute_force(spark, block_words):
    rng = random.Random(1)
    lengths = [rng.randint(1, 8) for _ in range(900)]
    spellings = [
        "".join(rng.choices("abé𝔞", (5, 4, 1, 1), k=length)) for length in lengths
    ]
    words = [word for word in spellings for _ in range(rng.choice([1, 2, 3, 9]))]
    settings = SpellingSettings(min_length=1, min_count=2, block_words=block_words)
    expected = brute_force_variants(words, settings)
    assert Counter(collect_variant_groups(spark, words, settings)) == Counter(expected)


def test_words_with_hot_prefix_are_split_into_bounded_blocks(spark, segmented):
    words = ["interna" + "".join(suffix) for suffix in product("abcd", repeat=4)]
    vocabulary = create_local_df(
        spark, [(word, 3) for word in words], "word string, n long"
    )
    block_sizes = (
        spelling._blocks(vocabulary, 20).groupBy(spelling._BLOCKING_KEYS).count()
    )
    assert max(row["count"] for row in block_sizes.collect()) <= 20
    assert spelling.near_words(vocabulary, 20).count() == 256 * 12 // 2


def test_handles_ties_frequency_ratios_chains_and_edge_case_words(spark):
    chain = {"b" * length: 3 * 2 ** (length - 5) for length in range(5, 11)}
    long_word = "xy" * 3000
    counts = {
        **chain,
        **{"colar": 3, "color": 6, "colér": 6, "dolar": 4},
        **{"least": 3, "steal": 50, "laest": 50},
        **{long_word: 3, long_word + "z": 7, "rarer": 2, "tiny": 9, "": 5, None: 5},
    }
    actual = {
        row[0]: row[1:]
        for row in collect_variant_groups(spark, Counter(counts).elements())
    }
    assert set(counts) - set(actual) == {"rarer", "tiny", "", None}
    assert actual["colar"] == ("color", "color", 3, 3, 6)
    assert actual["dolar"] == (None, "dolar", 4, 1, None)
    assert actual["least"] == (None, "least", 3, 0, None)
    assert actual["bbbbb"] == ("b" * 6, "b" * 10, 3, 1, 6)
    assert actual[long_word][:2] == (long_word + "z", long_word + "z")


def test_tokenises_into_maximal_letter_runs_including_long_texts(spark):
    long_text = generate_text(40_000, 1, "south") + "😀" + "z" * 70_000
    rows = [(1, "ÉCOLE d'Été×2 İx"), (2, None), (3, ""), (None, "a"), (5, long_text)]
    docs = documents(spark, rows * 2)
    actual = Counter(map(tuple, extract_word_occurrences(docs).collect()))
    expected = [(1, "École"), (1, "d"), (1, "Été×"), (1, "x"), (None, "a")]
    expected += [(5, word) for word in re.findall("[a-zñé]+", long_text)]
    assert actual == Counter(expected * 2)


def test_empty_input_has_no_variants_and_invalid_ratio_raises(spark):
    assert collect_variant_groups(spark, []) == []
    with pytest.raises(ValueError):
        SpellingSettings(min_ratio=1)
