"""Tests for repeated substring removal, checked against a brute-force sliding-window count."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.repeats import (
    RepeatSettings,
    find_repeated_passages,
    remove_repeated_substrings,
)
from hazecast.llm.suffix_sort import SuffixArray
from tests.llm.corpora import documents, generate_text


def brute_force_repeats(rows: list[tuple], min_length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[n : n + min_length] for t in texts for n in range(len(t) - min_length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if window_counts[text[start : start + min_length]] > 1:
                removed_mask[start : start + min_length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results[
            doc_id, len(text), tuple((run[0], run[-1] + 1) for run in runs), kept_bytes
        ] += 1
    return results


def found(spark, rows: list[tuple], options: RepeatSettings) -> Counter:
    result = remove_repeated_substrings(documents(spark, rows), options).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    )


def test_removes_only_repeats_of_at_least_400_bytes(spark):
    exact, short, halved = (
        generate_text(200, n, "north").replace("ø", "o")[:400] for n in (1, 2, 3)
    )
    passage = generate_text(150, 4, "east")
    texts = [
        None,
        "",
        "x",
        f"<{exact}>",
        f"[{exact}]",
        f"<{short[1:]}>",
        f"[{short[1:]}]",
    ]
    texts += [
        halved,
        halved[:200],
        halved[200:],
        "a" * 400,
        "b" * 401,
        "xy" * 3000,
        "\0" * 500,
    ]
    texts += [
        f"{generate_text(25_000, 5)} {passage} {generate_text(9, 6)}",
        f"{passage}|{generate_text(90, 7)}|{generate_text(90, 7)}",
    ]
    rows = [
        *enumerate(texts),
        (50, generate_text(99, 8)),
        (50, generate_text(99, 8)),
        (50, generate_text(99, 9)),
    ]
    rows += [(None, passage), (None, generate_text(99, 10))]
    assert found(spark, rows, RepeatSettings()) == brute_force_repeats(rows, 400)


@pytest.mark.parametrize(
    "options",
    [RepeatSettings(16, 4, bucket_rows=32), RepeatSettings(60, 8, bucket_rows=64)],
)
def test_finds_repeats_across_bucket_boundaries(spark, options):
    rng = random.Random(options.min_length)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, max_length)))

    hot_substring = generate_text(50, 1)[: options.min_length - 6]
    rows = [
        (n, random_text(40) + hot_substring * (n % 2) + random_text(40))
        for n in range(240)
    ]
    expected = brute_force_repeats(rows, options.min_length)
    assert 20 < sum(bool(spans) for _, _, spans, _ in expected) < 230
    assert found(spark, rows, options) == expected


def test_finds_passages_over_50_words_even_if_under_400_bytes(spark):
    long_enough, too_short = (
        " ".join(f"{letter}{n}" for n in range(51)) for letter in "ab"
    )
    texts = [
        f"one two {long_enough} end",
        long_enough.upper().replace(" ", "\n "),
        None,
        "",
        generate_text(9000, 1),
    ]
    texts += [
        f"x {too_short[3:]} x",
        f"y {too_short[3:]} y",
        f"{generate_text(60, 2)} then {generate_text(60, 2)}",
    ]
    docs = documents(spark, enumerate(texts))
    passages = {
        row.key.doc_id: row.passages for row in find_repeated_passages(docs).collect()
    }
    assert passages == {0: [(2, 53)], 1: [(0, 51)], 7: [(0, 60), (61, 121)]}
    assert len(long_enough) < 400


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(b"\0a\xff"), max_size=20).map(bytes), min_size=1)
)
def test_multikey_quicksort_orders_byte_strings(strings):
    lengths = np.array(list(map(len, strings)))
    data = np.frombuffer(b"".join(strings), np.uint8)
    suffix_array = SuffixArray.of(data, np.cumsum(lengths) - lengths, lengths)
    ordered = [strings[n] for n in suffix_array.order]
    assert ordered == sorted(strings)
    for previous, current, lcp in zip(ordered, ordered[1:], suffix_array.common[1:]):
        assert previous[:lcp] == current[:lcp]
        assert lcp == len(previous) or previous[lcp] != current[lcp]
