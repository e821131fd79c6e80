"""Tests for toxicity scoring on held-out documents. The toxic words (zorgle, blarg) are made up."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import toxicity
from hazecast.llm.toxicity import score_toxicity, train_toxicity_model
from hazecast.session import create_local_df
from tests.llm.corpora import (
    index_by_id,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)

TOXIC_WORDS = ("zorgle", "Zorgling", "BLARG")


def offending(seed: int) -> str:
    return " ".join([*words(3, seed), TOXIC_WORDS[seed % 3], *words(2, -seed)])


def text(seed: int) -> str:
    """Generate up to forty clean sentences, inserting one toxic sentence for every fifth seed."""
    toxic_sentence = f"{offending(seed)}!" if seed % 5 == 0 else ""
    return f"{generate_text(seed % 20 * 10, seed)} {toxic_sentence}\n{generate_text(seed % 21 * 10, -seed, 'south')}"


def labels(spark, rows):
    return with_clashing_columns(create_local_df(spark, rows, "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [*((n, text(n)) for n in range(600)), (600, None), (601, ""), (5, text(5))],
    )
    label_rows = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (600, 1),
        (601, None),
        (None, 1),
        (999, 0),
    ]
    return train_toxicity_model(docs, labels(spark, label_rows), max_training_rows=500)


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    results = index_by_id(
        score_toxicity(
            documents(spark, [(n, text(n)) for n in range(1000, 1300)]), model
        )
    )
    for seed, row in results.items():
        flagged_sentences = [
            text(seed)[span.start : span.stop] for span in row.offending
        ]
        assert (row.score >= 0.5, flagged_sentences) == (
            (True, [offending(seed)]) if seed % 5 == 0 else (False, [])
        )


def train_model(spark, examples, **options):
    """Train a toxicity model on (text, label) pairs."""
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels_df = labels(spark, [(n, label) for n, (_, label) in enumerate(examples)])
    return train_toxicity_model(docs, labels_df, **options)


def score_unseen_texts(spark, model) -> list[float]:
    """Score 300 unseen texts. Every fifth text is toxic, starting with the first."""
    unseen_docs = documents(spark, [(n, text(n)) for n in range(1000, 1300)])
    return [
        row.score
        for _, row in sorted(index_by_id(score_toxicity(unseen_docs, model)).items())
    ]


def test_training_deduplicates_examples(spark):
    # The toxic duplicates alone contain over three million occurrences of benign words and prefixes.
    duplicates = [
        (f"{generate_text(600, 7001)} blarg!", 1),
        (generate_text(600, 7002, "east"), 0),
    ]
    examples = [(text(n), int(n % 5 == 0)) for n in range(600)]
    scores = score_unseen_texts(spark, train_model(spark, examples + duplicates * 1500))
    assert [score >= 0.5 for score in scores] == [n % 5 == 0 for n in range(300)]
    assert scores == score_unseen_texts(
        spark, train_model(spark, examples + duplicates)
    )


def test_toxic_words_are_retained_despite_thousands_of_stronger_features(spark):
    # Near-duplicates of a synthetic toxic text with 4,200 distinct single-character words.
    shared_text = " ".join(chr(0x4E00 + n) for n in range(4200))
    examples = [(text(n), int(n % 5 == 0)) for n in range(600)]
    model = train_model(
        spark, examples + [(f"{shared_text} {n}", 1) for n in range(100)]
    )
    flagged = [score >= 0.5 for score in score_unseen_texts(spark, model)]
    assert flagged == [n % 5 == 0 for n in range(300)]


def test_gradient_matches_finite_differences_of_noisy_or_loss():
    bags = [(1, [[0, 1], [2]]), (0, [[1], [1, 2], [0]]), (1, []), (0, []), (1, [[2]])]
    params = np.array([5.0, 1.5, 4.0, -2.0])
    label_weights = np.array([0.4, 2.5])

    def loss(params: np.ndarray) -> float:
        total = 0
        for label, sentences in bags:
            sentence_probs = [
                1 / (1 + math.exp(6 - params[feature_ids].sum()))
                for feature_ids in sentences
            ]
            clean_prob = math.exp(-math.exp(params[-1])) * math.prod(
                1 - p for p in sentence_probs
            )
            total -= label_weights[label] * math.log(
                1 - clean_prob if label else clean_prob
            )
        return total

    rows = [
        {
            "label": label,
            "cues": sum(sentences, []),
            "opens": [not n for s in sentences for n in range(len(s))],
        }
        for label, sentences in bags
    ]
    actual = toxicity._compute_gradient(
        toxicity._bags_to_arrays(pa.Table.from_pylist(rows)), params, label_weights
    )
    expected = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in 1e-6 * np.eye(4)
    ]
    assert actual == pytest.approx(expected, rel=1e-6)


def test_conflicting_labels_both_count_and_oversized_texts_are_not_sampled(spark):
    conflicting = [
        (f"grumph number {n}", label) for n in range(40) for label in (0, 1, 1)
    ]
    oversized = [(f"snarf{n % 2} " * 200_000 + str(n), 1) for n in range(9)]
    examples = [(text(n), int(n % 5 == 0)) for n in range(600)]
    model = train_model(
        spark,
        [(None, 1), *examples, *conflicting, *oversized],
        max_training_bytes=2**21,
    )
    result = score_toxicity(
        documents(spark, [(1, "grumph number"), (2, "snarf1")]), model
    )
    assert [row.score for row in result.collect()] == [pytest.approx(0.5, abs=0.1), 0]


def test_each_label_keeps_a_prefix_of_its_sample_within_byte_limit(spark):
    rows = [(float(n), n % 2, 900 if n == 2 else 10 + 20 * (n % 2)) for n in range(40)]
    sample = create_local_df(spark, rows, "position double, label int, bytes int")
    selected_positions = sorted(
        row.position for row in toxicity._limit_bytes_per_label(sample, 60).collect()
    )
    assert selected_positions == [0, 1, 3, 4, 6, 8, 10, 12]


def test_splitting_text_into_passages_does_not_change_prediction(model, monkeypatch):
    texts = pa.array([" ".join(map(text, range(40)))])
    expected = model._predict(texts)
    monkeypatch.setattr("hazecast.llm.text.PASSAGE_CHARACTERS", 100)
    assert model._predict(texts) == expected and len(expected[0]["offending"]) == 8


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = ["A zorgle here.", "Nothing there?", "blarg"]
    results = score_toxicity(
        documents(spark, enumerate([*sentences, " ".join(sentences)])), model
    ).collect()
    first, second, third, combined = (1 - row.score for row in results)
    assert combined == pytest.approx(first * second * third)
    assert results[-1].n_sentences == 3 and len(results[-1].offending) == 2


def test_handles_edge_case_texts(spark, model):
    long_text = generate_text(200_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, "?! …"),
        (4, long_text),
        (None, f"{long_text} “Zorgled”"),
        (2, ""),
    ]
    results = score_toxicity(documents(spark, rows), model).collect()
    assert [row.score for row in results[:3]] == [0, 0, 0]
    assert [row.score >= 0.5 for row in results[3:]] == [False, True, False]
    assert results[4].offending[0].start == len(long_text) + 2


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)], [(1, 0), (2, 1)]])
def test_uninformative_labels_produce_model_without_features(spark, marks):
    docs = documents(spark, [(1, "zorgle"), (2, None)])
    result = score_toxicity(docs, train_toxicity_model(docs, labels(spark, marks)))
    assert [row.score < 0.01 for row in result.collect()] == [True, True]
