"""Tests for language identification: n-gram kernel correctness and held-out accuracy."""

import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm.language import (
    Landmarks,
    Spectra,
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from tests.llm.corpora import SYLLABLES, index_by_id, documents, generate_text


@pytest.fixture(scope="module")
def model(spark):
    languages = ["north"] * 400 + ["south"] * 40 + ["east"] * 10
    rows = [
        (n, generate_text(5 + n % 60, n, language), language)
        for n, language in enumerate(languages)
    ]
    rows += [(900, None, "south"), (901, generate_text(50, 1, "south"), None), rows[0]]
    labelled_df = documents(spark, rows, "lang string")
    return train_language_model(labelled_df, max_training_rows=150, landmarks=30)


def test_kernel_matches_normalized_ngram_overlap():
    texts = ["Abab, cab!", "cab  ab", "шако 12 ab", "", "x" * 50]

    def get_ngrams(text: str) -> set[str]:
        padded = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        return {
            padded[n : n + size]
            for size in (1, 2, 3)
            for n in range(len(padded) - size + 1)
        }

    ngram_sets = list(map(get_ngrams, texts))
    spectra = Spectra.of(pa.array(texts), 3)
    kernel = Landmarks(np.split(spectra.slots, spectra.bounds[1:-1])[:3]).kernel(
        spectra
    )
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:3]]
        for a in ngram_sets
    ]
    np.testing.assert_allclose(kernel, expected, rtol=1e-5)


def test_classifies_held_out_texts_despite_class_imbalance(spark, model):
    languages = list(SYLLABLES) * 50
    rows = [
        (n, generate_text(4 + n, 1000 + n, language))
        for n, language in enumerate(languages)
    ]
    predictions = index_by_id(identify_languages(documents(spark, rows), model))
    assert [predictions[n].lang_pred for n in range(150)] == languages
    assert all(0.5 < row.score <= 1 for row in predictions.values())


def test_handles_null_empty_non_alphabetic_and_long_texts(spark, model):
    long_text = "123 " * 200_000 + generate_text(30, 1, "east")
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "42 € —"),
            (4, long_text),
            (None, "Laño"),
            (4, long_text),
        ],
    )
    predictions = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "east",
        "south",
        "east",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    assert (
        filter_by_language_confidence(docs_df, model).collect() == docs_df.collect()[3:]
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some text", None)], "lang string")
    assert tuple(
        identify_languages(docs_df, train_language_model(docs_df)).first()
    ) == (1, "und", 0)


def test_filter_keeps_texts_with_letters_without_training_labels(spark, caplog):
    docs_df = documents(spark, [(1, "some text", None), (2, "42", None)], "lang string")
    assert list(
        index_by_id(
            filter_by_language_confidence(docs_df, train_language_model(docs_df))
        )
    ) == [1]
    assert "no language was learned" in caplog.text


def test_unseen_scripts_are_classified_but_filtered_out(spark, model):
    texts = [
        "今天天气很好",
        "Σήμερα έχει καλό καιρό",
        "qzx xqz zzqx qqq",
        generate_text(4, 1),
    ]
    docs_df = documents(spark, enumerate(texts))
    assert {
        row.lang_pred for row in identify_languages(docs_df, model).collect()
    } <= set(SYLLABLES)
    assert list(index_by_id(filter_by_language_confidence(docs_df, model))) == [3]


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    languages = sorted(SYLLABLES) * 8
    texts = [
        generate_text(3 + n % 5, n, language) for n, language in enumerate(languages)
    ]
    docs_df = documents(spark, zip(range(18), texts, languages), "lang string")
    model = train_language_model(docs_df, landmarks=18, ridge=0.3)

    spectra = Spectra.of(pa.array(texts), model.max_length)
    ngram_sets = list(map(set, np.split(spectra.slots, spectra.bounds[1:-1])))
    kernel = np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:18]]
            for a in ngram_sets
        ]
    )
    outputs = kernel @ np.linalg.solve(
        kernel[:18] + 0.3 * np.eye(18), np.tile(np.eye(3), (6, 1))
    )
    predictions = model._predict(pa.array(texts))
    assert predictions.field("lang_pred").to_pylist() == [
        languages[n] for n in outputs.argmax(axis=1)
    ]
    np.testing.assert_allclose(
        predictions.field("strength"), outputs.max(axis=1), atol=1e-4
    )


def test_breaks_ties_by_language_sort_order(model):
    tied_model = replace(
        model, columns=np.zeros_like(model.columns), weights=np.float32([[0, 1, 1]])
    )
    (prediction,) = tied_model._predict(
        pa.array([generate_text(40, 1, "south")])
    ).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == (
        "north",
        pytest.approx(0.5),
    )


@pytest.mark.parametrize(
    "text", [generate_text(300, 1), f"a{' 12' * 30}b{' ' * 30}", "1 " * 40]
)
def test_splitting_into_passages_preserves_ngrams(monkeypatch, text):
    expected = Spectra.of(pa.array([text]), 4)
    monkeypatch.setattr("hazecast.llm.text.PASSAGE_CHARACTERS", 7)
    np.testing.assert_equal(vars(Spectra.of(pa.array([text]), 4)), vars(expected))
