"""Toxicity scoring with multiple-instance learning: document-level labels, sentence-level scores.

Sentence toxicity is a logistic function of the sentence's features, and a document is toxic if any
sentence is (noisy-OR). Features ("cues") are words and word prefixes, which cover inflected forms.
Spark counts all features in the labelled sample and selects those associated with toxic documents.
Their weights maximise the noisy-OR likelihood of the document labels, so a label is attributed to
the sentence that explains it rather than to its neighbours. A sentence without selected features
scores zero, so length alone never makes a clean text toxic. During training, a leak term accounts
for labels that no feature explains.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, log, octet_length, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from hazecast.llm.batches import (
    SLICE_ROW_BITS,
    rebatch,
    build_list_array,
    map_texts,
    slice_text_batches,
)
from hazecast.llm.tables import select_corpus_columns, stratified_sample, stored
from hazecast.llm.text import (
    CodePoints,
    HashLookup,
    WordSpans,
    distinct,
    letters_and_digits,
    passages,
    run_start_mask,
)
from hazecast.operators.passes import RepeatedSum
from hazecast.scratch import scratch_scope
from hazecast.session import parallelism

STEM_LENGTHS = (3, 4, 5, 6, 7)

_RESULT_SCHEMA = (
    "score double, n_sentences long, "
    "offending array<struct<start: long, stop: long, score: double>>"
)
# Critical value of the G-test on a 2 x 2 contingency table at p = 0.01.
_MIN_G_STATISTIC = 6.6
# The log-odds of a sentence before its feature weights are added.
_BIAS = -6.0
_TRAINING_STEPS = 40
_BLOCK_ROWS = 128
_SENTENCE_END_PATTERN = r"[\n。！？]|[.!?](?=\s)"
_SPACE, _STOP, _BREAK = 1, 2, 3


def _classify_punctuation(character: str) -> int:
    if character in "\n。！？":
        return _BREAK
    return _STOP if character in ".!?" else _SPACE * character.isspace()


class Sentences:
    """Sentence spans of a batch of texts, split at line breaks and at . ! ? before whitespace."""

    def __init__(self, texts: pa.Array):
        self.characters = CodePoints(texts)
        self.words = WordSpans(self.characters, letters_and_digits)
        char_types = self.characters.mapped(_classify_punctuation, np.uint8)
        is_end = (char_types == _BREAK) | (
            (char_types == _STOP) & (np.roll(char_types, -1) == _SPACE)
        )
        bounds = distinct(np.searchsorted(self.words.starts, np.flatnonzero(is_end)))
        self.first_words = bounds[:-1]
        self.last_words = bounds[1:] - 1
        self.texts = self.words.texts_of(self.first_words)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and feature hashes, with the low bits reserved for a row index."""
        words = self.words
        hash_mask = ~np.uint64(2**SLICE_ROW_BITS - 1)
        yield np.arange(len(words.hashes)), ~words.hashes & hash_mask
        lengths = words.stops - words.starts
        for length in STEM_LENGTHS:
            word_idx = np.flatnonzero(lengths >= length)
            starts = words.starts[word_idx]
            yield word_idx, words.substrings.between(
                starts, starts + length
            ) & hash_mask

    def cue_hits(self, vocabulary: HashLookup) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature indices of all distinct matches, sorted by sentence."""
        hits = []
        for word_idx, hashes in self.features():
            positions, feature_idx = vocabulary.find(hashes)
            hits.append(
                (np.searchsorted(self.first_words, word_idx[positions], "right") - 1)
                << 32
                | feature_idx
            )
        return np.divmod(distinct(np.concatenate(hits)), 2**32)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected features and their additive weights on a sentence's log-odds."""

    cues: HashLookup
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Score a full text, returning a struct of ``score``, ``n_sentences`` and ``offending``.

        ``offending`` lists the sentences that score at least 0.5, as character offsets ``start``
        and ``stop``. If a text reaches 0.5 only through several weaker sentences, it lists the
        highest-scoring ones. A null text or one without words has no sentences and scores 0.
        """
        return map_texts(text, self._predict, _RESULT_SCHEMA)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        n_texts, matches = len(texts), []
        n_sentences = np.zeros(n_texts, np.int64)
        for offset, passage in passages(texts, _SENTENCE_END_PATTERN):
            sentences = Sentences(passage)
            n_sentences += np.bincount(sentences.texts, minlength=n_texts)
            matches.append(self._marked_sentences(sentences, offset))
        text_idx, hazards, starts, stops = map(np.concatenate, zip(*matches))
        scores = 1 - np.exp(-np.bincount(text_idx, hazards, n_texts))

        probs = -np.expm1(-hazards)
        max_probs = np.zeros(n_texts)
        np.maximum.at(max_probs, text_idx, probs)
        thresholds = np.where(scores >= 0.5, np.minimum(max_probs, 0.5), np.inf)
        is_offending = probs >= thresholds[text_idx]
        fields = [starts[is_offending], stops[is_offending], probs[is_offending]]
        spans = pa.StructArray.from_arrays(fields, ["start", "stop", "score"])
        return pa.StructArray.from_arrays(
            [
                scores,
                n_sentences,
                build_list_array(text_idx[is_offending], spans, n_texts),
            ],
            ["score", "n_sentences", "offending"],
        )

    def _marked_sentences(
        self, sentences: Sentences, offset: int
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, hazard, start and stop of each sentence with a feature match."""
        sentence_idx, feature_idx = sentences.cue_hits(self.cues)
        weight_sums = np.bincount(sentence_idx, self.weights[feature_idx])
        matched = np.flatnonzero(weight_sums)
        text_idx = sentences.texts[matched]
        words = sentences.words
        bounds = (
            words.starts[sentences.first_words[matched]],
            words.stops[sentences.last_words[matched]],
        )
        char_offsets = (
            offset + sentences.characters.offsets(bound, text_idx) for bound in bounds
        )
        return text_idx, np.logaddexp(0, _BIAS + weight_sums[matched]), *char_offsets


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 16_000,
    max_training_bytes: int = 2**26,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train a toxicity model on a sample of the deduplicated, labelled full texts.

    The sample is limited to ``max_training_rows`` texts and ``max_training_bytes`` in total, which
    also bounds the model size; every feature that passes feature selection is fitted. ``labels``
    has ``doc_id`` and ``toxic``; rows whose ``toxic`` is not 0 or 1 are ignored. Duplicate texts
    count once per distinct label. ``penalty`` is the L1 regularisation strength. Unless both labels
    are present, the model has no features and flags nothing as toxic.
    """
    spark = docs.sparkSession
    valid_labels = labels.where(labels.toxic.cast("int").isin(0, 1))
    with scratch_scope(spark):
        doc_labels = valid_labels.select(
            "doc_id", valid_labels.toxic.cast("int").alias("label")
        )
        texts = select_corpus_columns(docs).withColumn("text_hash", xxhash64("text"))
        text_sizes = texts.select(
            "doc_id", "text_hash", octet_length("text").alias("bytes")
        )
        grouped = text_sizes.join(doc_labels, "doc_id").groupBy(
            "text_hash", "label", "bytes"
        )
        deduplicated = stored(
            grouped.agg(F.min("doc_id").alias("doc_id")), "labelled-texts"
        )
        sample = stratified_sample(deduplicated, max_training_rows)
        selected = _limit_bytes_per_label(sample.rows, max_training_bytes // 2)
        examples = texts.join(broadcast(selected), ["doc_id", "text_hash"])
        examples = examples.groupBy("text_hash", "label").agg(
            F.max("text").alias("text")
        )
        examples = stored(examples, "examples")
        label_counts = dict(examples.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return ToxicityModel(HashLookup(np.zeros(0, np.uint64)), np.zeros(0))
        examples = examples.repartition(min(parallelism(spark), 32))
        vocabulary, g_statistics = _select_features(examples, label_counts)

        # Reweight to the true label distribution, since the sample favours the minority class.
        scale = sum(label_counts.values()) / sum(sample.totals.values())
        label_weights = np.array(
            [scale * sample.totals[label] / label_counts[label] for label in (0, 1)]
        )
        # Barely significant features may have been selected by chance, so penalise them more.
        penalties = penalty * (1 + (4 * _MIN_G_STATISTIC / g_statistics) ** 2)
        weights = _fit_distributed(
            _build_feature_bags(examples, vocabulary), label_weights, penalties
        )
    return ToxicityModel(
        HashLookup(vocabulary.hashes[weights > 0]), weights[weights > 0]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`ToxicityModel.predict` for every row.

    Duplicate rows and null ids are scored like any other, and an empty table returns no rows. Long
    texts are scored in passages of whole sentences; a task needs about 40 bytes of memory per
    character of the longest sentence.
    """
    scored = docs.select("doc_id", model.predict(docs.text).alias("toxicity"))
    return scored.select("doc_id", "toxicity.*")


def _limit_bytes_per_label(sample: DataFrame, bytes_per_label: int) -> DataFrame:
    """Keep each label's first rows, in the sample's random order, up to ``bytes_per_label``."""
    candidates = sample.where(sample.bytes <= bytes_per_label)
    used_bytes, cutoffs = [0, 0], [np.inf, np.inf]
    for position, label, size in sorted(
        candidates.select("position", "label", "bytes").collect()
    ):
        used_bytes[label] += size
        if used_bytes[label] > bytes_per_label:
            cutoffs[label] = min(cutoffs[label], position)
    return candidates.where(candidates.position < lit(cutoffs)[candidates.label])


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the documents and the toxic documents that contain each feature."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sentences = Sentences(batch["text"])
        word_doc_idx = np.repeat(
            np.arange(len(batch), dtype=np.uint64), np.diff(sentences.words.bounds)
        )
        keys = np.concatenate(
            [
                hashes | word_doc_idx[word_idx]
                for word_idx, hashes in sentences.features()
            ]
        )
        keys = np.sort(keys).view(np.int64)
        doc_idx = keys % 2**SLICE_ROW_BITS
        is_new_doc = run_start_mask(keys)
        feature_starts = np.flatnonzero(run_start_mask(keys - doc_idx))
        is_toxic = np.asarray(batch["label"]).astype(bool)[doc_idx]
        return pa.record_batch(
            {
                "feature": keys[feature_starts] - doc_idx[feature_starts],
                "documents": np.add.reduceat(
                    is_new_doc, feature_starts, dtype=np.int64
                ),
                "toxic": np.add.reduceat(
                    is_new_doc & is_toxic, feature_starts, dtype=np.int64
                ),
            }
        )

    for counts in rebatch(map(count_batch, slice_text_batches(batches)), 1_000_000):
        names = counts.schema.names
        by_feature = pa.table(counts).group_by("feature", use_threads=False)
        sums = by_feature.aggregate([(name, "sum") for name in names[1:]])
        yield from sums.rename_columns(names).to_batches()


def _select_features(
    examples: DataFrame, label_counts: dict[int, int]
) -> tuple[HashLookup, np.ndarray]:
    """Return the features significantly more common in toxic documents, and their G statistics."""
    counts = examples.mapInArrow(
        _count_features, "feature long, documents long, toxic long"
    )
    counts = counts.groupBy("feature").sum("documents", "toxic").toDF(*counts.columns)
    n_docs = label_counts[0] + label_counts[1]
    doc_freq = counts.documents
    toxic_freq = counts.toxic
    base_rate = label_counts[1] / n_docs
    cells = [
        (toxic_freq, doc_freq * base_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - base_rate)),
        (label_counts[1] - toxic_freq, (n_docs - doc_freq) * base_rate),
        (
            label_counts[0] - doc_freq + toxic_freq,
            (n_docs - doc_freq) * (1 - base_rate),
        ),
    ]
    terms = (
        when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
        for observed, expected in cells
    )
    candidates = counts.where((toxic_freq > 1) & (toxic_freq > doc_freq * base_rate))
    candidates = candidates.select("feature", (2 * sum(terms)).alias("evidence"))
    significant = candidates.where(candidates.evidence >= _MIN_G_STATISTIC).toArrow()

    hashes = significant["feature"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return HashLookup(hashes[order]), significant["evidence"].to_numpy()[order]


def _build_feature_bags(examples: DataFrame, vocabulary: HashLookup) -> DataFrame:
    """Return each example's label and feature indices; ``opens`` flags each sentence's first."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sentences = Sentences(batch["text"])
            sentence_idx, feature_idx = sentences.cue_hits(vocabulary)
            text_idx = sentences.texts[sentence_idx]
            yield pa.record_batch(
                {
                    "text_hash": batch["text_hash"],
                    "label": batch["label"],
                    "opens": build_list_array(
                        text_idx, pa.array(run_start_mask(sentence_idx)), len(batch)
                    ),
                    "cues": build_list_array(
                        text_idx, pa.array(feature_idx, pa.int32()), len(batch)
                    ),
                }
            )

    schema = "text_hash long, label int, opens array<boolean>, cues array<int>"
    return examples.mapInArrow(featurize, schema)


def _bags_to_arrays(bags: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the labels, each match's feature and sentence index, and each sentence's bag index."""
    is_start = pc.list_flatten(bags["opens"]).to_numpy().astype(bool)
    feature_idx = pc.list_flatten(bags["cues"]).to_numpy()
    sentence_idx = np.cumsum(is_start, dtype=np.int32) - 1
    bag_idx = pc.list_parent_indices(bags["cues"]).to_numpy()[is_start]
    return bags["label"].to_numpy(), feature_idx, sentence_idx, bag_idx


def _compute_gradient(
    examples: tuple, params: np.ndarray, label_weights: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the negative log-likelihood for a block of examples.

    A sentence's hazard is -log(1 - probability), so a document's hazard is the sum over sentences.
    """
    labels, feature_idx, sentence_idx, bag_idx = examples
    logits = _BIAS + np.bincount(sentence_idx, params[feature_idx], len(bag_idx))
    leak = np.exp(params[-1])
    hazards = np.logaddexp(0, logits)
    doc_hazards = np.minimum(leak + np.bincount(bag_idx, hazards, len(labels)), 50)
    hazard_grad = label_weights[labels] * np.where(
        labels, -1 / np.expm1(doc_hazards), 1
    )
    logit_grad = hazard_grad[bag_idx] * np.exp(logits - hazards)
    return np.r_[
        np.bincount(feature_idx, logit_grad[sentence_idx], len(params) - 1),
        leak * hazard_grad.sum(),
    ]


def _fit_distributed(
    bags: DataFrame, label_weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit weights on bags cached on the executors, summing their gradients in one pass per step."""
    arrow_schema = to_arrow_schema(bags.schema)

    def to_blocks(rows: Iterable[Row]) -> Iterator[tuple]:
        for block in batched(rows, _BLOCK_ROWS):
            yield _bags_to_arrays(
                pa.Table.from_pylist([row.asDict() for row in block], arrow_schema)
            )

    def sum_gradients(partition: Iterable[tuple], params: np.ndarray) -> np.ndarray:
        return sum(
            (_compute_gradient(block, params, label_weights) for block in partition),
            np.zeros(len(params)),
        )

    blocks = bags.rdd.mapPartitions(to_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_noisy_or(
            partial(RepeatedSum(sum_gradients, np.add), blocks), penalties
        )
    finally:
        blocks.unpersist()


def _fit_noisy_or(
    gradient_fn: Callable[[np.ndarray], np.ndarray], penalties: np.ndarray
) -> np.ndarray:
    """Fit non-negative feature weights with Rprop on the penalised likelihood.

    Each weight moves against its gradient with its own step size, which grows while the gradient
    keeps its sign and shrinks when the sign flips (Riedmiller and Braun, 1993). Rare and common
    features therefore converge equally fast.
    """
    # The last parameter is the log of the leak hazard.
    params = np.r_[np.full(len(penalties), 2.0), -3.0]
    lower_bounds = np.r_[np.zeros(len(penalties)), -12.0]
    step_sizes = np.full(len(params), 0.5)
    prev_signs = np.zeros(len(params))
    for _ in range(_TRAINING_STEPS):
        signs = np.sign(gradient_fn(params) + np.r_[penalties, 0])
        agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.3, 0.5], 1), 1.5
        )
        params = np.maximum(params - step_sizes * signs, lower_bounds)
        prev_signs = signs * (agreement >= 0)
    return params[:-1]
