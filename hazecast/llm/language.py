"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct character n-grams, of
every length up to a limit, shared by two texts, normalised so that self-similarity is 1.
N-grams are extracted from the lowercased letters and word boundaries of the full text and hashed.
The Nystroem approximation restricts the regression to a small set of landmark texts. Tasks compute
partial sums of the normal equations, and the solution has one one-vs-rest column per language.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from hazecast.llm.batches import map_texts, slice_text_batches
from hazecast.llm.tables import stratified_sample, text_or_empty
from hazecast.llm.text import CodePoints, distinct, letters, passages
from hazecast.scratch import scratch_scope
from hazecast.session import parallelism

UNDETERMINED_LANGUAGE = "und"

_SLOT_BITS = 18
_MAX_MATRIX_CELLS = 2**22
_MAX_TRAINING_TASKS = 32


@dataclass(frozen=True)
class Spectra:
    """Distinct hashed n-grams per text, in CSR layout.

    The n-grams of text ``i`` are ``slots[bounds[i]:bounds[i + 1]]``.
    """

    slots: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_length: int) -> "Spectra":
        """Extract the n-grams of 1 to ``max_length`` characters from a slice of texts."""
        seen_slots = np.zeros(2**_SLOT_BITS, bool)
        overlap = np.zeros(1, np.uint32)
        has_letter = False
        for _, passage in passages(texts):
            code_points = CodePoints(passage)
            symbols = code_points.mapped(letters)
            if passage is texts:
                return cls._of_symbols(symbols, code_points.bounds, max_length)
            # Overlap the passages of a long text by max_length symbols to keep boundary n-grams.
            symbols = np.r_[overlap, symbols[1:-1]]
            seen_slots[
                cls._of_symbols(symbols, np.r_[0, len(symbols)], max_length).slots
            ] = True
            overlap = symbols[np.r_[True, (symbols[1:] | symbols[:-1]) != 0]][
                -max_length:
            ]
            has_letter |= symbols.any()
        tail = np.append(overlap, np.uint32(0))
        seen_slots[cls._of_symbols(tail, np.r_[0, len(tail)], max_length).slots] = True
        return cls(
            np.flatnonzero(seen_slots),
            np.r_[0, seen_slots.sum()],
            np.array([has_letter]),
        )

    @classmethod
    def _of_symbols(
        cls, symbols: np.ndarray, bounds: np.ndarray, max_length: int
    ) -> "Spectra":
        """Build spectra from letter symbols, collapsing each run of zeros into one word boundary."""
        keep_mask = (symbols | np.roll(symbols, 1)) != 0
        keep_mask[bounds[:-1]] = True
        lengths = np.add.reduceat(keep_mask, bounds[:-1], dtype=np.int64)
        symbols = symbols[keep_mask] + np.uint32(1)
        text_prefixes = np.arange(len(bounds), dtype=np.uint32) << _SLOT_BITS
        symbol_prefixes = np.repeat(text_prefixes[:-1], lengths)

        hashes = np.zeros(len(symbols) + 1, np.uint32)
        keys = []
        for offset in range(min(max_length, len(symbols))):
            hashes = (hashes[:-1] ^ symbols[offset:]) * np.uint32(0x9E3779B1)
            start_prefixes = symbol_prefixes[: len(hashes)]
            slots = hashes >> (32 - _SLOT_BITS)
            keys.append(
                distinct(
                    (start_prefixes | slots)[start_prefixes == symbol_prefixes[offset:]]
                )
            )
        keys = distinct(np.concatenate(keys))
        return cls(
            keys % 2**_SLOT_BITS, np.searchsorted(keys, text_prefixes), lengths > 1
        )

    def presence(self, slot_to_column: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield the texts' L2-normalised presence vectors in blocks of rows."""
        ngram_counts = np.diff(self.bounds)
        rows_per_block = max(_MAX_MATRIX_CELLS // width, 1)
        for start in range(0, len(ngram_counts), rows_per_block):
            counts = ngram_counts[start : start + rows_per_block]
            slots = self.slots[self.bounds[start] : self.bounds[start + len(counts)]]
            block = np.zeros(len(counts) * width, np.float32)
            flat_indices = np.repeat(
                np.arange(len(counts)) * width, counts
            ) + slot_to_column.take(slots)
            block[flat_indices] = np.repeat(counts.astype(np.float32) ** -0.5, counts)
            yield block.reshape(-1, width)


class Landmarks:
    """Landmark texts, stored as a binary presence matrix of n-grams by landmarks.

    Row 0 is all zeros and represents out-of-vocabulary n-grams.
    """

    def __init__(self, landmark_slots: list[np.ndarray]):
        self._vocabulary = distinct(np.concatenate(landmark_slots))
        self._scales = (
            np.array([len(slots) for slots in landmark_slots], np.float32) ** -0.5
        )
        self.count, self.width = len(landmark_slots), len(self._vocabulary) + 1
        presence = np.zeros((self.width, self.count), bool)
        slot_to_row = self.columns()
        for landmark_idx, slots in enumerate(landmark_slots):
            presence[slot_to_row[slots], landmark_idx] = True
        self._packed = np.packbits(presence, axis=1)

    def columns(self) -> np.ndarray:
        """Return a lookup array mapping each n-gram slot to its matrix row."""
        slot_to_row = np.zeros(2**_SLOT_BITS, np.int32)
        slot_to_row[self._vocabulary] = np.arange(1, self.width)
        return slot_to_row

    def blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the landmarks' L2-normalised presence vectors, one range of n-grams at a time."""
        rows_per_block = max(_MAX_MATRIX_CELLS // self.count, 1)
        for start in range(0, self.width, rows_per_block):
            ngram_slice = slice(start, start + rows_per_block)
            yield ngram_slice, np.unpackbits(
                self._packed[ngram_slice], axis=1, count=self.count
            ) * self._scales

    def kernel(self, spectra: Spectra) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return np.vstack(
            [
                sum(
                    presence[:, ngram_slice] @ vectors
                    for ngram_slice, vectors in self.blocks()
                )
                for presence in spectra.presence(self.columns(), self.width)
            ]
        ).astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``weights`` is the landmark matrix multiplied by the regression coefficients, so one matrix
    product per batch evaluates the kernel expansion for every language.
    """

    languages: tuple[str, ...]
    max_length: int
    columns: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Predict the language as a struct of ``lang_pred``, ``score`` and ``strength``.

        ``score`` is the predicted language's share of the positive regression outputs.
        ``strength`` is its raw output: about 1 for a typical text and near 0 for an unseen script.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        had no training data. Ties go to the language that sorts first.
        """
        return map_texts(
            text, self._predict, "lang_pred string, score double, strength double"
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        spectra = Spectra.of(texts, self.max_length)
        blocks = spectra.presence(self.columns, len(self.weights))
        outputs = np.vstack([presence @ self.weights for presence in blocks]).astype(
            np.float64
        )
        clipped_outputs = np.maximum(outputs, 1e-12)
        is_scorable = spectra.has_letter & bool(self.languages)
        labels = pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(
            (outputs.argmax(axis=1) + 1) * is_scorable
        )
        scores = is_scorable * clipped_outputs.max(axis=1) / clipped_outputs.sum(axis=1)
        fields = [labels, scores, is_scorable * outputs.max(axis=1)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "strength"])


def train_language_model(
    docs: DataFrame,
    max_training_rows: int = 8000,
    landmarks: int = 256,
    max_length: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Train on the ``text`` and non-null ``lang`` of at most ``max_training_rows`` documents.

    The sample is stratified, with an equal quota per language and a roughly equal share of the
    landmarks. Duplicate texts count once.
    """
    with scratch_scope(docs.sparkSession):
        labelled_df = docs.select(
            text_or_empty().alias("text"), docs.lang.cast("string").alias("label")
        )
        sample = stratified_sample(labelled_df, max_training_rows)
        landmark_set = _choose_landmarks(sample.rows, landmarks, max_length)
        if landmark_set is None:
            empty_lookup = np.zeros(2**_SLOT_BITS, np.int32)
            return LanguageModel(
                (), max_length, empty_lookup, np.zeros((1, 1), np.float32)
            )
        languages = tuple(sample.totals)
        normal_equations = _build_normal_equations(
            sample.rows, landmark_set, languages, max_length
        )

    landmark_gram = sum(
        (vectors.T @ vectors).astype(float) for _, vectors in landmark_set.blocks()
    )
    system_matrix = normal_equations[:, : landmark_set.count] + ridge * landmark_gram
    coefficients = np.linalg.lstsq(
        system_matrix, normal_equations[:, landmark_set.count :], rcond=1e-10
    )[0]
    weights = np.vstack(
        [
            vectors @ coefficients.astype(np.float32)
            for _, vectors in landmark_set.blocks()
        ]
    )
    return LanguageModel(languages, max_length, landmark_set.columns(), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    Duplicate rows and null ids are scored like any other row. Empty input returns no rows.
    """
    predictions = docs.select("doc_id", model.predict(docs.text).alias("language"))
    return predictions.select("doc_id", "language.lang_pred", "language.score")


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    min_strength: float = 0.25,
) -> DataFrame:
    """Keep rows confidently classified as one known language, preserving all columns.

    ``min_score`` rejects mixed-language texts, and ``min_strength`` rejects texts that resemble no
    known language. A model with no languages cannot classify anything, so in that case every text
    containing a letter is kept.
    """
    if not model.languages:
        logging.getLogger(__name__).warning(
            "no language was learned; texts with letters all stay"
        )
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    scored_df = docs.select(
        struct("*").alias("row"), model.predict(docs.text).alias("language")
    )
    prediction = scored_df.language
    is_confident = (prediction.score >= min_score) & (
        prediction.strength >= min_strength
    )
    return scored_df.where(
        (prediction.lang_pred != UNDETERMINED_LANGUAGE) & is_confident
    ).select("row.*")


def _choose_landmarks(
    sample: DataFrame, num_landmarks: int, max_length: int
) -> Landmarks | None:
    def extract_slots(texts: pa.Array) -> pa.ListArray:
        spectra = Spectra.of(texts, max_length)
        return pa.ListArray.from_arrays(spectra.bounds, spectra.slots.astype(np.int32))

    positions = (
        sample.select("position").orderBy("position").limit(num_landmarks).collect()
    )
    if not positions:
        return None
    landmark_df = sample.where(sample.position <= positions[-1].position)
    slots_df = landmark_df.select(
        "position",
        map_texts(landmark_df.text, extract_slots, "array<int>").alias("slots"),
    )
    return Landmarks(
        [
            np.asarray(slots.values)
            for slots in slots_df.toArrow().sort_by("position")[1]
        ]
    )


def _build_normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: tuple[str, ...], max_length: int
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the example-by-landmark kernel and Y the one-hot labels."""
    shape = (landmarks.count, landmarks.count + len(languages))

    def compute_partial_sum(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in slice_text_batches(batches):
            kernel = landmarks.kernel(Spectra.of(batch["text"], max_length))
            targets = np.asarray(batch["label"])[:, None] == np.array(languages, object)
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    num_partitions = min(parallelism(sample.sparkSession), _MAX_TRAINING_TASKS)
    partial_sums = (
        sample.repartition(num_partitions)
        .mapInArrow(compute_partial_sum, "total binary")
        .collect()
    )
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)
