"""Detect licence text in documents in a single pass, without a shuffle.

Winnowing reduces each template to a few word-trigram fingerprints, stored in an inverted index
that is shipped to every task. Every trigram of a document is looked up in the index. Hits that
agree on a template's start position form a candidate, and a banded local alignment around that
diagonal measures the template's coverage. Matching ignores case, punctuation and layout.
Long templates are aligned passage by passage and then chained, so that a deleted or inserted
paragraph does not shift the remaining text out of the band.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from hazecast.llm.batches import map_texts
from hazecast.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from hazecast.llm.text import (
    CodePoints,
    HashLookup,
    SubstringHashes,
    WordSpans,
    letters_and_digits,
    passages,
    sliding_minimum,
)

NGRAM_SIZE = 3
MAX_TEMPLATE_CHARACTERS = 2**24

_MATCHES_SCHEMA = "array<struct<license: string, template: string, coverage: double, start: long, stop: long>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "template": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
# Minimum fraction of a template's fingerprints that a position must match before it is aligned.
_MIN_VOTE_FRACTION = 0.1
# Templates longer than _LONG_WORDS words are split into passages of about _PASSAGE_WORDS words.
_LONG_WORDS, _PASSAGE_WORDS = 256, 32


class Alignment(NamedTuple):
    """A local alignment, scored +2 per ``matched`` word and -1 per mismatch or gap.

    ``start`` and ``stop`` are word positions in the document.
    """

    score: int = 0
    matched: int = 0
    required: int = 0
    start: int = 0
    stop: int = 0


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Scan each row's full text and return ``doc_id``, sorted ``licenses`` and ``matches``.

    Each match contains the ``license``, the ``template`` name, the ``coverage`` (the fraction of
    template words found in order) and the character offsets ``start`` and ``stop``. When matches
    overlap, the highest-scoring one is kept; ties are broken by coverage, then by template order.
    Null and empty texts produce empty lists. Duplicate rows and null ids are scanned as usual,
    and empty input returns no rows. Each text is loaded in full by its task, which takes about
    12 bytes of memory per character.
    """
    index = TemplateIndex(templates, min_coverage)
    matches_df = docs.select(
        "doc_id", map_texts(docs.text, index.scan, _MATCHES_SCHEMA).alias("matches")
    )
    licenses = array_sort(array_distinct("matches.license"))
    return matches_df.select("doc_id", licenses.alias("licenses"), "matches")


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of hashes that equal the minimum of any sliding ``window``."""
    return np.flatnonzero(
        np.isin(hashes, sliding_minimum(hashes, min(window, len(hashes))))
    )


def align_template(
    template: Sequence[int],
    required: Sequence[bool],
    words: Sequence[int],
    diagonals: range,
) -> Alignment:
    """Return the best banded Smith-Waterman alignment, pairing word i only with i + diagonal."""
    best = empty = Alignment()
    prev_row = [empty] * (len(diagonals) + 1)
    for i, template_word in enumerate(template):
        row = [empty] * len(prev_row)
        for band_idx, j in enumerate(
            range(i + diagonals.start, min(i + diagonals.stop, len(words)))
        ):
            if j < 0:
                continue
            predecessor = max(
                prev_row[band_idx], prev_row[band_idx + 1], row[band_idx - 1]
            )
            if predecessor.score > 1:
                row[band_idx] = Alignment(predecessor.score - 1, *predecessor[1:])
            if words[j] == template_word:
                score, matched, n_required, start, _ = prev_row[band_idx]
                start = start if matched else j
                extended = Alignment(
                    score + 2, matched + 1, n_required + required[i], start, j + 1
                )
                row[band_idx] = max(row[band_idx], extended)
                best = extended if extended[:3] > best[:3] else best
        prev_row = row
    return best


def _hash_ngrams(word_hashes: np.ndarray) -> np.ndarray:
    return SubstringHashes(word_hashes).sliding(NGRAM_SIZE)


class _HashedWords:
    """Word hashes and character offsets for a batch of texts. Long texts are read in passages."""

    def __init__(self, texts: pa.Array):
        parts = []
        for offset, passage in passages(texts, r"\s"):
            characters = CodePoints(passage)
            words = WordSpans(characters, letters_and_digits)
            text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
            char_offsets = (
                offset + characters.offsets(pos, text_indices)
                for pos in (words.starts, words.stops)
            )
            parts.append((text_indices, words.hashes, *char_offsets))
        self.texts, self.hashes, self.starts, self.stops = map(
            np.concatenate, zip(*parts)
        )
        self.bounds = np.searchsorted(self.texts, np.arange(len(texts) + 1))


class _TemplatePassage:
    """A full template or a passage starting at ``offset``, with its fingerprints and band width."""

    def __init__(self, hashes: np.ndarray, required: np.ndarray, offset: int):
        self.words = hashes.tolist()
        self.required = required.tolist()
        self.offset = offset
        self.band = int(np.clip(len(self.words) // 4, 2, 32))
        # Keep more fingerprints for short templates, where one changed word could break them all.
        ngrams = _hash_ngrams(hashes)
        window = int(np.clip(len(self.words) // 6, 1, 4))
        self.fingerprints = [
            (int(ngrams[pos]), int(pos)) for pos in winnow(ngrams, window)
        ]


class _CompiledTemplate:
    """A hashed template: its ``passages`` and the required ``phrases`` that must match exactly."""

    def __init__(self, template: LicenseTemplate):
        words = WordSpans(
            CodePoints(pa.array(re.split(r"[\[\]]", template.text))), letters_and_digits
        )
        if len(words.hashes) < NGRAM_SIZE:
            raise ValueError(f"a template needs {NGRAM_SIZE} words: {template.text!r}")
        self.template = template
        self.length = len(words.hashes)
        required = words.texts_of(np.arange(self.length)) % 2 == 1
        self.required = int(required.sum())
        n_passages = self.length // _PASSAGE_WORDS if self.length > _LONG_WORDS else 1
        self.passages = [
            _TemplatePassage(words.hashes[start:stop], required[start:stop], start)
            for start, stop in pairwise(
                self.length * i // n_passages for i in range(n_passages + 1)
            )
        ]
        self.phrases = (
            np.split(words.hashes, words.bounds[1:-1])[1::2] if n_passages > 1 else []
        )

    def chained(
        self, alignments: list[tuple[_TemplatePassage, Alignment]]
    ) -> list[Alignment]:
        """Return the best chained template alignment ending at each aligned passage."""
        if len(self.passages) == 1:
            return [alignment for _, alignment in alignments]
        chains = []
        for passage, current in sorted(alignments, key=lambda pair: pair[1].stop):
            best = current
            for template_end, chain in reversed(chains):
                if current.start - chain.stop > self.length:
                    break
                if template_end <= passage.offset and chain.start < current.start:
                    matched = current.matched - max(chain.stop - current.start, 0)
                    gap = max(current.start - chain.stop, passage.offset - template_end)
                    score = (
                        chain.score
                        + current.score
                        - gap
                        - 2 * (current.matched - matched)
                    )
                    counts = chain.matched + matched, chain.required + current.required
                    best = max(
                        best, Alignment(score, *counts, chain.start, current.stop)
                    )
            chains.append((passage.offset + len(passage.words), best))
        return [chain for _, chain in chains]

    def is_marked(self, alignment: Alignment, words: _HashedWords) -> bool:
        """Check that an alignment has the required words that distinguish similar templates."""
        if alignment.required < self.required:
            return False
        span_bytes = words.hashes[alignment.start : alignment.stop].tobytes()
        return all(phrase.tobytes() in span_bytes for phrase in self.phrases)


class TemplateIndex:
    """An inverted index from fingerprints to the templates and positions where they occur."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
            )
        self._wordings = list(map(_CompiledTemplate, templates))
        self._min_coverage = min_coverage
        postings = defaultdict(list)
        for template_idx, compiled in enumerate(self._wordings):
            for passage in compiled.passages:
                for fingerprint, pos in passage.fingerprints:
                    postings[fingerprint].append((template_idx, passage, pos))
        self._lookup = HashLookup(np.array(sorted(postings), np.uint64))
        self._postings = [postings[fingerprint] for fingerprint in sorted(postings)]

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return the licence matches for each text, ordered by position."""
        words = _HashedWords(texts)
        matches_by_text = defaultdict(list)
        for text_idx, template_idx, starts in self._candidates(words):
            compiled = self._wordings[template_idx]
            aligned = [
                (passage, _align_near_diagonal(passage, words, text_idx, pos))
                for passage, pos in starts
            ]
            for alignment in compiled.chained(
                [pair for pair in aligned if pair[1].matched]
            ):
                coverage = alignment.matched / compiled.length
                if coverage >= self._min_coverage and compiled.is_marked(
                    alignment, words
                ):
                    matches_by_text[text_idx].append(
                        (-alignment.score, -coverage, template_idx, alignment)
                    )

        matches = [[] for _ in range(len(texts))]
        for text_idx, candidates in matches_by_text.items():
            used_positions = set()
            for _, coverage, template_idx, alignment in sorted(candidates):
                if used_positions.isdisjoint(
                    covered := range(alignment.start, alignment.stop)
                ):
                    used_positions.update(covered)
                    template = self._wordings[template_idx].template
                    span = int(words.starts[covered[0]]), int(words.stops[covered[-1]])
                    matches[text_idx].append(
                        (template.license, template.name, -coverage, *span)
                    )
            matches[text_idx].sort(key=lambda match: match[-1])
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _candidates(
        self, words: _HashedWords
    ) -> Iterator[tuple[int, int, list[tuple[_TemplatePassage, int]]]]:
        """Yield a text index, a template index and candidate (passage, start position) pairs."""
        positions, fingerprint_indices = self._lookup.find(_hash_ngrams(words.hashes))
        text_indices = words.texts[positions]
        hits = np.column_stack([text_indices, positions, fingerprint_indices])
        votes = defaultdict(list)
        for text_idx, pos, fingerprint_idx in hits[
            positions + NGRAM_SIZE <= words.bounds[text_indices + 1]
        ].tolist():
            for template_idx, passage, offset in self._postings[fingerprint_idx]:
                votes[text_idx, template_idx, passage].append(pos - offset)

        candidates = defaultdict(list)
        for (text_idx, template_idx, passage), diagonals in votes.items():
            first = 0
            diagonals.sort()
            while first < len(diagonals):
                stop = bisect_right(diagonals, diagonals[first] + passage.band)
                if stop - first >= _MIN_VOTE_FRACTION * len(passage.fingerprints):
                    candidates[text_idx, template_idx].append(
                        (passage, diagonals[first])
                    )
                first = stop

        for (text_idx, template_idx), starts in candidates.items():
            max_matched = sum(len(passage.words) for passage in dict(starts))
            if max_matched / self._wordings[template_idx].length >= self._min_coverage:
                yield text_idx, template_idx, starts


def _align_near_diagonal(
    passage: _TemplatePassage, words: _HashedWords, text_idx: int, diagonal: int
) -> Alignment:
    """Align a passage around a diagonal, returning early if the window lacks a required word."""
    low = diagonal - passage.band
    high = diagonal + 2 * passage.band + 1
    first = max(low, int(words.bounds[text_idx]))
    window = words.hashes[
        first : min(high + len(passage.words), words.bounds[text_idx + 1])
    ].tolist()
    if not set(window).issuperset(compress(passage.words, passage.required)):
        return Alignment()
    # Fast path: an exact match is always the optimal alignment and is much cheaper to find.
    length = len(passage.words)
    for start in range(first, high):
        if window[start - first : start - first + length] == passage.words:
            return Alignment(
                2 * length, length, sum(passage.required), start, start + length
            )
    alignment = align_template(
        passage.words, passage.required, window, range(low - first, high - first)
    )
    return alignment._replace(
        start=alignment.start + first, stop=alignment.stop + first
    )
