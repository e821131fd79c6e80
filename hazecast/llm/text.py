"""Vectorized NumPy helpers for code points, word spans and substring hashes over batches of texts.

Memory use is proportional to the current batch, which holds at least one whole text.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

PASSAGE_CHARACTERS = 2**20

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(count, np.uint64)
    num_computed = 1
    while num_computed < count:
        next_powers = powers[num_computed : 2 * num_computed]
        np.multiply(
            powers[: len(next_powers)],
            np.uint64(pow(base, num_computed, 2**64)),
            out=next_powers,
        )
        num_computed *= 2
    return powers


class SubstringHashes:
    """Polynomial rolling hashes of any substring, computed in constant time from prefix sums."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * _powers(_HASH_BASE, len(symbols) + 1)[1:], out=self._sums[1:]
        )
        self._shifts = _powers(_INVERSE_HASH_BASE, len(symbols) + 1)

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a well-mixed hash of each substring ``[start, stop)``."""
        return splitmix64(
            (self._sums[stops] - self._sums[starts]) * self._shifts[starts]
        )

    def sliding(self, window_size: int) -> np.ndarray:
        """Hash each window of ``window_size`` symbols. Only the high bits are well mixed."""
        return (self._sums[window_size:] - self._sums[:-window_size]) * self._shifts[
            :-window_size
        ]


class HashLookup:
    """Lookup over a small set of hashes, with a bitmap pre-filter to skip most binary searches."""

    _SHIFT = np.uint64(46)

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self._possible = np.zeros(2**18, bool)
        self._possible[sorted_hashes >> self._SHIFT] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in ``values`` and their indices in ``hashes``."""
        positions = np.flatnonzero(
            self._possible[(values >> self._SHIFT).view(np.int64)]
        )
        hash_indices = np.minimum(
            np.searchsorted(self.hashes, values[positions]), len(self.hashes) - 1
        )
        is_match = self.hashes[hash_indices] == values[positions]
        return positions[is_match], hash_indices[is_match]


def letters(character: str) -> int:
    """Map a letter to its lowercase code point, and anything else to 0."""
    return ord(character.lower()[0]) if character.isalpha() else 0


def letters_and_digits(character: str) -> int:
    """Map a letter, combining mark or digit to its lowercase code point, and anything else to 0."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def non_space(character: str) -> int:
    """Map whitespace to 0, and any other character to its lowercase code point plus 1."""
    return 0 if character.isspace() else ord(character.lower()[0]) + 1


def passages(
    texts: pa.Array, boundary_pattern: str = ""
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(character offset, texts)`` pairs, splitting a single very long text into passages.

    Any other batch is yielded unchanged. A passage ends with the first match of
    ``boundary_pattern`` after ``PASSAGE_CHARACTERS`` characters.
    """
    if len(texts) > 1 or texts.nbytes <= PASSAGE_CHARACTERS:
        yield 0, texts
        return
    text = (texts.cast(pa.large_binary())[0].as_py() or b"").decode(errors="replace")
    start = 0
    boundary_regex = re.compile(boundary_pattern)
    while start + PASSAGE_CHARACTERS < len(text):
        if not (match := boundary_regex.search(text, start + PASSAGE_CHARACTERS)):
            break
        yield start, pa.array([text[start : match.end()]])
        start = match.end()
    yield start, pa.array([text[start:]])


class CodePoints:
    """A flat array of the code points in a batch of texts, with a newline around each text.

    Text ``i`` and its two newlines are ``codes[bounds[i]:bounds[i + 1]]``. Nulls count as empty.
    """

    def __init__(self, texts: pa.Array):
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        padded_texts = [
            f"\n{(text or b'').decode(errors='replace')}\n" for text in raw_texts
        ]
        self.codes = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self.bounds = np.cumsum([0, *map(len, padded_texts)])
        self._present = np.flatnonzero(np.bincount(self.codes))

    def mapped(
        self, char_mapper: Callable[[str], int], dtype: type = np.uint32
    ) -> np.ndarray:
        """Apply ``char_mapper`` to every character, calling it once per distinct character."""
        lookup_table = np.zeros(self._present.max(initial=0) + 1, dtype)
        lookup_table[self._present] = [
            char_mapper(chr(code)) for code in self._present.tolist()
        ]
        return lookup_table.take(self.codes)

    def offsets(self, positions: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert positions in ``codes`` to character offsets within the given texts."""
        return positions - self.bounds[text_indices] - 1


class WordSpans:
    """Word spans, defined as runs of characters that ``char_mapper`` maps to non-zero symbols.

    The words of text ``i`` have indices in ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, code_points: CodePoints, char_mapper: Callable[[str], int]):
        symbols = code_points.mapped(char_mapper)
        is_word_char = symbols != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.stops = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, code_points.bounds)
        self.substrings = SubstringHashes(symbols)
        self.hashes = self.substrings.between(self.starts, self.stops)

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1
