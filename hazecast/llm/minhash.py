"""Word shingling, MinHash signatures and exact Jaccard similarity for small blocks of texts."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hazecast.llm.split_words import TokenizedTexts
from hazecast.llm.text import splitmix64, concat_ranges, run_start_mask

_MAX_MATRIX_CELLS = 2**22


def fingerprints(words: TokenizedTexts) -> list[bytes]:
    """Return the SHA-256 digest of each text's words, truncated to 128 bits."""
    return [hashlib.sha256(text).digest()[:16] for text in words.joined()]


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles as sorted 64-bit integers, concatenated in text order.

    A shingle is ``length`` lower-cased words. Shorter texts have one shingle; empty ones have none.
    """

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def hashed(cls, words: TokenizedTexts, length: int) -> "ShingleSets":
        """Build sets of shingle hashes, which are consistent across tasks."""
        hashes = np.uint64(0)
        for column in _iter_shingle_words(words.hashes(), words.bounds, length):
            hashes = splitmix64(hashes + column)
        return cls._distinct(hashes, _count_shingles(words.bounds, length))

    @classmethod
    def exact(cls, texts: pa.Array, length: int) -> "ShingleSets":
        """Build sets of dictionary-encoded shingles, so that distinct shingles never collide."""
        words = TokenizedTexts(texts)
        word_ids = np.column_stack(
            list(_iter_shingle_words(words.numbers + 1, words.bounds, length))
        )
        shingle_type = pa.binary(word_ids.itemsize * length)
        shingles = pa.Array.from_buffers(
            shingle_type, len(word_ids), [None, pa.py_buffer(word_ids.ravel())]
        )
        shingle_ids = np.asarray(shingles.dictionary_encode().indices).astype(np.uint64)
        return cls._distinct(shingle_ids, _count_shingles(words.bounds, length))

    @classmethod
    def _distinct(cls, shingles: np.ndarray, counts: np.ndarray) -> "ShingleSets":
        bounds = np.r_[0, np.cumsum(counts)]
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        is_first = run_start_mask(shingles)
        is_first[bounds[:-1][counts > 0]] = True
        return cls(
            shingles[is_first],
            np.diff(np.searchsorted(np.flatnonzero(is_first), bounds)),
        )

    def labels(
        self, num_perm: int, probe_fraction: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return MinHash signatures of ``num_perm`` 16-bit values for each set and its probe.

        The probe is a random subset containing ``probe_fraction`` of the shingles, rounded up, so
        its Jaccard similarity to the full set is that fraction. Both signatures are computed in
        one pass over the hashes. Empty sets get all-zero signatures.
        """
        non_empty = np.flatnonzero(self.sizes)
        sizes = self.sizes[non_empty]
        starts = np.cumsum(sizes) - sizes
        probe_sizes = np.ceil(sizes * probe_fraction).astype(np.int64)
        split_points = np.column_stack(
            [starts, starts + np.minimum(probe_sizes, sizes - 1)]
        ).ravel()
        values = self.hashes.astype(np.uint32)
        permuted = np.empty_like(values)
        minima = np.empty((num_perm, len(split_points)), np.uint32)
        multipliers = splitmix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        for multiplier, row in zip(multipliers, minima):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), split_points, out=row
            )

        set_minima = np.minimum(minima[:, ::2], minima[:, 1::2])
        probe_minima = np.where(probe_sizes == sizes, set_minima, minima[:, ::2])
        signatures = np.zeros((2, len(self.sizes), num_perm), np.uint16)
        signatures[:, non_empty] = (
            np.stack([set_minima.T, probe_minima.T]) * np.uint32(0x9E3779B1) >> 16
        )
        return signatures[0], signatures[1]

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return Jaccard similarities for pairs of different non-empty ``left``/``right`` sets."""
        order = np.argsort(self.hashes)
        set_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        is_first = run_start_mask(self.hashes[order])
        is_shared = ~(is_first & np.roll(is_first, -1))
        set_indices = set_indices[is_shared]
        columns = np.cumsum(is_first[is_shared]) - 1

        intersections = np.zeros((len(left), len(right)))
        n_columns = columns.max(initial=-1) + 1
        chunk_size = max(_MAX_MATRIX_CELLS // len(self.sizes), 1)
        for start in range(0, n_columns, chunk_size):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            incidence = np.zeros(
                (len(self.sizes), min(chunk_size, n_columns - start)), np.float32
            )
            incidence[set_indices[chunk], columns[chunk] - start] = 1
            intersections += incidence[left] @ incidence[right].T
        return intersections / (
            self.sizes[left, None] + self.sizes[right] - intersections
        )


def _count_shingles(bounds: np.ndarray, length: int) -> np.ndarray:
    n_words = np.diff(bounds)
    return np.maximum(n_words - length + 1, n_words > 0)


def _iter_shingle_words(
    words: np.ndarray, bounds: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield the i-th word of every shingle for each position i, padding short texts with 0."""
    counts = _count_shingles(bounds, length)
    word_indices = concat_ranges(bounds[:-1], counts)
    shingle_offsets = np.cumsum(counts) - counts
    for position in range(length):
        column = words.take(word_indices, mode="clip")
        column[shingle_offsets[(counts > 0) & (np.diff(bounds) <= position)]] = 0
        word_indices += 1
        yield column
