"""Lowercase texts, tokenize them on whitespace and dictionary-encode the words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    The word ids of text ``i`` are ``numbers[bounds[i]:bounds[i + 1]]``. Null texts have no words.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.utf8_trim_whitespace(pc.utf8_lower(_replace_invalid_utf8(texts)))
        self._lists = pc.utf8_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = self._lists.flatten().dictionary_encode()
        self._spellings = encoded.dictionary.cast(pa.large_binary())
        self.numbers = np.asarray(encoded.indices)
        self.bounds = np.asarray(self._lists.offsets).astype(np.intp)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self._spellings.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self._spellings)).take(
            self.numbers
        )

    def joined(self) -> np.ndarray:
        """Return each text's words joined by single spaces, as bytes."""
        texts = pc.binary_join(self._lists, pa.scalar(" ", self._lists.type.value_type))
        return (
            texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )


def _replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 byte sequences with the Unicode replacement character."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], texts.type
        )
    return texts
