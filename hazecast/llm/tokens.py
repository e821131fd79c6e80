"""Tokenize documents and split the token ids into chunks that fit a training sequence.

Token ids match those of the ``tokenizers`` library. A plain byte-level BPE never merges across
words, so for such tokenizers each task encodes a distinct word once and caches the result, and
encodes ordinary Latin words in bulk.
"""

import json
from collections.abc import Iterable, Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hazecast.llm.batches import get_bytes_and_offsets, slice_text_batches
from hazecast.llm.tables import select_corpus_columns
from hazecast.llm.text import concat_ranges

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_MAX_SLICE_BYTES = 2**22
_MAX_CACHE_BYTES = 2**24

# A word ends at a visible character followed by a space or newline, or at a letter followed by
# one of these punctuation marks.
_BLANKS, _SIGNS = " \n", "!\"#$%&'()*+,-./:;=?@"
_VISIBLE, _LETTER, _BLANK, _SIGN = 1, 2, 4, 8

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_LATIN_WORD_PATTERN = r"\A[ \n]?([A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]){1,100}\z"


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into chunks of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Only documents over ``max_length`` are
    split, and only their first chunk may be shorter. A null or empty text yields just ``eos_id``.
    Rows are tokenized independently, even with null or duplicate ids. Empty input returns no rows.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    ranks = _extract_plain_bpe_ranks(tokenizer_json)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches, _MAX_SLICE_BYTES):
            encoder = encoder or _Encoder(tokenizer_json, ranks)
            token_ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_id)
            yield _build_pieces_batch(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_length
            )
            pa.default_memory_pool().release_unused()

    return select_corpus_columns(docs).mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def _extract_plain_bpe_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Return the mapping of token bytes to ids for a plain byte-level BPE, or None otherwise.

    Token ids must follow merge order, and every token must encode to itself. Merging by the id of
    the merged token, as ``tiktoken`` does, is then equivalent to applying the merge list.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE")
        or not pre_tokenizer["use_regex"]
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or model.get("dropout")
        or model.get("ignore_merges")
        or any(token["content"].isalpha() or token["rstrip"] for token in added_tokens)
        or any(set(token["content"]) & set(_BLANKS + _SIGNS) for token in added_tokens)
    ):
        return None

    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    merged_ids = [model["vocab"].get(token) for token in merged_tokens]
    if [
        tokenize(token)[0].id for token in merged_tokens
    ] != merged_ids or merged_ids != sorted(set(merged_ids)):
        return None
    byte_decoder = {
        0x100 + index: byte for index, byte in enumerate(_UNPRINTABLE_BYTES)
    }
    byte_tokens = [token for token in model["vocab"] if len(token) == 1]
    if len(byte_tokens) != 256:
        return None
    return {
        t.translate(byte_decoder).encode("latin-1"): model["vocab"][t]
        for t in byte_tokens + merged_tokens
    }


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes guaranteed to end a word, covering all but the last byte."""
    flag_table = np.zeros(256, np.uint8)
    flag_table[0x21:0x7F] = _VISIBLE
    for characters, flag in (
        (ascii_letters, _LETTER),
        (_BLANKS, _BLANK),
        (_SIGNS, _SIGN),
    ):
        flag_table[list(characters.encode())] |= flag
    flags = np.frombuffer(bytearray(data).translate(flag_table.tobytes()), np.uint8)
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    accented_positions = np.flatnonzero(data[:-1] == 0xC3) + 1
    flags[accented_positions[data[accented_positions] | 0x20 != 0xB7]] = (
        _VISIBLE | _LETTER
    )
    return flags[:-1] & (flags[1:] // _BLANK) != 0


class _Encoder:
    """Caching encoder that works word by word if ``ranks`` is given, and on whole texts if not."""

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bulk = ranks and tiktoken.Encoding(
            "latin words",
            pat_str=r"[\t\n]|[^\t\n]+",
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the offsets of each text in it."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._bulk:
            is_boundary[1:-1] = _word_end_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            np.asarray(token_ids.values),
            np.asarray(token_ids.offsets)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, new_words = (
            dict_array.dictionary,
            dict_array.dictionary[num_cached:],
        )

        use_bulk = np.asarray(
            pc.match_substring_regex(new_words, _LATIN_WORD_PATTERN)
        ) & bool(self._bulk)
        new_ids = [self._encode_singly(new_words.filter(~use_bulk))]
        if use_bulk.any():
            new_ids.append(self._encode_in_bulk(new_words.filter(use_bulk)))
        inverse_order = np.argsort(np.argsort(use_bulk, kind="stable"), kind="stable")
        self._ids = pa.concat_arrays(
            [self._ids, pa.concat_arrays(new_ids).take(inverse_order)]
        )
        return self._ids.take(dict_array.indices[num_cached:])

    def _encode_singly(self, words: pa.Array) -> pa.Array:
        decoded = (word.decode(errors="replace") for word in words.to_pylist())
        encodings = (
            self._tokenizer.encode(word, add_special_tokens=False) for word in decoded
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            self._ids.type,
        )

    def _encode_in_bulk(self, words: pa.Array) -> pa.Array:
        token_ids = self._bulk.encode_to_numpy(
            b"\t".join([*words.to_pylist(), b""]).decode()
        )
        is_tab = token_ids == self._bulk.encode_single_token("\t")
        offsets = np.r_[0, np.flatnonzero(is_tab) - np.arange(len(words))]
        return pa.LargeListArray.from_arrays(offsets, token_ids[~is_tab])


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    stops = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * max_length
    )
    starts = np.maximum(stops - max_length, 0)
    byte_offsets = 4 * np.r_[0, np.cumsum(stops - starts)]
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": stops - starts,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
