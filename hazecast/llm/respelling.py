"""Spelling normalisation: replace each variant with its canonical (root) spelling.

The variants table grows with the corpus, so it is never broadcast. Instead, it is joined to each
text's distinct words, and each text is then joined to only the few replacements it needs.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, map_from_entries, struct, xxhash64

from hazecast.llm.batches import slice_text_batches
from hazecast.llm.spelling import LATIN_LETTERS, extract_word_occurrences
from hazecast.llm.tables import select_corpus_columns, split_by_ids, stored
from hazecast.operators.hot_keys import look_up
from hazecast.scratch import materialize_result

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def normalise_spelling(
    docs: DataFrame, variants: DataFrame, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Replace each ``word`` with its ``root``, returning ``doc_id``, ``text`` and ``n_replaced``.

    ``variants`` is the output of ``group_spelling_variants``. Rare but valid words also have roots,
    so filter it first, for example on ``form_n >= 50 * n``. If a word is listed more than once, the
    first root in code-point order is used. Uppercase and capitalised words keep their casing.

    Texts are processed in full, and only the replaced words change. Null texts become empty
    strings, duplicate rows and null ids are preserved, and other columns are ignored. Empty input
    returns no rows.
    """
    word_pattern = re.compile(f"[{letters}]+")

    def rewrite_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows = zip(batch["text"].to_pylist(), batch["roots"].to_pylist())
            texts, counts = zip(
                *(
                    _replace_variants(text, dict(roots or ()), word_pattern)
                    for text, roots in rows
                )
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": texts, "n_replaced": counts}
            )

    def build() -> DataFrame:
        # Hash collisions are safe: colliding texts share replacements but only apply matching ones.
        texts = select_corpus_columns(docs).withColumn("hash", xxhash64("text"))
        words = extract_word_occurrences(
            texts.selectExpr("hash AS doc_id", "text"), letters
        )
        roots = (
            variants.where("root != word")
            .groupBy("word")
            .agg(F.min("root").alias("root"))
        )
        matched = look_up(
            stored(words.toDF("hash", "word").distinct(), "words"), roots, ["word"]
        )
        by_text = matched.where("root IS NOT NULL").groupBy("hash")
        pairs = collect_list(struct("word", "root"))
        replacements = stored(
            by_text.agg(map_from_entries(pairs).alias("roots")), "replacements"
        )

        candidates, unchanged = split_by_ids(texts, "hash", replacements.select("hash"))
        unchanged = unchanged.selectExpr("doc_id", "text", "0L AS n_replaced")
        rewritten = look_up(candidates, replacements, ["hash"]).mapInArrow(
            rewrite_texts, unchanged.schema
        )
        return unchanged.union(rewritten)

    return materialize_result(docs.sparkSession, "respelled", build)


def _replace_variants(
    text: str, roots: Mapping[str, str], word_pattern: re.Pattern
) -> tuple[str, int]:
    parts, last_end = [], 0
    for match in word_pattern.finditer(text):
        if (root := roots.get(match[0].translate(_ASCII_LOWER_TABLE))) is not None:
            parts.append(text[last_end : match.start()] + _match_case(match[0], root))
            last_end = match.end()
    return "".join(parts) + text[last_end:], len(parts)


def _match_case(word: str, root: str) -> str:
    if word.isupper():
        return root.upper()
    return root[:1].upper() + root[1:] if word[0].isupper() else root
