"""Named queries that run each corpus operator on a full table from a data directory."""

import math
import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size, when

from hazecast.llm.embedding_dedup import find_embedding_duplicates
from hazecast.llm.exact_dedup import find_exact_duplicates
from hazecast.llm.jaccard_join import jaccard_join
from hazecast.llm.language import identify_languages, train_language_model
from hazecast.llm.licenses import scan_licenses
from hazecast.llm.mixing import (
    Mixture,
    compute_domain_posteriors,
    fit_mixture,
    train_domain_classifier,
)
from hazecast.llm.neighbours import build_index, find_nearest_neighbours
from hazecast.llm.packing import pack
from hazecast.llm.repeats import find_repeated_passages, remove_repeated_substrings
from hazecast.llm.tables import stored
from hazecast.llm.tokens import tokenize_pieces
from hazecast.llm.toxicity import score_toxicity, train_toxicity_model
from hazecast.llm.url_filter import apply_url_rules
from hazecast.plans.tables import load
from hazecast.session import create_local_df

TOKENIZER_FILE = "byte_bpe_50k.json"

# Target token share for high-quality text in each language, and for all low-quality text.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.40, "de": 0.20, "fr": 0.20, "es": 0.15, LOW_QUALITY: 0.05}

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def held_out() -> Column:
    """Flag the 20% of documents held out from training for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and offending sentences, using a model fit on the training split."""
    docs = load(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, load(spark, data_dir, "labels").where(~held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select(
        "doc_id", held_out(), "score", predicted, "n_sentences", "offending"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity 0.8 on five-word shingles."""
    return jaccard_join(load(spark, data_dir, "documents")).drop("key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return build_packing_plan(load(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id with the same text, ignoring ASCII case."""
    return find_exact_duplicates(load(spark, data_dir, "documents")).drop("key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model fit on the training split."""
    docs = load(spark, data_dir, "documents")
    languages = identify_languages(docs, train_language_model(docs.where(~held_out())))
    return languages.select("doc_id", held_out(), "lang_pred", "score")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors and sampling rate for a corpus-sized mixture."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    return build_domain_mixture(docs, labels, token_share=1.0, max_rate=math.inf).rates


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, with the coverage and span of each match."""
    return scan_licenses(load(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing repeated substrings of at least 400 bytes.

    Fifty short words can fall below that threshold, so ``n_passage_words`` separately counts the
    words in repeated passages of over 50 words.
    """
    docs = load(spark, data_dir, "documents")
    word_count_expr = (
        "aggregate(passages, 0L, (so_far, each) -> so_far + each.stop - each.start)"
    )
    passages = find_repeated_passages(docs).selectExpr(
        "key", f"{word_count_expr} AS n_passage_words"
    )
    removal_stats = remove_repeated_substrings(docs).select(
        "key",
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return (
        removal_stats.join(passages, "key", "left")
        .drop("key")
        .fillna(0, "n_passage_words")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component at cosine similarity 0.95."""
    return find_embedding_duplicates(load(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matched rule and verdict. Unmatched pages are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(load(spark, data_dir, "pages"), rules)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each one with an id divisible by 100."""
    embeddings = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.where("vec_id % 100 = 0")
    )


def build_domain_mixture(
    docs: DataFrame,
    labels: DataFrame,
    token_share: float | None,
    max_rate: float,
    weights: Mapping[str, float] = DOMAIN_WEIGHTS,
) -> Mixture:
    """Train a domain classifier on ``labels`` and fit a mixture of ``docs`` to ``weights``."""
    labelled = labels.select("doc_id", "quality").join(
        docs.select("doc_id", "lang"), "doc_id"
    )
    domain = when(labelled.quality == 0, LOW_QUALITY).when(
        labelled.quality == 1, labelled.lang
    )
    classifier = train_domain_classifier(
        docs, labelled.select("doc_id", domain.alias("domain"))
    )
    posteriors = compute_domain_posteriors(docs, classifier)
    return fit_mixture(posteriors, classifier.domains, weights, token_share, max_rate)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = (
        tokenize_pieces(docs, tokenizer_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack(stored(pieces, "pieces"))
