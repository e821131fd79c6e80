"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All stages but the last preserve the schema of ``docs``, including
any extra columns. The first stage drops texts that are null, empty or contain no letters, the
second drops duplicate rows, and the third drops rows without an id. Long texts are not truncated,
and empty input produces empty output.
"""

import argparse
import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazecast.llm.exact_dedup import drop_exact_duplicates
from hazecast.llm.jaccard_join import drop_near_duplicates
from hazecast.llm.language import filter_by_language_confidence, train_language_model
from hazecast.llm.mixing import resample
from hazecast.llm.queries import (
    DOMAIN_WEIGHTS,
    build_domain_mixture,
    held_out,
    build_packing_plan,
)
from hazecast.plans.tables import load
from hazecast.scratch import materialize_result
from hazecast.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    If there are no ``lang`` labels to train on, warn and keep all documents containing a letter.
    """
    return filter_by_language_confidence(
        docs, train_language_model(docs.where(~held_out()))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the highest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: Mapping[str, float] = DOMAIN_WEIGHTS,
    token_share: float | None = None,
) -> DataFrame:
    """Sample ``token_share`` of the tokens according to the domain weights, without replacement.

    Defaults to the largest sample the limiting domain allows. Warnings report that domain, the
    fraction retained, and every domain excluded because it has no weight.
    """
    labels = load(spark, sf_dir, "labels")
    return resample(
        docs,
        build_domain_mixture(docs, labels, token_share, max_rate=1.0, weights=weights),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, **mixing: object) -> DataFrame:
    """Run all stages on the ``documents`` table, forwarding ``mixing`` to :func:`mix_sources`.

    Each stage's output is materialized as Parquet in the shared directory, read back by the next
    stage, and released once that stage has written its own output.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return load(spark, sf_dir, "documents")
        name, stage_fn = STAGES[num_stages - 1]
        stage = partial(stage_fn, **mixing) if stage_fn is mix_sources else stage_fn
        return materialize_result(
            spark, name, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into a plan of packed sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--weights", type=json.loads, default=DOMAIN_WEIGHTS, help="JSON by domain"
    )
    parser.add_argument(
        "--token-share", type=float, help="the share of the tokens to draw"
    )
    options = vars(parser.parse_args())
    data = options.pop("data")
    output = options.pop("output")
    run(build_session("corpus-pipeline"), data, **options).write.parquet(output)
