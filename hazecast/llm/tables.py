"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    create_map,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)

from hazecast.scratch import materialize

MAX_LABELS = 1000

_PASSAGE_CHARACTERS = 2**16

# The id bitmap uses the same block size as Spark's bitmap functions and is capped at 64 MiB.
_BLOCK_BITS = 2**15
_MAX_BLOCKS = 2**14
_FILTER_BITS_PER_ID = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_corpus_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Return a document join key that also works with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def split_by_ids(
    df: DataFrame, id_col: str, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``id_col`` may be in ``ids_df`` and rows where it is not.

    Used as a pre-filter to avoid shuffling texts for a join that matches few of them. ``ids_df``
    has a single column, which is broadcast as a bounded-size bitmap (a single-hash Bloom filter).
    As billions of ids saturate the bitmap, more false positives reach the join.
    """
    num_blocks = min(
        ids_df.count() * _FILTER_BITS_PER_ID // _BLOCK_BITS + 1, _MAX_BLOCKS
    )

    def get_bitmap_position(col_name: str) -> tuple[Column, Column]:
        id_hash = xxhash64(col(col_name).cast("long"))
        block = shiftrightunsigned(id_hash, 32) % num_blocks
        return block.alias("block"), pmod(id_hash, lit(_BLOCK_BITS)).alias("bit")

    ids_by_block = ids_df.select(*get_bitmap_position(ids_df.columns[0])).groupBy(
        "block"
    )
    bitmap_df = ids_by_block.agg(bitmap_construct_agg("bit").alias("bits"))
    probe_df = df.select(struct("*").alias("row"), *get_bitmap_position(id_col))
    joined_df = probe_df.join(broadcast(bitmap_df), "block", "left")
    byte_expr = "int(conv(hex(substring(bits, int(bit div 8) + 1, 1)), 16, 10))"
    is_set = expr(f"coalesce(bit_get({byte_expr}, int(bit % 8)) = 1, false)")
    return joined_df.where(is_set).select("row.*"), joined_df.where(~is_set).select(
        "row.*"
    )


def filter_by_row_keys(
    docs: DataFrame, keep_keys_df: DataFrame, candidate_ids_df: DataFrame
) -> DataFrame:
    """Return one row of ``docs``, with all columns, per :func:`row_key` in ``keep_keys_df.key``.

    ``candidate_ids_df`` must contain the id of every row to drop. Other rows need no shuffle.
    """
    candidates_df, passthrough_df = split_by_ids(docs, "doc_id", candidate_ids_df)
    keyed_df = candidates_df.select(row_key().alias("key"), struct("*").alias("row"))
    return passthrough_df.union(
        keyed_df.dropDuplicates(["key"])
        .join(keep_keys_df, "key", "semi")
        .select("row.*")
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_into_passages(word_char_pattern: str) -> Column:
    """Split ``text`` into an array of passages without breaking a run of ``word_char_pattern``.

    Exploding the passages first avoids building one array of all the words in a very long text.
    """
    passage_pattern = lit(f"(?s).{{1,{_PASSAGE_CHARACTERS}}}+{word_char_pattern}*+")
    is_long = octet_length("text") > _PASSAGE_CHARACTERS
    return when(is_long, regexp_extract_all("text", passage_pattern, 0)).otherwise(
        array("text")
    )


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared directory and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(df, label)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


@dataclass(frozen=True)
class LabelledSample:
    """Sampled rows and the row count of each label before sampling.

    ``position`` is a row's approximate rank in a random ordering of its label's rows, so taking
    the lowest positions gives a subsample that also has an equal quota per label.
    """

    rows: DataFrame
    totals: dict


def stratified_sample(df: DataFrame, max_rows: int) -> LabelledSample:
    """Sample up to ``max_rows`` distinct rows with a non-null ``label``, using equal label quotas.

    Sampling is deterministic and depends only on row values. Labels within quota keep all rows.
    """
    labelled_df = df.where(col("label").isNotNull())
    label_counts = dict(
        sorted(labelled_df.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} different labels")
    if not label_counts:
        return LabelledSample(
            labelled_df.withColumn("position", lit(0.0)), label_counts
        )

    count_map = create_map(
        *(lit(value) for pair in label_counts.items() for value in pair)
    )
    position = hash_uniform(*df.columns) * count_map[col("label")]
    sample_df = labelled_df.withColumn("position", position).where(
        position < max_rows / len(label_counts)
    )
    sample_df = stored(sample_df.distinct(), "sample")
    cutoff_row = (
        sample_df.select("position").orderBy("position").offset(max_rows).first()
    )
    return LabelledSample(
        sample_df.where(col("position") < cutoff_row[0]) if cutoff_row else sample_df,
        label_counts,
    )
