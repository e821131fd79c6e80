"""Deduplication and top-N selection by key.

Spark applies these per-key limits both before and after the shuffle, so a hot key shuffles only
its top-ranked rows from each input partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.functions.sql import column_list

_ROW_NUMBER = "_place"


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by SQL ordering ``order``, numbered in ``rank_col``."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {column_list(keys)} ORDER BY {order})"
    )
    return df.selectExpr("*", f"{row_number_expr} AS {rank_col}").where(
        f"{rank_col} <= {n}"
    )


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row per key by SQL ordering ``order``."""
    return top_n_per_key(df, keys, order, 1, _ROW_NUMBER).drop(_ROW_NUMBER)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values of ``order_cols``."""
    return first_row_per_key(df, keys, column_list(order_cols, "DESC"))


def find_existing_keys(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``batch_df`` that are also in ``existing_df``.

    A small batch filters the existing rows as they are scanned. With a large batch, both sides
    are deduplicated before the join, so hot keys do not cause skew.
    """
    keys = list(keys)
    return (
        existing_df.select(keys)
        .distinct()
        .join(batch_df.select(keys).distinct(), keys, "left_semi")
    )


def filter_new_rows(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order: str | None = None,
) -> DataFrame:
    """Return batch rows whose key is not in ``existing_df``; with ``order``, the first per key."""
    candidates = first_row_per_key(batch_df, keys, order) if order else batch_df
    return candidates.join(
        find_existing_keys(batch_df, existing_df, keys), list(keys), "left_anti"
    )
