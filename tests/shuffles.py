"""Helpers for inspecting the shuffles in query plans."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.builders import settings

# Disable automatic broadcast joins so that plans match those of large tables.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue(), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@contextmanager
def shuffles_of_writes(spark: SparkSession) -> Iterator[list[set[str]]]:
    """Capture the shuffles of every DataFrame written inside the ``with`` block.

    The yielded list is only populated on exit, with the results of ``get_shuffle_columns``.
    """
    written_dfs = []
    shuffle_columns = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    with settings(spark, NO_BROADCAST_SETTINGS), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", recording_init)
        yield shuffle_columns
        shuffle_columns.extend(
            columns for df in written_dfs for columns in get_shuffle_columns(df)
        )
