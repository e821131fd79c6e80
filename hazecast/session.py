"""SparkSession setup and helpers for running independent Spark actions concurrently."""

import contextvars
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings only affect performance and resource usage, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods over 8000 bytes, which wide feature rows would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Even small tables have many date partitions, which are best written by several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a few months of date partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Spark re-renders the plan after every stage; the full format is slow with a hundred columns.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "hazecast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; the master comes from ``spark-submit``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid running a task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    Cores left idle by one action are available to the others. If an action fails, the rest
    run to completion before its exception is raised.
    """
    # Each call copies Spark's local properties, so no two threads share them.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
        return [future.result() for future in futures]
