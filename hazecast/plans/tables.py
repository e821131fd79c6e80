"""Helpers for loading input tables and seeding temporary workspaces from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.store import import_readings
from hazecast.scratch import new_scratch_path
from hazecast.session import run_concurrently
from hazecast.workspace import Workspace

# Default run timestamp for the named queries.
RUN_TIME = datetime(2024, 4, 10, 12)


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def create_empty_workspace(spark: SparkSession) -> Workspace:
    """Create an empty workspace scoped to the lifetime of the Spark application."""
    return Workspace(spark, new_scratch_path(spark, "workspace"))


def create_seeded_workspace(
    spark: SparkSession, data_dir: str, store: bool = False, raw_history: bool = False
) -> Workspace:
    """Create a workspace seeded with the feature store, raw history or both from ``data_dir``."""
    workspace = create_empty_workspace(spark)
    seed_tasks = []
    if store:
        store_df = load(spark, data_dir, "feature_store")
        seed_tasks.append(lambda: workspace.feature_store.replace(store_df))
    if raw_history:
        seed_tasks.append(
            lambda: import_readings(load(spark, data_dir, "readings"), workspace)
        )
    run_concurrently(spark, *seed_tasks)
    return workspace
