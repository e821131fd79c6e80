"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hazecast.sources.files import resolve_hadoop_path, delete_owned_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, ready for ``checkpoint()`` too.

    A temporary folder stands in only where none is set and Spark runs on this one machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hazecast-")
        _delete_on_exit(spark, checkpoint_dir)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing scope (or else the application) exits."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    if scope_dir := _scope_folder.get():
        return f"{scope_dir}/{name}"
    path = f"{get_checkpoint_folder(spark)}/{name}"
    _delete_on_exit(spark, path)
    return f"{path}/data"


def _delete_on_exit(spark: SparkSession, owned_dir: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, owned_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits.

    Intended for work that persists its results elsewhere, such as a streaming micro-batch.
    """
    scope_dir = f"{get_checkpoint_folder(spark)}/scope-{uuid.uuid4().hex}"
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        delete_owned_path(spark, scope_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory; the fastest option for data read in full."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str, max_records_per_file: int = 0) -> DataFrame:
    """Write ``df`` to an intermediate Parquet table and read it back.

    Like ``checkpoint()``, this truncates the lineage, but it also enables column pruning and
    gives Spark size statistics for join planning. Set ``max_records_per_file`` to cap the file
    size so that one task's output can be read by several tasks.
    """
    return _write_and_read_back(
        df, new_scratch_path(df.sparkSession, prefix), max_records_per_file
    )


def materialize_in_session(
    spark: SparkSession, df: DataFrame, prefix: str
) -> DataFrame:
    """Materialize ``df`` and read it back in the given ``spark`` session.

    Stateful streams deliver micro-batches in a session with adaptive query execution disabled.
    Writes in that session are not rebalanced, so every task writes a file per date partition.
    """
    path = new_scratch_path(spark, prefix)
    return spark.read.schema(_write_and_read_back(df, path).schema).parquet(path)


def materialize_result(
    spark: SparkSession, prefix: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, prefix)
    with scratch_scope(spark):
        return _write_and_read_back(build_fn(), path)


def _write_and_read_back(
    df: DataFrame, path: str, max_records_per_file: int = 0
) -> DataFrame:
    # Dictionary encoding is slow and saves little space on computed doubles.
    writer = df.write.option("parquet.enable.dictionary", False)
    writer.option("maxRecordsPerFile", max_records_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
