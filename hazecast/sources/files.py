"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
import os
import re
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return sorted(
        "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
    )


def delete_owned_path(spark: SparkSession, own_path: str) -> None:
    """Recursively delete a uniquely named file or directory created by this process."""
    fs, hadoop_path = resolve_hadoop_path(spark, own_path)
    fs.delete(hadoop_path, True)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the fully written ``draft`` file to ``path``, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    file_context = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileContext"
    ).getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context.rename(resolve_hadoop_path(spark, draft)[1], hadoop_path, options)


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    )
    try:
        return reader.readLine()
    finally:
        reader.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a short string to a file, overwriting any existing content."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, json.dumps(content))
    _, temp_hadoop_path = resolve_hadoop_path(spark, temp_path)
    try:
        if fs.getUri().getScheme() == "file" and _try_hard_link(
            temp_hadoop_path, hadoop_path
        ):
            return
        if fs.exists(hadoop_path) or not fs.rename(temp_hadoop_path, hadoop_path):
            raise FileExistsError(f"{path} was written by someone else")
    finally:
        delete_owned_path(spark, temp_path)


def _try_hard_link(draft: JavaObject, target: JavaObject) -> bool:
    """Try a hard link, which unlike a local rename cannot overwrite a concurrent writer's file."""
    try:
        os.link(draft.toUri().getPath(), target.toUri().getPath())
    except OSError:
        return False
    return True
