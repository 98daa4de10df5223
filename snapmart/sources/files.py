"""Read and write small text files on any storage available to Spark, using the Hadoop FileSystem API."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path)
        if entry.isDirectory()
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return a file's text, or None if the file does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file; raise `FileExistsError` if `path` exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not file_system.exists(hadoop_path) and file_system.rename(
        temp_path, hadoop_path
    ):
        return
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    raise OSError(f"could not create {path}")
