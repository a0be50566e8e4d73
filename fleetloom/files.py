"""File utilities built on the Hadoop FileSystem API, so they work on any file system the cluster uses."""

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path` if it exists; otherwise raise FileNotFoundError."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names directly under `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size of a small set of files, given URIs as returned by `DataFrame.inputFiles`."""
    resolved_paths = (_resolve(spark, unquote(uri)) for uri in uris)
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )


def make_folder(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising FileExistsError if `target` already exists."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a scratch directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)
