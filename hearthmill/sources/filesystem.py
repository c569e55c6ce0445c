"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_temporary_folders: set[str] = set()
_owned_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def as_pattern(path: str) -> str:
    """Escape glob characters in a path. Spark's readers take glob patterns, while its writers take literal paths."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of everything under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def file_count(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())


def first_file(df: DataFrame) -> str | None:
    """Return the path of the DataFrame's first input file, if any, without copying the full list out of the JVM."""
    files = df._jdf.inputFiles()
    return unquote(files[0]) if len(files) else None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_start(spark: SparkSession, path: str, size: int = 1 << 16) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_start(spark, path, 2**31 - 1).decode("utf-8")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent`. Only that folder is deleted when Spark exits."""
    path = f"{parent.rstrip('/')}/hearthmill-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temporary_folders.add(path)
    return path


def remove_temporary(spark: SparkSession, path: str) -> None:
    """Delete a direct child of a folder created by `make_temporary_folder` in this run. Other paths raise ValueError."""
    if path.rpartition("/")[0] not in _temporary_folders:
        raise ValueError(f"{path} is not a temporary file of this run.")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def make_owned_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and mark it as owned, so this run may delete it. An existing path is never marked as owned."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
        _owned_folders.add(path)


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a folder created by `make_owned_folder` in this run. Any other path is left untouched."""
    if path in _owned_folders:
        _owned_folders.remove(path)
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
