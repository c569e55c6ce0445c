"""Directory listing and byte-range reads on executors, using Arrow filesystems.

Spark's built-in readers cannot be used for either: they skip names starting with '_' or '.', and read files only whole
or line by line. Arrow supports local and mounted disks, HDFS, S3, Google Cloud Storage and Azure.
"""

import io
import re
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.distributed.scratch import materialize
from hearthmill.sources import filesystem

_QUALIFIED_PATH_PATTERN = re.compile(r"(\w+):(?://([^/]*))?(.*)", re.DOTALL)
# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class StoredFile(io.RawIOBase):
    """A seekable, read-only file handle.

    Storage failures raise RuntimeError so that Spark retries the task and the file is not reported as corrupt.
    """

    def __init__(self, path: str):
        self._path, self._file = path, None
        try:
            arrow_fs, fs_path = _resolve_filesystem(path)
            self._file = arrow_fs.open_input_file(fs_path)
        except (FileNotFoundError, PermissionError):
            raise
        except (OSError, pa.ArrowException) as error:
            raise RuntimeError(f"Cannot open {path}: {error}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(None if size < 0 else size)
        except OSError as error:
            raise RuntimeError(f"Cannot read {self._path}: {error}") from error

    def between(self, start: int, stop: int) -> bytes:
        self.seek(start)
        return self.read(max(stop - start, 0))

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()


def list_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """Recursively list the `path`, `size_bytes` and `modified` time of every file, including hidden files.

    The traversal is breadth-first, with each level's directories distributed across tasks. Only the directory count
    is collected to the driver.
    """
    dirs = create_local_dataframe(
        spark, [(filesystem.qualify_path(spark, root_dir),)], "path string"
    )
    num_dirs = 1
    listings = []
    while num_dirs:
        partitioned_dirs = dirs.repartition(
            min(num_dirs, 4 * spark.sparkContext.defaultParallelism)
        )
        listings.append(
            materialize(
                partitioned_dirs.mapInArrow(
                    _list_entry_batches, from_arrow_schema(_ENTRY_SCHEMA)
                ),
                "listing",
            )
        )
        dirs = listings[-1].where("is_folder").select("path")
        num_dirs = dirs.count()
    return reduce(DataFrame.union, listings).where("NOT is_folder").drop("is_folder")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, uri_path = _QUALIFIED_PATH_PATTERN.fullmatch(path).groups("")
    base_uri = f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    arrow_fs, root = _filesystem_cache[base_uri]
    return arrow_fs, root.rstrip("/") + uri_path


def _list_entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    all_entries = (
        entry
        for batch in batches
        for path in batch["path"].to_pylist()
        for entry in _list_entries(path)
    )
    for entries in batched(all_entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(zip(*entries)), schema=_ENTRY_SCHEMA)


def _list_entries(path: str) -> Iterator[tuple]:
    """Yield a directory's immediate entries, or a single entry if `path` is a file."""
    arrow_fs, fs_path = _resolve_filesystem(path)
    if (file_info := arrow_fs.get_file_info(fs_path)).is_file:
        yield path, False, file_info.size, file_info.mtime_ns
        return
    for entry in arrow_fs.get_file_info(fs.FileSelector(fs_path)):
        if entry.type in (fs.FileType.File, fs.FileType.Directory):
            yield f"{path.rstrip('/')}/{entry.base_name}", not entry.is_file, entry.size, entry.mtime_ns
