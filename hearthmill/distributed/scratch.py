"""Intermediate tables stored in the cluster's shared directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hearthmill.errors import InputError
from hearthmill.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# The table paths that each active scope deletes on exit, outermost scope first.
_active_scopes: ContextVar[tuple[set[str], ...]] = ContextVar("open_scopes", default=())


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise InputError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write."
    )


@cache
def _get_run_dir(spark: SparkSession, parent_dir: str) -> str:
    return filesystem.make_temporary_folder(spark, parent_dir)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's subdirectory of the shared directory."""
    return (
        f"{_get_run_dir(spark, get_shared_dir(spark))}/{label}-{uuid.uuid4().hex[:12]}"
    )


def materialize(
    df: DataFrame, label: str, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Write `df` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage. Unlike caching, it survives executor loss, allows column pruning
    in downstream reads, and gives the planner accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, label)
    for scope in _active_scopes.get():
        scope.add(path)
    df.write.options(**(options or {})).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(
        filesystem.as_pattern(path)
    )
    _table_paths[materialized_df] = path
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files behind DataFrames returned by `materialize`. Call only after their last read."""
    for df in dfs:
        filesystem.remove_temporary(df.sparkSession, _table_paths.pop(df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit, even if the block raises.

    Yields a function that excludes a table from this scope's cleanup. Enclosing scopes still delete it.
    """
    cleanup_paths: set[str] = set()

    def retain(df: DataFrame) -> DataFrame:
        cleanup_paths.discard(_table_paths[df])
        return df

    token = _active_scopes.set((*_active_scopes.get(), cleanup_paths))
    try:
        yield retain
    finally:
        _active_scopes.reset(token)
        for path in cleanup_paths:
            filesystem.remove_temporary(spark, path)
