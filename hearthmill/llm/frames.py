"""DataFrame and Column helpers shared by the corpus operators. None of them runs Python on executors."""

import string
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmill.distributed.lookups import MAX_BROADCAST_ROWS
from hearthmill.distributed.scratch import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session with writes in progress: the number of active writers and the original value of the cleanup setting.
_active_writers: dict[SparkSession, tuple[int, str]] = {}
_active_writers_lock = threading.Lock()


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and have Spark clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, label)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. The setting is session-wide, so the last thread to exit restores it."""
    with _active_writers_lock:
        writer_count, original_value = _active_writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        _active_writers[spark] = writer_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _active_writers_lock:
            writer_count, original_value = _active_writers.pop(spark)
            if writer_count > 1:
                _active_writers[spark] = writer_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the right side of a join if it is small. Expects a materialized table of narrow rows.

    A large table is shuffled instead. Since it is a plain scan, adaptive query execution can then split
    partitions that are skewed by a hot key on the left side.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def pack_columns(
    rows: DataFrame, keep: Sequence[str] = ("*",), /, **working_columns: Column
) -> DataFrame:
    """Pack the `keep` columns into a `row` struct so that their names cannot collide with the working columns."""
    return rows.select(
        F.struct(*keep).alias("row"),
        *[column.alias(name) for name, column in working_columns.items()],
    )


def unpack_columns(rows: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Restore the columns packed by `pack_columns` and append `new_columns`, replacing any with the same name."""
    retained_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in retained_names],
        *[column.alias(name) for name, column in new_columns.items()],
    )


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct `result` as a column."""
    packed_df = pack_columns(rows, result=result)
    return unpack_columns(
        packed_df,
        {
            name: F.col("result")[name]
            for name in packed_df.schema["result"].dataType.names
        },
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    An expression referenced directly inside a lambda would be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def null_to_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def sanitize_utf8(text: str) -> Column:
    """Make a text column safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
