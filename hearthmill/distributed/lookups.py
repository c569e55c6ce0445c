"""Helpers to collect, create and join small lookup tables, with size checks."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmill.errors import InputError

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
NUM_SALTS = 64
_MAX_SALTED_KEYS = 1000
_NARROW_ROW_BYTES = 256


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise InputError rather than truncate if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InputError(f"Expected at most {limit:,} rows of {description}.")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow to keep Python workers out of the query plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner- or left-join a large, possibly skewed table with a much smaller lookup table.

    If the lookup table is within the size limits, it is broadcast and `df` is not shuffled.
    Otherwise hot keys are salted across several tasks, and only the lookup rows for those keys are replicated.
    """
    if (arrow_table := _collect_if_broadcastable(lookup_df, max_rows)) is not None:
        return df.join(
            F.broadcast(df.sparkSession.createDataFrame(arrow_table, lookup_df.schema)),
            list(on),
            how,
        )
    key_hash = F.xxhash64(*[F.col(name).cast(df.schema[name].dataType) for name in on])
    hot_keys = (
        df.groupBy(key_hash)
        .count()
        .where(F.col("count") > NUM_SALTS)
        .orderBy(F.desc("count"))
        .take(_MAX_SALTED_KEYS)
    )
    num_salts = F.when(
        key_hash.isin([hot_hash for hot_hash, _ in hot_keys]), NUM_SALTS
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _collect_if_broadcastable(lookup_df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the lookup table, or return None if too large to broadcast. Wide rows are fetched only after that check."""
    sized_df = lookup_df.withColumn(
        "_size", sum(_estimate_column_bytes(*column) for column in lookup_df.dtypes)
    )
    masked_cols = [
        F.when(F.col("_size") <= _NARROW_ROW_BYTES, F.col(name)).alias(name)
        for name in lookup_df.columns
    ]
    head = sized_df.select("_size", *masked_cols).limit(max_rows + 1).toArrow()
    row_sizes = head["_size"].to_numpy()
    if len(row_sizes) > max_rows or row_sizes.sum() > MAX_BROADCAST_BYTES:
        return None
    return (
        lookup_df.toArrow()
        if (row_sizes > _NARROW_ROW_BYTES).any()
        else head.drop_columns("_size")
    )


def _estimate_column_bytes(name: str, sql_type: str) -> Column:
    is_nested = sql_type.startswith(("array", "map", "struct"))
    if is_nested or sql_type.startswith(("string", "binary")):
        return F.coalesce(
            F.octet_length(F.to_json(name) if is_nested else name), F.lit(0)
        ).cast("bigint")
    return F.lit(8)
