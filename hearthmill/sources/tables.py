"""Read and write pipeline stage tables as Parquet, with a CSV copy for tools that lack Parquet support."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmill.errors import InputError
from hearthmill.schema import COLUMN_TYPES
from hearthmill.sources import filesystem, text_tables
from hearthmill.sources.buckets import (
    read_bucket_count,
    supports_bucketing,
    read_bucketed_table,
    write_bucketed_table,
)
from hearthmill.sources.pieces import BLOCK_BYTES

# Use RFC 4180 quoting and disable trimming so that text round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches file names that do not start with 'part-', '_' or '.'.
_NON_SPARK_FILES_GLOB = "{[^p_.],p[^a],pa[^r],par[^t],part[^-]}*"

# Below the minimum size, one task is enough. At _SPLIT_BYTES per core or more, Spark splits the scan itself.
_MIN_BYTES_TO_REPARTITION = 128 << 10
_SPLIT_BYTES = 128 << 20


def require_path(spark: SparkSession, path: str) -> str:
    """Check that the path exists and return it as a pattern for Spark's readers."""
    if not filesystem.exists(spark, path):
        raise InputError(f"Input not found: {path}")
    return filesystem.as_pattern(path)


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str
) -> DataFrame:
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise InputError(
            f"{source_name} lacks the columns {', '.join(missing_columns)}."
        )
    return df


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` has a _SUCCESS marker."""
    return filesystem.exists(spark, f"{path}/_SUCCESS")


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table that has too few files to use every core. Tiny and large tables are left unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = filesystem.size_in_bytes(df.sparkSession, path)
    if (
        not _MIN_BYTES_TO_REPARTITION <= size_bytes < parallelism * _SPLIT_BYTES
        or filesystem.file_count(df) >= parallelism
    ):
        return df
    # Downstream joins on record_id can reuse this partitioning.
    return (
        df.repartition(parallelism, "record_id")
        if "record_id" in df.columns
        else df.repartition(parallelism)
    )


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise InputError if overwriting `path` would delete anything other than a previously written table."""
    non_spark_files = filesystem.matching_paths(
        spark, filesystem.as_pattern(path) + "/" + _NON_SPARK_FILES_GLOB
    )
    if non_spark_files or filesystem.is_file(spark, path):
        raise InputError(
            f"{path} is in the way: it is not a table from an earlier run."
        )


def write_parquet(
    df: DataFrame, path: str, num_buckets: int | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path`, optionally bucketed by record_id, and return the written table."""
    _require_replaceable(df.sparkSession, path)
    if num_buckets and supports_bucketing(path):
        return write_bucketed_table(df, path, num_buckets)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.as_pattern(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV table at `path`. Nested columns are serialized as JSON strings."""
    flat_df = df.withColumns(
        {
            name: F.to_json(_quote_identifier(name))
            for name, dtype in df.dtypes
            if _is_nested(dtype)
        }
    )
    _require_replaceable(df.sparkSession, path)
    flat_df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def write_parquet_and_csv(
    df: DataFrame,
    base_path: str,
    order_by: Sequence[str] = (),
    num_buckets: int | None = None,
    derived_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Write <base_path>.parquet and <base_path>.csv, evaluating `df` once, and return the Parquet table.

    `derived_columns` maps column names to expressions over the other columns. These columns are dropped before
    sorting and recomputed afterwards.
    """
    derived_exprs = dict(derived_columns or {})

    def sort_rows(table: DataFrame) -> DataFrame:
        if not order_by:
            return table
        return (
            table.drop(*derived_exprs)
            .orderBy(*order_by)
            .withColumns(derived_exprs)
            .select(*map(_quote_identifier, table.columns))
        )

    parquet_df = write_parquet(sort_rows(df), f"{base_path}.parquet", num_buckets)
    # A scan does not preserve part file order, so sort again for the CSV copy.
    write_csv(sort_rows(parquet_df), f"{base_path}.csv")
    return parquet_df


def read_table(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = (),
    types: Mapping[str, str] = COLUMN_TYPES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read a table, inferring the format from its extension (CSV by default), and cast known columns to `types`.

    Files larger than `block_bytes` are split across tasks and produce the same rows or error as an unsplit read.
    """
    pattern = require_path(spark, path)
    extension = path.rstrip("/").rpartition(".")[2].lower()
    if extension == "parquet":
        df = spark.read.parquet(pattern)
        if supports_bucketing(path) and (num_buckets := read_bucket_count(spark, path)):
            df = read_bucketed_table(spark, path, df.schema, num_buckets)
    elif extension == "jsonl":
        df = spark.read.json(pattern, mode="FAILFAST")
    elif extension == "json":
        df = text_tables.read_json_arrays(spark, path, block_bytes)
    else:
        df = text_tables.read_delimited(
            spark, path, "tsv" if extension == "tsv" else "csv", block_bytes
        )
    return require_columns(df, required, path).withColumns(
        {
            name: _cast_column(name, types[name])
            for name, dtype in df.dtypes
            if types.get(name, dtype) != dtype
        }
    )


def read_listings(spark: SparkSession, path: str, required: Iterable[str]) -> DataFrame:
    """Read a listings table as job input, restoring the empty text values that CSV converts to null."""
    df = read_table(spark, path, required)
    filled_df = (
        df.fillna("", ["text", "text_clean"]) if "text_clean" in df.columns else df
    )
    return repartition_if_small(filled_df, path)


def read_optional_table(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read the columns in `types`, or return an empty DataFrame with that schema if the table does not exist."""
    if filesystem.exists(spark, path):
        return read_table(spark, path, required=types, types=types).select(*types)
    return spark.range(0).select(
        *[F.lit(None).cast(dtype).alias(name) for name, dtype in types.items()]
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _is_nested(sql_type: str) -> bool:
    return sql_type.startswith(("array", "map", "struct"))


def _cast_column(name: str, sql_type: str) -> Column:
    return (
        F.from_json(name, sql_type)
        if _is_nested(sql_type)
        else F.col(name).cast(sql_type)
    )
