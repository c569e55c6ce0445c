"""Parquet file stream sources and exact streaming deduplication."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmill.distributed.scratch import new_scratch_path
from hearthmill.sources import filesystem
from hearthmill.sources.catalog import SCHEMAS, Catalog


def read_feed(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = 1000,
) -> DataFrame:
    """Stream the Parquet files that arrive in `source_dir`, using the declared schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_dir)


def backfill(catalog: Catalog, table_name: str, num_batches: int = 3) -> DataFrame:
    """Replay a table as a stream of micro-batches. It is copied only if it has fewer than `num_batches` files."""
    spark = catalog.spark
    df = catalog.table(table_name)
    source_dir = catalog.path(table_name)
    num_files = filesystem.file_count(df)
    if num_files < num_batches:
        size_mb = math.ceil(filesystem.size_in_bytes(spark, source_dir) / 2**20)
        tasks_per_batch = max(1, min(size_mb, spark.sparkContext.defaultParallelism))
        source_dir = new_scratch_path(spark, table_name)
        num_files = num_batches * tasks_per_batch
        df.repartition(num_files).write.parquet(source_dir)
    return read_feed(spark, source_dir, table_name, math.ceil(num_files / num_batches))


def split_in_scan_order(df: DataFrame, num_parts: int) -> list[DataFrame]:
    """Split a plain Parquet scan into `num_parts` contiguous, equal-sized parts, or fewer if it has too few rows."""
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    # These unpartitioned windows only process one row per file.
    file_counts = (
        df.groupBy(file_path.alias("path"))
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (ORDER BY path) - count AS before",
            "sum(count) OVER () AS total",
        )
    )
    offsets = file_counts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(num_parts - 1)))
    )
    offsets = offsets.withColumn(
        "row", F.expr(f"total * part div {num_parts:d} - before")
    )
    boundaries = sorted(
        offsets.filter("row BETWEEN 0 AND count - 1")
        .select("path", "row")
        .distinct()
        .collect()
    )

    # The path-only predicates enable file pruning.
    lower_bounds = [
        (file_path >= path) & ((file_path > path) | (row_index >= offset))
        for path, offset in boundaries
    ]
    upper_bounds = [
        (file_path <= path) & ((file_path < path) | (row_index < offset))
        for path, offset in boundaries[1:]
    ]
    return [
        df.filter(lower & upper)
        for lower, upper in zip(lower_bounds, [*upper_bounds, F.lit(True)])
    ]


def pre_deduplicate(stream: DataFrame, key: str) -> DataFrame:
    """Drop duplicate keys within each Arrow batch. Rows with the same key must be exact duplicates.

    Streaming deduplication has no map-side combine, so without this step all duplicates of a hot key would be
    shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, however late duplicates arrive. There is no watermark, so state is unbounded."""
    return pre_deduplicate(stream, key).dropDuplicates([key])
