"""Listing tables bucketed by record_id, so that joins on that key do not shuffle the listing descriptions.

Spark stores bucketing metadata in a catalog. Here it is stored in the table's own folder instead, and a catalog entry
exists only for a single write or read. Later applications can therefore reuse the layout, and other tools see plain
Parquet.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthmill.sources import filesystem

BUCKET_KEY = "record_id"
ROWS_PER_BUCKET = 200_000

_MIN_ROWS_PER_BUCKET = 250
_BUCKET_METADATA_FILE = "_buckets"


def choose_bucket_count(listings: DataFrame) -> int:
    """Choose enough buckets for each to fit easily in a task's memory, and for a small table to use the available cores."""
    spark = listings.sparkSession
    row_count = listings.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_BUCKET + 1
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(parallelism, math.ceil(row_count / ROWS_PER_BUCKET)), max_buckets)


def read_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return the bucket count of a stored table, or None if it is not bucketed."""
    metadata_path = f"{path}/{_BUCKET_METADATA_FILE}"
    metadata = (
        filesystem.read_text(spark, metadata_path)
        if filesystem.exists(spark, metadata_path)
        else ""
    )
    # Require the trailing newline so that a truncated file is not misread as a smaller number.
    return int(metadata) if metadata.endswith("\n") else None


def get_source_bucket_count(listings: DataFrame) -> int | None:
    """Return the bucket count of the listings' source table. Writing a table with the same count avoids a shuffle."""
    first_file = filesystem.first_file(listings)
    return first_file and read_bucket_count(
        listings.sparkSession, first_file.rpartition("/")[0]
    )


def supports_bucketing(path: str) -> bool:
    """Check that the path has no glob characters, which the catalog would interpret as a pattern."""
    return filesystem.as_pattern(path) == path


def write_bucketed_table(listings: DataFrame, path: str, num_buckets: int) -> DataFrame:
    """Write the listings with one file per bucket, overwriting `path`, and return the stored table."""
    spark = listings.sparkSession
    with _temporary_table_name(spark) as table_name:
        writer = (
            listings.repartition(num_buckets, BUCKET_KEY)
            .write.bucketBy(num_buckets, BUCKET_KEY)
            .sortBy(BUCKET_KEY)
        )
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=filesystem.qualify_path(spark, path),
        )
    filesystem.write_text(
        spark, f"{path}/{_BUCKET_METADATA_FILE}", f"{num_buckets:d}\n"
    )
    return read_bucketed_table(spark, path, listings.schema, num_buckets)


def read_bucketed_table(
    spark: SparkSession, path: str, schema: StructType, num_buckets: int
) -> DataFrame:
    location = filesystem.qualify_path(spark, path).replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(f"""
            CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {num_buckets:d} BUCKETS LOCATION '{location}'
        """)
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop it on exit. Its files and existing DataFrames stay valid."""
    table_name = f"hearthmill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
