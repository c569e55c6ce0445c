"""Load a directory tree of downloads as a DataFrame of files, regardless of file names and sizes.

Files are listed and read on executors. A large file is divided into splits, one row each, identified by the `piece`
column. Each split is decoded like a small file.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmill.distributed.scratch import materialize
from hearthmill.sources import downloads
from hearthmill.sources.downloads import PREVIEW_ROWS
from hearthmill.sources.pieces import BLOCK_BYTES, repartition_by_size, plan_file_splits
from hearthmill.sources.storage import list_files
from hearthmill.sources.tables import require_path


class LoadedFolder(NamedTuple):
    inventory: DataFrame
    cells: DataFrame


def read_csv_exports(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the splits of every CSV file, as input for `downloads.parse_csv_files`."""
    return repartition_by_size(
        plan_file_splits(
            downloads.filter_csv_files(_list_download_files(spark, folder)), block_bytes
        )
    )


def inspect_folder(
    spark: SparkSession,
    folder: str,
    preview_rows: int = PREVIEW_ROWS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the `downloads.describe_files` summary of every file in a folder."""
    splits = plan_file_splits(_list_download_files(spark, folder), block_bytes)
    return downloads.merge_split_summaries(
        _describe_splits(splits, preview_rows), preview_rows
    )


def load_folder(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> LoadedFolder:
    """Return a summary of every file in a folder, and the `downloads.split_into_cells` output for the readable ones.

    A first pass determines, for each split, whether its file is valid, the file's columns, and the split's row offset.
    """
    splits = plan_file_splits(_list_download_files(spark, folder), block_bytes)
    split_summaries = _describe_splits(splits, PREVIEW_ROWS)
    inventory = materialize(
        downloads.merge_split_summaries(split_summaries, PREVIEW_ROWS), "inventory"
    )

    row_offset = F.sum("row_count").over(
        Window.partitionBy("file_id").orderBy("piece")
    ) - F.col("row_count")
    splits_with_offsets = splits.join(
        split_summaries.select("file_id", "piece", row_offset.alias("rows_before")),
        ["file_id", "piece"],
    )
    readable_splits = splits_with_offsets.join(
        inventory.filter("status = 'ok'").select("file_id", "column_names"), "file_id"
    )
    return LoadedFolder(
        inventory,
        downloads.split_into_cells(
            repartition_by_size(materialize(readable_splits, "readable-pieces"))
        ),
    )


def fingerprint_csv_exports(spark: SparkSession, folder: str) -> str:
    """Return a hash that changes whenever a CSV file is added, replaced or removed. Only file metadata is read."""
    csv_files = downloads.filter_csv_files(_list_download_files(spark, folder))
    return str(
        csv_files.agg(F.bit_xor(F.xxhash64("path", "size_bytes", "modified"))).first()[
            0
        ]
    )


def _list_download_files(spark: SparkSession, folder: str) -> DataFrame:
    require_path(spark, folder)
    path_without_scheme = F.regexp_replace("path", "^[^/]*/+", "")
    files = list_files(spark, folder).withColumns(
        {
            "file_id": F.xxhash64(path_without_scheme),
            "source_dataset": F.element_at(F.split("path", "/"), -2),
            "source_file": F.element_at(F.split("path", "/"), -1),
        }
    )
    return files.withColumn("file_format", downloads.infer_file_format("source_file"))


def _describe_splits(splits: DataFrame, preview_rows: int) -> DataFrame:
    return materialize(
        downloads.describe_files(repartition_by_size(splits), preview_rows),
        "piece-shapes",
    )
