"""Queries on the downloaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmill.distributed.scratch import materialize
from hearthmill.operators import file_profiles
from hearthmill.plans import ingestion
from hearthmill.plans.outputs import OutputFolder
from hearthmill.queries.inputs import QueryInputs
from hearthmill.schema import CELL_COLUMNS, FILE_KEY
from hearthmill.sources import downloads


def inspect_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """List each downloaded file version with its size, format, status, record count and column names."""
    file_metadata = downloads.describe_files(
        QueryInputs(spark, folder).spread("download_files")
    )
    return ingestion.store_inventory(file_metadata, OutputFolder.temporary(spark)).drop(
        "preview", "reason"
    )


def download_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the first three records of each readable file as JSON."""
    file_metadata = downloads.describe_files(
        QueryInputs(spark, folder).spread("download_files")
    )
    previews = file_metadata.select(
        "file_id",
        *FILE_KEY,
        "file_format",
        F.posexplode("preview").alias("row_no", "record")
    )
    return previews.withColumn("row_no", F.col("row_no") + 1)


def unreadable_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """List unreadable file versions with the failure reason and whether each is still the latest version."""
    inputs = QueryInputs(spark, folder)
    unreadable_files = downloads.describe_files(
        inputs.spread("download_files"), preview_rows=0
    ).filter("status = 'unreadable'")
    latest_ids = downloads.get_latest_file_ids(
        inputs.table("download_files")
    ).withColumn("is_current", F.lit(True))
    return unreadable_files.join(latest_ids, "file_id", "left").selectExpr(
        "file_id",
        *FILE_KEY,
        "file_format",
        "reason",
        "is_current IS NOT NULL AS is_current"
    )


def load_downloaded_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load all readable file versions, in any format, as one row per file, record and column name."""
    files = QueryInputs(spark, folder).spread("download_files")
    output = OutputFolder.temporary(spark)
    return ingestion.store_cells(
        downloads.describe_files(files), downloads.split_into_cells(files), output
    )


def read_listing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records of the latest CSV files into one table, aligning columns by header name."""
    inputs = QueryInputs(spark, folder)
    parsed = downloads.parse_csv_files(inputs.exports())
    return inputs.with_state(parsed.records).select(
        *FILE_KEY, "row_no", "state", *CELL_COLUMNS
    )


def unify_downloaded_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and deduplicate the latest CSV files, assign record IDs and return the persisted listing table."""
    inputs = QueryInputs(spark, folder)
    return ingestion.unify_files(
        inputs.exports(), inputs.table("dataset_labels"), OutputFolder.temporary(spark)
    )


def state_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count the folders, files, records and distinct columns in each state's readable downloads."""
    return file_profiles.inventory_by_state(
        _load_readable_files(QueryInputs(spark, folder))
    )


def schema_presence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files that contain each column, per state, to detect schema drift."""
    return file_profiles.column_presence(
        _load_readable_files(QueryInputs(spark, folder))
    )


def _load_readable_files(inputs: QueryInputs) -> DataFrame:
    file_metadata = downloads.describe_files(inputs.exports(), preview_rows=0)
    return materialize(
        inputs.with_state(file_metadata.filter("status = 'ok'")), "usable-files"
    )
