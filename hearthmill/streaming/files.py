"""Maintain the records from the latest version of each CSV file, allowing versions to arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmill.operators.cleaning import with_state
from hearthmill.schema import CELL_COLUMNS, FILE_KEY
from hearthmill.sources import downloads
from hearthmill.sources.batch_table import BatchTable, latest_rows
from hearthmill.sources.tables import write_parquet
from hearthmill.streaming.sinks import StreamJob, build_update_job


def current_records(files: DataFrame, labels: DataFrame, output_dir: str) -> StreamJob:
    """Build a job in which a newer file version replaces all of that file's records, even if empty or unreadable.

    Keyed state tracks each file's latest version, so a micro-batch does not need to read earlier output.
    Each batch writes the records of its new versions, followed by the versions themselves. The second write
    atomically commits the new version of a file. Superseded records are dropped during compaction.
    Unreadable versions are logged and listed under <output_dir>/unreadable.
    """
    spark = files.sparkSession
    csv_files = downloads.filter_csv_files(files)
    version_schema = csv_files.select("file_id", *FILE_KEY).schema
    versions_table = BatchTable(
        spark,
        f"{output_dir}/versions",
        version_schema,
        partial(latest_rows, keys=FILE_KEY),
    )

    def filter_current_records(df: DataFrame) -> DataFrame:
        return df.filter("reason IS NULL").join(
            versions_table.latest(FILE_KEY), ["file_id", "batch"], "left_semi"
        )

    records_table = BatchTable(
        spark,
        f"{output_dir}/records",
        downloads.split_into_records(csv_files).schema,
        filter_current_records,
    )
    latest_file_ids = downloads.get_latest_file_ids(csv_files).withColumn(
        "is_latest", F.lit(True)
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            new_versions = batch_df.filter("is_latest IS NULL").join(
                batch_df.filter("is_latest"), "file_id", "left_semi"
            )
            written_records = records_table.write(
                downloads.split_into_records(new_versions), batch_id
            )
            unreadable_files = written_records.filter("reason IS NOT NULL").select(
                "file_id", *FILE_KEY, "reason"
            )
            if not unreadable_files.isEmpty():
                downloads.log_unreadable(
                    write_parquet(
                        unreadable_files, f"{output_dir}/unreadable/batch={batch_id}"
                    )
                )
            versions_table.write(new_versions, batch_id)
        finally:
            batch_df.unpersist()

    def read_output() -> DataFrame:
        current_df = filter_current_records(records_table.read())
        return with_state(current_df, labels).select(
            *FILE_KEY, "row_no", "file_id", "state", *CELL_COLUMNS
        )

    return build_update_job(
        csv_files.unionByName(latest_file_ids, allowMissingColumns=True),
        output_dir,
        apply_batch,
        read_output,
    )
