"""Profile the downloaded files by state. Every function takes metadata for readable files, with a state column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmill.distributed.lookups import collect_bounded
from hearthmill.functions.literals import complex_literal

MAX_MATRIX_COLUMNS = 100_000


def inventory_by_state(files: DataFrame) -> DataFrame:
    state_totals = files.groupBy("state").agg(
        F.count_distinct("source_dataset").alias("dataset_count"),
        F.count("*").alias("file_count"),
        F.sum("row_count").alias("row_count"),
        F.min(F.struct("source_dataset", "source_file"))["source_file"].alias(
            "first_file"
        ),
    )
    column_counts = (
        _count_files_per_column(files)
        .groupBy("state")
        .agg(F.count("*").alias("column_count"))
    )
    return state_totals.join(column_counts, "state").select(
        "state",
        "dataset_count",
        "file_count",
        "row_count",
        "column_count",
        "first_file",
    )


def column_presence(files: DataFrame) -> DataFrame:
    """Count, for every state and every column name found in any file, the state's files that have the column."""
    files_per_column = _count_files_per_column(files)
    column_names = collect_bounded(
        files_per_column.select("column_name").distinct(),
        MAX_MATRIX_COLUMNS,
        "distinct column names",
    )
    exploded_names = F.explode(
        complex_literal([name for (name,) in column_names], "array<string>")
    ).alias("column_name")
    files_per_state = files.groupBy("state").agg(F.count("*").alias("file_count"))
    return (
        files_per_state.select("state", exploded_names, "file_count")
        .join(files_per_column, ["state", "column_name"], "left")
        .fillna(0, ["files_with_column"])
        .withColumn("is_present", F.col("files_with_column") > 0)
    )


def _count_files_per_column(files: DataFrame) -> DataFrame:
    file_columns = files.select("state", F.explode("column_names").alias("column_name"))
    return file_columns.groupBy("state", "column_name").agg(
        F.count("*").alias("files_with_column")
    )
