"""Queries that backfill a streaming job from a stored table and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from hearthmill.distributed.scratch import new_scratch_path
from hearthmill.plans import pricing
from hearthmill.plans.outputs import OutputFolder
from hearthmill.queries.inputs import QueryInputs
from hearthmill.sources import filesystem
from hearthmill.streaming import files, intake, lines
from hearthmill.streaming.feeds import backfill, split_in_scan_order, read_feed


def stream_clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and deduplicate incoming listings, regardless of how often or how late duplicates arrive."""
    inputs = QueryInputs(spark, folder)
    stream = backfill(inputs, "raw_listings")
    labels = inputs.table("dataset_labels")
    return lines.clean_listings(
        stream, labels, new_scratch_path(spark, "clean-stream")
    ).catch_up()


def stream_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with blank text, placeholders or missing core values, per state and collection date."""
    inputs = QueryInputs(spark, folder)
    stream = backfill(inputs, "raw_listings")
    labels = inputs.table("dataset_labels")
    return lines.daily_quality(
        stream, labels, new_scratch_path(spark, "quality-stream")
    ).catch_up()


def stream_repeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return descriptions that are duplicated within a state, such as home builder boilerplate."""
    inputs = QueryInputs(spark, folder)
    stream = backfill(inputs, "raw_listings")
    labels = inputs.table("dataset_labels")
    return lines.repeated_texts(
        stream, labels, new_scratch_path(spark, "repeats-stream")
    ).catch_up()


def stream_fill_stated_values(spark: SparkSession, folder: str) -> DataFrame:
    """Fill nulls in incoming rows with values extracted from their descriptions, without requiring a model."""
    inputs = QueryInputs(spark, folder)
    stream = backfill(inputs, "raw_listings")
    labels = inputs.table("dataset_labels")
    return lines.fill_stated_values(
        stream, labels, inputs.amenity_rules(), new_scratch_path(spark, "fill-stream")
    ).catch_up()


def stream_price_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the price of each incoming row from its description, using a saved text model."""
    inputs = QueryInputs(spark, folder)
    output = OutputFolder.temporary(spark)
    model = pricing.stored_text_model(inputs.tidy(), output)
    return lines.score_prices(
        backfill(inputs, "raw_listings"), model, output.root
    ).catch_up()


def stream_upsert_refetched_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw records of each CSV file's latest version, even if versions arrive out of order."""
    inputs = QueryInputs(spark, folder)
    stream = backfill(inputs, "download_files")
    labels = inputs.table("dataset_labels")
    return files.current_records(
        stream, labels, new_scratch_path(spark, "files-stream")
    ).catch_up()


def stream_intake_with_late_lines(
    spark: SparkSession, folder: str, batches: int = 4
) -> DataFrame:
    """Return deduplicated raw rows with their first-seen batch and status: accepted, late or undated."""
    inputs = QueryInputs(spark, folder)
    feed_path = new_scratch_path(spark, "deliveries")
    filesystem.make_owned_folder(spark, feed_path)
    stream = read_feed(spark, feed_path, "raw_listings", files_per_batch=None)
    labels = inputs.table("dataset_labels")
    job = intake.build_intake_job(
        stream, labels, new_scratch_path(spark, "intake"), max_folders=3
    )
    for batch_df in split_in_scan_order(inputs.table("raw_listings"), batches):
        batch_df.write.parquet(feed_path, mode="append")
        job.catch_up()
    return job.table()
