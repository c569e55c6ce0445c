"""Streaming jobs over raw lines. Each job accepts arbitrarily late data and never double-counts a line."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmill.functions import text
from hearthmill.functions.amenities import AmenityRule, extract_amenities
from hearthmill.models.text_model import TextModel, model_outputs
from hearthmill.operators.cleaning import (
    LANDED_LINE_LAYOUT,
    with_dedup_key,
    standardize_cells,
    with_state,
    with_derived_text_columns,
)
from hearthmill.operators.extraction import stated_value, with_extracted_values
from hearthmill.schema import CELL_COLUMNS, FILE_KEY, TARGETS
from hearthmill.sources.batch_table import BatchTable, latest_rows
from hearthmill.streaming.feeds import deduplicate_stream
from hearthmill.streaming.sinks import StreamJob, build_append_job, build_update_job


def _deduplicate_and_standardize(lines: DataFrame) -> DataFrame:
    return with_derived_text_columns(
        standardize_cells(deduplicate_stream(lines, "line_id"))
    )


def clean_listings(lines: DataFrame, labels: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that appends each standardized listing once, even if its duplicates differ in ID or formatting."""
    keyed_lines = with_dedup_key(lines, LANDED_LINE_LAYOUT).select(
        "row_key", *FILE_KEY, *CELL_COLUMNS, *LANDED_LINE_LAYOUT.further
    )
    listings = with_state(
        with_derived_text_columns(deduplicate_stream(keyed_lines, "row_key")), labels
    ).select(
        "state",
        *FILE_KEY,
        *CELL_COLUMNS,
        *LANDED_LINE_LAYOUT.further,
        "text_length",
        "is_placeholder_text",
        "is_blank_text",
    )
    return build_append_job(listings, output_dir)


def fill_stated_values(
    lines: DataFrame, labels: DataFrame, rules: Sequence[AmenityRule], output_dir: str
) -> StreamJob:
    """Build a job that appends each line, filling null targets with values extracted from its description."""
    missing_count = F.expr(" + ".join(f"int({target} IS NULL)" for target in TARGETS))
    filled_lines = with_extracted_values(
        with_state(_deduplicate_and_standardize(lines), labels)
    ).withColumns(
        {
            "gaps_before": missing_count,
            **{target: F.coalesce(target, stated_value(target)) for target in TARGETS},
        }
    )
    output_df = filled_lines.select(
        "line_id",
        "state",
        *TARGETS,
        (F.col("gaps_before") - missing_count).alias("filled_count"),
        missing_count.alias("missing_count"),
        F.size(extract_amenities("text_clean", rules)).alias("amenity_hit_count"),
    )
    return build_append_job(output_df, output_dir)


def score_prices(lines: DataFrame, model: TextModel, output_dir: str) -> StreamJob:
    """Build a job that appends the price predicted from each line's description and the list-to-predicted ratio."""
    log_price = model_outputs([model], F.col("text_clean"))[0]
    predictions = _deduplicate_and_standardize(lines).select(
        "line_id", "list_price", F.expm1(log_price).alias("predicted_price")
    )
    return build_append_job(
        predictions.withColumn(
            "price_ratio", F.try_divide("list_price", "predicted_price")
        ),
        output_dir,
    )


def daily_quality(lines: DataFrame, labels: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that maintains data quality metrics per state and UTC day. Each batch writes only updated days."""
    dated_lines = with_derived_text_columns(
        standardize_cells(with_state(lines.filter("seen_at IS NOT NULL"), labels))
    ).selectExpr(
        "line_id",
        "state",
        "date_from_unix_date(int(floor(unix_seconds(seen_at) / 86400))) AS seen_day",
        *("is_blank_text", "is_placeholder_text", "sqft", "year_built", "list_price"),
    )
    keys = ["state", "seen_day"]
    daily_metrics = (
        deduplicate_stream(dated_lines, "line_id")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_blank_text").alias("blank_count"),
            F.count_if("is_placeholder_text").alias("placeholder_count"),
            F.count_if(F.isnull("sqft")).alias("missing_sqft_count"),
            F.count_if(F.isnull("year_built")).alias("missing_year_count"),
            F.avg("list_price").alias("avg_list_price"),
        )
    )
    table = BatchTable(
        lines.sparkSession,
        f"{output_dir}/table",
        daily_metrics.schema,
        partial(latest_rows, keys=keys),
    )
    return build_update_job(
        daily_metrics, output_dir, table.write, lambda: table.latest(keys).drop("batch")
    )


def repeated_texts(lines: DataFrame, labels: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that tracks descriptions occurring in at least two lines from the same state.

    The state store holds aggregates by fingerprint, but not the text itself. Each micro-batch emits its own texts
    alongside the updated aggregates, and writes the texts that are duplicated.
    """
    keys = ["state", "text_key"]
    cleaned_lines = with_state(lines, labels).withColumn(
        "text_clean", text.clean("text")
    )
    keyed_lines = cleaned_lines.withColumn("text_key", text.fingerprint("text_clean"))
    stats_struct = F.struct(
        F.count("*").alias("line_count"),
        F.min("line_id").alias("first_line_id"),
        F.min("seen_at").alias("first_seen_at"),
        F.max("seen_at").alias("last_seen_at"),
    )
    text_stats = (
        deduplicate_stream(keyed_lines.select(*keys, "line_id", "seen_at"), "line_id")
        .groupBy(*keys)
        .agg(stats_struct.alias("tally"))
    )
    updates = text_stats.unionByName(
        keyed_lines.select(*keys, "text_clean"), allowMissingColumns=True
    )

    def find_duplicate_texts(df: DataFrame) -> DataFrame:
        stats_with_text = df.groupBy(*keys).agg(
            F.max("text_clean").alias("text_clean"), F.max("tally").alias("tally")
        )
        return stats_with_text.filter(
            "tally.line_count >= 2 AND text_clean != ''"
        ).select(*keys, "text_clean", "tally.*")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(find_duplicate_texts(batch_df), batch_id)

    table = BatchTable(
        lines.sparkSession,
        f"{output_dir}/table",
        find_duplicate_texts(updates).schema,
        partial(latest_rows, keys=keys),
    )
    return build_update_job(
        updates,
        output_dir,
        apply_batch,
        lambda: table.latest(keys).drop("text_key", "batch"),
    )
