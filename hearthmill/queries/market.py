"""Queries on the terms and amenities used in high-value listings."""

from pyspark.sql import DataFrame, SparkSession

from hearthmill.operators.term_lift import SEGMENT_COLUMNS, MarketSegments
from hearthmill.queries.inputs import QueryInputs


def high_value_term_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 terms with the highest lift in the top price decile relative to all other listings."""
    return (
        MarketSegments(QueryInputs(spark, folder).features(), segmented=False)
        .term_lift()
        .drop(*SEGMENT_COLUMNS)
    )


def high_value_examples(spark: SparkSession, folder: str, limit: int = 25) -> DataFrame:
    """Return the first top-price-decile listings by record_id, with their text as context for term lift."""
    inputs = QueryInputs(spark, folder)
    high_value_ids = MarketSegments(inputs.features(), segmented=False).high_value_ids(
        "term_threshold"
    )
    example_ids = high_value_ids.select("record_id").orderBy("record_id").limit(limit)
    return (
        inputs.table("listings")
        .join(example_ids, "record_id")
        .select("record_id", "state", "type", "list_price", "text")
    )


def segment_term_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Return term lift for the top price decile by state, by property type and by both."""
    return MarketSegments(QueryInputs(spark, folder).features()).term_lift()


def segment_amenity_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each amenity's prevalence among all listings and among high-value listings, per segment."""
    return MarketSegments(QueryInputs(spark, folder).features()).amenity_prevalence()


def segment_copy_brief(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each segment's high-value listings: price threshold, terms, amenities and examples."""
    return MarketSegments(QueryInputs(spark, folder).features()).copy_brief()
