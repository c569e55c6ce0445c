"""Build the feature table: every listing with its amenities, text count features and quality score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.distributed.scratch import materialize
from hearthmill.functions import quality
from hearthmill.functions.amenities import AmenityRule, extract_amenities
from hearthmill.operators.cleaning import (
    DUPLICATE_TEXT_COLUMN,
    flag_duplicate_texts,
    with_normalized_text,
)
from hearthmill.schema import AMENITY_FLAGS


def with_text_counts(listings: DataFrame, rules: Sequence[AmenityRule]) -> DataFrame:
    """Add the normalized text columns, the amenities array and the five count features."""
    return _with_amenities_and_counts(with_normalized_text(listings), rules)


def _with_amenities_and_counts(
    normalized: DataFrame, rules: Sequence[AmenityRule]
) -> DataFrame:
    return normalized.withColumn(
        "amenities", extract_amenities("text_clean", rules)
    ).withColumns(quality.text_counters())


def with_quality(listings: DataFrame, rules: Sequence[AmenityRule]) -> DataFrame:
    """Add the count features and the quality columns.

    An existing duplicate-text flag is preserved, because cleaning computed it before
    deduplication. If the column is absent, it is computed from the input listings.
    """
    normalized = with_normalized_text(listings)
    flagged = (
        normalized
        if DUPLICATE_TEXT_COLUMN in listings.columns
        else flag_duplicate_texts(normalized)
    )
    return (
        _with_amenities_and_counts(flagged, rules)
        .withColumn("quality_score", quality.quality_score())
        .withColumns(
            {
                "quality_label": quality.quality_label(),
                "is_quality_filtered_text": quality.is_usable(),
            }
        )
    )


def with_text_features(listings: DataFrame, rules: Sequence[AmenityRule]) -> DataFrame:
    """Add all text features used by the models: counts, quality columns and one flag per amenity."""
    amenity_flags = {
        flag: F.expr(f"array_contains(amenities, '{flag}')") for flag in AMENITY_FLAGS
    }
    return with_quality(listings, rules).withColumns(amenity_flags)


def materialize_quality_texts(features: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize the listings that pass the text quality filter, for reuse across multiple passes."""
    return materialize(
        features.filter("is_quality_filtered_text").select(
            "record_id", "text_clean", *extra_columns
        ),
        "corpus",
    )


def feature_report(features: DataFrame, rules: Sequence[AmenityRule]) -> DataFrame:
    """Report listing count, share, mean quality score and mean word count, overall and by label, amenity and state."""
    items_by_section = F.expr("""
        map(
            'total', if(is_quality_filtered_text, array('all', 'quality_filtered'), array('all')),
            'quality_label', array(quality_label),
            'amenity', amenities,
            'state', array(state)
        )
    """)
    group_stats = materialize(
        features.select(
            "quality_score",
            "word_count",
            F.explode(items_by_section).alias("section", "items"),
        )
        .withColumn("item", F.explode("items"))
        .groupBy("section", "item")
        .agg(
            F.count("*").alias("listing_count"),
            F.avg("quality_score").alias("avg_quality_score"),
            F.avg("word_count").alias("avg_word_count"),
        ),
        "feature-report",
    )
    required_rows = [
        ("total", "all"),
        ("total", "quality_filtered"),
        *[("quality_label", label) for label in quality.QUALITY_LABELS],
        *[("amenity", amenity) for amenity in sorted({rule.amenity for rule in rules})],
    ]
    total_count = (
        group_stats.filter("section = 'total' AND item = 'all'")
        .select("listing_count")
        .scalar()
    )
    return (
        create_local_dataframe(
            features.sparkSession, required_rows, "section string, item string"
        )
        .join(group_stats, ["section", "item"], "full")
        .fillna(0, ["listing_count"])
        .withColumn("listing_share", F.col("listing_count") / total_count)
        .select(
            "section",
            "item",
            "listing_count",
            "listing_share",
            "avg_quality_score",
            "avg_word_count",
        )
    )


def quality_by_state(features: DataFrame) -> DataFrame:
    return features.groupBy("state", "quality_label").agg(
        F.count("*").alias("listing_count"),
        F.count_if("is_quality_filtered_text").alias("quality_filtered_count"),
        F.avg("quality_score").alias("avg_quality_score"),
        F.avg("list_price").alias("avg_list_price"),
    )
