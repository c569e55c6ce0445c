"""Tests that the usability check accepts long descriptions without evaluating their quality score."""

from pyspark.sql import functions as F

from hearthmill.functions import quality


def test_is_usable_matches_score_threshold_and_short_circuits_for_long_descriptions(
    spark,
):
    counters = dict.fromkeys(
        ["sentence_count", "amenity_hit_count", "unique_word_count", "digit_count"],
        F.lit(0),
    )
    flags = dict.fromkeys(["is_blank_text", "is_placeholder_text"], F.lit(False))
    worst_case_df = spark.range(300).toDF("word_count").withColumns(counters | flags)
    duplicate_text_df = worst_case_df.withColumn(
        "has_duplicate_text_within_state", F.lit(True)
    )
    scored_df = duplicate_text_df.withColumn("quality_score", quality.quality_score())
    long_text_df = worst_case_df.filter(
        F.col("word_count") >= quality.ALWAYS_USABLE_WORD_COUNT
    )
    unscored_df = long_text_df.withColumn(
        "quality_score", F.raise_error("was scored").cast("int")
    )

    assert scored_df.filter(
        quality.is_usable() != (F.col("quality_score") >= quality.USABLE_FROM)
    ).isEmpty()
    assert (
        unscored_df.filter(quality.is_usable()).count()
        == 300 - quality.ALWAYS_USABLE_WORD_COUNT
    )
