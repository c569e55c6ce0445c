"""Queries on individual descriptions: text features, value extraction and model input text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmill.functions.amenities import extract_amenities
from hearthmill.operators import cleaning, extraction, model_corpus, text_features
from hearthmill.plans import ingestion
from hearthmill.plans.outputs import OutputFolder
from hearthmill.queries.inputs import QueryInputs
from hearthmill.schema import TEXT_COUNTERS, TEXT_FEATURE_COLUMNS, TEXT_FLAGS


def normalize_listing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return normalized and lowercased descriptions, flagging blanks, placeholders and within-state duplicates."""
    flagged_df = cleaning.flag_duplicate_texts(QueryInputs(spark, folder).tidy())
    return flagged_df.select(
        "record_id", "text", "text_clean", "text_length", *TEXT_FLAGS
    )


def amenity_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per listing and amenity or selling point mentioned in its description."""
    inputs = QueryInputs(spark, folder)
    amenities = extract_amenities("text_clean", inputs.amenity_rules())
    return inputs.tidy().select("record_id", F.explode(amenities).alias("amenity"))


def text_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words, sentences, digits, amenities and distinct words in each description."""
    inputs = QueryInputs(spark, folder)
    counts_df = text_features.with_text_counts(
        inputs.spread("listings"), inputs.amenity_rules()
    )
    return counts_df.select("record_id", *TEXT_COUNTERS)


def listing_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each description's quality score (0-100), label and whether it qualifies for text analysis."""
    features = QueryInputs(spark, folder).features()
    return features.select(
        "record_id", "quality_score", "quality_label", "is_quality_filtered_text"
    )


def description_quality_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing count, mean score and mean price per state and quality label."""
    return text_features.quality_by_state(QueryInputs(spark, folder).features())


def build_text_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table used by all models and return each listing's text features."""
    inputs = QueryInputs(spark, folder)
    output = OutputFolder.temporary(spark)
    features = ingestion.build_features(
        inputs.spread("listings"), inputs.amenity_rules(), output
    )
    return features.select(
        "record_id", "state", "text_length", *TEXT_FLAGS, *TEXT_FEATURE_COLUMNS
    )


def text_feature_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing count, share, mean score and mean length for each quality label, amenity and state."""
    inputs = QueryInputs(spark, folder)
    rules = inputs.amenity_rules()
    return text_features.feature_report(
        text_features.with_quality(inputs.spread("listings"), rules), rules
    )


def extract_beds_baths(spark: SparkSession, folder: str) -> DataFrame:
    """Extract bedroom and bathroom counts from descriptions."""
    return extraction.extract_stated_values(
        QueryInputs(spark, folder).spread("listings"), ["beds", "baths"]
    )


def extract_sqft(spark: SparkSession, folder: str) -> DataFrame:
    """Extract floor areas from descriptions, parsed both without and with thousands separators."""
    return extraction.extract_stated_areas(
        QueryInputs(spark, folder).spread("listings")
    )


def extract_garage_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Extract garage sizes and story counts, written as words or digits, from descriptions."""
    return extraction.extract_stated_values(
        QueryInputs(spark, folder).spread("listings"), ["garage", "stories"]
    )


def extract_year_built(spark: SparkSession, folder: str) -> DataFrame:
    """Extract construction years from descriptions, excluding renovation years."""
    return extraction.extract_stated_values(
        QueryInputs(spark, folder).spread("listings"), ["year_built"]
    )


def extraction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare extracted and listed values per attribute, and count the nulls that extraction could fill."""
    return extraction.extraction_accuracy(QueryInputs(spark, folder).spread("listings"))


def evidence_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text spans in each description that indicate bedrooms, bathrooms, area or age."""
    return extraction.evidence_spans(QueryInputs(spark, folder).spread("listings"))


def strip_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Strip redaction markers and legal notices from each description and count the characters removed."""
    return model_corpus.with_model_text(QueryInputs(spark, folder).tidy()).selectExpr(
        "record_id",
        "model_text",
        "length(text_clean) - length(model_text) AS removed_chars",
    )


def model_text_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model input text per listing and attribute: the stripped description plus hint tokens."""
    inputs = QueryInputs(spark, folder)
    return model_corpus.corpus_by_target(inputs.tidy(), inputs.hint_rules())
