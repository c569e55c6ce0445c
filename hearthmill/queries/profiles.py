"""Queries that profile the raw rows and the typed listings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmill.operators import cleaning, listing_profiles, raw_profiles
from hearthmill.queries.inputs import QueryInputs

# Row limits for dashboard tables and charts, respectively.
SAMPLE_LIMITS = (12_000, 2500)


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary of files, rows, duplicates, placeholders and blank texts before cleaning."""
    return raw_profiles.quality_report(QueryInputs(spark, folder).lines())


def raw_missingness_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of null values per state and raw column."""
    return raw_profiles.missingness_by_state(_read_raw_lines(spark, folder))


def raw_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, short, long and placeholder raw descriptions per state, with their typical length."""
    return raw_profiles.text_profile(_read_raw_lines(spark, folder))


def raw_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw price range and median floor area per state, including invalid values."""
    return raw_profiles.numeric_profile(_read_raw_lines(spark, folder))


def raw_duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare duplicate rows and duplicate texts per state, to distinguish feed errors from reused descriptions."""
    return raw_profiles.duplicate_profile(QueryInputs(spark, folder).lines())


def raw_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row that has an exact duplicate, with the size and first row of its duplicate group."""
    return raw_profiles.duplicate_rows(_read_raw_lines(spark, folder))


def placeholder_listings(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Return raw rows with a placeholder description, so that a real one can be requested."""
    return raw_profiles.placeholder_lines(_read_raw_lines(spark, folder), state)


def top_types_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each state's unnormalized property types by frequency and flag the top five."""
    return raw_profiles.types_by_state(_read_raw_lines(spark, folder))


def price_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return price box plot statistics per state: quartiles, whiskers and outlier count."""
    return listing_profiles.price_boxes(QueryInputs(spark, folder).table("listings"))


def state_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count listings per state and folder, with the state's abbreviation, code and location."""
    inputs = QueryInputs(spark, folder)
    return listing_profiles.coverage(
        inputs.table("listings"), inputs.table("state_info")
    )


def listing_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Return null rates and the share of listings with enough text or fields to impute, overall and per state."""
    return listing_profiles.readiness(
        cleaning.flag_duplicate_texts(QueryInputs(spark, folder).tidy())
    )


def approx_state_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate price quantiles and distinct description counts, overall and per state."""
    return listing_profiles.approximate_profile(
        QueryInputs(spark, folder).spread("listings")
    )


def stratified_listing_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return two deterministic fixed-size samples, stratified proportionally by state."""
    listings = QueryInputs(spark, folder).table("listings").select("record_id", "state")
    samples = {
        limit: listing_profiles.stratified_sample(listings, limit)
        for limit in SAMPLE_LIMITS
    }
    labeled_samples = [
        sample.select(F.lit(limit).alias("sample_limit"), "*")
        for limit, sample in samples.items()
    ]
    return reduce(DataFrame.union, labeled_samples)


def example_listing_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of three example listings that have a description."""
    return listing_profiles.example_listings(
        QueryInputs(spark, folder).table("listings")
    )


def _read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw rows with a state column, for queries too cheap to justify repartitioning."""
    inputs = QueryInputs(spark, folder)
    return inputs.with_state(inputs.table("raw_listings"))
