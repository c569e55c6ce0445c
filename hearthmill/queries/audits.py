"""Queries that audit imputation, using the archive's logged predictions or the imputer's output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthmill.operators import (
    blending,
    guess_log,
    recovery_examples,
    recovery_reports,
)
from hearthmill.plans import recovery, review
from hearthmill.plans.outputs import OutputFolder
from hearthmill.queries.inputs import QueryInputs
from hearthmill.schema import PROVENANCE_TYPES


def clamp_logged_guesses(spark: SparkSession, folder: str) -> DataFrame:
    """Clamp each valid pair of logged predictions to plausible values and compute their difference."""
    predictions = guess_log.filter_valid_predictions(
        QueryInputs(spark, folder).table("attribute_guesses")
    )
    return blending.with_predictions(predictions).drop("structured_guess", "text_guess")


def calibrate_blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the structured prediction weight that minimizes validation error, per mode and attribute."""
    blend_weights = QueryInputs(spark, folder).logged_recovery().blend_table()
    return blend_weights.select(
        "mode", "target", "case_count", "structured_weight", "validation_mae"
    )


def apply_hybrid_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Return final values per archived listing, mode and attribute, with imputation source and confidence."""
    imputations = QueryInputs(spark, folder).logged_recovery().fills()
    return imputations.select(
        "record_id", "mode", "target", "final_value", *PROVENANCE_TYPES
    )


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate imputation on held-out known values, per mode and attribute."""
    return QueryInputs(spark, folder).logged_recovery().holdout_metrics()


def holdout_rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout metrics in long format, with 95% confidence intervals for rates and attribute ranks."""
    return recovery_reports.rate_intervals(holdout_metrics(spark, folder))


def mode_metric_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drop in imputation quality per attribute when price is excluded from the features."""
    return recovery_reports.mode_comparison(holdout_metrics(spark, folder))


def imputation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back the report of missing counts and imputed counts by source, per mode and attribute."""
    logged_recovery = QueryInputs(spark, folder).logged_recovery()
    output = OutputFolder.temporary(spark)
    recovery.write_fill_report(
        logged_recovery.fills(),
        logged_recovery.blends,
        logged_recovery.listings.count(),
        output,
    )
    return recovery.read_fill_report(output).drop("structured_weight", "validation_mae")


def fill_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each attribute's missing values extracted from text, imputed by model or left null."""
    imputations = QueryInputs(spark, folder).logged_recovery().fills()
    return recovery_reports.fill_source_mix(recovery_reports.fill_summary(imputations))


def target_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts, blend weight and holdout metrics per attribute, flagging each mode's best and worst."""
    logged_recovery = QueryInputs(spark, folder).logged_recovery()
    summary = recovery_reports.fill_summary(logged_recovery.fills())
    return recovery_reports.scorecard(
        logged_recovery.holdout_metrics(), summary, logged_recovery.blend_table()
    )


def mode_fill_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Count the final values per attribute that differ between the modes with and without price."""
    return recovery_reports.mode_fill_difference(
        QueryInputs(spark, folder).logged_recovery().fills()
    )


def missingness_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null rate of the four core pricing fields before and after imputation."""
    return recovery_reports.missingness_before_after(
        QueryInputs(spark, folder).logged_recovery().fills()
    )


def confident_fills(
    spark: SparkSession,
    folder: str,
    min_confidence: float = 0.8,
    mode: str | None = None,
    target: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Return high-confidence imputations with their provenance and description, for manual review."""
    inputs = QueryInputs(spark, folder)
    imputations = inputs.logged_recovery().fills()
    listings = inputs.table("archived_listings")
    return recovery_examples.confident_fills(
        imputations, listings, min_confidence, mode, target, source
    )


def imputed_record_explorer(
    spark: SparkSession,
    folder: str,
    mode: str | None = None,
    state: str | None = None,
    quality_only: bool = True,
    imputed_only: bool = True,
    columns: Sequence[str] = recovery_examples.EXPLORER_COLUMNS,
) -> DataFrame:
    """Return full listings after imputation, by default those with good text and at least one imputed value."""
    inputs = QueryInputs(spark, folder)
    imputations = inputs.logged_recovery().fills()
    listings = inputs.features("archived_listings")
    imputed_listings = recovery_examples.repaired_listings(imputations, listings)
    return recovery_examples.explore_listings(
        imputed_listings, mode, state, quality_only, imputed_only, columns
    )


def text_influence_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return 20 imputations per mode and attribute where a plausible text prediction differs from the structured one."""
    inputs = QueryInputs(spark, folder)
    imputations = inputs.logged_recovery().fills()
    listings = inputs.table("archived_listings")
    return recovery_examples.text_influence_examples(imputations, listings)


def rank_known_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 holdout values per mode and core attribute that an equal-weight blend predicts best."""
    logged_recovery = QueryInputs(spark, folder).logged_recovery()
    return recovery_examples.known_value_examples(
        logged_recovery.cases("holdout"), logged_recovery.listings
    )


def audit_imputed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the imputer and audit each imputed value: confidence, difference between modes and text influence."""
    inputs = QueryInputs(spark, folder)
    output = OutputFolder.temporary(spark)
    recovery.impute_listings(inputs.stored_features(), inputs.hint_rules(), output)
    return review.StoredImputation(output).audit()
