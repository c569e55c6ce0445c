"""Specifications for the imputed attributes, and expressions for blending model predictions.

The expressions read the `target` column, so a single expression covers a long-format table with
one row per listing and target.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class TargetSpec(NamedTuple):
    label: str
    display_order: int
    step: float
    lowest: float
    highest: float
    tolerance: float
    error_scale: float


# Valid values are multiples of `step` from `lowest` to `highest`. An imputed value within
# `tolerance` of the actual value counts as correct. `error_scale` is the typical error magnitude.
TARGET_SPECS = {
    "beds": TargetSpec(
        "Bedrooms", 1, step=1, lowest=0, highest=20, tolerance=1, error_scale=1
    ),
    "baths": TargetSpec(
        "Bathrooms", 2, step=0.5, lowest=0, highest=20, tolerance=0.5, error_scale=1
    ),
    "sqft": TargetSpec(
        "Square Footage",
        5,
        step=1,
        lowest=150,
        highest=25000,
        tolerance=250,
        error_scale=1200,
    ),
    "garage": TargetSpec(
        "Garage", 3, step=1, lowest=0, highest=10, tolerance=1, error_scale=2
    ),
    "stories": TargetSpec(
        "Stories", 4, step=0.5, lowest=0, highest=6, tolerance=0.5, error_scale=1
    ),
    "year_built": TargetSpec(
        "Year Built", 6, step=1, lowest=1700, highest=2035, tolerance=5, error_scale=25
    ),
}

# Blend weights are searched in tenths: step k gives the structured model a weight of k / 10.
WEIGHT_STEPS = 10
EQUAL_WEIGHT_STEP = 5
MIN_CONFIDENCE = 0.12

_SQL_TYPES = {str: "string", int: "int", float: "double"}


def lookup_by_target(entries_by_target: dict[str, NamedTuple], field: str) -> Column:
    """Look up `field` in the named tuple for the row's target. Returns null if the target has no entry."""
    cases = [
        f"WHEN '{target}' THEN {_SQL_TYPES[type(entry).__annotations__[field]]}({getattr(entry, field)!r})"
        for target, entry in entries_by_target.items()
    ]
    return F.expr(f"CASE target {' '.join(cases)} END")


def get_target_spec_field(field: str) -> Column:
    return lookup_by_target(TARGET_SPECS, field)


def clamp(value: Column, target: str | None = None) -> Column:
    """Return the nearest valid value for `target` (default: the row's). Rounds half to even and preserves nulls."""
    step, lower_bound, upper_bound = (
        (
            F.lit(getattr(TARGET_SPECS[target], field))
            if target
            else get_target_spec_field(field)
        )
        for field in ("step", "lowest", "highest")
    )
    clamped = F.least(F.greatest(F.rint(value / step) * step, lower_bound), upper_bound)
    # A small negative prediction rounds to -0.0; adding zero normalizes it to 0.0.
    return F.when(value.isNotNull(), clamped + 0.0)


def blend(
    structured_prediction: Column, text_prediction: Column, weight_step: Column
) -> Column:
    """Return the clamped weighted mean of two predictions. Integer weights keep midpoints exact for rounding."""
    return clamp(
        (
            weight_step * structured_prediction
            + (WEIGHT_STEPS - weight_step) * text_prediction
        )
        / WEIGHT_STEPS
    )


def blend_confidence(model_gap: Column, validation_mae: Column) -> Column:
    """Return the confidence of a blended prediction, which decreases with model disagreement and validation error."""
    scale = F.greatest(validation_mae, get_target_spec_field("error_scale"))
    return F.greatest(
        0.88 - model_gap / (2.5 * scale) - validation_mae / (6 * scale),
        F.lit(MIN_CONFIDENCE),
    )


def is_within_tolerance(error: Column) -> Column:
    return F.abs(error) <= get_target_spec_field("tolerance")
