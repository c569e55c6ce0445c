"""Tune the blend of structured and text predictions, impute missing values with it, and evaluate it.

The functions operate on *cells*: long-format data with one row per listing, mode and target. The
predictions can come from this library's models or from the prediction log of external models.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmill.distributed.lookups import collect_bounded, create_local_dataframe
from hearthmill.functions.literals import complex_literal
from hearthmill.functions.metrics import (
    mean_absolute_error,
    root_mean_squared_error,
    share,
)
from hearthmill.functions.targets import (
    EQUAL_WEIGHT_STEP,
    TARGET_SPECS,
    WEIGHT_STEPS,
    blend,
    blend_confidence,
    clamp,
    is_within_tolerance,
)
from hearthmill.operators.grids import complete_grid
from hearthmill.schema import MODES, TARGETS

CELL_COLUMNS = (
    "record_id",
    "mode",
    "target",
    "fold",
    "listed_value",
    "stated_value",
    "stated_confidence",
    "structured_guess",
    "text_guess",
)

# With fewer known values than this, a tuned weight would mostly fit noise.
MIN_KNOWN_TO_CALIBRATE = 200

STATED_SOURCE = "regex"
MODEL_SOURCE = "hybrid_model"


class Blend(NamedTuple):
    weight_step: int
    validation_mae: float
    case_count: int

    @classmethod
    def untuned(cls, target: str, case_count: int = 0) -> "Blend":
        return cls(
            EQUAL_WEIGHT_STEP, float(TARGET_SPECS[target].error_scale), case_count
        )


Blends = Mapping[tuple[str, str], Blend]


def with_predictions(cells: DataFrame) -> DataFrame:
    """Add both predictions clamped to the plausible range, and model_gap, their absolute difference."""
    clamped = cells.withColumns(
        {
            "structured_prediction": clamp(F.col("structured_guess")),
            "text_prediction": clamp(F.col("text_guess")),
        }
    )
    return clamped.withColumn(
        "model_gap", F.expr("abs(structured_prediction - text_prediction)")
    )


def tune_blend_weights(calibration_cells: DataFrame) -> Blends:
    """Grid-search the blend weight that minimizes MAE against the listed values, per mode and target.

    Ties go to the lower weight. A mode and target with no calibration rows gets equal weights.
    """
    blended = blend(
        F.col("structured_prediction"), F.col("text_prediction"), F.col("weight_step")
    )
    error = F.coalesce("stated_value", blended) - F.col("listed_value")
    trials = (
        with_predictions(calibration_cells)
        .withColumn("weight_step", F.explode(F.sequence(F.lit(0), F.lit(WEIGHT_STEPS))))
        .groupBy("mode", "target", "weight_step")
        .agg(
            mean_absolute_error(error).alias("validation_mae"),
            F.count("*").alias("case_count"),
        )
    )
    default_blends = {
        (mode, target): Blend.untuned(target) for mode in MODES for target in TARGETS
    }
    results = collect_bounded(
        trials, len(default_blends) * (WEIGHT_STEPS + 1), "blend trials"
    )
    worst_first = sorted(
        results,
        key=lambda trial: (trial.validation_mae, trial.weight_step),
        reverse=True,
    )
    return default_blends | {
        (mode, target): Blend(*fields) for mode, target, *fields in worst_first
    }


def with_blend_weights(cells: DataFrame, blends: Blends) -> DataFrame:
    """Add the `Blend` fields and structured_weight for each row's mode and target."""
    blend_lookup = complex_literal(
        {
            f"{mode}/{target}": params._asdict()
            for (mode, target), params in blends.items()
        },
        "map<string,struct<weight_step:int,validation_mae:double,case_count:bigint>>",
    )
    row_blend = blend_lookup[F.concat_ws("/", "mode", "target")]
    with_blend_fields = cells.withColumns(
        {field: row_blend[field] for field in Blend._fields}
    )
    return with_blend_fields.withColumn(
        "structured_weight", F.col("weight_step") / WEIGHT_STEPS
    )


def blend_table(spark: SparkSession, blends: Blends) -> DataFrame:
    return with_blend_weights(
        create_local_dataframe(spark, blends.keys(), "mode string, target string"),
        blends,
    )


def impute_missing_values(cells: DataFrame, blends: Blends) -> DataFrame:
    """Add final_value and its provenance, preferring the listed value, then the stated value, then the blend."""
    source = F.expr(f"""
        CASE
            WHEN listed_value IS NOT NULL THEN NULL
            WHEN stated_value IS NOT NULL THEN '{STATED_SOURCE}'
            WHEN model_gap IS NOT NULL THEN '{MODEL_SOURCE}'
        END
    """)
    is_stated = F.col("source") == STATED_SOURCE
    is_predicted = F.col("source") == MODEL_SOURCE
    structured_pred = F.col("structured_prediction")
    text_pred = F.col("text_prediction")
    confidence = blend_confidence(F.col("model_gap"), F.col("validation_mae"))
    return (
        with_blend_weights(with_predictions(cells), blends)
        .withColumn("source", source)
        .withColumns(
            {
                "final_value": F.coalesce(
                    "listed_value",
                    "stated_value",
                    blend(structured_pred, text_pred, F.col("weight_step")),
                ),
                "was_imputed": F.isnotnull("source"),
                "confidence": F.when(is_stated, F.col("stated_confidence")).when(
                    is_predicted, confidence
                ),
                "regex_candidate": F.when(is_stated, F.col("stated_value")),
                "structured_prediction": F.when(is_predicted, structured_pred),
                "text_prediction": F.when(is_predicted, text_pred),
            }
        )
    )


def recovery_metrics(holdout_cells: DataFrame, blends: Blends) -> DataFrame:
    """Compute imputation metrics against the held-out listed values, per mode and target.

    Unlike in tuning and imputation, the raw predictions are blended and only the result is clamped.
    """
    blended = blend(
        F.col("structured_guess"), F.col("text_guess"), F.col("weight_step")
    )
    error = F.col("error")
    metrics = (
        with_blend_weights(holdout_cells, blends)
        .withColumn(
            "error", F.coalesce("stated_value", blended) - F.col("listed_value")
        )
        .groupBy("mode", "target")
        .agg(
            F.count("*").alias("rows_evaluated"),
            share("stated_value IS NOT NULL").alias("regex_coverage"),
            mean_absolute_error(error).alias("mae"),
            root_mean_squared_error(error).alias("rmse"),
            share(is_within_tolerance(error)).alias("tolerance_accuracy"),
        )
    )
    return complete_grid(metrics, zero=["rows_evaluated"], mode=MODES, target=TARGETS)
