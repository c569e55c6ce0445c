"""Replay imputation from the logged predictions of externally trained models."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmill.distributed.scratch import materialize
from hearthmill.operators import blending
from hearthmill.operators.blending import MIN_KNOWN_TO_CALIBRATE, Blend, Blends
from hearthmill.operators.extraction import compare_listed_and_stated
from hearthmill.schema import MODES, TARGETS


def filter_valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the distinct log entries that have a known mode and target and both predictions."""
    recognized = prediction_log.filter(
        F.col("mode").isin(*MODES) & F.col("target").isin(*TARGETS)
    )
    return recognized.filter(
        "structured_guess IS NOT NULL AND text_guess IS NOT NULL"
    ).distinct()


class LoggedRecovery:
    """Listings joined with their logged predictions. The join is materialized so that texts are scanned only once."""

    def __init__(self, listings: DataFrame, prediction_log: DataFrame):
        self.listings = listings
        values_by_mode = compare_listed_and_stated(listings).withColumn(
            "mode", F.explode(F.lit(list(MODES)))
        )
        self.cells = materialize(
            values_by_mode.join(
                filter_valid_predictions(prediction_log),
                ["record_id", "mode", "target"],
                "left",
            ),
            "logged-cells",
        )

    def cases(self, fold: str) -> DataFrame:
        """Return the cells in the given fold that have a listed value, which was held out from the models."""
        return self.cells.filter((F.col("fold") == fold) & F.isnotnull("listed_value"))

    @cached_property
    def blends(self) -> Blends:
        non_null_counts = self.listings.agg(
            *[F.count(target).alias(target) for target in TARGETS]
        ).first()
        blends = dict(blending.tune_blend_weights(self.cases("calibration")))
        for (mode, target), tuned_blend in blends.items():
            if non_null_counts[target] < MIN_KNOWN_TO_CALIBRATE:
                blends[mode, target] = Blend.untuned(target, tuned_blend.case_count)
        return blends

    def blend_table(self) -> DataFrame:
        return blending.blend_table(self.cells.sparkSession, self.blends)

    def fills(self) -> DataFrame:
        return blending.impute_missing_values(self.cells, self.blends)

    def holdout_metrics(self) -> DataFrame:
        return blending.recovery_metrics(self.cases("holdout"), self.blends)
