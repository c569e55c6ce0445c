"""Output folder and output names for the batch jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from hearthmill.distributed.scratch import new_scratch_path
from hearthmill.sources import reports, tables

UNREADABLE_FILES = "unreadable_files"
FILE_INVENTORY = "file_inventory"
DOWNLOADED_CELLS = "downloaded_cells"
REJECTED_CELLS = "rejected_cells"
CLEAN_LISTINGS = "clean_listings"
LISTING_FEATURES = "listing_features"
PRICE_TABLE = "price_table"
PRICE_IMPORTANCES = "price_importances"
IMPUTATION = "imputation"
IMPUTER_EVALUATION = "imputer_evaluation"
KNOWN_EXAMPLES = "known_value_examples"
PRICE_COMPARISON = "price_comparison"
PRICE_TEXT_MODEL = "price_text_model"
CLUSTERS = "listing_clusters"
THEME_MODEL = "theme_model"
ASSIGNED_THEMES = "assigned_themes"
SEARCH_INDEX = "search_index"
SEARCH_MATCHES = "search_matches"
COMPARABLES = "comparable_listings"
EXPLAINER = "explainer"


def imputed_listings_name(mode: str) -> str:
    return f"imputed_{mode}"


def imputer_name(mode: str) -> str:
    return f"imputer_{mode}"


def new_imputed_listings_name(mode: str) -> str:
    return f"new_listings_{mode}"


@dataclass(frozen=True)
class OutputFolder:
    """A folder of <name>.parquet, <name>.csv and <name>.json outputs. Writes overwrite the previous version."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "OutputFolder":
        """Create a temporary folder in shared storage that lasts for the lifetime of the application."""
        return cls(spark, new_scratch_path(spark, "output"))

    def path(self, file_name: str) -> str:
        return f"{self.root.rstrip('/')}/{file_name}"

    def write_parquet(self, name: str, df: DataFrame) -> DataFrame:
        return tables.write_parquet(df, self.path(f"{name}.parquet"))

    def write_twins(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[str] = (),
        buckets: int | None = None,
        derived: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        return tables.write_parquet_and_csv(
            df, self.path(name), order_by, buckets, derived
        )

    def write_report(self, name: str, report: dict) -> None:
        reports.write_report(self.spark, self.path(f"{name}.json"), report)

    def read_report(self, name: str, schema: str) -> DataFrame:
        return reports.read_report(self.spark, self.path(f"{name}.json"), schema)
