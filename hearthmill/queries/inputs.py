"""Input DataFrames shared by multiple queries."""

from pyspark.sql import DataFrame

from hearthmill.distributed.scratch import materialize, new_scratch_path
from hearthmill.operators import cleaning, text_features
from hearthmill.operators.guess_log import LoggedRecovery
from hearthmill.sources import downloads
from hearthmill.sources.buckets import choose_bucket_count
from hearthmill.sources.catalog import Catalog
from hearthmill.sources.tables import write_parquet


class QueryInputs(Catalog):
    """Catalog of a data folder's tables, extended with common preprocessing steps."""

    def with_state(self, df: DataFrame) -> DataFrame:
        return cleaning.with_state(df, self.table("dataset_labels"))

    def exports(self) -> DataFrame:
        """Return the latest version of each downloaded CSV file."""
        return downloads.get_latest_csv_files(self.spread("download_files"))

    def lines(self) -> DataFrame:
        """Return the raw listing rows with a state column."""
        return self.with_state(self.spread("raw_listings"))

    def tidy(self, table: str = "listings") -> DataFrame:
        return cleaning.with_normalized_text(self.spread(table))

    def features(self, table: str = "listings") -> DataFrame:
        return text_features.with_text_features(
            self.spread(table), self.amenity_rules()
        )

    def stored_features(self, *drop_columns: str) -> DataFrame:
        """Materialize the feature table so that multi-pass models do not recompute it."""
        return materialize(self.features().drop(*drop_columns), "features")

    def bucketed_features(self) -> DataFrame:
        """Write a bucketed feature table for jobs that join their results back to the descriptions."""
        return write_parquet(
            self.features(),
            new_scratch_path(self.spark, "features"),
            choose_bucket_count(self.table("listings")),
        )

    def landed_features(self) -> DataFrame:
        """Clean the raw listing rows and materialize their feature table."""
        cleaned_listings = cleaning.clean_listings(
            self.lines(), cleaning.LANDED_LINE_LAYOUT
        )
        return materialize(
            text_features.with_text_features(cleaned_listings, self.amenity_rules()),
            "new-features",
        )

    def logged_recovery(self) -> LoggedRecovery:
        return LoggedRecovery(
            self.spread("archived_listings"), self.table("attribute_guesses")
        )
