"""Catalog of the input tables in a data folder, each stored as <name>.parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthmill.functions.amenities import AmenityRule
from hearthmill.functions.model_text import HintRule
from hearthmill.schema import (
    CELL_COLUMNS,
    LISTING_COLUMNS,
    TARGETS,
    to_ddl,
    get_column_types,
)
from hearthmill.sources import phrases
from hearthmill.sources.tables import require_path, repartition_if_small

_ARCHIVE_COLUMNS = (
    "record_id",
    "state",
    "type",
    "text",
    "list_price",
    *TARGETS,
    "cluster_id",
    "cluster_x",
    "cluster_y",
    "cluster_z",
)

SCHEMAS = {
    "download_files": (
        "file_id bigint, source_dataset string, source_file string, fetched_at timestamp, file_bytes binary"
    ),
    "raw_listings": (
        "line_id bigint, source_dataset string, source_file string, seen_at timestamp, "
        + to_ddl(dict.fromkeys((*CELL_COLUMNS, "sale_status"), "string"))
    ),
    "listings": to_ddl(get_column_types(LISTING_COLUMNS)),
    "archived_listings": to_ddl(get_column_types(_ARCHIVE_COLUMNS)),
    "attribute_guesses": (
        "record_id bigint, mode string, target string, fold string, structured_guess double, text_guess double"
    ),
    "price_guesses": (
        "row_index bigint, fold string, actual_price double, text_log_guess double, structured_log_guess double"
    ),
    "search_requests": "request_id bigint, record_id bigint, query_text string, top_k int",
    "dataset_labels": "source_dataset string, state string",
    "state_info": "state string, abbr string, fips int, lat double, lon double",
    "amenity_phrases": to_ddl(phrases.AMENITY_TABLE_TYPES),
    "hint_phrases": to_ddl(phrases.HINT_TABLE_TYPES),
}


@dataclass(frozen=True)
class Catalog:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            require_path(self.spark, self.path(name))
        )

    def spread(self, name: str) -> DataFrame:
        """Read the table and repartition it if it is small, to parallelize expensive per-row work."""
        return repartition_if_small(self.table(name), self.path(name))

    def amenity_rules(self) -> list[AmenityRule]:
        return phrases.amenity_rules(self.table("amenity_phrases"))

    def hint_rules(self) -> list[HintRule]:
        return phrases.hint_rules(self.table("hint_phrases"))
