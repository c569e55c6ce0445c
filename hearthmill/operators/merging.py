"""Incrementally upsert new lines into a stored clean table, without reassigning ids or rewriting the table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthmill.distributed.ordering import numbered
from hearthmill.distributed.scratch import materialize
from hearthmill.operators import cleaning
from hearthmill.operators.cleaning import (
    LANDED_LINE_LAYOUT,
    LISTING_ORDER,
    DUPLICATE_TEXT_COLUMN,
    LineLayout,
)
from hearthmill.schema import CLEAN_COLUMNS, to_ddl, get_column_types
from hearthmill.sources.batch_table import BatchTable

_METADATA_COLUMN_TYPES = {
    "row_key": "binary",
    "text_key": "binary",
    "first_position": "bigint",
    "is_new": "boolean",
}


class CleanTable:
    """A merge-on-read table of clean listings. Each merge writes only the listings that it inserts or updates.

    The only possible update is setting the duplicate-text flag, so a listing has its inserted version
    (is_new) and at most one updated version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._batches = BatchTable(
            spark,
            path,
            StructType.fromDDL(
                to_ddl(get_column_types(CLEAN_COLUMNS) | _METADATA_COLUMN_TYPES)
            ),
        )

    def listings(self) -> DataFrame:
        """Return the latest version of each listing, with its merge_action in the last merge that made changes.

        The initial load is the baseline, so it reports every listing as 'unchanged'.
        """
        versions = self._batches.read()
        updates = versions.filter("NOT is_new")
        current = (
            versions.filter("is_new")
            .join(updates, "record_id", "left_anti")
            .unionByName(updates)
        )
        action = (
            F.when(
                (F.col("batch") == 0)
                | (F.col("batch") < versions.select(F.max("batch")).scalar()),
                "unchanged",
            )
            .when(F.col("is_new"), "inserted")
            .otherwise("updated")
        )
        return current.select(*CLEAN_COLUMNS, action.alias("merge_action"))

    def merge(self, lines: DataFrame, layout: LineLayout = LANDED_LINE_LAYOUT) -> None:
        """Insert new listings, and flag existing ones whose text is now duplicated.

        The merge is atomic and idempotent.
        Changes are detected using only fingerprints.
        """
        versions = self._batches.read()
        existing = versions.filter("is_new")
        keyed_lines = cleaning.with_dedup_key(lines, layout)

        existing_keys = existing.selectExpr(
            "row_key", "record_id", "first_position AS stored_position"
        )
        incoming = materialize(
            cleaning.summarize_duplicate_groups(keyed_lines, layout).join(
                existing_keys, "row_key", "left"
            ),
            "arrived",
        )
        new_groups = numbered(
            incoming.filter("record_id IS NULL"),
            LISTING_ORDER,
            "record_id",
            start=existing.count() + 1,
        )
        ids_to_flag = materialize(
            _find_newly_duplicated_ids(
                versions, new_groups, incoming.filter("record_id IS NOT NULL")
            ),
            "to-flag",
        )

        flagged_groups = new_groups.join(ids_to_flag, "record_id", "left").fillna(
            False, [DUPLICATE_TEXT_COLUMN]
        )
        inserts = keyed_lines.dropDuplicates(["row_key"]).join(
            flagged_groups.select(
                "row_key",
                "record_id",
                "text_key",
                "first_position",
                DUPLICATE_TEXT_COLUMN,
            ),
            "row_key",
        )
        updates = existing.drop(DUPLICATE_TEXT_COLUMN).join(ids_to_flag, "record_id")
        changes = inserts.withColumn("is_new", F.lit(True)).unionByName(
            updates.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
        self._batches.write(changes, self._batches.next_batch())


def _find_newly_duplicated_ids(
    versions: DataFrame, new_groups: DataFrame, matched_groups: DataFrame
) -> DataFrame:
    """Return the ids of existing and new listings whose text is duplicated but not yet flagged."""
    existing = versions.filter("is_new")
    lines_per_listing = [
        existing.withColumn("copies", F.lit(1)),
        new_groups,
        # If a listing's original line is merged again, it must not count as a duplicate.
        matched_groups.withColumn(
            "copies", F.expr("copies - int(first_position = stored_position)")
        ),
    ]
    line_counts = [
        df.select("record_id", "state", "text_key", "copies")
        for df in lines_per_listing
    ]
    unique_text_ids = cleaning.find_unique_text_ids(
        reduce(DataFrame.union, line_counts), "text_key", "copies"
    )
    unique_or_flagged_ids = unique_text_ids.union(
        versions.filter(DUPLICATE_TEXT_COLUMN).select("record_id")
    )
    non_blank_ids = [
        df.filter("NOT is_blank_text").select("record_id")
        for df in (existing, new_groups)
    ]
    ids_to_flag = reduce(DataFrame.union, non_blank_ids).join(
        unique_or_flagged_ids, "record_id", "left_anti"
    )
    return ids_to_flag.withColumn(DUPLICATE_TEXT_COLUMN, F.lit(True))
