"""Build the clean listing table from raw lines: parse cells, flag texts, deduplicate and assign sequential ids."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmill.distributed.lookups import MAX_BROADCAST_ROWS, join_lookup
from hearthmill.distributed.membership import flag_members
from hearthmill.distributed.ordering import numbered
from hearthmill.distributed.scratch import materialize
from hearthmill.functions import cells, text
from hearthmill.schema import CELL_COLUMNS, CLEAN_COLUMNS, FILE_KEY, NUMBER_COLUMNS

DUPLICATE_TEXT_COLUMN = "has_duplicate_text_within_state"
# Sort order used to assign record ids.
LISTING_ORDER = (*FILE_KEY, "first_position")


class LineLayout(NamedTuple):
    """The source-specific columns of raw lines: the position in the file and any extra data columns."""

    position: str
    further: Sequence[str]

    def content_key(self) -> Column:
        """Return the deduplication key: a fingerprint of the source file key and all cell values."""
        return text.fingerprint(
            F.to_json(F.struct(*FILE_KEY, *CELL_COLUMNS, *self.further))
        )


LANDED_LINE_LAYOUT = LineLayout("line_id", ("sale_status",))
FILE_RECORD_LAYOUT = LineLayout("row_no", ("further_cells",))


def with_state(lines: DataFrame, state_labels: DataFrame) -> DataFrame:
    """Add the state of each line's source dataset, falling back to the dataset name if it has no label."""
    labelled = join_lookup(
        lines,
        state_labels.select("source_dataset", "state"),
        ["source_dataset"],
        "left",
    )
    return labelled.withColumn("state", F.coalesce("state", "source_dataset"))


def standardize_cells(lines: DataFrame) -> DataFrame:
    """Normalize property types and text, and parse numbers. Malformed or out-of-range numbers become null."""
    parsed = lines.withColumns(
        {
            "type": cells.normalize_property_type("type"),
            "sub_type": cells.normalize_category("sub_type"),
            "text": text.tidy("text"),
            **{field: cells.parse_finite_number(field) for field in NUMBER_COLUMNS},
        }
    )
    numeric_cols = {field: F.col(field) for field in NUMBER_COLUMNS}
    return parsed.withColumns(
        {
            field: F.when(cells.is_plausible(col, field), col)
            for field, col in numeric_cols.items()
        }
    )


def rejected_cells(lines: DataFrame) -> DataFrame:
    """Return every non-blank numeric cell that standardization sets to null, with the rejection reason."""
    parsed = lines.withColumns(
        {
            f"{field}_number": cells.parse_finite_number(field)
            for field in NUMBER_COLUMNS
        }
    )
    validation_results = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("value"),
            cells.is_plausible(F.col(f"{field}_number"), field).alias("is_plausible"),
        )
        for field in NUMBER_COLUMNS
    ]
    return (
        parsed.select("line_id", *FILE_KEY, F.inline(F.array(*validation_results)))
        .filter(
            F.expr("is_plausible IS NOT TRUE") & (text.trim_whitespace("value") != "")
        )
        .withColumn(
            "reason",
            F.when(F.isnull("is_plausible"), "not_a_number").otherwise("out_of_range"),
        )
        .drop("is_plausible")
    )


def summarize_rejections(rejected: DataFrame) -> DataFrame:
    keys = ["source_dataset", "field", "reason"]
    value_counts = rejected.groupBy(*keys, "value").agg(
        F.count("*").alias("cells"), F.min("line_id").alias("line_id")
    )
    return value_counts.groupBy(*keys).agg(
        F.sum("cells").alias("cell_count"),
        F.count("*").alias("distinct_values"),
        F.min_by("value", "line_id").alias("example_value"),
    )


def derived_text_columns() -> dict[str, Column]:
    """Return the expression for text_clean, the lowercased description. It is cheaper to recompute than to shuffle."""
    return {"text_clean": F.lower("text")}


def with_derived_text_columns(df: DataFrame) -> DataFrame:
    """Add the columns derived from each row's text, which must already be normalized."""
    lowercased = df.withColumns(derived_text_columns())
    return lowercased.withColumns(
        {
            "text_length": F.length("text"),
            "is_placeholder_text": text.is_placeholder(F.col("text_clean")),
            "is_blank_text": F.col("text_clean") == "",
        }
    )


def with_normalized_text(listings: DataFrame) -> DataFrame:
    return with_derived_text_columns(listings.withColumn("text", text.tidy("text")))


def find_unique_text_ids(
    listings: DataFrame, text_key: Column | str, line_count: Column | str
) -> DataFrame:
    """Return the record_id of each listing whose text occurs on exactly one line in its state.

    Duplicates are identified as the complement of this set. Each id appears once, so joining the
    result back is free of skew even if a single text accounts for a third of the table.
    """
    text_counts = listings.groupBy("state", text_key).agg(
        F.sum(line_count).alias("lines"), F.min("record_id").alias("record_id")
    )
    return text_counts.filter("lines = 1").select("record_id")


def with_duplicate_text_flag(
    listings: DataFrame, unique_text_ids: DataFrame
) -> DataFrame:
    joined = listings.join(
        unique_text_ids.withColumn("_is_sole", F.lit(True)), "record_id", "left"
    )
    return joined.withColumn(
        DUPLICATE_TEXT_COLUMN, F.expr("_is_sole IS NULL AND NOT is_blank_text")
    ).drop("_is_sole")


def flag_duplicate_texts(
    listings: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Flag every listing whose non-blank text_clean occurs more than once in its state. Texts must be normalized.

    Only fingerprints are aggregated. If few are duplicated, they are broadcast and no descriptions are shuffled.
    Otherwise only the listings that pass a Bloom filter are shuffled, and text_clean is recomputed afterwards.
    """
    keys = ["state", "_text_key"]
    keyed = listings.drop("text_clean").withColumn(
        "_text_key", text.fingerprint(F.lower("text"))
    )
    duplicate_keys = materialize(
        keyed.groupBy(*keys).count().filter("count > 1"), "repeated-texts"
    )
    marked = with_derived_text_columns(
        flag_members(keyed, duplicate_keys, keys, "_is_repeated", max_broadcast)
    )
    flagged = marked.withColumn(
        DUPLICATE_TEXT_COLUMN, F.expr("_is_repeated AND NOT is_blank_text")
    )
    return flagged.select(*dict.fromkeys([*listings.columns, DUPLICATE_TEXT_COLUMN]))


def with_dedup_key(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Standardize the lines and add the derived text columns and row_key, the deduplication key."""
    return with_derived_text_columns(standardize_cells(lines)).withColumn(
        "row_key", layout.content_key()
    )


def summarize_duplicate_groups(keyed_lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Return one row per group of duplicate lines, with only the columns needed to assign an id and flag its text."""
    return keyed_lines.groupBy(
        "row_key",
        "state",
        *FILE_KEY,
        "is_blank_text",
        text.fingerprint("text_clean").alias("text_key"),
    ).agg(F.min(layout.position).alias("first_position"), F.count("*").alias("copies"))


def clean_listings(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Deduplicate lines into listings with sequential record ids. The lines must have a state column.

    Ids and flags are computed on fingerprints, so the descriptions are shuffled only once.
    Dropped duplicates still count towards the duplicate-text flag of the retained listing.
    """
    keyed_lines = with_dedup_key(lines, layout)
    groups = numbered(
        summarize_duplicate_groups(keyed_lines, layout), LISTING_ORDER, "record_id"
    )
    flagged_groups = with_duplicate_text_flag(
        groups, find_unique_text_ids(groups, "text_key", "copies")
    )
    deduplicated = keyed_lines.drop("text_clean").dropDuplicates(["row_key"])
    listings = deduplicated.join(
        flagged_groups.select("row_key", "record_id", DUPLICATE_TEXT_COLUMN), "row_key"
    )
    return listings.withColumns(derived_text_columns()).select(*CLEAN_COLUMNS)
