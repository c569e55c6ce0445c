"""Column names and types shared across pipeline stages."""

from collections.abc import Iterable

NUMBER_COLUMNS = (
    "list_price",
    "sqft",
    "stories",
    "beds",
    "baths",
    "baths_full",
    "baths_full_calc",
    "garage",
    "year_built",
)
CELL_COLUMNS = ("type", "sub_type", "text", *NUMBER_COLUMNS)
FILE_KEY = ("source_dataset", "source_file")

# Target attributes, in imputation order.
TARGETS = ("beds", "baths", "sqft", "garage", "stories", "year_built")
# The attributes that pricing depends on most.
CORE_TARGETS = ("beds", "baths", "sqft", "year_built")

# Imputation for analysis may use price. Imputation that feeds a price model must not, to avoid target leakage.
ANALYSIS_MODE = "analysis_safe"
PRICE_SAFE_MODE = "price_model_safe"
MODES = (ANALYSIS_MODE, PRICE_SAFE_MODE)

# Label for report rows that roll up all states or all property types.
ALL = "All"

TEXT_FLAGS = ("is_placeholder_text", "is_blank_text", "has_duplicate_text_within_state")
TEXT_COUNTERS = (
    "word_count",
    "sentence_count",
    "digit_count",
    "amenity_hit_count",
    "unique_word_count",
)
# Amenities with a dedicated boolean column in the feature table.
AMENITY_FLAGS = (
    "has_fireplace",
    "has_granite",
    "has_stainless_steel",
    "has_hardwood",
    "has_quartz",
    "has_walk_in_closet",
    "has_finished_basement",
    "has_lake_access",
    "has_pool",
    "has_garage",
    "has_deck",
    "has_patio",
    "has_fenced_yard",
    "has_acreage",
    "has_new_construction",
    "has_investor_angle",
    "has_fixer_upper_angle",
    "has_hoa",
    "has_views",
    "has_updated_kitchen",
    "has_open_floor_plan",
    "has_primary_suite",
)

LISTING_COLUMNS = ("record_id", "state", *FILE_KEY, *CELL_COLUMNS)
CLEAN_COLUMNS = (
    "state",
    *FILE_KEY,
    "record_id",
    "type",
    "sub_type",
    "text",
    "text_clean",
    *NUMBER_COLUMNS,
    "text_length",
    *TEXT_FLAGS,
)
TEXT_FEATURE_COLUMNS = (
    *AMENITY_FLAGS,
    "quality_score",
    "quality_label",
    *TEXT_COUNTERS,
    "is_quality_filtered_text",
)
FEATURE_TABLE_COLUMNS = (*CLEAN_COLUMNS, *TEXT_FEATURE_COLUMNS)

# Provenance fields for each imputed value. Imputed tables have one set per target, named <target>_<field>.
PROVENANCE_TYPES = {
    "was_imputed": "boolean",
    "source": "string",
    "confidence": "double",
    "regex_candidate": "double",
    "structured_prediction": "double",
    "text_prediction": "double",
}
PROVENANCE_COLUMNS = tuple(
    f"{target}_{field}" for target in TARGETS for field in PROVENANCE_TYPES
)

COLUMN_TYPES = {
    "record_id": "bigint",
    "cluster_id": "bigint",
    "amenities": "array<string>",
    **dict.fromkeys(
        ("state", *FILE_KEY, "type", "sub_type", "text", "text_clean", "quality_label"),
        "string",
    ),
    **dict.fromkeys((*NUMBER_COLUMNS, "cluster_x", "cluster_y", "cluster_z"), "double"),
    **dict.fromkeys(("text_length", "quality_score", *TEXT_COUNTERS), "int"),
    **dict.fromkeys(
        (*TEXT_FLAGS, *AMENITY_FLAGS, "is_quality_filtered_text"), "boolean"
    ),
    **{
        f"{target}_{field}": sql_type
        for target in TARGETS
        for field, sql_type in PROVENANCE_TYPES.items()
    },
}


def get_column_types(columns: Iterable[str]) -> dict[str, str]:
    """Map each of the given column names to its SQL type."""
    return {name: COLUMN_TYPES[name] for name in columns}


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())
