"""Normalize property types, and parse and validate numbers, from raw string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthmill.functions.literals import complex_literal
from hearthmill.functions.text import extract_all_matches, trim_whitespace

# Alternative spellings of property types. 'unknown' carries no information, so it maps to null.
TYPE_SYNONYMS = {
    "condo": "condos",
    "condo_townhome_rowhome_coop": "condos",
    "multifamily": "multi_family",
    "townhome": "townhomes",
    "unknown": None,
}

EARLIEST_YEAR, LATEST_YEAR = 1700, 2035

# Stricter than Spark's cast, which also accepts '2d', '0x1p3', 'NaN' and 'inf'.
_DECIMAL_PATTERN = r"\A\p{IsWhite_Space}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\p{IsWhite_Space}*+\z"


def normalize_category(col: Column | str) -> Column:
    return F.lower(trim_whitespace(col))


def normalize_property_type(col: Column | str) -> Column:
    """Return the canonical property type. Types without a synonym pass through."""
    normalized = normalize_category(col)
    return F.when(
        normalized.isin(*TYPE_SYNONYMS),
        complex_literal(TYPE_SYNONYMS, "map<string,string>")[normalized],
    ).otherwise(normalized)


def parse_finite_number(col: Column | str) -> Column:
    """Parse a string as a double, returning null unless it is a finite decimal number in ASCII digits."""
    number = F.get(extract_all_matches(col, _DECIMAL_PATTERN, 1), 0).cast("double")
    # The difference is NaN after an overflow to infinity. Otherwise it is 0.0, and adding it normalizes
    # -0.0 to 0.0, so that equal numbers also have equal fingerprints.
    return F.nanvl(number + (number - number), F.lit(None))


def is_plausible(number: Column, field: str) -> Column:
    """Check whether the number is within the valid range for the given property field."""
    if field == "year_built":
        return number.between(EARLIEST_YEAR, LATEST_YEAR)
    return number > 0 if field in ("list_price", "sqft") else number >= 0
