"""Tests for the row-level text rules, using synthetic hand-written and random texts."""

import random

import pytest
import regex
from pyspark.sql import functions as F

from hearthmill.functions import text
from hearthmill.functions.amenities import AmenityRule, extract_amenities
from hearthmill.operators import extraction, text_features
from hearthmill.operators.cleaning import with_normalized_text
from hearthmill.queries import load_duckdb_sql, discover_queries
from hearthmill.schema import TARGETS
from hearthmill.sources.catalog import Catalog
from hearthmill.sources.phrases import DEFAULT_AMENITY_RULES, DEFAULT_HINT_RULES
from tests.comparing import assert_same_rows, assert_same_table, connect_duckdb
from tests.odd_rows import EDGE_CASE_TEXTS, make_listing_rows

EXTRACTION_CASES = {
    "3 bedrooms, 2 bath": {"beds": (3, 0.95), "baths": (2, 0.95)},
    "4 BR ranch with 2 beds": {"beds": (2, 0.95)},
    "three bedrooms in a 3-bedroom plan, unit a4 br": {},
    "2.25 baths": {"baths": (2, 0.95)},
    "2.75 full bathrooms": {"baths": (3, 0.95)},
    "99 beds": {"beds": (20, 0.95)},
    "2,448 square foot": {"sqft": (448, 0.95)},
    "2,100 sq ft": {"sqft": (150, 0.95)},
    "three-car garage, 2 car garage": {"garage": (3, 0.94)},
    "two-story with one story wing": {"stories": (1, 0.95)},
    "1.5 stories": {"stories": (1.5, 0.95)},
    "built in 1998, new roof 2015": {"year_built": (1998, 0.96)},
    "new roof 2015": {},
    "since 1950": {},
    "new construction ready 2025": {"year_built": (2025, 0.93)},
    "new construction" + "." * 60 + "2038": {"year_built": (2035, 0.82)},
    "finished 1990 or 1991": {"year_built": (1991, 0.93)},
    "finish" + "🏡" * 38 + " 1987": {"year_built": (1987, 0.93)},
    "finish" + "🏡" * 39 + " 1987": {},
    None: {},
}

TEXT_FRAGMENTS = (
    "1",
    "2.5",
    "3",
    "12",
    "450",
    "1,450",
    "1890",
    "1999",
    "2024",
    "2039",
    "25000",
    ".",
    ",",
    "-",
    "_",
    "é",
    "𝒜",
    "🏡",
    "\n",
    "bed",
    "beds",
    "BEDROOM",
    "br",
    "bd",
    "bath",
    "ba",
    "full",
    "half bath",
    "sq ft",
    "sq.ft.",
    "SF",
    "square feet",
    "car garage",
    "garage for",
    "bay garage",
    "two",
    "one",
    "story",
    "stories",
    "built",
    "built in",
    "year built:",
    "circa",
    "century",
    "old",
    "craftsman home",
    "roof",
    "ac",
    "new construction",
    "finish",
    "unit",
    "acre",
    "pool",
    "view",
    "mountain",
    "s",
    "buyer to verify",
    "copyright",
    "[redacted name]",
    "a stretch of plain words that says nothing",
)

EVIDENCE_PATTERNS = {
    "beds": [
        r"[0-9]+ ?bed(room)?s?",
        r"(one|two|three|four|five|six|seven|eight) ?bed(room)?s?",
    ],
    "baths": [r"[0-9]+(\.[0-9]+)? ?bath(room)?s?", "half bath", "full bath"],
    "sqft": [r"[0-9]{3,5} ?(sq\.? ?ft\.?|square feet)", "[0-9]{3,5} ?sf"],
    "year_built": [
        "built in [0-9]{4}",
        "circa [0-9]{4}",
        "historic|antique|colonial|victorian|prewar|century-old|century",
        "[0-9]{4}",
    ],
}
WORD_BOUNDARY = (
    r"(?:(?<=[\p{L}\p{N}_])(?![\p{L}\p{N}_])|(?<![\p{L}\p{N}_])(?=[\p{L}\p{N}_]))"
)


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(
            rng.choice(TEXT_FRAGMENTS) + rng.choice(("", " ", " "))
            for _ in range(rng.randint(1, 40))
        )
        for _ in range(count)
    ]


def test_stated_value_extraction_follows_rule_precedence(rows_of):
    rows = extraction.extract_stated_values(
        rows_of("listings", make_listing_rows(EXTRACTION_CASES)), TARGETS
    ).collect()

    for record_id, expected in enumerate(EXTRACTION_CASES.values()):
        assert {
            row.target: (row.stated_value, row.confidence)
            for row in rows
            if row.record_id == record_id
        } == expected


@pytest.mark.parametrize(
    "name",
    [
        "extract_beds_baths",
        "extract_sqft",
        "extract_garage_stories",
        "extract_year_built",
        "model_text_corpus",
        "text_counters",
    ],
)
def test_regex_queries_match_duckdb_on_random_texts(spark, small_folder, name):
    data_dir = small_folder(listings=make_listing_rows(generate_random_texts(3000)))
    expected = connect_duckdb(data_dir).sql(load_duckdb_sql(name)).to_arrow_table()

    assert_same_table(discover_queries()[name](spark, data_dir).toArrow(), expected)


def find_spans_reference(record_id: int, description: str | None):
    normalized = regex.sub(r"\p{White_Space}+", " ", description or "").strip(" ")
    for target, patterns in EVIDENCE_PATTERNS.items():
        matches = [
            match
            for pattern in patterns
            for match in regex.finditer(
                f"(?i){WORD_BOUNDARY}(?:{pattern}){WORD_BOUNDARY}", normalized
            )
        ]
        last_end, seen = 0, set()
        for match in sorted(matches, key=lambda match: (match.start(), -match.end())):
            if match.start() >= last_end:
                yield record_id, target, match.start(), match.end(), match[0], match[
                    0
                ] not in seen
                last_end = match.end()
                seen.add(match[0])


def test_evidence_spans_match_greedy_reference_implementation(
    spark, small_folder, by_sql
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(2000),
        *by_sql("listings").text.dropna()[:500],
    ]
    spans_df = discover_queries()["evidence_spans"](
        spark, small_folder(listings=make_listing_rows(texts))
    )

    assert_same_rows(
        spans_df.collect(),
        [span for record in enumerate(texts) for span in find_spans_reference(*record)],
    )


def test_normalization_uses_unicode_whitespace_and_lowercasing(spark):
    all_chars = "".join(map(chr, range(1, 0x3100)))
    row = (
        spark.range(1)
        .select(text.tidy(F.lit(all_chars)), text.clean(F.lit(" İSTANBUL\tΟΔΟΣ ")))
        .first()
    )

    assert sorted(text.WHITESPACE) == regex.findall(r"\p{White_Space}", all_chars)
    assert row[0] == regex.sub(r"\p{White_Space}+", " ", all_chars)
    assert row[1] == "İSTANBUL ΟΔΟΣ".lower()


def test_amenity_phrases_can_overlap_and_share_a_prefix(rows_of):
    rules = [
        AmenityRule("lake", "water", True),
        AmenityRule("lake view", "outlook", False),
        AmenityRule("view deck", "deck", True),
        AmenityRule("a+b", "formula", True),
    ]
    cases = {
        "lake view deck": {"water", "outlook", "deck"},
        "lakes": set(),
        "lake views": {"water", "outlook"},
        "flake view decking": set(),
        "𝒜lake, aab": set(),
        "(a+b)": {"formula"},
    }
    listings_df = rows_of("listings", make_listing_rows(cases))

    rows = listings_df.select("text", extract_amenities("text", rules)).collect()
    assert {description: set(amenities) for description, amenities in rows} == cases
    assert listings_df.select(extract_amenities("text", [])).distinct().collect() == [
        ([],)
    ]


def test_quality_score_adjustments_at_word_count_boundaries(rows_of):
    adjustments = {11: -28, 12: -15, 24: -15, 25: 0, 120: 0, 121: 6}
    listings_df = rows_of(
        "listings",
        make_listing_rows(" ".join(["word"] * count) for count in adjustments),
    )
    scores = dict(
        text_features.with_quality(listings_df, [])
        .select("word_count", "quality_score")
        .collect()
    )

    assert scores == {
        count: round(40 + 0.18 * count + 0.18 + adjustment - 8)
        for count, adjustment in adjustments.items()
    }


def test_default_rules_match_catalog_tables(spark, data_root):
    catalog = Catalog(spark, str(data_root / "sf0.001"))

    assert sorted(DEFAULT_AMENITY_RULES) == catalog.amenity_rules()
    assert list(DEFAULT_HINT_RULES) == catalog.hint_rules()
