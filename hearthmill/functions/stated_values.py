"""Extract attribute values stated explicitly in a description, such as '3 bedrooms' or 'built in 1998'.

All functions expect clean text (lowercase, single spaces).
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthmill.functions.literals import complex_literal
from hearthmill.functions.text import (
    WORD_BOUNDARY,
    WORD_CHARACTER_LOOKBEHIND,
    WORD_END,
    extract_all_matches,
    contains_any,
    prefilter_by_keywords,
)

# Match the first digit before running the lookbehind, so most positions cost a single comparison.
_NUMBER_PATTERN = r"([0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++)?)"
_WORD_START_NUMBER_PATTERN = (
    rf"([0-9](?<!{WORD_CHARACTER_LOOKBEHIND}.)[0-9]*+(?:\.[0-9]++)?)"
)
_FOUR_DIGIT_PATTERN = "([0-9]{4})"

# Matches a year from 1800 to 2039 as a whole word.
YEAR_PATTERN = (
    rf"[12](?<!{WORD_CHARACTER_LOOKBEHIND}.)[0-9]{{3}}(?<=1[89]..|20[0-3].){WORD_END}"
)

# The legacy area pattern requires at least three digits before a comma, so '2,448 sf' parses as 448.
# Imputation uses it to stay comparable with earlier results. The grouped pattern parses it as 2448.
_LEGACY_AREA_PATTERN = r"([0-9]{3,5}(?:,[0-9]{3})?(?:\.[0-9]++)?)"
_GROUPED_AREA_PATTERN = r"((?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]{3,5})(?:\.[0-9]++)?)"


class NumberPattern(NamedTuple):
    """A regex whose first group captures the number, and a prefilter substring (`cue`) that every match contains."""

    cue: str
    pattern: str


class ExtractionRule(NamedTuple):
    """Extraction rule for one target. Uses the first matching phrase, falling back to the first matching pattern."""

    wordings: tuple[NumberPattern, ...]
    confidence: float = 0.95
    phrases: Mapping[str, float] | None = None
    phrase_confidence: float = 0.95


def _build_area_patterns(area_pattern: str) -> tuple[NumberPattern, ...]:
    return (
        NumberPattern("sq", rf"{area_pattern} ?(?:sq\.? ?ft|square feet){WORD_END}"),
        NumberPattern("sf", f"{area_pattern} ?sf{WORD_END}"),
        NumberPattern("square", f"{area_pattern} ?square[ -]foot{WORD_END}"),
    )


# Each target's patterns are listed in order of precedence.
EXTRACTION_RULES = {
    "beds": ExtractionRule(
        (
            NumberPattern(
                "bed", f"{_NUMBER_PATTERN} ?(?:bed|beds|bedroom|bedrooms){WORD_END}"
            ),
            NumberPattern("br", f"{_WORD_START_NUMBER_PATTERN} ?br{WORD_END}"),
            NumberPattern("bd", f"{_WORD_START_NUMBER_PATTERN} ?bd{WORD_END}"),
            NumberPattern("bdrm", f"{_WORD_START_NUMBER_PATTERN} ?bdrm{WORD_END}"),
        )
    ),
    "baths": ExtractionRule(
        (
            NumberPattern(
                "bath",
                f"{_NUMBER_PATTERN} ?(?:bath|baths|bathroom|bathrooms){WORD_END}",
            ),
            NumberPattern("ba", f"{_WORD_START_NUMBER_PATTERN} ?ba{WORD_END}"),
            NumberPattern("bath", f"{_NUMBER_PATTERN} ?(?:full ?)?bath"),
        )
    ),
    "sqft": ExtractionRule(_build_area_patterns(_LEGACY_AREA_PATTERN)),
    "garage": ExtractionRule(
        (
            NumberPattern("car garage", f"{_NUMBER_PATTERN} ?- ?car garage{WORD_END}"),
            NumberPattern("car garage", f"{_NUMBER_PATTERN} ?car garage{WORD_END}"),
            NumberPattern("garage for", f"garage for {_NUMBER_PATTERN}"),
            NumberPattern("bay garage", f"{_NUMBER_PATTERN} ?bay garage{WORD_END}"),
        ),
        phrases={
            f"{word}{suffix} garage": num_cars
            for num_cars, word in enumerate(
                ("one", "two", "three", "four", "five", "six"), start=1
            )
            for suffix in ("-car", " car", "-bay")
        },
        phrase_confidence=0.94,
    ),
    "stories": ExtractionRule(
        (
            NumberPattern("story", f"{_NUMBER_PATTERN} ?story{WORD_END}"),
            NumberPattern("stories", f"{_NUMBER_PATTERN} ?stories{WORD_END}"),
        ),
        phrases={
            "single-story": 1,
            "single story": 1,
            "one-story": 1,
            "one story": 1,
            "single-level": 1,
            "two-story": 2,
            "two story": 2,
            "three-story": 3,
            "three story": 3,
            "split-level": 2,
        },
    ),
    "year_built": ExtractionRule(
        (
            NumberPattern("built in", f"built in {_FOUR_DIGIT_PATTERN}{WORD_END}"),
            NumberPattern("built", f"built {_FOUR_DIGIT_PATTERN}{WORD_END}"),
            NumberPattern(
                "constructed in", f"constructed in {_FOUR_DIGIT_PATTERN}{WORD_END}"
            ),
            NumberPattern(
                "year built", f"year built[: ]+{_FOUR_DIGIT_PATTERN}{WORD_END}"
            ),
            NumberPattern(
                "craftsman-style", f"{_FOUR_DIGIT_PATTERN} craftsman-style home"
            ),
            NumberPattern("craftsman home", f"{_FOUR_DIGIT_PATTERN} craftsman home"),
        ),
        confidence=0.96,
    ),
}

# Context keywords that raise (construction) or lower (repair) a standalone year's score as the year built.
CONSTRUCTION_KEYWORDS = (
    "built",
    "constructed",
    "craftsman-style home",
    "new construction",
    "brand new",
    "house is framed",
    "finish",
    "completion",
)
REPAIR_KEYWORDS = (
    "roof",
    "hvac",
    "water heater",
    "furnace",
    "a/c",
    "ac ",
    "installed",
    "updated",
    "remodeled",
    "renovated",
    "new carpet",
    "new ac",
)
YEAR_CONTEXT_CHARS = 45


def statement(text_clean: Column, target: str) -> Column:
    """Extract the target's stated value as struct(value, confidence), or null if absent. The value is not clamped."""
    rule = EXTRACTION_RULES[target]
    candidates = [
        _build_extraction_struct(
            _extract_first_number(text_clean, rule.wordings), F.lit(rule.confidence)
        )
    ]
    if rule.phrases:
        candidates.insert(
            0,
            _build_extraction_struct(
                _match_first_phrase(text_clean, rule.phrases),
                F.lit(rule.phrase_confidence),
            ),
        )
    if target == "year_built":
        candidates.append(_infer_year_from_context(text_clean))
    return F.get(
        F.filter(
            F.array(*candidates), lambda candidate: candidate["value"].isNotNull()
        ),
        0,
    )


def extract_grouped_area(text_clean: Column) -> Column:
    """Extract the stated floor area, handling thousands separators. The value is not clamped."""
    return _extract_first_number(
        text_clean, _build_area_patterns(_GROUPED_AREA_PATTERN)
    )


def _build_extraction_struct(value: Column, confidence: Column) -> Column:
    return F.struct(value.alias("value"), confidence.alias("confidence"))


def _extract_first_number(text: Column, patterns: Iterable[NumberPattern]) -> Column:
    first_matches = [
        F.when(text.contains(keyword), F.get(extract_all_matches(text, pattern, 1), 0))
        for keyword, pattern in patterns
    ]
    number_text = F.coalesce(*first_matches)
    return F.replace(number_text, F.lit(",")).cast("double")


def _match_first_phrase(text: Column, phrases: Mapping[str, float]) -> Column:
    phrase_entries = complex_literal(
        [{"phrase": phrase, "value": value} for phrase, value in phrases.items()],
        "array<struct<phrase:string,value:double>>",
    )
    return F.get(
        F.filter(phrase_entries, lambda entry: F.contains(text, entry["phrase"])), 0
    )["value"]


def _infer_year_from_context(text: Column) -> Column:
    """Return the highest-scoring standalone year, if it scores at least 55. Ties go to the later year."""
    lookbehind_chars = YEAR_CONTEXT_CHARS + 4
    # Skip texts without a construction keyword, since no year in them can score 55.
    filtered_text = prefilter_by_keywords(text, *CONSTRUCTION_KEYWORDS)
    # Lookarounds capture context without consuming it, so the contexts of nearby years may overlap.
    left_contexts = extract_all_matches(
        filtered_text,
        rf"(?s){YEAR_PATTERN}(?<=(\A.{{0,{lookbehind_chars}}}|.{{{lookbehind_chars}}})){WORD_BOUNDARY}",
        1,
    )
    right_contexts = extract_all_matches(
        filtered_text, rf"(?s){YEAR_PATTERN}(?=(.{{0,{YEAR_CONTEXT_CHARS}}}))", 1
    )

    def points_if(condition: Column, points: int) -> Column:
        return F.when(condition, points).otherwise(0)

    def score_mention(left_context: Column, right_context: Column) -> Column:
        year = F.right(left_context, F.lit(4)).cast("double")
        context = F.concat(left_context, right_context)
        score = (
            50
            + points_if(contains_any(context, CONSTRUCTION_KEYWORDS), 30)
            - points_if(contains_any(context, REPAIR_KEYWORDS), 35)
            + points_if((year >= 2020) & text.contains("new construction"), 15)
        )
        return F.struct(score.alias("score"), year.alias("year"))

    candidates = F.filter(
        F.zip_with(left_contexts, right_contexts, score_mention),
        lambda mention: mention["score"] >= 55,
    )
    ranked_candidates = F.transform(
        F.sort_array(candidates, asc=False),
        lambda mention: _build_extraction_struct(
            mention["year"], F.when(mention["score"] < 75, 0.82).otherwise(0.93)
        ),
    )
    return F.get(ranked_candidates, 0)
