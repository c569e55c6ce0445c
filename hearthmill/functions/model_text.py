"""Build the attribute models' input text: the description with boilerplate removed, plus hint tokens."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthmill.functions.cells import normalize_category
from hearthmill.functions.literals import complex_literal
from hearthmill.functions.stated_values import YEAR_PATTERN
from hearthmill.functions.text import (
    WORD_CHARACTER_LOOKBEHIND,
    WORD_END,
    extract_all_matches,
    contains_any,
    prefilter_by_keywords,
)

REDACTION_MARKER = "[redacted name]"
# Patterns for the start of a legal notice, applied in order. Each match is removed through the end of its sentence.
LEGAL_NOTICES = (
    "all prices, promotions and specifications are subject to change",
    "information deemed reliable but not guaranteed",
    "listing information is deemed reliable",
    "buyer to verify",
    "equal housing opportunity",
    "copyright [0-9]{4}",
)

# Property types by family. Unlisted types belong to the 'other' family.
PROPERTY_FAMILIES = {
    "detached": ("single_family", "mobile", "farm"),
    "attached": ("townhomes", "condos", "coop", "condop"),
    "multi_unit": ("multi_family", "duplex_triplex", "apartment"),
    "land": ("land",),
    "unknown": ("", "missing"),
}

_INTEGER_PATTERN = f"[0-9](?<!{WORD_CHARACTER_LOOKBEHIND}.)[0-9]*+"
_MULTI_UNIT_NAMES = ("duplex", "triplex", "fourplex", "quadplex")
# Hint tokens appended last for each target, mapped to the phrases that trigger them.
_TRAILING_HINTS = {
    "year_built": {"hint_century_language": ("century",)},
    "sqft": {"hint_open_concept": ("open concept", "open-concept")},
    "baths": {
        "hint_washer_dryer": ("washer/dryer hookup", "washer dryer hookup"),
        "hint_primary_bath": ("primary bath",),
    },
}


class HintRule(NamedTuple):
    """Adds a token to one target's text when a literal phrase occurs. Rules apply in the order given."""

    target: str
    phrase: str
    token: str


def remove_boilerplate(text_clean: Column | str) -> Column:
    text = F.replace(text_clean, F.lit(REDACTION_MARKER), F.lit(" "))
    for notice in LEGAL_NOTICES:
        text = F.regexp_replace(text, rf"{notice}[^.]*+\.?", " ")
    return F.trim(F.regexp_replace(text, "  +", " "))


def get_property_family(property_type: Column | str) -> Column:
    family_by_type = {
        type_name: family
        for family, type_names in PROPERTY_FAMILIES.items()
        for type_name in type_names
    }
    normalized_type = F.coalesce(normalize_category(property_type), F.lit(""))
    return F.coalesce(
        F.try_element_at(
            complex_literal(family_by_type, "map<string,string>"), normalized_type
        ),
        F.lit("other"),
    )


def extract_unit_hints(model_text: Column) -> Column:
    """Return hint tokens for multi-unit buildings. They are the same for every target."""
    unit_counts = extract_all_matches(
        prefilter_by_keywords(model_text, "unit"),
        f"({_INTEGER_PATTERN}) ?unit{WORD_END}",
        1,
    )

    def build_count_tokens(count: Column) -> Column:
        capped_count = F.least(count.cast("double"), F.lit(10.0)).cast("int")
        return F.array(
            F.format_string("unit_count_%d", capped_count), F.lit("hint_multi_unit")
        )

    keyword_tokens = _emit_token_if(
        contains_any(model_text, _MULTI_UNIT_NAMES), "hint_multi_unit_named"
    )
    return F.concat(
        F.flatten(F.transform(F.slice(unit_counts, 1, 1), build_count_tokens)),
        keyword_tokens,
    )


def extract_hint_tokens(
    model_text: Column, unit_hints: Column, target: str, rules: Sequence[HintRule]
) -> Column:
    """Return the target's hint tokens in order, keeping duplicates. `unit_hints` comes from `extract_unit_hints`."""
    target_rules = complex_literal(
        [
            {"phrase": rule.phrase, "token": rule.token}
            for rule in rules
            if rule.target == target
        ],
        "array<struct<phrase:string,token:string>>",
    )
    token_arrays = [
        F.filter(target_rules, lambda rule: F.contains(model_text, rule["phrase"]))[
            "token"
        ],
        unit_hints,
    ]
    if target == "year_built":
        years = extract_all_matches(model_text, YEAR_PATTERN)
        token_arrays.append(
            F.transform(
                years, lambda year: F.format_string("year_mention_%.3s0s", year)
            )
        )
    if target == "sqft":
        has_acreage = prefilter_by_keywords(model_text, "acre").rlike(
            rf"{_INTEGER_PATTERN}(?:\.[0-9]++)? ?acre"
        )
        token_arrays.append(_emit_token_if(has_acreage, "hint_acre_count"))
    for token, phrases in _TRAILING_HINTS.get(target, {}).items():
        token_arrays.append(_emit_token_if(contains_any(model_text, phrases), token))
    return F.concat(*token_arrays)


def _emit_token_if(condition: Column, token: str) -> Column:
    return F.array_repeat(F.lit(token), condition.cast("int"))
