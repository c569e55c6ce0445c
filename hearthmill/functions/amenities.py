"""Extract amenities from a description in a single scan, regardless of the number of phrases."""

import re
import unicodedata
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthmill.functions.literals import complex_literal
from hearthmill.functions.text import WORD_END, extract_at_word_starts


class AmenityRule(NamedTuple):
    """Maps a literal phrase to an amenity. A match must begin at a word start and, if `whole_word`, stop at a word end."""

    phrase: str
    amenity: str
    whole_word: bool


def extract_amenities(text_clean: Column | str, rules: Sequence[AmenityRule]) -> Column:
    """Return an array of the distinct amenities mentioned in the text.

    A lookahead captures the longest matching phrase at each word start, so matches may overlap.
    Any other phrase matching at that position is a prefix of it, so those matches are precomputed.
    """
    rules = [rule for rule in rules if rule.phrase]
    if not rules:
        return F.array().cast("array<string>")
    amenities_by_phrase = {
        rule.phrase: sorted(
            {other.amenity for other in rules if _matches_prefix(other, rule.phrase)}
        )
        for rule in rules
    }
    amenity_map = complex_literal(amenities_by_phrase, "map<string,array<string>>")
    matches = extract_at_word_starts(
        text_clean, f"(?=({_build_longest_match_pattern(rules)}))"
    )
    return F.array_distinct(
        F.flatten(
            F.transform(F.array_distinct(matches), lambda phrase: amenity_map[phrase])
        )
    )


def _build_longest_match_pattern(rules: Sequence[AmenityRule]) -> str:
    """Build a regex alternation of all phrases, longest first, grouped by first character to fail fast."""
    sorted_rules = sorted(rules, key=lambda rule: (rule.phrase[0], -len(rule.phrase)))
    branches = []
    for first_char, group in groupby(sorted_rules, key=lambda rule: rule.phrase[0]):
        suffixes = "|".join(
            re.escape(rule.phrase[1:]) + (WORD_END if rule.whole_word else "")
            for rule in group
        )
        branches.append(f"{re.escape(first_char)}(?:{suffixes})")
    return "|".join(branches)


def _matches_prefix(rule: AmenityRule, phrase: str) -> bool:
    if not phrase.startswith(rule.phrase):
        return False
    suffix = phrase[len(rule.phrase) :]
    ends_mid_word = bool(suffix) and (
        suffix[0] == "_" or unicodedata.category(suffix[0])[0] in "LN"
    )
    return not (rule.whole_word and ends_mid_word)
