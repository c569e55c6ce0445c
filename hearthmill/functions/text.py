"""Text normalization and matching helpers, with shared definitions of whitespace, words and placeholders."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known placeholder descriptions, in lowercase.
PLACEHOLDER_TEXTS = ("no description provided.", "shortsale.")

# Every character with the Unicode property White_Space.
WHITESPACE = "".join(
    map(
        chr,
        (
            *range(0x09, 0x0E),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

WORD_CHARACTER = r"[\p{L}\p{N}_]"
# The same character class for lookbehinds. U+10400 is already a letter, but listing it makes Java step
# back by code point instead of by UTF-16 code unit.
WORD_CHARACTER_LOOKBEHIND = "[\\p{L}\\p{N}_\U00010400]"
WORD_START = f"(?<!{WORD_CHARACTER_LOOKBEHIND})"
WORD_END = f"(?!{WORD_CHARACTER})"
WORD_BOUNDARY = (
    f"(?:(?<={WORD_CHARACTER_LOOKBEHIND}){WORD_END}|{WORD_START}(?={WORD_CHARACTER}))"
)

# Matches any whitespace run except a single plain space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"\p{IsWhite_Space}(?:\p{IsWhite_Space}++|(?<! ))"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, preserving nulls."""
    return F.btrim(text, F.lit(WHITESPACE))


def tidy(text: Column | str) -> Column:
    """Collapse whitespace runs to single spaces and trim both ends. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(
            F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
        )
    )


def clean(text: Column | str) -> Column:
    """Normalize whitespace and lowercase the text. All matching runs on this form."""
    return F.lower(tidy(text))


def is_placeholder(lowercase_text: Column) -> Column:
    return lowercase_text.isin(*PLACEHOLDER_TEXTS)


def extract_all_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def extract_at_word_starts(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of every match that is not preceded by a word character.

    Consuming the preceding character is about twice as fast as a lookbehind at every position.
    """
    return extract_all_matches(
        F.concat(F.lit(" "), text), rf"[^\p{{L}}\p{{N}}_]{pattern}", 1
    )


def extract_ascii_words(text_clean: Column | str, min_length: int) -> Column:
    """Extract whole words of at least `min_length` letters that contain only a-z, keeping duplicates."""
    return extract_at_word_starts(text_clean, f"([a-z]{{{min_length},}}){WORD_END}")


def contains_any(text: Column | str, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal phrases, ignoring word boundaries."""
    return reduce(or_, [F.contains(text, F.lit(phrase)) for phrase in phrases])


def prefilter_by_keywords(text: Column, *keywords: str) -> Column:
    """Return the text if it contains any keyword, else an empty string, so most rows skip a costly regex scan."""
    return F.when(contains_any(text, keywords), text).otherwise("")


def fingerprint(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, for joining or grouping equal texts without shuffling the full text."""
    # Keep this non-nullable, or a join on it would compute the hash a second time just to filter out nulls.
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))
