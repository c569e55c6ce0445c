"""Text statistics and the 0 to 100 quality score for a description."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthmill.functions.text import WORD_CHARACTER, extract_ascii_words

QUALITY_LABELS = ("placeholder", "weak", "usable", "rich")
USABLE_FROM, RICH_FROM = 20, 50
# A description with at least this many words is usable regardless of any penalties.
ALWAYS_USABLE_WORD_COUNT = 25

# Keep the terms in this order: they are summed as doubles, so reordering can change how a score near .5 rounds.
_QUALITY_SCORE_SQL = """
    40D
    + 0.18D * least(word_count, 220)
    + 2D * least(sentence_count, 8)
    + 3D * least(amenity_hit_count, 8)
    + 0.18D * least(unique_word_count, 80)
    + 0.25D * least(digit_count, 20)
    + CASE WHEN word_count < 12 THEN -28 WHEN word_count < 25 THEN -15 WHEN word_count > 120 THEN 6 ELSE 0 END
    - if(sentence_count <= 1, 8, 0)
    - if(has_duplicate_text_within_state, 14, 0)
"""


def text_counters() -> dict[str, Column]:
    """Return the five count expressions, computed from the `text`, `text_clean` and `amenities` columns."""
    return {
        "word_count": F.regexp_count("text", F.lit(f"{WORD_CHARACTER}+")),
        "sentence_count": F.regexp_count("text", F.lit("[.!?]+")),
        "digit_count": F.regexp_count("text", F.lit(r"\p{Nd}")),
        "amenity_hit_count": F.size("amenities"),
        "unique_word_count": F.size(
            F.array_distinct(extract_ascii_words("text_clean", min_length=3))
        ),
    }


def quality_score() -> Column:
    """Compute the score from the count columns and the three text flags. Only blank or placeholder text scores 0."""
    return F.expr(
        f"if(is_blank_text OR is_placeholder_text, 0, int(greatest(0D, least(100D, rint({_QUALITY_SCORE_SQL})))))"
    )


def is_usable() -> Column:
    """Check that `quality_score` is at least `USABLE_FROM`. As a filter, it computes the score only for short texts."""
    return (F.col("word_count") >= ALWAYS_USABLE_WORD_COUNT) | (
        F.col("quality_score") >= USABLE_FROM
    )


def quality_label() -> Column:
    """Bucket the `quality_score` column into one of `QUALITY_LABELS`."""
    placeholder, weak, usable, rich = QUALITY_LABELS
    score = F.col("quality_score")
    return (
        F.when(F.expr("is_blank_text OR is_placeholder_text"), placeholder)
        .when(score < USABLE_FROM, weak)
        .when(score < RICH_FROM, usable)
        .otherwise(rich)
    )
