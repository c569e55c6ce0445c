"""Extract stated values and evidence phrases for the six targets from listing descriptions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmill.functions import text
from hearthmill.functions.metrics import mean_absolute_error, share
from hearthmill.functions.stated_values import extract_grouped_area, statement
from hearthmill.functions.targets import clamp, is_within_tolerance
from hearthmill.functions.text import WORD_BOUNDARY, WORD_START
from hearthmill.operators.cleaning import with_normalized_text
from hearthmill.operators.grids import complete_grid
from hearthmill.schema import TARGETS

# Regexes for each target's evidence phrases. Where two alternatives share a prefix, the longer comes first.
EVIDENCE_PATTERNS = {
    "beds": (
        "[0-9]++ ?bed(?:room)?s?",
        "(?:one|two|three|four|five|six|seven|eight) ?bed(?:room)?s?",
    ),
    "baths": (r"[0-9]++(?:\.[0-9]++)? ?bath(?:room)?s?", "half bath", "full bath"),
    "sqft": (r"[0-9]{3,5} ?(?:sq\.? ?ft\.?|square feet)", "[0-9]{3,5} ?sf"),
    "year_built": (
        "built in [0-9]{4}",
        "circa [0-9]{4}",
        "historic|antique|colonial|victorian|prewar|century-old|century",
        "[0-9]{4}",
    ),
}
# Substring prefilter: a target's patterns can only match a text that contains one of these.
_EVIDENCE_CUES = {"beds": ("bed",), "baths": ("bath",), "sqft": ("sq", "sf")}


def _with_text_clean(listings: DataFrame) -> DataFrame:
    return (
        listings
        if "text_clean" in listings.columns
        else listings.withColumn("text_clean", text.clean("text"))
    )


def with_extracted_values(
    listings: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Add <target>_statement for each target: struct(value, confidence), or null. See `stated_value`."""
    text_clean = F.col("text_clean")
    return _with_text_clean(listings).withColumns(
        {f"{target}_statement": statement(text_clean, target) for target in targets}
    )


def stated_value(target: str) -> Column:
    """Return the value added by `with_extracted_values`, clamped to the target's plausible range."""
    return clamp(F.col(f"{target}_statement.value"), target)


def compare_listed_and_stated(
    listings: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Unpivot to one row per listing and target, with listed_value, stated_value and stated_confidence."""
    stack_args = ", ".join(
        f"'{target}', {target}, {target}_statement" for target in targets
    )
    return (
        with_extracted_values(listings, targets)
        .selectExpr(
            "record_id",
            f"stack({len(targets)}, {stack_args}) AS (target, listed_value, statement)",
        )
        .withColumn("stated_value", clamp(F.col("statement.value")))
        .withColumn("stated_confidence", F.col("statement.confidence"))
        .drop("statement")
    )


def extract_stated_values(listings: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return one row per listing and target for which the text states a value, whether or not one is listed."""
    return (
        compare_listed_and_stated(listings, targets)
        .filter("stated_confidence IS NOT NULL")
        .selectExpr(
            "record_id", "target", "stated_value", "stated_confidence AS confidence"
        )
    )


def extract_stated_areas(listings: DataFrame) -> DataFrame:
    """Extract stated floor areas with both the existing parser and the one that handles thousands separators."""
    # Using a generator evaluates the extraction once; a filter would evaluate it a second time.
    extracted = _with_text_clean(listings).select(
        "record_id",
        "text_clean",
        F.lit("sqft").alias("target"),
        F.inline(F.array_compact(F.array(statement(F.col("text_clean"), "sqft")))),
    )
    return extracted.select(
        "record_id",
        "target",
        clamp(F.col("value")).alias("stated_value"),
        "confidence",
        clamp(extract_grouped_area(F.col("text_clean"))).alias("grouped_value"),
    )


def extraction_accuracy(listings: DataFrame) -> DataFrame:
    """Report, per target, how well stated values match listed ones and how many missing values they could fill."""
    error = F.col("stated_value") - F.col("listed_value")
    metrics = (
        compare_listed_and_stated(listings)
        .groupBy("target")
        .agg(
            F.count("listed_value").alias("known_rows"),
            F.count_if(F.isnull("listed_value")).alias("missing_rows"),
            F.count(error).alias("compared_rows"),
            F.count_if(F.isnull("listed_value") & F.isnotnull("stated_value")).alias(
                "recoverable_rows"
            ),
            F.try_divide(F.count(error), F.count("listed_value")).alias(
                "regex_coverage"
            ),
            mean_absolute_error(error).alias("mae"),
            share(is_within_tolerance(error)).alias("tolerance_accuracy"),
        )
    )
    return complete_grid(
        metrics,
        zero=["known_rows", "missing_rows", "compared_rows", "recoverable_rows"],
        target=TARGETS,
    )


def _evidence_pattern(target: str) -> str:
    return f"(?i){WORD_START}(?:{'|'.join(EVIDENCE_PATTERNS[target])}){WORD_BOUNDARY}"


def extract_evidence_phrases(target: str) -> Column:
    """Extract the target's distinct evidence phrases from normalized text, in order of first occurrence."""
    return F.array_distinct(text.extract_all_matches("text", _evidence_pattern(target)))


def evidence_spans(listings: DataFrame) -> DataFrame:
    """Return the non-overlapping spans of each target's evidence phrases in the normalized text.

    Spark does not expose match offsets. Instead, each match is wrapped in newlines, which normalized text
    never contains, and the text is split on them. The cumulative length of the parts gives the offsets.
    """

    def split_on_matches(target: str) -> Column:
        parts = F.split(
            F.regexp_replace("text", _evidence_pattern(target), "\n$0\n"), "\n"
        )
        substrings = _EVIDENCE_CUES.get(target)
        may_match = (
            text.contains_any("text_clean", substrings) if substrings else F.lit(True)
        )
        return F.struct(
            F.lit(target).alias("target"), F.when(may_match, parts).alias("pieces")
        )

    phrases_sql = """
        transform(
            array_repeat(0, int(size(pieces) / 2)),
            (unused, n) -> struct(n AS place, pieces[2 * n + 1] AS phrase, length(pieces[2 * n]) AS gap)
        )
    """
    spans = (
        with_normalized_text(listings)
        .select(
            "record_id", F.inline(F.array(*map(split_on_matches, EVIDENCE_PATTERNS)))
        )
        .select("record_id", "target", F.inline(F.expr(phrases_sql)))
    )
    offset_window = Window.partitionBy("record_id", "target").orderBy("place")
    span_end = F.sum(F.col("gap") + F.length("phrase")).over(offset_window).cast("int")
    occurrence = F.row_number().over(
        Window.partitionBy("record_id", "target", "phrase").orderBy("place")
    )
    return spans.select(
        "record_id",
        "target",
        (span_end - F.length("phrase")).alias("span_start"),
        span_end.alias("span_end"),
        "phrase",
        (occurrence == 1).alias("is_first"),
    )
