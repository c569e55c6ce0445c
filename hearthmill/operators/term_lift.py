"""Find the terms and amenities that characterize high-value listings, overall and per segment.

A segment pairs a state (or 'All') with a property type (or 'All'), so a listing belongs to up to four segments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmill.distributed.lookups import join_lookup
from hearthmill.distributed.ordering import collect_top_n_per_group, top_n_per_group
from hearthmill.distributed.quantiles import exact_quantiles
from hearthmill.distributed.scratch import materialize
from hearthmill.functions.text import extract_ascii_words
from hearthmill.operators.listing_profiles import also_under_all
from hearthmill.operators.text_features import materialize_quality_texts
from hearthmill.schema import ALL

SEGMENT_COLUMNS = ("state", "type")

# Words that appear in nearly every listing, regardless of price.
STOP_WORDS = (
    "with",
    "this",
    "that",
    "from",
    "your",
    "have",
    "home",
    "homes",
    "property",
    "properties",
    "listing",
    "listings",
    "into",
    "just",
    "their",
    "they",
    "them",
    "will",
    "were",
    "three",
    "four",
    "bedroom",
    "bedrooms",
    "bathroom",
    "bathrooms",
    "bath",
    "baths",
    "square",
    "feet",
    "foot",
)
# Terms come from the top 10% of a segment by price; amenities and examples come from the top 15%.
PRICE_QUANTILES = {"term_threshold": 0.9, "price_threshold": 0.85}
MIN_HIGH_COUNT = 30
MIN_LIFT = 1.5


def _with_segment_rollups(df: DataFrame) -> DataFrame:
    return also_under_all(also_under_all(df, "state"), "type")


class MarketSegments:
    """Priced listings that pass the text quality filter, and the price thresholds of their segments."""

    def __init__(self, features: DataFrame, segmented: bool = True):
        segment_exprs = {
            name: F.coalesce(name, F.lit(ALL)) if segmented else F.lit(ALL)
            for name in SEGMENT_COLUMNS
        }
        priced = features.filter("list_price IS NOT NULL").withColumns(segment_exprs)
        self.listings = materialize_quality_texts(
            priced, *SEGMENT_COLUMNS, "list_price", "amenities"
        )
        price_counts = _with_segment_rollups(
            self.listings.groupBy(*SEGMENT_COLUMNS, "list_price").count()
        )
        self.thresholds = materialize(
            exact_quantiles(
                price_counts,
                SEGMENT_COLUMNS,
                "list_price",
                PRICE_QUANTILES,
                weight="count",
            ),
            "thresholds",
        )
        # A listing's (state, type) is itself a segment, so rolling up the thresholds finds all four of its segments.
        segment_lookup = (
            _with_segment_rollups(
                self.thresholds.select(
                    *SEGMENT_COLUMNS, F.struct(*SEGMENT_COLUMNS).alias("own")
                )
            )
            .join(self.thresholds, list(SEGMENT_COLUMNS))
            .groupBy("own")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(*SEGMENT_COLUMNS, *PRICE_QUANTILES))
                ).alias("segments")
            )
            .select("own.*", "segments")
        )
        self._placed = join_lookup(self.listings, segment_lookup, SEGMENT_COLUMNS).drop(
            *SEGMENT_COLUMNS
        )

    def _with_sides(self, threshold_col: str) -> DataFrame:
        """Add `sides`: an array of the listing's segments, each with whether its price is at or above the threshold."""
        sides_sql = f"transform(segments, s -> struct(s.state, s.type, list_price >= s.{threshold_col} AS is_high))"
        return self._placed.withColumn("sides", F.expr(sides_sql))

    def _count_by_side(
        self, threshold_col: str, items: Column, item_col: str
    ) -> DataFrame:
        """Count each item's occurrences in the high-value listings and in the remaining listings of each segment.

        Items are pre-aggregated, so only the counts are replicated to the four segments.
        """
        return (
            self._with_sides(threshold_col)
            .select("sides", F.explode(items).alias(item_col))
            .groupBy("sides", item_col)
            .count()
            .select(F.inline("sides"), item_col, "count")
            .groupBy(*SEGMENT_COLUMNS, item_col)
            .agg(
                F.expr("sum(if(is_high, count, 0)) AS high_count"),
                F.expr("sum(if(is_high, 0, count)) AS rest_count"),
            )
        )

    def term_lift(self, limit: int = 15) -> DataFrame:
        """Return each segment's top terms by lift: their share in high-value listings divided by their share in the rest."""
        words = extract_ascii_words("text_clean", min_length=4)
        counts = materialize(
            self._count_by_side("term_threshold", words, "term").filter(
                ~F.col("term").isin(*STOP_WORDS)
            ),
            "term-counts",
        )
        totals = counts.groupBy(*SEGMENT_COLUMNS).agg(
            F.expr("greatest(sum(high_count), 1) AS high_total"),
            F.expr("greatest(sum(rest_count), 1) AS rest_total"),
        )
        high_lift_terms = (
            join_lookup(
                counts.filter(F.col("high_count") >= MIN_HIGH_COUNT),
                totals,
                SEGMENT_COLUMNS,
            )
            .selectExpr(
                "*",
                "high_count / high_total AS high_value_share",
                "rest_count / rest_total AS rest_share",
            )
            .withColumn("lift", F.expr("high_value_share / greatest(rest_share, 1e-9)"))
            .filter(F.col("lift") >= MIN_LIFT)
        )
        order = [F.desc("lift"), F.desc("high_count"), "term"]
        return top_n_per_group(
            high_lift_terms, SEGMENT_COLUMNS, order, limit, "term_rank"
        ).select(
            *SEGMENT_COLUMNS,
            "term_rank",
            "term",
            "high_count",
            "rest_count",
            "high_value_share",
            "rest_share",
            "lift",
        )

    def sizes(self) -> DataFrame:
        """Count each segment's listings, in total and at or above its price threshold."""
        counts = self._count_by_side("price_threshold", F.array(F.lit(0)), "listing")
        return counts.selectExpr(
            *SEGMENT_COLUMNS,
            "high_count + rest_count AS listing_count",
            "high_count AS high_value_count",
        )

    def amenity_prevalence(self) -> DataFrame:
        """Return, per segment and amenity, the share of all listings and of high-value listings that mention it."""
        counts = self._count_by_side("price_threshold", F.col("amenities"), "amenity")
        return counts.join(self.sizes(), list(SEGMENT_COLUMNS)).selectExpr(
            *SEGMENT_COLUMNS,
            "amenity",
            "high_count + rest_count AS mention_count",
            "(high_count + rest_count) / listing_count AS listing_share",
            "high_count / high_value_count AS high_value_share",
        )

    def high_value_ids(self, threshold_col: str = "price_threshold") -> DataFrame:
        """Return one row per segment and listing priced at or above that segment's threshold."""
        memberships = self._with_sides(threshold_col).select(
            "record_id", F.inline("sides")
        )
        return memberships.filter("is_high").select(*SEGMENT_COLUMNS, "record_id")

    def copy_brief(
        self, max_terms: int = 6, max_amenities: int = 6, max_examples: int = 12
    ) -> DataFrame:
        """Build a copywriting brief per segment: the top terms, top amenities and examples of its high-value listings."""
        amenity_counts = self._count_by_side(
            "price_threshold", F.col("amenities"), "amenity"
        ).filter("high_count > 0")
        top_n_by_column = {
            "top_amenities": collect_top_n_per_group(
                amenity_counts,
                SEGMENT_COLUMNS,
                [F.desc("high_count"), "amenity"],
                max_amenities,
                "amenity",
            ),
            "top_terms": collect_top_n_per_group(
                self.term_lift(max_terms),
                SEGMENT_COLUMNS,
                ["term_rank"],
                max_terms,
                "term",
            ),
            "example_ids": collect_top_n_per_group(
                self.high_value_ids(),
                SEGMENT_COLUMNS,
                ["record_id"],
                max_examples,
                "record_id",
            ),
        }
        brief = self.sizes().join(self.thresholds, list(SEGMENT_COLUMNS))
        for name, top_n in top_n_by_column.items():
            brief = brief.join(
                top_n.toDF(*SEGMENT_COLUMNS, name), list(SEGMENT_COLUMNS), "left"
            )
        return brief.select(
            *SEGMENT_COLUMNS,
            "listing_count",
            "price_threshold",
            "high_value_count",
            *[F.coalesce(name, F.array()).alias(name) for name in top_n_by_column],
        )
