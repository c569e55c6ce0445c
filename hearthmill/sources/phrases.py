"""Phrase-matching rules, loaded from a team-maintained table or taken from the built-in defaults."""

from pyspark.sql import DataFrame

from hearthmill.distributed.lookups import collect_bounded
from hearthmill.functions.amenities import AmenityRule
from hearthmill.functions.model_text import HintRule

# Rules are compiled into expressions, so they are treated as configuration and their count is capped.
MAX_RULES = 20_000

AMENITY_TABLE_TYPES = {"phrase": "string", "amenity": "string", "whole_word": "boolean"}
HINT_TABLE_TYPES = {
    "rule_no": "bigint",
    "target": "string",
    "phrase": "string",
    "token": "string",
}

# Phrases that indicate each amenity. `whole_word` requires the match to end at a word boundary.
DEFAULT_AMENITY_RULES = (
    AmenityRule("fireplace", "has_fireplace", whole_word=True),
    AmenityRule("granite", "has_granite", whole_word=True),
    AmenityRule("stainless steel", "has_stainless_steel", whole_word=True),
    AmenityRule("hardwood", "has_hardwood", whole_word=True),
    AmenityRule("quartz", "has_quartz", whole_word=True),
    AmenityRule("walk-in closet", "has_walk_in_closet", whole_word=False),
    AmenityRule("walk in closet", "has_walk_in_closet", whole_word=False),
    AmenityRule("finished basement", "has_finished_basement", whole_word=False),
    AmenityRule("walk-out basement", "has_finished_basement", whole_word=False),
    AmenityRule("walkout basement", "has_finished_basement", whole_word=False),
    AmenityRule("lake access", "has_lake_access", whole_word=False),
    AmenityRule("lakefront", "has_lake_access", whole_word=False),
    AmenityRule("lake view", "has_lake_access", whole_word=False),
    AmenityRule("waterfront", "has_lake_access", whole_word=False),
    AmenityRule("pool", "has_pool", whole_word=True),
    AmenityRule("in-ground pool", "has_pool", whole_word=False),
    AmenityRule("inground pool", "has_pool", whole_word=False),
    AmenityRule("garage", "has_garage", whole_word=True),
    AmenityRule("deck", "has_deck", whole_word=True),
    AmenityRule("patio", "has_patio", whole_word=True),
    AmenityRule("fenced yard", "has_fenced_yard", whole_word=False),
    AmenityRule("fully fenced", "has_fenced_yard", whole_word=False),
    AmenityRule("fenced in yard", "has_fenced_yard", whole_word=False),
    AmenityRule("acre", "has_acreage", whole_word=True),
    AmenityRule("acres", "has_acreage", whole_word=True),
    AmenityRule("acreage", "has_acreage", whole_word=True),
    AmenityRule("new construction", "has_new_construction", whole_word=False),
    AmenityRule("brand-new", "has_new_construction", whole_word=False),
    AmenityRule("brand new", "has_new_construction", whole_word=False),
    AmenityRule("to be built", "has_new_construction", whole_word=False),
    AmenityRule("new build", "has_new_construction", whole_word=False),
    AmenityRule("investor", "has_investor_angle", whole_word=True),
    AmenityRule("investment opportunity", "has_investor_angle", whole_word=False),
    AmenityRule("flip", "has_investor_angle", whole_word=True),
    AmenityRule("flipper", "has_investor_angle", whole_word=True),
    AmenityRule("fixer", "has_fixer_upper_angle", whole_word=True),
    AmenityRule("needs work", "has_fixer_upper_angle", whole_word=True),
    AmenityRule("handyman", "has_fixer_upper_angle", whole_word=True),
    AmenityRule("tlc", "has_fixer_upper_angle", whole_word=True),
    AmenityRule("as is", "has_fixer_upper_angle", whole_word=True),
    AmenityRule("hoa", "has_hoa", whole_word=True),
    AmenityRule("homeowners association", "has_hoa", whole_word=True),
    AmenityRule("view", "has_views", whole_word=True),
    AmenityRule("views", "has_views", whole_word=True),
    AmenityRule("mountain view", "has_views", whole_word=False),
    AmenityRule("sweeping view", "has_views", whole_word=False),
    AmenityRule("scenic view", "has_views", whole_word=False),
    AmenityRule("updated kitchen", "has_updated_kitchen", whole_word=False),
    AmenityRule("remodeled kitchen", "has_updated_kitchen", whole_word=False),
    AmenityRule("renovated kitchen", "has_updated_kitchen", whole_word=False),
    AmenityRule("open floor plan", "has_open_floor_plan", whole_word=False),
    AmenityRule("open-concept", "has_open_floor_plan", whole_word=False),
    AmenityRule("open concept", "has_open_floor_plan", whole_word=False),
    AmenityRule("primary suite", "has_primary_suite", whole_word=False),
    AmenityRule("owner's suite", "has_primary_suite", whole_word=False),
    AmenityRule("owners suite", "has_primary_suite", whole_word=False),
    AmenityRule("ensuite", "has_primary_suite", whole_word=False),
    AmenityRule("en suite", "has_primary_suite", whole_word=False),
)

# Phrases that add a hint token to the model input text for a target.
DEFAULT_HINT_RULES = (
    HintRule("beds", "primary suite", "hint_primary_suite"),
    HintRule("beds", "guest room", "hint_guest_room"),
    HintRule("beds", "office", "hint_office"),
    HintRule("beds", "bonus room", "hint_bonus_room"),
    HintRule("beds", "bunk room", "hint_bunk_room"),
    HintRule("baths", "half bath", "hint_half_bath"),
    HintRule("baths", "powder room", "hint_powder_room"),
    HintRule("baths", "ensuite", "hint_ensuite"),
    HintRule("baths", "en suite", "hint_ensuite"),
    HintRule("baths", "jack and jill", "hint_jack_jill"),
    HintRule("baths", "full bath", "hint_full_bath"),
    HintRule("sqft", "open floor plan", "hint_open_floor_plan"),
    HintRule("sqft", "spacious", "hint_spacious"),
    HintRule("sqft", "large", "hint_large"),
    HintRule("sqft", "expansive", "hint_expansive"),
    HintRule("sqft", "cozy", "hint_cozy"),
    HintRule("sqft", "acre", "hint_acreage"),
    HintRule("garage", "attached garage", "hint_attached_garage"),
    HintRule("garage", "detached garage", "hint_detached_garage"),
    HintRule("garage", "workshop", "hint_workshop"),
    HintRule("garage", "barn", "hint_barn"),
    HintRule("garage", "carport", "hint_carport"),
    HintRule("stories", "main level", "hint_main_level"),
    HintRule("stories", "upper level", "hint_upper_level"),
    HintRule("stories", "walkout basement", "hint_walkout"),
    HintRule("stories", "split level", "hint_split_level"),
    HintRule("stories", "loft", "hint_loft"),
    HintRule("year_built", "antique", "hint_antique"),
    HintRule("year_built", "historic", "hint_historic"),
    HintRule("year_built", "colonial", "hint_colonial"),
    HintRule("year_built", "mid-century", "hint_midcentury"),
    HintRule("year_built", "mid century", "hint_midcentury"),
    HintRule("year_built", "craftsman", "hint_craftsman"),
    HintRule("year_built", "new construction", "hint_new_construction"),
    HintRule("year_built", "brand new", "hint_brand_new"),
    HintRule("year_built", "to be built", "hint_to_be_built"),
    HintRule("year_built", "fully renovated", "hint_fully_renovated"),
)


def amenity_rules(rules_df: DataFrame) -> list[AmenityRule]:
    rows = collect_bounded(
        rules_df.select(*AmenityRule._fields), MAX_RULES, "amenity phrases"
    )
    return sorted(AmenityRule(*row) for row in rows)


def hint_rules(rules_df: DataFrame) -> list[HintRule]:
    """Collect the hint rules, ordered by `rule_no`."""
    rows = collect_bounded(
        rules_df.select("rule_no", *HintRule._fields), MAX_RULES, "hint phrases"
    )
    return [HintRule(*fields) for _, *fields in sorted(rows)]
