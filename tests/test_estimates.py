"""Tests that random or approximate results (samples, sketches, the bootstrap) stay within stated bounds."""

import math

import numpy as np
import pytest


def test_stratified_sample_is_proportional_by_state(result, by_sql):
    listings = by_sql("listings")
    samples = result("stratified_listing_sample")
    sampled = listings[
        listings.record_id.isin(samples.record_id[samples.sample_limit == 2500])
    ]
    quotas = (
        (2500 * listings.state.value_counts() / len(listings)).round().clip(lower=1)
    )
    counts = sampled.state.value_counts().reindex(quotas.index, fill_value=0)

    assert sorted(samples.record_id[samples.sample_limit == 12_000]) == sorted(
        listings.record_id
    )
    assert (counts <= quotas).all() and len(sampled) == min(2500, quotas.sum())
    assert abs((sampled.record_id < listings.record_id.median()).mean() - 0.5) < 0.05
    assert abs(sampled.sqft.isna().mean() - listings.sqft.isna().mean()) < 0.05


def test_example_listings_match_source_text(result, by_sql):
    examples = result("example_listing_sample").set_index("record_id")

    assert len(examples) == 3
    assert (
        by_sql("listings").set_index("record_id").text[examples.index] == examples.text
    ).all()
