"""Test count-bucketed source divergence against a brute-force pass over every group and term. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.errors import InputError
from hearthmill.llm import divergence
from hearthmill.llm.divergence import Smoothing, source_divergence
from tests.comparing import assert_same_rows
from tests.llm.brute_force import with_conflicting_columns

TEXT_SCHEMA = "lang string, source string, text string"


def smoothed_frequencies(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
    total = sum(counts[term] + 5 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}


def rank_items(values: dict[str, int]) -> list[tuple[str, int, int]]:
    sorted_items = sorted(values, key=lambda item: (-values[item], item.encode()))
    return [
        (item, values[item], rank) for rank, item in enumerate(sorted_items, start=1)
    ]


def reference_divergence(
    rows: list[tuple], min_docs: int, top_terms: int
) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_counts = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_counts[lang or ""].update(set(terms))

    results = []
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term for term, count in doc_counts[lang].items() if count >= min_docs
        ]
        lang_freqs = smoothed_frequencies(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        freqs_by_source = {
            source: smoothed_frequencies(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, freqs in freqs_by_source.items():
            other_sources = freqs_by_source.keys() - {source}
            distances = {
                other: sum(
                    abs(freqs[term] - freqs_by_source[other][term]) for term in freqs
                )
                for other in other_sources
            }
            excess = {
                term: freqs[term] - lang_freqs[term]
                for term in freqs
                if counts_by_source[source][term]
            }
            overrepresented = {
                term: value for term, value in excess.items() if value > 0
            }
            results += [
                (lang, source, "pair", *entry) for entry in rank_items(distances)
            ]
            results += [
                (lang, source, "term", *entry)
                for entry in rank_items(overrepresented)[:top_terms]
            ]
    return results


def run_source_divergence(
    spark, rows: list[tuple], min_docs: int, top_terms: int
) -> list:
    df = with_conflicting_columns(
        create_local_dataframe(spark, rows, TEXT_SCHEMA),
        "term",
        "count",
        "value",
        "item",
        "rank",
    )
    return source_divergence(df, min_docs, top_terms).collect()


def test_matches_reference_with_edge_cases_and_skewed_source(
    spark, prose, many_partitions, monkeypatch
):
    monkeypatch.setattr(divergence, "_SOURCES_PER_BLOCK", 2)
    monkeypatch.setattr(divergence, "_CHUNK_BYTES", 2000)
    rng = random.Random(3)
    sources = ["hot"] * 4 + ["a", "B", "é", "", None]
    rows = [
        (rng.choice(["en", "en", "de", "", None]), rng.choice(sources), prose(60))
        for _ in range(400)
    ]
    rows += [
        (
            "en",
            "a",
            "ÉCOLE École école İ_K\N{KELVIN SIGN}x\N{NO-BREAK SPACE}y don't R2D2\0[z]",
        )
    ] * 4
    rows += [
        ("en", "silent", None),
        ("en", "silent", ""),
        ("en", "digits", "12 3"),
        ("de", "long", prose(200_000)),
    ]
    rows += [
        ("rare", "a", "once"),
        ("rare", "b", "only"),
        *[("alone", "a", "word")] * 3,
    ]

    assert_same_rows(
        run_source_divergence(spark, rows, 3, 50), reference_divergence(rows, 3, 50)
    )


def test_matches_reference_when_vocabulary_is_too_large_to_broadcast(
    spark, prose, with_settings
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [("en", f"site {i}", f"everywhere {prose(12)}") for i in range(80)]

    assert_same_rows(
        run_source_divergence(spark, rows, 2, 5), reference_divergence(rows, 2, 5)
    )


def test_top_terms_break_ties_across_buckets_in_byte_order(spark):
    # At this coarse scale, terms from different count buckets have the same excess frequency.
    text = "top " * 60 + "\N{HOUSE BUILDING} b " * 30 + "\N{FULLWIDTH TILDE} a " * 31
    df = create_local_dataframe(
        spark, [("en", "own", text), ("en", "other", "filler " * 5000)], TEXT_SCHEMA
    )
    result_df = source_divergence(df, 1, 4, Smoothing(scale=20)).filter(
        "source = 'own' AND part = 'term'"
    )

    assert sorted((row.rank, row.item, row.value) for row in result_df.collect()) == [
        (1, "top", 6),
        (2, "a", 3),
        (3, "b", 3),
        (4, "\N{FULLWIDTH TILDE}", 3),
    ]


def test_smoothed_frequency_is_exact_for_trillions_of_words(spark):
    count, total = 4_000_000_000_001, 9 * 10**13 + 7
    counts_df = create_local_dataframe(
        spark, [(count, total, 10**8)], "count bigint, total bigint, vocabulary bigint"
    )

    expected = 1 + 10**9 * (count + 5) // (total + 5 * 10**8)
    assert counts_df.select(Smoothing().share("count", "total")).first()[0] == expected


def test_empty_input_returns_no_rows(spark):
    assert run_source_divergence(spark, [], 30, 50) == []
    with pytest.raises(InputError, match="prior"):
        source_divergence(
            create_local_dataframe(spark, [], TEXT_SCHEMA), smoothing=Smoothing(prior=0)
        )
