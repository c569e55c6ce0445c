"""Test the sorted-list top-k search against brute-force scoring with Python integers."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.errors import InputError
from hearthmill.llm.top_k import SortedLists, prune_candidates, top_inner_products
from tests.comparing import assert_same_rows
from tests.llm.brute_force import with_conflicting_columns


def clamp_to_bigint(value: int) -> int:
    return max(-(2**63), min(value, 2**63 - 1))


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int, exclude_own: bool = True
) -> list[tuple]:
    def quantize_valid_rows(rows: list[tuple]) -> list[tuple]:
        return [
            (row_id, [clamp_to_bigint(math.floor(1024 * value)) for value in values])
            for row_id, values in rows
            if values is not None
            and all(value is not None and math.isfinite(value) for value in values)
        ]

    results = []
    candidates = quantize_valid_rows(vectors)
    for query_id, weights in quantize_valid_rows(queries):
        scores = [
            (
                vec_id,
                clamp_to_bigint(
                    sum(weight * value for weight, value in zip(weights, values))
                ),
            )
            for vec_id, values in candidates
            if not exclude_own or vec_id is None or vec_id != query_id
        ]
        scores.sort(key=lambda entry: (-entry[1], entry[0] is None, entry[0] or 0))
        results += [
            (query_id, rank, *entry) for rank, entry in enumerate(scores[:k], start=1)
        ]
    return results


def run_top_k_search(
    spark, queries: list[tuple], vectors: list[tuple], k: int, **options
) -> list:
    queries_df, vectors_df = (
        with_conflicting_columns(
            create_local_dataframe(
                spark, rows, f"{id_column} bigint, embedding array<double>"
            ),
            "serial",
            "tile",
            "score",
        )
        for rows, id_column in ((queries, "query_id"), (vectors, "vec_id"))
    )
    return top_inner_products(queries_df, vectors_df, k, **options).collect()


@given(
    arrays(float, (3, 4), elements=st.integers(-3, 3)),
    arrays(
        float, st.tuples(st.integers(1, 40), st.just(4)), elements=st.integers(-5, 5)
    ),
    st.integers(1, 6),
)
def test_pruning_keeps_exactly_the_top_k(weights, vectors, k):
    eligible_mask = np.ones((3, len(vectors)), bool)
    selected_mask = prune_candidates(
        weights, SortedLists(vectors), eligible_mask, np.full(3, -(2**63)), k
    )

    expected_indices = np.argsort(-weights @ vectors.T, axis=1, kind="stable")[:, :k]
    assert [np.flatnonzero(row).tolist() for row in selected_mask] == np.sort(
        expected_indices
    ).tolist()


def test_pruning_stops_early_when_top_k_is_well_separated():
    vectors = np.random.default_rng(1).integers(-10, 10, (1600, 8)).astype(float)
    weights = np.array([[1.0, -2, 3, -1, 2, 1, -3, 1]])
    vectors[[5, 700, 1500]] += 50 * np.sign(weights)
    sorted_lists = SortedLists(vectors)
    selected_mask = prune_candidates(
        weights, sorted_lists, np.ones((1, 1600), bool), np.array([-(2**63)]), 3
    )

    assert (
        np.flatnonzero(selected_mask).tolist() == [5, 700, 1500]
        and 2 * sorted_lists.depth <= 1600 / 8
    )


@pytest.mark.parametrize(
    "tiles", [{"shard_components": 9000}, {"block_components": 20}]
)
def test_matches_brute_force_across_tile_sizes_with_duplicate_vectors(spark, tiles):
    values = np.random.default_rng(2).normal(size=(9000, 6)).round(2)
    values[::3] = values[0]
    vectors = list(zip(range(9000, 0, -1), values.tolist()))

    assert_same_rows(
        run_top_k_search(spark, vectors[:25], vectors, 10, **tiles),
        brute_force_top_k(vectors[:25], vectors, 10),
    )


@pytest.mark.parametrize(("k", "exclude_own"), [(3, True), (50, False)])
def test_edge_case_vectors_match_brute_force(spark, k, exclude_own):
    rows = [
        (1, [1.0, -0.0001]),
        (1, [1.0, -0.0001]),
        (0, [0.5, 2.0]),
        (None, [0.5, 2.0]),
        (-2, [0.0, 0.0]),
        (3, []),
        (4, [0.25] * 20_000),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (9, [1e30, -1e30]),
        # The scores of these two vectors are too close to distinguish in double precision.
        (10, [2.0**20, 1 / 1024]),
        (11, [2.0**20, 2 / 1024]),
        *[(vec_id, [2.0**20, 1 / 1024]) for vec_id in range(12, 70)],
    ]

    assert_same_rows(
        run_top_k_search(spark, rows, rows, k, exclude_own=exclude_own),
        brute_force_top_k(rows, rows, k, exclude_own),
    )


def test_handles_empty_input_and_rejects_zero_k(spark):
    rows = [(1, [1.0])]

    assert (
        run_top_k_search(spark, [], rows, 3)
        == run_top_k_search(spark, rows, [], 3)
        == run_top_k_search(spark, rows, rows, 3)
        == []
    )
    with pytest.raises(InputError, match="at least 1"):
        run_top_k_search(spark, rows, rows, 0)
