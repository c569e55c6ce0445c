"""Tests that text models with shared term counts match independently fitted ones and store each text once."""

import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from hearthmill.distributed.sparse import SparseRows, SplitRows

TEXT_STRATEGY = st.text("abé_ .", max_size=14)


def generate_random_texts(count: int) -> list[str]:
    word_ids = (2000 ** np.random.default_rng(0).random((count, 120))).astype(int)
    return [" ".join(f"w{word_id}" for word_id in row) for row in word_ids]


def test_sparse_products_match_dense_products():
    rng = np.random.default_rng(1)
    coordinates = (np.array([[700], [300]]) ** rng.random((2, 30_000))).astype(int)
    sparse = SparseRows.counting(*coordinates, 720, 300)
    dense = sparse.to_dense()
    right = rng.normal(size=(300, 7))
    left = rng.normal(size=(720, 7))

    for matrix in (sparse, SplitRows.of(sparse)):
        assert matrix.times(right) == pytest.approx(dense @ right)
        assert matrix.transposed_times(left) == pytest.approx(dense.T @ left)
    assert np.array_equal(
        sparse.take_rows(np.arange(0, 720, 7)).times(right), sparse.times(right)[::7]
    )


def test_repeated_products_reuse_precomputed_layout(monkeypatch):
    rng = np.random.default_rng(2)
    sparse = SparseRows.counting(
        *(np.array([[700], [300]]) ** rng.random((2, 30_000))).astype(int), 720, 300
    )
    dense = sparse.to_dense()
    right = rng.normal(size=(300, 4))
    split_rows = SplitRows.of(sparse)
    for method_name in ("transposed", "times", "to_dense"):
        monkeypatch.setattr(SparseRows, method_name, None)

    assert split_rows.transposed_times(split_rows.times(right)) == pytest.approx(
        dense.T @ dense @ right
    )
