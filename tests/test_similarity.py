"""Tests for embeddings, clusters and nearest neighbours against a dense linear algebra reference."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.operators import tfidf
from tests import by_hand
from tests.comparing import assert_same_rows

VECTOR_SCHEMA = "record_id bigint, term_ids array<int>, occurrences array<int>, weights array<double>"


@pytest.fixture(scope="module")
def corpus(by_sql) -> pd.Series:
    return by_sql("search_corpus").set_index("record_id").text_clean.sort_index()


def compute_cosine_similarities(corpus: pd.Series, min_docs: int) -> np.ndarray:
    matrix = by_hand.TfIdf(corpus, by_hand.word_terms, min_docs, 12_000).matrix(corpus)
    return matrix @ matrix.T


def generate_random_vectors(spark, count: int, num_terms: int):
    rng = np.random.default_rng(5)
    rows = [
        (
            n,
            sorted(rng.choice(num_terms, 2, replace=False).tolist()),
            [1, 1],
            [0.6, 0.8],
        )
        for n in range(count)
    ]
    return create_local_dataframe(spark, rows, VECTOR_SCHEMA)


def test_tfidf_counts_and_weights_terms_without_explode(spark, capsys):
    texts = [(1, "old barn, a old barn"), (2, "old été"), (3, ""), (4, None)]
    documents_df = create_local_dataframe(
        spark, texts, "record_id bigint, text_clean string"
    )
    vocabulary_df = tfidf.build_vocabulary(
        documents_df, tfidf.VocabularyConfig(min_docs=1, max_terms=3)
    )
    vocabulary_df.explain()
    vectors = sorted(
        tfidf.TermWeighter(vocabulary_df.toArrow()).vectors(documents_df).collect()
    )
    idf = np.log(5 / np.array([2, 3, 2])) + 1

    assert "Generate" not in capsys.readouterr().out
    assert_same_rows(
        vocabulary_df.drop("idf").collect(),
        [("barn", 2, 1), ("old", 3, 2), ("old barn", 2, 1)],
    )
    assert [row[:3] for row in vectors] == [
        (1, [0, 1, 2], [2, 2, 2]),
        (2, [1], [1]),
        (3, [], []),
        (4, [], []),
    ]
    assert vectors[0].weights == pytest.approx(idf / np.linalg.norm(idf))
