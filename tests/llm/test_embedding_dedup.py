import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.llm import embedding_dedup, queries
from hearthmill.llm.embedding_dedup import (
    assign_forest_leaves,
    with_near_duplicate_links,
)
from tests.llm.brute_force import least_reachable, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_links(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (
        (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = least_reachable(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, degree, component_ids[i], component_ids[i] == i)
        for i, degree in enumerate(adjacency.sum(axis=1))
    ]


def run_near_duplicate_search(
    spark, vectors: np.ndarray, labels: np.ndarray, **options
) -> list[tuple]:
    vectors_df = create_local_dataframe(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTOR_SCHEMA,
    )
    return sorted(
        map(
            tuple,
            with_near_duplicate_links(vectors_df, **options)
            .drop("embedding", "label")
            .collect(),
        )
    )


@pytest.fixture
def working_tables(monkeypatch) -> dict:
    """Capture the intermediate DataFrames that the search materializes, keyed by label."""
    original_stored = embedding_dedup.stored
    tables = {}

    def spy_stored(df, label):
        tables[label] = original_stored(df, label)
        return tables[label]

    monkeypatch.setattr(embedding_dedup, "stored", spy_stored)
    return tables


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = normalize_rows(rng.standard_normal((800, 48)))
    above = make_vectors_at_cosine(originals[:500], 0.9301, rng)
    below = make_vectors_at_cosine(originals[500:], 0.9299, rng)
    vectors = np.vstack([originals, 5 * above, below])
    labels = np.zeros(len(vectors), int)
    actual = np.array(run_near_duplicate_search(spark, vectors, labels, leaf_size=128))
    exact = np.array(brute_force_links(vectors, labels))

    assert (actual[:, 1] <= exact[:, 1]).all() and exact[:, 1].sum() == 1000
    assert actual[:, 1].sum() >= 990


def test_link_counts_are_exact_for_dense_cluster_duplicates_and_chain(
    spark, many_partitions, working_tables
):
    rng = np.random.default_rng(1)
    random_vectors = normalize_rows(rng.standard_normal((500, 24)))
    dense_cluster = make_vectors_at_cosine(
        np.repeat(random_vectors[:1], 1200, axis=0), 0.999, rng
    )
    chain = [random_vectors[1:2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.95, rng))
    vectors = np.vstack(
        [
            random_vectors,
            dense_cluster,
            np.repeat(dense_cluster[:1], 40, axis=0),
            *chain,
            random_vectors[:3],
        ]
    )
    labels = (np.arange(len(vectors)) >= len(vectors) - 3).astype(int)

    assert run_near_duplicate_search(spark, vectors, labels) == brute_force_links(
        vectors, labels
    )
    large_leaves_df = working_tables["core-sizes"].where("count >= 1200")
    assert (
        large_leaves_df.where("in_core >= 1200").count() > large_leaves_df.count() / 2
    )
    cells_df = working_tables["counting-cells"]
    assert 1200 < cells_df.count() == cells_df.select("node").distinct().count() < 1300


def test_large_sparse_component_is_counted_per_leaf(spark, working_tables):
    rng = np.random.default_rng(4)
    chain = [normalize_rows(rng.standard_normal((1, 24)))]
    for _ in range(2500):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    vectors = np.vstack(chain)
    labels = np.zeros(len(chain), int)

    assert run_near_duplicate_search(
        spark, vectors, labels, leaf_size=128
    ) == brute_force_links(vectors, labels)
    assert working_tables["cell-sizes"].where("count > 128").isEmpty()


def test_leaves_overlap_and_respect_size_limit(spark):
    vectors = np.random.default_rng(2).standard_normal((600, 16)) + 1
    schema = "node bigint, vector array<double>, label int, length int"
    vectors_df = create_local_dataframe(
        spark, [(i, vector, 0, 16) for i, vector in enumerate(vectors.tolist())], schema
    )
    leaves = assign_forest_leaves(vectors_df, 0.93, 200, 0.5).toArrow().to_pandas()

    assert (
        leaves.node.nunique() == 600 < len(leaves)
        and leaves.cell.value_counts().max() <= 200
    )


def test_local_and_distributed_splits_produce_same_leaves(spark, many_partitions):
    rng = np.random.default_rng(3)
    random_vectors = normalize_rows(rng.standard_normal((500, 16)))
    vectors = np.vstack(
        [
            random_vectors,
            make_vectors_at_cosine(
                np.repeat(random_vectors[:1], 300, axis=0), 0.99999, rng
            ),
        ]
    )
    schema = "node bigint, vector array<double>, label int, length int"
    vectors_df = create_local_dataframe(
        spark,
        [(i, vector, int(i < 30), 16) for i, vector in enumerate(vectors.tolist())],
        schema,
    )

    def collect_leaves(task_size: int) -> list[list[int]]:
        assignments = (
            assign_forest_leaves(vectors_df, 0.93, 100, 0.5, task_size)
            .toArrow()
            .to_pandas()
        )
        return sorted(sorted(nodes) for _, nodes in assignments.groupby("cell").node)

    assert collect_leaves(1) == collect_leaves(250) == collect_leaves(1000)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unlinked_rows = [
        (10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    unlinked_rows += [
        (1, [1.0, 1.0], None),
        (2, [1.0, 1.0], None),
        (3, [1.0, 1.0, 0.0], 1),
    ]
    linked_rows = [
        (4, [1e300, 1e300], 1),
        (5, [1e-300, 1e-300], 1),
        (5, [1e-300, 1e-300], 1),
        (None, [2.0, 2.1], 1),
    ]
    vectors_df = with_conflicting_columns(
        create_local_dataframe(spark, unlinked_rows + linked_rows, VECTOR_SCHEMA),
        "node",
        "vector",
        "copies",
        "kept",
        "row",
    )
    actual = with_near_duplicate_links(vectors_df).collect()

    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in unlinked_rows]
    expected += [(vec_id, 3, 4, vec_id == 4) for vec_id, *_ in linked_rows]
    assert sorted(((row.vec_id, *row[-3:]) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert {(row.node, row.vector, row.copies) for row in actual} == {
        ("node", "vector", "copies")
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        with_near_duplicate_links(
            create_local_dataframe(spark, [], VECTOR_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_all_pairs_comparison(spark, corpus_folder, tmp_path):
    source_table = pq.read_table(f"{corpus_folder}/embeddings.parquet").sort_by(
        "vec_id"
    )
    rows = source_table.to_pylist()
    rng = np.random.default_rng(5)
    # Inject synthetic near-duplicates above and below the similarity threshold. Some originals get two.
    for i, cosine in enumerate([0.92, 0.94, 0.97, 1.0] * 10):
        (perturbed,) = make_vectors_at_cosine(
            normalize_rows(np.array([rows[i % 30]["embedding"]])), cosine, rng
        ).tolist()
        rows.append(
            rows[i % 30] | {"vec_id": rows[-1]["vec_id"] + 1, "embedding": perturbed}
        )
    augmented_table = pa.Table.from_pylist(rows, source_table.schema)
    pq.write_table(augmented_table, tmp_path / "embeddings.parquet")
    columns = augmented_table.to_pydict()
    exact = brute_force_links(
        np.array(columns["embedding"]), np.array(columns["label"])
    )

    ids = columns["vec_id"]
    expected = [
        (ids[i], degree, ids[component], is_canonical)
        for i, degree, component, is_canonical in exact
    ]
    assert (
        sorted(map(tuple, queries.embedding_duplicates(spark, str(tmp_path)).collect()))
        == expected
    )
    assert sum(degree for _, degree, *_ in exact) >= 60
