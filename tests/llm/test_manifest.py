"""Test manifests and proofs against a pure Python Merkle tree. All documents, including tampered ones, are synthetic."""

import pytest
from pyspark.sql import functions as F

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.errors import InputError
from hearthmill.llm.manifest import (
    build_manifest,
    find_unlisted_documents,
    verify_documents,
)
from tests.comparing import assert_same_rows
from tests.llm.brute_force import (
    root_from_merkle_proof,
    merkle_leaf,
    merkle_proofs,
    with_conflicting_columns,
)
from tests.llm.conftest import DOCUMENT_SCHEMA


def make_document(
    doc_id: int | None,
    source: str | None,
    text: str | None = "one\ntwo",
    lang: str | None = "en",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_documents_df(spark, rows: list[dict]):
    df = create_local_dataframe(
        spark, [list(row.values()) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(df, "hash", "level", "tree", "number", "root")


def collect_tuples(verified_df) -> list[tuple]:
    return [
        (*row[:5], list(map(tuple, row.proof)), *row[6:])
        for row in verified_df.collect()
    ]


def forged(row: dict) -> dict:
    return row | {"text": "forged"} if (row["doc_id"] or 0) % 5 == 1 else row


@pytest.mark.parametrize(("arity", "levels_per_step"), [(3, 1), (2, 3)])
def test_proofs_and_recomputed_roots_match_reference_tree(
    spark, with_settings, many_partitions, arity, levels_per_step
):
    with_settings({"spark.sql.cteRecursionRowLimit": "10"})
    # The last two sources would sort in the opposite order under UTF-16.
    source_counts = {
        "hot": 200,
        "": 1,
        None: 4,
        "Z": 9,
        "a": 10,
        "\N{FULLWIDTH TILDE}": 2,
        "\N{HOUSE BUILDING}": 3,
    }
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    rows = [
        make_document(i * 37 % 1000 - 50, source) for i, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        rows[0],
        make_document(None, "a", None, None),
        make_document(None, "a", ""),
    ]
    rows += [make_document(2000, "a", "é" * 1_000_000)]
    manifest_df = build_manifest(make_documents_df(spark, rows), arity=arity)
    verified_df = verify_documents(
        manifest_df,
        make_documents_df(spark, list(map(forged, rows))),
        levels_per_step=levels_per_step,
    )

    assert_same_rows(
        collect_tuples(verified_df),
        [
            (
                row["doc_id"],
                row["source"],
                merkle_leaf(row),
                subroot,
                root,
                proof,
                root_from_merkle_proof(merkle_leaf(forged(row)), proof),
                forged(row) == row,
            )
            for row, subroot, root, proof in merkle_proofs(rows, arity)
        ],
    )


def test_persisted_manifest_distinguishes_changed_missing_and_added_rows(
    spark, tmp_path
):
    unchanged = make_document(1, "a")
    duplicate_id_row = make_document(1, "a", "twin")
    changed = make_document(None, "b")
    missing = make_document(3, "b")
    build_manifest(
        make_documents_df(spark, [unchanged, duplicate_id_row, changed, missing])
    ).write.parquet(str(tmp_path / "manifest"))
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    unlisted_rows = [
        duplicate_id_row | {"lang": "de"},
        changed | {"source": "a"},
        make_document(4, "a"),
    ]
    incoming_df = make_documents_df(spark, [unchanged, *unlisted_rows])

    result_df = verify_documents(manifest_df, incoming_df).select(
        "leaf", "verified", F.isnull("folded_root")
    )
    assert_same_rows(
        result_df.collect(),
        [
            (merkle_leaf(unchanged), True, False),
            (merkle_leaf(duplicate_id_row), False, False),
            (merkle_leaf(changed), False, False),
            (merkle_leaf(missing), False, True),
        ],
    )
    actual_unlisted = find_unlisted_documents(manifest_df, incoming_df).collect()
    assert_same_rows(
        actual_unlisted, [(row["doc_id"], merkle_leaf(row)) for row in unlisted_rows]
    )


def test_single_document_root_equals_leaf_hash(spark):
    row = make_document(7, None)
    df = make_documents_df(spark, [row])
    leaf = merkle_leaf(row)

    assert collect_tuples(verify_documents(build_manifest(df), df)) == [
        (7, None, leaf, leaf, leaf, [], leaf, True)
    ]


def test_empty_input_returns_no_nodes_or_proofs(spark):
    empty_df = make_documents_df(spark, [])
    manifest_df = build_manifest(empty_df)

    assert manifest_df.count() == verify_documents(manifest_df, empty_df).count() == 0
    with pytest.raises(InputError, match="two children"):
        build_manifest(empty_df, arity=1)
