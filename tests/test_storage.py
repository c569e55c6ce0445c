"""Tests for table and report storage, and for upserts into the stored clean table."""

import random
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.errors import InputError
from hearthmill.operators.cleaning import with_state
from hearthmill.operators.merging import CleanTable
from hearthmill.schema import FEATURE_TABLE_COLUMNS
from hearthmill.sources import reports, tables
from hearthmill.sources.batch_table import BatchTable
from tests.comparing import assert_same_rows


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic random strings built from characters that commonly break CSV parsing.
    rng = random.Random(1)
    tokens = [*'",\\\n\r \t#\0\N{ZERO WIDTH NO-BREAK SPACE}é🏡a', "\r\n", "null"]
    rows = [
        ("".join(rng.choices(tokens, k=rng.randint(1, 6))), n, rng.random() * 1e9, None)
        for n in range(3000)
    ]
    df = create_local_dataframe(
        spark, rows, "text string, record_id bigint, sqft double, beds double"
    )
    tables.write_parquet_and_csv(df, f"{tmp_path}/t")

    assert sorted(tables.read_table(spark, f"{tmp_path}/t.csv").collect()) == sorted(
        rows
    )


def test_feature_table_is_identical_in_parquet_and_csv(spark, small_features, tmp_path):
    tables.write_parquet_and_csv(small_features.limit(5), f"{tmp_path}/features")
    tables.write_parquet_and_csv(small_features, f"{tmp_path}/features")
    parquet_df = tables.read_listings(
        spark, f"{tmp_path}/features.parquet", FEATURE_TABLE_COLUMNS
    )
    csv_df = tables.read_listings(
        spark, f"{tmp_path}/features.csv", FEATURE_TABLE_COLUMNS
    )

    assert parquet_df.dtypes == csv_df.dtypes == small_features.dtypes
    assert_same_rows(csv_df.collect(), small_features.collect())
    assert_same_rows(parquet_df.collect(), small_features.collect())


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("t.txt", 'beds,text\r\n3,"a, b"\r\n'),
        ("t.TSV", "text\tbeds\na, b\t3\n"),
        ("t.json", '[\n{"text": "a, b", "beds": 3}\n]'),
        ("t.jsonl", '{"text": "a, b", "beds": 3}\n'),
    ],
)
def test_read_table_infers_format_from_extension(spark, tmp_path, name, content):
    (tmp_path / name).write_bytes(content.encode())

    assert_same_rows(
        tables.read_table(spark, str(tmp_path / name)).select("text", "beds").collect(),
        [("a, b", 3.0)],
    )


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_files = [tmp_path / "a.csv", tmp_path / "b.parquet" / "particulars.txt"]
    for path in unrelated_files:
        path.parent.mkdir(exist_ok=True)
        path.write_text("kept")

    for stem in ("a", "b"):
        with pytest.raises(InputError, match="is in the way"):
            tables.write_parquet_and_csv(spark.range(1), f"{tmp_path}/{stem}")
    assert [path.read_text() for path in unrelated_files] == ["kept", "kept"]


def test_read_table_reports_missing_path_and_columns(spark, tmp_path):
    tables.write_parquet_and_csv(spark.range(0), f"{tmp_path}/ids")

    with pytest.raises(InputError, match="not found.*nothing.parquet"):
        tables.read_table(spark, f"{tmp_path}/nothing.parquet")
    with pytest.raises(InputError, match="lacks the columns state, text"):
        tables.read_table(spark, f"{tmp_path}/ids.csv", ["id", "state", "text"])


def test_report_rows_are_nested_by_key_columns(spark):
    rows = [("b", "x", 1, None), ("a", "y", 2, 0.5)]
    metrics_df = create_local_dataframe(
        spark, rows, "part string, item string, n int, mean double"
    )

    assert reports.collect_nested_dict(metrics_df.drop("mean"), ["part", "item"]) == {
        "a": {"y": 2},
        "b": {"x": 1},
    }
    assert reports.collect_nested_dict(metrics_df.drop("part"), ["item"]) == {
        "x": {"n": 1, "mean": None},
        "y": {"n": 2, "mean": 0.5},
    }


def test_batch_table_overwrites_retried_batches_and_ignores_uncommitted_ones(
    spark, tmp_path
):
    schema = "key int, value string"
    table = BatchTable(spark, str(tmp_path / "odd [name]"), StructType.fromDDL(schema))
    assert table.read().count() == 0

    writes = [
        (0, [(1, "old"), (2, "kept")]),
        (1, [(1, "retried")]),
        (1, [(1, "new")]),
        (2, [(1, "cut off")]),
    ]
    for batch_id, rows in writes:
        table.write(create_local_dataframe(spark, rows, schema), batch_id)
    (Path(table.path) / "batch=2" / "_SUCCESS").unlink()

    assert_same_rows(table.latest(["key"]).collect(), [(1, "new", 1), (2, "kept", 0)])
    assert table.read(before=1).count() == 2


def test_merge_preserves_record_ids_and_is_idempotent(spark, rows_of, tmp_path):
    table = CleanTable(spark, str(tmp_path / "clean"))

    def merge_batch(texts_by_line_id: dict[int, str]) -> list[tuple]:
        source_fields = {"source_dataset": "odd", "source_file": "a.csv"}
        records = [
            {"line_id": line_id, "text": text, **source_fields}
            for line_id, text in texts_by_line_id.items()
        ]
        table.merge(
            with_state(rows_of("raw_listings", records), rows_of("dataset_labels", []))
        )
        columns = [
            "record_id",
            "text",
            "has_duplicate_text_within_state",
            "merge_action",
        ]
        return sorted(table.listings().select(columns).collect())

    merge_batch({10: "Copied.", 11: "Echoed.", 12: "Alone.", 13: ""})
    second_batch = {1: "New.", 20: " Copied. ", 21: "ECHOED.", 22: None}
    expected = [
        (1, "Copied.", True, "updated"),
        (2, "Echoed.", True, "updated"),
        (3, "Alone.", False, "unchanged"),
        (4, "", False, "unchanged"),
        (5, "New.", False, "inserted"),
        (6, "ECHOED.", True, "inserted"),
    ]

    assert merge_batch(second_batch) == expected
    assert merge_batch(second_batch) == expected
    assert [row.merge_action for row in merge_batch({30: "new."})] == [
        *["unchanged"] * 4,
        "updated",
        "unchanged",
        "inserted",
    ]
