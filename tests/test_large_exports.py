"""Tests that reading a file in splits gives the same records as reading it whole. All contents are synthetic."""

import gzip
import io
import json
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from hearthmill.errors import InputError
from hearthmill.sources import download_folder, downloads, filesystem, pieces, tables
from hearthmill.sources.borders import DIALECTS, passages
from hearthmill.sources.file_formats import CONTENT_ERRORS, summarize_file
from hearthmill.sources.storage import StoredFile, list_files
from tests.comparing import assert_same_rows
from tests.odd_rows import make_download_file_row

CSV_CELL_SAMPLES = (
    "",
    "3",
    "plain",
    "5' 3\"",
    'a""b',
    '""',
    '""""',
    '"a, b"',
    '"say ""hi"""',
    '"\n"',
    '"ends in a comma,"',
    '"one\r\ntwo\n\n""three"",\n"',
    '"' + "a line without any quote\n" * 40 + '"',
    '"é\n,"',
    "a\rb",
    '\r"c',
    '"Big\n" "house',
)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
SPECIAL_CHAR_TEXT_STRATEGY = st.text('a\\",[]{}é\n', max_size=8)
JSON_VALUE_STRATEGY = st.recursive(
    SPECIAL_CHAR_TEXT_STRATEGY,
    lambda children: st.lists(children)
    | st.dictionaries(SPECIAL_CHAR_TEXT_STRATEGY, children),
    max_leaves=4,
)
JSON_OBJECT_STRATEGY = st.dictionaries(
    SPECIAL_CHAR_TEXT_STRATEGY, st.none() | JSON_VALUE_STRATEGY, max_size=3
)


def generate_random_csv(seed: int, line_terminator: str) -> bytes:
    rng = random.Random(seed)
    records = [
        ",".join(rng.choices(CSV_CELL_SAMPLES, k=rng.randint(1, 3))) for _ in range(400)
    ]
    return line_terminator.join(['"text",beds,"further\ncolumn"', *records]).encode()


def make_json_array_bytes(count: int) -> bytes:
    return json.dumps(
        [
            {"n": n, "text": 'a \\"},{" b\\', "in": [{}, {"x": "]"}]}
            for n in range(count)
        ]
    ).encode()


def make_parquet_bytes(columns: dict) -> bytes:
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink, row_group_size=10)
    return sink.getvalue()


class InMemoryContent(bytes):
    def between(self, start: int, stop: int) -> bytes:
        return self[start:stop]


def parse_in_blocks(content: bytes, file_format: str, block_bytes: int) -> tuple | None:
    """Split and parse a file without Spark. Return its column names and records, or None if it is unreadable."""
    dialect = DIALECTS[file_format]
    size = len(content)
    blocks = [
        passages(dialect, content[start : start + block_bytes], start)
        for start in range(0, size, block_bytes)
    ]
    boundaries = (
        list(pieces.resolve_record_boundaries(dialect, blocks, size))
        if size > block_bytes
        else []
    )
    try:
        ranges = pairwise([0, *boundaries, size]) if boundaries else []
        splits = [
            dialect.framed(InMemoryContent(content), start, stop, stop == size)
            for start, stop in ranges
        ] or [content]
        summaries = [summarize_file(split, file_format, size) for split in splits]
    except CONTENT_ERRORS:
        return None
    return {name for summary in summaries for name in summary.column_names}, [
        record for summary in summaries for record in summary.preview
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.sampled_from(["", BOM, "a,b,c\n", f'{BOM}"a\n",b\r\n']),
    st.text(f'aé,""\n\n\r{BOM}'),
    st.integers(4, 9),
)
def test_split_csv_read_matches_whole_file_read(header, body, block_bytes):
    content = (header + body).encode()

    assert parse_in_blocks(content, "csv", block_bytes) == parse_in_blocks(
        content, "csv", 1 << 20
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(JSON_OBJECT_STRATEGY, max_size=6),
    st.text(f',[]{{}}"\\ {BOM}', max_size=2),
    st.integers(4, 9),
    st.data(),
)
def test_split_json_read_matches_whole_file_read_even_if_corrupt(
    objects, inserted_text, block_bytes, data
):
    texts = {
        "json": json.dumps(objects, ensure_ascii=False),
        "jsonl": "\n".join(map(json.dumps, objects)),
    }
    for file_format, text in texts.items():
        offset = data.draw(st.integers(0, len(text)))
        num_deleted = data.draw(st.integers(0, 2))
        valid = text.encode()
        corrupt = (
            text[:offset] + inserted_text + text[offset + num_deleted :]
        ).encode()

        assert (
            list(map(json.loads, parse_in_blocks(valid, file_format, block_bytes)[1]))
            == objects
        )
        assert parse_in_blocks(corrupt, file_format, block_bytes) == parse_in_blocks(
            corrupt, file_format, 1 << 20
        )


@pytest.fixture
def exports(tmp_path) -> Path:
    valid_csv = generate_random_csv(1, "\n")
    contents = {
        "lf.csv": valid_csv,
        "crlf [1] +%20.csv": b"\xef\xbb\xbf" + generate_random_csv(2, "\r\n") + b"\r\n",
        "late header.csv": b"\n" * 1000 + valid_csv,
        "cut off.csv": valid_csv + b'\n"never closed' + b"\nmore" * 500,
        "long record.csv": valid_csv + b"\n1,2,3,4\n" + valid_csv,
        "latin.csv": valid_csv + b"\ncaf\xe9\n",
        "blank.csv": b"\n" * 500,
    }
    (tmp_path / "north").mkdir()
    for name, content in contents.items():
        (tmp_path / "north" / name).write_bytes(content)
    return tmp_path


@pytest.mark.parametrize("block_bytes", [97, 700])
def test_splits_preserve_records_and_order(spark, exports, block_bytes):
    def read_exports(block_size: int):
        files_df = download_folder.read_csv_exports(spark, str(exports), block_size)
        records_df, unreadable_df = downloads.parse_csv_files(files_df)
        ordered_rows = (
            records_df.orderBy("source_file", "row_no").drop("file_id").collect()
        )
        return (
            files_df.count(),
            ordered_rows,
            sorted(row.source_file for row in unreadable_df.collect()),
        )

    (file_count, *whole_result), (split_count, *split_result) = read_exports(
        pieces.BLOCK_BYTES
    ), read_exports(block_bytes)

    assert file_count == 7 and split_count > 300
    assert (
        whole_result[1] == ["blank.csv", "cut off.csv", "latin.csv", "long record.csv"]
        and len(whole_result[0]) > 1000
    )
    assert split_result == whole_result


def test_split_inventory_and_cells_match_whole_file_read_for_all_formats(
    spark, rows_of, exports
):
    json_array = make_json_array_bytes(50)
    parquet_bytes = make_parquet_bytes({"b": list(range(60)), "a": ["x", None] * 30})
    last_page_offset = (
        pq.read_metadata(pa.BufferReader(parquet_bytes))
        .row_group(5)
        .column(0)
        .data_page_offset
    )
    readable_files = {
        "tabs.TSV": b"a\tb\n" + b'"x\t\n"\t,"y\n' * 99,
        "lines.jsonl": b'{"a": 1}\n' * 99 + b'{"b": 2}',
        "array.json": b"\xef\xbb\xbf " + json_array[:-1] + b', {"late": "\\ud800"}] \n',
        "cases.json": b"[" + b'{"a": 1, "A": 2, "a": "last"},' * 20 + b"{}]",
        "none.json": b"[" + b" " * 200 + b"]",
        "table.parquet": parquet_bytes,
        "nanoseconds.parquet": make_parquet_bytes(
            {"at": pa.array(range(1, 40), pa.timestamp("ns"))}
        ),
        "far future.parquet": make_parquet_bytes(
            {"day": pa.array([0] * 30 + [4_000_000], pa.date32())}
        ),
    }
    corrupt_files = {
        "broken.jsonl": b'{"a": 1}\n' * 99 + b"{",
        "object.json": b'{"rows": ' + json_array + b', "more": ' + json_array + b"}",
        "cut off.json": json_array[:-1],
        "junk.json": json_array + b" junk",
        "two arrays.json": json_array + json_array,
        "last comma.json": json_array[:-1] + b" " * 200 + b",]",
        "number.json": json_array[:-1] + b", 1]",
        "not.parquet": b"no Parquet file at all" * 9,
        "bad page.parquet": parquet_bytes[:last_page_offset]
        + b"\xff" * 9
        + parquet_bytes[last_page_offset + 9 :],
    }
    for name, content in (
        readable_files | corrupt_files | {"notes.md": b"Not an export." * 9}
    ).items():
        (exports / "north" / name).write_bytes(content)

    inventory_df, cells_df = download_folder.load_folder(
        spark, str(exports), block_bytes=101
    )
    rows_by_file = {row.source_file: row for row in inventory_df.collect()}
    versions = [
        make_download_file_row(
            row.file_id, name, (exports / "north" / name).read_bytes()
        )
        for name, row in rows_by_file.items()
    ]
    whole_df = rows_of("download_files", versions)
    select_exprs = ["* EXCEPT (source_dataset, reason)", "reason IS NULL"]

    assert {rows_by_file[name].status for name in readable_files} == {
        "ok"
    } and rows_by_file["notes.md"].status == "skipped"
    assert {rows_by_file[name].status for name in corrupt_files} == {"unreadable"}
    assert "counting from byte" in rows_by_file["long record.csv"].reason
    assert_same_rows(
        inventory_df.selectExpr(select_exprs).collect(),
        downloads.describe_files(whole_df).selectExpr(select_exprs).collect(),
    )
    assert_same_rows(cells_df.collect(), downloads.split_into_cells(whole_df).collect())


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("one line.json", make_json_array_bytes(400)),
        ("groups.parquet", make_parquet_bytes({"n": list(range(4000))})),
    ],
    ids=["json", "parquet"],
)
def test_single_file_is_split_across_partitions(spark, tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    files_df = list_files(spark, str(tmp_path)).withColumn(
        "file_format", downloads.infer_file_format("path")
    )
    splits_df = pieces.repartition_by_size(pieces.plan_file_splits(files_df, 500))

    assert splits_df.count() > 40
    assert (
        splits_df.selectExpr("spark_partition_id()").distinct().count()
        == spark.sparkContext.defaultParallelism
    )


def test_oversized_record_raises_without_being_read(tmp_path):
    (tmp_path / "a.json").write_text("[]")
    split = {
        "path": f"file:{tmp_path}/a.json",
        "file_format": "json",
        "size_bytes": 1 << 40,
        "piece": 0,
        "stop": None,
    }

    with pytest.raises(ValueError, match="a record goes on"), pieces.content_of(split):
        pass


def test_unreachable_storage_is_not_a_content_error():
    with pytest.raises(RuntimeError, match="Cannot open") as exc_info:
        StoredFile("nowhere://host/a.csv")

    assert not isinstance(exc_info.value, CONTENT_ERRORS)


@pytest.mark.parametrize("block_bytes", [4, 1 << 20])
def test_includes_hidden_files_and_lists_and_reads_only_on_executors(
    spark, tmp_path, monkeypatch, block_bytes
):
    names = [
        "ny/a.csv",
        "ny/_b.csv",
        "ny/.c.csv",
        "_old/d.csv",
        "_old/.x/_e.csv",
        "ny/_k=v.csv",
        "ny/_empty+%.csv",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("" if "empty" in name else f"text\n{name}")
    for driver_function in ("matching_paths", "read_start", "size_in_bytes"):
        monkeypatch.delattr(filesystem, driver_function)
    original_fingerprint = download_folder.fingerprint_csv_exports(spark, str(tmp_path))
    records_df, unreadable_df = downloads.parse_csv_files(
        download_folder.read_csv_exports(spark, str(tmp_path), block_bytes)
    )

    actual = records_df.select("source_dataset", "source_file", "text").collect()
    assert_same_rows(actual, [(*name.split("/")[-2:], name) for name in names[:-1]])
    assert [
        (row.source_dataset, row.source_file) for row in unreadable_df.collect()
    ] == [("ny", "_empty+%.csv")]
    (tmp_path / "ny/_b.csv").write_text("text\nchanged")
    assert (
        download_folder.fingerprint_csv_exports(spark, str(tmp_path))
        != original_fingerprint
    )


def test_large_csv_table_is_read_in_parallel(spark, folder, tmp_path):
    path = str(tmp_path / "listings.csv")
    tables.write_csv(spark.read.parquet(f"{folder}/listings.parquet").coalesce(1), path)
    whole_df = tables.read_table(spark, path)
    split_df = tables.read_table(spark, path, block_bytes=20_000)

    assert (whole_df.rdd.getNumPartitions(), whole_df.dtypes) == (1, split_df.dtypes)
    assert (
        split_df.selectExpr("spark_partition_id()").distinct().count()
        >= spark.sparkContext.defaultParallelism
    )
    assert_same_rows(split_df.collect(), whole_df.collect())


@pytest.mark.parametrize("block_bytes", [5, 1 << 20])
def test_read_table_rows_and_errors_are_independent_of_block_size(
    spark, tmp_path, block_bytes
):
    def write_and_read(name: str, content: bytes) -> list:
        (tmp_path / name).write_bytes(content)
        return (
            tables.read_table(spark, str(tmp_path / name), block_bytes=block_bytes)
            .select("text", "beds")
            .collect()
        )

    expected = [("a\rb", 1.0), ("c", 2.0)]
    assert_same_rows(
        write_and_read("old.csv", b'text,beds\r"a\rb",1\r"c",2\r'), expected
    )
    assert_same_rows(
        write_and_read(
            "array.json", b'[{"text": "a\\rb", "beds": 1}, {"beds": 2, "text": "c"}]'
        ),
        expected,
    )
    with pytest.raises(
        PythonException, match="open.csv cannot be read: a quote is never closed"
    ):
        write_and_read("open.csv", b'text,beds\na,1\n"b,2\nc,3\n')
    with pytest.raises(PythonException, match="junk.json cannot be read: Extra data"):
        write_and_read("junk.json", b'[{"text": "a"}, {"beds": 1}] junk')
    with pytest.raises(InputError, match="is not a table"):
        write_and_read("cases.json", b'[{"text": "a"}, {"a": 1, "A": 2}]')


def test_read_table_supports_compression_partitioning_and_varying_column_order(
    spark, tmp_path
):
    contents = {
        "state=A/a.csv": b",text,beds\n0,one,1\n",
        "state=B/b.csv.gz": gzip.compress(b"beds,text\n2,two\n"),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content)
    df = tables.read_table(spark, str(tmp_path), block_bytes=8)

    assert df.columns == ["_c0", "text", "beds", "state"]
    assert_same_rows(df.collect(), [("0", "one", 1.0, "A"), (None, "two", 2.0, "B")])
