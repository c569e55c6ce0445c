"""Tests for reading downloaded files. The malformed contents are synthetic test data."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthmill.errors import InputError
from hearthmill.queries import files
from hearthmill.schema import CELL_COLUMNS
from hearthmill.sources import downloads
from hearthmill.sources.file_formats import read_delimited_records, summarize_file
from tests.comparing import assert_same_rows, connect_duckdb
from tests.odd_rows import make_download_file_row


def make_parquet_bytes() -> bytes:
    sink = io.BytesIO()
    pq.write_table(pa.table({"b": [1, 2], "a": ["x", None]}), sink)
    return sink.getvalue()


UNREADABLE_RESULT = ("unreadable", None, None)
FILE_PARSING_CASES = {
    "plain.csv": (b"b,a\n1,2\n1,2\n", ("ok", 2, ["a", "b"])),
    "marked.CSV": (
        b'\xef\xbb\xbf"a",a,B\r\n\r\n"x\r\n""y""",5\' 3"\r\n',
        ("ok", 1, ["B", "a"]),
    ),
    "header-only.txt": (b"\n\na,b", ("ok", 0, ["a", "b"])),
    "tabs.tsv": (b"a,b\tc\n1\t2", ("ok", 1, ["a,b", "c"])),
    "huge-cell.csv": (b"a\n" + b"x" * 500_000, ("ok", 1, ["a"])),
    "empty.csv": (b"", UNREADABLE_RESULT),
    "cut-off.csv": (b'a,b\n1,2\n"never closed', UNREADABLE_RESULT),
    "too-long.csv": (b"a,b\n1,2,\n", UNREADABLE_RESULT),
    "latin.csv": (b"a\n" + b"1\n" * 20_000 + b"caf\xe9", UNREADABLE_RESULT),
    "objects.json": (b'[{"a": 1}, {"b": {"c": 2}}, {}]', ("ok", 3, ["a", "b"])),
    "not-a-number.json": (b'[{"a": NaN}]', UNREADABLE_RESULT),
    "infinite.jsonl": (b'{"a": -Infinity}', UNREADABLE_RESULT),
    "none.json": (b"[]", ("ok", 0, [])),
    "object.json": (b'{"a": 1}', UNREADABLE_RESULT),
    "numbers.json": (b"[1]", UNREADABLE_RESULT),
    "deep.json": (b"[" * 200_000, UNREADABLE_RESULT),
    "half-character.json": (b'[{"\\ud800": 1}]', UNREADABLE_RESULT),
    "lines.jsonl": (
        '{"a": "x\N{LINE SEPARATOR}y"}\r\n\n{"b": 1}'.encode(),
        ("ok", 2, ["a", "b"]),
    ),
    "broken.jsonl": (b'{"a": 1}\n{"a"', UNREADABLE_RESULT),
    "table.parquet": (make_parquet_bytes(), ("ok", 2, ["a", "b"])),
    "cut-off.parquet": (make_parquet_bytes()[:-9], UNREADABLE_RESULT),
    "export.csv.zip": (b"a,b", ("skipped", None, None)),
    "csv": (b"a,b", ("skipped", None, None)),
}


@given(
    st.lists(
        st.lists(st.text('ab ,"\r\n\\é', max_size=6), min_size=3, max_size=3),
        min_size=1,
        max_size=5,
    ),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_round_trip(table, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(table)
    header, records = read_delimited_records(buffer.getvalue().encode())

    assert [header, *records] == table


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"text,beds\na\rb,3\n", [["a\rb", "3"]]),
        (
            b'text,beds\r\n\r"a,\r\r\n"x\ry"\rz,1\r',
            [['\r"a', "\r"], ["x\ry\rz", "1\r"]],
        ),
        (
            b'text,beds\n"Big" house,3\n"a,"b "c,4',
            [["Big house", "3"], ['a,b "c', "4"]],
        ),
    ],
)
def test_parser_splits_only_on_line_feed_and_allows_text_after_closing_quote(
    content, expected
):
    header, records = read_delimited_records(content)

    assert (header, list(records)) == (["text", "beds"], expected)


def test_preview_keeps_first_of_duplicate_columns():
    assert summarize_file(b"a,b,a\n1,2,3", "csv", 3).preview == ['{"a": "1", "b": "2"}']


def test_inventory_reports_summary_or_failure_reason_per_file(
    spark, small_folder, caplog
):
    versions = [
        make_download_file_row(file_id, name, content)
        for file_id, (name, (content, _)) in enumerate(FILE_PARSING_CASES.items())
    ]
    folder = small_folder(download_files=versions)
    inventory = files.inspect_downloads(spark, folder).collect()
    summaries = {
        row.source_file: (row.status, row.row_count, row.column_names)
        for row in inventory
    }
    unreadable_rows = files.unreadable_downloads(spark, folder).collect()
    previews = (
        files.download_previews(spark, folder)
        .where("source_file = 'objects.json'")
        .orderBy("row_no")
        .collect()
    )

    assert summaries == {
        name: summary for name, (_, summary) in FILE_PARSING_CASES.items()
    }
    assert {row.source_file for row in unreadable_rows} == {
        name for name, summary in summaries.items() if summary == UNREADABLE_RESULT
    }
    assert all(
        row.reason and row.is_current and row.source_file in caplog.text
        for row in unreadable_rows
    )
    assert [json.loads(row.record) for row in previews] == [
        {"a": 1},
        {"b": {"c": 2}},
        {},
    ]


def test_all_formats_load_into_common_cell_schema(spark, small_folder, caplog):
    parquet_buffer = io.BytesIO()
    columns = {
        "s": pa.array([""]).dictionary_encode(),
        "l": [[1, None]],
        "raw": [b"\xff"],
        "no": [False],
    }
    pq.write_table(pa.table(columns), parquet_buffer)
    contents = {
        "a.csv": b'a,A,a\n" x\r\n","",hidden\n\n1\n',
        "b.json": b'[{"a": 1, "a": "", "n": null}, {"late": [1.5, {"x": true}]}]',
        "c.jsonl": b'{"a": "1"}\n{"a": 1}\n',
        "d.parquet": parquet_buffer.getvalue(),
        "e.tsv": b"a\n1\n2\t3",
        "f.json": b"[{}, {}]",
        "g.md": b"a\n1",
    }
    folder = small_folder(
        download_files=[
            make_download_file_row(file_id, *file)
            for file_id, file in enumerate(contents.items())
        ]
    )

    assert_same_rows(
        files.load_downloaded_tables(spark, folder).collect(),
        [
            (0, 1, "a", " x\r\n", None),
            (0, 1, "A", None, None),
            (0, 2, "a", "1", None),
            (0, 2, "A", None, None),
            (1, 1, "a", "", None),
            (1, 1, "n", None, None),
            (1, 1, "late", None, None),
            (1, 2, "a", None, None),
            (1, 2, "n", None, None),
            (1, 2, "late", None, '[1.5, {"x": true}]'),
            (2, 1, "a", "1", None),
            (2, 2, "a", None, "1"),
            (3, 1, "s", "", None),
            (3, 1, "l", None, "[1, null]"),
            (3, 1, "no", None, "false"),
            (3, 1, "raw", None, json.dumps(str(b"\xff"))),
        ],
    )
    assert "e.tsv" in caplog.text


def test_uses_only_latest_file_version_even_if_unreadable(spark, small_folder):
    folder = small_folder(
        download_files=[
            make_download_file_row(1, "a.csv", b"text\nnewest", day=3),
            make_download_file_row(2, "a.csv", b"text\nolder", day=2),
            make_download_file_row(3, "b.csv", b"text\nloses the tie"),
            make_download_file_row(
                4, "b.csv", b'beds,text,listPrice,text\n"", wins the tie ,5,second\n2'
            ),
            make_download_file_row(5, "c.csv", b"text\nreplaced"),
            make_download_file_row(6, "c.csv", b'text\n"', day=2),
            make_download_file_row(7, "d.CSV", b"text\nwrong suffix"),
        ]
    )
    columns = ["source_file", "row_no", "state", "text", "list_price", "beds"]
    records_df = files.read_listing_files(spark, folder).select(columns)

    assert_same_rows(
        records_df.collect(),
        [
            ("a.csv", 1, "odd", "newest", None, None),
            ("b.csv", 1, "odd", " wins the tie ", "5", None),
            ("b.csv", 2, "odd", None, None, "2"),
        ],
    )


def test_row_numbers_are_sequential_in_long_file(rows_of):
    content = "beds\n" + "".join(f"{row_no}\n" for row_no in range(1, 25_001))
    records_df = downloads.split_into_records(
        rows_of(
            "download_files", [make_download_file_row(1, "long.csv", content.encode())]
        )
    )

    assert records_df.where("string(row_no) = beds").count() == 25_000


def test_deduplication_compares_extra_columns_regardless_of_name(spark, small_folder):
    content = b"text,beds,state,record_id\nSame.,3,x,1\nSame. ,3.0,x,1\nSame.,3,y,1\nSame.,3,x,\nSame.,3,x\n"
    folder = small_folder(
        download_files=[
            make_download_file_row(1, "a.csv", content),
            make_download_file_row(2, "b.csv", b"beds,text\n3,Same."),
        ]
    )
    listings_df = files.unify_downloaded_listings(spark, folder).select(
        "record_id", "source_file", "state"
    )

    assert_same_rows(
        listings_df.collect(),
        [
            *[(record_id, "a.csv", "odd") for record_id in (1, 2, 3)],
            (4, "b.csv", "odd"),
        ],
    )


def test_jobs_raise_when_there_are_no_input_files(spark, small_folder):
    with pytest.raises(InputError, match="no files"):
        files.inspect_downloads(spark, small_folder(download_files=[]))
    with pytest.raises(InputError, match="no CSV file"):
        files.unify_downloaded_listings(
            spark,
            small_folder(download_files=[make_download_file_row(1, "notes.md", b"")]),
        )


def parse_csv_reference(text: str) -> list[list[str]]:
    """Parse CSV text, matching each cell as an optional quoted part, an unquoted part and a terminator."""
    cell_pattern = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!"))([^,\n]*?)(,|\r?\n|\Z)')
    records, cells, position = [], [], 0
    while position < len(text) or cells:
        if not (match := cell_pattern.match(text, position)):
            raise ValueError("a quote is not closed")
        quoted, unquoted, terminator = match.groups()
        if cells or quoted is not None or unquoted or terminator == ",":
            cells.append((quoted or "").replace('""', '"') + unquoted)
        if cells and terminator != ",":
            records, cells = [*records, cells], []
        position = match.end()
    return records


@pytest.fixture(scope="module")
def parsed_by_hand(folder) -> dict[tuple[str, str, str], list[list[str]]]:
    """Return the header and records of each current, readable CSV file, keyed by (state, dataset, file name)."""
    labels = dict(
        connect_duckdb(folder)
        .sql("SELECT source_dataset, state FROM dataset_labels")
        .fetchall()
    )
    versions = pq.read_table(Path(folder) / "download_files.parquet").to_pylist()
    oldest_first = sorted(versions, key=lambda row: (row["fetched_at"], row["file_id"]))
    latest_contents = {
        (row["source_dataset"], row["source_file"]): row["file_bytes"]
        for row in oldest_first
    }
    parsed_files = {}
    for (dataset, name), content in sorted(latest_contents.items()):
        try:
            table = parse_csv_reference(content.decode("utf-8-sig"))
        except ValueError:
            continue
        if name.endswith(".csv") and table and max(map(len, table)) == len(table[0]):
            parsed_files[labels.get(dataset, dataset), dataset, name] = table
    return parsed_files


def build_expected_lines(parsed_files) -> list[dict]:
    return [
        {
            "source_dataset": dataset,
            "source_file": name,
            "line_id": row_no,
            "state": state,
            **{
                column.replace("listPrice", "list_price"): cell or None
                for column, cell in zip(header, record)
            },
        }
        for (state, dataset, name), (header, *records) in parsed_files.items()
        for row_no, record in enumerate(records, start=1)
    ]


def test_records_match_reference_parser(spark, folder, parsed_by_hand):
    columns = ("source_dataset", "source_file", "line_id", "state", *CELL_COLUMNS)
    expected = [
        [line.get(column) for column in columns]
        for line in build_expected_lines(parsed_by_hand)
    ]

    assert_same_rows(files.read_listing_files(spark, folder).collect(), expected)


def parse_records_reference(content: bytes, file_format: str) -> list[dict]:
    if file_format == "parquet":
        return pq.read_table(pa.BufferReader(content)).to_pylist()
    text = content.decode("utf-8-sig")
    if file_format.startswith("json"):
        return (
            json.loads(text)
            if file_format == "json"
            else [json.loads(line) for line in text.split("\n") if line]
        )
    header, *rows = filter(
        None,
        csv.reader(
            io.StringIO(text, ""), delimiter="\t" if file_format == "tsv" else ","
        ),
    )
    return [{name: cell or None for name, cell in zip(header, row)} for row in rows]


def test_loaded_cells_match_standard_parsers(spark, data_root):
    folder = str(data_root / "sf0.01")
    contents = (
        pq.read_table(f"{folder}/download_files.parquet")
        .to_pandas()
        .set_index("file_id")
        .file_bytes
    )
    expected = [
        (
            file.file_id,
            row_no,
            name,
            value if isinstance(value, str) else None,
            not isinstance(value, str | None),
        )
        for file in files.inspect_downloads(spark, folder)
        .where("status = 'ok'")
        .collect()
        for row_no, record in enumerate(
            parse_records_reference(contents[file.file_id], file.file_format), start=1
        )
        for name, value in (dict.fromkeys(file.column_names) | record).items()
    ]
    cells_df = files.load_downloaded_tables(spark, folder).selectExpr(
        "* EXCEPT (other_value)", "other_value IS NOT NULL"
    )

    assert_same_rows(cells_df.collect(), expected)


def test_inventory_and_presence_matrix_match_reference_counts(
    spark, folder, parsed_by_hand
):
    files_by_state = defaultdict(dict)
    for (state, dataset, name), table in parsed_by_hand.items():
        files_by_state[state][dataset, name] = table
    column_counts = {
        state: Counter(name for table in state_files.values() for name in set(table[0]))
        for state, state_files in files_by_state.items()
    }
    all_columns = {name for names in column_counts.values() for name in names}

    assert_same_rows(
        files.state_file_inventory(spark, folder).collect(),
        [
            (
                state,
                len({dataset for dataset, _ in state_files}),
                len(state_files),
                sum(len(table) - 1 for table in state_files.values()),
                len(column_counts[state]),
                min(state_files)[1],
            )
            for state, state_files in files_by_state.items()
        ],
    )
    assert_same_rows(
        files.schema_presence_matrix(spark, folder).collect(),
        [
            (
                state,
                name,
                len(state_files),
                column_counts[state][name],
                name in column_counts[state],
            )
            for state, state_files in files_by_state.items()
            for name in all_columns
        ],
    )
