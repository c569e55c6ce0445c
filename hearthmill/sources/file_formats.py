"""Decode a downloaded file, or one split of a large file. Runs on executors.

Spark's built-in readers are unsuitable here: they apply one header to all files, and they repair or drop
individual records, whereas a corrupt file must be rejected as a whole.
"""

import csv
import io
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DELIMITERS = {"csv": ",", "txt": ",", "tsv": "\t"}
FORMATS = (*DELIMITERS, "parquet", "json", "jsonl")

# All exceptions that malformed content can raise. Decoding and JSON errors are ValueErrors.
CONTENT_ERRORS = (
    ValueError,
    csv.Error,
    OverflowError,
    RecursionError,
    OSError,
    pa.ArrowException,
)

CELL_SCHEMA = pa.schema(
    {
        "row_no": pa.int64(),
        **dict.fromkeys(("column_name", "cell_text", "other_value"), pa.string()),
    }
)

# The csv module treats any CR as a record terminator, so a CR outside a CRLF is replaced during parsing
# with a lone surrogate, which cannot occur in decoded text.
_LONE_CR, _CR_STAND_IN = re.compile(r"\r(?!\n)"), "\ud800"
_SURROGATE_PATTERN = re.compile("[\ud800-\udfff]")
_STRING_TYPES = (pa.string(), pa.large_string(), pa.string_view())
_CELLS_PER_BATCH = 1 << 16


class RowGroups(NamedTuple):
    """A range of row groups in a Parquet file."""

    file: BinaryIO
    first: int = 0
    stop: int | None = None


FileContent = bytes | RowGroups


class FileSummary(NamedTuple):
    row_count: int
    column_names: list[str]
    preview: list[str]


def describe_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def read_delimited_records(
    content: bytes, delimiter: str = ","
) -> tuple[list[str], Iterator[list[str]]]:
    """Return the header and data records of a delimited file. Only LF and CRLF terminate a record."""
    lines = _open_text_stream(content)
    if content.count(b"\r") == content.count(b"\r\n"):
        return parse_delimited_lines(lines, delimiter)

    def restore_cr(cells: list[str]) -> list[str]:
        return [cell.replace(_CR_STAND_IN, "\r") for cell in cells]

    header, records = parse_delimited_lines(
        (_LONE_CR.sub(_CR_STAND_IN, line) for line in lines), delimiter
    )
    return restore_cr(header), map(restore_cr, records)


def parse_delimited_lines(
    lines: Iterable[str], delimiter: str
) -> tuple[list[str], Iterator[list[str]]]:
    """Return the header and data records, padding short records with empty cells."""
    records = _split_cells(lines, delimiter)
    header = next(records, None)
    if header is None:
        raise ValueError("the file has no header")

    def pad_records() -> Iterator[list[str]]:
        for record_number, cells in enumerate(records, start=1):
            if len(cells) > len(header):
                raise ValueError(
                    f"record {record_number} has {len(cells)} cells under a header of {len(header)}"
                )
            yield cells + [""] * (len(header) - len(cells))

    return header, pad_records()


def read_json_records(content: bytes, file_format: str) -> Iterator[dict]:
    """Yield the objects of a JSON array or JSON Lines file. For duplicate keys, the last value is kept."""
    if file_format == "jsonl":
        records = (
            _parse_json(line) for line in _open_text_stream(content) if line.strip()
        )
    elif not isinstance(records := _parse_json(content.decode("utf-8-sig")), list):
        raise ValueError("the document is not an array")
    for record_number, record in enumerate(records, start=1):
        if not isinstance(record, dict):
            raise ValueError(f"record {record_number} is not an object")
        yield record


def summarize_file(
    content: FileContent, file_format: str, preview_rows: int
) -> FileSummary:
    """Scan every record and return the row count, column names and preview rows, serialized as JSON objects."""
    if file_format == "parquet":
        return _summarize_parquet(content, preview_rows)
    return _summarize_records(*_read_dict_records(content, file_format), preview_rows)


def read_cell_batches(
    content: FileContent, file_format: str, column_names: Sequence[str], first_row: int
) -> Iterator[pa.RecordBatch]:
    """Unpivot valid content into one `CELL_SCHEMA` row per record and column. Non-string values go in `other_value`."""
    if not column_names:
        return
    batch_size = _CELLS_PER_BATCH // len(column_names) + 1
    if file_format == "parquet":
        chunks = (
            _parquet_to_cell_arrays(batch, column_names)
            for batch in _read_parquet_batches(content, batch_size)[1]
        )
    else:
        records = _read_dict_records(content, file_format)[1]
        chunks = (
            _records_to_cell_arrays(chunk, column_names, file_format in DELIMITERS)
            for chunk in batched(records, batch_size)
        )
    for cell_texts, other_values in chunks:
        column_indices, row_indices = np.divmod(
            np.arange(len(cell_texts)), len(cell_texts) // len(column_names)
        )
        yield pa.record_batch(
            [
                first_row + row_indices,
                pa.array(column_names).take(column_indices),
                cell_texts,
                other_values,
            ],
            schema=CELL_SCHEMA,
        )
        first_row += len(cell_texts) // len(column_names)


def _split_cells(lines: Iterable[str], delimiter: str) -> Iterator[list[str]]:
    """Yield the cells of each record. Text after a closing quote is appended to the cell; an unclosed quote raises."""
    is_exhausted = False

    def track_exhaustion() -> Iterator[str]:
        nonlocal is_exhausted
        yield from lines
        is_exhausted = True

    csv.field_size_limit(2**31 - 1)
    for cells in filter(None, csv.reader(track_exhaustion(), delimiter=delimiter)):
        if is_exhausted:
            raise ValueError("a quote is never closed")
        yield cells


def _read_dict_records(
    content: bytes, file_format: str
) -> tuple[list[str], Iterator[dict]]:
    """Return a text file's declared column names and its records. For duplicate headers, the first column is kept."""
    if file_format not in DELIMITERS:
        return [], read_json_records(content, file_format)
    header, records = read_delimited_records(content, DELIMITERS[file_format])
    column_indices: dict[str, int] = {}
    for index, name in enumerate(header):
        column_indices.setdefault(name, index)
    return header, (
        {name: cells[index] for name, index in column_indices.items()}
        for cells in records
    )


def _parse_json(text: str) -> object:
    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    return json.loads(text, parse_constant=reject_constant)


def _open_text_stream(content: bytes) -> io.TextIOWrapper:
    return io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="\n")


def _summarize_records(
    declared_names: Iterable[str], records: Iterable[dict], preview_rows: int
) -> FileSummary:
    column_names = set(declared_names)
    preview = []
    row_count = 0
    for row_count, record in enumerate(records, start=1):
        column_names.update(record)
        if row_count <= preview_rows:
            preview.append(json.dumps(record, default=str))
    # A JSON key may contain a lone surrogate, which is invalid in UTF-8. Encoding it raises, which rejects the file.
    return FileSummary(row_count, sorted(column_names, key=str.encode), preview)


def _records_to_cell_arrays(
    records: Sequence[dict], column_names: Sequence[str], empty_is_null: bool
) -> tuple[pa.Array, pa.Array]:
    """Return the records' string and non-string values as two arrays in column-major order."""
    values = [record.get(name) for name in column_names for record in records]
    if empty_is_null:
        return pa.array([value or None for value in values], pa.string()), pa.nulls(
            len(values), pa.string()
        )
    cell_texts = [
        _SURROGATE_PATTERN.sub("�", value) if isinstance(value, str) else None
        for value in values
    ]
    other_values = [
        None if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    ]
    return pa.array(cell_texts, pa.string()), pa.array(other_values, pa.string())


def _read_parquet_batches(
    content: FileContent, batch_size: int = 8192
) -> tuple[list[str], Iterator[pa.RecordBatch]]:
    file, first, stop = (
        RowGroups(pa.BufferReader(content)) if isinstance(content, bytes) else content
    )
    # Buffered reads load pages on demand instead of a whole row group at once.
    parquet_file = pq.ParquetFile(file, buffer_size=1 << 20, pre_buffer=False)
    row_groups = list(range(parquet_file.num_row_groups)[first:stop])
    return parquet_file.schema_arrow.names, parquet_file.iter_batches(
        batch_size, row_groups, use_threads=False
    )


def _summarize_parquet(content: FileContent, preview_rows: int) -> FileSummary:
    """Decode every page, as a valid footer does not rule out corruption. Only preview rows become Python objects."""
    (column_names, batches), row_count, preview_records = (
        _read_parquet_batches(content),
        0,
        [],
    )
    for batch in batches:
        batch.validate(full=True)
        for row_index in range(
            min(preview_rows - len(preview_records), batch.num_rows)
        ):
            preview_records.append(
                {
                    name: _to_python_value(
                        batch.column(column_names.index(name)), row_index
                    )
                    for name in column_names
                }
            )
        row_count += batch.num_rows
    return _summarize_records(column_names, preview_records, preview_rows)._replace(
        row_count=row_count
    )


def _parquet_to_cell_arrays(
    batch: pa.RecordBatch, column_names: Sequence[str]
) -> tuple[pa.Array, pa.Array]:
    cell_texts, other_values = [], []
    for column in (
        batch.column(batch.schema.get_all_field_indices(name)[0])
        for name in column_names
    ):
        decoded = (
            column.dictionary_decode()
            if pa.types.is_dictionary(column.type)
            else column
        )
        value_arrays, null_arrays = (
            (cell_texts, other_values)
            if decoded.type in _STRING_TYPES
            else (other_values, cell_texts)
        )
        value_arrays.append(_cast_to_string(decoded))
        null_arrays.append(pa.nulls(len(decoded), pa.string()))
    return pa.concat_arrays(cell_texts), pa.concat_arrays(other_values)


def _cast_to_string(column: pa.Array) -> pa.Array:
    """Cast values to strings with Arrow, falling back to JSON for types such as lists, structs and binary."""
    if "binary" not in str(column.type):
        try:
            return column.cast(pa.string())
        except pa.ArrowException:
            pass
    values = (_to_python_value(column, row_index) for row_index in range(len(column)))
    return pa.array(
        [None if value is None else json.dumps(value, default=str) for value in values],
        pa.string(),
    )


def _to_python_value(column: pa.Array, row_index: int) -> object:
    """Convert a value to Python, or to Arrow's string form if Python cannot represent it, e.g. a date after year 9999."""
    try:
        return column[row_index].as_py()
    except (OverflowError, ValueError):
        return column.slice(row_index, 1).to_string(skip_new_lines=True)
