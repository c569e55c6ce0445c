"""Downloaded export files as DataFrames: their versions, their shapes and their records.

A table of files has one row per fetched version: file_id, source_dataset (the folder), source_file, fetched_at and
file_bytes. The rows of `download_folder` have no bytes, but say which piece of a stored file they stand for.
"""

import logging
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthmill.distributed.lookups import join_lookup
from hearthmill.distributed.memory import release_unused_memory
from hearthmill.distributed.ordering import collect_top_n_per_group
from hearthmill.distributed.scratch import materialize
from hearthmill.schema import CELL_COLUMNS, FILE_KEY
from hearthmill.sources.file_formats import (
    CELL_SCHEMA,
    CONTENT_ERRORS,
    FORMATS,
    read_delimited_records,
    describe_error,
    read_cell_batches,
    summarize_file,
)
from hearthmill.sources.pieces import content_of, iter_rows

log = logging.getLogger(__name__)

# The header under which exports carry each cell.
CELL_HEADERS = {column: column for column in CELL_COLUMNS} | {"list_price": "listPrice"}

PREVIEW_ROWS = 3

_RECORDS_PER_BATCH = 10_000
_MAX_LOGGED_FILES = 20

_FILE_ID_FIELDS = {
    "file_id": pa.int64(),
    "source_dataset": pa.string(),
    "source_file": pa.string(),
}
_FILE_SUMMARY_SCHEMA = pa.schema(
    {
        **_FILE_ID_FIELDS,
        "size_bytes": pa.int64(),
        "file_format": pa.string(),
        "status": pa.string(),
        "row_count": pa.int64(),
        "column_names": pa.list_(pa.string()),
        "preview": pa.list_(pa.string()),
        "reason": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        **_FILE_ID_FIELDS,
        "row_no": pa.int64(),
        **dict.fromkeys(CELL_COLUMNS, pa.string()),
        "further_cells": pa.list_(pa.string()),
        "reason": pa.string(),
    }
)


class ParsedFiles(NamedTuple):
    records: DataFrame
    unreadable: DataFrame


def infer_file_format(name: str) -> Column:
    """The format that a file name's suffix stands for, or null."""
    suffix = F.lower(F.regexp_extract(name, r"\.([^.]*)\z", 1))
    return F.when(suffix.isin(*FORMATS), suffix)


def filter_csv_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("source_file").endswith(".csv"))


def get_latest_file_ids(files: DataFrame) -> DataFrame:
    """The file_id of each file's latest version. The contents are not read."""
    latest = F.max(F.struct("fetched_at", "file_id"))
    return files.groupBy(*FILE_KEY).agg(latest.alias("latest")).select("latest.file_id")


def get_latest_csv_files(files: DataFrame) -> DataFrame:
    exports = filter_csv_files(files)
    return exports.join(get_latest_file_ids(exports), "file_id", "left_semi")


def describe_files(files: DataFrame, preview_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Each file's size, format and status, with its shape and first records, or why it cannot be read."""
    schema = _with_split_field(files, _FILE_SUMMARY_SCHEMA)

    def findings(file: dict) -> dict:
        if file["file_format"] is None:
            return {"status": "skipped"}
        try:
            with content_of(file) as content:
                return {
                    "status": "ok",
                    **summarize_file(
                        content, file["file_format"], preview_rows
                    )._asdict(),
                }
        except CONTENT_ERRORS as error:
            return {
                "status": "unreadable",
                "reason": _format_failure_reason(file, error),
            }

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            described = [
                _get_file_metadata(file, schema) | findings(file)
                for file in iter_rows([batch])
            ]
            yield pa.RecordBatch.from_pylist(described, schema)

    return _select_decode_columns(files).mapInArrow(describe, from_arrow_schema(schema))


def merge_split_summaries(described: DataFrame, preview_rows: int) -> DataFrame:
    """Each file's findings from those on its pieces. One damaged piece makes the file unreadable."""
    totals = described.groupBy(*_FILE_ID_FIELDS, "size_bytes", "file_format").agg(
        F.sum("row_count").alias("row_count"),
        F.expr("min_by(reason, piece) FILTER (WHERE reason IS NOT NULL) AS reason"),
    )
    names = described.select("file_id", F.explode("column_names").alias("name"))
    names = names.groupBy("file_id").agg(
        F.sort_array(F.collect_set("name")).alias("column_names")
    )
    previews = described.select(
        "file_id", "piece", F.posexplode("preview").alias("place", "preview")
    )
    status = "CASE WHEN file_format IS NULL THEN 'skipped' WHEN reason IS NULL THEN 'ok' ELSE 'unreadable' END"
    lists = {name: F.coalesce(name, F.array()) for name in ("column_names", "preview")}
    shape = {"row_count": F.col("row_count"), **lists}
    return (
        totals.join(names, "file_id", "left")
        .join(
            collect_top_n_per_group(
                previews, ["file_id"], ["piece", "place"], preview_rows, "preview"
            ),
            "file_id",
            "left",
        )
        .withColumn("status", F.expr(status))
        .withColumns(
            {
                name: F.when(F.col("status") == "ok", value)
                for name, value in shape.items()
            }
        )
        .select(_FILE_SUMMARY_SCHEMA.names)
    )


def split_into_cells(files: DataFrame) -> DataFrame:
    """One row per record of every readable file and per column of that file, without a shuffle.

    Returns file_id, row_no (from 1), column_name, and the value: as cell_text if it is a string, and else as
    other_value. Both are null if it is absent or null, or an empty cell of a delimited file. A piece must bring
    along the `column_names` of its file, which has to be sound, and the number of `rows_before` it.
    """
    schema = CELL_SCHEMA.insert(0, pa.field("file_id", pa.int64()))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in iter_rows(batches):
            with content_of(file) as content:
                file_format, first_row = file["file_format"], 1 + file.get(
                    "rows_before", 0
                )
                if (names := file.get("column_names")) is None:
                    # Damage may only show at the end, and so may a column.
                    try:
                        names = summarize_file(content, file_format, 0).column_names
                    except CONTENT_ERRORS:
                        continue
                for cells in read_cell_batches(content, file_format, names, first_row):
                    yield cells.add_column(
                        0, "file_id", pa.repeat(file["file_id"], len(cells))
                    )

    return (
        _select_decode_columns(files)
        .where("file_format IS NOT NULL")
        .mapInArrow(split, from_arrow_schema(schema))
    )


def split_into_records(files: DataFrame) -> DataFrame:
    """One row per record of each CSV file, read by its own header; one row with a reason per unreadable file.

    row_no counts from 1 in each file, or in each piece of one.
    """
    schema = _with_split_field(files, _RECORD_SCHEMA)
    return _select_decode_columns(files).mapInArrow(
        partial(_parse_record_batches, schema), from_arrow_schema(schema)
    )


def _parse_record_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Records leave as soon as they fill a batch, so a worker does not hold those of all its files at once."""
    parts, waiting = [], 0
    for file in iter_rows(batches):
        for part in _parse(file, schema):
            parts.append(part)
            waiting += len(part)
            if waiting >= _RECORDS_PER_BATCH:
                yield from pa.Table.from_batches(
                    parts, schema
                ).combine_chunks().to_batches(_RECORDS_PER_BATCH)
                parts, waiting = [], 0
    yield from pa.Table.from_batches(parts, schema).combine_chunks().to_batches(
        _RECORDS_PER_BATCH
    )
    release_unused_memory()


def parse_csv_files(files: DataFrame) -> ParsedFiles:
    """Parse the files once. Unreadable ones give no records; they are logged and listed."""
    parsed = materialize(split_into_records(files), "file-records")
    faults = (
        parsed.where("reason IS NOT NULL")
        .groupBy(*_FILE_ID_FIELDS)
        .agg(F.min("reason").alias("reason"))
    )
    # Stored, the list has a known size, so the join below broadcasts it whenever that is safe.
    unreadable = materialize(faults, "unreadable-files")
    log_unreadable(unreadable)
    # One damaged piece rejects the records of all pieces of its file.
    records = parsed.join(unreadable, "file_id", "left_anti").drop("reason")
    return ParsedFiles(
        _renumber_rows_across_splits(records) if "piece" in files.columns else records,
        unreadable,
    )


def log_unreadable(unreadable: DataFrame) -> None:
    """Warn of the first few unreadable files. The DataFrame itself lists them all."""
    for file in (
        unreadable.select(*FILE_KEY, "reason")
        .orderBy(*FILE_KEY)
        .take(_MAX_LOGGED_FILES)
    ):
        log.warning("Unreadable file %s/%s: %s", *file)


def _select_decode_columns(files: DataFrame) -> DataFrame:
    """What a task needs of each row. A piece has just that already."""
    if "piece" in files.columns:
        return files
    size = F.length("file_bytes").cast("bigint").alias("size_bytes")
    return files.select(
        *_FILE_ID_FIELDS,
        "file_bytes",
        size,
        infer_file_format("source_file").alias("file_format"),
    )


def _with_split_field(files: DataFrame, schema: pa.Schema) -> pa.Schema:
    return (
        schema.append(pa.field("piece", pa.int64()))
        if "piece" in files.columns
        else schema
    )


def _get_file_metadata(file: dict, schema: pa.Schema) -> dict:
    return {name: file[name] for name in schema.names if name in file}


def _format_failure_reason(file: dict, error: Exception) -> str:
    is_later_text = file.get("piece") and file["file_format"] != "parquet"
    return describe_error(error) + (
        f" (counting from byte {file['piece']:,})" if is_later_text else ""
    )


def _renumber_rows_across_splits(records: DataFrame) -> DataFrame:
    keys = ["file_id", "piece"]
    before = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("piece")
    ) - F.col("count")
    starts = records.groupBy(*keys).count().select(*keys, before.alias("before"))
    return (
        join_lookup(records, starts, keys)
        .withColumn("row_no", F.expr("before + row_no"))
        .drop("piece", "before")
    )


def _parse(file: dict, schema: pa.Schema) -> list[pa.RecordBatch]:
    """All records of a file or none: damage may only show at its end."""
    identity = _get_file_metadata(file, schema)
    try:
        with content_of(file) as content:
            header, records = read_delimited_records(content)
        return [
            _build_record_batch(
                identity,
                header,
                chunk,
                schema,
                first_row=1 + index * _RECORDS_PER_BATCH,
            )
            for index, chunk in enumerate(batched(records, _RECORDS_PER_BATCH))
        ]
    except CONTENT_ERRORS as error:
        return [
            pa.RecordBatch.from_pylist(
                [identity | {"reason": _format_failure_reason(file, error)}], schema
            )
        ]


def _build_record_batch(
    file: dict,
    header: list[str],
    records: tuple[list[str], ...],
    schema: pa.Schema,
    first_row: int,
) -> pa.RecordBatch:
    size = len(records)
    places = {
        column: header.index(name)
        for column, name in CELL_HEADERS.items()
        if name in header
    }
    further = [place for place in range(len(header)) if place not in places.values()]
    return pa.RecordBatch.from_pydict(
        {
            **dict.fromkeys(_RECORD_SCHEMA.names, [None] * size),
            **{name: [value] * size for name, value in file.items()},
            **{
                column: [record[place] or None for record in records]
                for column, place in places.items()
            },
            "row_no": range(first_row, first_row + size),
            "further_cells": [
                [record[place] for place in further] for record in records
            ],
        },
        schema,
    )
