"""Divide files of any size into splits that tasks can decode independently, the same way as a small file.

Text files are scanned in parallel blocks. Each block reports a scan transition, including its first record boundary,
for every possible starting parser state. Chaining the transitions in file order resolves the actual boundaries.
Parquet files are split between row groups. Only offsets are stored and shuffled: each task reads its split directly
from the file.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthmill.distributed.scratch import materialize
from hearthmill.errors import InputError
from hearthmill.sources.borders import (
    DIALECTS,
    MAX_SPLIT_BYTES,
    Dialect,
    ScanTransition,
    passages,
)
from hearthmill.sources.file_formats import CONTENT_ERRORS, FileContent, RowGroups
from hearthmill.sources.storage import StoredFile

BLOCK_BYTES = 16 << 20

_BYTES_PER_TASK = 128 << 20
_OPENING_COST_BYTES = 256 << 10
_RANGES_PER_BATCH = 10_000
_BLOCK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "file_format": pa.string(),
        "size_bytes": pa.int64(),
        "start": pa.int64(),
        "passages": pa.list_(
            pa.struct(dict.fromkeys(ScanTransition._fields, pa.int64()))
        ),
    }
)
_RANGE_SCHEMA = pa.schema(
    {"path": pa.string(), "piece": pa.int64(), "stop": pa.int64()}
)


def plan_file_splits(
    files: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    dialects: Mapping[str, Dialect] = DIALECTS,
) -> DataFrame:
    """Return one row per split of each file. A small file produces a single split.

    `files` must have `path`, `size_bytes` and `file_format` columns. In the result, `piece` is the split's starting
    byte offset or row group index, and `stop` is its exclusive end, or null for the last split of a file.
    """
    if not 4 <= block_bytes <= MAX_SPLIT_BYTES // 4:
        raise InputError(
            f"A block must have between 4 and {MAX_SPLIT_BYTES // 4:,} bytes."
        )
    large_files = files.where(
        f"size_bytes > {block_bytes:d} AND file_format IS NOT NULL"
    ).select(_BLOCK_SCHEMA.names[:3])
    if large_files.isEmpty():
        return files.selectExpr("*", "0L AS piece", "bigint(NULL) AS stop")

    block_offsets = F.explode(
        F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(block_bytes))
    )
    blocks = repartition_by_size(
        large_files.where("file_format != 'parquet'").withColumn("start", block_offsets)
    )
    scanned_blocks = blocks.mapInArrow(
        partial(_scan_blocks, block_bytes, dialects), from_arrow_schema(_BLOCK_SCHEMA)
    )
    sorted_blocks = scanned_blocks.repartition("path").sortWithinPartitions(
        "path", "start"
    )
    text_ranges = sorted_blocks.mapInArrow(
        partial(_text_split_ranges, dialects), from_arrow_schema(_RANGE_SCHEMA)
    )

    parquet_files = repartition_by_size(large_files.where("file_format = 'parquet'"))
    parquet_ranges = parquet_files.mapInArrow(
        partial(_row_group_ranges, block_bytes), from_arrow_schema(_RANGE_SCHEMA)
    )
    ranges = text_ranges.union(parquet_ranges)
    return materialize(
        files.join(ranges, "path", "left").fillna(0, ["piece"]), "pieces"
    )


def repartition_by_size(splits: DataFrame) -> DataFrame:
    """Repartition by the size of the file data the rows reference, since Spark only sees the small metadata rows."""
    cost = F.least("size_bytes", F.lit(BLOCK_BYTES)) + _OPENING_COST_BYTES
    num_splits, total_cost = splits.agg(F.count("*"), F.sum(cost)).first()
    parallelism = splits.sparkSession.sparkContext.defaultParallelism
    return splits.repartition(
        max(
            min(num_splits, parallelism), math.ceil((total_cost or 1) / _BYTES_PER_TASK)
        )
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Lazily convert rows to dicts one at a time, since each row may contain an entire file."""
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    )


@contextmanager
def content_of(
    split: dict, dialects: Mapping[str, Dialect] = DIALECTS
) -> Iterator[FileContent]:
    """Yield the content to decode: the row's inline `file_bytes` if present, otherwise its split of the stored file."""
    if split.get("file_bytes") is not None:
        yield split["file_bytes"]
        return
    start = split["piece"]
    stop = split["stop"] or split["size_bytes"]
    is_last = split["stop"] is None
    with StoredFile(split["path"]) as file:
        if split["file_format"] == "parquet":
            yield RowGroups(file, start, split["stop"])
        elif stop - start > MAX_SPLIT_BYTES:
            raise ValueError(f"a record goes on for about {stop - start:,} bytes")
        elif start == 0 and is_last:
            yield file.between(start, stop)
        else:
            yield dialects[split["file_format"]].framed(file, start, stop, is_last)


def resolve_record_boundaries(
    dialect: Dialect, blocks: Iterable[Sequence[ScanTransition]], file_size: int
) -> Iterator[int]:
    """Track the parser state across a file's blocks and yield the first record boundary in each, if any."""
    state = depth = 0
    for transitions in blocks:
        state, boundary, boundary_depth, end_depth = transitions[state]
        if (
            boundary is not None
            and boundary < file_size
            and depth + boundary_depth <= dialect.record_depth
        ):
            yield boundary
        depth += end_depth


def _scan_blocks(
    block_bytes: int, dialects: Mapping[str, Dialect], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def scan_block(block: dict) -> dict:
        try:
            with StoredFile(block["path"]) as file:
                content = file.between(block["start"], block["start"] + block_bytes)
        except (FileNotFoundError, PermissionError):
            # Leave the file unsplit; the error is reported when the file is read.
            content = b""
        return block | {
            "passages": passages(
                dialects[block["file_format"]], content, block["start"]
            )
        }

    return (
        pa.RecordBatch.from_pylist(
            list(map(scan_block, batch.to_pylist())), _BLOCK_SCHEMA
        )
        for batch in batches
    )


def _text_split_ranges(
    dialects: Mapping[str, Dialect], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (block for batch in batches for block in batch.to_pylist())
    for (path, file_format, file_size), file_blocks in groupby(
        blocks, itemgetter("path", "file_format", "size_bytes")
    ):
        transitions = (
            [ScanTransition(**transition) for transition in block["passages"]]
            for block in file_blocks
        )
        yield from _boundaries_to_ranges(
            path,
            resolve_record_boundaries(dialects[file_format], transitions, file_size),
        )


def _row_group_ranges(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            with StoredFile(path) as file:
                footer = pq.read_metadata(file)
        except CONTENT_ERRORS:
            continue
        boundaries, split_bytes = [], 0
        for group_index in range(footer.num_row_groups):
            if split_bytes >= block_bytes:
                boundaries.append(group_index)
                split_bytes = 0
            split_bytes += footer.row_group(group_index).total_byte_size
        yield from _boundaries_to_ranges(path, boundaries)


def _boundaries_to_ranges(
    path: str, boundaries: Iterable[int]
) -> Iterator[pa.RecordBatch]:
    for ranges in batched(pairwise(chain([0], boundaries, [None])), _RANGES_PER_BATCH):
        yield pa.record_batch(
            [[path] * len(ranges), *zip(*ranges)], schema=_RANGE_SCHEMA
        )
