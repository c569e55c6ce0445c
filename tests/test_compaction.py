"""Compaction must bound a batch table's directory count and never lose or duplicate rows, even if interrupted."""

from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from hearthmill.errors import InputError
from hearthmill.sources.batch_table import BatchTable, latest_rows
from tests.comparing import assert_same_rows

SCHEMA = StructType().add("key", "long").add("value", "long")


def add(table: BatchTable, *batch_ids: int) -> None:
    for batch_id in batch_ids:
        table.write(
            table.spark.range(batch_id, batch_id + 1, 1, 1).selectExpr(
                "id % 2 AS key", "id AS value"
            ),
            batch_id,
        )


def write_existing_batches(table: BatchTable, batch_ids: range) -> None:
    for batch_id in batch_ids:
        partition_dir = Path(table.path) / f"batch={batch_id}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            pa.table({"key": [batch_id % 2], "value": [batch_id]}),
            partition_dir / "part-0.parquet",
        )
        (partition_dir / "_SUCCESS").touch()


def build_expected_rows(count: int) -> list[tuple]:
    return [(batch_id % 2, batch_id, batch_id) for batch_id in range(count)]


def list_partition_dirs(table: BatchTable) -> list[str]:
    return sorted(path.name for path in Path(table.path).iterdir() if path.is_dir())


def test_compacts_many_batches_into_few_partitions(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "odd [name]"), SCHEMA, grace_seconds=0)
    for start, stop in [(0, 600), (600, 900), (900, 980), (980, 999)]:
        write_existing_batches(table, range(start, stop))
        table.compact(before=stop)
    add(table, 999)

    assert [part.span for part in table.parts()] == [
        600,
        300,
        80,
        19,
        1,
    ] and table.next_batch() == 1000
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 5
    assert_same_rows(table.read().collect(), build_expected_rows(1000))
    # Directories not created by this run are reported as obsolete but not deleted.
    assert (
        len(table.obsolete_folders()) == 999
        and len(list_partition_dirs(table)) == 999 + 5
    )


def test_writer_enforces_partition_limit_and_deletes_obsolete_dirs(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        SCHEMA,
        partial(latest_rows, keys=["key"]),
        3,
        grace_seconds=0,
    )
    for batch_id in range(9):
        add(table, batch_id)
        assert len(list_partition_dirs(table)) == len(table.parts()) <= 3

    assert_same_rows(table.latest(["key"]).collect(), build_expected_rows(9)[-2:])
    assert table.read().count() < 6 and table.obsolete_folders() == []
    with pytest.raises(InputError, match="is final"):
        add(table, 2)


def test_compaction_does_not_break_in_flight_reads(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, max_folders=2)
    add(table, 0, 1)
    snapshot_df = table.read()
    add(table, 2, 3)

    assert_same_rows(snapshot_df.collect(), build_expected_rows(2))
    assert len(table.parts()) == 2
