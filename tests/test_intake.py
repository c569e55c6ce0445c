"""Tests that the intake stream assigns status by first delivery, evicts old state and recovers from any restart."""

from datetime import UTC, datetime, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hearthmill.queries import streams
from hearthmill.streaming import intake
from hearthmill.streaming.feeds import split_in_scan_order, read_feed

START = datetime(2026, 3, 1, tzinfo=UTC)
WEEK = timedelta(hours=168)
TICK = timedelta(microseconds=1)


@pytest.fixture
def deliver(spark, rows_of, tmp_path):
    """Return a function that writes (line_id, seen_at) pairs as one batch, resumes the job and returns it with its last progress."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def run_batch(*lines: tuple, delay: timedelta = WEEK) -> tuple:
        if lines:
            line_ids, timestamps = zip(*lines)
            table = pa.table(
                {
                    "line_id": line_ids,
                    "seen_at": pa.array(timestamps, pa.timestamp("us", "UTC")),
                }
            )
            pq.write_table(table, feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")
        stream_df = read_feed(spark, str(feed_dir), "raw_listings")
        job = intake.build_intake_job(
            stream_df,
            rows_of("dataset_labels", []),
            str(tmp_path / "job"),
            delay,
            max_folders=2,
        )
        query = job.start(availableNow=True)
        query.awaitTermination()
        return job, query.lastProgress

    return run_batch


def collect_statuses(job) -> list[tuple]:
    return sorted(job.table().select("line_id", "batch_no", "status").collect())


def test_state_retains_only_lines_within_watermark_delay(deliver):
    for month in range(4):
        job, progress = deliver(
            *[(100 * month + i, START + 4 * month * WEEK) for i in range(100)]
        )

    assert progress.stateOperators[0].numRowsTotal == 200
    assert [status for *_, status in collect_statuses(job)] == ["accepted"] * 400


def test_multi_file_table_is_split_in_scan_order(spark, tmp_path):
    for name, ids in {"a": range(3), "b": range(3, 90), "c": range(90, 102)}.items():
        pq.write_table(pa.table({"id": list(ids)}), tmp_path / f"{name}.parquet")
    splits = split_in_scan_order(spark.read.parquet(str(tmp_path)), 4)

    expected = [range(25), range(25, 51), range(51, 76), range(76, 102)]
    assert [
        sorted(row.id for row in split_df.collect()) for split_df in splits
    ] == list(map(list, expected))


def test_empty_input_returns_no_rows(spark, small_folder):
    assert (
        streams.stream_intake_with_late_lines(
            spark, small_folder(raw_listings=[])
        ).collect()
        == []
    )
