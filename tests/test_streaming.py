"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthmill.operators.cleaning import with_normalized_text
from hearthmill.queries import load_duckdb_sql, discover_queries
from hearthmill.queries.inputs import QueryInputs
from hearthmill.sources.batch_table import BatchTable
from hearthmill.streaming import files, lines
from hearthmill.streaming.feeds import backfill, read_feed
from tests.comparing import assert_same_rows, assert_same_table, connect_duckdb
from tests.odd_rows import make_download_file_row

JOBS = {
    "stream_clean_listings": lambda stream_df, labels_df, rules, job_dir: lines.clean_listings(
        stream_df, labels_df, job_dir
    ),
    "stream_daily_quality": lambda stream_df, labels_df, rules, job_dir: lines.daily_quality(
        stream_df, labels_df, job_dir
    ),
    "stream_repeated_texts": lambda stream_df, labels_df, rules, job_dir: lines.repeated_texts(
        stream_df, labels_df, job_dir
    ),
    "stream_fill_stated_values": lines.fill_stated_values,
}


def delete_last_commit(job_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between the sink write and the commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unchanged_by_crash_and_redelivery(spark, data_root, tmp_path, name):
    inputs = QueryInputs(spark, str(data_root / "sf0.001"))
    feed_dir = tmp_path / "feed"
    job_dir = tmp_path / "job"
    raw_listings = pq.read_table(inputs.path("raw_listings"))
    shuffled = raw_listings.take(
        np.random.default_rng(2).permutation(raw_listings.num_rows)
    )
    feed_dir.mkdir()

    def run_job():
        stream_df = read_feed(spark, str(feed_dir), "raw_listings")
        return JOBS[name](
            stream_df,
            inputs.table("dataset_labels"),
            inputs.amenity_rules(),
            str(job_dir),
        ).catch_up()

    pq.write_table(shuffled[:150], feed_dir / "first.parquet")
    run_job()
    delete_last_commit(job_dir)
    pq.write_table(shuffled[100:], feed_dir / "second.parquet")

    assert_same_table(
        run_job().toArrow(),
        connect_duckdb(inputs.folder).sql(load_duckdb_sql(name)).to_arrow_table(),
    )


def test_stream_uses_rocksdb_state_store_and_preserves_session_config(
    spark, rows_of, data_root, tmp_path
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    original_conf = spark.conf.getAll
    stream_df = read_feed(spark, str(feed_dir), "raw_listings")
    job = lines.clean_listings(
        stream_df, rows_of("dataset_labels", []), str(tmp_path / "job")
    )
    query = job.start(processingTime="100 milliseconds")
    try:
        pq.write_table(
            pq.read_table(data_root / "sf0.001" / "raw_listings.parquet")[:1],
            tmp_path / "line.parquet",
        )
        (feed_dir / "line.parquet").hardlink_to(tmp_path / "line.parquet")
        query.processAllAvailable()
    finally:
        query.stop()

    assert job.table().count() == 1 and spark.conf.getAll == original_conf
    assert "RocksDB" in (tmp_path / "job" / "checkpoint" / "offsets" / "0").read_text()


def test_upsert_applies_newer_file_versions_and_ignores_older_ones(
    spark, rows_of, tmp_path
):
    feed_dir = tmp_path / "feed"
    job_dir = tmp_path / "job"
    feed_dir.mkdir()

    def run_batch(*versions: dict) -> list:
        pq.write_table(
            pa.Table.from_pylist(versions),
            feed_dir / f"{versions[0]['file_id']}.parquet",
        )
        stream_df = read_feed(spark, str(feed_dir), "download_files")
        job = files.current_records(
            stream_df, rows_of("dataset_labels", []), str(job_dir)
        )
        return sorted(job.catch_up().select("source_file", "file_id", "text").collect())

    assert (
        len(
            run_batch(
                *[
                    make_download_file_row(n, f"{name}.csv", b"text\none\ntwo", day=5)
                    for n, name in enumerate("abcd")
                ]
            )
        )
        == 8
    )
    delete_last_commit(job_dir)
    # The third file is intentionally truncated.
    assert run_batch(
        make_download_file_row(10, "a.csv", b"text\nshorter", day=6),
        make_download_file_row(11, "b.csv", b"text\n", day=6),
        make_download_file_row(12, "c.csv", b'text\n"', day=5),
        make_download_file_row(13, "d.csv", b"text\nlate and old", day=4),
        make_download_file_row(3, "d.csv", b"text\none\ntwo", day=5),
    ) == [("a.csv", 10, "shorter"), ("d.csv", 3, "one"), ("d.csv", 3, "two")]
    assert [
        row.file_id for row in spark.read.parquet(str(job_dir / "unreadable")).collect()
    ] == [12]


@pytest.mark.parametrize(
    ("job", "table"),
    [(lines.repeated_texts, "raw_listings"), (files.current_records, "download_files")],
)
def test_micro_batches_do_not_read_previous_output(
    spark, data_root, tmp_path, monkeypatch, job, table
):
    inputs = QueryInputs(spark, str(data_root / "sf0.001"))
    monkeypatch.delattr(BatchTable, "read")
    query = job(
        backfill(inputs, table), inputs.table("dataset_labels"), str(tmp_path)
    ).start(availableNow=True)
    query.awaitTermination()

    assert query.lastProgress.batchId == 2


def test_streamed_file_records_match_batch_read(spark, folder):
    streamed_df = discover_queries()["stream_upsert_refetched_files"](spark, folder)
    batch_df = discover_queries()["read_listing_files"](spark, folder)

    assert_same_rows(streamed_df.drop("file_id").collect(), batch_df.collect())
