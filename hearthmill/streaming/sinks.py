"""Checkpointed streaming jobs that maintain an output table and can be stopped and resumed at any point."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State grows with every distinct key, so use RocksDB to keep it on disk instead of on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a query can copy them at startup."""
    with _START_LOCK:
        missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink. All recovery state is kept in `folder`, which must be on shared storage."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    table: Callable[[], DataFrame]
    settings: Mapping[str, str] | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with a trigger such as processingTime='1 minute'."""
        with _temporary_conf_defaults(
            self.spark, {**_STATE_STORE_SETTINGS, **(self.settings or {})}
        ):
            return (
                self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.table()


def build_append_job(stream: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that appends to <output_dir>/table. The file sink's metadata log guarantees exactly-once output."""
    spark = stream.sparkSession
    path = f"{output_dir}/table"
    writer = stream.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark,
        output_dir,
        writer,
        lambda: spark.read.schema(stream.schema).parquet(path),
    )


def build_update_job(
    stream: DataFrame,
    output_dir: str,
    apply_batch: Callable[[DataFrame, int], object],
    read_output: Callable[[], DataFrame],
    settings: Mapping[str, str] | None = None,
) -> StreamJob:
    """Build a job that passes each micro-batch of new or updated rows to `apply_batch`, which must be idempotent."""
    writer = stream.writeStream.outputMode("update").foreachBatch(apply_batch)
    return StreamJob(stream.sparkSession, output_dir, writer, read_output, settings)
