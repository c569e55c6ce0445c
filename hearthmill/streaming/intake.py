"""Long-running ingestion of raw lines with bounded state, table compaction and no data loss.

The other streams keep every line in state so that they can accept arbitrarily late data. This one accepts a line only
if it is within the allowed lateness of the maximum event time from earlier batches, so older state can be evicted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthmill.distributed.ordering import top_n_per_group
from hearthmill.errors import InputError
from hearthmill.operators.cleaning import standardize_cells, with_state
from hearthmill.schema import CELL_COLUMNS, FILE_KEY, to_ddl, get_column_types
from hearthmill.sources.batch_table import MAX_FOLDERS, BatchTable
from hearthmill.sources.ledger import Ledger
from hearthmill.streaming.feeds import pre_deduplicate
from hearthmill.streaming.sinks import StreamJob, build_update_job

ALLOWED_LATENESS = timedelta(hours=168)

_LINE_SCHEMA = to_ddl(
    {"line_id": "bigint", "seen_at": "timestamp"}
    | get_column_types(("state", *FILE_KEY, *CELL_COLUMNS))
)
_MICROSECOND = timedelta(microseconds=1)
# Spark's watermark starts at the Unix epoch and would drop pre-1970 lines, so shift event time forward by 2,000 years.
_EVENT_TIME_OFFSET_MICROS = timedelta(days=730_485) // _MICROSECOND
# Evict state during the next batch with data instead of running an empty micro-batch after each one.
_STREAM_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class IntakeTables:
    """Output tables of an intake job: standardized lines, each with the `batch_no` in which it first arrived."""

    def __init__(
        self, spark: SparkSession, output_dir: str, max_folders: int = MAX_FOLDERS
    ):
        self._accepted = BatchTable(
            spark,
            f"{output_dir}/accepted",
            StructType.fromDDL(_LINE_SCHEMA),
            None,
            max_folders,
        )
        self._set_apart = BatchTable(
            spark,
            f"{output_dir}/set_apart",
            StructType.fromDDL(f"{_LINE_SCHEMA}, status string"),
            _keep_first_deliveries,
            max_folders,
        )

    def accepted(self) -> DataFrame:
        return _select_output_columns(
            self._accepted.read().withColumn("status", F.lit("accepted"))
        )

    def set_apart(self) -> DataFrame:
        """Return the quarantined lines, whose status is 'late' or 'undated'.

        The stream cannot distinguish a late line from a late duplicate of one already evicted from state. It writes
        both, and duplicates are removed here by `line_id` at read time, so no batch has to scan earlier output.
        """
        first_deliveries = _keep_first_deliveries(self._set_apart.read())
        return _select_output_columns(
            first_deliveries.join(
                self._accepted.read().select("line_id"), "line_id", "left_anti"
            )
        )

    def all_lines(self) -> DataFrame:
        return self.accepted().union(self.set_apart())

    def add(self, lines: DataFrame, batch_no: int) -> None:
        """Write a batch of lines, routed by `status`. Writing the last batch again overwrites it."""
        self._accepted.write(lines.filter("status = 'accepted'"), batch_no)
        self._set_apart.write(
            lines.filter("status != 'accepted'").dropDuplicates(["line_id"]), batch_no
        )


def build_intake_job(
    lines: DataFrame,
    labels: DataFrame,
    output_dir: str,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    max_folders: int = MAX_FOLDERS,
) -> StreamJob:
    """Build a job that maintains `IntakeTables` in `output_dir`.

    A line's first delivery determines its status; redeliveries have no effect. The status is 'undated' if `seen_at`
    is null, 'late' if it is more than `allowed_lateness` behind the maximum `seen_at` from earlier batches, and
    'accepted' otherwise. A resumed job must use the same `allowed_lateness`.
    """
    spark = lines.sparkSession
    lateness_micros = allowed_lateness // _MICROSECOND
    tables = IntakeTables(spark, output_dir, max_folders)
    progress_log = Ledger(spark, f"{output_dir}/_progress")
    if lateness_micros < 0:
        raise InputError("The allowed delay cannot be negative.")
    if (last_entry := progress_log.latest()) and last_entry.content[
        "delay_micros"
    ] != lateness_micros:
        raise InputError(
            f"The intake at {output_dir} has a delay of {last_entry.content['delay_micros'] * _MICROSECOND}."
        )

    # The watermark lags slightly behind the lateness cutoff so that Spark never drops an on-time line.
    deduplicated_lines = (
        pre_deduplicate(lines.filter("seen_at IS NOT NULL"), "line_id")
        .withColumn(
            "clock",
            F.timestamp_micros(F.unix_micros("seen_at") + _EVENT_TIME_OFFSET_MICROS),
        )
        .withWatermark("clock", f"{lateness_micros // 1000 + 1000} milliseconds")
        .dropDuplicates(["line_id", "clock"])
        .select(*lines.columns, F.lit(True).alias("is_first"))
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_entry = progress_log.latest(before=batch_id)
        batch_no, max_seen_micros = (
            (previous_entry.content[name] for name in ("batch_no", "latest_micros"))
            if previous_entry
            else (0, None)
        )
        is_late = (
            F.lit(False)
            if max_seen_micros is None
            else F.unix_micros("seen_at") < max_seen_micros - lateness_micros
        )
        status = F.when(F.col("is_first"), F.when(~is_late, "accepted")).otherwise(
            F.when(F.isnull("seen_at"), "undated").when(is_late, "late")
        )
        line_struct = F.struct(*lines.columns, "state", "status")
        classified_df = (
            batch_df.withColumn("status", status)
            .select(F.when(F.isnotnull("status"), line_struct).alias("line"))
            .persist()
        )
        try:
            max_seen_expr = F.greatest(
                F.max(F.unix_micros("line.seen_at")),
                F.lit(max_seen_micros).cast("bigint"),
            )
            row_count, max_seen_micros = classified_df.agg(
                F.count("*"), max_seen_expr
            ).first()
            if row_count:
                batch_no += 1
                tables.add(standardize_cells(classified_df.select("line.*")), batch_no)
        finally:
            classified_df.unpersist()
        progress_log.write(
            batch_id,
            {
                "batch_no": batch_no,
                "latest_micros": max_seen_micros,
                "delay_micros": lateness_micros,
            },
        )

    combined_lines = with_state(
        deduplicated_lines.union(lines.withColumn("is_first", F.lit(False))), labels
    )
    return build_update_job(
        combined_lines, output_dir, apply_batch, tables.all_lines, _STREAM_SETTINGS
    )


def _keep_first_deliveries(lines: DataFrame) -> DataFrame:
    return top_n_per_group(lines, ["line_id"], ["batch"], 1, "_rank").drop("_rank")


def _select_output_columns(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "line_id",
        "int(batch) AS batch_no",
        "status",
        "seen_at",
        "state",
        *FILE_KEY,
        *CELL_COLUMNS,
    )
