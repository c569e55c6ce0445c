"""Row numbering, top-N per group and deterministic partitioning, without sorting a table or group in a single task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmill.distributed.lookups import NUM_SALTS
from hearthmill.distributed.scratch import materialize
from hearthmill.functions.literals import complex_literal

# Every random forest training task shuffles one histogram per node in a tree level, regardless of its row count.
ROWS_PER_FIT_TASK = 50_000

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def numbered(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start`, ordered by `order_by`, which must have no ties.

    The rows are range-partitioned, sorted and materialized, which fixes the partition boundaries.
    Each row number is the row's index within its partition plus the sizes of all preceding partitions,
    so only one count per partition is collected to the driver.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumns({"_slice": F.spark_partition_id(), "_place": row_index}),
        "numbered",
    )
    partition_sizes = dict(indexed_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    row_number = complex_literal(list(offsets), "array<bigint>")[
        F.col("_slice")
    ] + F.col("_place")
    return indexed_df.withColumn(output_col, row_number).drop("_slice", "_place")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based rank in `rank_col`.

    Up to `windowGroupLimitThreshold`, Spark applies the per-group limit before the shuffle. Above it,
    a first top-N pass over salted groups has the same effect.
    """

    def select_top_n(candidates_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_df = df.withColumn(
            "_salt", F.pmod(F.spark_partition_id(), F.lit(NUM_SALTS))
        )
        df = select_top_n(salted_df, [*keys, "_salt"]).drop("_salt")
    return select_top_n(df, keys)


def collect_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    value_col: str,
) -> DataFrame:
    """Return one row per group, with its top `limit` values of `value_col` collected into an ordered array."""
    ranked_df = top_n_per_group(df, keys, order_by, limit, "_rank")
    return ranked_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("_rank", value_col)))[value_col].alias(
            value_col
        )
    )


def get_num_fit_partitions(row_count: int) -> int:
    return max(math.ceil(row_count / ROWS_PER_FIT_TASK), 2)


def repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Partition and sort listings by `record_id` only, because MLlib sampling depends on row position.

    The partition count depends only on the row count, so training produces the same model on any cluster.
    """
    return df.repartition(
        get_num_fit_partitions(row_count), "record_id"
    ).sortWithinPartitions("record_id")
