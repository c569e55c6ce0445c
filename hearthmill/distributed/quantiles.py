"""Exact, linearly interpolated quantiles per group, for groups of any size.

Spark's built-in `percentile` holds all distinct values of a group in one task's memory. This
module range-partitions the value counts instead, and sorts only the partitions that contain a
target rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmill.distributed.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with a non-null `value_col`, and one column per entry in `quantiles`.

    For pre-aggregated input, `weight` names the column of frequency counts.
    """
    counts_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, F.col(value_col).cast("double").alias("_value"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("_count"))
    )
    # Pack the keys into a struct so that comparing them is null-safe.
    partitioned_df = materialize(
        counts_df.repartitionByRange(*keys, "_value").select(
            F.struct(*keys).alias("_group"),
            F.spark_partition_id().alias("_slice"),
            "_value",
            "_count",
        ),
        "value-counts",
    )

    rank_exprs = {
        name: f"{probability}D * (_total - 1)"
        for name, probability in quantiles.items()
    }
    target_partitions_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.sum("_count").alias("_size"))
        .selectExpr(
            "*",
            "sum(_size) OVER (PARTITION BY _group ORDER BY _slice) - _size AS _before",
            "sum(_size) OVER (PARTITION BY _group) AS _total",
        )
        .filter(
            " OR ".join(
                f"(ceil({rank}) >= _before AND {rank} < _before + _size)"
                for rank in rank_exprs.values()
            )
        )
    )
    cumulative_count = F.col("_before") + F.sum("_count").over(
        Window.partitionBy("_group", "_slice").orderBy("_value")
    )
    return (
        partitioned_df.join(target_partitions_df, ["_group", "_slice"])
        .withColumn("_reached", cumulative_count)
        .groupBy("_group")
        .agg(
            *[
                F.expr(_interpolate_at_rank_sql(rank)).alias(name)
                for name, rank in rank_exprs.items()
            ]
        )
        .select("_group.*", *quantiles)
    )


def _interpolate_at_rank_sql(rank: str) -> str:
    """Build the SQL aggregate that interpolates the value at a fractional, zero-based rank."""
    lower = f"min(_value) FILTER (WHERE _reached > floor({rank}))"
    upper = f"min(_value) FILTER (WHERE _reached > ceil({rank}))"
    return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"
