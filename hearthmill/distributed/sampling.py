"""Deterministic, exact-size sampling based on record ids, independent of row order and partitioning."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmill.distributed.lookups import join_lookup

# Fraction of listings held out from training for evaluation.
HOLDOUT_FRACTION = 0.2


def draw(seed: str, *keys: Column | str) -> Column:
    """Hash each key to a deterministic uniform value in [0, 1). Different seeds give independent values."""
    key_hash = F.xxhash64(F.xxhash64(F.lit(seed), *keys))
    return F.shiftrightunsigned(key_hash, 11) / float(1 << 53)


def simple_random_sample(df: DataFrame, size: int, seed: str) -> DataFrame:
    """Return a uniform sample of `size` listings, or all listings if there are fewer."""
    return df.orderBy(draw(seed, "record_id"), "record_id").limit(size)


def stratified_sample(
    df: DataFrame,
    keys: Sequence[str],
    random_col: str,
    with_quota: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sample exactly `quota` rows from each group, taking those with the lowest values of `random_col`.

    `with_quota` receives one row per group with its `group_size` and must add a `quota` column.

    A first pass counts each group's random values in power-of-two buckets to find the lowest cutoff
    that meets the quota. Only about twice the quota is then sorted, regardless of group size.
    """
    bucketed_df = df.withColumn(
        "_band", F.coalesce(F.floor(F.log2(random_col)), F.lit(-64))
    )
    histogram_df = bucketed_df.groupBy(*keys, "_band").count()
    quotas_df = with_quota(
        histogram_df.groupBy(*keys).agg(F.sum("count").alias("group_size"))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_band")
    ) - F.col("count")
    cutoffs_df = (
        histogram_df.withColumn("_below", preceding_count)
        .join(quotas_df, list(keys))
        .filter("_below < quota")
        .groupBy(*keys, "quota")
        .agg(F.max("_band").alias("_last_band"))
    )
    return (
        join_lookup(bucketed_df, cutoffs_df, keys)
        .filter("_band <= _last_band")
        .withColumn(
            "_rank",
            F.row_number().over(
                Window.partitionBy(*keys).orderBy(random_col, "record_id")
            ),
        )
        .filter("_rank <= quota")
        .select(*df.columns)
    )


def compute_sampling_thresholds(
    df: DataFrame, random_cols: Mapping[str, Column], quota: Column
) -> dict[str, float]:
    """Return, for each sampling pool, the inclusive random-value threshold that selects exactly its quota of rows.

    `random_cols` maps each pool to its random value, which is null for rows outside the pool. `quota` is an
    expression over `group_size`. Empty pools and pools with a quota of 0 are omitted.
    """
    pool_map = F.create_map(
        *[
            col
            for pool, random_col in random_cols.items()
            for col in (F.lit(pool), random_col)
        ]
    )
    exploded_df = df.select(
        "record_id", F.explode(pool_map).alias("pool", "lot")
    ).filter("lot IS NOT NULL")
    sampled_df = stratified_sample(
        exploded_df,
        ["pool"],
        "lot",
        lambda pools_df: pools_df.withColumn("quota", quota),
    )
    return dict(sampled_df.groupBy("pool").max("lot").collect())
