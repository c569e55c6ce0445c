"""Summary metrics for the archive, imputation, price models and clusters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmill.queries import audits, clusters, prices
from hearthmill.queries.inputs import QueryInputs


def recovery_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return imputation totals per mode, with dataset statistics, the best price model and the top clusters."""
    totals = (
        audits.target_scorecard(spark, folder)
        .groupBy("mode")
        .agg(
            *[
                F.sum(column).alias(column)
                for column in (
                    "missing_before",
                    "regex_imputed",
                    "hybrid_model_imputed",
                )
            ],
            F.avg("tolerance_accuracy").alias("avg_accuracy"),
            _single_value_where("is_strongest", "target").alias("strongest_target"),
            _single_value_where("is_weakest", "target").alias("weakest_target"),
        )
    )
    dataset_stats = (
        QueryInputs(spark, folder)
        .features("archived_listings")
        .agg(
            F.count("*").alias("listing_count"),
            F.count_distinct("state").alias("state_count"),
            F.avg(F.col("is_quality_filtered_text").cast("double")).alias(
                "good_text_share"
            ),
        )
    )
    best_model = prices.price_model_metrics(spark, folder).agg(
        _single_value_where("is_best", "model").alias("best_price_model"),
        _single_value_where("is_best", "r2").alias("best_price_r2"),
    )
    top_clusters = clusters.cluster_profiles(spark, folder).agg(
        _single_value_where("price_rank = 1", "cluster_id").alias("dearest_cluster"),
        _single_value_where("size_rank = 1", "cluster_id").alias("largest_cluster"),
    )
    single_row_dfs = {
        "size": dataset_stats,
        "best_model": best_model,
        "leaders": top_clusters,
    }
    overview = totals.withColumns(
        {name: df.select(F.struct("*")).scalar() for name, df in single_row_dfs.items()}
    )
    return overview.select(*totals.columns, *[f"{name}.*" for name in single_row_dfs])


def _single_value_where(condition: str, column: str) -> Column:
    """Build an aggregate that returns `column` from the single row matching `condition`."""
    return F.max(F.when(F.expr(condition), F.col(column)))
