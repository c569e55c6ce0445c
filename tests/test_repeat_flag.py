"""Tests for the query plans used to flag listings with duplicate text."""

import pytest
from pyspark.sql import functions as F

from hearthmill.distributed.membership import BloomFilter
from hearthmill.operators.cleaning import (
    DUPLICATE_TEXT_COLUMN,
    flag_duplicate_texts,
    with_normalized_text,
)


def make_listings_df(spark, text_expr: str):
    return with_normalized_text(
        spark.range(0, 6000, 1, 16).selectExpr(
            "id AS record_id", "'A' AS state", f"{text_expr} AS text"
        )
    )


def get_shuffle_nodes(df, capsys) -> list[str]:
    df.explain("formatted")
    return [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    ]


def test_avoids_shuffle_with_few_duplicates(spark, with_settings, capsys):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    flagged_df = flag_duplicate_texts(
        make_listings_df(
            spark, "if(id < 4, array('Same', 'SAME ', '', '')[id], string(id))"
        )
    )

    assert get_shuffle_nodes(flagged_df, capsys) == []
    assert sorted(
        row.record_id for row in flagged_df.filter(DUPLICATE_TEXT_COLUMN).collect()
    ) == [0, 1]


def test_hot_key_does_not_skew_partitions_with_many_duplicates(
    spark, many_partitions, capsys
):
    listings_df = make_listings_df(
        spark, "array('hot', concat('pair ', id DIV 6), concat('sole ', id))[id % 3]"
    )
    flagged_df = flag_duplicate_texts(listings_df, max_broadcast=10)
    partition_counts = (
        flagged_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(DUPLICATE_TEXT_COLUMN))
        .collect()
    )

    assert (
        flagged_df.filter(f"{DUPLICATE_TEXT_COLUMN} = (record_id % 3 < 2)").count()
        == flagged_df.count()
        == 6000
    )
    assert (
        len(partition_counts) == 16 + 8
        and max(row_count for _, row_count, _ in partition_counts) < 2 * 6000 / 8
    )
    # Only the last eight partitions come from a shuffle. They hold the duplicate pairs, not the hot key or unique texts.
    assert (
        2000
        <= sum(
            row_count
            for partition_id, row_count, _ in partition_counts
            if partition_id >= 16
        )
        < 2000 + 2000 / 50
    )
    assert not any(
        "text_clean" in node for node in get_shuffle_nodes(flagged_df, capsys)
    )


@pytest.mark.parametrize(
    ("max_bytes", "passing_share"), [(1 << 20, 0.006), (25_000, 0.2)]
)
def test_bloom_filter_respects_size_limit_and_has_no_false_negatives(
    spark, max_bytes, passing_share
):
    bloom = BloomFilter(spark.range(50_000), ["id"], 50_000, max_bytes)
    probed_df = bloom.probe(spark.range(250_000).selectExpr("int(id) AS id"), "may")
    positive_rates = dict(
        probed_df.groupBy(F.col("id") < 50_000)
        .agg(F.avg(F.col("may").cast("int")))
        .collect()
    )

    assert 8 * bloom.words == min(max_bytes, 100_000)
    assert positive_rates[True] == 1 and positive_rates[False] < passing_share
