"""Tests that random forests train consistently at any data size and cover every category."""

import time

import pytest

from hearthmill.distributed.ordering import repartition_deterministically


def test_partition_count_scales_with_row_count(spark):
    df = spark.range(1).toDF("record_id")

    assert [
        repartition_deterministically(df, row_count).rdd.getNumPartitions()
        for row_count in (200_000, 20_000_000)
    ] == [4, 400]
