"""Densify reports so that they include every mode or target, even those with no data."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.schema import to_ddl


def complete_grid(
    metrics: DataFrame, zero: Sequence[str] = (), **dimensions: Sequence[str]
) -> DataFrame:
    """Left-join `metrics` onto every combination of the dimensions, filling nulls in the `zero` columns with 0."""
    grid = create_local_dataframe(
        metrics.sparkSession,
        product(*dimensions.values()),
        to_ddl(dict.fromkeys(dimensions, "string")),
    )
    return grid.join(metrics, list(dimensions), "left").fillna(0, list(zero))
