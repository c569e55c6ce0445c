"""Read and write small JSON reports of metrics already aggregated by Spark."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthmill.distributed.lookups import collect_bounded
from hearthmill.sources import filesystem

MAX_REPORT_ROWS = 500_000


def collect_records(metrics_df: DataFrame) -> list[dict]:
    return [
        row.asDict(recursive=True)
        for row in collect_bounded(metrics_df, MAX_REPORT_ROWS, "a report")
    ]


def collect_nested_dict(metrics_df: DataFrame, keys: Sequence[str]) -> dict:
    """Collect rows into a dict nested by `keys`.

    Each leaf is the value of the only non-key column, or a dict of the non-key columns if there are several.
    """
    result: dict = {}
    for record in sorted(
        collect_records(metrics_df), key=lambda record: [record[key] for key in keys]
    ):
        *parent_keys, leaf_key = (record.pop(key) for key in keys)
        node = result
        for parent_key in parent_keys:
            node = node.setdefault(parent_key, {})
        node[leaf_key] = record.popitem()[1] if len(record) == 1 else record
    return result


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    filesystem.write_text(
        spark, path, json.dumps(report, indent=2, ensure_ascii=False) + "\n"
    )


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report as a single row with the given schema, or return an empty DataFrame if it does not exist."""
    if not filesystem.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(
        filesystem.as_pattern(path), multiLine=True, mode="FAILFAST"
    )
