"""Convert small Python collections to Spark literals."""

import json
import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def complex_literal(value: list | tuple | dict, sql_type: str) -> Column:
    """Encode a nested list or dict as a single literal, avoiding one expression node per element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def lookup_index(values: Sequence[str], key: Column) -> Column:
    """Return the index of `key` in the distinct `values`, or null if absent, in constant time per row.

    Spark searches arrays and maps linearly, so the literal is a hash table: an array of small map buckets.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(len(values) or 1)]
    for index, value in enumerate(values):
        buckets[zlib.crc32(value.encode()) % len(buckets)][value] = index
    return complex_literal(buckets, "array<map<string,int>>")[
        (F.crc32(key) % len(buckets)).cast("int")
    ][key]
