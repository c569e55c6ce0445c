"""Flag rows whose key is in a set, using a broadcast join or a Bloom filter to minimize shuffling."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmill.distributed.lookups import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    join_lookup,
)
from hearthmill.distributed.scratch import materialize

BITS_PER_KEY = 16

_WORDS_PER_PAGE = 16


class BloomFilter:
    """Blocked Bloom filter with no false negatives and a false positive rate of about 0.5% at 16 bits per key.

    All bits for a key are in one 64-bit word, so the filter is built with one aggregation and probed with one
    broadcast join. Its size is capped at `max_bytes`; sets that need more get a higher false positive rate.
    """

    def __init__(
        self,
        members_df: DataFrame,
        on: Sequence[str],
        size: int,
        max_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.words = max(min(math.ceil(size * BITS_PER_KEY / 64), max_bytes // 8), 1)
        self._probes = min(max(round(0.4 * 64 * self.words / max(size, 1)), 1), 6)
        self._hash = F.xxhash64(
            *[F.col(name).cast(members_df.schema[name].dataType) for name in on]
        )
        word_aggs = [
            F.expr(f"bit_or(if(_slot = {slot}, _bits, 0))")
            for slot in range(_WORDS_PER_PAGE)
        ]
        pages_df = (
            self._located(members_df)
            .groupBy("_page")
            .agg(F.array(*word_aggs).alias("_words"))
        )
        self._pages = materialize(pages_df, "bloom-filter")

    def probe(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key may be in the set, without shuffling `df`."""
        joined_df = self._located(df).join(F.broadcast(self._pages), "_page", "left")
        return joined_df.select(
            *df.columns, F.expr("(_words[_slot] & _bits) <=> _bits").alias(output_col)
        )

    def _located(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_hash", self._hash).withColumn(
            "_places", F.xxhash64("_hash")
        )
        word_index = F.pmod("_hash", F.lit(self.words)).cast("int")
        bit_masks = [
            F.expr(f"shiftleft(1L, int(shiftright(_places, {6 * probe}) & 63))")
            for probe in range(self._probes)
        ]
        return hashed_df.withColumns(
            {
                "_page": F.floor(word_index / _WORDS_PER_PAGE),
                "_slot": word_index % _WORDS_PER_PAGE,
                "_bits": reduce(Column.bitwiseOR, bit_masks),
            }
        )


def flag_members(
    df: DataFrame,
    members_df: DataFrame,
    on: Sequence[str],
    flag_col: str,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add `flag_col`: whether a row's key is in `members_df`, a materialized table of keys and their row `count`.

    Sets of up to `max_rows` keys are broadcast. For larger sets, only hot keys are broadcast, and a Bloom filter of
    the rest selects candidate rows for an exact join. Only candidates are shuffled, which bounds skew: no shuffled
    key exceeds 1 / `max_rows` of the total row count.
    """
    size, total_rows = members_df.agg(F.count("*"), F.sum("count")).first()
    is_hot = F.lit(True) if size <= max_rows else F.col("count") > total_rows / max_rows
    hot_keys_df = members_df.filter(is_hot).select(*on, F.lit(True).alias("_is_member"))
    flagged_df = join_lookup(df, hot_keys_df, on, "left", max_rows)
    output_cols = [*df.columns, F.isnotnull("_is_member").alias(flag_col)]
    if size <= max_rows:
        return flagged_df.select(output_cols)

    cold_keys_df = members_df.filter(~is_hot).select(
        *on, F.lit(True).alias("_is_member")
    )
    probed_df = BloomFilter(cold_keys_df, on, size).probe(flagged_df, "_may_be_member")
    is_candidate = F.expr("_may_be_member AND _is_member IS NULL")
    verified_df = (
        probed_df.filter(is_candidate)
        .select(df.columns)
        .join(cold_keys_df.hint("merge"), list(on), "left")
    )
    return (
        probed_df.filter(~is_candidate)
        .select(output_cols)
        .union(verified_df.select(output_cols))
    )
