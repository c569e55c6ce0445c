"""Audit how the wording of each source departs from that of the other sources, and of all, in its language.

A *group* is a language and a source. Its *share* of a term is the smoothed frequency as a whole number of parts per
`scale`, so that every sum is exact. A share depends on a term only through its count, and most terms are rare and have
equal counts. So terms are gathered into *cells* by their counts, and the work is done once per cell.
"""

import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmill.distributed.ordering import top_n_per_group
from hearthmill.distributed.scratch import discard
from hearthmill.errors import InputError
from hearthmill.llm.batches import iter_text_chunks, to_utf8_bytes
from hearthmill.llm.frames import broadcast_if_small, stored, sanitize_utf8

_GROUP_KEYS = ["lang", "source"]
_SOURCES_PER_BLOCK = 128
_CHUNK_BYTES = 2 << 20
# Lower-cases A to Z, and turns all other ASCII characters that are no letters into spaces.
_TERM_TRANSLATION_TABLE = bytes(
    (
        byte
        if byte > 0x7F
        else ord(chr(byte).lower() if chr(byte) in string.ascii_letters else " ")
    )
    for byte in range(256)
)


class Smoothing(NamedTuple):
    """A share is 1 + floor(scale * (count + prior) / (total + prior * vocabulary))."""

    prior: int = 5
    scale: int = 1_000_000_000

    def share(self, count: str, total: str) -> Column:
        # The product outgrows a bigint from about nine billion occurrences on.
        parts = f"CAST({count} + {self.prior:d} AS decimal(19, 0)) * {self.scale:d}BD"
        return F.expr(
            f"1 + {parts} div greatest({total} + {self.prior:d} * vocabulary, 1)"
        )


def source_divergence(
    documents: DataFrame,
    min_docs: int = 30,
    top_terms: int = 50,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """For each group, the distance to every other source of its language, and the terms that it overuses most.

    Terms are runs of letters A to Z, in lower case, and of characters outside ASCII. A language's vocabulary is the
    terms in at least `min_docs` of its documents. Returns lang, source, `part`, `item`, `value` and `rank`:

    - In the part 'pair', an item is another source, and its value the sum of the differences of all shares.
    - In the part 'term', an item is one of the `top_terms` that the group uses, and has a larger share of than the
      whole language. Its value is the excess.

    Ranks count from 1 in each group and part, by falling value and then by the item's bytes.

    A null text, lang or source is the empty one, and bytes that are not UTF-8 are U+FFFD. Texts of any length are
    counted whole, and repeated rows each count. A group without terms still has its pairs, whose value is 0 if the
    vocabulary is empty. Further columns are ignored, whatever their names. An empty table gives no rows.
    """
    if smoothing.prior < 1 or not 1 <= smoothing.scale <= 10**15:
        raise InputError(
            "The prior must be at least 1, and the scale between 1 and 10^15."
        )
    texts = documents.select(
        *[sanitize_utf8(name).alias(name) for name in (*_GROUP_KEYS, "text")]
    )
    terms = _count_vocabulary_terms(texts, min_docs)
    cells = stored(
        terms.groupBy(*_GROUP_KEYS, "count", "lang_count").agg(
            F.count("*").alias("multiplicity")
        ),
        "cells",
    )
    groups = broadcast_if_small(_compute_group_stats(texts, terms, cells, smoothing))

    pairs = _compute_pairwise_distances(terms, cells, groups, smoothing).withColumn(
        "part", F.lit("pair")
    )
    overused = _rank_overused_terms(
        terms, cells, groups, smoothing, top_terms
    ).withColumn("part", F.lit("term"))
    return pairs.unionByName(overused).select(
        *_GROUP_KEYS, "part", "item", "value", F.col("rank").cast("int")
    )


def _count_vocabulary_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """One row per group and term of the vocabulary that it uses, with the `count` there and the `lang_count`.

    Most terms are too rare to be kept. The vocabulary is settled first, so those are never added up per group.
    """
    schema = "lang string, source string, term string, count bigint, docs bigint"
    tallies = stored(texts.mapInArrow(_count_terms, schema), "tallies")
    totals = tallies.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"), F.sum("docs").alias("docs")
    )
    # Stored, the vocabulary has a known size, so it is broadcast only within the session's limit for that.
    vocabulary = stored(
        totals.filter(F.col("docs") >= min_docs).drop("docs"), "vocabulary"
    )
    kept = tallies.join(vocabulary, ["lang", "term"]).groupBy(
        *_GROUP_KEYS, "term", "lang_count"
    )
    terms = stored(kept.agg(F.sum("count").alias("count")), "kept-terms")
    discard(tallies, vocabulary)
    return terms


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per chunk of documents, each group's terms with their occurrences and their number of documents."""
    for batch in batches:
        langs, sources = (
            batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in _GROUP_KEYS
        )
        _, first_rows, groups = np.unique(
            langs * len(batch) + sources, return_index=True, return_inverse=True
        )
        # With the documents of a group side by side, few of its terms are reported by more than one chunk.
        order, done = np.argsort(groups), 0
        for texts in iter_text_chunks(batch["text"].take(order), _CHUNK_BYTES):
            content, offsets = to_utf8_bytes(texts)
            buffers = pa.py_buffer(offsets), pa.py_buffer(
                content.tobytes().translate(_TERM_TRANSLATION_TABLE)
            )
            lists = pc.ascii_split_whitespace(
                pa.LargeStringArray.from_buffers(len(texts), *buffers)
            )
            tokens = lists.flatten().dictionary_encode()
            width = len(tokens.dictionary)

            by_document = (
                pc.list_parent_indices(lists).to_numpy() * width
                + tokens.indices.to_numpy()
            )
            uses, occurrences = np.unique(by_document, return_counts=True)
            by_group = groups[order[done + uses // width]] * width + uses % width
            keys, key_of_use = np.unique(by_group, return_inverse=True)
            tallies = pa.record_batch(
                {
                    **{
                        name: batch[name].take(first_rows[keys // width])
                        for name in _GROUP_KEYS
                    },
                    "term": tokens.dictionary.take(keys % width).cast(pa.string()),
                    "count": np.bincount(key_of_use, occurrences).astype(np.int64),
                    "docs": np.bincount(key_of_use),
                }
            )
            done += len(texts)
            yield tallies.filter(pc.not_equal(tallies["term"], ""))


def _compute_group_stats(
    texts: DataFrame, terms: DataFrame, cells: DataFrame, smoothing: Smoothing
) -> DataFrame:
    """One row per group: its `total`, the share of a term that it leaves `unused`, and the figures of its language."""
    occurring = texts.select(*_GROUP_KEYS, F.lit(0).alias("total"))
    counted = cells.select(*_GROUP_KEYS, F.expr("count * multiplicity AS total"))
    totals = (
        occurring.union(counted)
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("total").alias("total"))
    )
    languages = totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.count("*").alias("sources")
    )
    sizes = terms.groupBy("lang").agg(F.countDistinct("term").alias("vocabulary"))
    described = totals.join(languages.join(sizes, "lang", "left"), "lang").fillna(
        0, ["vocabulary"]
    )
    return stored(
        described.withColumn("unused", smoothing.share("0", "total")), "groups"
    )


def _rank_overused_terms(
    terms: DataFrame,
    cells: DataFrame,
    groups: DataFrame,
    smoothing: Smoothing,
    limit: int,
) -> DataFrame:
    """Rank the cells, and look up only the terms of those that reach into the first `limit` places."""
    excess = smoothing.share("count", "total") - smoothing.share(
        "lang_count", "lang_total"
    )
    valued = (
        cells.join(groups, _GROUP_KEYS)
        .select(*cells.columns, excess.alias("value"))
        .filter("value > 0")
    )

    merged = valued.groupBy(*_GROUP_KEYS, "value").agg(
        F.sum("multiplicity").alias("tied")
    )
    leading = top_n_per_group(merged, _GROUP_KEYS, [F.desc("value")], limit, "place")
    ahead = F.sum("tied").over(
        Window.partitionBy(*_GROUP_KEYS).orderBy("place")
    ) - F.col("tied")
    reaching = leading.select(*_GROUP_KEYS, "value", ahead.alias("ahead")).filter(
        F.col("ahead") < limit
    )
    chosen = stored(valued.join(reaching, [*_GROUP_KEYS, "value"]), "leading-cells")

    members = terms.join(
        broadcast_if_small(chosen), [*_GROUP_KEYS, "count", "lang_count"]
    )
    expanded = top_n_per_group(
        members, [*_GROUP_KEYS, "value"], ["term"], limit, "place"
    )
    return expanded.selectExpr(
        *_GROUP_KEYS, "term AS item", "value", "ahead + place AS rank"
    ).filter(F.col("rank") <= limit)


def _compute_pairwise_distances(
    terms: DataFrame, cells: DataFrame, groups: DataFrame, smoothing: Smoothing
) -> DataFrame:
    """Sum the differences of shares by inclusion and exclusion, so that no row stands for a term that a group lacks.

    Start as if neither source used any term. Each source's cells correct that as if the other still used none, and
    the terms that both use correct it once more. Each part is added up before it is shuffled.
    """
    share = smoothing.share("count", "total").alias("share")
    others = groups.selectExpr("lang", "source AS item", "unused AS other_unused")
    neither = groups.join(others, "lang").filter("source < item")
    neither = neither.withColumn(
        "amount", F.expr("vocabulary * abs(unused - other_unused)")
    )

    by_count = cells.groupBy(*_GROUP_KEYS, "count").agg(
        F.sum("multiplicity").alias("multiplicity")
    )
    one = (
        by_count.join(groups, _GROUP_KEYS)
        .select("*", share)
        .join(others, "lang")
        .filter("source != item")
    )
    one = one.withColumn(
        "amount",
        F.expr(
            "multiplicity * (abs(share - other_unused) - abs(unused - other_unused))"
        ),
    )

    # The sources of a language are dealt into blocks, so that a term that all of them use is shared among tasks.
    blocks = F.ceil(F.col("sources") / _SOURCES_PER_BLOCK)
    used = terms.join(groups, _GROUP_KEYS).select(
        *_GROUP_KEYS, "term", "unused", share, blocks.alias("blocks")
    )
    partners = used.selectExpr(
        "lang",
        "term",
        "pmod(xxhash64(source), blocks) AS block",
        "source AS item",
        "share AS other_share",
        "unused AS other_unused",
    )
    both = used.selectExpr("*", "explode(sequence(0, blocks - 1)) AS block").join(
        partners, ["lang", "term", "block"]
    )
    both = both.filter("source < item").withColumn(
        "amount",
        F.expr("""
        abs(share - other_share) - abs(share - other_unused) - abs(unused - other_share) + abs(unused - other_unused)
    """),
    )

    ends = ["least(source, item) AS low", "greatest(source, item) AS high"]
    amounts = reduce(
        DataFrame.union,
        [part.selectExpr("lang", *ends, "amount") for part in (neither, one, both)],
    )
    distances = amounts.groupBy("lang", "low", "high").agg(
        F.sum("amount").alias("value")
    )
    mirrored = distances.selectExpr(
        "lang", "stack(2, low, high, high, low) AS (source, item)", "value"
    )
    farthest_first = Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    return mirrored.withColumn("rank", F.row_number().over(farthest_first))
