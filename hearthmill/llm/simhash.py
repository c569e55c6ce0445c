"""Near-duplicate detection with SimHash, bucketing fingerprints by bit blocks using the pigeonhole principle."""

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmill.errors import InputError
from hearthmill.functions.literals import complex_literal
from hearthmill.llm.components import (
    EDGE_SCHEMA,
    compute_spanning_edges,
    with_component_ids,
)
from hearthmill.llm.frames import pack_columns, stored, unpack_columns

HASH_SEED = 42
MAX_BUCKET_SIZE = 2048

_BUCKET_KEYS = ["mask", "bits"]
_HOT_BUCKET_THRESHOLD = 32
_SHINGLES_PER_BATCH = (1 << 16) - 1
_MAX_BLOCKS_PER_KEY = 4


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. A text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `group` and `component_id` per document, without shuffling text.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. `group` is the minimum fingerprint
    in the connected component, and `component_id` is its minimum `doc_id`, or null if all its ids are null. Null and
    empty texts have fingerprint 0 and are linked as usual. Rows that share an id are fingerprinted independently and
    distinguished by `text_hash`. Duplicate rows are preserved. Extra columns are ignored regardless of their names,
    and empty input produces empty output.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("node")
    rows = stored(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint),
        "simhashes",
    )
    nodes = stored(
        rows.groupBy("node").agg(F.min("doc_id").alias("first_id")),
        "distinct-simhashes",
    )
    components = with_component_ids(
        nodes, find_near_duplicate_edges(nodes.select("node"), max_distance)
    )
    return rows.join(components, "node").select(
        "doc_id",
        "text_hash",
        F.col("node").alias("fingerprint"),
        "group",
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, breaking ties by text hash and then row hash."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    min_id_rows = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    candidates = min_id_rows.groupBy("group", "doc_id", "text_hash").agg(
        F.count("*").alias("rows")
    )
    representatives = stored(
        candidates.groupBy("group")
        .agg(F.min(F.struct("doc_id", "text_hash", "rows")).alias("one"))
        .select("one.*"),
        "kept",
    )
    rows = pack_columns(documents, id=F.col("doc_id"), hash=F.xxhash64("text"))
    join_condition = F.col("id").eqNullSafe(F.col("doc_id")) & (
        F.col("hash") == F.col("text_hash")
    )
    deduped = rows.join(
        representatives.filter("rows = 1").hint("merge"), join_condition, "left_semi"
    ).select("row")
    if not (tied := representatives.filter("rows > 1")).isEmpty():
        min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduped = deduped.union(
            rows.join(tied, join_condition, "left_semi")
            .groupBy("id", "hash")
            .agg(min_hash_row)
            .select("row")
        )
    return unpack_columns(deduped, {})


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, largest_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges that connect all distinct fingerprints (`node`) within Hamming distance `max_distance`.

    Small buckets are self-joined. Each hot bucket, such as one holding many near-duplicates of a page, is compared
    within a single task, which emits a spanning forest instead of every matching pair.
    """
    if not 0 <= max_distance < largest_bucket.bit_length():
        raise InputError(
            f"max_distance must be between 0 and {largest_bucket.bit_length() - 1}."
        )
    members = _assign_buckets(fingerprints, max_distance, largest_bucket)
    small_buckets = members.filter(F.col("count") < _HOT_BUCKET_THRESHOLD)
    pairs = small_buckets.join(
        small_buckets.withColumnRenamed("node", "parent"), _BUCKET_KEYS
    ).filter(
        (F.col("parent") < F.col("node"))
        & (F.bit_count(F.expr("node ^ parent")) <= max_distance)
    )

    def build_spanning_forest(bucket: pa.Table) -> pa.Table:
        nodes = bucket["node"].to_numpy()
        distances = np.bitwise_count((nodes[:, None] ^ nodes).view(np.uint64))
        left_idx, right_idx = np.nonzero(np.triu(distances <= max_distance, 1))
        return pa.table(
            list(compute_spanning_edges(nodes[left_idx], nodes[right_idx])),
            ["node", "parent"],
        )

    hot_buckets = members.filter(F.col("count") >= _HOT_BUCKET_THRESHOLD).groupBy(
        *_BUCKET_KEYS
    )
    return pairs.select("node", "parent").union(
        hot_buckets.applyInArrow(build_spanning_forest, EDGE_SCHEMA)
    )


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` are equal under at least one.

    When split into `max_distance + k` blocks, such fingerprints match on at least k blocks. Each combination of
    k blocks forms a mask. k grows with corpus size so that unrelated fingerprints rarely share a bucket.
    """
    blocks_per_key = 1
    while (
        blocks_per_key < _MAX_BLOCKS_PER_KEY
        and 4 << (64 * blocks_per_key // (max_distance + blocks_per_key))
        < num_fingerprints
    ):
        blocks_per_key += 1
    return [
        sum(blocks)
        for blocks in combinations(
            _split_unmasked_bits(0, max_distance + blocks_per_key), blocks_per_key
        )
    ]


def _split_unmasked_bits(mask: int, num_blocks: int) -> list[int]:
    unmasked = [
        bit
        for bit in (*(1 << position for position in range(63)), -1 << 63)
        if not bit & mask
    ]
    return [
        sum(
            unmasked[
                len(unmasked) * i // num_blocks : len(unmasked) * (i + 1) // num_blocks
            ]
        )
        for i in range(num_blocks)
    ]


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Assign fingerprints to buckets with a `count` of 2 to `max_bucket_size`, so that near-duplicates share a bucket.

    The pigeonhole principle also applies to the bits outside a mask, so oversized buckets are repeatedly split
    on blocks of those bits until they fit.
    """
    masks = complex_literal(
        build_block_masks(fingerprints.count(), max_distance), "array<bigint>"
    )
    members = fingerprints.select("node", F.explode(masks).alias("mask"))
    final_buckets = []
    while True:
        members = members.withColumn("bits", F.expr("node & mask"))
        sizes = stored(
            members.groupBy(*_BUCKET_KEYS).count().filter("count > 1"), "bucket-sizes"
        )
        with_counts = stored(members.join(sizes, _BUCKET_KEYS), "bucket-members")
        final_buckets.append(with_counts.filter(F.col("count") <= max_bucket_size))
        masks_to_split = [
            row.mask
            for row in sizes.filter(F.col("count") > max_bucket_size)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not masks_to_split:
            return reduce(DataFrame.union, final_buckets)
        refined_masks = {
            mask: [
                mask | block for block in _split_unmasked_bits(mask, max_distance + 1)
            ]
            for mask in masks_to_split
        }
        masks = complex_literal(refined_masks, "map<string, array<bigint>>")[
            F.col("mask").cast("string")
        ]
        members = (
            with_counts.filter(F.col("count") > max_bucket_size)
            .select("node", F.explode(masks).alias("mask"))
            .distinct()
        )
