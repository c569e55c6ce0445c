"""Exact top-k inner product search using the No Random Access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2003). Each dimension of a batch of
vectors is a sorted list, which is scanned inwards from both ends because query weights can have either sign. An
unread component lies between its list's two cursors, so every score has a lower and an upper bound. A query stops
scanning once no vector outside its top k has an upper bound that reaches the k-th lower bound. Exact scores are then
computed only for the remaining candidates.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmill.distributed.ordering import top_n_per_group
from hearthmill.errors import InputError
from hearthmill.llm.batches import concat_ranges
from hearthmill.llm.frames import stored

# Approximate sizes, in components, of the vector shard and the query block that each task processes.
SHARD_COMPONENTS = 1 << 22
BLOCK_COMPONENTS = 1 << 20

_RUN_ROWS, _RUN_COMPONENTS = 4096, 1 << 20
_QUERIES_PER_BATCH = 64
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_MAX_EXACT_DOUBLE_INT = 1 << 52


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: float = 1024.0,
    exclude_own: bool = True,
    shard_components: int = SHARD_COMPONENTS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Find the top `k` `vectors` (vec_id, embedding) by inner product for each of the `queries` (query_id, embedding).

    Each component x is quantized to floor(`scale` * x), so scores are integers and do not depend on summation order.
    Returns query_id, rank, vec_id and score, with ties broken by ascending id, nulls last. With `exclude_own`, a
    query does not match rows with the same id.

    Embeddings that are null, or contain a null or non-finite component, are skipped. Shorter embeddings are
    zero-padded, so an empty one scores 0. Components and scores are clamped to the bigint range. Duplicate rows are
    treated separately, both as queries and as matches. Extra columns are ignored regardless of their names, and the
    result is empty if either input is empty.
    """
    if k < 1:
        raise InputError("A search needs a k of at least 1.")
    (query_df, query_size), (vector_df, vector_size) = _quantize_vectors(
        queries, "query_id", scale
    ), _quantize_vectors(vectors, "vec_id", scale)
    num_blocks = math.ceil(query_size / block_components)
    num_shards = math.ceil(
        max(
            vector_size / shard_components,
            vectors.sparkSession.sparkContext.defaultParallelism / num_blocks,
        )
    )

    # Partition by a hash of the serial number, so that duplicate ids or vectors do not cause skew.
    block, shard = (
        F.pmod(F.xxhash64("serial"), F.lit(count)).cast("int")
        for count in (num_blocks, num_shards)
    )
    query_df = query_df.withColumn(
        "tile", F.explode(F.sequence(block * num_shards, (block + 1) * num_shards - 1))
    )
    vector_df = vector_df.withColumn(
        "tile",
        F.explode(
            F.sequence(shard, F.lit(num_blocks * num_shards - 1), F.lit(num_shards))
        ),
    )
    left, right = (
        df.repartitionById(num_blocks * num_shards, "tile").groupBy("tile")
        for df in (query_df, vector_df)
    )

    def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return _search_shard(
            tile_queries, tile_vectors.sort_by("vec_id"), k, exclude_own
        )

    candidates = left.cogroup(right).applyInArrow(
        search_tile, "serial bigint, query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_n_per_group(
        candidates, ["serial"], [F.desc("score"), F.asc_nulls_last("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """One sorted list per dimension, with a cursor at each end. Only components already scanned are known exactly."""

    def __init__(self, vectors: np.ndarray):
        self._owners = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._owners, axis=0)
        self._known = np.zeros_like(vectors)
        self._is_known = np.zeros(vectors.shape, bool)
        self.length, self.depth = len(vectors), 0

    def read_on(self) -> None:
        """Double the scan depth, but read at most half of the remaining entries, where the bounds tighten fastest."""
        step = min(
            self.depth or math.ceil(self.length / 16),
            math.ceil((self.length - 2 * self.depth) / 4),
        )
        entries = np.arange(self.depth, self.depth + step)
        entries = np.concatenate([entries, self.length - 1 - entries])
        np.put_along_axis(
            self._known, self._owners[entries], self._values[entries], axis=0
        )
        np.put_along_axis(self._is_known, self._owners[entries], True, axis=0)
        self.depth += step

    def limits(self) -> np.ndarray:
        """Return, for each vector, the lower bounds of its components followed by their upper bounds."""
        cursors = self._values[self.depth - 1], self._values[-self.depth]
        return np.hstack(
            [np.where(self._is_known, self._known, cursor) for cursor in cursors]
        )


def prune_candidates(
    weights: np.ndarray,
    lists: SortedLists,
    eligible: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Prune each query's row of the `eligible` mask to at most `k` vectors, without dropping any of its top `k`.

    Vectors that cannot reach the query's threshold, a score that `k` others have already reached, may also be pruned.
    """
    positive = np.maximum(weights, 0)
    negative = np.minimum(weights, 0)
    lower_weights = np.hstack([positive, negative])
    upper_weights = np.hstack([negative, positive])
    candidates = eligible.copy()
    while len(
        pending_queries := np.flatnonzero(np.count_nonzero(candidates, axis=1) > k)
    ):
        lists.read_on()
        bounds = lists.limits()
        for batch in map(list, batched(pending_queries, _QUERIES_PER_BATCH)):
            rows = np.flatnonzero(candidates[batch].any(axis=0))
            is_candidate, batch_bounds = candidates[batch][:, rows], bounds[rows].T
            lower, upper = (
                _clip_scores(side[batch] @ batch_bounds)
                for side in (lower_weights, upper_weights)
            )
            # Combine score and row index into a single sort key to break ties.
            lower_key, upper_key = (
                bound * lists.length - rows for bound in (lower, upper)
            )
            kth_key = np.partition(
                np.where(is_candidate, lower_key, -np.inf), -k, axis=1
            )[:, [-k]]
            candidates[np.ix_(batch, rows)] = (
                is_candidate
                & (upper_key >= kth_key)
                & (upper >= thresholds[batch, None])
            )
    return candidates


def _quantize_vectors(
    df: DataFrame, id_column: str, scale: float
) -> tuple[DataFrame, int]:
    """Materialize the valid rows, quantized and given a unique serial number, with their size in components (at least 1)."""
    is_valid = F.forall(
        "embedding",
        lambda value: F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False)),
    )
    quantized = stored(
        df.filter(is_valid).select(
            F.monotonically_increasing_id().alias("serial"),
            F.col(id_column).cast("bigint"),
            F.transform(
                "embedding", lambda value: F.floor(value.cast("double") * scale)
            ).alias("components"),
        ),
        "quantized",
    )
    return quantized, quantized.agg(F.sum(F.size("components") + 1)).first()[0] or 1


def _search_shard(
    queries: pa.Table, vectors: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    """Return each query's top `k` matches within one shard. `vectors` must be sorted by id."""
    query_ids, vec_ids = (
        column.fill_null(0).to_numpy()
        for column in (queries["query_id"], vectors["vec_id"])
    )
    query_has_id, vec_has_id = (
        column.is_valid().to_numpy()
        for column in (queries["query_id"], vectors["vec_id"])
    )
    thresholds = np.full(len(queries), _LOWEST)
    query_idx = vec_idx = score = np.zeros(0, np.int64)

    query_batches = list(_batch_by_length(queries["components"]))
    for vec_rows, vec_batch in _batch_by_length(vectors["components"]):
        for query_rows, weights in query_batches:
            weights, components = _align_operands(weights, vec_batch)
            is_self = (
                (query_ids[query_rows, None] == vec_ids[vec_rows])
                & query_has_id[query_rows, None]
                & vec_has_id[vec_rows]
            )
            candidates = prune_candidates(
                weights,
                SortedLists(components),
                ~(is_self & exclude_own),
                thresholds[query_rows],
                k,
            )
            row, column = np.nonzero(candidates)
            exact_scores = _clip_scores(
                (weights[row] * components[column]).sum(axis=1)
            ).astype(np.int64)

            query_idx, vec_idx, score = np.hstack(
                [
                    [query_idx, vec_idx, score],
                    [query_rows[row], vec_rows[column], exact_scores],
                ]
            )
            order = np.lexsort([vec_idx, ~score, query_idx])
            rank = np.arange(1, len(order) + 1) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            thresholds[query_idx[order[rank == k]]] = score[order[rank == k]]
            query_idx, vec_idx, score = (
                values[order[rank <= k]] for values in (query_idx, vec_idx, score)
            )

    matches = (
        queries.select(["serial", "query_id"])
        .take(query_idx)
        .append_column("vec_id", vectors["vec_id"].take(vec_idx))
    )
    return matches.append_column("score", pa.array(score))


def _batch_by_length(
    vectors: pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ascending row indices and their vectors as a matrix, bucketed by length so padding at most doubles its size."""
    lengths = pc.list_value_length(vectors).to_numpy()
    bit_lengths = np.frexp(lengths)[1]
    for bit_length in np.unique(bit_lengths).tolist():
        bucket = np.flatnonzero(bit_lengths == bit_length)
        batch_size = min(_RUN_ROWS, max(_RUN_COMPONENTS >> bit_length, 1))
        for rows in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            sizes = lengths[rows]
            matrix = np.zeros((len(rows), sizes.max()), np.int64)
            matrix.flat[concat_ranges(np.arange(len(rows)) * sizes.max(), sizes)] = (
                pc.list_flatten(vectors.take(rows))
            )
            yield rows, matrix


def _align_operands(weights: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Truncate both matrices to their shared dimensions, as doubles if all sums stay exact and as Python ints otherwise."""
    width = min(weights.shape[1], vectors.shape[1])
    truncated = weights[:, :width], vectors[:, :width]
    max_magnitude = (
        math.prod(np.abs(matrix.astype(float)).max(initial=0) for matrix in truncated)
        * width
        * len(vectors)
    )
    return tuple(
        matrix.astype(float if max_magnitude < _MAX_EXACT_DOUBLE_INT else object)
        for matrix in truncated
    )


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return scores.clip(_LOWEST, _HIGHEST) if scores.dtype == object else scores
