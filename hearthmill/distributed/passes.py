"""Multi-pass tree aggregation over a large cached matrix, for iterative solvers."""

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from hearthmill.distributed.memory import release_unused_memory

PartialSums = dict[Hashable, np.ndarray]
BlockAggregator = Callable[[Callable[[Any, Any], PartialSums], Any], PartialSums]

# Approximate maximum number of partial sums merged by any one task or by the driver.
_FAN_IN = 32
# Coalesce up to this many partitions per task: on every pass, each task fetches the broadcast and returns sums as large.
_PARTITIONS_PER_TASK = 8


@contextmanager
def matrix_passes(
    df: DataFrame, to_blocks: Callable[[pa.RecordBatch], Iterable[Any]]
) -> Iterator[BlockAggregator]:
    """Cache `df` as blocks of NumPy arrays and yield the function `aggregate(block_fn, params)`.

    Each call to `aggregate` makes one pass: it broadcasts `params`, evaluates `block_fn(block, params)`
    on the executors, and sums the results by key with a tree reduce. The parameters and results must
    scale with the model size, not the data size.

    This is the library's only use of RDDs, because DataFrames have no tree aggregation. The blocks are
    only cached, so they are recomputed from `df` if an executor is lost.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Emit one block per row so that a worker never holds all of a batch's blocks in memory.
        for batch in batches:
            for block in to_blocks(batch):
                yield pa.record_batch({"block": [cloudpickle.dumps(block)]})
        release_unused_memory()

    serialized_rdd = df.mapInArrow(serialize_blocks, "block binary").rdd
    num_cores = serialized_rdd.context.defaultParallelism
    num_tasks = num_cores * max(
        math.ceil(
            serialized_rdd.getNumPartitions() / (num_cores * _PARTITIONS_PER_TASK)
        ),
        2,
    )
    coalesced_rdd = (
        serialized_rdd.coalesce(num_tasks)
        if num_tasks < serialized_rdd.getNumPartitions()
        else serialized_rdd
    )
    blocks_rdd = coalesced_rdd.map(lambda row: pickle.loads(row.block))
    num_partitions = blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK).getNumPartitions()
    depth = max(1, math.ceil(math.log(max(num_partitions, 1), _FAN_IN)))

    def aggregate(
        block_fn: Callable[[Any, Any], PartialSums], params: Any
    ) -> PartialSums:
        broadcast_params = blocks_rdd.context.broadcast(params)

        def sum_partition(blocks: Iterator[Any]) -> list[PartialSums]:
            return [
                reduce(
                    _merge_sums,
                    (block_fn(block, broadcast_params.value) for block in blocks),
                    {},
                )
            ]

        try:
            return (
                blocks_rdd.mapPartitions(sum_partition).treeReduce(_merge_sums, depth)
                if num_partitions
                else {}
            )
        finally:
            broadcast_params.destroy()

    try:
        yield aggregate
    finally:
        blocks_rdd.unpersist()


def _merge_sums(left: PartialSums, right: PartialSums) -> PartialSums:
    return left | {
        key: left[key] + value if key in left else value for key, value in right.items()
    }
