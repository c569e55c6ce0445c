"""Find near-duplicate embeddings with a forest of random-projection spill trees.

Every tree starts with the vectors of one label at its root. At each level, oversized cells are split along a random
direction, and vectors in the band at the split point spill into both children. Once a cell fits in a task, that task
performs its remaining splits. Vectors that share a leaf are compared exactly, and the resulting edges are merged into
connected components. Edges are then counted within each component, so a pair is compared once rather than once per
tree. Pairs are never shuffled: each task emits only a spanning forest or a count per vector.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmill.distributed.scratch import scratch_scope
from hearthmill.errors import InputError
from hearthmill.llm.components import (
    EDGE_SCHEMA,
    compute_spanning_edges,
    with_component_ids,
)
from hearthmill.llm.frames import (
    broadcast_if_small,
    pack_columns,
    stored,
    unpack_columns,
)

# Width of the spill band, as a fraction of the distance between two vectors at the similarity threshold.
_SPILL_FACTOR = 0.55
# A split may leave at most this fraction of a cell's pairs. A dense cluster has no such split and stays a leaf.
_MAX_REMAINING_PAIR_RATIO = 0.9
_PART_SIZE = 1024
_MAX_CELL_SIZE_PER_TASK = 1 << 16


def with_near_duplicate_links(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    leaf_size: int = 256,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to a DataFrame with `vec_id`, `embedding` and `label`.

    Two rows are linked if they have the same label and dimension and their cosine similarity is at least
    `min_cosine`. There are no false positives. The forest is sized so that, for uniformly distributed vectors, about
    `miss_rate` of the pairs at the threshold share no leaf; closer pairs are missed less often. Identical vectors
    are deduplicated before the search and are always linked.

    `component_id` is the smallest `vec_id` in the row's connected component, and `kept` is true if it equals the
    row's own. A row has no links if its label is null, or its vector is null, all zeros, or has a null or non-finite
    element. Duplicate rows link to each other. The added columns overwrite existing columns of the same name, and
    empty input returns no rows.
    """
    if not (-1 <= min_cosine < 1 and 0 < miss_rate < 1 and leaf_size > 0):
        raise InputError(
            "min_cosine must be from -1 to below 1, miss_rate between 0 and 1, and leaf_size positive."
        )
    rows = pack_columns(vectors, label=F.col("label"), vector=F.col("embedding"))
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    distinct_vectors = stored(
        rows.filter(
            F.col("label").isNotNull()
            & is_finite
            & F.exists("vector", lambda x: x != 0)
        )
        .groupBy("label", "vector")
        .agg(F.count("*").alias("copies"), F.min("row.vec_id").alias("first_id"))
        .withColumns(
            {"length": F.size("vector"), "node": F.monotonically_increasing_id()}
        ),
        "distinct-vectors",
    )
    leaf_assignments = assign_forest_leaves(
        distinct_vectors, min_cosine, leaf_size, miss_rate
    )
    points = distinct_vectors.select("node", "label", "length", "vector", "copies")
    edges = _find_leaf_edges(points.drop("copies"), leaf_assignments, min_cosine)
    node_components = with_component_ids(
        distinct_vectors.select("node", "first_id"), edges
    )
    degrees = _compute_node_degrees(
        points,
        counting_cells(node_components.select("node", "group"), leaf_assignments),
        min_cosine,
    )
    components = distinct_vectors.join(
        node_components.select("node", "component_id"), "node"
    ).join(degrees, "node", "left")

    component_id = F.coalesce("component_id", "row.vec_id")
    return unpack_columns(
        rows.join(components, ["label", "vector"], "left"),
        {
            "n_links": F.coalesce("links", F.lit(0))
            + F.coalesce(F.col("copies") - 1, F.lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("row.vec_id")),
        },
    )


def assign_forest_leaves(
    vectors: DataFrame,
    min_cosine: float,
    leaf_size: int,
    miss_rate: float,
    task_size: int = _MAX_CELL_SIZE_PER_TASK,
) -> DataFrame:
    """Return a (`node`, `cell`) row for every leaf that contains each vector. Only projections are shuffled.

    Cells with more than `task_size` vectors are split across the cluster. The leaves do not depend on `task_size`.
    """
    max_root_size = (
        vectors.groupBy("label", "length").count().agg(F.max("count")).first()[0] or 1
    )
    distance = math.sqrt(2 - 2 * min_cosine)
    trees, levels = compute_forest_shape(max_root_size / leaf_size, distance, miss_rate)
    roots = vectors.select(
        "node", F.xxhash64("label", "length").alias("root"), "vector"
    )
    root_cells = (
        roots.mapInArrow(
            partial(_project, trees, levels, _SPILL_FACTOR * distance),
            "node bigint, root bigint, bands array<array<int>>",
        )
        .select("node", "root", F.posexplode("bands").alias("tree", "bands"))
        .select("node", F.xxhash64("root", "tree").alias("cell"), "bands")
    )
    if not levels:
        return root_cells.drop("bands")
    with scratch_scope(vectors.sparkSession) as keep:
        cells = _split_large_cells(root_cells, levels, max(task_size, leaf_size))
        small_cells = cells.filter("NOT is_leaf").groupBy("cell")
        local_leaves = small_cells.applyInArrow(
            lambda cell: _split_cell_into_leaves(cell, leaf_size),
            "node bigint, cell bigint",
        )
        return keep(
            stored(
                local_leaves.union(cells.filter("is_leaf").select("node", "cell")),
                "leaves",
            )
        )


def compute_forest_shape(
    num_leaves: float, distance: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of trees needed to meet `miss_rate` for unit vectors `distance` apart, and the maximum depth."""
    if num_leaves <= 1:
        return 1, 0
    normal = NormalDist()
    depth = math.ceil(
        math.log(num_leaves) / -math.log(normal.cdf(_SPILL_FACTOR * distance / 2))
    )
    # Probability that a split separates the pair: density at the median times the expected gap beyond the band width.
    p_separated = (
        normal.pdf(0)
        * 2
        * distance
        * (normal.pdf(_SPILL_FACTOR) - _SPILL_FACTOR * normal.cdf(-_SPILL_FACTOR))
    )
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-((1 - p_separated) ** depth))),
        2 * depth,
    )


def _split_large_cells(
    frontier: DataFrame, levels: int, max_cell_size: int
) -> DataFrame:
    """Split cells larger than `max_cell_size`, returning cell members with the `bands` of their remaining levels.

    Cells that are still too large but cannot be split further are marked `is_leaf`.
    """
    band = F.col("bands")[0]
    cut = F.col("cut")
    cell = F.col("cell")
    left_child = F.when(band <= cut, F.xxhash64(cell, F.lit(0)))
    right_child = F.when(band >= cut, F.xxhash64(cell, F.lit(1)))
    finished = []
    for _ in range(levels):
        splits = stored(
            _find_best_splits(
                frontier.groupBy("cell", band.alias("band")).count(), max_cell_size
            ),
            "cuts",
        )
        if splits.isEmpty():
            break
        assigned = frontier.join(broadcast_if_small(splits), "cell", "left").select(
            "node",
            F.explode(
                F.array_compact(
                    F.array(F.when(cut.isNull(), cell), left_child, right_child)
                )
            ).alias("cell"),
            F.slice("bands", F.when(cut.isNull(), 1).otherwise(2), levels).alias(
                "bands"
            ),
            F.col("size").isNotNull().alias("is_leaf"),
            "cut",
        )
        assigned = stored(assigned, "tree-level")
        finished.append(assigned.filter("cut IS NULL").drop("cut"))
        frontier = assigned.filter("cut IS NOT NULL").drop("is_leaf", "cut")
    return reduce(
        DataFrame.union, finished, frontier.withColumn("is_leaf", F.size("bands") == 0)
    )


def _find_best_splits(band_counts: DataFrame, max_cell_size: int) -> DataFrame:
    """Return each oversized cell's `size` and `cut`: the band that leaves the fewest pairs, or null if none removes enough."""
    cell_window = Window.partitionBy("cell")
    size = F.sum("count").over(cell_window)
    left_size = F.sum("count").over(cell_window.orderBy("band"))
    pair_ratio = (
        F.pow(left_size, 2) + F.pow(size - left_size + F.col("count"), 2)
    ) / F.pow(size, 2)
    candidates = band_counts.withColumns({"size": size, "pairs_left": pair_ratio})
    valid_split = F.when(
        F.col("pairs_left") <= _MAX_REMAINING_PAIR_RATIO, F.struct("pairs_left", "band")
    )
    return (
        candidates.filter(F.col("size") > max_cell_size)
        .groupBy("cell", "size")
        .agg(F.min(valid_split)["band"].alias("cut"))
    )


def _split_cell_into_leaves(cell: pa.Table, leaf_size: int) -> pa.Table:
    """Split one cell in memory and return its leaf assignments, using the same criterion as `_find_best_splits`."""
    bands = pc.list_flatten(cell["bands"]).to_numpy().reshape(len(cell), -1)
    leaves, stack = [], [(np.arange(len(cell)), 0)]
    while stack:
        members, level = stack.pop()
        if len(members) > leaf_size and level < bands.shape[1]:
            member_bands = bands[members, level]
            candidates, counts = np.unique(member_bands, return_counts=True)
            left_sizes = np.cumsum(counts)
            pair_ratios = (
                left_sizes**2 + (len(member_bands) - left_sizes + counts) ** 2
            ) / len(member_bands) ** 2
            if pair_ratios.min() <= _MAX_REMAINING_PAIR_RATIO:
                cut = candidates[pair_ratios.argmin()]
                stack += [
                    (members[member_bands <= cut], level + 1),
                    (members[member_bands >= cut], level + 1),
                ]
                continue
        leaves.append(members)
    digests = b"".join(
        xxhash.xxh64_digest(f"{cell['cell'][0]}/{index}".encode())
        for index in range(len(leaves))
    )
    cell_ids = np.repeat(
        np.frombuffer(digests, np.int64), [len(leaf) for leaf in leaves]
    )
    return pa.table(
        {"node": cell["node"].take(np.concatenate(leaves)), "cell": cell_ids}
    )


def _find_leaf_edges(
    points: DataFrame, leaf_assignments: DataFrame, min_cosine: float
) -> DataFrame:
    """Return edges with the same connectivity as the full set of similar pairs within leaves."""
    pivot = F.min_by("node", F.xxhash64("node", "cell")).alias("parent")
    leaves = stored(
        leaf_assignments.groupBy("cell")
        .agg(F.count("*").alias("count"), pivot)
        .filter("count > 1"),
        "leaf-sizes",
    )
    # A dense cluster stays one large leaf in every tree. Members similar to a random pivot form the leaf's core:
    # they are already connected through the pivot, so they need not be compared with each other.
    pivot_vectors = points.select(
        F.col("node").alias("parent"), F.col("vector").alias("pivot")
    )
    pivots = leaves.filter(F.col("count") > _PART_SIZE).join(pivot_vectors, "parent")
    pivot_pairs = leaf_assignments.join(pivots, "cell").join(points, "node")
    cores = stored(
        pivot_pairs.filter(_is_certain_match(min_cosine)).select(
            "cell", "node", "parent"
        ),
        "leaf-cores",
    )

    core_sizes = cores.groupBy("cell").agg(F.count("*").alias("in_core"))
    with_cores = points.join(
        cores.groupBy("node").agg(F.collect_list("cell").alias("cores")), "node", "left"
    )
    members = with_cores.join(leaf_assignments, "node").withColumn(
        "is_core", F.expr("array_contains(cores, cell) IS TRUE")
    )
    sizes = stored(
        leaves.drop("parent").join(core_sizes, "cell", "left").fillna(0, ["in_core"]),
        "core-sizes",
    )
    forests = _apply_per_tile(
        members.drop("cores"),
        sizes,
        lambda tile: _build_spanning_forest(tile, min_cosine),
        EDGE_SCHEMA,
    )
    return forests.union(cores.filter("node != parent").select("node", "parent"))


def _is_certain_match(min_cosine: float) -> Column:
    """Check that `vector` matches `pivot`, ruling out false positives from rounding, overflow or underflow."""
    dot_product, vector_sq_norm, pivot_sq_norm = (
        F.expr(
            f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (total, term) -> total + term)"
        )
        for left, right in [
            ("vector", "pivot"),
            ("vector", "vector"),
            ("pivot", "pivot"),
        ]
    )
    in_range = vector_sq_norm.between(1e-100, 1e100) & pivot_sq_norm.between(
        1e-100, 1e100
    )
    return in_range & (
        dot_product >= (min_cosine + 1e-9) * F.sqrt(vector_sq_norm * pivot_sq_norm)
    )


def counting_cells(components: DataFrame, leaf_assignments: DataFrame) -> DataFrame:
    """Assign each linked `node` to every `cell` in which its edges are counted. Each cell lies within one `group`.

    A component is a single cell, unless it is large and sparse enough that splitting it by leaf gives fewer pairs.
    """
    sizes = stored(
        components.groupBy("group").count().filter("count > 1"), "component-sizes"
    )
    large_groups = sizes.filter(F.col("count") > _PART_SIZE)
    leaf_members = leaf_assignments.join(
        components.join(large_groups, "group", "left_semi"), "node"
    )
    pair_counts = (
        leaf_members.groupBy("group", "cell")
        .count()
        .groupBy("group")
        .agg(F.sum(F.pow("count", 2)).alias("pairs"))
    )
    sparse_groups = stored(
        large_groups.join(pair_counts, "group")
        .filter("pairs < pow(count, 2)")
        .select("group"),
        "sprawling",
    )
    by_component = components.join(sizes, "group", "left_semi").join(
        sparse_groups, "group", "left_anti"
    )
    by_leaf = leaf_members.join(sparse_groups, "group", "left_semi").select(
        "node", F.xxhash64("group", "cell").alias("cell")
    )
    return stored(
        by_leaf.union(by_component.select("node", F.xxhash64("group"))),
        "counting-cells",
    )


def _compute_node_degrees(
    points: DataFrame, cells: DataFrame, min_cosine: float
) -> DataFrame:
    """Count the `links` from each linked `node` to rows with a different vector."""
    members = points.join(
        cells.groupBy("node").agg(F.collect_list("cell").alias("cells")), "node"
    )
    members = members.select(
        "*", F.explode("cells").alias("cell"), F.lit(False).alias("is_core")
    )
    sizes = stored(
        cells.groupBy("cell")
        .count()
        .filter("count > 1")
        .withColumn("in_core", F.lit(0)),
        "cell-sizes",
    )
    counts = _apply_per_tile(
        members,
        sizes,
        lambda tile: _count_tile_edges(tile, min_cosine),
        "node bigint, links bigint",
    )
    return counts.groupBy("node").agg(F.sum("links").alias("links"))


def _apply_per_tile(
    members: DataFrame,
    sizes: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to tiles of bounded size. Each pair in a cell is compared in exactly one, unless both are in its core.

    A cell is hash-partitioned into parts, with the core's parts numbered last. Tile (`low`, `high`) compares part `low`
    with part `high`, and a typical cell fits in the single tile (0, 0).
    """
    non_core_parts, core_parts = (
        F.ceil(F.expr(size) / _PART_SIZE) for size in ("count - in_core", "in_core")
    )
    is_core = F.col("is_core")
    node_hash = F.xxhash64("node")
    num_partners = F.when(is_core, non_core_parts).otherwise(
        non_core_parts + core_parts
    )
    return (
        members.join(broadcast_if_small(sizes), "cell")
        .withColumn(
            "part",
            F.when(is_core, non_core_parts + F.pmod(node_hash, core_parts)).otherwise(
                F.pmod(node_hash, non_core_parts)
            ),
        )
        .withColumn(
            "partner",
            F.explode(F.when(num_partners > 0, F.sequence(F.lit(0), num_partners - 1))),
        )
        .withColumns(
            {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
        )
        .drop("count", "in_core", "is_core", "partner")
        .groupBy("label", "length", "cell", "low", "high")
        .applyInArrow(func, schema)
    )


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _project(
    trees: int, levels: int, width: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Project each vector onto a random direction per tree and level, and quantize into bands of the given `width`."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for length in np.unique(lengths):
            subset = batch.filter(lengths == length)
            directions = np.random.default_rng(length).standard_normal(
                (length, trees * levels)
            )
            bands = np.floor(
                _normalize_rows(subset["vector"]) @ directions / width + 0.5
            ).astype(np.int32)
            by_tree = pa.ListArray.from_arrays(
                np.arange(len(subset) * trees + 1) * levels, bands.ravel()
            )
            by_vector = pa.ListArray.from_arrays(
                np.arange(len(subset) + 1) * trees, by_tree
            )
            yield pa.record_batch(
                [subset["node"], subset["root"], by_vector], ["node", "root", "bands"]
            )


def _find_similar_pairs(
    tile: pa.Table, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two parts, and a boolean matrix that marks each similar pair once."""
    part = tile["part"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(part == low)
    right = np.flatnonzero(part == high)
    normalized = _normalize_rows(tile["vector"])
    return (
        left,
        right,
        ((left[:, None] < right) | (low != high))
        & (normalized[left] @ normalized[right].T >= min_cosine),
    )


def _build_spanning_forest(tile: pa.Table, min_cosine: float) -> pa.Table:
    left, right, is_similar = _find_similar_pairs(tile, min_cosine)
    (rows, columns), nodes = np.nonzero(is_similar), tile["node"].to_numpy()
    return pa.table(
        list(compute_spanning_edges(nodes[left[rows]], nodes[right[columns]])),
        ["node", "parent"],
    )


def _count_tile_edges(tile: pa.Table, min_cosine: float) -> pa.Table:
    left, right, is_similar = _find_similar_pairs(tile, min_cosine)
    rows, columns = np.nonzero(is_similar & ~_share_an_earlier_cell(tile, left, right))
    src = left[rows]
    dst = right[columns]
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(
        np.append(src, dst), copies[np.append(dst, src)], len(tile)
    ).astype(np.int64)
    return pa.table({"node": tile["node"], "links": degrees}).filter(degrees > 0)


def _share_an_earlier_cell(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs that also share a cell with a smaller id, so each pair is counted only in its lowest shared cell."""
    cell_ids = pc.list_flatten(tile["cells"]).to_numpy()
    row_indices = pc.list_parent_indices(tile["cells"]).to_numpy()
    is_earlier = cell_ids < tile["cell"][0].as_py()
    earlier_cells, column_indices = np.unique(cell_ids[is_earlier], return_inverse=True)
    shares_cell = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(earlier_cells), _PART_SIZE):
        membership = np.zeros(
            (len(tile), min(_PART_SIZE, len(earlier_cells) - start)), np.float32
        )
        in_chunk = column_indices // _PART_SIZE == start // _PART_SIZE
        membership[
            row_indices[is_earlier][in_chunk], column_indices[in_chunk] - start
        ] = 1
        shares_cell |= membership[left] @ membership[right].T > 0
    return shares_cell
