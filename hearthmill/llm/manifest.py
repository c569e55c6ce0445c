"""Build and verify a Merkle manifest: one root hash for a dataset, with an inclusion proof for each document.

Each source has its own tree, whose leaves are its documents ordered by id and whose root is the source's *subroot*.
The subroots, ordered by source, are combined in the same way into the *root*. A node's hash is the SHA-256 of its
children's concatenated hex-encoded hashes. Only built-in functions are used, and document text is never shuffled.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmill.distributed.ordering import numbered
from hearthmill.distributed.scratch import scratch_scope
from hearthmill.errors import InputError
from hearthmill.llm.frames import broadcast_if_small, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
# Each iteration of the recursive query shuffles all proofs, so follow several parent links per iteration.
LEVELS_PER_STEP = 6

# node_id = index of the node's first leaf * _LEVELS + level. Levels above the subroots are offset by 128.
_LEVELS, _SUBROOT_LEVEL = 256, 128
_LEAVES_PER_LANE = 64
_NODE_COLUMNS = (
    "node_id",
    "level",
    "n_leaves",
    "source",
    "doc_id",
    "is_subroot",
    "hash",
)

_FOLD_PROOF_SQL = "(node, step) -> unhex(sha2(lower(hex(concat(step.before, node, step.after))), 256))"
# LIMIT ALL disables Spark's default row limit for recursive CTEs.
_PROOF_TRAVERSAL_SQL = f"""
    WITH RECURSIVE climb(doc_id, source, leaf, lane, next_id, proof, folded, subroot) AS (
        SELECT doc_id, source, hash, lane, next_id, proof, aggregate(proof, presented, {_FOLD_PROOF_SQL}), subroot
        FROM {{starts}}
        UNION ALL
        SELECT climb.doc_id, climb.source, climb.leaf, climb.lane, flight.next_id, concat(climb.proof, flight.proof),
               aggregate(flight.proof, climb.folded, {_FOLD_PROOF_SQL}), coalesce(climb.subroot, flight.subroot)
        FROM climb JOIN {{flights}} AS flight ON climb.next_id = flight.node_id AND climb.lane = flight.lane
    )
    SELECT * FROM climb WHERE next_id IS NULL LIMIT ALL
"""


def compute_leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Return the 32-byte SHA-256 of a row, encoding each field as '<byte length>:<text>', or '-' if null."""
    values = [F.col(name).cast("string") for name in fields]
    encoded = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return F.unhex(F.sha2(F.concat(*encoded), 256))


def build_manifest(
    documents: DataFrame, fields: Sequence[str] = FIELDS, arity: int = ARITY
) -> DataFrame:
    """Build the Merkle tree as a materialized table with one row per node, which can be saved for later verification.

    Each node has `node_id`, `level`, `n_leaves`, `hash`, `parent_id`, `is_subroot`, and the hashes of the siblings
    `before` and `after` it. Leaves are at level 0 and carry their `source` and `doc_id`; the root has no parent.
    Each group of `arity` consecutive nodes gets a parent, as does a final partial group, until one node remains.

    Null sources and ids sort first. Ties on id are broken by hash, and duplicate rows each get their own leaf.
    Null and empty text hash differently, and text is never truncated. Columns other than `fields`, source and
    doc_id are ignored, regardless of their names. Empty input produces an empty manifest.
    """
    if arity < 2:
        raise InputError("A tree needs at least two children per node.")
    with scratch_scope(documents.sparkSession) as retain:
        hashed = stored(
            documents.select(
                "source", "doc_id", compute_leaf_hash(fields).alias("hash")
            ),
            "leaves",
        )
        leaves = numbered(hashed, ["source", "doc_id", "hash"], "number", start=0)
        leaves = leaves.withColumn("tree", compute_leaf_hash(["source"]))
        trees = stored(
            leaves.groupBy("tree").agg(
                F.min("number").alias("first"), F.count("*").alias("width")
            ),
            "trees",
        )
        tree_count, max_width = trees.agg(F.count("*"), F.max("width")).first()

        leaf_nodes = leaves.join(broadcast_if_small(trees), "tree").withColumns(
            {
                "place": F.col("number") - F.col("first"),
                "node_id": F.col("number") * _LEVELS,
                "level": F.lit(0),
                "n_leaves": F.lit(1).cast("bigint"),
                "is_subroot": F.lit(False),
            }
        )
        lower_levels, subroots = _build_tree_levels(
            leaf_nodes, 0, max_width or 0, arity
        )
        ordered_subroots = numbered(
            subroots, ["node_id"], "place", start=0
        ).withColumns(
            {"tree": F.lit(0), "width": F.lit(tree_count), "is_subroot": F.lit(True)}
        )
        upper_levels, root = _build_tree_levels(
            ordered_subroots, _SUBROOT_LEVEL, tree_count, arity
        )
        root = root.selectExpr(
            "*", "bigint(NULL) AS parent_id", "X'' AS before", "X'' AS after"
        )
        return retain(
            stored(
                reduce(DataFrame.unionByName, [*lower_levels, *upper_levels, root]),
                "manifest",
            )
        )


def verify_documents(
    manifest: DataFrame,
    documents: DataFrame,
    fields: Sequence[str] = FIELDS,
    levels_per_step: int = LEVELS_PER_STEP,
) -> DataFrame:
    """Verify documents against a manifest, returning one row per leaf with its inclusion proof and result.

    Returns doc_id, source, `leaf`, `subroot`, `root`, `proof`, `folded_root` and `verified`, with hex-encoded
    hashes. The proof lists the sibling hashes `before` and `after` the node at each level, from the leaf up.
    `folded_root` is the root recomputed from the matched document's hash and those siblings.

    A leaf is matched to the document with the same hash if there is one, and otherwise to the smallest hash among
    unlisted documents with the same id (null-safe). Without a match, folded_root is null and verification fails.
    Documents are deduplicated, so one copy verifies the leaves of all its duplicates. Extra columns are ignored.
    """
    num_salts = 16 * int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first_block = F.expr(f"node_id div {_LEVELS} div {_LEAVES_PER_LANE}")
    last_block = F.expr(
        f"(node_id div {_LEVELS} + n_leaves - 1) div {_LEAVES_PER_LANE}"
    )

    root_id, root_hash = manifest.filter("parent_id IS NULL").select(
        "node_id", "hash"
    ).first() or (0, b"")
    internal_links = _to_proof_segments(
        manifest.filter("level > 0"), root_id, "node_id", "level", "n_leaves"
    )
    segments = stored(_chain_proof_segments(internal_links, levels_per_step), "flights")
    leaves = _with_document_hashes(
        manifest.filter("level = 0"), documents, fields
    ).withColumn("lane", first_block % num_salts)
    leaf_segments = _join_proof_segments(
        segments,
        _to_proof_segments(
            leaves, root_id, "doc_id", "source", "hash", "presented", "lane"
        ),
    )
    # Nodes near the root are hot join keys, so salt the join on `lane` and replicate each node to its leaves' salts.
    leaf_blocks = F.sequence(
        first_block, F.least(last_block, first_block + num_salts - 1)
    )
    salted_segments = segments.filter("level > 1").withColumn(
        "lane", F.explode(F.transform(leaf_blocks, lambda block: block % num_salts))
    )

    proofs = manifest.sparkSession.sql(
        _PROOF_TRAVERSAL_SQL,
        starts=leaf_segments,
        flights=stored(salted_segments, "upper-flights"),
    )
    root = F.lit(root_hash)
    return proofs.select(
        "doc_id",
        "source",
        _to_hex(F.col("leaf")).alias("leaf"),
        _to_hex(F.coalesce("subroot", root)).alias("subroot"),
        _to_hex(root).alias("root"),
        F.transform(
            "proof",
            lambda step: F.struct(
                *[_to_hex(step[side]).alias(side) for side in ("before", "after")]
            ),
        ).alias("proof"),
        _to_hex(F.col("folded")).alias("folded_root"),
        F.col("folded").eqNullSafe(root).alias("verified"),
    )


def find_unlisted_documents(
    manifest: DataFrame, documents: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the doc_id and `hash` of each distinct document not in the manifest because it was added or modified."""
    return (
        _compute_distinct_hashes(documents, fields)
        .join(manifest.filter("level = 0"), "hash", "left_anti")
        .select("doc_id", _to_hex(F.col("hash")).alias("hash"))
    )


def _to_hex(hashes: Column) -> Column:
    return F.lower(F.hex(hashes))


def _concat_hashes(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(b""), lambda acc, x: F.concat(acc, x))


def _compute_distinct_hashes(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    return documents.select(
        "doc_id", compute_leaf_hash(fields).alias("hash")
    ).distinct()


def _build_tree_levels(
    nodes: DataFrame, level: int, max_width: int, arity: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build each `tree` bottom-up until only its root remains.

    Each input node needs its index within the level (`place`) and the tree's node count at that level (`width`).
    Returns the non-root levels, with parent ids and sibling hashes, and the roots of the trees.
    """
    linked_levels = []
    roots = [nodes.filter("width = 1").select(*_NODE_COLUMNS)]
    child_hashes = F.col("children.hash")
    first_child = F.col("children")[0]
    while max_width > 1:
        level = level + 1
        max_width = math.ceil(max_width / arity)
        sibling_groups = nodes.filter("width > 1").groupBy(
            "tree", "width", F.expr(f"place div {arity}").alias("place")
        )
        parents = sibling_groups.agg(
            F.sort_array(F.collect_list(F.struct(*_NODE_COLUMNS))).alias("children")
        ).withColumns(
            {
                "width": F.expr(f"(width + {arity - 1}) div {arity}"),
                "node_id": first_child["node_id"] - first_child["level"] + level,
                "level": F.lit(level),
                "n_leaves": F.expr(
                    "aggregate(children.n_leaves, 0L, (total, count) -> total + count)"
                ),
                "source": F.when(F.lit(level <= _SUBROOT_LEVEL), first_child["source"]),
                "doc_id": F.lit(None).cast(nodes.schema["doc_id"].dataType),
                "is_subroot": F.lit(False),
                "hash": F.unhex(F.sha2(_to_hex(_concat_hashes(child_hashes)), 256)),
            }
        )
        nodes = stored(parents, "level")
        children = nodes.select(
            "node_id", "children", F.posexplode("children").alias("slot", "child")
        )
        linked_levels.append(
            children.select(
                "child.*",
                F.col("node_id").alias("parent_id"),
                _concat_hashes(F.slice(child_hashes, 1, F.col("slot"))).alias("before"),
                _concat_hashes(F.slice(child_hashes, F.col("slot") + 2, arity)).alias(
                    "after"
                ),
            )
        )
        roots.append(nodes.filter("width = 1").select(*_NODE_COLUMNS))
    return linked_levels, reduce(DataFrame.union, roots)


def _to_proof_segments(
    nodes: DataFrame, root_id: int, *passthrough_columns: str
) -> DataFrame:
    """Convert nodes to proof segments that each cover one parent link.

    A segment has a partial `proof`, the `subroot` hash if it includes one, and the `next_id` to continue from,
    which is null once it reaches the root.
    """
    return nodes.selectExpr(
        *passthrough_columns,
        "if(parent_id IS NULL, array(), array(struct(before, after))) AS proof",
        "if(is_subroot, hash, NULL) AS subroot",
        f"nullif(parent_id, {root_id:d}) AS next_id",
    )


def _join_proof_segments(high: DataFrame, low: DataFrame) -> DataFrame:
    """Extend each `low` segment with the `high` segment that starts at its `next_id`."""
    next_segments = high.select(
        F.col("node_id").alias("next_id"),
        F.struct("proof", "subroot", "next_id").alias("onward"),
    )
    return (
        low.join(next_segments, "next_id", "left")
        .withColumns(
            {
                "proof": F.expr("concat(proof, coalesce(onward.proof, array()))"),
                "subroot": F.coalesce("subroot", "onward.subroot"),
                "next_id": F.col("onward.next_id"),
            }
        )
        .drop("onward")
    )


def _chain_proof_segments(links: DataFrame, length: int) -> DataFrame:
    """Build segments of `length` links, starting every `length` levels from level 1 and at all levels above the subroots."""
    layers = [
        links.filter(f"(level - 1) % {length} = {step} OR level > {_SUBROOT_LEVEL}")
        for step in range(length)
    ]
    # Join top-down so that the largest level is joined only once.
    return reduce(_join_proof_segments, reversed(layers))


def _with_document_hashes(
    leaves: DataFrame, documents: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add `presented`, the hash of the document matched to each leaf, or null if there is no match."""
    document_hashes = _compute_distinct_hashes(documents, fields).select(
        "hash", F.struct("doc_id").alias("delivered")
    )
    joined = stored(leaves.join(document_hashes, "hash", "full"), "matched")
    # Wrapping the id in a struct makes the join key null-safe.
    unlisted = joined.filter("node_id IS NULL").groupBy(F.col("delivered").alias("key"))
    fallback_hashes = stored(
        unlisted.agg(F.min("hash").alias("presented")), "stand-ins"
    )
    changed = (
        joined.filter("delivered IS NULL")
        .withColumn("key", F.struct("doc_id"))
        .join(fallback_hashes, "key", "left")
    )
    unchanged = joined.filter(
        "node_id IS NOT NULL AND delivered IS NOT NULL"
    ).withColumn("presented", F.col("hash"))
    return unchanged.unionByName(changed.drop("key"))
