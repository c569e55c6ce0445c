"""Brute-force reference implementations for the operator tests."""

import hashlib
from collections import defaultdict
from collections.abc import Hashable, Iterable
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return component_ids


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate or output columns. Each holds its own name."""
    return df.select("*", *[F.lit(name).alias(name) for name in names])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_leaf(row: dict) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def merkle_tree(
    hashes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof: its left and right sibling hashes at every level."""
    positions, proofs = list(range(len(hashes))), [[] for _ in hashes]
    while len(hashes) > 1:
        groups = list(batched(hashes, arity))
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // arity], position % arity
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        hashes, positions = [sha256("".join(group)) for group in groups], [
            position // arity for position in positions
        ]
    return hashes[0], proofs


def merkle_proofs(
    rows: list[dict], arity: int = 3
) -> list[tuple[dict, str, str, list]]:
    """Return each row with its source's subtree root, the overall root and its inclusion proof."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            merkle_leaf(row),
        ),
    ):
        rows_by_source[
            row["source"] is not None, (row["source"] or "").encode()
        ].append(row)
    groups = [rows_by_source[key] for key in sorted(rows_by_source)]
    subtrees = [merkle_tree(list(map(merkle_leaf, group)), arity) for group in groups]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def root_from_merkle_proof(node_hash: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        node_hash = sha256(left + node_hash + right)
    return node_hash
