import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.errors import InputError
from hearthmill.llm import queries, simhash
from hearthmill.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.brute_force import least_reachable, with_conflicting_columns


def by_voting(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_near_pairs(fingerprints: dict) -> list[tuple]:
    return [
        (left_id, right_id)
        for (left_id, left_hash), (right_id, right_hash) in combinations(
            fingerprints.items(), 2
        )
        if ((left_hash ^ right_hash) % 2**64).bit_count() <= 3
    ]


def test_fingerprints_match_reference_for_edge_case_texts(documents_of, prose):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0btwo",
        "a b c d",
        "É é\xa0x\x1cy Z",
        "a a a a a b",
        prose(70_000),
    ]
    rows = (
        simhash.find_near_duplicate_groups(documents_of(texts))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.fingerprint % 2**64 for row in rows] == [
        by_voting(text) for text in texts
    ]
    assert [row.component_id for row in rows] == [0, 0, 0, 3, 4, 5, 6, 7, 8]


@given(
    st.sets(st.integers(0, 63), max_size=3), st.sampled_from([1, 10**6, 10**9, 10**12])
)
def test_near_duplicates_share_a_block_at_any_corpus_size(flipped_bits, corpus_size):
    diff_mask = sum(1 << bit for bit in flipped_bits)
    assert any(
        mask & diff_mask == 0 for mask in simhash.build_block_masks(corpus_size, 3)
    )


@pytest.mark.parametrize("largest_bucket", [2048, 1000])
def test_skewed_bucket_preserves_components_without_pair_explosion(
    spark, largest_bucket
):
    rng = random.Random(3)
    dense_cluster = {
        -(1 << 62) | rng.getrandbits(56) & int("1" * 14, 16) for _ in range(1500)
    }
    sparse_cluster = {1 << 50 | rng.getrandbits(24) for _ in range(700)}
    random_nodes = [rng.getrandbits(63) for _ in range(50)]
    perturbed_nodes = [
        node ^ sum(1 << bit for bit in rng.sample(range(63), 3 + i % 2))
        for i, node in enumerate(random_nodes)
    ]
    nodes = dense_cluster | sparse_cluster | {*random_nodes, *perturbed_nodes}
    edges = simhash.find_near_duplicate_edges(
        create_local_dataframe(spark, zip(nodes), "node bigint"), 3, largest_bucket
    ).collect()

    pairs = brute_force_near_pairs({node: node for node in nodes})
    assert least_reachable(nodes, edges) == least_reachable(nodes, pairs)
    assert len(edges) < len(pairs) / 2


def test_connected_components_of_chains_and_stars_across_tasks(spark):
    rng = random.Random(5)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(200, 400)],
        (-5, -6),
        (-6, -5),
        (7000, 7000),
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges, EDGE_SCHEMA), links_per_task=80
    ).collect()

    component_ids = least_reachable({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(documents_of, prose):
    long_text = prose(3000)
    duplicate_text = prose(50)
    null_id_text = prose(50)
    other_text = prose(50)
    unique_text = prose(50)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (5, duplicate_text),
        (5, duplicate_text),
        (5, unique_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    documents = with_conflicting_columns(
        documents_of([*rows, (None, other_text), (7, None), (8, "")]),
        "group",
        "row",
        "id",
        "hash",
    )
    deduplicated_df = simhash.drop_near_duplicates(documents)

    assert deduplicated_df.columns == documents.columns
    expected = [
        (4, long_text + " more"),
        (5, duplicate_text),
        (5, unique_text),
        (None, null_id_text),
        (None, other_text),
        (7, None),
    ]
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str
    ) == sorted(expected, key=str)


def test_handles_empty_input(documents_of):
    assert simhash.drop_near_duplicates(documents_of([])).collect() == []


@pytest.mark.parametrize("max_distance", [-1, 12])
def test_rejects_unsupported_max_distance(spark, max_distance):
    with pytest.raises(InputError):
        simhash.find_near_duplicate_edges(spark.range(1).toDF("node"), max_distance)


def test_query_matches_brute_force(spark, corpus_folder):
    table = pq.read_table(f"{corpus_folder}/documents.parquet").to_pydict()
    fingerprints = dict(zip(table["doc_id"], map(by_voting, table["text"])))
    component_ids = least_reachable(fingerprints, brute_force_near_pairs(fingerprints))

    expected = sorted(
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )
    assert (
        sorted(map(tuple, queries.simhash_duplicates(spark, corpus_folder).collect()))
        == expected
    )
