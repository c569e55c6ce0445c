import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmill.errors import InputError
from hearthmill.llm import queries, repeats
from hearthmill.llm.repeats import remove_repeats
from hearthmill.llm.suffix_arrays import (
    build_lcp_array,
    find_cross_run_duplicates,
    build_suffix_array,
)
from tests.llm.brute_force import with_conflicting_columns


def brute_force_remove_repeats(
    texts: list[str | None], width: int
) -> list[tuple[bytes, int]]:
    """Return the remaining bytes and the number of removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[offset : offset + width])
        for text in encoded
        for offset in range(len(text) - width + 1)
    )
    results = []
    for text in encoded:
        removed_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - width + 1):
            if window_counts[hash(text[offset : offset + width])] > 1:
                removed_mask[offset : offset + width] = True
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (
                kept_bytes,
                sum(is_removed for is_removed, _ in groupby(removed_mask.tolist())),
            )
        )
    return results


def assert_matches_reference(documents, width: int, **options) -> list:
    rows = remove_repeats(documents, width, **options).collect()
    assert len(rows) == documents.count()
    expected = brute_force_remove_repeats([row.text for row in rows], width)
    assert [(bytes(row.kept_bytes), len(row.removed_spans)) for row in rows] == expected
    return rows


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 10]), max_size=60),
    st.integers(1, 90),
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)

    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset : offset + depth]
    )
    prefixes = [text[offset : offset + depth] for offset in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


THREE_BYTES = st.lists(st.sampled_from(b"\0 \xff"), min_size=3, max_size=3).map(bytes)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.sets(THREE_BYTES, min_size=1, max_size=9)),
        min_size=1,
        max_size=20,
    )
)
def test_merge_finds_cross_run_duplicates_within_each_group(runs):
    runs.sort(key=lambda run: run[0])
    entries = [
        (run_id, group, string)
        for run_id, (group, strings) in enumerate(runs)
        for string in sorted(strings)
    ]
    run_ids, _, strings = zip(*entries)
    data = np.frombuffer(b"".join(strings), np.uint8)
    groups = np.array([group for group, _ in runs])
    has_duplicate, seen_before = find_cross_run_duplicates(
        data, 3 * np.arange(len(entries)), 3, np.array(run_ids), groups
    )

    keys = [entry[1:] for entry in entries]
    assert has_duplicate.tolist() == [keys.count(key) > 1 for key in keys]
    assert seen_before.tolist() == [key in keys[:i] for i, key in enumerate(keys)]


@pytest.mark.parametrize(
    "width, shard_bytes, merge_windows",
    [
        (1, 7, 1 << 21),
        (13, 40, 1 << 21),
        (200, 1, 1 << 21),
        (200, 1, 500),
        (200, 1 << 18, 1 << 21),
    ],
)
def test_matches_brute_force_across_shard_sizes(
    documents_of, prose, width, shard_bytes, merge_windows, many_partitions
):
    passage, intra_doc_repeat = prose(90), prose(60)
    texts = [
        *[f"{prose(40)} {passage[start:]} {prose(30)}" for start in range(0, 200, 9)],
        f"{intra_doc_repeat} {prose(20)} {intra_doc_repeat}",
        "x" * width,
        "y" * (width + 1),
        "ab" * width,
        passage[: width // 2],
        passage[width // 2 : width + 5],
        prose(300),
        "",
        None,
    ]
    assert_matches_reference(
        documents_of(texts), width, shard_bytes=shard_bytes, merge_windows=merge_windows
    )


def test_passage_in_every_shard_is_reduced_before_final_merge(
    documents_of, prose, monkeypatch
):
    original_stored = repeats.stored
    max_runs_per_key = {}

    def spy_stored(df, label):
        stored_df = original_stored(df, label)
        if "excerpt" in stored_df.columns:
            max_runs_per_key[label] = (
                stored_df.filter("key IS NOT NULL")
                .groupBy("key")
                .count()
                .groupBy()
                .max("count")
                .first()[0]
            )
        return stored_df

    monkeypatch.setattr(repeats, "stored", spy_stored)
    assert_matches_reference(
        documents_of([prose(60)] * 400), 200, shard_bytes=1, merge_windows=20_000
    )

    assert (
        max_runs_per_key["shard-findings"] == 400 and max_runs_per_key["hot-runs"] <= 20
    )


def test_keeps_matches_below_min_length_or_spanning_documents(documents_of):
    passage = random.Random(1).randbytes(100).hex()
    texts = [
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        passage[:100],
        passage[100:],
        passage,
    ]

    assert all(
        row.kept_text == row.text
        for row in assert_matches_reference(documents_of(texts), 200)
    )


def test_handles_long_texts_many_duplicates_and_edge_cases(documents_of, prose):
    long_text = prose(30_000)
    common_prefix = prose(50)
    duplicate_text = prose(80)
    common_prefix_rows = [(100 + i, f"{common_prefix} {prose(5)}") for i in range(300)]
    edge_case_rows = [
        (1, long_text),
        (1, long_text[70_000:150_000]),
        (None, duplicate_text),
        (None, duplicate_text),
        (None, prose(80)),
        (2, "-" * 100_000),
    ]
    documents = with_conflicting_columns(
        documents_of(common_prefix_rows + edge_case_rows),
        "row",
        "id",
        "places",
        "cut",
        "a.b",
        "kept_text",
    )
    rows = assert_matches_reference(documents, 200, shard_bytes=20_000)

    assert all(
        row[name] == name
        for row in rows
        for name in ("row", "id", "places", "cut", "a.b")
    )


def test_drops_partial_utf8_characters_from_kept_text(documents_of):
    rows = (
        remove_repeats(documents_of(["1 shared é2", "3 shared è4", None]), 6)
        .orderBy("doc_id")
        .collect()
    )

    assert [bytes(row.kept_bytes) for row in rows] == [b"1\xa92", b"3\xa84", b""]
    assert [row.kept_text for row in rows] == ["12", "34", None]
    assert [list(map(tuple, row.removed_spans)) for row in rows] == [
        [(1, 10)],
        [(1, 10)],
        [],
    ]


def test_handles_empty_input_and_rejects_zero_width(documents_of):
    assert remove_repeats(documents_of([])).collect() == []
    with pytest.raises(InputError):
        remove_repeats(documents_of([]), 0)


def test_query_matches_brute_force(spark, corpus_folder):
    table = (
        pq.read_table(f"{corpus_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    sizes = [len((text or "").encode()) for text in table["text"]]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            span_count,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, (kept_bytes, span_count) in zip(
            table["doc_id"], sizes, brute_force_remove_repeats(table["text"], 200)
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, corpus_folder).collect()))
        == expected
    )
