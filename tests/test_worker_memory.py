"""Tests that Python workers keep peak memory low per batch and release unused memory afterwards."""

import tracemalloc
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from hearthmill.distributed.sparse import SparseRows
from hearthmill.models.ngrams import count_words, chunk_text_indices
from hearthmill.sources import downloads
from tests.test_joint_models import generate_random_texts


def test_unused_arrow_memory_is_released_after_last_chunk(monkeypatch):
    released_pools = []
    for pool in ("default_memory_pool", "system_memory_pool"):
        monkeypatch.setattr(
            pa,
            pool,
            lambda pool=pool: SimpleNamespace(
                release_unused=lambda: released_pools.append(pool)
            ),
        )

    assert [
        len(released_pools) for _ in chunk_text_indices(pa.array(["abcd"] * 3), size=4)
    ] == [0, 0, 0]
    assert released_pools == ["default_memory_pool", "system_memory_pool"]


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_sparse_column_remap_and_lookup_use_bounded_memory_per_entry():
    rng = np.random.default_rng(0)
    counts = SparseRows.counting(*rng.integers(3000, size=(2, 1_000_000)), 3000, 3000)
    rows, columns = rng.integers(3000, size=(2, 5000))

    remapped, remap_peak_bytes = measure_peak_memory(
        lambda: counts.move_columns(np.arange(3000) - 10, 2990)
    )
    values, lookup_peak_bytes = measure_peak_memory(lambda: counts.at(rows, columns))

    assert np.array_equal(remapped.to_dense(), counts.to_dense()[:, 10:])
    assert np.array_equal(values, counts.to_dense()[rows, columns])
    assert max(remap_peak_bytes, lookup_peak_bytes) < 8 * len(counts.values)


def test_count_words_peak_memory_is_bounded_relative_to_input_size():
    texts = pa.array(generate_random_texts(4000))
    (terms, counts, _), peak_bytes = measure_peak_memory(lambda: count_words(texts))

    for row in (0, 255, 256, 3999):
        words = texts[row].as_py().split()
        row_counts = counts.take_rows(np.array([row]))
        expected = Counter([*words, *map(" ".join, pairwise(words))])
        assert (
            dict(zip(terms.take(row_counts.columns).to_pylist(), row_counts.values))
            == expected
        )
    assert peak_bytes < 16 * texts.nbytes


def test_records_are_streamed_before_all_files_in_batch_are_parsed(monkeypatch):
    parsed_files = []
    original_parse = downloads._parse
    rows_per_file = downloads._RECORDS_PER_BATCH // 2 + 1
    monkeypatch.setattr(
        downloads,
        "_parse",
        lambda file, schema: parsed_files.append(file) or original_parse(file, schema),
    )
    content = b"beds" + b"\n3" * rows_per_file
    file_row = {
        "source_dataset": "a",
        "source_file": "a.csv",
        "file_format": "csv",
        "file_bytes": content,
    }
    file_batch = pa.RecordBatch.from_pylist(
        [file_row | {"file_id": file_id} for file_id in range(5)]
    )

    record_batches = downloads._parse_record_batches(
        downloads._RECORD_SCHEMA, [file_batch]
    )
    first_batch = next(record_batches)

    assert len(parsed_files) == 2
    assert Counter(
        pa.Table.from_batches([first_batch, *record_batches])["file_id"].to_pylist()
    ) == dict.fromkeys(range(5), rows_per_file)
