"""Exact substring deduplication: remove every repeated passage from a corpus using per-shard suffix arrays.

A *window* is a `min_bytes`-byte substring of one document. The job finds all windows that occur more than once.

1. A window's *anchor* (minimizer) is the minimum hash of its n-grams. Equal windows have equal anchors, so text whose
   anchors are unique in the corpus cannot repeat and is pruned before sorting. The remaining ranges are *segments*.
2. Segments are partitioned into shards of bounded size, with similar segments colocated. Each shard's suffix array
   and longest common prefix (LCP) array identify the windows that repeat within the shard.
3. For each anchor that also occurs in another shard, a shard emits a sorted *run*: the anchor's distinct windows in
   suffix order, with an *excerpt* of the bytes they cover. Merging an anchor's runs by binary search over those bytes
   identifies cross-shard repeats. Run length does not grow with corpus size.
4. A *hot* anchor has too many windows for one merge. Its windows are salted by hash across several keys and merged
   in two stages, so that even a window emitted by every shard is not concentrated in a single task.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmill.distributed.scratch import discard
from hearthmill.errors import InputError
from hearthmill.llm.batches import (
    differs_from_previous,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    mix_bits,
    to_utf8_bytes,
)
from hearthmill.llm.frames import pack_columns, stored, unpack_columns
from hearthmill.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    find_cross_run_duplicates,
    build_suffix_array,
)

# The text hash disambiguates rows with duplicate or null ids.
_KEY_COLUMNS = ["id", "text_hash"]
_KEY_SCHEMA = "id bigint, text_hash bigint"
_ANCHOR_FIELDS = ["start", "stop", "anchor", "hits", "corpus_hits"]
_ANCHOR_SCHEMA = f"{_KEY_SCHEMA}, start bigint, stop bigint, anchor bigint, hits bigint"
_SEGMENT_SCHEMA = (
    f"{_KEY_SCHEMA}, start bigint, home bigint, home_hits bigint, least bigint, bytes binary,"
    f" anchors array<struct<{', '.join(f'{name}: bigint' for name in _ANCHOR_FIELDS)}>>"
)
_RANGE_SCHEMA = f"{_KEY_SCHEMA}, start bigint, stop bigint"
# The binary columns are packed arrays. A shard's directory maps its segments back to their source documents.
_DIRECTORY_SCHEMA = "directory array<struct<id: bigint, text_hash: bigint, start: bigint, offset: bigint>>"
_RUN_SCHEMA = "shard bigint, key bigint, excerpt binary, positions binary"
_SHARD_RESULT_SCHEMA = (
    f"{_RUN_SCHEMA}, is_hot boolean, is_repeat binary, {_DIRECTORY_SCHEMA}"
)
_SPAN_REMOVAL_SCHEMA = (
    "spans array<struct<start: bigint, stop: bigint>>, kept binary, mended string"
)

_WINDOWS_PER_CHUNK = 1 << 15  # maximum number of windows per segment
_MAX_COLOCATED_COPIES = (
    64  # documents with the same `home` key are salted into groups of about this size
)
_WINDOWS_PER_TASK = 1 << 22
_HASH_BASE = 0x100000001B3


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 1 << 18,
    merge_windows: int = 1 << 21,
) -> DataFrame:
    """Remove from each `text` all bytes covered by a `min_bytes`-byte substring that also occurs at another position.

    All occurrences are removed, including the first. Repeats may overlap or occur within one document, but never
    span document boundaries. Duplicate rows count as repeats. Null text is treated as empty, and text shorter
    than `min_bytes` is unchanged. The result is independent of `shard_bytes` and of `merge_windows`,
    the target maximum number of windows per merge.

    Adds `removed_spans` (maximal ranges, as UTF-8 offsets `start` and `stop`), `kept_bytes` and `kept_text`.
    `kept_text` omits partial characters left at span boundaries and is null for null text. Existing columns
    with these names are overwritten. Empty input produces empty output.
    """
    if not 1 <= min_bytes <= MAX_SHARD_BYTES - _WINDOWS_PER_CHUNK - shard_bytes:
        raise InputError(
            "min_bytes must be positive, and together with shard_bytes below 2,000,000."
        )
    if min(shard_bytes, merge_windows) < 1:
        raise InputError("shard_bytes and merge_windows must be positive.")
    rows = pack_columns(
        documents,
        id=F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)),
        text_hash=F.xxhash64("text"),
    )
    text_bytes = F.coalesce("row.text", F.lit("")).cast("binary")
    ranges = _find_repeated_ranges(
        rows.select(*_KEY_COLUMNS, text_bytes.alias("bytes")),
        min_bytes,
        shard_bytes,
        merge_windows,
    )

    removal_result = F.arrow_udf(_remove_spans, _SPAN_REMOVAL_SCHEMA)(
        F.when(F.col("places").isNotNull(), text_bytes), "places"
    )
    return unpack_columns(
        rows.join(ranges.hint("merge"), _KEY_COLUMNS, "left").select(
            "row", removal_result.alias("cut")
        ),
        {
            "removed_spans": F.col("cut.spans"),
            "kept_bytes": F.coalesce("cut.kept", text_bytes),
            "kept_text": F.coalesce(
                "cut.mended", F.col("cut.kept").cast("string"), "row.text"
            ),
        },
    )


def _find_repeated_ranges(
    texts: DataFrame, width: int, shard_bytes: int, merge_windows: int
) -> DataFrame:
    """For each text with repeats, return possibly overlapping byte ranges that exactly cover its repeated windows."""
    candidates = _find_candidate_runs(texts, width)
    num_windows = candidates.agg(F.sum("windows")).first()[0] or 0
    joined = texts.join(candidates.drop("windows").hint("merge"), _KEY_COLUMNS)
    segments = stored(
        joined.mapInArrow(partial(_iter_segment_batches, width), _SEGMENT_SCHEMA),
        "stretches",
    )

    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_tasks, num_key_ranges = (
        max(parallelism, math.ceil(num_windows / limit))
        for limit in (_WINDOWS_PER_TASK, merge_windows)
    )
    salt = F.pmod(
        F.xxhash64(*_KEY_COLUMNS), F.ceil(F.col("home_hits") / _MAX_COLOCATED_COPIES)
    )
    shard_results = stored(
        segments.repartition(num_tasks, "home", salt)
        .sortWithinPartitions("home", "least")
        .mapInArrow(
            partial(_search_shards, width, shard_bytes, merge_windows),
            _SHARD_RESULT_SCHEMA,
        ),
        "shard-findings",
    )
    discard(candidates, segments)

    cross_shard = _find_cross_shard_repeats(
        shard_results.filter("key IS NOT NULL"),
        width,
        num_key_ranges,
        math.isqrt(num_tasks) + 1,
    )
    within_shard = shard_results.filter("key IS NULL").select(
        "shard", "is_repeat", "directory"
    )
    by_shard = within_shard.unionByName(cross_shard, allowMissingColumns=True).groupBy(
        "shard"
    )
    ranges = by_shard.applyInArrow(
        lambda shard: _map_to_document_ranges(shard, width), _RANGE_SCHEMA
    )
    ranges_by_text = stored(
        ranges.groupBy(*_KEY_COLUMNS).agg(
            F.collect_set(F.struct("start", "stop")).alias("places")
        ),
        "repeats",
    )
    discard(shard_results)
    return ranges_by_text


def _find_cross_shard_repeats(
    runs: DataFrame, width: int, num_key_ranges: int, num_shard_groups: int
) -> DataFrame:
    """Return (`shard`, `repeats`) rows with the positions of windows that another shard also emitted.

    A shard may have several rows. Hot runs are pre-merged within groups of shards, and reach the final merge
    only if they contribute a window not already seen in their group.
    """
    columns = ["shard", "key", "excerpt", "positions"]

    def merge_stage(
        stage_runs: DataFrame, shard_group: Column, is_final: bool
    ) -> DataFrame:
        key_range = F.pmod(F.xxhash64("key", shard_group), F.lit(num_key_ranges)).alias(
            "key_range"
        )
        groups = stage_runs.select(*columns, key_range).groupBy("key_range")
        return groups.applyInArrow(
            lambda group: _merge_runs(group, width, is_final),
            f"{_RUN_SCHEMA}, repeats binary",
        )

    premerged = stored(
        merge_stage(
            runs.filter("is_hot"),
            F.pmod(F.xxhash64("shard"), F.lit(num_shard_groups)),
            False,
        ),
        "hot-runs",
    )
    remaining = (
        runs.filter("NOT is_hot")
        .select(columns)
        .union(premerged.filter("key IS NOT NULL").select(columns))
    )
    return (
        merge_stage(remaining, F.lit(0), True)
        .union(premerged)
        .filter("length(repeats) > 0")
        .select("shard", "repeats")
    )


def _find_candidate_runs(texts: DataFrame, width: int) -> DataFrame:
    """Return each text's runs of windows whose anchor repeats in the corpus, omitting texts that have none."""
    anchors = stored(
        texts.mapInArrow(partial(_iter_anchor_batches, width), _ANCHOR_SCHEMA),
        "anchors",
    )
    counts = anchors.groupBy("anchor").agg(F.sum("hits").alias("corpus_hits"))
    repeated = stored(counts.filter("corpus_hits > 1"), "repeated-anchors")
    by_text = anchors.join(repeated.hint("merge"), "anchor").groupBy(*_KEY_COLUMNS)
    runs = F.sort_array(F.collect_set(F.struct(*_ANCHOR_FIELDS)))
    candidates = stored(
        by_text.agg(runs.alias("anchors"), F.expr("sum(stop - start) AS windows")),
        "suspects",
    )
    discard(anchors, repeated)
    return candidates


def _compute_anchor_runs(
    piece: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, anchor and anchor occurrence count of each run of consecutive windows with the same anchor."""
    hashes, ngram_size = piece.astype(np.uint64), 1
    while ngram_size * 6 <= width:
        hashes = (
            hashes[:-ngram_size] * np.uint64(pow(_HASH_BASE, ngram_size, 1 << 64))
            + hashes[ngram_size:]
        )
        ngram_size *= 2
    min_hashes = hashes = mix_bits(hashes)
    covered = 1
    ngrams_per_window = width - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    is_new_occurrence = differs_from_previous(min_hashes)
    starts = np.flatnonzero(is_new_occurrence)
    # In periodic text, an anchor that slides out of the window can be replaced by its own next occurrence.
    is_new_occurrence[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    return (
        starts,
        min_hashes[starts].view(np.int64),
        np.add.reduceat(is_new_occurrence, starts, dtype=np.int64),
    )


def _iter_anchor_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = []
        for row, text in enumerate(batch["bytes"]):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            num_windows = len(data) - width + 1
            for chunk_start in range(0, num_windows, _WINDOWS_PER_CHUNK):
                chunk_stop = min(chunk_start + _WINDOWS_PER_CHUNK, num_windows)
                starts, anchors, hits = _compute_anchor_runs(
                    data[chunk_start : chunk_stop + width - 1], width
                )
                run_offsets = np.concatenate([starts + chunk_start, [chunk_stop]])
                chunks.append(
                    (
                        np.full(len(starts), row),
                        run_offsets[:-1],
                        run_offsets[1:],
                        anchors,
                        hits,
                    )
                )
        if chunks:
            rows, *runs = map(np.concatenate, zip(*chunks))
            yield pa.record_batch(
                [*batch.select(_KEY_COLUMNS).take(rows).columns, *runs],
                [*_KEY_COLUMNS, *_ANCHOR_FIELDS[:4]],
            )


def _flatten_anchors(anchor_lists: pa.ListArray) -> list[np.ndarray]:
    """Return the parent row index of each anchor, followed by one array per anchor field."""
    return [
        column.to_numpy()
        for column in (
            pc.list_parent_indices(anchor_lists),
            *anchor_lists.flatten().flatten(),
        )
    ]


def _iter_segment_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent candidate runs into segments.

    The partition key `home` is the document's most frequent anchor, with boilerplate anchors ranked last.
    Near-duplicate documents usually get the same key.
    """
    for batch in batches:
        row, start, stop, anchor, _, corpus_hits = _flatten_anchors(batch["anchors"])
        is_first = (
            differs_from_previous(row)
            | (start != np.roll(stop, 1))
            | (start % _WINDOWS_PER_CHUNK == 0)
        )
        first_runs = np.flatnonzero(is_first)
        offsets = np.append(first_runs, len(row))
        key_idx = np.lexsort(
            (anchor, -corpus_hits, corpus_hits > _MAX_COLOCATED_COPIES, row)
        )[find_run_starts(row)][row[first_runs]]
        texts = batch["bytes"]
        byte_ranges = zip(
            row[first_runs].tolist(),
            start[first_runs].tolist(),
            (stop[offsets[1:] - 1] + width - 1).tolist(),
        )
        yield pa.record_batch(
            {name: batch[name].take(row[first_runs]) for name in _KEY_COLUMNS}
            | {
                "start": start[first_runs],
                "home": anchor[key_idx],
                "home_hits": corpus_hits[key_idx],
                "least": np.minimum.reduceat(anchor, first_runs),
                "bytes": [
                    texts[index].as_buffer()[low:high].to_pybytes()
                    for index, low, high in byte_ranges
                ],
                "anchors": pa.ListArray.from_arrays(
                    offsets, batch["anchors"].flatten()
                ),
            }
        )


def _search_shards(
    width: int, shard_bytes: int, merge_windows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["bytes"]).to_numpy())
        for start, stop in pairwise(
            [*find_run_starts(offsets[:-1] // shard_bytes), len(batch)]
        ):
            yield _search_shard(
                batch[start:stop], next(shard_ids), width, merge_windows
            )


def _search_shard(
    shard: pa.RecordBatch, shard_id: int, width: int, merge_windows: int
) -> pa.RecordBatch:
    """Return one row per run emitted for the cross-shard merge, plus a final row with the within-shard repeats."""
    segments = shard["bytes"].to_pylist()
    offsets = sizes_to_offsets(np.array([len(segment) for segment in segments]))
    text = b"".join(segments)
    data = np.frombuffer(text, np.uint8)
    doc_shift = shard["start"].to_numpy() - offsets[:-1]

    row, start, stop, anchor, hits, corpus_hits = _flatten_anchors(shard["anchors"])
    anchor_codes = np.unique(anchor, return_inverse=True)[1]
    is_shared = np.bincount(anchor_codes, hits)[anchor_codes] < corpus_hits
    anchor_idx = np.full(len(data), -1, np.int32)
    anchor_idx[concat_ranges(start - doc_shift[row], stop - start)] = np.repeat(
        np.arange(len(anchor)), stop - start
    )

    suffix_array = build_suffix_array(data, width)
    prefix_ids = np.cumsum(build_lcp_array(data, suffix_array, width) < width)
    # The suffix array also includes prefixes that cross a segment boundary, which are not valid windows.
    is_window = anchor_idx[suffix_array] >= 0
    windows = suffix_array[is_window]
    is_first = differs_from_previous(prefix_ids[is_window])
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[windows] = _has_duplicate(is_first)

    emitted = windows[is_first & is_shared[anchor_idx[windows]]]
    # Each occurrence of an anchor accounts for at most `width` windows.
    keys = anchor[anchor_idx[emitted]]
    num_salts = (1 + corpus_hits * width // merge_windows)[anchor_idx[emitted]]
    if (is_hot := num_salts > 1).any():
        keys ^= _hash_windows(data, emitted, width) % num_salts
    key_order = np.argsort(keys, kind="stable")
    emitted = emitted[key_order]
    keys = keys[key_order]
    is_hot = is_hot[key_order]
    run_starts = find_run_starts(keys)
    run_offsets = np.append(run_starts, [len(emitted)] * 2)

    directory = shard.select([*_KEY_COLUMNS, "start"]).append_column(
        "offset", pa.array(offsets[:-1])
    )
    return pa.record_batch(
        {
            "shard": np.full(len(run_starts) + 1, shard_id),
            "key": pa.array([*keys[run_starts].tolist(), None], pa.int64()),
            "excerpt": _extract_excerpts(text, emitted, run_offsets, width),
            "positions": _to_binary_array(emitted.astype(np.int32), 4 * run_offsets),
            "is_hot": np.append(is_hot[run_starts], False),
            "is_repeat": [b""] * len(run_starts) + [np.packbits(is_repeat).tobytes()],
            "directory": pa.ListArray.from_arrays(
                [0] * (len(run_starts) + 1) + [len(shard)], directory.to_struct_array()
            ),
        }
    )


def _hash_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute each window's polynomial hash from prefix sums. Used only for partitioning, never to test equality."""
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    powers, inverses = (
        np.cumprod(np.full(len(data), base, np.uint64)) for base in bases
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(data * powers))
    return mix_bits(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts]
    ).view(np.int64)


def _compute_excerpt_layout(
    positions: np.ndarray, run_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each window's run id, the windows' order in the excerpts, and the bytes each one adds in that order."""
    run_ids = np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))
    sort_keys = run_ids * (MAX_SHARD_BYTES + width) + positions
    text_order = np.argsort(sort_keys)
    return (
        run_ids,
        text_order,
        np.minimum(np.diff(sort_keys[text_order], prepend=-width), width),
    )


def _extract_excerpts(
    text: bytes, positions: np.ndarray, run_offsets: np.ndarray, width: int
) -> pa.Array:
    """Extract the bytes covered by each run's windows, storing overlapping bytes only once."""
    _, text_order, added_bytes = _compute_excerpt_layout(positions, run_offsets, width)
    offsets = sizes_to_offsets(added_bytes)
    first_windows = np.flatnonzero(added_bytes == width)
    starts = positions[text_order[first_windows]]
    sizes = np.diff(offsets[first_windows], append=offsets[-1])
    slices = [
        text[start : start + size]
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    return _to_binary_array(b"".join(slices), offsets[run_offsets])


def _to_binary_array(content: bytes | np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def _merge_runs(runs: pa.Table, width: int, is_final: bool) -> pa.Table:
    """Find each run's `repeats` among runs with the same key. Run data is retained only if a later merge needs it."""
    runs = runs.sort_by("key")
    (data, _), (content, byte_offsets) = (
        to_utf8_bytes(runs[name].combine_chunks()) for name in ("excerpt", "positions")
    )
    positions = content.view(np.int32)
    run_offsets = byte_offsets // 4
    run_ids, text_order, added_bytes = _compute_excerpt_layout(
        positions, run_offsets, width
    )
    starts = np.empty_like(text_order)
    starts[text_order] = np.cumsum(added_bytes) - width
    is_repeat, has_earlier = find_cross_run_duplicates(
        data, starts, width, run_ids, runs["key"].to_numpy()
    )

    repeat_offsets = sizes_to_offsets(is_repeat)[run_offsets]
    needs_merge = (np.diff(sizes_to_offsets(~has_earlier)[run_offsets]) > 0) & (
        not is_final
    )
    forwarded = runs.select(["key", "excerpt", "positions"]).take(
        pa.array(np.arange(len(runs)), mask=~needs_merge)
    )
    with_repeats = forwarded.append_column(
        "repeats", _to_binary_array(positions[is_repeat], 4 * repeat_offsets)
    )
    return with_repeats.add_column(0, "shard", runs["shard"]).filter(
        needs_merge | (np.diff(repeat_offsets) > 0)
    )


def _map_to_document_ranges(shard: pa.Table, width: int) -> pa.Table:
    """Merge a shard's adjacent repeated positions and map them to byte ranges in the source documents."""
    ids, text_hashes, starts, offsets = (
        field.to_numpy() for field in pc.list_flatten(shard["directory"]).flatten()
    )
    is_repeat = np.unpackbits(
        np.frombuffer(shard["is_repeat"].drop_null()[0].as_py(), np.uint8)
    ).astype(bool)
    is_repeat[
        np.frombuffer(b"".join(shard["repeats"].drop_null().to_pylist()), np.int32)
    ] = True
    is_boundary = differs_from_previous(is_repeat)
    # With one-byte windows, a run of repeats could otherwise extend into the next segment.
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    range_starts = boundaries[:-1][is_repeat[boundaries[:-1]]]
    range_stops = boundaries[1:][is_repeat[boundaries[:-1]]]
    segment_idx = np.searchsorted(offsets, range_starts, side="right") - 1
    doc_shift = starts[segment_idx] - offsets[segment_idx]
    byte_ranges = {
        "start": range_starts + doc_shift,
        "stop": range_stops - 1 + doc_shift + width,
    }
    return pa.table(
        {"id": ids[segment_idx], "text_hash": text_hashes[segment_idx]} | byte_ranges
    )


def _has_duplicate(is_first: np.ndarray) -> np.ndarray:
    return ~(is_first & np.append(is_first[1:], True))


def _remove_spans(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Merge each text's byte ranges into spans and remove them. `mended` is set only if a UTF-8 character was split."""
    spans = [[] for _ in range(len(texts))]
    kept_bytes = [None] * len(texts)
    repaired_texts = [None] * len(texts)
    for row in np.flatnonzero(places.is_valid()):
        text = texts[row].as_py()
        starts, stops = (
            np.sort(field.to_numpy()) for field in places[row].values.flatten()
        )
        has_gap = starts[1:] > stops[:-1]
        starts, stops = (
            starts[np.append(True, has_gap)].tolist(),
            stops[np.append(has_gap, True)].tolist(),
        )
        spans[row] = list(zip(starts, stops))
        parts = [text[low:high] for low, high in zip([0, *stops], [*starts, len(text)])]
        kept_bytes[row] = b"".join(parts)
        if any(
            offset < len(text) and text[offset] & 0xC0 == 0x80
            for offset in (*starts, *stops)
        ):
            repaired_texts[row] = "".join(
                part.decode(errors="ignore") for part in parts
            )
    span_lists = pa.array(
        spans, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    )
    return pa.StructArray.from_arrays(
        [
            span_lists,
            pa.array(kept_bytes, pa.binary()),
            pa.array(repaired_texts, pa.string()),
        ],
        ["spans", "kept", "mended"],
    )
