"""Build per-shard suffix arrays and longest common prefix (LCP) arrays, and merge sorted runs across shards."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hearthmill.llm.batches import (
    differs_from_previous,
    sizes_to_offsets,
    find_run_starts,
)

# Two ranks and a position must fit in one 63-bit sort key.
MAX_SHARD_BYTES = (1 << 21) - 1

_LANE_SIZE = 64
_SEARCH_BYTES = 1 << 20


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of `data`, sorted by their first `depth` bytes and then by position.

    Uses Larsson-Sadakane prefix doubling. Suffixes with equal prefixes so far form a group, whose rank is
    its position in the array. Each round sorts only the groups that still have multiple members, keyed
    by the rank of the suffix that starts a fixed offset later.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES:,} bytes.")
    bits = size.bit_length()
    keys, prefix_len = _pack_leading_symbols(data, depth, 63 - bits)
    suffix_array = np.arange(size)
    slots = suffix_array.copy()
    suffixes = suffix_array.copy()
    ranks = np.zeros(size + depth, np.int32)
    while len(slots):
        # After the first rounds the keys are nearly sorted, which the stable sort exploits.
        keys = np.sort(
            keys << bits | suffixes, kind="stable" if prefix_len > 16 else "quicksort"
        )
        suffix_array[slots] = suffixes = keys & ((1 << bits) - 1)
        if prefix_len >= depth:
            break
        is_group_start = differs_from_previous(keys >> bits)
        ranks[suffixes] = new_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        is_unsorted = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_unsorted]
        suffixes = suffixes[is_unsorted]
        step = min(prefix_len, depth - prefix_len)
        keys = new_ranks[is_unsorted] << bits | ranks[step:][suffixes]
        prefix_len += step
    return suffix_array


def _pack_leading_symbols(
    data: np.ndarray, depth: int, bits: int
) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading bytes into `bits` using a compacted alphabet. Return the keys and the symbols per key."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    num_symbols = min(depth, bits // symbol_bits)
    symbols = np.append(codes[data], np.zeros(num_symbols, np.int64))
    keys = np.zeros(len(data), np.int64)
    for offset in range(num_symbols):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(data)]
    return keys, num_symbols


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the common prefix length of each suffix array entry and its predecessor, capped at `depth`.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one from one suffix to the next, so each
    comparison resumes from there. For vectorization, the text is split into lanes that advance in lockstep.
    """
    size = len(data)
    previous = np.full(size, size)
    previous[suffix_array[1:]] = suffix_array[:-1]
    max_lcp = np.minimum(size - np.maximum(previous, np.arange(size)), depth)
    padded = np.append(data, np.zeros(depth + 16, np.uint8))
    blocks = [sliding_window_view(padded, 16), sliding_window_view(padded, depth)]
    lcp = np.zeros(size, np.int64)
    for step in range(min(_LANE_SIZE, size)):
        positions = np.arange(step, size, _LANE_SIZE)
        predecessors = previous[positions]
        limit = max_lcp[positions]
        last_lcp = lcp[positions - 1]
        # Suffixes that tie at full depth are not ordered by content, so their LCP is valid only for that pair.
        can_resume = (step > 0) & (
            (last_lcp < depth) | (previous[positions - 1] + 1 == predecessors)
        )
        length = np.clip(last_lcp - 1, 0, limit) * can_resume
        active = np.flatnonzero(
            (length < limit)
            & (padded[positions + length] == padded[predecessors + length])
        )
        length[active] += 1
        for block in blocks:
            active = active[length[active] < limit[active]]
            mismatches = (
                block[positions[active] + length[active]]
                != block[predecessors[active] + length[active]]
            )
            has_mismatch = mismatches.any(axis=1)
            length[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), block.shape[1]
            )
            active = active[~has_mismatch]
        lcp[positions] = np.minimum(length, limit)
    return lcp[suffix_array]


def find_cross_run_duplicates(
    data: np.ndarray,
    starts: np.ndarray,
    depth: int,
    run_ids: np.ndarray,
    groups: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether the `depth` bytes at each start occur in another run of its group, and in an earlier run.

    `run_ids` gives the run of each start and `groups` gives the group of each run; both must be sorted. Each run lists
    distinct strings in suffix order. Adjacent runs are merged pairwise by binary search, in all groups at once, so the
    number of rounds is logarithmic in the runs per group. Of two equal strings, only the earlier enters the next round.
    """
    strings = np.ndarray(len(data) - depth + 1, f"S{depth}", data, strides=1)
    group_starts = find_run_starts(groups)
    lengths = np.diff(group_starts, append=len(groups))
    rank = np.arange(len(groups)) - np.repeat(group_starts, lengths)
    group_sizes = np.repeat(lengths, lengths)
    has_earlier, has_later = np.zeros((2, len(starts)), bool)
    active, span = np.arange(len(starts)), 1
    while len(active := active[group_sizes[run_ids[active]] > span]):
        pair_ids = np.arange(len(groups)) - rank % (2 * span)
        is_right = (rank & span > 0)[run_ids[active]]
        left, right = active[~is_right], active[is_right]
        offsets = sizes_to_offsets(
            np.bincount(pair_ids[run_ids[left]], minlength=len(groups))
        )
        right_pairs = pair_ids[run_ids[right]]
        insert_idx, found = _binary_search(
            strings,
            starts[left],
            starts[right],
            offsets[right_pairs],
            offsets[right_pairs + 1],
        )
        has_earlier[right[found]] = has_later[left[insert_idx[found]]] = True
        active = np.insert(left, insert_idx[~found], right[~found])
        span = 2 * span
    return has_earlier | has_later, has_earlier


def _binary_search(
    strings: np.ndarray,
    sorted_starts: np.ndarray,
    query_starts: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query string's insertion index in its non-empty slice of `sorted_starts`, and whether it was found."""
    insert_idx = np.empty(len(query_starts), np.int64)
    found = np.empty(len(query_starts), bool)
    batch_size = max(_SEARCH_BYTES // strings.itemsize, 1)
    for batch_start in range(0, len(query_starts), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        queries = strings[query_starts[batch]]
        low = lows[batch]
        high = highs[batch]
        for bit in reversed(range(int((high - low).max()).bit_length())):
            probe = np.minimum(low + (1 << bit), high)
            low = np.where(strings[sorted_starts[probe - 1]] < queries, probe, low)
        insert_idx[batch], found[batch] = (
            low,
            strings[sorted_starts[np.minimum(low, high - 1)]] == queries,
        )
    return insert_idx, found
