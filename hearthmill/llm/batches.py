"""Array helpers for the work inside a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Tokens(NamedTuple):
    """The white-space separated tokens of some texts, in order."""

    vocabulary: pa.Array
    entry: np.ndarray  # of each token in the vocabulary
    text: np.ndarray  # that each token stands in


def tokenize(texts: pa.Array) -> Tokens:
    lists = pc.utf8_split_whitespace(texts)
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    encoded = flat.filter(filled).dictionary_encode()
    owners = pc.list_parent_indices(lists).filter(filled)
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), owners.to_numpy())


def iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of about `chunk_bytes`, which bounds the working memory. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    firsts = find_run_starts(sizes_to_offsets(sizes)[:-1] // chunk_bytes)
    return (texts[first:stop] for first, stop in pairwise([*firsts, len(texts)]))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that are not null, end to end, and the offsets of the texts in them."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    own = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data or b"", np.uint8)[own[0] : own[-1]], own - own[0]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of texts that are not null, end to end, and the length of each text."""
    wide = to_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(wide, "<u4"), pc.utf8_length(texts).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive items starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The first index of every run of equal values."""
    return np.flatnonzero(differs_from_previous(values))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of `range(start, start + size)` for all pairs."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with every input bit spread over the result."""
    product = (values ^ (values >> 32)) * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> 29)
