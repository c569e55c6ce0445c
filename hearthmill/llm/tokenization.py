"""SentencePiece encoding and decoding with a weighted finite-state transducer (WFST).

The model is compiled once. The lexicon is a trie whose final states emit a piece and return to the start state.
Whitespace normalisation is folded into its arcs, and a byte fallback emits the UTF-8 bytes of any other character.
Composing these with a word produces a lattice, and the encoding is its shortest path in the tropical semiring.
A piece's weight is its negated score. For a BPE model the lattice is also composed with the merge filter, which
assigns infinite weight to sequences that BPE merges cannot produce.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmill.llm.batches import (
    to_code_points,
    iter_text_chunks,
    sizes_to_offsets,
    concat_ranges,
    mix_bits,
    to_utf8_bytes,
)
from hearthmill.llm.frames import sanitize_utf8, with_struct_fields
from hearthmill.llm.piece_model import PieceType, MergeFilter, PieceModel

_TEXT_CHUNK_BYTES = 6 << 20
_LATTICE_BYTES = 1 << 17
_PAIR_CACHE_BITS = 21

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PieceTransducer:
    """Tokenizer that produces the same ids as SentencePiece, with one exception that makes decoding lossless.

    SentencePiece treats its whitespace marker, U+2581, as a space. Here that character uses the byte fallback.
    """

    def __init__(self, model: PieceModel):
        self.adds_leading_space = model.adds_leading_space
        self.squeezes_spaces = model.squeezes_spaces
        self.merge_filter = MergeFilter(model) if model.is_bpe else None
        piece_ids = {
            piece.replace("▁", " "): index
            for piece, index in model.ids_of(PieceType.NORMAL).items()
            if not model.is_bpe or self.merge_filter.is_reachable[index]
        }
        self.fallback = model.kinds.index(PieceType.UNKNOWN)
        self.weights = -np.array(model.scores)
        self.weights[self.fallback] = self.weights.max() + 10

        prefixes = sorted(
            {piece[:length] for piece in piece_ids for length in range(len(piece) + 1)}
            | {""}
        )
        state_ids = {prefix: index for index, prefix in enumerate(prefixes)}
        # Entry n is the arc into state n + 1, packed as its source state and input code point.
        self.arcs = pa.array(
            [state_ids[prefix[:-1]] << 21 | ord(prefix[-1]) for prefix in prefixes[1:]],
            pa.int64(),
        )
        self.outputs = np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

        byte_pieces = model.ids_of(PieceType.BYTE)
        self.byte_ids = np.array(
            [byte_pieces[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        surfaces = {
            index: piece.replace("▁", " ").encode()
            for piece, index in model.ids_of(PieceType.NORMAL).items()
        }
        surfaces |= {
            index: bytes([byte]) for byte, index in enumerate(self.byte_ids)
        } | {self.fallback: " ⁇ ".encode()}
        self.surfaces = pa.array(
            [surfaces.get(index, b"") for index in range(len(model.pieces))]
        )

    def pair_test(self) -> PairPredicate:
        """Wrap the merge filter in a fixed-size cache, so that a task evaluates each pair of pieces about once."""
        if not self.merge_filter:
            return lambda left, right: np.ones(len(left), bool)
        cache = np.full(1 << _PAIR_CACHE_BITS, -1)

        def is_valid_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            keys = left.astype(np.int64) << 31 | right
            slots = (mix_bits(keys.view(np.uint64)) >> (64 - _PAIR_CACHE_BITS)).view(
                np.int64
            )
            entries = cache[slots]
            if len(misses := np.flatnonzero(entries >> 1 != keys)):
                cache[slots[misses]] = entries[misses] = keys[
                    misses
                ] << 1 | self.merge_filter.allows(left[misses], right[misses])
            return (entries & 1).astype(bool)

        return is_valid_pair

    def encode(self, texts: pa.Array, is_valid_pair: PairPredicate) -> pa.ListArray:
        """Encode each text as token ids. No piece spans words, so each distinct word, with its spaces, is encoded once."""
        data, offsets = to_utf8_bytes(self._normalised(texts))
        is_space = data == ord(" ")
        is_boundary = np.concatenate([[True], is_space[1:] & ~is_space[:-1], [True]])[
            : len(data) + 1
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        distinct = words.dictionary_encode()
        paths = [
            self._transduce(chunk, is_valid_pair)
            for chunk in iter_text_chunks(distinct.dictionary, _LATTICE_BYTES)
        ]
        ids_by_word = pa.concat_arrays(
            [pa.array([], pa.list_(pa.int32())), *paths]
        ).take(distinct.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(boundaries, offsets)),
            ids_by_word.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. Control pieces are dropped, and invalid ids become " ⁇ "."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        surfaces = self.surfaces.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
                flat_ids,
                self.fallback,
            )
        )
        surface_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
            surfaces,
        )
        joined = pc.binary_join(surface_lists, b"")
        if not self.adds_leading_space:
            return joined
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.ascii_trim(texts, " "), " +", " ")
        if self.adds_leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return texts

    def _transduce(self, words: pa.Array, is_valid_pair: PairPredicate) -> pa.ListArray:
        code_points, lengths = to_code_points(words)
        # A lattice state is a position in a word. Each word is followed by a sentinel that matches no arc.
        word_starts = sizes_to_offsets(lengths + 1)[:-1]
        positions = concat_ranges(word_starts, lengths)
        symbols = np.full(len(code_points) + len(words), 0x1FFFFF)
        symbols[positions] = code_points
        start, piece = self._shortest_paths(
            self._compose(symbols, positions), len(symbols), is_valid_pair
        )

        is_fallback = piece == self.fallback
        unknown_symbols = symbols[start[is_fallback]]
        sizes = np.ones(len(piece), np.int64)
        sizes[is_fallback] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_symbols, side="right"
        )
        ids = np.repeat(piece, sizes)
        fallback_bytes = (
            unknown_symbols.astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids[np.repeat(is_fallback, sizes)] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes)[np.append(np.searchsorted(start, word_starts), -1)],
            ids,
        )

    def _compose(self, symbols: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
        """Return the lattice arcs as start, stop and piece arrays, by traversing the trie from all positions at once."""
        arcs = []
        start = positions
        state = np.zeros(len(positions), np.int64)
        length = 0
        while len(start):
            state = pc.index_in(
                state << 21 | symbols[length:][start], self.arcs
            ).fill_null(-1).to_numpy() + np.int64(1)
            length += 1
            piece = self.outputs[state]
            if length == 1:
                piece[piece < 0] = self.fallback
            final = np.flatnonzero(piece >= 0)
            active = np.flatnonzero(state)
            arcs.append((start[final], start[final] + length, piece[final]))
            start, state = start[active], state[active]
        return [np.concatenate(column) for column in zip(*arcs)]

    def _shortest_paths(
        self, arcs: list[np.ndarray], size: int, is_valid_pair: PairPredicate
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece of each arc on each word's shortest path, in order.

        Every path visits the positions that no arc spans, so the lattice splits there into independent segments,
        even in scripts without spaces, and all segments are processed together. BPE gives each prefix exactly one
        encoding, so only one state of the merge filter has a finite weight at each position.
        """
        positions = np.arange(size)
        max_stop = np.zeros(size, np.int64)
        np.maximum.at(max_stop, arcs[0] + 1, arcs[1])
        depth = positions - np.maximum.accumulate(
            positions * (np.maximum.accumulate(max_stop) <= positions)
        )
        depth = depth.astype(np.min_scalar_type(depth.max()))
        order = np.argsort(depth[arcs[0]], kind="stable")
        starts, stops, pieces = (column[order] for column in arcs)

        distance = np.full(size, np.inf)
        last_piece = np.full(size, self.fallback, np.int32)
        predecessor = np.zeros(size, np.int64)
        for low, high in pairwise(
            sizes_to_offsets(np.bincount(depth[starts])).tolist()
        ):
            arc = low + np.flatnonzero(
                is_valid_pair(last_piece[starts[low:high]], pieces[low:high])
            )
            weight = self.weights[pieces[arc]] + (distance[starts[arc]] if low else 0)
            is_shorter = weight < distance[stops[arc]]
            arc = arc[is_shorter]
            stop = stops[arc]
            distance[stop], last_piece[stop], predecessor[stop] = (
                weight[is_shorter],
                pieces[arc],
                starts[arc],
            )

        on_path = np.zeros(size, bool)
        current = np.flatnonzero((depth == 0) & (distance < np.inf))
        while len(current):
            on_path[current] = True
            current = predecessor[current]
            current = current[depth[current] > 0]
        return predecessor[on_path], last_piece[on_path]


def with_token_ids(documents: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Add `token_ids` for the full `text`, and `round_trip`, which is true if decoding them reproduces the text.

    A null or empty text has no ids. Strings such as "<s>" are encoded as plain text, and no control ids are added.
    Rows are encoded independently, so duplicates are preserved. Existing columns with the same names are overwritten,
    and an empty input gives an empty result.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        is_valid_pair = transducer.pair_test()

        def encode_and_verify(texts: pa.Array) -> pa.StructArray:
            ids = transducer.encode(texts, is_valid_pair)
            round_trip = pc.equal(transducer.decode(ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays(
                [ids, round_trip], ["token_ids", "round_trip"]
            )

        for batch in batches:
            yield pa.concat_arrays(
                [
                    encode_and_verify(texts)
                    for texts in iter_text_chunks(batch, _TEXT_CHUNK_BYTES)
                ]
            )

    return with_struct_fields(
        documents,
        F.arrow_udf(encode, "token_ids array<int>, round_trip boolean")(
            sanitize_utf8("text")
        ),
    )


def decode_token_ids(token_ids: Column, transducer: PieceTransducer) -> Column:
    """Decode token ids to text. A null list decodes to an empty string, and invalid UTF-8 bytes become U+FFFD."""

    def decode(ids: pa.Array) -> pa.Array:
        return transducer.decode(ids)

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(token_ids).cast("string"))
