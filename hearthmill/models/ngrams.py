"""Count the word and character n-grams of a batch of texts, inside a task.

A description has about three character n-grams per character, too many to explode into rows.
But a batch has few distinct words, so each is cut into n-grams only once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthmill.distributed.memory import release_unused_memory
from hearthmill.distributed.sparse import SparseRows

CHAR_NGRAM_SIZES = (3, 4, 5)
# Texts are counted in portions of about this many bytes, which bounds a task's working memory.
CHUNK_BYTES = 1 << 20
EMPTY_SUFFIXES = np.zeros(0, np.int64)


class TermCounts(NamedTuple):
    """A texts-by-terms matrix of counts, and smaller matrices whose product equals it."""

    terms: pa.Array
    counts: SparseRows
    factors: tuple[SparseRows, ...]


def chunk_text_indices(
    texts: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[np.ndarray]:
    """The positions of the non-null texts, in runs of bounded total size. A text is never cut.

    Counting takes many times the size of the texts, so what it has freed is released after the last run.
    """
    present = np.flatnonzero(pc.is_valid(texts))
    sizes = pc.binary_length(texts.drop_null()).to_numpy()
    if len(present):
        yield from np.split(
            present, np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1
        )
        release_unused_memory()


def strip_accents(texts: pa.Array) -> pa.Array:
    is_plain = pc.string_is_ascii(texts)
    decomposed = pc.utf8_normalize(pc.if_else(is_plain, "", texts), "NFKD")
    return pc.if_else(
        is_plain, texts, pc.replace_substring_regex(decomposed, r"\p{M}+", "")
    )


def count_words(texts: pa.Array, continued: np.ndarray = EMPTY_SUFFIXES) -> TermCounts:
    """Tokens (runs of two or more word characters) and pairs of neighbouring tokens.

    The last texts may be endings, each of the text at its place in `continued`. They also count the pair at the joint.
    """
    tokens, distinct_tokens = _tokenize(texts)
    has_tokens = np.diff(tokens.starts) > 0
    endings = np.arange(len(texts) - len(continued), len(texts))
    is_joint = has_tokens[continued] & has_tokens[endings]
    before_text = np.full(len(texts), -1)
    before_text[endings[is_joint]] = tokens.columns[
        tokens.starts[continued[is_joint] + 1] - 1
    ]

    # A space sorts before every word character, so these numbers are in the order of the terms that they stand for.
    base = len(distinct_tokens) + 1
    bands, numbers, first = [], [], 0
    for band in tokens.bands():
        rows = band.spread(np.arange(band.height))
        sequence = band.columns.astype(np.int64)
        before = np.where(
            np.diff(rows, prepend=-1) > 0,
            before_text[first + rows],
            np.roll(sequence, 1),
        )
        pairs = np.flatnonzero(before >= 0)
        ids, own = _dictionary_encode(
            pa.array(
                np.concatenate(
                    [sequence * base, before[pairs] * base + sequence[pairs] + 1]
                )
            )
        )
        bands.append(
            SparseRows.counting(
                np.concatenate([rows, rows[pairs]]), ids, band.height, len(own)
            )
        )
        numbers.append(own)
        first += band.height

    places, distinct = _dictionary_encode(pa.concat_arrays(numbers))
    firsts, seconds = np.divmod(distinct.to_numpy(), base)
    tails = pa.concat_arrays(
        [pa.array([""]), pc.binary_join_element_wise(" ", distinct_tokens, "")]
    )
    terms = pc.binary_join_element_wise(
        distinct_tokens.take(firsts), tails.take(seconds), ""
    )
    by_band = np.split(places, np.cumsum([band.width for band in bands]))
    counts = SparseRows.stacked(
        [band.move_columns(own, len(terms)) for band, own in zip(bands, by_band)]
    )
    return TermCounts(terms, counts, (counts,))


def _tokenize(texts: pa.Array) -> tuple[SparseRows, pa.Array]:
    """The ids of each text's tokens in their order, and the distinct tokens by id."""
    piece_rows, piece_ids, pieces = _split_on_spaces(texts)
    token_pieces, tokens = _flatten_lists(
        pc.split_pattern_regex(pieces, r"[^\p{L}\p{N}_]+"), min_length=2
    )
    token_ids, distinct_tokens = _dictionary_encode(tokens)
    by_piece = _to_sparse_rows(token_pieces, token_ids, len(pieces))

    def of_band(band: SparseRows) -> SparseRows:
        found = by_piece.take_rows(band.columns)
        return SparseRows(
            found.starts[band.starts], found.columns, found.values, len(distinct_tokens)
        )

    bands = _to_sparse_rows(piece_rows, piece_ids, len(texts)).bands()
    return SparseRows.stacked([of_band(band) for band in bands]), distinct_tokens


def count_characters(
    texts: pa.Array, _continued: np.ndarray = EMPTY_SUFFIXES
) -> TermCounts:
    """All runs of 3 to 5 characters within a space-separated piece that is padded with a space on each side."""
    piece_rows, piece_ids, pieces = _split_on_spaces(texts)
    gram_lists = [
        [
            padded[start : start + size]
            for size in CHAR_NGRAM_SIZES
            for start in range(len(padded) - size + 1)
        ]
        for padded in (f" {piece} " for piece in pieces.to_pylist())
    ]
    gram_pieces, grams = _flatten_lists(
        pa.array(gram_lists, pa.list_(pa.string())), min_length=1
    )
    gram_ids, terms = _dictionary_encode(grams)
    by_piece = _to_sparse_rows(gram_pieces, gram_ids, len(pieces))

    def counted(band: SparseRows) -> SparseRows:
        found = by_piece.take_rows(band.columns)
        rows = band.spread(np.arange(band.height, dtype=np.int32))
        return SparseRows.counting(
            found.spread(rows), found.columns, band.height, len(terms)
        )

    return TermCounts(
        terms,
        SparseRows.stacked(
            [
                counted(band)
                for band in _to_sparse_rows(piece_rows, piece_ids, len(texts)).bands()
            ]
        ),
        (
            SparseRows.counting(piece_rows, piece_ids, len(texts), len(pieces)),
            SparseRows.counting(gram_pieces, gram_ids, len(pieces), len(terms)),
        ),
    )


TERM_COUNTERS = {"word": count_words, "char": count_characters}


def _split_on_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For every space-separated piece its text's row and its id, and the distinct pieces by id."""
    rows, pieces = _flatten_lists(
        pc.split_pattern(texts.cast(pa.string()), " "), min_length=1
    )
    return rows, *_dictionary_encode(pieces)


def _flatten_lists(lists: pa.ListArray, min_length: int) -> tuple[np.ndarray, pa.Array]:
    items = lists.flatten()
    kept = pc.greater_equal(pc.utf8_length(items), min_length)
    return pc.list_parent_indices(lists).filter(kept).to_numpy(), items.filter(kept)


def _dictionary_encode(items: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Ids in sorted order, so that the sums over a text do not depend on the batch that it is in."""
    coded = items.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return ranks[coded.indices.to_numpy()], coded.dictionary.take(order)


def _to_sparse_rows(rows: np.ndarray, ids: np.ndarray, height: int) -> SparseRows:
    """Ids grouped by their rising rows, keeping order and repeats."""
    return SparseRows(
        np.searchsorted(rows, np.arange(height + 1)),
        ids,
        np.ones(len(ids), np.uint8),
        len(ids),
    )
