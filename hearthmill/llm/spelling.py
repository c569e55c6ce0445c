"""Character n-gram language model that estimates the probability of out-of-vocabulary words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmill.llm.batches import to_code_points, concat_ranges, mix_bits

NGRAM_ORDER = 4
# With no observations, each character has uniform probability 1 / ALPHABET_SIZE.
ALPHABET_SIZE = 64
# Smoothing pseudocount: the weight, in observations, of the lower-order estimate.
PRIOR = 1.0

_BUCKET_BITS = 21
_BOUNDARY_CHAR = " "


@dataclass(frozen=True)
class SpellingModel:
    """Character n-gram counts in a fixed-size hash table that does not grow with the vocabulary."""

    counts: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "SpellingModel":
        ngram_buckets, _ = _hash_char_ngrams(words, np.ones(len(words), bool))
        return cls(
            np.bincount(ngram_buckets.ravel(), minlength=1 << _BUCKET_BITS).astype(
                np.float32
            )
        )

    @classmethod
    def fit(cls, words: DataFrame) -> "SpellingModel":
        """Fit on a DataFrame of distinct words of any size. At most one row per bucket is collected to the driver."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = sum(
                (cls.of(batch["word"]).counts for batch in batches),
                np.zeros(1 << _BUCKET_BITS),
            )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        by_bucket = (
            words.select("word")
            .mapInArrow(count_ngrams, "bucket bigint, count double")
            .groupBy("bucket")
        )
        buckets, counts = (
            column.to_numpy()
            for column in by_bucket.agg(F.sum("count")).toArrow().columns
        )
        return cls(np.bincount(buckets, counts, 1 << _BUCKET_BITS).astype(np.float32))

    def chances(self, words: pa.Array, is_complete: np.ndarray) -> np.ndarray:
        """Return the probability of each string as a complete word, or as a prefix where `is_complete` is false."""
        ngram_buckets, word_idx = _hash_char_ngrams(words, is_complete)
        counts = self.counts[ngram_buckets].astype(float)
        probs = 1 / ALPHABET_SIZE
        has_previous = np.diff(word_idx, prepend=-1) == 0
        for length in range(1, NGRAM_ORDER + 1):
            context_counts = np.where(
                has_previous, np.roll(counts[length - 1], 1), counts[length - 1]
            )
            # An n-gram cannot be more frequent than its prefix or suffix, so capping it corrects most hash collisions.
            counts[length] = np.minimum(
                counts[length], np.minimum(counts[length - 1], context_counts)
            )
            probs = (counts[length] + PRIOR * probs) / (context_counts + PRIOR)
        return np.exp(np.bincount(word_idx, np.log(probs) * has_previous, len(words)))


def _hash_char_ngrams(
    words: pa.Array, is_complete: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each character and word boundary, return the buckets of the 0- to `NGRAM_ORDER`-grams ending there and its word index."""
    end_markers = pc.if_else(pa.array(is_complete, pa.bool_()), _BOUNDARY_CHAR, "")
    code_points, lengths = to_code_points(
        pc.binary_join_element_wise(_BOUNDARY_CHAR, words, end_markers, "")
    )
    has_previous = concat_ranges(0, lengths) > 0
    ngram_hashes = [np.ones(len(code_points), np.uint64)]
    for length in range(NGRAM_ORDER):
        context_hashes = np.where(
            has_previous | (length == 0),
            np.roll(ngram_hashes[-1], 1),
            np.uint64(length + 1),
        )
        ngram_hashes.append(mix_bits(mix_bits(context_hashes) + code_points))
    return (np.stack(ngram_hashes) >> 64 - _BUCKET_BITS).astype(np.int64), np.repeat(
        np.arange(len(words)), lengths
    )
