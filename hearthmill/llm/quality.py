"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are the relative frequencies of unigrams and bigrams of both lowercased words and word shapes. A word
shape encodes which character classes a word contains and whether it repeats the previous word. Shape features
help the model generalize to low-quality text with words and languages that are absent from the training data.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmill.llm.batches import (
    differs_from_previous,
    iter_text_chunks,
    sizes_to_offsets,
    concat_ranges,
    mix_bits,
    tokenize,
    to_utf8_bytes,
)
from hearthmill.llm.examples import sample_labelled_texts
from hearthmill.llm.frames import sanitize_utf8

_CHUNK_BYTES = 2 << 20
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)

SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (Follow the Regularized Leader) optimizer with per-feature learning rates (McMahan et al., 2013)."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.01
    epochs: int = 8

    def fit(
        self, rows: Sequence[SparseRow], labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        linear_accum, squared_accum = np.zeros((2, num_features))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(rows)):
                features, values = rows[index]
                old_squared = squared_accum[features]
                weights = self._weights(linear_accum[features], old_squared)
                gradient = (_sigmoid(weights @ values) - labels[index]) * values
                squared_accum[features] = new_squared = (
                    old_squared + gradient * gradient
                )
                linear_accum[features] += (
                    gradient
                    - (np.sqrt(new_squared) - np.sqrt(old_squared))
                    / self.alpha
                    * weights
                )
        return self._weights(linear_accum, squared_accum)

    def _weights(
        self, linear_accum: np.ndarray, squared_accum: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = np.sign(linear_accum) * np.maximum(
            np.abs(linear_accum) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_accum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # one weight per hash bucket, followed by the intercept

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = [np.empty(0)]
        for offsets, features in _iter_hashed_ngrams(texts, len(self.weights) - 1):
            word_counts = np.diff(offsets)
            weight_sums = np.bincount(
                np.repeat(np.arange(len(word_counts)), word_counts),
                self.weights[features].sum(axis=0),
                len(word_counts),
            )
            margins.append(weight_sums / np.maximum(word_counts, 1) + self.weights[-1])
        return _sigmoid(np.concatenate(margins))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    num_buckets: int = 1 << 20,
    optimizer: Ftrl = Ftrl(),
    examples_per_shard: int = 2_000,
) -> QualityModel:
    """Train on at most `max_examples` labelled documents. `labels` has `doc_id` and `label` (1 for high quality).

    Shards of about `examples_per_shard` examples are trained in parallel and their weights are averaged; set it to
    `max_examples` to train on a single shard. If there are no usable labels, every text scores 0.5.
    """
    examples = sample_labelled_texts(documents, labels, max_examples)
    num_shards = math.ceil(examples.count() / examples_per_shard) or 1

    def fit_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by("text")
        rows = list(
            _iter_sparse_rows(sorted_shard["text"].combine_chunks(), num_buckets)
        )
        weights = optimizer.fit(rows, sorted_shard["label"].to_numpy(), num_buckets + 1)
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero_indices, "weight": weights[nonzero_indices]}
        )

    shard_weights = (
        examples.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(num_shards)))
        .repartition(2 * num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature bigint, weight double")
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    total_weight = F.sum(F.col("weight").cast("decimal(18, 12)")).cast("double")
    weight_sums = (
        shard_weights.groupBy("feature").agg(total_weight.alias("weight")).toArrow()
    )
    weights = np.zeros(num_buckets + 1)
    weights[weight_sums["feature"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / num_shards
    )
    return QualityModel(weights)


def with_quality_score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `quality_score`, the predicted probability that the full `text` is high quality.

    Null or blank text has no features, so its score depends only on the intercept. Rows are scored independently:
    duplicates are preserved and get the same score, and empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return documents.withColumn(
        "quality_score", F.arrow_udf(score_batch, "double")(sanitize_utf8("text"))
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _iter_hashed_ngrams(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk, yield per-text word offsets and a (4, num_words) array of the hashed n-grams ending at each word."""
    byte_class_masks = np.ones(256, np.uint64)
    for bit, characters in enumerate(_CHARACTER_CLASSES, start=1):
        byte_class_masks[list(characters.encode())] = 1 << bit

    for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
        tokens = tokenize(chunk)
        data, offsets = to_utf8_bytes(pc.utf8_lower(tokens.vocabulary))
        byte_positions = concat_ranges(0, np.diff(offsets)).astype(np.uint64)
        word_hashes = np.add.reduceat(
            mix_bits(mix_bits(byte_positions << 8 | data)), offsets[:-1]
        )[tokens.entry]
        data, offsets = to_utf8_bytes(tokens.vocabulary)
        class_masks = np.bitwise_or.reduceat(byte_class_masks[data], offsets[:-1])[
            tokens.entry
        ]

        has_previous = ~differs_from_previous(tokens.text)
        shapes = class_masks << 1 | (has_previous & ~differs_from_previous(word_hashes))
        ngrams = [
            word_hashes,
            shapes,
            *(
                mix_bits(np.roll(unigrams, 1) * has_previous + 1) + unigrams
                for unigrams in (word_hashes, shapes)
            ),
        ]
        features = np.stack(
            [
                ((mix_bits(ngram) >> 32) * num_buckets >> 32).astype(np.int32)
                for ngram in ngrams
            ]
        )
        yield sizes_to_offsets(np.bincount(tokens.text, minlength=len(chunk))), features


def _iter_sparse_rows(texts: pa.Array, num_buckets: int) -> Iterator[SparseRow]:
    for offsets, features in _iter_hashed_ngrams(texts, num_buckets):
        for start, stop in pairwise(offsets):
            indices, counts = np.unique(features[:, start:stop], return_counts=True)
            yield np.append(indices, num_buckets), np.append(
                counts / max(stop - start, 1), 1.0
            )
