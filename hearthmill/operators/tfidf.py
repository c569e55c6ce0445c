"""Word-level TF-IDF vectors of listing descriptions, used for search and clustering."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.distributed.sparse import SparseRows
from hearthmill.models.ngrams import count_words, chunk_text_indices


class VocabularyConfig(NamedTuple):
    """Vocabulary limits: keep the `max_terms` most frequent terms within the document frequency bounds."""

    min_docs: int
    max_terms: int
    max_doc_share: float = 1.0

    def admits(self, num_docs: Column | int) -> Column:
        return F.col("doc_count").between(self.min_docs, self.max_doc_share * num_docs)


SEARCH_VOCABULARY_CONFIG = VocabularyConfig(min_docs=3, max_terms=12_000)
THEME_VOCABULARY_CONFIG = VocabularyConfig(min_docs=5, max_terms=12_000)


def term_frequency_order() -> list[Column]:
    return [F.desc("term_count"), F.asc("term")]


def smooth_idf(num_docs: Column | int) -> Column:
    return F.log((1 + num_docs) / (1 + F.col("doc_count"))) + 1


def tfidf_norms(counts: SparseRows, idf: np.ndarray) -> np.ndarray:
    return np.sqrt(counts.reduce_rows(np.square(counts.values * idf[counts.columns])))


def normalized_tfidf_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF weights from term counts. Counts are much cheaper to store or shuffle."""
    return counts.with_values(
        counts.values * idf[counts.columns] / counts.spread(tfidf_norms(counts, idf))
    )


def build_vocabulary(documents: DataFrame, config: VocabularyConfig) -> DataFrame:
    """Build the vocabulary of text_clean, with term_count, doc_count and idf for each term.

    Terms are unigrams (two or more word characters) and bigrams. Only per-task term counts are shuffled.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices in chunk_text_indices(batch["text_clean"]):
                terms, chunk_counts, _ = count_words(
                    batch["text_clean"].take(row_indices)
                )
                yield pa.record_batch(
                    {
                        "term": terms,
                        "occurrences": np.bincount(
                            chunk_counts.columns,
                            chunk_counts.values,
                            chunk_counts.width,
                        ).astype(np.int64),
                        "documents": np.bincount(
                            chunk_counts.columns, minlength=chunk_counts.width
                        ),
                    }
                )

    num_docs = documents.count()
    partial_counts = documents.select("text_clean").mapInArrow(
        count_terms, "term string, occurrences bigint, documents bigint"
    )
    counts = (
        partial_counts.groupBy("term")
        .sum("occurrences", "documents")
        .toDF("term", "term_count", "doc_count")
    )
    vocabulary = (
        counts.filter(config.admits(num_docs))
        .orderBy(term_frequency_order())
        .limit(config.max_terms)
    )
    return vocabulary.withColumn("idf", smooth_idf(num_docs))


class TermWeighter:
    """TF-IDF vectorizer fitted on a corpus. The vocabulary is capped by its config and broadcast."""

    def __init__(self, vocabulary: pa.Table):
        vocabulary = vocabulary.sort_by("term")
        self.terms: list[str] = vocabulary["term"].to_pylist()
        self.idf: list[float] = vocabulary["idf"].to_pylist()
        # Vectors have at least one dimension, even if the vocabulary is empty.
        self.width = max(len(self.terms), 1)

    @classmethod
    def fit(cls, corpus: DataFrame, config: VocabularyConfig) -> "TermWeighter":
        return cls(build_vocabulary(corpus, config).select("term", "idf").toArrow())

    def vectors(self, documents: DataFrame) -> DataFrame:
        """Replace text_clean with the parallel arrays term_ids, occurrences and weights (L2-normalized)."""
        vocab_terms = pa.array(self.terms, pa.string())
        idf = np.array(self.idf)
        width = self.width
        vector_fields = StructType.fromDDL(
            "term_ids array<int>, occurrences array<int>, weights array<double>"
        )
        schema = StructType([*documents.drop("text_clean").schema, *vector_fields])

        def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, other_columns = (
                    batch["text_clean"].fill_null(""),
                    batch.drop_columns("text_clean").columns,
                )
                for row_indices in chunk_text_indices(texts):
                    terms, chunk_counts, _ = count_words(texts.take(row_indices))
                    counts = chunk_counts.move_columns(
                        pc.index_in(terms, vocab_terms).fill_null(-1).to_numpy(), width
                    )
                    term_ids, occurrences = counts.with_values(
                        counts.values.astype(np.int32)
                    ).to_lists()
                    _, weights = normalized_tfidf_vectors(counts, idf).to_lists()
                    passthrough_columns = [
                        column.take(row_indices) for column in other_columns
                    ]
                    yield pa.record_batch(
                        [*passthrough_columns, term_ids, occurrences, weights],
                        schema.names,
                    )

        return documents.mapInArrow(vectorize, schema)

    def with_term_names(self, df: DataFrame) -> DataFrame:
        term_lookup = create_local_dataframe(
            df.sparkSession, enumerate(self.terms), "term_id int, term string"
        )
        return df.join(F.broadcast(term_lookup), "term_id")


def to_postings(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode vectors into one row per document and term_id, with occurrences and weight."""
    entries = F.inline(F.arrays_zip("term_ids", "occurrences", "weights"))
    return vectors.select(*keys, entries.alias("term_id", "occurrences", "weight"))
