"""Select labelled training examples for text classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmill.llm.frames import stored, sanitize_utf8


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row belongs to `fold`, using the CRC-32 of its `doc_id` as a string. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled ids by hash and return their distinct texts, each with its mean `label`.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1, and labels for unknown documents, are ignored.
    """
    valid_labels = labels.filter(F.col("label").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sample = mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return stored(
        texts.groupBy(sanitize_utf8("text").alias("text")).agg(
            F.avg("label").alias("label")
        ),
        "examples",
    )
