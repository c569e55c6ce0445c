"""Corpus preprocessing pipeline that converts raw documents to token ids in training order.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and all but the last preserve the
input columns. Handling of null or empty texts, null or duplicate ids and empty tables is defined by each stage's
operator. Extra columns are passed through, except that the output columns position, token_ids, n_tokens and
round_trip overwrite input columns with the same names.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmill.distributed.scratch import discard, scratch_scope
from hearthmill.llm import mixing, quality, queries, repeats, simhash, tokenization
from hearthmill.llm.frames import pack_columns, stored, unpack_columns


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in `sf_dir` and drop documents scoring below the threshold."""
    scored_df = quality.with_quality_score(
        _select_operator_inputs(docs, "text"),
        queries.train_quality_model(spark, docs, sf_dir),
    )
    return unpack_columns(
        scored_df.filter(F.col("quality_score") >= queries.DECISION_THRESHOLD), {}
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash (Hamming distance at most 3), keeping the lowest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove remaining duplicate passages of at least 200 bytes. This may leave a document empty."""
    deduped_df = repeats.remove_repeats(_select_operator_inputs(docs, "doc_id", "text"))
    overrides = {
        "text": F.col("kept_text"),
        "n_chars": F.length("kept_text").cast("bigint"),
    }
    return deduped_df.select(
        *[overrides.get(name, F.col("row")[name]).alias(name) for name in docs.columns]
    )


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, with_position: bool = False
) -> DataFrame:
    """Return one row per occurrence of a document in the curriculum, in training order, skipping empty documents.

    `with_position` adds or overwrites `position`, the word offset of each occurrence in the training data.
    """
    input_df = _select_operator_inputs(docs, "doc_id", "text", "source")
    plan = mixing.plan_mix(
        input_df, mixing.assign_schedules_round_robin(input_df, queries.CURRICULUM)
    )
    return unpack_columns(
        mixing.expand_to_training_order(plan),
        {"position": F.col("position")} if with_position else {},
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with SentencePiece `token_ids`, `n_tokens` and `round_trip` (whether decoding restores the text)."""
    encoded_df = tokenization.with_token_ids(docs, queries.load_default_transducer())
    return encoded_df.drop("text").withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage.

    Once a stage is written, its scratch tables and the previous stage's output are deleted. Scans do not preserve
    file order, so the mixing stage also stores `position` and the final result is sorted by it.
    """
    docs = source_df = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_fn = partial(stage, with_position=True) if stage is mix_sources else stage
        with scratch_scope(spark) as retain:
            result_df = retain(stored(stage_fn(spark, docs, sf_dir), name))
        if docs is not source_df:
            discard(docs)
        docs = result_df
    return docs.orderBy("position", "source", "doc_id")


def _select_operator_inputs(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, plus a struct of the full row that its outputs cannot overwrite."""
    return pack_columns(docs, **{name: F.col(name) for name in columns})
