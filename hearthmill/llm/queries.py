"""Queries that run the corpus operators with production settings on the tables in a data folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmill.errors import InputError
from hearthmill.llm import (
    divergence,
    embedding_dedup,
    mixing,
    quality,
    repeats,
    simhash,
    tokenization,
    top_k,
    toxicity,
    url_filter,
)
from hearthmill.llm.examples import in_fold
from hearthmill.llm.frames import null_to_empty
from hearthmill.llm.piece_model import read_piece_model
from hearthmill.sources.tables import require_path, repartition_if_small

DECISION_THRESHOLD = 0.3
URL_RULES = (
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
)
# DuckDB reference query for the rule-based part of `url_verdicts`.
URL_VERDICTS_SQL = """
    WITH rules(host, path, verdict) AS (
        VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
               ('net', '/es/', 'block'), ('net', '/fr/', 'block')
    ), located AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^?#]*)', 1) AS location FROM pages
    ), urls AS (
        SELECT page_id,
               translate(split_part(location, '/', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_replace(location, '^[^/]*', '') AS path
        FROM located
    )
    SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, verdict
    FROM urls LEFT JOIN rules ON suffix('.' || urls.host, '.' || rules.host) AND prefix(urls.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""
# DuckDB reference query for `nearest_vectors`. Scores every pair by brute force.
NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * value::DOUBLE)::BIGINT FOR value IN embedding] AS steps
        FROM embeddings
        WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
    ), scores AS (
        SELECT asking.vec_id AS query_id, other.vec_id,
               coalesce(list_sum([two[1] * two[2] FOR two IN list_zip(asking.steps, other.steps)]), 0) AS score
        FROM vectors asking JOIN vectors other ON asking.vec_id != other.vec_id
        WHERE asking.vec_id % 100 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score::BIGINT AS score
    FROM scores
    QUALIFY rank <= 10
"""
# DuckDB reference query for `source_divergence`. Uses a dense grid with one row per group and term.
SOURCE_DIVERGENCE_SQL = r"""
    WITH texts AS (
        SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'
        ) AS terms
        FROM documents
    ), sources AS (
        SELECT DISTINCT lang, source FROM texts
    ), vocabulary AS (
        SELECT * FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM texts) GROUP BY ALL HAVING count(*) >= 30
    ), counts AS (
        SELECT *, count(*) AS uses FROM (SELECT lang, source, unnest(terms) AS term FROM texts) GROUP BY ALL
    ), grid AS (
        SELECT lang, source, term, coalesce(uses, 0)::HUGEINT AS own,
               sum(uses) OVER (PARTITION BY lang, term) AS overall
        FROM sources JOIN vocabulary USING (lang) LEFT JOIN counts USING (lang, source, term)
    ), shares AS (
        SELECT lang, source, term, own,
               1 + 1000000000 * (own + 5) // sum(own + 5) OVER (PARTITION BY lang, source) AS share,
               1 + 1000000000 * (overall + 5) // sum(overall + 5) OVER (PARTITION BY lang, source) AS lang_share
        FROM grid
    ), distances AS (
        SELECT lang, one.source, other.source AS item, sum(abs(one.share - other.share)) AS distance
        FROM shares one JOIN shares other USING (lang, term)
        GROUP BY ALL
    ), items AS (
        SELECT lang, source, 'pair' AS part, item, coalesce(distance, 0)::BIGINT AS value
        FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
        LEFT JOIN distances USING (lang, source, item)
        WHERE item != source
        UNION ALL
        SELECT lang, source, 'term', term, (share - lang_share)::BIGINT FROM shares WHERE own > 0 AND share > lang_share
    )
    SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
    FROM items
    QUALIFY part = 'pair' OR rank <= 50
"""
# Average weights are 5, 2 and 1. High-weight sources ramp down during training while low-weight sources ramp up.
CURRICULUM = ((7, 5, 3), (2, 2, 2), (0, 1, 2))
TOKENIZER_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}.parquet"
    return repartition_if_small(spark.read.parquet(require_path(spark, path)), path)


def train_quality_model(
    spark: SparkSession, documents: DataFrame, folder: str
) -> quality.QualityModel:
    """Train a classifier on the folder's quality labels, holding out one of five folds."""
    return quality.fit_quality_model(
        documents, _load_training_labels(spark, folder, "quality", in_fold(5, 0))
    )


def load_default_transducer(
    tokenizer_folder: str | None = None,
) -> tokenization.PieceTransducer:
    """Load and compile the tokenizer from `tokenizer_folder`, falling back to the TOKENIZER_DIR environment variable."""
    if not (tokenizer_folder := tokenizer_folder or os.environ.get("TOKENIZER_DIR")):
        raise InputError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return tokenization.PieceTransducer(
        read_piece_model(os.path.join(tokenizer_folder, TOKENIZER_FILE))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and contributing terms, holding out one of four label folds."""
    documents = table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    model = toxicity.fit_toxicity_model(
        documents, _load_training_labels(spark, folder, "toxic", held_out)
    )
    return toxicity.with_toxicity(documents, model).select(
        *_build_prediction_columns("toxicity_score", held_out), "toxic_terms"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on a URL rule or its host's reputation."""
    classified = url_filter.classify_urls(table(spark, folder, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first position in the training mix."""
    documents = table(spark, folder, "documents")
    plan = mixing.plan_mix(
        documents,
        mixing.assign_schedules_round_robin(documents, CURRICULUM),
        keep=["doc_id", "source"],
    )
    first_position = F.get("positions", 0).alias("first_position")
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )
    return report.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out one of five label folds."""
    documents = table(spark, folder, "documents")
    scored = quality.with_quality_score(
        documents, train_quality_model(spark, documents, folder)
    )
    return scored.select(*_build_prediction_columns("quality_score", in_fold(5, 0)))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is covered by duplicated 200-byte passages, and a SHA-256 of the remainder."""
    num_bytes = F.octet_length(null_to_empty("text")).cast("bigint")
    return repeats.remove_repeats(
        table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's count of same-label near-duplicates, its component, and whether it is the representative."""
    linked = embedding_dedup.with_near_duplicate_links(
        table(spark, folder, "embeddings")
    )
    return linked.select("vec_id", "n_links", "component_id", "kept")


def token_ids(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    encoded = tokenization.with_token_ids(
        table(spark, folder, "documents"), load_default_transducer(tokenizer_folder)
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component of near-duplicates."""
    groups = simhash.find_near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for each vector whose id is a multiple of 100, excluding itself."""
    vectors = table(spark, folder, "embeddings")
    query_vectors = vectors.filter("vec_id % 100 = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )
    return top_k.top_inner_products(query_vectors, vectors)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return term distribution distances between same-language sources, and each one's top 50 overrepresented terms."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def _load_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _build_prediction_columns(score_col: str, held_out: Column) -> list[Column]:
    predicted = (F.col(score_col) >= DECISION_THRESHOLD).cast("int")
    return [
        F.col("doc_id"),
        held_out.alias("held_out"),
        F.col(score_col).alias("score"),
        predicted.alias("predicted"),
    ]
