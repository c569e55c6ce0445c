"""Tests for the quality classifier and toxicity scorer. All toxic and low-quality samples are synthetic."""

import math
import shutil
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.errors import InputError
from hearthmill.llm import queries
from hearthmill.llm.examples import sample_labelled_texts
from hearthmill.llm.levenshtein import LexiconTrie
from hearthmill.llm.quality import Ftrl, fit_quality_model, with_quality_score
from hearthmill.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity
from tests.llm.brute_force import edit_distance, with_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, label int"
MODEL = ToxicityModel(
    {"dimwit": 0.9, "blockhead": 0.8, "oaf": 0.7, "dolt": 0.9},
    ordinary_words=["bolt", "doll"],
)


def score_toxicity(*texts: str) -> list[float]:
    return MODEL.assess(pa.array(texts)).field("toxicity_score").to_pylist()


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé😀", min_size=1, max_size=6), st.integers(0, 3), max_size=8
    ),
    st.lists(st.text("abcé😀\0", max_size=8), max_size=12),
)
def test_automaton_matches_brute_force_edit_distance(max_edits_by_term, words):
    matches = LexiconTrie(
        list(max_edits_by_term), list(max_edits_by_term.values())
    ).matches(pa.array(words, pa.string()))
    expected = [
        (word_index, term_index, edit_distance(word, term))
        for word_index, word in enumerate(words)
        for term_index, (term, max_edits) in enumerate(max_edits_by_term.items())
        if edit_distance(word, term) <= max_edits
    ]
    assert sorted(zip(*matches)) == expected


def test_stem_matches_any_suffix():
    words = ["dim", "dimwit", "dimwits", "dimwitted", "dumwitted", "undimwitted"]
    matches = LexiconTrie(["dimwit-", "dimwit"], [1, 0]).matches(pa.array(words))
    assert sorted(zip(*matches)) == [
        (1, 0, 0),
        (1, 1, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 1),
    ]


def test_stem_matches_words_of_any_length():
    model = ToxicityModel({"dimwit-": 0.9})
    long_words = pa.array(["dimwit".ljust(length, "t") for length in (62, 63, 5000)])
    assert model.assess(long_words).field(
        "toxicity_score"
    ).to_pylist() == pytest.approx([0.9] * 3)


def test_automaton_handles_maximum_word_length():
    matches = LexiconTrie(["a" * 60], [2]).matches(
        pa.array(["a" * length for length in (57, 58, 62, 63, 5000)])
    )
    assert sorted(zip(matches.word, matches.distance)) == [(1, 2), (2, 2)]


def test_toxicity_flags_misspellings_but_not_similar_benign_words():
    scores = score_toxicity(
        "what a DIMWIT!!", "what a d1mwit", "such a blokhed.", "ok,dimwit,ok", "a d*lt"
    )
    (p_benign,), p_toxic = (
        MODEL.spelling.chances(pa.array(["blokhed"]), np.array([True])),
        1e-3 * (0.02 / 450) ** 2,
    )
    assert scores == pytest.approx(
        [0.9, 0.9 * 0.8, 0.8 * 0.8**2 * p_toxic / (p_toxic + p_benign), 0.9, 0.9 * 0.8]
    )
    assert p_toxic > 100 * p_benign
    assert score_toxicity("a bolt and a doll", "an oak", "") == [0, 0, 0]
    assert 0 < score_toxicity("a colt")[0] < 0.1


def test_context_window_distinguishes_quotation_from_abuse():
    targeted, baseline, reported, quoted = score_toxicity(
        "you are a dimwit",
        "what a dimwit",
        "they called him a dimwit",
        'the sign read "what a dimwit" in red',
    )
    assert targeted > baseline > reported > 0.3 > quoted > 0
    padding = "la " * 8
    assert (
        score_toxicity(
            '"fine" dimwit "fine"',
            f"you {padding} dimwit",
            f"he said “dimwit”, {padding} dimwit",
        )
        == [baseline] * 3
    )
    assert score_toxicity('you "', "dimwit", 'x" you')[1] == baseline


def test_toxicity_handles_edge_case_rows(documents_of, prose):
    rows = [
        (1, None),
        (2, ""),
        (None, "oaf"),
        (4, prose(100_000) + " dimwit"),
        (5, "oaf"),
        (5, "oaf"),
    ]
    documents_df = with_conflicting_columns(
        documents_of(rows), "row", "result", "toxicity_score"
    )
    invalid_utf8_df = documents_df.limit(1).withColumn(
        "text", F.unhex(F.lit("FF206F6166")).cast("string")
    )
    scored = with_toxicity(
        documents_df.union(invalid_utf8_df), ToxicityModel({"dimwit": 0.9, "oaf": 0.7})
    ).collect()

    assert [row.toxicity_score for row in scored] == pytest.approx(
        [0, 0, 0.7, 0.9, 0.7, 0.7, 0.7]
    )
    assert scored[3].toxic_terms == ["dimwit"] and (
        scored[0].row,
        scored[0].result,
    ) == ("row", "result")


def test_learned_lexicon_excludes_co_occurring_benign_words(spark, documents_of, prose):
    insults = ["dimwit", "blockhead", "nitwit", "dullard"]
    repeated_text = "dimwit blockhead nitwit bystander"
    toxic_texts = [f"{prose(20)} {insults[i % 4]}" for i in range(40)] + [
        f"{repeated_text} {prose(1)}" for _ in range(6)
    ]
    texts = toxic_texts + [prose(20) for _ in range(200)] + ["a mallard and a bullard"]
    labels_df = create_local_dataframe(
        spark, [(i, int(i < len(toxic_texts))) for i in range(len(texts))], LABEL_SCHEMA
    )
    model = fit_toxicity_model(documents_of(texts), labels_df)

    assert set(model.terms[:4]) == set(insults) and "bystander" not in model.terms
    assert "bullard" in model.ordinary_words.to_pylist()
    with pytest.raises(InputError, match="at most 3 rows of toxic terms"):
        fit_toxicity_model(documents_of(texts), labels_df, max_terms=3)


def test_models_return_neutral_scores_without_training_data(spark, documents_of):
    documents_df = documents_of(["some words", None])
    empty_df = documents_of([])
    labels_df = create_local_dataframe(
        spark, [(0, None), (1, 7), (None, 1), (99, 1)], LABEL_SCHEMA
    )
    toxicity_model = fit_toxicity_model(documents_df, labels_df)
    quality_model = fit_quality_model(empty_df, labels_df)

    scored = with_quality_score(
        with_toxicity(documents_df, toxicity_model), quality_model
    ).collect()
    assert [(row.toxicity_score, row.quality_score) for row in scored] == [
        (0, 0.5),
        (0, 0.5),
    ]
    assert (
        with_quality_score(
            with_toxicity(empty_df, toxicity_model), quality_model
        ).collect()
        == []
    )


def test_training_sample_is_capped_and_deduplicated(spark, documents_of):
    documents_df = documents_of(["same", "same", None, *map(str, range(20))])
    labels_df = create_local_dataframe(
        spark, [(0, 0), (0, 0), *[(doc_id, 1) for doc_id in range(1, 23)]], LABEL_SCHEMA
    )

    examples = dict(sample_labelled_texts(documents_df, labels_df, 100).collect())
    assert (len(examples), examples["same"], examples[""]) == (22, 0.5, 1)
    assert sample_labelled_texts(documents_df, labels_df, 5).count() <= 5


def test_ftrl_step_matches_update_formula():
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=2, epochs=1)
    weights = optimizer.fit(
        [(np.array([0, 2]), np.array([2.0, 0.1]))], np.array([1.0]), 3
    )

    # The gradients are -1 and -0.05. The second is smaller in magnitude than the L1 penalty, so its weight stays exactly 0.
    assert weights.tolist() == [pytest.approx((1 - 0.1) / ((1 + 1) / 0.5 + 2)), 0, 0]


def test_quality_query_matches_reference_ftrl_on_unhashed_features(
    spark, documents_of, tmp_path
):
    texts = [
        "a fine day",
        "A day, so fine",
        "BUY!! BUY!! now",
        "x x x x",
        "so a day went",
        "now 99$ 99$",
        "é a",
        None,
    ]
    labels = dict(enumerate([1, 1, 0, 0, 1, 0, 1, 0]))
    documents_of([*texts, "a day", "BUY!! x x"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_local_dataframe(
        spark, labels.items(), "doc_id bigint, quality int"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    char_classes = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        *string.punctuation,
    )
    optimizer = Ftrl()
    linear_accum = Counter()
    squared_grad_accum = Counter()

    def extract_features(text: str | None) -> Counter:
        tokens = (text or "").split()
        counts = Counter(intercept=1)
        previous = (None, None)
        for token in tokens:
            token_shape = frozenset(
                next((chars for chars in char_classes if char in chars), None)
                for char in token
            )
            current = token.lower(), (token_shape, token.lower() == previous[0])
            for field in (0, 1):
                counts.update(
                    {
                        (field, current[field]): 1 / len(tokens),
                        (field, previous[field], current[field]): 1 / len(tokens),
                    }
                )
            previous = current
        return counts

    def get_weight(feature) -> float:
        thresholded = math.copysign(
            max(abs(linear_accum[feature]) - optimizer.l1, 0), -linear_accum[feature]
        )
        return thresholded / (
            (optimizer.beta + math.sqrt(squared_grad_accum[feature])) / optimizer.alpha
            + optimizer.l2
        )

    def score(text: str | None) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    get_weight(feature) * value
                    for feature, value in extract_features(text).items()
                )
            )
        )

    examples = sorted(
        (texts[doc_id] or "", label)
        for doc_id, label in labels.items()
        if zlib.crc32(str(doc_id).encode()) % 5
    )
    rng = np.random.default_rng(0)
    for text, label in (
        examples[i]
        for _ in range(optimizer.epochs)
        for i in rng.permutation(len(examples))
    ):
        error = score(text) - label
        for feature, value in extract_features(text).items():
            new_accum = squared_grad_accum[feature] + (error * value) ** 2
            linear_accum[feature] += error * value - (
                math.sqrt(new_accum) - math.sqrt(squared_grad_accum[feature])
            ) / optimizer.alpha * get_weight(feature)
            squared_grad_accum[feature] = new_accum

    actual = queries.quality_scores(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.score for row in actual] == pytest.approx(
        list(map(score, [*texts, "a day", "BUY!! x x"]))
    )


def test_quality_model_generalizes_to_unseen_spam_and_scores_full_text(
    spark, documents_of, prose
):
    def make_uppercase_spam(num_words: int) -> str:
        return prose(num_words).upper().replace(" ", "?! ")

    texts = [prose(60) for _ in range(60)]
    texts += [make_uppercase_spam(60) for _ in range(15)] + [
        f"{prose(1)} " * 50 for _ in range(15)
    ]
    labels_df = create_local_dataframe(
        spark, [(doc_id, int(doc_id < 60)) for doc_id in range(90)], LABEL_SCHEMA
    )
    model = fit_quality_model(
        with_conflicting_columns(documents_of(texts), "label", "shard"), labels_df
    )
    assert np.array_equal(
        model.weights,
        fit_quality_model(documents_of(texts).repartition(3), labels_df).weights,
    )

    unseen = [
        prose(40),
        prose(80_000),
        make_uppercase_spam(40),
        "word " * 30,
        f"{prose(2000)} {make_uppercase_spam(60_000)}",
        None,
        " \n",
    ]
    scores = [
        row.quality_score
        for row in with_quality_score(documents_of(unseen), model).collect()
    ]
    assert (
        min(scores[:2]) > 0.9
        and max(scores[2:5]) < 0.3
        and 0 < scores[5] == scores[6] < 1
    )


@pytest.mark.parametrize(
    "query, column, folds, fold, least_accuracy",
    [
        (queries.quality_scores, "quality", 5, 0, 0.97),
        (queries.toxicity_scores, "toxic", 4, 2, 0.95),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, corpus_folder, tmp_path, query, column, folds, fold, least_accuracy
):
    labels = pq.read_table(f"{corpus_folder}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    scores = query(spark, corpus_folder).toArrow().sort_by("doc_id")

    joined = labels.merge(scores.to_pandas(), on="doc_id")
    assert (
        len(scores) == pq.read_metadata(f"{corpus_folder}/documents.parquet").num_rows
    )
    assert joined.held_out.equals(held_out) and joined.score.between(0, 1).all()
    assert (joined.predicted == joined[column])[held_out].mean() >= least_accuracy

    labels.loc[held_out, column] = 1 - labels.loc[held_out, column]
    labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copyfile(
        f"{corpus_folder}/documents.parquet", tmp_path / "documents.parquet"
    )
    assert query(spark, str(tmp_path)).toArrow().sort_by("doc_id") == scores
