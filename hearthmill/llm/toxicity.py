"""Toxicity scoring based on fuzzy lexicon matching and the context of each match.

A word matches a term if it is within a small edit distance of it. The match score is the term's weight, discounted for
each edit and by the probability that the word is an ordinary one that only resembles the term. Context then adjusts
the score: second-person words suggest abuse and raise it, whereas quotation marks and reporting words such as "said"
lower it. A text's score is the noisy-OR of the highest match score for each term.
"""

from collections.abc import Collection, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmill.distributed.lookups import collect_bounded
from hearthmill.llm.batches import (
    Tokens,
    iter_text_chunks,
    concat_ranges,
    find_run_starts,
    tokenize,
)
from hearthmill.llm.examples import sample_labelled_texts
from hearthmill.llm.frames import stored, sanitize_utf8, with_struct_fields
from hearthmill.llm.levenshtein import MAX_WORD_LENGTH, STEM_MARKER, LexiconTrie
from hearthmill.llm.spelling import SpellingModel

# Second-person words and reported-speech cues in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you",
    "your",
    "yours",
    "yourself",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "tu",
    "toi",
    "vous",
    "tú",
    "eres",
    "usted",
)
REPORTING_WORDS = (
    "said",
    "says",
    "wrote",
    "called",
    "quoted",
    "word",
    "term",
    "sagte",
    "schrieb",
    "nannte",
    "wort",
    "dit",
    "écrit",
    "traité",
    "mot",
    "dijo",
    "escribió",
    "llamó",
    "palabra",
)
WINDOW_TOKENS = 8

# A match near a second-person word counts as this many matches. Reported, quoted and misspelled ones are discounted.
_SECOND_PERSON_EXPONENT = 1.5
_REPORTED_SPEECH_FACTOR = 0.5
_QUOTED_FACTOR = 0.15
_DECAY_PER_EDIT = 0.8
# The assumed fraction of a term's occurrences that are misspelled, and the approximate number of possible edits per letter.
_MISSPELLING_RATE = 0.02
_EDITS_PER_LETTER = 50
# Default for hand-written lexicons: roughly the frequency learned for a common insult.
_DEFAULT_FREQUENCY = 0.001
# Many ordinary words have a prefix close to a stem, so a fuzzy stem match requires at least this confidence.
_MIN_STEM_CONFIDENCE = 0.1

_WILSON_Z_SCORE = 2.5
_TERMS_PER_TEXT = 3
_MIN_DISTINCT_TOP_TERMS = 3
_STEM_LENGTHS = range(4, 10)
_MIN_WORDS_PER_STEM = 3
_CHUNK_BYTES = 4 << 20

# Symbols used as letter substitutes are part of a word, unless they are leading or trailing.
_WORD_SEPARATOR_PATTERN = r"[*!$@]*[^\pL\pM\pN*!$@]+[*!$@]*"
_OPENING_QUOTE_PATTERN = "^[([]?[\"'“‘„«]"
_CLOSING_QUOTE_PATTERN = "(.[\"'“]|[”’»])[^\\pL\\pN]*$"
_RESULT_SCHEMA = "toxicity_score double, toxic_terms array<string>"


class ToxicityModel:
    """A lexicon of terms weighted from 0 to 1, with an allowlist of ordinary words that resemble them.

    Terms allow one edit if they have at least four characters, and two if they have at least nine. A stem, such as
    "dimwit-", matches any suffix and allows one edit if it has at least four characters. Ordinary words never match.

    Any other word close to a term is either a misspelling of it or an unseen ordinary word, and is weighted by the
    odds between the two. `frequencies` gives each term's frequency relative to unseen words, and `spelling`, fitted
    on the ordinary words by default, gives the likelihood of a particular unseen word. Words obfuscated with
    non-letters get full confidence.
    """

    def __init__(
        self,
        lexicon: Mapping[str, float],
        ordinary_words: Collection[str] = (),
        spelling: SpellingModel | None = None,
        frequencies: Mapping[str, float] | None = None,
    ):
        self.terms = [term.lower() for term in lexicon]
        self.weights = np.array(list(lexicon.values()), float)
        self.frequencies = np.array(
            [(frequencies or {}).get(term, _DEFAULT_FREQUENCY) for term in lexicon]
        )
        self.is_stem = np.array(
            [term.endswith(STEM_MARKER) for term in self.terms], bool
        )
        self.lengths = np.array([len(term) for term in self.terms], int) - self.is_stem
        max_edits = (self.lengths >= 4).astype(int) + (
            (self.lengths >= 9) & ~self.is_stem
        )
        self.trie = LexiconTrie(self.terms, max_edits.tolist())
        self.ordinary_words = pa.array(
            sorted(set(ordinary_words) - set(self.terms)), pa.string()
        )
        self.spelling = spelling or SpellingModel.of(self.ordinary_words)

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return the toxicity score and matched terms for each text."""
        tokens = tokenize(texts)
        words, entry_of_word = _words(tokens.vocabulary)
        word_idx, term_idx, scores = self.spelled_like_terms(words)
        match_counts = np.bincount(
            entry_of_word[word_idx], minlength=len(tokens.vocabulary)
        )
        token_idx = np.flatnonzero(match_counts[tokens.entry])
        match_idx = concat_ranges(
            (np.cumsum(match_counts) - match_counts)[tokens.entry[token_idx]],
            match_counts[tokens.entry[token_idx]],
        )
        token_idx = np.repeat(token_idx, match_counts[tokens.entry[token_idx]])
        scores = _adjust_for_context(scores[match_idx], token_idx, tokens)

        order = np.lexsort((-scores, term_idx[match_idx], tokens.text[token_idx]))
        best = order[
            find_run_starts(
                (tokens.text[token_idx] * len(self.terms) + term_idx[match_idx])[order]
            )
        ]
        text_idx = tokens.text[token_idx[best]]
        non_toxic_prob = np.ones(len(texts))
        np.multiply.at(non_toxic_prob, text_idx, 1 - scores[best])
        matched_terms = pa.array(self.terms, pa.string()).take(
            term_idx[match_idx[best]]
        )
        terms_by_text = pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), matched_terms
        )
        return pa.StructArray.from_arrays(
            [1 - non_toxic_prob, terms_by_text], ["toxicity_score", "toxic_terms"]
        )

    def spelled_like_terms(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching words, in order, with the index and score of each word's best term."""
        word_idx, term_idx, distance = self.trie.matches(words)
        matched_words = words.take(word_idx)
        confidence = np.where(
            distance > 0, self._credence(matched_words, term_idx, distance), 1
        )
        scores = self.weights[term_idx] * _DECAY_PER_EDIT**distance * confidence
        is_ordinary = pc.is_in(matched_words, self.ordinary_words).to_numpy(
            zero_copy_only=False
        )
        is_match = ~is_ordinary & (
            ~self.is_stem[term_idx] | (confidence >= _MIN_STEM_CONFIDENCE)
        )
        order = np.lexsort((-scores, distance > 0, word_idx))
        order = order[is_match[order]]
        best = order[find_run_starts(word_idx[order])]
        return word_idx[best], term_idx[best], scores[best]

    def _credence(
        self, words: pa.Array, term_idx: np.ndarray, distance: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each word is a misspelling of its term. For a stem, only the word's prefix is used."""
        prefix_lengths = np.where(
            self.is_stem[term_idx], self.lengths[term_idx], MAX_WORD_LENGTH
        ).tolist()
        prefixes = pa.array(
            [word[:length] for word, length in zip(words.to_pylist(), prefix_lengths)],
            pa.string(),
        )
        likelihood = (
            self.frequencies[term_idx]
            * (_MISSPELLING_RATE / (_EDITS_PER_LETTER * self.lengths[term_idx]))
            ** distance
        )
        is_alpha = pc.utf8_is_alpha(prefixes).to_numpy(zero_copy_only=False)
        return likelihood / (
            likelihood
            + is_alpha * self.spelling.chances(prefixes, ~self.is_stem[term_idx])
        )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity_score`, from 0 to 1, and `toxic_terms`, overwriting any existing columns with those names.

    Texts are never truncated. A text that is null, empty or has no matches scores 0. Rows are scored independently,
    so duplicates are preserved and get the same score. An empty input gives an empty result.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.assess(chunk) for chunk in iter_text_chunks(texts, _CHUNK_BYTES)]
        )

    return with_struct_fields(
        documents, F.arrow_udf(score_texts, _RESULT_SCHEMA)(sanitize_utf8("text"))
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 5_000,
    max_ordinary_words: int = 200_000,
) -> ToxicityModel:
    """Learn a lexicon from at most `max_examples` labelled documents; `labels` has `doc_id` and `label`, 1 for toxic.

    The weight of a word, or of a stem shared by several words, is a conservative estimate of how far it raises the
    probability of toxicity above the base rate. The lexicon is empty if there are no toxic examples. `max_terms` and
    `max_ordinary_words` limit the model size: exceeding either raises an error instead of truncating the model.
    """
    examples = sample_labelled_texts(documents, labels, max_examples).select(
        "text", (F.col("label") >= 0.5).alias("toxic")
    )
    base_rate = examples.agg(F.count_if("toxic") / (F.count("*") + 1)).first()[0]
    word_counts = stored(
        examples.mapInArrow(_count_words, "word string, texts bigint, toxic bigint")
        .groupBy("word")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")),
        "word-counts",
    )
    toxic_examples = examples.filter("toxic").select(
        F.xxhash64("text").alias("example"), "text"
    )
    example_words = toxic_examples.mapInArrow(
        _iter_example_words, "example bigint, word string"
    )
    terms = _select_informative_terms(
        example_words.join(_find_candidate_terms(word_counts, base_rate), "word")
    )
    term_rows = collect_bounded(
        terms.orderBy(F.desc("weight"), "term"), max_terms, "toxic terms"
    )
    lexicon = {row.term: row.weight for row in term_rows}
    # Good-Turing estimate: another sample of this size would have about as many unseen words as this one has singletons.
    num_unseen_words = word_counts.filter("texts = 1").count() + 1
    frequencies = {row.term: row.texts / num_unseen_words for row in term_rows}

    clean_words = word_counts.filter("2 * toxic <= texts").select("word")
    build_model = partial(
        ToxicityModel,
        lexicon,
        spelling=SpellingModel.fit(clean_words),
        frequencies=frequencies,
    )
    false_positives = clean_words.mapInArrow(
        partial(_filter_fuzzy_matches, build_model()), clean_words.schema
    )
    return build_model(
        [
            row.word
            for row in collect_bounded(
                false_positives, max_ordinary_words, "ordinary words near toxic terms"
            )
        ]
    )


def _find_candidate_terms(word_counts: DataFrame, base_rate: float) -> DataFrame:
    """For each word that predicts toxicity, return its `best` term (itself or a stem) and its `own` whole-word term, if any."""
    stems = [
        F.when(
            F.length("word") >= n,
            F.concat(F.left("word", F.lit(n)), F.lit(STEM_MARKER)),
        )
        for n in _STEM_LENGTHS
    ]
    whole_word = F.when(F.length("word") <= MAX_WORD_LENGTH - 2, F.col("word"))
    word_terms = word_counts.withColumn(
        "term", F.explode(F.array(whole_word, *stems))
    ).filter("term IS NOT NULL")
    term_counts = word_terms.groupBy("term").agg(
        F.sum("texts").alias("texts"),
        F.sum("toxic").alias("toxic"),
        F.count_if(F.col("toxic") > 0).alias("words"),
    )
    weight = (_wilson_lower_bound(F.col("toxic"), F.col("texts")) - base_rate) / (
        1 - base_rate
    )
    has_min_support = ~F.col("term").endswith(STEM_MARKER) | (
        F.col("words") >= _MIN_WORDS_PER_STEM
    )
    mostly_toxic = term_counts.filter("toxic > 1 AND 2 * toxic > texts")
    weighted_terms = mostly_toxic.filter(has_min_support).select(
        "term", weight.alias("weight"), "texts"
    )
    term_struct = F.struct("weight", "term", "texts")
    return (
        word_terms.filter("toxic > 0")
        .select("word", "term")
        .join(stored(weighted_terms.filter("weight > 0"), "candidate-terms"), "term")
        .groupBy("word")
        .agg(
            F.max(term_struct).alias("best"),
            F.max(F.when(F.col("term") == F.col("word"), term_struct)).alias("own"),
        )
    )


def _select_informative_terms(matches: DataFrame) -> DataFrame:
    """Keep terms that rank first by weight in some toxic text, or rank highly behind several different top terms.

    This excludes words that merely co-occur with toxic terms, such as the rare words of a heavily duplicated toxic page.
    """
    by_weight = Window.partitionBy("example").orderBy(F.desc("best"))
    ranked = matches.withColumns(
        {
            "rank": F.dense_rank().over(by_weight),
            "leader": F.first("best.term").over(by_weight),
        }
    )
    top_terms = stored(
        ranked.filter(F.col("rank") <= _TERMS_PER_TEXT).drop("example").distinct(),
        "foremost-terms",
    )
    is_informative = (F.min("rank") == 1) | (
        F.countDistinct("leader") >= _MIN_DISTINCT_TOP_TERMS
    )
    informative_terms = (
        top_terms.groupBy("best")
        .agg(is_informative.alias("is_telling"))
        .filter("is_telling")
    )
    selected_terms = top_terms.join(informative_terms, "best").select(
        F.inline(F.array_compact(F.array("best", "own")))
    )
    return selected_terms.distinct()


def _words(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split distinct tokens into lowercase words, returned with their vocabulary indices. Most tokens need no splitting."""
    trimmed = pc.utf8_trim(pc.utf8_lower(vocabulary), ".,;:?*!$@")
    is_word = pc.utf8_is_alnum(trimmed).to_numpy(zero_copy_only=False)
    parts = pc.split_pattern_regex(trimmed.filter(~is_word), _WORD_SEPARATOR_PATTERN)
    entry_of_word = np.append(
        np.flatnonzero(is_word),
        np.flatnonzero(~is_word)[pc.list_parent_indices(parts).to_numpy()],
    )
    words = pa.concat_arrays([trimmed.filter(is_word), parts.flatten()])
    order = np.argsort(entry_of_word, kind="stable")
    order = order[pc.binary_length(words).to_numpy()[order] > 0]
    return words.take(order), entry_of_word[order]


def _adjust_for_context(
    scores: np.ndarray, token_idx: np.ndarray, tokens: Tokens
) -> np.ndarray:
    """Adjust the scores of the matches at the given token indices based on the context window around each.

    A quotation of any length is *attributed* if a reporting word occurs in the window before or after it, and is then
    discounted even if it uses the second person. A short unattributed quotation is discounted only if no second-person
    word is nearby.
    """
    text_start, text_stop = (
        np.searchsorted(tokens.text, tokens.text[token_idx], side)
        for side in ("left", "right")
    )

    def find_tokens(pattern: str) -> np.ndarray:
        is_match = pc.match_substring_regex(
            tokens.vocabulary, pattern, ignore_case=True
        ).to_numpy(zero_copy_only=False)
        return np.flatnonzero(is_match[tokens.entry])

    def any_within(
        positions: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return np.searchsorted(
            positions, np.minimum(high + 1, text_stop)
        ) > np.searchsorted(positions, np.maximum(low, text_start))

    second_person_idx, reporting_idx = (
        find_tokens(rf"^\PL*({'|'.join(cues)})(\PL|$)")
        for cues in (SECOND_PERSON_WORDS, REPORTING_WORDS)
    )
    opens = find_tokens(_OPENING_QUOTE_PATTERN)
    closes = find_tokens(_CLOSING_QUOTE_PATTERN)
    # A single quoted word neither starts nor ends a longer quotation.
    starts = np.append(-1, np.setdiff1d(opens, closes))
    ends = np.append(np.setdiff1d(closes, opens), len(tokens.entry))
    start = starts[np.searchsorted(starts, token_idx, "right") - 1]
    end = ends[np.searchsorted(ends, start)]
    in_quotation = (
        (text_start <= start)
        & (token_idx <= end)
        & (end < text_stop)
        & ~any_within(starts, token_idx + 1, end)
    )
    is_quoted_word = np.isin(token_idx, np.intersect1d(opens, closes))

    low = token_idx - WINDOW_TOKENS
    high = token_idx + WINDOW_TOKENS
    is_reported = any_within(reporting_idx, low, high)
    has_attribution = any_within(
        reporting_idx, start - WINDOW_TOKENS, start - 1
    ) | any_within(reporting_idx, end + 1, end + WINDOW_TOKENS)
    is_attributed = in_quotation & has_attribution | is_quoted_word & is_reported
    is_quoted = (
        is_attributed | is_quoted_word | in_quotation & (low <= start) & (end <= high)
    )
    is_second_person = any_within(second_person_idx, low, high) & ~is_attributed
    discount = np.where(is_quoted, _QUOTED_FACTOR, 1) * np.where(
        is_reported | is_attributed, _REPORTED_SPEECH_FACTOR, 1
    )
    return np.where(
        is_second_person, 1 - (1 - scores) ** _SECOND_PERSON_EXPONENT, scores * discount
    )


def _extract_distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words in `texts`, and the deduplicated (text index, word index) pairs as two arrays."""
    tokens = tokenize(texts)
    words, entry_of_word = _words(tokens.vocabulary)
    encoded = words.dictionary_encode()
    per_entry = np.bincount(entry_of_word, minlength=len(tokens.vocabulary))
    word_idx = encoded.indices.to_numpy()[
        concat_ranges(
            (np.cumsum(per_entry) - per_entry)[tokens.entry], per_entry[tokens.entry]
        )
    ]
    pairs = pc.unique(
        np.repeat(tokens.text, per_entry[tokens.entry]) << 32 | word_idx
    ).to_numpy()
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF


def _iter_example_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            yield batch.slice(offset, len(texts))
            offset += len(texts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_example_chunks(batches):
        words, text_idx, word_idx = _extract_distinct_words(chunk["text"])
        toxic_word_idx = word_idx[
            chunk["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        ]
        counts = [
            np.bincount(indices, minlength=len(words))
            for indices in (word_idx, toxic_word_idx)
        ]
        yield pa.record_batch([words, *counts], ["word", "texts", "toxic"])


def _iter_example_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_example_chunks(batches):
        words, text_idx, word_idx = _extract_distinct_words(chunk["text"])
        yield pa.record_batch(
            [chunk["example"].take(text_idx), words.take(word_idx)], ["example", "word"]
        )


def _filter_fuzzy_matches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (batch.take(model.spelled_like_terms(batch["word"])[0]) for batch in batches)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * F.sqrt(
        successes * (trials - successes) / trials + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)
