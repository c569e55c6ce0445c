import random

import pytest

from hearthmill.distributed.lookups import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="session")
def corpus_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def documents_of(spark):
    """Return a factory that builds a documents DataFrame from texts (doc_id = index) or (doc_id, text[, source])."""

    def create_documents_df(entries):
        rows = [
            entry if isinstance(entry, tuple) else (index, entry)
            for index, entry in enumerate(entries)
        ]
        full_rows = [
            (doc_id, text, "en", (*rest, "web")[0], len(text or ""))
            for doc_id, text, *rest in rows
        ]
        return create_local_dataframe(spark, full_rows, DOCUMENT_SCHEMA)

    return create_documents_df


@pytest.fixture
def prose():
    """Return a function that generates synthetic text of a given word count, with the same seed for every test."""
    rng = random.Random(7)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"
    ]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(3000)]
    return lambda num_words: " ".join(rng.choices(words, k=num_words))
