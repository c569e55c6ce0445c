import os
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.errors import InputError
from hearthmill.llm import queries
from hearthmill.llm.piece_model import PieceType, read_piece_model
from hearthmill.llm.tokenization import (
    PieceTransducer,
    decode_token_ids,
    with_token_ids,
)
from tests.llm.brute_force import with_conflicting_columns


@pytest.fixture(scope="module")
def transducer() -> PieceTransducer:
    return queries.load_default_transducer()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def encode(transducer: PieceTransducer, texts: list[str]) -> pa.ListArray:
    return transducer.encode(pa.array(texts, pa.string()), transducer.pair_test())


def make_unigram_model_file(
    scores: dict[str, float], byte_fallback: bool = True
) -> bytes:
    """Return a small synthetic unigram model serialized as protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: PieceType) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, PieceType.UNKNOWN),
        *[
            encode_piece(text, score, PieceType.NORMAL)
            for text, score in scores.items()
        ],
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, PieceType.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    return (
        b"".join(pieces)
        + encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
        + encode_field(3, encode_field(1, b"identity"))
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text(" \naeé.-=ths"),
        max_size=8,
    )
)
def test_encoding_matches_sentencepiece_and_round_trips(transducer, library, texts):
    ids = encode(transducer, texts)

    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert transducer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_concatenated_and_repeated_pieces_match_sentencepiece(transducer, library):
    rng = random.Random(8)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.vocab_size())
    ]
    concatenated = [
        "".join(rng.choices(pool, k=6))
        for pool in (pieces, pieces[:600])
        for _ in range(8000)
    ]
    texts = (
        pieces
        + concatenated
        + [
            pattern * count + "x"
            for pattern in (" ", "-", "a", "ab", ".", "\\")
            for count in range(70)
        ]
    )

    assert encode(transducer, texts).to_pylist() == library.encode(texts, num_threads=1)


def test_unigram_model_selects_most_likely_segmentation(tmp_path):
    rng = random.Random(9)
    pieces = ["▁", "a", "b", "ab", "ba", "▁a", "▁ab", "aab", "bab", "abab", "cd"]
    (tmp_path / "tiny.model").write_bytes(
        make_unigram_model_file({piece: -rng.uniform(1, 9) for piece in pieces})
    )
    transducer = PieceTransducer(read_piece_model(str(tmp_path / "tiny.model")))
    library = SentencePieceProcessor(model_file=str(tmp_path / "tiny.model"))
    texts = [
        "".join(rng.choices("aaabbb  cdé", k=length % 25)) for length in range(500)
    ]

    # Compare sorted IDs: reordering the same pieces gives the same score, so either order is a shortest path.
    assert list(map(sorted, encode(transducer, texts).to_pylist())) == [
        sorted(library.encode(text)) for text in texts
    ]


def test_rejects_unsupported_or_missing_models(tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        make_unigram_model_file({"a▁b": -1}, byte_fallback=False)
    )
    with pytest.raises(InputError, match="no byte fallback and pieces that span words"):
        read_piece_model(str(tmp_path / "lossy.model"))
    with pytest.raises(InputError, match="not found"):
        queries.load_default_transducer(str(tmp_path))


def test_edge_case_rows_round_trip_exactly(documents_of, prose, transducer, library):
    texts = [
        None,
        "",
        " ",
        "<s>x</s>",
        "twice",
        "twice",
        prose(100_000),
        "ab" * 10_000,
        "日本語。" * 100_000,
    ]
    texts.append("the mark ▁ itself")
    documents = with_conflicting_columns(
        documents_of([(None, text) for text in texts]), "row", "result", "token_ids"
    )
    rows = (
        with_token_ids(documents, transducer)
        .withColumn("back", decode_token_ids(F.col("token_ids"), transducer))
        .collect()
    )

    assert [row.back for row in rows] == [text or "" for text in texts] and all(
        row.round_trip for row in rows
    )
    assert [row.token_ids for row in rows[:-1]] == [
        library.encode(text or "") for text in texts[:-1]
    ]
    assert (
        library.decode(rows[-1].token_ids) == texts[-1] and rows[0].result == "result"
    )
    assert with_token_ids(documents_of([]), transducer).collect() == []


def test_decodes_null_special_and_invalid_token_ids(spark, transducer, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [library.bos_id(), word_id, library.eos_id()],
        [word_id, lead_byte_id],
        [word_id, -1],
        [word_id, None],
    ]
    rows = (
        create_local_dataframe(spark, zip(id_lists), "ids array<int>")
        .select(decode_token_ids(F.col("ids"), transducer))
        .collect()
    )

    assert [text for (text,) in rows] == ["", "", "word", "word�", "word ⁇ ", "word ⁇ "]


def test_query_matches_sentencepiece(spark, corpus_folder, library):
    texts = (
        pq.read_table(f"{corpus_folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .fill_null("")
        .to_pylist()
    )
    result = (
        queries.token_ids(spark, corpus_folder).toArrow().sort_by("doc_id").to_pydict()
    )

    assert result["token_ids"] == library.encode(texts, num_threads=1) and all(
        result["round_trip"]
    )
