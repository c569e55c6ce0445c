import pytest
import xxhash
from pyspark.sql import functions as F

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.llm.fingerprints import (
    HASH_LANES,
    SIGN_LANES,
    fingerprint_to_hex,
    combine_fingerprints,
    fingerprint,
    estimate_similarity,
    subtract_fingerprint,
)


@pytest.fixture
def fingerprinted(spark):
    """Return a factory that fingerprints rows of up to three texts into DataFrame columns a, b and c."""

    def create_fingerprints_df(rows: list[tuple]):
        columns = "abc"[: len(rows[0])]
        texts_df = create_local_dataframe(
            spark, rows, ", ".join(f"{name} string" for name in columns)
        )
        return texts_df.select(
            *[fingerprint(F.col(name)).alias(name) for name in columns]
        )

    return create_fingerprints_df


def test_fingerprint_is_modular_sum_of_paragraph_fingerprints(fingerprinted, prose):
    paragraphs = [prose(8) for _ in range(30)] * 2
    doc_fingerprint, *paragraph_fingerprints = [
        row.a
        for row in fingerprinted([("\n".join(paragraphs),), *zip(paragraphs)]).collect()
    ]

    moduli = [2**32] * HASH_LANES + [2**16] * SIGN_LANES
    assert doc_fingerprint == [
        sum(lane) % modulus
        for lane, modulus in zip(zip(*paragraph_fingerprints), moduli, strict=True)
    ]
    assert {
        lane for lanes in paragraph_fingerprints for lane in lanes[HASH_LANES:]
    } == {1, 2**16 - 1}


def test_lanes_match_xxhash_reference(fingerprinted, prose):
    def compute_lanes(text: str | None) -> list[int]:
        def hash_paragraphs(lane: int) -> list[int]:
            seed = xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42)
            return [
                xxhash.xxh64_intdigest(paragraph.encode(), seed)
                for paragraph in (text or "").split("\n")
                if paragraph
            ]

        hash_sums = [
            sum(value >> 32 for value in hash_paragraphs(lane)) % 2**32
            for lane in range(HASH_LANES)
        ]
        sign_inputs = [
            (hash_paragraphs(HASH_LANES + lane // 64), lane % 64)
            for lane in range(SIGN_LANES)
        ]
        return hash_sums + [
            sum(2 * (value >> bit & 1) - 1 for value in hashes) % 2**16
            for hashes, bit in sign_inputs
        ]

    texts = [None, "", "😀\n\n😀\r\n ", "\n".join(prose(20) for _ in range(50))]
    assert [row.a for row in fingerprinted(list(zip(texts))).collect()] == list(
        map(compute_lanes, texts)
    )


def test_equality_ignores_paragraph_order_but_not_duplicates(fingerprinted):
    equal_pairs = [("x\ny\nz", "z\n\nx\ny\n"), (None, ""), ("\n", "")]
    unequal_pairs = [
        ("x\ny", "x\ny\ny"),
        ("x\nx", ""),
        ("x y", "x\ny"),
        ("x", "X"),
        ("x\n" * 2**16, ""),
    ]
    rows = (
        fingerprinted(equal_pairs + unequal_pairs)
        .select(fingerprint_to_hex(F.col("a")), fingerprint_to_hex(F.col("b")))
        .collect()
    )

    assert [left == right for left, right in rows] == [True] * len(equal_pairs) + [
        False
    ] * len(unequal_pairs)
    assert rows[1][0] == "0" * 640 and {
        len(bytes.fromhex(hex_digest)) for row in rows for hex_digest in row
    } == {320}


def test_supports_incremental_paragraph_insert_and_delete(fingerprinted, prose):
    base_text = "\n".join(prose(30) for _ in range(3000))
    added_text = f"{prose(5)}\n{prose(5)}"
    df = fingerprinted(
        [
            (base_text, added_text, f"{added_text}\n{base_text}"),
            (None, added_text, added_text),
        ]
    )
    a, b, c = map(F.col, "abc")

    assert (
        df.filter(
            (combine_fingerprints(a, b) == c) & (subtract_fingerprint(c, b) == a)
        ).count()
        == 2
    )


def test_similarity_estimates_fraction_of_shared_paragraphs(fingerprinted, prose):
    paragraphs = [prose(10) for _ in range(80)]
    shifts = (0, 2, 10, 20, 40)
    rows = [
        ("\n".join(paragraphs[:40]), "\n".join(paragraphs[shift : shift + 40]))
        for shift in shifts
    ] + [("", None), ("", "x")]
    similarities = [
        row[0]
        for row in fingerprinted(rows)
        .select(estimate_similarity(F.col("a"), F.col("b")))
        .collect()
    ]

    assert similarities[:5] == pytest.approx(
        [1 - shift / 40 for shift in shifts], abs=0.2
    )
    assert similarities[:5] == sorted(similarities[:5], reverse=True) and (
        similarities[0],
        *similarities[5:],
    ) == (1, 1, 0)


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, corpus_folder):
    documents_df = spark.read.parquet(f"{corpus_folder}/documents.parquet")
    plan = (
        documents_df.select(fingerprint(F.col("text")))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )

    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert documents_df.limit(0).select(fingerprint(F.col("text"))).collect() == []
