"""Homomorphic fingerprints of a text's multiset of paragraphs, implemented with built-in Column functions only.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors, with each lane taken modulo
a power of two. Fingerprints are therefore independent of paragraph order, and can be updated incrementally by adding
and subtracting the edited paragraphs, without reading the rest of the text.

The leading lanes hold non-cryptographic 32-bit hashes that distinguish different multisets. The remaining 16-bit
lanes form a sign sketch: each paragraph contributes +1 or -1, so the dot product of two sketches estimates how many
paragraphs the texts share.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthmill.llm.frames import bind_once

HASH_LANES = 16
SIGN_LANES = 128


def split_paragraphs(text: Column) -> Column:
    """Split a text into its non-empty lines. A null text returns an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")


def fingerprint(text: Column) -> Column:
    """Compute a text's fingerprint as an array of lanes. Duplicate paragraphs all count; no paragraphs gives all zeros."""

    def compute_lanes(paragraphs: Column) -> Column:
        def sum_by(values: Column, func: Callable[[Column], Column]) -> Column:
            return F.aggregate(
                values, F.lit(0).cast("bigint"), lambda acc, x: acc + func(x)
            )

        def compute_hash_lane(lane_index: Column) -> Column:
            return sum_by(
                paragraphs,
                lambda paragraph: F.shiftrightunsigned(
                    F.xxhash64(lane_index, paragraph), 32
                ),
            )

        def compute_sign_lanes(seed: int) -> Column:
            return bind_once(
                F.transform(
                    paragraphs, lambda paragraph: F.xxhash64(F.lit(seed), paragraph)
                ),
                lambda hashes: _build_array(
                    64,
                    lambda bit: 2 * sum_by(hashes, lambda h: F.getbit(h, bit))
                    - F.size(paragraphs),
                ),
            )

        sign_lanes = [
            compute_sign_lanes(HASH_LANES + index) for index in range(SIGN_LANES // 64)
        ]
        return F.concat(_build_array(HASH_LANES, compute_hash_lane), *sign_lanes)

    return _reduce_modulo(bind_once(split_paragraphs(text), compute_lanes))


def combine_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of both texts' paragraphs combined. To apply an insertion, pass the new text's fingerprint."""
    return _reduce_modulo(F.zip_with(left, right, lambda a, b: a + b))


def subtract_fingerprint(base: Column, removed: Column) -> Column:
    """Return the fingerprint of `base` after deleting the paragraphs in `removed`."""
    return _reduce_modulo(F.zip_with(base, removed, lambda a, b: a - b))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Dice similarity of two texts' paragraphs from their fingerprints, from 0 to 1.

    Returns 1 for equal fingerprints, including those of empty texts; otherwise the standard error is below 0.09.
    The estimate is invalid if a text repeats one paragraph more than 16,000 times, because the lanes overflow.
    """

    def squared_norm(sign: int) -> Column:
        left_signs, right_signs = (
            F.slice(lanes, HASH_LANES + 1, SIGN_LANES) for lanes in (left, right)
        )
        signed_lanes = F.zip_with(
            left_signs,
            right_signs,
            lambda a, b: (a + sign * b + 0x8000).bitwiseAND(0xFFFF) - 0x8000,
        )
        return F.aggregate(
            signed_lanes, F.lit(0).cast("bigint"), lambda acc, x: acc + x * x
        )

    # (|a + b|^2 - |a - b|^2) / (|a + b|^2 + |a - b|^2) equals 2ab / (|a|^2 + |b|^2).
    dice = bind_once(
        F.array(squared_norm(1), squared_norm(-1)),
        lambda norms: F.try_divide(norms[0] - norms[1], norms[0] + norms[1]),
    )
    return F.when(left == right, 1.0).otherwise(F.greatest(dice, F.lit(0.0)))


def fingerprint_to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as lowercase hex, with eight digits per hash lane and four per sign lane."""

    def lane_to_hex(value: Column, lane_index: Column) -> Column:
        return F.lpad(
            F.hex(value), F.when(lane_index < HASH_LANES, 8).otherwise(4), F.lit("0")
        )

    return F.lower(F.array_join(F.transform(lanes, lane_to_hex), ""))


def _build_array(size: int, element_fn: Callable[[Column], Column]) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)), lambda index: element_fn(index)
    )


def _reduce_modulo(lanes: Column) -> Column:
    def mask_lane(value: Column, lane_index: Column) -> Column:
        return value.bitwiseAND(
            F.when(lane_index < HASH_LANES, 0xFFFFFFFF).otherwise(0xFFFF)
        )

    return F.transform(lanes, mask_lane)
