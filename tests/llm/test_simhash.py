"""Tests for SimHash fingerprints and table lookups against brute-force reference implementations."""

import random
import re
from itertools import combinations

import pytest
import regex
import xxhash

from rostermill.llm import jobs, simhash
from rostermill.llm.simhash import (
    count_near_duplicates,
    compute_fingerprints,
    near_fingerprints,
    build_table_masks,
)
from tests.llm.corpus import make_df, make_documents_df, generate_text, read_table_rows
from tests.support import assert_same_rows, assert_scalable

# The seed used by Spark's xxhash64.
SEED = 42


def to_signed_int64(bits):
    return bits - 2**64 * (bits >> 63)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def compute_reference_simhash(text):
    terms = set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term.encode(), SEED), min(len(term), 16))
        for term in terms
    ]
    bit_sums = (
        sum(weight if h >> bit & 1 else -weight for h, weight in weighted_hashes)
        for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "?!",
        "ab cd",
        "Ab, AB; cd",
        "x" * 99 + " é 试验",
        generate_text(rng, 50_000),
    ]
    rows = [*enumerate(texts), (None, "no id")]
    docs_df = make_df(spark, rows + rows[3:5], "term long, text string").selectExpr(
        "*", "1 AS weight"
    )
    assert_same_rows(
        compute_fingerprints(docs_df, ["term"]),
        [(key, compute_reference_simhash(text)) for key, text in rows],
    )


@pytest.mark.parametrize("radius, key_blocks", [(3, 3), (5, 1)])
def test_finds_each_pair_within_hamming_radius_once(
    spark, many_partitions, monkeypatch, radius, key_blocks
):
    monkeypatch.setattr(simhash, "TILE_SIDE", 16)
    rng = random.Random(2)
    centers = [rng.getrandbits(64) for _ in range(3)]
    flips = (rng.sample(range(64), rng.randint(0, 4)) for _ in range(200))
    values = [
        to_signed_int64(rng.choice(centers) ^ sum(1 << bit for bit in bits))
        for bits in flips
    ]
    fingerprints_df = make_df(
        spark, [(v, "old") for v in [*values, None]], "fingerprint long, n_near string"
    )

    neighbors_df = near_fingerprints(fingerprints_df, radius, key_blocks)
    pairs = [
        (a, b)
        for a in set(values)
        for b in set(values)
        if 0 < hamming_distance(a, b) <= radius
    ]
    assert_same_rows(
        neighbors_df.selectExpr("fingerprint", "explode(near.fingerprint)"), pairs
    )
    counts = [
        (a, sum(hamming_distance(a, b) <= radius for b in values) - 1) for a in values
    ]
    assert_same_rows(
        count_near_duplicates(fingerprints_df, radius, key_blocks), [*counts, (None, 0)]
    )


def test_any_three_bit_flips_leave_at_least_one_table_key_unchanged():
    masks = build_table_masks(radius=3, key_blocks=3)
    flips = map(sum, combinations([1 << bit for bit in range(64)], 3))
    assert len(masks) == 20 and all(
        any(flip & mask == 0 for mask in masks) for flip in flips
    )
    with pytest.raises(ValueError):
        build_table_masks(radius=64, key_blocks=1)


def test_fingerprint_job_matches_reference_without_python_udfs(
    spark, small_data, plans
):
    rows_by_id = {
        row.doc_id: row
        for row in jobs.document_fingerprints(spark, small_data).collect()
    }
    assert_scalable(plans)
    for doc in read_table_rows(small_data, "documents"):
        fingerprint = rows_by_id[doc["doc_id"]].fingerprint
        assert re.fullmatch("[0-9a-f]{16}", fingerprint)
        assert to_signed_int64(int(fingerprint, 16)) == compute_reference_simhash(
            doc["text"]
        )


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        count_near_duplicates(
            compute_fingerprints(make_documents_df(spark, []))
        ).collect()
        == []
    )
