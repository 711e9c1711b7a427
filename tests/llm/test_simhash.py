"""Test SimHash against a reference implementation, and block tables against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from keelwatch.llm import simhash
from keelwatch.llm.arrays import GOLDEN_GAMMA, mix64, hash_shingles
from keelwatch.llm.block_tables import TableSearch, plan_tables
from keelwatch.llm.simhash import fingerprint, cluster_fingerprints, hamming_similarity
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    brute_force_components,
    random_text,
    with_clashing_columns,
)

FINGERPRINT_SCHEMA = "doc_id long, fingerprint string"


def reference_simhash(text: str) -> str:
    terms, counts = hash_shingles(pa.array([text]), 2)
    votes = [0] * 128
    for high, low, count in zip(
        terms.values, mix64(terms.values + GOLDEN_GAMMA), counts.tolist()
    ):
        for i, bit in enumerate(f"{high:064b}{low:064b}"):
            votes[i] += count.bit_length() * (1 if bit == "1" else -1)
    return f"{sum(1 << 127 - i for i, vote in enumerate(votes) if vote > 0):032x}"


def test_fingerprints_match_reference_simhash(spark):
    corpus = [
        "one",
        "one two three",
        "a b " * 9 + "c d e",
        *(random_text(n, 20 * n) for n in range(8)),
    ]
    result_df = documents(spark, enumerate(corpus)).select("text", fingerprint("text"))
    assert row_multiset(result_df) == row_multiset(
        (text, reference_simhash(text)) for text in corpus
    )


def test_similarity_decreases_as_long_texts_diverge(spark):
    numbers = " ".join(map(str, range(200_000)))
    variants = [
        LONG_TEXT,
        LONG_TEXT + " " + numbers[:100_000],
        LONG_TEXT + " " + numbers,
        numbers,
    ]
    pairs_df = make_df(
        spark,
        "one string, other string",
        [(LONG_TEXT, variant) for variant in variants],
    )
    fingerprints_df = pairs_df.select(
        *(fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    same, near, half, unrelated = (
        fingerprints_df.select(hamming_similarity("one", "other"))
        .toArrow()[0]
        .to_pylist()
    )
    assert 1 == same > near > half > unrelated == pytest.approx(0.5, abs=0.15)


@pytest.mark.parametrize("radius", [0, 3, 20, 127])
@pytest.mark.parametrize("rows", [10, 10**5, 10**7])
def test_bit_flips_within_radius_leave_at_least_one_key_unchanged(radius, rows):
    key_masks = [
        mask
        for route_masks in plan_tables(radius, rows).routes(8).values()
        for mask in route_masks
    ]
    rng = random.Random(rows)
    evenly_spaced_bits = [128 * n // radius for n in range(radius)]
    for flipped_bits in [
        evenly_spaced_bits,
        *(rng.sample(range(128), radius) for _ in range(200)),
    ]:
        flip_mask = sum(1 << bit for bit in flipped_bits)
        assert any(not mask & flip_mask for mask in key_masks)


def test_table_search_avoids_all_pairs_comparison_on_random_and_clustered_data():
    rng, size = np.random.default_rng(1), 30_000
    halves = rng.integers(0, 2**64, (2, size), np.uint64)
    noise = np.packbits(rng.random((2, size // 3, 64)) < 0.05, axis=2).view(np.uint64)[
        :, :, 0
    ]
    halves[:, : size // 3] = halves[:, :1] ^ noise
    tables = TableSearch(*halves, radius=20)
    for blocks in plan_tables(20, size).keys():
        tables.search(sum(blocks))
    assert len(set(tables.roots)) == size - size // 3 + 1
    assert tables.comparisons < size**2 / 2 / 50


@pytest.mark.parametrize("radius, bucket_rows", [(6, 8), (2, 1000), (20, 1000)])
def test_clusters_match_brute_force(spark, monkeypatch, radius, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(128) for _ in range(15)]
    while len(fingerprints) < 300:
        flipped_bits = rng.sample(
            range(128), rng.choice([0, 1, radius, radius, radius + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    component_ids = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= radius
    )

    rows = [(doc_id, f"{bits:032x}") for doc_id, bits in enumerate(fingerprints)]
    edge_cases = [(-1, None), (None, rows[5][1]), (None, "f" * 32), rows[0]]
    result_df = cluster_fingerprints(
        with_clashing_columns(make_df(spark, FINGERPRINT_SCHEMA, rows + edge_cases)),
        radius,
    )
    expected = {
        (fingerprint_hex, component_ids[doc_id]) for doc_id, fingerprint_hex in rows
    } | {("f" * 32, None)}
    assert row_multiset(result_df) == row_multiset(expected)


def test_clusters_near_duplicates_and_separates_unrelated_texts(spark):
    originals = [random_text(seed, 300).split() for seed in range(20)]
    near_duplicates = [
        [w if i % 75 != 30 else "new" for i, w in enumerate(words)]
        for words in originals
    ]
    docs = documents(spark, enumerate(map(" ".join, originals + near_duplicates)))
    fingerprints_df = docs.select("doc_id", fingerprint("text").alias("fingerprint"))
    result_df = fingerprints_df.join(
        cluster_fingerprints(fingerprints_df), "fingerprint"
    )
    assert row_multiset(result_df, "doc_id", "class_id") == row_multiset(
        (n, n % 20) for n in range(40)
    )


def test_handles_edge_case_rows(spark):
    fingerprints = [
        row[0]
        for row in documents(spark, EDGE_CASE_ROWS)
        .select(fingerprint("text"))
        .collect()
    ]
    assert fingerprints[:3] == ["0" * 32] * 3
    assert fingerprints[4] == fingerprints[5] != fingerprints[6] != fingerprints[7]


def test_handles_empty_input(spark):
    fingerprints_df = documents(spark).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )
    assert cluster_fingerprints(fingerprints_df).isEmpty()
