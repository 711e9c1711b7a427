"""Test near-duplicate detection against brute force, and the MinHash accuracy guarantees."""

import random

import numpy as np
import pyarrow as pa
import pytest

from keelwatch.llm.arrays import RaggedArray, sizes_to_offsets, hash_shingles
from keelwatch.llm.minhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_signatures,
)
from tests.helpers import row_multiset
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    brute_force_components,
    random_text,
    record_tile_assignments,
)


def shingle_set(text: str, size: int = 5) -> set:
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def is_linked(one: set, other: set) -> bool:
    return 100 * len(one & other) >= 80 * len(one | other)


def test_shingle_hashes_map_one_to_one_to_shingles():
    fragments = [
        "a",
        "A",
        "É",
        "é",
        "\0",
        " ",
        "\n",
        "\x0b",
        "\xa0",
        "eightchr",
        "\x1f",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    hashes, _ = hash_shingles(pa.array(["sliced off", *texts])[1:], 3)
    shingle_sets = [shingle_set(text, 3) for text in texts]
    assert hashes.sizes().tolist() == list(map(len, shingle_sets))
    assert len(set(hashes.values)) == len(set().union(*shingle_sets))


@pytest.mark.parametrize("union", [5, 50, 3000])
def test_signatures_are_dense_and_estimate_jaccard_similarity(union):
    elements = np.random.default_rng(union).integers(
        2**64, size=(200, union), dtype=np.uint64
    )
    full_signatures, subset_signatures = (
        compute_signatures(
            RaggedArray(elements[:, :size].ravel(), sizes_to_offsets([size] * 200)), 128
        )
        for size in (union, union * 4 // 5)
    )
    assert subset_signatures.max() < np.iinfo(np.uint64).max
    estimates = (full_signatures == subset_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.15 * (0.8 * 0.2 / 128) ** 0.5


def test_components_match_brute_force(spark):
    rng, corpus = random.Random(3), [
        random_text(seed, 1 + seed * 9) for seed in range(20)
    ]
    while len(corpus) < 300:
        words = rng.choice(corpus).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(["new", "NEW", "Ñew"])
        corpus.append(rng.choice([" ", "\n", " \t"]).join(words))
    at_threshold = ["a b c d e f g h", "A b c d e f g h i"]
    corpus += [*at_threshold, "j k l m n o p", "j k l m n o p q"]

    shingle_sets = list(map(shingle_set, corpus))
    component_ids = brute_force_components(shingle_sets, is_linked)
    assert component_ids[-4:] == [300, 300, 302, 303]
    expected = [
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n in range(len(corpus))
    ]
    assert row_multiset(
        find_near_duplicates(documents(spark, enumerate(corpus)))
    ) == row_multiset(expected)


def test_shared_template_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    template = random_text(1, 70)
    corpus = [
        f"{template} {random_text(seed, 30 if seed < 200 else seed % 9)}"
        for seed in range(2, 230)
    ]
    corpus += [f"{text} again" for text in corpus[:5]]
    component_ids = brute_force_components(list(map(shingle_set, corpus)), is_linked)
    assignment_counts = record_tile_assignments(monkeypatch)
    result_df = find_near_duplicates(documents(spark, enumerate(corpus)))
    assert row_multiset(result_df, "doc_id", "component_id") == row_multiset(
        enumerate(component_ids)
    )
    assert assignment_counts[0] < 10 * len(corpus)


def test_handles_edge_case_rows(spark):
    duplicates = [(7, LONG_TEXT + " and more"), (8, "a text without an id"), (9, "")]
    result_df = find_near_duplicates(documents(spark, EDGE_CASE_ROWS + duplicates))
    representatives = [
        (doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 5, 5, 6, 6, 8, 9, None)
    ]
    expected = [*representatives, (7, 4, False), (None, 8, False)]
    assert row_multiset(result_df, "doc_id", "component_id", "kept") == row_multiset(
        expected
    )


def test_keeps_exactly_one_row_per_component(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (7, "ONE text"), (8, "tied"), (8, "TIED")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert row_multiset(deduplicated_df, "doc_id") == row_multiset(
        [1, 2, 3, 4, 5, 6, 6, 8, None, None]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark)).isEmpty()
