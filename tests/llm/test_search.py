"""Test top-k search against brute-force pairwise scoring."""

import math
from operator import mul

import numpy as np
import pytest

from keelwatch.llm.search import ImpactIndex, quantise, top_k
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


@pytest.mark.parametrize("spread", [1, 40, 10**7])
def test_index_returns_exact_top_k_and_breaks_ties_by_row_order(spread):
    rng = np.random.default_rng(spread)
    vectors = np.floor(rng.normal(0, spread, (1500, 12))).astype(np.int64)
    vectors[::3] = vectors[0]
    index = ImpactIndex(vectors)
    for query in [*vectors[:80], np.zeros(12, np.int64)]:
        rows, scores, _ = index.search(query, 7)
        expected = np.argsort(-vectors @ query, kind="stable")[:7]
        assert np.array_equal(rows, expected)
        assert np.array_equal(scores, vectors[expected] @ query)


def test_search_terminates_before_low_impact_postings():
    vectors = np.random.default_rng(0).laplace(0, 6, (5000, 32)).astype(np.int64)
    index = ImpactIndex(vectors)
    postings_read = [index.search(query, 5)[2] for query in vectors[:20]]
    assert np.mean(postings_read) < 0.7 * np.count_nonzero(vectors)


def test_sharded_blocked_search_matches_brute_force(spark):
    vectors = np.random.default_rng(1).integers(-4, 5, (200, 6))
    vectors_df = with_clashing_columns(
        make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    )
    result_df = top_k(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 4, shard_rows=45, block_rows=10
    )
    expected = []
    for query_id in range(0, 200, 7):
        scores = vectors @ vectors[query_id]
        ranked_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id]
        expected += [
            (query_id, rank, n, scores[n])
            for rank, n in enumerate(ranked_ids[:4], start=1)
        ]
    assert row_multiset(result_df) == row_multiset(expected)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, [-1.0]),
        (2, [-1.0]),
        (3, []),
        (4, [0.0, 1.0, 5.0]),
    ]
    invalid_embeddings = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf]]
    rows = [
        *valid_rows,
        (4, [-1.0]),
        (None, [1.0]),
        *enumerate(invalid_embeddings, start=5),
    ]
    vectors_df = quantise(
        with_clashing_columns(
            make_df(spark, "vec_id long, embedding array<float>", rows)
        ),
        256,
    )
    result_df = top_k(vectors_df, vectors_df, 5)
    assert set(row_multiset(result_df, "query_id")) == {1, 2, 3, 4}
    expected = [(1, 1, 3, 0), (1, 2, 4, -256), (1, 3, 2, -65536)]
    assert row_multiset(result_df.filter("query_id = 1")) == row_multiset(expected)


def test_large_values_are_scored_and_raise_only_if_returned_score_overflows(spark):
    large_embeddings = [
        [5e6, 0],
        [-3e38, 0],
        [2.0**70, -(2.0**70)],
        [-1, -3e38],
        [4e6, -5e6],
    ]
    rows = list(
        enumerate([[1, 1], [0.5, 0.5], [0, 2], [-7e6, -7e6], *large_embeddings])
    )
    embeddings_df = make_df(spark, "vec_id long, embedding array<double>", rows)
    quantised = [[math.floor(256 * x) for x in vector] for _, vector in rows]
    expected = []
    for query_id in (0, 2):
        scores = [sum(map(mul, quantised[query_id], vector)) for vector in quantised]
        ranked_ids = sorted(
            set(range(len(rows))) - {query_id}, key=lambda n: (-scores[n], n)
        )
        expected += [
            (query_id, rank, n, scores[n])
            for rank, n in enumerate(ranked_ids[:6], start=1)
        ]

    vectors_df = quantise(embeddings_df, 256)
    assert row_multiset(
        top_k(vectors_df.filter("vec_id IN (0, 2)"), vectors_df, 6, shard_rows=3)
    ) == row_multiset(expected)
    assert (
        row_multiset(
            top_k(vectors_df.filter("vec_id = 6"), vectors_df.filter("vec_id < 3"), 2),
            "score",
        )[0]
        == 2
    )
    with pytest.raises(Exception, match="query 0 does not fit a long"):
        top_k(vectors_df.filter("vec_id = 0"), vectors_df, 7).collect()


def test_handles_empty_input(spark):
    vectors_df = make_df(spark, VECTOR_SCHEMA, [(1, [1])])
    empty_df = make_df(spark, VECTOR_SCHEMA)
    assert top_k(vectors_df, empty_df, 5).isEmpty()
    assert top_k(empty_df, vectors_df, 5).isEmpty()
