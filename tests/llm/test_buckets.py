"""Tests that pivot and tile verification of buckets finds the same components as brute force."""

import random

import numpy as np
import pytest

from keelwatch.llm import buckets
from keelwatch.llm.classes import find_connected_components
from keelwatch.sources.scratch import workspace
from tests.helpers import make_df
from tests.llm.corpora import brute_force_components


@pytest.fixture
def keep(spark):
    with workspace(spark, "test") as materialize:
        yield materialize


def groups(node_labels) -> set[frozenset]:
    nodes_by_label = {}
    for node, label in node_labels:
        nodes_by_label.setdefault(label, set()).add(node)
    return {frozenset(nodes) for nodes in nodes_by_label.values() if len(nodes) > 1}


def neighbour_components(
    spark, materialize, members: list[tuple[int, int]]
) -> set[frozenset]:
    """Cluster ``(bucket, number)`` members that share a bucket and differ by at most one."""

    class NeighbourMatcher:
        def __init__(self, payloads):
            self.numbers = np.array(payloads.to_pylist(), int)

        def could_match(self, left, right):
            return abs(self.numbers[left] - self.numbers[right]) <= 3

        def matches(self, left, right):
            return abs(self.numbers[left] - self.numbers[right]) <= 1

    rows = [
        (bucket, node, str(number)) for node, (bucket, number) in enumerate(members)
    ]
    members_df = make_df(spark, "bucket long, node long, payload string", rows)
    pivot_pairs_df = buckets.pair_with_pivots(members_df.drop("payload"), materialize)
    components_df = buckets.find_verified_components(
        pivot_pairs_df, members_df.drop("bucket"), NeighbourMatcher, materialize
    )
    return groups(components_df.collect())


def test_multi_chunk_bucket_matches_brute_force(spark, keep, monkeypatch):
    monkeypatch.setattr(buckets, "CHUNK_MEMBERS", 8)
    randrange = random.Random(1).randrange
    members = [(0, 50)] * 30 + [(randrange(2), randrange(120)) for _ in range(160)]
    members += [(7, 1), (7, 9), (7, 10)]
    expected = brute_force_components(
        members, lambda a, b: a[0] == b[0] and abs(a[1] - b[1]) <= 1
    )
    assert neighbour_components(spark, keep, members) == groups(enumerate(expected))


def test_skips_pairwise_comparisons_within_large_component(spark, keep, monkeypatch):
    monkeypatch.setattr(buckets, "CHUNK_MEMBERS", 8)
    row_counts = []

    def materialize_and_count(df):
        row_counts.append((materialized_df := keep(df)).count())
        return materialized_df

    members = [(0, 5)] * 800 + [(0, 90), (0, 91)]
    components = neighbour_components(spark, materialize_and_count, members)
    assert components == {frozenset(range(800)), frozenset([800, 801])}
    assert max(row_counts) < 2 * len(members)


def test_merges_components_across_partitions(spark, keep):
    randrange = random.Random(2).randrange
    edges = {(randrange(150), randrange(150)) for _ in range(90)} | {
        (n, n + 1) for n in range(150, 199)
    }
    edges = {(a, b) for a, b in edges if a != b}
    components_df = find_connected_components(
        keep(make_df(spark, "src long, dst long", edges)), keep, links_per_task=25
    )
    expected = brute_force_components(range(200), lambda a, b: {(a, b), (b, a)} & edges)
    assert groups(components_df.collect()) == groups(enumerate(expected))
