"""Tests that the manifest matches reference Merkle trees and detects data changes."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from keelwatch.llm import manifest
from keelwatch.llm.manifest import (
    MerkleLayout,
    build_manifest,
    compute_root_from_proof,
    proof_digest,
)
from tests.helpers import row_multiset, make_df, plan_of, written_plans
from tests.llm.corpora import EDGE_CASE_ROWS, with_clashing_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each leaf's proof path (left and right siblings at each level)."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, pos in zip(paths, positions):
            start = pos - pos % fanout
            path.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fanout]))
            )
        nodes = [
            sha256_hex(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [pos // fanout for pos in positions]
    return nodes[0], paths


def reference_manifest(rows: list[tuple], fanout: int = 2) -> list[tuple]:
    """Return the expected ID, leaf hash, subtree root, root and Merkle proof for each row."""
    langs = sorted(
        {row[2] for row in rows}, key=lambda lang: (lang is not None, lang or "")
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    trees = [build_merkle_tree(list(map(leaf_of, group)), fanout) for group in groups]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (row[0], leaf_of(row), subroot, root, (*path, *upper_path))
        for group, (subroot, paths), upper_path in zip(groups, trees, upper_paths)
        for row, path in zip(group, paths)
    ]


def table(spark, rows):
    return with_clashing_columns(make_df(spark, SCHEMA, rows)).selectExpr(
        "*", "1 AS tree", "2 AS position"
    )


def assert_manifest_matches_reference(spark, rows, fanout=2):
    merkle_manifest = build_manifest(table(spark, rows), MerkleLayout(fanout=fanout))
    expected = []
    for *fields, path in reference_manifest(rows, fanout):
        expected.append((*fields, path, fields[-1], sha256_hex(*map("".join, path))))
    actual = (
        merkle_manifest.proofs()
        .select("*", compute_root_from_proof("leaf", "proof"), proof_digest("proof"))
        .collect()
    )
    assert row_multiset(
        (*row[:4], tuple(map(tuple, row[4])), *row[5:]) for row in actual
    ) == row_multiset(expected)
    assert merkle_manifest.root() == expected[0][3]


@pytest.mark.parametrize("fanout", [2, 3])
def test_multi_tier_trees_match_reference(spark, monkeypatch, fanout):
    monkeypatch.setattr(manifest, "TIER_NODES", 9)
    lang_codes = ["en", None, "", "de", "é", "Z", "😀", chr(0xFFEE), "a", "b"]
    row_counts = [83, 9, 1, 8, 2, 3, 10, 1, 1, 4]
    langs = [lang for lang, count in zip(lang_codes, row_counts) for _ in range(count)]
    rows = [
        (n * 7919 % 1000 - 500 << 40, "web", lang, n, "ü" * n)
        for n, lang in enumerate(langs)
    ]
    assert_manifest_matches_reference(spark, rows, fanout)


def test_handles_edge_case_rows(spark):
    assert_manifest_matches_reference(
        spark, [(doc_id, None, "en", None, text) for doc_id, text in EDGE_CASE_ROWS]
    )


def test_single_leaf_is_root(spark):
    assert_manifest_matches_reference(spark, [(1, "web", "en", 1, "x")])


def test_empty_input_has_no_root(spark):
    merkle_manifest = build_manifest(table(spark, []))
    assert (
        merkle_manifest.root() is None
        and merkle_manifest.verify(table(spark, [])).isEmpty()
    )


def test_detects_updates_deletes_and_inserts_without_python_udfs_or_single_partition(
    spark,
):
    rows = [(n, "web", "en", 1, "x") for n in range(6)] + [(0, "web", "en", 1, "twin")]
    new_snapshot = [
        *rows[:2],
        (2, "web", "de", 1, "x"),
        (3, "web", "en", 1, None),
        *rows[5:],
    ]
    new_snapshot = table(spark, [*new_snapshot, (9, "web", "en", 1, "new")])
    with written_plans() as plans:
        merkle_manifest = build_manifest(table(spark, rows))
        verification_df = merkle_manifest.verify(new_snapshot)
    result_df = verification_df.select("key", "verified", col("folded_root").isNull())
    unchanged_rows = [(key, True, False) for key in (0, 0, 1, 5)]
    assert row_multiset(result_df) == row_multiset(
        [*unchanged_rows, (2, False, False), (3, False, False), (4, False, True)]
    )
    assert row_multiset(merkle_manifest.unlisted(new_snapshot)) == row_multiset([9])
    plans = "".join([*plans, plan_of(verification_df)])
    assert not any(
        marker in plans for marker in ("Python", "InArrow", "SinglePartition")
    )
