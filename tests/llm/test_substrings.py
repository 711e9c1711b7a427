"""Tests for substring deduplication against a brute-force count of all word windows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from keelwatch.llm import count_min, substrings
from keelwatch.llm.substrings import (
    dedup_substrings,
    drop_repeated_passages,
    find_candidate_windows,
)
from tests.helpers import row_multiset
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, random_text


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Count all windows and return each row's id, word count, removed count and remaining words."""

    def sliding_windows(words: list[str]) -> list[str]:
        return [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]

    counts = Counter(
        window for _, text in rows for window in sliding_windows(split_words(text))
    )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = (
            i for i, window in enumerate(sliding_windows(words)) if counts[window] > 1
        )
        removed_indices = {i for start in starts for i in range(start, start + width)}
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), remaining_words))
    return results


def run_dedup(spark, rows: list[tuple], width: int) -> Counter:
    results = dedup_substrings(documents(spark, rows), width).collect()
    return row_multiset(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in results
    )


def random_rows(count: int) -> list[tuple]:
    rng = random.Random(1)
    words = ["a", "A", "b", "ñ", "a b", "b,", "longer-than-a-lane"]
    separators = [" ", " ", "\n", " \t\r", "\x0b"]
    word_counts = (rng.randrange(40) for _ in range(count))
    doc_tokens = (
        [rng.choice(separators) + rng.choice(words) for _ in range(n)]
        for n in word_counts
    )
    return list(enumerate(map("".join, doc_tokens)))


@pytest.mark.parametrize("width", [1, 5])
def test_dedup_matches_brute_force_across_parts_and_shards(spark, monkeypatch, width):
    monkeypatch.setattr(substrings, "PART_BYTES", 2000)
    monkeypatch.setattr(count_min, "ITEMS_PER_SHARD", 500)
    rows = [*random_rows(200), (200, "unique")]
    assert run_dedup(spark, rows, width) == row_multiset(brute_force_dedup(rows, width))


def test_exact_pass_filters_out_sketch_false_positives(spark, monkeypatch):
    original_rolling = substrings._rolling
    monkeypatch.setattr(
        substrings, "_rolling", lambda *args: original_rolling(*args) % 1024
    )
    rows = random_rows(200)
    candidate_count = (
        find_candidate_windows(documents(spark, rows), 6)
        .selectExpr("sum(size(starts))")
        .first()[0]
    )
    expected = brute_force_dedup(rows, 6)
    assert candidate_count > 2 * sum(removed for _, _, removed, _ in expected) > 0
    assert run_dedup(spark, rows, 6) == row_multiset(expected)


def test_full_shard_never_underestimates_and_rarely_overestimates():
    hashes = np.random.default_rng(1).integers(
        0, 2**64, count_min.ITEMS_PER_SHARD, np.uint64
    )
    parts = [*np.array_split(hashes, 3), hashes[:1000], np.repeat(hashes[:1], 50_000)]
    sketches = [
        count_min.build_sparse_sketch(count_min.hash_to_locations(part, 1))[2]
        for part in parts
    ]
    estimates = count_min.merge_and_estimate_counts(np.concatenate(sketches))
    assert len(sketches[-1]) == 2 and (estimates[-1002:] == 2).all()
    assert (estimates == 2).mean() < 0.025


def test_only_candidate_windows_reach_exact_pass(spark):
    shared_text = random_text(0, 50)
    rows = [
        (n, f"{random_text(n, 300)} {n} {shared_text if n < 3 else ''}")
        for n in range(1, 40)
    ]
    candidates_df = find_candidate_windows(documents(spark, rows)).selectExpr(
        "key.doc_id", "size(starts)"
    )
    assert row_multiset(candidates_df) == row_multiset([(1, 16), (2, 16)])


def test_dedup_merges_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, " x\ty a b\nc d e f  z\n"),
        (2, "a  b c"),
        (3, "d e f q\nr r r r"),
        (4, "A b c"),
    ]
    actual = dedup_substrings(documents(spark, rows), 3).collect()
    assert {row.doc_id: (row.text, list(map(tuple, row.spans))) for row in actual} == {
        1: (" x\ty z\n", [(2, 8)]),
        2: ("", [(0, 3)]),
        3: ("q\n", [(0, 3), (4, 8)]),
        4: ("A b c", []),
    }


def test_dedup_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (7, LONG_TEXT[-900:]), (8, "same " * 5000)]
    assert run_dedup(spark, rows, 3) == row_multiset(brute_force_dedup(rows, 3))


@pytest.mark.parametrize("rows", [[], [(1, "x" * 100)]], ids=["empty", "no window"])
def test_dedup_handles_table_without_windows(spark, rows):
    assert run_dedup(spark, rows, 35) == row_multiset(brute_force_dedup(rows, 35))


def test_drop_repeated_passages_preserves_columns_and_unaffected_rows(spark):
    docs_df = documents(spark, [(1, "a b c d"), (2, "b c d"), (3, None), (4, " ")])
    deduped_df = drop_repeated_passages(
        docs_df.selectExpr("*", "length(text) AS n_chars"), 3
    )
    assert deduped_df.columns == [*docs_df.columns, "n_chars"]
    expected = [(1, "a ", 2), (3, None, None), (4, " ", 1)]
    assert row_multiset(deduped_df, "doc_id", "text", "n_chars") == row_multiset(
        expected
    )
