"""Tests the source divergence audit against a term-by-term reference implementation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keelwatch.llm import divergence, level_products
from keelwatch.llm.divergence import AuditConfig, audit_sources
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import LONG_TEXT, with_clashing_columns


def reference_audit(rows: list[tuple], config: AuditConfig) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
        counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    results = []
    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= config.min_documents
        ]

        def compute_smoothed_distribution(term_counts: Counter) -> dict[bytes, int]:
            total = sum(term_counts[term] + config.smoothing for term in vocabulary)
            return {
                term: 1 + 10**9 * (term_counts[term] + config.smoothing) // total
                for term in vocabulary
            }

        overall_dist = compute_smoothed_distribution(sum(sources.values(), Counter()))
        distributions = {
            source: compute_smoothed_distribution(term_counts)
            for source, term_counts in sources.items()
        }
        for source, source_dist in distributions.items():
            pairs = [
                (
                    -sum(
                        abs(source_dist[term] - other_dist[term]) for term in vocabulary
                    ),
                    other_source.encode(),
                )
                for other_source, other_dist in distributions.items()
                if other_source != source
            ]
            deltas = [
                (overall_dist[term] - source_dist[term], term)
                for term in vocabulary
                if sources[source][term]
            ]
            deltas = sorted(delta for delta in deltas if delta[0] < 0)[
                : config.top_terms
            ]
            for part, items in (("pair", sorted(pairs)), ("term", deltas)):
                for rank, (value, item) in enumerate(items, start=1):
                    results.append((lang, source, part, item.decode(), -value, rank))
    return results


def run_audit(spark, rows: list[tuple], config: AuditConfig) -> Counter:
    docs = make_df(spark, "lang string, source string, text string", rows)
    return row_multiset(
        audit_sources(
            with_clashing_columns(docs).selectExpr("*", "1 AS term", "2 AS value"),
            config,
        )
    )


def test_audit_with_small_tiles_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TILE_TERMS", 8)
    monkeypatch.setattr(divergence, "TILE_SOURCES", 3)
    rng = random.Random(1)
    words = [
        prefix + suffix
        for prefix in ("a", "B", "É", "é", "x1", "😀")
        for suffix in "bcdefg_'"
    ]
    weights = [1 / rank**1.5 for rank in range(1, len(words) + 1)]
    texts = (" ".join(rng.choices(words, weights, k=n % 40)) for n in range(300))
    rows = [
        (rng.choice(["en", "de"]), f"s{n % 11}", text) for n, text in enumerate(texts)
    ]
    config = AuditConfig(min_documents=4, top_terms=6)
    assert run_audit(spark, rows, config) == row_multiset(reference_audit(rows, config))


def test_handles_edge_case_rows(spark):
    rows = [
        *[
            (None, None, "same words"),
            ("", "", "same words"),
            ("", "twin", "same words"),
        ]
        * 2,
        *[("", "other twin", "same words")] * 2,
        ("", "silent", None),
        ("", "digits", "123 ..."),
        ("rare", "one", "alone"),
        ("rare", "two", ""),
        ("single", "source", "word"),
        ("long", "whole", LONG_TEXT),
        ("long", "tail", LONG_TEXT[-3000:]),
    ]
    expected = reference_audit(rows, AuditConfig(min_documents=2))
    assert ("rare", "one", "pair", "two", 0, 1) in expected
    assert run_audit(spark, rows, AuditConfig(min_documents=2)) == row_multiset(
        expected
    )


def test_handles_empty_input(spark):
    assert not run_audit(spark, [], AuditConfig())


def test_share_is_exact_when_intermediate_values_exceed_64_bits(spark):
    count, total = 2**62 // 3, 2**62
    counts_df = spark.sql(
        f"SELECT {count} AS count, {total} AS total, 7L AS vocabulary"
    )
    share = counts_df.selectExpr(AuditConfig().share("count", "total")).first()[0]
    assert share == 1 + 10**9 * (count + 5) // (total + 35)


@pytest.mark.parametrize("cells", [1, 400, 1 << 19])
def test_contingency_tables_match_brute_force_counts(monkeypatch, cells):
    monkeypatch.setattr(level_products, "PRODUCT_CELLS", cells)
    counts = np.random.default_rng(1).zipf(1.7, (300, 5)) - 1
    left = np.array([0, 3])
    right = np.array([1, 3, 4])
    joint_counts = Counter()
    for (
        left_levels,
        right_levels,
        contingency_table,
    ) in level_products.iter_contingency_tables(counts, left, right):
        for row, column in zip(*np.nonzero(contingency_table)):
            a, b = left[left_levels.group[row]], right[right_levels.group[column]]
            levels = (
                counts[left_levels.term[row], a],
                counts[right_levels.term[column], b],
            )
            joint_counts[a, b, *levels] += int(contingency_table[row, column])
    assert joint_counts == Counter(
        (a, b, row[a], row[b]) for row in counts for a in left for b in right
    )
