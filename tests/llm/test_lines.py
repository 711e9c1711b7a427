"""Tests line deduplication and edit distance against textbook reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelwatch.llm import edit_distance as bands
from keelwatch.llm import edit_join, segment_screen, segment_search
from keelwatch.llm.edit_distance import batch_within_edit_distance, within_edit_distance
from keelwatch.llm.edit_join import EditDistanceMatcher, EditTolerance
from keelwatch.llm.lines import dedup_lines, drop_duplicate_lines
from keelwatch.llm.segment_screen import find_candidates
from tests.helpers import row_multiset, plan_of
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    brute_force_components,
    random_text,
    record_tile_assignments,
)


def edit_distance(text: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(text, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(other):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_banded_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choices("ab😀", k=rng.randrange(20)))
        edited = apply_random_edits(rng, text, rng.randrange(8), "ab😀")
        distance = edit_distance(text, edited)
        assert [within_edit_distance(text, edited, k) for k in range(7)] == [
            distance <= k for k in range(7)
        ]


def test_band_state_is_preserved_across_column_blocks(monkeypatch):
    monkeypatch.setattr(bands, "_CELLS_AT_ONCE", 50)
    monkeypatch.setattr(bands, "FIRST_BAND", 2)
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choices("ab\0😀", k=rng.randrange(90)))
        edited = apply_random_edits(rng, text, rng.randrange(30), "ab\0😀")
        distance = edit_distance(text, edited)
        assert within_edit_distance(
            text, edited, distance
        ) and not within_edit_distance(text, edited, distance - 1)


def test_batched_edit_distance_matches_reference():
    rng, pairs = random.Random(0), []
    for _ in range(600):
        text = "".join(rng.choices("ab\0😀", k=rng.randrange(90)))
        pairs.append(
            sorted(
                [text, apply_random_edits(rng, text, rng.randrange(30), "ab\0😀")],
                key=len,
            )
        )
    distances = np.array([edit_distance(*pair) for pair in pairs])
    for limits in (
        distances,
        np.maximum(distances - 1, 0),
        distances + 70,
        distances * 0,
    ):
        assert np.array_equal(
            batch_within_edit_distance(*zip(*pairs), limits), distances <= limits
        )


@pytest.mark.parametrize(
    "tolerance", [EditTolerance(), EditTolerance(3), EditTolerance(None, 8)]
)
@pytest.mark.parametrize("length", [30, 47, 130, 600])
def test_prefilter_has_no_false_negatives_and_few_false_positives(tolerance, length):
    rng = random.Random(length)
    matched_lines = []
    alphabet = "abcdefgé😀"
    lines = ["".join(rng.choices(alphabet, k=length + n % 12)) for n in range(900)]
    for line in lines[:600]:
        edited = line
        max_edits = int(tolerance.edits(len(line)))
        # Use the full edit budget, evenly spaced half the time to minimize the number of intact segments.
        stride = len(line) // max_edits
        offset = rng.randrange(len(line) // max_edits)
        strided_positions = range(offset, len(line), stride)
        random_positions = rng.sample(range(length), max_edits)
        edit_templates = rng.choice([["#"], [""], ["#{}"], ["#", "", "#{}"]])
        for pos in sorted(
            rng.choice([strided_positions[:max_edits], random_positions]), reverse=True
        ):
            edited = (
                edited[:pos]
                + rng.choice(edit_templates).format(edited[pos])
                + edited[pos + 1 :]
            )
        if within_edit_distance(
            line, edited, int(tolerance.edits(min(len(line), len(edited))))
        ):
            matched_lines += line, edited

    all_lines = sorted({*matched_lines, *lines[600:]}, key=len)
    lengths = np.array(list(map(len, all_lines)))
    candidate_rows = find_candidates(
        pa.array(all_lines), lengths, tolerance.edits(lengths), len(all_lines)
    )
    assert len(matched_lines) > 600 and {
        all_lines[row] for row in candidate_rows
    } >= set(matched_lines)
    assert len(candidate_rows) <= len(matched_lines) + 3


def prefilter_lines(lines: list[str]) -> set[str]:
    """Return the lines that pass the candidate prefilter at the default tolerance."""
    lines = sorted(lines, key=len)
    lengths = np.array(list(map(len, lines)))
    return {
        lines[row]
        for row in find_candidates(pa.array(lines), lengths, lengths // 10, len(lines))
    }


@pytest.mark.parametrize("length", [30, 59, 250, 331, 1000])
def test_prefilter_keeps_lines_shifted_up_to_edit_limit(length):
    line = random.Random(length).randbytes(length).hex()[:length]
    max_edits = length // 10
    for num_deleted in range(max_edits // 2 + 1):
        padding = "#" * (max_edits - num_deleted)
        for shifted in (
            padding + line[: length - num_deleted],
            line[num_deleted:] + padding,
        ):
            for extra_length in (0, 1):
                assert prefilter_lines(
                    [line, shifted, "-" * (length + max_edits + extra_length)]
                ) >= {line, shifted}


def test_prefilter_drops_lines_sharing_only_a_phrase():
    randbytes = random.Random(5).randbytes
    phrases = [randbytes(30).hex() for _ in range(100)] * 2
    assert not prefilter_lines(
        [randbytes(150).hex() + phrase + randbytes(150).hex() for phrase in phrases]
    )


def test_prefilter_keeps_templated_lines_without_checking_all_pairs(monkeypatch):
    def slid_spy(candidate_filter, rows, positions, offsets, target):
        step_counts.append(offsets.size)
        return original_slid(candidate_filter, rows, positions, offsets, target)

    randbytes = random.Random(6).randbytes
    step_counts = []
    original_slid = segment_screen._CandidateFilter._slid
    monkeypatch.setattr(segment_screen._CandidateFilter, "_slid", slid_spy)
    template = randbytes(50).hex()
    # Too few lines for a hash slot to count as frequent, so the step limit must end the search.
    lines = [template + randbytes(100).hex() for _ in range(30)]
    assert prefilter_lines(lines) == set(lines)
    assert 0 < sum(step_counts) < 10 * sum(map(len, lines))


@pytest.mark.parametrize(
    "tolerance",
    [EditTolerance(), EditTolerance(2), EditTolerance(4, 4), EditTolerance(0)],
)
def test_dedup_keeps_first_line_of_each_component(spark, tolerance):
    rng = random.Random(tolerance.max_edits or 0)
    lines = ["".join(rng.choices("abcé😀", k=length)) for length in range(6, 30)]
    while len(lines) < 240:
        lines.append(
            apply_random_edits(rng, rng.choice(lines), rng.randrange(6), "abcé😀")
            or "a"
        )

    def is_near_duplicate(line: str, other: str) -> bool:
        max_edits = tolerance.edits(min(len(line), len(other)))
        return (
            abs(len(line) - len(other)) <= max_edits
            and edit_distance(line, other) <= max_edits
        )

    labels = brute_force_components(lines, is_near_duplicate)
    indices_by_doc = {
        start: range(start, start + 4) for start in range(0, len(lines), 4)
    }
    docs = [
        (doc_id, "\n".join(lines[n] for n in indices))
        for doc_id, indices in indices_by_doc.items()
    ]
    expected = [
        (i, "\n".join(lines[n] for n in indices if labels[n] == n))
        for i, indices in indices_by_doc.items()
    ]
    assert row_multiset(
        dedup_lines(documents(spark, docs), tolerance), "doc_id", "text"
    ) == row_multiset(expected)


@pytest.mark.parametrize("tolerance", [EditTolerance(), EditTolerance(2)])
def test_skips_pairwise_comparison_of_lines_sharing_only_a_segment(
    spark, monkeypatch, tolerance
):
    rng = random.Random(1)
    lines = ["Posted in the category of " + rng.randbytes(24).hex() for _ in range(400)]
    lines += [f"{line[:38]}X{line[39:55]}X{line[56:]}" for line in lines[:6]]
    assignment_counts = record_tile_assignments(monkeypatch)
    deduped_df = drop_duplicate_lines(documents(spark, enumerate(lines)), tolerance)
    assert row_multiset(deduped_df, "doc_id") == row_multiset(range(400))
    assert assignment_counts[0] < 100


def test_edit_tolerance_scales_with_line_length(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "TILE_BYTES", 4000)
    unique_lines, near_duplicates = [], []
    for length in (29, 30, 31, 99, 200, 1000, 6000):
        line = random_text(length, length)[: length - 1] + "."
        max_edits = length // 10
        unique_lines += [line, "#" * (max_edits + 1) + line]
        near_duplicates += [line + "%" * max_edits, "&" * max_edits + line[max_edits:]]
    words = random_text(1, 150).split()
    unique_lines.append(" ".join(words))
    for pos in (20, 120):
        words[pos] = "replaced"
        near_duplicates.append(" ".join(words))
    deduped_df = drop_duplicate_lines(
        documents(spark, enumerate(unique_lines + near_duplicates))
    )
    assert row_multiset(deduped_df, "text") == row_multiset(unique_lines)


def test_splits_dense_tile_of_near_misses_without_losing_matches(spark, monkeypatch):
    def in_tiles_spy(*args):
        result_df = original_in_tiles(*args)
        tiles_per_pass.append(row_multiset(result_df, "tile"))
        return result_df

    rng = random.Random(1)
    tiles_per_pass = []
    original_in_tiles = edit_join._in_tiles
    monkeypatch.setattr(edit_join, "TILE_HITS", 100_000)
    monkeypatch.setattr(edit_join, "_in_tiles", in_tiles_spy)
    lines = [random_text(1, 40)[:200] + rng.randbytes(21).hex() for _ in range(300)]
    lines += [f"#{line[:-3]}" for line in lines[::5]]
    deduped_df = drop_duplicate_lines(documents(spark, enumerate(lines)))
    assert row_multiset(deduped_df, "doc_id") == row_multiset(range(300))
    assert len(tiles_per_pass[1]) > 10


def cluster_lines(
    lines: list[str], tolerance: EditTolerance = EditTolerance()
) -> list[int]:
    """Return the smallest row index in each line's component. Lines must be sorted by length."""
    strings = pa.array(lines)
    max_edits = tolerance.edits(np.array([len(line) for line in lines]))
    search = segment_search.SegmentSearch(
        strings, max_edits, EditDistanceMatcher(tolerance, strings)
    )
    labels = search.labels(len(lines)).tolist()
    return [labels.index(label) for label in labels]


@pytest.mark.parametrize("block_chars", [3000, 1 << 20])
@pytest.mark.parametrize(
    "tolerance", [EditTolerance(), EditTolerance(5), EditTolerance(None, 3)]
)
def test_segment_search_matches_brute_force(monkeypatch, tolerance, block_chars):
    monkeypatch.setattr(segment_search, "BLOCK_CHARS", block_chars)
    rng = random.Random(2)
    lines = [random_text(n, 10 + 3 * n) for n in range(12)] + ["a" * 150, "ab\0" * 40]
    while len(lines) < 250:
        line = rng.choice(lines)
        num_edits = rng.randint(0, 2 * tolerance.edits(len(line)))
        lines.append(apply_random_edits(rng, line, num_edits, "ab😀"))
    lines.sort(key=len)
    expected = brute_force_components(
        lines, lambda a, b: within_edit_distance(a, b, int(tolerance.edits(len(a))))
    )
    assert cluster_lines(lines, tolerance) == expected


@pytest.mark.parametrize(
    "shared, own_bytes",
    [("Posted in the category of ", 24), (random_text(1, 30), 4)],
    ids=["template", "near_copies"],
)
def test_segment_search_avoids_quadratic_candidates_for_shared_prefix(
    monkeypatch, shared, own_bytes
):
    rng = random.Random(3)
    pair_counts = []
    original_candidates = segment_search._candidates

    def candidates_spy(*args):
        for pairs in original_candidates(*args):
            pair_counts.append(pairs.shape[1])
            yield pairs

    monkeypatch.setattr(segment_search, "_candidates", candidates_spy)
    components = set(
        cluster_lines([shared + rng.randbytes(own_bytes).hex() for _ in range(2000)])
    )
    assert len(components) == (2000 if own_bytes == 24 else 1)
    assert sum(pair_counts) < 3 * 2000


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (7, f"X{LONG_TEXT[1:-1]}X\nnew"),
        (8, "twice\n\n twice\r\n\none text\nend"),
        (9, "a text without an id"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + extra_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    unchanged_rows = [
        row for row in EDGE_CASE_ROWS if row != (None, "a text without an id")
    ]
    expected = [*unchanged_rows, (7, "new"), (8, "twice\n\n\nend"), extra_rows[2]]
    expected_with_lengths = (
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    )
    assert row_multiset(deduped_df, "doc_id", "text", "n_chars") == row_multiset(
        expected_with_lengths
    )


def test_blank_filter_builds_remaining_text_only_once(spark):
    docs = documents(
        spark, [(1, "a line"), (2, " \t\na line\n\x0b\x0c\r"), (3, "a line\n\xa0")]
    )
    deduped_df = drop_duplicate_lines(docs)
    assert plan_of(deduped_df).count("array_join") == 2
    assert row_multiset(deduped_df, "doc_id", "text") == row_multiset(
        [(1, "a line"), (3, "\xa0")]
    )


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark)).isEmpty()
