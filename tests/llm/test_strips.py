"""Test that the column-strip prefilter keeps every line with a match. All lines are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from keelwatch.llm import edit_join, strips
from keelwatch.llm.edit_distance import within_edit_distance
from keelwatch.llm.edit_join import EditTolerance
from keelwatch.llm.lines import drop_duplicate_lines
from tests.helpers import row_multiset
from tests.llm.corpora import documents

ALPHABET = "etaoinshrdlc\0é😀"


def random_lines(rng: random.Random, count: int, length: int) -> list[str]:
    return ["".join(rng.choices(ALPHABET, k=length + n % 12)) for n in range(count)]


def make_band(lengths: list[int], longest_own: int | None = None) -> strips._LengthBand:
    return strips._LengthBand(
        0, min(lengths), longest_own or max(lengths), max(lengths), len(lengths)
    )


def find_candidate_lines(
    lines, tolerance=EditTolerance(), narrower_by=0, longest_own=None
) -> set[str]:
    """Prefilter the lines as one length band and return those that reach their mark threshold."""
    lines = sorted(set(lines))
    lengths = list(map(len, lines))
    tiles = list(
        strips._split_into_tiles(
            make_band(lengths, longest_own), tolerance.edits, narrower_by
        )
    )
    columns = np.zeros(len(lines), int), np.arange(len(lines)), lengths, lines
    members = pa.table(list(columns), ["group", "node", "chars", "payload"])
    blocks = pa.Table.from_batches(
        strips._split_into_blocks(tiles, members.to_batches(700))
    )
    marks = set()
    for tile_id in range(len(tiles)):
        tile_batches = blocks.filter(pc.field("tile") == tile_id).to_batches()
        for batch in strips._mark_tile(tiles, tolerance.edits, tile_batches):
            marks.update(zip(*batch.to_pydict().values()))
    counts = Counter((node, threshold) for _, node, threshold, _ in marks)
    return {
        lines[node] for (node, threshold), count in counts.items() if count >= threshold
    }


@pytest.mark.parametrize(
    "strip_chars, narrower_by", [(1 << 28, 0), (150_000, 1), (70_000, 0)]
)
@pytest.mark.parametrize(
    "tolerance", [EditTolerance(), EditTolerance(3), EditTolerance(None, 9)]
)
@pytest.mark.parametrize("length", [40, 130, 600])
def test_prefilter_has_no_false_negatives_and_few_false_positives(
    monkeypatch, strip_chars, narrower_by, tolerance, length
):
    monkeypatch.setattr(strips, "STRIP_CHARS", strip_chars)
    rng, matching_lines = random.Random(length), []
    lines = random_lines(rng, 700, length)
    for line in lines[:400]:
        edited = line
        max_edits = int(tolerance.edits(len(line)))
        # Use the full edit budget, evenly spaced half the time to leave the fewest segments intact.
        stride = len(line) // max_edits - rng.randrange(3)
        spaced_positions = range(rng.randrange(stride), len(line), stride)[:max_edits]
        edit_templates = rng.choice([["u"], [""], ["u{}"], ["u", "", "u{}"]])
        for pos in sorted(
            rng.choice([spaced_positions, rng.sample(range(length), max_edits)]),
            reverse=True,
        ):
            edited = (
                edited[:pos]
                + rng.choice(edit_templates).format(edited[pos])
                + edited[pos + 1 :]
            )
        if within_edit_distance(
            line, edited, int(tolerance.edits(min(len(line), len(edited))))
        ):
            matching_lines += line, edited

    candidates = find_candidate_lines(
        matching_lines + lines[400:], tolerance, narrower_by
    )
    assert len(matching_lines) > 400 and candidates >= set(matching_lines)
    assert len(candidates) <= len(matching_lines) + 3


@pytest.mark.parametrize("length", [30, 59, 250, 331])
def test_keeps_lines_shifted_up_to_edit_limit(monkeypatch, length):
    monkeypatch.setattr(strips, "STRIP_CHARS", 250)
    (line,), max_edits = random_lines(random.Random(length), 1, length), length // 10
    for num_deleted in range(max_edits // 2 + 1):
        padding = "u" * (max_edits - num_deleted)
        for shifted in (
            padding + line[: length - num_deleted],
            line[num_deleted:] + padding,
        ):
            for longest_own in (length, length + 1):
                assert find_candidate_lines(
                    [line, shifted], longest_own=longest_own
                ) == {line, shifted}


def test_keeps_near_duplicate_cluster_and_prunes_lines_sharing_only_a_phrase():
    rng = random.Random(1)
    phrase = random_lines(rng, 1, 45)[0]
    original = random_lines(rng, 1, 450)[0]
    near_duplicates = {f"{original[:200]}{n}{original[200:]}" for n in range(1000)} | {
        f"uu{original}"
    }
    shared_suffix_lines = [line + phrase for line in random_lines(rng, 5000, 405)]
    assert (
        find_candidate_lines([*near_duplicates, *shared_suffix_lines], narrower_by=1)
        == near_duplicates
    )


def test_shuffle_volume_per_line_less_than_doubles_for_12x_input():
    def words_per_line(num_rows: int) -> float:
        tiles = strips._split_into_tiles(
            strips._LengthBand(0, 446, 490, 539, num_rows), EditTolerance().edits, 0
        )
        return sum(2 * tile.strip.words / tile.chunks for tile in tiles)

    assert words_per_line(12 * 140_000) < 2 * words_per_line(140_000)


def test_large_band_sends_only_candidate_lines_to_tiles(spark, monkeypatch):
    def in_tiles_spy(members_df, *args):
        searched_df = members_df.join(members_df.filter("is_own"), "group", "left_semi")
        candidate_counts.append(searched_df.select("node").distinct().count())
        return original_in_tiles(members_df, *args)

    candidate_counts = []
    original_in_tiles = edit_join._in_tiles
    monkeypatch.setattr(edit_join, "_in_tiles", in_tiles_spy)
    monkeypatch.setattr(edit_join, "TILE_BYTES", 30_000)
    monkeypatch.setattr(strips, "STRIP_CHARS", 200_000)
    monkeypatch.setattr(strips, "_LEAST_WAVE_BYTES", 500_000)
    lines = random_lines(random.Random(2), 1500, 300)
    near_duplicates = [
        f"{line[:100]}{'u' * (1 + n % 30)}{line[100:]}"
        for n, line in enumerate(lines[:90])
    ]
    deduplicated_df = drop_duplicate_lines(
        documents(spark, enumerate(lines + near_duplicates))
    )
    assert row_multiset(deduplicated_df, "text") == row_multiset(lines)
    assert 180 <= candidate_counts[0] < 200
