"""Prefilter strings that have no match, in length bands that are too large for a single task.

Edits shift a character by a bounded distance, so a band can be partitioned by character position
into strips that overlap by that distance. Each task processes one strip of every string. This
shuffles each string only a few times, whereas partitioning by row requires comparing every pair of
partitions. A band is also partitioned by row only if its narrowest strip is still too large.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from keelwatch.functions.sql import exprs
from keelwatch.llm.arrays import (
    concat_utf8,
    mix64,
    sizes_to_offsets,
    released,
    slice_batches,
)
from keelwatch.llm.strip_screen import (
    NARROWEST,
    RUN_SEGMENTS,
    WIDEST,
    MaxEditsFn,
    Strip,
    find_run_starts,
)
from keelwatch.operators.sieve import SemiJoinFilter
from keelwatch.schemas import LONG, build_schema
from keelwatch.sources.scratch import Keep

# Characters held per task, at 4 bits each. The task's index adds up to twice that much memory.
STRIP_CHARS = 256 << 20

_LEAST_WAVE_BYTES = 256 << 20
_SLICE_BYTES = 4 << 20
_WRAP_CHARS = (RUN_SEGMENTS - 1) * (WIDEST + 1)
# The most frequent letters share a 4-bit code only with the least frequent ones.
_CHARS_BY_FREQUENCY = b" etaoinshrdlcumwfgyp,.bvkjxqz"
_CHAR_TO_NIBBLE = {
    char: min(rank, 31 - rank) for rank, char in enumerate(_CHARS_BY_FREQUENCY)
}
_NIBBLE_TABLE = bytes(_CHAR_TO_NIBBLE.get(byte, byte % 16) for byte in range(256))
_MARKS_SCHEMA = build_schema(group=LONG, node=LONG, needed=LONG, cell=LONG)


class _LengthBand(NamedTuple):
    """Length range and row count of a ``group``.

    Strings longer than ``longest_own`` are only considered as the longer side of a match.
    """

    group: int
    shortest: int
    longest_own: int
    longest: int
    rows: int


class _Tile(NamedTuple):
    """One strip of the strings in a ``pair`` of a band's hash partitions (``chunks``)."""

    band: _LengthBand
    strip: Strip
    chunks: int
    pair: tuple[int, int]

    @property
    def row_words(self) -> int:
        """Number of 64-bit words per serialized row: node ID, length and the strip's words."""
        return 2 + self.strip.words


def prefilter_members(
    members: DataFrame, is_large_sql: str, edits: MaxEditsFn, checkpoint: Keep
) -> DataFrame:
    """Filter out most of the ``members`` of large groups that have no match in their ``group``.

    Each member has a ``node``, a ``payload`` and a length in ``chars``, and must be allowed at
    least three edits. A group is a length band, in which the shorter string of a match has
    ``is_own`` set. ``is_large_sql`` is an aggregate SQL predicate evaluated per group. Groups that
    remain large get a second pass with narrower segments, which is more expensive but more
    selective when strings share long phrases.
    """
    band_stats = "min(chars)", "max(if(is_own, chars, 0))", "max(chars)", "count(*)"
    for narrower_by in (0, 1):
        groups = members.groupBy("group").agg(
            *exprs(*band_stats, f"any(is_own) AND {is_large_sql} AS due")
        )
        # Safe to collect: the number of bands is logarithmic in the maximum string length.
        bands = sorted(
            _LengthBand(*row) for row in groups.filter("due").drop("due").collect()
        )
        tiles = [
            tile
            for band in bands
            for tile in _split_into_tiles(band, edits, narrower_by)
        ]
        if not tiles:
            break
        is_prefiltered = _in_tile_groups(tiles)
        candidate_filter = SemiJoinFilter(
            _find_candidates(members, tiles, edits, checkpoint)
        )
        candidates = checkpoint(
            candidate_filter.candidates(members.filter(is_prefiltered))
        )
        members = members.filter(~is_prefiltered).union(candidates)
    return members


def _in_tile_groups(tiles: list[_Tile]) -> Column:
    return col("group").isin({tile.band.group for tile in tiles})


def _find_candidates(
    members: DataFrame, tiles: list[_Tile], edits: MaxEditsFn, checkpoint: Keep
) -> DataFrame:
    """Return the ``group`` and ``node`` of each member with enough marked cells to have a match.

    Each tile runs as a separate task. Tasks run in waves to bound shuffle disk usage.
    """
    shuffle_offsets = sizes_to_offsets(
        [16 * tile.row_words * tile.band.rows // tile.chunks for tile in tiles]
    )
    packed_bytes = sum(
        band.rows * band.longest_own // 2 for band in {tile.band for tile in tiles}
    )
    num_waves = shuffle_offsets[-1] // max(packed_bytes, _LEAST_WAVE_BYTES) + 1
    wave_marks = []
    for _, wave_items in groupby(
        zip(shuffle_offsets, tiles),
        lambda item: item[0] * num_waves // shuffle_offsets[-1],
    ):
        wave = [tile for _, tile in wave_items]
        wave_df = members.filter(_in_tile_groups(wave)).select(
            "group", "node", "chars", "payload"
        )
        blocks = wave_df.mapInArrow(
            partial(_split_into_blocks, wave), "tile int, block binary"
        )
        partitioned = blocks.repartitionById(len(wave), "tile")
        wave_marks.append(
            checkpoint(
                partitioned.mapInArrow(partial(_mark_tile, wave, edits), _MARKS_SCHEMA)
            )
        )

    # Deduplicate with a bitmap, since overlapping strips can mark the same cell.
    member_cols = "group", "node", "needed"
    marks = reduce(DataFrame.union, wave_marks).groupBy(*member_cols, expr("cell >> 6"))
    partial_counts = marks.agg(expr("bit_count(bit_or(1L << int(cell & 63))) AS marks"))
    totals = partial_counts.groupBy(*member_cols).agg(expr("sum(marks) AS marks"))
    return checkpoint(totals.filter("marks >= needed").select("group", "node"))


def _split_into_tiles(
    band: _LengthBand, edits: MaxEditsFn, narrower_by: int
) -> Iterator[_Tile]:
    """Split a band into the fewest strips that fit a task, none narrower than half the overlap."""
    lengths = np.arange(band.shortest, band.longest + 1)
    width = int((lengths // (edits(lengths) + 1)).min(initial=WIDEST)) - narrower_by
    if width < NARROWEST:
        return
    make_strip = partial(
        Strip, band.longest_own, width, (int(edits(band.longest_own)) + 1) // 2
    )
    num_starts = band.longest_own - width + 1
    overlap = make_strip(0, 0).columns
    num_strips = -(-num_starts // max(STRIP_CHARS // band.rows - overlap, overlap // 2))
    num_chunks = max(
        2, -(-2 * band.rows * (num_starts // num_strips + overlap) // STRIP_CHARS)
    )
    for bounds in pairwise(num_starts * i // num_strips for i in range(num_strips + 1)):
        for pair in combinations(range(num_chunks), 2):
            yield _Tile(band, make_strip(*bounds), num_chunks, pair)


def _split_into_blocks(
    tiles: list[_Tile], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize the rows that each ``tile`` needs into one binary ``block`` per input batch.

    Output is buffered until the whole partition has been read, because the worker's socket can
    stall when it is full in both directions. The blocks of one wave use about as much memory as
    the partition's text.
    """
    buffered = []
    for batch in slice_batches(batches, "chars", _SLICE_BYTES):
        nodes = batch["node"].to_numpy()
        lengths = batch["chars"].to_numpy().astype(np.int64)
        packed, starts = _pack_circular_strings(batch["payload"], lengths)
        tile_ids, blocks = [], []
        for band, band_tiles in groupby(enumerate(tiles), lambda item: item[1].band):
            band_rows = np.flatnonzero(batch["group"].to_numpy() == band.group)
            hashes = mix64(nodes[band_rows].view(np.uint64))
            for tile_id, (_, strip, num_chunks, (left, right)) in band_tiles:
                if len(
                    rows := band_rows[
                        (hashes % num_chunks == left) | (hashes % num_chunks == right)
                    ]
                ):
                    offsets = starts[rows] + strip.origins(lengths[rows])
                    words = sliding_window_view(packed, 8 * strip.words, axis=1)[
                        offsets & 1, offsets >> 1
                    ]
                    block = np.column_stack(
                        [nodes[rows], lengths[rows], words.view("<i8")]
                    )
                    tile_ids.append(tile_id)
                    blocks.append(block.tobytes())
        buffered.append(
            pa.record_batch(
                [tile_ids, blocks], pa.schema({"tile": "i4", "block": "binary"})
            )
        )
    yield from released(buffered.pop() for _ in range(len(buffered)))


def _pack_circular_strings(
    strings: pa.Array, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack strings at two characters per byte, appending each one's prefix so it wraps around.

    Return the packed matrix and each string's start offset. The matrix has one row per nibble
    alignment: one starting at the first character, the other at the second.
    """
    prefixes = pc.utf8_slice_codeunits(strings, 0, _WRAP_CHARS)
    data = concat_utf8(
        pc.binary_join_element_wise(strings, prefixes, pa.scalar("", strings.type))
    )
    is_last_byte = np.append(np.frombuffer(data, np.uint8)[1:] & 0xC0 != 0x80, True)
    # A strip can extend past either end of a string.
    padding = int(lengths.max()) + 64
    nibbles = np.pad(
        np.frombuffer(data.translate(_NIBBLE_TABLE), np.uint8)[is_last_byte], padding
    )
    pairs = nibbles[:-1] + 16 * nibbles[1:]
    starts = padding + sizes_to_offsets(lengths + np.minimum(lengths, _WRAP_CHARS))
    return np.stack([pairs[:-1:2], pairs[1::2]]), starts


def _mark_tile(
    tiles: list[_Tile], edits: MaxEditsFn, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each marked ``cell`` in one tile's blocks, with its string's required mark count."""
    blocks = []
    for batch in released(batches):
        tile = tiles[batch["tile"][0].as_py()]
        blocks += batch["block"].to_pylist()
    if not blocks:
        return
    end = sum(map(len, blocks)) // (8 * tile.row_words)
    matrix = np.empty((tile.row_words, end), np.int64)
    while blocks:
        block = np.frombuffer(blocks.pop(), np.int64).reshape(-1, tile.row_words)
        matrix[:, end - len(block) : end] = block.T
        end -= len(block)
    nodes = matrix[0]
    lengths = matrix[1]
    words = matrix[2:].view(np.uint64)
    min_marks = lengths // tile.strip.width - edits(lengths)
    for rows, cells in find_run_starts(tile.strip, words, lengths, edits):
        columns = (
            np.full(len(rows), tile.band.group),
            nodes[rows],
            min_marks[rows],
            cells,
        )
        yield pa.record_batch(list(columns), _MARKS_SCHEMA.names)
