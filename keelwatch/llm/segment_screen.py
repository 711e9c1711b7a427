"""Filter out, within one task, strings that have no neighbor within their edit distance threshold.

A string with threshold ``k`` is split into ``k + 1`` segments, which are indexed. Every string then
probes the index with all its substrings near a segment's position. In a large index most probes
produce false positives, so the filter uses a stronger form of the pigeonhole principle: with the
segments arranged in a ring, some run of them has no edits in its first segment, at most one in its
first two, at most two in its first three, and so on (Qin and Xiao, "Pigeonring", VLDB 2018). Random
hits fail this check within a few characters, and a shared phrase fails soon after it ends. A string
is a candidate if one of its hits passes or it has too many to check. There are no false negatives.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa

from keelwatch.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    concat_utf8,
    sizes_to_offsets,
)

# Narrower segments would match almost everywhere; the widest fits in two 64-bit words.
_NARROWEST, _WIDEST = 6, 16
# Each string is padded by wrapping around to its start, so a word can be read after any probe.
_WRAP_CHARS = _WIDEST + 8
# Stop extending a run once it is valid for this many segments.
_RUN_SEGMENTS = 24
# Above this many steps per character, it is cheaper to link a string than to keep filtering it.
_STEPS_PER_CHAR = 6
_PROBE_BATCH_SIZE = 1 << 16
_RUN_BATCH_SIZE = 1 << 14


def find_candidates(
    strings: pa.Array, lengths: np.ndarray, max_edits: np.ndarray, num_queries: int
) -> np.ndarray:
    """Return the indices of rows on either side of a possible match within ``max_edits``.

    Each match involves one of the first ``num_queries`` rows. ``strings`` must be sorted by length.
    """
    width = min((lengths // (max_edits + 1))[:num_queries].min(), _WIDEST)
    if width < _NARROWEST:
        return np.arange(len(strings))
    prefilter = _CandidateFilter(strings, lengths, max_edits[:num_queries], int(width))
    windows = pairwise(
        [*range(0, lengths[-1], max(max_edits[0] * 2 // 3, _WIDEST)), int(lengths[-1])]
    )
    for hits in rebatch_columns(
        hits for window in windows for hits in prefilter.probe(*window)
    ):
        prefilter.follow(hits)
    return np.flatnonzero(prefilter.credit < 0)


def rebatch_columns(
    matrices: Iterable[np.ndarray], height: int = 2
) -> Iterator[np.ndarray]:
    """Regroup the columns of equal-height matrices into batches of at most ``_RUN_BATCH_SIZE``."""
    buffer = np.zeros((height, 0), np.int64)
    for matrix in matrices:
        buffer = np.hstack([buffer, matrix])
        while buffer.shape[1] >= _RUN_BATCH_SIZE:
            batch, buffer = np.hsplit(buffer, [_RUN_BATCH_SIZE])
            yield batch
    yield buffer


class _SegmentIndex:
    """Hash table of segments, where ``order`` is the permutation that groups them by slot.

    ``common`` lists the segments in high-frequency slots. Any string that occupies or probes such
    a slot becomes a candidate, so the slot's pairs are never enumerated.
    """

    def __init__(self, hashes: np.ndarray):
        self._bits = (6 * len(hashes) + 1).bit_length()
        sorted_keys = np.sort(self._slots(hashes) << 32 | np.arange(len(hashes)))
        self.order = sorted_keys & 0xFFFFFFFF
        starts = np.flatnonzero(np.diff(sorted_keys >> 32, prepend=-1) > 0)
        sizes = np.diff(starts, append=len(sorted_keys))

        # Entry layout: 1-based slot start in the high bits, slot size (0 if common) in the low bits.
        self._size_bits = 32 - len(hashes).bit_length()
        is_common = sizes >= min(max(64, len(hashes) // 1024), 1 << self._size_bits)
        self.common = self.order[np.repeat(is_common, sizes)]
        self._entries = np.zeros(1 << self._bits, np.uint32)
        self._entries[sorted_keys[starts] >> 32] = (
            starts + 1 << self._size_bits | sizes * ~is_common
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probes that hit a slot, with each slot's start and size (0 if common)."""
        entries = self._entries.take(self._slots(hashes), mode="clip")
        probe_idx = np.flatnonzero(entries > 0)
        entries = entries.take(probe_idx).astype(np.int64)
        return (
            probe_idx,
            (entries >> self._size_bits) - 1,
            entries & (1 << self._size_bits) - 1,
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self._bits).view(np.int64)


class _CandidateFilter:
    """Filters strings stored as rows of a byte matrix, addressing substrings by flat offset.

    Strings are center-aligned, so ``k`` edits shift a segment by at most ``(k + 1) // 2`` columns.
    ``credit`` is each string's remaining step budget; a negative value marks a candidate.
    """

    def __init__(
        self, strings: pa.Array, lengths: np.ndarray, max_edits: np.ndarray, width: int
    ):
        self._lengths = lengths
        self._edits = max_edits
        self._width = width
        self._margins = (lengths[-1] - lengths) // 2
        matrix = _build_circular_matrix(strings, lengths, self._margins)
        self._bytes = matrix.ravel()
        self._pitch = matrix.shape[1]
        self._eight_at = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)
        self.credit = _STEPS_PER_CHAR * lengths

    def probe(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Look up substrings starting in ``[start, end)`` and yield each hit's two end addresses."""
        segments, width = self._segments_near(start, end)
        index = _SegmentIndex(
            _hashes(lambda after: self._eight_at[segments + after], width)
        )
        self.credit[segments[index.common] // self._pitch] = -1
        ends = segments + width
        ends, next_words = ends.take(index.order), self._eight_at[ends].take(
            index.order
        )

        batch_size = _PROBE_BATCH_SIZE // (end - start) + 1
        too_short = (self._margins >= end) | (
            self._margins + self._lengths < start + width
        )
        for row in range(np.count_nonzero(too_short), len(self._lengths), batch_size):
            num_rows = min(batch_size, len(self._lengths) - row)
            read_words = partial(
                _shift_block,
                self._block(row, num_rows, start, end + width),
                end - start,
            )
            probe_idx, starts, counts = index.find(_hashes(read_words, width))
            self.credit[row + probe_idx[counts == 0] % num_rows] = -1

            slots = np.repeat(np.arange(len(counts)), counts)
            segment_idx = (starts + counts - np.cumsum(counts)).take(slots) + np.arange(
                len(slots)
            )
            words = next_words.take(segment_idx, mode="clip"), read_words(width).take(
                probe_idx
            ).take(slots)
            valid_idx = np.flatnonzero(_within_one_edit(*words, self._width))
            columns, longer = np.divmod(probe_idx.take(slots.take(valid_idx)), num_rows)
            segment_ends = ends.take(segment_idx.take(valid_idx))
            longer = longer + row
            shorter = segment_ends // self._pitch
            probe_ends = longer * self._pitch + columns + start + width
            is_pending = (
                np.maximum(self.credit.take(shorter), self.credit.take(longer)) >= 0
            )
            yield np.stack([segment_ends, probe_ends]).compress(
                is_pending & (shorter < longer), axis=1
            )

    def _segments_near(self, start: int, end: int) -> tuple[np.ndarray, int]:
        """Return the addresses and width of segments that edits could shift into ``[start, end)``.

        A string's wider segments come first, so that most positions are probed with that width.
        """
        max_edits = self._edits
        margins = self._margins[: len(self._edits)]
        base_width, num_wide = np.divmod(self._lengths[: len(max_edits)], max_edits + 1)

        def find_first_segment(position: np.ndarray) -> np.ndarray:
            segment_id = np.maximum(
                -(-position // (base_width + 1)), -((num_wide - position) // base_width)
            )
            return np.clip(segment_id, 0, max_edits + 1)

        max_shift = (max_edits + 1) // 2
        low = find_first_segment(start - margins - max_shift)
        high = find_first_segment(end - margins + max_shift)
        rows = np.repeat(np.arange(len(max_edits)), high - low)
        offsets = sizes_to_offsets(high - low)
        segment_ids = np.arange(offsets[-1]) + (low - offsets[:-1])[rows]
        positions = segment_ids * base_width[rows] + np.minimum(
            segment_ids, num_wide[rows]
        )
        width = (base_width + (high <= num_wide)).min(initial=_WIDEST, where=low < high)
        return rows * self._pitch + margins[rows] + positions, int(width)

    def _block(self, row: int, num_rows: int, start: int, end: int) -> np.ndarray:
        """Return the 8-byte word at each column in ``[start, end)``, indexed by (column, row)."""
        offset = row * self._pitch + start
        return np.ndarray(
            (end - start, num_rows), "<u8", self._bytes, offset, (1, self._pitch)
        ).copy()

    def follow(self, hits: np.ndarray) -> None:
        """Extend each hit and mark both strings as candidates if its run is valid.

        A run stays valid while each additional edit covers another segment. ``reach`` holds the
        furthest offset on each diagonal for the current number of edits.
        """
        rows, columns = np.divmod(hits, self._pitch)
        positions, lengths = columns - self._margins[rows], self._lengths[rows]
        shift = positions[1] - positions[0]
        length_diff = lengths[1] - lengths[0]
        is_valid = abs(shift) + abs(length_diff - shift) <= self._edits[rows[0]]
        reach, target = (
            np.zeros((1, len(is_valid)), np.int64),
            _RUN_SEGMENTS * self._width,
        )
        for num_edits in range(_RUN_SEGMENTS + 1):
            is_pending = is_valid & (self.credit[rows] >= 0).any(axis=0)
            if not is_pending.any():
                break
            rows, positions, reach = (
                arr.compress(is_pending, axis=1) for arr in (rows, positions, reach)
            )
            np.subtract.at(self.credit, rows.ravel(), len(reach))
            reach = self._slid(rows, positions, reach, target)
            furthest = reach.max(axis=0)
            self.credit[rows[:, furthest >= target]] = -1
            is_valid = furthest >= num_edits * self._width
            padded = np.pad(reach + 1, [(2, 2), (0, 0)])
            reach = np.maximum(padded[:-2] - 1, np.maximum(padded[1:-1], padded[2:]))

    def _slid(
        self, rows: np.ndarray, positions: np.ndarray, reach: np.ndarray, target: int
    ) -> np.ndarray:
        """Extend each ``reach`` over matching characters, wrapping around, until ``target``."""
        starts = rows * self._pitch + self._margins[rows]
        lengths = self._lengths[rows]
        cursors = positions[:, None] + reach
        cursors[1] += np.arange(len(reach))[:, None] - len(reach) // 2
        match_len = self._equal_bytes(starts[:, None] + cursors % lengths[:, None])
        diagonals, runs = np.nonzero(match_len == 8)
        cursors, extended = cursors[:, diagonals, runs], reach + match_len
        while len(runs):
            cursors += 8
            match_len = self._equal_bytes(
                starts.take(runs, axis=1) + cursors % lengths.take(runs, axis=1)
            )
            extended[diagonals, runs] += match_len
            active = np.flatnonzero(
                (match_len == 8) & (extended[diagonals, runs] < target)
            )
            cursors, diagonals, runs = (
                arr.take(active, axis=-1) for arr in (cursors, diagonals, runs)
            )
        return extended

    def _equal_bytes(self, addresses: np.ndarray) -> np.ndarray:
        """Return the common prefix length, up to 8 bytes, at each pair of addresses."""
        diff = np.bitwise_xor(*self._eight_at[addresses])
        return np.bitwise_count(~diff & diff - 1) >> 3


def _shift_block(block: np.ndarray, columns: int, after: int) -> np.ndarray:
    return block[after : after + columns].ravel()


def _hashes(read_words: Callable[[int], np.ndarray], width: int) -> np.ndarray:
    """Hash substrings of ``width`` bytes; ``read_words`` reads their 8-byte words at an offset."""
    if width > 8:
        return (read_words(0) * GOLDEN_GAMMA + read_words(width - 8)) * GOLDEN_GAMMA
    return (read_words(0) & (1 << 8 * width) - 1) * GOLDEN_GAMMA


def _build_circular_matrix(
    strings: pa.Array, lengths: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Build one wrap-padded row per string, keeping the last UTF-8 byte of each character.

    Characters with the same last byte compare equal, which can only reduce the edit distance.
    """
    matrix = np.zeros((len(strings), lengths[-1] + _WRAP_CHARS), np.uint8)
    is_boundary = np.diff(lengths, prepend=0) > 0
    is_boundary[:: SLICE_BYTES // matrix.shape[1] + 1] = True
    for start, end in pairwise([*np.flatnonzero(is_boundary), len(strings)]):
        data = np.frombuffer(concat_utf8(strings[start:end]) + b" ", np.uint8)
        characters = data[:-1][data[1:] & 0xC0 != 0x80].reshape(end - start, -1)
        block = matrix[start:end, margins[start] :]
        length = lengths[start]
        block[:, :length] = characters
        block[:, length : length + _WRAP_CHARS] = characters[
            :, np.arange(_WRAP_CHARS) % length
        ]
    return matrix


def _within_one_edit(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Check whether the leading bytes of ``left`` may be within one edit of a ``right`` prefix."""
    mask = (1 << 8 * min(width, 7)) - 1
    diff = left ^ right
    from_mismatch = (diff | -diff) & mask
    after_mismatch = from_mismatch << 8 & mask
    insert_diff = (left ^ right >> 8) & from_mismatch
    replace_diff = diff & after_mismatch
    delete_diff = (left ^ right << 8) & after_mismatch
    return (replace_diff == 0) | (insert_diff == 0) | (delete_diff == 0)
