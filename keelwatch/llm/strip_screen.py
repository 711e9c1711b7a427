"""Mark, within one task, the positions in a strip of columns where approximate matches start.

A string with edit distance threshold ``k`` is split into ``k + c`` segments. Arranged in a ring, at
least ``c`` of them start a run with no edits in its first segment, at most one in its first two, at
most two in its first three, and so on (the cycle lemma of Dvoretzky and Motzkin, 1947). A string
with a match therefore gets ``c`` marks, while one that only shares a short phrase gets fewer.

One edit leaves half of the second segment intact, so the index key combines a segment with either
half of the next. Such keys rarely produce false positives, even among millions of strings.
Characters are reduced to 4 bits, 16 per 64-bit word, which can only reduce the edit distance.
"""

from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from keelwatch.llm.arrays import GOLDEN_GAMMA
from keelwatch.llm.segment_screen import rebatch_columns

# Narrower segments would match almost everywhere; one word fits the widest plus half of the next.
NARROWEST, WIDEST = 6, 10
# A run that is valid for this many segments is marked in both strings.
RUN_SEGMENTS = 4

# For keys with this many segments, mark every entry and probe instead of enumerating pairs.
_COMMON_THRESHOLD = 32
_BATCH_SIZE = 1 << 15
_HIT_BATCH_SIZE = _MARKS_AT_ONCE = 1 << 18
_NIBBLE_SHIFTS = np.arange(0, 64, 4, dtype=np.uint64)[:, None]
_TAG_BITS = 10
_BLOOM_MASKS = np.bitwise_or.reduce(
    np.uint32(1)
    << np.random.default_rng(0).integers(32, size=(3, 1 << _TAG_BITS), dtype=np.uint32)
)

# Maps the length of the shorter string to its edit distance threshold.
MaxEditsFn = Callable[[np.ndarray], np.ndarray]


class Strip(NamedTuple):
    """Column range ``[first, end)`` of strings center-aligned to length ``longest_own``.

    Strings up to that length are the queries for these columns. Segments have at least ``width``
    characters, and edits shift them by at most ``sway`` columns.
    """

    longest_own: int
    width: int
    sway: int
    first: int
    end: int

    @property
    def columns(self) -> int:
        """Number of columns a task needs to cover every segment shift and a full run."""
        return self.end - self.first + 2 * self.sway + RUN_SEGMENTS * (self.width + 1)

    @property
    def words(self) -> int:
        """Number of 64-bit words needed to store those columns."""
        return -(-self.columns // 16)

    def origins(self, lengths: np.ndarray) -> np.ndarray:
        """Return the offset in each string where those columns start; it may be out of bounds."""
        return self.first - self.sway - (self.longest_own - lengths >> 1)


def find_run_starts(
    strip: Strip, words: np.ndarray, lengths: np.ndarray, max_edits_fn: MaxEditsFn
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return batches of rows, each with a cell of ``strip.width`` columns where a run may start.

    ``words`` has one column per string. Cell numbering is consistent across all strips of a band,
    and two segments never start in the same cell.
    """
    prefilter = _StripFilter(strip, words, lengths, max_edits_fn)
    num_columns = strip.end - strip.first
    num_windows = -(-num_columns // max(6 * strip.sway, 64))
    midpoint = strip.width + (strip.width + 1) // 2
    for bounds in pairwise(
        strip.sway + num_columns * n // num_windows for n in range(num_windows + 1)
    ):
        prefilter.search(range(*bounds), range(strip.width, midpoint), shifts=[0])
        prefilter.search(
            range(*bounds), range(midpoint, 2 * strip.width), shifts=[-1, 0, 1]
        )
    return prefilter.marked()


def _hashes(words: np.ndarray, num_chars: int, num_bits: int) -> np.ndarray:
    """Hash the first ``num_chars`` characters of each word to ``num_bits`` bits."""
    hashes = words & (1 << 4 * num_chars) - 1
    hashes *= GOLDEN_GAMMA
    hashes >>= 64 - num_bits
    return hashes.view(np.int64)


def _get_bloom_masks(keys: np.ndarray) -> np.ndarray:
    """Return the bitmask for each key's tag in its slot's Bloom filter."""
    return _BLOOM_MASKS.take(keys & len(_BLOOM_MASKS) - 1, mode="clip")


class _BloomIndex:
    """Index of sorted, packed (slot, tag, address) entries with a Bloom filter of tags per slot."""

    def __init__(self, entries: np.ndarray, slot_bits: int, address_bits: int):
        entries.sort()
        self._entries = entries
        self.slot_bits = slot_bits
        self.address_bits = address_bits
        self.filters = np.zeros(1 << slot_bits, np.uint32)
        self._starts = np.zeros((1 << slot_bits) + 1, np.int32)
        for start in range(0, len(entries), _BATCH_SIZE):
            keys = entries[start : start + _BATCH_SIZE] >> address_bits
            slots = keys >> _TAG_BITS
            np.bitwise_or.at(self.filters, slots, _get_bloom_masks(keys))
            self._starts[slots[0] + 1 : slots[-1] + 2] += np.bincount(slots - slots[0])
        self._common = np.flatnonzero(self._starts[1:] >= _COMMON_THRESHOLD)
        np.cumsum(self._starts, dtype=np.int32, out=self._starts)

    def common(self) -> Iterator[np.ndarray]:
        """Yield the entries of each high-frequency slot."""
        return (
            self._entries[self._starts[slot] : self._starts[slot + 1]]
            for slot in self._common
        )

    def twins(self) -> Iterator[np.ndarray]:
        """Yield the entries with a duplicate (slot, tag) key."""
        for start in range(0, len(self._entries), _BATCH_SIZE):
            entries = self._entries[start : start + _BATCH_SIZE + 1]
            is_duplicate = (entries[1:] ^ entries[:-1]) < 1 << self.address_bits
            yield entries.compress(
                np.append(is_duplicate, False) | np.append(False, is_duplicate)
            )

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each probe's slot. Probes are packed like entries."""
        slots = probes >> _TAG_BITS + self.address_bits
        starts = self._starts.take(slots, mode="clip")
        return starts, self._starts[1:].take(slots, mode="clip") - starts

    def hits(
        self, probes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (entry address, probe address) pairs with matching tags, as two-row matrices."""
        batch_size = (
            _BATCH_SIZE
            if sizes.sum() <= _HIT_BATCH_SIZE
            else _HIT_BATCH_SIZE // _COMMON_THRESHOLD
        )
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(sizes), batch_size)
        ):
            probe_idx = np.repeat(np.arange(len(sizes[batch])), sizes[batch])
            offsets = (starts[batch] + sizes[batch] - np.cumsum(sizes[batch])).take(
                probe_idx
            )
            entries = self._entries.take(
                offsets + np.arange(len(probe_idx)), mode="clip"
            )
            batch_probes = probes[batch].take(probe_idx)
            found = np.flatnonzero(entries ^ batch_probes < 1 << self.address_bits)
            yield np.stack([entries.take(found), batch_probes.take(found)]) & (
                1 << self.address_bits
            ) - 1


class _StripFilter:
    """Marks run starts in a strip. A substring's address packs its column above its row bits."""

    def __init__(
        self,
        strip: Strip,
        words: np.ndarray,
        lengths: np.ndarray,
        max_edits_fn: Callable,
    ):
        self._strip = strip
        self._words = words
        self._lengths = lengths
        self._edits = max_edits_fn
        self._distinct = np.unique(lengths)
        self._kinds = np.searchsorted(self._distinct, lengths).astype(np.int32)
        self._seeking = np.flatnonzero(lengths <= strip.longest_own)
        self._row_bits = len(lengths).bit_length()
        self._address_bits = self._row_bits + strip.columns.bit_length()
        cells = (np.arange(strip.columns) + strip.first - strip.sway) // strip.width
        self._first_cell = cells[0]
        self._cell_offsets = (cells - cells[0]) * len(lengths)
        self._marks = np.zeros(self._cell_offsets[-1] + len(lengths), bool)

    def marked(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row and cell of every mark, in batches."""
        for start in range(0, len(self._marks), _MARKS_AT_ONCE):
            found = np.flatnonzero(self._marks[start : start + _MARKS_AT_ONCE])
            cells, rows = np.divmod(found + start, len(self._lengths))
            yield rows, cells + self._first_cell

    def search(self, columns: range, half: range, shifts: list[int]) -> None:
        """Probe ``columns`` for segments followed by their ``half`` segment at any of ``shifts``."""
        index = self._index(
            columns.start - self._strip.sway, columns.stop + self._strip.sway, half
        )
        for entries in index.common():
            self._marks[self._cells(entries)] = True
        # A segment always matches itself, so use it as a probe only if its key is duplicated.
        duplicates = (self._among(columns, entries) for entries in index.twins())
        probes = chain(duplicates, self._probes(index, columns, half, shifts))
        for hits in rebatch_columns(self._hits(index, probes)):
            self._follow(hits)

    def _rows(self, addresses: np.ndarray) -> np.ndarray:
        return addresses & (1 << self._row_bits) - 1

    def _columns(self, addresses: np.ndarray) -> np.ndarray:
        return (addresses & (1 << self._address_bits) - 1) >> self._row_bits

    def _cells(self, addresses: np.ndarray) -> np.ndarray:
        return self._cell_offsets.take(self._columns(addresses)) + self._rows(addresses)

    def _among(self, columns: range, entries: np.ndarray) -> np.ndarray:
        """Return the entries that belong to a query string and start within ``columns``."""
        starts = self._columns(entries)
        is_query = self._lengths.take(self._rows(entries)) <= self._strip.longest_own
        return entries.compress(
            is_query & (starts >= columns.start) & (starts < columns.stop)
        )

    def _index(self, start: int, end: int, half: range) -> _BloomIndex:
        """Index the segments that start in columns ``[start, end)``."""
        columns = self._segment_columns(start, end)
        size = int(np.count_nonzero(columns >= 0, axis=1).take(self._kinds).sum())
        slot_bits = min(
            (size // 2 + 1).bit_length(), 63 - _TAG_BITS - self._address_bits
        )

        entries = np.empty(size, np.int64)
        offset = 0
        batch_size = _BATCH_SIZE // columns.shape[1] + 1
        for row in range(0, len(self._lengths), batch_size):
            starts = columns.take(self._kinds[row : row + batch_size], axis=0)
            cells = np.flatnonzero(starts >= 0)
            rows = cells // columns.shape[1] + row
            starts = starts.take(cells)
            heads = self._read(rows, starts)
            fits_in_word = half.stop <= 16
            tails = (
                heads >> 4 * half.start
                if fits_in_word
                else self._read(rows, starts + half.start)
            )
            keys = _hashes(heads, self._strip.width, slot_bits + _TAG_BITS)
            keys ^= _hashes(tails, len(half), slot_bits) << _TAG_BITS
            addresses = starts << self._row_bits | rows
            entries[offset : offset + len(keys)] = (
                keys << self._address_bits | addresses
            )
            offset += len(keys)
        return _BloomIndex(entries, slot_bits, self._address_bits)

    def _segment_columns(self, start: int, end: int) -> np.ndarray:
        """Return segment start columns in ``[start, end)`` per distinct length, padded with -1."""
        lengths = self._distinct[:, None]
        num_segments = lengths // self._strip.width
        origins = self._strip.origins(lengths)
        bounds = [
            -(-(origins + column) * num_segments // lengths) for column in (start, end)
        ]
        low, high = np.clip(bounds, 0, num_segments)
        segment_ids = low + np.arange((high - low).max(initial=1))
        return np.where(
            segment_ids < high, segment_ids * lengths // num_segments - origins, -1
        )

    def _probes(
        self, index: _BloomIndex, columns: range, half: range, shifts: list[int]
    ) -> Iterator[np.ndarray]:
        """Yield non-segment substrings that start in ``columns`` and pass the Bloom filters."""
        low = half.start + shifts[0]
        high = half.start + shifts[-1] + len(columns)
        read_columns = np.arange(high) + columns.start
        batch_size = _BATCH_SIZE // len(columns) + 1
        words = self._words[read_columns[0] >> 4 : (read_columns[-1] >> 4) + 2]
        char_offset = read_columns[0] & 15
        segments = self._segment_columns(columns.start, columns.stop)
        is_unindexed = np.ones((len(self._distinct), len(columns)), bool)
        is_unindexed[
            np.nonzero(segments >= 0)[0], segments[segments >= 0] - columns.start
        ] = False

        for start in range(0, len(self._seeking), batch_size):
            rows = self._seeking[start : start + batch_size]
            query_words = words.take(rows, axis=1)[:, None]
            block = query_words[:-1] >> _NIBBLE_SHIFTS
            block |= query_words[1:] << 64 - _NIBBLE_SHIFTS
            block = block.reshape(-1, len(rows))[char_offset:]

            keys = _hashes(
                block[: len(columns)], self._strip.width, index.slot_bits + _TAG_BITS
            )
            tails = _hashes(block[low:high], len(half), index.slot_bits)
            heads = keys >> _TAG_BITS
            masks = _get_bloom_masks(keys)
            for offset, shift in enumerate(shifts):
                shifted = tails[offset : offset + len(columns)]
                passes = (
                    index.filters.take(heads ^ shifted, mode="clip") & masks == masks
                )
                if shift == 0:
                    passes &= is_unindexed.take(self._kinds.take(rows), axis=0).T
                cells = np.flatnonzero(passes)
                column, row = np.divmod(cells, len(rows))
                probe_keys = (
                    keys.take(cells) ^ shifted.take(cells) << _TAG_BITS
                ) << self._address_bits
                yield probe_keys | column + columns.start << self._row_bits | rows.take(
                    row
                )

    def _hits(
        self, index: _BloomIndex, probes: Iterator[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield the address pair of each hit between two strings, unless both are already marked."""
        for (batch,) in rebatch_columns((arr[None] for arr in probes), height=1):
            batch.sort()
            starts, sizes = index.find(batch)
            self._marks[self._cells(batch[sizes >= _COMMON_THRESHOLD])] = True
            for hits in index.hits(batch, starts, sizes * (sizes < _COMMON_THRESHOLD)):
                is_pending = ~np.logical_and(*self._marks.take(self._cells(hits)))
                yield hits.compress(
                    is_pending & np.not_equal(*self._rows(hits)), axis=1
                )

    def _follow(self, hits: np.ndarray) -> None:
        """Extend each hit and mark both sides if its run is valid.

        A run stays valid while each additional edit covers another segment. ``reach`` holds the
        furthest offset on each diagonal for the current number of edits.
        """
        rows = self._rows(hits)
        columns = self._columns(hits)
        lengths = self._lengths.take(rows)
        width = self._strip.width
        positions = columns + self._strip.origins(lengths)
        shift = positions[0] - positions[1]
        length_diff = lengths[0] - lengths[1]
        is_valid = abs(shift) + abs(length_diff - shift) <= self._edits(lengths[1])
        is_valid &= (
            (length_diff >= 0)
            & (positions[1] >= 0)
            & (positions[1] + width <= lengths[1])
        )

        reach = np.full((1, len(is_valid)), width)
        target = RUN_SEGMENTS * width
        for num_edits in range(RUN_SEGMENTS):
            hits = hits.compress(is_valid, axis=1)
            reach = reach.compress(is_valid, axis=1)
            reach = self._slid(self._rows(hits), self._columns(hits), reach, target)
            furthest = reach.max(axis=0)
            self._marks[self._cells(hits[:, furthest >= target])] = True
            is_valid = (furthest >= (num_edits + 1) * width) & (furthest < target)
            padded = np.pad(reach + 1, [(2, 2), (0, 0)])
            reach = np.maximum(padded[:-2] - 1, np.maximum(padded[1:-1], padded[2:]))

    def _slid(
        self, rows: np.ndarray, columns: np.ndarray, reach: np.ndarray, target: int
    ) -> np.ndarray:
        """Extend each ``reach`` over matching characters until ``target``."""
        cursors = columns[:, None] + reach
        cursors[1] += np.arange(len(reach))[:, None] - len(reach) // 2
        match_len = self._equal_characters(rows[:, None], cursors)
        diagonals, runs = np.nonzero(match_len == 16)
        cursors, extended = cursors[:, diagonals, runs], reach + match_len
        while len(runs):
            cursors += 16
            match_len = self._equal_characters(rows.take(runs, axis=1), cursors)
            extended[diagonals, runs] += match_len
            active = np.flatnonzero(
                (match_len == 16) & (extended[diagonals, runs] < target)
            )
            cursors, diagonals, runs = (
                arr.take(active, axis=-1) for arr in (cursors, diagonals, runs)
            )
        return extended

    def _equal_characters(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the common prefix length, up to 16 characters, at each pair of positions."""
        diff = np.bitwise_xor(*self._read(rows, columns))
        return np.bitwise_count(~diff & diff - 1) >> 2

    def _read(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Read 16 characters starting at each column; values past the strip are arbitrary."""
        word_idx = (columns >> 4) * len(self._lengths) + rows
        bit_offset = (4 * (columns & 15)).view(np.uint64)
        packed = self._words.take(word_idx, mode="clip") >> bit_offset
        packed |= self._words[1:].take(word_idx, mode="clip") << 64 - bit_offset
        return packed
