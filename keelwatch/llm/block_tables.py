"""Permuted block tables that find all 128-bit fingerprints within a Hamming radius of each other.

If ``e`` differing bits fall into ``e + k`` blocks, at least ``k`` blocks are identical. One table
is built for each choice of ``k`` key blocks, and only fingerprints with the same key are compared
(Manku, Jain and Das Sarma, WWW 2007). A large radius would require too many tables, so the bits are
first split into parts, each with its own tables. By the pigeonhole principle, at least one part
contains no more than its share of the differing bits.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, pairwise
from math import comb
from typing import NamedTuple

import numpy as np

from keelwatch.llm.arrays import mix64, sizes_to_offsets, positions_within_lists
from keelwatch.llm.classes import union_roots

FINGERPRINT_BITS = 128

_PAIR_BATCH_SIZE = 1 << 18
# Above this many pairs per fingerprint, a table likely has a hot bucket of near-duplicates.
_HOT_BUCKET_PAIRS = 16


class TablePlan(NamedTuple):
    """Table layout for a Hamming ``radius``, with ``parts`` parts and ``key_blocks`` per key."""

    radius: int
    parts: int
    key_blocks: int

    def shapes(self) -> Iterator[tuple[int, int, int]]:
        """Yield the start bit, bit count and block count of each part."""
        bounds = [
            (self.radius + 1) * part // self.parts for part in range(self.parts + 1)
        ]
        for low, high in pairwise(bounds):
            start, end = (
                FINGERPRINT_BITS * bound // (self.radius + 1) for bound in (low, high)
            )
            yield start, end - start, high - low - 1 + self.key_blocks

    def keys(self) -> Iterator[tuple[int, ...]]:
        """Yield the blocks of each table's key as bit masks."""
        for offset, bits, blocks in self.shapes():
            bounds = pairwise(
                offset + bits * block // blocks for block in range(blocks + 1)
            )
            masks = [(1 << end) - (1 << start) for start, end in bounds]
            yield from combinations(masks, self.key_blocks)

    def work(self, num_rows: int) -> float:
        """Estimate table entries plus comparisons per row for ``num_rows`` random fingerprints."""
        return sum(
            comb(blocks, self.key_blocks)
            * (1 + num_rows / 2 ** (bits * self.key_blocks / blocks))
            for _, bits, blocks in self.shapes()
        )

    def routes(self, min_bits: int) -> dict[int, list[int]]:
        """Group key masks by their shortest block prefix of at least ``min_bits`` bits.

        A shorter key is its own prefix. One shuffle on a prefix serves all tables that share it.
        """
        masks_by_prefix = defaultdict(list)
        for blocks in self.keys():
            prefixes = (sum(blocks[:count]) for count in range(1, len(blocks)))
            prefix = next(
                (mask for mask in prefixes if mask.bit_count() >= min_bits), sum(blocks)
            )
            masks_by_prefix[prefix].append(sum(blocks))
        return dict(masks_by_prefix)


def plan_tables(radius: int, num_rows: int) -> TablePlan:
    """Return the lowest-cost table plan. Key length grows logarithmically with the row count."""
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"The radius must lie between 0 and {FINGERPRINT_BITS - 1}")
    plans = (
        TablePlan(radius, parts, k)
        for parts in range(1, radius + 2)
        for k in range(1, 13)
    )
    valid = (
        plan
        for plan in plans
        if all(blocks <= bits for _, bits, blocks in plan.shapes())
    )
    return min(valid, key=lambda plan: plan.work(num_rows))


class TableSearch:
    """Groups fingerprints, given as ``high`` and ``low`` halves, into connected components."""

    def __init__(self, high: np.ndarray, low: np.ndarray, radius: int):
        self._high = high.view(np.uint64)
        self._low = low.view(np.uint64)
        self._radius = radius
        self.roots = self._by_class = np.arange(len(high))
        self.comparisons = 0

    def search(self, mask: int) -> None:
        """Compare fingerprints from different components that agree on ``mask``; merge matches."""
        high, low = map(np.uint64, divmod(mask, 1 << 64))
        keys = mix64(mix64(self._high & high) ^ self._low & low)
        max_pairs = np.inf
        rows, starts, counts = self._partners(keys)
        # Link each row to the next component to merge a hot bucket without enumerating its pairs.
        while _HOT_BUCKET_PAIRS * len(rows) < counts.sum() < max_pairs:
            max_pairs = 0.9 * counts.sum()
            self._link(rows[counts > 0], rows[starts[counts > 0]])
            rows, starts, counts = self._partners(keys)

        offsets = sizes_to_offsets(counts)
        bounds = np.unique(
            np.searchsorted(offsets, np.arange(0, offsets[-1], _PAIR_BATCH_SIZE))
        )
        for batch in map(slice, bounds, [*bounds[1:], None]):
            candidates = np.repeat(
                starts[batch], counts[batch]
            ) + positions_within_lists(sizes_to_offsets(counts[batch]))
            self._link(np.repeat(rows[batch], counts[batch]), rows[candidates])

    def _partners(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return rows sorted by key and component, with the start and count of their candidates.

        A row's candidates are the rows with the same key in later components.
        """
        size, width = len(keys), len(keys).bit_length()
        packed = np.sort(
            keys[self._by_class] >> width << width | np.arange(size, dtype=np.uint64)
        )
        rows = self._by_class[packed.view(np.int64) & (1 << width) - 1]
        keys = packed >> width
        roots = self.roots[rows]
        key_changed = keys[1:] != keys[:-1]
        starts = _run_ends(key_changed | (roots[1:] != roots[:-1]))
        return rows, starts, _run_ends(key_changed) - starts

    def _link(self, left: np.ndarray, right: np.ndarray) -> None:
        self.comparisons += len(left)
        high, low = (
            np.bitwise_count(half[left] ^ half[right])
            for half in (self._high, self._low)
        )
        if (is_match := high + low <= self._radius).any():
            self.roots = union_roots(
                self.roots, np.stack([left[is_match], right[is_match]])
            )
            self._by_class = np.argsort(self.roots)


def _run_ends(differs_from_next: np.ndarray) -> np.ndarray:
    ends = np.append(np.flatnonzero(differs_from_next), len(differs_from_next)) + 1
    return np.repeat(ends, np.diff(ends, prepend=0))
