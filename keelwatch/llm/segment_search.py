"""Cluster strings of similar length under a large edit distance threshold, within one task.

Each string is split into fixed-width segments, more of them than its threshold. ``k`` edits leave
``c`` of any ``k + c`` segments intact and near their original position, so only the rarest
``k + c`` generate candidates, and only strings that contain ``c`` of them are verified. There are
no false negatives.
"""

from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from keelwatch.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets
from keelwatch.llm.buckets import Matcher
from keelwatch.llm.classes import union_roots

BLOCK_CHARS = 4 << 20
_HIT_BATCH_SIZE = 1 << 17
_DENSE_HIT_THRESHOLD = 8
_HASH_MASK = np.uint64(0xFFFFFFFF << 32)


class BatchMatcher(Matcher, Protocol):
    """A matcher optimized for verifying pairs in batches."""

    def which_match(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that pass exact verification."""


class _Segments(NamedTuple):
    """Segments of ``rows`` sorted by hash, each with its source row and segment number."""

    rows: np.ndarray
    width: int
    hashes: np.ndarray
    owners: np.ndarray
    numbers: np.ndarray


class _SubstringIndex(NamedTuple):
    """Inverted index of fixed-width substrings: sorted (hash, position) keys and their rows."""

    rows: np.ndarray
    keys: np.ndarray
    holders: np.ndarray


class _Hits(NamedTuple):
    """Index ranges hit by each of ``rows``; a match must appear in ``needed`` of them."""

    rows: np.ndarray
    needed: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def only(self, selection: np.ndarray) -> "_Hits":
        return _Hits(*(column[selection] for column in self))


class SegmentSearch:
    """Clusters length-sorted ``strings`` using the per-string thresholds in ``max_edits``.

    Similar strings that do not match produce a quadratic number of hits. Hits beyond ``max_hits``
    are only counted, in ``skipped_hits``, and the clusters are then incomplete.
    """

    def __init__(
        self,
        strings: pa.Array,
        max_edits: np.ndarray,
        matcher: BatchMatcher,
        max_hits: float = np.inf,
    ):
        self._strings = strings
        self._edits = max_edits
        self._matcher = matcher
        self._hits_left, self.skipped_hits = max_hits, 0
        self._lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
        self._labels = np.arange(len(strings))

    def labels(self, num_queries: int) -> np.ndarray:
        """Return each row's cluster root, using all matches of the first ``num_queries`` rows."""
        lengths, max_edits = self._lengths, self._edits
        # Use 25% more segments than edits so that the most frequent ones can be skipped.
        width = int((lengths // (max_edits + max_edits // 4 + 1))[:num_queries].min())
        segment_blocks = []
        for rows in _split_by_size(lengths, BLOCK_CHARS):
            if rows[0] < num_queries:
                segment_blocks.append(self._segments(rows[rows < num_queries], width))
            get_index = cache(partial(self._index, rows))
            for segments in segment_blocks:
                if (
                    lengths[segments.rows[-1]] + max_edits[segments.rows[-1]]
                    >= lengths[rows[0]]
                ):
                    self._search(segments, get_index)
        return self._labels

    def _hashes(
        self, rows: np.ndarray, width: int, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash matrix of every ``step``-th substring and a mask of non-padding cells."""
        padded = np.array(
            self._strings.take(rows).to_pylist(), f"U{self._lengths[rows[-1]]}"
        )
        characters = padded.view(np.uint32).reshape(len(rows), -1)
        windows = sliding_window_view(characters, width, axis=1)[:, ::step]
        hashes = np.zeros(windows.shape[:2], np.uint64)
        for offset in range(width):
            hashes += windows[:, :, offset]
            hashes *= GOLDEN_GAMMA
        hashes &= _HASH_MASK
        return (
            hashes,
            np.arange(hashes.shape[1]) * step + width <= self._lengths[rows, None],
        )

    def _segments(self, rows: np.ndarray, width: int) -> _Segments:
        hashes, in_bounds = self._hashes(rows, width, step=width)
        order = np.argsort(
            hashes[in_bounds] + np.nonzero(in_bounds)[1].astype(np.uint64)
        )
        row_idx, segment_ids = (
            indices[order].astype(np.int32) for indices in np.nonzero(in_bounds)
        )
        return _Segments(
            rows, width, hashes[row_idx, segment_ids], row_idx, segment_ids
        )

    def _index(self, rows: np.ndarray, width: int) -> _SubstringIndex:
        keys, in_bounds = self._hashes(rows, width, step=1)
        keys += np.arange(keys.shape[1], dtype=np.uint64) * len(rows)
        keys += np.arange(len(rows), dtype=np.uint64)[:, None]
        keys = keys[in_bounds]
        keys.sort()
        return _SubstringIndex(
            rows, keys, keys.astype(np.uint32) % len(rows) + int(rows[0])
        )

    def _hits(self, segments: _Segments, index: _SubstringIndex) -> _Hits:
        """Find the index ranges of each row's rarest segments, within the allowed shift."""
        rows, width, hashes, row_idx, segment_ids = segments
        lengths = self._lengths[rows]
        max_edits = self._edits[rows]
        # A shift of s costs s edits before the segment and |length difference - s| after it.
        min_diff, max_diff = np.clip(
            self._lengths[index.rows[[0, -1]], None] - lengths, 0, max_edits
        )

        def build_keys(shifts: np.ndarray) -> np.ndarray:
            position = np.maximum(shifts[row_idx] + segment_ids * width, 0) * len(
                index.rows
            )
            return hashes + position.view(np.uint64)

        low = build_keys(-((max_edits - min_diff) // 2))
        high = build_keys((max_edits + max_diff) // 2 + 1)
        range_starts = np.searchsorted(index.keys, low)
        found = np.flatnonzero(index.keys.take(range_starts, mode="clip") < high)
        cell = row_idx[found], segment_ids[found]

        counts = lengths // width
        starts = np.zeros((len(rows), counts.max()), np.int64)
        sizes = np.where(
            np.arange(counts.max()) < counts[:, None], 0, len(index.keys) + 1
        )
        starts[cell] = range_starts[found]
        sizes[cell] = np.searchsorted(index.keys, high[found]) - range_starts[found]

        min_hits = np.minimum(counts - max_edits, 2 + max_edits // 16)
        frequency_order = np.argsort(sizes, axis=1)
        starts, sizes = (
            np.take_along_axis(arr, frequency_order, axis=1) for arr in (starts, sizes)
        )
        sizes[np.arange(counts.max()) >= (max_edits + min_hits)[:, None]] = 0
        return _Hits(rows, min_hits, starts, sizes).only(
            np.count_nonzero(sizes, axis=1) >= min_hits
        )

    def _search(self, segments: _Segments, get_index) -> None:
        index = get_index(segments.width)
        hits = self._hits(segments, index)
        totals = hits.sizes.sum(axis=1)
        is_dense = totals > _DENSE_HIT_THRESHOLD * hits.sizes.shape[1]
        # Strings that share a template may have enough narrower segments outside it.
        if totals[is_dense].sum() > len(index.keys):
            width = segments.width // 2 + 1
            narrow_hits = self._hits(
                self._segments(hits.rows[is_dense], width), get_index(width)
            )
            row_idx = np.searchsorted(hits.rows, narrow_hits.rows)
            is_dense[row_idx] = narrow_hits.sizes.sum(axis=1) < totals[row_idx]
            self._follow(narrow_hits.only(is_dense[row_idx]), get_index(width))
            hits = hits.only(~is_dense)
        self._follow(hits, index)

    def _follow(self, hits: _Hits, index: _SubstringIndex) -> None:
        """Verify hits without enumerating the pairs within a large group of near-duplicates."""
        totals = hits.sizes.sum(axis=1)
        # Checking only the first hit of each segment merges most of such a group into one cluster.
        dense_hits = hits.only(totals > _DENSE_HIT_THRESHOLD * hits.sizes.shape[1])
        first_hits = dense_hits._replace(sizes=np.minimum(dense_hits.sizes, 1))
        self._verify(first_hits, index.holders, either_way=True)

        labels = self._labels[hits.rows]
        large_clusters = np.flatnonzero(np.bincount(labels, totals) > len(index.keys))
        for label in large_clusters:
            group = hits.only(labels == label)
            external_idx = np.flatnonzero(
                self._labels[index.holders] != self._labels[label]
            )
            starts, ends = np.searchsorted(
                external_idx, [group.starts, group.starts + group.sizes]
            )
            self._spend(
                group._replace(starts=starts, sizes=ends - starts),
                index.holders[external_idx],
            )
        self._spend(hits.only(~np.isin(labels, large_clusters)), index.holders)

    def _spend(self, hits: _Hits, holders: np.ndarray) -> None:
        cost = int(np.minimum(hits.sizes.sum(axis=1), len(holders)).sum())
        self._hits_left -= cost
        if self._hits_left < 0:
            self.skipped_hits += cost
        else:
            self._verify(hits, holders)

    def _verify(
        self, hits: _Hits, holders: np.ndarray, either_way: bool = False
    ) -> None:
        """Verify a few pairs per row first, since their matches may make the rest redundant."""
        for pairs in _candidates(hits, holders):
            # Every pair is found from its shorter string, which has the lower row index.
            pairs = pairs if either_way else pairs[:, pairs[0] < pairs[1]]
            pairs = pairs[:, np.not_equal(*self._labels[pairs])]
            pairs = pairs[:, self._matcher.could_match(*pairs)]
            limit = 1
            while pairs.size:
                in_batch = (
                    np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
                    < limit
                )
                batch = pairs[:, in_batch]
                remaining = pairs[:, ~in_batch]
                self._labels = union_roots(
                    self._labels, batch[:, self._matcher.which_match(*batch)]
                )
                pairs = remaining[:, np.not_equal(*self._labels[remaining])]
                limit = 8 * limit


def _split_by_size(sizes: np.ndarray, target_size: int) -> list[np.ndarray]:
    """Split the indices of ``sizes`` into contiguous batches of about ``target_size`` each."""
    batch_starts = np.unique(
        sizes_to_offsets(sizes)[:-1] // target_size, return_index=True
    )[1]
    return np.split(np.arange(len(sizes)), batch_starts)[1:]


def _candidates(hits: _Hits, holders: np.ndarray) -> Iterator[np.ndarray]:
    """Yield (query row, indexed row) candidate pairs with enough hits, as two-row matrices."""
    # A repetitive string hits the same rows many times, so pair it with each indexed row once.
    is_repetitive = hits.sizes.sum(axis=1) > len(holders)
    if is_repetitive.any():
        indexed_rows = np.unique(holders)
        yield from (
            np.stack(np.broadcast_arrays(row, indexed_rows))
            for row in hits.rows[is_repetitive]
        )
        hits = hits.only(~is_repetitive)
    for batch in _split_by_size(hits.sizes.sum(axis=1), _HIT_BATCH_SIZE):
        rows, min_hits, starts, sizes = hits.only(batch)
        offsets = sizes_to_offsets(sizes.ravel())
        entry_idx = np.repeat(starts.ravel() - offsets[:-1], sizes.ravel()) + np.arange(
            offsets[-1]
        )
        pair_keys = (
            np.repeat(np.arange(len(rows)) << 32, sizes.sum(axis=1))
            + holders[entry_idx]
        )
        pairs, counts = np.unique(pair_keys, return_counts=True)
        pairs = pairs[counts >= min_hits[pairs >> 32]]
        yield np.stack([rows[pairs >> 32], pairs & 0xFFFFFFFF])
