"""Banded bit-parallel edit distance for a single string pair or a batch of pairs.

This is Myers' bit-vector algorithm on a band of diagonals that moves down one row with each column
(Hyyro, 2003). ``vp`` and ``vn`` hold the positive and negative vertical deltas within the band,
``hp`` and ``hn`` the horizontal ones, and ``d0`` marks cells with a zero diagonal delta.
The distance is tracked along the diagonal that ends in the last cell, on which it never decreases.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Pairs with an edit limit above this are first tried in a narrower band.
FIRST_BAND = 256

_SEGMENT_LENGTH = 4
_COLUMN_BATCH_SIZE = 32
_CELLS_AT_ONCE = 1 << 17


def batch_within_edit_distance(
    short_strings: Sequence[str], long_strings: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Return whether each pair is within its edit limit. The shorter string must come first.

    The bands of all pairs are packed into one big integer, each followed by a padding byte that
    absorbs carries. Each column therefore takes one step for all pairs. Pairs are dropped once
    their result is known.
    """
    short_lengths, long_lengths = (
        np.array(list(map(len, strings))) for strings in (short_strings, long_strings)
    )
    distances = long_lengths - short_lengths
    width = (int(limits.max()) // 8 + 1) * 8
    # Moving to another diagonal and back also costs edits, so ``limit + 1`` diagonals are enough.
    upper_diagonals = np.maximum(limits - distances, 0) // 2
    num_columns = int(short_lengths.max()) + _COLUMN_BATCH_SIZE
    short_codes = _code_matrix(short_strings, num_columns)
    long_codes = _code_matrix(
        ["\0" * n + text for n, text in zip(upper_diagonals, long_strings)],
        num_columns + width,
    )
    long_codes[np.arange(long_codes.shape[1]) < upper_diagonals[:, None]] = 0

    bits = np.arange(width + 8)
    vn = bits < upper_diagonals[:, None]
    band_mask = np.broadcast_to(bits < width, (len(short_lengths), width + 8))
    masks = [
        band_mask & ~vn,
        vn,
        band_mask,
        bits == (upper_diagonals + distances)[:, None],
    ]
    masks, pairs = np.packbits(masks, axis=2, bitorder="little"), np.arange(
        len(short_lengths)
    )
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        is_active = (distances[pairs] <= limits[pairs]) & (start < short_lengths[pairs])
        if not is_active.any():
            break
        masks, pairs, end = (
            masks[:, is_active],
            pairs[is_active],
            start + _COLUMN_BATCH_SIZE,
        )
        windows = sliding_window_view(
            long_codes[pairs, start : end + width - 1], width, axis=1
        )
        matches = (
            windows.transpose(1, 0, 2) == short_codes[pairs, start:end].T[:, :, None]
        )
        match_masks = np.zeros((_COLUMN_BATCH_SIZE, *masks.shape[1:]), np.uint8)
        match_masks[:, :, :-1] = np.packbits(matches, bitorder="little").reshape(
            *matches.shape[:2], -1
        )

        vp, vn, band_mask, diagonal_mask = (
            int.from_bytes(mask.tobytes(), "little") for mask in masks
        )
        packed_counts = 0
        for column in match_masks:
            d0, vp, vn = _next_column(
                int.from_bytes(column, "little"), vp, vn, band_mask
            )
            packed_counts += d0 & diagonal_mask
        masks[:2] = _to_byte_matrix(vp, masks.shape[1:]), _to_byte_matrix(
            vn, masks.shape[1:]
        )
        counts = _to_byte_matrix(packed_counts, masks.shape[1:])
        distances[pairs] += _COLUMN_BATCH_SIZE - _extract_bit_field(
            counts, (upper_diagonals + long_lengths - short_lengths)[pairs]
        )
    return distances <= limits


def _code_matrix(strings: Sequence[str], num_columns: int) -> np.ndarray:
    """Encode strings as code points plus one. Uniform padding leaves distances unchanged."""
    codes = (
        np.array(strings, f"U{num_columns}").view(np.uint32).reshape(-1, num_columns)
        + 1
    )
    return codes.astype(np.min_scalar_type(codes.max()))


def _to_byte_matrix(number: int, shape: tuple[int, int]) -> np.ndarray:
    return np.frombuffer(
        number.to_bytes(shape[0] * shape[1], "little"), np.uint8
    ).reshape(shape)


def _extract_bit_field(byte_matrix: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
    """Extract the small integer that starts at the given bit offset in each row of bytes."""
    low, high = (
        np.take_along_axis(byte_matrix, bit_offsets[:, None] // 8 + [0, 1], axis=1)
        .astype(np.int64)
        .T
    )
    return (high << 8 | low) >> bit_offsets % 8


def _next_column(
    match_mask: int, vp: int, vn: int, band_mask: int
) -> tuple[int, int, int]:
    """Advance one column and return ``d0`` with the updated ``vp`` and ``vn``."""
    d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
    hp = vn | band_mask ^ (d0 | vp)
    hn = d0 & vp
    d0_shifted = d0 >> 1 & band_mask
    return d0, hn | band_mask ^ (d0_shifted | hp), d0_shifted & hp


def within_edit_distance(text: str, other: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most ``limit``."""
    short, long = _strip_common_affixes(*sorted((text, other), key=len))
    # Try narrow bands first, so a long near-duplicate's cost scales with its distance, not its limit.
    band_limit = FIRST_BAND
    while band_limit < limit:
        if _within_band(short, long, band_limit):
            return True
        band_limit *= 4
    return _passes_segment_filter(short, long, limit) and _within_band(
        short, long, limit
    )


def _strip_common_affixes(short: str, long: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    for _ in range(2):
        mismatches = np.not_equal(*_code_matrix([short, long], len(short) + 1))
        mismatches[-1] = True
        prefix_length = mismatches.argmax()
        short = short[prefix_length:][::-1]
        long = long[prefix_length:][::-1]
    return short, long


def _passes_segment_filter(short: str, long: str, limit: int) -> bool:
    """Return whether at most ``limit`` segments of ``short`` lack a nearby match in ``long``.

    Each edit breaks at most one segment.
    """
    missing = (
        long.find(
            short[start : start + _SEGMENT_LENGTH],
            max(start - limit, 0),
            start + _SEGMENT_LENGTH + limit,
        )
        < 0
        for start in range(0, len(short), _SEGMENT_LENGTH)
    )
    return sum(missing) <= limit


def _within_band(short: str, long: str, limit: int) -> bool:
    """Return whether the edit distance is at most ``limit``, using ``limit + 1`` diagonals."""
    distance = len(long) - len(short)
    if distance > limit:
        return False

    upper_diagonals = (limit - distance) // 2
    width = limit + 1
    band_mask = (1 << width) - 1
    diagonal_mask = 1 << upper_diagonals + distance
    vn = (1 << upper_diagonals) - 1
    vp = band_mask ^ vn
    batch_size = _CELLS_AT_ONCE // width + 1
    short_codes, long_codes = _code_matrix(
        [short, "\0" * upper_diagonals + long], len(short) + width
    )
    long_codes[:upper_diagonals] = 0
    windows = sliding_window_view(long_codes, width)
    for start in range(0, len(short), batch_size):
        columns = slice(start, min(start + batch_size, len(short)))
        matches = windows[columns] == short_codes[columns, None]
        for column in np.packbits(matches, axis=1, bitorder="little"):
            d0, vp, vn = _next_column(
                int.from_bytes(column, "little"), vp, vn, band_mask
            )
            distance += not d0 & diagonal_mask
            if distance > limit:
                return False
    return True
