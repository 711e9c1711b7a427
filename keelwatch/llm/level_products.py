"""Compute contingency tables of count levels by multiplying indicator matrices.

Counts are one-hot encoded, with a row per term and a column per (group, count) pair, or level. The
Gram matrix of that encoding gives, for any two groups, the number of terms with each combination
of counts. Any distance that is additive over terms can be computed from it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of output cells and input terms per matrix product. Sums of fewer than 2 ** 24
# ones are exact in single precision.
PRODUCT_CELLS = 1 << 19
TERMS_PER_BLOCK = 1 << 12


class Levels(NamedTuple):
    """The group and a representative term for each indicator column of a block of terms."""

    group: np.ndarray
    term: np.ndarray


def iter_contingency_tables(
    counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[Levels, Levels, np.ndarray]]:
    """Yield the left levels, right levels and their contingency table for each block of terms.

    ``counts`` has a row per term and a column per group; ``left`` and ``right`` are group indices.
    Terms of similar frequency are batched together to minimise the number of indicator columns.
    """
    by_frequency = np.argsort(counts.sum(axis=1))
    blocks = np.split(by_frequency, range(0, len(counts), TERMS_PER_BLOCK))[1:]
    while blocks:
        terms = blocks.pop()
        (left_levels, left_codes), (right_levels, right_codes) = (
            _columns(counts, terms, groups) for groups in (left, right)
        )
        if (
            len(left_levels.group) * len(right_levels.group) > PRODUCT_CELLS
            and len(terms) > 1
        ):
            blocks += np.array_split(terms, 2)
        else:
            yield left_levels, right_levels, _one_hot(left_codes).T @ _one_hot(
                right_codes
            )


def compute_l1_distances(
    counts: np.ndarray, costs: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise L1 distances between the term costs of ``left`` and ``right`` groups.

    ``costs`` has the same shape as ``counts``. Within a group, equal counts must have equal costs.
    """
    distances = np.zeros((len(left), len(right)), np.int64)
    for left_levels, right_levels, joint_counts in iter_contingency_tables(
        counts, left, right
    ):
        rows, columns = np.nonzero(joint_counts > 0)
        left_costs = costs[left_levels.term, left[left_levels.group]]
        right_costs = costs[right_levels.term, right[right_levels.group]]
        contributions = joint_counts[rows, columns].astype(np.int64) * np.abs(
            left_costs[rows] - right_costs[columns]
        )
        np.add.at(
            distances.ravel(),
            left_levels.group[rows] * len(right) + right_levels.group[columns],
            contributions,
        )
    return distances


def _columns(
    counts: np.ndarray, terms: np.ndarray, groups: np.ndarray
) -> tuple[Levels, np.ndarray]:
    """Return the distinct levels and the indicator column index of each (term, group) pair."""
    level_keys = counts[np.ix_(terms, groups)] * len(groups) + np.arange(len(groups))
    _, first_indices, codes = np.unique(
        level_keys, return_index=True, return_inverse=True
    )
    return Levels(
        first_indices % len(groups), terms[first_indices // len(groups)]
    ), codes.reshape(level_keys.shape)


def _one_hot(codes: np.ndarray) -> np.ndarray:
    indicators = np.zeros((len(codes), codes.max(initial=-1) + 1), np.float32)
    np.put_along_axis(indicators, codes, 1, axis=1)
    return indicators
