"""A sharded count-min sketch for detecting possible duplicates.

A fixed-size sketch (Cormode and Muthukrishnan, 2005) eventually saturates and reports every item as
a duplicate. This one uses a shard per few million items, and no machine holds the entire sketch.

An item's hash selects a shard, a block within it, and one counter in each row of the block. The
block and counters form a 32-bit *address*. A partition updates few of a shard's counters, so its
sketch is stored sparsely as the addresses it increments. Counters saturate at two.
"""

from collections.abc import Iterator

import numpy as np

DEPTH = 3
# At this load, the false positive rate for unique items is about 2%.
ITEMS_PER_SHARD = 1 << 22

_ROW_BITS = 4
_COUNTERS_PER_ROW = 1 << 32 - (DEPTH - 1) * _ROW_BITS


def hash_to_locations(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack each item's shard into the upper 32 bits and its address into the lower 32 bits."""
    shard = (hashes >> 32) * np.uint64(num_shards) >> 32
    return (shard << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def build_sparse_sketch(
    locations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-empty shards, their start offsets in the address array, and that array.

    Each address is listed at most twice, so frequent items do not cause skew.
    """
    ordered = np.sort(locations)
    increments = np.concatenate([ordered[:2], ordered[2:][ordered[2:] != ordered[:-2]]])
    shard_offsets = np.flatnonzero(np.diff(increments >> 32, prepend=-1))
    return increments[shard_offsets] >> 32, shard_offsets, increments.astype(np.uint32)


def merge_and_estimate_counts(addresses: np.ndarray) -> np.ndarray:
    """Merge the sparse sketches of one shard and estimate the count of each address.

    An estimate is the minimum of the address's counters: 1, or 2 for two or more. Duplicates are
    never missed.
    """
    estimates = np.full(len(addresses), 2, np.uint8)
    for indices in _cells(addresses):
        counters = np.zeros(_COUNTERS_PER_ROW, np.uint8)
        ordered = np.sort(indices)
        counters[ordered] = 1
        counters[ordered[1:][ordered[1:] == ordered[:-1]]] = 2
        np.minimum(estimates, counters[indices], out=estimates)
    return estimates


def _cells(addresses: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the counter index of every address, one array per sketch row."""
    block = addresses >> DEPTH * _ROW_BITS << _ROW_BITS
    for row in range(DEPTH):
        yield block | addresses >> row * _ROW_BITS & (1 << _ROW_BITS) - 1
