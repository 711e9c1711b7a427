"""Vectorised text handling inside tasks. Many lists are kept as their values and offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 20


class RaggedArray(NamedTuple):
    """List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The list that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def of(self, index: int) -> np.ndarray:
        """The values of one list."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where lists of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(np.asarray(sizes), dtype=np.int64)])


def positions_within_lists(offsets: np.ndarray) -> np.ndarray:
    """The position of each value within its own list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """An Arrow list for each row of a matrix."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def released(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Return freed memory after each batch; a reused worker would else keep all it ever had."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into about ``slice_bytes``, which bounds working memory.

    ``column`` holds each row's text, its list of numbers, or its size in bytes.
    """
    for batch in released(batches):
        sizes = batch[column]
        if pa.types.is_list(sizes.type):
            sizes = (
                sizes.value_lengths().fill_null(0).to_numpy()
                * sizes.type.value_type.byte_width
            )
        elif not pa.types.is_integer(sizes.type):
            sizes = pc.binary_length(sizes)
        firsts = np.unique(
            sizes_to_offsets(sizes)[:-1] // slice_bytes, return_index=True
        )[1]
        for start, end in pairwise([*firsts, batch.num_rows]):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def is_space(characters: np.ndarray) -> np.ndarray:
    """Which bytes or code points are ASCII white space."""
    return (characters == 0x20) | ((characters >= 0x09) & (characters <= 0x0D))


def concat_utf8(strings: pa.Array) -> bytes:
    """The UTF-8 of all strings, end to end."""
    wide = strings.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [wide.offset, wide.offset + len(wide)]
    ]
    return data[start:end].to_pybytes() if end > start else b""


def code_points(strings: pa.Array) -> RaggedArray:
    """The code points of each string."""
    values = np.frombuffer(concat_utf8(strings).decode().encode("utf-32-le"), np.uint32)
    return RaggedArray(values, sizes_to_offsets(pc.utf8_length(strings)))


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` divides the words into texts."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """A 64-bit hash of each word."""
        return RaggedArray(
            _hash_spans(self.data, self.starts, self.ends - self.starts), self.offsets
        )

    def strings(self) -> pa.Array:
        """All words in order."""
        cuts = pa.py_buffer(
            np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        )
        buffers = [None, cuts, pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), 2 * len(self.starts), buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def split_words(strings: pa.Array, lower: bool = False, is_gap=is_space) -> WordSpans:
    """The runs between the bytes that ``is_gap`` picks, with A-Z in ``lower`` case if asked."""
    data = concat_utf8(strings).lower() if lower else concat_utf8(strings)
    bounds = sizes_to_offsets(pc.binary_length(strings))
    inside = np.concatenate([[False], ~is_gap(np.frombuffer(data, np.uint8)), [False]])
    edge = inside[1:] != inside[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(edge & inside[1:])
    ends = np.flatnonzero(edge & inside[:-1])
    return WordSpans(data, starts, ends, np.searchsorted(starts, bounds))


def hash_words(strings: pa.Array) -> RaggedArray:
    """A 64-bit hash of each run between ASCII white space, with A-Z in lower case."""
    return split_words(strings, lower=True).hashes()


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans that are not empty, eight bytes at a time."""
    eight_at = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    offsets = sizes_to_offsets((lengths + 7) >> 3)
    place = positions_within_lists(offsets)
    lanes = eight_at[np.repeat(starts, np.diff(offsets)) + 8 * place]
    lanes[offsets[1:] - 1] <<= ((-lengths & 7) << 3).view(np.uint64)
    mixed = mix64(lanes + GOLDEN_GAMMA * (place + 1).view(np.uint64))
    return mix64(np.add.reduceat(mixed, offsets[:-1]) + lengths.view(np.uint64))


def hash_shingles(strings: pa.Array, size: int) -> tuple[RaggedArray, np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words, and how often each occurs.

    A text with fewer words has them all as its one shingle, and a text without words has none.
    """
    words = hash_words(strings)
    n_words = words.sizes()
    offsets = sizes_to_offsets(np.maximum(n_words - size + 1, n_words > 0))
    firsts = np.repeat(words.offsets[:-1], np.diff(offsets)) + positions_within_lists(
        offsets
    )
    hashes = np.zeros(len(firsts), np.uint64)
    for step in range(size):
        following = words.values.take(firsts + step, mode="clip")
        following[offsets[:-1][(n_words > 0) & (n_words <= step)]] = 0
        hashes = mix64(hashes + following)
    return count_values_per_list(RaggedArray(hashes, offsets))


def count_values_per_list(lists: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Sort each list in place, and return its distinct values and how often each occurs."""
    values, offsets = lists
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    news = np.flatnonzero(is_new)
    return RaggedArray(values[news[:-1]], np.searchsorted(news, offsets)), np.diff(news)
