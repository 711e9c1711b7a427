"""Cluster strings by edit distance using a partition-based similarity join.

This is Pass-Join (Li, Deng, Wang and Feng, VLDB 2011). ``k`` edits cannot affect all of ``k + 1``
segments, so one segment of the shorter string occurs intact in the longer, at a nearby position.

The number of probes is cubic in ``k``, so they are shuffled only for strings with a small edit
limit. The rest are partitioned into tiles of similar length, where a task searches their segments
in memory: first to prune most strings cheaply, then to find edges among the remaining candidates.
Length bands that would need several tiles are prefiltered by :mod:`keelwatch.llm.strips`.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise
from math import comb, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from keelwatch.functions.sql import exprs
from keelwatch.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    code_points,
    mix64,
    sizes_to_offsets,
    positions_within_lists,
    slice_batches,
    count_values_per_list,
)
from keelwatch.llm.buckets import find_verified_components
from keelwatch.llm.classes import find_connected_components
from keelwatch.llm.edit_distance import (
    FIRST_BAND,
    batch_within_edit_distance,
    within_edit_distance,
)
from keelwatch.llm.segment_screen import find_candidates
from keelwatch.llm.segment_search import SegmentSearch
from keelwatch.llm.strips import prefilter_members
from keelwatch.operators.frames import empty_frame, small_frame
from keelwatch.operators.joins import broadcast_if_within_bytes
from keelwatch.schemas import BOOLEAN, LONG, build_schema
from keelwatch.sources.scratch import Keep

TILE_BYTES = 64 << 20
# Index hits a tile processes before it is repartitioned: a few seconds of work.
TILE_HITS = 30_000_000
# Approximate cap on the shuffle size of one wave of tiles, as a fraction of the bytes in all bands.
WAVE_SHARE = 0.7

_LEAST_WAVE_BYTES = 128 << 20
# Filtering and indexing this many candidate characters takes about as long as ``TILE_HITS`` hits.
_CHARS_AS_COSTLY = 2 << 20
# Shorter strings still use this much task memory.
_MIN_ROW_BYTES = 200
_PLAN_SCHEMA = build_schema(group=LONG, chunks=LONG, first_tile=LONG)
_TILE_RESULT_SCHEMA = build_schema(
    tile=LONG, is_own=BOOLEAN, src=LONG, dst=LONG, chunks=LONG
)
_FEW_EDITS = 2
_HISTOGRAM_BINS = 32
_QGRAM_SIZE = 12
_VERIFY_BATCH_CHARS = 1 << 19


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance threshold: one edit per ``chars_per_edit`` code points of the shorter string.

    The threshold is uncapped unless ``max_edits`` is set.
    """

    max_edits: int | None = None
    chars_per_edit: int = 10

    def __post_init__(self):
        if (self.max_edits or 0) < 0 or self.chars_per_edit < 2:
            raise ValueError(
                "max_edits must be at least 0, and chars_per_edit at least 2"
            )

    def edits(self, shorter_length):
        """Return the edit limit for each given length of the shorter string."""
        edits = shorter_length // self.chars_per_edit
        return edits if self.max_edits is None else np.minimum(self.max_edits, edits)


def cluster_by_edit_distance(
    strings: DataFrame, tolerance: EditTolerance, keep: Keep
) -> DataFrame:
    """Return a cluster ``label`` for each ``node`` whose ``payload`` is within tolerance of another.

    ``strings`` is a materialized table of distinct strings with long ids and their sizes in
    ``chars`` and ``bytes``. The join has no false negatives.
    """
    if tolerance.max_edits is not None and tolerance.max_edits <= _FEW_EDITS:
        return _cluster_by_probing(strings.select("node", "payload"), tolerance, keep)
    # A pair is routed by the length of its shorter string, so the two length ranges overlap.
    min_long_chars = (_FEW_EDITS + 1) * tolerance.chars_per_edit
    short_strings = strings.filter(f"chars < {min_long_chars + _FEW_EDITS}").select(
        "node", "payload"
    )
    long_strings = strings.filter(f"chars >= {min_long_chars}")
    short_clusters = _cluster_by_probing(
        keep(short_strings), replace(tolerance, max_edits=_FEW_EDITS), keep
    )
    edges = _find_edges_by_tiling(long_strings, tolerance, keep).union(
        short_clusters.select("label", "node")
    )
    return keep(find_connected_components(keep(edges), keep))


def _find_edges_by_tiling(
    strings: DataFrame, tolerance: EditTolerance, keep: Keep
) -> DataFrame:
    """Return ``(src, dst)`` edges that span every cluster.

    Each string is assigned to a length band and replicated to any lower band that could contain a
    match. Bands are first split into tiles by byte size. Near-duplicates are cheap to process, but
    a large group of similar, non-matching strings has quadratic cost. Such a tile reports only its
    candidates and estimated work, and is then repartitioned using that estimate.
    """

    def band_expr(length: str) -> str:
        return f"floor(log({1 + 1 / tolerance.chars_per_edit}D, {length}))"

    own_band = band_expr("chars")
    lowest_band = band_expr(f"chars - chars DIV {tolerance.chars_per_edit + 1}")
    banded = strings.selectExpr(
        "*", f"explode(sequence({lowest_band}, {own_band})) AS group"
    )
    banded = banded.selectExpr("*", f"group = {own_band} AS is_own")
    chunks_expr = (
        f"greatest(2, ceil(2 * sum(greatest(bytes, {_MIN_ROW_BYTES})) / {TILE_BYTES}))"
    )
    banded = prefilter_members(banded, f"{chunks_expr} > 2", tolerance.edits, keep)
    results = _in_tiles(
        banded, chunks_expr, partial(_find_tile_edges, tolerance, TILE_HITS), keep
    )

    edges = results.filter("chunks = 0").select("src", "dst")
    unfinished = results.filter("chunks > 0").selectExpr(
        "tile group", "dst node", "is_own", "chunks"
    )
    if unfinished.isEmpty():
        return edges
    retry_members = keep(
        strings.join(broadcast_if_within_bytes(unfinished, 48), "node")
    )
    results = _in_tiles(
        retry_members, "max(chunks)", partial(_find_tile_edges, tolerance, np.inf), keep
    )
    return edges.union(results.select("src", "dst"))


def _in_tiles(members: DataFrame, chunks: str, search, keep: Keep) -> DataFrame:
    """Hash-partition each ``group`` into chunks and run ``search`` on each chunk pair (a tile).

    ``chunks`` is a SQL aggregate giving a group's chunk count. Each tile runs as its own task.
    Tiles run in waves to bound the size of shuffle files on disk.
    """
    aggregations = (
        f"{chunks} AS chunks",
        "sum(bytes) AS bytes",
        "any(is_own) AS is_home",
    )
    plan = []
    num_tiles = 0
    total_bytes = 1
    shuffle_bytes = 0
    # Safe to collect: there are no more groups than tasks.
    for row in (
        members.groupBy("group").agg(*exprs(*aggregations)).filter("is_home").collect()
    ):
        plan.append({"group": row.group, "chunks": row.chunks, "first_tile": num_tiles})
        num_tiles += comb(row.chunks, 2)
        total_bytes = total_bytes + row.bytes
        shuffle_bytes = shuffle_bytes + (row.chunks - 1) * row.bytes

    plan_df = broadcast(small_frame(members.sparkSession, plan, _PLAN_SCHEMA))
    chunked = members.drop("chunks").join(plan_df, "group")
    chunked = chunked.selectExpr(
        "*",
        "pmod(xxhash64(node, group), chunks) chunk",
        "explode(sequence(0, chunks - 1)) partner",
    )
    high_chunk = "greatest(chunk, partner)"
    tile_expr = f"first_tile + {high_chunk} * ({high_chunk} - 1) DIV 2 + least(chunk, partner) AS tile"
    tiled = chunked.filter("chunk != partner").selectExpr(
        tile_expr, "is_own", "node", "payload"
    )

    num_waves = min(
        int(shuffle_bytes / max(WAVE_SHARE * total_bytes, _LEAST_WAVE_BYTES)) + 1,
        num_tiles,
    )
    results = []
    for wave in range(num_waves):
        wave_df = tiled.filter(f"tile % {num_waves} = {wave}")
        partition_id = expr(f"int(tile DIV {num_waves})")
        partitioned = wave_df.repartitionById(
            len(range(wave, num_tiles, num_waves)), partition_id
        )
        results.append(keep(partitioned.mapInArrow(search, _TILE_RESULT_SCHEMA)))
    return reduce(
        DataFrame.union, results, empty_frame(members.sparkSession, _TILE_RESULT_SCHEMA)
    )


def _find_tile_edges(
    tolerance: EditTolerance, max_hits: float, batches
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's edges.

    If the hit limit is exceeded, yield all candidates with the number of ``chunks`` they need.
    """
    if not (tile := list(batches)):
        return
    tile = pa.concat_batches(tile)
    lengths = pc.utf8_length(tile["payload"]).to_numpy().astype(np.int64)
    order = np.argsort(lengths)
    tile, lengths = tile.take(order), lengths[order]
    pa.default_memory_pool().release_unused()

    edits = tolerance.edits(lengths)
    num_queries = tile["is_own"].true_count
    candidate_rows = (
        find_candidates(tile["payload"], lengths, edits, num_queries)
        if num_queries
        else order[:0]
    )
    tile = tile.take(candidate_rows)
    pa.default_memory_pool().release_unused()
    if num_queries := tile["is_own"].true_count:
        strings = tile["payload"]
        nodes = tile["node"].to_numpy()
        # Repartitioning a tile repeats its indexing, so it only pays off if the hits cost more.
        max_hits *= 1 + int(lengths[candidate_rows].sum()) // _CHARS_AS_COSTLY
        search = SegmentSearch(
            strings,
            edits[candidate_rows],
            EditDistanceMatcher(tolerance, strings),
            max_hits,
        )
        labels = nodes[search.labels(num_queries)]
        # Any two of n chunks contain a fraction 4 / n ** 2 of all pairs.
        chunks = search.skipped_hits and 3 + int(
            2 * sqrt(search.skipped_hits / max_hits)
        )
        columns = (
            tile["tile"],
            tile["is_own"],
            labels,
            nodes,
            np.full(len(nodes), chunks),
        )
        yield pa.record_batch(list(columns), _TILE_RESULT_SCHEMA.names).filter(
            (labels != nodes) | (chunks > 0)
        )


def _cluster_by_probing(
    strings: DataFrame, tolerance: EditTolerance, keep: Keep
) -> DataFrame:
    def build_join_keys(probing: bool) -> DataFrame:
        return strings.mapInArrow(
            partial(_keys, tolerance, probing), "bucket long, node long"
        )

    # A string's probes include its own segments, so the index needs only one node per segment.
    index = keep(
        build_join_keys(probing=False)
        .groupBy("bucket")
        .agg(F.min("node").alias("pivot"))
    )
    candidates = (
        build_join_keys(probing=True).join(index, "bucket").filter("node != pivot")
    )
    matcher_factory = partial(EditDistanceMatcher, tolerance)
    extract_features = partial(_extract_qgram_features, tolerance)
    return find_verified_components(
        candidates, strings, matcher_factory, keep, extract_features
    )


def _keys(tolerance: EditTolerance, probing: bool, batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "payload"):
        if segment_hashes := list(
            _segments(code_points(batch["payload"]), tolerance, probing)
        ):
            rows, keys = map(np.concatenate, zip(*segment_hashes))
            yield pa.record_batch(
                {"bucket": keys.view(np.int64), "node": batch["node"].take(rows)}
            )


def _segments(
    strings: RaggedArray, tolerance: EditTolerance, probing: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices with a hash of ``(length, segment number, content)`` for each segment.

    When ``probing``, also hash each substring that could be a segment of a string up to
    ``max_edits`` characters shorter.
    """
    hasher = _SubstringHasher(strings.values)
    for edits in range(1, tolerance.max_edits + 1):
        for length_diff in range(edits + 1 if probing else 1):
            rows = np.flatnonzero(
                tolerance.edits(strings.sizes() - length_diff) == edits
            )
            length = strings.sizes()[rows] - length_diff
            boundaries = strings.offsets[rows] + np.arange(edits + 2)[
                :, None
            ] * length // (edits + 1)
            for segment, (starts, ends) in enumerate(pairwise(boundaries)):
                segment_seed = mix64(
                    (length * (tolerance.max_edits + 1) + segment).view(np.uint64)
                )
                for shift in (
                    _candidate_shifts(edits, length_diff, segment) if probing else [0]
                ):
                    yield rows, mix64(
                        segment_seed + hasher.hashes(starts + shift, ends + shift)
                    )


def _candidate_shifts(edits: int, length_diff: int, segment: int) -> range:
    """Return the relative offsets to probe for a segment (Pass-Join multi-match-aware selection)."""
    remaining_segments = edits - segment
    return range(
        max(-segment, length_diff - remaining_segments),
        min(segment, length_diff + remaining_segments) + 1,
    )


def _extract_qgram_features(
    tolerance: EditTolerance, strings: pa.Array
) -> tuple[RaggedArray, np.ndarray]:
    """Return each string's distinct q-gram hashes and how many its allowed edits can change.

    One edit affects at most ``_QGRAM_SIZE`` q-grams.
    """
    characters = code_points(strings)
    offsets = sizes_to_offsets(np.maximum(characters.sizes() - _QGRAM_SIZE + 1, 0))
    starts = np.repeat(
        characters.offsets[:-1], np.diff(offsets)
    ) + positions_within_lists(offsets)
    qgrams, _ = count_values_per_list(
        RaggedArray(
            _SubstringHasher(characters.values).hashes(starts, starts + _QGRAM_SIZE),
            offsets,
        )
    )
    return qgrams, _QGRAM_SIZE * tolerance.edits(characters.sizes())


class _SubstringHasher:
    """Computes polynomial substring hashes in constant time. A collision only adds a candidate."""

    def __init__(self, characters: np.ndarray):
        powers = np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(characters)))
        self._sums = np.zeros(len(characters) + 1, np.uint64)
        np.cumsum(powers * characters, out=self._sums[1:])
        self._to_end = powers[::-1]
        self._from_end = np.uint64(pow(int(GOLDEN_GAMMA), -len(characters), 1 << 64))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            (self._sums[ends] - self._sums[starts])
            * self._to_end[starts]
            * self._from_end
        )


def _histograms(strings: pa.Array) -> np.ndarray:
    characters = code_points(strings)
    bin_indices = (
        characters.owners() * _HISTOGRAM_BINS + characters.values % _HISTOGRAM_BINS
    )
    counts = np.bincount(bin_indices, minlength=len(strings) * _HISTOGRAM_BINS)
    return counts.astype(np.int32).reshape(-1, _HISTOGRAM_BINS)


class EditDistanceMatcher:
    """Checks whether pairs of strings are within an edit distance tolerance."""

    def __init__(self, tolerance: EditTolerance, strings: pa.Array):
        self._tolerance = tolerance
        self._strings = strings
        self._lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
        batches = slice_batches([pa.record_batch({"text": strings})], "text")
        self._histograms = np.concatenate(
            [_histograms(batch["text"]) for batch in batches]
        )

    def could_match(self, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        """Prefilter pairs by character histogram; an edit changes at most two bins by one each."""
        left_lengths = self._lengths[left]
        right_lengths = self._lengths[right]
        histogram_distance = np.abs(
            self._histograms[left] - self._histograms[right]
        ).sum(axis=1)
        return histogram_distance + np.abs(
            left_lengths - right_lengths
        ) <= 2 * self._tolerance.edits(np.minimum(left_lengths, right_lengths))

    def matches(self, left: int, right: int) -> bool:
        """Return whether the two strings are within the tolerance."""
        left_text = self._strings[left].as_py()
        right_text = self._strings[right].as_py()
        return within_edit_distance(
            left_text,
            right_text,
            int(self._tolerance.edits(min(len(left_text), len(right_text)))),
        )

    def which_match(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Evaluate :meth:`matches` for a batch of pairs."""
        in_order = self._lengths[left] <= self._lengths[right]
        short_rows, long_rows = np.where(in_order, [left, right], [right, left])
        limits = self._tolerance.edits(self._lengths[short_rows])
        if limits.max() > FIRST_BAND:
            return np.array(list(map(self.matches, left, right)))
        results = []
        batch_size = _VERIFY_BATCH_CHARS // int(self._lengths[long_rows].max()) + 1
        for batch_slice in (
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        ):
            texts = (
                self._strings.take(rows[batch_slice]).to_pylist()
                for rows in (short_rows, long_rows)
            )
            results.append(batch_within_edit_distance(*texts, limits[batch_slice]))
        return np.concatenate(results)
