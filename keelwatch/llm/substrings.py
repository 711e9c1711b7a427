"""Remove every passage that occurs more than once in a corpus.

A window is a sequence of consecutive words, so a corpus has about as many windows as words.
Grouping them all would shuffle many times the corpus size, so a count-min sketch prefilters them:

1. Documents are hash-partitioned into parts of bounded size, and each part sketches its windows.
2. The sketches are merged per shard. Each part receives the subset of its addresses with an
   estimated count above one. The sketch never underestimates, so there are no false negatives.
3. A second pass computes digests for only these candidate windows and groups by digest. Candidates
   that occur once are false positives; the rest are duplicates.

Finding the false positives instead of the duplicates needs only an aggregation. This avoids skew:
even a passage shared by a third of all documents never has its occurrences collected in one task.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from keelwatch.functions.sql import exprs
from keelwatch.llm import count_min
from keelwatch.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    sizes_to_offsets,
    positions_within_lists,
    slice_batches,
    split_words,
)
from keelwatch.llm.corpus import (
    document_key,
    sanitize_text,
    texts,
    unnest_document,
    nest_document,
)
from keelwatch.operators.joins import broadcast_if_within_bytes
from keelwatch.sources.scratch import materialize, workspace

WINDOW_WORDS = 35
PART_BYTES = 8 << 20

# Only used to size the sketch. Shorter words cause more false positives but don't affect results.
_BYTES_PER_WORD = 6
_ADDRESSES_SCHEMA = "part long, shard long, addresses array<int>"
_CANDIDATES_SCHEMA = (
    "key struct<doc_id: long, digest: binary>, copies long,"
    " starts array<int>, highs array<long>, lows array<long>"
)


def dedup_substrings(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``spans`` per row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    falls in a window that also occurs elsewhere in the input, including in the same document. All
    occurrences are removed. ``spans`` holds the removed ranges as zero-based word indices, with
    ``end`` exclusive. Whitespace after a removed word is removed too; all other whitespace is kept.

    Null text is treated as empty, and text shorter than a window is unchanged. Duplicate rows count
    as repeated occurrences, and IDs may be duplicated or null.
    """
    return _with_remaining_text(docs, window_words).selectExpr(
        "CAST(doc.doc_id AS long) AS doc_id",
        "remaining.text",
        "remaining.n_words",
        "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed",
        "spans",
    )


def drop_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the same words as :func:`dedup_substrings`, preserving all input columns.

    Documents with every word removed are dropped. Those with none removed are returned unchanged.
    """
    deduped = _with_remaining_text(docs, window_words)
    retained = deduped.filter(
        "NOT exists(spans, span -> span.end - span.start = remaining.n_words)"
    )
    return unnest_document(
        retained, expr("IF(size(spans) = 0, doc.text, remaining.text)")
    )


def find_repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return the ``key`` and repeated word ``spans`` of each document that has any."""
    with workspace(docs.sparkSession, "substrings") as checkpoint:
        candidate_windows = find_candidate_windows(docs, window_words)
        candidates = checkpoint(
            candidate_windows.withColumn("owner", monotonically_increasing_id())
        )
        with_false_positives = candidates.select("owner", "key", "starts").join(
            checkpoint(_find_false_positives(candidates)), "owner", "left"
        )
        starts = "array_except(starts, coalesce(false_alarms, array())) AS starts"
        duplicates = checkpoint(
            with_false_positives.selectExpr("key", starts).filter("size(starts) > 0")
        )
        return materialize(
            duplicates.select("key", _merge_windows_into_spans(window_words)), "spans"
        )


def find_candidate_windows(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the windows the sketch flags as possible duplicates, for each document that has any.

    Each row holds the document's ``key`` and number of ``copies``. For each window, ``starts`` has
    its first word index, and ``highs`` and ``lows`` have the halves of its 128-bit BLAKE2 digest.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    total_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    num_shards = total_bytes // (_BYTES_PER_WORD * count_min.ITEMS_PER_SHARD) + 1
    make_windows = partial(_Windows, window_words, num_shards)

    part = pmod(xxhash64("doc_id", "text"), lit(total_bytes // PART_BYTES + 1))
    eligible_docs = texts(docs.filter(octet_length("text") >= 2 * window_words - 1))
    partitioned = eligible_docs.withColumn("part", part).repartition("part")
    distinct_docs = partitioned.groupBy("part", "doc_id", "text").agg(
        expr("count(*) AS copies")
    )

    sketches = distinct_docs.groupBy("part").applyInArrow(
        lambda rows: _build_sketch(make_windows, rows), _ADDRESSES_SCHEMA
    )
    sketch_hits = sketches.groupBy("shard").applyInArrow(_merge, _ADDRESSES_SCHEMA)
    keyed = distinct_docs.select("part", document_key(), "copies", "text")
    cogrouped = keyed.groupBy("part").cogroup(sketch_hits.groupBy("part"))
    return cogrouped.applyInArrow(
        lambda rows, hits: _select_candidates(make_windows, rows, hits),
        _CANDIDATES_SCHEMA,
    )


class _Windows:
    """Sliding word windows over an array of texts, with their ``starts`` and sketch ``locations``."""

    def __init__(self, width: int, num_shards: int, strings: pa.Array):
        self._width = width
        self._words = split_words(strings)
        hashes = self._words.hashes()
        offsets = sizes_to_offsets(np.maximum(hashes.sizes() - width + 1, 0))
        self.starts = RaggedArray(positions_within_lists(offsets), offsets)
        self._firsts = self.starts.values + np.repeat(
            hashes.offsets[:-1], self.starts.sizes()
        )
        self.locations = count_min.hash_to_locations(
            _rolling(hashes.values, width)[self._firsts], num_shards
        )

    def digests(self, indices: np.ndarray) -> np.ndarray:
        """Hash each selected window's words, joined by single spaces, into two longs."""
        words = self._words.strings()
        space = pa.scalar(" ", pa.large_string())
        word_list = pa.LargeListArray.from_arrays([0, len(words)], words)
        joined = pc.binary_join(word_list, space)[0].as_buffer().to_pybytes()
        offsets = sizes_to_offsets(self._words.ends - self._words.starts + 1)
        first_words = self._firsts[indices]
        bounds = zip(
            offsets[first_words].tolist(),
            (offsets[first_words + self._width] - 1).tolist(),
        )
        digests = [
            blake2b(joined[start:end], digest_size=16).digest() for start, end in bounds
        ]
        return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T


def _rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every ``width`` consecutive values using prefix sums."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(hashes))),
        out=prefix_sums[1:],
    )
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return mix64(window_sums * np.cumprod(np.broadcast_to(inverse, len(window_sums))))


def _build_sketch(make_windows, part: pa.Table) -> pa.Table:
    locations = []
    for batch in slice_batches(part.to_batches(), "text"):
        windows = make_windows(batch["text"])
        is_duplicate = np.repeat(batch["copies"].to_numpy() > 1, windows.starts.sizes())
        locations += [windows.locations, windows.locations[is_duplicate]]
    shards, shard_starts, addresses = count_min.build_sparse_sketch(
        np.concatenate(locations)
    )
    address_lists = pa.ListArray.from_arrays(
        np.append(shard_starts, len(addresses)), addresses.view(np.int32)
    )
    part_ids = np.full(len(shards), part["part"][0].as_py())
    return pa.table({"part": part_ids, "shard": shards, "addresses": address_lists})


def _merge(sketches: pa.Table) -> pa.Table:
    """Filter each of a shard's sketches to the addresses with a merged count estimate above one."""
    address_lists = sketches["addresses"].combine_chunks()
    addresses = address_lists.flatten().to_numpy()
    hit_indices = np.flatnonzero(
        count_min.merge_and_estimate_counts(addresses.view(np.uint32)) > 1
    )
    offsets = np.searchsorted(
        hit_indices, sizes_to_offsets(address_lists.value_lengths())
    )
    hit_lists = pa.ListArray.from_arrays(offsets, addresses[hit_indices])
    hits = sketches.select(["part", "shard"]).append_column("addresses", hit_lists)
    return hits.filter(np.diff(offsets) > 0)


def _select_candidates(make_windows, part: pa.Table, hits: pa.Table) -> pa.Table:
    address_lists = hits["addresses"].combine_chunks()
    shards = np.repeat(hits["shard"].to_numpy(), address_lists.value_lengths())
    hit_locations = pa.array(
        shards << 32 | address_lists.flatten().to_numpy().view(np.uint32)
    )

    def select_batch_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows = make_windows(batch["text"])
        indices = np.flatnonzero(pc.is_in(windows.locations, hit_locations))
        offsets = np.searchsorted(indices, windows.starts.offsets)
        rows = batch.select(["key", "copies"])
        columns = windows.starts.values[indices].astype(np.int32), *windows.digests(
            indices
        )
        for name, values in zip(("starts", "highs", "lows"), columns):
            rows = rows.append_column(name, pa.ListArray.from_arrays(offsets, values))
        return rows.filter(np.diff(offsets) > 0)

    return pa.Table.from_batches(
        map(select_batch_candidates, slice_batches(part.to_batches(), "text"))
    )


def _find_false_positives(candidates: DataFrame) -> DataFrame:
    """Return the start indices of each ``owner``'s candidate windows that occur only once."""
    windows = candidates.selectExpr(
        "owner", "copies", "inline(arrays_zip(starts, highs, lows))"
    )
    digest_counts = windows.groupBy("highs", "lows").agg(
        *exprs(
            "sum(copies) AS occurrences", "min(owner) AS owner", "min(starts) AS start"
        )
    )
    singletons = digest_counts.filter("occurrences = 1")
    return singletons.groupBy("owner").agg(expr("collect_list(start) AS false_alarms"))


def _merge_windows_into_spans(width: int) -> Column:
    """Merge overlapping or adjacent windows into word spans. ``starts`` must be ascending."""
    first_starts = (
        f"filter(starts, (at, i) -> coalesce(at - get(starts, i - 1) > {width}, true))"
    )
    last_starts = (
        f"filter(starts, (at, i) -> coalesce(get(starts, i + 1) - at > {width}, true))"
    )
    span = f"(opening, closing) -> struct(opening AS start, closing + {width} AS end)"
    return expr(f"zip_with({first_starts}, {last_starts}, {span}) AS spans")


def _with_remaining_text(docs: DataFrame, window_words: int) -> DataFrame:
    @arrow_udf("text string, n_words long")
    def remove_spans_udf(strings: pa.Array, spans: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": strings, "spans": spans})], "text"
        )
        return pa.concat_arrays(
            [_remove_spans(batch["text"], batch["spans"]) for batch in batches]
        )

    repeated_spans = broadcast_if_within_bytes(
        find_repeated_spans(docs, window_words), "96 + 32 * size(spans)"
    )
    df = nest_document(docs, document_key()).join(repeated_spans, "key", "left")
    df = df.withColumn("spans", coalesce("spans", array()))
    return df.withColumn(
        "remaining", remove_spans_udf(sanitize_text("doc.text"), "spans")
    )


def _remove_spans(strings: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Return each text with its word spans removed, along with its original word count."""
    words = split_words(strings)
    text_offsets = sizes_to_offsets(pc.binary_length(strings))
    row_indices = np.repeat(np.arange(len(spans)), spans.value_lengths())
    span_starts, span_ends = (
        words.offsets[row_indices] + field.to_numpy()
        for field in spans.flatten().flatten()
    )
    word_starts = np.append(words.starts, len(words.data))
    byte_ranges = np.stack(
        [
            word_starts[span_starts],
            np.minimum(word_starts[span_ends], text_offsets[row_indices + 1]),
        ],
        axis=1,
    )

    def iter_retained_slices() -> Iterator[bytes]:
        for start, end in (
            np.concatenate([[0], byte_ranges.ravel(), text_offsets[-1:]])
            .reshape(-1, 2)
            .tolist()
        ):
            yield words.data[start:end]

    removed_bytes = sizes_to_offsets(byte_ranges[:, 1] - byte_ranges[:, 0])[
        sizes_to_offsets(spans.value_lengths())
    ]
    buffers = (text_offsets - removed_bytes).astype(np.int32), b"".join(
        iter_retained_slices()
    )
    text = pa.StringArray.from_buffers(len(strings), *map(pa.py_buffer, buffers))
    return pa.StructArray.from_arrays(
        [text, np.diff(words.offsets)], ["text", "n_words"]
    )
