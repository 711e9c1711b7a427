"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Signatures follow Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017). The sketch
needs ``O(n + t log t)`` hashes for ``n`` shingles and ``t`` bins instead of MinHash's ``n * t``,
leaves no bin empty even for small sets, and retains Chernoff-style concentration bounds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelwatch.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    matrix_to_list_array,
    hash_shingles,
    slice_batches,
)
from keelwatch.llm.buckets import pair_with_pivots, find_verified_components
from keelwatch.llm.classes import with_component_min, with_component_labels
from keelwatch.llm.corpus import digest, document_key, texts, nest_document
from keelwatch.operators.joins import broadcast_if_within_bytes, join_on
from keelwatch.sources.scratch import Keep, materialize, workspace

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHashConfig:
    """Shingling and LSH settings. ``percent`` is the minimum Jaccard similarity for a match.

    A pair with similarity ``s`` collides in no band with a probability of about
    ``(1 - s ** band_size) ** bands``: one in eight million at the default threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 5


def find_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals ``doc_id``. Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than
    one shingle yields a single shingle. Null or blank text has no shingles and never matches. Every
    match is verified against the full sets of 64-bit shingle hashes.

    Duplicate rows get the same result. Rows with the same id but different text are separate
    documents. ``component_id`` is null only if every id in the component is null.
    """
    with workspace(docs.sparkSession, "minhash") as persist:
        components = with_component_min(
            _label_components(docs, similarity, persist), "doc_id"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles = 0, doc_id, first) AS component_id",
            "n_shingles = 0 OR doc_id <=> first AS kept",
        )
        return materialize(components, "components")


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all their columns.

    Exactly one row is retained per component. Ties on the smallest id are broken by the smallest
    text digest, then arbitrarily. All blank documents are retained.
    """
    with workspace(docs.sparkSession, "minhash") as persist:
        labelled = _label_components(docs, similarity, persist).filter("n_shingles > 0")
        labelled = labelled.selectExpr("label", "struct(doc_id, node AS digest) AS key")
        key_counts = labelled.groupBy("label", "key").count()
        ranked = key_counts.withColumn(
            "rank", expr("struct(key.doc_id IS NULL AS unnamed, key)")
        )
        flagged = with_component_min(ranked, "rank").selectExpr(
            "key", "count", "rank = first AS stays"
        )
        duplicate_keys = materialize(
            flagged.filter("count > 1 OR NOT stays").drop("count"), "copies"
        )

    keyed = nest_document(docs, document_key())
    deduplicated = keyed.join(
        broadcast_if_within_bytes(duplicate_keys.select("key"), 64), "key", "left_anti"
    )
    if not (retained_keys := duplicate_keys.filter("stays")).isEmpty():
        exact_duplicates = join_on(
            keyed, broadcast_if_within_bytes(retained_keys, 64), ["key"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["key"])
        )
    return deduplicated.select("doc.*")


def _label_components(
    docs: DataFrame, similarity: MinHashConfig, persist: Keep
) -> DataFrame:
    """Label each row with its component. Exact duplicates share a ``node``, bucketed only once."""
    corpus = texts(docs).withColumn("node", digest("text"))
    schema = "doc_id long, node binary, n_shingles long, bands array<long>"
    signatures = persist(
        corpus.mapInArrow(partial(_compute_batch_signatures, similarity), schema)
    )
    distinct_nodes = (
        signatures.filter("n_shingles > 0").select("node", "bands").distinct()
    )
    components = find_verified_components(
        pair_with_pivots(
            distinct_nodes.selectExpr("node", "explode(bands) AS bucket"), persist
        ),
        corpus.selectExpr("node", "text AS payload"),
        partial(JaccardMatcher, similarity),
        persist,
        partial(_extract_shingle_features, similarity),
    )
    return with_component_labels(signatures.drop("bands"), components)


def compute_signatures(shingles: RaggedArray, num_bins: int) -> np.ndarray:
    """Compute a signature per set. The fraction of equal bins estimates Jaccard similarity.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the
    earliest round that hits it. After ``num_bins`` rounds, bins are assigned sequentially to fill
    any that are still empty. A set is skipped once its signature is complete.
    """
    signatures = np.full((len(shingles.offsets) - 1, num_bins), _EMPTY_BIN, np.uint64)
    active_rows = np.flatnonzero(shingles.sizes())
    elements = shingles.values
    sizes = shingles.sizes()[active_rows]
    for round_idx, seed in enumerate(
        GOLDEN_GAMMA * np.arange(1, 2 * num_bins + 1, dtype=np.uint64)
    ):
        if not len(active_rows):
            break
        hashes = mix64(elements + seed)
        bins = (
            ((hashes & 0xFFFF) * num_bins >> 16).view(np.int64)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        values = hashes >> 16 | np.uint64(round_idx << 48)
        np.minimum.at(
            signatures.ravel(), np.repeat(active_rows * num_bins, sizes) + bins, values
        )
        if not (
            has_empty_bin := (signatures[active_rows] == _EMPTY_BIN).any(axis=1)
        ).all():
            elements = elements[np.repeat(has_empty_bin, sizes)]
            active_rows = active_rows[has_empty_bin]
            sizes = sizes[has_empty_bin]
    return signatures


def _compute_batch_signatures(
    similarity: MinHashConfig, batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingles, _ = hash_shingles(batch["text"], similarity.shingle_words)
        signatures = compute_signatures(
            shingles, similarity.bands * similarity.band_size
        )
        band_keys = GOLDEN_GAMMA * np.arange(similarity.bands, dtype=np.uint64)
        for band_values in np.hsplit(signatures, similarity.band_size):
            band_keys = mix64(band_keys + band_values)
        columns = (
            batch["doc_id"],
            batch["node"],
            shingles.sizes(),
            matrix_to_list_array(band_keys.view(np.int64)),
        )
        yield pa.record_batch(list(columns), ["doc_id", "node", "n_shingles", "bands"])


def _extract_shingle_features(
    similarity: MinHashConfig, strings: pa.Array
) -> tuple[RaggedArray, np.ndarray]:
    shingles, _ = hash_shingles(strings, similarity.shingle_words)
    return shingles, shingles.sizes() * (100 - similarity.percent) // 100


class JaccardMatcher:
    """Verifies candidate pairs using the Jaccard similarity of their full shingle sets."""

    def __init__(self, similarity: MinHashConfig, strings: pa.Array):
        self._percent = similarity.percent
        self._sets, _ = hash_shingles(strings, similarity.shingle_words)
        self._sizes, hashes = self._sets.sizes(), self._sets.values
        # Each shingle flips one bit, so Hamming distance never exceeds the symmetric difference.
        width = int(self._sizes.mean()) // 16 + 1
        self._bitmaps = np.zeros((len(strings), width), np.uint64)
        flat_indices = self._sets.owners() * width + ((hashes >> 6) % width).view(
            np.int64
        )
        np.bitwise_xor.at(
            self._bitmaps.ravel(), flat_indices, np.uint64(1) << (hashes & 63)
        )

    def could_match(self, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        """Return a mask of pairs whose bitmap upper bound on similarity meets the threshold."""
        bit_counts = np.bitwise_count(self._bitmaps[left] ^ self._bitmaps[right])
        hamming_distance = bit_counts.sum(axis=1, dtype=np.int64)
        total_size = self._sizes[left] + self._sizes[right]
        return 100 * (total_size - hamming_distance) >= self._percent * (
            total_size + hamming_distance
        )

    def matches(self, left: int, right: int) -> bool:
        """Return whether the exact Jaccard similarity meets the threshold."""
        left_set = self._sets.of(left)
        right_set = self._sets.of(right)
        overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
        return 100 * overlap >= self._percent * (
            len(left_set) + len(right_set) - overlap
        )
