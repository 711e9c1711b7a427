"""Verify similarity join candidates without enumerating all pairs in a bucket.

The resulting connected components are identical to those from verifying every pair in every bucket:

1. Each bucket member is verified against one member, the pivot. This takes linear time and merges
   most of a group of near-duplicates into one component.
2. Only pairs from different components can still change the result. Buckets with such pairs are
   split into bounded chunks, and each task compares a pair of chunks (a tile). The bucket's largest
   component (the core) is never compared with itself, and a tile returns only edges that merge
   components.

Texts that share only a template would still fill a bucket with singleton components. When a bucket
needs several tiles, members with too many unique features to match any other are therefore pruned
first, which requires only a count.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, octet_length

from keelwatch.functions.sql import exprs
from keelwatch.llm.arrays import RaggedArray, sizes_to_offsets, slice_batches
from keelwatch.llm.classes import find_connected_components, with_component_labels
from keelwatch.operators.joins import broadcast_if_within_bytes, join_on
from keelwatch.sources.scratch import Keep

CHUNK_BYTES = 4 << 20
CHUNK_MEMBERS = 1024

_HOT_BUCKET_CONDITION = "other_chunks > 1"


class Matcher(Protocol):
    """Compares payloads by their index in the array the matcher was built from."""

    def could_match(self, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        """Apply a cheap vectorized prefilter that has no false negatives."""

    def matches(self, left: int, right: int) -> bool:
        """Run the exact similarity check on one pair."""


MatcherFactory = Callable[[pa.Array], Matcher]
# Returns each payload's distinct feature hashes, and how many of them a match may be missing.
FeatureExtractor = Callable[[pa.Array], tuple[RaggedArray, np.ndarray]]


def pair_with_pivots(members: DataFrame, checkpoint: Keep) -> DataFrame:
    """Pair each non-pivot ``(bucket, node)`` row with its bucket's minimum node, the ``pivot``."""
    buckets = members.groupBy("bucket").agg(
        *exprs("min(node) AS pivot", "count(*) AS size")
    )
    pivots = checkpoint(buckets.filter("size > 1").drop("size"))
    return members.join(broadcast_if_within_bytes(pivots, 48), "bucket").filter(
        "node != pivot"
    )


def find_verified_components(
    candidates: DataFrame,
    payloads: DataFrame,
    make_matcher: MatcherFactory,
    checkpoint: Keep,
    extract_features: FeatureExtractor | None = None,
) -> DataFrame:
    """Return the component ``label`` of each ``node`` that matches another in the same bucket.

    ``candidates`` has columns ``(bucket, pivot, node)`` and ``payloads`` has ``(node, payload)``,
    where the payload is string or binary. Both may contain duplicate rows.
    """
    # Checkpoint first: aggregating right after the upstream join would prevent skew splitting.
    candidates = checkpoint(
        checkpoint(candidates.select("bucket", "pivot", "node")).distinct()
    )
    nodes = checkpoint(
        candidates.selectExpr("explode(array(pivot, node)) AS node").distinct()
    )
    payloads = join_on(
        payloads, broadcast_if_within_bytes(nodes, 32), ["node"], "left_semi"
    ).distinct()
    payloads = checkpoint(
        payloads.withColumn("bytes", octet_length("payload").cast("long"))
    )
    edge_schema = candidates.selectExpr("pivot AS src", "node AS dst").schema

    pairs = candidates.select("pivot", "node").distinct().join(payloads, "node")
    pairs = pairs.join(
        payloads.selectExpr("node AS pivot", "payload AS pivot_payload"), "pivot"
    )
    pairs = pairs.withColumn("bytes", expr("bytes + octet_length(pivot_payload)"))
    edges = checkpoint(
        pairs.mapInArrow(partial(_verify_pairs, make_matcher), edge_schema)
    )
    components = checkpoint(find_connected_components(edges, checkpoint))

    share_expr = (
        f"least(1D, greatest(bytes / {CHUNK_BYTES}, 1D / {CHUNK_MEMBERS})) AS share"
    )
    members = candidates.join(
        with_component_labels(payloads.selectExpr("node", share_expr), components),
        "node",
    )
    undecided = checkpoint(_find_unresolved_buckets(members))
    if extract_features and not undecided.filter(_HOT_BUCKET_CONDITION).isEmpty():
        members = checkpoint(
            _prune_unmatchable_members(members, undecided, payloads, extract_features)
        )
        undecided = checkpoint(_find_unresolved_buckets(members))

    by_tile = (
        _seats(members, undecided)
        .join(payloads, "node")
        .groupBy("bucket", "low", "high")
    )
    members_expr = "collect_list(struct(node, label, chunk, payload)) AS members"
    tiles = by_tile.agg(*exprs(members_expr, "sum(bytes) AS bytes"))
    new_edges = checkpoint(
        tiles.mapInArrow(partial(_verify_tiles, make_matcher), edge_schema)
    )
    return (
        components
        if new_edges.isEmpty()
        else checkpoint(find_connected_components(edges.union(new_edges), checkpoint))
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return buckets that span multiple components, with their core and non-core chunk counts."""
    by_component = members.groupBy("bucket", "pivot", "label").agg(
        *exprs("sum(share) AS share", "bit_xor(xxhash64(node)) AS roster")
    )
    buckets = by_component.groupBy("bucket", "pivot").agg(
        *exprs(
            "count(*) AS classes",
            "bit_xor(roster) AS roster",
            "max_by(label, share) AS core",
            "ceil(max(share)) AS core_chunks",
            "ceil(sum(share) - max(share)) AS other_chunks",
        )
    )
    # Near-duplicates collide in many buckets, so deduplicate buckets with identical members.
    return (
        buckets.filter("classes > 1").dropDuplicates(["pivot", "roster"]).drop("pivot")
    )


def _prune_unmatchable_members(
    members: DataFrame,
    undecided: DataFrame,
    payloads: DataFrame,
    extract_features: FeatureExtractor,
) -> DataFrame:
    """Drop hot bucket members that have more unique features than a match may be missing."""

    def explode_features(batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes"):
            features, max_missing = extract_features(batch["payload"])
            rows = pa.record_batch({"node": batch["node"], "spare": max_missing}).take(
                features.owners()
            )
            yield rows.append_column("trait", pa.array(features.values.view(np.int64)))

    members = members.join(
        undecided.selectExpr("bucket", f"{_HOT_BUCKET_CONDITION} AS crowded"), "bucket"
    )
    hot_payloads = payloads.join(
        members.filter("crowded").select("node").distinct(), "node"
    )
    node_type = hot_payloads.schema["node"].dataType.simpleString()
    features = hot_payloads.mapInArrow(
        explode_features, f"node {node_type}, spare long, trait long"
    )
    feature_counts = features.groupBy("trait").agg(
        *exprs("count(*) n", "min(node) node", "min(spare) spare")
    )
    unmatchable = (
        feature_counts.filter("n = 1")
        .groupBy("node", "spare")
        .count()
        .filter("count > spare")
    )
    return members.join(
        unmatchable.selectExpr("node", "true AS crowded"), ["node", "crowded"], "anti"
    )


def _seats(members: DataFrame, undecided: DataFrame) -> DataFrame:
    """Assign members of unresolved buckets to tiles keyed by ``(bucket, low, high)``."""
    chunked = members.join(undecided, "bucket").selectExpr(
        "bucket",
        "node",
        "label",
        "if(label = core, other_chunks + pmod(xxhash64(node), core_chunks),"
        " pmod(xxhash64(node), other_chunks)) AS chunk",
        "explode(sequence(0, other_chunks + if(label = core, 0, core_chunks) - 1)) AS partner",
    )
    tile_exprs = ("least(chunk, partner) AS low", "greatest(chunk, partner) AS high")
    return chunked.selectExpr("bucket", *tile_exprs, "chunk", "node", "label")


def _verify_pairs(make_matcher: MatcherFactory, batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bytes"):
        payloads = pa.concat_arrays(
            [batch["pivot_payload"], batch["payload"]]
        ).dictionary_encode()
        matcher = make_matcher(payloads.dictionary)
        left, right = payloads.indices.to_numpy().reshape(2, -1)
        matched = matcher.could_match(left, right)
        matched[matched] = [
            matcher.matches(*pair) for pair in zip(left[matched], right[matched])
        ]
        yield pa.record_batch({"src": batch["pivot"], "dst": batch["node"]}).filter(
            matched
        )


def _verify_tiles(make_matcher: MatcherFactory, batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bytes"):
        nodes, labels, chunks, payloads = batch["members"].flatten().flatten()
        matcher, chunks = make_matcher(payloads), chunks.to_numpy()
        labels = np.array(labels.dictionary_encode().indices)
        bounds = pairwise(sizes_to_offsets(batch["members"].value_lengths()))
        edges = []
        for (start, end), *sides in zip(
            bounds, batch["low"].to_numpy(), batch["high"].to_numpy()
        ):
            left, right = (
                start + np.flatnonzero(chunks[start:end] == side) for side in sides
            )
            edges += _find_spanning_edges(
                matcher, labels, left, right, diagonal=sides[0] == sides[1]
            )
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"src": nodes.take(src), "dst": nodes.take(dst)})


def _find_spanning_edges(
    matcher: Matcher,
    labels: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    diagonal: bool,
) -> Iterator[tuple[int, int]]:
    """Yield the edges in a tile that merge two components, updating ``labels`` in place."""
    for offset, src in enumerate(left, start=1):
        candidates = right[offset:] if diagonal else right
        candidates = candidates[labels[candidates] != labels[src]]
        for dst in candidates[matcher.could_match(src, candidates)]:
            if labels[dst] != labels[src] and matcher.matches(src, dst):
                labels[labels == labels[dst]] = labels[src]
                yield src, dst
