"""Compute SimHash fingerprints and cluster those within a Hamming radius of each other.

Fingerprints follow Charikar (STOC 2002); the tables are in :mod:`keelwatch.llm.block_tables`.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    conv,
    expr,
    posexplode,
    substring,
)

from keelwatch.functions.sql import exprs
from keelwatch.llm.arrays import GOLDEN_GAMMA, mix64, hash_shingles, slice_batches
from keelwatch.llm.block_tables import FINGERPRINT_BITS, TableSearch, plan_tables
from keelwatch.llm.classes import (
    find_connected_components,
    with_component_min,
    with_component_labels,
)
from keelwatch.llm.corpus import sanitize_text
from keelwatch.operators.joins import broadcast_if_within_bytes
from keelwatch.sources.scratch import Keep, materialize, workspace

# Maximum fingerprints in a bucket for one task. Larger buckets are split into chunks of this size.
BUCKET_ROWS = 1 << 18

_HEX_DIGITS = FINGERPRINT_BITS // 4


def fingerprint(text: Column | str, shingle_size: int = 2) -> Column:
    """Compute the 128-bit SimHash of the full text, as lowercase hex.

    Terms are shingles of ``shingle_size`` words, with A-Z lowercased. Each contributes to every bit
    with the sign given by its hash and the weight ``1 + floor(log2(occurrences))``. The sums are
    integers, so fingerprints are deterministic across machines. A tied bit is 0, as are all bits
    of a null or blank text.
    """

    @arrow_udf("string")
    def simhash(strings: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": strings})], "text")
        fingerprints = (
            row
            for batch in batches
            for row in _compute_fingerprints(batch["text"], shingle_size)
        )
        return pa.array([row.tobytes().hex() for row in fingerprints], pa.string())

    return simhash(sanitize_text(text))


def _compute_fingerprints(strings: pa.Array, shingle_size: int) -> np.ndarray:
    terms, occurrences = hash_shingles(strings, shingle_size)
    weights = np.frexp(occurrences)[1].astype(np.float64)
    bin_offsets = terms.owners() * 256
    signs = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
    bit_sums = []
    for hashes in (terms.values, mix64(terms.values + GOLDEN_GAMMA)):
        # Aggregate weights by byte value first to handle eight bits in a single pass.
        for byte in hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T:
            byte_weights = np.bincount(
                bin_offsets + byte, weights, minlength=256 * len(strings)
            )
            bit_sums.append(byte_weights.reshape(-1, 256) @ signs)
    return np.packbits(np.hstack(bit_sums) > 0, axis=1)


def hamming_distance(column: str, other: str) -> Column:
    """Count the bits that differ between two fingerprint columns."""

    def parse_bits(col_name: str, position: int) -> Column:
        return conv(substring(col_name, position, 8), 16, 10).cast("long")

    diffs = (
        parse_bits(column, pos).bitwiseXOR(parse_bits(other, pos))
        for pos in range(1, _HEX_DIGITS, 8)
    )
    return sum(map(bit_count, diffs))


def hamming_similarity(column: str, other: str) -> Column:
    """Return the fraction of equal bits in two fingerprint columns (about 0.5 if unrelated)."""
    return 1 - hamming_distance(column, other) / FINGERPRINT_BITS


def cluster_fingerprints(fingerprints: DataFrame, radius: int = 20) -> DataFrame:
    """Assign each distinct ``fingerprint`` a ``class_id``: its component's minimum ``doc_id``.

    Fingerprints are connected if they differ in at most ``radius`` bits, with no false negatives.
    The default is wide enough for near-duplicates: texts that share 80% of their five-word shingles
    differ in about 12 +/- 4 bits, and unrelated ones in about 64.

    Each fingerprint is shuffled as two longs, partitioned only by the leading blocks of the keys.
    The receiving task sorts its bucket by each table's key in turn.

    Null fingerprints are dropped. ``class_id`` is null only if every ID in the component is null.
    """

    def build_half_expr(start: int) -> str:
        parse_template = "bigint(conv(substring(fingerprint, {}, 8), 16, 10))"
        return f"({parse_template.format(start)} << 32) | {parse_template.format(start + 8)}"

    with workspace(fingerprints.sparkSession, "simhash") as checkpoint:
        grouped = fingerprints.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
        distinct = grouped.agg(F.min("doc_id").alias("doc_id"))
        half_exprs = f"{build_half_expr(1)} AS high", f"{build_half_expr(17)} AS low"
        distinct = checkpoint(
            distinct.selectExpr(
                "*", "monotonically_increasing_id() AS node", *half_exprs
            )
        )
        edges = checkpoint(
            _build_edges(distinct.select("node", "high", "low"), radius, checkpoint)
        )
        labeled = with_component_min(
            with_component_labels(
                distinct, checkpoint(find_connected_components(edges, checkpoint))
            ),
            "doc_id",
        )
        return materialize(
            labeled.selectExpr("fingerprint", "first AS class_id"), "classes"
        )


def _build_edges(nodes: DataFrame, radius: int, checkpoint: Keep) -> DataFrame:
    """Build ``(src, dst)`` edges that span every connected component.

    A bucket is too large for one task only if it contains a dense cluster. Most of that cluster is
    within the radius of any one member, the pivot, so pairs within this core are never compared.
    """
    num_rows = nodes.count()
    routes = plan_tables(radius, num_rows).routes(
        (4 * num_rows // BUCKET_ROWS).bit_length()
    )
    members = nodes.select("*", _explode_buckets(list(routes)))

    bucket_sizes = members.groupBy("route", "bucket").agg(
        *exprs("count(*) AS size", "min(node) AS node")
    )
    pivots = checkpoint(bucket_sizes.filter(f"size > {BUCKET_ROWS}")).join(
        nodes, "node"
    )
    pivots = checkpoint(
        pivots.selectExpr("route", "bucket", "struct(node, high, low) AS pivot")
    )
    in_core = f"bit_count(high ^ pivot.high) + bit_count(low ^ pivot.low) <= {radius} AS in_core"
    skewed_buckets = members.join(
        broadcast_if_within_bytes(pivots, 96), ["route", "bucket"]
    )
    skewed_buckets = skewed_buckets.selectExpr("*", in_core).groupBy(*pivots.columns)
    core_chunks = f"ceil(count_if(in_core) / {BUCKET_ROWS}) AS cores"
    other_chunks = f"ceil(count_if(NOT in_core) / {BUCKET_ROWS}) AS others"
    skewed_buckets = broadcast_if_within_bytes(
        checkpoint(skewed_buckets.agg(*exprs(core_chunks, other_chunks))), 128
    )
    members = members.join(skewed_buckets, ["route", "bucket"], "left").selectExpr(
        "*", in_core
    )

    chunked = members.fillna({"in_core": False, "cores": 0, "others": 1}).filter(
        "others > 0"
    )
    chunked = chunked.selectExpr(
        "*",
        "IF(in_core, others + pmod(hash(node), cores), pmod(hash(node), others)) AS chunk",
        "explode(sequence(0, others + IF(in_core, 0, cores) - 1)) AS partner",
    )
    tile = "xxhash64(bucket, least(chunk, partner), greatest(chunk, partner)) AS tile"
    keys = list(routes.values())
    # Set the count explicitly, or AQE would coalesce partitions by size rather than compute cost.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = chunked.selectExpr("route", tile, *nodes.columns).repartition(
        num_partitions, "route", "tile"
    )
    edges = partitioned.groupBy("route", "tile").applyInArrow(
        lambda bucket: _search(keys, radius, bucket), "src long, dst long"
    )
    return edges.union(members.filter("in_core").select("pivot.node", "node"))


def _explode_buckets(routes: Sequence[int]) -> Column:
    """Explode to one row per ``route``, hashing the masked fingerprint bits into ``bucket``."""
    halves = np.array([divmod(mask, 1 << 64) for mask in routes], np.uint64).view(
        np.int64
    )
    high_masks, low_masks = (
        f"array({', '.join(f'{mask}L' for mask in half)})" for half in halves.T
    )
    hashes = f"zip_with({high_masks}, {low_masks}, (upper, lower) -> xxhash64(high & upper, low & lower))"
    return posexplode(expr(hashes)).alias("route", "bucket")


def _search(keys: Sequence[Sequence[int]], radius: int, bucket: pa.Table) -> pa.Table:
    tables = TableSearch(bucket["high"].to_numpy(), bucket["low"].to_numpy(), radius)
    for mask in keys[bucket["route"][0].as_py()]:
        tables.search(mask)
    nodes = bucket["node"].to_numpy()
    return pa.table({"src": nodes[tables.roots], "dst": nodes}).filter(
        nodes[tables.roots] != nodes
    )
