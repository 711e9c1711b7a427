"""Build a Merkle manifest of a dataset: a root hash over all rows and an inclusion proof per row.

Each group of rows, such as a language, has its own tree, and the group roots are the leaves of a
top-level tree. Each level is built with a pivot: conditional aggregates put a parent's children
into one column per slot. Concatenating the columns gives the parent's SHA-256 input, and omitting
a child's own slot gives that child's siblings.

Levels are batched into tiers, whose subtrees have bounded size. Each tier takes one shuffle to build
and one join to propagate proofs, regardless of skew between groups. Everything runs in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    transform,
)

from keelwatch.functions.sql import exprs, quote_identifier
from keelwatch.operators.joins import broadcast_if_within_bytes, join_on
from keelwatch.sources.scratch import Keep, materialize, workspace

# Maximum number of input nodes per tier root, unless the fanout itself is larger.
TIER_NODES = 64

_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class MerkleLayout:
    """Merkle tree settings: leaves hash ``columns``, with one tree per ``group``, sorted by ``key``."""

    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    fanout: int = 2

    def __post_init__(self):
        if self.fanout < 2:
            raise ValueError("fanout must be at least 2")

    @property
    def tier_levels(self) -> int:
        """The number of levels built without a shuffle between them."""
        return max(1, sum(self.fanout**levels <= TIER_NODES for levels in range(1, 64)))

    @property
    def tier_span(self) -> int:
        """The number of input nodes per tier root."""
        return self.fanout**self.tier_levels


@dataclass(frozen=True)
class Manifest:
    """Two tables that can be persisted: the ``leaves``, and the ``blocks`` that hold their proofs."""

    leaves: DataFrame
    blocks: DataFrame
    layout: MerkleLayout = MerkleLayout()

    def root(self) -> str | None:
        """Return the root hash of the dataset, or ``None`` if it has no rows."""
        first_row = self.blocks.select("root").first()
        return first_row and first_row.root

    def proofs(self) -> DataFrame:
        """Return the ``key``, ``leaf``, ``subroot``, ``root`` and ``proof`` of each row.

        A proof has one step per level, from leaf to root. Each step holds the concatenated digests
        of the siblings ``before`` the node and of those ``after`` it.
        """
        return self._with_proofs(self.leaves)

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each of the :meth:`proofs` by recomputing the root from the row with its key.

        Adds ``folded_root``, the recomputed root, and ``verified``, whether it matches the stored
        root. A missing row has a null ``folded_root`` and fails. For duplicate keys, an unchanged
        row is preferred, then the one with the smallest digest. Use :meth:`unlisted` for new keys.
        """
        current_leaves = (
            _build_leaves(df, self.layout).selectExpr("key", "digest").distinct()
        )
        current_leaves = materialize(current_leaves, "leaves")
        match_candidates = current_leaves.selectExpr("*", "digest AS same")
        min_digests = current_leaves.groupBy("key").agg(expr("min(digest) AS other"))
        joined = join_on(self.leaves, match_candidates, ["key", "digest"], "left")
        joined = join_on(joined, min_digests, ["key"], "left").selectExpr(
            "*", "coalesce(same, other) AS now"
        )
        recomputed = self._with_proofs(joined, "now").withColumn(
            "folded_root", compute_root_from_proof("now", "proof")
        )
        return recomputed.drop("now").selectExpr(
            "*", "folded_root <=> root AS verified"
        )

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return each ``key`` in ``df`` that is missing from the manifest."""
        return (
            _build_leaves(df, self.layout)
            .select("key")
            .subtract(self.leaves.select("key"))
        )

    def _with_proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        proofs = _propagate_proofs(leaves, self.blocks, self.layout)
        return proofs.selectExpr(
            "key", "digest AS leaf", "subroot", "root", "proof", *extra_cols
        )


def build_manifest(df: DataFrame, layout: MerkleLayout = MerkleLayout()) -> Manifest:
    """Build a Merkle manifest of all rows. Digests are stored and concatenated as lowercase hex.

    Each run of ``fanout`` consecutive nodes is hashed into a parent, including a final run of just
    one node, until only the root remains. A single leaf is therefore its own root. Groups are
    sorted by the bytes of their string value, and null is a separate group that sorts first.

    Null keys also sort first. Every row becomes a leaf, including duplicates, and rows that share
    a key are ordered by digest. An empty table has no root and no proofs.
    """
    with workspace(df.sparkSession, "manifest") as checkpoint:
        leaves = _with_positions(
            _build_leaves(df, layout), ["key", "digest"], checkpoint
        )
        leaves = materialize(leaves, "leaves")
        tiers = _build_tiers(leaves, layout, checkpoint)
        subroots = tiers[-1].selectExpr("'' AS tree", "tree AS key", "digest")
        subroots = checkpoint(_with_positions(subroots, ["key"], checkpoint))
        top_tiers = _build_tiers(subroots, layout, checkpoint)

        proofs = top_tiers.pop().selectExpr(
            "*", "digest AS root", f"{_EMPTY_PROOF} AS proof"
        )
        for nodes in reversed([subroots, *top_tiers]):
            proofs = _propagate_proofs(nodes, proofs, layout)
        proofs = proofs.selectExpr("key AS tree", "digest AS subroot", "root", "proof")
        proofs = join_on(tiers.pop(), proofs, ["tree"])
        for nodes in reversed(tiers):
            proofs = _propagate_proofs(nodes, proofs, layout)
        return Manifest(leaves, materialize(proofs, "blocks"), layout)


def leaf_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of the columns, each encoded as ``<bytes>:<value>``, or ``-`` if null.

    The raw bytes are hashed even if they are not valid UTF-8, so that every change is detected.
    """
    values = (col(quote_identifier(name)).cast("string") for name in columns)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root hash from a leaf digest and its inclusion proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(step.before, node, step.after), 256)

    return aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered leaf to root and left to right."""
    siblings = transform(proof, lambda step: concat(step.before, step.after))
    return sha2(array_join(siblings, ""), 256)


def _build_leaves(df: DataFrame, layout: MerkleLayout) -> DataFrame:
    return df.select(
        col(quote_identifier(layout.group)).cast("string").alias("tree"),
        col(quote_identifier(layout.key)).alias("key"),
        leaf_digest(layout.columns).alias("digest"),
    )


def _with_positions(
    nodes: DataFrame, order_by: Sequence[str], checkpoint: Keep
) -> DataFrame:
    """Add each node's zero-based ``position`` in its tree, and the tree's ``width``.

    Nodes are sorted with a range shuffle, so the window only runs over per-partition counts.
    """
    sort_cols = "tree", *order_by, "serial"
    nodes_with_ids = checkpoint(
        nodes.withColumn("serial", monotonically_increasing_id())
    )
    sorted_nodes = nodes_with_ids.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    index_cols = {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    indexed_nodes = checkpoint(sorted_nodes.withColumns(index_cols))
    partition_stats = indexed_nodes.groupBy("tree", "part").agg(
        *exprs("count(*) AS size", "min(serial) AS least")
    )
    offsets = partition_stats.selectExpr(
        "tree",
        "part",
        "sum(size) OVER (PARTITION BY tree ORDER BY part) - size - least AS shift",
        "sum(size) OVER (PARTITION BY tree) AS width",
    )
    offsets = broadcast_if_within_bytes(
        checkpoint(offsets), "64 + coalesce(octet_length(tree), 0)"
    )
    joined = join_on(indexed_nodes, offsets, ["tree", "part"])
    return joined.selectExpr(*nodes.columns, "serial + shift AS position", "width")


def _build_tiers(
    leaves: DataFrame, layout: MerkleLayout, checkpoint: Keep
) -> list[DataFrame]:
    """Return the roots of each tier, lowest first. The last tier has one row per tree.

    ``paths`` holds the proof steps from each of the tier's input nodes up to its tier root.
    """
    max_width = leaves.selectExpr("coalesce(max(width), 1)").first()[0]
    tiers = []
    nodes = leaves
    while not tiers or layout.tier_span ** len(tiers) < max_width:
        block_sql = f"position DIV {layout.tier_span} AS block"
        base_exprs = (
            "tree",
            block_sql,
            "position",
            "width",
            "digest",
            f"array({_EMPTY_PROOF}) AS paths",
        )
        nodes = nodes.selectExpr(*base_exprs).repartition("tree", "block")
        for _ in range(layout.tier_levels):
            nodes = _build_parent_level(nodes, layout.fanout)
        nodes = checkpoint(nodes.drop("block"))
        tiers.append(nodes)
    return tiers


def _build_parent_level(nodes: DataFrame, fanout: int) -> DataFrame:
    """Hash nodes into their parents. A tree already reduced to its root passes through unchanged."""
    slot_cols = [f"slot_{slot}" for slot in range(fanout)]

    def build_pivot_sql(column: str, alias: str) -> list[str]:
        template = f"any_value({column}) FILTER (WHERE position % {fanout} = {{0}}) AS {alias}_{{0}}"
        return [template.format(slot) for slot in range(fanout)]

    def build_concat_sql(columns: Sequence[str]) -> str:
        return f"concat_ws('', {', '.join(columns)})" if columns else "''"

    def build_paths_sql(slot: int) -> str:
        step = f"struct({build_concat_sql(slot_cols[:slot])} AS before, {build_concat_sql(slot_cols[slot + 1 :])} AS after)"
        return f"transform(coalesce(paths_{slot}, array()), path -> concat(path, array({step})))"

    by_parent = nodes.groupBy(
        "tree", "block", expr(f"position DIV {fanout} AS parent"), "width"
    )
    pivoted = by_parent.agg(
        *exprs(*build_pivot_sql("digest", "slot"), *build_pivot_sql("paths", "paths"))
    )
    return pivoted.selectExpr(
        "tree",
        "block",
        "parent AS position",
        f"IF(width > 1, sha2({build_concat_sql(slot_cols)}, 256), slot_0) AS digest",
        f"IF(width > 1, concat({', '.join(map(build_paths_sql, range(fanout)))}), paths_0) AS paths",
        f"(width + {fanout - 1}) DIV {fanout} AS width",
    )


def _propagate_proofs(
    nodes: DataFrame, tier_roots: DataFrame, layout: MerkleLayout
) -> DataFrame:
    """Propagate proofs and root hashes from ``tier_roots`` down to the tier's input nodes."""
    column_renames = {"position": "block", "paths": "ways"}
    block_proofs = tier_roots.drop("digest", "width").withColumnsRenamed(column_renames)
    nodes_with_block = nodes.selectExpr(
        "*", f"position DIV {layout.tier_span} AS block"
    )
    # Use a sort-merge join: proofs compress well, so file size understates their broadcast size.
    joined = join_on(nodes_with_block, block_proofs.hint("merge"), ["tree", "block"])
    proof = expr(f"concat(ways[int(position % {layout.tier_span})], proof)")
    return joined.withColumn("proof", proof).drop("block", "ways")
