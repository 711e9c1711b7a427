"""Group near-duplicates into connected components, and find the first row of each component."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from keelwatch.operators.graph import connected_components
from keelwatch.operators.joins import join_on
from keelwatch.sources.scratch import Keep

EDGES_PER_TASK = 500_000


def find_connected_components(
    links: DataFrame, checkpoint: Keep, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a component ``label`` for each ``node`` in a materialized ``(src, dst)`` edge table.

    The label is a node in the component. Edges are hashed into bounded partitions that are
    contracted independently, so the iterative joins only see edges between partition roots.
    """
    num_partitions = links.count() // links_per_task + 1
    partitioned = links.withColumn(
        "part", pmod(xxhash64("src", "dst"), lit(num_partitions))
    )
    roots = checkpoint(
        partitioned.groupBy("part").applyInArrow(
            _contract_edges, links.toDF("node", "root").schema
        )
    )
    # A node has at most one root per partition.
    root_edges = roots.selectExpr(
        "node", "root", "min(root) OVER (PARTITION BY node) AS leader"
    )
    components = connected_components(
        root_edges.selectExpr("root AS src", "leader AS dst")
    )
    min_roots = roots.groupBy("node").agg(F.min("root").alias("leader"))
    joined = join_on(
        min_roots, components.toDF("leader", "component"), ["leader"], "left"
    )
    return joined.selectExpr("node", "coalesce(component, leader) AS label")


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes = pa.concat_arrays(
        [*links["src"].chunks, *links["dst"].chunks]
    ).dictionary_encode()
    roots = union_roots(
        np.arange(len(nodes.dictionary)), nodes.indices.to_numpy().reshape(2, -1)
    )
    return pa.table({"node": nodes.dictionary, "root": nodes.dictionary.take(roots)})


def union_roots(roots: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Union the 2 x N edge array ``links`` and return the minimum node in each node's component."""
    roots, endpoints = roots.copy(), roots[links]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return roots


def with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``label`` of each row's ``node``. An isolated node is its own label."""
    labelled = join_on(df, components, ["node"], "left")
    return labelled.withColumn("label", coalesce("label", "node"))


def with_component_min(labelled: DataFrame, order_col: str) -> DataFrame:
    """Add ``first``, the minimum of ``order_col`` among rows with the same label."""
    min_by_label = labelled.groupBy("label").agg(F.min(order_col).alias("first"))
    return join_on(labelled, min_by_label, ["label"])
