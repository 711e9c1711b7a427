"""Graph algorithms implemented as iterative joins and aggregations over ``(src, dst)`` edges.

Intermediate results are checkpointed to the shared scratch directory. This truncates lineage, and
losing an executor costs at most the work since the last checkpoint. Nodes must not be null.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keelwatch.functions.sql import exprs
from keelwatch.operators.frames import empty_frame
from keelwatch.operators.joins import join_on
from keelwatch.sources.scratch import Keep, materialize, workspace

_STEPS_PER_CHECKPOINT = 8
_EDGES_PER_SALT_BUCKET = 100_000
_SALT_BUCKETS_PER_TASK = 20
_RESTART_NODE_ID = "-1L"


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` that shares an edge with another node.

    A component is identified by one of its nodes. In every iteration each node picks a leader among
    itself and its neighbours, and nodes with the same leader merge. Reseeding the hash used to pick
    leaders shrinks the graph by a constant factor each time, so even a long path needs only
    O(log n) iterations (randomised contraction; Boegeholz, Brand and Todor, ICDE 2020).
    Preferring leaders of much higher degree merges a hub with all its neighbours in one iteration.
    """
    undirected_edges = edges.filter("src != dst").selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    with workspace(edges.sparkSession, "components") as keep:
        remaining_edges, leader_mappings = keep(undirected_edges.distinct()), []
        while not remaining_edges.isEmpty():
            leaders = keep(_pick_leaders(remaining_edges, seed=len(leader_mappings)))
            leader_mappings.append(leaders)
            relabelled = join_on(
                remaining_edges, leaders.toDF("src", "new_src"), ["src"]
            )
            relabelled = join_on(relabelled, leaders.toDF("dst", "new_dst"), ["dst"])
            contracted = relabelled.selectExpr(
                "new_src AS src", "new_dst AS dst"
            ).filter("src != dst")
            remaining_edges = keep(contracted.distinct())
        if not leader_mappings:
            return empty_frame(
                edges.sparkSession, remaining_edges.toDF("node", "component").schema
            )

        components = leader_mappings.pop().toDF("node", "component")
        for leaders in reversed(leader_mappings):
            resolved = join_on(
                leaders, components.toDF("leader", "component"), ["leader"], "left"
            )
            components = resolved.selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
        return materialize(components, "components")


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    priority = f"struct(floor(log2(count(*))) AS size, xxhash64({seed}, src) AS lot, src AS node)"
    priorities = edges.groupBy("src").agg(expr(f"{priority} AS priority"))
    candidates = join_on(edges, priorities, ["src"]).selectExpr(
        "explode(array(src, dst)) AS node", "priority"
    )
    return candidates.groupBy("node").agg(expr("max(priority).node AS leader"))


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from ``src`` to ``dst`` for each reachable pair of distinct nodes.

    Once all distances up to ``max_hops`` are known, longer shortest paths are found by extending a
    path of exactly ``max_hops`` with a known one. ``max_hops`` thus doubles in every iteration.
    """
    direct_paths = edges.filter("src != dst").selectExpr("src", "dst", "1L AS hops")
    distances = materialize(direct_paths.distinct(), "hops")
    max_hops = 1
    while not (frontier := distances.filter(f"hops = {max_hops}")).isEmpty():
        extensions = distances.selectExpr(
            "src AS via", "dst", f"hops + {max_hops} AS hops"
        )
        extended_paths = join_on(
            frontier.selectExpr("src", "dst AS via"), extensions, ["via"]
        )
        paths = distances.unionByName(extended_paths.filter("src != dst").drop("via"))
        distances = materialize(
            paths.groupBy("src", "dst").agg(expr("min(hops) AS hops")), "hops"
        )
        max_hops *= 2
    return distances


def longest_path_lengths(edges: DataFrame, label: str) -> DataFrame:
    """Return the ``depth`` and ``lowest`` upstream label of each ``node`` in a DAG.

    ``depth`` is the length of the longest path ending at the node. ``label`` is a SQL expression
    over ``node``, and ``lowest`` is its minimum over the node and its ancestors. Each step
    propagates only from the frontier: after step ``n``, the nodes reached by a path of ``n`` edges.
    """

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(
            *exprs("max(depth) AS depth", "min(lowest) AS lowest")
        )

    with workspace(edges.sparkSession, "chains") as keep:
        distinct_edges = keep(edges.select("src", "dst").distinct())
        nodes = distinct_edges.selectExpr("explode(array(src, dst)) AS node").distinct()
        visited = frontier = keep(
            nodes.selectExpr("node", "0L AS depth", f"{label} AS lowest")
        )
        frontier_size = frontier.count()
        for step in count(1):
            messages = join_on(
                distinct_edges, frontier.withColumnRenamed("node", "src"), ["src"]
            )
            frontier = keep(
                aggregate_by_node(
                    messages.selectExpr("dst node", "depth + 1 depth", "lowest")
                )
            )
            previous_size, frontier_size = frontier_size, frontier.count()
            if frontier_size == 0:
                return materialize(aggregate_by_node(visited), "chains")
            if frontier_size == previous_size:
                raise ValueError("The graph has a cycle")
            visited = visited.union(frontier)
            if step % _STEPS_PER_CHECKPOINT == 0:
                visited = keep(aggregate_by_node(visited))


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    links_per_lane: int = _EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, weighting edges by their ``weight``.

    Restarts and dangling-node scores are both distributed uniformly, so the scores are proportional
    to the solution of ``score = 1 + damping * inflow``, and no step needs a global sum. The 1
    comes from a virtual restart node with a constant score of 1 and an edge to every node.

    Each step scales the L1 error by at most ``damping``, from any starting point. The latest
    residual thus bounds the remaining error, and iteration stops once that is within ``tolerance``.

    Every table here grows with the graph, so none is broadcast, however well its files compress.
    """
    with workspace(edges.sparkSession, "ranks") as keep:
        # Assign numeric ids so the repeated shuffles use compact keys regardless of node type.
        nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
        nodes = keep(
            nodes.selectExpr("node", "monotonically_increasing_id() AS id")
        ).hint("merge")
        with _salt_edges(
            _build_transition_edges(edges, nodes, damping), links_per_lane, keep
        ) as links:
            scores = _iterate_until_converged(
                links, damping**_STEPS_PER_CHECKPOINT, tolerance, keep
            )
        return materialize(nodes.join(scores, "id").drop("id"), "ranks")


def _iterate_until_converged(
    links: DataFrame, decay: float, tolerance: float, keep: Keep
) -> DataFrame:
    """Run batches of steps until convergence and return the normalized ``score`` of each ``id``.

    Each batch starts from the mix of the last two results that minimizes the residual (Anderson
    acceleration, JACM 1965). Acceleration is permanently disabled if it converges much more slowly
    than plain iteration.
    """
    state = links.filter(f"src = {_RESTART_NODE_ID}").selectExpr(
        "dst", "lanes", "share AS start", "share AS score", "double(NULL) AS change"
    )
    previous_residual, accelerate = math.inf, True
    while True:
        scores = state.selectExpr("dst", "lanes", "start AS score")
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = _propagate_scores(scores, links)
        previous_state = state.selectExpr(
            "dst", "start", "score AS last_score", "change AS last_change"
        )
        scores = scores.join(previous_state.hint("merge"), "dst")
        state = keep(scores.withColumn("change", expr("score - start")))
        node_scores = state.filter(f"dst != {_RESTART_NODE_ID}")
        stats = node_scores.selectExpr(
            "sum(score) AS total",
            "sum(abs(change)) AS moved",
            "try_divide(sum(change * (change - last_change)), sum(pow(change - last_change, 2))) w",
        )
        total, residual, weight = stats.fillna(0).first()
        if residual * decay / (1 - decay) <= tolerance * total:
            return node_scores.select(
                col("dst").alias("id"), (col("score") / total).alias("score")
            )
        previous_residual, accelerate = (
            residual,
            accelerate and residual <= math.sqrt(decay) * previous_residual,
        )
        mixed_score = col("score") + (weight if accelerate else 0) * expr(
            "last_score - score"
        )
        state = state.withColumn("start", mixed_score)


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Build edges between node ids with the ``share`` of the source's score propagated per step."""
    out_weights = edges.groupBy("src").agg(expr("sum(weight) AS outgoing"))
    sources = out_weights.join(nodes.toDF("src", "src_id"), "src").hint("merge")
    indexed_edges = join_on(
        join_on(edges, sources, ["src"]), nodes.toDF("dst", "dst_id"), ["dst"]
    )
    transitions = indexed_edges.selectExpr(
        "src_id", "dst_id", f"{float(damping)}D * weight / outgoing"
    )
    all_node_ids = nodes.select("id").union(
        edges.sparkSession.sql(f"SELECT {_RESTART_NODE_ID}")
    )
    return transitions.union(
        all_node_ids.selectExpr(_RESTART_NODE_ID, "id", "1D")
    ).toDF("src", "dst", "share")


@contextmanager
def _salt_edges(
    links: DataFrame, links_per_lane: int, keep: Keep
) -> Iterator[DataFrame]:
    """Partition edges once by ``(src, lane)``, where ``lane`` is a salt for high-degree sources.

    Each edge also carries its destination's number of salt buckets in ``lanes``.
    """
    links = keep(links)
    bucket_counts = links.groupBy("src").agg(
        expr(f"ceil(count(*) / {links_per_lane}) AS lanes")
    )
    bucket_counts = bucket_counts.hint("merge")
    salted_edges = join_on(links, bucket_counts, ["src"]).withColumn(
        "lane", expr("pmod(hash(dst), lanes)")
    )
    salted_edges = join_on(
        salted_edges.drop("lanes"), bucket_counts.toDF("dst", "lanes"), ["dst"], "left"
    )
    num_partitions = links.count() // (_SALT_BUCKETS_PER_TASK * links_per_lane) + 2
    cached_edges = keep(salted_edges.fillna({"lanes": 1})).repartition(
        num_partitions, "src", "lane"
    )
    cached_edges = cached_edges.sortWithinPartitions("src", "lane").persist()
    try:
        yield cached_edges
    finally:
        cached_edges.unpersist()


def _propagate_scores(state: DataFrame, links: DataFrame) -> DataFrame:
    salted_scores = state.selectExpr(
        "dst AS src", "explode(sequence(0, lanes - 1)) AS lane", "score"
    )
    contributions = links.join(salted_scores.hint("merge"), ["src", "lane"])
    return contributions.groupBy("dst", "lanes").agg(
        expr("sum(share * score) AS score")
    )
