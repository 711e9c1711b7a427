"""Approximate aggregations using bounded-size sketches, and sampling for manual audits."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelwatch.functions.sql import exprs
from keelwatch.functions.times import hours_between
from keelwatch.operators.dedup import top_n_per_key
from keelwatch.operators.history import poll_calendar
from keelwatch.operators.joins import join_on
from keelwatch.schemas import TRACKED_FIELDS

# A theta sketch keeps the 2^14 smallest hashes of a set (at most 256 KB). It is exact up to that
# cardinality and has a 0.8% standard error above it. Unlike HyperLogLog it supports intersection,
# and its estimate after a union is independent of row order.
SKETCH_BITS = 14
# Number of poll sketches shuffled together as one block (at most 8 MB).
POLLS_PER_BLOCK = 32
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Keeps the error in a frequent item's count below 0.04% of the total row count.
FREQUENT_ITEM_COUNTERS = 10_000


def weekly_summaries(log: DataFrame) -> DataFrame:
    """Return the log row count and a theta sketch of changed shipments per carrier and week."""
    week_start = expr("trunc(CAST(logged_at AS DATE), 'week') AS week_start")
    sketch_expr = f"theta_sketch_agg(xxhash64(process_code), {SKETCH_BITS})"
    return log.groupBy("carrier", week_start).agg(
        *exprs("count(*) AS log_rows", f"{sketch_expr} AS sketch")
    )


def estimate_changed_shipments(summaries: DataFrame) -> DataFrame:
    """Estimate distinct changed shipments per carrier and week. A null week is the carrier total."""
    periods = summaries.withColumn(
        "week_start", expr("explode(array(week_start, NULL))")
    )
    estimate_expr = f"theta_sketch_estimate(theta_union_agg(sketch, {SKETCH_BITS}))"
    return periods.groupBy("carrier", "week_start").agg(
        *exprs("sum(log_rows) AS log_rows", f"{estimate_expr} AS shipments")
    )


def poll_summaries(polls: DataFrame) -> DataFrame:
    """Build a theta sketch of the distinct schedules in each poll."""
    # xxhash64 skips nulls, so add null flags to keep (x, NULL) and (NULL, x) from colliding.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in ("process_code", *TRACKED_FIELDS)
    )
    sketch_expr = f"theta_sketch_agg(xxhash64({hash_inputs}), {SKETCH_BITS})"
    return polls.groupBy("cycle_id").agg(expr(f"{sketch_expr} AS sketch"))


def estimate_poll_similarity(
    summaries: DataFrame, polls_per_block: int = POLLS_PER_BLOCK
) -> DataFrame:
    """Estimate the pairwise Jaccard similarity of polls using only their sketches.

    The output is inherently quadratic, with one row per pair. Blocks of polls are paired with an
    equi-join before being exploded, so each sketch is shuffled once per block, not once per pair.
    """
    blocks = (
        summaries.join(poll_calendar(summaries), "cycle_id")
        .groupBy(expr(f"position DIV {polls_per_block:d} AS block"))
        .agg(expr("collect_list(struct(cycle_id, sketch)) AS polls"))
    )
    later_blocks = blocks.selectExpr(
        "polls AS later_polls", "explode(sequence(0, block)) AS block"
    )
    # Intersect with the union so that both estimates use the same sample of hashes.
    intersection = "theta_intersection(either, theta_intersection(earlier, later))"
    return (
        later_blocks.join(blocks, "block")
        .selectExpr("later_polls", "inline(polls) AS (earlier_cycle, earlier)")
        .selectExpr(
            "earlier_cycle", "earlier", "inline(later_polls) AS (later_cycle, later)"
        )
        .filter("earlier_cycle < later_cycle")
        .selectExpr("*", f"theta_union(earlier, later, {SKETCH_BITS}) AS either")
        .selectExpr(
            "earlier_cycle",
            "later_cycle",
            f"theta_sketch_estimate({intersection}) / theta_sketch_estimate(either) AS similarity",
        )
    )


def estimate_delay_quantiles(
    movements: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the hours between planned and actual departure per origin port."""
    delay_expr = hours_between("etd", "confirmed_at")
    fractions = ", ".join(f"{percentile:d} / 100" for percentile in percentiles)
    quantiles_expr = (
        f"percentile_approx({delay_expr}, array({fractions}), {QUANTILE_ACCURACY})"
    )
    labels = ", ".join(f"{percentile:d}L" for percentile in percentiles)
    delay_by_percentile = f"map_from_arrays(array({labels}), delays)"
    return (
        movements.filter("etd IS NOT NULL AND confirmed_at IS NOT NULL")
        .groupBy("origin_id")
        .agg(*exprs("count(*) AS departures", f"{quantiles_expr} AS delays"))
        .selectExpr("*", f"explode({delay_by_percentile}) AS (percent, delay_hours)")
        .select("origin_id", "percent", "departures", "delay_hours")
    )


def frequent_dropped_vessels(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the vessels that were replaced in at least ``min_share`` of all vessel changes.

    The threshold is 10% below ``min_share`` so that sketch error causes no false negatives.
    """
    threshold = 0.9 * min_share
    k = math.ceil(1 / threshold)
    top_k_expr = f"approx_top_k(old_value, {k}, {max(FREQUENT_ITEM_COUNTERS, 50 * k)})"
    return (
        log.filter("field = 'vessel' AND old_value IS NOT NULL")
        .selectExpr(f"{top_k_expr} AS top", "count(*) AS total_rows")
        .selectExpr("inline(top) AS (vessel, estimated_rows)", "total_rows")
        .filter(f"estimated_rows >= {threshold}D * total_rows")
    )


def audit_sample(
    log: DataFrame, samples_per_carrier: int = 20, seed: int = 0
) -> DataFrame:
    """Sample change sets uniformly within each carrier and add inverse-probability weights.

    Change sets are ranked by a hash of their key and the seed, so the sample is deterministic.
    """
    change_sets = log.select("carrier", "process_code", "cycle_id").distinct()
    hash_order = (
        f"xxhash64({seed:d}L, carrier, process_code, cycle_id), process_code, cycle_id"
    )
    sampled = top_n_per_key(
        change_sets, ["carrier"], hash_order, samples_per_carrier
    ).drop("position")
    population_sizes = change_sets.groupBy("carrier").agg(
        expr("count(*) AS population")
    )
    return join_on(sampled, population_sizes, ["carrier"]).selectExpr(
        "*", f"population / least(population, {samples_per_carrier:d}) AS weight"
    )
