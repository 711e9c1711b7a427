"""Harmonic bin packing of tokenised documents into fixed-capacity sequences.

A chunk longer than ``capacity / (k + 1)`` and at most ``capacity / k`` has size class ``k``, and a
sequence of that class holds exactly ``k`` chunks (Lee and Lee, JACM 1985). A chunk's rank within
its class therefore determines its sequence, so partitions only need to exchange counts.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    transform,
)
from pyspark.sql.types import StructType

from keelwatch.operators.frames import small_frame
from keelwatch.operators.running import with_running_aggregate
from keelwatch.sources.scratch import materialize

_PLAN_SCHEMA = (
    "size_class long, first_sequence long, in_full_sequences long, last_sequence long"
)


def split_into_chunks(
    encoded: DataFrame,
    capacity: int,
    eos_id: int | None = None,
    max_slack: int | None = None,
) -> DataFrame:
    """Split ``(doc_id, ids)`` rows into chunks: ``doc_id, start, length, doc_tokens, ids``.

    ``eos_id``, if given, is appended to every document. Full-length chunks are split off first. If
    the remainder would waste more than ``max_slack`` tokens of its slot in a sequence, it is split
    to fill a slot of the next size class exactly, and the process repeats. ``max_slack`` defaults
    to ``capacity // 64``; set it to ``capacity`` to never split a remainder. Null ``ids`` are
    treated as empty, and an empty document produces no chunks unless ``eos_id`` is set.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    slack = capacity // 64 if max_slack is None else max_slack
    split_lookup = [
        _split_remainder(remainder, capacity, slack) for remainder in range(capacity)
    ]

    suffix = array(*([] if eos_id is None else [lit(eos_id)]))
    ids = concat(coalesce("ids", array()), suffix).cast("array<int>")
    with_sizes = encoded.select(
        col("doc_id").cast("long"), ids.alias("ids")
    ).selectExpr(
        "*", "size(ids) AS size", f"size(ids) - size(ids) % {capacity} AS whole"
    )
    relative_ends = from_json(lit(json.dumps(split_lookup)), "array<array<int>>")[
        expr("size - whole")
    ]
    absolute_ends = transform(relative_ends, lambda end: col("whole") + end)
    bounds = concat(expr(f"sequence(0, whole, {capacity})"), absolute_ends)
    spans_expr = (
        "inline(arrays_zip(bounds, slice(bounds, 2, size(bounds)))) AS (start, end)"
    )
    chunks = with_sizes.withColumn("bounds", bounds).selectExpr(
        "doc_id", "ids", "size", spans_expr
    )
    return chunks.filter("end IS NOT NULL").selectExpr(
        "doc_id",
        "CAST(start AS long) AS start",
        "CAST(end - start AS long) AS length",
        "CAST(size AS long) AS doc_tokens",
        "slice(ids, start + 1, end - start) AS ids",
    )


def _split_remainder(length: int, capacity: int, max_slack: int) -> list[int]:
    """Return the chunk end offsets for a remainder shorter than one sequence."""
    ends, offset = [], 0
    while remaining := length - offset:
        size_class = capacity // remaining
        within_slack = capacity // size_class - remaining <= max_slack
        offset += remaining if within_slack else capacity // (size_class + 1)
        ends.append(offset)
    return ends


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk. ``length`` must be in ``[1, capacity]``.

    Sequences are numbered from 0 and filled contiguously. Other columns are passed through, so drop
    unneeded ones first: the assignment itself shuffles only three numbers per chunk. Duplicate rows
    are separate chunks. Chunks within a size class are assigned in input order. Existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    spark = chunks.sparkSession
    indexed = chunks.selectExpr(
        "struct(*) AS row", "length", f"{capacity} DIV length AS size_class"
    ).withColumns(
        {"worker": spark_partition_id(), "piece": monotonically_increasing_id()}
    )
    indexed = materialize(indexed, "pieces")

    # Safe to collect: there are fewer than 2 * sqrt(capacity) size classes.
    counts = dict(indexed.groupBy("size_class").count().collect())
    plan = small_frame(
        spark, _plan_sequences(counts, capacity), StructType.fromDDL(_PLAN_SCHEMA)
    )
    ranked = with_running_aggregate(
        indexed.drop("row"),
        ["size_class"],
        slice_by="worker",
        order_by="piece",
        combine="sum",
        value="1L",
    ).selectExpr("piece", "length", "size_class", "coalesce(before, 0) AS rank")
    sequence_expr = "if(rank < in_full_sequences, first_sequence + rank DIV size_class, last_sequence)"
    assigned = ranked.join(broadcast(plan), "size_class").selectExpr(
        "*", f"{sequence_expr} sequence_id"
    )
    offset_expr = (
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY piece) - length AS offset"
    )
    positions = assigned.selectExpr("piece", "sequence_id", offset_expr)

    row = col("row").withField("sequence_id", col("sequence_id"))
    row = row.withField("offset", col("offset")).alias("row")
    return (
        indexed.select("piece", "row")
        .join(positions, "piece")
        .select(row)
        .select("row.*")
    )


def _plan_sequences(counts: Mapping[int, int], capacity: int) -> list[dict]:
    """Assign ids to each size class's full sequences and merge partial ones using first fit."""
    if not all(counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    partial_sizes = {k: count % k * (capacity // k) for k, count in counts.items()}
    num_full_sequences = sum(count // k for k, count in counts.items())
    plan = []
    next_sequence_id = 0
    free_space = [capacity] * len(counts)
    for k in sorted(counts, key=lambda k: (-partial_sizes[k], k)):
        bin_idx = next(
            index for index, free in enumerate(free_space) if free >= partial_sizes[k]
        )
        free_space[bin_idx] -= partial_sizes[k]
        plan.append(
            {
                "size_class": k,
                "first_sequence": next_sequence_id,
                "in_full_sequences": counts[k] // k * k,
                "last_sequence": num_full_sequences + bin_idx,
            }
        )
        next_sequence_id += counts[k] // k
    return plan


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``ids`` and chunk ``doc_ids`` and ``lengths``.

    Duplicate rows count once. Rows with a null ``sequence_id``, ``offset`` or ``ids`` are dropped.
    A null ``doc_id`` is preserved, and other columns are ignored.
    """
    sorted_chunks_expr = (
        "sort_array(collect_set(struct(offset, doc_id, length, ids))) AS pieces"
    )
    padding_expr = f"array_repeat({pad_id}, {capacity} - size(flatten(pieces.ids)))"
    return (
        packed_chunks.dropna(subset=["sequence_id", "offset", "ids"])
        .groupBy("sequence_id")
        .agg(expr(sorted_chunks_expr))
        .selectExpr(
            "sequence_id",
            f"concat(flatten(pieces.ids), {padding_expr}) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
