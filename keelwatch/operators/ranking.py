"""Exact ranks and quantiles, computed from histograms so that no group is sorted in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelwatch.functions.sql import exprs, quote_identifier, quote_identifiers
from keelwatch.operators.joins import join_on
from keelwatch.operators.running import with_running_aggregate

_BINS_PER_DOUBLING = 64


def _cumulative_histogram(
    df: DataFrame, keys: Sequence[str], column: str, *aggregates: str
) -> DataFrame:
    """Compute the ``frequency`` and cumulative counts for each key and ``value``.

    ``before`` counts the key's smaller non-null values, and ``overall`` all its non-null values.
    The running sum uses logarithmic buckets, which suit any scale and bound the bucket count.
    """
    histogram = df.groupBy(
        *quote_identifiers(keys), expr(f"{quote_identifier(column)} AS value")
    ).agg(*exprs("count(*) AS frequency", *aggregates))
    cumulative = with_running_aggregate(
        histogram,
        keys,
        slice_by=f"floor(sign(value) * log2(1D + abs(value)) * {_BINS_PER_DOUBLING})",
        order_by="value",
        combine="sum",
        value="IF(value IS NULL, 0, frequency)",
    )
    return cumulative.withColumn("before", expr("coalesce(before, 0)"))


def with_rank(df: DataFrame, column: str, rank_as: str) -> DataFrame:
    """Add a global descending rank by a numeric column: 1 plus the count of larger values."""
    ranks = _cumulative_histogram(df, [], column).selectExpr(
        f"value AS {quote_identifier(column)}",
        f"overall - before - IF(value IS NULL, 0, frequency) + 1 AS {quote_identifier(rank_as)}",
    )
    return join_on(df, ranks, [column])


def describe_distribution(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Summarize a numeric column per key: ``present``, ``missing``, ``mean``, ``max``, percentiles.

    Percentiles use the nearest-rank method: the smallest value with at least that percentage of
    values at or below it.
    """
    scaled_cumulative_count = "(before + frequency) * 100"
    percentile_exprs = (
        f"min(IF({scaled_cumulative_count} >= overall * {percent:d}, value, NULL)) AS {quote_identifier(name)}"
        for name, percent in percentiles.items()
    )
    return (
        _cumulative_histogram(df, keys, column)
        .groupBy(*quote_identifiers(keys))
        .agg(
            *exprs(
                "max(overall) AS present",
                "sum(frequency) - max(overall) AS missing",
                "try_divide(sum(value * frequency), max(overall)) AS mean",
                "max(value) AS max",
                *percentile_exprs,
            )
        )
    )


def area_under_roc(df: DataFrame, score_column: str, label_column: str) -> float | None:
    """Compute ROC AUC: the probability that a positive row scores higher than a negative row.

    Ties count as half. Return ``None`` unless both classes are present.
    """
    histogram = _cumulative_histogram(
        df, [], score_column, f"count_if({quote_identifier(label_column)}) * 1D AS hits"
    )
    rank_sum = "sum(hits * (before + (frequency + 1) / 2))"
    u_statistic = f"{rank_sum} - sum(hits) * (sum(hits) + 1) / 2"
    return histogram.selectExpr(
        f"try_divide({u_statistic}, sum(hits) * sum(frequency - hits))"
    ).first()[0]
