"""Pre-filter join inputs to avoid shuffling rows that cannot match.

A broadcast join needs no shuffle, but once the small side exceeds the broadcast threshold, Spark
shuffles the entire large side, however few rows match. In that case a Bloom filter on the join keys
is applied while scanning the large side. It uses two bytes per key, regardless of key width.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bitwise_not, col, expr, get
from pyspark.sql.types import IntegralType

from keelwatch.functions.sql import quote_identifier, quote_identifiers
from keelwatch.operators.joins import join_on

# Sized for 16 million keys. More keys raise the false positive rate but cause no false negatives.
MAX_FILTER_BYTES = 32 << 20

# Each key sets five bits in one 64-bit word. Four keys per word gives a 0.5% false positive rate.
_BITS_PER_KEY = 5
_KEYS_PER_WORD = 4

MAX_PREFIXES = 48
_MAX_PREFIX_LENGTH = 24


class SemiJoinFilter:
    """Filters DataFrames to the rows matching ``table`` on ``keys``, using null-safe equality.

    If ``table`` is too large to broadcast, it is eagerly scanned twice, so it should be cheap to read.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str] | None = None):
        self._table = table
        self._keys = list(keys or table.columns)
        keys_df = table.select(*quote_identifiers(self._keys))
        self._test = None if _will_be_broadcast(table) else bloom_test(keys_df)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows for the matching keys and any false positive keys, without a shuffle.

        The false positive keys are the same for every DataFrame passed to this filter.
        """
        return self.join(df) if self._test is None else df.filter(self._test)

    def join(
        self,
        df: DataFrame,
        how: Literal["inner", "left_semi", "left_anti"] = "left_semi",
        condition: str = "true",
    ) -> DataFrame:
        """Join ``df`` to the table, shuffling only candidate rows. The result is exact."""
        if self._test is None:
            return join_on(df, self._table, self._keys, how, condition)
        joined = join_on(df.filter(self._test), self._table, self._keys, how, condition)
        return joined.union(df.filter(~self._test)) if how == "left_anti" else joined


def bloom_test(keys: DataFrame) -> Column:
    """Build a non-null Bloom filter predicate that tests same-named columns against ``keys``.

    Integer columns also get a min/max range check. It can be pushed down to Parquet and databases,
    which then skip old data if IDs increase over time.
    """
    cast_exprs = (
        f"CAST({quote_identifier(f.name)} AS {f.dataType.simpleString()})"
        for f in keys.schema
    )
    hash_expr = f"xxhash64({', '.join(cast_exprs)})"
    key_count, in_range = _get_count_and_range_predicate(keys)
    num_words = min(key_count // _KEYS_PER_WORD + 1, MAX_FILTER_BYTES // 8)
    word_index = expr(f"int(({hash_expr} >>> {6 * _BITS_PER_KEY}) % {num_words})")
    bit_exprs = (
        f"(1L << int(({hash_expr} >>> {6 * bit}) & 63))" for bit in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(bit_exprs))

    nonzero_words = (
        keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits")).toArrow()
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitset_table = pa.table({"words": pa.ListArray.from_arrays([0, num_words], bitset)})
    unset_bits = bitwise_not(
        get(keys.sparkSession.createDataFrame(bitset_table).scalar(), word_index)
    )
    return in_range & (unset_bits.bitwiseAND(mask) == 0)


def build_prefix_predicate(
    keys: DataFrame, column: str, max_prefixes: int = MAX_PREFIXES
) -> Column:
    """Build a prefix predicate on a string column that matches all of its values in ``keys``.

    Uses the longest prefix length that yields at most ``max_prefixes`` distinct prefixes. The
    predicate is pushed down to Parquet: on a table sorted by the column, a small key set reads only
    nearby pages, and a large one skips old data if keys increase over time. Nulls always pass.
    """
    quoted_col = quote_identifier(column)
    # Invalid UTF-8 cannot round-trip through a literal, so match it with the empty prefix.
    utf8_keys = keys.selectExpr(
        f"if(is_valid_utf8({quoted_col}), {quoted_col}, left({quoted_col}, 0)) AS key"
    )
    utf8_keys = utf8_keys.filter("key IS NOT NULL")
    exploded = utf8_keys.selectExpr(
        "key", f"explode(sequence(0, {_MAX_PREFIX_LENGTH})) AS chars"
    )
    counts = exploded.groupBy("chars").agg(
        expr("count(DISTINCT left(key, chars)) AS prefixes")
    )
    prefix_len = (
        counts.filter(f"prefixes <= {max_prefixes:d}").agg(F.max("chars")).first()[0]
        or 0
    )
    prefixes = utf8_keys.selectExpr(f"left(key, {prefix_len})").distinct().collect()
    key_col = col(quoted_col)
    return reduce(
        or_, (key_col.startswith(prefix) for (prefix,) in prefixes), key_col.isNull()
    )


def _get_count_and_range_predicate(keys: DataFrame) -> tuple[int, Column]:
    """Return the row count and a min/max predicate on the integer columns that have no nulls."""
    int_cols = quote_identifiers(
        f.name for f in keys.schema if isinstance(f.dataType, IntegralType)
    )
    stats_exprs = (
        f"struct(min({name}), max({name}), count({name}))" for name in int_cols
    )
    row_count, *column_stats = keys.selectExpr("count(*)", *stats_exprs).first()
    predicates = ["true" if row_count else "false"]
    for name, (low, high, non_null_count) in zip(int_cols, column_stats):
        if row_count and non_null_count == row_count:
            predicates.append(
                f"{name} IS NOT NULL AND {name} >= {low} AND {name} <= {high}"
            )
    return row_count, expr(" AND ".join(predicates))


def _will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()
