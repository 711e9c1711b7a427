"""Compare wide tables by per-key digest, fetching full rows only where the digests differ.

Nearly every key is unchanged between two polls. An eight-byte digest rules out those keys, and it
can be stored so that each version is hashed only once. The remaining keys go through the exact
comparison in :mod:`keelwatch.operators.diff`. A change is missed only on a 64-bit hash collision
between the two versions of the same key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType

from keelwatch.functions.sql import quote_identifier, quote_identifiers, text_literal
from keelwatch.functions.text import to_json_with_nulls
from keelwatch.operators.diff import diff_tables
from keelwatch.operators.frames import require_columns
from keelwatch.operators.joins import broadcast_if_small
from keelwatch.operators.sieve import SemiJoinFilter

DIGEST_COLUMN = "_digest"


def compute_key_digests(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one digest of ``columns`` per key, or null if the key has conflicting duplicates.

    Deduplicating those rows requires all their columns, so it is deferred to the exact comparison.
    """
    require_columns(df, [*keys, *columns], "The table")
    # xxhash64 skips nulls and hashes only raw bits, so include null flags and types explicitly.
    hash_inputs = [
        text_literal(
            " ".join(df.schema[name].dataType.simpleString() for name in columns)
        )
    ]
    for name in columns:
        column = quote_identifier(name)
        is_atomic = isinstance(df.schema[name].dataType, AtomicType)
        hash_inputs += f"{column} IS NULL", (
            column if is_atomic else to_json_with_nulls(f"struct({column})")
        )
    hashed = df.selectExpr(
        *quote_identifiers(keys),
        f"xxhash64({', '.join(hash_inputs)}) AS {DIGEST_COLUMN}",
    )
    digest_expr = f"IF(min({DIGEST_COLUMN}) = max({DIGEST_COLUMN}), min({DIGEST_COLUMN}), NULL) AS {DIGEST_COLUMN}"
    return hashed.groupBy(*quote_identifiers(keys)).agg(expr(digest_expr))


def match_digests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Join two :func:`compute_key_digests` outputs by key, setting ``_same`` where digests match.

    Identically bucketed tables are joined without a shuffle. That requires a plain equi-join, so a
    key containing a null appears once per side and is never marked as unchanged.
    """
    keys = quote_identifiers(old.drop(DIGEST_COLUMN).columns)
    join_condition = expr(" AND ".join(f"earlier.{key} = later.{key}" for key in keys))
    return (
        old.alias("earlier")
        .join(new.alias("later"), join_condition, "full")
        .selectExpr(
            *(f"coalesce(earlier.{key}, later.{key}) AS {key}" for key in keys),
            f"coalesce(earlier.{DIGEST_COLUMN} = later.{DIGEST_COLUMN}, false) AS _same",
        )
    )


def build_changed_key_filter(digest_matches: DataFrame) -> SemiJoinFilter:
    """Build a semi-join filter for the keys that :func:`match_digests` did not mark unchanged."""
    return SemiJoinFilter(
        broadcast_if_small(digest_matches.filter("NOT _same").drop("_same"))
    )


def diff_by_digests(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute :func:`keelwatch.operators.diff.diff_tables` without shuffling unchanged rows.

    Each side is scanned twice, which is worthwhile for wide stored tables with few changes.
    """
    digests = (compute_key_digests(df, keys, columns) for df in (old, new))
    key_filter = build_changed_key_filter(match_digests(*digests))
    return diff_tables(
        key_filter.candidates(old), key_filter.candidates(new), keys, columns
    )
