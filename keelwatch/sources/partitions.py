"""Hash partitioning of stored tables, encoded in folder names.

A ``hash=3_of_16`` folder contains rows whose keys hash to 3 modulo 16; an unpartitioned folder may
contain any key. Partition counts are powers of two, so partitions can be split one at a time.
"""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, lit, pmod, xxhash64

from keelwatch.functions.sql import quote_identifiers

_PARTITION_DIR_PATTERN = re.compile(r"/hash=(\d+)_of_(\d+)$")


class HashPartition(NamedTuple):
    """The partition of keys whose hash modulo ``count`` equals ``remainder``."""

    remainder: int = 0
    count: int = 1

    def among(self, num_partitions: int) -> range:
        """Return the IDs this partition covers out of ``num_partitions`` (at least ``count``)."""
        return range(self.remainder, num_partitions, self.count)


def partition_of(folder: str) -> HashPartition:
    """Parse the hash partition from a folder path. An unpartitioned folder covers all keys."""
    match = _PARTITION_DIR_PATTERN.search(folder)
    return HashPartition(*map(int, match.groups())) if match else HashPartition()


def max_partition_count(folders: Iterable[str]) -> int:
    """Return the highest partition count among the folders, or 1 if there are none."""
    return max((partition_of(folder).count for folder in folders), default=1)


def hash_partition_id(keys: Sequence[str], num_partitions: int) -> Column:
    """Return each row's partition ID: the hash of ``keys`` modulo ``num_partitions``."""
    return pmod(xxhash64(*quote_identifiers(keys)), lit(num_partitions)).alias(
        "remainder"
    )


def write_partitions(
    df: DataFrame, path: str, keys: Sequence[str], num_partitions: int
) -> None:
    """Write one subfolder per non-empty partition. Large partitions are split across tasks."""
    partition_col = format_string(
        f"%d_of_{num_partitions:d}", hash_partition_id(keys, num_partitions)
    )
    rebalanced_df = df.withColumn("hash", partition_col).hint("rebalance", "hash")
    rebalanced_df.sortWithinPartitions("hash", *quote_identifiers(keys)).write.parquet(
        path, partitionBy="hash"
    )
