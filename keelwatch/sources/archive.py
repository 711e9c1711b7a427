"""The poll archive: an unpartitioned table, or one with a ``cycle_id=<id>`` partition per poll.

Diffing polls requires the list of cycle IDs. An unpartitioned table must be scanned to get it. A
partitioned table exposes the IDs in its directory names, so the history is diffed in a single scan,
and partition pruning lets one poll be read without scanning the others.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from keelwatch.operators import history
from keelwatch.operators.frames import empty_frame
from keelwatch.operators.joins import MAX_BROADCAST_ROWS
from keelwatch.schemas import POLL
from keelwatch.sources.files import Folder
from keelwatch.sources.tables import read_table

_TABLE = "shipment_snapshots"
_PARTITION_PREFIX = "cycle_id="


class PollArchive:
    """The polls in ``shipment_snapshots.parquet`` of a folder, as they stand when opened."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = _folder(spark, data_dir)
        # List partitions before reading the table, so that the rows include every listed poll.
        self._listed = _list_partition_ids(self._folder)

    @cached_property
    def rows(self) -> DataFrame:
        """The rows of all polls. Empty if there are no polls; raises if the table is missing."""
        if not self._listed and self._folder.exists("") and not self._folder.size(""):
            return empty_frame(self._spark, POLL)
        return read_table(self._spark, self._data_dir, _TABLE)

    def cycle_ids(self) -> list[int]:
        """Return the cycle IDs of all polls in ascending order."""
        return self._listed or sorted(row[0] for row in self.calendar().collect())

    def calendar(self) -> DataFrame:
        """Return the poll calendar; see :func:`keelwatch.operators.history.poll_calendar`."""
        if not self._listed:
            return history.poll_calendar(self.rows)
        calendar = history.calendar_from_ids(self._spark, self._listed)
        return (
            broadcast(calendar) if len(self._listed) <= MAX_BROADCAST_ROWS else calendar
        )

    def first_poll(self) -> DataFrame:
        """Return the rows with the lowest cycle ID."""
        return self._poll(0) if self._listed else history.first_poll(self.rows)

    def last_poll(self) -> DataFrame:
        """Return the rows with the highest cycle ID."""
        return self._poll(-1) if self._listed else history.last_poll(self.rows)

    def _poll(self, index: int) -> DataFrame:
        return self.rows.filter(f"cycle_id = {self._listed[index]}")


def archive_polls(polls: DataFrame, data_dir: str) -> list[int]:
    """Append the polls missing from a partitioned archive, and return their cycle IDs.

    Each poll is staged and then renamed into place, in ascending cycle order. Readers therefore
    never see a partial poll, which would look like a mass deletion, and the call is idempotent.
    """
    folder = _folder(polls.sparkSession, data_dir)
    existing_ids = [
        _parse_cycle_id(name)
        for name in folder.subfolders()
        if name.startswith(_PARTITION_PREFIX)
    ]
    if existing_ids:
        polls = polls.filter(f"cycle_id NOT IN ({', '.join(map(str, existing_ids))})")
    elif folder.holds_rows(""):
        raise ValueError(f"{folder.path} is not partitioned by cycle_id")
    with folder.borrow("_incoming") as temp_path:
        staging_dir = f"{temp_path.rpartition('/')[2]}/polls"
        rebalanced_df = polls.to(POLL).hint("rebalance", "cycle_id")
        rebalanced_df.write.parquet(
            f"{folder.path}/{staging_dir}", partitionBy="cycle_id"
        )
        new_ids = sorted(map(_parse_cycle_id, folder.subfolders(staging_dir)))
        for cycle_id in new_ids:
            folder.rename(
                f"{staging_dir}/{_PARTITION_PREFIX}{cycle_id}",
                f"{_PARTITION_PREFIX}{cycle_id}",
            )
    return new_ids


def _folder(spark: SparkSession, data_dir: str) -> Folder:
    return Folder(spark, f"{data_dir}/{_TABLE}.parquet")


def _parse_cycle_id(name: str) -> int:
    return int(name.removeprefix(_PARTITION_PREFIX))


def _list_partition_ids(folder: Folder) -> list[int]:
    """List the cycle IDs of non-empty partitions. An empty one would look like a mass deletion."""
    names = (name for name in folder.subfolders() if name.startswith(_PARTITION_PREFIX))
    return sorted(_parse_cycle_id(name) for name in names if folder.holds_rows(name))
