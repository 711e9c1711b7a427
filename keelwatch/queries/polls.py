"""Diff and history queries over the poll archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keelwatch.jobs import last_known
from keelwatch.operators.dedup import greatest_per_key
from keelwatch.operators.diff import diff_tables
from keelwatch.operators.digests import diff_by_digests
from keelwatch.operators.history import diff_history
from keelwatch.plans import findings, timeline, week_bridge
from keelwatch.schemas import SHIPMENT, TRACKED_FIELDS
from keelwatch.sources.archive import PollArchive, archive_polls
from keelwatch.sources.exports import publish
from keelwatch.sources.file_store import FileStore
from keelwatch.sources.scratch import new_scratch_path, write_table
from keelwatch.sources.tables import read_table


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_snapshots")


def _history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    archive = PollArchive(spark, data_dir)
    return archive.rows, archive.calendar()


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each poll to one row per shipment, with a count of source rows."""
    keys = ["process_code", "cycle_id"]
    return greatest_per_key(_polls(spark, data_dir), keys, count_as="source_rows")


def snapshot_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipments added, removed and retained in each poll."""
    return timeline.membership_history(*_history(spark, data_dir))


def keyed_diff(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("process_code", "carrier"),
    columns: Sequence[str] | None = None,
    use_digests: bool = False,
) -> DataFrame:
    """Diff the first and last polls on ``keys``, comparing all other shipment columns by default.

    ``use_digests`` is faster when few rows differ. It is off by default as the polls are far apart.
    """
    archive = PollArchive(spark, data_dir)
    if columns is None:
        columns = [name for name in SHIPMENT.names if name not in keys]
    diff_fn = diff_by_digests if use_digests else diff_tables
    return diff_fn(archive.first_poll(), archive.last_poll(), keys, columns)


def history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return additions, removals and tracked changes between consecutive polls, before gating."""
    polls, calendar = _history(spark, data_dir)
    return diff_history(polls, ["process_code"], TRACKED_FIELDS, calendar)


def archived_history_diff(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append new polls to an archive partitioned by poll, then diff its history in one scan."""
    archive_dir = f"{work_dir or new_scratch_path(spark, 'polls')}/archive"
    archive_polls(_polls(spark, data_dir), archive_dir)
    return history_diff(spark, archive_dir)


def departure_week_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each poll's change in weekly departures per port: added, removed and rolled."""
    return week_bridge.departure_week_bridge(*_history(spark, data_dir))


def cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes detected in each poll."""
    return findings.summarize(
        findings.detect_history_changes(*_history(spark, data_dir))
    )


def diff_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return one JSON document per change set and publish them as JSON Lines files."""
    work_dir = work_dir or new_scratch_path(spark, "documents")
    detected = findings.detect_history_changes(*_history(spark, data_dir))
    documents = write_table(
        findings.change_documents(detected), f"{work_dir}/change_sets"
    )
    publish(documents.select("document"), f"{work_dir}/exports", "documents", "text")
    return documents


def snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    polls_per_commit: int = 8,
) -> DataFrame:
    """Merge all polls into the table of last known shipment states and return it."""
    store = FileStore(spark, work_dir or new_scratch_path(spark, "last-known"))
    last_known.merge_polls(store, _polls(spark, data_dir), polls_per_commit)
    return store.read(last_known.LAST_KNOWN_SHIPMENTS)


def shipment_versions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return each shipment's schedule versions with validity ranges (SCD Type 2)."""
    path = f"{work_dir or new_scratch_path(spark, 'versions')}/shipment_versions"
    return write_table(timeline.versions(*_history(spark, data_dir)), path)


def snapshot_change_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return a CDC feed of inserts, updates and deletes that can rebuild any poll."""
    path = f"{work_dir or new_scratch_path(spark, 'feed')}/change_feed"
    return write_table(timeline.change_feed(*_history(spark, data_dir)), path)


def snapshot_from_feed(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of_cycle: int | None = None,
) -> DataFrame:
    """Rebuild the poll for ``as_of_cycle`` (default: latest) from the stored change feed alone."""
    return timeline.replay_feed(
        snapshot_change_feed(spark, data_dir, work_dir), as_of_cycle
    )


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open shipments as of each weekday's report time."""
    return timeline.as_of_reports(_polls(spark, data_dir))


def shipment_presence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long shipments stay in the view and identify those that reappear."""
    return timeline.presence_spans(*_history(spark, data_dir))


def short_notice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes made too close to departure for the client to react."""
    return timeline.short_notice_changes(_polls(spark, data_dir))
