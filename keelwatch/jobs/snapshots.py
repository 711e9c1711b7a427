"""Store snapshots in a layout that the next cycle can compare without a shuffle.

Rows are written unbucketed as they come from the view, including duplicates, because a skewed
placeholder code may have too many rows for one bucket. A separate bucketed table holds one digest
of the tracked fields per process code. Each cycle runs a bucketed join of two digest tables, with
no shuffle or sort, and then fetches only the rows of codes whose digests differ.

Database-backed stores have no directory for bucketed tables, so their snapshots are aligned in full.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from keelwatch.operators.diff import align
from keelwatch.operators.digests import (
    DIGEST_COLUMN,
    compute_key_digests,
    match_digests,
    build_changed_key_filter,
)
from keelwatch.plans.findings import COLUMNS_FOR_LOGGING
from keelwatch.schemas import LONG, POLL, STRING, TRACKED_FIELDS, build_schema
from keelwatch.sources.bucketed import (
    choose_bucket_count,
    read_bucketed,
    write_bucketed,
)
from keelwatch.sources.file_store import FileStore, FileTransaction
from keelwatch.sources.store import Store, Table, Transaction

SNAPSHOT = Table("snapshot", POLL)

_KEY_COLUMNS = ("process_code",)
# Bucketed table name, and the commit metadata key for its bucket count and source snapshot folders.
_DIGESTS = "snapshot_digests"
_DIGESTS_SCHEMA = build_schema(process_code=STRING, **{DIGEST_COLUMN: LONG})


@dataclass(frozen=True)
class Snapshot:
    """A poll's rows, plus its bucketed digests if they are stored and non-empty."""

    rows: DataFrame
    digests: DataFrame | None = None

    def is_empty(self) -> bool:
        """Return whether the snapshot has no rows."""
        return self.digests is None and self.rows.isEmpty()


def write_digests(rows: DataFrame, path: str, buckets: int) -> Snapshot:
    """Write the digests of a poll's rows to a new directory."""
    digests = compute_key_digests(rows, _KEY_COLUMNS, TRACKED_FIELDS)
    # The number of keys per bucket is bounded, so an in-memory hash join is safe and avoids a sort.
    return Snapshot(
        rows, write_bucketed(digests, path, _KEY_COLUMNS, buckets).hint("shuffle_hash")
    )


def load_snapshot(store: Store) -> Snapshot:
    """Load the committed snapshot, ignoring digests that are out of date with its rows."""
    if not isinstance(store, FileStore):
        return Snapshot(store.read(SNAPSHOT))
    commit = store.latest()
    rows = store.read(SNAPSHOT, commit)
    digest_metadata = commit.notes.get(_DIGESTS)
    if not digest_metadata or digest_metadata["of"] != commit.folders.get(
        SNAPSHOT.name
    ):
        return Snapshot(rows)
    path = f"{store.root.path}/{commit.folders[_DIGESTS][0]}"
    return Snapshot(
        rows,
        read_bucketed(
            store.spark, path, _DIGESTS_SCHEMA, _KEY_COLUMNS, digest_metadata["buckets"]
        ),
    )


def replace_snapshot(txn: Transaction, poll: DataFrame) -> Snapshot:
    """Overwrite the snapshot with ``poll`` and return the written snapshot."""
    rows = txn.replace(SNAPSHOT, poll)
    if not isinstance(txn, FileTransaction) or not (row_count := rows.count()):
        return Snapshot(rows)
    buckets = choose_bucket_count(row_count, txn.notes.get(_DIGESTS, {}).get("buckets"))
    txn.notes[_DIGESTS] = {"of": list(txn.folders[SNAPSHOT.name]), "buckets": buckets}
    return write_digests(rows, txn.claim(_DIGESTS), buckets)


def align_changes(previous: Snapshot, current: Snapshot) -> DataFrame:
    """Align all added, removed or changed shipments, filtering out most unchanged ones."""
    old, new = previous.rows, current.rows
    if current.digests is not None:
        previous_digests = previous.digests or compute_key_digests(
            old, _KEY_COLUMNS, TRACKED_FIELDS
        )
        key_filter = build_changed_key_filter(
            match_digests(previous_digests, current.digests)
        )
        old = key_filter.candidates(old)
        new = key_filter.candidates(new)
    return align(old, new, _KEY_COLUMNS, COLUMNS_FOR_LOGGING)
