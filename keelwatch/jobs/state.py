"""State shared by the monitor and report jobs: snapshot, change log and sent marker."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from itertools import takewhile
from typing import Literal

from pyspark.sql import DataFrame

from keelwatch.functions.sql import exprs
from keelwatch.functions.times import time_literal
from keelwatch.jobs.snapshots import SNAPSHOT, replace_snapshot
from keelwatch.operators.frames import empty_frame
from keelwatch.operators.joins import join_on
from keelwatch.schemas import CHANGE_LOG, SHIPMENT, TIMESTAMP_NTZ, build_schema
from keelwatch.session import run_concurrently
from keelwatch.sources.store import CommitMetadata, Store, Table

LOG = Table("change_log", CHANGE_LOG, keys=("process_code",))
SENT_MARKER = Table("sent_marker", build_schema(last_sent=TIMESTAMP_NTZ))


@dataclass(frozen=True)
class CycleRecord:
    """The outcome of one cycle, with shipment counts per change type."""

    cycle_id: int
    outcome: Literal["compared", "seeded", "empty_view", "imported"]
    polled_at: str | None = None
    added: int = 0
    removed: int = 0
    changed: int = 0
    suppressed: int = 0

    @property
    def has_changes(self) -> bool:
        """Whether any shipment was added, removed or changed."""
        return self.added + self.removed + self.changed > 0


def record_cycles(notes: CommitMetadata, records: Sequence[CycleRecord]) -> None:
    """Record a transaction's finished cycles in its commit metadata."""
    notes["cycles"] = [asdict(record) for record in records]


def last_cycle(notes: CommitMetadata) -> CycleRecord | None:
    """Return the latest finished cycle in the commit metadata, if any."""
    return CycleRecord(**notes["cycles"][-1]) if notes.get("cycles") else None


def iter_finished_cycles(store: Store) -> Iterator[CycleRecord]:
    """Yield the record of every finished cycle, newest first."""
    min_cycle_id = None
    for notes in takewhile(last_cycle, store.past_notes()):
        for fields in reversed(notes["cycles"]):
            if min_cycle_id is None or fields["cycle_id"] < min_cycle_id:
                min_cycle_id = fields["cycle_id"]
                yield CycleRecord(**fields)


def read_snapshot(store: Store) -> DataFrame:
    """Read the shipments as of the last cycle, including duplicates."""
    return store.read(SNAPSHOT).select(*SHIPMENT.names)


def import_state(store: Store, poll: DataFrame, log: DataFrame) -> None:
    """Initialize a store from the last poll and change log of a previous installation."""
    with store.transaction() as txn:
        if last_cycle(txn.notes) or not txn.read(LOG).isEmpty():
            raise ValueError("The store already holds monitor state")
        cycle_id, stored_log = run_concurrently(
            store.spark,
            lambda: _get_max_cycle_id(replace_snapshot(txn, poll).rows),
            lambda: txn.replace(LOG, log),
        )
        if cycle_id is None:
            cycle_id = _get_max_cycle_id(stored_log) or 0
        record_cycles(txn.notes, [CycleRecord(cycle_id, "imported")])


def _get_max_cycle_id(df: DataFrame) -> int | None:
    return df.selectExpr("max(cycle_id)").first()[0]


def clear_snapshot(store: Store) -> None:
    """Truncate the snapshot so the next cycle seeds a new baseline without modifying the log."""
    with store.transaction() as txn:
        txn.replace(SNAPSHOT, empty_frame(store.spark, SNAPSHOT.schema))


def purge_log(store: Store, codes: DataFrame) -> None:
    """Delete all change log entries for the given process codes."""
    with store.transaction() as txn:
        txn.delete(LOG, codes.select("process_code").distinct())


def get_report_store(store: Store) -> Store:
    """Return the report's separate state store, which can commit while a cycle is running."""
    return store.section("report")


def read_marker(store: Store) -> DataFrame:
    """Read the sent marker, falling back to the one in ``store`` before the first report."""
    report_store = get_report_store(store)
    return (report_store if report_store.has(SENT_MARKER) else store).read(SENT_MARKER)


def build_sent_marker(store: Store, sent_at: datetime) -> DataFrame:
    """Build the sent marker with ``last_sent`` set to ``sent_at`` on every row.

    If the marker table does not exist, the result has a single row. An empty table stays empty.
    """
    marker_exists = get_report_store(store).has(SENT_MARKER) or store.has(SENT_MARKER)
    marker = read_marker(store) if marker_exists else store.spark.range(0, 1, 1, 1)
    return marker.selectExpr(f"{time_literal(sent_at)} AS last_sent")


def mark_sent(store: Store, sent_at: datetime) -> None:
    """Record that a report was sent."""
    with get_report_store(store).transaction() as txn:
        txn.replace(SENT_MARKER, build_sent_marker(store, sent_at))


def last_sent(store: Store) -> datetime | None:
    """Return the time the last report was sent, or ``None`` if none has been sent."""
    return read_marker(store).selectExpr("max(last_sent)").first()[0]


def count_rows_per_shipment(store: Store) -> DataFrame:
    """Count the stored snapshot rows and log rows for each process code."""
    snapshot_codes = store.read(SNAPSHOT).selectExpr(
        "process_code", "true AS in_snapshot"
    )
    log_codes = store.read(LOG).selectExpr("process_code", "false AS in_snapshot")
    count_exprs = (
        "count_if(in_snapshot) AS snapshot_rows",
        "count_if(NOT in_snapshot) AS log_rows",
    )
    return (
        snapshot_codes.union(log_codes)
        .groupBy("process_code")
        .agg(*exprs(*count_exprs))
    )


def read_snapshot_with_log_counts(store: Store) -> DataFrame:
    """Read the snapshot with each shipment's log entry count as ``log_rows``."""
    log_counts = (
        store.read(LOG).groupBy("process_code").agg(*exprs("count(*) AS log_rows"))
    )
    return join_on(read_snapshot(store), log_counts, ["process_code"], "left").fillna(
        {"log_rows": 0}
    )


def state_size(store: Store) -> DataFrame:
    """Return one row with the counts of snapshot rows, distinct snapshot codes and log rows."""
    return count_rows_per_shipment(store).selectExpr(
        "coalesce(sum(snapshot_rows), 0) AS snapshot_rows",
        "count_if(snapshot_rows > 0) AS snapshot_codes",
        "coalesce(sum(log_rows), 0) AS log_rows",
    )
