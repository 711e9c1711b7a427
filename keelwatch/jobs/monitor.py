"""Monitor job: compare open shipments with the stored snapshot and update the change log.

Each cycle appends the changes that pass the gate policy, deletes the history of shipments no longer
in the view and overwrites the snapshot. These writes commit in one transaction with the cycle
record, so a partial cycle is never visible and a finished cycle is never reprocessed.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from keelwatch.functions.times import time_literal
from keelwatch.jobs.snapshots import (
    Snapshot,
    align_changes,
    replace_snapshot,
    load_snapshot,
)
from keelwatch.jobs.state import (
    LOG,
    SNAPSHOT,
    CycleRecord,
    iter_finished_cycles,
    record_cycles,
)
from keelwatch.operators.history import calendar_from_ids, polls_between
from keelwatch.plans.findings import (
    align_for_logging,
    change_documents,
    detect_changes,
    last_removals,
    log_entries,
    summarize,
    drop_purged_entries,
)
from keelwatch.plans.gates import GatePolicy
from keelwatch.schemas import POLL, SHIPMENT
from keelwatch.session import run_concurrently
from keelwatch.sources.exports import publish
from keelwatch.sources.scratch import workspace
from keelwatch.sources.store import Store, Transaction

logger = logging.getLogger(__name__)

# One day of ten-minute polls.
POLLS_PER_COMMIT = 144

Counts = Mapping[str, int]


class EmptyViewPolicy(StrEnum):
    """How an empty view affects the change log. The snapshot is preserved in both cases.

    ``skip`` treats it as a source failure. ``purge`` treats every shipment as removed.
    """

    SKIP = "skip"
    PURGE = "purge"


def view_to_poll(view: DataFrame, cycle_id: int, polled_at: datetime) -> DataFrame:
    """Convert the view to the schema used by the snapshot and the poll archive."""
    return view.selectExpr(
        f"{cycle_id:d}L AS cycle_id",
        f"{time_literal(polled_at)} AS polled_at",
        *SHIPMENT.names,
    )


def run_cycle(
    store: Store,
    view: DataFrame,
    movements: DataFrame,
    polled_at: datetime,
    *,
    cycle_id: int | None = None,
    policy: GatePolicy = GatePolicy.AS_WRITTEN,
    on_empty: EmptyViewPolicy = EmptyViewPolicy.SKIP,
    documents_dir: str | None = None,
) -> CycleRecord:
    """Run one cycle over the current ``view``, using ``movements`` to confirm departures.

    ``cycle_id`` defaults to the next id. The call is a retry if the given id is already finished,
    or if no id is given and ``polled_at`` is no later than the last cycle's. A retry is a no-op
    that returns the last record. Empty-view cycles are ignored by this check, and the next cycle
    reuses their id. A missing or empty snapshot is seeded from the view.

    If ``documents_dir`` is set, the cycle's change sets are also published there as JSON lines.
    """
    policy = GatePolicy(policy)
    on_empty = EmptyViewPolicy(on_empty)
    with store.transaction() as txn:
        last_record = _get_last_non_empty_cycle(store)
        if last_record and _is_cycle_finished(last_record, cycle_id, polled_at):
            logger.info(
                "Nothing to do: cycle %d is already finished", last_record.cycle_id
            )
            return last_record
        if cycle_id is None:
            cycle_id = last_record.cycle_id + 1 if last_record else 1

        # Evaluate the view only once so the compared rows are exactly the stored rows.
        previous = load_snapshot(store)
        current = replace_snapshot(txn, view_to_poll(view, cycle_id, polled_at))
        snapshot_empty = previous.is_empty()
        view_empty = current.is_empty()
        if view_empty:
            logger.warning("The view has no rows; the stored snapshot is kept")
            txn.discard(SNAPSHOT)

        counts: Counts = {}
        if not snapshot_empty and (not view_empty or on_empty == EmptyViewPolicy.PURGE):
            with _cache_changed_findings(
                _align_cycle_changes(previous, current, cycle_id), policy
            ) as findings:
                counts = _update_log(txn, findings, movements, policy).get(cycle_id, {})
                if documents_dir:
                    documents = (
                        change_documents(findings).select("document").hint("rebalance")
                    )
                    publish(documents, documents_dir, f"cycle-{cycle_id}", "text")

        outcome = (
            "empty_view" if view_empty else "seeded" if snapshot_empty else "compared"
        )
        record = CycleRecord(cycle_id, outcome, polled_at.isoformat(), **counts)
        record_cycles(txn.notes, [record])
    logger.info("Finished %s", record)
    return record


def run_next_polls(
    store: Store,
    polls: DataFrame,
    movements: DataFrame,
    limit: int = POLLS_PER_COMMIT,
    policy: GatePolicy = GatePolicy.AS_WRITTEN,
    poll_times: Mapping[int, datetime] | None = None,
) -> list[CycleRecord]:
    """Process the next ``limit`` archived polls after the last finished cycle.

    The resulting state is the same as running each poll separately, but the polls are compared and
    committed as one batch, and only the last is written as the snapshot.

    Pass ``poll_times``, the latest ``polled_at`` of every poll, to avoid a scan.
    """
    with store.transaction() as txn:
        last_record = _get_last_non_empty_cycle(store)
        backlog = polls_between(
            polls, last_record.cycle_id if last_record else None, None
        )
        if poll_times is None:
            poll_times_df = backlog.groupBy("cycle_id").agg(F.max("polled_at"))
            batch = dict(poll_times_df.orderBy("cycle_id").take(limit))
        else:
            pending_ids = sorted(
                cid
                for cid in poll_times
                if not last_record or cid > last_record.cycle_id
            )
            batch = {cycle_id: poll_times[cycle_id] for cycle_id in pending_ids[:limit]}
        if not batch:
            return []
        records = _run_batch(store, txn, backlog, batch, movements, policy)
    for record in records:
        logger.info("Finished %s", record)
    return records


def catch_up(
    store: Store,
    polls: DataFrame,
    movements: DataFrame,
    *,
    through: int | None = None,
    policy: GatePolicy = GatePolicy.AS_WRITTEN,
    polls_per_commit: int = POLLS_PER_COMMIT,
    poll_times: Mapping[int, datetime] | None = None,
) -> list[CycleRecord]:
    """Process all archived polls, or those up to ``through``, resuming from the last commit.

    See :func:`run_next_polls` for ``poll_times``.
    """
    if polls_per_commit < 1:
        raise ValueError("polls_per_commit must be at least 1")
    polls_in_range = polls_between(polls, None, through)
    records = []
    if poll_times is not None and through is not None:
        poll_times = {
            cid: polled_at for cid, polled_at in poll_times.items() if cid <= through
        }
    while True:
        batch = run_next_polls(
            store, polls_in_range, movements, polls_per_commit, policy, poll_times
        )
        records += batch
        if len(batch) < polls_per_commit:
            return records


def _get_last_non_empty_cycle(store: Store) -> CycleRecord | None:
    return next(
        (
            cycle
            for cycle in iter_finished_cycles(store)
            if cycle.outcome != "empty_view"
        ),
        None,
    )


def _is_cycle_finished(
    last_record: CycleRecord, cycle_id: int | None, polled_at: datetime
) -> bool:
    if cycle_id is not None:
        return cycle_id <= last_record.cycle_id
    return (
        last_record.polled_at is not None
        and polled_at.isoformat() <= last_record.polled_at
    )


def _align_cycle_changes(
    previous: Snapshot, current: Snapshot, cycle_id: int
) -> DataFrame:
    return align_changes(previous, current).selectExpr(
        "*", f"{cycle_id:d}L AS cycle_id"
    )


def _run_batch(
    store: Store,
    change: Transaction,
    backlog: DataFrame,
    poll_times: Mapping[int, datetime],
    movements: DataFrame,
    policy: GatePolicy,
) -> list[CycleRecord]:
    """Compare each poll with the previous one, and the first with the stored snapshot.

    A single-poll batch, typical of a stream with no backlog, is compared using the stored digests.
    """
    spark, cycle_ids = backlog.sparkSession, list(poll_times)
    polls = polls_between(backlog, None, cycle_ids[-1]).select(*POLL.names)
    previous = change.read(SNAPSHOT)
    if has_snapshot := not previous.isEmpty():
        cycle_ids = [cycle_ids[0] - 1, *cycle_ids]

    with ExitStack() as stack:
        if has_snapshot and len(poll_times) == 1:
            aligned = _align_cycle_changes(
                load_snapshot(store), replace_snapshot(change, polls), cycle_ids[-1]
            )
            writes = []
        else:
            history = polls.union(previous.withColumn("cycle_id", lit(cycle_ids[0])))
            materialize = stack.enter_context(workspace(spark, "polls"))
            aligned = align_for_logging(
                history, calendar_from_ids(spark, cycle_ids), materialize
            )
            writes = [
                partial(
                    change.replace,
                    SNAPSHOT,
                    polls.filter(f"cycle_id = {cycle_ids[-1]}"),
                )
            ]
        findings = stack.enter_context(_cache_changed_findings(aligned, policy))
        update_log = partial(_update_log, change, findings, movements, policy)
        counts_by_cycle, *_ = run_concurrently(spark, update_log, *writes)

    records = [
        CycleRecord(
            cycle_id,
            "seeded" if cycle_id == cycle_ids[0] else "compared",
            polled_at.isoformat(),
            **counts_by_cycle.get(cycle_id, {}),
        )
        for cycle_id, polled_at in poll_times.items()
    ]
    record_cycles(change.notes, records)
    return records


@contextmanager
def _cache_changed_findings(
    aligned: DataFrame, policy: GatePolicy
) -> Iterator[DataFrame]:
    """Yield all findings except unchanged ones, cached because the result is small and reused."""
    findings = (
        detect_changes(aligned, policy)
        .filter("change_type != 'unchanged'")
        .drop("old")
        .persist()
    )
    try:
        yield findings
    finally:
        findings.unpersist()


def _update_log(
    change: Transaction, found: DataFrame, movements: DataFrame, policy: GatePolicy
) -> dict[int, Counts]:
    """Append changes to the log, purge removed shipments and return the counts per cycle."""
    summary, entries = run_concurrently(
        found.sparkSession,
        summarize(found).drop("unchanged", "has_changes").toArrow,
        partial(log_entries, found, movements, policy),
    )
    counts_by_cycle = {row.pop("cycle_id"): row for row in summary.to_pylist()}

    removals = last_removals(found)
    if len(counts_by_cycle) > 1:
        # A removal also purges entries from earlier cycles in the same transaction.
        entries = drop_purged_entries(entries, removals)

    writes = []
    if any(counts["changed"] for counts in counts_by_cycle.values()):
        writes.append(lambda: change.append(LOG, entries.hint("rebalance")))
    if any(counts["removed"] for counts in counts_by_cycle.values()):
        writes.append(lambda: change.delete(LOG, removals.hint("rebalance")))
    run_concurrently(found.sparkSession, *writes)
    return counts_by_cycle
