"""Store rows that arrive after the monitor has moved past their poll, and replay them into the log.

Late data is either an entire delayed poll or stragglers from a poll that appeared complete. Both
are staged in :data:`LATE_ROWS`. A replay recomputes the log as if they had arrived on time, which
may split, move, add or purge entries, and publishes the diff as :data:`CORRECTIONS`.

A delayed poll affects nothing before the preceding poll, so the comparison starts there.
A straggler may undo a purge, so the entire archive is reprocessed for its process code only.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from keelwatch.jobs.state import LOG, SNAPSHOT, iter_finished_cycles, last_cycle
from keelwatch.operators.history import calendar_from_ids, polls_between
from keelwatch.operators.sieve import SemiJoinFilter
from keelwatch.plans.findings import (
    align_for_logging,
    detect_changes,
    last_removals,
    log_entries,
    drop_purged_entries,
)
from keelwatch.plans.gates import GatePolicy
from keelwatch.schemas import CHANGE_LOG, LONG, POLL, STRING, build_schema
from keelwatch.sources.archive import PollArchive
from keelwatch.sources.scratch import Keep, workspace
from keelwatch.sources.store import CommitMetadata, Store, Table, Transaction

logger = logging.getLogger(__name__)

LATE_ROWS = Table("late_rows", POLL)
# Log entries ``withdrawn`` or ``added`` by each replay. Replays are numbered from 1.
CORRECTIONS = Table(
    "corrections", build_schema(*build_schema(replay=LONG, status=STRING), *CHANGE_LOG)
)


@dataclass(frozen=True)
class LatePoll:
    """Counts of a poll's stored and replayed late rows.

    ``was_passed_over`` is true if the monitor skipped the poll because it was incomplete.
    """

    cycle_id: int
    kept_rows: int = 0
    replayed_rows: int = 0
    was_passed_over: bool = False

    @property
    def is_waiting(self) -> bool:
        """Whether any stored late rows are pending replay."""
        return self.kept_rows > self.replayed_rows


def late_polls(notes: CommitMetadata) -> list[LatePoll]:
    """Return every poll that was skipped or received late rows, from the commit metadata."""
    return [LatePoll(*fields) for fields in notes.get("late_polls", [])]


def replay_count(notes: CommitMetadata) -> int:
    """Return the number of committed replays."""
    return notes.get("replays", 0)


def store_late_rows(
    txn: Transaction,
    late_rows: DataFrame,
    row_counts: Mapping[int, int],
    passed_over: bool = False,
) -> None:
    """Stage late rows for replay. ``row_counts`` holds the count per poll, which may be zero."""
    stored_rows = (
        txn.append(LATE_ROWS, late_rows) if any(row_counts.values()) else late_rows
    )
    record_late_rows(txn, stored_rows, row_counts, passed_over)


def record_late_rows(
    txn: Transaction,
    stored_rows: DataFrame,
    row_counts: Mapping[int, int],
    passed_over: bool = False,
) -> None:
    """Record the row counts added to :data:`LATE_ROWS` and whether their polls were skipped.

    Stragglers from the latest finished poll are also appended to the snapshot for the next cycle.
    """
    last_record = last_cycle(txn.notes)
    if last_record and last_record.cycle_id in row_counts:
        txn.append(SNAPSHOT, stored_rows.filter(f"cycle_id = {last_record.cycle_id}"))
    polls = {poll.cycle_id: poll for poll in late_polls(txn.notes)}
    for cycle_id, count in row_counts.items():
        logger.warning(
            "Cycle %d is late; %d more of its rows await a replay", cycle_id, count
        )
        poll = polls.get(cycle_id, LatePoll(cycle_id, was_passed_over=passed_over))
        polls[cycle_id] = replace(poll, kept_rows=poll.kept_rows + count)
    _record_late_polls(txn.notes, polls.values())


def replay_late_polls(
    store: Store,
    archive: PollArchive,
    manifest: DataFrame,
    movements: DataFrame,
    policy: GatePolicy = GatePolicy.AS_WRITTEN,
) -> list[int]:
    """Replay all stragglers and complete delayed polls, and return the replayed cycle ids.

    A poll is complete once it reaches the ``row_count`` in ``manifest`` for its ``cycle_id``.
    On-time polls are read from ``archive``. Late rows stay pending if the archive is missing any
    poll from the preceding one onward, or if the snapshot has since been reset or imported. Entries
    older than the archive can be withdrawn but not restored. Departure confirmation is evaluated
    as of the replay.

    The snapshot and finished cycle records are not modified. The log, corrections and pending list
    are updated atomically, so a retry neither loses nor duplicates data.
    """
    all_late_polls = late_polls(store.notes())
    pending = {poll.cycle_id: poll for poll in all_late_polls if poll.is_waiting}
    expected = manifest.filter(col("cycle_id").isin(list(pending)))
    expected = expected.groupBy("cycle_id").max("row_count").collect()
    complete_ids = {
        cycle_id for cycle_id, count in expected if pending[cycle_id].kept_rows >= count
    }
    if not complete_ids and all(poll.was_passed_over for poll in pending.values()):
        return []
    on_time_ids, has_full_history = _get_replayable_cycles(
        store, set(archive.cycle_ids())
    )

    def is_replayable(cycle_id: int) -> bool:
        return (
            bool(on_time_ids)
            and (has_full_history or cycle_id > on_time_ids[0])
            and cycle_id <= on_time_ids[-1]
        )

    straggler_ids = sorted(filter(is_replayable, pending.keys() & on_time_ids))
    delayed_ids = sorted(filter(is_replayable, complete_ids.difference(on_time_ids)))

    replayed_ids = (
        poll.cycle_id
        for poll in all_late_polls
        if poll.replayed_rows and is_replayable(poll.cycle_id)
    )
    cycle_ids = sorted({*on_time_ids, *replayed_ids, *delayed_ids})
    polls = archive.rows.union(store.read(LATE_ROWS))
    if delayed_ids:
        ids_to_compare = cycle_ids[max(cycle_ids.index(delayed_ids[0]) - 1, 0) :]
        _replay_cycles(
            store,
            delayed_ids,
            store.read(LOG),
            polls,
            ids_to_compare,
            movements,
            policy,
        )
    if straggler_ids:
        codes = (
            store.read(LATE_ROWS)
            .filter(col("cycle_id").isin(straggler_ids))
            .select("process_code")
        )
        key_filter = SemiJoinFilter(codes.distinct())
        log = key_filter.candidates(store.read(LOG))
        polls = key_filter.candidates(polls)
        _replay_cycles(store, straggler_ids, log, polls, cycle_ids, movements, policy)
    return sorted(delayed_ids + straggler_ids)


def build_corrected_log(store: Store) -> DataFrame:
    """Diff the log against its state before the last replay: entries kept, withdrawn and added."""
    corrections = (
        store.read(CORRECTIONS)
        .filter(f"replay = {replay_count(store.notes())}")
        .drop("replay")
    )
    unchanged = store.read(LOG).exceptAll(
        corrections.filter("status = 'added'").drop("status")
    )
    return corrections.unionByName(unchanged.selectExpr("'kept' AS status", "*"))


def _record_late_polls(notes: CommitMetadata, polls: Iterable[LatePoll]) -> None:
    notes["late_polls"] = sorted(list(astuple(poll)) for poll in polls)


def _get_replayable_cycles(
    store: Store, archived_ids: set[int]
) -> tuple[list[int], bool]:
    """Return the latest replayable finished cycle ids and whether they span the full history."""
    cycle_ids = []
    records = (
        cycle for cycle in iter_finished_cycles(store) if cycle.outcome != "empty_view"
    )
    for record in records:
        if record.cycle_id not in archived_ids:
            break
        cycle_ids.append(record.cycle_id)
        if record.outcome != "compared":
            return (
                cycle_ids[::-1],
                record.outcome == "seeded" and next(records, None) is None,
            )
    return cycle_ids[::-1], False


def _replay_cycles(
    store: Store,
    late_cycle_ids: Sequence[int],
    log: DataFrame,
    polls: DataFrame,
    cycle_ids: Sequence[int],
    movements: DataFrame,
    policy: GatePolicy,
) -> None:
    """Reconcile ``log`` with the polls in ``cycle_ids`` and mark ``late_cycle_ids`` as replayed."""
    with store.transaction() as txn, workspace(store.spark, "replay") as materialize:
        polls, calendar = polls_between(
            polls, cycle_ids[0] - 1, cycle_ids[-1]
        ), calendar_from_ids(store.spark, cycle_ids)
        findings = detect_changes(
            align_for_logging(polls, calendar, materialize), policy
        )
        findings = materialize(
            findings.filter("change_type IN ('changed', 'removed')").drop("old")
        )

        replay_id = txn.notes["replays"] = replay_count(txn.notes) + 1
        corrections = _compute_corrections(
            log, findings, cycle_ids[0], movements, policy, materialize
        )
        _apply_corrections(
            txn,
            txn.append(CORRECTIONS, corrections.withColumn("replay", lit(replay_id))),
        )
        updated_polls = (
            (
                replace(poll, replayed_rows=poll.kept_rows)
                if poll.cycle_id in late_cycle_ids
                else poll
            )
            for poll in late_polls(txn.notes)
        )
        _record_late_polls(txn.notes, updated_polls)
    logger.info("Replayed the late rows of cycles %s", late_cycle_ids)


def _compute_corrections(
    log: DataFrame,
    findings: DataFrame,
    baseline_id: int,
    movements: DataFrame,
    policy: GatePolicy,
    materialize: Keep,
) -> DataFrame:
    """Diff the log against the entries recomputed for the cycles after ``baseline_id``."""
    removals = materialize(last_removals(findings))
    expected = materialize(
        drop_purged_entries(log_entries(findings, movements, policy), removals)
    )
    purged = SemiJoinFilter(removals, ["process_code"]).join(
        polls_between(log, None, baseline_id)
    )
    existing = polls_between(log, baseline_id, None)
    withdrawn = (
        existing.exceptAll(expected)
        .union(purged)
        .selectExpr("'withdrawn' AS status", "*")
    )
    return withdrawn.union(
        expected.exceptAll(existing).selectExpr("'added' AS status", "*")
    )


def _apply_corrections(txn: Transaction, corrections: DataFrame) -> None:
    """Apply corrections to the log, rewriting only the process codes with withdrawn entries."""
    withdrawn, added = (
        corrections.filter(f"status = '{status}'").select(*CHANGE_LOG.names)
        for status in ("withdrawn", "added")
    )
    affected_codes = withdrawn.select("process_code").distinct()
    retained = SemiJoinFilter(affected_codes).join(txn.read(LOG)).exceptAll(withdrawn)
    txn.append(LOG, retained.union(added).hint("rebalance"))
    txn.delete(LOG, affected_codes)
