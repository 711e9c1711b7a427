"""Run the monitor on polls whose rows arrive as a stream.

A partial poll would look like a mass deletion, so incoming rows are buffered in an inbox until their
poll reaches its announced row count. Complete polls are then compared in order. The log therefore
never depends on micro-batch boundaries, and is unaffected if the stream stops mid-poll.

An announced count can be wrong. If a row arrives for a finished poll, the state is rolled back to
before that poll and the cycles from there on are reprocessed. Rows that arrive too late for a
rollback never block the stream, and stalled polls can optionally be skipped. Both are stored for
:mod:`keelwatch.jobs.replay`.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from keelwatch.functions.sql import exprs
from keelwatch.jobs.monitor import catch_up
from keelwatch.jobs.replay import (
    LATE_ROWS,
    store_late_rows,
    late_polls,
    record_late_rows,
    replay_count,
    replay_late_polls,
)
from keelwatch.jobs.state import LOG, SNAPSHOT, last_cycle
from keelwatch.operators.history import polls_between
from keelwatch.plans.gates import GatePolicy
from keelwatch.schemas import POLL
from keelwatch.sources.archive import PollArchive
from keelwatch.sources.file_store import Commit, FileStore, FileTransaction
from keelwatch.sources.store import CommitMetadata, Table
from keelwatch.streaming.runner import commit_once, start_stream

logger = logging.getLogger(__name__)

INBOX = Table("inbox", POLL)

# How many batches the state can be rolled back. The folders needed for this never count as unused.
REWIND_BATCHES = 12
_HELD_FOR_REWIND_KEY = "held_for_rewind"
# Sidecar file that caches an inbox folder's poll statistics, so that a batch is counted only once.
_TALLY = "_polls.json"


def count_rows_per_poll(polls: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``cycle_id``, in the same schema as the announced counts."""
    return polls.groupBy("cycle_id").agg(expr("count(*) AS row_count"))


def start_monitor(
    polls: DataFrame,
    read_announced: Callable[[], DataFrame],
    read_movements: Callable[[], DataFrame],
    state_dir: str,
    *,
    policy: GatePolicy = GatePolicy.AS_WRITTEN,
    every: str | None = None,
    patience: int | None = None,
    open_archive: Callable[[], PollArchive] | None = None,
) -> StreamingQuery:
    """Start a stream that runs a cycle for each complete poll; see :func:`run_complete_polls`.

    Announcements have ``cycle_id`` and ``row_count``, and must be published in cycle order.
    Announcements and movements are reloaded for each batch, because a DataFrame caches its initial
    file listing and would miss files added later.

    Given an archive, usually the stream's source table, late rows are replayed as soon as possible.
    Otherwise they stay pending until the ``replay`` command is run.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = FileStore(polls.sparkSession, state_dir)
        ingest_batch(store, batch, batch_id)
        announced = read_announced()
        movements = read_movements()
        run_complete_polls(store, announced, movements, policy, patience)
        if open_archive and any(poll.is_waiting for poll in late_polls(store.notes())):
            replay_late_polls(store, open_archive(), announced, movements, policy)

    return start_stream(polls, state_dir, process_batch, every)


def ingest_batch(store: FileStore, batch: DataFrame, batch_id: int) -> None:
    """Store a batch of poll rows, unless it is a retry of the last committed batch."""
    commit_once(
        store, batch, batch_id, lambda df, txn: _append_to_inbox(store, df, txn)
    )


def run_complete_polls(
    store: FileStore,
    announced: DataFrame,
    movements: DataFrame,
    policy: GatePolicy = GatePolicy.AS_WRITTEN,
    patience: int | None = None,
) -> None:
    """Process pending polls, stopping at the first that is incomplete or unannounced.

    If ``patience`` is set, such a poll is skipped once more than that many complete polls are queued
    behind it. The log is then provisional until the skipped poll has been replayed.
    """
    metadata = store.notes()
    if all(
        _is_finished(cycle_id, metadata)
        for cycle_id in metadata.get("inbox", {}).values()
    ):
        return
    (received, poll_times), last_finished = _get_inbox_poll_stats(store), last_cycle(
        metadata
    )
    announced = polls_between(
        announced, last_finished.cycle_id if last_finished else None, None
    )
    expected = dict(announced.groupBy("cycle_id").agg(F.max("row_count")).collect())
    known_ids = (received.keys() | expected.keys()) - {
        None,
        *_get_skipped_cycle_ids(metadata),
    }
    is_complete = {
        cycle_id: expected.get(cycle_id) is not None
        and received[cycle_id] >= expected[cycle_id]
        for cycle_id in sorted(known_ids)
        if not _is_finished(cycle_id, metadata)
    }
    if patience is not None:
        _skip_incomplete_polls(store, is_complete, received, patience)

    skipped_ids = _get_skipped_cycle_ids(store.notes())
    incomplete_ids = {
        cycle_id for cycle_id, complete in is_complete.items() if not complete
    } - skipped_ids
    max_cycle_id = min(incomplete_ids) - 1 if incomplete_ids else None
    pending_df = store.read(INBOX).filter(~col("cycle_id").isin(sorted(skipped_ids)))
    poll_times = {
        cycle_id: poll_times.get(cycle_id)
        for cycle_id in received.keys() - {None, *skipped_ids}
    }
    catch_up(
        store,
        pending_df,
        movements,
        through=max_cycle_id,
        policy=policy,
        poll_times=poll_times,
    )


def _skip_incomplete_polls(
    store: FileStore,
    is_complete: Mapping[int, bool],
    row_counts: Counter[int],
    patience: int,
) -> None:
    """Defer incomplete polls for replay when more than ``patience`` complete polls follow them."""
    complete_ids = sorted(filter(is_complete.get, is_complete), reverse=True)
    if len(complete_ids) <= patience:
        return
    stalled_counts = {
        cycle_id: row_counts[cycle_id]
        for cycle_id, complete in is_complete.items()
        if not complete and cycle_id < complete_ids[patience]
    }
    if stalled_counts:
        with store.transaction() as txn:
            stalled_df = txn.read(INBOX).filter(
                col("cycle_id").isin(list(stalled_counts))
            )
            store_late_rows(txn, stalled_df, stalled_counts, passed_over=True)


def _compute_poll_stats(df: DataFrame) -> list[dict]:
    """Compute the ``row_count`` and latest ``polled_at`` for each ``cycle_id``."""
    agg_exprs = exprs("count(*) AS row_count", "max(polled_at) AS polled_at")
    return [
        poll.asDict() | {"polled_at": poll.polled_at and poll.polled_at.isoformat()}
        for poll in df.groupBy("cycle_id").agg(*agg_exprs).collect()
    ]


def _read_poll_stats(store: FileStore, folder: str) -> list[dict]:
    """Read an inbox folder's poll statistics, computing them if the sidecar file is missing."""
    if store.root.exists(f"{folder}/{_TALLY}"):
        return json.loads(store.root.read_text(f"{folder}/{_TALLY}"))
    return _compute_poll_stats(store.scan([folder], POLL))


def _get_inbox_poll_stats(store: FileStore) -> tuple[Counter[int], dict[int, datetime]]:
    """Return the row count and latest ``polled_at`` of each poll in the inbox."""
    row_counts: Counter[int] = Counter()
    poll_times: dict[int, datetime] = {}
    for folder in store.latest().folders[INBOX.name]:
        for poll in _read_poll_stats(store, folder):
            cycle_id = poll["cycle_id"]
            row_counts[cycle_id] += poll["row_count"]
            if poll["polled_at"]:
                polled_at = datetime.fromisoformat(poll["polled_at"])
                poll_times[cycle_id] = max(
                    polled_at, poll_times.get(cycle_id, polled_at)
                )
    return row_counts, poll_times


def _get_skipped_cycle_ids(metadata: CommitMetadata) -> set[int]:
    return {poll.cycle_id for poll in late_polls(metadata)}


def _is_finished(cycle_id: int, metadata: CommitMetadata) -> bool:
    last_finished = last_cycle(metadata)
    return last_finished is not None and cycle_id <= last_finished.cycle_id


def _append_to_inbox(store: FileStore, batch: DataFrame, txn: FileTransaction) -> None:
    """Append a batch to the inbox, and evict earlier batches whose polls are all finished.

    In the commit metadata, ``inbox`` maps each inbox folder to its highest cycle ID, and
    ``receipts`` lists the commits that ingested the latest batches, newest first.
    """
    commits = [store.commit(number) for number in txn.notes.get("receipts", [])]
    # Exclude commits from before a replay, since rolling back to one would undo the replay.
    commits = [
        commit
        for commit in commits
        if replay_count(commit.notes) == replay_count(txn.notes)
    ]
    skipped_ids = _get_skipped_cycle_ids(txn.notes)
    oldest_metadata = commits[-1].notes if commits else txn.notes

    staged_df = txn.replace(INBOX, batch)
    poll_stats = _compute_poll_stats(staged_df)
    counts = {poll["cycle_id"]: poll["row_count"] for poll in poll_stats}
    cycle_ids = sorted(counts.keys() - {None})
    late_counts = {
        c: counts[c]
        for c in cycle_ids
        if c in skipped_ids or _is_finished(c, oldest_metadata)
    }
    if late_counts and late_counts == counts:
        txn.hand_over(INBOX, LATE_ROWS)
        record_late_rows(txn, staged_df, late_counts)
    elif late_counts:
        store_late_rows(
            txn, staged_df.filter(col("cycle_id").isin(list(late_counts))), late_counts
        )
    if not (on_time_ids := [c for c in cycle_ids if c not in late_counts]):
        txn.discard(INBOX)
        return
    staged_folder = txn.folders[INBOX.name][0]
    min_cycle_id = on_time_ids[0]
    store.root.create_text(f"{staged_folder}/{_TALLY}", json.dumps(poll_stats))
    pending_folders = {**txn.notes.get("inbox", {}), staged_folder: on_time_ids[-1]}
    if _is_finished(min_cycle_id, txn.notes):
        logger.warning(
            "Rows of finished cycle %d arrived; running it again", min_cycle_id
        )
        pending_folders |= _rewind(commits, txn, min_cycle_id)
    txn.notes["inbox"] = {
        folder: cycle
        for folder, cycle in pending_folders.items()
        if not _is_finished(cycle, txn.notes)
    }
    txn.folders[INBOX.name] = list(txn.notes["inbox"])

    commits = [txn.draft(), *commits][:REWIND_BATCHES]
    txn.notes["receipts"] = [commit.number for commit in commits]
    retained = (
        f
        for commit in commits
        for name, f in commit.folders.items()
        if name != _HELD_FOR_REWIND_KEY
    )
    txn.folders[_HELD_FOR_REWIND_KEY] = sorted(set().union(*retained))


def _rewind(
    commits: list[Commit], txn: FileTransaction, cycle_id: int
) -> dict[str, int]:
    """Roll back to the last ingest commit before ``cycle_id`` ran; return inbox folders from then on."""
    inbox_folders: dict[str, int] = {}
    for commit in commits:
        inbox_folders |= commit.notes["inbox"]
        if not _is_finished(cycle_id, commit.notes):
            txn.restore(SNAPSHOT, commit)
            txn.restore(LOG, commit)
            txn.notes["cycles"] = commit.notes.get("cycles", [])
            break
    return inbox_folders
