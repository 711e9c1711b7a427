"""Maintain every shipment's last known state, including shipments no longer in the view."""

from pyspark.sql import DataFrame

from keelwatch.operators.history import cycle_ids, polls_between
from keelwatch.plans.timeline import LAST_KNOWN_SCHEMA, compute_upserts
from keelwatch.sources.file_store import FileStore
from keelwatch.sources.scratch import workspace
from keelwatch.sources.store import Table

LAST_KNOWN_SHIPMENTS = Table("last_known", LAST_KNOWN_SCHEMA, keys=("process_code",))


def merge_polls(
    store: FileStore, polls: DataFrame, polls_per_commit: int = 144
) -> None:
    """Upsert polls newer than the last merged poll, in order. Earlier polls are ignored.

    Each commit merges a batch of polls and writes only the changed rows.
    """
    if polls_per_commit < 1:
        raise ValueError("polls_per_commit must be at least 1")
    while True:
        with store.transaction() as txn, workspace(store.spark, "merge") as checkpoint:
            backlog = polls_between(polls, txn.notes.get("merged_through"), None)
            pending_ids = cycle_ids(backlog, polls_per_commit + 1)
            batch_ids = pending_ids[:polls_per_commit]
            if batch_ids:
                batch = polls_between(backlog, None, batch_ids[-1])
                upserts = compute_upserts(
                    txn.read(LAST_KNOWN_SHIPMENTS), batch, batch_ids[-1], checkpoint
                )
                txn.upsert(LAST_KNOWN_SHIPMENTS, upserts)
                txn.notes["merged_through"] = batch_ids[-1]
        if batch_ids == pending_ids:
            return
