"""Update each shipment's severity incrementally, and emit one alert when it becomes high.

Each batch looks up only its own shipments. The table is sorted by ``process_code`` so that the scan
can skip other shipments, and the keys replaced by earlier batches are not read at all.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from keelwatch.functions.labels import HIGH_THRESHOLD, severity
from keelwatch.functions.sql import exprs
from keelwatch.operators.dedup import top_n_per_key
from keelwatch.operators.sieve import SemiJoinFilter, build_prefix_predicate
from keelwatch.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from keelwatch.sources.file_store import FileStore, FileTransaction
from keelwatch.sources.scratch import workspace
from keelwatch.sources.store import Table
from keelwatch.streaming.runner import start_updates

_OUTPUT_SCHEMA = build_schema(
    process_code=STRING,
    change_count=LONG,
    severity=STRING,
    last_logged_at=TIMESTAMP_NTZ,
    high_since=TIMESTAMP_NTZ,
)

# A late row can move high_since earlier, so each shipment also stores its four earliest timestamps.
SEVERITY = Table(
    "severity",
    build_schema(
        *_OUTPUT_SCHEMA, earliest=ArrayType(TIMESTAMP_NTZ), previous_count=LONG
    ),
    keys=("process_code",),
)
ALERTS = Table(
    "alerts",
    build_schema(process_code=STRING, change_count=LONG, high_since=TIMESTAMP_NTZ),
)


def start_severity(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates :data:`SEVERITY` and :data:`ALERTS` in one transaction per batch."""
    process_batch = partial(_update_severity, folder)
    return start_updates(
        changes.select("process_code", "logged_at"), folder, process_batch, every
    )


def read_severity(store: FileStore) -> DataFrame:
    """Return the current severity record for each shipment."""
    return store.read(SEVERITY).select(*_OUTPUT_SCHEMA.names)


def _update_severity(folder: str, batch: DataFrame, change: FileTransaction) -> None:
    store = FileStore(batch.sparkSession, folder)
    folders = change.folders.get(SEVERITY.name)
    with workspace(store.spark, "severity") as materialize:
        updates_df, stored_df = _aggregate_batch(batch), store.scan(
            folders, SEVERITY.schema
        )
        if folders:
            updates_df = materialize(updates_df)
            stored_df = _latest_versions(stored_df, updates_df.select("process_code"))
        upserted_df = change.upsert(SEVERITY, _merge_with_stored(updates_df, stored_df))
    change.append(
        ALERTS,
        upserted_df.filter(f"previous_count < {HIGH_THRESHOLD} AND severity = 'high'"),
    )


def _aggregate_batch(batch: DataFrame) -> DataFrame:
    totals = batch.groupBy("process_code").agg(
        *exprs("count(*) AS new_rows", "max(logged_at) AS new_latest")
    )
    earliest_rows = top_n_per_key(batch, ["process_code"], "logged_at", HIGH_THRESHOLD)
    earliest_timestamps = earliest_rows.groupBy("process_code").agg(
        expr("collect_list(logged_at) AS new_earliest")
    )
    return totals.join(earliest_timestamps, "process_code")


def _latest_versions(versions: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the latest row per given code, relying on ``change_count`` increasing with each version."""
    candidates = SemiJoinFilter(codes).candidates(
        versions.filter(build_prefix_predicate(codes, "process_code"))
    )
    latest = expr("max(struct(change_count, last_logged_at, earliest)) AS latest")
    return (
        candidates.groupBy("process_code")
        .agg(latest)
        .select("process_code", "latest.*")
    )


def _merge_with_stored(updates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    sorted_timestamps = "sort_array(concat(coalesce(earliest, array()), new_earliest))"
    return (
        updates_df.join(stored_df, "process_code", "left")
        .selectExpr(
            "process_code",
            "coalesce(change_count, 0) AS previous_count",
            "coalesce(change_count, 0) + new_rows AS change_count",
            "greatest(last_logged_at, new_latest) AS last_logged_at",
            f"slice({sorted_timestamps}, 1, {HIGH_THRESHOLD}) AS earliest",
        )
        .selectExpr(
            "*",
            f"{severity('change_count')} AS severity",
            f"try_element_at(earliest, {HIGH_THRESHOLD}) AS high_since",
        )
        .sortWithinPartitions("process_code")
    )
