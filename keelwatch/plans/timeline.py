"""Shipment history derived from the archive of polled snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelwatch.functions.labels import join_matching_names
from keelwatch.functions.sql import exprs, struct_of
from keelwatch.functions.times import hours_between, is_report_day, report_time_on
from keelwatch.operators.dedup import greatest_per_key
from keelwatch.operators.diff import MEMBERSHIP, compare, any_column_differs
from keelwatch.operators.digests import DIGEST_COLUMN, compute_key_digests
from keelwatch.operators.history import align_history, build_observations, steps
from keelwatch.operators.joins import broadcast_if_small
from keelwatch.operators.running import with_running_aggregate
from keelwatch.operators.sieve import SemiJoinFilter
from keelwatch.schemas import BOOLEAN, LONG, SHIPMENT, TRACKED_FIELDS, build_schema
from keelwatch.sources.scratch import Keep

SHIPMENT_VALUE_COLUMNS = tuple(SHIPMENT.names[1:])
LAST_KNOWN_SCHEMA = build_schema(
    *SHIPMENT, first_cycle=LONG, updated_cycle=LONG, updates=LONG, is_open=BOOLEAN
)

SHORT_NOTICE_HOURS = 72

# This window is applied after deduplication, so its input has one row per shipment and poll.
_CYCLE_WINDOW = "OVER (PARTITION BY process_code ORDER BY cycle_id)"


def membership_history(
    polls: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Classify each shipment as added, removed or retained in every poll after the first."""
    aligned = align_history(polls, ["process_code"], calendar=calendar)
    return aligned.filter("previous_cycle IS NOT NULL").selectExpr(
        "cycle_id", "previous_cycle", "process_code", f"{MEMBERSHIP} AS membership"
    )


def presence_spans(polls: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Find each shipment's spans of consecutive polls and count the polls missed between them."""
    numbered = build_observations(
        polls, ["process_code"], calendar=calendar
    ).selectExpr("*", f"count_if(old IS NULL) {_CYCLE_WINDOW} AS span")
    spans = numbered.groupBy("process_code", "span").agg(
        *exprs(
            "min(cycle_id) AS first_cycle",
            "max(cycle_id) AS last_cycle",
            "count(*) AS cycles",
            "min(position) AS start",
            "bool_or(next_cycle IS NULL) AS is_open",
        )
    )
    previous_end = "lag(start + cycles) OVER (PARTITION BY process_code ORDER BY span)"
    return spans.selectExpr(
        "process_code",
        "span",
        "first_cycle",
        "last_cycle",
        "cycles",
        f"start - {previous_end} AS missed_before",
        "is_open",
    )


def versions(polls: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Build SCD Type 2 schedule versions, valid from ``from_cycle`` to ``to_cycle`` (exclusive)."""
    aligned = align_history(polls, ["process_code"], TRACKED_FIELDS, calendar)
    compared = compare(aligned, TRACKED_FIELDS)
    changes = compared.filter("change_type != 'unchanged'").selectExpr(
        "process_code",
        f"count(new) {_CYCLE_WINDOW} AS version",
        "cycle_id AS from_cycle",
        f"lead(cycle_id) {_CYCLE_WINDOW} AS to_cycle",
        f"lead(change_type) {_CYCLE_WINDOW} AS ended_by",
        "new",
    )
    return changes.filter("new IS NOT NULL").select("*", "new.*").drop("new")


def change_feed(polls: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Build a CDC feed of inserts, updates and deletes for :func:`replay_feed` to rebuild polls."""
    action = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    aligned = align_history(polls, ["process_code"], SHIPMENT_VALUE_COLUMNS, calendar)
    return aligned.filter("NOT (old <=> new)").selectExpr(
        "cycle_id", "process_code", f"{action} AS action", "new.*"
    )


def replay_feed(feed: DataFrame, through: int | None = None) -> DataFrame:
    """Rebuild the latest snapshot, one row per shipment, optionally as of cycle ``through``."""
    if through is not None:
        feed = feed.filter(f"cycle_id <= {through:d}")
    latest = greatest_per_key(
        feed.select("cycle_id", "action", *SHIPMENT.names), ["process_code"]
    )
    return latest.filter("action != 'delete'").select(*SHIPMENT.names)


def compute_upserts(
    target: DataFrame, polls: DataFrame, latest_cycle: int, materialize: Keep
) -> DataFrame:
    """Return the rows to insert or update when merging later ``polls`` into the last-known table.

    Most polled rows are unchanged from the previous one. Digests identify those, so only the
    remaining rows and their shipments' stored rows are read and shuffled with all columns.
    """
    keys = ["process_code", "cycle_id"]
    # A null cycle_id sorts the stored row before all polled rows.
    target = target.selectExpr("*", "CAST(NULL AS BIGINT) AS cycle_id")
    target = target.withColumnRenamed("is_open", "was_open")
    candidate_keys = materialize(_find_upsert_candidates(target, polls, latest_cycle))
    key_filter = SemiJoinFilter(candidate_keys, keys)
    values = f"{struct_of(SHIPMENT_VALUE_COLUMNS)} AS shipment"
    stored = key_filter.candidates(target).selectExpr(
        *keys, values, "first_cycle", "updated_cycle", "updates", "was_open"
    )
    polled = greatest_per_key(
        key_filter.candidates(polls), keys, SHIPMENT_VALUE_COLUMNS
    )
    # Each candidate code gets a sentinel row with only is_open, which sorts last and receives the
    # window totals. Codes that are false positives of the semi-join filter have no sentinel.
    sentinels = candidate_keys.select("process_code", "is_open").distinct()
    combined = stored.unionByName(
        polled.selectExpr(*keys, values), allowMissingColumns=True
    )
    window = "OVER (PARTITION BY process_code ORDER BY is_open NULLS FIRST, cycle_id)"
    history = combined.unionByName(sentinels, allowMissingColumns=True).selectExpr(
        "*", f"lag(shipment) {window} AS latest"
    )
    written_flag = "cycle_id IS NOT NULL AND NOT (shipment <=> latest) AS written"
    totals = history.selectExpr("*", written_flag).selectExpr(
        "process_code",
        "latest.*",
        f"min(coalesce(first_cycle, cycle_id)) {window} AS first_cycle",
        f"max(IF(written, cycle_id, updated_cycle)) {window} AS updated_cycle",
        f"sum(coalesce(updates, IF(written AND latest IS NOT NULL, 1, 0))) {window} AS updates",
        "is_open",
        f"bool_or(written) {window} AS written",
        f"bool_or(was_open) {window} AS was_open",
    )
    upserts = totals.filter("is_open IS NOT NULL AND (written OR is_open != was_open)")
    return upserts.select(*LAST_KNOWN_SCHEMA.names)


def _find_upsert_candidates(
    target: DataFrame, polls: DataFrame, latest_cycle: int
) -> DataFrame:
    """Return the code, cycle and post-merge ``is_open`` flag of each row needed for the merge.

    Candidates are polled rows whose digests don't prove them equal to the previous row, plus the
    stored rows of shipments that have such a row or whose ``is_open`` flag changes.
    """
    stored = compute_key_digests(
        target, ["process_code", "cycle_id", "was_open"], SHIPMENT_VALUE_COLUMNS
    )
    polled = compute_key_digests(
        polls, ["process_code", "cycle_id"], SHIPMENT_VALUE_COLUMNS
    )
    digest_matches = f"{DIGEST_COLUMN} = lag({DIGEST_COLUMN}) {_CYCLE_WINDOW}"
    compared = stored.unionByName(polled, allowMissingColumns=True).selectExpr(
        "*", f"cycle_id IS NOT NULL AND ({digest_matches}) IS NOT TRUE AS may_differ"
    )
    shipment_window = "OVER (PARTITION BY process_code)"
    flagged = compared.selectExpr(
        "*",
        f"bool_or(cycle_id <=> {latest_cycle:d}) {shipment_window} AS is_open",
        f"bool_or(may_differ) {shipment_window} AS any_may_differ",
    )
    is_candidate = (
        "IF(cycle_id IS NULL, any_may_differ OR is_open != was_open, may_differ)"
    )
    return flagged.filter(is_candidate).select("process_code", "cycle_id", "is_open")


def as_of_reports(polls: DataFrame) -> DataFrame:
    """Return the open shipments as of the report time on each weekday that has a poll."""
    poll_days = polls.groupBy("cycle_id", expr("CAST(polled_at AS DATE) AS day")).agg(
        expr("max(polled_at) AS moment")
    )
    cycle_end_times = poll_days.groupBy("cycle_id").agg(expr("max(moment) AS moment"))
    report_times = poll_days.filter(is_report_day("day")).selectExpr(
        f"{report_time_on('day')} AS moment"
    )
    timeline = with_running_aggregate(
        cycle_end_times.unionByName(report_times.distinct(), allowMissingColumns=True),
        [],
        slice_by="year(CAST(moment AS DATE))",
        order_by="moment, cycle_id NULLS LAST",
        combine="max",
        value="cycle_id",
    )
    as_of_cycles = timeline.filter("cycle_id IS NULL").selectExpr(
        "moment AS as_of", "before AS cycle_id"
    )
    snapshots = polls.join(broadcast_if_small(as_of_cycles), "cycle_id")
    return greatest_per_key(
        snapshots, ["as_of", "process_code", "cycle_id"], TRACKED_FIELDS
    )


def short_notice_changes(
    polls: DataFrame, threshold_hours: float = SHORT_NOTICE_HOURS
) -> DataFrame:
    """Find vessel, ETD or voyage changes seen less than ``threshold_hours`` before the old ETD."""
    fields = ("vessel", "etd", "voyage")
    transitions = steps(
        polls, ["process_code"], ["polled_at", "carrier", "client", *fields]
    )
    changes = transitions.filter(any_column_differs(*fields)).selectExpr(
        "cycle_id",
        "process_code",
        "new.carrier",
        "new.client",
        f"{join_matching_names({name: any_column_differs(name) for name in fields})} AS fields",
        "old.etd AS planned_etd",
        "new.etd AS new_etd",
        f"{hours_between('new.polled_at', 'old.etd')} AS notice_hours",
    )
    return changes.filter(f"notice_hours < {float(threshold_hours)}")
