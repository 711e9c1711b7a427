"""Compare every poll of a table with the previous poll in a single pass.

The input contains full table snapshots identified by ``cycle_id``. Ids increase over time and may
have gaps, so the previous poll is the next lower id present. The output has the ``old`` and ``new``
structs that :func:`keelwatch.operators.diff.compare` expects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct, when

from keelwatch.functions.sql import quote_identifiers, struct_of
from keelwatch.operators.dedup import greatest_per_key
from keelwatch.operators.diff import ON_BOTH_SIDES, compare, unpivot_changes
from keelwatch.operators.digests import DIGEST_COLUMN, compute_key_digests
from keelwatch.operators.frames import small_frame
from keelwatch.operators.joins import MAX_BROADCAST_ROWS
from keelwatch.operators.running import with_running_aggregate
from keelwatch.operators.sieve import SemiJoinFilter
from keelwatch.schemas import LONG, build_schema
from keelwatch.sources.scratch import Keep

_CALENDAR_SCHEMA = build_schema(
    cycle_id=LONG, position=LONG, previous_cycle=LONG, next_cycle=LONG
)


def first_poll(polls: DataFrame) -> DataFrame:
    """Return the rows of the earliest cycle."""
    return polls.filter(col("cycle_id") == polls.selectExpr("min(cycle_id)").scalar())


def last_poll(polls: DataFrame) -> DataFrame:
    """Return the rows of the latest cycle."""
    return polls.filter(col("cycle_id") == polls.selectExpr("max(cycle_id)").scalar())


def polls_between(
    polls: DataFrame, after: int | None, through: int | None
) -> DataFrame:
    """Filter to ``after < cycle_id <= through``; ``None`` leaves that end unbounded."""
    if after is not None:
        polls = polls.filter(f"cycle_id > {after:d}")
    return polls if through is None else polls.filter(f"cycle_id <= {through:d}")


def cycle_ids(polls: DataFrame, limit: int, newest_first: bool = False) -> list[int]:
    """Return the first ``limit`` cycle ids in ascending order, or descending if ``newest_first``."""
    ids = (
        polls.select("cycle_id")
        .distinct()
        .orderBy("cycle_id", ascending=not newest_first)
    )
    return [row.cycle_id for row in ids.take(limit)]


def calendar_from_ids(spark: SparkSession, ids: Sequence[int]) -> DataFrame:
    """Build a calendar of each cycle's position, previous cycle and next cycle from ascending ids."""
    entries = zip(ids, range(len(ids)), [None, *ids], [*ids[1:], None])
    return small_frame(
        spark,
        [dict(zip(_CALENDAR_SCHEMA.names, entry)) for entry in entries],
        _CALENDAR_SCHEMA,
    )


def poll_calendar(
    polls: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return one row per cycle: zero-based ``position``, ``previous_cycle`` and ``next_cycle``.

    The calendar is broadcast for up to ``max_broadcast`` polls, by default nine years of ten-minute
    polling. A larger calendar is computed on the cluster and joined without a broadcast hint.
    """
    ids = cycle_ids(polls, max_broadcast + 1)
    if len(ids) <= max_broadcast:
        return broadcast(calendar_from_ids(polls.sparkSession, ids))
    positions = with_running_aggregate(
        polls.select("cycle_id").distinct(),
        [],
        slice_by="shiftright(cycle_id, 16)",
        order_by="cycle_id",
        combine="sum",
        value="1L",
    ).selectExpr("cycle_id", "coalesce(before, 0) AS position")
    previous_cycles = positions.selectExpr(
        "position + 1 AS position", "cycle_id AS previous_cycle"
    )
    next_cycles = positions.selectExpr(
        "position - 1 AS position", "cycle_id AS next_cycle"
    )
    calendar = positions.join(previous_cycles, "position", "left").join(
        next_cycles, "position", "left"
    )
    return calendar.select(*_CALENDAR_SCHEMA.names)


def build_observations(
    polls: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key and cycle in which it appears, joined to the calendar.

    ``new`` holds ``columns`` of the key's greatest row. ``old`` holds those of the previous cycle,
    or null if the key is absent from it. ``leaves`` is true if the next cycle lacks the key.

    Rows are deduplicated first, so even for a hot key the window processes at most one row per
    poll.
    """
    if columns:
        deduplicated = greatest_per_key(polls, [*keys, "cycle_id"], columns)
        observations = deduplicated.selectExpr(
            "cycle_id", *quote_identifiers(keys), f"{struct_of(columns)} AS new"
        )
    else:
        observations = (
            polls.select("cycle_id", *quote_identifiers(keys))
            .distinct()
            .selectExpr("*", "true AS new")
        )
    return _with_adjacent_cycles(
        observations, keys, poll_calendar(polls) if calendar is None else calendar
    )


def _with_adjacent_cycles(
    df: DataFrame, keys: Sequence[str], calendar: DataFrame
) -> DataFrame:
    with_calendar = df.join(calendar, "cycle_id")
    window = (
        f"OVER (PARTITION BY {', '.join(quote_identifiers(keys))} ORDER BY cycle_id)"
    )
    return with_calendar.selectExpr(
        "*",
        f"IF(lag(cycle_id) {window} = previous_cycle, lag(new) {window}, NULL) AS old",
        f"NOT (lead(cycle_id) {window} <=> next_cycle) AS leaves",
    )


def steps(polls: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return the observations whose key also appears in the previous cycle."""
    return build_observations(polls, keys, columns).filter("old IS NOT NULL")


def align_history(
    polls: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Align each cycle with the previous one, returning ``old`` and ``new`` per key in either.

    The earliest cycle has a null ``previous_cycle``, and all its keys appear as added.
    """
    return _with_removals(build_observations(polls, keys, columns, calendar), keys)


def align_changed_history(
    polls: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    compare_columns: Sequence[str],
    calendar: DataFrame,
    keep: Keep,
) -> DataFrame:
    """Compute :func:`align_history`, excluding the earliest cycle and most unchanged rows.

    The polls are first aligned by a digest of ``compare_columns``, then rescanned for the keys and
    cycles that may have changed, so only those rows are shuffled at full width. Values of added or
    removed keys are not fetched: their one non-null struct has all-null fields.
    """
    observation_keys = [*keys, "cycle_id"]
    digests = compute_key_digests(polls, observation_keys, compare_columns).withColumn(
        "new", struct(DIGEST_COLUMN)
    )
    aligned = _with_removals(_with_adjacent_cycles(digests, keys, calendar), keys)
    is_candidate = f"previous_cycle IS NOT NULL AND (old.{DIGEST_COLUMN} = new.{DIGEST_COLUMN}) IS NOT TRUE"
    presence_flags = {
        side: when(col(side).isNotNull(), True) for side in ("old", "new")
    }
    candidates = keep(aligned.filter(is_candidate).withColumns(presence_flags))

    both_cycles = "explode(array(previous_cycle, cycle_id)) AS cycle_id"
    keys_to_fetch = keep(
        candidates.filter(ON_BOTH_SIDES).selectExpr(
            *quote_identifiers(keys), both_cycles
        )
    )
    fetched = align_history(
        SemiJoinFilter(keys_to_fetch).candidates(polls), keys, columns, calendar
    )
    fields = fetched.schema["new"].dataType
    null_struct = struct(
        *(lit(None).cast(field.dataType).alias(field.name) for field in fields)
    )
    placeholders = {side: when(col(side), null_struct) for side in presence_flags}
    added_or_removed = candidates.filter(f"NOT {ON_BOTH_SIDES}").withColumns(
        placeholders
    )
    return fetched.filter(ON_BOTH_SIDES).unionByName(added_or_removed)


def _with_removals(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    exploded = observations.selectExpr(
        "*", "explode(IF(leaves, array(false, true), array(false))) AS _gone"
    )
    return exploded.selectExpr(
        *quote_identifiers(keys),
        "IF(_gone, next_cycle, cycle_id) AS cycle_id",
        "IF(_gone, cycle_id, previous_cycle) AS previous_cycle",
        "IF(_gone, new, old) AS old",
        "IF(_gone, NULL, new) AS new",
    )


def diff_history(
    polls: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return every addition, removal and changed field between consecutive polls."""
    aligned = align_history(polls, keys, columns, calendar).filter(
        "previous_cycle IS NOT NULL"
    )
    return unpivot_changes(compare(aligned, columns), ["cycle_id", *keys])
