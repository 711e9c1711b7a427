"""Flag shipments that are amended far more than is normal for their carrier and port.

A shipment's history combines its logged changes with those detected in polls after the log ends.
It is summarized by a few measures, log-transformed because counts are long-tailed. The baseline
mean and standard deviation of each measure are estimated per carrier and port, with shrinkage
toward the carrier estimate for low-volume ports and the global estimate for low-volume carriers.
"""

from pyspark.sql import DataFrame

from keelwatch.functions.sql import exprs
from keelwatch.operators.diff import compare
from keelwatch.operators.history import build_observations
from keelwatch.operators.joins import join_on
from keelwatch.plans.scorecards import SLIP_HOURS
from keelwatch.schemas import TRACKED_FIELDS
from keelwatch.sources.scratch import materialize, write_table

# Z-score threshold. Typically flags just under 1% of shipments.
ANOMALY_THRESHOLD = 2.5

_LANE_KEYS = ("carrier", "origin_port")
_MEASURES = ("amendments", "vessel_changes", "days_moved")
# Prior strength: at this many shipments, a group's estimate and its parent's have equal weight.
_PRIOR_SHIPMENTS = 30
# Standard deviation floor, so one change in a zero-variance group does not get an infinite z-score.
_MIN_SPREAD = 0.3


def summarize_shipments(change_log: DataFrame, polls: DataFrame) -> DataFrame:
    """Return one row per shipment in either table: its latest carrier and port and its measures."""
    observations = build_observations(
        polls, ["process_code"], [*TRACKED_FIELDS, *_LANE_KEYS]
    )
    last_logged_cycle = change_log.selectExpr("max(cycle_id)").scalar()
    polled_changes = (
        compare(observations, TRACKED_FIELDS)
        .withColumn("log_end", last_logged_cycle)
        .selectExpr("*", "IF(cycle_id <= log_end, NULL, changes) AS unlogged")
        .selectExpr(
            "process_code",
            "cycle_id",
            "new.carrier",
            "new.origin_port",
            "inline_outer(unlogged)",
        )
    )
    cycle_summaries = (
        polled_changes.union(change_log.select(*polled_changes.columns))
        .groupBy("process_code", "cycle_id")
        .agg(
            *exprs(
                "max(struct(carrier, origin_port)) AS lane",
                "count(field) > 0 AS amended",
                "bool_or(field = 'vessel') AS new_vessel",
                f"max(IF(field = 'etd', abs({SLIP_HOURS}) / 24, 0)) AS days",
            )
        )
    )
    summaries = cycle_summaries.groupBy("process_code").agg(
        *exprs(
            "max_by(lane, cycle_id) AS lane",
            "count_if(amended) AS amendments",
            "count_if(new_vessel) AS vessel_changes",
            "round(sum(days), 6) AS days_moved",
        )
    )
    return summaries.select("process_code", "lane.*", *_MEASURES)


def train(summaries: DataFrame) -> DataFrame:
    """Estimate the baseline ``<measure>_mean`` and ``<measure>_spread`` per carrier and port."""
    moments = {
        f"{name}_{power}": f"pow(log1p({name}), {power})"
        for name in _MEASURES
        for power in (1, 2)
    }
    global_moments = summaries.selectExpr(
        *(f"coalesce(avg({m}), 0D)" for m in moments.values())
    ).first()
    lane_totals = summaries.groupBy(*_LANE_KEYS).agg(
        *exprs(
            "count(*) AS peers",
            *(f"sum({value}) AS {name}" for name, value in moments.items()),
        )
    )

    def shrink_to_prior(total: str, shipment_count: str, prior: str) -> str:
        return f"({total} + {_PRIOR_SHIPMENTS} * {prior}) / ({shipment_count} + {_PRIOR_SHIPMENTS})"

    def estimate_moment(name: str, global_moment: float) -> str:
        window = "OVER (PARTITION BY carrier)"
        carrier_moment = shrink_to_prior(
            f"sum({name}) {window}", f"sum(peers) {window}", f"{global_moment!r}D"
        )
        return f"{shrink_to_prior(name, 'peers', carrier_moment)} AS {name}"

    lane_moments = lane_totals.selectExpr(
        *_LANE_KEYS, "peers", *map(estimate_moment, moments, global_moments)
    )
    return lane_moments.selectExpr(
        *_LANE_KEYS,
        "peers",
        *(f"{name}_1 AS {name}_mean" for name in _MEASURES),
        *(
            f"sqrt(greatest({name}_2 - pow({name}_1, 2), pow({_MIN_SPREAD}, 2))) AS {name}_spread"
            for name in _MEASURES
        ),
    )


def score(
    model: DataFrame, summaries: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add the highest z-score as ``score``, the ``is_unusual`` flag and the measure flagged."""
    z_scores = (
        f"struct((log1p({name}) - {name}_mean) / {name}_spread AS score, '{name}' AS measure)"
        for name in _MEASURES
    )
    return (
        join_on(summaries, model, _LANE_KEYS, "left")
        .selectExpr("*", f"greatest({', '.join(z_scores)}) AS worst")
        .selectExpr(
            *summaries.columns,
            "peers",
            "round(worst.score, 6) AS score",
            f"IF(worst.score >= {float(threshold)}, worst.measure, NULL) AS unusual_in",
        )
        .selectExpr("*", "unusual_in IS NOT NULL AS is_unusual")
    )


def flag_anomalies(
    change_log: DataFrame,
    polls: DataFrame,
    model_dir: str,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Train and save the baseline model, and score every shipment against it."""
    summaries = materialize(summarize_shipments(change_log, polls), "histories")
    return score(
        write_table(train(summaries), f"{model_dir}/model"), summaries, threshold
    )
