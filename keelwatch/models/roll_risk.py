"""Predict the probability that an open shipment changes vessel or voyage within the next polls.

The model is a logistic regression on carrier, origin port, lead time to departure, prior change
counts and whether the vessel and voyage are populated. Training examples are shipment snapshots
from earlier polls, labelled using subsequent polls.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from keelwatch.functions.times import hours_between
from keelwatch.models.quality import write_metrics
from keelwatch.operators.frames import empty_frame
from keelwatch.operators.history import cycle_ids, build_observations
from keelwatch.operators.ranking import area_under_roc
from keelwatch.schemas import DOUBLE, BOOLEAN, STRING, build_schema
from keelwatch.sources.scratch import materialize, write_table

HORIZON_POLLS = 4

_FEATURES = (
    "carrier",
    "origin_port",
    "lead_time",
    "naming",
    "logged_changes",
    "polled_changes",
)
_RESULT_SCHEMA = build_schema(process_code=STRING, changed=BOOLEAN, risk=DOUBLE)


def examples(
    polls: DataFrame, change_log: DataFrame, horizon: int = HORIZON_POLLS
) -> DataFrame:
    """Build the features and the ``changed`` label for each shipment in each poll.

    Features use no data from later cycles. A row's label is complete only if ``horizon`` polls
    follow it.
    """
    observations = build_observations(
        polls,
        ["process_code"],
        ["polled_at", "etd", "origin_port", "vessel", "carrier", "voyage"],
    ).selectExpr("*", "struct(new.vessel, new.voyage) AS sailing")
    prior_changes = change_log.filter(
        col("cycle_id") <= polls.selectExpr("min(cycle_id)").scalar()
    )
    logged_counts = prior_changes.groupBy("process_code").agg(
        expr("count(DISTINCT cycle_id) AS logged")
    )

    window_spec = "PARTITION BY process_code ORDER BY position"
    horizon_window = (
        f"OVER ({window_spec} RANGE BETWEEN CURRENT ROW AND {horizon:d} FOLLOWING)"
    )
    change_count = f"count_if(old.vessel != new.vessel OR old.voyage != new.voyage) OVER ({window_spec})"
    # A vessel or voyage that became null is usually restored, unlike one that was never populated.
    has_sailing = "new.vessel IS NOT NULL AND new.voyage IS NOT NULL"
    naming_status = f"IF({has_sailing}, 'named', IF(bool_or({has_sailing}) OVER ({window_spec}), 'lost', 'never'))"
    days_to_etd = f"{hours_between('new.polled_at', 'new.etd')} / 24"
    return observations.join(logged_counts, "process_code", "left").selectExpr(
        "cycle_id",
        "process_code",
        "new.carrier",
        "new.origin_port",
        f"CAST(floor(sign({days_to_etd}) * log2(1 + abs({days_to_etd}))) AS STRING) AS lead_time",
        f"{naming_status} AS naming",
        "log1p(coalesce(logged, 0)) AS logged_changes",
        f"log1p({change_count}) AS polled_changes",
        f"NOT (min(sailing) {horizon_window} <=> max(sailing) {horizon_window}) AS changed",
    )


def train(labelled_df: DataFrame, model_dir: str) -> PipelineModel:
    """Fit the model on :func:`examples`, save it to ``model_dir`` and return the reloaded model.

    Duplicate examples are aggregated into one weighted row to keep optimiser iterations cheap. One
    all-null example per class keeps the fit defined when the training data lacks either class.
    """
    spark = labelled_df.sparkSession
    placeholder_df = spark.sql("SELECT explode(array(true, false)) AS changed")
    weighted_df = (
        labelled_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(*_FEATURES, expr("CAST(changed AS DOUBLE) AS label"))
        .agg(expr("CAST(count(*) AS DOUBLE) AS weight"))
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=2**13
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.001, standardization=False, maxIter=20
    )
    fitted_model = regression.fit(
        hasher.transform(materialize(weighted_df, "examples"))
    )
    PipelineModel([hasher, fitted_model]).write().session(spark).save(
        f"{model_dir}/model"
    )
    # A freshly fitted model's summary references the session, which can break task serialization.
    return load_model(model_dir)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted probability as ``risk`` to the output of :func:`examples`."""
    risk = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(df).select(*df.columns, risk.alias("risk"))


def load_model(model_dir: str) -> PipelineModel:
    """Load the model saved by :func:`train`."""
    return PipelineModel.load(f"{model_dir}/model")


def backtest(
    polls: DataFrame,
    change_log: DataFrame,
    model_dir: str,
    horizon: int = HORIZON_POLLS,
) -> DataFrame:
    """Hold out the last ``horizon`` polls, train on the rest and score the poll at the cutoff."""
    spark = polls.sparkSession
    latest_cycles = cycle_ids(polls, 2 * horizon + 1, newest_first=True)
    if len(latest_cycles) <= horizon:
        return empty_frame(spark, _RESULT_SCHEMA)
    cutoff = latest_cycles[horizon]
    labelled_df = materialize(
        examples(polls, change_log, horizon).filter(f"cycle_id <= {cutoff}"), "labelled"
    )

    if len(latest_cycles) > 2 * horizon:
        model = train(labelled_df.filter(f"cycle_id <= {latest_cycles[-1]}"), model_dir)
    else:
        # No poll has a full label horizon before the cutoff, so fall back to truncated horizons.
        truncated_df = examples(
            polls.filter(f"cycle_id <= {cutoff}"), change_log, horizon
        )
        model = train(truncated_df.filter(f"cycle_id < {cutoff}"), model_dir)

    scored_df = score(model, labelled_df.filter(f"cycle_id = {cutoff}")).select(
        *_RESULT_SCHEMA.names
    )
    holdout_df = write_table(scored_df, f"{model_dir}/held_out")
    auc = area_under_roc(holdout_df, "risk", "changed")
    write_metrics(spark, model_dir, {"cut_cycle": cutoff, "area_under_roc": auc})
    return holdout_df
