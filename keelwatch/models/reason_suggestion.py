"""Suggest a transfer reason for a change, since date changes without one are not logged.

The model is a decision list (Yarowsky, ACL 1994). For each feature key, such as a carrier or a
carrier and port, it stores the most frequent reason and a confidence score. A change is assigned
the reason of its highest-confidence matching rule. Rules are stored as table rows, so even
per-shipment rules don't have to fit in driver memory.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from keelwatch.functions.sql import exprs, struct_of
from keelwatch.functions.text import to_json_with_nulls, strip_white_space
from keelwatch.functions.times import time_literal
from keelwatch.models.quality import write_metrics
from keelwatch.operators.joins import join_on
from keelwatch.schemas import DOUBLE, STRING, build_schema
from keelwatch.sources.scratch import materialize, write_table

_FEATURE_SETS = (
    ("process_code",),
    ("carrier", "origin_port"),
    ("carrier",),
    ("origin_port",),
)
_FALLBACK_KEY = "{}"
_MODEL_SCHEMA = build_schema(clue=STRING, reason=STRING, confidence=DOUBLE)

# Smoothing prior: a pseudo-count of wrong predictions included in each rule's confidence.
_PRIOR_MISSES = 1.5


def _feature_key_exprs() -> list[str]:
    """Return SQL expressions that encode each feature set's column names and values as JSON."""
    return [to_json_with_nulls(struct_of(columns)) for columns in _FEATURE_SETS]


def build_examples(change_log: DataFrame) -> DataFrame:
    """Build one row per shipment and cycle, with its timestamp, features and ``actual_reason``."""
    non_blank_reason = (
        f"IF({strip_white_space('transfer_reason')} != '', transfer_reason, NULL)"
    )
    return change_log.groupBy("process_code", "cycle_id").agg(
        *exprs(
            "min(logged_at) AS logged_at",
            "max(carrier) AS carrier",
            "max(origin_port) AS origin_port",
            f"max({non_blank_reason}) AS actual_reason",
        )
    )


def train(changes: DataFrame) -> DataFrame:
    """Learn one rule per feature key, plus a fallback rule, from the changes that have a reason."""
    feature_keys = ", ".join([f"'{_FALLBACK_KEY}'", *_feature_key_exprs()])
    return (
        changes.filter("actual_reason IS NOT NULL")
        .selectExpr(
            f"explode(array({feature_keys})) AS clue", "actual_reason AS reason"
        )
        .groupBy("clue", "reason")
        .count()
        .groupBy("clue")
        .agg(
            *exprs(
                "max(struct(count, reason)).reason AS reason",
                f"max(count) / (sum(count) + {_PRIOR_MISSES}D) AS confidence",
            )
        )
    )


def _most_frequent_reason(model: DataFrame) -> Column:
    return model.filter(f"clue = '{_FALLBACK_KEY}'").select("reason").scalar()


def score(model: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``suggested_reason`` to each change, without using its actual reason."""
    key_cols = ["process_code", "cycle_id"]
    feature_keys = changes.selectExpr(
        *key_cols, f"explode(array({', '.join(_feature_key_exprs())})) AS clue"
    )
    suggestions = (
        join_on(feature_keys, model, ["clue"])
        .groupBy(*key_cols)
        .agg(expr("max(struct(confidence, reason)).reason AS suggested_reason"))
    )
    return changes.join(suggestions, key_cols, "left").withColumn(
        "suggested_reason", coalesce("suggested_reason", _most_frequent_reason(model))
    )


def load_model(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load the model saved by :func:`backtest`."""
    return spark.read.schema(_MODEL_SCHEMA).parquet(f"{model_dir}/model")


def backtest(change_log: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Train on the changes before ``cutoff``, and suggest reasons for those at or after it."""
    changes = materialize(build_examples(change_log), "changes")
    cutoff_sql = time_literal(cutoff)
    model = write_table(
        train(changes.filter(f"logged_at < {cutoff_sql}")), f"{model_dir}/model"
    )
    scored = score(model, changes.filter(f"logged_at >= {cutoff_sql}"))
    held_out = write_table(
        scored.select("process_code", "cycle_id", "actual_reason", "suggested_reason"),
        f"{model_dir}/held_out",
    )
    metrics = held_out.withColumn("commonest", _most_frequent_reason(model)).selectExpr(
        "count(actual_reason) AS rows_with_reason",
        "avg(CAST(actual_reason = suggested_reason AS INT)) AS accuracy",
        "avg(CAST(actual_reason = commonest AS INT)) AS baseline_accuracy",
    )
    write_metrics(change_log.sparkSession, model_dir, metrics.first().asDict())
    return held_out
