"""Predict the delay in hours between a shipment's estimated and actual departure.

The prediction is the overall mean delay plus a carrier effect and a port effect. Effects are mean
residuals, shrunk towards zero when there are few departures. The model is a table with one row per
effect, so it scales to any number of carriers and ports, and unseen ones contribute zero.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from keelwatch.functions.sql import exprs
from keelwatch.functions.times import hours_between, time_literal
from keelwatch.models.quality import write_metrics
from keelwatch.operators.joins import join_lookup
from keelwatch.plans.view import filter_freight_services
from keelwatch.schemas import DOUBLE, LONG, STRING, build_schema
from keelwatch.sources.scratch import materialize, write_table

_FACTORS = ("carrier_id", "origin_id")
_MODEL_SCHEMA = build_schema(factor=STRING, id=LONG, hours=DOUBLE)

# Shrinkage prior: each effect includes this many pseudo-observations with a residual of zero.
_PRIOR_DEPARTURES = 5


def departures(movements: DataFrame, services: DataFrame) -> DataFrame:
    """Return each movement with the model's factors, and ``actual_hours`` if it is confirmed."""
    by_movement = filter_freight_services(services).groupBy("movement_id")
    carriers = by_movement.agg(expr("min(supplier_id) AS carrier_id"))
    return movements.join(carriers, "movement_id", "left").selectExpr(
        "movement_id",
        "etd",
        "confirmed_at",
        *_FACTORS,
        f"{hours_between('etd', 'confirmed_at')} AS actual_hours",
    )


def train(confirmed_df: DataFrame) -> DataFrame:
    """Fit the effects table to confirmed :func:`departures`, one factor at a time."""
    # Sum as decimal so that the result doesn't depend on row order.
    mean = "CAST(sum(CAST(actual_hours AS DECIMAL(24, 6))) AS DOUBLE) / count(*)"
    residuals = confirmed_df.groupBy(*_FACTORS).agg(
        *exprs("count(*) AS n", f"{mean} AS residual")
    )
    residuals = materialize(residuals, "delay-cells")

    overall_mean = residuals.selectExpr(
        "round(coalesce(sum(n * residual) / sum(n), 0), 6)"
    ).first()[0]
    residuals = residuals.withColumn("residual", col("residual") - overall_mean)
    effect_dfs = [
        residuals.sparkSession.sql(
            "SELECT 'overall', CAST(NULL AS BIGINT), ?", args=[overall_mean]
        )
    ]
    for factor in _FACTORS:
        effect = (
            f"round(sum(n * residual) / (sum(n) + {_PRIOR_DEPARTURES}), 6) AS effect"
        )
        effects = (
            residuals.filter(f"{factor} IS NOT NULL").groupBy(factor).agg(expr(effect))
        )
        effect_dfs.append(effects.selectExpr(f"'{factor}'", "*"))
        residuals = join_lookup(residuals, factor, effects, "effect").selectExpr(
            *_FACTORS, "n", "residual - coalesce(effect, 0) AS residual"
        )
    return reduce(DataFrame.union, effect_dfs).toDF(*_MODEL_SCHEMA.names)


def score(model: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` to the output of :func:`departures`."""
    scored = df.withColumn(
        "overall", model.filter("factor = 'overall'").select("hours").scalar()
    )
    for factor in _FACTORS:
        effects = model.filter(f"factor = '{factor}'").select("id", "hours")
        scored = join_lookup(scored, factor, effects, f"{factor}_effect")
    total = " + ".join(
        ["overall", *(f"coalesce({factor}_effect, 0)" for factor in _FACTORS)]
    )
    return scored.selectExpr(*df.columns, f"{total} AS predicted_hours")


def load_model(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load the model saved by :func:`backtest`."""
    return spark.read.schema(_MODEL_SCHEMA).parquet(f"{model_dir}/model")


def backtest(
    movements: DataFrame, services: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on departures due and confirmed before ``cutoff``; score those due at or after it."""
    departures_df = departures(movements, services)
    cutoff_sql = time_literal(cutoff)
    train_filter = f"etd < {cutoff_sql} AND confirmed_at < {cutoff_sql}"
    model = write_table(train(departures_df.filter(train_filter)), f"{model_dir}/model")
    scored = score(model, departures_df.filter(f"etd >= {cutoff_sql}"))
    held_out = write_table(
        scored.select("movement_id", "actual_hours", "predicted_hours"),
        f"{model_dir}/held_out",
    )

    median = f"percentile_approx({hours_between('etd', 'confirmed_at')}, 0.5)"
    baseline = movements.filter(train_filter).selectExpr(median).scalar()
    metrics = held_out.withColumn("baseline", baseline).selectExpr(
        "count(actual_hours) AS confirmed_rows",
        "avg(abs(actual_hours - predicted_hours)) AS mean_absolute_error",
        "avg(abs(actual_hours - baseline)) AS baseline_mean_absolute_error",
    )
    write_metrics(movements.sparkSession, model_dir, metrics.first().asDict())
    return held_out
