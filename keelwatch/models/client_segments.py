"""Cluster clients by shipment volume and schedule volatility using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from keelwatch.functions.sql import exprs
from keelwatch.sources.scratch import materialize

NUM_SEGMENTS = 4

_FEATURES = {
    "log_shipments": "ln(shipments)",
    "vessel_share": "vessel_share",
    "etd_share": "etd_share",
}
_MAX_FIT_ATTEMPTS = 20


def build_client_profiles(polls: DataFrame) -> DataFrame:
    """Compute each client's shipment count and the fractions with vessel and ETD changes."""
    return (
        polls.filter("client IS NOT NULL")
        .groupBy("client", "process_code")
        .agg(
            *exprs(
                "min(vessel) < max(vessel) AS new_vessel",
                "min(etd) < max(etd) AS new_etd",
            )
        )
        .groupBy("client")
        .agg(
            *exprs(
                "count(*) AS shipments",
                "count_if(new_vessel) / count(*) AS vessel_share",
                "count_if(new_etd) / count(*) AS etd_share",
            )
        )
    )


def segment_clients(
    polls: DataFrame, model_dir: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a ``segment`` to each client's profile, and write each segment's centroid and size."""
    profiles = materialize(build_client_profiles(polls), "clients")
    scaled = _with_scaled_features(profiles)
    points = materialize(
        scaled.groupBy("point").agg(expr("count(*) AS weight")), "points"
    )

    def with_feature_vector(df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(col("point")))

    k = min(num_segments, points.count())
    if k < 2:
        predictions = scaled.withColumn("prediction", lit(0))
    else:
        predictions = _fit_kmeans(with_feature_vector(points), k).transform(
            with_feature_vector(scaled)
        )
    segmented = predictions.selectExpr(
        *profiles.columns, "CAST(prediction AS BIGINT) AS segment"
    )

    centroid_exprs = (
        f"avg({feature}) AS {name}" for name, feature in _FEATURES.items()
    )
    summary = segmented.groupBy("segment").agg(
        *exprs("count(*) AS clients", *centroid_exprs)
    )
    summary.write.parquet(f"{model_dir}/segments")
    return segmented


def _with_scaled_features(profiles: DataFrame) -> DataFrame:
    """Add ``point``: the features standardized to mean 0 and variance 1, or 0 if constant."""
    stats = profiles.selectExpr(
        *(
            f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))"
            for x in _FEATURES.values()
        )
    ).first()
    scaled_exprs = (
        f"({feature} - {mean!r}D) / {stddev!r}D" if has_variance else "0D"
        for feature, (mean, stddev, has_variance) in zip(_FEATURES.values(), stats)
    )
    return profiles.selectExpr("*", f"array({', '.join(scaled_exprs)}) AS point")


def _fit_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means to distinct weighted points, reseeding in the rare case of an empty cluster."""
    for seed in range(_MAX_FIT_ATTEMPTS):
        init_mode = "k-means||" if seed == 0 else "random"
        kmeans = KMeans(
            k=k, weightCol="weight", initMode=init_mode, seed=seed, tol=0.01
        )
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_FIT_ATTEMPTS} attempts"
    )
