"""Segment clients by stay frequency, length of stay and service usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.functions.dates import nights
from innledger.operators.billing import add_extras
from innledger.sources.scratch import materialize

_FEATURES = ("ln(stays)", "ln(mean_nights)", "parking_share", "dining_share")
_SEED = 7
_MIN_STDDEV = 1e-12


def build_client_features(
    booking: DataFrame, client: DataFrame, parking: DataFrame, dining: DataFrame
) -> DataFrame:
    """Compute ``stays``, ``mean_nights`` and parking and dining shares for each known client with a booking."""
    return (
        add_extras(booking, parking, dining)
        .groupBy("client_id")
        .agg(
            F.count("*").alias("stays"),
            F.avg(nights()).alias("mean_nights"),
            F.expr("avg(int(spots > 0)) AS parking_share"),
            F.expr("avg(int(meals > 0)) AS dining_share"),
        )
        .join(client.select("client_id"), "client_id")
    )


def segment_clients(features: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each client a ``segment`` using k-means on the standardised features."""
    features = materialize(features)
    feature_vector = _standardise_features(features)
    if feature_vector is None:
        return features.withColumn("segment", F.lit(0))
    points = features.withColumn("features", feature_vector)
    # Most clients share a feature vector with many others, so fit on distinct points weighted by count.
    weighted_points = features.groupBy(
        "stays", "mean_nights", "parking_share", "dining_share"
    ).count()
    k_means = KMeans(
        k=num_segments, seed=_SEED, tol=1e-2, weightCol="count", predictionCol="segment"
    )
    return (
        k_means.fit(weighted_points.withColumn("features", feature_vector))
        .transform(points)
        .drop("features")
    )


def _standardise_features(features: DataFrame) -> Column | None:
    """Return a vector of the features scaled to zero mean and unit variance, or None if there are no clients."""
    moments = features.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    if moments[0][0] is None:
        return None
    scaled = (
        (F.expr(feature) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, moments)
    )
    return array_to_vector(F.array(*scaled))
