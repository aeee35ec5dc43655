"""User segmentation by recency, frequency and lifetime value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.money import coalesce_zero
from revloom.learning.crossfit import as_vector
from revloom.models.ltv import final_ltv
from revloom.models.users import active_days
from revloom.session import map_in_parallel
from revloom.sources.scratch import materialize, materialize_measuring

NUM_SEGMENTS = 5
SEEDS = (1, 2, 3)

_FEATURE_COLUMNS = ("recency_days", "active_days", "ltv")


def segment_users(
    events: DataFrame,
    amounts: DataFrame,
    as_of_date: date,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return each user's RFM features and k-means ``segment``, numbered by ascending centroid LTV.

    Features are log-transformed and standardised. Users with identical features are clustered as one
    weighted point to keep iterations cheap. One model is fitted per seed, and the lowest-cost one is used.
    """
    activity = (
        active_days(events)
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of_date), F.max("event_date")).alias("recency_days"),
            F.count("*").cast("int").alias("active_days"),
        )
    )
    log_features = {
        name: F.log1p(F.greatest(name, F.lit(0))) for name in _FEATURE_COLUMNS
    }
    users, stats = materialize_measuring(
        activity.join(final_ltv(amounts), "user_id", "left").withColumn(
            "ltv", coalesce_zero("ltv")
        ),
        "traits",
        **{
            name: F.struct(F.avg(value), F.stddev_pop(value))
            for name, value in log_features.items()
        },
    )
    if stats["ltv"][0] is None:
        return users.withColumn("segment", F.lit(0))

    scaled_features = [
        (log_features[name] - mean) / (stddev or 1.0)
        for name, (mean, stddev) in stats.items()
    ]
    return users.withColumn(
        "segment",
        _nearest_centroid(
            scaled_features, _fit_centroids(users, scaled_features, num_segments)
        ),
    )


def _fit_centroids(
    users: DataFrame, features: list[Column], num_segments: int
) -> list[list[float]]:
    weighted = users.groupBy(
        *(feature.alias(name) for feature, name in zip(features, _FEATURE_COLUMNS))
    ).count()
    points = materialize(weighted, "points").select(
        as_vector(_FEATURE_COLUMNS), "count"
    )

    def fit(seed: int) -> KMeansModel:
        # Unlike the default solver, the row solver handles fewer distinct points than clusters.
        return KMeans(
            k=num_segments, seed=seed, weightCol="count", tol=1e-2, solver="row"
        ).fit(points)

    best_model = min(
        map_in_parallel(users.sparkSession, fit, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()),
        key=lambda centroid: centroid[::-1],
    )


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
