"""Cluster users into segments by activity and purchase behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log1p, stddev_pop, struct

from eventstrata.operators.engagement import user_days, filter_user_events
from eventstrata.runtime import materialise

_FEATURE_COLUMNS = ("event_count", "active_days", "purchases")


def segment_users(bronze: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's totals and k-means `segment`, numbered from least to most active.

    Features are the log-transformed totals, standardised to mean 0 and variance 1. Many users share
    a feature vector, so k-means is fitted on the distinct vectors, weighted by user count.
    """
    totals = (
        user_days(filter_user_events(bronze))
        .groupBy("user_id")
        .agg(F.sum("row_count"), count("*"), F.sum("purchases"))
        .toDF("user_id", *_FEATURE_COLUMNS)
    )
    users = materialise(totals, "user-totals")
    weighted_points = users.groupBy(*_FEATURE_COLUMNS).count()
    num_clusters = weighted_points.limit(num_segments).count()
    if num_clusters < 2:
        return users.withColumn("segment", lit(0))

    log_cols = [log1p(name) for name in _FEATURE_COLUMNS]
    stats = users.agg(*(struct(avg(col), stddev_pop(col)) for col in log_cols)).first()
    scaled = (
        (col - mean) / (sd or 1.0)
        for col, (mean, sd) in zip(log_cols, stats, strict=True)
    )
    features = array_to_vector(array(*scaled))
    estimator = KMeans(k=num_clusters, weightCol="count", seed=seed, maxIter=200)
    model = estimator.fit(weighted_points.withColumn("features", features))

    activity = [centre.sum() for centre in model.clusterCenters()]
    ranking = sorted(range(len(activity)), key=activity.__getitem__)
    segment_ids = lit([ranking.index(cluster) for cluster in range(len(ranking))])
    predictions = model.transform(users.withColumn("features", features))
    return predictions.select(
        *users.columns, segment_ids[F.col("prediction")].alias("segment")
    )
