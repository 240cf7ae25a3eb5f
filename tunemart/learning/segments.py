"""Listener segmentation by listening behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log,
    stddev_pop,
)

from tunemart.functions.columns import all_not_null, flag
from tunemart.learning.clustering import with_cluster
from tunemart.sources.folders import materialize
from tunemart.warehouse.events import is_paid, is_skip

FEATURES = ("log_plays", "skip_rate", "paid_share", "variety")


def listener_features(plays: DataFrame) -> DataFrame:
    """Compute each user's log play count, skip rate, paid share and distinct artists per play."""
    return (
        plays.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            log(count("*")).alias("log_plays"),
            avg(flag(is_skip())).alias("skip_rate"),
            avg(flag(is_paid())).alias("paid_share"),
            (count_distinct("artist") / count("*")).alias("variety"),
        )
    )


def segment_listeners(plays: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's features and k-means ``segment``, clustering on standardised features."""
    users = materialize(listener_features(plays))
    stats = users.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
    ]
    points = users.withColumn("features", array_to_vector(array(*scaled)))
    return with_cluster(
        points, "segment", KMeans(k=num_segments, maxIter=30, tol=0.01), starts=3
    )
