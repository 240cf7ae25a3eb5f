"""Deterministic k-means clustering that accepts any number of points."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tunemart.session import run_in_parallel

_POINTS_PER_TASK = 20_000


def with_cluster(
    points: DataFrame, output_col: str, kmeans: KMeans, starts: int = 1
) -> DataFrame:
    """Replace each point's ``features`` vector with its cluster ID in ``output_col``.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``starts`` seeded
    runs is used.
    """
    point_hash = xxhash64("features")
    count, has_variance = points.agg(
        F.count("*"), F.min(point_hash) < F.max(point_hash)
    ).first()
    # Spark's k-means fails unless there are at least two distinct points.
    if not has_variance:
        return points.withColumn(output_col, lit(0)).drop("features")

    # Initial centroids are sampled by position, so row order must not depend on input partitioning.
    num_partitions = math.ceil(count / _POINTS_PER_TASK)
    train_df = points.select("features").repartition(num_partitions, point_hash)
    train_df = train_df.sortWithinPartitions(point_hash)
    estimators = [
        kmeans.copy().setSeed(seed).setPredictionCol(output_col)
        for seed in range(starts)
    ]
    models = run_in_parallel(
        points.sparkSession, [partial(e.fit, train_df) for e in estimators]
    )
    min_cost = min(model.summary.trainingCost for model in models)
    best_model = next(
        m for m in models if math.isclose(m.summary.trainingCost, min_cost)
    )
    return best_model.transform(points).drop("features")
