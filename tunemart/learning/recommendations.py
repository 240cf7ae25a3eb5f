"""Recommendations for artists that a user has not played yet."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    lit,
    log1p,
    pmod,
    posexplode,
    sequence,
)

from tunemart.functions.columns import all_not_null
from tunemart.learning.clustering import with_cluster
from tunemart.operators.joins import lookup_join
from tunemart.operators.ranking import top_n_per_key
from tunemart.operators.sequence import Ordering, with_row_number
from tunemart.sources.folders import materialize


def recommend_artists(
    history: DataFrame,
    top_n: int = 10,
    num_clusters: int = 16,
    num_features: int = 2**14,
) -> DataFrame:
    """Recommend to each user the ``top_n`` unplayed artists most popular in their cluster.

    Users are clustered by listening history and all artists are ranked per cluster. For a user who
    has played m artists, the best unplayed ones fall within the first m + ``top_n`` ranks, so the
    result is exact while the cost scales with the history, not users x artists.

    For clustering only, artists are hashed into ``num_features`` features. Increase it towards the
    catalogue size if clusters separate poorly; model size is ``num_clusters * num_features``.
    """
    play_counts = materialize(
        history.filter(all_not_null("user_id", "artist"))
        .groupBy("user_id", "artist")
        .agg(count("*").alias("plays"))
    )
    users = materialize(_cluster_users(play_counts, num_clusters, num_features))
    rankings = materialize(_rank_artists_by_cluster(play_counts, users, num_clusters))

    ranks = users.withColumn("place", explode(sequence(lit(1), col("artists") + top_n)))
    candidates = lookup_join(
        ranks, rankings, ["taste", "place"], "inner", spread_by=["user_id"]
    )
    unplayed = candidates.join(play_counts, ["user_id", "artist"], "left_anti")
    recommendations = top_n_per_key(unplayed, ["user_id"], ["place"], top_n)
    return recommendations.select("user_id", "position", "artist", "score")


def _cluster_users(
    play_counts: DataFrame, num_clusters: int, num_features: int
) -> DataFrame:
    """Return each user's artist count (``artists``) and cosine k-means cluster (``taste``)."""
    # Hash first to bound each user's collected list, regardless of how many artists they play.
    feature_index = pmod(F.hash("artist"), lit(num_features)).alias("dimension")
    log_plays = ceil(log1p(F.sum("plays"))).cast("int")
    profiles = materialize(
        play_counts.groupBy("user_id", feature_index)
        .agg(count("*").alias("artists"), log_plays.alias("weight"))
        .groupBy("user_id")
        .agg(
            F.sum("artists").alias("artists"),
            flatten(collect_list(array_repeat("dimension", "weight"))).alias("terms"),
        )
    )
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="terms", outputCol="features"
    )
    kmeans = KMeans(k=num_clusters, distanceMeasure="cosine", maxIter=12)
    return with_cluster(hashing_tf.transform(profiles).drop("terms"), "taste", kmeans)


def _rank_artists_by_cluster(
    play_counts: DataFrame, users: DataFrame, num_clusters: int
) -> DataFrame:
    """Compute every artist's ``score`` and rank (``place``) in every cluster.

    The score is the artist's listener count in the cluster, plus a fraction for overall reach
    that breaks ties and orders artists with no listeners in that cluster.
    """
    cluster_counts = array(*(count_if(col("taste") == i) for i in range(num_clusters)))
    reach = count("*") / (count("*") + 1)
    scored = (
        lookup_join(play_counts, users, ["user_id"], spread_by=["artist"])
        .groupBy("artist")
        .agg(cluster_counts.alias("by_taste"), reach.alias("reach"))
        .select("artist", "reach", posexplode("by_taste").alias("taste", "listeners"))
        .select("taste", "artist", (col("listeners") + col("reach")).alias("score"))
        .withColumn("descending", -col("score"))
    )
    ranked = with_row_number(
        scored, Ordering(("taste",), ("descending", "artist")), "place"
    )
    return ranked.drop("descending")
