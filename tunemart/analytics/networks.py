"""Graph analytics on relationships between accounts and between artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tunemart.functions.columns import all_not_null
from tunemart.functions.keys import SESSION
from tunemart.operators.graph import connected_components, page_rank
from tunemart.operators.joins import lookup_join
from tunemart.operators.overlap import most_similar_sets
from tunemart.operators.sequence import with_lag_lead
from tunemart.sources.folders import materialize
from tunemart.warehouse.events import SESSION_ITEM_ORDERING


def account_groups(events: DataFrame) -> DataFrame:
    """Group accounts connected by shared sessions, using the lowest user id as the group id."""
    session_users = materialize(
        events.filter(all_not_null("user_id")).select(*SESSION).distinct()
    )
    # Link each user to the session's lowest user id to connect them without generating all pairs.
    session_roots = (
        session_users.filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(F.min("user_id").alias("target"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = lookup_join(
        session_users, session_roots, ["session_id"], "inner", spread_by=["user_id"]
    )
    components = connected_components(edges.withColumnRenamed("user_id", "source"))

    linked_users = components.toDF("user_id", "group_id")
    group_sizes = linked_users.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    users = (
        session_users.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
    )
    with_sizes = lookup_join(
        users,
        group_sizes,
        ["group_id"],
        skewed_like=linked_users,
        spread_by=["user_id"],
    )
    return with_sizes.fillna({"group_size": 1})


def artist_flow_rank(plays: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over the graph of artist-to-artist transitions within sessions."""
    with_next = with_lag_lead(
        plays.filter(all_not_null("artist")),
        SESSION_ITEM_ORDERING,
        following=["artist"],
    )
    edges = materialize(
        with_next.groupBy("artist", "next_artist")
        .count()
        .toDF("source", "target", "weight")
    )
    nodes = materialize(edges.select(col("source").alias("node")).distinct())
    scores = page_rank(nodes, edges.filter(col("source") != col("target")), iterations)
    return scores.withColumnRenamed("node", "artist")


def similar_artists(
    listens: DataFrame, limit: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each artist's top matches by Jaccard similarity of their listener sets."""
    artist_listeners = listens.filter(all_not_null("artist", "user_id")).select(
        "artist", "user_id"
    )
    matches = most_similar_sets(
        artist_listeners.toDF("name", "member"), limit, min_shared
    )
    return matches.withColumnsRenamed(
        {"name": "artist", "other_name": "other_artist", "shared": "shared_listeners"}
    )
