"""Listener behaviour across consecutive events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit

from tunemart.functions.columns import all_not_null, flag
from tunemart.functions.geo import great_circle_km
from tunemart.operators.sequence import Ordering, collapse_runs, with_lag_lead
from tunemart.warehouse.events import SESSION_ITEM_ORDERING, USER_HISTORY_ORDERING


def artist_streaks(
    plays: DataFrame, ordering: Ordering = USER_HISTORY_ORDERING, min_plays: int = 2
) -> DataFrame:
    """Find each user's streaks of consecutive plays of one artist, keyed by their first play."""
    measures = {"plays": lit(1), "listening_seconds": col("duration")}
    streaks = collapse_runs(
        plays.filter(all_not_null("user_id")), ordering, "artist", measures
    )
    return streaks.filter(all_not_null("artist") & (col("plays") >= min_plays)).select(
        "user_id",
        "artist",
        "first_row.session_id",
        "first_row.item_in_session",
        col("first_row.ts").alias("start_ts"),
        col("last_row.ts").alias("end_ts"),
        *measures,
    )


def listener_movement(
    plays: DataFrame, ordering: Ordering = USER_HISTORY_ORDERING
) -> DataFrame:
    """Compute each user's move count and distance travelled between geolocated plays.

    A change in either coordinate counts as a move. The fact table's ``is_moving`` requires both to
    change; ``one_axis_moves`` counts the moves it misses.
    """
    geolocated_plays = plays.filter(all_not_null("user_id", "lon", "lat"))
    with_previous = with_lag_lead(geolocated_plays, ordering, previous=["lon", "lat"])
    from_lon, from_lat, lon, lat = map(
        col, ("previous_lon", "previous_lat", "lon", "lat")
    )
    changed_axes = flag(lon != from_lon) + flag(lat != from_lat)
    distance = coalesce(great_circle_km(from_lon, from_lat, lon, lat), lit(0.0))
    return with_previous.groupBy("user_id").agg(
        count("*").alias("plays"),
        count_if(changed_axes > 0).alias("moves"),
        count_if(changed_axes == 1).alias("one_axis_moves"),
        F.sum(distance).alias("total_km"),
        F.max(distance).alias("longest_km"),
    )


def page_transitions(views: DataFrame) -> DataFrame:
    """Compute count, share and mean time gap per page transition. A null ``to_page`` is an exit."""
    with_next = with_lag_lead(
        views.filter(all_not_null("page")),
        SESSION_ITEM_ORDERING,
        following=["page", "ts"],
    )
    by_transition = with_next.groupBy(
        col("page").alias("from_page"), col("next_page").alias("to_page")
    )
    transition_stats = by_transition.agg(
        count("*").alias("transitions"),
        avg(col("next_ts") - col("ts")).alias("mean_gap_ms"),
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_page")
    )
    return transition_stats.select(
        "from_page", "to_page", "transitions", share.alias("share"), "mean_gap_ms"
    )
