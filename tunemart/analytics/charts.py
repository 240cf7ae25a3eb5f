"""Rankings of artists and songs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, date_add, desc

from tunemart.functions.columns import all_not_null
from tunemart.functions.epoch import utc_week
from tunemart.operators.joins import lookup_join
from tunemart.operators.ranking import top_n_per_key, top_n_rows
from tunemart.operators.sequence import Ordering, with_row_number
from tunemart.sources.folders import materialize
from tunemart.warehouse.events import is_skip


def top_artists(plays: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top artists by listening time, with their play, listener and song counts."""
    artist_stats = (
        plays.filter(all_not_null("artist"))
        .groupBy("artist")
        .agg(
            F.sum("duration").alias("listening_seconds"),
            count("*").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            count_distinct("song").alias("songs"),
        )
    )
    return top_n_rows(artist_stats, [desc("listening_seconds"), "artist"], limit)


def top_songs(plays: DataFrame, within: str, limit: int = 5) -> DataFrame:
    """Return the most played songs for each non-null value of the ``within`` column."""
    song_stats = (
        plays.filter(all_not_null(within, "artist", "song"))
        .groupBy(within, "artist", "song")
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    ranked = top_n_per_key(
        song_stats, [within], [desc("plays"), "artist", "song"], limit
    )
    return ranked.select(within, "position", "artist", "song", "plays", "listeners")


def weekly_chart(plays: DataFrame, limit: int = 10) -> DataFrame:
    """Return each week's most played songs, with their previous week's rank among all songs."""
    key_cols = ["week_start", "artist", "song"]
    weekly_counts = (
        plays.filter(all_not_null("artist", "song"))
        .withColumn("week_start", utc_week("ts"))
        .groupBy(*key_cols)
        .agg(count("*").alias("plays"), (-count("*")).alias("descending"))
    )
    ranked = with_row_number(
        weekly_counts,
        Ordering(("week_start",), ("descending", "artist", "song")),
        "position",
    )
    previous_week = ranked.select(
        date_add("week_start", 7).alias("week_start"),
        "artist",
        "song",
        col("position").alias("previous_position"),
        col("plays").alias("previous_plays"),
    )
    chart = ranked.filter(col("position") <= limit).join(
        previous_week, key_cols, "left"
    )
    return chart.fillna({"previous_plays": 0}).select(
        "week_start",
        "position",
        "artist",
        "song",
        "plays",
        "previous_position",
        "previous_plays",
    )


def song_skip_rates(plays: DataFrame) -> DataFrame:
    """Compute each song's skip rate alongside the artist-level and overall skip rates."""
    song_stats = materialize(
        plays.groupBy("artist", "song").agg(
            count("*").alias("plays"), count_if(is_skip()).alias("skips")
        )
    )
    pooled_rate = F.sum("skips") / F.sum("plays")
    artist_rates = song_stats.groupBy("artist").agg(
        pooled_rate.alias("artist_skip_rate")
    )
    song_rates = song_stats.filter(all_not_null("artist", "song")).withColumn(
        "skip_rate", col("skips") / col("plays")
    )
    return lookup_join(
        song_rates, artist_rates, ["artist"], spread_by=["song"]
    ).withColumn("overall_skip_rate", song_stats.agg(pooled_rate).scalar())
