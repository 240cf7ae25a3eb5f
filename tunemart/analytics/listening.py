"""Listening metrics by day, hour, location, subscription level and listener profile."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    grouping,
    try_divide,
    when,
)

from tunemart.functions.columns import all_not_null
from tunemart.functions.epoch import utc_day, utc_hour, utc_weekday
from tunemart.functions.keys import SESSION
from tunemart.operators.aggregates import mode_from_counts, exact_percentiles
from tunemart.operators.joins import null_safe_join
from tunemart.sources.folders import materialize
from tunemart.warehouse.events import is_paid, is_skip


def daily_summary(plays: DataFrame) -> DataFrame:
    """Compute plays, total and new listeners, duration, skip rate and paid share per UTC day."""
    user_days = plays.groupBy("user_id", utc_day("ts").alias("day")).agg(
        *_play_aggregates(), count_if(is_paid()).alias("paid_plays")
    )
    is_first_day = col("day") == F.min("day").over(Window.partitionBy("user_id"))
    return (
        user_days.withColumn("is_new", all_not_null("user_id") & is_first_day)
        .groupBy("day")
        .agg(
            F.sum("plays").alias("plays"),
            count("user_id").alias("listeners"),
            count_if("is_new").alias("new_listeners"),
            F.sum("listening_seconds").alias("listening_seconds"),
            (F.sum("skips") / F.sum("plays")).alias("skip_rate"),
            (F.sum("paid_plays") / F.sum("plays")).alias("paid_share"),
        )
    )


def weekday_hour_grid(plays: DataFrame) -> DataFrame:
    """Aggregate plays for each of the week's 168 hours (UTC), filling empty hours with zeros."""
    hourly_stats = plays.groupBy(
        utc_weekday("ts").alias("weekday"), utc_hour("ts").alias("hour")
    ).agg(
        count("*").alias("plays"),
        count_distinct("user_id").alias("listeners"),
        F.sum("duration").alias("listening_seconds"),
    )
    grid = plays.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24 + 1) AS weekday", "int(id % 24) AS hour"
    )
    return grid.join(hourly_stats, ["weekday", "hour"], "left").fillna(0)


def listening_cube(plays: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate plays by every subset of the dimension columns.

    ``grain`` labels the grouping set (``state_level``, ``state``, ``total``), which distinguishes
    a subtotal from a group whose value is null.
    """
    grain = concat_ws("_", *(when(grouping(name) == 0, name) for name in dimensions))
    # The cube multiplies its input rows, so pre-aggregate by user and dimensions first.
    per_user = plays.groupBy(*dimensions, "user_id").agg(*_play_aggregates())
    # A placeholder row with zero plays guarantees a grand total even for empty input.
    placeholder = plays.sparkSession.range(1, numPartitions=1).toDF("plays")
    return (
        per_user.unionByName(placeholder, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(
            when(grain == "", "total").otherwise(grain).alias("grain"),
            F.sum("plays").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            F.sum("listening_seconds").alias("listening_seconds"),
            try_divide(F.sum("skips"), F.sum("plays")).alias("skip_rate"),
        )
        .filter("plays > 0 OR grain = 'total'")
        .select(
            "grain", *dimensions, "plays", "listeners", "listening_seconds", "skip_rate"
        )
    )


def session_lengths(plays: DataFrame) -> DataFrame:
    """Compute mean, exact median, p90 and maximum session listening time by subscription level.

    Each session is assigned the most frequent level among its plays.
    """
    sessions = materialize(
        plays.filter(all_not_null("user_id"))
        .groupBy(*SESSION, "level")
        .agg(*_play_aggregates())
        .groupBy(*SESSION)
        .agg(
            mode_from_counts("level", "plays").alias("level"),
            F.sum("plays").alias("plays"),
            F.sum("listening_seconds").alias("seconds"),
        )
        .drop(*SESSION)
    )
    summary = sessions.groupBy("level").agg(
        count("*").alias("sessions"),
        avg("plays").alias("mean_plays"),
        avg("seconds").alias("mean_seconds"),
    )
    quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9, "max_seconds": 1.0}
    percentiles = exact_percentiles(sessions, ["level"], "seconds", quantiles)
    return null_safe_join(summary, percentiles, ["level"], "inner")


def by_user_profile(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate plays by gender and home state in the user dimension, with out-of-state counts."""
    # Pre-aggregate to one row per user and state to avoid skewed join keys.
    user_states = plays.groupBy("user_id", "state").agg(*_play_aggregates())
    is_out_of_state = col("state") != col("registration_state")
    return (
        user_states.join(users, "user_id")
        .groupBy("gender", "registration_state")
        .agg(
            count_distinct("user_id").alias("listeners"),
            F.sum("plays").alias("plays"),
            F.sum("listening_seconds").alias("listening_seconds"),
            F.sum(when(is_out_of_state, col("plays")).otherwise(0)).alias("away_plays"),
        )
    )


def _play_aggregates() -> list[Column]:
    return [
        count("*").alias("plays"),
        F.sum("duration").alias("listening_seconds"),
        count_if(is_skip()).alias("skips"),
    ]
