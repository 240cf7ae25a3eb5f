"""Audience metrics: active users, concurrent sessions and retention.

Windows that are unpartitioned or partitioned only by user process at most one row per day or
week in each partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    least,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    trunc,
    try_divide,
    try_element_at,
)

from tunemart.functions.columns import all_not_null
from tunemart.functions.epoch import HOUR_MS, utc_day, utc_week
from tunemart.operators.sequence import Ordering, with_running_aggregate
from tunemart.schemas.tables import Table

# HyperLogLog with 2^14 buckets: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14

LISTENER_SKETCHES = Table(
    "DailyListenerSketches",
    "state string, day date, sketch binary",
    key=("state", "day"),
)


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    valid_events = events.filter(all_not_null("user_id", "ts"))
    cohort_weeks = (
        valid_events.select("user_id", utc_week("ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("later"),
        )
        .agg(count("*").alias("users"))
    )
    cohorts = cohort_weeks.groupBy("cohort_week").agg(
        map_from_entries(collect_list(struct("later", "users"))).alias("users"),
        date_add("cohort_week", 7 * F.max("later")).alias("last_active"),
    )
    last_week = F.max("last_active").over(Window.partitionBy())
    return (
        cohorts.withColumn(
            "weeks", (datediff(last_week, "cohort_week") / 7).cast("int")
        )
        .withColumn("weeks_later", explode(sequence(lit(0), "weeks")))
        .select(
            "cohort_week",
            "weeks_later",
            col("users")[0].alias("cohort_users"),
            coalesce(try_element_at("users", "weeks_later"), lit(0)).alias(
                "active_users"
            ),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def rolling_active_users(
    events: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct users in n-day rolling windows ending on each day, as ``users_<n>d``.

    Each active day emits a +1 delta, followed by a -1 when the window expires or on the user's
    next active day, whichever comes first. A running sum of the deltas avoids a distinct count per
    window and day. ``stickiness`` is the shortest window's count divided by the longest's.
    """
    valid_events = events.filter(all_not_null("user_id", "ts"))
    output_cols = {size: f"users_{size}d" for size in window_sizes}
    deltas = [
        struct(day.alias("day"), lit(size).alias("span"), lit(delta).alias("step"))
        for size in window_sizes
        for day, delta in (
            (col("day"), 1),
            (least(date_add("day", size), "next_day"), -1),
        )
    ]
    day_window = Window.orderBy("day")
    counts = (
        valid_events.select("user_id", utc_day("ts").alias("day"))
        .distinct()
        .withColumn(
            "next_day", lead("day").over(Window.partitionBy("user_id").orderBy("day"))
        )
        .select(inline(array(*deltas)))
        .groupBy("day")
        .pivot("span", list(window_sizes))
        .sum("step")
        .select(
            "day",
            date_sub(lead("day").over(day_window), 1).alias("until"),
            # The final -1 delta falls max(window_sizes) days after the last active day.
            date_sub(F.max("day").over(Window.partitionBy()), max(window_sizes)).alias(
                "last_day"
            ),
            *(
                F.sum(str(size)).over(day_window).alias(name)
                for size, name in output_cols.items()
            ),
        )
    )
    return (
        counts.withColumn("day", explode(sequence("day", "until")))
        .filter(col("day") <= col("last_day"))
        .select("day", *output_cols.values())
        .withColumn(
            "stickiness",
            try_divide(output_cols[min(window_sizes)], output_cols[max(window_sizes)]),
        )
    )


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Return each day's peak concurrency, measured at session starts, and when it first occurs.

    A session is open from its first event to its last, inclusive.
    """
    sessions = (
        events.filter(all_not_null("session_id", "ts"))
        .groupBy("session_id")
        .agg(F.min("ts").alias("opened"), (F.max("ts") + 1).alias("closed"))
    )
    boundary_counts = (
        sessions.unpivot([], ["opened", "closed"], "change", "ts")
        .groupBy("ts")
        .agg(
            *(
                count_if(col("change") == name).alias(name)
                for name in ("opened", "closed")
            )
        )
    )
    concurrency = with_running_aggregate(
        boundary_counts,
        Ordering((), ("ts",), HOUR_MS),
        "open",
        F.sum,
        col("opened") - col("closed"),
    )
    return (
        concurrency.filter(col("opened") > 0)
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            F.sum("opened").alias("sessions_started"),
            F.max("open").alias("peak_sessions"),
            min_by("ts", struct(-col("open"), "ts")).alias("peak_ts"),
        )
    )


def daily_listener_sketches(listens: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the listeners for each state and day."""
    return (
        listens.filter(all_not_null("user_id", "ts", "state"))
        .select("state", utc_day("ts").alias("day"), "user_id")
        .groupBy("state", "day")
        .agg(hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"))
    )


def estimate_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate each state's daily, weekly and overall distinct listeners from the sketches.

    For a custom period, filter the sketches to its days and use the ``all`` grain.
    """
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "all": lit(None).cast("date"),
    }
    return (
        sketches.select(
            "state",
            "sketch",
            *(start.alias(grain) for grain, start in period_starts.items()),
        )
        .unpivot(["state", "sketch"], list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start", "state")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"))
    )
