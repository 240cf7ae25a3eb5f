"""Free and paid subscription activity over time."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tunemart.functions.columns import all_not_null
from tunemart.functions.epoch import SECOND_MS
from tunemart.operators.joins import as_of_join, lookup_join, union_all
from tunemart.operators.sequence import (
    Ordering,
    collapse_runs,
    with_lag_lead,
    with_row_number,
)
from tunemart.operators.versioning import VALIDITY_COLUMNS, build_validity_columns
from tunemart.sources.folders import materialize
from tunemart.warehouse.events import USER_HISTORY_ORDERING, is_paid


def level_history(
    views: DataFrame, ordering: Ordering = USER_HISTORY_ORDERING
) -> DataFrame:
    """Build an SCD Type 2 history per user, with one version per run of the same level."""
    valid_views = views.filter(all_not_null("user_id", "level"))
    runs = collapse_runs(valid_views, ordering, "level", {"views": lit(1)})
    run_starts = materialize(runs.select("user_id", "level", "views", "first_row.*"))
    versions = with_row_number(run_starts, ordering, "version")
    return (
        with_lag_lead(versions, ordering, following=["ts"])
        .withColumns(build_validity_columns("ts", "next_ts"))
        .select("user_id", "version", "level", "views", *VALIDITY_COLUMNS)
    )


def with_last_status_change(
    plays: DataFrame,
    status_changes: DataFrame,
    ordering: Ordering = USER_HISTORY_ORDERING,
) -> DataFrame:
    """Add the latest plan change as of each play: its timestamp, prior level and elapsed time."""
    ts_ordering = replace(ordering, order=("ts",))
    joined = as_of_join(
        plays, status_changes, ts_ordering, ["msg_offset", "level"], "change"
    )
    return joined.withColumns(
        {
            "change_ts": col("change.ts"),
            "level_before": col("change.level"),
            "ms_since_change": col("ts") - col("change.ts"),
        }
    ).drop("change")


def funnel(steps: Sequence[DataFrame]) -> DataFrame:
    """Compute the user count and mean time since the first step for each funnel step.

    Each step is a DataFrame of events. A user reaches a step with their earliest event at or
    after the time they reached the previous step.
    """
    first, *rest = (
        step.filter(all_not_null("user_id", "ts")).select("user_id", "ts")
        for step in steps
    )
    reached = first.groupBy("user_id").agg(
        F.min("ts").alias("began"), F.min("ts").alias("reached")
    )
    stages = [materialize(reached)]
    for events in rest:
        reached = (
            lookup_join(events, stages[-1], ["user_id"], "inner", spread_by=["ts"])
            .filter(col("ts") >= col("reached"))
            .groupBy("user_id", "began")
            .agg(F.min("ts").alias("reached"))
        )
        stages.append(materialize(reached))
    return union_all(
        users.agg(
            lit(step_number).alias("step"),
            count("*").alias("users"),
            (avg(col("reached") - col("began")) / SECOND_MS).alias("mean_seconds"),
        )
        for step_number, users in enumerate(stages, start=1)
    )


def upgrade_funnel(
    listens: DataFrame, views: DataFrame, status_changes: DataFrame
) -> DataFrame:
    """Compute the conversion funnel: free listen, upgrade page view, plan change, paid listen."""
    # A status change event records the user's level before the change.
    is_free = col("level") == "free"
    return funnel(
        [
            listens.filter(is_free),
            views.filter(col("page") == "Upgrade"),
            status_changes.filter(is_free),
            listens.filter(is_paid()),
        ]
    )
