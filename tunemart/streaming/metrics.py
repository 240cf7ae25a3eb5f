"""Streaming aggregations over listens and page views.

The hourly page view job uses a watermark, which bounds Spark's state by dropping late rows. The
other jobs must handle arbitrarily late data. Their state is unbounded, so they keep it in
warehouse tables and read only the part affected by each batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tunemart.functions.columns import all_not_null, flag
from tunemart.functions.epoch import millis_to_timestamp
from tunemart.operators.joins import null_safe_join
from tunemart.schemas.tables import Table
from tunemart.schemas.topics import LISTENS
from tunemart.session import shuffle_partitions
from tunemart.streaming.runner import StreamTarget, start_steps
from tunemart.warehouse.events import is_skip
from tunemart.warehouse.ledger import Load

WATERMARK_DELAY = "2 minutes"

DISTINCT_LISTENS = Table("DistinctListens", LISTENS.ddl, clustered_by="ts")

USER_TOTALS = Table(
    "UserTotals",
    "user_id bigint, messages bigint, first_ts bigint, last_ts bigint, "
    "listening_seconds double, latest_level string, latest_offset bigint",
    key=("user_id",),
    revisable=True,
)
USER_TOTALS_INPUT = Table(
    "UserTotalsInput",
    "msg_offset bigint, user_id bigint, ts bigint, duration double, level string",
    key=("msg_offset",),
    clustered_by="msg_offset",
)

SLIDING_COUNTS = Table(
    "SlidingListenCounts",
    "window_start timestamp, level string, messages bigint, skips bigint, "
    "listening_seconds double",
    key=("window_start", "level"),
    revisable=True,
)
SLIDING_COUNTS_INPUT = Table(
    "SlidingListenCountsInput",
    "msg_offset bigint, ts bigint, duration double, level string",
    key=("msg_offset",),
    clustered_by="msg_offset",
)

HOURLY_VIEWS = Table(
    "HourlyPageViews",
    "hour_start timestamp, page_views bigint",
    key=("hour_start",),
    revisable=True,
)


def load_distinct_listens(load: Load, listens: DataFrame) -> None:
    """Write listen messages, deduplicated within the batch and against all earlier loads."""
    # Put a selective column first, since the join sorts by its keys in this order.
    dedup_cols = list(dict.fromkeys(["ts", *DISTINCT_LISTENS.columns]))
    distinct_listens = listens.select(*dedup_cols).distinct()
    load.write(
        DISTINCT_LISTENS,
        load.before.unseen(DISTINCT_LISTENS, distinct_listens, dedup_cols, listens),
    )


def load_user_totals(load: Load, listens: DataFrame) -> None:
    """Upsert the listening totals and latest level for each user in a batch."""
    new_listens = load.first_deliveries(
        USER_TOTALS_INPUT, listens.filter(all_not_null("user_id", "ts"))
    )
    deltas = new_listens.select(
        "user_id",
        lit(1).alias("messages"),
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
        coalesce("duration", lit(0.0)).alias("listening_seconds"),
        col("level").alias("latest_level"),
        col("msg_offset").alias("latest_offset"),
    )
    latest = F.max(struct("last_ts", "latest_offset", "latest_level"))
    agg_exprs = [
        *_sums("messages", "listening_seconds"),
        F.min("first_ts").alias("first_ts"),
        *(
            latest[name].alias(name)
            for name in ("last_ts", "latest_offset", "latest_level")
        ),
    ]
    _upsert_totals(load, USER_TOTALS, deltas, agg_exprs)


def load_sliding_counts(
    load: Load, listens: DataFrame, length: str = "1 hour", slide: str = "15 minutes"
) -> None:
    """Upsert listening totals per level for the sliding windows affected by a batch."""
    new_listens = load.first_deliveries(
        SLIDING_COUNTS_INPUT, listens.filter(all_not_null("ts", "duration"))
    )
    deltas = new_listens.withColumn("event_time", millis_to_timestamp("ts")).select(
        window("event_time", length, slide)["start"].alias("window_start"),
        "level",
        lit(1).alias("messages"),
        flag(is_skip()).alias("skips"),
        col("duration").alias("listening_seconds"),
    )
    agg_exprs = _sums("messages", "skips", "listening_seconds")
    _upsert_totals(load, SLIDING_COUNTS, deltas, agg_exprs)


def start_hourly_views(
    views: DataFrame,
    target: StreamTarget,
    delay: str = WATERMARK_DELAY,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count page views per UTC hour, dropping those older than the watermark.

    Spark evicts deduplication and window state once the watermark passes it. Update mode writes an
    hour's count whenever it changes, so the table also includes windows that are still open.

    Every state partition is checkpointed in every batch. ``state_partitions`` is fixed when the
    query first starts and defaults to the session's shuffle partition count.
    """
    counts = (
        views.select("msg_offset", millis_to_timestamp("ts").alias("event_time"))
        .filter(all_not_null("event_time"))
        .withWatermark("event_time", delay)
        # Streaming deduplication has no map-side combine. Deduplicate per input partition
        # first so that a heavily duplicated message does not overload a single task.
        .withColumn("input_partition", spark_partition_id())
        .dropDuplicates(["msg_offset", "event_time", "input_partition"])
        .dropDuplicates(["msg_offset", "event_time"])
        .groupBy(window("event_time", "1 hour"))
        .agg(count("*").alias("page_views"))
        .select(col("window.start").alias("hour_start"), "page_views")
    )

    def write_counts(load: Load, updated_counts: DataFrame) -> None:
        load.write(HOURLY_VIEWS, updated_counts.hint("rebalance"))

    with shuffle_partitions(views.sparkSession, state_partitions):
        return start_steps(counts, target, [write_counts], output_mode="update")


def _sums(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def _upsert_totals(
    load: Load, table: Table, deltas: DataFrame, agg_exprs: Sequence[Column]
) -> None:
    """Merge a batch into the stored totals. ``agg_exprs`` must support re-aggregation."""
    batch_totals = deltas.groupBy(*table.key).agg(*agg_exprs)
    existing_totals = load.before.lookup(table, batch_totals, table.key)
    matched_totals = null_safe_join(
        existing_totals, batch_totals.select(*table.key), table.key, "left_semi"
    )
    load.write(
        table,
        batch_totals.unionByName(matched_totals).groupBy(*table.key).agg(*agg_exprs),
    )
