"""Streaming join of listens to their corresponding page views.

Spark's stream-stream outer join misses matches that arrive behind the watermark. This job
persists both sides in tables, so it can match arbitrarily late events.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tunemart.functions.columns import all_not_null
from tunemart.functions.epoch import MINUTE_MS
from tunemart.operators.joins import band_join, union_all
from tunemart.schemas.tables import Table
from tunemart.session import run_in_parallel
from tunemart.streaming.runner import (
    StreamTarget,
    merge_streams,
    split_batch,
    start_steps,
)
from tunemart.warehouse.events import LISTEN_VIEW_JOIN_KEY
from tunemart.warehouse.ledger import WITHDRAWN, Load

MATCH_TOLERANCE_MS = 2 * MINUTE_MS

_MESSAGE_DDL = "msg_offset bigint, user_id bigint, session_id bigint, item_in_session bigint, ts bigint"
MATCH_LISTENS = Table(
    "MatchListens", _MESSAGE_DDL, key=("msg_offset",), clustered_by="msg_offset"
)
MATCH_VIEWS = Table(
    "MatchViews",
    f"{_MESSAGE_DDL}, status int",
    key=("msg_offset",),
    clustered_by="msg_offset",
)
# One row per matching pair, and one with a null view_offset per unmatched listen.
MATCHES = Table(
    "ListenViewMatches",
    "listen_offset bigint, view_offset bigint, ts_difference bigint, status int, "
    f"{WITHDRAWN} boolean",
    key=("listen_offset", "view_offset"),
    revisable=True,
)


def start_twin_matching(
    listens: DataFrame, views: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Start a query that maintains a table of listens and their matching page views, if any."""

    def load_merged_batch(load: Load, batch_df: DataFrame) -> None:
        load_matches(load, *split_batch(load.stage(batch_df)))

    merged = merge_streams(
        listens.select(*MATCH_LISTENS.columns), views.select(*MATCH_VIEWS.columns)
    )
    return start_steps(merged, target, [load_merged_batch])


def load_matches(load: Load, listens: DataFrame, views: DataFrame) -> None:
    """Join new listens to all page views, and existing listens to the new page views."""
    new_listens, new_views = run_in_parallel(
        listens.sparkSession,
        [
            partial(
                load.first_deliveries, MATCH_LISTENS, listens.filter(all_not_null("ts"))
            ),
            partial(
                load.first_deliveries,
                MATCH_VIEWS,
                views.filter(all_not_null("ts", *LISTEN_VIEW_JOIN_KEY)),
            ),
        ],
    )
    existing_views = load.before.lookup(MATCH_VIEWS, new_listens, LISTEN_VIEW_JOIN_KEY)
    existing_listens = load.before.lookup(
        MATCH_LISTENS, new_views, LISTEN_VIEW_JOIN_KEY
    )

    new_matches = _join_listens_to_views(
        new_listens, existing_views.unionByName(new_views), "left"
    )
    late_matches = load.stage(
        _join_listens_to_views(existing_listens, new_views, "inner")
    )
    unmatched_tombstones = late_matches.select(
        "listen_offset", lit(True).alias(WITHDRAWN)
    ).distinct()
    load.write(
        MATCHES,
        union_all(
            [new_matches, late_matches, unmatched_tombstones],
            allow_missing_columns=True,
        ),
    )


def _join_listens_to_views(listens: DataFrame, views: DataFrame, how: str) -> DataFrame:
    renamed_views = views.withColumnsRenamed(
        {"msg_offset": "view_offset", "ts": "view_ts"}
    )
    return band_join(
        listens,
        renamed_views,
        LISTEN_VIEW_JOIN_KEY,
        "ts",
        "view_ts",
        MATCH_TOLERANCE_MS,
        how,
    ).select(
        col("msg_offset").alias("listen_offset"),
        "view_offset",
        (col("ts") - col("view_ts")).alias("ts_difference"),
        "status",
        lit(False).alias(WITHDRAWN),
    )
