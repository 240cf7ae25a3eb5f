"""Warehouse maintenance jobs: publishing, account erasure and reconciliation."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tunemart.functions.columns import to_snake_case
from tunemart.functions.keys import SESSION
from tunemart.operators.aggregates import aggregate_per_key
from tunemart.operators.joins import lookup_join, union_all
from tunemart.operators.versioning import current_versions
from tunemart.plans.workspace import scratch_store, scratch_warehouse, run_stream_job
from tunemart.schemas.star import STAR
from tunemart.schemas.tables import Table
from tunemart.schemas.topics import RAW_MESSAGES
from tunemart.session import run_in_parallel
from tunemart.sources.folders import materialize, scratch_folder, temporary_folder
from tunemart.sources.logs import is_arrived_before, read_input, read_log
from tunemart.sources.stores import FolderStore
from tunemart.streaming.replay import replay_runs
from tunemart.warehouse.erasure import erase_accounts
from tunemart.warehouse.ledger import Warehouse
from tunemart.warehouse.loads import backfill, star_writes
from tunemart.warehouse.publishing import get_catalog_database, publish
from tunemart.warehouse.reconciliation import reconcile

FIRST_PUBLICATION = datetime(2024, 2, 1, tzinfo=UTC)

_PERSONAL_TABLES = (
    STAR.user_dim,
    STAR.event_fact,
    STAR.session_fact,
    STAR.event_dim,
    STAR.session_dim,
    STAR.bridge,
)


def _split_at_arrival(log: DataFrame, cutoff: datetime) -> list[DataFrame]:
    """Split the log in two, just before the first offset that arrived at or after ``cutoff``."""
    split_offset = (
        log.filter(~is_arrived_before(cutoff)).agg(F.min("msg_offset")).first()[0]
    )
    is_before_split = (
        lit(True) if split_offset is None else col("msg_offset") < split_offset
    )
    return [log.filter(is_before_split), log.filter(~is_before_split)]


def _latest_time(logs: Sequence[DataFrame]) -> int:
    """Return the maximum event time, capped so that two later values still fit in a bigint."""
    max_ts = union_all(log.select("ts") for log in logs).agg(F.max("ts")).first()[0]
    return min(max_ts or 0, 2**63 - 3)


def _published_sessions(spark: SparkSession, database: str) -> DataFrame:
    def read_table(table: Table) -> DataFrame:
        return to_snake_case(spark.read.table(f"{database}.{table.name}"))

    def aggregate_plays(plays: DataFrame) -> DataFrame:
        return plays.groupBy("session_sk").agg(
            count("*").alias("plays"),
            count_distinct("artist").alias("artists"),
            F.sum("is_last_listen_event").alias("last_plays"),
        )

    facts = read_table(STAR.event_fact)
    songs = read_table(STAR.song_dim)
    bridge = read_table(STAR.bridge)
    enriched = lookup_join(facts, songs, ["song_sk"], spread_by=["event_sk"])
    counts = aggregate_per_key(
        enriched.join(bridge, "event_sk"),
        ["session_sk"],
        aggregate_plays,
        skewed_like=bridge,
    )
    measures = ("session_start_ts", "session_end_ts", "session_duration")
    session_facts = current_versions(read_table(STAR.session_fact)).select(
        "session_sk", *measures
    )
    sessions = (
        read_table(STAR.session_dim)
        .join(session_facts, "session_sk")
        .join(counts, "session_sk")
    )
    return sessions.select(*SESSION, *measures, "plays", "artists", "last_plays")
