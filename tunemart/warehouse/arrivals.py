"""Scheduled incremental batch loads of the star schema from stored logs."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis

from tunemart.functions.epoch import to_millis
from tunemart.functions.keys import EVENT, SESSION
from tunemart.schemas.star import STAR, StarSchema
from tunemart.schemas.tables import Table
from tunemart.session import run_in_parallel
from tunemart.sources.logs import filter_arrived_before
from tunemart.warehouse import loads
from tunemart.warehouse.events import filter_valid_listens
from tunemart.warehouse.ledger import Load, Warehouse

# High-water marks per run: the cutoff in epoch milliseconds and the maximum listen offset loaded.
LOADED_ARRIVALS = Table("LoadedArrivals", "cutoff bigint, last_offset bigint")

Writes = Callable[[Load, DataFrame, DataFrame, StarSchema], list[Callable[[], None]]]


def session_writes(
    load: Load, listens: DataFrame, views: DataFrame, star: StarSchema = STAR
) -> list[Callable[[], None]]:
    """Return only the writes a session refresh needs, including the session keys from both logs."""
    session_keys = listens.select(*SESSION).union(views.select(*SESSION))
    return [
        partial(loads.load_event_facts, load, listens, star),
        partial(loads.load_session_placeholders, load, listens, star),
        partial(loads.load_bridge, load, views, star),
        partial(loads.load_sessions, load, session_keys, star),
    ]


def load_arrivals(
    warehouse: Warehouse,
    listens: DataFrame,
    views: DataFrame,
    cutoff: datetime | None,
    star: StarSchema = STAR,
    build_writes: Writes = loads.star_writes,
) -> None:
    """Load the rows that arrived since the previous run's cutoff and before ``cutoff``, if given.

    The cutoff is committed with the data, so an interrupted run is safe to retry. A play is the
    lowest-offset listen for an event. If a new listen has a lower offset than one already loaded
    for that event, which cannot happen in a broker's log, the listen facts are rebuilt.
    """
    if cutoff is not None:
        listens = filter_arrived_before(listens, cutoff)
        views = filter_arrived_before(views, cutoff)
    snapshot = warehouse.snapshot()
    tables_to_rebuild = []
    if snapshot.is_loaded(LOADED_ARRIVALS):
        runs = snapshot.read(LOADED_ARRIVALS).coalesce(1)
        last_cutoff, last_offset = runs.agg(
            F.max("cutoff"), F.max("last_offset")
        ).first()
        is_new = col("arrived_at") >= timestamp_millis(lit(last_cutoff))
        views = views.filter(is_new)
        if _supersedes_loaded_play(filter_valid_listens(listens), is_new, last_offset):
            tables_to_rebuild = [star.event_fact, *star.working_tables]
        else:
            listens = listens.filter(is_new)

    with warehouse.load(tables_to_rebuild) as load:
        writes = build_writes(load, listens, views, star)
        if cutoff is not None:
            high_water_marks = listens.agg(lit(to_millis(cutoff)), F.max("msg_offset"))
            writes.append(
                partial(
                    load.add,
                    LOADED_ARRIVALS,
                    high_water_marks.toDF(*LOADED_ARRIVALS.columns),
                )
            )
        run_in_parallel(warehouse.spark, writes)


def _supersedes_loaded_play(
    listens: DataFrame, is_new: Column, last_offset: int | None
) -> bool:
    """Return whether a new listen has a lower offset than a loaded listen for the same event.

    Previously loaded listens are scanned only if a new listen is out of order.
    """
    out_of_order = listens.filter(is_new & (col("msg_offset") < lit(last_offset)))
    if out_of_order.isEmpty():
        return False
    late_offsets = out_of_order.select(*EVENT, col("msg_offset").alias("rival"))
    superseded = (
        listens.filter(~is_new)
        .join(late_offsets, list(EVENT))
        .filter("rival < msg_offset")
    )
    return not superseded.isEmpty()
