"""Erase accounts from a warehouse and exclude them from future loads.

Old loads still contain personal data after they are superseded, and the library never deletes
caller-provided files. Erasure therefore copies all other data to a new location in a single load.
Point jobs at the new location and drop the old one entirely; streaming checkpoints remain valid.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from tunemart.functions.keys import EVENT
from tunemart.operators.joins import fits_broadcast
from tunemart.schemas.star import STAR, StarSchema
from tunemart.schemas.tables import Table
from tunemart.sources.folders import temporary_table
from tunemart.warehouse.ledger import Snapshot, Warehouse

# These suppression lists store ids only. Event keys are tracked too, because a later message for
# an erased event may have no user id.
ERASED_ACCOUNTS = Table("ErasedAccounts", "account bigint", key=("account",))
ERASED_PLAYS = Table(
    "ErasedPlays",
    "session_id bigint, item_in_session bigint",
    key=EVENT,
    clustered_by="session_id",
)
ERASED_VIEWS = Table(
    "ErasedViews", ERASED_PLAYS.ddl, key=EVENT, clustered_by="session_id"
)
ERASURE_TABLES = (ERASED_ACCOUNTS, ERASED_PLAYS, ERASED_VIEWS)


def erase_accounts(
    warehouse: Warehouse,
    accounts: DataFrame,
    target: Warehouse,
    star: StarSchema = STAR,
    other_tables: Sequence[Table] = (),
) -> None:
    """Copy the warehouse to an empty ``target``, excluding rows that belong to ``accounts``.

    Rows with a matching ``user_id`` are excluded, along with the fact versions and bridge rows of
    those users' sessions. Anonymous rows and other users' rows are preserved, even in a shared
    session. ``other_tables`` are also copied, and filtered if they have a ``user_id``. An
    interrupted erasure leaves the target empty and can be retried.
    """
    snapshot = warehouse.snapshot()
    account_ids = accounts.select(
        col("user_id").cast("bigint").alias("account")
    ).dropna()
    account_ids = account_ids.union(snapshot.read(ERASED_ACCOUNTS))
    with ExitStack() as stack:
        erased_accounts = stack.enter_context(temporary_table(account_ids.distinct()))

        def get_rows_to_erase(table: Table) -> DataFrame:
            return snapshot.read(table).join(
                erased_accounts, _matches_account(), "left_semi"
            )

        # A rollup version holds the session's main listener; only a placeholder holds its owner.
        placeholders = get_rows_to_erase(star.session_fact).filter(
            isnull("session_start_ts")
        )
        erased_sessions = get_rows_to_erase(star.session_dim).select("session_sk")
        erased_sessions = erased_sessions.union(placeholders.select("session_sk"))
        erased_sessions = stack.enter_context(
            temporary_table(erased_sessions.distinct())
        )
        session_tables = (star.session_fact, star.bridge)

        def get_retained_rows(table: Table) -> DataFrame:
            df = snapshot.read(table)
            if table in session_tables:
                return df.join(erased_sessions, "session_sk", "left_anti")
            if "user_id" in table.columns:
                return df.join(erased_accounts, _matches_account(), "left_anti")
            return df

        def preserves_layout(table: Table) -> bool:
            """Return whether the retained rows are read without a shuffle, keeping their layout."""
            if table.revisable and len(snapshot.load_ids(table)) > 1:
                return False
            return fits_broadcast(
                erased_sessions if table in session_tables else erased_accounts
            )

        tables = [*star.tables, *star.working_tables, *other_tables]
        table_dfs = {table: get_retained_rows(table) for table in tables} | {
            ERASED_ACCOUNTS: erased_accounts
        }
        for erasure_table, table in (
            (ERASED_PLAYS, star.play_log),
            (ERASED_VIEWS, star.event_dim),
        ):
            table_dfs[erasure_table] = snapshot.read(erasure_table).union(
                get_rows_to_erase(table).select(*EVENT)
            )
        target.fill(
            table_dfs, arranged=[table for table in tables if preserves_layout(table)]
        )


def drop_erased_events(
    snapshot: Snapshot, events: DataFrame, erasure_table: Table | None = None
) -> DataFrame:
    """Filter out events that belong to erased accounts or are listed in ``erasure_table``."""
    if not snapshot.is_loaded(ERASED_ACCOUNTS):
        return events
    retained_events = events.join(
        snapshot.read(ERASED_ACCOUNTS), _matches_account(), "left_anti"
    )
    return (
        retained_events
        if erasure_table is None
        else snapshot.unseen(erasure_table, retained_events, drawn_from=events)
    )


def _matches_account() -> Column:
    return col("user_id") == col("account")
