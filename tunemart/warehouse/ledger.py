"""Atomic multi-table loads, using a load ledger as the commit log.

Parquet has no transactions or MERGE, and a streaming batch may be replayed. Writes are therefore
append-only: rows are tagged with their load id, and a load is committed by recording it in the
ledger table. Readers see only committed loads, so output from failed or in-progress loads is
invisible. An update is a newer row with the same key, and a delete is a tombstone row flagged
``is_withdrawn``. Existing files and rows are immutable.
"""

import logging
import time
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from copy import copy
from datetime import date
from enum import StrEnum
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    create_map,
    desc,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tunemart.operators.joins import (
    broadcast_threshold,
    estimated_bytes,
    fits_broadcast,
    lookup_join,
    filter_new_rows,
)
from tunemart.operators.ranking import first_per_key
from tunemart.schemas.tables import Table
from tunemart.session import run_in_parallel
from tunemart.sources.folders import temporary_table
from tunemart.sources.stores import LOAD_ID, Store

logger = logging.getLogger(__name__)

LEDGER = Table("LoadLedger", "table_name string, action string")

# Boolean tombstone column, declared by revisable tables that support deletes.
WITHDRAWN = "is_withdrawn"

# Size of a broadcast row containing one key hash.
_HASH_ROW_BYTES = 16


class LoadConflictError(RuntimeError):
    """A table was rebuilt while another load was writing to it. Retry the load."""


class LoadAction(StrEnum):
    """The operation a load performed on a table."""

    CREATE = "create"
    APPEND = "append"
    REPLACE = "replace"


class LedgerEntry(NamedTuple):
    """One row of the ledger."""

    load_id: int
    table_name: str
    action: str


class Snapshot:
    """A view of the tables as of a fixed set of committed loads, unaffected by later loads."""

    def __init__(self, store: Store, entries: Iterable[LedgerEntry]) -> None:
        self._store = store
        self._days: range | None = None
        self._loads: dict[str, list[int]] = {}
        for load_id, table_name, action in sorted(entries):
            load_ids = self._loads.setdefault(table_name, [])
            if action == LoadAction.REPLACE:
                load_ids.clear()
            if action != LoadAction.CREATE:
                load_ids.append(load_id)

    def on_days(self, start_date: date, end_date: date) -> Self:
        """Return a snapshot that prunes date-partitioned tables to an inclusive UTC date range."""
        snapshot, epoch = copy(self), date(1970, 1, 1)
        snapshot._days = range((start_date - epoch).days, (end_date - epoch).days + 1)
        return snapshot

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created or written to."""
        return table.name in self._loads

    def is_loaded(self, table: Table) -> bool:
        """Return whether any load has written to the table. If not, the table is empty."""
        return bool(self._loads.get(table.name))

    def load_ids(self, table: Table) -> list[int]:
        """Return the ids of the loads that make up the table, oldest first."""
        return list(self._loads.get(table.name, ()))

    def read(self, table: Table) -> DataFrame:
        """Read the table, keeping only the latest record per key if it is revisable."""
        load_ids = self.load_ids(table)
        if not table.revisable or len(load_ids) < 2:
            return _get_active_records(table, self._written(table, load_ids))
        # After a backfill or compaction, the first load holds nearly all rows. Anti-joining it
        # against the delta keys avoids shuffling it as long as the delta is small.
        base_df = self._written(table, load_ids[:1])
        delta_df = self._written(table, load_ids[1:])
        if len(load_ids) > 2 and estimated_bytes(delta_df) > estimated_bytes(base_df):
            return _get_active_records(
                table, _get_latest_records(table, base_df.unionByName(delta_df))
            )
        latest_df = (
            _get_latest_records(table, delta_df) if len(load_ids) > 2 else delta_df
        )
        return _get_active_records(
            table, filter_new_rows(base_df, delta_df, table.key).unionByName(latest_df)
        )

    def written_after(self, table: Table, load_id: int) -> DataFrame:
        """Return all rows written to the table after ``load_id``, including superseded rows."""
        later_ids = [
            candidate_id
            for candidate_id in self.load_ids(table)
            if candidate_id > load_id
        ]
        return self._written(table, later_ids).drop(LOAD_ID)

    def matching(self, table: Table, batch: DataFrame, *join_keys: str) -> DataFrame:
        """Return exactly the table rows that match ``batch``, using null-safe equality."""
        batch_keys = batch.select(*join_keys).distinct()
        return lookup_join(
            self.lookup(table, batch, join_keys),
            batch_keys,
            join_keys,
            "inner",
            spread_by=table.key,
        )

    def lookup(
        self,
        table: Table,
        batch: DataFrame,
        join_keys: Sequence[str],
        predicate: Column | None = None,
    ) -> DataFrame:
        """Return the table rows that match ``batch``, possibly with false positives.

        All revisions of a row must share the same ``join_keys`` values, and once a revision
        satisfies ``predicate``, all later ones must too. See `revisions` for how scans are pruned.
        """
        df = self.revisions(table, batch, join_keys, predicate)
        if table.revisable and len(self.load_ids(table)) > 1:
            # Partitioning by this subset of the key lets a downstream join reuse the shuffle.
            df = _get_latest_records(
                table,
                df.repartition(*join_keys) if set(join_keys) < set(table.key) else df,
            )
        return _get_active_records(table, df)

    def revisions(
        self,
        table: Table,
        batch: DataFrame,
        join_keys: Sequence[str],
        predicate: Column | None = None,
    ) -> DataFrame:
        """Like `lookup`, but include superseded rows and each row's ``load_id``.

        This avoids shuffling the full history for a micro-batch. ``predicate`` and the batch's
        integer key ranges let Spark skip whole files. Remaining rows are filtered during the scan
        by the batch's key hashes, if those fit within the broadcast threshold.
        """
        load_ids = self.load_ids(table)
        df = self._written(table, load_ids)
        if predicate is not None:
            df = df.filter(predicate)
        return (
            _filter_by_batch_keys(df, batch, join_keys)
            if load_ids and not fits_broadcast(df)
            else df
        )

    def known_keys(self, table: Table, batch: DataFrame) -> DataFrame:
        """Return the keys in ``batch`` ever written to the table, possibly with other stored keys."""
        return self.revisions(table, batch, table.key).select(*table.key)

    def unseen(
        self,
        table: Table,
        df: DataFrame,
        key: Sequence[str] | None = None,
        drawn_from: DataFrame | None = None,
    ) -> DataFrame:
        """Return rows whose key (default: the table's key) has never been written to the table.

        If ``df`` is aggregated from events that contain the key columns, pass those events as
        ``drawn_from``. The lookup then scans them instead of recomputing the aggregation.
        """
        if not self.is_loaded(table):
            return df
        key = key or table.key
        existing_df = self.revisions(
            table, df if drawn_from is None else drawn_from, key
        )
        return filter_new_rows(df, existing_df, key)

    def _written(self, table: Table, load_ids: Sequence[int]) -> DataFrame:
        if not load_ids:
            return table.empty(self._store.spark).withColumn(LOAD_ID, lit(0))
        return self._store.read_loads(table, load_ids, self._days)


class Load:
    """A set of writes, one per table, that are committed atomically.

    Each write returns its persisted rows, so downstream steps read them instead of recomputing
    them. Different tables may be written from different threads.

    Attributes:
        before: the warehouse snapshot at the start of the load.
        tables: the tables this load has written rows to.
    """

    def __init__(
        self, store: Store, load_id: int, before: Snapshot, rebuild_names: set[str]
    ) -> None:
        self.before = before
        self.tables: list[Table] = []
        self.entries: list[LedgerEntry] = []
        self._store = store
        self._load_id = load_id
        self._rebuilt = rebuild_names
        self._staged = ExitStack()

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, which must be unique by key. For a revisable table this is an upsert."""
        self.add(table, df)
        return self._store.read_loads(table, [self._load_id]).drop(LOAD_ID)

    def arrange(self, table: Table, df: DataFrame) -> DataFrame:
        """Partition and sort rows to match the table's write layout."""
        df = self._store.gather(table, df)
        return df.sortWithinPartitions(table.clustered_by) if table.clustered_by else df

    def add(
        self,
        table: Table,
        df: DataFrame,
        replacing: bool = False,
        arranged: bool = False,
    ) -> None:
        """Like `write`, but without reading the rows back. ``replacing`` overwrites the table.

        If ``arranged`` is true, rows are written with their current partitioning and sort order.
        """
        df = df if arranged else self.arrange(table, df)
        self._store.write_load(table, df, self._load_id)
        action = (
            LoadAction.REPLACE
            if replacing or table.name in self._rebuilt
            else LoadAction.APPEND
        )
        self.tables.append(table)
        self.entries.append(LedgerEntry(self._load_id, table.name, action))

    def insert_new(
        self, table: Table, df: DataFrame, drawn_from: DataFrame | None = None
    ) -> DataFrame:
        """Insert rows whose key is not yet in the table. See `Snapshot.unseen`."""
        return self.write(table, self.before.unseen(table, df, drawn_from=drawn_from))

    def first_deliveries(self, table: Table, messages: DataFrame) -> DataFrame:
        """Deduplicate messages, then insert and return those not already in ``table``.

        Messages with the same key must be identical across the table's columns.
        """
        distinct_df = messages.select(*table.columns).distinct()
        return self.insert_new(table, distinct_df, drawn_from=messages)

    def create(self, table: Table) -> None:
        """Write the table's schema without any rows."""
        self._store.write_empty_load(table, self._load_id)
        self.entries.append(LedgerEntry(self._load_id, table.name, LoadAction.CREATE))

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize rows in a temporary table that steps can reuse until the load ends."""
        return self._staged.enter_context(temporary_table(df))

    def release(self) -> None:
        """Drop the temporary tables created by `stage`."""
        self._staged.close()


class Warehouse:
    """A collection of tables in a store, modified only through loads.

    Any number of readers may run concurrently with writers. Writers take no locks, so two jobs
    must not insert the same keys into a table concurrently.
    """

    def __init__(self, store: Store) -> None:
        self.store = store
        self._entries: frozenset[LedgerEntry] = frozenset()

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read and write the store."""
        return self.store.spark

    def snapshot(self) -> Snapshot:
        """Return a consistent view of all loads committed so far."""
        return Snapshot(self.store, self._read_ledger())

    def read(self, table: Table) -> DataFrame:
        """Read a table's current state. Use `snapshot` for consistent reads across tables."""
        return self.snapshot().read(table)

    @contextmanager
    def load(self, rebuild: Iterable[Table] = ()) -> Iterator[Load]:
        """Start a load and commit it to the ledger if the ``with`` block exits without error.

        The load sees the ``rebuild`` tables as empty, and its writes overwrite them. If a rebuild
        and another load write to the same table concurrently, the second to finish raises
        `LoadConflictError` to prevent data loss.
        """
        entries = self._read_ledger()
        last_id = max((entry.load_id for entry in entries), default=0)
        load_id = max(time.time_ns() // 1000, last_id + 1)
        rebuild_names = {table.name for table in rebuild}
        visible_entries = (
            entry for entry in entries if entry.table_name not in rebuild_names
        )
        load = Load(
            self.store, load_id, Snapshot(self.store, visible_entries), rebuild_names
        )
        try:
            yield load
        finally:
            load.release()
        if load.entries:
            _check_no_conflict(load.entries, self._read_ledger() - entries)
            self._enter(load_id, load.entries)

    def create(self, tables: Iterable[Table]) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        with self.load() as load:
            missing_tables = [
                table for table in tables if not load.before.exists(table)
            ]
            run_in_parallel(
                self.spark, [partial(load.create, table) for table in missing_tables]
            )

    def compact(self, tables: Sequence[Table], into: Self | None = None) -> None:
        """Compact each table's small loads into a single load. Stop the tables' writers first.

        Compacting ``into`` an empty warehouse also starts a new ledger and omits all superseded
        rows, so the old warehouse can be dropped entirely.
        """
        snapshot = self.snapshot()
        if into is not None:
            into.fill({table: snapshot.read(table) for table in tables})
            return
        with self.load(rebuild=tables) as load:
            for table in tables:
                if len(snapshot.load_ids(table)) > 1:
                    load.add(
                        table, _cluster_for_data_skipping(table, snapshot.read(table))
                    )

    def fill(
        self, table_dfs: Mapping[Table, DataFrame], arranged: Collection[Table] = ()
    ) -> None:
        """Populate an empty warehouse in a single load. If interrupted, it remains empty.

        Tables in ``arranged`` are written with their current layout, without a shuffle.
        """
        if self._read_ledger():
            raise ValueError("the warehouse to fill must be empty")
        with self.load() as load:

            def write_table(table: Table, df: DataFrame) -> None:
                if table in arranged:
                    load.add(table, df.withColumn(WITHDRAWN, lit(False)), arranged=True)
                else:
                    load.add(table, _cluster_for_data_skipping(table, df))

            run_in_parallel(
                self.spark, [partial(write_table, *item) for item in table_dfs.items()]
            )

    def _read_ledger(self) -> frozenset[LedgerEntry]:
        """Return all ledger entries. Entries are immutable, so only uncached ones are fetched."""
        entries = self._entries
        uncached_ids = self.store.load_ids(LEDGER) - {
            entry.load_id for entry in entries
        }
        if uncached_ids:
            ledger_df = self.store.read_loads(LEDGER, sorted(uncached_ids)).select(
                *LedgerEntry._fields
            )
            entries |= {LedgerEntry(*row) for row in ledger_df.collect()}
            self._entries |= entries
        return entries

    def _enter(self, load_id: int, entries: Sequence[LedgerEntry]) -> None:
        """Commit all entries from a single task, so they appear as one file or transaction."""
        actions = create_map(
            *(
                lit(str(value))
                for entry in entries
                for value in (entry.table_name, entry.action)
            )
        )
        single_partition_df = self.spark.range(1, numPartitions=1)
        ledger_df = single_partition_df.select(explode(actions).alias(*LEDGER.columns))
        self.store.write_load(LEDGER, ledger_df, load_id)
        self._entries |= set(entries)
        logger.info(
            "load %d wrote %s",
            load_id,
            ", ".join(entry.table_name for entry in entries),
        )


def _check_no_conflict(
    pending: Sequence[LedgerEntry], concurrent: Collection[LedgerEntry]
) -> None:
    shared_tables = {entry.table_name for entry in pending} & {
        entry.table_name for entry in concurrent
    }
    for entry in (*pending, *concurrent):
        if entry.table_name in shared_tables and entry.action == LoadAction.REPLACE:
            raise LoadConflictError(
                f"{entry.table_name} was rebuilt and loaded at the same time"
            )


def _cluster_for_data_skipping(table: Table, df: DataFrame) -> DataFrame:
    """Repartition a full table so that lookups can skip most of its files."""
    df = df.withColumn(WITHDRAWN, lit(False))
    if table.clustered_by:
        return df.repartitionByRange(table.clustered_by, *table.key)
    return df if table.dated_by else df.hint("rebalance")


def _get_latest_records(table: Table, df: DataFrame) -> DataFrame:
    return first_per_key(df, table.key, [desc(LOAD_ID)])


def _get_active_records(table: Table, latest_df: DataFrame) -> DataFrame:
    active_df = (
        latest_df.filter(~col(WITHDRAWN)) if WITHDRAWN in table.columns else latest_df
    )
    return active_df.drop(LOAD_ID, WITHDRAWN)


def _filter_by_batch_keys(
    df: DataFrame, batch: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    bigint_keys = [
        name for name, dtype in batch.dtypes if name in join_keys and dtype == "bigint"
    ]
    row_count, *key_ranges = batch.agg(
        count("*"),
        *(
            struct(F.min(name), F.max(name), bool_or(isnull(name)))
            for name in bigint_keys
        ),
    ).first()
    for name, (min_value, max_value, has_null) in zip(
        bigint_keys, key_ranges, strict=True
    ):
        in_range = col(name).between(lit(min_value), lit(max_value))
        df = df.filter(in_range | isnull(name) if has_null else in_range)
    if row_count * _HASH_ROW_BYTES > broadcast_threshold(batch.sparkSession):
        return df
    key_hashes = broadcast(batch.select(xxhash64(*join_keys).alias("_wanted")))
    return df.join(key_hashes, xxhash64(*join_keys) == col("_wanted"), "left_semi")
