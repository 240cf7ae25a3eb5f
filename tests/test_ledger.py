from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, get_physical_plan, to_sorted_rows
from tests.conftest import BROADCAST_THRESHOLD
from tests.samples import embedded_database_url, make_df
from tunemart.schemas.tables import Table
from tunemart.sources.stores import FolderStore, open_store
from tunemart.warehouse.ledger import WITHDRAWN, LoadConflictError, Warehouse

LABELS = Table("Labels", "id bigint, label string", key=("id",), clustered_by="id")
TOTALS = Table("Totals", "id bigint, total int", key=("id",), revisable=True)


@pytest.fixture(params=["folder", "jdbc"])
def any_warehouse(request, spark, warehouse):
    if request.param == "folder":
        return warehouse
    return Warehouse(open_store(spark, embedded_database_url()))


def write(warehouse, table, rows, **options):
    with warehouse.load(**options) as load:
        load.write(table, make_df(warehouse.spark, table, rows))


def reopen_warehouse(warehouse):
    """Return a new Warehouse on the same store, simulating a separate application."""
    return Warehouse(warehouse.store)


def test_load_commits_all_tables_atomically(spark, any_warehouse):
    def write_both_tables(load, label):
        load.insert_new(LABELS, make_df(spark, LABELS, [(1, label)]))
        load.write(TOTALS, make_df(spark, TOTALS, [(1, 5)]))

    with pytest.raises(InterruptedError), any_warehouse.load() as load:
        write_both_tables(load, "abandoned")
        raise InterruptedError
    reader = reopen_warehouse(any_warehouse)
    with any_warehouse.load() as load:
        write_both_tables(load, "kept")
        assert reader.read(LABELS).isEmpty()
        assert reader.read(TOTALS).isEmpty()
    assert to_sorted_rows(reader.read(LABELS)) == [(1, "kept")]
    assert to_sorted_rows(reader.read(TOTALS)) == [(1, 5)]


def test_read_returns_latest_row_per_key_with_snapshot_isolation(any_warehouse):
    write(any_warehouse, TOTALS, [(1, 1), (2, 1), (None, 1)])
    write(any_warehouse, TOTALS, [(1, 2), (3, 2), (None, 2)])
    snapshot = any_warehouse.snapshot()
    write(any_warehouse, TOTALS, [(1, 3)])
    assert_same_rows(
        reopen_warehouse(any_warehouse).read(TOTALS),
        [(1, 3), (2, 1), (3, 2), (None, 2)],
    )
    assert_same_rows(snapshot.read(TOTALS), [(1, 2), (2, 1), (3, 2), (None, 2)])


def test_create_preserves_existing_tables(any_warehouse):
    write(any_warehouse, LABELS, [(1, "a")])
    for _ in range(2):
        reopen_warehouse(any_warehouse).create([LABELS, TOTALS])
    snapshot = reopen_warehouse(any_warehouse).snapshot()
    assert snapshot.exists(TOTALS)
    assert to_sorted_rows(snapshot.read(LABELS)) == [(1, "a")]


def test_rebuild_overwrites_only_specified_tables(warehouse):
    write(warehouse, LABELS, [(1, "old")])
    write(warehouse, TOTALS, [(1, 1)])
    write(warehouse, LABELS, [(2, "new")], rebuild=[LABELS])
    assert to_sorted_rows(warehouse.read(LABELS)) == [(2, "new")]
    assert to_sorted_rows(warehouse.read(TOTALS)) == [(1, 1)]


@pytest.mark.parametrize(("slow", "fast"), [([LABELS], []), ([], [LABELS])])
def test_concurrent_rebuild_and_load_of_same_table_conflict(
    spark, warehouse, slow, fast
):
    with pytest.raises(LoadConflictError), warehouse.load(rebuild=slow) as load:
        load.write(LABELS, make_df(spark, LABELS, [(1, "slow")]))
        write(reopen_warehouse(warehouse), LABELS, [(2, "fast")], rebuild=fast)
    assert to_sorted_rows(warehouse.read(LABELS)) == [(2, "fast")]


def test_compaction_preserves_rows_and_existing_files(warehouse):
    for i in range(3):
        write(warehouse, TOTALS, [(0, i), (i + 1, i)])
        write(warehouse, LABELS, [(i, "a")])
    before = warehouse.snapshot()
    files_before = set(Path(warehouse.store.root).rglob("*"))
    warehouse.compact([LABELS, TOTALS])

    after = reopen_warehouse(warehouse).snapshot()
    for table in (LABELS, TOTALS):
        assert len(after.load_ids(table)) == 1
        assert_same_rows(after.read(table), before.read(table))
    assert files_before < set(Path(warehouse.store.root).rglob("*"))


def test_soft_deleted_rows_are_excluded_from_reads_and_migration(
    spark, warehouse, tmp_path
):
    table = Table(
        "Open", f"id bigint, {WITHDRAWN} boolean", key=("id",), revisable=True
    )
    write(warehouse, table, [(1, False), (2, False)])
    write(warehouse, table, [(1, True)])
    target = Warehouse(FolderStore(spark, str(tmp_path / "moved")))
    warehouse.compact([table], into=target)

    assert (
        to_sorted_rows(warehouse.read(table))
        == to_sorted_rows(target.read(table))
        == [(2,)]
    )
    assert target.store.read(table).count() == 1
    with pytest.raises(ValueError, match="must be empty"):
        warehouse.compact([table], into=target)


def test_lookup_prunes_large_table_by_batch_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD, "160")
    warehouse = Warehouse(FolderStore(session, str(tmp_path)))
    write(warehouse, LABELS, [(i, "a") for i in range(1000)])
    snapshot = warehouse.snapshot()

    small_lookup_df = snapshot.lookup(
        LABELS, make_df(session, "id bigint", [(10,), (30,)]), ["id"]
    )
    assert to_sorted_rows(small_lookup_df.select("id")) == [(10,), (30,)]
    assert "GreaterThanOrEqual(id,10), LessThanOrEqual(id,30)" in get_physical_plan(
        small_lookup_df
    )

    large_lookup_df = snapshot.lookup(LABELS, session.range(100, 201, 2), ["id"])
    assert large_lookup_df.count() == 101
    assert "Broadcast" not in get_physical_plan(large_lookup_df)
