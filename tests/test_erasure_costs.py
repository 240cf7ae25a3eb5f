"""Tests for the shuffle cost of account erasure and of replaying events afterwards."""

from tests.comparing import get_physical_plan, to_sorted_rows
from tests.recording import RecordingStore, count_shuffles, without_broadcasts
from tests.samples import make_df
from tests.test_upkeep import load_events
from tunemart.schemas.star import STAR
from tunemart.sources.stores import FolderStore
from tunemart.warehouse.erasure import erase_accounts
from tunemart.warehouse.ledger import Warehouse

# User 7's event is resent with a null user_id.
HISTORY = [{}, {"user_id": 8}, {"user_id": None, "item_in_session": 0}]


def make_purged_store(spark, tmp_path):
    source_warehouse = Warehouse(FolderStore(spark, str(tmp_path / "original")))
    load_events(source_warehouse, *HISTORY)
    store = RecordingStore(spark, tmp_path / "purged")
    erase_accounts(
        source_warehouse, make_df(spark, "user_id bigint", [(7,)]), Warehouse(store)
    )
    return store


def test_erasing_few_accounts_avoids_shuffles(spark, tmp_path):
    store = make_purged_store(spark, tmp_path)
    for table in (*STAR.tables, *STAR.working_tables):
        assert count_shuffles(store.written[table.name]) == 0, table.name

    load_events(Warehouse(store), *HISTORY)
    assert get_physical_plan(store.written[STAR.event_dim.name]).count("Join type") == 1
    for table in (STAR.event_dim, STAR.event_fact):
        assert to_sorted_rows(Warehouse(store).read(table).select("user_id")) == [(8,)]


def test_erasure_restores_partitioning_after_shuffle_join(spark, tmp_path):
    store = make_purged_store(without_broadcasts(spark), tmp_path)
    assert "rangepartitioning(next_ts" in get_physical_plan(
        store.written[STAR.play_log.name]
    )
    assert "hashpartitioning(epoch_day" in get_physical_plan(
        store.written[STAR.event_fact.name]
    )
    assert to_sorted_rows(Warehouse(store).read(STAR.event_fact).select("user_id")) == [
        (8,)
    ]
