"""Tests for the shuffle cost of session refreshes and the storage format of published tables."""

from tests.comparing import to_sorted_rows
from tests.recording import get_compression_codecs, count_shuffles, without_broadcasts
from tests.test_upkeep import load_events
from tunemart.schemas.star import STAR
from tunemart.sources.stores import FolderStore
from tunemart.warehouse.ledger import Warehouse
from tunemart.warehouse.publishing import publish

PLAYS_DDL = "session int, ts bigint, duration double, level string, place int"
LEVELS = ("paid", None, "free", None)
BASELINE_PLAYS = [
    (n, ts, 1.5, level, None) for n in range(100) for ts, level in enumerate(LEVELS)
]
EXPECTED_ROLLUPS = [(n, 0, 3, 6.0, "free", None) for n in range(100)]


def test_upserted_facts_are_shuffled_once_and_published_compressed(spark, tmp_path):
    warehouse = Warehouse(
        FolderStore(without_broadcasts(spark), str(tmp_path / "warehouse"))
    )
    load_events(warehouse, {})
    load_events(warehouse, {}, {})
    bridge = warehouse.read(STAR.bridge)
    facts = warehouse.snapshot().lookup(STAR.event_fact, bridge, ["event_sk"])
    joined_df = facts.join(bridge, "event_sk").select("is_last_listen_event")
    assert count_shuffles(joined_df) == 2
    assert to_sorted_rows(joined_df) == [(0,), (1,)]

    publish(
        warehouse, [STAR.event_fact], "parquet", str(tmp_path / "compressed_tables")
    )
    assert get_compression_codecs(tmp_path / "compressed_tables") == {"ZSTD"}
