"""Tests for the physical plan properties that the jobs depend on at scale."""

import re

import pytest

from tests.comparing import get_physical_plan
from tests.conftest import BROADCAST_THRESHOLD
from tunemart.analytics.listening import listening_cube
from tunemart.plans.catalog import QUERIES
from tunemart.schemas.topics import LISTENS, PAGE_VIEWS, RAW_MESSAGES
from tunemart.sources.logs import read_input, read_log
from tunemart.sources.messages import decode_messages
from tunemart.sources.stores import FolderStore
from tunemart.warehouse import loads
from tunemart.warehouse.events import to_plays
from tunemart.warehouse.ledger import Warehouse

REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[-2] in ("dashboard", "modelling", "profiling")
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, messy_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, messy_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_plays_are_partially_deduplicated_before_shuffle(spark, data_dir):
    plan = get_physical_plan(
        to_plays(read_log(spark, data_dir, LISTENS)).select("user_id")
    )
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial\n\n\(\d+\) Exchange", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(QUERIES["top_artists_by_listening_time"](spark, data_dir))
    assert "IsNotNull(duration)" in re.search("PushedFilters: .*", plan)[0]
    assert "user_agent" not in re.search("ReadSchema: .*", plan)[0]


def test_decoding_with_downstream_filters_does_not_reparse_or_shuffle(spark, data_dir):
    listens = decode_messages(read_input(spark, data_dir, RAW_MESSAGES)).events(LISTENS)
    plan = get_physical_plan(listens.where("user_id > 0 AND duration < 30"))
    # One from_json parses every message; the other is the fallback for invalid messages.
    assert plan.count("from_json") == 2
    assert "Exchange" not in plan


@pytest.fixture(scope="module")
def large_star(spark, messy_dir, tmp_path_factory):
    """Return a star schema snapshot with a hot user key and dimension broadcasts disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD, "-1")
    warehouse = Warehouse(FolderStore(session, str(tmp_path_factory.mktemp("star"))))
    logs = [read_log(session, messy_dir, topic) for topic in (LISTENS, PAGE_VIEWS)]
    loads.backfill(warehouse, *logs)
    return warehouse.snapshot()


def get_fact_scan(df):
    (scan,) = [
        node
        for node in get_physical_plan(df).split("\n\n")
        if "timestamp:bigint" in node
    ]
    return scan
