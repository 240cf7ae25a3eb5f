"""Load and query a warehouse of music-streaming events."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tunemart.functions.epoch import to_millis
from tunemart.functions.keys import KEY_SCHEMES, MURMUR3_KEYS
from tunemart.plans.catalog import QUERIES
from tunemart.schemas.star import StarSchema
from tunemart.schemas.tables import Table
from tunemart.schemas.topics import LISTENS, QUARANTINED_MESSAGES, TOPICS
from tunemart.session import build_session
from tunemart.sources import csv_archive
from tunemart.sources.brokers import Broker, open_broker
from tunemart.sources.logs import read_log
from tunemart.sources.stores import FolderStore, JdbcStore, Store, open_store
from tunemart.streaming.archive import (
    ARCHIVED_OFFSETS,
    CSV_ARCHIVES,
    start_topic_archive,
)
from tunemart.streaming.jobs import LIVE_JOBS
from tunemart.streaming.runner import StreamTarget
from tunemart.streaming.star import WAREHOUSE_TOPICS, start_warehouse_load
from tunemart.warehouse import (
    arrivals,
    audits,
    erasure,
    legacy,
    loads,
    publishing,
    reading,
    reconciliation,
    sessions,
    takeover,
)
from tunemart.warehouse.ledger import Warehouse
from tunemart.warehouse.setup import SETTINGS, create_star, open_star

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# Spark settings under these prefixes become connector options, which keeps passwords in a
# properties file instead of on the command line.
STORE_OPTIONS = "spark.tunemart.store."
BROKER_OPTIONS = "spark.tunemart.broker."

_STORE_ADDRESS = "a folder, jdbc:URL or bigquery:PROJECT.DATASET"
_ARGUMENTS = {
    "--warehouse": {"required": True, "help": _STORE_ADDRESS},
    "--keys": {
        "choices": KEY_SCHEMES,
        "help": "surrogate keys of a new warehouse (default: wide)",
    },
    "--broker": {
        "required": True,
        "help": "kafka://HOST:PORT, or a folder of raw messages",
    },
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the stream's progress",
    },
    "--interval": {
        "help": "keep running, such as '1 minute'; by default end when drained"
    },
    "--compact-after": {
        "type": int,
        "help": "compact a table once it has more loads than this",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "ISO time in UTC",
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "report one UTC day, and read no other",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time in UTC (default: now)",
    },
    "--data-dir": {
        "required": True,
        "help": "folder of stored inputs, NAME.parquet each",
    },
    "--csv": {"required": True, "help": "CSV file or folder"},
    "--first-offset": {
        "type": int,
        "default": 0,
        "help": "first offset in a message folder",
    },
    "--quarantine": {
        "required": True,
        "help": "new folder for the rows that are set aside",
    },
    "--database": {"required": True, "help": "jdbc:URL"},
    "--target": {"required": True, "help": _STORE_ADDRESS},
    "--source": {"required": True, "help": _STORE_ADDRESS},
    "--format": {"choices": publishing.FORMATS, "default": "parquet"},
    "--address": {"required": True, "help": "a folder, a JDBC URL or PROJECT.DATASET"},
    "--accounts": {
        "required": True,
        "help": "Parquet file or folder with a user_id column",
    },
    "--into": {"help": "a new warehouse to move the current rows to"},
    "--settled": {
        "action": "store_true",
        "help": "hold back plays that lack a dimension row",
    },
    "--output": {
        "help": "new folder for the result as Parquet; by default a preview is printed"
    },
    "table": {"help": "such as EventFact or UserTotals"},
    "job": {"choices": LIVE_JOBS},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "see 'tunemart list'"},
}
_STREAMING_ARGUMENTS = (
    "--broker",
    "--warehouse",
    "--checkpoint",
    "--interval",
    "--compact-after",
)
_PREVIEW_ROWS = 100


def create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create any missing star schema tables."""
    _create_warehouse(spark, args)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the star schema from the listen and page view topics."""
    warehouse, star = _create_warehouse(spark, args)
    messages = _open_broker(spark, args).subscribe(WAREHOUSE_TOPICS)
    start_warehouse_load(
        messages, _build_stream_target(warehouse, args), star
    ).awaitTermination()


def refresh_sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate listens into sessions and version the ones that changed."""
    warehouse, star = _open_warehouse(spark, args)
    sessions.refresh_sessions(
        warehouse, to_millis(args.run_time or datetime.now(UTC)), star
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the star schema from stored event logs."""
    warehouse, star = _create_warehouse(spark, args)
    listens, views = (
        read_log(spark, args.data_dir, topic) for topic in WAREHOUSE_TOPICS
    )
    loads.backfill(warehouse, listens, views, star)


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load events added to the stored logs since the last catch-up."""
    warehouse, star = _create_warehouse(spark, args)
    listens, views = (
        read_log(spark, args.data_dir, topic) for topic in WAREHOUSE_TOPICS
    )
    arrivals.load_arrivals(warehouse, listens, views, args.until, star)


def take_over(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a warehouse from another loader's plain tables, by default with murmur3 keys."""
    key_scheme = KEY_SCHEMES.get(args.keys, MURMUR3_KEYS)
    takeover.take_over(
        _store(spark, args.source), _get_warehouse(spark, args), key_scheme
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report daily metrics from the stored facts."""
    warehouse, star = _open_warehouse(spark, args)
    get_metrics = (
        reading.settled_daily_figures if args.settled else reading.daily_figures
    )
    snapshot = warehouse.snapshot()
    return get_metrics(
        snapshot.on_days(args.day, args.day) if args.day else snapshot, star
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the stored star schema for duplicate keys and orphaned facts."""
    warehouse, star = _open_warehouse(spark, args)
    return audits.integrity_report(warehouse.snapshot(), star)


def show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a warehouse table."""
    warehouse = _get_warehouse(spark, args)
    tables = _get_existing_tables(warehouse)
    if args.table not in tables:
        raise SystemExit(
            f"no table {args.table}; the warehouse has: {', '.join(tables)}"
        )
    return warehouse.read(tables[args.table])


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact each table's small loads into one. Stop other load jobs first."""
    warehouse = _get_warehouse(spark, args)
    target = Warehouse(_store(spark, args.into)) if args.into else None
    warehouse.compact(list(_get_existing_tables(warehouse).values()), target)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the current star schema into new plain tables."""
    warehouse, star = _open_warehouse(spark, args)
    reading.export_tables(warehouse.snapshot(), star.tables, _store(spark, args.target))


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or update the plain tables that dashboard tools read."""
    warehouse, star = _open_warehouse(spark, args)
    options = _get_options(spark, STORE_OPTIONS)
    publishing.publish(warehouse, star.tables, args.format, args.address, options)


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move a warehouse to a new location, excluding the given accounts. Stop its loads first."""
    warehouse, star = _open_warehouse(spark, args)
    accounts = spark.read.parquet(args.accounts)
    target = Warehouse(_store(spark, args.target))
    tables = list(_get_existing_tables(warehouse).values())
    erasure.erase_accounts(warehouse, accounts, target, star, tables)


def reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile all messages against the warehouse and list those that were not loaded."""
    warehouse, star = _open_warehouse(spark, args)
    messages = _open_broker(spark, args).read(WAREHOUSE_TOPICS)
    report = _store(spark, args.target)
    return reconciliation.reconcile(messages, warehouse.snapshot(), report, star)


def live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one live table up to date from its topics."""
    target = _build_stream_target(_get_warehouse(spark, args), args)
    LIVE_JOBS[args.job].start_on(_open_broker(spark, args), target).awaitTermination()


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive each of the four topics to its own CSV folder."""
    messages = _open_broker(spark, args).subscribe(TOPICS)
    start_topic_archive(
        messages, _build_stream_target(_get_warehouse(spark, args), args)
    ).awaitTermination()


def replay_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish archived listen CSV files as messages."""
    lines = csv_archive.read_lines(spark, args.csv)
    listens = csv_archive.load_lines(
        lines, LISTENS, FolderStore(spark, args.quarantine)
    )
    _open_broker(spark, args).publish(
        csv_archive.to_messages(listens, LISTENS, args.first_offset)
    )


def load_session_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a database's SessionFact table with the rows of a CSV export."""
    database = JdbcStore(spark, args.database, _get_options(spark, STORE_OPTIONS))
    legacy.load_session_csv(args.csv, database, FolderStore(spark, args.quarantine))


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of stored inputs."""
    return QUERIES[args.name](spark, args.data_dir)


_COMMANDS: dict[Command, Sequence[str]] = {
    create: ("--warehouse", "--keys"),
    stream: (*_STREAMING_ARGUMENTS, "--keys"),
    refresh_sessions: ("--warehouse", "--run-time"),
    backfill: ("--data-dir", "--warehouse", "--keys"),
    catch_up: ("--data-dir", "--warehouse", "--keys", "--until"),
    take_over: ("--source", "--warehouse", "--keys"),
    dashboard: ("--warehouse", "--settled", "--day", "--output"),
    audit: ("--warehouse", "--output"),
    show: ("table", "--warehouse", "--output"),
    compact: ("--warehouse", "--into"),
    export: ("--warehouse", "--target"),
    publish: ("--warehouse", "--format", "--address"),
    erase: ("--warehouse", "--accounts", "--target"),
    reconcile: ("--broker", "--warehouse", "--target", "--output"),
    live: ("job", *_STREAMING_ARGUMENTS),
    archive: _STREAMING_ARGUMENTS,
    replay_csv: ("--csv", "--broker", "--first-offset", "--quarantine"),
    load_session_csv: ("--csv", "--database", "--quarantine"),
    query: ("name", "--data-dir", "--output"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tunemart").setLevel(logging.INFO)
    if args.command is None:
        for name, query_fn in QUERIES.items():
            print(f"{name}: {query_fn.__doc__.splitlines()[0]}")
        return
    result = args.command(spark or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_PREVIEW_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tunemart", description=__doc__)
    parser.set_defaults(command=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _get_options(spark: SparkSession, prefix: str) -> dict[str, str]:
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }


def _open_broker(spark: SparkSession, args: argparse.Namespace) -> Broker:
    return open_broker(spark, args.broker, _get_options(spark, BROKER_OPTIONS))


def _store(spark: SparkSession, address: str) -> Store:
    return open_store(spark, address, _get_options(spark, STORE_OPTIONS))


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(_store(spark, args.warehouse))


def _open_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Warehouse, StarSchema]:
    warehouse = _get_warehouse(spark, args)
    return warehouse, open_star(warehouse)


def _create_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Warehouse, StarSchema]:
    warehouse = _get_warehouse(spark, args)
    return warehouse, create_star(warehouse, KEY_SCHEMES.get(args.keys))


def _get_existing_tables(warehouse: Warehouse) -> dict[str, Table]:
    snapshot = warehouse.snapshot()
    candidates = [QUARANTINED_MESSAGES, ARCHIVED_OFFSETS, *CSV_ARCHIVES]
    candidates += [table for job in LIVE_JOBS.values() for table in job.tables]
    if snapshot.exists(SETTINGS):
        star = open_star(warehouse)
        candidates += [*star.tables, *star.working_tables, *erasure.ERASURE_TABLES]
        candidates += [arrivals.LOADED_ARRIVALS, sessions.REFRESH_RUNS, SETTINGS]
    return {table.name: table for table in candidates if snapshot.exists(table)}


def _build_stream_target(
    warehouse: Warehouse, args: argparse.Namespace
) -> StreamTarget:
    return StreamTarget(warehouse, args.checkpoint, args.interval, args.compact_after)
