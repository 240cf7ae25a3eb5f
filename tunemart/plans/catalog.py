"""Registry of the named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tunemart.plans.dashboard import queries as dashboard
from tunemart.plans.ingestion import queries as ingestion
from tunemart.plans.live import queries as live
from tunemart.plans.loads import queries as loads
from tunemart.plans.mining import queries as mining
from tunemart.plans.modelling import queries as modelling
from tunemart.plans.profiling import queries as profiling
from tunemart.plans.upkeep import queries as upkeep

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        loads,
        upkeep,
        ingestion,
        modelling,
        profiling,
        dashboard,
        live,
        mining,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent to the query, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
