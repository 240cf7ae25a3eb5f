import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.samples import write_inputs, write_messy_inputs
from tunemart.plans.catalog import QUERIES
from tunemart.session import build_session
from tunemart.sources.stores import FolderStore
from tunemart.warehouse.ledger import Warehouse

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    # The suite runs thousands of jobs that are too short to benefit from the C2 JIT compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
    )
    return build_session(
        "tunemart-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a large, fractional UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.stream.error.file={log_path}",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    input_dir = tmp_path_factory.mktemp("messy")
    write_messy_inputs(input_dir)
    return str(input_dir)


@pytest.fixture(scope="session")
def input_folders(data_dir: str, messy_dir: str, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_inputs(tmp_path_factory.mktemp("empty"), {})
    return {"stored": data_dir, "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="session", autouse=True)
def query_results(
    request, spark, input_folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test_queries.py cases in background threads to use idle cores."""
    sessions = {dataset: spark.newSession() for dataset in input_folders}
    sessions["messy"].conf.set(BROADCAST_THRESHOLD, "-1")

    def run_query(name: str, dataset: str) -> pa.Table:
        return QUERIES[name](sessions[dataset], input_folders[dataset]).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["inputs"])
        for item in request.session.items
        if item.originalname.startswith("test_query_")
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(FolderStore(spark, str(tmp_path / "warehouse")))
