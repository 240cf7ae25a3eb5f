import pytest
from pyspark.sql import SparkSession

from tests.conftest import BROADCAST_THRESHOLD
from tunemart.session import SHUFFLE_PARTITIONS


@pytest.fixture(scope="session")
def session(spark: SparkSession) -> SparkSession:
    """Create a session that simulates large inputs: no auto-broadcast joins, many Arrow batches."""
    test_session = spark.newSession()
    test_session.conf.set(BROADCAST_THRESHOLD, "-1")
    test_session.conf.set(SHUFFLE_PARTITIONS, "3")
    test_session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    test_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    test_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    return test_session
