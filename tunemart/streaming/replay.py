"""Replay stored logs through a streaming job.

Rows are replayed unchanged, in batches of consecutive ``msg_offset`` ranges. The job runs once per
batch and restarts from its checkpoint each time, as it would under a scheduler.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tunemart.operators.joins import estimated_bytes
from tunemart.session import run_in_parallel
from tunemart.sources.brokers import MAX_BATCH_BYTES
from tunemart.sources.folders import COMPACT_PARQUET_OPTIONS, temporary_folder
from tunemart.streaming.runner import StreamingJob, StreamTarget
from tunemart.warehouse.ledger import Warehouse

_MIN_DELIVERIES = 2


def replay(
    job: StreamingJob,
    logs: Sequence[DataFrame],
    warehouse: Warehouse,
    num_batches: int | None = None,
) -> None:
    """Run a streaming job over entire logs, propagating any query failure.

    By default, use at least two batches, and enough to stay within the micro-batch size limit.
    """
    if num_batches is None:
        total_bytes = sum(map(estimated_bytes, logs))
        num_batches = max(_MIN_DELIVERIES, math.ceil(total_bytes / MAX_BATCH_BYTES))
    split_tasks = [partial(offset_ranges, log, num_batches) for log in logs]
    for query in replay_runs(
        job, run_in_parallel(warehouse.spark, split_tasks), warehouse
    ):
        query.awaitTermination()


def replay_runs(
    job: StreamingJob,
    batches_per_log: Sequence[Sequence[DataFrame]],
    warehouse: Warehouse,
) -> Iterator[StreamingQuery]:
    """Replay one batch from each log at a time, yielding the streaming query for each run."""
    spark = warehouse.spark
    with temporary_folder(spark) as temp_dir:
        input_dirs = [f"{temp_dir}/log-{i}" for i in range(len(batches_per_log))]
        target = StreamTarget(warehouse, f"{temp_dir}/progress")
        for batches in zip(*batches_per_log, strict=True):
            streams = run_in_parallel(
                spark,
                [
                    partial(_append_to_stream, *pair)
                    for pair in zip(batches, input_dirs, strict=True)
                ],
            )
            query = job(*streams, target)
            try:
                yield query
                query.awaitTermination()
            finally:
                query.stop()


def offset_ranges(log: DataFrame, count: int) -> list[DataFrame]:
    """Split a log into ``count`` consecutive offset ranges with roughly equal row counts."""
    probabilities = [i / count for i in range(1, count)]
    quantiles = (
        log.approxQuantile("msg_offset", probabilities, 0.01) if probabilities else []
    )
    # An empty log has no quantiles, so fall back to arbitrary boundaries.
    boundaries = [
        lit(quantile).try_cast("bigint") for quantile in quantiles or probabilities
    ]
    ranges = []
    for low, high in pairwise([None, *boundaries, None]):
        df = log if low is None else log.filter(col("msg_offset") > low)
        ranges.append(df if high is None else df.filter(col("msg_offset") <= high))
    return ranges


def _append_to_stream(rows: DataFrame, inbox: str) -> DataFrame:
    """Append rows to the ``inbox`` directory and return a file stream that reads from it."""
    rows.write.mode("append").options(**COMPACT_PARQUET_OPTIONS).parquet(inbox)
    return rows.sparkSession.readStream.schema(rows.schema).parquet(inbox)
