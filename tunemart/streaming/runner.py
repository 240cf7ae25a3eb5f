"""Run warehouse load steps on a stream using ``foreachBatch``."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tunemart.schemas.tables import Table
from tunemart.session import run_in_parallel
from tunemart.warehouse.ledger import Load, LoadConflictError, Warehouse

Step = Callable[[Load, DataFrame], None]

# Called with the input streams followed by a StreamTarget.
StreamingJob = Callable[..., StreamingQuery]


@dataclass(frozen=True)
class StreamTarget:
    """Sink, checkpoint and trigger settings for a streaming job.

    Attributes:
        checkpoint: checkpoint directory on shared storage. Reuse it to resume the job.
        interval: trigger interval, such as ``"1 minute"``. If omitted, the job processes
            all available messages and then stops.
        compact_after: if set, tables with more loads than this are compacted between batches.
            This limits the number of files a batch opens, at the cost of rewriting the table.
    """

    warehouse: Warehouse
    checkpoint: str
    interval: str | None = None
    compact_after: int | None = None


def start_steps(
    stream: DataFrame,
    target: StreamTarget,
    steps: Sequence[Step],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies the steps to each micro-batch in one atomic load.

    Spark reprocesses a batch if the query stopped before checkpointing it. Retries are idempotent:
    an uncommitted load is not visible, and after a committed one the steps find no new rows.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with target.warehouse.load() as load:
            df = load.stage(batch_df) if len(steps) > 1 else batch_df
            run_in_parallel(
                batch_df.sparkSession, [partial(step, load, df) for step in steps]
            )
        if target.compact_after is not None:
            _compact_fragmented_tables(target, load.tables)

    trigger = (
        {"processingTime": target.interval}
        if target.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", target.checkpoint)
        .trigger(**trigger)
        .foreachBatch(load_batch)
        .start()
    )


def merge_streams(first: DataFrame, second: DataFrame) -> DataFrame:
    """Tag and union two streams so that they share micro-batches and a checkpoint."""
    return first.withColumn("_is_first", lit(True)).unionByName(
        second.withColumn("_is_first", lit(False)), allowMissingColumns=True
    )


def split_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from `merge_streams` back into its two inputs."""
    is_first = col("_is_first")
    return batch_df.filter(is_first).drop("_is_first"), batch_df.filter(~is_first).drop(
        "_is_first"
    )


def _compact_fragmented_tables(target: StreamTarget, tables: Sequence[Table]) -> None:
    snapshot = target.warehouse.snapshot()
    fragmented = [
        table
        for table in tables
        if len(snapshot.load_ids(table)) > target.compact_after
    ]
    # If a concurrent write conflicts, compaction is retried after the next batch.
    with suppress(LoadConflictError):
        target.warehouse.compact(fragmented)
