"""Train NumPy models on Spark by fitting size-bounded shards in parallel and combining the results.

A content hash determines each row's shard and its position within that shard, so models are
independent of the input partitioning and task retries are deterministic.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tunemart.llm.columns import null_to_empty
from tunemart.operators.ranking import first_per_key
from tunemart.session import SHUFFLE_PARTITIONS
from tunemart.sources.folders import temporary_table

_SEGMENTS = 16
# Maximum number of vectors that one task sums for a given segment.
_FAN_IN = 256
_SEGMENT_SCHEMA = "segment int, numbers binary"
_SHARD_BYTES = 6 << 20


def repartition_by_shard(df: DataFrame, num_shards: int) -> DataFrame:
    """Distribute shards evenly across partitions, using the consecutive ids in column ``shard``."""
    num_partitions = min(num_shards, int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)))
    return df.repartitionById(num_partitions, "shard")


def with_shard(df: DataFrame, num_shards: int) -> DataFrame:
    """Add a ``shard`` column: the hash in column ``draw`` modulo ``num_shards``."""
    return df.withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))


def sum_over_shards(
    df: DataFrame, num_shards: int, compute_fn: Callable[[pa.Table], np.ndarray]
) -> np.ndarray | None:
    """Sum the vectors that ``compute_fn`` returns for each shard; return None for empty input.

    Each vector segment is tree-aggregated on the executors, and only the final sum is collected.
    """

    def serialise_segments(segments: dict[int, np.ndarray]) -> pa.Table:
        buffers = [
            segment.astype(np.float32).tobytes() for segment in segments.values()
        ]
        return pa.table(
            {
                "segment": pa.array(segments, pa.int32()),
                "numbers": pa.array(buffers, pa.binary()),
            }
        )

    def compute_shard(shard: pa.Table) -> pa.Table:
        vector = compute_fn(shard.sort_by("draw"))
        return serialise_segments(dict(enumerate(np.array_split(vector, _SEGMENTS))))

    def sum_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for segment, payload in zip(batch["segment"].to_pylist(), batch["numbers"]):
                vector = np.frombuffer(payload.as_buffer(), np.float32)
                sums[segment] = sums.get(segment, 0) + vector.astype(np.float64)
        yield from serialise_segments(sums).to_batches()

    vectors = (
        repartition_by_shard(df, num_shards)
        .groupBy("shard")
        .applyInArrow(compute_shard, _SEGMENT_SCHEMA)
    )
    while (num_shards := math.ceil(num_shards / _FAN_IN)) > 1:
        with_reducer = vectors.withColumn("adder", spark_partition_id() % num_shards)
        partition_id = col("segment") * num_shards + col("adder")
        vectors = with_reducer.repartitionById(
            num_shards * _SEGMENTS, partition_id
        ).mapInArrow(sum_segments, _SEGMENT_SCHEMA)
    totals = (
        vectors.repartition("segment")
        .mapInArrow(sum_segments, _SEGMENT_SCHEMA)
        .collect()
    )
    if not totals:
        return None
    return np.concatenate(
        [np.frombuffer(row.numbers, np.float32) for row in sorted(totals)]
    )


def average_over_shards(
    df: DataFrame,
    num_shards: int,
    start: np.ndarray,
    fit_fn: Callable[[np.ndarray, pa.Table], np.ndarray],
) -> np.ndarray:
    """Fit a copy of the ``start`` parameters per shard and average them, weighted by row count."""

    def fit_weighted(shard: pa.Table) -> np.ndarray:
        return np.append(fit_fn(start.copy(), shard), 1) * shard.num_rows

    total = sum_over_shards(df, num_shards, fit_weighted)
    return start if total is None else total[:-1] / total[-1]


@contextmanager
def labelled_shards(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield sharded training examples (``text``, ``label``) and the number of shards.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. At most
    ``max_examples`` are sampled by id hash. This bounds the broadcast size, so no text outside the
    sample is shuffled. Examples are deduplicated on text and label.
    """
    sampled_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .dropna()
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label", xxhash64("text", "label").alias("draw"))
    )
    deduplicated = first_per_key(examples, ["draw"], ["label"])
    with temporary_table(
        deduplicated.withColumn("size", octet_length("text"))
    ) as staged:
        total_bytes = staged.agg(F.sum("size")).first()[0] or 0
        num_shards = max(1, math.ceil(total_bytes / _SHARD_BYTES))
        yield with_shard(staged.drop("size"), num_shards), num_shards
