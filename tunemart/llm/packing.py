"""Pack token chunks (pieces) into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost. With a per-document
mask, attention cost is the sum of the squared chunk lengths. Chunks are processed longest first.
Each is assigned to the sequence that satisfies all three limits and has the smallest weighted
residual norm (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Chunks are hash-partitioned into shards of bounded size, which are packed in parallel. Each shard is
a random sample of the lengths, so this needs only slightly more sequences than one global pass.
"""

import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tunemart.llm.tokenizing import max_chunk_count, tokenize_into_chunks
from tunemart.llm.training import repartition_by_shard, with_shard

PIECES_PER_SHARD = 16_384


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for a single training sequence.

    Attributes:
        attention_share: maximum attention cost, relative to that of one full-length chunk.
            A chunk that exceeds this limit by itself is placed in its own sequence.
        weights: weights of the remaining token, document and attention capacity in the residual
            norm.
    """

    tokens: int = 2048
    documents: int = 256
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError(
                "a sequence must have room for at least one token of one document"
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        """Maximum token count, document count and attention cost per sequence."""
        return self.tokens, self.documents, int(self.attention_share * self.tokens**2)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Run `tokenize_into_chunks` and assign each chunk a ``sequence_id`` and an ``offset``."""
    chunks_df = tokenize_into_chunks(docs, tokenizer_path, capacity.tokens)
    return pack_pieces(chunks_df, max_chunk_count(docs, capacity.tokens), capacity)


def pack_pieces(
    chunks_df: DataFrame,
    chunk_count: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``piece`` and ``length``.

    Every row is assigned exactly once, including duplicates and rows with null IDs. Offsets are
    contiguous from 0, and ties in length are broken by hash. A chunk longer than a sequence raises
    an error. ``chunk_count`` determines the number of shards and may be an overestimate.
    """
    n_shards = max(1, math.ceil(chunk_count / pieces_per_shard))
    # Fall back to a content hash so that rows with null IDs are still spread across shards.
    doc_key = coalesce(col("doc_id").cast("long"), xxhash64(to_json(struct("*"))))
    chunk_hash = xxhash64(doc_key, "piece").alias("draw")
    sharded_df = with_shard(
        chunks_df.select(struct("*").alias("row"), "length", chunk_hash), n_shards
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        lengths = shard["length"].to_numpy()
        order = np.lexsort((shard["draw"].to_numpy(), -lengths))
        sequence_ids, offsets = np.empty((2, len(order)), np.int64)
        sequence_ids[order], offsets[order] = best_fit(lengths[order], capacity)
        sequence_ids += shard["shard"][0].as_py() << 32
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        sharded_df.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    packed_df = (
        repartition_by_shard(sharded_df, n_shards)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    row = col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, col(name))
    return packed_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, plus chunk ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order and return their zero-based sequence IDs and offsets."""
    if lengths.max(initial=0) > capacity.tokens:
        raise ValueError(f"a piece has more than {capacity.tokens} tokens")
    limits = np.array(capacity.limits, float)
    scales = np.array(capacity.weights) / limits**2
    demands = np.minimum(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2]), limits
    )
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    # Sequences filled by their first chunk are excluded from the search.
    remaining = np.empty((3, len(lengths)))
    open_ids = []
    next_id = 0
    for i, demand in enumerate(demands):
        residuals = remaining[:, : len(open_ids)] - demand[:, None]
        feasible = np.flatnonzero(residuals.min(axis=0) >= 0)
        if len(feasible):
            best = feasible[np.argmin(scales @ residuals.take(feasible, axis=1) ** 2)]
            sequence_ids[i], offsets[i] = (
                open_ids[best],
                capacity.tokens - remaining[0, best],
            )
            remaining[:, best] = residuals[:, best]
            continue
        sequence_ids[i], offsets[i] = next_id, 0
        if (demand < limits).all():
            remaining[:, len(open_ids)] = limits - demand
            open_ids.append(next_id)
        next_id += 1
    return sequence_ids, offsets
