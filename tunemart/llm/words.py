"""Vectorised tokenisation of text batches into flat arrays, avoiding per-word Python code.

Features that depend only on a word's spelling are computed once per distinct word in the batch.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays take tens of times as much memory as the text batch itself.
_TEXT_BATCH_BYTES = 2 << 20
# An odd multiplier with well-mixed bits: 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts on ASCII whitespace. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = tokens.flatten().dictionary_encode()
        lengths = tokens.value_lengths().fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def tallies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, word ID, count), sorted by text and word ID."""
        pairs, counts = np.unique(
            parent_indices(self.lengths) << 32 | self.ids, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ID and code point of each character in the space-padded vocabulary."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        word_ids = parent_indices(
            pc.utf8_length(self.vocabulary).to_numpy() + 2, np.int32
        )
        padded = f" {'  '.join(words)} ".encode("utf-32-le")
        return word_ids, np.frombuffer(padded, np.uint32, len(word_ids))

    def ngrams(
        self, sizes: range, bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word IDs and hash buckets of the vocabulary's character n-grams, per size."""
        word_ids, code_points = self.characters()
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for n in range(1, sizes.stop):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[n - 1 :]
            ) * _HASH_MULTIPLIER
            if n in sizes:
                end_word_ids = word_ids[n - 1 :]
                within_word = word_ids[: len(end_word_ids)] == end_word_ids
                yield end_word_ids[within_word], hashes[within_word] >> (32 - bits)


def batch_texts(
    texts: pa.Array | pa.ChunkedArray, batch_bytes: int = _TEXT_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of whole texts, about ``batch_bytes`` each. Nulls become empty."""
    release_memory()
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // batch_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        batch = texts[start:end].fill_null("")
        yield batch.combine_chunks() if isinstance(batch, pa.ChunkedArray) else batch


def release_memory() -> None:
    """Release unused memory to the operating system.

    Workers are reused across tasks, and the Arrow and NumPy allocators would otherwise each
    retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=dtype), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths) * step
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(0, offsets[-1], step)
    return values


def pack_into_lanes(
    lengths: np.ndarray, most_lanes: int = 512
) -> tuple[np.ndarray, tuple[int, int]]:
    """Pack whole sequences into parallel lanes so a recurrence can be vectorised across them.

    Returns each element's flat index in a (steps, lanes) array, and that array's shape.
    """
    max_length = max(lengths.max(initial=0), 1)
    num_lanes = int(np.clip(lengths.sum() // max_length, 1, most_lanes))
    lane_heap = [(0, lane) for lane in range(num_lanes)]
    starts = np.zeros(len(lengths), np.int64)
    for seq_idx in np.argsort(-lengths, kind="stable").tolist():
        end, lane = lane_heap[0]
        starts[seq_idx] = end * num_lanes + lane
        heapq.heapreplace(lane_heap, (end + int(lengths[seq_idx]), lane))
    return concat_ranges(starts, lengths, num_lanes), (max(lane_heap)[0], num_lanes)
