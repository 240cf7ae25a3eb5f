"""The bounded part of a language model's vocabulary: its common words, and its units."""

import zlib
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, desc, left, length, lit, when

from tunemart.llm.recurrent import END_UNIT, NUM_UNITS
from tunemart.llm.words import Words, lengths_to_offsets, parent_indices

SMOOTHING = 0.1

_SHARED_UNITS = NUM_UNITS // 2
_DEDICATED_UNITS = NUM_UNITS - _SHARED_UNITS - 1
_PREFIX_CHARACTERS = 2
_MAX_COMMON_WORD_LENGTH = 32


@dataclass(frozen=True)
class Lexicon:
    """What a task needs to turn texts into units.

    Attributes:
        tokens: all training tokens, of which ``ends`` are end tokens.
        distinct: the number of distinct training tokens.
        words: the common words, with their ``counts`` and ``word_units``.
        shared_units: the unit of any other word, by the hash of its prefix.
        unit_masses: the summed smoothed counts of each unit's words.
    """

    ENCODED: ClassVar[str] = (
        "units binary, n_tokens long, n_common long, common_score double, rare_words array<string>"
    )

    tokens: int
    ends: int
    distinct: int
    words: pa.Array
    counts: np.ndarray
    word_units: np.ndarray
    shared_units: np.ndarray
    unit_masses: np.ndarray

    @property
    def smoothed_tokens(self) -> float:
        """The denominator of the unigram model."""
        return self.tokens + SMOOTHING * (self.distinct + 1)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Each text in the form `ENCODED`.

        ``units`` holds 16-bit numbers. ``common_score`` sums log10(count + smoothing) over the end
        and the common words, and ``n_common`` counts those of them that training saw.
        """
        words = Words.of(pc.ascii_lower(texts))
        entry = pc.index_in(words.vocabulary, self.words).fill_null(-1).to_numpy()
        is_common = entry >= 0
        unit = np.empty(len(entry), np.uint16)
        score = np.zeros(len(entry))
        unit[is_common] = self.word_units[entry[is_common]]
        unit[~is_common] = self.shared_units[
            _prefix_hashes(words.vocabulary.filter(~is_common))
        ]
        score[is_common] = np.log10(self.counts[entry[is_common]] + SMOOTHING)

        text = parent_indices(words.lengths)
        is_rare = ~is_common[words.ids]
        n_rare = np.bincount(text[is_rare], minlength=len(texts))
        rare_words = words.vocabulary.take(words.ids[is_rare])
        units = np.insert(unit[words.ids], words.offsets[1:], END_UNIT)
        bounds = (lengths_to_offsets(words.lengths + 1) * units.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(units)]
        end_score = np.log10(self.ends + SMOOTHING)
        fields = {
            "units": pa.Array.from_buffers(pa.binary(), len(texts), buffers),
            "n_tokens": words.lengths + 1,
            "n_common": words.lengths - n_rare + (self.ends > 0),
            "common_score": np.bincount(text, score[words.ids], len(texts)) + end_score,
            "rare_words": pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), rare_words
            ),
        }
        return pa.record_batch(fields).to_struct_array()


def build_lexicon(counts: DataFrame, common_share: float) -> Lexicon:
    """Choose the units and the common words from the table of each ``word`` and its ``seen``."""
    is_end = col("word") == ""
    prefix_hash = crc32(left("word", lit(_PREFIX_CHARACTERS))) % _SHARED_UNITS
    groups = counts.groupBy(when(is_end, -1).otherwise(prefix_hash)).agg(
        F.sum("seen"), F.count("*")
    )
    # Slots hold the shared units, then the words with units of their own, and last the end.
    seen, distinct = np.zeros((2, NUM_UNITS), np.int64)
    for slot, slot_seen, slot_distinct in groups.collect():
        seen[slot], distinct[slot] = slot_seen, slot_distinct

    short = counts.filter(~is_end & (length("word") <= _MAX_COMMON_WORD_LENGTH))
    common = (
        short.orderBy(desc("seen"), "word")
        .limit(_DEDICATED_UNITS)
        .union(short.filter(col("seen") >= common_share * int(seen.sum())))
        .distinct()
        .toArrow()
        .sort_by([("seen", "descending"), ("word", "ascending")])
    )
    words = common["word"].combine_chunks()
    word_counts = common["seen"].to_numpy()
    slots = _prefix_hashes(words)
    for rank, count in enumerate(word_counts[:_DEDICATED_UNITS]):
        seen[slots[rank]] -= count
        distinct[slots[rank]] -= 1
        slots[rank] = _SHARED_UNITS + rank
        seen[slots[rank]], distinct[slots[rank]] = count, 1

    has_unseen_word = (np.arange(NUM_UNITS) < _SHARED_UNITS) | (distinct == 0)
    masses = seen + SMOOTHING * (distinct + has_unseen_word)
    # Numbering units by frequency makes the network's classes bands of similar frequency.
    slot_of_unit = np.insert(
        np.argsort(-masses[:-1], kind="stable"), END_UNIT, NUM_UNITS - 1
    )
    unit_of_slot = np.argsort(slot_of_unit).astype(np.uint16)
    return Lexicon(
        tokens=int(seen.sum()),
        ends=int(seen[-1]),
        distinct=int(distinct.sum()),
        words=words,
        counts=word_counts,
        word_units=unit_of_slot[slots],
        shared_units=unit_of_slot[:_SHARED_UNITS],
        unit_masses=masses[slot_of_unit],
    )


def _prefix_hashes(words: pa.Array) -> np.ndarray:
    prefixes = pc.utf8_slice_codeunits(words, 0, _PREFIX_CHARACTERS).dictionary_encode()
    hashes = [zlib.crc32(prefix.encode()) for prefix in prefixes.dictionary.to_pylist()]
    return (np.array(hashes, np.int64) % _SHARED_UNITS)[prefixes.indices.to_numpy()]
