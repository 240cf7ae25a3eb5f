"""Tokenize documents with byte-level BPE and split the ids into chunks that fit a sequence.

Byte-level BPE never merges across word boundaries. Each batch is therefore split at those
boundaries, and only its distinct fragments, a small fraction of the text, are tokenized.
Plain Latin fragments are encoded by tiktoken with the same vocabulary, which produces identical
ids several times faster. All other fragments fall back to the original tokenizer.
"""

import json
import os
import re
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, octet_length
from tokenizers import Tokenizer, pre_tokenizers

from tunemart.llm.words import (
    lengths_to_offsets,
    parent_indices,
    batch_texts,
    concat_ranges,
    release_memory,
)

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_ID_TYPE = np.dtype("<u4")
_EMPTY_IDS = pa.array([], pa.list_(pa.uint32()))
_FRAGMENTS_PER_CALL = 2000

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Plain text has no added tokens and no characters whose category may vary by Unicode version.
_NOT_PLAIN = r"<|[^\t\n\r\x20-\x7E\x{C0}-\x{24F}]"
_SEPARATOR = "\0"


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str | Path, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and return the ids as chunks matching `CHUNK_SCHEMA`.

    Only documents longer than ``max_tokens`` are split. The partial chunk comes first, so the end
    of the document gets a full context window. ``ids`` holds little-endian uint32 values. A null
    or empty text yields only ``eos_id``, and duplicate rows yield duplicate chunks. The tokenizer
    file is read on the driver and sent to the executors.
    """
    encoder = BatchEncoder(Tokenizer.from_file(str(tokenizer_path)))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so the tokenizer's thread pool would only waste memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            row_offset = 0
            for ids, ends in encoder.encode(batch["text"]):
                doc_ids = batch["doc_id"].slice(row_offset, len(ends))
                lengths = np.diff(ends, prepend=0) + 1
                yield _build_chunk_batch(
                    doc_ids, np.insert(ids, ends, eos_id), lengths, max_tokens
                )
                row_offset += len(ends)

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, CHUNK_SCHEMA
    )


def max_chunk_count(docs: DataFrame, max_tokens: int = 2048) -> int:
    """Return an upper bound on `tokenize_into_chunks` rows, as each token is at least one byte."""
    max_chunks = 1 + floor(coalesce(octet_length("text"), lit(0)) / max_tokens)
    return docs.agg(F.sum(max_chunks)).first()[0] or 0


class BatchEncoder:
    """Encodes texts in bulk to the ids of ``tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        _require_byte_level(tokenizer)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        self._ranks = _merge_ranks(json.loads(self._definition)["model"])

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text end offsets for each consecutive sub-batch."""
        dict_arrays, text_ends = zip(*map(_split_fragments, batch_texts(texts)))
        dict_arrays = pa.chunked_array(dict_arrays).unify_dictionaries().chunks
        release_memory()
        ids_by_fragment = self._ids_of(dict_arrays[0].dictionary)
        for fragments, ends in zip(dict_arrays, text_ends, strict=True):
            id_lists = ids_by_fragment.take(fragments.indices)
            yield id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[ends]

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        is_other = pc.match_substring_regex(fragments, _NOT_PLAIN).to_numpy(
            zero_copy_only=False
        )
        plain = fragments.filter(~is_other)
        other = fragments.filter(is_other)
        ids = pa.concat_arrays(
            [_EMPTY_IDS, *self._plain_ids(plain), *self._other_ids(other)]
        )
        positions = np.where(
            is_other, len(plain) + np.cumsum(is_other), np.cumsum(~is_other)
        )
        return ids.take(positions - 1)

    def _plain_ids(self, fragments: pa.Array) -> Iterator[pa.ListArray]:
        separator_id = max(self._ranks.values()) + 1
        encoder = tiktoken.Encoding(
            "plain",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={_SEPARATOR: separator_id},
        )
        for batch in _batch_fragments(fragments):
            joined = _SEPARATOR.join([*batch, ""])
            ids = encoder.encode_to_numpy(
                joined, allowed_special="all", disallowed_special=()
            )
            ends = np.flatnonzero(ids == separator_id)
            offsets = lengths_to_offsets(np.diff(ends, prepend=-1) - 1)
            yield pa.ListArray.from_arrays(offsets, np.delete(ids, ends))

    def _other_ids(self, fragments: pa.Array) -> Iterator[pa.ListArray]:
        if not len(fragments):
            return
        tokenizer = Tokenizer.from_str(self._definition)
        # Fragments are distinct, so a cache would not help, and it would outlive the tokenizer.
        tokenizer.model._resize_cache(0)
        for batch in _batch_fragments(fragments):
            encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            yield pa.array([encoding.ids for encoding in encodings], _EMPTY_IDS.type)


def _batch_fragments(fragments: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
        yield fragments.slice(start, _FRAGMENTS_PER_CALL).to_numpy(
            zero_copy_only=False
        ).tolist()


def _merge_ranks(model: dict) -> dict[bytes, int]:
    """Map each token's bytes to its id. Ids must follow merge order, as they double as ranks."""
    merge_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if merge_ids != sorted(set(merge_ids)):
        raise ValueError(
            "the tokenizer must number its tokens in the order of their merges"
        )
    # Printable bytes map to themselves; the rest map, in order, to code points starting at 256.
    alphabet = {ord(char) for char in pre_tokenizers.ByteLevel.alphabet()}
    byte_map = dict(
        enumerate((byte for byte in range(256) if byte not in alphabet), 256)
    )
    return {
        token.translate(byte_map).encode("latin-1"): n
        for token, n in model["vocab"].items()
    }


def _require_byte_level(tokenizer: Tokenizer) -> None:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    # Added tokens are matched before pre-tokenization, so they must not span a fragment boundary.
    splits_added_token = any(
        token.lstrip or token.rstrip or not re.fullmatch(r"<[\w|/]+>", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer
        or splits_added_token
    ):
        raise ValueError(
            "the tokenizer must be byte-level BPE that leaves the text as it is"
        )


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_SPACE = _byte_mask(string.whitespace)
_IS_VISIBLE = _byte_mask(string.ascii_letters + string.digits + string.punctuation)
_IS_LETTER = _byte_mask(string.ascii_letters)
_IS_PUNCTUATION = _byte_mask(".,;:!?")
# ASCII letters and UTF-8 lead bytes, excluding those that can start a whitespace character.
_IS_WORD_START = _IS_LETTER | np.isin(
    np.arange(256), [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def _split_fragments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the texts' dictionary-encoded fragments and the cumulative fragment count per text.

    The pre-tokenizer always splits before whitespace that follows a visible character or precedes
    a word, and between a letter and punctuation, so splitting there does not change any token.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    _, offset_buffer, data = texts.buffers()
    data = data.slice(np.frombuffer(offset_buffer, np.int32)[texts.offset], offsets[-1])
    text_bytes = np.frombuffer(data, np.uint8)
    is_space = _IS_SPACE.take(text_bytes)
    is_word_start = _IS_WORD_START.take(text_bytes)
    # Trailing whitespace must not be treated as preceding the next text's first word.
    is_word_start[offsets[offsets < len(text_bytes)]] = False
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & _IS_VISIBLE.take(text_bytes[:-1])
    is_boundary[:-2] |= is_space[:-1] & is_word_start[1:]
    is_boundary[1:-1] |= _IS_LETTER.take(text_bytes[:-1]) & _IS_PUNCTUATION.take(
        text_bytes[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    fragments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return fragments.dictionary_encode(), np.searchsorted(boundaries, offsets[1:])


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    counts = -(-lengths // max_tokens)
    doc_index = parent_indices(counts)
    chunk_index = concat_ranges(np.zeros_like(counts), counts)
    end = lengths[doc_index] - (counts[doc_index] - 1 - chunk_index) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    byte_offsets = (lengths_to_offsets(end - start) * _ID_TYPE.itemsize).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(_ID_TYPE, copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.binary(), len(chunk_index), buffers),
        }
    )
