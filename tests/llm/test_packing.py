import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, awkward_documents, no_documents
from tests.samples import make_df
from tunemart.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    pack_documents,
    pack_pieces,
)
from tunemart.llm.tokenizing import BatchEncoder, tokenize_into_chunks, tokenizer_file


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(tokenizer_file()))


def validate_and_group_sequences(placements):
    """Assert that offsets are contiguous and return the chunk lengths grouped by sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


def pack_lengths(lengths, capacity):
    return validate_and_group_sequences(
        zip(*best_fit(np.array(lengths), capacity), lengths)
    )


def test_batch_encoder_matches_tokenizer_on_random_texts(tokenizer):
    rng = random.Random(9)
    fragments = [*"   \n\n\t\r\x0b\x0c\x1c\x85\u00a0\u1680\u2003\u3000\0.,!'a1é×ж漢😀"]
    fragments += ["'s", "'ll", "the", "<|endoftext|>"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)),
    ]
    batch = pa.array(["sliced off", *texts])[1:]
    actual = [
        doc_tokens.tolist()
        for token_ids, end_offsets in BatchEncoder(tokenizer).encode(batch)
        for doc_tokens in np.split(token_ids, end_offsets[:-1])
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_batch_encoder_matches_tokenizer_on_vocabulary_and_sample_texts(
    tokenizer, data_dir
):
    texts = tokenizer.decode_batch(
        [[token] for token in range(tokenizer.get_vocab_size())]
    )
    texts += pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()
    actual = np.concatenate(
        [token_ids for token_ids, _ in BatchEncoder(tokenizer).encode(pa.array(texts))]
    )
    expected = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert actual.tolist() == [token for encoding in expected for token in encoding.ids]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_chunks(no_documents(spark), tokenizer_file("word_bpe_49k.json"))


def test_best_fit_minimises_remaining_capacity():
    assert pack_lengths([6, 7, 3, 4], SequenceCapacity(tokens=10)) == [[6, 4], [7, 3]]


def test_weights_control_capacity_priority():
    lengths = [8, 3, 3, 1]
    assert pack_lengths(lengths, SequenceCapacity(10, 3, weights=(1, 0, 0))) == [
        [8, 1],
        [3, 3],
    ]
    assert pack_lengths(lengths, SequenceCapacity(10, 3, weights=(0, 1, 0))) == [
        [8],
        [3, 3, 1],
    ]


def test_respects_capacities_and_isolates_chunks_over_attention_budget():
    rng = random.Random(10)
    lengths = sorted(
        (min(100, math.ceil(rng.expovariate(0.05))) for _ in range(800)), reverse=True
    )
    sequences = pack_lengths(
        lengths, SequenceCapacity(tokens=100, documents=5, attention_share=0.3)
    )
    assert sorted(sum(sequences, []), reverse=True) == lengths
    for chunk_lengths in sequences:
        assert sum(chunk_lengths) <= 100 and len(chunk_lengths) <= 5
        assert (
            len(chunk_lengths) == 1
            or sum(length**2 for length in chunk_lengths) <= 3000
        )


def test_rejects_chunk_over_token_limit():
    with pytest.raises(ValueError, match="more than 10 tokens"):
        pack_lengths([11], SequenceCapacity(tokens=10))


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(session):
    rng = random.Random(11)
    rows = [
        (n, 0, min(2048, math.ceil(rng.lognormvariate(6, 1))), "own")
        for n in range(4000)
    ]
    chunks_df = make_df(
        session, "doc_id bigint, piece int, length bigint, offset string", rows
    )
    packed_df = pack_pieces(chunks_df, len(rows), pieces_per_shard=1000)
    sequences = validate_and_group_sequences(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert max(map(sum, sequences)) == 2048
    assert len(sequences) <= 1.005 * sum(row[2] for row in rows) / 2048
    assert_same_rows(
        packed_df,
        pack_pieces(chunks_df.repartition(7), len(rows), pieces_per_shard=1000),
    )


def test_edge_case_rows_round_trip_through_packed_sequences(session, tokenizer):
    packed_df = pack_documents(
        awkward_documents(session), tokenizer_file(), SequenceCapacity(tokens=16)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    for chunk in packed_df.collect():
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        assert len(token_ids) == sum(sequences[chunk.sequence_id].lengths) <= 16
        chunk_tokens = tuple(token_ids[chunk.offset : chunk.offset + chunk.length])
        actual[chunk.doc_id, chunk.piece, chunk.start, chunk_tokens] += 1

    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -16))):
            expected[
                doc_id,
                chunk_index,
                max(end - 16, 0),
                tuple(token_ids[max(end - 16, 0) : end]),
            ] += 1
    assert actual == expected


def test_handles_all_null_texts_and_empty_input(session):
    null_text_df = awkward_documents(session).withColumn(
        "text", lit(None).cast("string")
    )
    packed_df = pack_documents(null_text_df, tokenizer_file()).select(
        "sequence_id", "offset", "length"
    )
    assert validate_and_group_sequences(packed_df.collect()) == [
        [1] * len(EDGE_CASE_ROWS)
    ]
    assert pack_documents(no_documents(session), tokenizer_file()).isEmpty()
