import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sequence, transform

from tests.samples import make_df
from tunemart.llm.columns import WORD_PATTERN, floor_index, prefix_scan
from tunemart.llm.words import Words, pack_into_lanes, batch_texts

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x1c\u00a0\0ab.é😀", max_size=30), min_size=1
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    words = Words.of(pa.array(texts, pa.string()))
    decoded_words = words.vocabulary.take(words.ids).to_pylist()
    for text, start, end in zip(texts, words.offsets, words.offsets[1:]):
        assert decoded_words[start:end] == re.findall(WORD_PATTERN, text or "")


@deterministic_settings
@given(TEXTS)
def test_ngrams_hash_to_same_bucket_iff_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    padded_words = [f" {word} " for word in words.vocabulary.to_pylist()]
    for size, (_, buckets) in zip(range(2, 6), words.ngrams(range(2, 6), 32)):
        ngrams = [
            word[i : i + size]
            for word in padded_words
            for i in range(len(word) - size + 1)
        ]
        assert (
            len(set(zip(ngrams, buckets, strict=True)))
            == len(set(ngrams))
            == len(set(buckets))
        )


@deterministic_settings
@given(TEXTS)
def test_batch_texts_preserves_content_and_order(texts):
    batches = batch_texts(pa.array(texts, pa.string()), 10)
    assert [text for batch in batches for text in batch.to_pylist()] == [
        text or "" for text in texts
    ]


@deterministic_settings
@given(st.lists(st.integers(0, 20), min_size=1))
def test_each_sequence_is_contiguous_in_one_lane_without_overlap(lengths):
    cells, (num_steps, num_lanes) = pack_into_lanes(np.array(lengths), most_lanes=4)
    assert len(set(cells)) == sum(lengths)
    assert all(0 <= cell < num_steps * num_lanes for cell in cells)
    assert all(
        (np.diff(seq_cells) == num_lanes).all()
        for seq_cells in np.split(cells, np.cumsum(lengths))
    )


def test_prefix_scan_and_floor_index_match_numpy_on_small_arrays(spark):
    arrays_df = make_df(
        spark, "numbers array<int>", [(list(range(2, end, 2)),) for end in range(72)]
    )
    search_values = sequence(lit(0), lit(75))
    result_df = arrays_df.select(
        "numbers",
        prefix_scan(col("numbers"), lambda left, right: left + right),
        transform(search_values, lambda value: floor_index(col("numbers"), value)),
    )
    for numbers, prefix_sums, indices in result_df.collect():
        assert prefix_sums == np.cumsum(numbers).tolist()
        assert (
            indices
            == np.maximum(np.searchsorted(numbers, range(76), "right") - 1, 0).tolist()
        )
