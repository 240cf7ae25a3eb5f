"""Document-level scoring with a gated recurrent language model.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. The
vocabulary is open and grows with the corpus, so a word's probability is factored as:

    P(word | history) = P(class | history) * P(unit | class, history) * P(word | unit)

The most frequent words each get their own unit. Other words are bucketed into units by their first
two characters, which are a strong signal of language and word type. The network (`recurrent`)
predicts the first two factors. The third comes from exact counts over the full training corpus,
with add-0.1 smoothing and one extra entry per unit for out-of-vocabulary words. Only the counts of
common words are sent to the tasks; rare word counts stay in a table and are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    xxhash64,
    zeroifnull,
)

from tunemart.llm.lexicon import SMOOTHING, Lexicon, build_lexicon
from tunemart.llm.recurrent import BPTT_STEPS, Network
from tunemart.llm.training import average_over_shards, with_shard
from tunemart.llm.words import Words, batch_texts
from tunemart.operators.joins import lookup_join
from tunemart.sources.folders import materialize, temporary_table

_SHARD_TOKENS = 1 << 21
_MAX_BATCH_SIZE = 256
# Target number of updates per shard. The batch size is reduced if needed to get close to it.
_UPDATES = 200
_WARM_UP_UPDATES = 800
_WARM_UP_RATE = 0.02
_LEARNING_RATE = 0.01
_ENCODE_BATCH_BYTES = 8 << 20
_SCORE_BATCH_BYTES = 6 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``counts`` holds the frequency (``seen``) of each ``word``. The end token is the empty string.
    """

    counts: DataFrame
    lexicon: Lexicon
    network: Network


def fit_language_model(
    docs: DataFrame,
    hidden_size: int = 16,
    n_syncs: int = 2,
    common_share: float = 2**-21,
    seed: int = 0,
) -> LanguageModel:
    """Train a language model on every token of every row.

    The network is first warmed up on one shard. All shards then run one epoch of truncated
    backpropagation from shared parameters, which are averaged ``n_syncs`` times during the epoch.

    A null or empty text consists of just the end token. Repeated rows are counted individually.
    Empty input produces a model with an empty vocabulary that is still a valid distribution.

    Args:
        hidden_size: Size of the hidden state.
        common_share: Minimum fraction of all tokens for a word to be common, so there are at most
            1 / ``common_share`` common words. Affects the cost of scoring but not the scores.
    """
    counts = materialize(count_words(docs))
    lexicon = build_lexicon(counts, common_share)
    params = Network.untrained(lexicon.unit_masses, hidden_size, seed).parameters

    def make_train_fn(target_updates: int, learning_rate: float):
        def train_shard(shard_params: np.ndarray, shard: pa.Table) -> np.ndarray:
            units, _ = _unpack(shard["units"])
            batch_size = int(
                np.clip(len(units) // (target_updates * BPTT_STEPS), 1, _MAX_BATCH_SIZE)
            )
            Network(shard_params, hidden_size).train(units, batch_size, learning_rate)
            return shard_params

        return train_shard

    @arrow_udf("binary")
    def encode_udf(batch: pa.Array) -> pa.Array:
        return _encode(lexicon, batch).field("units")

    n_shards = max(1, math.ceil(lexicon.tokens / _SHARD_TOKENS))
    encoded = docs.select("doc_id", encode_udf("text").alias("units"))
    hashed = encoded.select("units", xxhash64("doc_id", "units").alias("draw"))
    with temporary_table(with_shard(hashed, n_shards)) as sequences:
        warm_up_fn = make_train_fn(_WARM_UP_UPDATES, _WARM_UP_RATE)
        params = average_over_shards(
            sequences.filter("shard = 0"), 1, params, warm_up_fn
        )
        shards_per_sync = math.ceil(n_shards / n_syncs)
        for start in range(0, n_shards, shards_per_sync):
            shard_group = sequences.filter(
                col("shard").between(start, start + shards_per_sync - 1)
            )
            train_fn = make_train_fn(_UPDATES, _LEARNING_RATE)
            params = average_over_shards(shard_group, shards_per_sync, params, train_fn)
    return LanguageModel(counts, lexicon, Network(params, hidden_size))


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text, with the hidden state carried
    across all its tokens. ``base_score`` is the log10 probability under a unigram baseline with the
    same counts and add-0.1 smoothing. ``n_known`` is the number of tokens seen in training.

    A null or empty text consists of just the end token. Repeated rows and rows with null IDs are
    scored independently.
    """
    lexicon = model.lexicon
    params = model.network.parameters
    hidden_size = model.network.hidden
    log_masses = np.log10(lexicon.unit_masses)

    def score_units(sequences: pa.Array) -> np.ndarray:
        """Sum log10(P(unit | history) / smoothed unit count) over the tokens of each sequence."""
        units, lengths = _unpack(sequences)
        log_mass_sums = np.add.reduceat(log_masses[units], np.cumsum(lengths) - lengths)
        return (
            Network(params, hidden_size).log_likelihoods(units, lengths) / math.log(10)
            - log_mass_sums
        )

    @arrow_udf(f"{Lexicon.ENCODED}, unit_score double")
    def score_udf(batch: pa.Array) -> pa.Array:
        encoded = pa.RecordBatch.from_struct_array(_encode(lexicon, batch))
        scores = [
            score_units(chunk)
            for chunk in batch_texts(encoded["units"], _SCORE_BATCH_BYTES)
        ]
        return encoded.append_column(
            "unit_score", np.concatenate(scores)
        ).to_struct_array()

    scored_docs = materialize(
        docs.select("doc_id", score_udf("text").alias("read"))
        .select(monotonically_increasing_id().alias("row"), "doc_id", "read.*")
        .drop("units")
    )
    rare_words = scored_docs.select("row", explode("rare_words").alias("word"))
    rare_word_stats = (
        lookup_join(rare_words, model.counts, ["word"], spread_by=["row"])
        .groupBy("row")
        .agg(
            count("seen").alias("known_rare"),
            F.sum(log10(zeroifnull("seen") + SMOOTHING)).alias("rare_score"),
        )
    )
    count_score = col("common_score") + zeroifnull("rare_score")
    return scored_docs.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + zeroifnull("known_rare")).alias("n_known"),
        (count_score - col("n_tokens") * math.log10(lexicon.smoothed_tokens)).alias(
            "base_score"
        ),
        (count_score + col("unit_score")).alias("score"),
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return the frequency (``seen``) of each ``word``, with the end token as the empty string."""

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"word": [""], "seen": [batch.num_rows]})
            for texts in batch_texts(batch["text"], _ENCODE_BATCH_BYTES):
                words = Words.of(pc.ascii_lower(texts))
                yield pa.record_batch(
                    {"word": words.vocabulary, "seen": np.bincount(words.ids)}
                )

    partial_counts = docs.select("text").mapInArrow(
        count_partition_words, "word string, seen long"
    )
    return partial_counts.groupBy("word").agg(F.sum("seen").alias("seen"))


def _encode(lexicon: Lexicon, texts: pa.Array) -> pa.StructArray:
    return pa.concat_arrays(
        [lexicon.encode(chunk) for chunk in batch_texts(texts, _ENCODE_BATCH_BYTES)]
    )


def _unpack(sequences: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack encoded texts into a flat array of unit IDs and the length of each sequence."""
    units = np.frombuffer(b"".join(sequences.to_numpy(zero_copy_only=False)), np.uint16)
    return (
        units,
        pc.binary_length(sequences).to_numpy().astype(np.int64) // units.itemsize,
    )
