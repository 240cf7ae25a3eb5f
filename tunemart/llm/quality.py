"""Text quality classifier based on supervised subword embeddings.

Follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). A word's embedding
is the mean of the hashed embeddings of the word and its character n-grams. A text's embedding is
the mean over its words and is classified by a softmax layer. Case and punctuation are preserved
because they help distinguish low-quality text from prose.

Mean pooling does not capture length or repetition, so two marker tokens are added to each text: an
end marker, and a repeat marker for each word trigram that has already occurred in the text.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tunemart.llm.training import average_over_shards, labelled_shards
from tunemart.llm.words import (
    Words,
    lengths_to_offsets,
    parent_indices,
    batch_texts,
    concat_ranges,
)

_NGRAM_SIZES = range(2, 5)
_HASH_BITS = 17
_END_MARKER, _REPEAT_MARKER, _FEATURES = range(1 << _HASH_BITS, (1 << _HASH_BITS) + 3)
_DIMENSIONS = 8
_NUM_CLASSES = 2
# Weight of the end marker, in words, so that it still affects the mean of a text a few lines long.
_END_WEIGHT = 10
_LEARNING_RATE = 0.5
# Small shards train for extra epochs to reach roughly this many updates.
_MIN_UPDATES = 10_000


@dataclass(frozen=True)
class QualityModel:
    """Feature embeddings, softmax weights and bias, stored in a single parameter array."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls, seed: int) -> "QualityModel":
        """Create an initial model that predicts probability 0.5 for both classes."""
        model = cls(
            np.zeros(
                (_FEATURES + _NUM_CLASSES) * _DIMENSIONS + _NUM_CLASSES, np.float32
            )
        )
        model.output[:] = np.random.default_rng(seed).normal(size=model.output.shape)
        return model

    @property
    def embeddings(self) -> np.ndarray:
        return self.parameters[: _FEATURES * _DIMENSIONS].reshape(
            _FEATURES, _DIMENSIONS
        )

    @property
    def output(self) -> np.ndarray:
        return self.parameters[_FEATURES * _DIMENSIONS : -_NUM_CLASSES].reshape(
            _NUM_CLASSES, _DIMENSIONS
        )

    @property
    def bias(self) -> np.ndarray:
        return self.parameters[-_NUM_CLASSES:]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text.

        Mean pooling and the output layer are both linear, so the layer is applied to the
        embeddings first and only the log-odds are averaged.
        """
        feature_log_odds = self.embeddings @ (self.output[1] - self.output[0])
        log_odds = np.concatenate(
            [_Bags.of(batch).means(feature_log_odds) for batch in batch_texts(texts)]
        )
        return np.exp(-np.logaddexp(0, self.bias[0] - self.bias[1] - log_odds))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 5,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier from ``labels`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    Uses at most ``max_examples`` labelled rows. Null IDs and labels are ignored, and examples are
    deduplicated. Each shard runs stochastic gradient descent from the same initial parameters, and
    the results are averaged. With no training examples, every text scores 0.5.
    """
    initial_params = QualityModel.untrained(seed).parameters
    with labelled_shards(docs, labels, max_examples) as (examples, n_shards):
        train_shard = partial(descend, epochs=epochs, seed=seed)
        return QualityModel(
            average_over_shards(examples, n_shards, initial_params, train_shard)
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. A null or empty text
    is represented by the end marker alone.
    """

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return docs.withColumn("score", predict_quality("text"))


def descend(
    parameters: np.ndarray, examples: pa.Table, epochs: int, seed: int
) -> np.ndarray:
    """Run per-example SGD in place, with a learning rate that decays linearly to zero."""
    model = QualityModel(parameters)
    embeddings = model.embeddings
    output = model.output
    bias = model.bias
    bags = [
        bag
        for texts in batch_texts(examples["text"])
        for bag in _Bags.of(texts).features()
    ]
    labels = (examples["label"].to_numpy() == 1).astype(int)
    rng = np.random.default_rng(seed)
    n_epochs = max(epochs, math.ceil(_MIN_UPDATES / len(bags)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(n_epochs)])
    for example_idx, lr in zip(
        order, np.linspace(_LEARNING_RATE, 0, len(order), dtype=np.float32)
    ):
        features, weights = bags[example_idx]
        vectors = embeddings.take(features, axis=0)
        text_embedding = weights @ vectors
        logits = output @ text_embedding + bias
        grad = np.exp(logits - np.logaddexp.reduce(logits))
        grad[labels[example_idx]] -= 1
        grad *= lr
        embeddings[features] = vectors - np.outer(weights, grad @ output)
        output -= np.outer(grad, text_embedding)
        bias -= grad
    return parameters


@dataclass(frozen=True)
class _Bags:
    """Hashed bag-of-features representation of a batch of texts.

    Hash bucket ``buckets[i]`` is a feature of the word at vocabulary index ``spelled[i]``.
    """

    words: Words
    spelled: np.ndarray
    buckets: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        words = Words.of(texts)
        word_buckets = (words.hashes() >> np.uint64(64 - _HASH_BITS)).astype(np.uint32)
        parts = [
            (np.arange(len(word_buckets), dtype=np.int32), word_buckets),
            *words.ngrams(_NGRAM_SIZES, _HASH_BITS),
        ]
        return cls(
            words, *map(np.concatenate, zip(*parts)), _count_repeated_trigrams(words)
        )

    @property
    def totals(self) -> np.ndarray:
        """Word count of each text, including the weighted markers."""
        return self.words.lengths + self.repeats + _END_WEIGHT

    def means(self, feature_values: np.ndarray) -> np.ndarray:
        """Return the weighted mean of per-feature scalar values for each text."""
        word_means = np.bincount(
            self.spelled, feature_values[self.buckets]
        ) / np.bincount(self.spelled)
        word_sums = np.bincount(
            parent_indices(self.words.lengths),
            word_means[self.words.ids],
            len(self.repeats),
        )
        marker_sums = (
            _END_WEIGHT * feature_values[_END_MARKER]
            + self.repeats * feature_values[_REPEAT_MARKER]
        )
        return (word_sums + marker_sums) / self.totals

    def features(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct feature IDs and their mean-pooling weights."""
        sizes = np.bincount(self.spelled)
        offsets = lengths_to_offsets(sizes)
        totals = self.totals
        buckets = self.buckets[np.argsort(self.spelled, kind="stable")]
        bags = []
        for text_idx, (start, end) in enumerate(pairwise(self.words.offsets)):
            word_ids, counts = np.unique(self.words.ids[start:end], return_counts=True)
            text_buckets = buckets[concat_ranges(offsets[word_ids], sizes[word_ids])]
            features, inverse = np.unique(text_buckets, return_inverse=True)
            raw_weights = np.bincount(
                inverse, np.repeat(counts / sizes[word_ids], sizes[word_ids])
            )
            features = np.append(features, [_END_MARKER, _REPEAT_MARKER])
            weights = (
                np.append(raw_weights, [_END_WEIGHT, self.repeats[text_idx]])
                / totals[text_idx]
            )
            bags.append((features.astype(np.int32), weights.astype(np.float32)))
        return bags


def _count_repeated_trigrams(words: Words) -> np.ndarray:
    """Count the word trigrams in each text that duplicate an earlier trigram."""
    ids = words.ids.astype(np.uint64)
    base = np.uint64(len(words.vocabulary) | 1)
    trigrams = (ids[:-2] * base + ids[1:-1]) * base + ids[2:]
    repeat_counts = [
        np.count_nonzero(np.diff(np.sort(trigrams[start : max(start, end - 2)])) == 0)
        for start, end in pairwise(words.offsets)
    ]
    return np.array(repeat_counts, np.int64)
