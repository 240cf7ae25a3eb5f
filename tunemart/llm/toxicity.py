"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). The scaling reduces the effective
regularisation of discriminative n-grams, so a few insults stand out in a long text. N-grams are
extracted within lower-cased words. A word with relative frequency s in its text contributes sqrt(s)
to each of its n-grams, which normalises for text length.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tunemart.llm.training import average_over_shards, labelled_shards, sum_over_shards
from tunemart.llm.words import Words, batch_texts

_NGRAM_SIZES = range(3, 9)
_HASH_BITS = 20
_NUM_BUCKETS = 1 << _HASH_BITS
# Log-count ratios are soft-thresholded by this many standard errors.
_STANDARD_ERRORS = 2.5
_REG_PARAM = 0.005
_ITERATIONS = 60
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with a bias and one weight per n-gram bucket, prescaled by log-count ratio."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            np.concatenate([self._margins(batch) for batch in batch_texts(texts)])
        )

    def _margins(self, texts: pa.Array) -> np.ndarray:
        words = Words.of(pc.utf8_lower(texts))
        word_scores = sum(
            np.bincount(word_ids, self.weights[buckets], len(words.vocabulary))
            for word_ids, buckets in words.ngrams(_NGRAM_SIZES, _HASH_BITS)
        )
        text_ids, word_ids, values = _word_features(words)
        return self.bias + np.bincount(
            text_ids, values * word_scores[word_ids], len(texts)
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> ToxicityModel:
    """Train a model on documents with ``labels`` (``doc_id``, ``label``): 1 is toxic, 0 is clean.

    At most ``max_examples`` labelled rows are used; null ids and labels are ignored and examples
    are deduplicated. Ratios are computed over the whole sample. Weights are fitted per shard and
    averaged. With no toxic examples, the model classifies every text as clean.
    """
    with labelled_shards(docs, labels, max_examples) as (examples, num_shards):
        counts = sum_over_shards(examples, num_shards, count_ngrams)
        ratios = (
            np.zeros(_NUM_BUCKETS, np.float32)
            if counts is None
            else log_count_ratios(counts)
        )
        used = np.flatnonzero(ratios)
        initial_params = np.append(np.zeros(len(used)), -1.0)
        fit_shard = partial(fit_weights, used=used, ratios=ratios[used])
        fitted_params = average_over_shards(
            examples, num_shards, initial_params, fit_shard
        )
    ratios[used] *= fitted_params[:-1]
    return ToxicityModel(ratios, float(fitted_params[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, without a shuffle.

    Scores depend only on the text, so duplicate rows get identical scores. Null and empty texts
    are scored using only the bias.
    """
    return docs.withColumn("score", _toxicity_probability(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows with a toxicity score below ``threshold``, without adding any columns."""
    return docs.filter(_toxicity_probability(model) < threshold)


def count_ngrams(examples: pa.Table) -> np.ndarray:
    """Return n-gram counts for clean texts, then toxic texts, counting each word once per text."""
    counts = np.zeros((2, _NUM_BUCKETS))
    for label, label_counts in enumerate(counts):
        for texts in batch_texts(
            examples["text"].filter(pc.equal(examples["label"], label))
        ):
            words = Words.of(pc.utf8_lower(texts))
            doc_freqs = np.bincount(words.tallies()[1])
            for word_ids, buckets in words.ngrams(_NGRAM_SIZES, _HASH_BITS):
                label_counts += np.bincount(buckets, doc_freqs[word_ids], _NUM_BUCKETS)
    return counts.ravel()


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return log(toxic / clean relative frequency), soft-thresholded to remove sampling noise."""
    clean, toxic = counts.reshape(2, -1)
    class_ratio = (toxic.sum() + 1) / (clean.sum() + 1)
    # Smooth in proportion to the class sizes so that unseen n-grams get a log ratio of zero.
    clean = clean + 1 / np.sqrt(class_ratio)
    toxic = toxic + np.sqrt(class_ratio)
    ratios = np.log(toxic / clean / class_ratio)
    shrinkage = _STANDARD_ERRORS * np.sqrt(1 / toxic + 1 / clean)
    return np.sign(ratios) * np.maximum(np.abs(ratios) - shrinkage, 0)


def fit_weights(
    start: np.ndarray, examples: pa.Table, used: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression; return a weight per ``used`` bucket, then the bias.

    The design matrix is kept factored as (texts x words) @ (words x n-grams), since the factors
    are far smaller than their product.
    """
    words = Words.of(pc.utf8_lower(examples["text"].combine_chunks()))
    is_toxic = examples["label"].to_numpy() == 1
    bucket_to_feature = np.full(_NUM_BUCKETS, -1, np.int32)
    bucket_to_feature[used] = np.arange(len(used))
    word_feature_pairs = []
    for word_ids, buckets in words.ngrams(_NGRAM_SIZES, _HASH_BITS):
        feature_ids = bucket_to_feature[buckets]
        word_feature_pairs.append(
            np.stack([word_ids, feature_ids])[:, feature_ids >= 0]
        )
    ngram_word_ids, feature_ids = np.concatenate(word_feature_pairs, axis=1)
    text_ids, word_ids, values = _word_features(words)
    vocab_size = len(words.vocabulary)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        word_scores = np.bincount(
            ngram_word_ids, (params[:-1] * ratios)[feature_ids], vocab_size
        )
        margins = params[-1] + np.bincount(
            text_ids, values * word_scores[word_ids], len(is_toxic)
        )
        errors = _sigmoid(margins) - is_toxic
        word_errors = np.bincount(word_ids, values * errors[text_ids], vocab_size)
        weight_grads = (
            np.bincount(feature_ids, word_errors[ngram_word_ids], len(used)) * ratios
        )
        loss = np.logaddexp(0, np.where(is_toxic, -margins, margins)).sum()
        return (
            loss + _REG_PARAM / 2 * params @ params,
            np.append(weight_grads, errors.sum()) + _REG_PARAM * params,
        )

    return _minimise(loss_and_gradient, start)


def _toxicity_probability(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return toxicity("text")


def _word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text_ids, word_ids, counts = words.tallies()
    return text_ids, word_ids, np.sqrt(counts / words.lengths[text_ids])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history = []
    for _ in range(_ITERATIONS):
        if gradient @ gradient < 1e-6:
            break
        step = -_apply_inverse_hessian(gradient, history[-_LBFGS_HISTORY_SIZE:])
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        history = [*history[-_LBFGS_HISTORY_SIZE:], (step, trial[1] - gradient)]
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
