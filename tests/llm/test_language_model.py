import math
import random
import re
import string
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    awkward_documents,
    documents,
    no_documents,
    vocabulary,
)
from tunemart.llm import language_model
from tunemart.llm.columns import WORD_PATTERN
from tunemart.llm.language_model import fit_language_model, score_likelihood
from tunemart.llm.lexicon import SMOOTHING, build_lexicon
from tunemart.llm.recurrent import (
    CLASS_SIZE,
    END_UNIT,
    NUM_UNITS,
    BPTT_STEPS,
    Network,
    ForwardPass,
)

WORDS = sorted(set(vocabulary(random.Random(17), size=2000)))


def random_sentences(rng):
    """Generate synthetic sentences, each with a subject, its matching verb and a random word."""
    subjects = rng.choices(range(20), k=20)
    return " ".join(f"Subject{n} verb{n} {rng.choice(WORDS)}" for n in subjects)


@pytest.fixture(scope="module")
def model(session):
    rng = random.Random(18)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "_SHARD_TOKENS", 10_000)
        return fit_language_model(
            documents(session, [random_sentences(rng) for _ in range(600)])
        )


@pytest.fixture
def network():
    num_params = len(Network.untrained(np.ones(NUM_UNITS), 4, 0).parameters)
    return Network(np.random.default_rng(2).normal(0, 0.7, num_params), 4)


def reference_log_likelihood(network, units):
    def log_softmax(logits):
        return logits - np.logaddexp.reduce(logits)

    state, total = np.zeros(network.hidden), 0.0
    for input_unit, target_unit in zip([END_UNIT, *units], units):
        input_proj = np.split(network.from_input @ network.embeddings[input_unit], 3)
        hidden_proj = np.split(network.from_state @ np.append(state, 1), 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(target_unit, CLASS_SIZE)
        total += log_softmax(network.to_class @ np.append(state, 1))[class_id]
        total += log_softmax(network.to_member[class_id] @ np.append(state, 1))[
            member_id
        ]
    return total


def test_batched_log_likelihoods_match_per_sequence_reference(network):
    rng = random.Random(19)
    lengths = [
        1,
        5 * BPTT_STEPS + 3,
        2,
        BPTT_STEPS,
        *(rng.randint(1, 50) for _ in range(20)),
    ]
    sequences = [
        [*rng.choices(range(1, NUM_UNITS), k=length - 1), END_UNIT]
        for length in lengths
    ]
    actual = network.log_likelihoods(np.concatenate(sequences), np.array(lengths))
    assert actual == pytest.approx(
        [reference_log_likelihood(network, units) for units in sequences]
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(3)
    units = rng.choice(np.array([END_UNIT, 1, 2, 40, 700], np.uint16), (7, 3))
    state = network.empty_state(3)
    state[:-1] = rng.normal(size=(4, 3))
    gradient = ForwardPass(network, units, state).gradient()
    for name in ("embeddings", "from_input", "from_state", "to_class", "to_member"):
        step = Network(np.zeros_like(gradient), 4)
        getattr(step, name)[:] = rng.normal(0, 1e-6, getattr(step, name).shape)
        minus_pass, plus_pass = (
            ForwardPass(
                Network(network.parameters + sign * step.parameters, 4), units, state
            )
            for sign in (-1, 1)
        )
        loss_delta = (minus_pass.log_likelihoods - plus_pass.log_likelihoods).mean() / 2
        assert gradient @ step.parameters == pytest.approx(loss_delta, rel=1e-5)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(session, model):
    rng = random.Random(20)
    words = " ".join(random_sentences(rng) for _ in range(5)).split()
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    original, shuffled = (
        score_likelihood(documents(session, texts), model).orderBy("doc_id").collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        shuffled.score < original.base_score < original.score - 0.5 * original.n_tokens
    )


def test_unit_mass_sums_smoothed_word_counts_plus_one_unseen_word(model):
    counts = dict(model.counts.collect())
    unseen_words = [
        f"{a}{b}#" for a, b in product(string.printable[:94] + "äöüéèàñç", repeat=2)
    ]
    encoded = (
        model.lexicon.encode(pa.array([*counts, *unseen_words]))
        .field("units")
        .to_pylist()
    )
    units = [np.frombuffer(packed, np.uint16)[0] for packed in encoded]
    masses = np.bincount(
        units[: len(counts)], np.array([*counts.values()]) + SMOOTHING, NUM_UNITS
    )
    masses[np.unique(units[len(counts) :])] += SMOOTHING
    assert masses == pytest.approx(model.lexicon.unit_masses)


def test_joined_and_broadcast_counts_give_the_same_scores(session, model):
    docs = documents(
        session,
        [random_sentences(random.Random(seed)) + " unseen" for seed in range(5)],
    )
    small_lexicon_model = replace(
        model, lexicon=build_lexicon(model.counts, common_share=1.0)
    )
    assert len(small_lexicon_model.lexicon.words) < len(model.lexicon.words)
    assert_same_rows(
        score_likelihood(docs, small_lexicon_model), score_likelihood(docs, model)
    )


def test_edge_case_rows_match_reference_unigram_model(session):
    docs = awkward_documents(session)
    actual = score_likelihood(
        docs, fit_language_model(docs, common_share=0.01)
    ).toArrow()
    lowercase_texts = (
        (text or "").encode().lower().decode() for _, text, *_ in EDGE_CASE_ROWS
    )
    tokenized_docs = [[*re.findall(WORD_PATTERN, text), ""] for text in lowercase_texts]
    counts = Counter(token for tokens in tokenized_docs for token in tokens)
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            row[0],
            len(tokens),
            len(tokens),
            sum(math.log10((counts[t] + 0.1) / total) for t in tokens),
        )
        for row, tokens in zip(EDGE_CASE_ROWS, tokenized_docs)
    ]
    assert_same_rows(actual.drop_columns("score"), expected)
    assert all(-math.inf < score < 0 for score in actual["score"].to_pylist())


def test_model_fit_on_empty_corpus_gives_uniform_probabilities(session):
    empty_df = no_documents(session)
    untrained_model = fit_language_model(empty_df)
    (row,) = score_likelihood(
        documents(session, ["two words"]), untrained_model
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert row.score == pytest.approx(-3 * math.log10(NUM_UNITS), rel=1e-5)
    assert score_likelihood(empty_df, untrained_model).isEmpty()
