"""Toxicity and quality classifier tests. All insults and corrupted texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    awkward_documents,
    documents,
    labels,
    no_documents,
    random_text,
    vocabulary,
)
from tunemart.llm import training
from tunemart.llm.quality import fit_quality, score_quality
from tunemart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

WORDS = vocabulary(random.Random(21))
INSULTS = ["blockhead", "dimpling", "noodlebag"]
CLASSIFIERS = {
    "toxicity": (fit_toxicity, score_toxicity),
    "quality": (fit_quality, score_quality),
}


def remark(rng, is_toxic):
    words = rng.choices(WORDS, k=rng.randint(20, 150)) + rng.choices(
        INSULTS, k=2 * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


def page(rng, is_good):
    text = random_text(rng, WORDS, rng.randint(60, 120))
    corrupted_texts = [
        text.upper(),
        text.replace(" ", "### "),
        text[:20],
        (text[:30] + " ") * 15,
    ]
    return text if is_good else rng.choice(corrupted_texts)


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(training, "_SHARD_BYTES", 100_000)


def fit_and_predict(session, name, generate_text, positive_rate):
    """Train on 500 texts and return the model and its accuracy on 300 held-out texts."""
    rng = random.Random(22)
    true_labels = [int(rng.random() < positive_rate) for _ in range(800)]
    docs = documents(session, [generate_text(rng, label) for label in true_labels])
    fit, score = CLASSIFIERS[name]
    model = fit(docs, labels(session, enumerate(true_labels[:500])))
    scored_rows = score(docs.filter("doc_id >= 500"), model).collect()
    return model, np.mean(
        [(row.score >= 0.5) == true_labels[row.doc_id] for row in scored_rows]
    )


def test_toxicity_model_detects_subwords_anywhere_in_text(session, small_shards):
    model, accuracy = fit_and_predict(session, "toxicity", remark, 0.2)
    assert accuracy >= 0.99
    clean_text = random_text(random.Random(23), WORDS, 3000)
    texts = [clean_text, clean_text + " BLOCKHEADS! Noodlebags..." * 30]
    filtered_df = drop_toxic(documents(session, texts), model)
    assert_same_rows(filtered_df, [(0, clean_text)])
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_quality_model_penalises_symbols_uppercase_truncation_and_repetition(
    session, small_shards
):
    model, accuracy = fit_and_predict(session, "quality", page, 0.6)
    assert accuracy >= 0.99
    clean_text = random_text(random.Random(24), WORDS, 2000)
    scores = model.probabilities(pa.array([clean_text, clean_text + " buy now" * 5000]))
    assert scores[0] > 0.5 > scores[1]


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_scores_depend_only_on_text_for_edge_case_rows_and_labels(session, name):
    fit, score = CLASSIFIERS[name]
    docs = awkward_documents(session)
    labels_df = labels(
        session, [(1, 0), (4, 1), (4, 1), (5, None), (None, 1), (6, 0), (6, 1), (99, 1)]
    )
    scored_df = score(docs, fit(docs, labels_df))
    assert scored_df.columns == docs.columns
    rows = scored_df.select("text", "score").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert (
        len({(tuple((text or "").split()), round(value, 9)) for text, value in rows})
        == 6
    )
    assert_same_rows(
        score(docs, fit(docs.repartition(5), labels_df)).select("text", "score"), rows
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_fit_handles_empty_or_blank_training_data(session, name):
    fit, score = CLASSIFIERS[name]
    docs = documents(session, [None, "some text"])
    empty_df = no_documents(session)
    untrained_model = fit(empty_df, labels(session, []))
    assert score(empty_df, untrained_model).isEmpty()
    for model in (untrained_model, fit(docs, labels(session, [(0, 0)]))):
        assert all(row.score <= 0.5 for row in score(docs, model).collect())


def test_training_sample_is_capped_at_max_examples(session):
    docs = documents(session, map(str, range(100)))
    labels_df = labels(session, [(doc_id, doc_id % 2) for doc_id in range(100)])
    with training.labelled_shards(docs, labels_df, max_examples=30) as (examples_df, _):
        assert examples_df.count() == 30


def test_tree_aggregation_sums_vectors_across_shards(session, monkeypatch):
    monkeypatch.setattr(training, "_FAN_IN", 2)
    monkeypatch.setattr(training, "_SEGMENTS", 2)
    sharded_df = training.with_shard(session.range(100).toDF("draw"), 7)
    total = training.sum_over_shards(
        sharded_df, 7, lambda shard: np.arange(5) * shard.num_rows
    )
    assert total.tolist() == [0, 100, 200, 300, 400]
