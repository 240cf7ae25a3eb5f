import random

import pytest
from pyspark.sql.functions import lit, size

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    awkward_documents,
    documents,
    no_documents,
    random_text,
    uses_python_udf,
    vocabulary,
)
from tests.samples import make_df
from tunemart.llm import fingerprints
from tunemart.llm.fingerprints import (
    Sketcher,
    containment,
    merge,
    resemblance,
    format_fingerprint,
)

FULL_SKETCHER = Sketcher(fraction=1)


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def compute_fingerprints(session, sketcher, pairs):
    pairs_df = make_df(session, "one string, other string", pairs)
    return pairs_df.select(
        *(sketcher.fingerprint(name).alias(name) for name in pairs_df.columns)
    )


def test_full_sketch_gives_exact_similarities(session):
    rng = random.Random(2)
    pairs = [
        (random_text(rng, "aAb", rng.randint(1, 40)), random_text(rng, "ab", 30))
        for _ in range(50)
    ]
    df = compute_fingerprints(session, FULL_SKETCHER, pairs)
    actual = df.select(containment(df.one, df.other), resemblance(df.one, df.other))
    shingle_pairs = [tuple(map(shingles, pair)) for pair in pairs]
    assert_same_rows(
        actual,
        [(len(a & b) / len(a), len(a & b) / len(a | b)) for a, b in shingle_pairs],
    )


def test_containment_detects_passage_in_long_text(session):
    rng = random.Random(3)
    passage = " ".join(LONG_TEXT.split()[5000:5600])
    padded_passage = f"{passage} {random_text(rng, vocabulary(rng), 600)}"
    df = compute_fingerprints(
        session, Sketcher(), [(passage, LONG_TEXT), (padded_passage, LONG_TEXT)]
    )
    full_match, partial_match = df.select(
        containment(df.one, df.other),
        resemblance(df.one, df.other),
        size("other.hashes"),
    ).collect()
    assert full_match == (
        1.0,
        pytest.approx(0.02, abs=0.01),
        pytest.approx(30_000 / 8, rel=0.06),
    )
    assert partial_match[0] == pytest.approx(0.5, abs=0.12)


def test_merged_and_rescaled_sketches_match_direct_computation(session):
    words = LONG_TEXT.split()[:900]
    fine, coarse = Sketcher(1 / 4), Sketcher(1 / 16)
    df = compute_fingerprints(
        session, fine, [(" ".join(words[:504]), " ".join(words[500:]))]
    )
    merged = merge(df.one, df.other)
    full_text = lit(" ".join(words))
    actual = df.select(merged, coarse.rescale(merged)).first()
    expected = df.select(
        fine.fingerprint(full_text), coarse.fingerprint(full_text)
    ).first()
    assert [sketch.hashes for sketch in actual] == [
        sketch.hashes for sketch in expected
    ]
    assert 0 < len(actual[1].hashes) < len(actual[0].hashes)


def test_corpus_containment(session):
    corpus = documents(session, ["a b c d e f", "g h i j k"])
    docs = documents(session, ["a b c d e", "f g h i j k", "x y", None])
    actual = fingerprints.corpus_containment(
        docs, fingerprints.corpus_sketch(corpus, FULL_SKETCHER), FULL_SKETCHER
    )
    assert_same_rows(actual, [(0, 1.0), (1, 0.5), (2, 0.0), (3, 0.0)])


def test_empty_sketches_match_only_when_normalised_words_match(session):
    df = compute_fingerprints(
        session, Sketcher(1e-9), [("a b", "A  b"), (None, " "), ("a b", "a c")]
    )
    actual = df.select(
        containment(df.one, df.other),
        format_fingerprint(df.one) == format_fingerprint(df.other),
    )
    assert actual.collect() == [(1.0, True), (1.0, True), (0.0, False)]


def test_every_edge_case_row_gets_a_fingerprint(session):
    docs = awkward_documents(session)
    result_df = fingerprints.with_fingerprint(docs)
    assert result_df.columns == docs.columns
    formatted = [
        value
        for (value,) in result_df.select(
            format_fingerprint(result_df.fingerprint)
        ).collect()
    ]
    assert (len(formatted), len(set(formatted))) == (len(EDGE_CASE_ROWS), 6)
    assert not uses_python_udf(result_df)
    assert fingerprints.with_fingerprint(no_documents(session)).isEmpty()
