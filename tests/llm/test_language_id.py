import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    awkward_documents,
    documents,
    no_documents,
    random_text,
    vocabulary,
)
from tests.samples import make_df
from tunemart.llm.language_id import (
    UNDETERMINED,
    viterbi_decode,
    fit_languages,
    identify_languages,
)
from tunemart.llm.words import Words

# Synthetic languages. The first two share a script and have overlapping alphabets.
WORDS = {
    lang: vocabulary(random.Random(12), alphabet)
    for lang, alphabet in {"aa": "aeklmnst", "bb": "aeourzgé", "cc": "абвгдежз"}.items()
}


@pytest.fixture(scope="module")
def profiles(session):
    rng = random.Random(13)
    rows = [
        (lang, random_text(rng, words[:300], 80))
        for lang, words in WORDS.items()
        for _ in range(40)
    ]
    return fit_languages(
        make_df(session, "lang string, text string", [*rows, (None, "unlabelled")])
    )


def predict_languages(session, profiles, texts):
    rows = (
        identify_languages(documents(session, texts), profiles)
        .orderBy("doc_id")
        .collect()
    )
    return [row.language for row in rows]


def test_identifies_language_of_unseen_words(session, profiles):
    rng = random.Random(14)
    expected = rng.choices(list(WORDS), k=250)
    predictions = predict_languages(
        session, profiles, [random_text(rng, WORDS[lang][300:], 8) for lang in expected]
    )
    assert [prediction.lang for prediction in predictions] == expected
    assert all(0.9 < prediction.score <= 1 for prediction in predictions)


def test_segments_mixed_language_text_but_ignores_loanwords(session, profiles):
    rng = random.Random(15)
    aa_text = random_text(rng, WORDS["aa"], 40)
    bb_text = random_text(rng, WORDS["bb"][:50], 15)
    mixed, loanword, other_script = predict_languages(
        session,
        profiles,
        [
            f"😀 {aa_text} mnst\nzourg {bb_text}",
            f"{aa_text} zourg {aa_text}",
            f"{aa_text} жаба {aa_text}",
        ],
    )
    boundary = len(aa_text) + 8
    assert mixed.spans == [
        ("aa", 0, boundary),
        ("bb", boundary, boundary + 6 + len(bb_text)),
    ]
    assert mixed.lang == "aa" and 0.6 < mixed.score < 0.85
    assert [span.lang for span in loanword.spans] == ["aa"]
    assert [span.lang for span in other_script.spans] == ["aa", "cc", "aa"]


def test_viterbi_finds_optimal_path_for_each_text():
    rng = random.Random(16)
    words = Words.of(
        pa.array([random_text(rng, "abcdefgh", rng.randrange(7)) for _ in range(60)])
    )
    scores = -np.random.default_rng(1).exponential(2, (3, 8)).astype(np.float32)
    labels = viterbi_decode(scores, words, 1.5)
    for ids, decoded_path in zip(
        np.split(words.ids, words.offsets), np.split(labels, words.offsets)
    ):
        path_scores = {
            path: scores[list(path), ids].sum() - 1.5 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=len(ids))
        }
        assert path_scores[tuple(decoded_path)] == pytest.approx(
            max(path_scores.values()), abs=1e-4
        )


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(session):
    docs = awkward_documents(session)
    rows = identify_languages(docs, fit_languages(docs)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.language.lang in ("de", "en") and 0 < row.language.score <= 1
            assert row.language.spans[-1].end == len(row.text)
        else:
            assert row.language == (UNDETERMINED, 0.0, [])


def test_unknown_script_is_assigned_a_known_language(session, profiles):
    (prediction,) = predict_languages(session, profiles, ["漢字"])
    assert prediction.lang in WORDS and prediction.score < 0.9


def test_predicts_undetermined_without_training_data(session, profiles):
    empty_df = no_documents(session)
    assert predict_languages(session, fit_languages(empty_df), ["text"]) == [
        (UNDETERMINED, 0.0, [])
    ]
    assert identify_languages(empty_df, profiles).isEmpty()


def test_exceeding_max_languages_raises(session):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(awkward_documents(session), max_languages=1)
