"""Span-level language identification for mixed-language text.

Each word is scored against each language with naive Bayes over its hashed character n-grams. The
candidates are first restricted to languages that use the word's script in the training data.
Viterbi decoding then finds the best label sequence, with a penalty for each language switch, so
that a quoted sentence starts a new span but a single loanword does not.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tunemart.llm.columns import WORD_PATTERN
from tunemart.llm.words import Words, pack_into_lanes, parent_indices, batch_texts

UNDETERMINED = "und"

# Unicode blocks by script. Letters outside these ranges are grouped into a single "other" script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x2FA1F)],
}

_NO_LETTER, _OTHER_SCRIPT = 0, 1
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
_EXCLUDED_SCORE = -1e4
_NGRAM_SIZES = range(2, 5)
_HASH_BITS = 16
_NUM_BUCKETS = 1 << _HASH_BITS
_SMOOTHING = 0.01
# Maximum penalty, in nats, that a single word can contribute against a candidate language.
_MAX_EVIDENCE = 8.0
# Limit on batch size in bytes times number of languages, which bounds Viterbi memory usage.
_BATCH_CELLS = 24 << 20
_RESULT_SCHEMA = "struct<lang:string,score:double,spans:array<struct<lang:string,start:int,end:int>>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log-probabilities of each n-gram bucket, and the scripts each language uses."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    writes: np.ndarray

    def word_scores(self, words: Words, scripts: np.ndarray) -> np.ndarray:
        """Score each vocabulary word for each language, relative to the best-scoring language."""
        scores = np.zeros((len(self.languages), len(scripts)), np.float32)
        for word_ids, buckets in words.ngrams(_NGRAM_SIZES, _HASH_BITS):
            for lang_scores, log_probs in zip(scores, self.log_probabilities):
                lang_scores += np.bincount(
                    word_ids, log_probs[buckets], len(scripts)
                ) / len(_NGRAM_SIZES)
        is_candidate = (self.writes | ~self.writes.any(axis=0))[:, scripts]
        best = np.where(is_candidate, scores, -np.inf).max(axis=0)
        scores = np.where(
            is_candidate, np.maximum(scores - best, -_MAX_EVIDENCE), _EXCLUDED_SCORE
        )
        return scores * (scripts != _NO_LETTER)


def fit_languages(docs: DataFrame, max_languages: int = 256) -> LanguageProfiles:
    """Fit language profiles from the n-gram and script counts of documents with a ``lang``.

    Repeated rows are counted individually. To bound the size of the profiles, a ``ValueError`` is
    raised if there are more than ``max_languages`` languages.
    """
    labelled_docs = docs.where(col("lang").isNotNull()).select("lang", "text")
    language_rows = (
        labelled_docs.select("lang").distinct().limit(max_languages + 1).collect()
    )
    languages = tuple(sorted(row.lang for row in language_rows))
    if len(languages) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        script_table = _build_script_table()
        counts = np.zeros((len(languages), _NUM_BUCKETS + _NUM_SCRIPTS))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                for texts in batch_texts(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    counts[languages.index(language)] += _count_features(
                        texts, script_table
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "seen": counts.ravel()[nonzero_indices]}
        )

    partial_counts = labelled_docs.mapInArrow(
        count_partition_features, "cell long, seen double"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS + _NUM_SCRIPTS), np.float32)
    counts.ravel()[total_counts["cell"].to_numpy()] = total_counts["seen"].to_numpy()
    ngram_freqs = _shares(counts[:, :_NUM_BUCKETS])
    script_freqs = _shares(counts[:, _NUM_BUCKETS:])
    smoothed = (1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _NUM_BUCKETS
    return LanguageProfiles(
        languages, np.log(smoothed), script_freqs >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 16.0
) -> DataFrame:
    """Add a ``language`` struct column of ``lang``, ``score`` and ``spans`` without a shuffle.

    The spans (``lang``, ``start``, ``end``) cover the whole text and use code point offsets.
    ``lang`` is the language with the most letters, with ties broken alphabetically. ``score`` is
    its fraction of the letters times its posterior probability within its own spans.

    Null texts, texts without letters and empty profiles produce `UNDETERMINED`, a score of 0 and
    no spans. Repeated rows get identical results. ``switch_penalty`` is in nats.
    """
    result_type = DataType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_type)
    batch_bytes = _BATCH_CELLS // max(len(profiles.languages), 6)

    @arrow_udf(result_type)
    def language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        script_table = _build_script_table()
        for batch in batches:
            results = [
                result
                for texts in batch_texts(batch, batch_bytes)
                for result in _identify_batch(
                    texts, profiles, switch_penalty, script_table
                )
            ]
            yield pa.array(results, arrow_type)

    return docs.withColumn("language", language_udf("text"))


def viterbi_decode(
    scores: np.ndarray, words: Words, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi label of each word in each text, given ``scores`` by language and word."""
    positions, shape = pack_into_lanes(words.lengths)
    packed_ids = np.zeros(shape, np.int32)
    penalties = np.zeros(shape, np.float32)
    packed_ids.ravel()[positions] = words.ids
    # The first word of a text has no switch penalty, so texts packed in one lane stay independent.
    penalties.ravel()[positions] = switch_penalty
    penalties.ravel()[positions[words.offsets[:-1][words.lengths > 0]]] = 0

    n_steps, n_lanes = shape
    switches = np.empty((n_steps, len(scores), n_lanes), bool)
    best_labels = np.empty(shape, np.intp)
    path_costs = np.zeros((len(scores), n_lanes), np.float32)
    for step in range(n_steps):
        np.greater_equal(path_costs, penalties[step], out=switches[step])
        np.minimum(path_costs, penalties[step], out=path_costs)
        path_costs -= scores.take(packed_ids[step], axis=1)
        path_costs.argmin(axis=0, out=best_labels[step])
        path_costs -= path_costs.min(axis=0)

    labels = best_labels
    lane_indices = np.arange(n_lanes)
    for step in range(n_steps - 1, 0, -1):
        no_switch = ~switches[step][labels[step], lane_indices]
        np.copyto(labels[step - 1], labels[step], where=no_switch)
    return labels.ravel()[positions]


def _identify_batch(
    texts: pa.Array,
    profiles: LanguageProfiles,
    switch_penalty: float,
    script_table: np.ndarray,
) -> Iterator[tuple[str, float, list]]:
    words = Words.of(pc.utf8_lower(texts))
    if not profiles.languages or not len(words.ids):
        yield from [(UNDETERMINED, 0.0, [])] * len(texts)
        return
    scripts, letter_counts = _scripts_and_letters(words, script_table)
    scores = profiles.word_scores(words, scripts)
    labels = viterbi_decode(scores, words, switch_penalty)

    text_ids = parent_indices(words.lengths)
    shape = (len(texts), len(scores))
    letter_totals = np.bincount(
        text_ids * len(scores) + labels, letter_counts[words.ids], np.prod(shape)
    )
    shares = _shares(letter_totals.reshape(shape))
    top_labels = shares.argmax(axis=1)
    is_top_label = labels == top_labels[text_ids]
    logits = np.array(
        [
            np.bincount(text_ids, row[words.ids] * is_top_label, shape[0])
            for row in scores
        ]
    )
    posteriors = np.exp(logits - np.logaddexp.reduce(logits, axis=0))
    for row, (start, end) in enumerate(pairwise(words.offsets)):
        label = top_labels[row]
        if shares[row, label] == 0:
            yield UNDETERMINED, 0.0, []
        else:
            spans = _build_spans(
                texts[row].as_py(), labels[start:end], profiles.languages
            )
            yield profiles.languages[label], shares[row, label] * posteriors[
                label, row
            ], spans


def _build_spans(
    text: str, labels: np.ndarray, languages: tuple[str, ...]
) -> list[tuple[str, int, int]]:
    switches = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    word_starts = (
        [match.start() for match in re.finditer(WORD_PATTERN, text)]
        if len(switches)
        else []
    )
    boundaries = [0, *(word_starts[i] for i in switches), len(text)]
    return [
        (languages[labels[i]], *span)
        for i, span in zip([0, *switches], pairwise(boundaries))
    ]


def _count_features(texts: pa.Array, script_table: np.ndarray) -> np.ndarray:
    """Return n-gram bucket counts followed by script counts, ignoring words without letters."""
    words = Words.of(pc.utf8_lower(texts))
    scripts, letter_counts = _scripts_and_letters(words, script_table)
    word_counts = np.bincount(words.ids) * (letter_counts > 0)
    ngram_counts = sum(
        np.bincount(buckets, word_counts[word_ids], _NUM_BUCKETS)
        for word_ids, buckets in words.ngrams(_NGRAM_SIZES, _HASH_BITS)
    )
    return np.concatenate(
        [ngram_counts, np.bincount(scripts, word_counts, _NUM_SCRIPTS)]
    )


def _scripts_and_letters(
    words: Words, script_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vocabulary word's script (taken from its first letter) and letter count."""
    word_ids, code_points = words.characters()
    char_scripts = script_table[code_points]
    is_letter = char_scripts != _NO_LETTER
    counts = np.bincount(word_ids[is_letter], minlength=len(words.vocabulary))
    word_scripts = np.full(len(counts), _NO_LETTER)
    word_scripts[counts > 0] = char_scripts[is_letter][
        (np.cumsum(counts) - counts)[counts > 0]
    ]
    return word_scripts, counts


def _build_script_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to script ID."""
    table = np.full(0x110000, _OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    table[~np.char.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = (
        _NO_LETTER
    )
    return table


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
