import random
from dataclasses import replace
from itertools import count

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    DOCUMENTS_DDL,
    awkward_documents,
    no_documents,
    uses_python_udf,
)
from tests.samples import make_df
from tunemart.llm.mixing import (
    MixtureLevel,
    Mixture,
    sample_mixture,
    allocate_leaf_budgets,
    mix_sources,
)

LEVELS = [MixtureLevel("lang", {"en": 3, "de": 1}), MixtureLevel("source")]


def compute_budgets(spark, sizes, mixture):
    rows = [(list(path), tokens) for path, tokens in sizes.items()]
    budgets_df = allocate_leaf_budgets(
        make_df(spark, "path array<string>, tokens bigint", rows), mixture
    )
    budget_by_path = dict(to_sorted_rows(budgets_df.select("path", "budget")))
    return [budget_by_path[path] for path in sizes]


def test_unused_budget_is_reallocated_to_siblings_before_ancestors(spark):
    sizes = {
        ("en", "small"): 100,
        ("en", "large"): 700,
        ("de", "a"): 5000,
        ("de", "b"): 5000,
    }
    assert compute_budgets(spark, sizes, Mixture(LEVELS, tokens=200)) == [
        75,
        75,
        25,
        25,
    ]
    assert compute_budgets(spark, sizes, Mixture(LEVELS, tokens=800)) == [
        100,
        500,
        100,
        100,
    ]
    assert compute_budgets(spark, sizes, Mixture(LEVELS, tokens=2000)) == [
        100,
        700,
        600,
        600,
    ]
    assert compute_budgets(spark, sizes, Mixture(LEVELS, 2000, max_epochs=2)) == [
        200,
        1300,
        250,
        250,
    ]
    assert compute_budgets(spark, sizes, Mixture(LEVELS, share=9)) == [
        100,
        700,
        5000,
        5000,
    ]


def test_path_weight_overrides_name_weight_and_zero_weight_excludes_leaf(spark):
    source_level = MixtureLevel("source", {("de", "a"): 0, "a": 3})
    sizes = {("en", "a"): 900, ("en", None): 900, ("de", "a"): 900, ("de", "b"): 100}
    sizes[None, "a"] = 9
    mixture = Mixture(
        [MixtureLevel("lang", {"en": 1, "de": 1}, default_weight=0), source_level],
        tokens=500,
    )
    assert compute_budgets(spark, sizes, mixture) == [300, 100, 0, 100, 0]


def test_each_leaf_samples_in_seeded_order_until_budget_is_met(session):
    rng = random.Random(7)
    leaves = [("en", "hot")] * 2500 + [("en", "small")] * 500 + [("de", None)] * 300
    rows = [(n, "word " * rng.randrange(30), *leaf) for n, leaf in enumerate(leaves)]
    docs = make_df(session, DOCUMENTS_DDL, rows)
    mixture = Mixture(LEVELS, tokens=40_000, max_epochs=3, seed=11)

    sort_keys = [
        xxhash64(lit(11), lit(n), xxhash64("doc_id", "text")) for n in range(3)
    ]
    rows_by_epoch = [docs.orderBy(key).collect() for key in sort_keys]
    expected = []
    for source, budget in (("hot", 15_000), ("small", 15_000), (None, 10_000)):
        for epoch, epoch_rows in zip(count(), rows_by_epoch):
            for row in epoch_rows:
                if row.source == source and budget > 0:
                    expected.append((row.doc_id, epoch, len(row.text.split()) + 1))
                    budget -= expected[-1][-1]
    mixed_df = mix_sources(docs.repartition(5), mixture)
    assert_same_rows(mixed_df.select("doc_id", "epoch", "n_tokens"), expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}
    assert not uses_python_udf(mixed_df)


def test_all_edge_case_rows_are_sampled_when_budget_allows(session):
    docs = awkward_documents(session)
    two_epochs_df = mix_sources(docs, Mixture(LEVELS, share=2, max_epochs=2))
    assert two_epochs_df.columns == docs.columns
    sizes = [1, 1, 1, 7, 7, 7, 7, 1, 7, 7, 4, 30_001]
    expected = [
        (row[0], size, epoch)
        for row, size in zip(EDGE_CASE_ROWS, sizes)
        for epoch in (0, 1)
    ]
    assert_same_rows(two_epochs_df.select("doc_id", "n_tokens", "epoch"), expected)
    assert_same_rows(sample_mixture(docs, Mixture(LEVELS)), docs)


def test_empty_input_null_token_counts_or_zero_budget_return_no_rows(spark):
    mixture = Mixture(LEVELS, tokens=10)
    docs = awkward_documents(spark)
    assert mix_sources(no_documents(spark), mixture).isEmpty()
    assert mix_sources(docs, mixture, size=lit(None).cast("int")).isEmpty()
    assert mix_sources(docs, replace(mixture, tokens=0)).isEmpty()


def test_negative_weight_raises():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})
