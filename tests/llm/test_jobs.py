"""End-to-end job tests on the stored sample corpus."""

import pytest
from pyspark.sql.functions import avg, expr

from tests.comparing import assert_same_rows, run_sql
from tests.llm.test_sanitising import REFERENCE_RULES, brute_force
from tunemart.llm import queries
from tunemart.plans.catalog import get_reference_sql


@pytest.mark.parametrize("job", [queries.exact_copies, queries.near_copies])
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(get_reference_sql(job), data_dir)
    actual = job(spark, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_likelihoods_match_reference_sql_and_beat_unigram_baseline(spark, data_dir):
    actual = queries.text_likelihoods(spark, data_dir).toArrow()
    expected = run_sql(get_reference_sql(queries.text_likelihoods), data_dir)
    assert actual.column_names == [*expected.column_names, "score"]
    assert_same_rows(actual.drop_columns("score"), expected)
    held_out_totals = actual.filter(actual["held_out"]).to_pandas().sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
        > 0.2 * held_out_totals.n_tokens
    )


@pytest.mark.parametrize(
    ("job", "table", "is_right", "least"),
    [
        (queries.predicted_languages, "documents", "lang_pred = lang", 0.97),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.96),
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
    ],
)
def test_held_out_accuracy(spark, data_dir, job, table, is_right, least):
    ground_truth_df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    held_out_df = job(spark, data_dir).where("held_out").join(ground_truth_df, "doc_id")
    assert held_out_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= least


def test_pii_is_counted_and_clean_documents_are_not_flagged(spark, data_dir):
    pii_df = queries.personal_data(spark, data_dir)
    rows = pii_df.join(queries.read_documents(spark, data_dir), "doc_id").collect()
    for row in rows:
        expected = brute_force(row.text)
        actual = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ]
        assert actual == ["{}:{}:{}".format(*span) for span in expected]
        assert all(
            row[f"n_{pii_type}"] == row.spans.count(f"{pii_type}:")
            for pii_type in REFERENCE_RULES
        )
        assert expected or not row.spans
    assert any("term:" in row.spans for row in rows)


def test_mixed_corpus_matches_target_weights(spark, data_dir):
    mixed_pdf = queries.mixed_corpus(spark, data_dir).toPandas()
    for level, weights in (
        ("domain", queries.DOMAIN_WEIGHTS),
        ("lang", queries.LANGUAGE_WEIGHTS),
    ):
        token_fractions = (
            mixed_pdf.groupby(level).n_tokens.sum() / mixed_pdf.n_tokens.sum()
        )
        assert dict(token_fractions) == pytest.approx(weights, abs=0.03)


def test_packed_sequences_are_nearly_full(spark, data_dir):
    packed_pdf = queries.packed_pieces(spark, data_dir).toPandas()
    lengths = packed_pdf.groupby("sequence_id").length.sum()
    assert lengths.max() == 2048 and lengths.mean() > 2040
    assert (
        packed_pdf.doc_id.nunique() == queries.read_documents(spark, data_dir).count()
    )
