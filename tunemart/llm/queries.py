"""End-to-end jobs that run the corpus operators with production parameters.

Each job takes a directory containing ``documents.parquet`` (``doc_id``, ``text``, ``lang``,
``source``) and, for the classifiers, ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``). Jobs
that train a model exclude one fold of the documents from training and flag it as ``held_out``.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tunemart.llm.exact_dedup import mark_exact_duplicates
from tunemart.llm.identifiers import IDENTIFIER_RULES
from tunemart.llm.jaccard_join import cluster_similar_documents
from tunemart.llm.language_id import fit_languages, identify_languages
from tunemart.llm.language_model import fit_language_model, score_likelihood
from tunemart.llm.mixing import MixtureLevel, Mixture, mix_sources
from tunemart.llm.packing import pack_pieces
from tunemart.llm.quality import fit_quality, score_quality
from tunemart.llm.sanitising import TERM_KIND, sanitise
from tunemart.llm.tokenizing import (
    max_chunk_count,
    tokenize_into_chunks,
    tokenizer_file,
)
from tunemart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

# Training mixture configuration. Unlisted sources default to OPEN_DOMAIN.
OPEN_DOMAIN = "web"
SOURCES_BY_DOMAIN = {
    "curated": ("src1", "src2", "src3", "src4", "src5"),
    "community": ("src6", "src7", "src8", "src9", "src10"),
}
DOMAIN_WEIGHTS = {OPEN_DOMAIN: 0.5, "curated": 0.3, "community": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18}
OTHER_LANGUAGE_WEIGHT = 0.05


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` maps to ``fold``. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def training_mixture() -> Mixture:
    """Build the mixture of domains, languages and equally weighted sources, capped at one epoch."""
    domain = lit(OPEN_DOMAIN)
    for name, sources in SOURCES_BY_DOMAIN.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    language_level = MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT)
    return Mixture(
        [MixtureLevel(domain, DOMAIN_WEIGHTS), language_level, MixtureLevel("source")],
        share=0.75,
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents in ``data_dir``."""
    return fit_toxicity(
        read_documents(spark, data_dir), _read_training_labels(spark, data_dir, "toxic")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and mark the document to keep."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the recurrent and unigram models."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(0, 10)
    model = fit_language_model(docs.filter(~is_held_out))
    return score_likelihood(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.lexicon.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and the language of each span."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    return identify_languages(docs, fit_languages(docs.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        "language.spans",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return cluster_similar_documents(read_documents(spark, data_dir))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture to the full corpus token count, using up to three epochs."""
    mixture = replace(training_mixture(), share=1.0, max_epochs=3)
    return mix_sources(read_documents(spark, data_dir), mixture).select(
        "doc_id",
        "epoch",
        mixture.levels[0].name.alias("domain"),
        "lang",
        "source",
        "n_tokens",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: direct identifier counts and digest, and all spans to sanitise."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    identifier_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, IDENTIFIER_RULES),
        sha2(serialize_spans(identifier_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    model = train_toxicity_model(spark, data_dir)
    return _to_predictions(
        score_toxicity(read_documents(spark, data_dir), model), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_documents(spark, data_dir)
    model = fit_quality(docs, _read_training_labels(spark, data_dir, "quality"))
    return _to_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return their sequence IDs and offsets."""
    docs = read_documents(spark, data_dir)
    chunks_df = tokenize_into_chunks(docs, tokenizer_file()).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_pieces(chunks_df.drop("ids"), max_chunk_count(docs))


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~in_fold(0, 5)).select("doc_id", col(label_col).alias("label"))


def _to_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted
    )
