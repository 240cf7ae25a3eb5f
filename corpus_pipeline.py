"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tunemart.llm.exact_dedup import drop_exact_duplicates
from tunemart.llm.jaccard_join import drop_near_duplicates
from tunemart.llm.mixing import sample_mixture
from tunemart.llm.packing import pack_documents
from tunemart.llm.queries import (
    TOXICITY_THRESHOLD,
    read_documents,
    train_toxicity_model,
    training_mixture,
)
from tunemart.llm.tokenizing import tokenizer_file
from tunemart.llm.toxicity import drop_toxic
from tunemart.sources.folders import materialize, temporary_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled data in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and treating null as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each connected component of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture without replacement. A null language or source is its own group."""
    return sample_mixture(docs, training_mixture())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating null text as empty, and pack the chunks into 2048-token sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces empty output.

    Each stage's output is written as Parquet to the shared directory and read back by the next.
    """
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            docs = stack.enter_context(temporary_table(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))
