"""Small test corpora. All words, addresses and numbers are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import get_physical_plan
from tests.samples import make_df

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row digest claim winner group_size key score label draw shard path tokens n_tokens epoch "
    "identity size length offset language fingerprint spans count term _salt a.b `c"
).split()


def vocabulary(
    rng: random.Random, alphabet: str = "abcdefghiklmnop", size: int = 400
) -> list[str]:
    """Generate ``size`` random words from the given alphabet."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(size)]


def random_text(rng: random.Random, words: Sequence[str], num_words: int) -> str:
    """Generate a random text of ``num_words`` words."""
    return " ".join(rng.choices(words, k=num_words))


LONG_TEXT = random_text(random.Random(0), vocabulary(random.Random(0)), 30_000)

EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "one two three four five six", "en", "web"),
    (4, "one two three four five six", "en", "web"),
    (5, "one two  three four five six", None, "web"),
    (None, "one two three four five six", "en", "web"),
    (None, None, None, None),
    (6, "😀 é\u00a0é \0 İß 漢字 <|endoftext|>", "de", "books"),
    (6, "another text under the same id", "de", "books"),
    (-7, "123 ... 456", "de", "books"),
    (2**62, LONG_TEXT, "en", "books"),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def awkward_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of `EDGE_CASE_ROWS`, with extra columns from `CONFLICTING_COLUMN_NAMES`."""
    extra_cols = (lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return make_df(spark, DOCUMENTS_DDL, EDGE_CASE_ROWS).select("*", *extra_cols)


def no_documents(spark: SparkSession) -> DataFrame:
    """Create an empty documents DataFrame."""
    return make_df(spark, DOCUMENTS_DDL, [])


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a DataFrame of document IDs and labels."""
    return make_df(spark, "doc_id bigint, label int", list(rows))


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python, pandas or Arrow UDF."""
    return bool(re.search("EvalPython|InPandas|InArrow", get_physical_plan(df)))
