"""Document fingerprinting with FracMinHash sketches, using only built-in Spark functions.

A sketch holds every shingle hash that lies in the lowest fraction of the hash range (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022). All sketches sample
the same shingles regardless of text length. The sketch of a union is therefore the union of the
sketches, which makes it possible to search for a paragraph in a book or an entire corpus.

A fingerprint is a struct of ``hashes`` (the sorted sketch) and ``digest`` (a hash of all words).
The digest detects identical texts that are too short to have any shingle sampled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    avg,
    coalesce,
    concat,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tunemart.functions.columns import ColumnOrName
from tunemart.llm.columns import WORD_PATTERN, let, null_to_empty
from tunemart.operators.joins import lookup_join
from tunemart.sources.folders import materialize


@dataclass(frozen=True)
class Sketcher:
    """Sketch builder that samples ``fraction`` of the lowercased ``shingle_words``-word shingles."""

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "fraction must lie in (0, 1] and shingle_words be positive"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the fingerprint of a text.

        A text shorter than ``shingle_words`` has one shingle. A null, empty or blank text has none.
        """
        words = regexp_extract_all(lower(null_to_empty(text)), lit(WORD_PATTERN), 0)
        return let(transform(words, lambda word: xxhash64(word)), self._of_word_hashes)

    def rescale(self, fingerprint: Column) -> Column:
        """Downsample a fingerprint built with a larger fraction to this sketcher's fraction."""
        return fingerprint.withField(
            "hashes", F.filter(fingerprint["hashes"], self._is_kept)
        )

    def _of_word_hashes(self, word_hashes: Column) -> Column:
        starts = sequence(
            lit(0), greatest(size(word_hashes) - self.shingle_words, lit(0))
        )
        shingle_hashes = transform(
            F.slice(starts, 1, size(word_hashes)),
            lambda i: xxhash64(
                *(get(word_hashes, i + j) for j in range(self.shingle_words))
            ),
        )
        hashes = sort_array(array_distinct(F.filter(shingle_hashes, self._is_kept)))
        return struct(xxhash64(word_hashes).alias("digest"), hashes.alias("hashes"))

    def _is_kept(self, shingle_hash: Column) -> Column:
        return shingle_hash <= int(self.fraction * 2**64) - 2**63 - 1


def with_fingerprint(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Add a ``fingerprint`` column without a shuffle. Identical texts get the same fingerprint."""
    return docs.withColumn("fingerprint", sketcher.fingerprint("text"))


def merge(left: Column, right: Column) -> Column:
    """Merge two fingerprints by taking the union of their sketches. The merged digest is null."""
    hashes = sort_array(array_union(left["hashes"], right["hashes"]))
    return struct(lit(None).cast("long").alias("digest"), hashes.alias("hashes"))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    Texts with the same word sequence score 1. Otherwise, an empty sketch provides no evidence of
    overlap and scores 0.
    """
    return _overlap_ratio(query, reference, size(query["hashes"]))


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity, handling edge cases the same way as `containment`."""
    return _overlap_ratio(
        left, right, size(array_union(left["hashes"], right["hashes"]))
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as ``<digest>:<hashes>``, using 16 hex digits per value."""

    def to_hex(value: Column) -> Column:
        return lpad(F.hex(value), 16, "0")

    hashes = array_join(transform(fingerprint["hashes"], to_hex), "")
    return lower(concat(null_to_empty(to_hex(fingerprint["digest"])), lit(":"), hashes))


def corpus_sketch(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Build the merged sketch of all texts, with one row per ``hash`` so it scales to any size."""
    return docs.select(
        explode(sketcher.fingerprint("text")["hashes"]).alias("hash")
    ).distinct()


def corpus_containment(
    docs: DataFrame, sketch: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``containment`` in a `corpus_sketch` (0 if no hashes)."""
    doc_sketches = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            sketcher.fingerprint("text")["hashes"].alias("hashes"),
        )
    )
    doc_hashes = doc_sketches.select(
        "row", "doc_id", explode_outer("hashes").alias("hash")
    )
    return (
        lookup_join(
            doc_hashes,
            sketch.withColumn("found", lit(1.0)),
            ["hash"],
            spread_by=["row"],
        )
        .groupBy("row", "doc_id")
        .agg(avg(coalesce("found", lit(0.0))).alias("containment"))
        .drop("row")
    )


def _overlap_ratio(left: Column, right: Column, denominator: Column) -> Column:
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    estimate = intersection_size / greatest(denominator, lit(1))
    return when(left["digest"] == right["digest"], 1.0).otherwise(estimate)
