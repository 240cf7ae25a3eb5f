"""Information-theoretic sanitisation of personal data, using only built-in Spark functions.

Masking an address is not enough if the surrounding words uniquely identify it. Based on Sánchez
and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016):

- The protected entities are the direct identifiers found in the corpus.
- An entity mentioned in n of N documents has an information content of log2(N / n) bits.
- The number of bits a term discloses is its pointwise mutual information (PMI) with the entity.

In documents that mention an entity, each term above the disclosure threshold is generalised, or
redacted if its generalisation also exceeds the threshold. Other documents are unchanged.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    get,
    left,
    lit,
    log2,
    lower,
    md5,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tunemart.llm.columns import floor_index, let, null_to_empty
from tunemart.llm.identifiers import (
    IDENTIFIER_RULES,
    entity_of,
    find_identifiers,
    match_to_span,
    may_contain_identifier,
)
from tunemart.llm.spans import running_max_end, find_matches, replace_spans
from tunemart.operators.joins import lookup_join
from tunemart.sources.folders import materialize, successive_tables, temporary_table

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def stem(term: Column) -> Column:
    """Return the default generalisation of a term: its first three characters plus ``*``."""
    return concat(left(term, lit(3)), lit("*"))


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    min_evidence: float = 0.75,
    generalise: Callable[[Column], Column] = stem,
) -> DataFrame:
    """Return ``doc_id``, the replaced ``spans`` and the ``sanitised`` text for each input row.

    Spans have ``kind``, ``start``, ``end`` and ``replacement``, and are sorted by start, then kind.
    Null and empty texts produce no spans and an empty string. Duplicate rows get identical results.
    Texts with an identifier are deduplicated when counting documents, so extra copies do not affect
    any spans. Every row without an identifier counts as a separate document.

    Args:
        max_disclosure: maximum fraction of an entity's information content a term may disclose.
        min_evidence: a term is flagged only if its disclosure, summed over the distinct texts where
            it co-occurs with the entity, exceeds this fraction of the log2(N) bits needed to
            identify a document. By default, one co-occurrence of a rare word and a rare entity is
            enough, since anyone with the corpus could link the two. Values of 1 or more always
            require multiple texts.
        generalise: maps a lower-cased term to the name of a broader class, or to null.
    """
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    texts = texts.withColumn("digest", unhex(md5("text")))
    identifiers = find_identifiers(col("text"))
    texts_with_identifiers = (
        texts.filter(when(may_contain_identifier(col("text")), size(identifiers)) > 0)
        .groupBy("digest", "text")
        .agg(count("*").alias("copies"))
        .withColumn("identifiers", identifiers)
    )
    with temporary_table(texts_with_identifiers) as mentions:
        risky_terms = find_revealing_terms(
            texts, mentions, max_disclosure, min_evidence, generalise
        )
        spans = materialize(
            mentions.join(risky_terms, "digest", "left").select(
                "digest", _all_spans(generalise).alias("spans")
            )
        )
    return (
        lookup_join(texts, spans, ["digest"], spread_by=["doc_id"])
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            "spans",
            replace_spans(col("text"), col("spans")).alias("sanitised"),
        )
    )


def find_revealing_terms(
    texts: DataFrame,
    mentions: DataFrame,
    max_disclosure: float,
    min_evidence: float,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return the sorted array of ``revealing`` terms and term classes for each text ``digest``."""
    weighted_texts = _weighted_texts(texts, mentions)
    num_docs = weighted_texts.agg(F.sum("weight")).first()[0] or 1
    entity_bits = log2(num_docs / col("with_entity"))

    def pmi(joint_count_col: str) -> Column:
        return entity_bits + log2(col(joint_count_col) / col("with_term"))

    terms = explode(_terms_and_classes(generalise)).alias("term")
    doc_freqs = (
        weighted_texts.select("weight", terms)
        .groupBy("term")
        .agg(F.sum("weight").alias("with_term"))
    )
    with successive_tables() as save:
        cooccurrences = mentions.join(
            save(_entity_profiles(mentions)), "digest"
        ).select("digest", "profile", "with_entity", terms)
        with_freqs = lookup_join(
            cooccurrences, doc_freqs, ["term"], "inner", spread_by=["digest"]
        )
        # Prune early: most terms are too common to reveal an entity even if they always co-occur.
        candidates = save(
            with_freqs.filter(pmi("with_entity") > max_disclosure * entity_bits)
        )
        evidence = col("with_both") * pmi("with_both")
        risky_pairs = (
            candidates.groupBy("profile", "with_entity", "term", "with_term")
            .agg(count("*").alias("with_both"))
            .filter(pmi("with_both") > max_disclosure * entity_bits)
            .filter(evidence > min_evidence * math.log2(num_docs))
            .select("profile", "term")
        )
        return materialize(
            lookup_join(
                candidates,
                risky_pairs,
                ["profile", "term"],
                "inner",
                spread_by=["digest"],
            )
            .groupBy("digest")
            .agg(sort_array(collect_set("term")).alias("revealing"))
        )


def _weighted_texts(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return (``text``, ``weight``) rows whose weights sum to 1 for each text with an identifier.

    Cancelling duplicates with negative weights avoids scanning the corpus for identifiers again.
    """
    duplicates = mentions.filter(col("copies") > 1)
    corrections = duplicates.select("text", (1 - col("copies")).alias("weight"))
    return texts.select("text", lit(1).alias("weight")).unionByName(corrections)


def _entity_profiles(mentions: DataFrame) -> DataFrame:
    """Return each text's entity profiles and the number of distinct texts each occurs in.

    Entities that occur in exactly the same texts have the same statistics and share a ``profile``.
    A list of a thousand addresses is therefore joined to its text's terms only once.
    """
    entities = explode(array_distinct(transform("identifiers", entity_of))).alias(
        "entity"
    )
    occurrences = mentions.select("digest", entities)
    profiles = occurrences.groupBy("entity").agg(
        bit_xor(xxhash64("digest")).alias("profile"), count("*").alias("with_entity")
    )
    joined = lookup_join(
        occurrences, profiles, ["entity"], "inner", spread_by=["digest"]
    )
    return joined.select("digest", "profile", "with_entity").distinct()


def _terms_and_classes(generalise: Callable[[Column], Column]) -> Column:
    def with_classes(terms: Column) -> Column:
        classes = array_compact(transform(terms, lambda term: generalise(term)))
        return array_union(terms, classes)

    raw_terms = array_distinct(regexp_extract_all("text", lit(_TERM_PATTERN), 0))
    return let(transform(raw_terms, lambda raw_term: lower(raw_term)), with_classes)


def _all_spans(generalise: Callable[[Column], Column]) -> Column:
    """Build spans for ``identifiers`` and for ``revealing`` terms not inside an identifier."""
    risky_terms = col("revealing")

    def is_revealing(term: Column) -> Column:
        return let(
            term, lambda key: get(risky_terms, floor_index(risky_terms, key)) == key
        )

    def with_replacement(span: Column, prev_end: Column) -> Column:
        is_identifier = span["kind"] != TERM_KIND
        term_class = generalise(lower(span["value"]))
        replacement = (
            when(is_identifier, format_string("[%s]", upper(span["kind"])))
            .when(~is_revealing(term_class), term_class)
            .otherwise(REDACTION_PLACEHOLDER)
        )
        fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        should_keep = is_identifier | (span["end"] > prev_end)
        return when(should_keep, struct(*fields, replacement.alias("replacement")))

    matches = F.filter(
        find_matches(col("text"), _TERM_PATTERN),
        lambda m: is_revealing(lower(m["value"])),
    )
    term_spans = transform(
        matches, lambda m: match_to_span(m, len(IDENTIFIER_RULES), TERM_KIND)
    )
    merged = when(risky_terms.isNull(), col("identifiers")).otherwise(
        sort_array(concat("identifiers", term_spans))
    )
    return let(
        merged,
        lambda spans: array_compact(
            zip_with(spans, running_max_end(spans), with_replacement)
        ),
    )
