"""Detection of direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    forall,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tunemart.llm.spans import find_matches

# The possessive quantifiers and lookbehinds do not affect what matches. They prevent quadratic
# backtracking and regex stack overflows on long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return when(index_from_right % 2 == 1, doubled).otherwise(digit)

    terms = transform(reverse(_extract_digits(value)), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return size(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return size(_extract_digits(value)).between(9, 15)


# Maps each identifier kind to its regex and the validator that a match must pass.
IDENTIFIER_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (_EMAIL_PATTERN, isnotnull),
    "ip": (_IP_PATTERN, _is_ip),
    "card": (_CARD_PATTERN, _is_card),
    "phone": (_PHONE_PATTERN, _is_phone),
}


def may_contain_identifier(text: Column) -> Column:
    """Return a cheap prefilter that is true for every text containing an identifier."""
    return text.rlike("[0-9@]")


def find_identifiers(text: Column) -> Column:
    """Return spans (``start``, ``rank``, ``end``, ``kind``, ``value``) sorted by start, then rank.

    Each kind is matched independently, so spans of different kinds may overlap. A match that fails
    validation is dropped without retrying a shorter match.
    """

    def find_spans(rank: int, kind: str) -> Column:
        pattern, is_valid = IDENTIFIER_RULES[kind]
        valid_matches = F.filter(
            find_matches(text, pattern), lambda match: is_valid(match["value"])
        )
        return transform(valid_matches, lambda match: match_to_span(match, rank, kind))

    return sort_array(
        concat(*(find_spans(rank, kind) for rank, kind in enumerate(IDENTIFIER_RULES)))
    )


def match_to_span(match: Column, rank: int, kind: str) -> Column:
    """Convert a match to a span of the given kind. Ties on start sort by ascending rank."""
    return struct(
        match["start"].alias("start"),
        lit(rank).alias("rank"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        match["value"].alias("value"),
    )


def entity_of(span: Column) -> Column:
    """Return a span's normalised entity key, ignoring case and card or phone number formatting."""
    is_number = span["kind"].isin("card", "phone")
    digits = when(is_number, regexp_replace(span["value"], "[^0-9]", ""))
    return concat_ws(":", span["kind"], digits.otherwise(lower(span["value"])))
