"""Tests for PII redaction. All addresses, card numbers and phone numbers are synthetic."""

import random
import re

from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    awkward_documents,
    documents,
    no_documents,
    uses_python_udf,
)
from tunemart.llm.identifiers import find_identifiers
from tunemart.llm.sanitising import sanitise


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def sanitised(session, texts, **options):
    rows = sanitise(documents(session, texts), **options).orderBy("doc_id").collect()
    return [row.sanitised for row in rows]


def test_find_identifiers_matches_reference_regexes(spark):
    rng = random.Random(8)
    fragments = [
        *"@@..+- ()a😀é\n019",
        "a@b.c",
        "10.0.0.255",
        "256",
        "0000000000007",
        "+1 (555) 010",
    ]
    fragments += ["4111 1111 1111 1111", "4111-1111-1111-1112", "99999999999.1.1.1"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    rows = (
        documents(spark, texts).select("text", find_identifiers(col("text"))).collect()
    )
    for text, spans in rows:
        assert [(span.kind, span.start, span.end) for span in spans] == brute_force(
            text
        ), text
    assert {span.kind for _, spans in rows for span in spans} == set(REFERENCE_RULES)


def test_generalises_or_redacts_only_sensitive_terms(session):
    clean_texts = [f"the garden note w{'x' * n} is gardenlike" for n in range(60)]
    texts = [
        "The Garrulous zither note: ann@example.com, once.",
        "😀 ANN@example.com, the garrulous zither",
        "bob@example.org has unrepeated words",
        "bob@example.org has unrepeated words",
    ]
    assert sanitised(session, texts + clean_texts, min_evidence=1.0) == [
        "The gar* [REDACTED] note: [EMAIL], once.",
        "😀 [EMAIL], the gar* [REDACTED]",
        *2 * ["[EMAIL] has unrepeated words"],
        *clean_texts,
    ]


def test_single_cooccurrence_redacts_rare_word_only_if_entity_is_rare(session):
    footers = [f"see page{number} or write to desk@example.com" for number in range(20)]
    actual = sanitised(
        session, ["see Quibble at 10.0.0.1", *footers, *40 * ["see or write to at"]]
    )
    assert actual[:2] == ["see [REDACTED] at [IP]", "see page0 or write to [EMAIL]"]


def test_duplicate_documents_do_not_change_redacted_spans(session):
    # The names are fictional. "Wren" also occurs without the email, so it is below the disclosure threshold.
    text = "ask Quibble or Wren at ann@example.com"
    other_texts = [
        "Zither: ann@example.com",
        "Wren",
        *(f"ask or look at page{n}" for n in range(200)),
    ]
    expected = [
        "ask [REDACTED] or Wren at [EMAIL]",
        "[REDACTED]: [EMAIL]",
        *other_texts[1:],
    ]
    for num_copies in (1, 30, 3000):
        actual = sanitised(session, num_copies * [text] + other_texts)
        assert set(actual[:num_copies]) == {expected[0]}, num_copies
        assert actual[num_copies:] == expected[1:], num_copies


def test_max_disclosure_is_a_fraction_of_entity_information_content(session):
    # The phone number carries 5 bits. "clinic" is in twice as many documents and discloses 4 of those bits.
    texts = [
        "clinic +1 555 010 0199",
        "+1 (555) 010-0199 clinic",
        *2 * ["clinic"],
        *60 * ["other"],
    ]
    assert sanitised(session, texts, max_disclosure=0.81)[::2][:2] == [
        "clinic [PHONE]",
        "clinic",
    ]
    strict_result = sanitised(
        session, texts, max_disclosure=0.79, generalise=lambda _: lit("<word>")
    )
    assert strict_result[:3] == ["<word> [PHONE]", "[PHONE] <word>", "clinic"]


def test_redacts_overlapping_spans_and_very_long_strings(session):
    long_prefix = "7" * 200_000 + " " + "a" * 200_000 + " " + "1." * 3 + "x "
    texts = [
        "\ufeffé 10.0.0.1@example.com!",
        long_prefix + "a@b" + ".c" * 50_000,
        "é 10.0.0.1," * 20_000,
    ]
    expected = ["\ufeffé [EMAIL]!", long_prefix + "[EMAIL]", "é [IP]," * 20_000]
    assert sanitised(session, texts, min_evidence=1.0) == expected
    assert (
        sanitised(session, texts)[1] == "[REDACTED] [REDACTED] 1.1.1.[REDACTED] [EMAIL]"
    )


def test_edge_case_rows_are_not_redacted(session):
    result_df = sanitise(awkward_documents(session))
    assert_same_rows(
        result_df, [(doc_id, [], text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    )
    assert not uses_python_udf(result_df)


def test_empty_input_returns_no_rows(spark):
    assert sanitise(no_documents(spark)).isEmpty()
