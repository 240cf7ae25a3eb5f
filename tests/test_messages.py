"""Tests for decoding JSON messages and CSV lines. The malformed inputs are synthetic."""

import json
import random

import pytest

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import EDGE_CASE_TEXTS, MIDNIGHT, make_df, make_event_log
from tunemart.plans.ingestion.queries import csv_replay_to_messages
from tunemart.schemas.topics import CSV_LINES, LISTENS, LOGINS, PAGE_VIEWS, RAW_MESSAGES
from tunemart.sources import csv_archive
from tunemart.sources.messages import decode_messages, encode_message
from tunemart.sources.stores import FolderStore


def decode(spark, payloads, topic=PAGE_VIEWS.name):
    rows = [
        (topic, offset, MIDNIGHT, payload) for offset, payload in enumerate(payloads)
    ]
    return decode_messages(make_df(spark, RAW_MESSAGES, rows))


def test_non_object_messages_are_rejected_with_raw_payload(spark):
    payloads = [
        b" ",
        b"null",
        b"17",
        b'"text"',
        b'[{"ts": 1}]',
        b'{"ts": 1',
        b'{"ts": 1,}',
        b"{'ts': 1}",
        b'{"ts": 01}',
        b'{"lon": NaN}',
        b'{"ts": 1} trailing',
        b'{"ts": 1}{"ts": 2}',
        b'{"ts": 1},{"ts": 2}',
        b'{"ts": 1},{"_mark": "0"}]}',
        b'{"ts": 1}],"items":[{"ts": 2}',
        b'{"city": "\xff"}',
        b'{"city": "raw\ttab"}',
    ]
    decoded = decode(spark, payloads)
    assert decoded.all_events().isEmpty()
    assert_same_rows(
        decoded.rejected().select("payload", "reason"),
        [(payload, "not_object") for payload in payloads],
    )


def test_error_reasons_follow_precedence_order(spark):
    payloads = [None, b"", b'{"ts": "x"}']
    errors_df = (
        decode(spark, payloads).faulty().select("msg_offset", "reason", "bad_fields")
    )
    assert to_sorted_rows(errors_df) == [
        (0, "empty", ""),
        (1, "empty", ""),
        (2, "wrong_type", "ts"),
    ]
    unknown_topic_df = (
        decode(spark, payloads, "other").faulty().select("reason", "bad_fields")
    )
    assert to_sorted_rows(unknown_topic_df) == 3 * [("unknown_topic", "")]


def test_type_mismatch_nulls_only_the_invalid_field(spark):
    cases = {
        b'{"ts": "5", "lon": 1, "zip": 501}': (None, 1.0, "501", "ts"),
        b'{"ts": 5.0, "lon": "NaN", "zip": true}': (None, None, "true", "lon,ts"),
        b'{"ts": 9223372036854775808, "lon": 1e2}': (None, 100.0, None, "ts"),
        b'{"ts": {"ts": 1}, "lon": -70.12345, "zip": [1]}': (
            None,
            -70.12345,
            "[1]",
            "ts",
        ),
        b'{"ts": 1, "ts": "", "lon": null}': (None, None, None, "ts"),
        b'{"ts": false, "ts": 2}': (2, None, None, ""),
        b'\n {"TS": 1, "more": {"ts": 3}, "zip": "\\u00e9"} ': (None, None, "é", ""),
        b'{"ts": {"a": 1, "a": 2}, "lon": 5}': (None, 5.0, None, "ts"),
        b'{"ts": true, "zip": {"s": ["s\\"", ""]}}': (
            None,
            None,
            '{"s":["s\\"",""]}',
            "ts",
        ),
        b'{"ts": [], "lon": 1e999, "zip": "s\\"s"}': (None, float("inf"), 's"s', "ts"),
        b"{}": (None, None, None, ""),
    }
    decoded_df = decode(spark, cases).rows.select(
        "msg_offset", "ts", "lon", "zip", "bad_fields"
    )
    assert_same_rows(
        decoded_df,
        [(offset, *expected) for offset, expected in enumerate(cases.values())],
    )


def read_strictly(payload):
    """Parse ``(ts, lon)`` with ``json.loads``, or return None if the payload is not a single JSON object."""
    try:
        fields = json.loads(payload.decode(), parse_constant=int)
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None
    ts, lon = fields.get("ts"), fields.get("lon")
    return (
        ts if type(ts) is int and -(2**63) <= ts < 2**63 else None,
        float(lon) if type(lon) in (int, float) else None,
    )


def test_decoding_fuzzed_messages_matches_python_parser(spark):
    rng = random.Random(8)
    valid_payload = '{"ts": 1706745600000, "x": [{"ts": null}], "zip": "é\\n", "lon": -7.5e1}'.encode()
    fragments = [
        b"",
        b"\xff",
        b"\0",
        b"true",
        b'"ts":',
        *(bytes([c]) for c in b'{}[]",:\\ .-+e09\n/'),
    ]
    payloads = []
    for _ in range(6000):
        payload = valid_payload
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(fragments)
                + payload[pos + rng.choice([0, 1, 1, 9]) :]
            )
        payloads.append(payload)

    reference_results = enumerate(map(read_strictly, payloads))
    expected = [(offset, *fields) for offset, fields in reference_results if fields]
    decoded_df = decode(spark, payloads).all_events()
    assert_same_rows(decoded_df.select("msg_offset", "ts", "lon"), expected)


def test_decoding_ignores_fields_outside_topic_schema(spark):
    decoded = decode(spark, [b'{"page": "Home", "success": false}'], LOGINS.name)
    assert to_sorted_rows(decoded.all_events().select("page", "success")) == [
        (None, "false")
    ]


def test_encode_decode_round_trip_preserves_events(spark):
    listens = make_event_log(
        spark, LISTENS, *({"song": text, "zip": None} for text in EDGE_CASE_TEXTS)
    )
    messages = listens.select(
        "msg_offset",
        "arrived_at",
        encode_message(LISTENS).cast("binary").alias("payload"),
    ).selectExpr("*", f"'{LISTENS.name}' AS topic")
    assert_same_rows(decode_messages(messages).events(LISTENS), listens)


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        ('"a, ""b""",null,1.5,12.0', ('a, "b"', "null", 1.5, 12, None)),
        (' a ,"",,"9007199254740993"', (" a ", None, None, 9007199254740993, None)),
        ('"' + 'x""' * 50_000 + '",b,1E-4,-3', ('x"' * 50_000, "b", 0.0001, -3, None)),
        ("a,b,3:41,1", ("a", "b", None, 1, "bad_number")),
        ("a,b,NaN,1", ("a", "b", None, 1, "bad_number")),
        ("a,b,1,12.5", ("a", "b", 1.0, None, "bad_number")),
        ("a,b,1,9223372036854775808", ("a", "b", 1.0, None, "bad_number")),
        ('a"b,c,1,1', (None, None, None, None, "malformed")),
        ('"a"b,c,1,1', (None, None, None, None, "malformed")),
        ('"a,c,1,1', (None, None, None, None, "malformed")),
        ("a,b,1", (None, None, None, None, "malformed")),
        ("a,b,1,1,1", (None, None, None, None, "malformed")),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_csv_lines_are_parsed_strictly(spark, start, expected):
    lines = make_df(spark, CSV_LINES, [("listens.csv", 2, start + "," * 15)])
    parsed_df = csv_archive.parse_lines(lines, LISTENS)
    assert to_sorted_rows(
        parsed_df.select("artist", "song", "duration", "ts", "reason")
    ) == [expected]


def test_invalid_lines_are_quarantined_and_header_is_skipped(spark, tmp_path):
    texts = ["header", "a" + "," * 18, "", "header"]
    lines = make_df(
        spark, CSV_LINES, [("f", n, text) for n, text in enumerate(texts, start=1)]
    )
    quarantine = FolderStore(spark, str(tmp_path))
    listens = csv_archive.load_lines(lines, LISTENS, quarantine)
    assert to_sorted_rows(listens.select("line_no", "artist")) == [(2, "a")]
    assert to_sorted_rows(quarantine.read(csv_archive.QUARANTINED_LINES)) == [
        ("f", 3, "", "malformed"),
        ("f", 4, "header", "malformed"),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 501))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    lines = csv_archive.read_lines(session, str(tmp_path)).select(
        "line_no", "line_text"
    )
    assert_same_rows(lines, 2 * [(line_no, str(line_no)) for line_no in range(1, 501)])


def test_replayed_messages_match_source_csv_values(spark, messy_dir):
    rows = csv_replay_to_messages(spark, messy_dir).collect()
    assert rows
    for row in rows:
        fields = json.loads(row.message)
        assert set(fields) <= set(LISTENS.stored_schema.fieldNames())
        actual = [
            fields.get(name) for name in ("ts", "userId", "zip", "song", "duration")
        ]
        assert repr(actual) == repr(
            [row.ts, row.user_id, row.zip, row.song, row.duration]
        )
