"""Event data for tests. All people, places, titles and malformed messages are synthetic."""

import csv
import io
import json
import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tunemart.functions.columns import snake_case
from tunemart.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS, to_millis
from tunemart.schemas.star import LEGACY_SESSION_FACTS
from tunemart.schemas.tables import Table
from tunemart.schemas.topics import (
    CSV_LINES,
    LISTENS,
    LOGINS,
    PAGE_VIEWS,
    RAW_MESSAGES,
    STATUS_CHANGES,
    TOPICS,
    event_log,
)

MIDNIGHT = datetime(2024, 2, 1, tzinfo=UTC)
T0 = to_millis(MIDNIGHT)

INPUTS = (*map(event_log, TOPICS), RAW_MESSAGES, CSV_LINES, LEGACY_SESSION_FACTS)

DEFAULT_EVENT = {
    "arrived_at": MIDNIGHT,
    "session_id": 1,
    "user_id": 7,
    "artist": "The Examples",
    "song": "Placeholder",
    "duration": 200.0,
    "page": "NextSong",
    "auth": "Logged In",
    "method": "PUT",
    "status": 200,
    "success": "true",
    "level": "free",
    "city": "Testville",
    "zip": "00501",
    "state": "XA",
    "lon": -70.5,
    "lat": 40.25,
    "user_agent": "Player/1.0",
    "first_name": "Ada",
    "last_name": "Sample",
    "gender": "F",
    "registration": T0 - 100 * DAY_MS,
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "null",
    "a_b",
    "a",
    "b_c",
    "c",
    '"hi", \\',
    "x\r\ny",
    "é",
    "e\u0301",
    "😀",
]

_MESSY_VALUES = {
    "user_id": [1, 1, 1, 1, 2, 3, 4, 5, 6, 5_000_000_000],
    "artist": [*EDGE_CASE_TEXTS, "a", "a", "a", "￮"],
    "song": EDGE_CASE_TEXTS,
    "duration": [0.0, 29.5, 30.0, 180.25, 4000.0],
    "page": ["NextSong", "NextSong", "Home", "home", "Upgrade"],
    "auth": ["Logged In", "Guest"],
    "method": ["GET", "PUT"],
    "status": [200, 404],
    "success": ["false", "false", "false", "true", "False"],
    "level": ["free", "free", "paid", "paid", "Paid"],
    "city": ["Testville", "testville "],
    "zip": ["00501", "501"],
    "state": ["XA", "XB"],
    "lon": [-70.5, 0.0005, 109.5],
    "lat": [40.25, -40.25, 41.0],
    "user_agent": ['"Player/1.0 (a, b)"', "long " * 2000],
    "first_name": ["Ada", "Åda"],
    "last_name": ["Sample"],
    "gender": ["F", "M"],
    "registration": [T0 - 100 * DAY_MS, T0],
}
# Timestamps fall on and around every time boundary used by the jobs.
_MESSY_DAYS = [-45, -9, -8, -1, -1, 0, 0, 0, 3, 4, 12, 70]
_MESSY_MINUTES = [0, 0, 2, 5, 30, 60, 90, 125]
_MESSY_MILLISECONDS = [-1, 0, 0, 1, 999]


def make_df(
    spark: SparkSession, table: Table | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame using a table or DDL schema. Columns missing from a mapping are null."""
    table = Table("Rows", table) if isinstance(table, str) else table
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def events(*overrides: Mapping) -> list[dict]:
    """Build one event per override, by default in the same session and one minute apart."""
    return [
        {
            **DEFAULT_EVENT,
            "msg_offset": n,
            "item_in_session": n,
            "ts": T0 + n * MINUTE_MS,
            **override,
        }
        for n, override in enumerate(overrides)
    ]


def make_event_log(spark: SparkSession, topic: Table, *overrides: Mapping) -> DataFrame:
    """Create a DataFrame of `events` with the topic's decoded event log schema."""
    return make_df(spark, event_log(topic), events(*overrides))


def message(topic: Table, event: Mapping) -> dict:
    """Serialise an event as a raw message with a JSON payload."""
    fields = {
        name: event[snake_case(name)] for name in topic.stored_schema.fieldNames()
    }
    return {**event, "topic": topic.name, "payload": json.dumps(fields).encode()}


def embedded_database_url() -> str:
    """Return the JDBC URL of a new in-memory Derby database in Spark's JVM."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def write_inputs(
    output_dir: Path, rows_by_table: Mapping[str, Iterable[Mapping]]
) -> str:
    """Write each input table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for table in INPUTS:
        arrow_table = _to_arrow_table(table, rows_by_table.get(table.name, ()))
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
    return str(output_dir)


def write_messy_inputs(output_dir: Path, seed: int = 1) -> str:
    """Write small input tables with ties, nulls, duplicates, late-arriving rows and skewed keys."""
    rng = random.Random(seed)
    source_events = [_messy_event(rng) for _ in range(700)]
    sizes = {PAGE_VIEWS: 600, LISTENS: 550, LOGINS: 300, STATUS_CHANGES: 40}
    logs = {
        topic: _messy_log(rng, rng.sample(source_events, size))
        for topic, size in sizes.items()
    }
    return write_inputs(
        output_dir,
        {
            **{topic.name: rows for topic, rows in logs.items()},
            RAW_MESSAGES.name: _messy_messages(logs),
            CSV_LINES.name: _messy_lines(logs[LISTENS]),
            LEGACY_SESSION_FACTS.name: _messy_history(rng),
        },
    )


def _to_arrow_table(table: Table, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def _messy_time(rng: random.Random) -> int:
    day = rng.choice(_MESSY_DAYS)
    minute = rng.choice(_MESSY_MINUTES)
    return T0 + day * DAY_MS + minute * MINUTE_MS + rng.choice(_MESSY_MILLISECONDS)


def _with_nulls(rng: random.Random, row: Mapping, null_rate: float) -> dict:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _messy_event(rng: random.Random) -> dict:
    event = {name: rng.choice(values) for name, values in _MESSY_VALUES.items()}
    user_session_id = event["user_id"] % 7 * 10 + rng.choice([0, 0, 0, 1, 2])
    shared_session_id = 2**50 + event["user_id"] % 7 // 2
    event["session_id"] = shared_session_id if rng.random() < 0.05 else user_session_id
    event["item_in_session"] = rng.choice([-1, 0, 0, 1020, 3000]) + rng.randrange(25)
    event["ts"] = _messy_time(rng)
    return _with_nulls(rng, event, 0.04)


def _messy_log(rng: random.Random, source_events: list[dict]) -> list[dict]:
    resent = rng.sample(source_events, len(source_events) // 10)
    corrected = [
        {**event, "ts": _messy_time(rng), "level": "paid"} for event in resent[::2]
    ]
    shuffled = rng.sample(
        source_events + resent + corrected, len(source_events + resent + corrected)
    )
    rows = [
        {
            **event,
            "msg_offset": 3 * n,
            "arrived_at": MIDNIGHT + timedelta(rng.randrange(-3, 3)),
        }
        for n, event in enumerate(shuffled)
    ]
    return rows + rng.sample(rows, len(rows) // 10) + 15 * rows[:1]


def _messy_messages(logs: Mapping[Table, list[dict]]) -> list[dict]:
    bad_payloads = [
        None,
        b"",
        b"[]",
        b"null",
        b'{"ts": 1',
        b"\xff{}",
        b'{"ts": "noon", "lat": []}',
    ]
    valid_messages = [
        message(topic, event) for topic, rows in logs.items() for event in rows
    ]
    malformed_messages = [
        {
            "topic": topic,
            "msg_offset": 210 * n + 1,
            "arrived_at": MIDNIGHT,
            "payload": payload,
        }
        for topic in (LISTENS.name, LOGINS.name, "other_events")
        for n, payload in enumerate(
            [*bad_payloads, b'{"zip": 501, "extra": {"ts": 5}, "page": "x"}']
        )
    ]
    return valid_messages + malformed_messages + malformed_messages[:4]


def _messy_lines(listens: list[dict]) -> list[dict]:
    header = ",".join(LISTENS.stored_schema.fieldNames())
    lines = []
    for event in listens[:100]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(event[name] for name in LISTENS.columns)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    lines += ["", header, lines[0], '"' + lines[4]]
    lines += [lines[1] + ",", lines[2] + ".0", lines[3] + ".5"]
    return [
        {"file_name": f"listens_{part}.csv", "line_no": n, "line_text": line}
        for part in range(2)
        for n, line in enumerate([header, *lines[part::2]], start=1)
    ]


def _messy_history(rng: random.Random) -> list[dict]:
    def random_timestamp() -> int:
        return (T0 + rng.randrange(8) * 12 * HOUR_MS) // rng.choice([1, 1, 1000])

    def make_version(session_sk: str) -> dict:
        values = {
            "user_id": 1,
            "session_start_ts": T0,
            "session_end_ts": T0 + 1,
            "level": rng.choice(["free", "free", "free", ""]),
            "session_duration": rng.choice([0.0, 12.5]),
            "primary_s_location": "place",
            "record_valid_from": random_timestamp(),
            "record_valid_to": rng.choice(
                [None, random_timestamp(), random_timestamp()]
            ),
        }
        keys = {"session_sk": session_sk, "date_sk": "day", "date_time_sk": "second"}
        return {
            **_with_nulls(rng, values, 0.08),
            **keys,
            "is_record_valid": rng.randrange(2),
        }

    rows = [
        make_version(rng.choice(["hot", *2 * [f"s{rng.randrange(70)}"]]))
        for _ in range(200)
    ]
    return rows + rows[:20]
