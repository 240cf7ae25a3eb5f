"""Read archived CSV files line by line and replay them as messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    current_timestamp,
    explode,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from tunemart.functions import csv_fields
from tunemart.functions.epoch import millis_to_timestamp
from tunemart.operators.sequence import Ordering, with_row_number
from tunemart.schemas.tables import Table
from tunemart.schemas.topics import CSV_LINES
from tunemart.sources.folders import materialize
from tunemart.sources.messages import encode_message
from tunemart.sources.stores import Store

QUARANTINED_LINES = Table(
    "RejectedLines", f"{CSV_LINES.ddl}, reason string", key=CSV_LINES.key
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `CSV_LINES` rows. Large files are still split across tasks."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    line_order = Ordering(("file_name",), ("split", "place"), slice_width=1)
    return CSV_LINES.conform(with_row_number(lines, line_order, "line_no"))


def parse_lines(lines: DataFrame, topic: Table) -> DataFrame:
    """Parse each non-header line into the topic's fields, in schema order.

    A line is valid if it is a well-formed record with exactly those fields, and each numeric field
    is empty or parses as its declared type. Empty fields become null; other text is unchanged.
    ``reason`` is null for a valid line, and otherwise ``malformed`` or ``bad_number``.
    """
    split_expr = csv_fields.split_record(col("line_text"), len(topic.columns))
    # Explode a single-element array so that Spark does not re-evaluate the split for every field.
    records = lines.filter(col("line_no") != 1).withColumn(
        "fields", explode(array(split_expr))
    )
    raw_cols = {
        field.name: get("fields", index) for index, field in enumerate(topic.schema)
    }
    typed_cols = {
        field.name: csv_fields.cast_field(raw_cols[field.name], field.dataType)
        for field in topic.schema
    }
    cast_failures = array(
        *((raw_col != "") & isnull(name) for name, raw_col in raw_cols.items())
    )
    reason = when(isnull("fields"), "malformed").when(
        array_max(cast_failures), "bad_number"
    )
    return records.withColumns(typed_cols).withColumn("reason", reason).drop("fields")


def load_lines(lines: DataFrame, topic: Table, quarantine: Store) -> DataFrame:
    """Return valid lines as events with file name and line number, and quarantine the rest."""
    is_valid = isnull("reason")
    parsed = parse_lines(lines, topic)
    parsed = materialize(
        parsed.withColumn("line_text", when(~is_valid, col("line_text")))
    )
    quarantine.write(QUARANTINED_LINES, parsed.filter(~is_valid))
    return parsed.filter(is_valid).select(*CSV_LINES.key, *topic.columns)


def with_timestamps(events: DataFrame) -> DataFrame:
    """Convert ``ts`` and ``registration`` to the timestamps ``event_time`` and ``registered_at``."""
    renames = {"ts": "event_time", "registration": "registered_at"}
    return events.withColumns(
        {name: millis_to_timestamp(name) for name in renames}
    ).withColumnsRenamed(renames)


def to_messages(events: DataFrame, topic: Table, start_offset: int = 0) -> DataFrame:
    """Encode parsed lines as raw messages, assigning offsets in file and line order."""
    encoded = events.select(
        *CSV_LINES.key, encode_message(topic).cast("binary").alias("payload")
    )
    numbered = with_row_number(encoded, Ordering((), CSV_LINES.key), "msg_offset")
    return numbered.withColumns(
        {
            "topic": lit(topic.name),
            "msg_offset": col("msg_offset") + (start_offset - 1),
            "arrived_at": current_timestamp(),
        }
    )
