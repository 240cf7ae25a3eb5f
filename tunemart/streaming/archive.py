"""Streaming job that archives the event topics to CSV."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tunemart.schemas.tables import Table
from tunemart.schemas.topics import QUARANTINED_MESSAGES, RAW_MESSAGES, TOPICS
from tunemart.session import run_in_parallel
from tunemart.sources.messages import DecodedMessages, decode_messages, filter_topics
from tunemart.streaming.runner import StreamTarget, start_steps
from tunemart.warehouse.ledger import Load

# One CSV directory per topic, with the message's field names as the header.
CSV_ARCHIVES = tuple(replace(topic, file_format="csv") for topic in TOPICS)

ARCHIVED_OFFSETS = Table(
    "ArchivedOffsets",
    "topic string, msg_offset bigint",
    key=RAW_MESSAGES.key,
    clustered_by="msg_offset",
)


def start_topic_archive(messages: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Write each message once to its topic's CSV archive, or quarantine it if it is invalid."""
    return start_steps(filter_topics(messages, TOPICS), target, [archive_messages])


def archive_messages(load: Load, messages: DataFrame) -> None:
    """Archive a batch of messages, skipping those archived by earlier loads."""
    new_messages = load.before.unseen(
        ARCHIVED_OFFSETS, messages, ARCHIVED_OFFSETS.key
    ).distinct()
    decoded = DecodedMessages(load.stage(decode_messages(new_messages).rows))
    outputs = {
        ARCHIVED_OFFSETS: decoded.rows,
        QUARANTINED_MESSAGES: decoded.rejected(),
        **{archive: decoded.events(archive) for archive in CSV_ARCHIVES},
    }
    writes = [partial(load.write, table, df) for table, df in outputs.items()]
    run_in_parallel(messages.sparkSession, writes)
