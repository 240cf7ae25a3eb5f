"""Sources and sinks for raw messages: Kafka or a file-based substitute."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, json_tuple, shiftleft
from pyspark.sql.streaming import DataStreamReader

from tunemart.schemas.tables import Table
from tunemart.schemas.topics import BROKER_TIME, RAW_MESSAGES
from tunemart.sources.messages import filter_topics

_PARTITION_BITS = 16

# Default micro-batch size limits, so that a backlog is processed in bounded batches.
MAX_BATCH_MESSAGES = "50000000"
MAX_BATCH_BYTES = 8 << 30


class Broker(ABC):
    """Base class for message brokers. ``options`` are passed to the Spark source and sink."""

    def __init__(
        self,
        spark: SparkSession,
        address: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.address = address
        self.options = dict(options or {})

    @abstractmethod
    def subscribe(self, topics: Sequence[Table]) -> DataFrame:
        """Stream the topics from the earliest offset, with the `RAW_MESSAGES` columns."""

    @abstractmethod
    def read(self, topics: Sequence[Table]) -> DataFrame:
        """Read all messages currently in the topics as a batch."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages that has the `RAW_MESSAGES` columns."""


class KafkaBroker(Broker):
    """A Kafka cluster, addressed by its bootstrap servers. Requires Spark's Kafka connector.

    Messages are ordered by broker timestamp, with ties broken by offset, so topics should use
    ``message.timestamp.type=LogAppendTime``. Published messages are keyed by user, or by session
    if anonymous, which keeps each listener's events in one partition.
    """

    def subscribe(self, topics: Sequence[Table]) -> DataFrame:
        reader = self.spark.readStream
        return self._messages(reader, topics, maxOffsetsPerTrigger=MAX_BATCH_MESSAGES)

    def read(self, topics: Sequence[Table]) -> DataFrame:
        return self._messages(self.spark.read, topics)

    def publish(self, messages: DataFrame) -> None:
        ids = json_tuple(col("payload").cast("string"), "userId", "sessionId")
        records = messages.select(
            "topic", "payload", ids.alias("user", "session")
        ).select(
            "topic",
            coalesce("user", "session").alias("key"),
            col("payload").alias("value"),
        )
        options = {"kafka.bootstrap.servers": self.address, **self.options}
        records.write.format("kafka").mode("append").options(**options).save()

    def _messages(
        self,
        reader: DataFrameReader | DataStreamReader,
        topics: Sequence[Table],
        **rate_limits: str
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.address,
            "subscribe": ",".join(topic.name for topic in topics),
            "startingOffsets": "earliest",
            **rate_limits,
            **self.options,
        }
        records = reader.format("kafka").options(**options).load()
        # Kafka offsets are per partition. Packing the partition ID into the low bits makes them
        # unique within the topic and preserves per-partition order.
        packed_offset = shiftleft("offset", _PARTITION_BITS) + col("partition")
        return records.select(
            "topic",
            packed_offset.alias("msg_offset"),
            col("timestamp").alias("arrived_at"),
            col("value").alias("payload"),
            col("timestamp").alias(BROKER_TIME),
        )


class FolderBroker(Broker):
    """A broker backed by a folder of raw messages in Parquet. Files are consumed oldest first."""

    def subscribe(self, topics: Sequence[Table]) -> DataFrame:
        reader = self.spark.readStream.schema(RAW_MESSAGES.schema)
        if "maxFilesPerTrigger" not in self.options:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        reader = reader.options(**self.options)
        return filter_topics(reader.parquet(self.address), topics)

    def read(self, topics: Sequence[Table]) -> DataFrame:
        return filter_topics(self.published(), topics)

    def publish(self, messages: DataFrame) -> None:
        RAW_MESSAGES.conform(messages).write.mode("append").parquet(self.address)

    def published(self) -> DataFrame:
        """Read all messages in the folder as a batch."""
        return self.spark.read.schema(RAW_MESSAGES.schema).parquet(self.address)


def open_broker(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Broker:
    """Return a `KafkaBroker` for ``kafka://host:port[,host:port]``, otherwise a `FolderBroker`."""
    if address.startswith("kafka://"):
        return KafkaBroker(spark, address.removeprefix("kafka://"), options)
    return FolderBroker(spark, address, options)
