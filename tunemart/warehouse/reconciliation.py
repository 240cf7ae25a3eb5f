"""Message-level reconciliation of a warehouse against its source topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, unix_millis, when

from tunemart.functions.columns import all_not_null
from tunemart.functions.epoch import utc_day
from tunemart.functions.keys import EVENT, Entity
from tunemart.operators.joins import labelled_union, lookup_join
from tunemart.schemas.star import STAR, StarSchema
from tunemart.schemas.tables import Table
from tunemart.schemas.topics import LISTENS, PAGE_VIEWS
from tunemart.sources.folders import materialize, temporary_table
from tunemart.sources.messages import decode_messages, filter_topics
from tunemart.sources.stores import Store
from tunemart.warehouse.events import arrival_order
from tunemart.warehouse.ledger import Snapshot

OUTCOMES = ("rejected", "incomplete", "repeated", "stored", "missing")

EXCLUDED_MESSAGES = Table(
    "LeftOutMessages",
    "topic string, msg_offset bigint, reason string",
    key=("topic", "msg_offset"),
)


def reconcile(
    messages: DataFrame,
    snapshot: Snapshot,
    report_store: Store,
    star: StarSchema = STAR,
) -> DataFrame:
    """Count listen and page view messages by outcome, per ``topic`` and ``arrival_day``.

    ``received`` counts all records and ``redelivered`` counts duplicate deliveries of an offset.
    Every other record is counted under the first matching outcome:

    - ``rejected``: the payload is not a JSON object.
    - ``incomplete``: the session or item is null or, for a listen, the timestamp or duration is.
    - ``repeated``: a complete message for the same event arrived earlier.
    - ``stored``: the event is in EventFact or, for a page view, in EventDim.
    - ``missing``: the event is not stored. Once the stream has caught up, this indicates data loss.

    Messages with any outcome other than ``stored`` are written to a new `EXCLUDED_MESSAGES` table
    in ``report_store``.
    """
    decoded_df = decode_messages(filter_topics(messages, [LISTENS, PAGE_VIEWS])).rows
    is_complete = all_not_null(*EVENT) & (
        (col("topic") != LISTENS.name) | all_not_null("ts", "duration")
    )
    error_reason = when(~col("is_readable"), "rejected").when(
        ~is_complete, "incomplete"
    )
    arrival_day = utc_day(unix_millis("arrived_at")).alias("arrival_day")
    order_by = arrival_order(decoded_df)
    delivery_counts = decoded_df.groupBy(
        "topic", *order_by, arrival_day, *EVENT, error_reason.alias("fault")
    ).count()

    tables_by_topic = {LISTENS.name: star.event_fact, PAGE_VIEWS.name: star.event_dim}
    dfs_by_topic = {
        topic: snapshot.read(table) for topic, table in tables_by_topic.items()
    }
    existing_keys = (
        labelled_union(dfs_by_topic, "topic", "event_sk")
        .distinct()
        .withColumn("is_found", lit(True))
    )
    outcome = (
        when(all_not_null("fault"), col("fault"))
        .when(struct(*order_by) != col("first"), "repeated")
        .when(col("is_found"), "stored")
        .otherwise("missing")
    )
    with temporary_table(delivery_counts) as distinct_df:
        events = (
            distinct_df.filter(isnull("fault"))
            .groupBy("topic", *EVENT)
            .agg(F.min(struct(*order_by)).alias("first"), star.keys.of(Entity.EVENT))
            .join(existing_keys, ["topic", "event_sk"], "left")
        )
        joined_df = lookup_join(
            distinct_df, events, ["topic", *EVENT], spread_by=["msg_offset"]
        )
        classified_df = materialize(
            joined_df.select(
                "topic", "msg_offset", "arrival_day", "count", outcome.alias("reason")
            )
        )

    report_store.write(
        EXCLUDED_MESSAGES, classified_df.filter(col("reason") != "stored")
    )
    return classified_df.groupBy("topic", "arrival_day").agg(
        F.sum("count").alias("received"),
        F.sum(col("count") - 1).alias("redelivered"),
        *(count_if(col("reason") == name).alias(name) for name in OUTCOMES),
    )
