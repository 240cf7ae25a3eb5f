"""Account and artist networks, recommendations, predictions and segments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunemart.analytics import networks
from tunemart.functions.epoch import to_millis
from tunemart.learning.churn import predict_churn
from tunemart.learning.recommendations import recommend_artists
from tunemart.learning.segments import segment_listeners
from tunemart.learning.skips import predict_skips
from tunemart.schemas.topics import LISTENS, PAGE_VIEWS
from tunemart.sources.logs import read_log
from tunemart.warehouse.events import to_plays

# Models train on events before this time; later events are held out for evaluation.
TRAINING_CUTOFF = datetime(2024, 2, 12, tzinfo=UTC)


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts linked by shared sessions."""
    return networks.account_groups(read_log(spark, data_dir, PAGE_VIEWS))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists using the graph of artist-to-artist transitions within sessions."""
    return networks.artist_flow_rank(to_plays(read_log(spark, data_dir, LISTENS)))


def artists_with_shared_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's five most similar artists by audience overlap."""
    return networks.similar_artists(read_log(spark, data_dir, LISTENS))


def artist_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten new artists to each user, based on listens before the cutoff."""
    listens = read_log(spark, data_dir, LISTENS)
    return recommend_artists(listens.filter(col("ts") < to_millis(cutoff)))


def skip_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict whether each play after the cutoff will be skipped."""
    return predict_skips(to_plays(read_log(spark, data_dir, LISTENS)), cutoff)


def user_churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict which users will be inactive for the four weeks after the cutoff."""
    return predict_churn(read_log(spark, data_dir, PAGE_VIEWS), cutoff)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into five segments by volume, skipping, subscription and variety."""
    return segment_listeners(to_plays(read_log(spark, data_dir, LISTENS)))
