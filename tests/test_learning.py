"""Tests for the ML models, evaluated on held-out events."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import MIDNIGHT, T0, events, make_event_log, write_inputs
from tunemart.functions.epoch import DAY_MS, to_millis
from tunemart.learning.churn import predict_churn
from tunemart.learning.recommendations import recommend_artists
from tunemart.learning.segments import FEATURES, listener_features, segment_listeners
from tunemart.learning.skips import predict_skips
from tunemart.plans.mining import queries
from tunemart.schemas.topics import LISTENS, PAGE_VIEWS
from tunemart.sources.logs import read_log
from tunemart.warehouse.events import to_plays

CUTOFF = queries.TRAINING_CUTOFF
CUTOFF_MS = to_millis(CUTOFF)


def area_under_roc(y_true: pd.Series, y_score: pd.Series) -> float:
    positives = y_true.sum()
    negatives = (1 - y_true).sum()
    u_statistic = y_score.rank()[y_true == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def log_loss(y_true: pd.Series, y_prob) -> float:
    return -np.log(np.where(y_true == 1, y_prob, 1 - y_prob)).mean()


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write synthetic events for five listener cohorts (user_id % 5), with duplicates and nulls.

    Each cohort has its own twelve artists, with one per user held out of the pre-cutoff data.
    Cohort 0 skips every song, and cohort 1 churns early.
    """
    rows = []
    for user_id in range(100):
        cohort = user_id % 5
        for play_index in range(11 if cohort == 1 else 12):
            day_offset = (
                3
                if play_index == 11
                else -60 + (play_index if cohort == 1 else 5 * play_index)
            )
            listen = {
                "user_id": user_id,
                "session_id": 100 * user_id + play_index,
                "artist": f"{cohort}-{(user_id + play_index) % 12}",
                "ts": CUTOFF_MS + day_offset * DAY_MS,
                "duration": 5.0 if cohort == 0 else 200.0,
                "level": "paid" if cohort in (2, 3) else "free",
            }
            rows += [listen] * (3 if cohort > 2 else 1)
    rows_with_nulls = [
        {**rows[0], name: None} for name in ("user_id", "artist", "ts", "duration")
    ]
    event_rows = events(
        *rows, *rows_with_nulls, {"user_id": None, "artist": None, "ts": CUTOFF_MS}
    )
    logs = dict.fromkeys((LISTENS.name, PAGE_VIEWS.name), event_rows + event_rows[:50])
    return write_inputs(tmp_path_factory.mktemp("planted"), logs)


def test_recommends_held_out_artist(spark, planted_dir):
    top_recommendations = (
        queries.artist_recommendations(spark, planted_dir)
        .where("position = 1")
        .collect()
    )
    hits = [
        row.artist == f"{row.user_id % 5}-{(row.user_id + 11) % 12}"
        for row in top_recommendations
    ]
    assert len(hits) == 100
    assert sum(hits) >= 60


def test_skip_model_detects_synthetic_skips_and_scores_unknown_users(
    spark, planted_dir
):
    result = queries.skip_prediction(spark, planted_dir).toPandas()
    assert (result.session_id == 1).sum() == 1
    assert result.skip_probability.between(0, 1, inclusive="neither").all()
    assert area_under_roc(result.is_song_skipped, result.skip_probability) == 1


def test_churn_model_detects_synthetic_churners(spark, planted_dir):
    result = queries.user_churn_prediction(spark, planted_dir).toPandas()
    assert (result.churned == (result.user_id % 5 == 1)).all()
    assert area_under_roc(result.churned, result.churn_probability) == 1


def test_segments_match_synthetic_cohorts(spark, planted_dir):
    result = queries.listener_segments(spark, planted_dir).toPandas()
    assert result.segment.nunique() == 5
    assert (result.groupby(result.user_id % 5).segment.nunique() == 1).all()


@pytest.mark.parametrize(("scale", "gain"), [("sf0.01", 1.0), ("sf0.1", 1.5)])
def test_recommendations_beat_popularity_baseline(spark, data_root, scale, gain):
    input_dir = str(data_root / scale)
    listens = (
        read_log(spark, input_dir, LISTENS)
        .select("user_id", "artist", "ts")
        .dropna()
        .collect()
    )
    train_pairs = {(user, artist) for user, artist, ts in listens if ts < CUTOFF_MS}
    holdout_pairs = {(user, artist) for user, artist, ts in listens if ts >= CUTOFF_MS}
    listener_counts = pd.Series([artist for _, artist in train_pairs]).value_counts()
    ranked_artists = sorted(
        listener_counts.index, key=lambda artist: (-listener_counts[artist], artist)
    )
    users = {user for user, _ in train_pairs}
    baseline_pairs = {
        (user, artist)
        for user in users
        for artist in [
            name for name in ranked_artists if (user, name) not in train_pairs
        ][:10]
    }

    result = (
        queries.artist_recommendations(spark, input_dir)
        .toPandas()
        .sort_values("position")
    )
    recommended_pairs = set(zip(result.user_id, result.artist, strict=True))
    assert len(recommended_pairs) == len(result) == 10 * len(users)
    assert not recommended_pairs & train_pairs
    assert set(result.position) == set(range(1, 11))
    assert result.groupby("user_id").score.is_monotonic_decreasing.all()
    assert len(recommended_pairs & holdout_pairs) > gain * len(
        baseline_pairs & holdout_pairs
    )


def test_recommendations_are_independent_of_holdout_rows_and_partitioning(
    spark, data_dir
):
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    train_df = read_log(no_aqe_session, data_dir, LISTENS).where(col("ts") < CUTOFF_MS)
    assert_same_rows(
        recommend_artists(train_df.repartition(3)),
        queries.artist_recommendations(spark, data_dir),
    )


def test_recommends_all_unplayed_artists_when_few_remain(spark):
    plays = [{"user_id": 1, "artist": name} for name in "abc"] + [
        {"user_id": 2, "artist": "a"}
    ]
    train_df = make_event_log(
        spark, LISTENS, *plays, {"user_id": None, "artist": "d"}, {"artist": None}
    )
    recommendations_df = recommend_artists(train_df).select(
        "user_id", "position", "artist"
    )
    assert to_sorted_rows(recommendations_df) == [(2, 1, "b"), (2, 2, "c")]


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.55), ("sf0.1", 0.63)])
def test_skip_predictions_meet_min_auc_and_beat_baseline_log_loss(
    spark, data_root, scale, least_area
):
    result = queries.skip_prediction(spark, str(data_root / scale)).toPandas()
    y_true = result.is_song_skipped
    y_prob = result.skip_probability
    assert y_prob.between(0, 1, inclusive="neither").all()
    assert area_under_roc(y_true, y_prob) >= least_area
    assert log_loss(y_true, y_prob) < log_loss(y_true, y_true.mean())


def test_skip_predictions_do_not_leak_holdout_durations(spark, data_dir):
    plays_df = to_plays(read_log(spark, data_dir, LISTENS))
    masked_duration = when(col("ts") < CUTOFF_MS, col("duration")).otherwise(1.0)
    assert_same_rows(
        predict_skips(plays_df.withColumn("duration", masked_duration), CUTOFF).drop(
            "is_song_skipped"
        ),
        predict_skips(plays_df, CUTOFF).drop("is_song_skipped"),
    )


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.58), ("sf0.1", 0.66)])
def test_churn_predictions_meet_min_auc(spark, data_root, scale, least_area):
    result = queries.user_churn_prediction(spark, str(data_root / scale)).toPandas()
    assert result.churn_probability.between(0, 1).all()
    assert area_under_roc(result.churned, result.churn_probability) >= least_area


def test_churn_predictions_ignore_events_after_cutoff(spark, data_dir):
    views_df = read_log(spark, data_dir, PAGE_VIEWS)
    assert_same_rows(
        predict_churn(views_df.where(col("ts") < CUTOFF_MS), CUTOFF).drop("churned"),
        predict_churn(views_df, CUTOFF).drop("churned"),
    )


def test_churn_label_requires_no_events_within_28_days_after_cutoff(spark):
    return_times = {1: T0, 2: T0 + 28 * DAY_MS - 1, 3: T0 + 28 * DAY_MS}
    rows = [
        {"user_id": user, "ts": ts}
        for user, return_ts in return_times.items()
        for ts in (T0 - 1, return_ts)
    ]
    views_df = make_event_log(spark, PAGE_VIEWS, *rows, {"user_id": 4, "ts": T0})
    assert to_sorted_rows(predict_churn(views_df, MIDNIGHT)) == [
        (1, 0, 0.5),
        (2, 0, 0.5),
        (3, 1, 0.5),
    ]
    assert predict_churn(views_df, MIDNIGHT - timedelta(1)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    result = queries.listener_segments(spark, str(data_root / scale)).toPandas()
    features = result[list(FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == result.segment).mean() >= 0.9
    assert (
        sq_distances[result.index, result.segment].sum()
        <= (scaled_features**2).to_numpy().sum() / 2
    )


def test_features_and_segment_for_single_listener(spark):
    plays_df = make_event_log(
        spark,
        LISTENS,
        {"duration": 1.0},
        {"level": "paid", "artist": "Another"},
        {"level": None, "artist": None},
        {},
        {"user_id": None},
    )
    assert_same_rows(
        listener_features(plays_df), [(7, np.log(4).item(), 0.25, 0.25, 0.5)]
    )
    assert to_sorted_rows(segment_listeners(plays_df).select("segment")) == [(0,)]
