"""Song skip prediction."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    log,
    pmod,
    when,
    zeroifnull,
)

from tunemart.functions.columns import flag
from tunemart.functions.epoch import to_millis
from tunemart.functions.keys import EVENT
from tunemart.learning.classifier import fit_classifier
from tunemart.operators.joins import lookup_join
from tunemart.sources.folders import materialize
from tunemart.warehouse.events import is_skip

# Maps each historical skip rate feature to its grouping key.
_SKIP_RATE_FEATURES = {"user_habit": "user_id", "artist_habit": "artist"}
_FOLDS = 5
# Smooth each rate with this many pseudo-plays at the global rate to stabilise rare users and artists.
_PRIOR_PLAYS = 20


def predict_skips(plays: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on plays before ``cutoff`` and predict a ``skip_probability`` for the rest.

    The features are the historical skip rates of the play's user and artist.
    Training rows use out-of-fold rates, with folds assigned by session; otherwise the rates would
    leak each row's own label and the model would overfit.
    """
    is_past = col("ts") < to_millis(cutoff)
    labelled_df = materialize(
        plays.select(
            *EVENT,
            "user_id",
            "artist",
            flag(is_skip()).alias("is_song_skipped"),
            when(is_past, pmod(F.hash("session_id"), lit(_FOLDS))).alias("fold"),
        )
    )
    train_df = labelled_df.filter(isnotnull("fold"))
    global_rate = train_df.agg(
        (count_if(_is_skipped()) + 1) / (count("*") + 2)
    ).first()[0]

    features_df = labelled_df
    for name, key in _SKIP_RATE_FEATURES.items():
        fold_counts = train_df.groupBy(key).agg(
            _count_by_fold(lit(True)).alias("plays"),
            _count_by_fold(_is_skipped()).alias("skips"),
        )
        skips = _out_of_fold_count("skips") + _PRIOR_PLAYS * global_rate
        log_odds = log(skips / (_out_of_fold_count("plays") + _PRIOR_PLAYS - skips))
        features_df = (
            lookup_join(
                features_df,
                fold_counts,
                [key],
                skewed_like=labelled_df,
                spread_by=EVENT,
            )
            .withColumn(name, log_odds)
            .drop("plays", "skips")
        )

    probability = fit_classifier(
        features_df.filter(isnotnull("fold")),
        list(_SKIP_RATE_FEATURES),
        "is_song_skipped",
        regularization=0.01,
    )
    return features_df.filter(isnull("fold")).select(
        *EVENT, "is_song_skipped", probability.alias("skip_probability")
    )


def _is_skipped() -> Column:
    return col("is_song_skipped") == 1


def _count_by_fold(condition: Column) -> Column:
    return array(
        *(count_if(condition & (col("fold") == fold)) for fold in range(_FOLDS))
    )


def _out_of_fold_count(counts_col: str) -> Column:
    total = sum(get(counts_col, fold) for fold in range(_FOLDS))
    return zeroifnull(total) - zeroifnull(get(counts_col, "fold"))
