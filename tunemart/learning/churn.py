"""User churn prediction."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    log,
    log1p,
    try_divide,
    when,
)

from tunemart.functions.columns import all_not_null, flag
from tunemart.functions.epoch import epoch_day, to_millis
from tunemart.learning.classifier import fit_classifier
from tunemart.sources.folders import materialize
from tunemart.warehouse.events import is_paid


def predict_churn(
    events: DataFrame, cutoff: datetime, horizon_days: int = 28
) -> DataFrame:
    """Predict the churn probability of each user seen before ``cutoff``.

    Churn means no events in the horizon after the cutoff. The model is trained one horizon earlier,
    so all its labels are known by the cutoff. ``churned`` is the actual outcome, for evaluation.
    """
    # Days are relative to the cutoff: -1 is the last day before it.
    user_days = materialize(
        events.filter(all_not_null("user_id", "ts"))
        .groupBy("user_id", epoch_day(col("ts") - to_millis(cutoff)).alias("day"))
        .agg(count("*").alias("views"), count_if(is_paid()).alias("paid_views"))
    )
    train_df = _build_user_examples(
        user_days.filter(col("day") < 0), -horizon_days, horizon_days
    )
    feature_cols = train_df.drop("user_id", "churned").columns
    # The features are highly correlated, so they need strong regularization.
    probability = fit_classifier(train_df, feature_cols, "churned", regularization=0.1)
    return _build_user_examples(user_days, 0, horizon_days).select(
        "user_id", "churned", probability.alias("churn_probability")
    )


def _build_user_examples(
    user_days: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and churn labels for users seen before ``as_of_day``."""
    days_ago = as_of_day - col("day")
    is_past = days_ago > 0

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    engagement = {
        "recency": -log(F.min(when(is_past, days_ago))),
        "active_days": log1p(count_if(is_past)),
        "days_of_28": log1p(count_if(days_ago.between(1, 28))),
        "days_of_14": log1p(count_if(days_ago.between(1, 14))),
        "views_in_28": log1p(sum_if("views", days_ago.between(1, 28))),
        "paid_share": try_divide(
            sum_if("paid_views", is_past), sum_if("views", is_past)
        ),
    }
    users = user_days.groupBy("user_id").agg(
        flag(~bool_or(days_ago.between(1 - horizon_days, 0))).alias("churned"),
        *((-value).alias(f"low_{name}") for name, value in engagement.items()),
    )
    return users.filter(all_not_null("low_recency"))
