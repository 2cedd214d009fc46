"""Predict what each user will do in the two weeks after a cutoff.

A logistic regression learns from the users as they were two weeks before the cutoff and what they
did next. It then scores the users as they are at the cutoff. Events from the cutoff on supply only
the actual outcome that is reported beside each score.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    log1p,
    unix_date,
    unix_seconds,
    when,
)

from eventstrata.functions.dates import DAY
from eventstrata.functions.values import sum_or_zero
from eventstrata.operators.engagement import user_days, filter_user_events
from eventstrata.runtime import materialise

HORIZON_DAYS = 14

# The ridge penalty weighs as much as this many users, so it fades as the data grow.
PRIOR_USERS = 5

# Each step of the fit is a job of its own, which tasks with fewer users only slow down.
_USERS_PER_TASK = 200_000

# Scores keep this distance from 0 and 1.
_PROBABILITY_EPSILON = 1e-6


def purchase_propensity(bronze: DataFrame, cutoff: date) -> DataFrame:
    """Each known user's chance (`score`) of buying, and whether they `purchased`."""
    users = _build_snapshots(bronze, cutoff).withColumn(
        "outcome", col("later_purchases") > 0
    )
    return _train_and_score(users).toDF("user_id", "score", "purchased")


def churn_risk(bronze: DataFrame, cutoff: date) -> DataFrame:
    """Each recently active user's `risk` of going silent, and whether they `churned`."""
    active = _build_snapshots(bronze, cutoff).filter(col("recent_events") > 0)
    users = active.withColumn("outcome", col("later_events") == 0)
    return _train_and_score(users).toDF("user_id", "risk", "churned")


def _build_snapshots(bronze: DataFrame, cutoff: date) -> DataFrame:
    """Each user's totals before and after the training cutoff, and the same for the real one."""
    training_cutoff = cutoff - timedelta(days=HORIZON_DAYS)
    age = datediff("cutoff", "event_date")
    past = age > 0
    recent = age.between(1, HORIZON_DAYS)
    later = age.between(1 - HORIZON_DAYS, 0)

    def total(name: str, period: Column) -> Column:
        return sum_or_zero(when(period, col(name)))

    last_seen = unix_seconds(F.max(when(past, col("last_ts")))) / DAY
    return (
        user_days(filter_user_events(bronze))
        .withColumn("cutoff", explode(lit([training_cutoff, cutoff])))
        .groupBy("user_id", "cutoff")
        .agg(
            total("row_count", past).alias("events"),
            total("purchases", past).alias("purchases"),
            count_if(past).alias("days"),
            total("row_count", recent).alias("recent_events"),
            total("purchases", recent).alias("recent_purchases"),
            count_if(recent).alias("recent_days"),
            (unix_date("cutoff") - last_seen).alias("idle_days"),
            total("row_count", later).alias("later_events"),
            total("purchases", later).alias("later_purchases"),
        )
        .filter(col("events") > 0)
        .withColumn("is_training", col("cutoff") == training_cutoff)
    )


def _with_features(users: DataFrame, recent_share: float) -> DataFrame:
    """Add the feature vector.

    The history behind the real cutoff is longer than that behind the training one. Lifetime
    totals are made comparable by the share of all users' events that is recent.
    """
    figures = [
        *(col(name) * recent_share for name in ("events", "purchases", "days")),
        *map(col, ("recent_events", "recent_purchases", "recent_days", "idle_days")),
        # Visits missed at the user's usual pace: silence says more about a regular.
        col("idle_days") * col("days") * recent_share / HORIZON_DAYS,
    ]
    return users.withColumn("features", array_to_vector(array(*map(log1p, figures))))


def _train_and_score(users: DataFrame) -> DataFrame:
    users = materialise(users, "user-snapshots").withColumn(
        "label", col("outcome").cast("int")
    )
    training = users.filter("is_training")
    current = users.filter(~col("is_training"))
    size, positives, share_then = _compute_summary_stats(training)
    if 0 < positives < size:
        learner = LogisticRegression(regParam=PRIOR_USERS / size, tol=1e-5)
        tasks = size // _USERS_PER_TASK + 1
        model = learner.fit(_with_features(training.coalesce(tasks), share_then))
        *_, share_now = _compute_summary_stats(current)
        current = model.transform(_with_features(current, share_now))
        score = vector_to_array(col("probability"))[1]
    else:
        score = lit((positives + 1) / (size + 2))
    bounded = least(
        greatest(score, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return current.select("user_id", bounded, "outcome")


def _compute_summary_stats(users: DataFrame) -> tuple[int, int, float]:
    recent_share = (sum_or_zero("recent_events") + 1) / (sum_or_zero("events") + 1)
    return users.agg(count("*"), count_if("outcome"), recent_share).first()
