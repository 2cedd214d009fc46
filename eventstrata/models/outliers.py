"""Rank accounts by how anomalous their behaviour is.

Each account has features for timing, event mix and amounts. Its score is the Mahalanobis distance
under the fitted mean and covariance, which also detects unusual combinations of individually
normal features. The fit is initialised from medians and quartiles, then repeated without the
distant accounts, so that even a large group of outliers can't inflate the covariance and mask
itself.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
)

from eventstrata.functions.dates import HOUR, MINUTE, time_bucket
from eventstrata.functions.values import is_finite, is_purchase, sum_or_zero
from eventstrata.operators.engagement import filter_user_events
from eventstrata.operators.ranks import with_rank
from eventstrata.runtime import materialize
from eventstrata.schemas import CLICK, VIEW

FEATURE_COLUMNS = (
    "events_per_day",
    "busiest_minute",
    "hours_per_day",
    "same_hour_share",
    "view_share",
    "click_share",
    "purchase_share",
    "refund_share",
    "typical_amount",
    "largest_amount",
)

# About three times a typical account's distance, since normal accounts are heavy-tailed too.
OUTLIER_THRESHOLD = 10.0

# Refits exclude accounts beyond this distance, which also drops borderline outliers.
MAX_INLIER_SCORE = 6.0
NUM_REFITS = 2

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Pseudo-count that smooths the shares and means of low-activity accounts towards the average.
PRIOR_EVENTS = 10

# Regularisation added to the covariance diagonal, as a fraction of each feature's overall variance.
_VARIANCE_FLOOR = 0.05


def detect_outlier_accounts(
    bronze: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return each account's `rank`, `score` and `main_trait`, `flagged` at or above `threshold`."""
    ranked = with_rank(score_accounts(bronze), "score")
    return ranked.withColumn("flagged", col("score") >= threshold)


def score_accounts(bronze: DataFrame) -> DataFrame:
    """Return each account's outlier `score` and the feature with the largest absolute z-score."""
    accounts = materialize(
        _add_features(materialize(_aggregate_account_activity(bronze)))
    )
    variance_floor = np.diag(
        _VARIANCE_FLOOR * _compute_moments(accounts)[1].diagonal() + 1e-12
    )
    quartiles = accounts.approxQuantile(list(FEATURE_COLUMNS), [0.25, 0.5, 0.75], 0.001)
    q1, centre, q3 = np.array([values or [0.0] * 3 for values in quartiles]).T
    covariance = np.diag(((q3 - q1) / _NORMAL_IQR) ** 2)
    for _ in range(NUM_REFITS):
        scored = accounts.withColumn(
            "score", _mahalanobis_distance(centre, covariance + variance_floor)
        )
        max_score = max(
            [MAX_INLIER_SCORE, *scored.approxQuantile("score", [0.5], 0.001)]
        )
        centre, covariance = _compute_moments(scored.filter(col("score") <= max_score))

    stddevs = np.sqrt((covariance + variance_floor).diagonal())
    z_scores = (
        struct(
            (F.abs(col(feature) - mean) / stddev).alias("size"),
            lit(feature).alias("trait"),
        )
        for feature, mean, stddev in zip(
            FEATURE_COLUMNS, centre.tolist(), stddevs.tolist(), strict=True
        )
    )
    return accounts.select(
        "user_id",
        _mahalanobis_distance(centre, covariance + variance_floor).alias("score"),
        greatest(*z_scores)["trait"].alias("main_trait"),
        col("events").alias("event_count"),
        "active_days",
        "purchases",
    )


def _aggregate_account_activity(bronze: DataFrame) -> DataFrame:
    """Aggregate events by minute, then by day, then into one row of totals per account."""
    log_amount = when(
        is_purchase() & is_finite("value") & (col("value") > 0), log1p("value")
    )
    metrics = {
        "events": F.count("*"),
        "views": count_if(col("event_type") == VIEW),
        "clicks": count_if(col("event_type") == CLICK),
        "purchases": count_if(is_purchase()),
        "refunds": count_if(is_purchase() & (col("value") < 0)),
        "amounts": F.count(log_amount),
        "amount_total": sum_or_zero(log_amount),
    }
    per_minute = (
        filter_user_events(bronze)
        .groupBy("user_id", time_bucket("event_ts", MINUTE).alias("minute"))
        .agg(
            *(expr.alias(name) for name, expr in metrics.items()),
            F.max(log_amount).alias("largest"),
        )
        .withColumn("peak", col("events"))
    )
    rollup_aggs = [
        *(F.sum(name).alias(name) for name in metrics),
        *(F.max(name).alias(name) for name in ("peak", "largest")),
    ]
    hour = floor(col("minute") / (HOUR // MINUTE))
    # `hours` is a bitmask: bit n is set if the account was active in hour n of that day.
    hour_bit = call_function("shiftleft", lit(1), pmod(hour, lit(24)).cast("int"))
    per_day = per_minute.groupBy("user_id", floor(hour / 24)).agg(
        *rollup_aggs, bit_or(hour_bit).alias("hours")
    )
    active_days_by_hour = (F.sum(bit_get("hours", lit(h))) for h in range(24))
    return per_day.groupBy("user_id").agg(
        *rollup_aggs,
        F.sum(bit_count("hours")).alias("active_hours"),
        F.count("*").alias("active_days"),
        greatest(*active_days_by_hour).alias("days_at_usual_hour"),
    )


def _add_features(totals: DataFrame) -> DataFrame:
    ratios = {
        "same_hour_share": (col("days_at_usual_hour") - 1, col("active_hours") - 1),
        "view_share": (col("views"), col("events")),
        "click_share": (col("clicks"), col("events")),
        "purchase_share": (col("purchases"), col("events")),
        "refund_share": (col("refunds"), col("purchases")),
        "typical_amount": (col("amount_total"), col("amounts")),
    }
    means = (avg(try_divide(*ratio)).alias(name) for name, ratio in ratios.items())
    priors = totals.agg(*means, avg("largest").alias("largest")).fillna(0.0).first()
    return totals.withColumns(
        {
            "events_per_day": log(col("events") / col("active_days")),
            "busiest_minute": log("peak"),
            "hours_per_day": log(col("active_hours") / col("active_days")),
            "largest_amount": coalesce("largest", lit(priors.largest)),
            **{
                name: (numerator + PRIOR_EVENTS * priors[name])
                / (denominator + PRIOR_EVENTS)
                for name, (numerator, denominator) in ratios.items()
            },
        }
    )


def _compute_moments(accounts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of the features, or zeros if `accounts` is empty."""
    num_features = len(FEATURE_COLUMNS)
    rows, columns = np.triu_indices(num_features)
    products = (
        f"{FEATURE_COLUMNS[i]} * {FEATURE_COLUMNS[j]}"
        for i, j in zip(rows, columns, strict=True)
    )
    sum_exprs = (f"coalesce(sum({term}), 0)" for term in (*FEATURE_COLUMNS, *products))
    count, *totals = accounts.selectExpr("count(*)", *sum_exprs).first()
    moments = np.array(totals) / max(count, 1)
    centre = moments[:num_features]
    second_moments = np.zeros((num_features, num_features))
    second_moments[rows, columns] = second_moments[columns, rows] = moments[
        num_features:
    ]
    return centre, second_moments - np.outer(centre, centre)


def _mahalanobis_distance(centre: np.ndarray, covariance: np.ndarray) -> Column:
    """Return the Mahalanobis distance of each row's features from `centre`."""
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    offsets = [
        f"({feature} - {mean:.17e})"
        for feature, mean in zip(FEATURE_COLUMNS, centre, strict=True)
    ]
    components = (
        " + ".join(
            f"{weight:.17e} * {offset}"
            for weight, offset in zip(row, offsets)
            if weight
        )
        for row in whitening
    )
    return sqrt(F.expr(" + ".join(f"pow({component}, 2)" for component in components)))
