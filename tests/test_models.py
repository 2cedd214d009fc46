"""Tests that models outperform baselines on held-out data and handle edge-case input."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from eventstrata.models import outcomes
from eventstrata.models.forecast import forecast_volume
from eventstrata.models.outliers import detect_outlier_accounts
from eventstrata.models.segments import segment_users
from eventstrata.operators.ranks import with_rank
from eventstrata.plans import predictions
from eventstrata.plans.inputs import Inputs
from eventstrata.plans.predictions import OUTCOME_CUTOFF
from eventstrata.plans.sql_terms import SILVER, USER_EVENTS, aggregate_activity
from tests.builders import (
    at,
    bronze_rows,
    event,
    make_df,
    march,
    get_physical_plan,
    collect_rows,
)
from tests.compare import run_duckdb_query

USER_FEATURES_SQL = f"""
SELECT user_id, count(*) FILTER (day < 0 AND event_type = 'PURCHASE') AS earlier_purchases,
       -epoch(max(event_ts) FILTER (day < 0)) AS idleness,
       bool_or(day BETWEEN -14 AND -1) AS is_recent,
       count(*) FILTER (day BETWEEN 0 AND 13 AND event_type = 'PURCHASE') > 0 AS buys,
       count(*) FILTER (day BETWEEN 0 AND 13) = 0 AS leaves
FROM (SELECT *, event_date - DATE '{OUTCOME_CUTOFF}' AS day FROM {USER_EVENTS})
GROUP BY 1 HAVING min(day) < 0"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(params=["awkward", "empty"])
def odd_folder(request, awkward_data, empty_data):
    return awkward_data if request.param == "awkward" else empty_data


def index_by_user(table) -> pd.DataFrame:
    return table.to_pandas().set_index("user_id").sort_index()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def log_loss(probabilities, labels: pd.Series) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def assert_beats_baselines(
    probabilities: pd.Series, labels: pd.Series, baseline_scores: pd.Series
) -> None:
    assert probabilities.between(0, 1, inclusive="neither").all()
    assert (
        area_under_curve(probabilities, labels)
        >= area_under_curve(baseline_scores, labels) - 0.02
    )
    assert log_loss(probabilities, labels) < log_loss(labels.mean(), labels)


def test_purchase_propensity(spark, folder):
    reference = index_by_user(run_duckdb_query(folder, USER_FEATURES_SQL))
    result = index_by_user(predictions.purchase_propensity(spark, folder).toArrow())
    assert result.purchased.equals(reference.buys)
    assert_beats_baselines(result.score, reference.buys, reference.earlier_purchases)


def test_churn_risk(spark, folder):
    reference = index_by_user(run_duckdb_query(folder, USER_FEATURES_SQL)).query(
        "is_recent"
    )
    result = index_by_user(predictions.churn_risk(spark, folder).toArrow())
    assert result.churned.equals(reference.leaves)
    assert_beats_baselines(result.risk, reference.leaves, reference.idleness)


@pytest.mark.parametrize("predict", [outcomes.purchase_propensity, outcomes.churn_risk])
def test_scores_ignore_events_on_or_after_cutoff(spark, data_root, predict):
    history_df = Inputs(spark, str(data_root / "sf0.01")).history()
    full_history_scores, pre_cutoff_scores = (
        {row[0]: row[1] for row in collect_rows(predict(events_df, OUTCOME_CUTOFF))}
        for events_df in (
            history_df,
            history_df.where(col("event_date") < OUTCOME_CUTOFF),
        )
    )
    assert full_history_scores == pytest.approx(pre_cutoff_scores, abs=1e-6)


@pytest.mark.parametrize(
    "query", [predictions.purchase_propensity, predictions.churn_risk]
)
def test_scores_are_probabilities_on_edge_case_data(spark, odd_folder, query):
    assert all(0 < score < 1 for _, score, _ in collect_rows(query(spark, odd_folder)))


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    daily_activity = run_duckdb_query(
        folder, f"FROM {aggregate_activity(SILVER)}"
    ).to_pylist()
    event_counts = {
        (row["country"], row["event_date"]): row["total_events"]
        for row in daily_activity
    }
    result = collect_rows(predictions.daily_activity_forecast(spark, folder))
    known_countries = {
        country for country, day in event_counts if day < predictions.FORECAST_FROM
    }
    assert (
        result.total() == len({row[:2] for row in result}) == 7 * len(known_countries)
    )
    error = baseline_error = 0
    for country, day, forecast, actual in result:
        assert actual == event_counts.get((country, day), 0)
        error += abs(forecast - actual)
        baseline_error += abs(
            event_counts.get((country, day - timedelta(7)), 0) - actual
        )
    assert error <= baseline_error


def test_forecast_preserves_weekly_seasonality_and_ignores_spikes_and_future_data(
    spark,
):
    def get_base_volume(day):
        return 30 if march(day).weekday() > 4 else 10

    multipliers = {26: 5, 29: 100}
    rows = [
        (march(day), "FR", get_base_volume(day) * multipliers.get(day, 1))
        for day in range(1, 30)
    ]
    volume_df = make_df(
        spark, rows, "event_date date, country string, total_events bigint"
    )
    result = collect_rows(
        forecast_volume(volume_df, march(29)).where("event_date < '2026-04-03'")
    )
    assert [row[2:] for row in sorted(result)] == [(30, 3000), *(4 * [(10, 0)])]


def test_forecasts_are_finite_on_edge_case_data(spark, odd_folder):
    result = collect_rows(
        predictions.daily_activity_forecast(spark, odd_folder), "forecast_events"
    )
    assert all(0 <= forecast < np.inf for (forecast,) in result)


def test_imputation_beats_median_baseline(spark, folder):
    query = "SELECT median(value) FROM stored_events WHERE event_type = 'PURCHASE' AND value > 0"
    median = run_duckdb_query(folder, query)[0][0].as_py()
    result = predictions.purchase_value_imputation(spark, folder).toArrow().to_pandas()
    assert result.filled_value.equals(result.value.fillna(result.estimate))
    observed = result[result.value > 0]
    error, baseline_error = (
        np.log(x / observed.value).abs().mean() for x in (observed.estimate, median)
    )
    assert error <= 0.85 * baseline_error


@pytest.mark.usefixtures("as_if_large")
def test_every_raw_purchase_gets_an_estimate(spark, odd_folder):
    purchases = run_duckdb_query(
        odd_folder, "FROM raw_events WHERE upper(event_type) = 'PURCHASE'"
    )
    result = collect_rows(
        predictions.purchase_value_imputation(spark, odd_folder), "estimate"
    )
    assert result.total() == purchases.num_rows
    assert all(0 < estimate < np.inf for (estimate,) in result)


def test_segments_converge_and_beat_activity_quintiles_on_inertia(spark, folder):
    users = index_by_user(predictions.user_segments(spark, folder).toArrow())
    totals_sql = f"""SELECT user_id, count(*) AS event_count, count(DISTINCT event_date) AS active_days,
                 count(*) FILTER (event_type = 'PURCHASE') AS purchases
                 FROM {USER_EVENTS} GROUP BY 1"""
    assert users.drop(columns="segment").equals(
        index_by_user(run_duckdb_query(folder, totals_sql))
    )

    log_features = np.log1p(users.drop(columns="segment"))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(users.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.98

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    quintiles = (users.event_count.rank(method="first") - 1) * 5 // len(users)
    assert compute_inertia(users.segment) <= compute_inertia(quintiles)


@pytest.mark.parametrize("counts", [[], [1], [2, 2], [1, 1, 9]])
def test_segmentation_handles_fewer_points_than_clusters(spark, counts):
    rows = [
        event("e", at(1), user=f"u{n}")
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    result = collect_rows(
        segment_users(bronze_rows(spark, *rows)), "event_count", "segment"
    )
    assert result.total() == len(counts)
    assert sorted(result) == [(count, n) for n, count in enumerate(sorted(set(counts)))]


def test_injected_outlier_accounts_rank_in_top_ten(spark, data_root):
    def make_user_events(user, days, offset_seconds, **fields):
        timestamps = (
            at(day) + timedelta(seconds=offset)
            for day in days
            for offset in offset_seconds
        )
        return [event(None, ts, user=user, **fields) for ts in timestamps]

    outlier_events = [
        *make_user_events("script", range(1, 15), range(40), kind="SEARCH"),
        *make_user_events(
            "refunder", range(1, 9), [0, 300], kind="PURCHASE", value=-30.0
        ),
        *make_user_events(
            "big spender", range(1, 9), [0, 300], kind="PURCHASE", value=90_000.0
        ),
    ]
    history_df = Inputs(spark, str(data_root / "sf0.01")).history()
    ranked_df = detect_outlier_accounts(
        history_df.unionByName(bronze_rows(spark, *outlier_events))
    )
    top_ten = ranked_df.orderBy("rank").limit(10).collect()
    assert [row.rank for row in top_ten] == list(range(1, 11))
    assert [row.score for row in top_ten] == sorted(
        (row.score for row in top_ten), reverse=True
    )
    traits = {row.user_id: row.main_trait for row in top_ten}
    assert traits.keys() >= {"script", "refunder", "big spender"}
    assert (traits["refunder"], traits["big spender"]) == (
        "refund_share",
        "typical_amount",
    )


def test_outlier_detection_flags_all_bots_and_ranks_every_account(spark, data_root):
    bot_events = [
        event(
            None, at(day) + timedelta(seconds=second), user=f"script {n}", kind="SEARCH"
        )
        for n in range(150)
        for day in (1, 2)
        for second in range(30 + n % 20)
    ]
    history_df = Inputs(spark, str(data_root / "sf0.01")).history()
    ranked_df = detect_outlier_accounts(
        history_df.unionByName(bronze_rows(spark, *bot_events))
    )
    assert "SinglePartition" not in get_physical_plan(ranked_df)
    result = ranked_df.toPandas()
    is_bot = result.user_id.str.startswith("script ")
    assert result.flagged[is_bot].sum() == 150
    assert result.flagged[~is_bot].mean() < 0.1
    assert (result["rank"] == result.score.rank(method="min", ascending=False)).all()


@pytest.mark.usefixtures("as_if_large")
def test_ranks_are_global_across_range_partitions(spark):
    scores_df = make_df(spark, [(n // 3 / 7,) for n in range(300)], "score double")
    assert collect_rows(with_rank(scores_df, "score")) == {
        (298 - 3 * n, n / 7): 3 for n in range(100)
    }


def test_account_scores_are_finite_on_edge_case_data(spark, odd_folder):
    result = collect_rows(
        predictions.unusual_account_detection(spark, odd_folder), "score"
    )
    assert all(0 <= score < np.inf for (score,) in result)
