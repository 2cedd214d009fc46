"""Queries that train and apply models using historical events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventstrata.models import outcomes
from eventstrata.models.amounts import AmountModel
from eventstrata.models.forecast import forecast_volume
from eventstrata.models.outliers import detect_outlier_accounts
from eventstrata.models.segments import segment_users
from eventstrata.plans.inputs import Inputs

OUTCOME_CUTOFF = date(2026, 2, 16)
FORECAST_FROM = date(2026, 2, 23)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = OUTCOME_CUTOFF
) -> DataFrame:
    """Return each user's purchase probability and actual outcome for the 14 days from `cutoff`."""
    return outcomes.purchase_propensity(Inputs(spark, data_dir).history(), cutoff)


def churn_risk(
    spark: SparkSession, data_dir: str, cutoff: date = OUTCOME_CUTOFF
) -> DataFrame:
    """Return each recently active user's churn probability at `cutoff` and the actual outcome."""
    return outcomes.churn_risk(Inputs(spark, data_dir).history(), cutoff)


def daily_activity_forecast(
    spark: SparkSession, data_dir: str, first: date = FORECAST_FROM
) -> DataFrame:
    """Return forecast and actual daily event counts per country for the week starting `first`."""
    return forecast_volume(Inputs(spark, data_dir).daily_volume(), first)


def purchase_value_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming purchases, imputing missing amounts with predictions instead of zero."""
    inputs = Inputs(spark, data_dir)
    users = inputs.users()
    return AmountModel.fit(inputs.history(), users).fill(inputs.deliveries(), users)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity and purchase behaviour."""
    return segment_users(Inputs(spark, data_dir).history())


def unusual_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by deviation from the learned baseline behaviour and flag outliers."""
    return detect_outlier_accounts(Inputs(spark, data_dir).history())
