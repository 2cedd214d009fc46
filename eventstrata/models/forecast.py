"""Forecast daily event volume per country."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    floor,
    inline,
    lit,
    percentile,
    struct,
    try_divide,
    weekday,
)

from eventstrata.operators.volume import fill_missing_dates

HALF_LIFE_DAYS = 21

# Scales decay weights to integers, from about this value at age 0 down to a minimum of 1.
_FULL_WEIGHT = 10_000


def forecast_volume(
    volume: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Return forecast and actual event counts for `horizon_days` days from `start_date`.

    `volume` has `total_events` per date and country; the forecast uses only earlier dates. It is
    the typical total for the weekday times the country's typical share. Pooling weekly seasonality
    stabilises small countries. Both factors are recency-weighted medians, so they are robust to
    one-off sales and outages.
    """
    history = fill_missing_dates(volume.filter(col("event_date") < start_date))
    totals = history.groupBy("event_date").agg(F.sum("total_events").alias("total"))
    by_weekday = totals.rollup(weekday("event_date")).agg(
        _recency_weighted_median(col("total"), start_date)
    )
    median_totals = dict(by_weekday.collect())

    daily_total = F.sum("total_events").over(Window.partitionBy("event_date"))
    shares = (
        history.withColumn("share", try_divide("total_events", daily_total))
        .groupBy("country")
        .agg(
            coalesce(
                _recency_weighted_median(col("share"), start_date), lit(0.0)
            ).alias("share")
        )
    )

    def forecast_day(day: date) -> Column:
        total = median_totals.get(day.weekday(), median_totals.get(None, 0.0))
        forecast = col("share") * total
        return struct(lit(day).alias("event_date"), forecast.alias("forecast_events"))

    forecasts = array(
        *(
            forecast_day(start_date + timedelta(offset))
            for offset in range(horizon_days)
        )
    )
    actuals = volume.select(
        "country", "event_date", col("total_events").alias("actual_events")
    )
    return (
        shares.select("country", inline(forecasts))
        .join(actuals, ["country", "event_date"], "left")
        .fillna({"actual_events": 0})
    )


def _recency_weighted_median(metric: Column, as_of_date: date) -> Column:
    age_days = datediff(lit(as_of_date), "event_date")
    weight = floor(_FULL_WEIGHT * F.pow(0.5, age_days / HALF_LIFE_DAYS)) + 1
    return percentile(metric, 0.5, weight)
