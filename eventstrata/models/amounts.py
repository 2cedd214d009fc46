"""Impute missing purchase amounts.

The log amount is modelled as a country mean plus a per-buyer offset. Each estimate is shrunk
towards its parent mean, more strongly for small samples (empirical Bayes), so a new user gets
their country's typical amount and a frequent buyer gets their own.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    var_samp,
)

from eventstrata.functions.values import country_or_unknown, is_finite
from eventstrata.operators.skew import join_dimension
from eventstrata.runtime import materialise
from eventstrata.schemas import PURCHASE

# Fraction of amounts winsorised in each tail, to limit the effect of amounts sent in cents.
TAIL_SHARE = 0.005

# Prior weight of the global mean in each country's estimate, as a number of buyers.
PRIOR_BUYERS = 2


@dataclass(frozen=True)
class AmountModel:
    """A fitted hierarchical model of log purchase amounts.

    Attributes:
        overall: the global mean of the per-buyer mean log amounts.
        prior_purchases: the prior weight of the country mean, as a number of purchases.
        countries: the smoothed mean log amount (`country_level`) per `country`.
        buyers: the purchase count (`own_purchases`) and mean log amount (`own_level`) per `user_id`.
    """

    overall: float
    prior_purchases: float
    countries: DataFrame
    buyers: DataFrame

    @classmethod
    def fit(cls, bronze: DataFrame, users: DataFrame) -> "AmountModel":
        """Fit the model on purchases with a finite, positive amount."""
        is_valid = (
            (col("event_type") == PURCHASE) & is_finite("value") & (col("value") > 0)
        )
        purchases = bronze.filter(is_valid).select(
            "user_id", log("value").alias("level")
        )
        bounds = purchases.approxQuantile(
            "level", [TAIL_SHARE, 1 - TAIL_SHARE], TAIL_SHARE / 10
        )
        lower, upper = bounds or (0.0, 0.0)
        winsorised = least(greatest("level", lit(lower)), lit(upper))
        buyers = materialise(
            purchases.groupBy("user_id").agg(
                count("*").alias("own_purchases"),
                avg(winsorised).alias("own_level"),
                var_samp(winsorised).alias("variance"),
            ),
            "buyers",
        )

        # The variance of buyer means is the true between-buyer variance plus sampling variance.
        within_var = avg("variance")
        between_var = var_samp("own_level") - within_var * avg(1 / col("own_purchases"))
        global_mean, prior_purchases = buyers.agg(
            coalesce(avg("own_level"), lit(0.0)),
            coalesce(within_var / greatest(between_var, lit(1e-6)), lit(1.0)),
        ).first()

        country_mean = (F.sum("own_level") + PRIOR_BUYERS * global_mean) / (
            count("*") + PRIOR_BUYERS
        )
        enriched_buyers = buyers.join(
            users.select("user_id", "country"), "user_id", "left"
        )
        by_country = enriched_buyers.groupBy(country_or_unknown().alias("country"))
        countries = materialise(
            by_country.agg(country_mean.alias("country_level")), "country-levels"
        )
        return cls(global_mean, prior_purchases, countries, buyers.drop("variance"))

    def fill(self, raw_events: DataFrame, users: DataFrame) -> DataFrame:
        """Return each raw purchase with an `estimate` and a `filled_value` that imputes nulls."""
        columns = ["event_id", "user_id", "event_ts", "value"]
        purchases = raw_events.filter(F.upper("event_type") == PURCHASE).select(columns)
        profiles = users.select("user_id", "country").join(
            self.buyers, "user_id", "full"
        )
        enriched = join_dimension(purchases, profiles, "user_id").withColumn(
            "country", country_or_unknown()
        )

        prior_mean = coalesce("country_level", lit(self.overall))
        weight = col("own_purchases") / (col("own_purchases") + self.prior_purchases)
        estimate = exp(
            prior_mean + coalesce(weight * (col("own_level") - prior_mean), lit(0.0))
        )
        return (
            join_dimension(enriched, self.countries, "country")
            .select(*columns, estimate.alias("estimate"))
            .withColumn("filled_value", coalesce("value", "estimate"))
        )
