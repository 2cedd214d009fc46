"""Count stored rows that violate data quality rules the schema can't enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, create_map, explode, expr, lit

from eventstrata.schemas import UNKNOWN_COUNTRY

# Data quality rules for the silver layer: rule name -> SQL condition each row should satisfy.
SILVER_RULES = {
    "has_event_id": "event_id <> ''",
    "has_user_id": "user_id <> ''",
    "has_tidy_type": "event_type <> '' AND event_type = trim(event_type)",
    "has_finite_value": "abs(value) < double('inf')",
    "has_country": f"country <> '{UNKNOWN_COUNTRY}'",
    "is_not_before_signup": "days_since_signup IS NULL OR days_since_signup >= 0",
    "is_not_a_free_purchase": "NOT is_purchase OR value <> 0",
}


def count_rule_violations(
    df: DataFrame, rules: Mapping[str, str] = SILVER_RULES
) -> DataFrame:
    """Count violations per date and rule. A false or null condition counts as a violation.

    All rules are evaluated in a single scan, and each task shuffles only one row per date.
    """
    map_args = (
        item
        for name, condition in rules.items()
        for item in (lit(name), count_if(~expr(condition).eqNullSafe(True)))
    )
    return (
        df.groupBy("event_date")
        .agg(count("*").alias("row_count"), create_map(*map_args).alias("counts"))
        .select(
            "event_date", explode("counts").alias("rule", "violations"), "row_count"
        )
        .withColumn("violation_share", col("violations") / col("row_count"))
    )
