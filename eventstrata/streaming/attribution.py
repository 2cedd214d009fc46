"""Last-click attribution for purchases, with support for late-arriving clicks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DateType, StringType, TimestampType

from eventstrata.functions.dates import MINUTE, is_within_seconds
from eventstrata.functions.values import is_non_empty
from eventstrata.operators.dedup import deduplicate_by_key, normalise_events
from eventstrata.operators.engagement import filter_user_events
from eventstrata.operators.merge import find_new_rows
from eventstrata.operators.skew import prefilter_by_keys
from eventstrata.operators.timelines import as_of_join
from eventstrata.runtime import materialise
from eventstrata.schemas import BRONZE_SCHEMA, CLICK, PURCHASE, build_schema
from eventstrata.sources.table import (
    DatedTable,
    Dates,
    collect_distinct_dates,
    build_date_filter,
)
from eventstrata.streaming.runner import StreamingJob

LOOKBACK_SECONDS = 30 * MINUTE

_TOUCHPOINT_SCHEMA = build_schema(
    *(column for column in BRONZE_SCHEMA if column.name != "value")
)

_ATTRIBUTION_SCHEMA = build_schema(
    purchase_id=StringType(),
    user_id=StringType(),
    purchase_ts=TimestampType(),
    click_id=StringType(),
    click_ts=TimestampType(),
    event_date=DateType(),
)


def attribute_last_click(purchases_df: DataFrame, clicks_df: DataFrame) -> DataFrame:
    """Attribute each purchase to the user's last click within the 30-minute lookback window.

    The click columns are null if there is no match. Timestamp ties go to the highest click id.
    """
    joined_df = as_of_join(
        purchases_df.select("user_id", "event_ts", "event_id", "event_date"),
        clicks_df.select("user_id", "event_ts", "event_id"),
        "user_id",
        "event_ts",
    )
    click = when(
        is_within_seconds(LOOKBACK_SECONDS, "state.event_ts", "event_ts"), col("state")
    )
    return joined_df.select(
        col("event_id").alias("purchase_id"),
        "user_id",
        col("event_ts").alias("purchase_ts"),
        click["event_id"].alias("click_id"),
        click["event_ts"].alias("click_ts"),
        "event_date",
    )


class ClickAttribution:
    """Incrementally maintains the last-click attribution of each distinct purchase.

    Clicks and purchases are stored by date in `touches`. A micro-batch recomputes attribution only
    for its own users, on each of its event dates and the next day, and appends the changed rows.
    An attribution only ever moves to a later click, so the row with the latest click is current.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.touches = DatedTable(spark, f"{root}/touches", _TOUCHPOINT_SCHEMA)
        self._credits = DatedTable(spark, f"{root}/credits", _ATTRIBUTION_SCHEMA)
        self._checkpoint = f"{root}/checkpoint"

    def job(self, events_df: DataFrame) -> StreamingJob:
        """Build the streaming job."""
        return StreamingJob(
            events_df, lambda batch_df, _: self.absorb(batch_df), self._checkpoint
        )

    def absorb(self, batch_df: DataFrame) -> None:
        """Process one micro-batch."""
        event_type = col("event_type")
        valid_df = normalise_events(
            filter_user_events(batch_df).filter(is_non_empty("event_id"))
        )
        touchpoints_df = valid_df.filter(event_type.isin(CLICK, PURCHASE)).select(
            _TOUCHPOINT_SCHEMA.names
        )
        touchpoints_df = materialise(touchpoints_df, "touches")
        event_dates = collect_distinct_dates(touchpoints_df)
        user_ids_df = touchpoints_df.select("user_id")
        self.touches.append(
            find_new_rows(touchpoints_df, self.touches.read(event_dates))
        )
        # A click shortly before midnight can be attributed a purchase on the next day.
        affected_dates = event_dates | _shift_dates(event_dates, 1)
        history_df = prefilter_by_keys(
            self.touches.read(affected_dates | _shift_dates(event_dates, -1)),
            user_ids_df,
        )
        purchases_df = history_df.filter(
            (event_type == PURCHASE) & build_date_filter(affected_dates)
        )
        attributed_df = materialise(
            attribute_last_click(purchases_df, history_df.filter(event_type == CLICK)),
            "credits",
        )
        self._credits.append(
            find_new_rows(
                attributed_df,
                prefilter_by_keys(self._credits.read(affected_dates), user_ids_df),
            )
        )

    def credits(self, dates: Dates | None = None) -> DataFrame:
        """Return each distinct purchase in `dates` (default: all) with its attributed click, if any."""
        purchase_key = ["purchase_id", "user_id", "purchase_ts"]
        return deduplicate_by_key(
            self._credits.read(dates), purchase_key, ["click_ts", "click_id"]
        )


def _shift_dates(dates: Dates, days: int) -> Dates:
    ordinals = (day.toordinal() + days for day in dates)
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}
