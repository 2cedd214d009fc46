"""Jobs that repair data already stored in the lake."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from eventstrata.jobs.lake import Lake
from eventstrata.operators.dedup import clean_events
from eventstrata.operators.enrich import refresh_user_columns, user_changes
from eventstrata.operators.quarantine import repair_quarantined_events
from eventstrata.operators.sizes import fits_broadcast
from eventstrata.runtime import materialise
from eventstrata.schemas import REPLAYED_FIELD
from eventstrata.sources.events import DEFAULT_EVENT_FORMAT, EventFormat
from eventstrata.sources.table import DatedTable, Dates, collect_distinct_dates


def backfill(lake: Lake, users: DataFrame, start: date, end: date) -> None:
    """Rebuild silver and gold from bronze for the dates `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"the last day, {end}, is before the first, {start}")
    lake.rebuild(
        {start + timedelta(days) for days in range((end - start).days + 1)}, users
    )


def replay_quarantine(
    quarantine: DatedTable,
    lake: Lake,
    dates: Dates | None = None,
    form: EventFormat = DEFAULT_EVENT_FORMAT,
) -> Dates:
    """Merge repairable records for `dates` (default: all) into bronze; return the affected dates.

    Merged rows are flagged as `replayed`. Every line stays in quarantine as an audit trail of the
    original input.
    """
    batch = clean_events(
        repair_quarantined_events(quarantine.read(dates), form), form.zone
    )
    return lake.merge(batch.withColumn(REPLAYED_FIELD.name, lit(True)))


def reenrich(
    silver: DatedTable,
    users: DataFrame,
    publish: Callable[[DataFrame, Dates], None] | None = None,
) -> DataFrame:
    """Apply corrected user attributes to the silver table and return the changed rows.

    Only date partitions with a changed row are rewritten. `publish` (e.g. `Lake.publish`) receives
    their new rows first, because a job restarted after silver is updated would detect no changes.
    """
    # Materialise the changes first, since the rewrite replaces the files they are computed from.
    changes = materialise(user_changes(silver.read(), users), "user-changes")
    dates = collect_distinct_dates(changes)
    if dates:
        refreshed_df = refresh_user_columns(silver.read_evolved(dates), users)
        if publish:
            publish(refreshed_df, dates)
        silver.replace(refreshed_df, grouped=fits_broadcast(users))
    return changes
