"""Input data and setup helpers shared across queries."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventstrata.jobs.lake import Lake
from eventstrata.operators.dedup import clean_events, with_event_date
from eventstrata.operators.engagement import user_days
from eventstrata.operators.enrich import enrich, enrich_user_days
from eventstrata.operators.quarantine import get_quarantine_table
from eventstrata.operators.users import apply_updates, user_dimension
from eventstrata.operators.volume import daily_volume
from eventstrata.runtime import materialise, new_workspace_path, run_concurrently
from eventstrata.sources.dataset import Dataset
from eventstrata.sources.landing import land_event_lines, land_user_lines
from eventstrata.sources.table import DatedTable

# In queries with two successive runs, the second processes batches on or after this date.
SECOND_RUN_FROM = date(2026, 3, 9)


class Inputs(Dataset):
    """A dataset with helpers that prepare its tables as job inputs."""

    def history(self) -> DataFrame:
        """Return the historical events as bronze rows."""
        return with_event_date(self.stored_events())

    def deliveries(self) -> DataFrame:
        """Return the raw events from all incoming batches."""
        return self.raw_events().drop("batch_date")

    def batch(self) -> DataFrame:
        """Return the incoming events as one deduplicated, normalised batch."""
        return clean_events(self.deliveries())

    def late_batch(self) -> DataFrame:
        """Return the small late-arriving batch, deduplicated and normalised."""
        return clean_events(self.late_events().drop("batch_date"))

    def users(self) -> DataFrame:
        """Return the user dimension before any updates, one row per user."""
        return user_dimension(self.user_ref())

    def corrected_users(self) -> DataFrame:
        """Return the user dimension with all updates applied, one row per user."""
        return apply_updates(self.users(), self.user_updates())

    def silver(self) -> DataFrame:
        """Return the historical events as silver rows."""
        return enrich(self.history(), self.users())

    def user_days(self) -> DataFrame:
        """Aggregate the historical events to one enriched row per user and date."""
        return enrich_user_days(user_days(self.history()), self.users())

    def daily_volume(self) -> DataFrame:
        """Return historical event volume per day and country, materialised for reuse."""
        return materialise(daily_volume(self.user_days()), "volume")

    def stored_lake(self) -> Lake:
        """Create a lake with bronze, silver and gold built from the historical events."""
        lake = create_lake(self.spark)
        lake.bronze.replace(self.history())
        lake.rebuild(lake.bronze.dates(), self.users())
        return lake

    def event_files(self, lines: DataFrame | None = None) -> str:
        """Write `lines` (default: all events) to a new JSON Lines directory and return its path."""
        lines = self.event_lines() if lines is None else lines
        return land_event_lines(lines, new_workspace_path(self.spark, "events"))

    def lines_of_two_runs(self) -> tuple[DataFrame, DataFrame]:
        """Split the event lines by batch date: before SECOND_RUN_FROM, and on or after it."""
        lines = self.event_lines()
        is_first_run = col("batch_date") < SECOND_RUN_FROM
        return lines.filter(is_first_run), lines.filter(~is_first_run)

    def files_of_two_runs(self) -> list[str]:
        """Write each `lines_of_two_runs` split to a new JSON Lines directory; return the paths."""
        tasks = (partial(self.event_files, lines) for lines in self.lines_of_two_runs())
        return run_concurrently(self.spark, *tasks)

    def user_files(self) -> str:
        """Write the users CSV to a new directory and return its path."""
        return land_user_lines(
            self.user_lines(), new_workspace_path(self.spark, "users")
        )


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared workspace."""
    return Lake(spark, new_workspace_path(spark, "lake"))


def create_quarantine(spark: SparkSession) -> DatedTable:
    """Create an empty quarantine table in the shared workspace."""
    return get_quarantine_table(spark, new_workspace_path(spark, "quarantine"))
