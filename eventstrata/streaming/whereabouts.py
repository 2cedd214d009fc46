"""Track the dates of each event ID so upserts can prune partitions without a table scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, inline, isnull, struct

from eventstrata.operators.dedup import with_event_date
from eventstrata.runtime import materialise
from eventstrata.sources import files
from eventstrata.sources.table import DatedTable, Dates, collect_distinct_dates

_DATE_HISTORY_COLUMN = "_dates_of_id"


def with_date_history(
    stream: DataFrame, events: DataFrame, table: DatedTable, checkpoint: str
) -> DataFrame:
    """Union each micro-batch of `stream` with all dates ever seen for the IDs in its `events`.

    This is a streaming aggregation by event ID and must run in update mode. Its state is
    bootstrapped from `table` on the first start; after that, no other job may add events to it.
    """
    spark = table.spark
    bootstrap_path = f"{checkpoint}/inherited"
    event_dates = with_event_date(events).select("event_id", "event_date")
    has_started = any(files.list_visible_names(spark, f"{checkpoint}/sources"))
    if not has_started and table.dates():
        table.read().select(event_dates.columns).write.mode("append").parquet(
            bootstrap_path
        )
    if files.exists(spark, bootstrap_path):
        event_dates = event_dates.union(
            spark.readStream.schema(event_dates.schema).parquet(bootstrap_path)
        )
    # Wrap the date in a struct so that collect_set keeps null dates.
    date_history = event_dates.groupBy("event_id").agg(
        collect_set(struct("event_date")).alias(_DATE_HISTORY_COLUMN)
    )
    return stream.unionByName(
        date_history.select(_DATE_HISTORY_COLUMN), allowMissingColumns=True
    )


def split_rows_and_dates(
    spark: SparkSession, batch_df: DataFrame
) -> tuple[DataFrame, Dates]:
    """Split a `with_date_history` micro-batch into its data rows and candidate dates.

    The batch is materialised and read back through `spark`, because a stateful stream's own
    session does not use adaptive query execution to handle skew.
    """
    batch_df = materialise(batch_df, "micro-batch", reader=spark)
    dates = collect_distinct_dates(batch_df.select(inline(_DATE_HISTORY_COLUMN)))
    return (
        batch_df.filter(isnull(_DATE_HISTORY_COLUMN)).drop(_DATE_HISTORY_COLUMN),
        dates,
    )
