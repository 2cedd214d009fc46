"""Crash-safe partition overwrites for Parquet tables.

Spark writes new partitions to a staging folder inside the table, then deletes each old partition
and moves the new one into place. An application killed during this commit phase leaves some
partitions stale and possibly one missing. The staging folder still holds their new data, so
readers load them from there and the next write completes the commit.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventstrata.sources import files

log = logging.getLogger(__name__)

# Makes Spark create the SUCCESS_MARKER file once all data has been written.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
SUCCESS_MARKER = "_SUCCESS"

_STAGING_PREFIX = ".spark-staging-"
_IN_PLACE = "_IN_PLACE"


def overwrite_partitions(
    df: DataFrame, path: str, partition_col: str, **options: str | int
) -> None:
    """Overwrite only the partitions present in `df`, regardless of the session's overwrite mode."""
    writer = df.write.options(
        partitionOverwriteMode="dynamic", **SUCCESS_MARKER_OPTIONS, **options
    )
    writer.mode("overwrite").partitionBy(partition_col).parquet(path)


def find_interrupted_writes(
    spark: SparkSession, path: str, entry_names: Iterable[str]
) -> list[str]:
    """Return the staging folders in a table's `entry_names` that are complete but uncommitted.

    There are several only if a recovery was also interrupted, and then they hold the same rows.
    """
    staging_paths = (
        f"{path}/{name}" for name in entry_names if name.startswith(_STAGING_PREFIX)
    )
    return [
        staging_path
        for staging_path in staging_paths
        if files.exists(spark, f"{staging_path}/{SUCCESS_MARKER}")
        and not files.exists(spark, f"{staging_path}/{_IN_PLACE}")
    ]


def recover_interrupted_writes(
    spark: SparkSession, path: str, partition_col: str
) -> None:
    """Commit partitions staged by an interrupted write. Call this before any write to the table.

    The partitions are copied rather than moved, so DataFrames that read them stay valid.
    """
    for staging_path in find_interrupted_writes(spark, path, files.names(spark, path)):
        partition_paths = [
            f"{staging_path}/{name}"
            for name in files.list_visible_names(spark, staging_path)
        ]
        if partition_paths:
            reader = spark.read.options(
                basePath=staging_path, mergeSchema=True, **files.READ_ALL
            )
            staged_df = reader.parquet(*partition_paths).withColumn(
                partition_col, col(partition_col).cast("string")
            )
            overwrite_partitions(staged_df, path, partition_col)
        files.touch(spark, f"{staging_path}/{_IN_PLACE}")
        log.warning(
            "Finished a stopped write; %s can be deleted after this job", staging_path
        )
