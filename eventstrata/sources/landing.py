"""Restore archived lines, unmodified, as landing files for the file-based jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, monotonically_increasing_id, when

from eventstrata.schemas import RAW_USER_SCHEMA

_USERS_HEADER = ",".join(RAW_USER_SCHEMA.names)

# The low 33 bits of `monotonically_increasing_id` are the zero-based row index in a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def land_event_lines(lines_df: DataFrame, path: str) -> str:
    """Append lines to `path/batch_date=.../file_name=.../` and return `path`.

    There is no shuffle, so a large file is written as several part files, one per input task.
    """
    writer = lines_df.select("line", "batch_date", "file_name").write.mode("append")
    writer.partitionBy("batch_date", "file_name").text(path)
    return path


def land_user_lines(lines_df: DataFrame, path: str) -> str:
    """Write user lines as CSV part files, each starting with the header."""
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    header = when(is_first_row, _USERS_HEADER + "\n").otherwise("")
    text_df = lines_df.filter(col("line") != _USERS_HEADER).select(
        concat(header, "line")
    )
    text_df.toDF("line").write.option("maxRecordsPerFile", 0).text(path)
    return path
