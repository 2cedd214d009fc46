"""A Parquet table partitioned by event date."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import batched, islice

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import AtomicType, LongType, StringType, StructField, StructType

from eventstrata.functions.dates import date_literal
from eventstrata.functions.values import quoted_col
from eventstrata.runtime import create_empty_df, run_concurrently
from eventstrata.schemas import build_schema
from eventstrata.sources import files
from eventstrata.sources.overwrite import (
    SUCCESS_MARKER,
    SUCCESS_MARKER_OPTIONS,
    recover_interrupted_writes,
    overwrite_partitions,
    find_interrupted_writes,
)

log = logging.getLogger(__name__)

# A set of event dates, where None represents the null partition.
Dates = set[date | None]

_PARTITION_PREFIX = "event_date="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROW_POSITION_SCHEMA = build_schema(_file=StringType(), _row=LongType())

# Higher write parallelism has no benefit for a table with few rows per date.
_MAX_SUMMARY_WRITERS = 64

_MAX_CONCURRENT_TRUNCATES = 16


def collect_distinct_dates(df: DataFrame) -> Dates:
    """Collect the distinct event dates. The result is bounded by date range, not by data volume."""
    return {row.event_date for row in df.select("event_date").distinct().collect()}


def create_dates_df(spark: SparkSession, dates: Dates) -> DataFrame:
    """Create a DataFrame with a single `event_date` column and one row per date."""
    date_array = array(*map(date_literal, dates)).cast("array<date>")
    return spark.range(1, numPartitions=1).select(
        explode(date_array).alias("event_date")
    )


def build_date_filter(dates: Dates) -> Column:
    """Build a predicate matching rows whose `event_date` is in `dates`. Nulls never match."""
    return col("event_date").isin(*map(date_literal, dates))


def rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance for writing: a small date partition gets one task and file, a large one many."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", "event_date")
    # The rebalance hint requires AQE, which Spark disables in stateful streaming queries.
    atomic_columns = (
        quoted_col(c.name) for c in df.schema if isinstance(c.dataType, AtomicType)
    )
    return df.repartitionByRange("event_date", F.hash(*atomic_columns))


def repartition_by_date(summary_df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with few rows per date for writing.

    Per-file overhead dominates, so partitioning by size would give one task far too many dates.
    """
    parallelism = summary_df.sparkSession.sparkContext.defaultParallelism
    return summary_df.repartition(min(parallelism, _MAX_SUMMARY_WRITERS), "event_date")


@dataclass(frozen=True)
class DatedTable:
    """A table that is read and overwritten by date partition.

    `schema` declares the columns that readers rely on; files may contain more. Only one writer at
    a time is supported, and a DataFrame stays valid until the partitions it reads are overwritten.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def declaring(self, *fields: StructField) -> "DatedTable":
        """Return this table with `fields` added to its schema, read as null where missing."""
        return DatedTable(self.spark, self.path, build_schema(*self.schema, *fields))

    def dates(self) -> Dates:
        """Return the dates of all non-truncated partitions; empty if the table is missing."""
        roots = self._roots()
        truncated_dates = self._emptied()
        return {
            day
            for day, root in roots.items()
            if root != self.path or day not in truncated_dates
        }

    def folder(self, day: date | None) -> str:
        """Return the partition path for a date."""
        return _folder(self.path, day)

    def read(self, dates: Dates | None = None, positions: bool = False) -> DataFrame:
        """Read the declared columns for `dates` (default: all) without listing other partitions.

        `positions` adds each row's file path (`_file`) and its index within that file (`_row`).
        """
        columns = [*self.schema.names, *_position_columns(positions)]
        dfs = [
            reader.schema(self.schema).parquet(*partition_paths).select(columns)
            for reader, partition_paths in self._scans(dates)
        ]
        return reduce(DataFrame.union, dfs) if dfs else self._nothing(positions)

    def read_evolved(
        self, dates: Dates | None = None, positions: bool = False
    ) -> DataFrame:
        """Like `read`, but merge schemas to include extra columns, which are null where missing."""
        result_df = self._nothing(positions)
        for reader, partition_paths in self._scans(dates):
            try:
                stored_df = reader.parquet(*partition_paths, mergeSchema=True)
            except AnalysisException as error:
                if not files.is_no_files_error(error):
                    raise
                continue
            df = stored_df.select("*", *_position_columns(positions))
            df = df.withColumn("event_date", col("event_date").cast("date"))
            result_df = result_df.unionByName(df, allowMissingColumns=True)
        return result_df

    def append(self, df: DataFrame) -> None:
        """Append the rows of `df` to their date partitions."""
        recover_interrupted_writes(self.spark, self.path, "event_date")
        rebalance_by_date(df).write.mode("append").partitionBy("event_date").parquet(
            self.path
        )

    def replace(
        self,
        df: DataFrame,
        dates: Dates = frozenset(),
        grouped: bool = False,
        **options: str | int,
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any others listed in `dates`.

        `df` may be derived from the partitions it overwrites. Truncation runs last, so a failure
        in between leaves stale rows for a rerun to replace rather than missing data.
        Set `grouped` if each task already holds few dates, to skip the shuffle before the write.
        `options` are passed to Spark's Parquet writer.
        """
        recover_interrupted_writes(self.spark, self.path, "event_date")
        stored_dates = self.dates() if dates else set()
        old_files = {day: self._any_file(day) for day in stored_dates & dates}
        df = df if grouped else rebalance_by_date(df)
        overwrite_partitions(df, self.path, "event_date", **options)
        self.empty(
            {
                day
                for day, old_file in old_files.items()
                if old_file and files.exists(self.spark, old_file)
            }
        )

    def empty(self, dates: Dates) -> None:
        """Truncate the existing partitions in `dates`, leaving a zero-row file in each folder."""
        if not dates:
            return
        recover_interrupted_writes(self.spark, self.path, "event_date")

        def truncate_partition(day: date | None) -> None:
            writer = (
                self._nothing()
                .drop("event_date")
                .write.options(**SUCCESS_MARKER_OPTIONS)
            )
            writer.mode("overwrite").parquet(self.folder(day))

        for chunk in batched(dates & self.dates(), _MAX_CONCURRENT_TRUNCATES):
            run_concurrently(
                self.spark, *(partial(truncate_partition, day) for day in chunk)
            )

    def _emptied(self) -> Dates:
        """Find truncated dates. Only `empty` leaves a marker and one file; `append` adds more."""
        marked_dates = _parse_partition_dates(
            files.find_folders_with_file(self.spark, self.path, SUCCESS_MARKER)
        )
        file_names = {
            day: files.list_visible_names(self.spark, self.folder(day))
            for day in marked_dates
        }
        return {day for day in marked_dates if not any(islice(file_names[day], 1, 2))}

    def _nothing(self, positions: bool = False) -> DataFrame:
        return create_empty_df(
            self.spark,
            build_schema(*self.schema, *(_ROW_POSITION_SCHEMA if positions else ())),
        )

    def _roots(self) -> dict[date | None, str]:
        """Map each date to its base path: the table or an interrupted write's staging folder."""
        entry_names = list(files.names(self.spark, self.path))
        if any(name.endswith(".parquet") for name in entry_names):
            raise ValueError(
                f"{self.path} holds data that is not partitioned by event_date"
            )
        roots = dict.fromkeys(_parse_partition_dates(entry_names), self.path)
        for staging_path in find_interrupted_writes(self.spark, self.path, entry_names):
            roots |= dict.fromkeys(
                _parse_partition_dates(files.names(self.spark, staging_path)),
                staging_path,
            )
        return roots

    def _scans(
        self, dates: Dates | None
    ) -> Iterator[tuple[DataFrameReader, list[str]]]:
        """Yield a reader and the partition paths for each base path containing any of `dates`."""
        paths_by_root = defaultdict(list)
        for day, root in self._roots().items():
            if dates is None or day in dates:
                paths_by_root[root].append(_folder(root, day))
        for root, partition_paths in paths_by_root.items():
            yield self.spark.read.options(basePath=root, **files.READ_ALL), sorted(
                partition_paths
            )

    def _any_file(self, day: date | None) -> str | None:
        name = next(files.list_visible_names(self.spark, self.folder(day)), None)
        return name and f"{self.folder(day)}/{name}"


def _folder(root: str, day: date | None) -> str:
    return f"{root}/{_PARTITION_PREFIX}{day or _NULL_PARTITION}"


def _parse_partition_dates(entry_names: Iterable[str]) -> Dates:
    dates = set()
    for value in (
        name.removeprefix(_PARTITION_PREFIX)
        for name in entry_names
        if name.startswith(_PARTITION_PREFIX)
    ):
        try:
            dates.add(None if value == _NULL_PARTITION else date.fromisoformat(value))
        except ValueError:
            log.warning(
                "The partition %s%s is no date of the years 1 to 9999",
                _PARTITION_PREFIX,
                value,
            )
    return dates


def _position_columns(enabled: bool) -> list[Column]:
    if not enabled:
        return []
    return [
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    ]
