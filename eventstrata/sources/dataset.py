"""Input tables for the built-in queries, each stored as `NAME.parquet` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType

from eventstrata.schemas import (
    DELIVERED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    RAW_USER_SCHEMA,
    USER_UPDATE_SCHEMA,
    build_schema,
)
from eventstrata.sources.events import LINE_SCHEMA


@dataclass(frozen=True)
class Dataset:
    """Reader for the input tables in `folder`."""

    spark: SparkSession
    folder: str

    def event_lines(self) -> DataFrame:
        """Read the archived lines of the JSON-lines event files."""
        return self._read("event_lines", LINE_SCHEMA)

    def relay_lines(self) -> DataFrame:
        """Read the archived lines of additional event files, mostly JSON arrays of events."""
        return self._read("relay_lines", LINE_SCHEMA)

    def user_lines(self) -> DataFrame:
        """Read the archived lines of the users CSV that corresponds to `event_lines`."""
        return self._read(
            "user_lines", build_schema(line_id=LongType(), line=StringType())
        )

    def stored_events(self) -> DataFrame:
        """Read the cleaned events written by previous runs."""
        return self._read("stored_events", EVENT_SCHEMA)

    def raw_events(self) -> DataFrame:
        """Read the incoming event batches, typed but not cleaned."""
        return self._read("raw_events", DELIVERED_EVENT_SCHEMA)

    def late_events(self) -> DataFrame:
        """Read one late batch, typed but not cleaned.

        The batch is small relative to the existing date partitions it affects.
        """
        return self._read("late_events", DELIVERED_EVENT_SCHEMA)

    def erasure_requests(self) -> DataFrame:
        """Read the IDs of users who requested erasure of their events."""
        return self._read("erasure_requests", build_schema(user_id=StringType()))

    def user_ref(self) -> DataFrame:
        """Read the raw user reference data that corresponds to the typed events."""
        return self._read("user_ref", RAW_USER_SCHEMA)

    def user_updates(self) -> DataFrame:
        """Read subsequent updates and inserts for `user_ref`."""
        return self._read("user_updates", USER_UPDATE_SCHEMA)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
