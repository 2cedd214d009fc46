"""Shared sources, sinks and micro-batch tracking for the streaming jobs."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventstrata.runtime import create_empty_df, setting, temporary_data
from eventstrata.schemas import DELIVERED_EVENT_SCHEMA
from eventstrata.sources import files
from eventstrata.sources.overwrite import SUCCESS_MARKER, SUCCESS_MARKER_OPTIONS

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_PARTITION_PREFIX = "micro_batch="


def stream_deliveries(
    spark: SparkSession, path: str, **options: str | int
) -> DataFrame:
    """Stream typed deliveries from a Parquet directory, passing `options` to the file source."""
    return (
        spark.readStream.schema(DELIVERED_EVENT_SCHEMA).options(**options).parquet(path)
    )


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame and its `foreachBatch` handler.

    Attributes:
        handle: called with each micro-batch and its batch ID; must be idempotent.
        checkpoint: the checkpoint directory where Spark records the job's progress.
        output_mode: controls which rows of a streaming aggregation each micro-batch contains.
        state_partitions: the number of state store partitions, fixed when the job first starts.
            Defaults to the session's shuffle partition count.
        large_state: stores state in RocksDB, so it need not fit in memory and each
            micro-batch checkpoints only its changes.
    """

    stream: DataFrame
    handle: Callable[[DataFrame, int], None]
    checkpoint: str
    output_mode: str = "append"
    state_partitions: int | None = None
    large_state: bool = False

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, with a trigger such as `processingTime="1 minute"`."""
        spark = self.stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_data(spark):
                self.handle(batch_df, batch_id)

        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        settings = (
            {_STATE_STORE_SETTING: _ROCKSDB_PROVIDER, _CHANGELOG_SETTING: True}
            if self.large_state
            else {}
        )
        if self.state_partitions:
            settings[_SHUFFLE_PARTITIONS_SETTING] = self.state_partitions
        with ExitStack() as stack:
            for key, value in settings.items():
                stack.enter_context(setting(spark, key, value))
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)

    def drain(self) -> None:
        """Start or resume the job, process all available data and stop. Raises if the job fails."""
        self.start(availableNow=True).awaitTermination()


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table with one partition per micro-batch, overwritten if the batch is retried.

    An entry is committed once Spark has written its success marker.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write or overwrite the entry for a micro-batch."""
        writer = df.select(self.schema.names).write.options(**SUCCESS_MARKER_OPTIONS)
        writer.mode("overwrite").parquet(self._folder(batch_id))

    def has(self, batch_id: int) -> bool:
        """Return whether the entry for a micro-batch is committed."""
        return files.exists(self.spark, f"{self._folder(batch_id)}/{SUCCESS_MARKER}")

    def read(self, *batch_ids: int) -> DataFrame:
        """Read the given entries, skipping any that are not committed."""
        paths = [self._folder(batch_id) for batch_id in batch_ids if self.has(batch_id)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_all(self) -> DataFrame:
        """Read all committed entries."""
        return self.read(*self._numbers())

    def read_latest(self) -> DataFrame:
        """Read the latest committed entry."""
        return self.read(next(filter(self.has, reversed(self._numbers())), -1))

    def _numbers(self) -> list[int]:
        names = files.list_visible_names(self.spark, self.path)
        return sorted(int(name.removeprefix(_PARTITION_PREFIX)) for name in names)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_PARTITION_PREFIX}{batch_id}"
