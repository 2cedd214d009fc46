"""Persistent table holding the current state of each user."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from eventstrata.operators.users import apply_updates
from eventstrata.schemas import USER_SCHEMA, build_schema
from eventstrata.sources import files
from eventstrata.sources.overwrite import (
    recover_interrupted_writes,
    overwrite_partitions,
    find_interrupted_writes,
)

NUM_SHARDS = 16

_TABLE_SCHEMA = build_schema(
    *USER_SCHEMA,
    action=StringType(),
    changed_at=TimestampType(),
    update_id=LongType(),
    shard=IntegerType(),
)


@dataclass(frozen=True)
class UserTable:
    """A table with one row per user, partitioned by a hash of `user_id`.

    Partitioning lets Spark safely overwrite a Parquet table while reading from it: the new files
    replace the old ones only after the entire write has succeeded.
    """

    spark: SparkSession
    path: str

    def create(self, users: DataFrame) -> None:
        """Initialise the table from a user dimension. Fails if the table already exists."""
        initial_df = users.select(*USER_SCHEMA.names, lit("kept").alias("action"))
        _partition_by_shard(initial_df).write.partitionBy("shard").parquet(self.path)

    def read(self) -> DataFrame:
        """Return each user's current row, with metadata from the update that produced it."""
        if find_interrupted_writes(
            self.spark, self.path, files.names(self.spark, self.path)
        ):
            raise RuntimeError(
                f"an upsert of {self.path} is unfinished; repeat it if it stopped"
            )
        reader = self.spark.read.options(**files.READ_ALL)
        return reader.schema(_TABLE_SCHEMA).parquet(self.path).drop("shard")

    def upsert(self, updates: DataFrame) -> None:
        """Upsert corrected and new users. Idempotent and independent of order and batching."""
        recover_interrupted_writes(self.spark, self.path, "shard")
        overwrite_partitions(
            _partition_by_shard(apply_updates(self.read(), updates)), self.path, "shard"
        )


def _partition_by_shard(users: DataFrame) -> DataFrame:
    shard = pmod(xxhash64("user_id"), lit(NUM_SHARDS)).cast("int")
    return users.withColumn("shard", shard).hint("rebalance", "shard")
