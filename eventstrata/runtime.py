"""Intermediate storage and concurrency helpers for multi-step jobs.

Reused results are written to the shared directory rather than cached on executors, so losing an
executor only requires retrying the tasks it was running.
"""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from eventstrata.sources import files

# The directory of the active `temporary_data` context.
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventstrata-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return _generate_unique_path(get_shared_folder(spark), purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, in Spark's internal row format.

    Inside a `temporary_data` context, write Parquet to its directory instead; the files are
    deleted when the context exits.
    """
    if _temporary_folder.get():
        return materialise(rows, "checkpoint")
    spark = rows.sparkSession
    shared_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def materialise(
    rows: DataFrame, purpose: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back.

    This is slower to write than a checkpoint, but enables column pruning and lets Spark choose
    join strategies from the actual size instead of an estimate. The files are deleted when the
    enclosing `temporary_data` context exits, or kept indefinitely if there is none. `reader` is
    the session used to read them back and defaults to `rows.sparkSession`.
    """
    spark = rows.sparkSession
    temp_dir = _temporary_folder.get()
    path = _generate_unique_path(temp_dir or get_shared_folder(spark), purpose)
    rows.write.parquet(path)
    return (reader or spark).read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_data(spark: SparkSession) -> Iterator[None]:
    """Store intermediate data in a new temporary directory that is deleted on exit."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as temp_dir:
        token = _temporary_folder.set(temp_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently; wait for all, then return their results or raise."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a Spark SQL config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def sent_by_value(function: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can eliminate from joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def _generate_unique_path(parent_dir: str, purpose: str) -> str:
    return f"{parent_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
