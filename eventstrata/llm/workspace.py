"""Temporary storage for corpus-sized intermediate data, and broadcast helpers."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from eventstrata.runtime import materialise, setting, temporary_data

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a temporary data scope and yield a function that materialises results outside it.

    Tables written by `materialise` inside the block are deleted on exit. Each step's shuffle files
    are deleted once its table is written, since Spark can recover from executor loss by reading it.
    """
    materialise_output = partial(copy_context().run, materialise)
    with temporary_data(spark), setting(spark, _SHUFFLE_CLEANUP_CONF, True):
        yield materialise_output


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object using cloudpickle, as Spark would pickle its class only by reference."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
