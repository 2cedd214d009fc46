"""A Bloom filter of event ids, stored as a table so that it can scale beyond a single machine.

It is a blocked filter (Putze, Sanders and Singler, 2007): each id sets eight bits within one
block of four 64-bit words. A block is a row, building is a grouped bitwise OR, and probing is an
equi-join on the block. At 16 ids per block the false positive rate is about 1 in 700.
"""

import math
from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from eventstrata.operators.sizes import max_broadcast_rows
from eventstrata.runtime import materialise

IDS_PER_BLOCK = 16

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def write_id_filter(events: DataFrame, path: str) -> None:
    """Write a Bloom filter of the non-null `event_id`s to `path`, sized by the row count."""
    num_blocks = max(1, math.ceil(events.count() / IDS_PER_BLOCK))
    id_filter = _build_filter(events.filter(col("event_id").isNotNull()), num_blocks)
    id_filter.withColumn("blocks", lit(num_blocks).cast("long")).write.parquet(path)


def read_id_filter(spark: SparkSession, path: str) -> DataFrame:
    """Read the Bloom filter stored at `path`."""
    schema = ", ".join(f"{name} bigint" for name in ("block", *_WORD_COLUMNS, "blocks"))
    return spark.read.schema(schema).parquet(path)


def probe_id_filter(events: DataFrame, id_filter: DataFrame) -> DataFrame:
    """Return each distinct non-null `event_id` with `maybe_stored` (false if definitely absent)."""
    first_row = id_filter.select("blocks").first()
    has_bits = (
        col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in _bit_masks().items()
    )
    return (
        events.filter(col("event_id").isNotNull())
        .select("event_id")
        .distinct()
        .withColumn("block", _block_index(first_row.blocks if first_row else 1))
        .join(id_filter, "block", "left")
        .select("event_id", reduce(and_, has_bits).alias("maybe_stored"))
    )


def build_broadcast_filter(ids: DataFrame) -> Callable[..., DataFrame] | None:
    """Return a function that filters rows without a shuffle, or None if broadcasting is disabled.

    The function returns the rows whose `event_id` may be in the stored `ids` (`semi`), or the rest
    (`anti`). Matching is null-safe. The filter size is capped at the broadcast threshold, so the
    false positive rate climbs once that leaves fewer than three bytes per id.
    """
    max_blocks = max_broadcast_rows(ids, 1 + len(_WORD_COLUMNS))
    if not max_blocks:
        return None
    num_blocks = min(max_blocks, ids.count() // IDS_PER_BLOCK + 1)
    id_filter = broadcast(materialise(_build_filter(ids, num_blocks), "id-filter"))
    has_bits = (
        id_filter[word].bitwiseAND(mask) == mask for word, mask in _bit_masks().items()
    )
    join_conditions = [id_filter["block"] == _block_index(num_blocks), *has_bits]

    def apply_filter(df: DataFrame, how: Literal["semi", "anti"]) -> DataFrame:
        return df.join(id_filter, join_conditions, how)

    return apply_filter


def _build_filter(events: DataFrame, num_blocks: int) -> DataFrame:
    words = (bit_or(mask).alias(word) for word, mask in _bit_masks().items())
    return events.groupBy(_block_index(num_blocks).alias("block")).agg(*words)


def _block_index(num_blocks: int) -> Column:
    return pmod(xxhash64("event_id"), lit(num_blocks))


def _bit_masks() -> dict[str, Column]:
    """Return an id's two-bit mask for each word, using a different hash from the block index."""
    digest = xxhash64(lit("bits"), "event_id")

    def get_bit(index: int) -> Column:
        position = shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), position)

    return {
        word: get_bit(2 * i).bitwiseOR(get_bit(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
