"""Join and grouping helpers that avoid shuffling very large tables or reduce shuffle skew."""

from collections.abc import Callable

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

# The Bloom filter has at most BLOOM_FILTER_BITS / 64 rows of two longs, regardless of key count.
BLOOM_FILTER_BITS = 1 << 26

MAX_BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 64
_NUM_SALTS = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(rows: DataFrame, id_col: str) -> GroupedData:
    """Group by consecutive integer `id_col`, assigning groups round-robin to avoid hash skew."""
    return rows.repartitionById(
        get_shuffle_partitions(rows.sparkSession), id_col
    ).groupBy(id_col)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep all `rows` whose `key` occurs in `keys`, dropping most others during the scan.

    The keys are hashed into a Bloom filter of bounded size, which is broadcast. The false positive
    rate grows with the number of keys, so an exact join must follow.
    """
    bit_index = pmod(xxhash64(key), lit(BLOOM_FILTER_BITS))
    word_index = shiftright(bit_index, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    bloom_filter_df = keys.groupBy(word_index.alias("screen_slot")).agg(
        bit_or(mask).alias("screen_bits")
    )
    is_set = (word_index == col("screen_slot")) & (
        col("screen_bits").bitwiseAND(mask) != 0
    )
    return rows.join(broadcast(bloom_filter_df), is_set, "semi")


def choose_join_strategy(
    side: DataFrame, text_col: str
) -> Callable[[DataFrame, DataFrame, str], DataFrame]:
    """Return a function that inner-joins a DataFrame with `side`, or a subset of it, on a key.

    The size of `side` is estimated once, assuming it holds `text_col` and a few numeric columns.
    Up to MAX_BROADCAST_BYTES, a broadcast join is used. Otherwise `side` is replicated per salt
    and the other input is salted, so that no hot key overloads a single task.
    """
    estimated_bytes = (
        side.agg(F.sum(octet_length(text_col) + _ROW_BYTES)).first()[0] or 0
    )
    return _broadcast_join if estimated_bytes <= MAX_BROADCAST_BYTES else _salted_join


def _broadcast_join(rows: DataFrame, side: DataFrame, key: str) -> DataFrame:
    return rows.join(broadcast(side), key)


def _salted_join(rows: DataFrame, side: DataFrame, key: str) -> DataFrame:
    salted_df = rows.withColumn("salt", pmod(F.hash(*rows.columns), lit(_NUM_SALTS)))
    replicated_df = side.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")
