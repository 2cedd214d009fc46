"""Shared helpers for reading a corpus and tokenising its text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    split,
    struct,
    to_json,
    translate,
    when,
)

# Inputs up to this many bytes per core are cheap to repartition across all cores.
_SMALL_BYTES_PER_CORE = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a dataset folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one full row per non-null `doc_id`, keeping the row whose text sorts last.

    If there are no duplicates, only the ids are shuffled.
    """
    valid_df = documents.filter(col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_df
    struct_df = valid_df.select(struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row")))
    return struct_df.groupBy("row.doc_id").agg(max_row.alias("row")).select("row.*")


def texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select a unique `doc_id`, a non-null `text` and any `extra_columns`."""
    return spread(deduplicate_by_doc_id(documents)).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *extra_columns,
    )


def spread(documents: DataFrame) -> DataFrame:
    """Repartition a small corpus across all cores if it has fewer input files than cores."""
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    size_bytes = documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if (
        size_bytes > num_cores * _SMALL_BYTES_PER_CORE
        or len(documents.inputFiles()) >= num_cores
    ):
        return documents
    return documents.repartition(num_cores, "doc_id")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def words(text: Column, separator: str) -> Column:
    """Lowercase A-Z in `text` and split on the `separator` regex, dropping empty tokens."""
    return array_remove(split(lower_ascii(text), separator), "")
