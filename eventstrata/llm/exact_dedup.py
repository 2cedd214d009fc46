"""Exact deduplication, aggregated in three stages to avoid skew from large duplicate groups."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    regexp_replace,
    sha2,
    spark_partition_id,
    when,
)

from eventstrata.llm.corpus import texts
from eventstrata.llm.workspace import scratch
from eventstrata.operators.skew import join_dimension

# Salt only the N most frequent digests; any other digest then has at most 1/N of the rows.
MAX_SALTED_DIGESTS = 10_000


def single_spaced(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in `text` to a single space."""
    # Single spaces need no replacement, and skipping them avoids most of the work.
    return regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of UTF-8 encoded `content` as lowercase hex."""
    return sha2(content, 256)


def exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = single_spaced,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 256,
) -> DataFrame:
    """Label each document with its duplicate group: `digest`, `keep_id`, `group_size` and `kept`.

    Texts are duplicates if they are identical after `normalise`. Each group keeps its smallest
    `doc_id`. The digest only routes rows: aggregation compares the full content, so a hash
    collision never merges different texts.

    Null and empty texts form one group. Rows with a null id are dropped, duplicate ids count once,
    extra columns are ignored and an empty corpus produces an empty result.
    """
    contents = texts(documents).select(
        "doc_id", normalise(col("text")).alias("content")
    )
    contents = contents.withColumn("digest", digest(col("content")))
    with scratch(documents.sparkSession) as checkpoint:
        digests = checkpoint(contents.drop("content"), "digests")
        groups = checkpoint(
            _merge_salted_groups(_deduplicate_salted(contents, digests, salts)),
            "groups",
        )
    return _assign_groups(contents, digests, groups).select(
        "doc_id",
        "digest",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
    )


def _deduplicate_salted(
    contents: DataFrame, digests: DataFrame, salts: int
) -> DataFrame:
    """Deduplicate within each partition, then merge the partial results by digest and salt.

    The salt comes from the partition id, so map-side aggregation emits one row per partition and
    text. Only the most frequent digests are salted; the rest get a null salt and are fully merged.
    """
    counts = digests.groupBy("digest").count().filter(col("count") > 1)
    hot_digests = counts.orderBy(desc("count"), "digest").limit(MAX_SALTED_DIGESTS)
    salt = when(col("count").isNotNull(), spark_partition_id() % salts)
    return (
        contents.join(broadcast(hot_digests), "digest", "left")
        .withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )


def _merge_salted_groups(partial_groups: DataFrame) -> DataFrame:
    """Merge partial groups into one row per distinct content; `collides` flags digest collisions.

    Unsalted groups are already fully aggregated, so their id replaces the text as the grouping key.
    """
    is_salted = col("salt").isNotNull()
    return (
        partial_groups.withColumn("content", when(is_salted, col("content")))
        .withColumn("settled_id", when(~is_salted, col("keep_id")))
        .repartition("digest")
        .groupBy("digest", "content", "settled_id")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("digest", "keep_id", "group_size")
        .withColumn("collides", count("*").over(Window.partitionBy("digest")) > 1)
    )


def _assign_groups(
    contents: DataFrame, digests: DataFrame, groups: DataFrame
) -> DataFrame:
    """Join each document to its group on digest, or on content where digests collide."""
    by_digest = join_dimension(
        digests, groups.filter(~col("collides")).drop("collides"), "digest"
    )
    collisions = groups.filter("collides").select("keep_id", "group_size")
    if collisions.isEmpty():
        return by_digest
    content_lookup = contents.select(col("doc_id").alias("keep_id"), "content")
    by_content = join_dimension(
        contents, content_lookup.join(collisions, "keep_id"), "content"
    ).drop("content")
    return by_digest.unionByName(by_content).filter(col("keep_id").isNotNull())
