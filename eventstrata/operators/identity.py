"""Identity resolution: group the user ids that belong to the same person or device."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from eventstrata.functions.values import is_non_empty
from eventstrata.operators.dedup import find_duplicate_rows
from eventstrata.operators.skew import join_dimension
from eventstrata.runtime import materialise


def resolve_identities(deliveries: DataFrame) -> DataFrame:
    """Assign each user id to the group of ids connected to it through shared event ids.

    `group_id` is the smallest id in the group. User ids that share an event are linked only to
    the smallest of them, so the edge count is linear in rows rather than quadratic in group size.
    """
    user_events = deliveries.filter(is_non_empty("user_id"))
    duplicates = find_duplicate_rows(
        user_events.filter(is_non_empty("event_id")).select("event_id", "user_id")
    )
    event_user_pairs = materialise(duplicates.distinct(), "senders")
    min_user_ids = event_user_pairs.groupBy("event_id").agg(
        F.min("user_id").alias("low")
    )
    edges = join_dimension(event_user_pairs, min_user_ids, "event_id").select(
        col("user_id").alias("high"), "low"
    )
    members = components(edges.filter(col("high") > col("low"))).toDF(
        "user_id", "group_id"
    )

    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    user_groups = join_dimension(members, group_sizes, "group_id").unionByName(
        group_sizes.withColumn("user_id", col("group_id"))
    )
    return (
        user_events.select("user_id")
        .distinct()
        .join(user_groups, "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def components(edges: DataFrame) -> DataFrame:
    """Find connected components, linking each node to the smallest node in its component.

    Edges must satisfy `high` > `low`. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    grows, and each iteration roughly halves the length of a path.
    """
    edges = materialise(edges.distinct(), "links")
    while not _is_star_forest(edges):
        # Materialize between steps because each step reads its input more than once.
        for step in (_large_star, _small_star):
            edges = materialise(step(edges), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` node with that node's minimum neighbour, if it is smaller."""
    joined = join_dimension(
        edges, _find_min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    joined = join_dimension(edges, _find_min_neighbours(edges), "high")
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return nodes.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
