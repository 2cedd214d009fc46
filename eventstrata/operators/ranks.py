"""Compute global ranks without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, lit, spark_partition_id

from eventstrata.operators.skew import join_dimension
from eventstrata.runtime import materialise


def with_rank(df: DataFrame, score_col: str) -> DataFrame:
    """Prepend a `rank` column: one plus the number of rows with a higher, non-null score."""
    ranks = rank_distinct_scores(df, score_col).drop("count")
    return join_dimension(df, ranks, score_col).select("rank", *df.columns)


def rank_distinct_scores(df: DataFrame, score_col: str) -> DataFrame:
    """Return each distinct value of `score_col` with its row `count` and `rank`.

    Distinct scores are range-partitioned evenly. Each partition is ranked in its own task, then
    offset by the row count of the higher-scoring partitions. Only one count per partition is
    collected to the driver.
    """
    score_counts = df.groupBy(score_col).count().repartitionByRange(desc(score_col))
    # Range boundaries are resampled on every evaluation, so materialize to keep them stable.
    partitioned = materialise(
        score_counts.withColumn("range", spark_partition_id()), "score-ranges"
    )
    partition_counts = dict(partitioned.groupBy("range").sum("count").collect())
    offsets = list(
        accumulate(
            (
                partition_counts.get(n, 0)
                for n in range(max(partition_counts, default=0))
            ),
            initial=0,
        )
    )
    ranking_window = Window.partitionBy("range").orderBy(desc(score_col))
    local_offset = F.sum("count").over(ranking_window) - col("count")
    return partitioned.select(
        score_col,
        "count",
        (get(lit(offsets), "range") + local_offset + 1).alias("rank"),
    )
