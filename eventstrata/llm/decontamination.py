"""Detect benchmark passages in a training corpus using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    explode_outer,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    when,
)

from eventstrata.llm.positional_index import PositionalIndex, terms
from eventstrata.llm.workspace import scratch
from eventstrata.runtime import materialise, get_shared_folder
from eventstrata.sources.files import temporary_folder


def contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each document's overlap with the items (`item_id`, `text`) in `benchmark`.

    `n_hit` counts how many of its `n_words` are covered by an exact window match, and `item_ids`
    is the sorted list of items with such a match. `n_near` counts the start positions of inexact
    matches, whose words are displaced by up to `slop` positions. See `find_window_matches` for the
    definition of a window.

    Null text is treated as empty in both inputs. Items with a null id count as hits but are not
    listed, and duplicate items are listed once. Documents with a null id are dropped, duplicate ids
    count once, extra columns are ignored and an empty corpus produces an empty result.
    """
    spark = documents.sparkSession
    with scratch(spark) as checkpoint, temporary_folder(
        spark, get_shared_folder(spark)
    ) as folder:
        index = PositionalIndex.build(documents, f"{folder}/postings")
        matches = find_window_matches(index, benchmark, window_words, slop)
        return checkpoint(
            _aggregate_by_document(index.lengths(), matches), "contamination"
        )


def find_window_matches(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return the `item_id`, `doc_id`, `start`, `length` and `displacement` of each window match.

    A window is `window_words` consecutive words of a benchmark item, or the whole item if it is
    shorter. Windows shared by several items are searched only once.
    """
    num_terms = size("terms")
    starts = sequence(lit(1), greatest(num_terms - window_words + 1, lit(1)))
    windows = (
        benchmark.select("item_id", terms(col("text")).alias("terms"))
        .filter(num_terms > 0)
        .withColumn("first", explode(starts))
        .select("item_id", F.slice("terms", "first", window_words).alias("terms"))
        .distinct()
    )
    phrase_id = monotonically_increasing_id().alias("phrase_id")
    phrases = materialise(
        windows.select("terms").distinct().select("terms", phrase_id), "phrases"
    )
    phrase_items = windows.join(phrases, "terms").select("phrase_id", "item_id")
    return phrase_items.join(index.search(phrases, slop), "phrase_id").drop("phrase_id")


def _aggregate_by_document(doc_lengths: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate matches per document. Collected sets are bounded by document and benchmark size."""
    is_exact = col("displacement") == 0
    hit_positions = when(is_exact, sequence("start", col("start") + col("length") - 1))
    return (
        doc_lengths.join(matches, "doc_id", "left")
        .withColumn("hit", explode_outer(hit_positions))
        .groupBy("doc_id", "n_words")
        .agg(
            size(collect_set("hit")).cast("long").alias("n_hit"),
            sort_array(collect_set(when(is_exact, col("item_id")))).alias("item_ids"),
            size(collect_set(when(~is_exact, col("start"))))
            .cast("long")
            .alias("n_near"),
        )
    )
