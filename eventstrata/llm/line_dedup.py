"""Remove lines that are exact or near duplicates of an earlier line in the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from eventstrata.llm.corpus import texts
from eventstrata.llm.edit_join import find_similar_pairs
from eventstrata.llm.expressions import let
from eventstrata.llm.workspace import scratch
from eventstrata.runtime import materialise


def dedup_lines(
    documents: DataFrame, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Remove duplicate lines from each document's `text`, following the rules in `kept_lines`.

    The result includes the original line count, `n_lines`, and the number removed, `n_removed`.

    Null text becomes an empty string and counts as one blank line. Rows with a null id are dropped,
    duplicate ids count once, extra columns are ignored and an empty corpus returns no rows.
    """
    retained_df = kept_lines(documents, max_edits, min_length)
    lines = split("text", "\n")
    non_blank_count = size(F.filter(lines, _is_non_blank))
    return (
        texts(documents)
        .join(retained_df, "doc_id", "left")
        .select(
            "doc_id",
            filter_lines(col("text"), col("kept")).alias("text"),
            size(lines).cast("long").alias("n_lines"),
            (non_blank_count - coalesce(array_size("kept"), lit(0)))
            .cast("long")
            .alias("n_removed"),
        )
    )


def kept_lines(
    documents: DataFrame, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Return the zero-based retained line numbers as `kept`, omitting documents that have none.

    Lines are split on line feeds and ordered by `doc_id`, then line number. A line is removed if it
    equals an earlier line, retained or not, or if it has at least `min_length` characters and is
    within `max_edits` of an earlier line of any length. Blank lines are ignored and not listed.
    Exact duplicates are dropped before the similarity join, so repeated boilerplate adds no pairs.
    """
    lines_df = texts(documents).select(
        "doc_id", posexplode(split("text", "\n")).alias("number", "line")
    )
    unique_lines_df = (
        lines_df.filter(_is_non_blank(col("line")))
        .groupBy("line")
        .agg(F.min(struct("doc_id", "number")).alias("place"))
        .withColumn("id", monotonically_increasing_id())
    )
    with scratch(documents.sparkSession) as persist_result:
        unique_lines_df = materialise(unique_lines_df, "lines")
        pairs_df = find_similar_pairs(
            unique_lines_df.filter(length("line") >= min_length - max_edits), max_edits
        )
        left, right = col("one"), col("other")
        later_lines_df = pairs_df.select(
            when(left.place > right.place, left).otherwise(right).alias("row")
        )
        duplicates_df = (
            later_lines_df.filter(length("row.line") >= min_length)
            .select("row.place.*")
            .distinct()
        )
        retained_df = unique_lines_df.select("place.*").join(
            duplicates_df, ["doc_id", "number"], "anti"
        )
        line_numbers_df = retained_df.groupBy("doc_id").agg(
            collect_list("number").alias("kept")
        )
        return persist_result(line_numbers_df, "kept-lines")


def filter_lines(text: Column, line_numbers: Column) -> Column:
    """Filter `text` to its blank lines and those in `line_numbers`, treating null as empty."""

    def rebuild_text(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, i: when(~_is_non_blank(line), i))
        )
        indices = sort_array(concat(coalesce(line_numbers, array()), blank_indices))
        return array_join(transform(indices, lambda i: get(lines, i)), "\n")

    return let(rebuild_text, split(text, "\n"))


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")
