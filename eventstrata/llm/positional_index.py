"""A positional inverted index of a corpus, with phrase and proximity search."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    when,
)

from eventstrata.llm.corpus import texts, words
from eventstrata.llm.joins import choose_join_strategy, prefilter_by_keys
from eventstrata.runtime import materialise

# All ASCII characters except digits and lowercase letters.
_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_POSTINGS_SCHEMA = "term string, doc_id long, position int"

# Marks the position after each document's last word. Real terms are never empty, so it can't collide.
_END_SENTINEL = ""


def terms(text: Column) -> Column:
    """Tokenize `text` into index terms."""
    return words(text, _SEPARATOR)


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index with a posting (`term`, `doc_id`, `position`) for every word in a corpus.

    The index is partitioned by document: each task writes its own documents' postings to one
    Parquet file, clustered by term. Building it requires no shuffle, and the posting list of a
    frequent term is spread across all files. It can be searched any number of times.
    """

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> Self:
        """Index `documents` and write the postings to the new directory `path`."""
        terms_with_sentinel = array_append(terms(col("text")), _END_SENTINEL)
        postings = texts(documents).select(
            "doc_id", posexplode(terms_with_sentinel).alias("position", "term")
        )
        # Sorting by a single numeric hash still clusters the terms, and lets Spark use radix sort.
        postings.sortWithinPartitions(F.hash("term")).write.parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load the index that `build` wrote to `path`."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def lengths(self) -> DataFrame:
        """Return the word count (`n_words`) of every indexed document."""
        sentinels = self.postings.filter(col("term") == _END_SENTINEL)
        return sentinels.select("doc_id", col("position").cast("long").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of `phrases`, each with a unique `phrase_id` and an array of `terms`.

        A phrase matches when its first term is at `start` and every other term is within `slop`
        of its expected position. Returns one row per `phrase_id`, `doc_id` and `start`, with the
        phrase's `length` and `displacement`, the total distance of its terms from their expected
        positions (0 for an exact match).

        Subtracting a term's offset in the phrase turns its postings into candidate starts. The
        posting lists of each phrase's two rarest terms are intersected first; the longer lists of
        the other terms are then joined only for the remaining documents.
        """
        query_terms = phrases.select(
            "phrase_id",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        join = choose_join_strategy(query_terms, "term")

        def get_postings(terms_df: DataFrame) -> DataFrame:
            return join(self.postings, terms_df.select("term").distinct(), "term")

        query_terms = materialise(
            _rank_terms_by_rarity(query_terms, get_postings(query_terms)),
            "phrase-terms",
        )
        rarest_terms = query_terms.filter(col("rarity") == 1).select(
            "phrase_id", "offset", "term"
        )
        candidates = (
            join(self.postings, rarest_terms, "term")
            .withColumn("shift", _explode_shifts(slop))
            .withColumn("start", col("position") - col("offset") - col("shift"))
            .select("phrase_id", "doc_id", "start")
        )

        second_rarest_terms = query_terms.filter(
            col("rarity") == least("length", lit(2))
        )
        probes = join(candidates, second_rarest_terms, "phrase_id")
        candidates = (
            _match_probes(probes, get_postings(second_rarest_terms), slop)
            .select(candidates.columns)
            .distinct()
        )
        candidates = materialise(candidates, "starts")

        candidate_postings = prefilter_by_keys(
            get_postings(query_terms), candidates, "doc_id"
        )
        return (
            _match_probes(
                join(candidates, query_terms, "phrase_id"), candidate_postings, slop
            )
            .groupBy(*candidates.columns, "length", "offset")
            .agg(F.min(F.abs("shift")).alias("distance"))
            .groupBy(*candidates.columns, "length")
            .agg(count("*").alias("found"), F.sum("distance").alias("displacement"))
            .filter(col("found") == col("length"))
            .drop("found")
        )


def _rank_terms_by_rarity(query_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Rank each phrase's terms by posting list length as `rarity`, where 1 is the rarest."""
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    terms_with_counts = query_terms.join(
        postings.groupBy("term").count(), "term", "left"
    )
    return terms_with_counts.withColumn(
        "rarity", row_number().over(rarity_window)
    ).drop("count")


def _match_probes(probes: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Return `probes` whose term is within `slop` of `start` + `offset`, once per matching `shift`."""
    return (
        probes.withColumn("shift", _explode_shifts(slop))
        .withColumn("position", col("start") + col("offset") + col("shift"))
        .join(postings, ["doc_id", "position", "term"], "semi")
    )


def _explode_shifts(slop: int) -> Column:
    max_shift = when(col("offset") == 0, 0).otherwise(slop)
    return explode(sequence(-max_shift, max_shift))
