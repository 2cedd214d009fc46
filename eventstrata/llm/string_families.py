"""Generate candidate pairs for strings too similar for segment-based blocking to separate.

Long strings with scattered edits, such as revisions of a paragraph, are blocked by their character
multisets. That fails for templates filled with counters or short codes, where the same few
characters appear in every order; those strings are matched by deletion neighbourhood instead.
In both cases the work per string is bounded by its own length, regardless of family size.
"""

import random
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_union,
    col,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    pmod,
    reverse,
    sequence,
    sha1,
    struct,
    substr,
    unhex,
    when,
)

from eventstrata.llm.edit_distance import characters, common_affix_length
from eventstrata.llm.expressions import array_literal
from eventstrata.llm.joins import prefilter_by_keys
from eventstrata.runtime import materialise

_CHARACTER_CLASSES = 13
_MODULUS = 1 << 61

# Fetching and verifying a pair takes about as long as this many deletions.
_PAIR_COST = 32


def find_family_candidates(
    strings: DataFrame, max_edits: int, dense_threshold: int
) -> DataFrame:
    """Return candidate pairs (`one_id` < `other_id`).

    Every string that has an earlier near duplicate is paired with at least one.
    """
    rng = random.Random(0)
    weights = [rng.randrange(_MODULUS) for _ in range(_CHARACTER_CLASSES)]
    strings = materialise(
        strings.withColumn("bag", _multiset_hash(weights)), "families"
    )
    signatures = _build_deletion_signatures(
        strings.repartition("id"), weights, max_edits
    )
    dense_signatures = materialise(
        _find_dense_signatures(signatures, max_edits, dense_threshold), "packed-rests"
    )
    if dense_signatures.isEmpty():
        return _pair_by_signature(signatures)

    affix_lengths = (
        signatures.select("id", "rest").join(dense_signatures, "rest").groupBy("id")
    )
    affix_lengths = affix_lengths.agg(
        F.min("head").alias("head"), F.min("tail").alias("tail")
    )
    deletion_pairs = _find_matches_by_deletion(
        strings.join(affix_lengths, "id"), max_edits
    )
    return _pair_by_signature(
        signatures.join(dense_signatures, "rest", "anti")
    ).unionByName(deletion_pairs)


def _multiset_hash(weights: list[int]) -> Column:
    """Hash `line` as a sum of character weights, so that deleting a character is a subtraction."""

    def add_weight(acc: Column, character: Column) -> Column:
        weight = get(array_literal(weights, "long"), F.ascii(character) % len(weights))
        return (acc + weight) % _MODULUS

    return aggregate(characters(col("line")), lit(0).cast("long"), add_weight)


def _build_deletion_signatures(
    strings: DataFrame, weights: list[int], max_edits: int
) -> DataFrame:
    """Emit a signature (`rest`) for each deletion of up to `max_edits` characters from a multiset.

    `lost` is a bitmask of the deleted character classes. Near duplicates share a signature.
    """
    deletions = (
        {
            "weight": sum(weights[i] for i in deleted) % _MODULUS,
            "lost": sum(1 << i for i in set(deleted)),
        }
        for count in range(max_edits + 1)
        for deleted in combinations_with_replacement(range(len(weights)), count)
    )
    exploded = strings.select(
        "*", inline(array_literal(deletions, "struct<weight: long, lost: int>"))
    )
    return exploded.withColumn("rest", pmod(col("bag") - col("weight"), lit(_MODULUS)))


def _pair_by_signature(signatures: DataFrame) -> DataFrame:
    """Self-join on signature, requiring disjoint deletions so that each pair appears only once."""
    signatures = signatures.select("id", "rest", "lost")
    return (
        signatures.toDF("one_id", "rest", "one_lost")
        .join(signatures.toDF("other_id", "rest", "other_lost").hint("merge"), "rest")
        .filter(col("one_id") < col("other_id"))
        .filter(col("one_lost").bitwiseAND(col("other_lost")) == 0)
        .select("one_id", "other_id")
    )


def _find_dense_signatures(
    signatures: DataFrame, max_edits: int, dense_threshold: int
) -> DataFrame:
    """Find the signatures whose strings are cheaper to match by deletion than pairwise.

    All strings with such a signature share a prefix of length `head` and a suffix of length `tail`.
    """
    hot_keys = signatures.groupBy("rest").count().filter(col("count") > dense_threshold)
    hot_keys = materialise(hot_keys, "populous-rests")
    # The common prefix of a group's minimum and maximum strings is shared by the whole group.
    sort_keys = {
        "size": length("line"),
        "forward": col("line"),
        "backward": reverse("line"),
    }
    bounds = (
        prefilter_by_keys(signatures, hot_keys, "rest")
        .groupBy("rest")
        .agg(
            *(
                array(F.min(key), F.max(key)).alias(name)
                for name, key in sort_keys.items()
            )
        )
    )
    size, forward, backward = map(col, sort_keys)
    suffix_length = least(
        common_affix_length(backward[0], backward[1], left), size[0] - col("head")
    )
    deletion_cost = F.pow(size[1] - col("head") - col("tail"), max_edits)
    return (
        hot_keys.join(bounds, "rest")
        .withColumn("head", common_affix_length(forward[0], forward[1], left))
        .withColumn("tail", suffix_length)
        .filter(col("count") * _PAIR_COST > deletion_cost)
        .select("rest", "head", "tail")
    )


def _find_matches_by_deletion(strings: DataFrame, max_edits: int) -> DataFrame:
    """Find one earlier near duplicate of each string, if any (after Mor and Fraenkel, 1982).

    Two strings match if deletions between `head` and `tail` make them equal using at most
    `max_edits` distinct deletion positions (`gaps`). It is therefore enough to compare against the
    earliest string for each deletion variant and set of positions.
    """
    variants = strings.withColumns(
        {"cut": col("head"), "gaps": array().cast("array<int>")}
    )
    line = col("line")
    position = col("cut")
    end = length("line") - col("tail")
    for _ in range(max_edits):
        # Repeated deletions at one position get distinct ids; position `end` means no deletion.
        gap_id = greatest(position * max_edits, array_max("gaps") + 1)
        shortened_line = concat(left(line, position), substr(line, position + 2))
        variants = variants.withColumn(
            "cut", explode(sequence(position, end))
        ).withColumns(
            {
                "gaps": when(position < end, array_append("gaps", gap_id)).otherwise(
                    col("gaps")
                ),
                "line": when(position < end, shortened_line).otherwise(line),
            }
        )
    variants = variants.select("id", "place", "gaps", unhex(sha1(line)).alias("rest"))
    grouped = variants.groupBy("rest", col("gaps").alias("first_gaps"))
    return (
        variants.join(grouped.agg(F.min(struct("place", "id")).alias("first")), "rest")
        .filter(col("first.place") < col("place"))
        .filter(F.size(array_union("gaps", "first_gaps")) <= max_edits)
        .groupBy("id")
        .agg(F.min("first.id").alias("found"))
        .select(
            least("id", "found").alias("one_id"),
            greatest("id", "found").alias("other_id"),
        )
    )
