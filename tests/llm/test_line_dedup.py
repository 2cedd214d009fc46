"""Test line deduplication, the similarity join and edit distance against brute-force results."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, count, count_distinct

from eventstrata.llm import edit_join, string_families
from eventstrata.llm.edit_distance import bounded_edit_distance
from eventstrata.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    apply_random_edits,
    assign_doc_ids,
    generate_prose,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def is_close(left, right, max_edits):
    return (
        abs(len(left) - len(right)) <= max_edits
        and levenshtein(left, right) <= max_edits
    )


def brute_force_dedup(texts):
    seen_lines, expected = set(), {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        retained_lines = []
        for line in lines:
            candidates = (seen_line for seen_line in seen_lines if len(line) >= 20)
            is_duplicate = line in seen_lines or any(
                is_close(line, candidate, 2) for candidate in candidates
            )
            if not line.strip(" \t\r") or not is_duplicate:
                retained_lines.append(line)
            seen_lines.add(line)
        expected[doc_id] = (
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return expected


def make_ordered_lines_df(spark, lines):
    lines_df = spark.createDataFrame(enumerate(lines), "id long, line string")
    return lines_df.withColumn("place", col("id"))


def generate_variants(rng, num_originals, variants_per_line):
    originals = [generate_prose(rng, rng.randint(1, 7)) for _ in range(num_originals)]
    return [
        apply_random_edits(rng, line, rng.randint(0, 4))
        for line in originals
        for _ in range(variants_per_line)
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bounded_edit_distance_matches_capped_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("ab\U0001f600", k=rng.randint(0, 80))) for _ in range(600)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, max_edits + 3)))
        for text in texts
    ]
    pairs += [("", ""), ("", "a"), ("ab", ""), ("ab", "ba"), ("aaa", "aaaaa")]
    distance = bounded_edit_distance(col("one"), col("other"), max_edits)
    rows = (
        spark.createDataFrame(pairs, "one string, other string")
        .select("*", distance)
        .collect()
    )
    for left, right, actual in rows:
        assert actual == min(levenshtein(left, right), max_edits + 1), (left, right)


@pytest.mark.parametrize(
    "max_edits, capacity, giant", [(1, 999, 999), (2, 999, 999), (2, 3, 999), (3, 8, 4)]
)
def test_segment_and_character_blocking_finds_all_similar_pairs(
    spark, monkeypatch, max_edits, capacity, giant
):
    monkeypatch.setattr(edit_join, "_GIANT_BUCKET", giant)
    monkeypatch.setattr(edit_join, "_SAMPLED_PER_GIANT", giant // 2)
    monkeypatch.setattr(string_families, "_PAIR_COST", 0)
    lines = sorted(
        {*generate_variants(random.Random(max_edits), 8, 20), "", "a", "ab", "ba"}
    )
    pairs = edit_join.find_similar_pairs(
        make_ordered_lines_df(spark, lines), max_edits, capacity
    )
    assert sorted(
        map(tuple, pairs.select("one.line", "other.line", "distance").collect())
    ) == [
        (left, right, levenshtein(left, right))
        for left, right in combinations(lines, 2)
        if is_close(left, right, max_edits)
    ]


@pytest.mark.parametrize(
    "max_edits, capacity, pair_cost", [(2, 1, 999), (2, 3, 8), (3, 1, 9999)]
)
def test_deletion_variants_find_every_line_with_an_earlier_match(
    spark, monkeypatch, max_edits, capacity, pair_cost
):
    monkeypatch.setattr(string_families, "_PAIR_COST", pair_cost)
    rng = random.Random(capacity)
    codes = [
        "".join(rng.choices("abcé\U0001f600", k=rng.randint(0, 11))) for _ in range(90)
    ]
    codes += [apply_random_edits(rng, code, rng.randint(1, 4), "aab") for code in codes]
    lines = list(dict.fromkeys(f"Made-up a{code}a code" for code in codes))
    pairs = edit_join.find_similar_pairs(
        make_ordered_lines_df(spark, lines), max_edits, capacity
    )
    assert {row.line for row in pairs.select("other.line").collect()} == {
        later
        for earlier, later in combinations(lines, 2)
        if is_close(earlier, later, max_edits)
    }


def test_templated_lines_do_not_cause_pair_explosion(spark):
    lines = [
        f"All rights reserved. This is page {n:04} of the made-up site"
        for n in range(3000)
    ]
    pairs = edit_join.find_similar_pairs(make_ordered_lines_df(spark, lines), 2)
    pair_count, duplicate_count = pairs.agg(
        count("*"), count_distinct("other.id")
    ).first()
    # Each line is within two edits of more than 300 others.
    assert duplicate_count == len(lines) - 1
    assert pair_count < 10 * len(lines)


def test_removes_exact_and_near_duplicate_lines(spark):
    texts = {
        2: "Subscribe to our newsletter!\n\nSecond page\nPage 2",
        1: "Subscribe to our newsletter\nPage 1\nPage 1\n",
        3: "subscribe to our news letter\nSubscribe to the newsletter",
    }
    rows = collect_by_id(dedup_lines(make_corpus_df(spark, texts)))
    assert {doc_id: (row.text, row.n_removed) for doc_id, row in rows.items()} == {
        1: ("Subscribe to our newsletter\nPage 1\n", 1),
        2: ("\nSecond page\nPage 2", 1),
        3: ("Subscribe to the newsletter", 1),
    }


def test_min_length_applies_only_to_later_line(spark):
    # These lines are synthetic, and some are intentionally truncated.
    texts = {
        1: "All rights reserved\nSkip to the conten\nRead our cookie note",
        2: "All rights reserved.\nSkip to the content.\nRead our cookie not",
    }
    rows = collect_by_id(dedup_lines(make_corpus_df(spark, texts)))
    assert [rows[1].text, rows[2].text] == [texts[1], "Read our cookie not"]


def test_matches_brute_force_dedup(spark, as_if_large):
    rng = random.Random(3)
    lines = (
        generate_variants(rng, 3, 60)
        + ["", " ", "On every page of this made-up site"] * 30
    )
    texts = ["\n".join(rng.choices(lines, k=4)) for _ in range(70)]
    texts = assign_doc_ids(texts + EDGE_CASE_TEXTS * 2)
    rows = collect_by_id(dedup_lines(make_corpus_df(spark, texts)))
    assert {doc_id: tuple(row) for doc_id, row in rows.items()} == brute_force_dedup(
        texts
    )


def test_long_lines_are_compared_without_truncation(spark):
    long_line = generate_prose(random.Random(4), 20_000)
    texts = {1: f"a{long_line}a", 2: f"b{long_line}b", 3: f"cc{long_line}c"}
    rows = collect_by_id(dedup_lines(make_corpus_df(spark, texts)))
    assert [rows[doc_id].n_removed for doc_id in texts] == [0, 1, 0]
