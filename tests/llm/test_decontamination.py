"""Test decontamination and the positional index against reference SQL and a brute-force scan."""

import random

from eventstrata.llm.decontamination import contamination
from eventstrata.llm.positional_index import PositionalIndex
from eventstrata.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.compare import assert_same_table, run_duckdb_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    assign_doc_ids,
    write_tables,
)


def test_matches_sql_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = run_duckdb_query(data_dir, BENCHMARK_CONTAMINATION_SQL)
    assert_same_table(benchmark_contamination(spark, data_dir), expected)


def test_matches_sql_on_frequent_words_without_broadcast_joins(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("eventstrata.llm.joins.MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)

    def generate_text(min_words, max_words):
        words = rng.choices(
            ["The ", "the_", "é, ", "É\n"], k=rng.randint(min_words, max_words)
        )
        return "".join(words)

    items = [
        *(generate_text(7, 25) for _ in range(25)),
        "two WORDS!",
        "x",
        "x",
        "...",
        None,
    ]
    texts = assign_doc_ids(
        [
            *(generate_text(0, 200) for _ in range(40)),
            *EDGE_CASE_TEXTS,
            items[0],
            "a " * 9000 + "x",
        ]
    )
    data_dir = write_tables(tmp_path, texts, benchmark=list(enumerate(items)))
    expected = run_duckdb_query(data_dir, BENCHMARK_CONTAMINATION_SQL)
    assert_same_table(benchmark_contamination(spark, data_dir), expected)


def test_near_matches_are_counted_separately_from_exact_matches(spark):
    items = [(10, "a b c d e"), (9, "c d e"), (9, "c d e"), (None, "z")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = {1: "x A b, c d e", 2: "a b x c d", 3: "a b x x c d", 4: "z z"}
    rows = collect_by_id(
        contamination(make_corpus_df(spark, texts), benchmark, window_words=4, slop=1)
    )
    assert [tuple(rows[doc_id]) for doc_id in texts] == [
        (1, 6, 5, [9, 10], 0),
        (2, 5, 0, [], 1),
        (3, 6, 0, [], 0),
        (4, 2, 2, [], 0),
    ]


def test_proximity_search_on_reopened_index_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    documents = [rng.choices("abcdefg", k=60) for _ in range(8)]
    phrases = [rng.choices("abcdefgh", k=rng.randint(1, 5)) for _ in range(12)]
    expected = set()
    for doc_id, words in enumerate(documents):
        for phrase_id, phrase in enumerate(phrases):
            for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
                distances = [
                    min(
                        [
                            9,
                            *(
                                abs(pos - expected_pos)
                                for pos, word in enumerate(words)
                                if word == term
                            ),
                        ]
                    )
                    for expected_pos, term in enumerate(phrase, start)
                ]
                if max(distances) <= 2:
                    expected.add(
                        (phrase_id, doc_id, start, len(phrase), sum(distances))
                    )

    path = str(tmp_path / "index")
    PositionalIndex.build(
        make_corpus_df(spark, dict(enumerate(map(" ".join, documents)))), path
    )
    phrases_df = spark.createDataFrame(
        enumerate(phrases), "phrase_id long, terms array<string>"
    )
    actual = PositionalIndex.open(spark, path).search(phrases_df, slop=2).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
