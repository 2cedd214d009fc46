"""Test exact deduplication against reference SQL and under hash collisions."""

import random

from pyspark.sql.functions import length

from eventstrata.llm.exact_dedup import exact_duplicates
from eventstrata.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.compare import assert_same_table, run_duckdb_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    assign_doc_ids,
    write_tables,
)


def test_matches_sql_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_duckdb_query(data_dir, EXACT_DUPLICATE_GROUPS_SQL)
    assert_same_table(exact_duplicate_groups(spark, data_dir), expected)


def test_matches_sql_on_whitespace_variants_and_skewed_group(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("eventstrata.llm.exact_dedup.MAX_SALTED_DIGESTS", 5)
    rng = random.Random(0)
    alphabet = "a \t\n\x0b\x0c\r\xa0"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(400)]
    texts += ["one of many copies"] * 200 + EDGE_CASE_TEXTS + ["long " * 300_000] * 2
    data_dir = write_tables(tmp_path, assign_doc_ids(texts))
    expected = run_duckdb_query(data_dir, EXACT_DUPLICATE_GROUPS_SQL)
    assert_same_table(exact_duplicate_groups(spark, data_dir), expected)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = {
        1: "a b",
        2: "c d",
        3: "a\n\nb",
        4: "c d",
        5: "e f",
        6: "alone",
        7: None,
        8: "",
    }
    rows = collect_by_id(exact_duplicates(make_corpus_df(spark, texts), digest=length))
    assert [(rows[doc_id].keep_id, rows[doc_id].group_size) for doc_id in texts] == [
        *[(1, 2), (2, 2), (1, 2), (2, 2)],
        *[(5, 1), (6, 1), (7, 2), (7, 2)],
    ]
