"""Test secret scanning on held-out findings. All credentials are random, fake values."""

import random
import uuid
from string import ascii_letters, digits

from pyspark.sql.functions import col

from eventstrata.llm.forest import RandomForest
from eventstrata.llm.secret_scan import candidates, features, scan_secrets
from eventstrata.runtime import materialise
from tests.llm.corpora import FINDINGS, EDGE_CASE_TEXTS, collect_by_id, make_corpus_df

WORDS = "account default manager request service handler your value here".split()


def generate_finding(rng):
    """Return a random finding as (path, left context, value, right context, is_secret)."""
    random_text = "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 40)))
    hex_text = rng.randbytes(20).hex()
    words = rng.sample(WORDS, 4)
    path, prefix, value, is_secret = rng.choice(
        [
            ("app/main.py", "password=", random_text, True),
            ("app/main.py", "", random_text, True),
            ("app/main.py", "token: ", hex_text, True),
            ("app/main.py", "commit ", hex_text, False),
            ("tests/data.py", "password=", random_text, False),
            ("app/main.py", "password=", "_".join(words), False),
            ("app/main.py", "", "".join(map(str.title, words)), False),
            ("app/main.py", "", str(uuid.UUID(int=rng.getrandbits(128))), False),
        ]
    )
    return (
        path,
        f"é {rng.choice(WORDS)} {prefix}",
        value,
        f" {rng.choice(WORDS)}",
        is_secret,
    )


def test_classifies_held_out_findings(spark):
    rng = random.Random(0)
    labelled = [
        *(generate_finding(rng) for _ in range(600)),
        (None,) * 4 + (False,),
        ("",) * 4 + (None,),
    ]
    held_out = [generate_finding(rng) for _ in range(200)]
    records = [
        (path, before + value + after) for path, before, value, after, _ in held_out
    ]
    records += [(None, text) for text in EDGE_CASE_TEXTS]
    documents_df = spark.createDataFrame(
        [(n, *record) for n, record in enumerate(records)],
        "doc_id long, source string, text string",
    )
    rows = collect_by_id(
        scan_secrets(documents_df, spark.createDataFrame(labelled, FINDINGS))
    )

    n_correct = 0
    for doc_id, (_, before, value, _, is_secret) in enumerate(held_out):
        assert rows[doc_id].n_candidates == 1
        offsets = [(span.start, span.end) for span in rows[doc_id].spans]
        n_correct += offsets == [(len(before), len(before + value))] * is_secret
    assert n_correct >= 196
    assert all(
        rows[doc_id].spans == [] for doc_id in range(len(held_out), len(records))
    )


def test_any_value_after_secret_keyword_is_a_candidate(spark):
    # These credentials are fake.
    cases = [
        ("password=", "hunter2", ""),
        ("pwd:\t", "x", "\nnext"),
        ("Authorization: Bearer ", "a1B2c3D4e5", " sent"),
        ("token" + " " * 300 + "=" + " " * 300 + "'", "pä(5)", "'"),
        ('{"secret":\n  "', "k9z", '"}'),
        ("api key=", "Zq4", ""),
        ("DATABASE_ADMIN_PASSWORD=", "Zq4", ""),
        ("auth => ", "WnE0eA==", ""),
        ("login:\t\t", "a1B2c3D4e5", ""),
    ]
    texts = {n: "".join(case) for n, case in enumerate(cases)} | {
        99: "monkey 12, keys 3, a key's"
    }
    rows = collect_by_id(
        scan_secrets(make_corpus_df(spark, texts), spark.createDataFrame([], FINDINGS))
    )
    for doc_id, (before, value, _) in enumerate(cases):
        offsets = [(span.start, span.end) for span in rows[doc_id].spans]
        assert (len(before), len(before + value)) in offsets, texts[doc_id]
    assert rows[99].n_candidates == 0


def test_candidate_context_collapses_whitespace_and_includes_other_candidates(spark):
    # This credential is fake.
    candidates_df = candidates(
        make_corpus_df(spark, {1: "an api key" + " " * 90 + "=\tZq4 here"})
    )
    assert candidates_df.orderBy("start").select(
        "before", "value", "after"
    ).collect() == [
        ("an api ", "key", " = Zq4 here"),
        ("an api key = ", "Zq4", " here"),
    ]


def test_extracts_features_from_findings(spark):
    rows = [("docs/a.md", "my API_KEY = '", "YourKey12-value", "", True)]
    rows.append((None, None, "Ab1" * 20_000, None, True))
    feature_cols = features(["your", "key", "values", "it's"])
    short_row, long_row = (
        spark.createDataFrame(rows, FINDINGS).withColumns(feature_cols).collect()
    )
    assert (
        short_row.dictionary_coverage,
        short_row.digits,
        short_row.class_changes,
    ) == (7, 2, 5)
    assert (
        short_row.harmless_path,
        short_row.is_assigned,
        short_row.after_secret_word,
    ) == (1, 1, 1)
    assert (long_row.length, long_row.class_changes, long_row.dictionary_coverage) == (
        15,
        15,
        0,
    )


def test_random_forest_learns_feature_interaction(spark):
    rng = random.Random(1)
    vectors = [[rng.randrange(16) for _ in range(3)] for _ in range(1500)]
    rows = [
        (n, vector, (vector[0] > 5) != (vector[1] > 9))
        for n, vector in enumerate(vectors)
    ]
    examples_df = spark.createDataFrame(
        rows, "id long, features array<int>, label boolean"
    )
    examples_df = materialise(examples_df, "examples")
    forest = RandomForest.fit(
        examples_df.filter("id < 1000"), width=3, trees=8, depth=5
    )
    prediction = forest.probability(col("features")) > 0.5
    assert (
        examples_df.filter("id >= 1000").filter(prediction != col("label")).count()
        <= 10
    )
