"""Test every operator with null and duplicate ids, conflicting column names, and empty input."""

import pytest
from pyspark.sql.functions import expr

from eventstrata.llm.decontamination import contamination
from eventstrata.llm.exact_dedup import exact_duplicates
from eventstrata.llm.line_dedup import dedup_lines
from eventstrata.llm.packing import pack_documents
from eventstrata.llm.pii import personal_data
from eventstrata.llm.quality import score_quality
from eventstrata.llm.secret_scan import scan_secrets
from eventstrata.llm.simhash import near_duplicates
from eventstrata.llm.substring_dedup import dedup_substrings
from eventstrata.llm.token_store import read_tokens, write_tokens
from eventstrata.llm.tokens import CachingEncoder, resolve_tokenizer_path
from eventstrata.runtime import new_workspace_path
from tests.llm.corpora import FINDINGS, with_clashing_columns

# The email address and password are fake.
TEXT = "write to a@example.org with password=made-up-0123456789 today"


def make_encoder():
    return CachingEncoder(resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0)


def table(documents, rows, schema):
    return with_clashing_columns(documents.sparkSession.createDataFrame(rows, schema))


def stored_tokens(documents):
    path = new_workspace_path(documents.sparkSession, "tokens")
    write_tokens(documents, make_encoder(), path)
    return read_tokens(documents.sparkSession, path)


def scored(documents):
    return score_quality(
        documents, table(documents, [(1, 1), (1, 1)], "doc_id int, quality int")
    )


def scanned(documents):
    return scan_secrets(documents, table(documents, [], FINDINGS))


def searched(documents):
    return contamination(
        documents, table(documents, [(1, "write to")], "item_id int, text string")
    )


# Each case is (operator, SQL expression, expected values for null text, TEXT and its duplicate).
CASES = {
    "packing": (
        lambda documents: pack_documents(documents, make_encoder()),
        "length > 1",
        [False, True, True],
    ),
    "substrings": (dedup_substrings, "length(kept)", [0, len(TEXT), 0]),
    "lines": (dedup_lines, "text", ["", TEXT, ""]),
    "quality": (scored, "accepted", [True, True, True]),
    "tokens": (stored_tokens, "start = 1", [False, True, False]),
    "personal data": (personal_data, "spans.kind", [[], ["email"], ["email"]]),
    "simhash": (near_duplicates, "component_id", [0, 1, 1]),
    "secrets": (scanned, "spans.probability", [[], [0.5], [0.5]]),
    "exact copies": (exact_duplicates, "group_size", [1, 2, 2]),
    "contamination": (searched, "n_hit", [0, 2, 2]),
}


@pytest.fixture
def documents(spark):
    rows = [
        (0, None),
        (1, TEXT),
        (1, TEXT),
        (2, "lesser"),
        (2, None),
        (2, TEXT),
        (None, TEXT),
    ]
    return with_clashing_columns(spark.createDataFrame(rows, "doc_id int, text string"))


@pytest.mark.parametrize("operator, observed, expected", CASES.values(), ids=CASES)
def test_handles_nulls_and_duplicate_ids(documents, operator, observed, expected):
    actual = operator(documents).select("doc_id", expr(observed)).collect()
    assert sorted(map(tuple, actual)) == list(enumerate(expected))


@pytest.mark.parametrize("operator", [case[0] for case in CASES.values()], ids=CASES)
def test_empty_input_returns_no_rows(documents, operator):
    assert operator(documents.limit(0)).collect() == []
