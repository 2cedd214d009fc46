"""Test PII detection against a Python regex baseline. All names, numbers and addresses are fake."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from eventstrata.llm.label_model import LabelModel
from eventstrata.llm.pii import personal_data
from eventstrata.llm.queries import personal_data_spans
from eventstrata.llm.spans import redact
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    assign_doc_ids,
    write_tables,
)


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    weighted = (
        digit * (position % 2 + 1)
        for position, digit in enumerate(reversed(digits(text)))
    )
    return (
        12 <= len(digits(text)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def find_baseline_spans(text):
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(BASELINE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [span for *_, span in matches]


def test_base_spans_match_regex_baseline(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@@..--__++  ()\né\U0001f600",
        "a",
        "a@b.c",
        "0",
        "255",
        "256",
        "0001",
        "1.2.",
        "3.4",
    ]
    fragments += ["4111 1111 1111 1111", "000000", "+1 (555) 010-9"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(800)]
    texts += [
        "1 " * 50_000,
        "x@y" + ".z" * 50_000,
        "a@b.cd 1.1.1.1\n" * 2000,
        *EDGE_CASE_TEXTS,
    ]
    texts = assign_doc_ids(texts)
    rows = collect_by_id(personal_data_spans(spark, write_tables(tmp_path, texts)))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        row, spans = rows[doc_id], find_baseline_spans(text)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans) for kind in BASELINE_DETECTORS
        ]
        assert set(spans) <= set(row.spans.split(","))


def test_label_model_adds_spans_without_false_positives(spark):
    pii_cases = {
        "Dear Anna Schmidt, write to a.b@example.org.": "Dear [name], write to [email].",
        "﻿\U0001f600 signed Xavo Quillfeather﻿.": "﻿\U0001f600 signed [name]﻿.",
        "Please call (415) 555-0142 today": "Please call [local_phone] today",
        "or call +1 (415) 555-0142": "or call [phone]",
        "SSN: 219-09-9999": "SSN: [social_security]",
        "who lives at 12 Made Up Street": "who lives at [address]",
        "mail someone [at] example [dot] org": "mail [spelled_email]",
    }
    non_pii_texts = [
        "The Golden Gate Bridge is near Union Station.",
        "order 120 4456 7890 of version 1.2.3.400 costs 1999",
        "Anna Anna Anna",
        "part 000-12-3456 of Some Unknown Thing",
        "b" * 500_000 + "@",
    ]
    expected = pii_cases | dict(zip(non_pii_texts, non_pii_texts))
    documents_df = make_corpus_df(spark, dict(enumerate(expected)))
    result_df = documents_df.join(personal_data(documents_df), "doc_id")
    assert (
        dict(result_df.select("text", redact(col("text"), col("spans"))).collect())
        == expected
    )


def test_label_model_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.65, 0.6, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 5)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.03)
    model_accuracy = np.mean((model.posteriors(votes) > 0.5) == (true_labels[:, 0] > 0))
    assert (
        model_accuracy
        > np.mean((votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)) + 0.04
    )
