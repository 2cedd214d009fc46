"""Test substring deduplication against a brute-force sliding-window implementation."""

import hashlib
import random

import numpy as np
import pytest

from eventstrata.llm.queries import repeated_substrings
from eventstrata.llm.substring_dedup import dedup_substrings, select_range_boundaries
from eventstrata.llm.suffix_array import anchored_suffixes, multikey_quicksort
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    apply_random_edits,
    assign_doc_ids,
    generate_prose,
    read_texts,
)


def brute_force_dedup(texts, length):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        spans = []
        for start in (start for start, window in enumerate(windows) if window in seen):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + length)
            else:
                spans.append((start, start + length))
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        deduplicated = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        expected[doc_id] = (len(data), spans, deduplicated)
        seen.update(windows)
    return expected


def assert_matches_brute_force(spark, texts, length=50, **kwargs):
    rows = collect_by_id(
        dedup_substrings(make_corpus_df(spark, texts), length, **kwargs)
    )
    actual = {
        doc_id: (row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for doc_id, row in rows.items()
    }
    assert actual == brute_force_dedup(texts, length)
    return actual


def test_removes_only_duplicates_of_at_least_50_bytes(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=50))
    texts = {
        1: f"<{passage}>{passage}",
        2: f"({passage})",
        3: f"[{passage[:49]}]",
        4: passage[:25],
        5: passage[25:],
        6: passage + passage,
    }
    actual = assert_matches_brute_force(spark, texts)
    assert [actual[doc_id][1] for doc_id in texts] == [
        [],
        [(1, 51)],
        [],
        [],
        [],
        [(0, 100)],
    ]


@pytest.mark.parametrize(
    "length, bucket_suffixes", [(50, 100_000), (50, 20), (17, 150), (70, 40)]
)
def test_deduplicates_shared_passages_for_any_bucket_size(
    spark, length, bucket_suffixes
):
    rng = random.Random(length)
    common, *passages = (generate_prose(rng, 20) for _ in range(9))
    texts = [
        generate_prose(rng, 4)
        + common
        + generate_prose(rng, 4)
        + apply_random_edits(rng, rng.choice(passages), n % 3)
        for n in range(120)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=200)) for _ in range(10)]
    texts = assign_doc_ids(texts + EDGE_CASE_TEXTS * 2)
    assert_matches_brute_force(spark, texts, length, bucket_suffixes=bucket_suffixes)


def test_finds_duplicates_throughout_long_text(spark):
    long_text = "".join(random.Random(1).choices("abcdefghij ", k=600_000))
    slice_boundary_text = long_text[(1 << 18) - 30 : (1 << 18) + 30]
    actual = assert_matches_brute_force(
        spark, {1: slice_boundary_text, 2: long_text, 3: long_text[-60:]}
    )
    assert actual[3][2] == b""


def test_repeated_substrings_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert sorted(map(tuple, repeated_substrings(spark, str(data_dir)).collect())) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, spans, deduplicated) in brute_force_dedup(
            read_texts(data_dir), 50
        ).items()
    ]


@pytest.mark.parametrize("partitions", [1, 13])
def test_range_boundaries_are_evenly_spaced_for_any_partition_count(
    spark, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    prefixes = [bytes([n]) * 16 for n in [*range(1, 256, 3), *45 * [130]]]
    sample_df = spark.createDataFrame([(prefix,) for prefix in prefixes], "lead binary")
    assert select_range_boundaries(sample_df, 10).tolist() == sorted(
        sorted(prefixes, reverse=True)[9::10]
    )


def test_every_window_has_exactly_one_anchor():
    data = np.frombuffer(random.Random(2).randbytes(400), np.uint8)
    suffixes = anchored_suffixes(data, np.array([0, 49, 49, 99, 400]), 50)
    starts = [
        s + n
        for s, count in zip(suffixes.start, suffixes.windows)
        for n in range(count)
    ]
    assert starts == [49, *range(99, 351)]
    assert len(suffixes.start) < 40


@pytest.mark.parametrize("count", [0, 1, 2, 1000])
def test_multikey_quicksort(count):
    keys = np.random.default_rng(count).integers(0, 3, (count, 5)).astype(np.uint64)
    order = multikey_quicksort(keys)
    assert sorted(order) == list(range(count))
    assert keys[order].tolist() == sorted(keys.tolist())
