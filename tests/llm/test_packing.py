"""Test that packing emits each token exactly once, limits padding and groups related documents."""

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod

from eventstrata.llm.bm25 import (
    Bm25Index,
    CorpusStatistics,
    cross_scores,
    posting_rows,
    build_queries,
    shard_terms,
)
from eventstrata.llm.neighbours import (
    find_top_neighbours,
    linked_groups,
    shard_by_similarity,
)
from eventstrata.llm.packing import pack_documents
from eventstrata.llm.queries import retrieval_packing
from eventstrata.llm.tokens import CachingEncoder, cut_words, resolve_tokenizer_path
from tests.builders import list_data_files, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    assign_doc_ids,
    reference_token_ids,
    generate_prose,
    read_texts,
)

VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(resolve_tokenizer_path(VOCABULARY), end_id=0)


def group_pieces(pieces, group_col, offset_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[group_col]]
        )
        groups[piece[group_col]].append(piece)
    return groups


def test_packs_each_token_exactly_once(spark, encoder):
    rng = random.Random(0)
    texts = [generate_prose(rng, rng.randint(1, 90)) for _ in range(300)]
    texts = assign_doc_ids(
        [*texts, *EDGE_CASE_TEXTS * 2, " a" * 127, generate_prose(rng, 20_000)]
    )
    pieces = pack_documents(
        make_corpus_df(spark, texts), encoder, window=128, shard_bytes=60_000
    ).collect()

    expected = reference_token_ids(texts, VOCABULARY, 0)
    assert {
        doc_id: np.frombuffer(
            b"".join(piece.ids for piece in doc_pieces), "<u4"
        ).tolist()
        for doc_id, doc_pieces in group_pieces(pieces, "doc_id", "start").items()
    } == expected
    assert all(piece.doc_tokens == len(expected[piece.doc_id]) for piece in pieces)
    assert all(len(piece.ids) == 4 * piece.length > 0 for piece in pieces)

    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    sizes = [sum(piece.length for piece in sequence) for sequence in sequences]
    assert max(sizes) == 128
    assert sum(sizes) > 0.98 * 128 * len(sizes)

    reversed_df = make_corpus_df(spark, dict(reversed(texts.items()))).coalesce(1)
    repacked = pack_documents(
        reversed_df, encoder, window=128, shard_bytes=60_000
    ).collect()
    assert sorted(repacked) == sorted(pieces)


def test_packing_query_matches_reference_tokens(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = reference_token_ids(read_texts(data_dir), VOCABULARY, 0)
    pieces = retrieval_packing(spark, str(data_dir)).collect()
    for piece in pieces:
        ids = expected[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    total_tokens = sum(map(len, expected.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens > 0.99 * 1024 * len(
        group_pieces(pieces, "sequence_id", "offset")
    )


def test_each_sequence_contains_one_topic(spark, encoder):
    topics = ["cat dog cow hen pig", "red blue green pink grey", "one two six ten nine"]
    rng = random.Random(1)
    texts = {
        n: " " + " ".join(rng.choices(topics[n % 3].split(), k=15)) for n in range(36)
    }
    pieces = pack_documents(make_corpus_df(spark, texts), encoder, window=64).collect()
    for sequence in group_pieces(pieces, "sequence_id", "offset").values():
        assert len(sequence) == 4
        assert len({piece.doc_id % 3 for piece in sequence}) == 1


def test_groups_small_topics_across_shards(spark, encoder):
    topics = (
        "cat dog cow hen pig red blue green pink one two six ten nine sun moon".split()
    )
    texts = assign_doc_ids(
        f" {topic}" * 14 + " the" for topic in topics for _ in range(4)
    )
    pieces = pack_documents(
        make_corpus_df(spark, texts), encoder, window=64, shard_bytes=5000
    ).collect()
    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    topic_counts = [
        Counter(texts[piece.doc_id] for piece in sequence) for sequence in sequences
    ]
    intact_topics = [counts for counts in topic_counts if list(counts.values()) == [4]]
    # Five shards have four boundaries, each of which can split one topic.
    assert len(intact_topics) >= len(topics) - 4


def test_sharded_neighbour_search_matches_brute_force(spark):
    rng = random.Random(3)
    texts = assign_doc_ids(
        [*(generate_prose(rng, rng.randint(1, 60)) for _ in range(400)), "", "alone"]
    )
    term_freqs = {
        doc_id: Counter(text.lower().rstrip(".").split())
        for doc_id, text in texts.items()
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs.values()) / len(term_freqs)

    def bm25_score(query_id, doc_id):
        tf = term_freqs[doc_id]
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        return sum(
            math.log(
                1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (tf[term] * 2.2 / (tf[term] + length_norm))
            for term in term_freqs[query_id].keys() & tf.keys()
        )

    sharded_df = make_corpus_df(spark, texts).withColumn(
        "shard", pmod(F.hash("doc_id"), lit(9))
    )
    terms = shard_terms(sharded_df)
    neighbours_df = find_top_neighbours(
        sharded_df, terms, CorpusStatistics.of(terms, len(texts)), 9, 5
    )
    actual = defaultdict(dict)
    for query_id, doc_id, score in neighbours_df.collect():
        assert score == pytest.approx(bm25_score(query_id, doc_id), rel=1e-5)
        actual[query_id][doc_id] = score
    for query_id in texts:
        top_scores = sorted(
            filter(
                None,
                (
                    bm25_score(query_id, doc_id)
                    for doc_id in texts
                    if doc_id != query_id
                ),
            )
        )[-5:]
        assert sorted(actual[query_id].values()) == pytest.approx(top_scores, rel=1e-5)


def test_index_shards_group_texts_by_vocabulary_and_length(spark):
    texts = {
        n: ("the cat the ", "der Hut der ")[n % 2] * (1 + n // 2) for n in range(20)
    }
    texts |= {20: "", 21: "...", 22: "", 23: " ", 24: "a zoo"}
    sized_df = make_corpus_df(spark, texts).withColumn("bytes", length("text") + 10_000)
    shards = dict(shard_by_similarity(sized_df, 50_000).collect())
    expected_order = [21, 23, 20, 22, 24, *range(19, 0, -2), *range(18, -1, -2)]
    assert shards == {
        doc_id: position // 5 for position, doc_id in enumerate(expected_order)
    }


def test_batched_shard_queries_find_all_neighbours_with_small_blocks(
    spark, monkeypatch
):
    for name, value in {
        "SCORES_AT_ONCE": 200,
        "MATCHES_AT_ONCE": 300,
        "DENSE_CELLS": 150,
    }.items():
        monkeypatch.setattr(f"eventstrata.llm.bm25._{name}", value)
    rng = random.Random(6)
    texts = (
        [generate_prose(rng, rng.randint(1, 60)) for _ in range(300)]
        + ["twin"] * 60
        + ["", "alone"]
    )
    sharded_df = make_corpus_df(spark, dict(enumerate(texts)))
    sharded_df = sharded_df.withColumn("shard", pmod(F.hash("doc_id"), lit(25)))
    terms = shard_terms(sharded_df)
    neighbours_df = find_top_neighbours(
        sharded_df, terms, CorpusStatistics.of(terms, len(texts)), 25, 3
    )
    actual = defaultdict(dict)
    for query_id, doc_id, score in neighbours_df.collect():
        actual[query_id][doc_id] = score

    index = Bm25Index(cut_words(pa.array(texts)))
    for query_id in range(len(texts)):
        expected_scores, actual_scores = index.scores(query_id), list(
            actual[query_id].values()
        )
        expected_scores[query_id] = 0
        assert actual_scores == pytest.approx(
            [expected_scores[doc_id] for doc_id in actual[query_id]], rel=1e-5
        )
        assert sorted(actual_scores) == pytest.approx(
            sorted(expected_scores[expected_scores > 0])[-3:], rel=1e-5
        )
    assert set(actual[301]) == {300, 302, 303}
    assert all(set(actual[query_id]) == {300, 301, 302} for query_id in range(303, 360))


def test_duplicates_are_scored_once_and_ranked_individually(
    spark, tmp_path, monkeypatch
):
    def cross_scores_spy(queries, postings, size):
        (tmp_path / f"{queries.size}-by-{size}").touch()
        return cross_scores(queries, postings, size)

    monkeypatch.setattr("eventstrata.llm.neighbours.cross_scores", cross_scores_spy)
    # For the query "cat", the "dog" and "hen" duplicates have tied scores and interleaved ids.
    tied_texts = ["cat dog", "cat hen", "Dog, cat!", "hen cat"] * 3
    texts = [*tied_texts, "cat cow cow cow", "cat cow cow", "cat", "", "..."] * 2
    rows = [
        (doc_id, text, 2 * doc_id // len(texts)) for doc_id, text in enumerate(texts)
    ]
    sharded_df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    terms = shard_terms(sharded_df)
    neighbours_df = find_top_neighbours(
        sharded_df, terms, CorpusStatistics.of(terms, len(texts)), 2, 4
    )

    index = Bm25Index(cut_words(pa.array(texts)))
    expected = {}
    for query_id in range(len(texts)):
        scores = index.scores(query_id)
        scores[query_id] = 0
        top_ids = np.argsort(-scores, kind="stable")[:4]
        expected |= {
            (query_id, doc_id): scores[doc_id] for doc_id in top_ids if scores[doc_id]
        }
    actual = {
        (query_id, doc_id): score for query_id, doc_id, score in neighbours_df.collect()
    }
    assert actual == pytest.approx(expected, rel=1e-5)
    assert [marker.name for marker in tmp_path.iterdir()] == ["6-by-6"]


def test_search_tasks_with_more_queries_start_first(spark):
    shard_sizes = {0: 2, 1: 1, 2: 4, 3: 5, 6: 2, 9: 12, 16: 6}
    shards = [shard for shard, size in shard_sizes.items() for _ in range(size)]
    rows = [(doc_id, "cat dog", shard) for doc_id, shard in enumerate(shards)]
    sharded_df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    terms = shard_terms(sharded_df)
    neighbours_df = find_top_neighbours(
        sharded_df, terms, CorpusStatistics.of(terms, len(rows)), 17, 1
    )
    counts_by_task = sorted(
        neighbours_df.groupBy("_metadata.file_name").count().collect()
    )
    assert [count for _, count in counts_by_task] == [12, 9, 6, 3, 2]
    actual = sorted(neighbours_df.select("doc_id", "neighbour").collect())
    assert actual == [(0, 1), *((doc_id, 0) for doc_id in range(1, len(rows)))]


def test_groups_connected_documents_within_size_limit(spark):
    chain_edges = [(n, n + 4, 10.0 + n) for n in range(36)] + [(0, 1, 1.0)]
    star_edges = [(n, 40, 5.0) for n in range(41, 70)]
    edges_df = spark.createDataFrame(
        chain_edges + star_edges, "doc_id long, neighbour long, score double"
    )
    sizes_df = spark.range(80).select(col("id").alias("doc_id"), lit(1).alias("bytes"))
    shards = dict(linked_groups(sizes_df, edges_df, 10).collect())
    assert Counter(shards.values()) == dict.fromkeys(range(8), 10)
    assert all(shards[n] == shards[n % 4] for n in range(40))


def test_idf_uses_corpus_wide_document_frequencies(spark, encoder, monkeypatch):
    def shard_by_id_range(sizes_df, *_):
        return sizes_df.select(
            "doc_id", (col("doc_id") / 100).cast("int").alias("shard")
        )

    monkeypatch.setattr("eventstrata.llm.packing.linked_groups", shard_by_id_range)
    # "cat" is rarer than "dog" in the first shard, but more frequent in the corpus.
    texts = {1: " cat dog hen", 2: " cat", 3: " dog", 4: " dog"}
    texts |= dict.fromkeys(range(100, 110), " cat")
    pieces = pack_documents(
        make_corpus_df(spark, texts), encoder, window=64, shard_bytes=3000
    ).collect()
    assert [
        piece.doc_id for piece in group_pieces(pieces, "sequence_id", "offset")[0]
    ] == [1, 3, 4, 2]


def test_texts_are_shuffled_by_shard_once(spark, encoder):
    plan = get_physical_plan(pack_documents(make_corpus_df(spark, {1: "a"}), encoder))
    assert (
        sum("Exchange" in line and "shard" in line for line in plan.splitlines()) == 1
    )


def test_each_plan_shuffles_texts_and_terms_at_most_once_and_index_is_compact(
    spark, encoder, tmp_path, configure, monkeypatch, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(5)
    doc_terms = [rng.sample(range(1500), rng.randint(100, 500)) for _ in range(600)]
    texts = assign_doc_ids(
        " ".join(f"w{n}" for n in term_ids) for term_ids in doc_terms
    )
    make_corpus_df(spark, texts).repartition(8).write.parquet(str(tmp_path / "texts"))
    plans = []
    stored_bytes = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        writer._df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_parquet(writer, path)
        files = list_data_files(path.removeprefix("file:"))
        stored_bytes[path.rpartition("/")[2]] = sum(
            file.stat().st_size for file in files
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    pieces_df = pack_documents(
        spark.read.parquet(str(tmp_path / "texts")), encoder, shard_bytes=600_000
    )
    pieces_df.write.parquet(str(tmp_path / "pieces"))
    for column in ("text", "part"):
        shuffle_pattern = rf"\) Exchange\nInput .*\b{column}#"
        assert max(len(re.findall(shuffle_pattern, plan)) for plan in plans) == 1
    assert 0 < stored_bytes["index"] < 3 * sum(map(len, doc_terms))


def test_indexing_and_search_share_one_python_worker_pool(
    spark, encoder, tmp_path, monkeypatch
):
    def make_spy(step, func):
        def spy(*args):
            (tmp_path / f"{step}-{os.getppid()}").touch()
            return func(*args)

        return spy

    monkeypatch.setattr("eventstrata.llm.bm25.cut_words", make_spy("index", cut_words))
    monkeypatch.setattr(
        "eventstrata.llm.neighbours.posting_rows", make_spy("search", posting_rows)
    )
    pack_documents(
        make_corpus_df(spark, assign_doc_ids(["cat dog", "dog hen", "hen cat"])),
        encoder,
        shard_bytes=500,
    )
    steps, parent_pids = zip(
        *(marker.name.split("-") for marker in tmp_path.iterdir()), strict=True
    )
    assert set(steps) == {"index", "search"}
    assert len(set(parent_pids)) == 1


def test_packs_corpus_of_only_null_and_empty_texts(spark, encoder):
    pieces = pack_documents(make_corpus_df(spark, {2: None, 1: ""}), encoder).collect()
    assert sorted((piece.doc_id, piece.offset, piece.length) for piece in pieces) == [
        (1, 0, 1),
        (2, 1, 1),
    ]


def test_scores_match_bm25_formula():
    rng = random.Random(2)
    texts = [generate_prose(rng, rng.randint(1, 40)) for _ in range(30)] + [""]
    term_freqs = [Counter(text.lower().rstrip(".").split()) for text in texts]
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def bm25_weight(term, tf):
        doc_freq = sum(term in doc_tf for doc_tf in term_freqs)
        idf = math.log(1 + (len(term_freqs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length))
        )

    index = Bm25Index(cut_words(pa.array(texts)))
    expected = np.array(
        [sum(bm25_weight(term, tf) for term in term_freqs[0]) for tf in term_freqs]
    )
    assert index.scores(0)[1:] == pytest.approx(expected[1:])
    is_odd = np.arange(len(texts)) % 2 == 1
    index.retain(is_odd)
    assert index.scores(0) == pytest.approx(expected * is_odd)


def test_scores_all_rare_terms_without_materialising_matches():
    rng = random.Random(4)
    texts = [
        " ".join(f"w{n}" for n in rng.sample(range(20_000), 1000)) for _ in range(300)
    ]
    index = Bm25Index(cut_words(pa.array(texts)))
    doc_freqs = Counter(term for text in texts for term in text.split())
    n_matches = sum(count**2 for count in doc_freqs.values())
    queries = build_queries(index.postings(), len(texts))
    postings = posting_rows(index.postings())

    tracemalloc.start()
    try:
        scores = np.vstack(list(cross_scores(queries, postings, len(texts))))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(
        scores, [index.scores(n) for n in range(len(texts))], rtol=1e-5
    )
    # Materialising a matrix index and a weight would take 12 bytes per match.
    assert peak_bytes < 12 * n_matches


def test_shard_without_shared_terms_scores_zero():
    query_index, target_index = (
        Bm25Index(cut_words(pa.array(texts))) for texts in (["a", "a"], ["b", ""])
    )
    [scores] = cross_scores(
        build_queries(query_index.postings(), 2),
        posting_rows(target_index.postings()),
        2,
    )
    assert scores.tolist() == [[0, 0], [0, 0]]
