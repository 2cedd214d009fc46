"""Test the encoder against the reference tokenizer and the token store for lossless round trips."""

import random
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from eventstrata.llm.grammar import Grammar, _sort_by_key, compress
from eventstrata.llm.queries import compressed_token_ids
from eventstrata.llm.token_store import read_tokens, write_tokens
from eventstrata.llm.tokens import CachingEncoder, cut_words, resolve_tokenizer_path
from eventstrata.llm.workspace import broadcast_with_code
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    assign_doc_ids,
    reference_token_ids,
    generate_prose,
    read_texts,
)

VOCABULARY = "word_bpe_49k.json"


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", VOCABULARY])
@pytest.mark.parametrize("memory_bytes", [2000, 1 << 20])
def test_per_word_encoding_matches_full_text_encoding(name, memory_bytes):
    rng = random.Random(0)
    alphabet = "aZsé9'.,!<  \n\n\t\r\x00\x1c\x85 ­̸́  　語Σ"
    encoder = CachingEncoder(resolve_tokenizer_path(name), 7, memory_bytes)
    for _ in range(3):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 25))) for _ in range(1500)
        ]
        texts += EDGE_CASE_TEXTS[1:]
        ids, offsets = encoder.encode(cut_words(pa.array(texts)))
        actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
        assert actual == list(
            reference_token_ids(dict(enumerate(texts)), name, 7).values()
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", VOCABULARY])
@pytest.mark.parametrize("change", ["none", "added word", "split at capitals"])
def test_alphabetic_word_encoding_matches_full_text_encoding(name, change, tmp_path):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    if change == "added word":
        tokenizer.add_tokens(["heth"])
    if change == "split at capitals":
        camel_case_splitter = pre_tokenizers.Split(
            Regex("(?<=[a-z])[A-Z]"), "merged_with_next"
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [camel_case_splitter, tokenizer.pre_tokenizer]
        )
    tokenizer.save(str(tmp_path / name))
    latin_chars = "".join(map(chr, range(0xC0, 0x100)))
    text = "an iPhone " + "".join(
        random.Random(0).choices("the THE " * 9 + latin_chars, k=20_000)
    )
    ids, _ = CachingEncoder(tmp_path / name, 0).encode(
        cut_words(pa.array([f"{text} whether"]))
    )
    assert (
        ids[:-1].tolist()
        == tokenizer.encode(f"{text} whether", add_special_tokens=False).ids
    )


def test_rejects_context_dependent_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="independently"):
        CachingEncoder(tmp_path / "prefixed.json", 0)


def test_broadcast_encoder_unpickles_without_package_installed(spark, tmp_path):
    broadcast = broadcast_with_code(
        spark, CachingEncoder(resolve_tokenizer_path(VOCABULARY), 5)
    )
    script = f"""
import pickle, sys
sys.modules["eventstrata"] = None
print(pickle.load(open({broadcast._path!r}, "rb")).end_id)"""
    assert (
        subprocess.check_output([sys.executable, "-c", script], cwd=tmp_path).strip()
        == b"5"
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=60),
    st.integers(1, 9),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(pattern, repeats, data):
    ids = np.array(pattern * repeats, np.uint32)
    grammar = Grammar.from_bytes(compress(ids, min_count=2, min_gain=0).to_bytes())
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_replaces_most_frequent_overlapping_pair():
    grammar = compress(
        np.array([1, 2, 3, 4, 1, 2, 3, 5, 2, 3]), min_count=2, min_gain=0
    )
    assert list(zip(grammar.left, grammar.right, grammar.lengths)) == [
        (2, 3, 2),
        (1, 6, 3),
    ]
    assert grammar.sequence.tolist() == [7, 4, 7, 5, 6]


def test_compresses_repetitive_input():
    assert len(compress(np.zeros(100_000, np.uint32)).to_bytes()) < 300
    assert len(compress(np.tile(np.arange(500), 200)).to_bytes()) < 4000


def test_shared_passage_in_mostly_unique_input_compresses_to_one_symbol():
    passage = np.arange(200)
    unique_ids = np.arange(200, 100_200).reshape(10, -1)
    ids = np.concatenate([np.append(chunk, passage) for chunk in unique_ids])
    grammar = compress(ids)
    assert len(grammar.sequence) == unique_ids.size + 10
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


def test_infrequent_run_does_not_block_frequent_pair():
    ids = [2, 1, 1, 1, 3, 2, 1, 1, 1, 4, 2, 1, 1, 1, 5, 2, 1]
    grammar = compress(np.array(ids))
    assert list(zip(grammar.left, grammar.right)) == [(2, 1)]


def test_large_key_fallback_matches_packed_key_sort():
    keys = np.random.default_rng(0).integers(0, 9, 100)
    positions = np.arange(100) * 3
    assert np.array_equal(
        _sort_by_key(keys, positions, 9), _sort_by_key(keys, positions, 1 << 62)
    )


def test_counts_pairs_with_new_symbol_on_either_side():
    phrase = [1, 2, 3, 4]
    ids = [*phrase, 5, *phrase, 6, 2, 3, 7, *phrase]
    grammar = compress(np.array(ids), min_count=2, min_gain=0)
    assert grammar.lengths.tolist() == [2, 3, 4]
    assert grammar.sequence.tolist() == [10, 5, 10, 6, 8, 7, 10]


def assert_round_trip(rows, texts, digest):
    start = 0
    for doc_id, ids in sorted(reference_token_ids(texts, VOCABULARY, 1).items()):
        expected = digest(np.array(ids, "<u4").tobytes())
        assert tuple(rows.pop(doc_id)) == (doc_id, start, len(ids), expected)
        start += len(ids)
    assert not rows


def test_token_store_supports_full_and_filtered_reads(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randint(1, 60)) for _ in range(150)]
    texts = assign_doc_ids([*texts, *EDGE_CASE_TEXTS * 2, generate_prose(rng, 60_000)])
    path = str(tmp_path / "tokens")
    write_tokens(
        make_corpus_df(spark, texts),
        CachingEncoder(resolve_tokenizer_path(VOCABULARY), 1),
        path,
        1500,
    )
    assert spark.read.parquet(path).count() > 20

    rows = collect_by_id(read_tokens(spark, path))
    sampled_ids = rng.sample(sorted(texts), 5)
    assert collect_by_id(read_tokens(spark, path, [*sampled_ids, 12])) == {
        doc_id: rows[doc_id] for doc_id in sampled_ids
    }
    assert read_tokens(spark, path, []).isEmpty()
    assert_round_trip(rows, texts, bytes)


def test_compressed_token_ids_query_round_trips(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = collect_by_id(compressed_token_ids(spark, str(data_dir)))
    assert_round_trip(rows, read_texts(data_dir), zlib.crc32)
