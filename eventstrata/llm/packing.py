"""Pack documents into training sequences, grouping lexically related documents together."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod

from eventstrata.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from eventstrata.llm.bm25 import Bm25Index, CorpusStatistics, shard_terms
from eventstrata.llm.corpus import texts
from eventstrata.llm.joins import group_round_robin
from eventstrata.llm.neighbours import (
    find_top_neighbours,
    linked_groups,
    shard_by_similarity,
)
from eventstrata.llm.tokens import CachingEncoder, PreTokenizedTexts, cut_words
from eventstrata.llm.workspace import broadcast_with_code, scratch
from eventstrata.runtime import materialise, setting

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)

# Per-document overhead added to the text size, which caps the number of tiny documents per shard.
_DOCUMENT_BYTES = 256

# (document index within its shard, start token offset, token count)
_Chunk = tuple[int, int, int]


def pack_documents(
    documents: DataFrame,
    encoder: CachingEncoder,
    window: int = 1024,
    max_padding: int = 4,
    shard_bytes: int = 4 << 20,
    num_neighbours: int = 10,
) -> DataFrame:
    """Split tokenized documents into chunks and pack them into sequences of up to `window` tokens.

    Return one row per chunk: `length` tokens of `doc_id`, beginning at `start`, placed at `offset`
    in `sequence_id`. `doc_tokens` is the document's total token count, and `ids` holds the chunk's
    token ids as little-endian uint32. Every sequence except a shard's last needs at most
    `max_padding` padding tokens.

    Each document is linked to its top `num_neighbours` BM25 matches in the whole corpus. The graph
    is partitioned along its strongest edges into shards of about `shard_bytes`, so no source or
    group of duplicates causes skew. Each shard is tokenized, indexed and packed in one task.
    Sequence ids are unique but not consecutive, and don't depend on the input partitioning.

    Null or empty text yields only the end token, and long texts fill sequences of their own. Ties
    go to the smallest `doc_id`. Rows with a null id are dropped, duplicate ids count once, extra
    columns are ignored and an empty corpus returns no rows.
    """
    if not 0 <= max_padding < window:
        raise ValueError("max_padding must be at least 0 and less than the window")
    spark = documents.sparkSession
    corpus_df = texts(documents)
    doc_bytes = octet_length("text").cast("long") + _DOCUMENT_BYTES
    num_docs, total_bytes = corpus_df.agg(count("*"), F.sum(doc_bytes)).first()
    num_shards = (total_bytes or 0) // shard_bytes + 1
    broadcast_encoder = broadcast_with_code(spark, encoder)

    def pack_shard(
        shard_id: int,
        doc_ids: pa.ChunkedArray,
        words: PreTokenizedTexts,
        index: Bm25Index,
    ):
        token_ids, doc_offsets = broadcast_encoder.value.encode(words)
        doc_lengths = np.diff(doc_offsets)
        sequences = list(_build_sequences(doc_lengths, index, window, max_padding))
        chunk_counts = np.array([len(chunks) for chunks in sequences])
        doc_indices, starts, lengths = np.concatenate(sequences).T
        chunk_offsets = lengths_to_offsets(lengths)
        return pa.table(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids": to_binary_array(
                    token_ids[
                        concat_ranges(doc_offsets[doc_indices] + starts, lengths)
                    ],
                    chunk_offsets,
                ),
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": np.repeat(
                    np.arange(len(chunk_counts)) * num_shards + shard_id, chunk_counts
                ),
                "offset": chunk_offsets[:-1]
                - np.repeat(
                    chunk_offsets[lengths_to_offsets(chunk_counts)[:-1]], chunk_counts
                ),
            }
        )

    def pack_whole_corpus(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        words = cut_words(table["text"])
        return pack_shard(0, table["doc_id"], words, Bm25Index(words))

    if num_shards == 1:
        single_shard_df = corpus_df.withColumn(
            "shard", pmod(F.hash("doc_id"), lit(num_shards))
        )
        return group_round_robin(single_shard_df, "shard").applyInArrow(
            pack_whole_corpus, _CHUNK_SCHEMA
        )

    with scratch(spark) as persist_result, setting(
        spark, "spark.sql.parquet.compression.codec", "zstd"
    ):
        # Clean up the search's temporary data before shuffling the texts into their groups.
        with scratch(spark) as persist_intermediate:
            sized_df = corpus_df.withColumn("bytes", doc_bytes)
            sharded_df = corpus_df.join(
                shard_by_similarity(sized_df, shard_bytes), "doc_id"
            )
            sharded_df = materialise(sharded_df, "shard-texts")
            terms_df = materialise(shard_terms(sharded_df), "terms")
            statistics = CorpusStatistics.of(terms_df, num_docs)
            neighbours_df = find_top_neighbours(
                sharded_df, terms_df, statistics, num_shards, num_neighbours
            )
            groups_df = persist_intermediate(
                linked_groups(sized_df.drop("text"), neighbours_df, shard_bytes),
                "groups",
            )
            statistics = replace(
                statistics, holders=persist_intermediate(statistics.holders, "holders")
            )
        grouped_df = persist_result(corpus_df.join(groups_df, "doc_id"), "group-texts")
        weighted_terms_df = persist_result(
            statistics.weighed(shard_terms(grouped_df)), "group-terms"
        )
    return statistics.map_indexes(
        grouped_df, weighted_terms_df, pack_shard, _CHUNK_SCHEMA
    )


def _build_sequences(
    doc_lengths: np.ndarray, index: Bm25Index, window: int, max_padding: int
) -> Iterator[list[_Chunk]]:
    """Yield one sequence per full window, then greedily pack the documents' remainders.

    Each sequence is seeded with the longest unpacked remainder. Its neighbours are added in score
    order while any fits whole, then the best remaining one is split to fill the leftover capacity.
    """
    for doc_idx in np.flatnonzero(doc_lengths >= window):
        for start in range(0, doc_lengths[doc_idx] - window + 1, window):
            yield [(doc_idx, start, window)]

    remainders = doc_lengths % window
    num_indexed = len(remainders)
    while num_remaining := np.count_nonzero(remainders):
        if num_remaining < 0.75 * num_indexed:
            index.retain(remainders > 0)
            num_indexed = num_remaining
        doc_idx = remainders.argmax()
        scores = np.where(remainders > 0, index.scores(doc_idx), -1.0)
        chunks, capacity = [], window
        while capacity > max_padding and scores[doc_idx] >= 0:
            length = min(remainders[doc_idx], capacity)
            chunks.append((doc_idx, doc_lengths[doc_idx] - remainders[doc_idx], length))
            remainders[doc_idx] -= length
            capacity -= length
            scores[doc_idx] = -1
            eligible_scores = np.where(remainders <= capacity, scores, -1.0)
            doc_idx = (
                eligible_scores if eligible_scores.max() >= 0 else scores
            ).argmax()
        yield chunks
