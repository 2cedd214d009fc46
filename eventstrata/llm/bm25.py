"""A sharded BM25 inverted index that uses whole documents as queries."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import punctuation, whitespace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from eventstrata.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
    release_memory,
    runs,
)
from eventstrata.llm.joins import group_round_robin, get_shuffle_partitions
from eventstrata.llm.tokens import PreTokenizedTexts, cut_words
from eventstrata.runtime import materialise

# Matrix multiplication is slow on few rows; blocks of this many scores keep it efficient.
_MAX_SCORES_PER_BATCH = 1 << 21

# Terms above these fractions of query-document pairs and of queries are cheaper to score by dense
# matrix multiplication.
_DENSE_PAIRS, _DENSE_QUERIES = 1 / 160, 1 / 64

# Size limit for the dense query matrix. Terms that don't fit fall back to sparse scoring.
_MAX_DENSE_CELLS = 1 << 23

# NumPy fetches a row of this many query ids almost as cheaply as a single id.
_QUERIES_PER_ROW = 8

# Batch sizes that keep sparse term matches, or bytes of text, in the CPU cache.
_MAX_MATCHES_PER_BATCH = 1 << 16
_BATCH_BYTES = 1 << 19


class ShardStatistics(NamedTuple):
    """Corpus size, plus the `key` and global document frequency (`holders`) of a shard's terms."""

    documents: int
    mean_length: float
    terms: pa.Table


class QueryBatch(NamedTuple):
    """A batch of `size` queries indexed by term: `counts[n]` queries contain term `keys[n]`.

    Their ids are stored in `askers` starting at row `starts[n]`, padded with ids >= `size`.
    Frequent terms also have a query bitmap in row `bitmap_rows[n]` of `bitmaps`; for other terms
    that index is -1. Each bitmap is wide enough to include the padding ids.
    """

    size: int
    keys: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    askers: np.ndarray
    bitmap_rows: np.ndarray
    bitmaps: np.ndarray


class Bm25Index:
    """Postings with Okapi BM25 weights. Terms are lowercased words with punctuation trimmed.

    If `statistics` is omitted, the documents in `words` are treated as the entire corpus.
    """

    def __init__(
        self,
        words: PreTokenizedTexts,
        k1: float = 1.2,
        b: float = 0.75,
        statistics: ShardStatistics | None = None,
    ):
        self._size = len(words.offsets) - 1
        vocab, term_ids, doc_indices, term_freqs = _build_postings(words)
        doc_lengths = np.bincount(doc_indices, term_freqs, self._size)
        if statistics is None:
            term_stats = {
                "term": vocab,
                "key": np.arange(len(vocab)),
                "holders": np.bincount(term_ids),
            }
            statistics = ShardStatistics(
                self._size, doc_lengths.sum() / max(self._size, 1), pa.table(term_stats)
            )

        # A term that occurs in only one document can't match any other.
        shared_terms = statistics.terms.filter(
            pc.greater(statistics.terms["holders"], 1)
        ).sort_by("key")
        self._keys = shared_terms["key"].to_numpy()
        doc_freqs = shared_terms["holders"].to_numpy()
        shared_ids = pc.index_in(
            vocab, value_set=shared_terms["term"].combine_chunks()
        ).fill_null(-1)
        term_ids = shared_ids.to_numpy().astype(np.int64)[term_ids]
        order = np.argsort(term_ids, kind="stable")[np.count_nonzero(term_ids < 0) :]
        term_ids = term_ids[order]
        doc_indices = doc_indices[order]
        term_freqs = term_freqs[order]

        idf = np.log1p((statistics.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norms = k1 * (1 - b + b * doc_lengths / (statistics.mean_length or 1))
        self._term = term_ids
        self._document = doc_indices
        self._frequency = _downcast(term_freqs)
        self._factors = idf, length_norms, k1
        self._weight = _compute_bm25_weights(
            term_ids, doc_indices, term_freqs, *self._factors
        )
        self._lists = lengths_to_offsets(
            np.bincount(term_ids, minlength=len(doc_freqs))
        )
        self._query_terms = np.sort(doc_indices << 32 | term_ids) & 0xFFFFFFFF
        self._queries = lengths_to_offsets(
            np.bincount(doc_indices, minlength=self._size)
        )

    def scores(self, query_doc: int) -> np.ndarray:
        """Score every document against the distinct terms of the document at index `query_doc`."""
        term_ids = self._query_terms[
            self._queries[query_doc] : self._queries[query_doc + 1]
        ]
        starts = self._lists[term_ids]
        postings = concat_ranges(starts, self._lists[term_ids + 1] - starts)
        return np.bincount(self._document[postings], self._weight[postings], self._size)

    def retain(self, doc_mask: np.ndarray) -> None:
        """Keep only the postings of documents in `doc_mask`. All other documents then score 0."""
        posting_mask = doc_mask[self._document]
        self._term = self._term[posting_mask]
        self._document = self._document[posting_mask]
        self._frequency = self._frequency[posting_mask]
        self._weight = self._weight[posting_mask]
        self._lists = lengths_to_offsets(
            np.bincount(self._term, minlength=len(self._lists) - 1)
        )

    def bags(self) -> np.ndarray:
        """Return an id for each document's weighted bag of words, assigned in first-seen order.

        Documents with the same id produce the same query and score identically for every query.
        """
        order, offsets = self._by_document()
        packed = self._term << 32 | self._weight.astype(np.float32).view(np.uint32)
        return (
            to_binary_array(packed[order], offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def postings(self, doc_indices: np.ndarray | slice = slice(None)) -> tuple:
        """Export the postings of the selected documents for `build_queries` and `posting_rows`.

        Term frequencies are exported instead of weights because they compress better.
        """
        order, offsets = self._by_document()
        lengths = np.diff(offsets)[doc_indices]
        order = order[concat_ranges(offsets[:-1][doc_indices], lengths)]
        idf, length_norms, k1 = self._factors
        deltas = _delta_encode(self._term[order])
        factors = (idf, length_norms[doc_indices], k1)
        return self._keys, _downcast(lengths), deltas, self._frequency[order], factors

    def _by_document(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort postings by document, and each document's offset in them."""
        order = np.argsort(_downcast(self._document), kind="stable")
        return order, lengths_to_offsets(
            np.bincount(self._document, minlength=self._size)
        )


def merge_shard_terms(shards: Sequence[tuple]) -> tuple:
    """Merge the postings of several shards, keeping only the fields `build_queries` needs."""
    keys = np.sort(np.concatenate([shard_keys for shard_keys, *_ in shards]))
    keys = keys[runs(keys)[0]]
    term_ids = [
        _downcast(np.searchsorted(keys, shard_keys))[_delta_decode(deltas)]
        for shard_keys, _, deltas, *_ in shards
    ]
    lengths = np.concatenate([lengths for _, lengths, *_ in shards])
    return keys, lengths, _delta_encode(np.concatenate(term_ids))


def build_queries(postings: tuple, num_docs: int) -> QueryBatch:
    """Build a batch for `cross_scores` with one query per document, containing all its terms."""
    keys, lengths, deltas, *_ = postings
    entries = _delta_decode(deltas).astype(np.int64)
    # A trailing empty list is the sentinel for terms that appear in no query.
    counts = np.bincount(entries, minlength=len(keys) + 1)
    entries <<= 32
    entries |= np.repeat(np.arange(num_docs, dtype=np.uint32), lengths)
    entries.sort()
    entries &= 0xFFFFFFFF
    starts = lengths_to_offsets(-(-counts // _QUERIES_PER_ROW))
    offsets = lengths_to_offsets(counts)
    query_ids = np.tile(
        _downcast(num_docs + np.arange(_QUERIES_PER_ROW)), (starts[-1], 1)
    )
    query_ids.ravel()[concat_ranges(starts[:-1] * _QUERIES_PER_ROW, counts)] = entries

    frequent_terms = np.flatnonzero(counts > _DENSE_QUERIES * num_docs)
    width = num_docs + _QUERIES_PER_ROW
    bitmap_rows = np.full(len(counts), -1)
    bitmaps = np.zeros((len(frequent_terms), -(-width // 8)), np.uint8)
    for row, term_id in enumerate(frequent_terms):
        has_term = np.zeros(width, bool)
        has_term[entries[offsets[term_id] : offsets[term_id + 1]]] = True
        bitmap_rows[term_id], bitmaps[row] = row, np.packbits(has_term)
    return QueryBatch(num_docs, keys, counts, starts, query_ids, bitmap_rows, bitmaps)


def posting_rows(postings: tuple) -> tuple[np.ndarray, ...]:
    """Convert postings to a sparse (CSR) document-term weight matrix for `cross_scores`."""
    keys, lengths, deltas, term_freqs, factors = postings
    term_ids = _delta_decode(deltas).astype(np.int64)
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    weights = _compute_bm25_weights(term_ids, doc_indices, term_freqs, *factors).astype(
        np.float32
    )
    return keys, lengths_to_offsets(lengths), term_ids, weights


def cross_scores(
    queries: QueryBatch, postings: tuple, num_docs: int
) -> Iterator[np.ndarray]:
    """Yield a shard's score matrix (queries by documents) in blocks of columns."""
    keys, offsets, term_ids, weights = postings
    query_term_ids = np.searchsorted(queries.keys, keys)
    query_term_ids[np.append(queries.keys, 0)[query_term_ids] != keys] = len(
        queries.keys
    )
    query_counts = queries.counts[query_term_ids]
    bitmap_rows = queries.bitmap_rows[query_term_ids]

    pair_counts = np.bincount(term_ids, minlength=len(keys)) * query_counts
    dense_terms = np.flatnonzero(
        (pair_counts > _DENSE_PAIRS * queries.size * num_docs) & (bitmap_rows >= 0)
    )
    dense_terms = dense_terms[
        np.argsort(-pair_counts[dense_terms], kind="stable")[
            : _MAX_DENSE_CELLS // queries.size
        ]
    ]
    query_matrix = _unpack_bitmaps(queries.bitmaps[bitmap_rows[dense_terms]])
    dense_columns = np.full(len(keys), -1, np.int32)
    dense_columns[dense_terms] = np.arange(len(dense_terms))
    is_dense = dense_columns >= 0
    is_sparse = (dense_columns < 0) & (query_counts > 0)

    num_blocks = -(-num_docs * max(query_matrix.shape) // _MAX_SCORES_PER_BATCH)
    block_size = -(-num_docs // num_blocks)
    for start in range(0, num_docs, block_size):
        bounds = offsets[start : start + block_size + 1]
        block_terms = term_ids[bounds[0] : bounds[-1]]
        dense_idx, sparse_idx = (
            bounds[0] + np.flatnonzero(mask.take(block_terms))
            for mask in (is_dense, is_sparse)
        )
        doc_matrix = np.zeros((len(bounds) - 1, len(dense_terms)), np.float32)
        doc_rows = np.repeat(
            np.arange(len(doc_matrix)), np.diff(np.searchsorted(dense_idx, bounds))
        )
        doc_matrix[doc_rows, dense_columns[term_ids[dense_idx]]] = weights[dense_idx]
        scores = doc_matrix @ query_matrix
        _add_sparse_scores(
            scores,
            queries,
            np.searchsorted(sparse_idx, bounds),
            query_term_ids[term_ids[sparse_idx]],
            weights[sparse_idx],
        )
        yield scores.T[: queries.size]


def get_top_terms(corpus: DataFrame) -> DataFrame:
    """Replace each `text` with its most frequent `term`, or null if it has no terms.

    Ties go to the term that sorts first.
    """

    def find_top_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            vocab, term_ids, doc_indices, term_freqs = _build_postings(
                cut_words(batch["text"])
            )
            max_freqs = np.zeros(len(batch), np.int64)
            np.maximum.at(max_freqs, doc_indices, term_freqs)
            tied = np.flatnonzero(term_freqs == max_freqs[doc_indices])
            tied = tied[pc.sort_indices(vocab.take(term_ids[tied])).to_numpy()]
            first_per_doc = pc.index_in(
                np.arange(len(batch)), value_set=pa.array(doc_indices[tied])
            )
            top_terms = vocab.take(term_ids[tied]).take(first_per_doc)
            yield batch.drop_columns("text").append_column("term", top_terms)

    return corpus.mapInArrow(
        find_top_terms, corpus.drop("text").schema.toDDL() + ", term string"
    )


def shard_terms(sharded_df: DataFrame) -> DataFrame:
    """Count the documents (`holders`) and occurrences (`uses`) per `term` and shard (`part`)."""

    def count_terms(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        vocab, term_ids, _, term_freqs = _build_postings(cut_words(shard["text"]))
        return pa.table(
            {
                "part": pa.repeat(key[0], len(vocab)),
                "term": vocab,
                "holders": np.bincount(term_ids),
                "uses": np.bincount(term_ids, term_freqs).astype(np.int64),
            }
        )

    schema = "part int, term string, holders long, uses long"
    return group_round_robin(sharded_df, "shard").applyInArrow(count_terms, schema)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics. `holders` has the document frequency of each shared term."""

    documents: int
    mean_length: float
    holders: DataFrame

    @classmethod
    def of(cls, terms: DataFrame, num_docs: int) -> Self:
        """Aggregate materialised `shard_terms` output for a corpus of `num_docs` documents."""
        doc_freqs = terms.groupBy("term").agg(F.sum("holders").alias("holders"))
        shared_terms = materialise(doc_freqs.filter(col("holders") > 1), "holders")
        total_length = terms.agg(F.sum("uses")).first()[0] or 0
        return cls(num_docs, total_length / max(num_docs, 1), shared_terms)

    def weighed(self, terms: DataFrame) -> DataFrame:
        """Join `shard_terms` output to the corpus-wide document frequencies."""
        return terms.select("part", "term").join(self.holders, "term")

    def map_indexes(
        self,
        sharded_df: DataFrame,
        term_stats: DataFrame,
        func: Callable[[int, pa.ChunkedArray, PreTokenizedTexts, Bm25Index], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `func` with each shard's id, sorted document ids, words and BM25 index."""
        num_docs = self.documents
        mean_length = self.mean_length

        def process_shard(
            key: tuple[pa.Scalar, ...], shard: pa.Table, terms: pa.Table
        ) -> pa.Table:
            shard = shard.sort_by("doc_id")
            words = cut_words(shard["text"])
            index = Bm25Index(
                words, statistics=ShardStatistics(num_docs, mean_length, terms)
            )
            release_memory()
            return func(key[0].as_py(), shard["doc_id"], words, index)

        # Hash keys don't compress, so add them after the shuffle.
        partitioned = term_stats.repartitionById(
            get_shuffle_partitions(term_stats.sparkSession), "part"
        )
        grouped_terms = partitioned.withColumn("key", xxhash64("term")).groupBy("part")
        return (
            group_round_robin(sharded_df, "shard")
            .cogroup(grouped_terms)
            .applyInArrow(process_shard, schema)
        )


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack bitmaps into a 0/1 float matrix, in column-major order for faster multiplication."""
    masks = 0x80 >> np.arange(8, dtype=np.uint8)
    is_set = (np.ascontiguousarray(bitmaps.T)[:, None] & masks[:, None]) > 0
    return (
        is_set.view(np.uint8)
        .reshape(8 * len(is_set), len(bitmaps))
        .astype(np.float32)
        .T
    )


def _add_sparse_scores(
    scores: np.ndarray,
    queries: QueryBatch,
    offsets: np.ndarray,
    query_term_ids: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add each posting's weight to `scores` in place, for every query that contains its term.

    `offsets` delimits the postings that belong to each document row of `scores`.
    """
    starts = queries.starts.take(query_term_ids)
    row_counts = queries.starts.take(query_term_ids + 1) - starts
    lengths = row_counts * _QUERIES_PER_ROW
    match_offsets = lengths_to_offsets(lengths)[offsets]
    for doc_start, num_docs in zip(
        *runs(match_offsets[:-1] // _MAX_MATCHES_PER_BATCH), strict=True
    ):
        doc_end = doc_start + num_docs
        batch = slice(offsets[doc_start], offsets[doc_end])
        query_ids = queries.askers.take(
            concat_ranges(starts[batch], row_counts[batch]), 0
        ).ravel()
        query_ids = query_ids.astype(np.intp)
        increments = weights[batch].repeat(lengths[batch])
        bounds = (
            match_offsets[doc_start : doc_end + 1] - match_offsets[doc_start]
        ).tolist()
        for row, (start, end) in zip(
            scores[doc_start:doc_end], pairwise(bounds), strict=True
        ):
            np.add.at(row, query_ids[start:end], increments[start:end])


def _build_postings(
    words: PreTokenizedTexts,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and each posting's term id, document index and term frequency."""
    normalised = pc.utf8_lower(pc.ascii_trim(words.distinct, whitespace + punctuation))
    terms = pc.if_else(pc.equal(normalised, ""), None, normalised).dictionary_encode()
    term_ids = terms.indices.fill_null(-1).to_numpy().astype(np.int64)[words.codes]
    doc_indices = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    occurrences = np.sort((term_ids << 32 | doc_indices)[term_ids >= 0])
    starts, term_freqs = runs(occurrences)
    return (
        terms.dictionary,
        occurrences[starts] >> 32,
        occurrences[starts] & 0xFFFFFFFF,
        term_freqs,
    )


def _compute_bm25_weights(
    term_ids: np.ndarray,
    doc_indices: np.ndarray,
    term_freqs: np.ndarray,
    idf: np.ndarray,
    length_norms: np.ndarray,
    k1: float,
) -> np.ndarray:
    return (
        idf[term_ids] * term_freqs * (k1 + 1) / (term_freqs + length_norms[doc_indices])
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _delta_encode(values: np.ndarray) -> np.ndarray:
    """Delta-encode `values` for better compression. Negative deltas wrap around."""
    values = _downcast(values)
    return np.diff(values, prepend=values.dtype.type(0))


def _delta_decode(deltas: np.ndarray) -> np.ndarray:
    return np.cumsum(deltas, dtype=deltas.dtype)
