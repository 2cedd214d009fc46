"""Store token ids as grammar-compressed shards that support decoding individual documents.

A store is a directory of Parquet files in ascending `doc_id` order. Each row is a shard: the binary
grammar of its token ids (see `grammar`), its document ids and sizes, and its offset in the file.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, lit

from eventstrata.llm.arrays import to_binary_array, lengths_to_offsets, split_batches
from eventstrata.llm.corpus import texts
from eventstrata.llm.grammar import Grammar, compress
from eventstrata.llm.tokens import CachingEncoder, cut_words
from eventstrata.llm.workspace import broadcast_with_code

_SHARD_SCHEMA = (
    "part long, start_in_part long, n_tokens long, "
    "doc_ids array<long>, doc_tokens array<long>, grammar binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Rows are a megabyte or more, so Parquet must check the row group size after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_tokens(
    documents: DataFrame, encoder: CachingEncoder, path: str, shard_bytes: int = 4 << 20
) -> None:
    """Write token ids to the new directory `path`, with one shard per `shard_bytes` of text.

    A null or empty text encodes to just the end-of-text id, and a very long text produces a larger
    shard. Rows with a null id are dropped, rows are deduplicated by id, extra columns are ignored
    and an empty corpus produces an empty store.
    """
    broadcast_encoder = broadcast_with_code(documents.sparkSession, encoder)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for shard in split_batches(batches, shard_bytes):
            token_ids, offsets = broadcast_encoder.value.encode(
                cut_words(shard["text"])
            )
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "start_in_part": [tokens_written],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": [shard["doc_id"].to_numpy()],
                    "doc_tokens": [np.diff(offsets)],
                    "grammar": [compress(token_ids).to_bytes()],
                }
            )
            tokens_written += len(token_ids)

    sorted_docs = (
        texts(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    sorted_docs.mapInArrow(encode_shards, _SHARD_SCHEMA).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Decode all documents in a store, or only those listed in `doc_ids`.

    `ids` holds a document's `n_tokens` token ids as little-endian unsigned 32-bit integers, and
    `start` is the document's token offset within the whole store.
    """
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    part_offsets = spark.sparkContext.broadcast(_collect_part_offsets(shards))
    requested_doc_ids = None if doc_ids is None else sorted(doc_ids)
    if requested_doc_ids is not None:
        shards = shards.filter(
            arrays_overlap("doc_ids", lit(requested_doc_ids).cast("array<long>"))
        )

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                (shard,) = batch.slice(row, 1).to_pylist()
                shard_offset = (
                    part_offsets.value[shard["part"]] + shard["start_in_part"]
                )
                yield _decode_shard(shard, shard_offset, requested_doc_ids)

    return shards.mapInArrow(decode_shards, _DOCUMENT_SCHEMA)


def _collect_part_offsets(shards: DataFrame) -> dict[int, int]:
    """Return each part file's starting token offset, collecting one count per file."""
    offsets, total = {}, 0
    for part, num_tokens in sorted(shards.groupBy("part").sum("n_tokens").collect()):
        offsets[part] = total
        total += num_tokens
    return offsets


def _decode_shard(
    shard: dict, shard_offset: int, requested_doc_ids: list[int] | None
) -> pa.RecordBatch:
    grammar = Grammar.from_bytes(shard["grammar"])
    doc_ids = np.array(shard["doc_ids"])
    token_counts = np.array(shard["doc_tokens"])
    offsets = lengths_to_offsets(token_counts)
    if requested_doc_ids is None:
        rows = np.arange(len(doc_ids))
        token_ids = grammar.expand(0, offsets[-1])
    else:
        rows = np.flatnonzero(np.isin(doc_ids, requested_doc_ids))
        token_ids = np.concatenate(
            [grammar.expand(offsets[row], offsets[row + 1]) for row in rows]
        )
    return pa.record_batch(
        {
            "doc_id": doc_ids[rows],
            "start": shard_offset + offsets[rows],
            "n_tokens": token_counts[rows],
            "ids": to_binary_array(token_ids, lengths_to_offsets(token_counts[rows])),
        }
    )
