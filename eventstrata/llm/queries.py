"""Queries that run the operators on a dataset directory, returning one row per document or chunk.

Where a query can be expressed in SQL, the DuckDB equivalent is defined next to it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from eventstrata.llm.corpus import read_table
from eventstrata.llm.decontamination import contamination
from eventstrata.llm.exact_dedup import exact_duplicates
from eventstrata.llm.line_dedup import dedup_lines
from eventstrata.llm.packing import pack_documents
from eventstrata.llm.pii import BASE_KINDS, personal_data
from eventstrata.llm.quality import score_quality
from eventstrata.llm.simhash import near_duplicates
from eventstrata.llm.substring_dedup import dedup_substrings
from eventstrata.llm.token_store import read_tokens, write_tokens
from eventstrata.llm.tokens import CachingEncoder, resolve_tokenizer_path
from eventstrata.runtime import new_workspace_path


def retrieval_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk with a checksum of its ids."""
    encoder = CachingEncoder(resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    chunks = pack_documents(
        read_table(spark, sf_dir, "documents"), encoder, window=1024
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings; return per-document removal counts and a hash of what remains."""
    return dedup_substrings(read_table(spark, sf_dir, "documents"), length=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, either exactly or within edit distance 2."""
    return dedup_lines(read_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on `labels` and return each document's quality score and whether it is accepted."""
    documents = read_table(spark, sf_dir, "documents")
    return score_quality(documents, read_table(spark, sf_dir, "labels"))


def compressed_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token ids to a new token store, then read back each document's offset and checksum."""
    encoder = CachingEncoder(resolve_tokenizer_path("word_bpe_49k.json"), end_id=1)
    store_path = new_workspace_path(spark, "tokens")
    write_tokens(read_table(spark, sf_dir, "documents"), encoder, store_path)
    tokens_df = read_tokens(spark, store_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of its base spans."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.is_base)
    return personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster at Hamming distance <= 2."""
    documents = read_table(spark, sf_dir, "documents")
    clusters = near_duplicates(documents, shingle_words=3, max_distance=2)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical copy of its text, compared after collapsing whitespace."""
    return exact_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH contents AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
       doc_id = min(doc_id) OVER equals AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW equals AS (PARTITION BY content)
"""


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    documents = read_table(spark, sf_dir, "documents")
    overlap_df = contamination(
        documents, read_table(spark, sf_dir, "benchmark"), window_words=10
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, len(words) AS n_words, unnest(range(len(words))) AS start,
           unnest([words[n + 1 : n + 10] FOR n IN range(len(words))]) AS following
    FROM split
), hits AS (
    SELECT doc.id AS doc_id, item.id AS item_id,
           unnest(range(doc.start, doc.start + len(item.following))) AS hit
    FROM places doc JOIN places item
      ON doc.following[1] = item.following[1]
     AND doc.following[1 : len(item.following)] = item.following
    WHERE NOT doc.is_item AND item.is_item AND item.start <= greatest(item.n_words - 10, 0)
), totals AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       totals.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN totals ON id = totals.doc_id
WHERE NOT is_item
"""
