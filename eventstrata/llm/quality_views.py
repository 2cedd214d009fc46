"""Feature extraction for the quality classifier's two views: content and page metadata."""

from collections.abc import Iterator, Sequence
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, pmod, xxhash64

from eventstrata.llm.arrays import to_binary_array, get_byte_buffers, split_batches
from eventstrata.llm.corpus import texts

_TRIGRAM_BITS = 8
_CATEGORY_SLOTS = 64

# Byte classes whose relative frequencies describe a page's layout.
_BYTE_CLASSES = [
    list(b"\n"),
    list(b" "),
    list(b".,"),
    list(punctuation.encode()),
    list(digits.encode()),
    list(ascii_uppercase.encode()),
    list(range(0x80, 0x100)),
]

# These frequencies vary only by hundredths, so scale them up or the ridge penalty suppresses them.
_SHARE_SCALE = 8

# Number of features in each view.
VIEW_DIMENSIONS = {
    "content": (1 << _TRIGRAM_BITS) + 2,
    "metadata": _CATEGORY_SLOTS + len(_BYTE_CLASSES) + 3,
}


def views(documents: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Extract each document's features as one binary float16 column per view in VIEW_DIMENSIONS.

    `content` holds the frequencies and diversity of hashed byte trigrams. `metadata` holds the
    hashed values of `categorical_cols` and the page's size, layout and compressibility.
    """
    bucket_ids = [
        pmod(xxhash64(lit(name), name), lit(_CATEGORY_SLOTS))
        for name in categorical_cols
        if name in documents.columns
    ]
    corpus = texts(documents, array(bucket_ids).cast("array<int>").alias("slots"))
    return corpus.mapInArrow(
        _extract_features, "doc_id long, content binary, metadata binary"
    )


def to_feature_matrix(table: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    """Decode one view's features into a matrix with one row per document."""
    return (
        get_byte_buffers(table[view])[0]
        .view(np.float16)
        .reshape(-1, VIEW_DIMENSIONS[view])
        .astype(np.float32)
    )


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd", 1)
    for batch in split_batches(batches, 1 << 18):
        data, offsets = get_byte_buffers(batch["text"])
        pages = np.split(data, offsets[1:-1])
        metadata = np.column_stack(
            [_encode_categories(batch["slots"]), _extract_layout_features(pages, codec)]
        )
        columns = {"doc_id": batch["doc_id"]}
        for view, features in zip(
            VIEW_DIMENSIONS,
            [_extract_content_features(data, offsets), metadata],
            strict=True,
        ):
            row_offsets = np.arange(len(batch) + 1) * VIEW_DIMENSIONS[view]
            columns[view] = to_binary_array(
                features.astype(np.float16).ravel(), row_offsets
            )
        yield pa.record_batch(columns)


def _extract_content_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n_buckets = 1 << _TRIGRAM_BITS
    data_u32 = data.astype(np.uint32)
    trigrams = data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    hashes = trigrams * np.uint32(0x9E3779B1) >> 32 - _TRIGRAM_BITS
    ends = np.maximum(offsets[1:] - 2, offsets[:-1])
    counts = np.array(
        [
            np.bincount(hashes[start:end], minlength=n_buckets)
            for start, end in zip(offsets, ends)
        ]
    )
    total = np.maximum(counts.sum(axis=1), 1)
    diversity = np.count_nonzero(counts, axis=1) / (
        n_buckets * -np.expm1(-total / n_buckets)
    )
    repetition = np.log1p(n_buckets * (counts * (counts - 1)).sum(axis=1) / total**2)
    return np.column_stack([np.sqrt(counts / total[:, None]), diversity, repetition])


def _encode_categories(bucket_ids: pa.ListArray) -> np.ndarray:
    encoded = np.zeros((len(bucket_ids), _CATEGORY_SLOTS))
    np.put_along_axis(
        encoded,
        bucket_ids.flatten().to_numpy().reshape(len(bucket_ids), -1),
        0.25,
        axis=1,
    )
    return encoded


def _extract_layout_features(pages: list[np.ndarray], codec: pa.Codec) -> np.ndarray:
    counts = np.array([np.bincount(page, minlength=0x100) for page in pages])
    size = counts.sum(axis=1) + 10
    compression_ratio = np.array([len(codec.compress(page)) for page in pages]) / size
    scaled_freqs = (
        _SHARE_SCALE * np.sqrt(counts[:, byte_class].sum(axis=1) / size)
        for byte_class in _BYTE_CLASSES
    )
    return np.column_stack(
        [*scaled_freqs, np.log10(size), compression_ratio, np.log(compression_ratio)]
    )
