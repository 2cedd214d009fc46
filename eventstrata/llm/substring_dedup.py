"""Remove substrings that also occur in an earlier document, via a distributed sparse suffix array.

Sampled splitters range-partition the suffixes by prefix. Each bucket is sorted and compared
independently (see `suffix_array`). Skewed prefixes, which equal several splitters, are salted
across those buckets, and their windows that are not duplicates within a bucket are then compared
across buckets.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    xxhash64,
)

from eventstrata.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
)
from eventstrata.llm.corpus import texts
from eventstrata.llm.joins import group_round_robin, get_shuffle_partitions
from eventstrata.llm.suffix_array import (
    PREFIX_BYTES,
    Suffixes,
    anchored_suffixes,
    extract_byte_windows,
    find_repeated_windows,
)
from eventstrata.llm.workspace import scratch
from eventstrata.operators.ranks import rank_distinct_scores
from eventstrata.runtime import materialise

# Splitters are broadcast once per wave; a corpus that exceeds this limit runs in more waves.
MAX_SPLITTERS = 1 << 20

_MIN_BUCKET_SUFFIXES = 1000
_SAMPLES_PER_BUCKET = 32
_SLICE_BYTES = 1 << 18

_SUFFIX_SCHEMA = (
    "bucket int, doc_id long, start int, before short, is_split boolean, context binary"
)
_FINDINGS_SCHEMA = "doc_id long, start int, end int, window binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
)


def dedup_substrings(
    documents: DataFrame,
    length: int = 50,
    bucket_suffixes: int = 100_000,
    waves: int = 2,
) -> DataFrame:
    """Remove every `length`-byte window that also occurs in a document with a smaller id.

    Matching runs on the UTF-8 bytes of the original texts. Returns one row per document, with its
    `n_bytes`, the maximal `removed` spans (end exclusive) and the `kept` bytes, which may end or
    resume in the middle of a character. Duplicates within a single document are preserved.

    The suffixes and their contexts are almost four times the size of the corpus. They are sorted
    in `waves`, each of which scans the corpus and needs its share of that space. A bucket holds
    about `bucket_suffixes` suffixes, or fewer if that would leave some tasks idle.

    Null texts are treated as empty, and long texts are read in slices. Rows with a null id are
    dropped, rows are deduplicated by id, extra columns are ignored and an empty corpus returns no
    rows.
    """
    if not PREFIX_BYTES < length < 1 << 15:
        raise ValueError(f"length must be more than {PREFIX_BYTES} and less than 32768")
    spark = documents.sparkSession
    corpus = texts(documents).withColumn("text", col("text").cast("binary"))
    slices = _slice_texts(corpus, length)
    bytes_per_suffix = (length - PREFIX_BYTES + 2) / 2
    estimated_suffixes = int(
        (corpus.agg(F.sum(F.length("text"))).first()[0] or 0) / bytes_per_suffix
    )
    waves = max(waves, estimated_suffixes // (bucket_suffixes * MAX_SPLITTERS) + 1)
    suffixes_per_task = estimated_suffixes // (waves * get_shuffle_partitions(spark))
    bucket_suffixes = min(bucket_suffixes, max(suffixes_per_task, _MIN_BUCKET_SUFFIXES))
    bucket_bytes = int(bucket_suffixes * bytes_per_suffix)

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        return _find_bucket_duplicates(bucket, length)

    with scratch(spark) as persist:
        findings = []
        for wave in range(waves):
            choose = partial(anchored_suffixes, length=length, wave=wave, waves=waves)
            splitters = _sample_splitters(slices, choose, bucket_suffixes, bucket_bytes)
            assign_buckets = partial(
                _partition_suffixes,
                choose,
                spark.sparkContext.broadcast(splitters),
                length,
            )
            buckets = group_round_robin(
                slices.mapInArrow(assign_buckets, _SUFFIX_SCHEMA), "bucket"
            )
            findings.append(
                materialise(
                    buckets.applyInArrow(find_duplicates, _FINDINGS_SCHEMA), "findings"
                )
            )
        spans = persist(
            _resolve_duplicate_spans(reduce(DataFrame.union, findings)), "removed-spans"
        )
    return corpus.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _slice_texts(corpus: DataFrame, length: int) -> DataFrame:
    """Split texts into slices at `offset`, overlapping so that each window is in exactly one."""
    offsets = sequence(lit(0), F.length("text") - length, lit(_SLICE_BYTES))
    text_slice = substr("text", col("offset") + 1, lit(_SLICE_BYTES + length - 1))
    eligible_docs = corpus.filter(F.length("text") >= length)
    return eligible_docs.withColumn("offset", explode(offsets)).withColumn(
        "text", text_slice
    )


def _sample_splitters(
    slices: DataFrame, choose: partial, bucket_suffixes: int, bucket_bytes: int
) -> np.ndarray:
    """Return evenly spaced prefixes from a sorted sample of the suffixes.

    Slices are sampled in proportion to their size, then their suffixes are subsampled so that
    every suffix has the same overall inclusion probability.
    """
    probability = least(
        F.length("text") * (_SAMPLES_PER_BUCKET / bucket_bytes), lit(1.0)
    )
    sample_hash = pmod(xxhash64("doc_id", "offset"), lit(1 << 32))
    sampled_slices = slices.select(
        "text", sample_hash.alias("lot"), probability.alias("chance")
    )

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            data, offsets = get_byte_buffers(batch["text"])
            suffixes = choose(data, offsets)
            probabilities = batch["chance"].to_numpy()[
                _get_suffix_row_indices(offsets, suffixes)
            ]
            random_values = np.random.default_rng(batch["lot"][0].as_py()).random(
                len(probabilities)
            )
            prefixes = suffixes.leads(data)[
                random_values * probabilities < _SAMPLES_PER_BUCKET / bucket_suffixes
            ]
            prefix_offsets = np.arange(len(prefixes) + 1) * PREFIX_BYTES
            yield pa.record_batch(
                {"lead": to_binary_array(prefixes.view(np.uint8), prefix_offsets)}
            )

    sampled_slices = sampled_slices.filter(col("lot") < col("chance") * (1 << 32))
    prefixes = materialise(
        sampled_slices.mapInArrow(sample_prefixes, "lead binary"), "sample"
    )
    return select_range_boundaries(
        prefixes, max(_SAMPLES_PER_BUCKET, prefixes.count() // MAX_SPLITTERS + 1)
    )


def select_range_boundaries(prefixes: DataFrame, step: int) -> np.ndarray:
    """Return every `step`th prefix (`lead`), counting from the largest, in ascending order.

    Duplicate prefixes are counted rather than sorted, so a hot key cannot overload a task. A
    prefix is returned once for each step that lands on it.
    """
    num_greater = col("rank") - 1
    repeat_count = floor((num_greater % step + col("count")) / step).alias("times")
    boundaries = (
        rank_distinct_scores(prefixes, "lead")
        .select("lead", repeat_count)
        .filter("times > 0")
        .toArrow()
    )
    return np.sort(
        get_byte_buffers(boundaries["lead"])[0]
        .view(f"S{PREFIX_BYTES}")
        .repeat(boundaries["times"].to_numpy())
    )


def _get_suffix_row_indices(offsets: np.ndarray, suffixes: Suffixes) -> np.ndarray:
    return np.searchsorted(offsets, suffixes.start, "right") - 1


def _partition_suffixes(
    choose: partial,
    splitters: Broadcast,
    length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each suffix with its bucket, its document offset and the bytes of its windows."""
    for batch in split_batches(batches, _SLICE_BYTES):
        data, offsets = get_byte_buffers(batch["text"])
        suffixes = choose(data, offsets)
        row_indices = _get_suffix_row_indices(offsets, suffixes)
        doc_id = batch["doc_id"].to_numpy()[row_indices]
        start = (
            suffixes.start
            - offsets[row_indices]
            + batch["offset"].to_numpy()[row_indices]
        )

        prefixes = suffixes.leads(data)
        bucket = np.searchsorted(splitters.value, prefixes)
        num_equal_splitters = (
            np.searchsorted(splitters.value, prefixes, "right") - bucket
        )
        is_split = num_equal_splitters > 1
        bucket += is_split * (
            (doc_id * 0x9E3779B1 + start) % 0x7FFFFFFF % (num_equal_splitters + 1)
        )

        sizes = suffixes.windows + length - 1
        contexts = extract_byte_windows(data, suffixes.start, 2 * length - PREFIX_BYTES)
        contexts = contexts[np.arange(contexts.shape[1]) < sizes[:, None]]
        yield pa.record_batch(
            {
                "bucket": bucket.astype(np.int32),
                "doc_id": doc_id,
                "start": start.astype(np.int32),
                "before": suffixes.before.astype(np.int16),
                "is_split": is_split,
                "context": to_binary_array(contexts, lengths_to_offsets(sizes)),
            }
        )


def _find_bucket_duplicates(bucket: pa.Table, length: int) -> pa.Table:
    """Return a bucket's confirmed duplicate spans and each `window` to check across buckets."""
    data, offsets = get_byte_buffers(bucket["context"])
    doc_id = bucket["doc_id"].to_numpy()
    before = bucket["before"].to_numpy()
    suffixes = Suffixes(offsets[:-1], before, np.diff(offsets) - length + 1)
    is_duplicate = find_repeated_windows(data, suffixes, doc_id, length)
    anchor = bucket["start"].to_numpy() + before

    # All windows of a suffix contain its prefix, so the duplicate ones form a single span.
    duplicate_rows = np.flatnonzero(is_duplicate.any(axis=1))
    min_lookback = is_duplicate[duplicate_rows].argmax(axis=1)
    max_lookback = (
        length - PREFIX_BYTES - is_duplicate[duplicate_rows, ::-1].argmax(axis=1)
    )

    salted_rows = np.flatnonzero(bucket["is_split"].to_numpy())
    counts = suffixes.windows[salted_rows]
    window_rows = np.repeat(salted_rows, counts)
    lookback = concat_ranges(before[salted_rows] - counts + 1, counts)
    is_unresolved = ~is_duplicate[window_rows, lookback]
    window_rows = window_rows[is_unresolved]
    lookback = lookback[is_unresolved]
    windows = extract_byte_windows(
        data, offsets[window_rows] + before[window_rows] - lookback, length
    )
    windows = to_binary_array(windows.ravel(), np.arange(len(window_rows) + 1) * length)

    rows = np.concatenate([duplicate_rows, window_rows])
    return pa.table(
        {
            "doc_id": doc_id[rows],
            "start": (anchor[rows] - np.concatenate([max_lookback, lookback])).astype(
                np.int32
            ),
            "end": (
                anchor[rows] - np.concatenate([min_lookback, lookback]) + length
            ).astype(np.int32),
            "window": pa.concat_arrays(
                [pa.nulls(len(duplicate_rows), pa.binary()), windows]
            ),
        }
    )


def _resolve_duplicate_spans(findings: DataFrame) -> DataFrame:
    """Compare unresolved windows across buckets and group all duplicate spans by document."""
    unresolved = findings.filter(col("window").isNotNull())
    first_occurrences = unresolved.groupBy("window").agg(F.min("doc_id").alias("first"))
    duplicates = unresolved.join(first_occurrences, "window").filter(
        col("doc_id") > col("first")
    )
    spans = findings.filter(col("window").isNull()).unionByName(
        duplicates.drop("first")
    )
    by_document = spans.drop("window").repartition("doc_id").groupBy("doc_id")
    return by_document.agg(collect_list(struct("start", "end")).alias("spans"))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""
    for batch in split_batches(batches, 16 * _SLICE_BYTES):
        data, offsets = get_byte_buffers(batch["text"])
        counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
        row_indices = np.repeat(np.arange(len(batch)), counts)
        # Starts and ends can be sorted independently: gaps occur where all started spans have ended.
        bounds = batch["spans"].flatten().flatten()
        start, end = (
            np.sort(bound.to_numpy() + offsets[row_indices]) for bound in bounds
        )
        is_new_span = np.ones(len(row_indices), bool)
        is_new_span[1:] = (start[1:] > end[:-1]) | (row_indices[1:] > row_indices[:-1])
        start, end, row_indices = (
            start[is_new_span],
            end[np.roll(is_new_span, -1)],
            row_indices[is_new_span],
        )

        removed_lengths = np.bincount(row_indices, end - start, len(batch)).astype(
            np.int64
        )
        retained_bytes = np.delete(data, concat_ranges(start, end - start))
        spans = [start - offsets[row_indices], end - offsets[row_indices]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    lengths_to_offsets(
                        np.bincount(row_indices, minlength=len(batch))
                    ).astype(np.int32),
                    pa.StructArray.from_arrays(spans, ["start", "end"]),
                ),
                "kept": to_binary_array(
                    retained_bytes, offsets - lengths_to_offsets(removed_lengths)
                ),
            }
        )
