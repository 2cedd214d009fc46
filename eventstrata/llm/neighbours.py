"""Corpus-wide top-k BM25 neighbour search and size-bounded partitioning of the neighbour graph."""

import pickle
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from eventstrata.llm.arrays import lengths_to_offsets, release_memory, runs
from eventstrata.llm.bm25 import (
    Bm25Index,
    CorpusStatistics,
    QueryBatch,
    cross_scores,
    merge_shard_terms,
    get_top_terms,
    posting_rows,
    build_queries,
)
from eventstrata.llm.tokens import PreTokenizedTexts
from eventstrata.runtime import materialise, setting, get_shared_folder
from eventstrata.sources import files

_INDEX_SCHEMA = "shard int, index binary, size long"
_HITS_SCHEMA = "doc_id long, neighbour long, score double"

# Each task scans the full index once, for the queries of at most this many shards.
_QUERY_SHARDS_PER_TASK = 6

# Small corpora use fewer shards per task to reach at least this many tasks.
_MIN_TASKS = 8

# Rows are megabytes in size, so Parquet must check the row group size after every row.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def find_top_neighbours(
    sharded_df: DataFrame,
    terms_df: DataFrame,
    statistics: CorpusStatistics,
    num_shards: int,
    top_k: int,
) -> DataFrame:
    """Return the `top_k` other documents (`neighbour`) per `doc_id`, ranked by positive `score`.

    Every index shard is streamed against every shard's queries, and the top hits are merged
    incrementally. No terms or postings are pruned, so runtime is quadratic in the corpus size while
    memory per task stays constant. Scores are single precision; ties go to the smallest id.

    Documents in a shard with identical terms and weights are stored, queried and scored once. Each
    still gets its own hits and appears as a hit under its own id.
    """
    spark = sharded_df.sparkSession

    def serialise_shard(
        shard_id: int, doc_ids: pa.ChunkedArray, _: PreTokenizedTexts, index: Bm25Index
    ) -> pa.Table:
        pickled = pickle.dumps(_deduplicate_shard(doc_ids.to_numpy(), index))
        payload = {
            "index": [pa.compress(pickled, "zstd", asbytes=True)],
            "size": [len(pickled)],
        }
        return pa.table({"shard": pa.array([shard_id], pa.int32()), **payload})

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        pairs = (pair for batch in batches for pair in batch.to_struct_array())
        if (first := next(pairs, None)) is not None:
            yield _search_shards(
                *_build_shard_queries(first["askers"]),
                map(_deserialise_shard, chain([first], pairs)),
                top_k,
            )
        release_memory()

    # Materialise first so the join's shuffle files and the texts' are not on disk at the same time.
    weighted_terms_df = materialise(statistics.weighed(terms_df), "shard-terms")
    indexes_df = statistics.map_indexes(
        sharded_df, weighted_terms_df, serialise_shard, _INDEX_SCHEMA
    )
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        indexes_df.write.options(**_WRITE_OPTIONS).parquet(f"{folder}/index")
        indexes_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
        pairs_df = _attach_query_shards(
            indexes_df, *_plan_search_tasks(sharded_df, num_shards)
        )
        # The RDD API would start separate Python workers alongside the idle Arrow workers.
        hits_df = pairs_df.mapInArrow(search_partition, _HITS_SCHEMA)
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1):
            return materialise(hits_df, "neighbours")


def shard_by_similarity(corpus_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign a `shard` to each `doc_id` in `corpus_df`, which must also have `text` and `bytes`.

    Documents are sorted by their most frequent term, which tends to separate languages and text
    types, and then by size. Two shards then share either few terms or the same frequent ones, and
    both cases are cheap to score. The sharding affects only runtime, not the neighbours found.
    """
    sort_key = struct("term", (-col("bytes")).alias("shortness"), "doc_id")
    sort_keys_df = get_top_terms(corpus_df).select(
        "doc_id", "bytes", sort_key.alias("place")
    )
    return _assign_shards(materialise(sort_keys_df, "places"), "place", shard_bytes)


def linked_groups(
    sizes_df: DataFrame, neighbours_df: DataFrame, shard_bytes: int
) -> DataFrame:
    """Assign a `shard` to each `doc_id` in `sizes_df`, which must also have `bytes`.

    Documents are sorted by their cluster in the neighbour graph and split every `shard_bytes`
    (Aydin et al., "Distributed Balanced Partitioning via Linear Embedding", 2016).
    """
    return _assign_shards(
        _add_cluster_hierarchy(sizes_df, neighbours_df), "lineage", shard_bytes
    )


def _assign_shards(sizes_df: DataFrame, sort_col: str, shard_bytes: int) -> DataFrame:
    """Order documents by the unique `sort_col` and start a new `shard` every `shard_bytes`."""
    partitioned_df = sizes_df.repartitionByRange(sort_col)
    partitioned_df = materialise(
        partitioned_df.withColumn("range", spark_partition_id()), "line"
    )
    partition_offsets = [0]
    partition_bytes = dict(partitioned_df.groupBy("range").sum("bytes").collect())
    for partition_id in range(max(partition_bytes, default=0)):
        partition_offsets.append(
            partition_offsets[-1] + partition_bytes.get(partition_id, 0)
        )
    local_offset = F.sum("bytes").over(
        Window.partitionBy("range").orderBy(sort_col)
    ) - col("bytes")
    global_offset = get(lit(np.array(partition_offsets)), col("range")) + local_offset
    shard_id = call_function("div", global_offset, lit(shard_bytes)).cast("int")
    return partitioned_df.select("doc_id", shard_id.alias("shard"))


def _plan_search_tasks(sharded_df: DataFrame, num_shards: int) -> tuple[Column, int]:
    """Return a column mapping each `shard` to the task that runs its queries, and the task count.

    Many short queries take longer than a few long ones of the same total size, so tasks with more
    queries are scheduled first to avoid stragglers.
    """
    shards_per_task = min(max(num_shards // _MIN_TASKS, 1), _QUERY_SHARDS_PER_TASK)
    shard_group = floor(col("shard") / shards_per_task).cast("int")
    query_counts = np.zeros(-(-num_shards // shards_per_task), np.int64)
    for group_id, count in sharded_df.groupBy(shard_group).count().collect():
        query_counts[group_id] = count
    task_ids = np.argsort(np.argsort(-query_counts, kind="stable"))
    return get(lit(task_ids), shard_group), len(task_ids)


def _attach_query_shards(
    indexes_df: DataFrame, task_id: Column, num_tasks: int
) -> DataFrame:
    """Replicate all index shards into one partition per task.

    The first row of each partition holds that task's query shards in `askers`.
    """
    partitioned_df = indexes_df.withColumn("task", task_id.cast("int")).repartitionById(
        num_tasks, "task"
    )
    task_shards = sort_array(collect_list(struct(*indexes_df.columns)))
    query_shards_df = partitioned_df.groupBy("task").agg(task_shards.alias("askers"))
    # Spark buffers the right side of this join in memory and streams the left side.
    pairs_df = indexes_df.coalesce(1).crossJoin(
        query_shards_df.hint("shuffle_replicate_nl")
    )
    is_first_row = monotonically_increasing_id() % (1 << 33) == 0
    return pairs_df.select(
        "index", "size", when(is_first_row, col("askers")).alias("askers")
    )


def _deduplicate_shard(
    doc_ids: np.ndarray, index: Bm25Index
) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Deduplicate a shard's documents by bag of words.

    Return the ids grouped by bag (ascending within each), the number of documents per bag, and
    the postings of the distinct bags.
    """
    bag_ids = index.bags()
    order = np.argsort(bag_ids, kind="stable")
    run_starts, doc_counts = runs(bag_ids[order])
    return doc_ids[order], doc_counts, index.postings(order[run_starts])


def _deserialise_shard(shard: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Deserialise a shard into the tuple returned by `_deduplicate_shard`."""
    return pickle.loads(
        pa.decompress(shard["index"].as_buffer(), shard["size"].as_py(), "zstd")
    )


def _build_shard_queries(
    shards: pa.ListScalar,
) -> tuple[np.ndarray, np.ndarray, QueryBatch]:
    """Return the document ids, document count per query, and queries for serialised `shards`."""
    doc_ids, doc_counts, postings = zip(*map(_deserialise_shard, shards), strict=True)
    doc_counts = np.concatenate(doc_counts)
    return (
        np.concatenate(doc_ids),
        doc_counts,
        build_queries(merge_shard_terms(postings), len(doc_counts)),
    )


def _search_shards(
    query_doc_ids: np.ndarray,
    docs_per_query: np.ndarray,
    queries: QueryBatch,
    shards: Iterator[tuple],
    top_k: int,
) -> pa.RecordBatch:
    """Return each query document's `top_k` neighbours across all `shards`, excluding itself.

    Query n is shared by `docs_per_query[n]` consecutive entries of `query_doc_ids`.
    """
    # Keep one extra hit because each document also matches itself.
    top_ids = np.zeros((queries.size, top_k + 1), np.int64)
    top_scores = np.zeros(top_ids.shape, np.float32)
    for doc_ids, doc_counts, postings in shards:
        offsets = lengths_to_offsets(doc_counts)
        for scores in cross_scores(queries, posting_rows(postings), len(doc_counts)):
            _merge_top_k(top_ids, top_scores, doc_ids, offsets, scores)
            offsets = offsets[scores.shape[1] :]
    top_ids = top_ids.repeat(docs_per_query, 0)
    top_scores = top_scores.repeat(docs_per_query, 0)
    is_neighbour = (top_scores > 0) & (top_ids != query_doc_ids[:, None])
    hits = np.nonzero(is_neighbour & (is_neighbour.cumsum(1) <= top_k))
    columns = [
        query_doc_ids[hits[0]],
        top_ids[hits],
        top_scores[hits].astype(np.float64),
    ]
    return pa.record_batch(columns, ["doc_id", "neighbour", "score"])


def _merge_top_k(
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    doc_ids: np.ndarray,
    offsets: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge a block of `scores` into `top_ids` and `top_scores` in place.

    Column n holds the scores for `doc_ids[offsets[n]:offsets[n + 1]]`. Ids must ascend within each
    column, and the first ids must ascend across columns.
    """
    max_scores = scores.max(1)
    rows = np.flatnonzero((max_scores > 0) & (max_scores >= top_scores[:, -1]))
    scores = np.ascontiguousarray(scores[rows])
    while len(rows):
        best_bags = scores.argmax(1)
        cells = (np.arange(len(rows)), best_bags)
        starts = offsets[best_bags]
        score = scores[cells]
        doc_counts = offsets[best_bags + 1] - starts
        # Only a bag's first document determines whether to continue, because another bag may tie
        # and rank ahead of the remaining duplicates.
        has_capacity = _insert_hits(top_ids, top_scores, rows, doc_ids[starts], score)
        for i in range(
            1, min(doc_counts[has_capacity].max(initial=0), top_scores.shape[1])
        ):
            active = np.flatnonzero(has_capacity & (doc_counts > i))
            _insert_hits(
                top_ids,
                top_scores,
                rows[active],
                doc_ids[starts[active] + i],
                score[active],
            )
        scores[cells] = 0
        rows = rows[has_capacity]
        scores = scores[has_capacity]


def _insert_hits(
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    rows: np.ndarray,
    doc_id: np.ndarray,
    score: np.ndarray,
) -> np.ndarray:
    """Insert one hit into each ranking in `rows`; return a mask of those with a slot after it."""
    doc_id = doc_id[:, None]
    score = score[:, None]
    ranks = np.arange(top_scores.shape[1])
    outranks_hit = (top_scores[rows] > score) | (top_scores[rows] == score) & (
        top_ids[rows] < doc_id
    )
    hit_rank = np.count_nonzero(outranks_hit | (score == 0), axis=1, keepdims=True)
    for ranking, new_values in ((top_ids, doc_id), (top_scores, score)):
        shifted = ranking[rows[:, None], ranks - (ranks > hit_rank)]
        ranking[rows] = np.where(ranks == hit_rank, new_values, shifted)
    return hit_rank[:, 0] < ranks[-1]


def _add_cluster_hierarchy(sizes_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
    """Add a `lineage` column with the path from each document's top-level cluster to itself.

    Each pass merges every cluster along its highest-scoring edge, which at least halves the number
    of clusters that still have edges.
    """
    hierarchy_df = sizes_df.withColumns(
        {"node": col("doc_id"), "lineage": array("doc_id")}
    )
    edges_df = _to_undirected_edges(
        neighbours_df.select("doc_id", "neighbour", "score").toDF(
            "one", "other", "score"
        )
    )
    while not edges_df.isEmpty():
        forest_df = _build_spanning_forest(edges_df)
        cluster_path = concat(array(coalesce("root", "node"), "parent"), "lineage")
        hierarchy_df = hierarchy_df.join(forest_df, "node", "left").select(
            *sizes_df.columns,
            coalesce("root", "node").alias("node"),
            cluster_path.alias("lineage"),
        )
        for endpoint in ("one", "other"):
            roots_df = forest_df.select(col("node").alias(endpoint), "root")
            edges_df = (
                edges_df.join(roots_df, endpoint)
                .drop(endpoint)
                .withColumnRenamed("root", endpoint)
            )
        edges_df = _to_undirected_edges(edges_df)
    return materialise(hierarchy_df.drop("node"), "lineage")


def _to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    no_self_loops_df = edges_df.filter(col("one") != col("other"))
    return materialise(
        no_self_loops_df.groupBy(*endpoints).agg(F.max("score").alias("score")), "edges"
    )


def _build_spanning_forest(edges_df: DataFrame) -> DataFrame:
    """Return each `node` with its `parent` along its highest-scoring edge and its tree's `root`."""
    incident_edges_df = edges_df.select(
        explode(array("one", "other")).alias("node"),
        struct((-col("score")).alias("weakness"), "one", "other").alias("edge"),
    )
    node = col("node")
    src = col("edge.one")
    dst = col("edge.other")
    best_edges_df = incident_edges_df.groupBy("node").agg(F.min("edge").alias("edge"))
    # Edges are totally ordered, so the only possible cycle is an edge selected by both endpoints.
    is_mutual = F.count("*").over(Window.partitionBy(src, dst)) == 2
    parent = when(is_mutual | (node == dst), src).otherwise(dst)
    forest_df = best_edges_df.select(
        node, parent.alias("parent"), parent.alias("root"), is_mutual.alias("is_rooted")
    )
    forest_df = materialise(forest_df, "trees")
    while not forest_df.filter(~col("is_rooted")).isEmpty():
        ancestors_df = forest_df.select(node.alias("above"), "root", "is_rooted")
        descendants_df = forest_df.select(node, "parent", col("root").alias("above"))
        forest_df = materialise(
            descendants_df.join(ancestors_df, "above").drop("above"), "trees"
        )
    return forest_df
