"""Exact top-k search by inner product over length-bucketed vectors.

Vectors are dealt into shards of bounded size.  Each shard is one row: its vectors
sorted from longest to shortest and cut into buckets of similar length.  A block of
queries meets every shard once and visits its buckets in that order.  The k-th best
score so far, divided by both lengths, is the cosine a bucket's vectors must reach:
above one the bucket is skipped, near one a single coordinate rules most vectors out,
and below that only the vectors' lengths do.  What remains is verified by its product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 8192
BLOCK_QUERIES = 1024
BUCKET_VECTORS = 1024
# A bucket ends where a vector is shorter than this share of the bucket's longest.
BUCKET_LENGTH_RATIO = 0.9
# Local cosine threshold from which one coordinate prunes better than the lengths.
COORDINATE_COSINE = 0.8
# Rounding slack of the pruning bounds; products themselves are exact.
SLACK = 1e-9

PACKED = "part long, size int, vec_ids binary, vectors binary"
FOUND = "query_id long, vec_id long, score long"


def usable(vector: str) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.col(vector).isNotNull() & finite


def _pack(key: tuple, table: pa.Table) -> pa.Table:
    """One row for each vector size of a group: ids and integer vectors, longest first."""
    lists = table.column("v").combine_chunks()
    ids, sizes = table.column("id").to_numpy(), np.asarray(lists.value_lengths())
    values, starts = lists.flatten().to_numpy(), np.cumsum(sizes) - sizes
    rows = []
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        matrix = values[starts[own][:, None] + np.arange(size)]
        order = np.lexsort((ids[own], -np.linalg.norm(matrix.astype(float), axis=1)))
        rows.append((key[0].as_py(), int(size), ids[own][order].tobytes(), matrix[order].tobytes()))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["part", "size", "vec_ids", "vectors"])


def _packed(vectors: DataFrame, rows_each: int) -> tuple[DataFrame, int]:
    parts = max(1, -(-vectors.count() // rows_each))
    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    return dealt.groupBy("part").applyInArrow(_pack, PACKED), parts


def _buckets(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(lengths):
        alike = np.searchsorted(-lengths, -BUCKET_LENGTH_RATIO * lengths[start], side="right")
        end = min(start + BUCKET_VECTORS, max(alike, start + 1))
        yield start, end
        start = end


def _best(query: np.ndarray, score: np.ndarray, vec: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each query, ties to the smaller id, ordered by query."""
    order = np.lexsort((vec, -score, query))
    query, score, vec = query[order], score[order], vec[order]
    first = np.searchsorted(query, query, side="left")
    keep = np.arange(len(query)) - first < k
    return query[keep], score[keep], vec[keep]


def search(query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact k best of one shard for each query: positions of queries, scores and vector ids.

    ``vectors`` are sorted from longest to shortest.  A vector under the query's own id is left out.
    """
    size = queries.shape[1]
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(size, 1)
    kind = np.float64 if top < 2**53 else np.longdouble  # either holds every product exactly
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    query_length = np.linalg.norm(queries.astype(float), axis=1)
    length = np.linalg.norm(vectors.astype(float), axis=1)
    found = (np.empty(0, np.int64), np.empty(0, kind), np.empty(0, np.int64))
    kth = np.full(len(queries), -np.inf, kind)
    focus = np.abs(queries).argmax(axis=1) if size else np.zeros(len(queries), int)
    for start, end in _buckets(length):
        reach = query_length * length[start]
        cosine = np.where(reach > 0, kth.astype(float) / np.where(reach > 0, reach, 1), np.where(kth <= 0, -1, 2))
        live = cosine <= 1 + SLACK
        by_length = np.flatnonzero(live & (cosine < COORDINATE_COSINE))
        hits = []
        if len(by_length):
            # Lengths fall within the bucket: a prefix holds all vectors long enough for any of these queries.
            own = query_length[by_length]
            needed = np.where(own > 0, kth[by_length].astype(float) / np.where(own > 0, own, 1), -np.inf).min()
            stop = start + int(np.searchsorted(-length[start:end], -(needed - SLACK * abs(needed)), side="right"))
            scores = queries[by_length] @ vectors[start:stop].T
            scores[query_ids[by_length][:, None] == vec_ids[start:stop]] = -np.inf
            row, col = np.nonzero(scores >= _floor(scores, kth[by_length], k)[:, None])
            hits.append((by_length[row], scores[row, col], vec_ids[start + col]))
        for q in np.flatnonzero(live & (cosine >= COORDINATE_COSINE)):
            at, t = focus[q], min(1.0, cosine[q])
            share = float(queries[q, at]) / query_length[q]
            spread = np.sqrt(max(0.0, (1 - t * t) * (1 - share * share))) + 1e-6
            own = vectors[start:end, at].astype(float) / length[start:end]
            # Beyond the threshold's cone in this coordinate no vector reaches the cosine.
            near = own >= share * t - spread if share >= 0 else own <= share * t + spread
            near = start + np.flatnonzero(near)
            scores = vectors[near] @ queries[q]
            keep = scores >= kth[q]
            hits.append((np.full(keep.sum(), q), scores[keep], vec_ids[near[keep]]))
        if not hits:
            continue
        query, score, vec = (np.concatenate(x) for x in zip(*hits))
        other = query_ids[query] != vec
        found = _best(*(np.concatenate((a, b[other])) for a, b in zip(found, (query, score, vec))), k)
        each = np.bincount(found[0], minlength=len(queries))
        last = np.cumsum(each) - 1
        kth = np.where(each >= k, found[1][np.maximum(last, 0)] if len(found[1]) else kth, -np.inf).astype(kind)
    return found


def _floor(scores: np.ndarray, kth: np.ndarray, k: int) -> np.ndarray:
    """A score each query's new entries must reach; rows of the query's own id score minus infinity."""
    if scores.shape[1] <= k:
        return kth
    return np.maximum(kth, np.partition(scores, -k, axis=1)[:, -k])


def _search_pairs(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, *packed = (batch.column(name)[row] for name in ("size", "query_ids", "queries", "vec_ids", "vectors"))
                query_ids, queries, vec_ids, vectors = (np.frombuffer(x.as_buffer(), np.int64) for x in packed)
                shape = (-1, size.as_py())
                if shape[1] == 0:
                    queries, vectors = np.zeros((len(query_ids), 0), np.int64), np.zeros((len(vec_ids), 0), np.int64)
                else:
                    queries, vectors = queries.reshape(shape), vectors.reshape(shape)
                query, score, vec = search(query_ids, queries, vec_ids, vectors, k)
                limit = np.iinfo(np.int64)
                score = np.clip(score, limit.min, np.nextafter(score.dtype.type(limit.max), 0)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(vec), pa.array(score)],
                                                 names=["query_id", "vec_id", "score"])
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Both frames hold ``vec_id`` and ``embedding``; other columns are ignored.  Each
    component ``x`` counts as ``floor(scale * x)``.  Vectors that are null or hold a null
    or non-finite component take no part, and only vectors of equal size are compared.
    Ties go to the smaller ``vec_id``.  A query never finds a row of its own id; rows
    repeated under one id are separate candidates, and of a repeated query id one row
    asks.  Scores beyond 64 bits stop at the limit.  Returns ``query_id, rank, vec_id,
    score``; a query without candidates has no row.
    """
    def whole(df: DataFrame) -> DataFrame:
        integers = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))
        return df.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
            F.col("vec_id").cast("long").alias("id"), integers.alias("v"))

    shards, n_shards = _packed(whole(vectors), SHARD_VECTORS)
    blocks, _ = _packed(whole(queries).dropDuplicates(["id"]), BLOCK_QUERIES)
    asked = blocks.select("size", F.col("vec_ids").alias("query_ids"), F.col("vectors").alias("queries"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long"))).alias("part"))
    found = asked.join(shards, ["part", "size"]).mapInArrow(_search_pairs(k), FOUND)
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best matches, among all embeddings, of every embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
