"""Exact top-k search over vectors by distributed selection from histograms.

Every query is scored against every vector, in blocks. The scores are not kept:
each pass counts them in a histogram over the range that still holds a query's
k-th highest score, and the next pass looks at the one bin that has it, until the
k-th value is known exactly. A last pass keeps what reaches it. So what moves
between tasks is a few counts for each query, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Queries are broadcast in blocks of this many, one block after the other.
QUERY_BLOCK = 2048
# Vectors that are scored at once inside a task.
VECTOR_BLOCK = 1024
BINS = 512
SCALE = 256


@dataclass
class Queries:
    """A block of queries: their ids, whole-number vectors, and for each the range ``low <= k-th score < low + BINS * width``."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    width: int


def whole_vectors(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of ``floor(SCALE * x)``; shorter vectors end in zeros."""
    lengths = column.value_lengths().to_numpy()
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(lengths), dims))
    out[np.arange(dims) < lengths[:, None]] = values
    return out


def scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products as exact whole numbers."""
    largest = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * queries.shape[1]
    if largest < 2**53:
        return (vectors @ queries.T).astype(np.int64)
    return vectors.astype(np.int64) @ queries.astype(np.int64).T


def top_matches(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` highest scores of each query, ties to the smaller id.

    A vector never matches the query of its own id. Null vectors and those with
    null or non-finite components take no part on either side, and an empty
    vector scores 0. A query has fewer rows where there are fewer vectors; an
    empty table gives no rows. Other columns are not read.
    """
    spark = vectors.sparkSession
    usable = F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    named = [t.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(usable) for t in (vectors, queries)]
    candidates, asked = named
    largest = F.aggregate("v", F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x)))
    seen = candidates.agg(F.max(F.size("v")), F.max(largest)).first()
    wanted = asked.agg(F.count("*"), F.max(F.size("v")), F.max(largest)).first()
    dims = max(seen[0] or 0, wanted[1] or 0)
    bound = int((SCALE * (seen[1] or 0) + 1) * (SCALE * (wanted[2] or 0) + 1) * max(dims, 1)) + 1
    blocks = -(-wanted[0] // QUERY_BLOCK)
    found = [_search(candidates, rows, k, dims, bound) for rows in (asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b) for b in range(blocks))]
    schema = f"query_id {vectors.schema[id_col].dataType.simpleString()}, id {vectors.schema[id_col].dataType.simpleString()}, score long"
    matches = spark.createDataFrame([], schema)
    for part in found:
        matches = matches.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _search(candidates: DataFrame, asked: DataFrame, k: int, dims: int, bound: int) -> DataFrame:
    """The matches of one block of queries: all above each k-th score and, from each task, the first k that equal it."""
    spark = candidates.sparkSession
    block = asked.toArrow()
    width = 1
    while BINS * width < 2 * bound:
        width *= BINS
    queries = Queries(block.column("id").to_numpy(), whole_vectors(block.column("v").combine_chunks(), dims), np.full(block.num_rows, -bound), width)
    above = np.zeros(block.num_rows, np.int64)
    while True:
        counts = _histograms(candidates, queries, k - above, dims)
        # From the highest bin down: the first that brings the count to k has the k-th score.
        reached = above[:, None] + np.cumsum(counts[:, ::-1], axis=1)
        enough = reached[:, -1] >= k
        place = np.where(enough, (reached >= k).argmax(axis=1), BINS - 1)
        rows = np.arange(len(place))
        above = np.where(place > 0, reached[rows, place - 1], above)
        queries.low = queries.low + (BINS - 1 - place) * queries.width
        if queries.width == 1:
            break
        queries.width //= BINS
    shared = spark.sparkContext.broadcast(queries)
    names = ["query_id", "id", "score"]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        # The smallest ids that tie with the k-th score: no more than k can be needed.
        past = np.iinfo(np.int64).max
        ties = np.full((len(own.ids), k), past)
        for ids, vectors in _sorted_blocks(batches, dims):
            value, other = scores(vectors, own.vectors), ids[:, None] != own.ids
            row, query = np.nonzero((value > own.low) & other)
            yield pa.RecordBatch.from_arrays([pa.array(own.ids[query]), pa.array(ids[row]), pa.array(value[row, query])], names=names)
            equal = (value == own.low) & other
            place = np.cumsum(equal, axis=0)
            row, query = np.nonzero(equal & (place <= k))
            more = np.full(ties.shape, past)
            more[query, place[row, query] - 1] = ids[row]
            ties = np.sort(np.concatenate((ties, more), axis=1), axis=1)[:, :k]
        query, place = np.nonzero(ties != past)
        yield pa.RecordBatch.from_arrays([pa.array(own.ids[query]), pa.array(ties[query, place]), pa.array(own.low[query])], names=names)

    kind = candidates.schema["id"].dataType.simpleString()
    return candidates.mapInArrow(keep, f"query_id {kind}, id {kind}, score long")


def _sorted_blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, VECTOR_BLOCK):
            part = batch.slice(at, VECTOR_BLOCK)
            ids = part.column(0).to_numpy()
            order = np.argsort(ids, kind="stable")
            yield ids[order], whole_vectors(part.column(1), dims)[order]


def _histograms(candidates: DataFrame, queries: Queries, missing: np.ndarray, dims: int) -> np.ndarray:
    """Counts of scores by query and bin, over all vectors; bins below a k-th score are left at 0."""
    shared = candidates.sparkSession.sparkContext.broadcast((queries, missing))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, wanted = shared.value
        total = np.zeros((len(own.ids), BINS), np.int64)
        for ids, vectors in _sorted_blocks(batches, dims):
            place = (scores(vectors, own.vectors) - own.low) // own.width
            place[(ids[:, None] == own.ids) | (place < 0) | (place >= BINS)] = -1
            row, query = np.nonzero(place >= 0)
            total += np.bincount(query * BINS + place[row, query], minlength=total.size).reshape(total.shape)
        # Below the bin where a task alone has enough, the k-th score cannot be.
        higher = np.cumsum(total[:, ::-1], axis=1)[:, ::-1] - total
        query, place = np.nonzero((total > 0) & (higher < wanted[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(total[query, place])], names=["query", "bin", "n"])

    parts = candidates.mapInArrow(count, "query long, bin long, n long")
    summed = parts.groupBy("query", "bin").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((len(queries.ids), BINS), np.int64)
    out[summed.column("query").to_numpy(), summed.column("bin").to_numpy()] = summed.column("n").to_numpy()
    return out


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5).select("query_id", "rank", "vec_id", "score")
