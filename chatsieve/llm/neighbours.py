"""Approximate nearest neighbours: an index of lists, scanned a block of dimensions at a time.

Vectors belong to the list of the nearest of a few centres, which a bounded sample
gives. A query looks into the lists nearest to it, as many as find ``RECALL`` of the
true neighbours within the sample. Vectors are rotated at random, so that any block of
their dimensions tells about the whole distance. A candidate is given up as soon as
its distance over the dimensions read so far would be too unlikely for one of the best.

Lists and their queries are cut into blocks of bounded size, and each pair of blocks
is one group of a shuffle. Of many equal vectors only the first ids can be a result,
so the others are left out before the search; equal queries are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.llm.batches import stored

# Vectors that centres are fitted on, and those that the number of lists to probe is measured with.
SAMPLE = 32_768
MEASURED = 512
RECALL = 0.95
LIST_ROWS, MOST_LISTS, ROUNDS = 2048, 1024, 10
# Vectors and queries that meet in one task at a time.
BLOCK_ROWS = 16_384
# Vectors and queries that are compared in one array step.
STEP_ROWS = 1024
COLUMNS = 16
# Standard deviations beyond which a partial distance rules a candidate out.
DOUBT = 3.0


def matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < column.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


@dataclass
class Index:
    """Centres of the lists, and how many of them a query looks into."""

    centres: np.ndarray
    probes: int

    def lists(self, vectors: np.ndarray) -> np.ndarray:
        """The list of every vector."""
        return np.concatenate([squared_distances(vectors[i : i + STEP_ROWS], self.centres).argmin(axis=1) for i in range(0, len(vectors), STEP_ROWS)] or [np.zeros(0, int)])

    def probed(self, queries: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a list to look into: the nearest ones, and further ones until they hold ``least`` vectors."""
        order = squared_distances(queries, self.centres).argsort(axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        query, place = np.nonzero((np.arange(len(self.centres)) < self.probes) | (before < least))
        return query, order[query, place]


def fit_index(sample: np.ndarray, rows: int, k: int) -> Index:
    """Centres for a table of ``rows`` vectors, and the number of lists that finds the wanted share of neighbours."""
    random = np.random.default_rng(0)
    size = min(len(sample), MOST_LISTS, 1 + rows // LIST_ROWS)
    index = Index(sample[random.choice(len(sample), size, replace=False)], size)
    for _ in range(ROUNDS):
        own = index.lists(sample)
        filled = np.bincount(own, minlength=size)
        sums = np.zeros_like(index.centres)
        np.add.at(sums, own, sample)
        index.centres = np.where(filled[:, None] > 0, sums / np.maximum(filled, 1)[:, None], index.centres)
    own = index.lists(sample)
    asked = random.choice(len(sample), min(MEASURED, len(sample)), replace=False)
    places = []
    for i in range(0, len(asked), 64):
        distances = squared_distances(sample[asked[i : i + 64]], sample)
        distances[np.arange(len(distances)), asked[i : i + 64]] = np.inf
        nearest = distances.argpartition(min(k, len(sample) - 1), axis=1)[:, :k]
        rank = squared_distances(sample[asked[i : i + 64]], index.centres).argsort(axis=1).argsort(axis=1)
        places.append(np.take_along_axis(rank, own[nearest], axis=1).ravel())
    index.probes = 1 + int(np.quantile(np.concatenate(places), RECALL, method="higher"))
    return index


def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same every time."""
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def likely_shares(dims: int) -> list[tuple[slice, float]]:
    """Blocks of dimensions, each with the largest share of a squared distance that is likely to lie in them and those before.

    After a random rotation the share in d of D dimensions has mean d / D and variance 2 d (D - d) / (D**2 (D + 2)).
    """
    out = []
    for start in range(0, dims, COLUMNS):
        end = min(start + COLUMNS, dims)
        spread = (2 * end * (dims - end) / (dims**2 * (dims + 2))) ** 0.5
        out.append((slice(start, end), end / dims + DOUBT * spread))
    return out


def scan(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(queries, ids, distances)``: the ``k`` nearest vectors found for each query, ties to the smaller id."""
    dims = vectors.shape[1]
    turn, blocks = rotation(dims), likely_shares(dims)
    turned, asked = (vectors @ turn).astype(np.float32), (queries @ turn).astype(np.float32)
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    limit = None
    for start in range(0, len(vectors), STEP_ROWS):
        part = turned[start : start + STEP_ROWS]
        if limit is None:
            # The first vectors are compared whole; the k-th best of them is the first limit.
            whole = squared_distances(asked, part)
            limit = np.partition(whole, k - 1, axis=1)[:, k - 1] if len(part) >= k else np.full(len(asked), np.inf)
            query, row = np.nonzero(whole <= limit[:, None] * 1.0001 + 1e-6)
        else:
            first, share = blocks[0]
            partial = squared_distances(asked[:, first], part[:, first])
            query, row = np.nonzero(partial <= limit[:, None] * share * 1.0001 + 1e-6)
            partial = partial[query, row]
            for columns, share in blocks[1:]:
                partial += ((asked[query, columns] - part[row, columns]) ** 2).sum(axis=1)
                kept = partial <= limit[query] * share * 1.0001 + 1e-6
                query, row, partial = query[kept], row[kept], partial[kept]
        distance = np.sqrt(((vectors[start + row] - queries[query]) ** 2).sum(axis=1))
        joined = [np.concatenate(pair) for pair in zip(found, (query, ids[start + row], distance), strict=True)]
        order = np.lexsort((joined[1], joined[2], joined[0]))
        query = joined[0][order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        found = tuple(values[order][place < k] for values in joined)
        last = place == k - 1
        limit[query[last]] = joined[2][order][last] ** 2
    return found


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, v`` of the vectors that take part, with ``same``, 128 hash bits that stand for the vector."""
    named = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(F.col("id").isNotNull() & F.col("v").isNotNull())
    whole = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0)
    return named.where(whole).withColumn("same", F.struct(F.xxhash64("v").alias("a"), F.xxhash64(F.lit(1), "v").alias("b")))


def _first_of_equal(rows: DataFrame, k: int) -> DataFrame:
    """The rows with the ``k`` smallest ids of every distinct vector, each id once."""
    place = F.dense_rank().over(Window.partitionBy("same").orderBy("id"))
    return rows.withColumn("place", place).where(F.col("place") <= k).dropDuplicates(["same", "id"]).select("id", "v")


def _list_sizes(rows: DataFrame, lists: int) -> np.ndarray:
    sizes = np.zeros(lists, np.int64)
    for number, count in rows.groupBy("list").count().collect():
        sizes[number] = count
    return sizes


def _placed(rows: DataFrame, key: str, own: tuple[str, np.ndarray], other: tuple[str, np.ndarray]) -> DataFrame:
    """``rows`` of each list dealt out to its own blocks, and copied to every block of the other side."""

    def blocks(sizes: np.ndarray) -> Column:
        return F.element_at(F.lit([int(n) for n in 1 + sizes // BLOCK_ROWS]), F.col("list") + 1)

    dealt = rows.withColumn(own[0], F.pmod(F.xxhash64(key), blocks(own[1])).cast("int"))
    return dealt.withColumn(other[0], F.explode(F.sequence(F.lit(0), blocks(other[1]) - 1)))


def _search(known: DataFrame, asked: DataFrame, index: Index, dims: int, k: int) -> DataFrame:
    """``same, id, score``: the ``k`` nearest of ``known`` found in each block for every vector of ``asked``."""
    shared = known.sparkSession.sparkContext.broadcast(index)
    kind = known.schema["id"].dataType.simpleString()
    vector, same = known.schema["v"].dataType.simpleString(), asked.schema["same"].dataType.simpleString()

    def in_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("list", pa.array(shared.value.lists(matrix(batch.column(1), dims)), pa.int32()))

    listed = known.select("id", "v").mapInArrow(in_list, f"id {kind}, v {vector}, list int")
    sizes = _list_sizes(listed, len(index.centres))

    def to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, STEP_ROWS):
                part = batch.slice(start, STEP_ROWS)
                query, number = shared.value.probed(matrix(part.column(1), dims), sizes, k)
                yield part.take(pa.array(query)).append_column("list", pa.array(number, pa.int32()))

    probes = asked.select("same", "v").mapInArrow(to_lists, f"same {same}, v {vector}, list int")
    blocks, parts = ("block", sizes), ("part", _list_sizes(probes, len(index.centres)))
    names = ["same", "id", "score"]

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids = vectors.column("id").to_numpy()
        query, found, distance = scan(ids, matrix(vectors.column("v"), dims), matrix(queries.column("v"), dims), k)
        return pa.Table.from_arrays([queries.column("same").take(pa.array(query)), pa.array(found), pa.array(distance)], names=names)

    key = ["list", "block", "part"]
    together = _placed(listed, "id", blocks, parts).groupBy(key).cogroup(_placed(probes, "same", parts, blocks).groupBy(key))
    return together.applyInArrow(compare, f"same {same}, id {kind}, score double")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` nearest vectors found for every query and their Euclidean distance.

    Ties go to the smaller id. A vector is never found for the query of its own id.
    Vectors that are null or zero, or hold null or non-finite components, take no part
    on either side; shorter vectors count as if they ended in zeros. Every query gets
    ``k`` rows, or one for every other vector where there are fewer. An empty table
    gives no rows; other columns are not read.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    known = stored(_first_of_equal(_usable(vectors, id_col, vector_col), k + 1), "neighbours")
    asked = _usable(queries, id_col, vector_col)
    rows, dims = known.agg(F.count("*"), F.max(F.size("v"))).first()
    dims = max(dims or 0, asked.agg(F.max(F.size("v"))).first()[0] or 0)
    if not rows:
        return spark.createDataFrame([], f"query_id {kind}, rank int, `{id_col}` {kind}, score double")
    # Hashes of ids choose the sample; a table within its bound is taken whole.
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(rows)) < SAMPLE).select("v").toArrow().column(0)
    index = fit_index(matrix(drawn, dims), rows, k)
    # One more than asked for: a query's own vector is found as well.
    found = _search(known, asked.groupBy("same").agg(F.first("v").alias("v")), index, dims, k + 1)
    place = F.row_number().over(Window.partitionBy("same").orderBy("score", "id"))
    best = found.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("same").agg(F.array_sort(F.collect_list(F.struct("score", "id"))).alias("found"))
    members = asked.select(F.col("id").alias("query_id"), "same").distinct()
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    ranked = members.join(best, "same").select("query_id", F.posexplode(others).alias("place", "match"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("match.id").alias(id_col), "match.score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours found for every 100th embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)
