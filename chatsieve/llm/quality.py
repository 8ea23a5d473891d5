"""Selects documents that read like a target corpus, by importance resampling.

Two generative models of hashed words and word pairs, one of good text and one of
all text, give each document the logarithm of their ratio: how much likelier the
good model is to write it. Adding Gumbel noise and keeping the k highest sums
draws k documents without replacement, with chances in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.batches import stored, text_groups
from chatsieve.llm.counts import packed_counts, summed_counts
from chatsieve.llm.labelled import labelled_sample
from chatsieve.llm.words import mixed, shingles, word_hashes

BUCKETS = 1 << 16
# Good documents that the target model is fitted on, at most.
TARGET_DOCUMENTS = 10_000
SEED = 11
# Rows that may be sorted at once to find the k-th.
SORTED_ROWS = 20_000


def features(texts: list[str | None]) -> list[np.ndarray]:
    """The bucket of each word and each pair of words of every text."""
    words, offsets = word_hashes(texts)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        pairs = shingles(words[a:b], 2) if b - a > 1 else words[:0]
        out.append((np.concatenate((words[a:b], pairs)) % np.uint64(BUCKETS)).astype(np.int64))
    return out


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the ``text`` column, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in text_groups(batches, "text"):
            total += np.bincount(np.concatenate(features(batch.column(0).to_pylist())), minlength=BUCKETS)
        parts, packed = packed_counts(total)
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(packed, pa.binary())], names=["part", "counts"])

    return summed_counts(texts.select("text").mapInArrow(run, "part int, counts binary"), BUCKETS)


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Logarithm of how much likelier each bucket is in the target; every bucket is taken as seen once more."""
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def gumbel(ids: F.Column) -> F.Column:
    """Standard Gumbel noise from a hash of the id: the same for every run."""
    uniform = (F.pmod(F.xxhash64(F.lit(SEED), ids), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, target: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, log_weight, selected`` for every row; ``selected`` marks ``share`` of those with words.

    ``target`` has the good texts in its column ``text``. A text without words has
    no weight and is never selected. Equal ids are selected together; other columns
    of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(feature_counts(target), feature_counts(rows)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            weights = [float(ratios.value[f].sum()) if len(f) else None for f in features(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())], names=["id", "log_weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"id {kind}, log_weight double").withColumn("key", F.col("log_weight") + gumbel(F.col("id")))
    weighed = stored(weighed, "resample")
    wanted = round(share * weighed.where("key IS NOT NULL").count())
    least = kth_highest(weighed.where("key IS NOT NULL").select("key"), wanted)
    selected = F.coalesce(F.col("key") >= F.lit(least), F.lit(False)) if least is not None else F.lit(False)
    return weighed.select(F.col("id").alias(id_col), "log_weight", selected.alias("selected"))


def kth_highest(values: DataFrame, k: int) -> float | None:
    """The k-th highest number of a single column; None if k is 0.

    Counts values in bins and goes on in the bin that has the k-th, until few
    enough are left to sort.
    """
    if k <= 0:
        return None
    value = F.col(values.columns[0])
    low, high, n = values.agg(F.min(value), F.max(value), F.count(value)).first()
    while n > SORTED_ROWS and low < high:
        width = (high - low) / 1000
        bins = values.groupBy(F.floor((value - low) / width).alias("bin")).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in sorted(bins.collect(), reverse=True):
            if k <= row.n:
                break
            k -= row.n
        low, high, n = row.low, row.high, row.n
        values = values.where((value >= low) & (value <= high))
    if low == high:
        return low
    return values.orderBy(value.desc()).limit(k).toArrow().column(0)[k - 1].as_py()


def selected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document, and a draw of as large a share as is good among the labelled ones."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    good = labelled_sample(docs, labels.where("quality = 1"), "quality", TARGET_DOCUMENTS)
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return resample(docs, good, share)
