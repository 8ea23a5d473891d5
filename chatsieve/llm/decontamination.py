"""Finds benchmark items inside documents, also when some of their words were changed.

An edit touches at most ``RUN`` of an item's runs of ``RUN`` words, so a copy with
few edits still holds many of these runs, nearly at their old distances. Every text
is searched for the runs of all items; where enough of one item's runs lie together,
an edit distance decides. No copy within the allowed edits is lost. Short items are
searched for as a whole. Of runs that many items share, such as the opening of a
question, each item leaves out as many as it can spare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.batches import text_groups
from chatsieve.llm.words import run_keys, word_positions

# Words in a run. Of an item's runs, some survive any allowed number of edits.
RUN = 3
# Edited copies of items of fewer words cannot be told from chance: these match word by word.
LEAST_WORDS = 10
# A match may differ in this share of the item's words.
EDITS = 0.2
# Items are broadcast in blocks of this many, one block after the other.
ITEM_BLOCK = 20_000
TABLE_BITS = 22
# Runs that more items share are left out where enough others remain.
COMMON = 8
# About this many shared runs are listed at a time.
LISTED_RUNS = 1 << 20


def closest_part(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """``(edits, end)``: the least edit distance in words between ``item`` and any part of ``text``, and where that part ends."""
    places = np.arange(len(text) + 1)
    cost = np.zeros(len(text) + 1, np.int64)
    for word in item:
        step = np.append(cost[0] + 1, np.minimum(cost[1:] + 1, cost[:-1] + (text != word)))
        cost = np.minimum.accumulate(step - places) + places
    return int(cost.min()), int(cost.argmin())


class BenchmarkItems:
    """The words of a block of items and, for each length of run, a table of their runs of words."""

    def __init__(self, rows: list[tuple[object, str]]):
        hashes, _, _, offsets = word_positions([t for _, t in rows], punctuation=False)
        words = [hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        self.ids = [i for (i, _), w in zip(rows, words, strict=True) if len(w)]
        self.words = [w for w in words if len(w)]
        self.distinct = [set(w.tolist()) for w in self.words]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        short = self.sizes < LEAST_WORDS
        self.allowed = np.where(short, 0, EDITS * self.sizes).astype(np.int64)
        # A short item is one run.
        runs = np.where(short, self.sizes, RUN)
        # Runs that are left after the allowed edits.
        self.least = self.sizes - runs + 1 - runs * self.allowed
        # The words from the first run of a copy to the end of its last.
        self.reach = int((self.sizes + self.allowed).max(initial=0))
        self.tables = {size: self._table(np.flatnonzero(runs == size), size) for size in np.unique(runs).tolist()}

    def _table(self, chosen: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        """The sorted keys of all runs, the item and place of each, and which first bits occur."""
        keys = [run_keys(self.words[i], size) for i in chosen]
        items = np.repeat(chosen, [len(k) for k in keys])
        places = np.concatenate([np.arange(len(k)) for k in keys])
        joined = np.concatenate(keys)
        _, kind, shared = np.unique(joined, return_inverse=True, return_counts=True)
        shared = shared[kind]
        # The most shared runs of each item come first; all but one of those that are sure to be left can go.
        order = np.lexsort((-shared, items))
        rank = np.arange(len(order)) - np.searchsorted(items, items[order])
        dropped = np.zeros(len(order), bool)
        dropped[order] = (shared[order] > COMMON) & (rank < self.least[items[order]] - 1)
        np.subtract.at(self.least, items[dropped], 1)
        joined, items, places = joined[~dropped], items[~dropped], places[~dropped]
        order = np.argsort(joined, kind="stable")
        seen = np.zeros(1 << TABLE_BITS, bool)
        seen[joined >> np.uint64(64 - TABLE_BITS)] = True
        return joined[order], items[order], places[order], seen

    def shared_runs(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(text, item, start)`` of every run that a text shares with an item; the item would start at the word ``start``.

        Comes in parts of bounded size. Each goes on for ``reach`` words into the next, so that one of them holds all runs of a copy.
        """
        for size, (keys, items, places, seen) in self.tables.items():
            key = run_keys(words, size)
            at = np.flatnonzero(seen[key >> np.uint64(64 - TABLE_BITS)])
            first, last = np.searchsorted(keys, key[at]), np.searchsorted(keys, key[at], "right")
            text = np.searchsorted(offsets, at, "right") - 1
            some = (last > first) & (at + size <= offsets[text + 1])
            at, text, first, count = at[some], text[some], first[some], (last - first)[some]
            listed = np.cumsum(count)
            begin = 0
            while begin < len(at):
                end = max(begin + 1, int(np.searchsorted(listed, listed[begin] - count[begin] + LISTED_RUNS, "right")))
                part = slice(begin, int(np.searchsorted(at, at[end - 1] + self.reach, "right")))
                n = count[part]
                entry = np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield np.repeat(text[part], n), items[entry], np.repeat(at[part], n) - places[entry]
                begin = end if part.stop < len(at) else len(at)

    def candidates(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, low, high)``: the words of a text that hold every copy of an item within the allowed edits."""
        for runs in self.shared_runs(words, offsets):
            yield from self._close_runs(*runs, offsets)

    def _close_runs(self, text: np.ndarray, items: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Where as many runs of one item as a copy must hold lie together."""
        order = np.lexsort((starts, items, text))
        text, items, starts = text[order], items[order], starts[order]
        # Edits move the runs of one copy apart by no more than their number.
        last = np.arange(len(items)) + self.least[items] - 1
        end = np.minimum(last, len(items) - 1)
        enough = (last == end) & (text[end] == text) & (items[end] == items) & (starts[end] - starts <= self.allowed[items])
        text, items, starts = text[enough], items[enough], starts[enough]
        low = np.maximum(starts - self.allowed[items], offsets[text])
        high = np.minimum(starts + self.sizes[items] + 2 * self.allowed[items], offsets[text + 1])
        # Parts of one text that overlap are read as one.
        new = np.ones(len(items), bool)
        new[1:] = (text[1:] != text[:-1]) | (items[1:] != items[:-1]) | (low[1:] >= high[:-1])
        begin = np.flatnonzero(new)
        final = np.append(begin[1:], len(items))[: len(begin)] - 1
        return zip(text[begin].tolist(), items[begin].tolist(), low[begin].tolist(), high[final].tolist(), strict=True)

    def matches(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """``(text, item, edits, start, end)`` of the closest part of each text for each item in it; bytes, end exclusive."""
        words, begins, ends, offsets = word_positions(texts, punctuation=False)
        if not len(words) or not self.words:
            return []
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for t, i, low, high in self.candidates(words, offsets):
            own, part, allowed = self.words[i], words[low:high], int(self.allowed[i])
            most = best.get((t, i), (allowed + 1,))[0]
            # Each word that is no longer there takes an edit.
            if most == 0 or len(self.distinct[i].difference(part.tolist())) >= most:
                continue
            edits, end = closest_part(own, part)
            if edits < most:
                _, size = closest_part(own[::-1], part[:end][::-1])
                best[t, i] = (edits, int(begins[low + end - size]), int(ends[low + end - 1]))
        return [(t, i, *found) for (t, i), found in best.items()]


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[BenchmarkItems]:
    rows = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()
    blocks = -(-rows.count() // ITEM_BLOCK)
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield BenchmarkItems(sorted((tuple(r) for r in part.collect()), key=str))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id_col, item_col, edits, start, end``: each item found in each document, with its closest part.

    ``edits`` counts changed, added and missing words, at most ``EDITS`` of the
    item's, and none in items of fewer than ``LEAST_WORDS`` words; ``start`` and
    ``end`` (exclusive) count characters. Case and punctuation do not matter.
    Null or empty texts and items match nothing; repeated documents repeat their rows.
    """
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, edits int, start int, end int"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark, item_col, item_text_col):
        out = out.unionByName(rows.mapInArrow(_finder(docs.sparkSession, items, out.columns), schema))
    return out


def _finder(spark: SparkSession, items: BenchmarkItems, names: list[str]):
    shared = spark.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            texts = batch.column(1).to_pylist()
            found = shared.value.matches(texts)
            places = [[len(texts[t].encode()[:at].decode()) for at in (start, end)] for t, _, _, start, end in found]
            columns = [batch.column(0).take(pa.array([f[0] for f in found], pa.int64())), pa.array([shared.value.ids[f[1]] for f in found])]
            columns += [pa.array(x, pa.int32()) for x in ([f[2] for f in found], [p[0] for p in places], [p[1] for p in places])]
            if found:
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    at = docs.columns.index(text_col)
    numbered = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    for items in item_blocks(benchmark, item_col, item_text_col):
        numbered = numbered.mapInArrow(_filter(docs.sparkSession, items, at), numbered.schema)
    return numbered.toDF(*docs.columns)


def _filter(spark: SparkSession, items: BenchmarkItems, at: int):
    shared = spark.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, f"c{at}"):
            clean = np.ones(batch.num_rows, bool)
            clean[[f[0] for f in shared.value.matches(batch.column(at).to_pylist())]] = False
            yield batch.filter(pa.array(clean))

    return run


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark_items(docs, benchmark)
