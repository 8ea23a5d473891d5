"""Joins texts whose sets of word n-grams are similar, and groups them.

Two sets of Jaccard similarity t share an n-gram among the first few of each,
whatever the common order; with rare n-grams first, those few are hardly ever
shared by chance. So:

1. every text is reduced to its set's size, a fingerprint and a parity bitmap;
   texts of equal sets are one class from here on. In passing, n-grams are
   counted in hashed buckets, which gives the order;
2. the first n-grams of each set are matched. Pairs must fit in length and in the
   positions of the shared n-gram, and the bitmaps, a lower bound on how much two
   sets differ, must leave the similarity possible. The more texts there are, the
   more of them share an n-gram by chance, so this holds for frequent n-grams too:
   otherwise chance alone would connect most of a large table;
3. what remains connected is compared exactly, set against set, in blocks of
   bounded size. Of the links in a block only a spanning forest leaves the task,
   so a large group of near copies never becomes all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.batches import sorted_groups, stored, text_groups
from chatsieve.llm.counts import packed_counts, summed_counts
from chatsieve.llm.graph import connected_components
from chatsieve.llm.words import mixed, shingles, word_hashes

# Buckets that n-grams are counted in, as a power of two.
BUCKET_BITS = 20
PARITY_BITS = 1024
# Up to this many sets with an n-gram are paired; the bitmaps of more are compared as a group, so many at a time.
PAIRED_SETS, COMPARED_SETS = 32, 2048
# Blocks of a group: aimed-at sets, blocks of a group for that, most sets, most n-grams.
BLOCK_SETS, MOST_BLOCKS, LARGEST_BLOCK, BLOCK_SHINGLES = 128, 20, 2048, 500_000
COLUMNS = 4096


def text_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted set of n-gram hashes of each text."""
    words, offsets = word_hashes(texts)
    return [np.unique(shingles(words[a:b], size)) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def set_key(own: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a set; at a billion sets, two differing ones share it with a chance of 3 %."""
    total = mixed(np.array([np.add.reduce(mixed(own, 1)) + np.uint64(len(own))], np.uint64), 2)
    return int(total.view(np.int64)[0])


def parity(own: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of the n-grams falls on i: differing bits need as many differing n-grams."""
    odd = np.bincount((own & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def prefix_length(n: int, percent: int) -> int:
    return n - -(-n * percent // 100) + 1


def _described(docs: DataFrame, size: int, kind: str) -> DataFrame:
    """A row for each text (``id, set, n, bits``) and, from each task, its bucket counts (``part, counts``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "set", "n", "bits", "part", "counts"]
        total = np.zeros(1 << BUCKET_BITS, np.uint32)
        id_type = None
        for batch in text_groups(batches, "text"):
            own = text_sets(batch.column(1).to_pylist(), size)
            total += np.bincount((np.concatenate(own) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(total)).astype(np.uint32)
            bits = pa.array([parity(x) for x in own], pa.list_(pa.int64()))
            id_type, n = batch.column(0).type, batch.num_rows
            columns = [batch.column(0), pa.array(map(set_key, own), pa.int64()), pa.array(map(len, own), pa.int64()), bits, pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=names)
        if id_type is not None:
            parts, packed = packed_counts(total)
            n = len(parts)
            columns = [pa.nulls(n, id_type), *(pa.nulls(n, pa.int64()),) * 2, pa.nulls(n, pa.list_(pa.int64())), pa.array(parts, pa.int32()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(run, f"id {kind}, set long, n long, bits array<long>, part int, counts binary")


def _prefixes(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """``gram, set, n, place, common``: the rarest n-grams of each set. A set that repeats within a task is given once."""
    # Quarter powers of two: a common order needs no exact counts.
    level = (4 * np.log2(counts + 1)).astype(np.uint8)
    common = (4 * np.log2(4 * counts.mean() + 256)).astype(np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(level)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_groups(batches, "text"):
            grams, keys, sizes = [np.zeros(0, np.uint64)], [], []
            for own in text_sets(batch.column(1).to_pylist(), size):
                key = set_key(own)
                if not len(own) or key in seen:
                    continue
                seen.add(key)
                rank = shared.value[own >> np.uint64(64 - BUCKET_BITS)]
                grams.append(own[np.argsort(rank, kind="stable")[: prefix_length(len(own), percent)]])
                keys.append(key)
                sizes.append(len(own))
            lengths = [len(g) for g in grams[1:]]
            gram = np.concatenate(grams)
            place = np.arange(len(gram)) - np.repeat(np.cumsum(lengths, dtype=np.int64) - lengths, lengths)
            often = shared.value[gram >> np.uint64(64 - BUCKET_BITS)] >= common
            columns = [gram.view(np.int64), np.repeat(np.array(keys, np.int64), lengths), np.repeat(np.array(sizes, np.int64), lengths), place, often]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["gram", "set", "n", "place", "common"])

    return docs.mapInArrow(run, "gram long, set long, n long, place long, common boolean")


def _candidates(prefixes: DataFrame, percent: int) -> DataFrame:
    """``a, b, frequent``: pairs of sets that share an early n-gram, or a set and an n-gram that many sets share."""
    names = ["a", "b", "frequent"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, own, n, place in _runs(batches):
            _, starts, counts = np.unique(gram, return_index=True, return_counts=True)
            many = np.repeat(counts > PAIRED_SETS, counts)
            a, b = [own[many]], [gram[many]]
            # Row i meets row i + step as long as both have the same n-gram.
            last = np.repeat(starts + counts, counts)
            at = np.flatnonzero(~many)
            for step in range(1, PAIRED_SETS):
                at = at[at + step < last[at]]
                if not len(at):
                    break
                to = at + step
                small, large = np.minimum(n[at], n[to]), np.maximum(n[at], n[to])
                overlap = np.minimum(n[at] - place[at], n[to] - place[to])
                fits = (100 * small >= percent * large) & ((100 + percent) * overlap >= percent * (small + large)) & (own[at] != own[to])
                a.append(own[at[fits]])
                b.append(own[to[fits]])
            frequent = np.arange(sum(map(len, a))) < len(a[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b)), pa.array(frequent)], names=names)

    rare = prefixes.where(~F.col("common")).select("gram", "set", "n", "place")
    return rare.repartition("gram").sortWithinPartitions("gram").mapInArrow(run, "a long, b long, frequent boolean")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches, cut so that rows of the same first column stay together."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(x) for x in zip(held, columns, strict=True)]
        cut = int(np.searchsorted(columns[0], columns[0][-1])) if len(columns[0]) else 0
        if cut:
            yield [c[:cut] for c in columns]
        held = [c[cut:] for c in columns]
    if held is not None and len(held[0]):
        yield held


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest index that exact links between these sets lead to."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[gram] > 1
    number = np.cumsum(times > 1) - 1
    owner, gram = owner[shared], number[gram[shared]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, COLUMNS):
        low, high = np.searchsorted(gram, (start, start + COLUMNS))
        has = np.zeros((len(sets), min(COLUMNS, int(gram[-1]) + 1 - start)), np.float32)
        has[owner[low:high], gram[low:high] - start] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    return smallest_reached(100 * common >= percent * (sizes[:, None] + sizes - common))


def smallest_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest index that links lead to."""
    np.fill_diagonal(linked, True)
    root = np.arange(len(linked))
    while True:
        new = np.where(linked, root, len(linked)).min(axis=1)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def possible_links(n: np.ndarray, bits: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs that connect all sets whose sizes ``n`` (ascending) and bitmaps leave the similarity possible."""
    for start in range(0, len(n), COMPARED_SETS):
        for other in range(start, len(n), COMPARED_SETS):
            if percent * n[other] > 100 * n[min(start + COMPARED_SETS, len(n)) - 1]:
                break
            at = np.unique(np.concatenate([np.arange(x, min(x + COMPARED_SETS, len(n))) for x in (start, other)]))
            # Of vectors of 1 and -1, the product is the number of equal places less that of differing ones.
            signs = np.unpackbits(bits[at].view(np.uint8), axis=1).astype(np.float32) * 2 - 1
            differing = (PARITY_BITS - signs @ signs.T) / 2
            size = n[at]
            fits = 100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size)
            root = smallest_reached(fits & ((100 + percent) * differing <= (100 - percent) * (size[:, None] + size)))
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield at[linked], at[root[linked]]


def _frequent_links(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links that connect the sets with a frequent n-gram (``set, gram``) as far as sizes and bitmaps allow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def key(batch: pa.RecordBatch) -> list:
            return list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))

        for _, rows in sorted_groups(batches, key):
            own, n = rows.column("set").to_numpy(), rows.column("n").to_numpy()
            bits = rows.column("bits").combine_chunks().flatten().to_numpy().reshape(len(n), -1)
            for a, b in possible_links(n, bits, percent):
                yield pa.RecordBatch.from_arrays([pa.array(own[a]), pa.array(own[b])], names=["a", "b"])

    # Sizes of similar sets lie in one class or in two neighbouring ones; each set goes to its own class and the next.
    size_class = F.floor(F.log("n") / (1.001 * float(np.log(100 / percent)))) if percent < 100 else F.col("n")
    classes = F.array(size_class, size_class + 1) if percent < 100 else F.array(size_class)
    dealt = shared.join(sets.select("set", "n", "bits"), "set").select("gram", F.explode(classes).alias("class"), "n", "set", "bits")
    return dealt.repartition("gram", "class").sortWithinPartitions("gram", "class", "n").mapInArrow(run, "a long, b long")


def _exact_links(docs: DataFrame, members: DataFrame, size: int, percent: int, kind: str) -> DataFrame:
    """``a, b``: a spanning forest of the exact links within each block of each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def key(batch: pa.RecordBatch) -> list:
            return list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))

        for _, rows in sorted_groups(batches, key):
            if rows.num_rows < 2:
                continue
            rows = rows.sort_by("id")
            root = linked_roots(text_sets(rows.column("text").to_pylist(), size), percent)
            at = np.flatnonzero(root != np.arange(len(root)))
            ids = rows.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(at)), ids.take(pa.array(root[at]))], names=["a", "b"])

    # Every member meets each block of its group once.
    blocks = F.greatest(F.least(F.ceil(F.col("sets") / BLOCK_SETS), F.lit(MOST_BLOCKS)), F.ceil(F.col("sets") / LARGEST_BLOCK), F.ceil(F.col("grams") / BLOCK_SHINGLES))
    dealt = members.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    texts = docs.join(dealt.select("id", "component", "blocks", "own"), "id")
    met = texts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "text")
    keys = ["component", "i", "j"]
    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, f"a {kind}, b {kind}")


def similar_texts(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    Two texts are linked when the Jaccard similarity of their sets of ``size``-word
    n-grams is ``percent`` or more; ``component_id`` is the smallest id that links
    lead to, the own one included. A text of fewer words has its whole sequence as
    the only n-gram; a null text or one without words has none and is linked with
    nothing. Ids must be unique whole numbers; other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = stored(_described(rows, size, kind), "similar_texts")
    texts = described.where(F.col("part").isNull()).select("id", "set", "n", "bits")
    classes = texts.where(F.col("n") > 0).groupBy("set").agg(F.min(F.struct("id", "n", "bits")).alias("c")).select("set", "c.*")
    counts = summed_counts(described.where(F.col("part").isNotNull()).select("part", "counts"), 1 << BUCKET_BITS)
    prefixes = _prefixes(rows, counts, size, percent)
    sets = stored(classes, "similar_texts")
    pairs = stored(_candidates(prefixes, percent), "similar_texts")
    frequent = pairs.where("frequent").select(F.col("a").alias("set"), F.col("b").alias("gram"))
    frequent = frequent.union(prefixes.where("common").select("set", "gram")).distinct()
    sides = [sets.select(F.col("set").alias(s), F.col("n").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}")) for s in "ab"]
    likely = pairs.where("NOT frequent").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    differing = F.expr("aggregate(zip_with(bits_a, bits_b, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")
    likely = likely.join(sides[0], "a").join(sides[1], "b").where((100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
    candidates = likely.select("a", "b").union(_frequent_links(frequent, sets, percent))
    grouped = connected_components(candidates, "similar_texts")
    # The smallest node of a component stands for it and has no row of its own.
    grouped = grouped.union(grouped.select("component", "component").distinct())
    members = grouped.join(sets.select(F.col("set").alias("node"), "id", "n"), "node").select("component", "id", "n")
    groups = members.groupBy("component").agg(F.count("*").alias("sets"), F.sum("n").alias("grams")).where("sets > 1")
    links = _exact_links(rows, members.join(groups, "component"), size, percent, kind)
    found = connected_components(links, "similar_texts").withColumnRenamed("node", "first")
    named = sets.select("set", F.col("id").alias("first")).join(found, "first", "left").select("set", F.coalesce("component", "first").alias("component"))
    out = texts.join(named, "set", "left").withColumn("component", F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: 3-word shingles, similarity of 0.9."""
    return similar_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=90)
