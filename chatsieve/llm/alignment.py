"""Alignment of the tokens of two tokenizers over the same texts.

Tokens are ranges of bytes. Every token points to the token of the other tokenizer
that overlaps it and reaches farthest to the right; a token that ends where one of
the other side ends is the last of its group. Doubling these pointers leads every
token of a group to that last one, for many texts at once in a few array steps.

Overlapping pairs of tokens are links. How many documents of the whole table hold a
linked pair of ids is counted in tasks first, then added up. The counts go back to
the documents in shares: links and counts are split by the first id, links also over
as many tasks as their size asks for, so that no task holds all counts or all links.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.llm.batches import stored, text_groups

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
# How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A pair of ids is one number: the first id times this, plus the second id.
PAIR_BASE = 1 << 16
# Shares of the first ids; a task that looks up counts holds those of one share.
SHARES = 16
# Links of a share that are looked up together, in bytes.
LOOKUP_BYTES = 128 << 20
# Distinct pairs that a task counts before it passes the counts on.
COUNTED_PAIRS = 2_000_000


def tokenizer_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """The rank file and the piece model; the folder defaults to ``TOKENIZER_DIR``."""
    home = Path(folder or os.environ["TOKENIZER_DIR"])
    return (home / RANKS_FILE).read_bytes(), (home / PIECES_FILE).read_bytes()


class TokenizerPair:
    """A byte-level tokenizer and a piece tokenizer, with the bytes that each of their ids stands for."""

    def __init__(self, ranks: bytes, pieces: bytes):
        by_bytes = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=by_bytes, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.first_bytes = [token for token, _ in sorted(by_bytes.items(), key=lambda item: item[1])]
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.lengths = [np.array([len(token) for token in side]) for side in (self.first_bytes, self.second_bytes)]

    def encode(self, texts: Sequence[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of every text, with a space in front, on both sides; none if a side does not give the text's bytes back."""
        first = [self.first.encode_ordinary(" " + text) if text else [] for text in texts]
        second = self.second.encode([text or "" for text in texts], num_threads=1)
        for i, text in enumerate(texts):
            whole = b" " + text.encode() if text else b""
            sides = ((self.first_bytes, first[i]), (self.second_bytes, second[i]))
            if any(b"".join(map(known.__getitem__, ids)) != whole for known, ids in sides):
                first[i], second[i] = [], []
        return first, second


@lru_cache(maxsize=2)
def tokenizer_pair(ranks: bytes, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(ranks, pieces)


@dataclass
class Aligned:
    """Tokens of many texts, one after the other, with the group of each; links in order of their place."""

    counts: tuple[np.ndarray, np.ndarray]  # tokens of every text, by side
    ids: tuple[np.ndarray, np.ndarray]
    groups: tuple[np.ndarray, np.ndarray]  # the position of the group's last token on the second side
    n_groups: np.ndarray
    n_links: np.ndarray
    link_texts: np.ndarray
    link_pairs: np.ndarray


def align(sides: tuple[list[list[int]], list[list[int]]], lengths: Sequence[np.ndarray]) -> Aligned:
    """Groups and links of texts that both sides cut into tokens of the given ``lengths`` by id."""
    counts = tuple(np.array([len(ids) for ids in side], np.int64) for side in sides)
    a, b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(sides, counts, strict=True))
    a_end, b_end = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
    # The first token of the other side that ends no earlier covers a token's last byte.
    over_a, over_b = np.searchsorted(b_end, a_end), np.searchsorted(a_end, b_end)
    own = np.arange(len(b)) + len(a)
    last = a_end[over_b] == b_end
    pointer = np.concatenate((over_a + len(a), np.where(last, own, over_b)))
    while True:
        further = pointer[pointer]
        if np.array_equal(further, pointer):
            break
        pointer = further
    groups = pointer - len(a)
    # Between two neighbouring token ends lies the overlap of exactly one pair.
    ends = np.sort(np.concatenate((a_end, b_end)), kind="stable")
    ends = ends[np.diff(ends, prepend=0) > 0]
    text_of = [np.repeat(np.arange(len(n)), n) for n in counts]
    in_a, in_b = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
    link_texts = text_of[0][in_a]
    size = len(counts[0])
    return Aligned(
        counts,
        (a, b),
        (groups[: len(a)], groups[len(a) :]),
        np.bincount(text_of[1][last], minlength=size),
        np.bincount(link_texts, minlength=size),
        link_texts,
        a[in_a] * PAIR_BASE + b[in_b],
    )


@lru_cache(maxsize=1)
def numbers_with_marks(size: int) -> list[bytes]:
    """Every number below ``size`` in decimal, first all with a comma behind, then with a bar, then with a semicolon."""
    return [b"%d%c" % (i, mark) for mark in b",|;" for i in range(size)]


def group_digests(aligned: Aligned, size: int) -> list[str]:
    """For every text the digest of its groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    (a, b), (a_group, b_group) = aligned.ids, aligned.groups
    marked = np.empty(len(a) + len(b), np.int64)
    a_last = np.append(a_group[1:] != a_group[:-1], True)[: len(a)]
    marked[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + size * a_last
    marked[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = b + 2 * size * (b_group == np.arange(len(b)))
    written, ends = numbers_with_marks(size), np.cumsum(aligned.counts[0] + aligned.counts[1])
    out, start = [], 0
    for end in ends.tolist():
        line = b"".join(map(written.__getitem__, marked[start:end].tolist()))
        out.append(hashlib.sha256(line[:-1]).hexdigest() if line else "")
        start = end
    return out


def pairs_by_text(aligned: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(texts, pairs, times)``: the distinct linked pairs of every text, in order, and how often each is linked there."""
    keys, times = np.unique(aligned.link_texts << 32 | aligned.link_pairs, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The parts of ``values`` up to each of the ``ends`` as packed binaries."""
    offsets = np.concatenate(([0], ends)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(part, kind) for part in column.to_pylist()]


def aligned_texts(docs: DataFrame, files: tuple[bytes, bytes], id_col: str, text_col: str) -> DataFrame:
    """For every row of ``docs`` its counts and group digest, and its distinct linked pairs, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*files)
        size = max(map(len, pair.lengths))
        for batch in text_groups(batches, "text"):
            aligned = align(pair.encode(batch.column(2).to_pylist()), pair.lengths)
            texts, pairs, times = pairs_by_text(aligned)
            ends = np.cumsum(np.bincount(texts, minlength=batch.num_rows))
            numbers = [*aligned.counts, aligned.n_groups, aligned.n_links]
            packed = [_binaries(values.astype(np.uint32), ends) for values in (pairs, times)]
            columns = [*batch.columns[:2], *(pa.array(n, pa.int64()) for n in numbers), pa.array(group_digests(aligned, size), pa.string()), *packed]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = "n_a long, n_b long, n_groups long, n_links long"
    return rows.mapInArrow(run, f"row long, id {kind}, {counts}, groups_sha256 string, pairs binary, times binary")


def pair_counts(texts: DataFrame) -> DataFrame:
    """``pair, n, best``: how many texts hold each linked pair, and whether no pair of the same first id has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for batch in batches:
            new = np.concatenate([pairs, *_unpacked(batch.column(0), np.uint32)])
            weights = np.ones(len(new), np.int64)
            weights[: len(pairs)] = counts
            order = np.argsort(new, kind="stable")
            starts = np.flatnonzero(np.diff(new[order], prepend=-1)) if len(new) else order
            pairs, counts = new[order][starts], np.add.reduceat(weights[order], starts) if len(new) else weights
            if len(pairs) > COUNTED_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], names=["pair", "n"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], names=["pair", "n"])

    counted = texts.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # One first id meets at most as many others as the second tokenizer has pieces.
    same_first = Window.partitionBy(F.shiftright("pair", 16))
    return counted.withColumn("best", F.col("n") == F.max("n").over(same_first))


def links_by_share(texts: DataFrame, parts: int) -> DataFrame:
    """The distinct pairs of many texts at a time, a row for each share of the first ids."""
    names = ["share", "part", "rows", "sizes", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            pairs, times = (_unpacked(batch.column(i), np.uint32) for i in (1, 2))
            if not len(pairs):
                continue
            text = np.repeat(np.arange(len(rows)), [len(p) for p in pairs])
            pairs, times = np.concatenate(pairs), np.concatenate(times)
            share = (pairs >> 16) % SHARES
            out = []
            for number in range(SHARES):
                chosen = np.flatnonzero(share == number)
                if len(chosen):
                    present, sizes = np.unique(text[chosen], return_counts=True)
                    packed = (rows[present], sizes.astype(np.int64), pairs[chosen], times[chosen])
                    out.append((number, int(rows[0]) % parts, *(p.tobytes() for p in packed)))
            if out:
                kinds = [pa.int32(), pa.int32()] + [pa.binary()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

    return texts.select("row", "pairs", "times").mapInArrow(run, "share int, part int, rows binary, sizes binary, pairs binary, times binary")


def link_sums(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """``row, n_best, count_sum`` by text and share: links whose pair is a best one, and the counts of all links."""
    size = texts.agg(F.sum(F.octet_length("pairs"))).first()[0] or 0
    parts = 1 + size // (SHARES * LOOKUP_BYTES)
    links = links_by_share(texts, parts)
    # The counts of a share go to each of its parts, ahead of the links.
    known = counts.select(
        F.pmod(F.shiftright("pair", 16), F.lit(SHARES)).cast("int").alias("share"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "pair", "n", "best"
    )
    both = known.unionByName(links.withColumnRenamed("pairs", "links"), allowMissingColumns=True)
    columns = ["share", "part", "pair", "n", "best", "rows", "sizes", "links", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, table = None, [], None
        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            is_count = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
            # Rows of one group and kind stand together.
            edges = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1] or is_count[i] != is_count[i - 1]]
            for start, end in zip(edges, [*edges[1:], len(keys)], strict=True):
                if keys[start] != current:
                    current, held, table = keys[start], [], None
                part = batch.slice(start, end - start)
                if is_count[start]:
                    held.append([part.column(i).to_numpy(zero_copy_only=False) for i in (2, 3, 4)])
                    continue
                if table is None:
                    table, held = [np.concatenate(c) for c in zip(*held, strict=True)], []
                for rows, sizes, links, times in zip(*(_unpacked(part.column(i), k) for i, k in ((5, np.int64), (6, np.int64), (7, np.uint32), (8, np.uint32))), strict=True):
                    place = np.searchsorted(table[0], links)
                    starts = np.cumsum(sizes) - sizes
                    sums = [np.add.reduceat(times * value, starts) for value in (table[2][place].astype(np.int64), table[1][place].astype(np.int64))]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rows, *sums)], names=["row", "n_best", "count_sum"])

    grouped = both.select(columns).repartition("share", "part").sortWithinPartitions("share", "part", F.col("pair").asc_nulls_last())
    return grouped.mapInArrow(run, "row long, n_best long, count_sum long")


def align_tokens(docs: DataFrame, files: tuple[bytes, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers line up in every text of ``docs``.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the shortest runs of bytes that
    both sides cut off alike and ``n_links`` the overlapping pairs of tokens.
    ``n_best`` counts the links whose pair of ids is in as many documents as any pair
    with the same first id; ``count_sum`` adds up, over all links, the documents that
    hold the link's pair. A text that is null or empty, or that a tokenizer does not
    give back byte by byte, has zeros and an empty digest. Repeated rows count as
    documents of their own; other columns are not read; an empty table gives no rows.
    """
    texts = stored(aligned_texts(docs, files, id_col, text_col), "align_tokens")
    sums = link_sums(texts, stored(pair_counts(texts), "align_tokens")).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return texts.join(sums, "row", "left").select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", *filled, "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two public tokenizers line up in every document."""
    return align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_files())
