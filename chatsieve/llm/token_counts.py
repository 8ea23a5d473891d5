"""Token counts of whole texts, from the counts of their distinct pre-tokens.

A text's token count is the sum, over its distinct pre-tokens, of how often each
occurs times how many pieces it is encoded to. Pieces are counted once per
pre-token over the whole table. The counts of the most frequent ones are sent to
every task; the frequencies of all others travel to where their pieces are
counted and are summed per text from there. No ids of a text are ever built.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.batches import stored, text_groups
from chatsieve.llm.bpe import word_tokenizer
from chatsieve.llm.encoding import tokenizer_definition

# Pre-tokens that a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
# The most frequent pre-tokens, by their total size, whose counts every task gets.
FREQUENT_BYTES = 4 << 20
# Longer ones are counted in place: to move them would cost more.
LONGEST_MOVED = 256
TOKEN_LIMIT = 2048


def _packed(word: str | bytes) -> bytes:
    """Text still to be split and whole pre-tokens as bytes that tell them apart."""
    return b"t" + word.encode() if isinstance(word, str) else b"p" + word


def _unpacked(raw: bytes) -> str | bytes:
    return raw[1:].decode() if raw[:1] == b"t" else raw[1:]


def _pieces(definition: str, words: Iterable[str | bytes]) -> dict[str | bytes, int]:
    """How many pieces each of the ``words`` is encoded to."""
    tokenizer = word_tokenizer(definition)
    parts = {w: tokenizer.pre_tokens(w) for w in words}
    distinct = list({p for one in parts.values() for p in one})
    size = {w: len(ids) // 4 for w, ids in zip(distinct, tokenizer.encode_words(distinct), strict=True)}
    return {w: sum(map(size.__getitem__, one)) for w, one in parts.items()}


def frequent_pieces(rows: DataFrame, definition: str) -> dict[str | bytes, int]:
    """The pieces of the words that occur in most texts, at most ``FREQUENT_BYTES`` of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def seen_again() -> pa.RecordBatch:
            # What a task meets once is not frequent.
            found = {_packed(w): n for w, n in texts.items() if n > 1 and not isinstance(w, int)}
            return pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "texts"])

        tokenizer, texts = word_tokenizer(definition), Counter()
        for batch in text_groups(batches, "text"):
            for text in batch.column(1).to_pylist():
                texts.update(set(tokenizer.words(text or "")))
            if len(texts) > REMEMBERED_WORDS:
                yield seen_again()
                texts.clear()
        yield seen_again()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = _pieces(definition, map(_unpacked, batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pieces.values(), pa.int64())], names=["word", "pieces"])

    words = rows.mapInArrow(count, "word binary, texts long").where(F.octet_length("word") <= LONGEST_MOVED)
    level = F.floor(8 * F.log2("texts")).alias("level")
    words = stored(words.groupBy("word").agg(F.sum("texts").alias("texts")).select("word", level), "count_tokens")
    least, total = None, 0
    for row in words.groupBy("level").agg(F.sum(F.octet_length("word")).alias("size")).orderBy(F.desc("level")).collect():
        total += row["size"]
        if total > FREQUENT_BYTES:
            break
        least = row["level"]
    chosen = words.where(F.col("level") >= F.lit(least)).select("word").mapInArrow(measure, "word binary, pieces long")
    return {_unpacked(bytes(r.word)): r.pieces for r in chosen.collect()}


def _partly_counted(rows: DataFrame, definition: str, kind: str) -> DataFrame:
    """A row for each text (``row, id, n_bytes, tokens``) and for each of its words that is still to be counted (``row, word, times``)."""
    pieces = frequent_pieces(rows, definition) | {i: 1 for i in word_tokenizer(definition).special.values()}
    shared = rows.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = word_tokenizer(definition), shared.value
        first = TaskContext.get().partitionId() << 40
        for batch in text_groups(batches, "text"):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens, owners, words, times = [], [], [], []
            for row, text in enumerate(texts, first):
                total = 0
                for word, n in Counter(tokenizer.words(text)).items():
                    size = known.get(word)
                    if size is None and len(word) >= LONGEST_MOVED:
                        size = _pieces(definition, [word])[word]
                    if size is None:
                        owners.append(row)
                        words.append(_packed(word))
                        times.append(n)
                    else:
                        total += n * size
                tokens.append(total)
            n, more = len(texts), len(words)
            columns = [
                pa.array([*range(first, first + n), *owners], pa.int64()),
                pa.concat_arrays([batch.column(0), pa.nulls(more, batch.column(0).type)]),
                pa.array([*(len(t.encode()) for t in texts), *[None] * more], pa.int64()),
                pa.array([*tokens, *[None] * more], pa.int64()),
                pa.array([*[None] * n, *words], pa.binary()),
                pa.array([*[None] * n, *times], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "id", "n_bytes", "tokens", "word", "times"])
            first += n

    return rows.mapInArrow(run, f"row long, id {kind}, n_bytes long, tokens long, word binary, times long")


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens`` for every row of ``docs``.

    A null or empty text has 0 of both. Repeated rows give repeated results; other
    columns of ``docs`` are not read, whatever their names.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[bytes, int] = {}
        for batch in batches:
            words = batch.column(1).to_pylist()
            if len(pieces) > REMEMBERED_WORDS:
                pieces = {}
            new = {_unpacked(w): w for w in set(words).difference(pieces)}
            pieces.update((new[w], n) for w, n in _pieces(definition, new).items())
            tokens = [pieces[w] * n for w, n in zip(words, batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.int64())], names=["row", "more"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = stored(_partly_counted(rows, definition, kind), "count_tokens")
    # All rows of a word meet in one task, which counts its pieces once.
    others = counted.where("word IS NOT NULL").select("row", "word", "times").repartition("word").mapInArrow(count, "row long, more long")
    sums = others.groupBy("row").agg(F.sum("more").alias("more"))
    texts = counted.where("word IS NULL").join(sums, "row", "left")
    return texts.select(F.col("id").alias(id_col), "n_bytes", (F.col("tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the training window."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, tokenizer_definition()).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
