"""Token ids of whole texts, and the texts that those ids decode to."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.batches import text_groups
from chatsieve.llm.bpe import word_tokenizer

WORD_BPE_FILE = "word_bpe_49k.json"


def tokenizer_definition(folder: str | None = None, name: str = WORD_BPE_FILE) -> str:
    """The content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_and_decode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, ids, decoded`` for every row of ``docs``.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers,
    ``decoded`` is the text that they decode to, special tokens included. A
    null or empty text has no tokens and decodes to an empty text. Repeated
    rows give repeated results, an empty table an empty one; other columns of
    ``docs`` are not read, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for batch in text_groups(batches, "text"):
            ids = tokenizer.encode([t or "" for t in batch.column(1).to_pylist()])
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            decoded = pa.array(map(tokenizer.decode, ids), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(ids, pa.binary()), decoded], names=[id_col, "n_tokens", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_and_decode(docs, tokenizer_definition()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
