"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chatsieve.session import new_run_dir

# Texts are handled in groups of about this many characters, so that a task's
# working memory does not follow the batch size or the length of the texts.
GROUP_CHARS = 1 << 20


def text_groups(batches: Iterable[pa.RecordBatch], text_col: str, max_chars: int = GROUP_CHARS) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds about ``max_chars`` characters of text (one row at least)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text_col))
        start = size = 0
        for row, length in enumerate(pc.binary_length(column).to_pylist()):
            if row > start and size + (length or 0) > max_chars:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def sorted_groups(batches: Iterable[pa.RecordBatch], key: Callable[[pa.RecordBatch], list]) -> Iterator[tuple[object, pa.Table]]:
    """Rows of equal keys as tables, from batches that are already sorted by the key.

    A key's rows may go on over several batches; only one key is held at a time.
    """
    held: list[pa.RecordBatch] = []
    current: object = None
    for batch in batches:
        keys = key(batch)
        start = 0
        for row in range(1, len(keys) + 1):
            if row < len(keys) and keys[row] == keys[start]:
                continue
            if held and keys[start] != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = keys[start]
            held.append(batch.slice(start, row - start))
            start = row
    if held:
        yield current, pa.Table.from_batches(held)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` to a new table in the shared folder and reads it back.

    Cuts the lineage: what follows re-reads the table after losing an executor.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
