"""Counts in many buckets, added up over all tasks of a job.

Each task sends its counts once, as a few packed parts; parts of the same number
are added up where they meet, so no task and no message holds more than the
buckets themselves, whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PART = 1 << 14


def packed_counts(counts: np.ndarray) -> tuple[list[int], list[bytes]]:
    """Part numbers and packed parts; the size of a part tells the width of its numbers."""
    parts = [counts[i : i + PART] for i in range(0, len(counts), PART)]
    return list(range(len(parts))), [p.astype(np.uint8 if p.max() < 256 else np.uint32).tobytes() for p in parts]


def summed_counts(parts: DataFrame, buckets: int) -> np.ndarray:
    """The sums of all ``(part, counts)`` rows, as one array."""

    def width(raw: bytes, part: int) -> type:
        return np.uint8 if len(raw) == min(PART, buckets - part * PART) else np.uint32

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(raw, width(raw, part)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["part", "counts"])

    out = np.zeros(buckets, np.int64)
    for part, raw in parts.repartition("part").mapInArrow(add, "part int, counts binary").collect():
        out[part * PART : (part + 1) * PART] = np.frombuffer(raw, np.int64)
    return out
