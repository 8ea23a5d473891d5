"""Tables of many small batches that stay cheap to read, however old a stream gets.

A *run* is a folder with the rows of one or more neighbouring batches. Batch N is
written as a run of its own; whenever ``FAN`` runs of equal length are complete, they
are merged into one. The batch number alone says which runs are merged when, so
nothing has to be listed or locked:

- all batches up to any number lie in a few runs, growing with its logarithm;
- a written run never changes, so a reader that has opened the table at some batch
  keeps seeing that state while later batches and merges come in;
- a batch that is repeated after a failure, also in the middle of a merge, writes the
  same runs again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chatsieve.streaming.files import Folder

FAN = 8


@dataclass(frozen=True)
class RunTable:
    """A table at ``path`` whose batches are numbered from 0, without gaps.

    ``merge`` combines the rows of any batches into fewer; merging merged rows must
    give what merging all rows at once gives.
    """

    path: str
    schema: T.StructType | str
    merge: Callable[[DataFrame], DataFrame]
    # Runs that this object wrote and has merged since, with the batch that merged them.
    _merged: dict[str, int] = field(default_factory=dict, compare=False)

    @property
    def columns(self) -> list[str]:
        return (self.schema if isinstance(self.schema, T.StructType) else T.StructType.fromDDL(self.schema)).names

    def _run(self, first: int, size: int) -> str:
        return f"{self.path}/{first}-{first + size - 1}"

    def runs(self, batches: int) -> list[str]:
        """The folders that together hold the first ``batches`` batches."""
        out, start, size = [], 0, 1
        while size * FAN <= batches:
            size *= FAN
        while start < batches:
            if start + size <= batches:
                out.append(self._run(start, size))
                start += size
            else:
                size //= FAN
        return out

    def _read(self, spark: SparkSession, runs: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*runs) if runs else spark.createDataFrame([], self.schema)

    def batches(self, spark: SparkSession) -> int:
        """How many batches the table holds, found by one listing of its folder."""
        folder = Folder(spark, self.path)
        count = 1 + max((int(name.split("-")[1]) for name in folder.names()), default=-1)
        while not all(folder.complete(run) for run in self.runs(count)):
            count -= 1
        return count

    def batch(self, spark: SparkSession, number: int) -> DataFrame:
        """The rows of a single batch, which has to be recent if merged runs are deleted."""
        return self._read(spark, [self._run(number, 1)])

    def current(self, spark: SparkSession) -> DataFrame:
        """The table as it is now."""
        return self.read(spark, self.batches(spark))

    def rows(self, spark: SparkSession, batches: int) -> DataFrame:
        """What the runs of the first ``batches`` batches hold, as stored: not merged with each other."""
        return self._read(spark, self.runs(batches))

    def read(self, spark: SparkSession, batches: int) -> DataFrame:
        """The table as it was after the first ``batches`` batches."""
        return self.merge(self.rows(spark, batches))

    def write(self, rows: DataFrame, batch: int) -> None:
        """Writes a batch, then merges the runs that it completes."""
        spark = rows.sparkSession
        rows.select(self.columns).write.mode("overwrite").parquet(self._run(batch, 1), compression="zstd")
        size = 1
        while (batch + 1) % (size * FAN) == 0:
            start = batch + 1 - size * FAN
            parts = [self._run(start + i * size, size) for i in range(FAN)]
            size *= FAN
            self.merge(self._read(spark, parts)).select(self.columns).write.mode("overwrite").parquet(self._run(start, size), compression="zstd")
            self._merged.update(dict.fromkeys(parts, batch))

    def drop_merged(self, spark: SparkSession, needed: int) -> int:
        """Deletes runs that no reader needs who opened the table after ``needed`` batches or later.

        Only runs that this object has merged itself are deleted. The last batch stays
        repeatable, so its own merges are left for the next call. Returns their number.
        """
        latest = max(self._merged.values(), default=0)
        old = [run for run, batch in self._merged.items() if batch < min(needed, latest)]
        folder = Folder(spark, self.path)
        for run in old:
            folder.delete(run)
            del self._merged[run]
        return len(old)
