"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatsieve.session import new_run_dir
from chatsieve.sources.tables import read_table, word_list
from chatsieve.session import small_values

# Far above the function words of any language; a longer list is not one of stop words.
MAX_STOP_WORDS = 100_000


def materialize(df: DataFrame, job: str, name: str = "result") -> DataFrame:
    """Writes ``df`` to a fresh table in the shared folder and reads it back.

    Used where a result is both written elsewhere and returned, so the
    plan runs once and the lineage is cut (a lost executor then costs a
    re-read, not a recomputation).
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def stop_words(spark: SparkSession, data_dir: str, name: str = "stop_en") -> list[str]:
    """A fixed stop-word list, inlined into expressions as a hash set."""
    words = small_values(word_list(spark, data_dir, name), "word", MAX_STOP_WORDS)
    if words is None:
        raise ValueError(f"word list {name} is too large to inline")
    return words


__all__ = ["materialize", "read_table", "stop_words"]
