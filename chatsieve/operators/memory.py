"""Extends a translation memory with a caller's translator, so that each text is paid for once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve.operators.language import ENGLISH
from chatsieve.streaming import sinks
from chatsieve.streaming.files import Folder

# Gives an English text, or None where it has no answer, for every text of one language.
Translator = Callable[[str, Sequence[str]], Sequence[str | None]]
ANSWERS = T.StructType(
    [
        T.StructField("language", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("translation", T.StringType()),
        T.StructField("translated_at", T.TimestampType()),
    ]
)


def unanswered(pairs: DataFrame, memory: DataFrame, answers: DataFrame) -> DataFrame:
    """Distinct foreign ``(language, text)`` pairs that neither the memory nor earlier answers hold, null answers included."""
    known = memory.select("language", "text").union(answers.select("language", "text"))
    foreign = pairs.select("language", "text").where((F.col("language") != ENGLISH) & F.col("text").isNotNull()).distinct()
    return foreign.join(known, ["language", "text"], "left_anti")


def extend_memory(
    pairs: DataFrame,
    memory: DataFrame,
    translator: Translator,
    path: str,
    *,
    step_texts: int = 100_000,
    call_texts: int = 64,
    most_steps: int | None = None,
) -> DataFrame:
    """Sends what the memory lacks to ``translator`` and keeps the answers at ``path``.

    The translator runs inside tasks and gets up to ``call_texts`` texts of one language
    at a time. Every ``step_texts`` texts the answers are stored, so a run that is
    stopped or fails loses the answers of one step at most; the next one asks only for
    the rest. ``most_steps`` ends a run early. Returns all answers so far; null stands
    for a text that the translator could not answer and is not asked for again.
    """
    spark = pairs.sparkSession
    missing = unanswered(pairs, memory, sinks.read_batches(spark, path, ANSWERS).drop(sinks.BATCH_COLUMN))
    # The work of this run is fixed before its first answer is stored.
    work = f"{path}_missing/{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    missing.write.parquet(work)
    missing = spark.read.parquet(work)
    steps = -(-missing.count() // step_texts)
    earlier = [int(name.partition("=")[2]) for name in Folder(spark, path).names() if name.startswith(sinks.BATCH_COLUMN)]
    first = max(earlier, default=-1) + 1

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, rows in batch.groupby("language"):
                for start in range(0, len(rows), call_texts):
                    part = rows.iloc[start : start + call_texts]
                    yield part.assign(translation=list(translator(language, part["text"].tolist())))

    step = F.pmod(F.xxhash64("language", "text"), F.lit(max(steps, 1)))
    for number in range(steps if most_steps is None else min(steps, most_steps)):
        answered = missing.where(step == number).mapInPandas(ask, "language string, text string, translation string")
        sinks.write_batch(answered.withColumn("translated_at", F.current_timestamp()), path, first + number)
    return sinks.read_batches(spark, path, ANSWERS).drop(sinks.BATCH_COLUMN)


def with_answers(memory: DataFrame, answers: DataFrame) -> DataFrame:
    """The memory as translation jobs take it, extended by the answers that are not null."""
    return memory.select(ANSWERS.names).union(answers.where("translation IS NOT NULL").select(ANSWERS.names))
