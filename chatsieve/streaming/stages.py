"""The live message stages: Raw -> Translated -> Prepared -> Processed -> index.

Each stage is a batch function ``DataFrame -> DataFrame``. A stream runs it
on every micro-batch inside ``foreachBatch``, which lets a stage use joins
and aggregations (translation memory, glossary, weight table) without
streaming state, and gives the same rows in batch and stream mode. Stages
read and write topics of keyed JSON records, on Kafka or in folders. Each one
stores the records it has not seen before and works on those, and a replayed
micro-batch replaces its own output, so restarts neither lose nor repeat
messages. Processing stamps come from an injectable clock, one per batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve.functions.text import content_words, normalize_message_text
from chatsieve.operators.language import detect_language, lexicon_words, language_of, translate_messages
from chatsieve.operators.messages import message_identity
from chatsieve.operators.scoring import score_keyed_rows
from chatsieve.sources import topic as tp
from chatsieve.streaming import sinks

if TYPE_CHECKING:
    from chatsieve.streaming.versions import VersionedLookups

Clock = Callable[[], dt.datetime]

PASS_THROUGH = ["partition", "offset", "id", "network_type", "user_id", "user_name", "chat_id", "chat_name", "created_at"]
TRANSLATED_COLUMNS = [
    *PASS_THROUGH,
    "language",
    "original_text",
    "text",
    "translation_status",
    "translated_at",
]
PREPARED_COLUMNS = [
    "partition",
    "offset",
    "id",
    "message_id",
    "network_type",
    "user_id",
    "user_name",
    "chat_id",
    "chat_name",
    "created_at",
    "language",
    "original_text",
    "text",
    "text_words",
    "translated_at",
    "prepared_at",
]
PROCESSED_COLUMNS = [
    "partition",
    "offset",
    "id",
    "message_id",
    "network_type",
    "user_id",
    "user_name",
    "chat_id",
    "chat_name",
    "created_at",
    "language",
    "original_text",
    "text",
    "text_words",
    "propaganda",
    "is_propaganda",
    "processed_at",
]
INDEX_COLUMNS = [c for c in PROCESSED_COLUMNS if c not in ("partition", "offset")]
# Record columns that stages carry along beside partition and offset.
CARRIED = ["topic", "key", "timestamp"]
# Fields of the JSON values on the topics between stages.
TRANSLATED_FIELDS = [c for c in TRANSLATED_COLUMNS if c not in ("partition", "offset")]
PREPARED_FIELDS = [c for c in PREPARED_COLUMNS if c not in ("partition", "offset")]
PROCESSED_FIELDS = [*PREPARED_FIELDS, "propaganda", "is_propaganda", "processed_at"]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class Lookups:
    """The tables the stages consult, loaded once per job.

    ``words_by_language`` is None for word lists too large to stand inside an
    expression; messages then meet the ``lexicon`` in a join. ``weights_version`` is
    set where the weights are one of several versions.
    """

    lexicon: DataFrame
    words_by_language: dict[str, list[str]] | None
    memory: DataFrame
    glossary: DataFrame
    stop_words: list[str]
    weights: DataFrame
    weights_version: int | None = None

    @classmethod
    def load(cls, lexicon: DataFrame, memory: DataFrame, glossary: DataFrame, stop_words: list[str], weights: DataFrame) -> Lookups:
        return cls(lexicon, lexicon_words(lexicon), memory, glossary, stop_words, weights)

    def with_language(self, messages: DataFrame) -> DataFrame:
        """Adds the language of every message's text."""
        if self.words_by_language is None:
            return detect_language(messages, self.lexicon, key=tp.RECORD_KEY, inline_limit=0).drop("hits")
        return messages.withColumn("language", language_of(F.col("text"), self.words_by_language)["language"])


def _stamp(now: dt.datetime):
    return F.lit(now).cast(T.TimestampType())


def translate_batch(messages: DataFrame, lookups: Lookups, now: dt.datetime) -> DataFrame:
    """Raw messages with text -> Translated: language, English text, original."""
    translated = translate_messages(lookups.with_language(messages), lookups.memory, lookups.glossary)
    return translated.withColumn("translated_at", _stamp(now)).select(*CARRIED, *TRANSLATED_COLUMNS)


def prepare_batch(translated: DataFrame, lookups: Lookups, now: dt.datetime) -> DataFrame:
    """Translated -> Prepared: content words, cleaned text, replay-stable id."""
    return translated.withColumns(
        {
            "text_words": content_words("text", lookups.stop_words),
            "message_id": F.col("id"),
            "id": message_identity("network_type", "chat_id", "id"),
            "prepared_at": _stamp(now),
        }
    ).withColumn("text", normalize_message_text("text")).select(*CARRIED, *PREPARED_COLUMNS)


def score_batch(prepared: DataFrame, lookups: Lookups, now: dt.datetime) -> DataFrame:
    """Prepared -> Processed: probability rounded to 3 places and the flag, and the version of the weights if they have one."""
    scored = score_keyed_rows(prepared, lookups.weights, tp.RECORD_KEY)
    if lookups.weights_version is not None:
        scored = scored.withColumn("weights_version", F.lit(lookups.weights_version))
    return scored.drop("probability").withColumn("processed_at", _stamp(now))


# --- stream drivers ------------------------------------------------------------


def for_new_records(
    spark: SparkSession,
    source: tp.Topic,
    work: str,
    each: Callable[[DataFrame, int], None],
    *,
    available_now: bool = True,
    **limits: int,
):
    """Calls ``each(records, batch_id)`` for every micro-batch of a topic, with each record once ever.

    ``work`` is this stream's own folder: its checkpoint, and the records it has
    seen. ``limits`` bound a micro-batch (see :func:`chatsieve.sources.topic.read_records`).
    With ``available_now`` the stream ends when it has read all there is;
    without, the running query is returned.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        each(sinks.store_new_records(batch, f"{work}/records", batch_id), batch_id)

    writer = (
        tp.read_records(spark, source, stream=True, **limits)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def copy_topic(spark: SparkSession, source: tp.Topic, work: str, **limits: int) -> DataFrame:
    """Every record of a topic once, read as a stream into a table under ``work``."""
    for_new_records(spark, source, work, lambda records, batch_id: None, **limits)
    return sinks.read_batches(spark, f"{work}/records").select("topic", "partition", "offset", "key", "value", "timestamp")


def encoded_records(messages: DataFrame, fields: list[str]) -> DataFrame:
    """Records of a topic between stages: the same key, the fields as a JSON object of texts."""
    as_text = {
        c: F.col(c).cast("int").cast("string") if c == "is_propaganda" else F.col(c).cast("string")
        for c in ("propaganda", "is_propaganda")
        if c in messages.columns
    }
    return messages.withColumns(as_text).select(*tp.RECORD_KEY, "key", "timestamp", tp.encode_value(fields).alias("value"))


def run_stage(
    spark: SparkSession,
    source: tp.Topic,
    target: tp.Topic,
    work: str,
    lookups: Lookups | VersionedLookups,
    stage: Callable[[DataFrame, Lookups, dt.datetime], DataFrame],
    fields: tuple[list[str], list[str]],
    *,
    clock: Clock = utc_now,
    available_now: bool = True,
    **limits: int,
):
    """Runs ``stage`` as a stream from one topic to another.

    ``fields`` are those of the JSON values read and written. Records that the
    stage cannot process go to ``<work>/rejects``, with a reason. Versioned lookups
    are chosen anew for every micro-batch.
    """
    read, written = fields

    def each(records: DataFrame, batch_id: int) -> None:
        sinks.write_batch(tp.rejected_records(records, read), f"{work}/rejects", batch_id)
        own = lookups if isinstance(lookups, Lookups) else lookups.for_batch(spark, work, batch_id)
        messages = stage(tp.decode_messages(records, require_text=True, fields=read), own, clock())
        version = [c for c in messages.columns if c == "weights_version"]
        tp.write_record_batch(encoded_records(messages, [*written, *version]), target, batch_id)

    return for_new_records(spark, source, work, each, available_now=available_now, **limits)


def run_translate(spark: SparkSession, source: tp.Topic, target: tp.Topic, work: str, lookups: Lookups | VersionedLookups, **options):
    """Raw topic to Translated topic."""
    fields = (tp.RAW_FIELDS, TRANSLATED_FIELDS)
    return run_stage(spark, source, target, work, lookups, translate_batch, fields, **options)


def run_prepare(spark: SparkSession, source: tp.Topic, target: tp.Topic, work: str, lookups: Lookups | VersionedLookups, **options):
    """Translated topic to Prepared topic."""
    fields = (TRANSLATED_FIELDS, PREPARED_FIELDS)
    return run_stage(spark, source, target, work, lookups, prepare_batch, fields, **options)


def run_score(spark: SparkSession, source: tp.Topic, target: tp.Topic, work: str, lookups: Lookups | VersionedLookups, **options):
    """Prepared topic to Processed topic."""
    fields = (PREPARED_FIELDS, PROCESSED_FIELDS)
    return run_stage(spark, source, target, work, lookups, score_batch, fields, **options)


def topic_messages(spark: SparkSession, topic: tp.Topic, fields: list[str], *, distinct: bool = True) -> DataFrame:
    """The decoded messages that a topic holds now; ``distinct`` may be off where no record was written twice."""
    return tp.decode_messages(tp.read_records(spark, topic, distinct=distinct), fields=fields)
