"""Streaming jobs: the live chain from the raw topic to the keyed index.

The jobs of ``(spark, data_dir)`` run their streams to completion over what
the archived topic holds, checkpointing under a fresh folder of the shared
checkpoint directory, and return the resulting table. The functions that take a
:class:`~chatsieve.sources.topic.Topic` do the same work on any topic, Kafka
included, and can keep running.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve.functions.time import utc_date
from chatsieve.plans import message_jobs
from chatsieve.plans.common import read_table, stop_words
from chatsieve.session import new_run_dir
from chatsieve.sources import topic as tp
from chatsieve.sources.tables import language_lexicon, raw_topic
from chatsieve.streaming import sinks
from chatsieve.streaming import stages as st
from chatsieve.streaming.files import Folder
from chatsieve.streaming.offsets import gaps_before, known_offsets
from chatsieve.streaming.runs import RunTable


def lookups(spark: SparkSession, data_dir: str, weights: DataFrame | None = None) -> st.Lookups:
    return st.Lookups.load(
        language_lexicon(spark, data_dir),
        read_table(spark, data_dir, "translation_memory"),
        read_table(spark, data_dir, "glossary"),
        stop_words(spark, data_dir),
        weights if weights is not None else read_table(spark, data_dir, "model_weights"),
    )


def stage_topic(run: str, name: str) -> tp.Topic:
    """The folder topic of JSON record files that one stage of a run writes."""
    return tp.Topic(path=f"{run}/topics/{name}", fmt="json")


STAGES = {"translated": st.run_translate, "prepared": st.run_prepare, "processed": st.run_score}


def run_stages(spark: SparkSession, source: tp.Topic, run: str, lk: st.Lookups, last: str, **options) -> tp.Topic:
    """Runs the stages up to ``last`` one after another as separate streams; returns the last topic.

    In folders of a new ``run`` that topic holds every record once: a stage takes each
    record once, and a repeated batch replaces its own output.
    """
    for name, stage in STAGES.items():
        target = stage_topic(run, name)
        stage(spark, source, target, f"{run}/{name}", lk, **options)
        source = tp.written_batches(target)
        if name == last:
            break
    return source


def translate_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1 as a stream: decode, detect language, translate; rejects aside."""
    run = new_run_dir(spark, "translate_stage")
    topic = run_stages(spark, raw_topic(data_dir), run, lookups(spark, data_dir), "translated")
    return st.topic_messages(spark, topic, st.TRANSLATED_FIELDS, distinct=False).select(*st.TRANSLATED_COLUMNS)


def prepare_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages 1 and 2 as chained streams; returns the Prepared messages."""
    run = new_run_dir(spark, "prepare_stage")
    topic = run_stages(spark, raw_topic(data_dir), run, lookups(spark, data_dir), "prepared")
    return st.topic_messages(spark, topic, st.PREPARED_FIELDS, distinct=False).select(*st.PREPARED_COLUMNS)


def score_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages 1 to 3 as chained streams; returns the Processed messages."""
    run = new_run_dir(spark, "score_stage")
    topic = run_stages(spark, raw_topic(data_dir), run, lookups(spark, data_dir), "processed")
    return st.topic_messages(spark, topic, st.PROCESSED_FIELDS, distinct=False).select(*st.PROCESSED_COLUMNS)


TOPIC_CHAIN_COLUMNS = [
    "message_id", "network_type", "user_id", "user_name", "chat_id", "chat_name", "created_at",
    "language", "original_text", "text", "text_words", "propaganda", "is_propaganda",
]


def run_topic_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three streams linked by JSON topics; returns the last topic's records beside their decoded fields."""
    run = new_run_dir(spark, "run_topic_chain")
    topic = run_stages(spark, raw_topic(data_dir), run, lookups(spark, data_dir), "processed")
    records = tp.read_records(spark, topic, distinct=False)
    return tp.decode_messages(records, fields=st.PROCESSED_FIELDS, keep_value=True).select("key", "value", *TOPIC_CHAIN_COLUMNS)


def deliveries(spark: SparkSession, processed: tp.Topic) -> DataFrame:
    """A row for every message on the last topic, by the raw record that it comes from, with how often it was written."""
    origin = tp.RECORD_KEY
    records = tp.read_records(spark, processed, distinct=False)
    counted = records.groupBy(*origin).agg(F.count(F.lit(1)).alias("deliveries"), *[F.min(c).alias(c) for c in ("key", "timestamp", "value")])
    fields = ["message_id", "text", "propaganda", "is_propaganda"]
    messages = tp.decode_messages(counted, fields=fields, extra=["deliveries"])
    return messages.select(*[F.col(c).alias(f"origin_{c}") for c in origin], "deliveries", *fields)


# The index is a table of merged runs per generation. Rescoring writes every message anew
# into the next generation, in which the stream then goes on.
GENERATION_COLUMN = "generation"
INDEX_KEY = ["id"]
INDEX_ORDER = ["timestamp", "partition", "offset"]
_INDEX_TYPES = {"partition": "int", "offset": "long", "propaganda": "double", "is_propaganda": "boolean", "text_words": "array<string>"}
_INDEX_TYPES |= dict.fromkeys(["timestamp", "created_at", "translated_at", "prepared_at", "processed_at"], "timestamp")
INDEX_FIELDS = [*st.CARRIED, *st.PREPARED_COLUMNS, "propaganda", "is_propaganda", "processed_at"]
INDEX_SCHEMA = ", ".join(f"`{c}` {_INDEX_TYPES.get(c, 'string')}" for c in INDEX_FIELDS)
INDEX_START = T.StructType([T.StructField("start", T.IntegerType())])


def generation_weights_path(index: str, generation: int) -> str:
    """Where the weights that scored a generation are kept."""
    return f"{index}_weights/{GENERATION_COLUMN}={generation}"


def index_generation(spark: SparkSession, index: str) -> int:
    """The newest complete generation of an index, 0 for a new one."""
    starts = Folder(spark, f"{index}_starts")
    numbers = [int(name.partition("=")[2]) for name in starts.names() if starts.complete(name)]
    return max(numbers, default=0)


def index_table(index: str, generation: int) -> RunTable:
    """The messages of one generation, the last published copy of each id."""
    return RunTable(f"{index}/{GENERATION_COLUMN}={generation}", INDEX_SCHEMA, lambda rows: sinks.latest_per_key(rows, INDEX_KEY, INDEX_ORDER))


def index_start(spark: SparkSession, index: str, generation: int) -> int:
    """The batch of the stream that is the first in a generation's table."""
    return spark.read.schema(INDEX_START).parquet(f"{index}_starts/{GENERATION_COLUMN}={generation}").first()[0] if generation else 0


def open_generation(spark: SparkSession, index: str, messages: DataFrame) -> None:
    """Starts the next generation of an index with all its ``messages``.

    They take the place of two batches: the last one written, which the stream repeats
    if it stopped before noting it as done, and the one before, which is never repeated.
    """
    generation = index_generation(spark, index)
    start = index_start(spark, index, generation) + index_table(index, generation).batches(spark) - 2
    table = index_table(index, generation + 1)
    table.write(messages, 0)
    table.write(messages.limit(0), 1)
    spark.createDataFrame([(start,)], INDEX_START).write.mode("overwrite").parquet(f"{index}_starts/{GENERATION_COLUMN}={generation + 1}")


def run_message_chain(
    spark: SparkSession,
    data_dir: str,
    run: str,
    weights: DataFrame | None = None,
    source: tp.Topic | None = None,
    **options,
) -> dict[str, str]:
    """The whole chain as one streaming query.

    Reads ``source``, by default the raw topic archived in ``data_dir``. Each
    micro-batch is decoded, translated, prepared and scored once, then upserted
    into the index keyed by id and echoed as JSON lines; rejected records go to
    their own table. ``options`` bound the micro-batches or keep the query
    running (see :func:`chatsieve.streaming.stages.for_new_records`).

    Started again over the same ``run``, it continues where it stopped. If the
    index was rescored in the meantime, new messages are scored with those
    weights; stop the stream while rescoring. Returns the folders written.
    """
    paths = {name: f"{run}/{name}" for name in ("index", "events", "rejects")}
    generation = index_generation(spark, paths["index"])
    if weights is None and generation:
        weights = spark.read.parquet(generation_weights_path(paths["index"], generation))
    lk = lookups(spark, data_dir, weights)
    index, start = index_table(paths["index"], generation), index_start(spark, paths["index"], generation)

    def each(records: DataFrame, batch_id: int) -> None:
        now = st.utc_now()
        sinks.write_batch(tp.rejected_records(records), paths["rejects"], batch_id)
        messages = tp.decode_messages(records, require_text=True)
        processed = st.score_batch(st.prepare_batch(st.translate_batch(messages, lk, now), lk, now), lk, now)
        index.write(processed, batch_id - start)
        scored = index.batch(spark, batch_id - start)
        sinks.write_batch(scored.select(*st.PROCESSED_COLUMNS), paths["events"], batch_id, fmt="json")

    st.for_new_records(spark, source or raw_topic(data_dir), f"{run}/chain", each, **options)
    return paths


def current_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per id, the last published copy, with its record columns."""
    return index_table(path, index_generation(spark, path)).current(spark)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return current_index(spark, path).select(*st.INDEX_COLUMNS)


def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic to the keyed index in one streaming query."""
    run = new_run_dir(spark, "score_message_stream")
    paths = run_message_chain(spark, data_dir, run)
    return read_index(spark, paths["index"])


def index_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index of scored events: one document per id, the latest write winning."""
    return score_message_stream(spark, data_dir)


def write_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored events echoed as JSON lines; returns the lines read back."""
    run = new_run_dir(spark, "write_json_lines")
    paths = run_message_chain(spark, data_dir, run)
    lines = spark.read.text(paths["events"])
    return lines.select(
        F.get_json_object("value", "$.partition").cast("int").alias("partition"),
        F.get_json_object("value", "$.offset").cast("long").alias("offset"),
        F.col("value").alias("line"),
    )


def publish_messages(spark: SparkSession, source: tp.Topic, target: tp.Topic, work: str, **options):
    """Streams the messages of a raw topic to another topic, encoded anew."""

    def each(records: DataFrame, batch_id: int) -> None:
        tp.write_record_batch(st.encoded_records(tp.decode_messages(records), tp.RAW_FIELDS), target, batch_id)

    return st.for_new_records(spark, source, work, each, **options)


def write_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded raw messages streamed to a topic folder; returns its content."""
    run = new_run_dir(spark, "write_topic")
    target = stage_topic(run, "raw")
    publish_messages(spark, raw_topic(data_dir), target, f"{run}/write_topic")
    return tp.read_records(spark, tp.written_batches(target)).select("key", "value")


UPSERT_KEY = ["network_type", "chat_id", "id"]
UPSERT_ORDER = ["timestamp", "partition", "offset"]
UPSERT_COLUMNS = ["network_type", "chat_id", "id", "partition", "offset", "user_id", "text", "created_at", "timestamp"]


def upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages written in daily batches of broker time into a keyed table.

    Each day is one batch (a partition written with dynamic overwrite, so
    replaying a day replaces it); the table is then compacted to the latest
    row per key into a new folder.
    """
    run = new_run_dir(spark, "upsert_by_id")
    dec = tp.decode_messages(tp.read_records(spark, raw_topic(data_dir)), require_text=True).where(
        F.col("id").isNotNull()
    )
    batches = dec.select(*UPSERT_COLUMNS).withColumn(
        sinks.BATCH_COLUMN, F.unix_date(utc_date("timestamp"))
    )
    (
        batches.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(sinks.BATCH_COLUMN)
        .parquet(f"{run}/table")
    )
    return sinks.compact(spark, f"{run}/table", f"{run}/compacted", UPSERT_KEY, UPSERT_ORDER).select(*UPSERT_COLUMNS)


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic read as a stream: its processed offsets as ranges, with the number of offsets lost before each."""
    work = new_run_dir(spark, "topic_offset_ranges")
    st.copy_topic(spark, raw_topic(data_dir), work)
    return gaps_before(known_offsets(f"{work}/records_offsets").current(spark))


LANGUAGE_COUNTS = T.StructType([T.StructField("language", T.StringType()), T.StructField("messages", T.LongType())])


def count_languages(spark: SparkSession, source: tp.Topic, work: str, lk: st.Lookups, **options) -> DataFrame:
    """Running message counts per detected language of a raw topic, kept as totals under ``work``."""
    totals = sinks.running_totals(f"{work}/totals", LANGUAGE_COUNTS, ["language"])

    def each(records: DataFrame, batch_id: int) -> None:
        messages = lk.with_language(tp.decode_messages(records, require_text=True))
        totals.write(messages.groupBy("language").agg(F.count(F.lit(1)).alias("messages")), batch_id)

    st.for_new_records(spark, source, work, each, **options)
    return totals.current(spark)


def streaming_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running message counts per detected language over the raw topic."""
    work = new_run_dir(spark, "streaming_language_counts")
    return count_languages(spark, raw_topic(data_dir), work, lookups(spark, data_dir))


HOURLY_FLAGS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("flagged", T.LongType()),
    ]
)


def count_hourly_flags(spark: SparkSession, processed: tp.Topic, work: str, **options) -> DataFrame:
    """Hourly counts of scored and flagged messages by posting time, kept as totals under ``work``.

    A message counts in its hour however late it arrives; the totals have one
    row per hour.
    """
    totals = sinks.running_totals(f"{work}/totals", HOURLY_FLAGS, ["window_start", "window_end"])

    def each(records: DataFrame, batch_id: int) -> None:
        messages = tp.decode_messages(records, fields=st.PROCESSED_FIELDS).where(F.col("created_at").isNotNull())
        counts = (
            messages.groupBy(F.window("created_at", "1 hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("is_propaganda"), 1)).alias("flagged"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "messages", "flagged")
        )
        totals.write(counts, batch_id)

    st.for_new_records(spark, processed, work, each, **options)
    return totals.current(spark)


def streaming_hourly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three stages as streams, with hourly counts over the last topic."""
    run = new_run_dir(spark, "streaming_hourly_flags")
    processed = run_stages(spark, raw_topic(data_dir), run, lookups(spark, data_dir), "processed")
    return count_hourly_flags(spark, processed, f"{run}/hourly")


BURST_WINDOW = dt.timedelta(hours=1)
BURST_STEP = dt.timedelta(minutes=10)
BURST_KEY = ["network_type", "chat_id", "window_start"]
FLAGGED_MESSAGES = T.StructType(
    [
        T.StructField("network_type", T.StringType()),
        T.StructField("chat_id", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
BURST_REPORT = T.StructType(
    [
        T.StructField("network_type", T.StringType()),
        T.StructField("chat_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("flagged", T.LongType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField("alert", T.BooleanType()),
        T.StructField("report", T.IntegerType()),
    ]
)


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def watch_flag_bursts(
    spark: SparkSession, processed: tp.Topic, work: str, *, threshold: int = 5, delay: dt.timedelta = dt.timedelta(hours=1), **options
) -> DataFrame:
    """Flagged messages per chat in sliding one-hour windows, reported as they change.

    Every micro-batch reports, under ``<work>/reports``, the windows that its
    messages fall into, and those that the watermark has just passed: the newest
    posting time seen less ``delay``. ``complete`` says that the watermark has
    passed the window's end, ``alert`` that at least ``threshold`` distinct
    messages are flagged in it. A message behind the watermark still counts; its
    windows are reported again. Returns the latest report of every window.
    """
    watermarks = f"{work}/watermarks"
    flags = RunTable(f"{work}/flags", FLAGGED_MESSAGES, lambda rows: rows.repartitionByRange("created_at").sortWithinPartitions("created_at"))
    reports = RunTable(f"{work}/reports", BURST_REPORT, lambda rows: sinks.latest_per_key(rows, BURST_KEY, ["report"]))
    length = _micros(BURST_WINDOW)
    windows = F.window("created_at", f"{length} microseconds", f"{_micros(BURST_STEP)} microseconds")

    def each(records: DataFrame, batch_id: int) -> None:
        messages = tp.decode_messages(records, fields=st.PROCESSED_FIELDS).where(F.col("created_at").isNotNull())
        flags.write(messages.where("is_propaganda"), batch_id)

        passed = sinks.read_one_batch(spark, watermarks, batch_id - 1).first()[0] if batch_id else None
        newest = F.max(F.unix_micros("created_at")) - _micros(delay)
        sinks.write_batch(messages.agg(F.greatest(newest, F.lit(passed).cast("long")).alias("watermark")), watermarks, batch_id)
        watermark = sinks.read_one_batch(spark, watermarks, batch_id).first()[0]
        if watermark is None:  # no message with a posting time so far
            reports.write(spark.createDataFrame([], BURST_REPORT), batch_id)
            return

        # Only messages near the new ones, or near the way the watermark went, share a window to report.
        own = flags.batch(spark, batch_id).withColumn("new", F.lit(True))
        stored = flags.rows(spark, batch_id).withColumn("new", F.lit(False)).union(own)
        at = F.unix_micros("created_at")
        lowest, highest = own.agg(F.min(at), F.max(at)).first()
        near = at <= watermark if passed is None else at.between(passed - length, watermark)
        if lowest is not None:
            near = near | at.between(lowest - length, highest + length)
        # One row per distinct message of a window first, so that a busy chat is counted by many tasks.
        flagged = (
            stored.where(near)
            .select("network_type", "chat_id", "message_id", "new", windows.alias("w"))
            .groupBy("network_type", "chat_id", "w", "message_id")
            .agg(F.max("new").alias("new"))
            .groupBy("network_type", "chat_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
            .agg(F.count(F.lit(1)).alias("flagged"), F.max("new").alias("changed"))
        )
        end = F.unix_micros("window_end")
        just_passed = end <= watermark if passed is None else (end > passed) & (end <= watermark)
        report = flagged.where(F.col("changed") | just_passed).select(
            *BURST_KEY,
            "window_end",
            "flagged",
            (end <= watermark).alias("complete"),
            (F.col("flagged") >= threshold).alias("alert"),
            F.lit(batch_id).alias("report"),
        )
        reports.write(report, batch_id)

    st.for_new_records(spark, processed, work, each, **options)
    return reports.current(spark).drop("report")


def chat_flag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three stages as streams, with bursts of flagged messages watched on the last topic."""
    run = new_run_dir(spark, "chat_flag_bursts")
    processed = run_stages(spark, raw_topic(data_dir), run, lookups(spark, data_dir), "processed")
    return watch_flag_bursts(spark, processed, f"{run}/bursts").select(*BURST_KEY, "window_end", "flagged")


def index_rows(spark: SparkSession, data_dir: str, weights: DataFrame | None = None, columns: Sequence[str] = st.INDEX_COLUMNS) -> DataFrame:
    """The index rows computed in batch mode (same rows as the stream).

    Of every message only the ``columns`` asked for are carried to the choice of its last copy.
    """
    lk = lookups(spark, data_dir, weights)
    now = dt.datetime.now(dt.timezone.utc)
    messages = tp.decode_messages(tp.read_records(spark, raw_topic(data_dir)), require_text=True)
    processed = st.score_batch(st.prepare_batch(st.translate_batch(messages, lk, now), lk, now), lk, now)
    carried = processed.select(*dict.fromkeys([*INDEX_KEY, *INDEX_ORDER, *columns]))
    return sinks.latest_per_key(carried, INDEX_KEY, INDEX_ORDER).select(*columns)


def translated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Translated rows computed in batch mode."""
    lk = lookups(spark, data_dir)
    now = dt.datetime.now(dt.timezone.utc)
    messages = tp.decode_messages(tp.read_records(spark, raw_topic(data_dir)), require_text=True)
    return st.translate_batch(messages, lk, now)


# DuckDB SQL over the tables as views, stating the keyed table above.

LATEST_PER_MESSAGE_KEY_SQL = f"""
WITH {message_jobs.DECODED_RECORDS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY network_type, chat_id, id
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM dec WHERE text IS NOT NULL AND id IS NOT NULL)
SELECT network_type, chat_id, id, "partition", "offset", user_id, text, created_at, "timestamp" FROM ranked WHERE rn = 1
"""

HOURLY_FLAGS_SQL = f"""
WITH {message_jobs.SCORED_INDEX_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', created_at)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', created_at)) + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages, count(*) FILTER (WHERE is_propaganda) AS flagged
FROM scored WHERE created_at IS NOT NULL GROUP BY ALL
"""

FLAG_BURSTS_SQL = f"""
WITH {message_jobs.SCORED_INDEX_CTE},
flags AS (SELECT network_type, chat_id, id, timezone('UTC', created_at) AS t FROM scored WHERE is_propaganda AND created_at IS NOT NULL),
w AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, t) - INTERVAL 10 MINUTE * unnest(range(6)) AS window_start FROM flags)
SELECT network_type, chat_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT coalesce('=' || id, '')) AS flagged
FROM w GROUP BY ALL
"""
