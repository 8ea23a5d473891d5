"""Streams lose and repeat nothing: files in any order, restarts, copies and replays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve.plans import rescore_jobs, stream_jobs
from chatsieve.sources import topic as tp
from chatsieve.sources.tables import raw_topic
from chatsieve.streaming import stages as st

STAMPS = ("translated_at", "prepared_at", "processed_at")


def rows(df):
    return sorted(str(r) for r in df.select([c for c in df.columns if c not in STAMPS]).collect())


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def lookups(spark, folder):
    return stream_jobs.lookups(spark, folder)


class GrowingTopic:
    """The raw topic as files that arrive newest records first, with some records in two files."""

    def __init__(self, spark, folder, path):
        self.spark, self.path = spark, str(path)
        self.records = spark.read.parquet(f"{folder}/raw_messages.parquet")
        self.cuts = self.records.selectExpr("percentile(unix_micros(timestamp), array(0.3, 0.6))").first()[0]
        self.topic = tp.Topic(path=f"{path}/*")

    def add(self, older: bool):
        age = F.unix_micros("timestamp")
        low, high = self.cuts
        parts = [age.between(low - 1, high), age <= low] if older else [age >= high]
        for part in parts:
            self.records.where(part).coalesce(1).write.mode("append").parquet(f"{self.path}/part")


@pytest.fixture
def growing(spark, folder, tmp_path):
    return GrowingTopic(spark, folder, tmp_path / "raw")


def in_two_runs(growing, run):
    """Runs a stream over the newest file, then again, from its checkpoint, over all files."""
    growing.add(older=False)
    run()
    growing.add(older=True)
    return run()


def test_copied_topic_holds_every_record_once(spark, folder, growing, tmp_path):
    out = in_two_runs(growing, lambda: st.copy_topic(spark, growing.topic, f"{tmp_path}/work", max_files_per_trigger=1))
    assert rows(out) == rows(tp.read_records(spark, raw_topic(folder)).select(out.columns))


def test_index_and_events_match_batch_mode(spark, folder, growing, tmp_path):
    def run():
        return stream_jobs.run_message_chain(spark, folder, f"{tmp_path}/run", source=growing.topic, max_files_per_trigger=1)

    paths = in_two_runs(growing, run)
    assert rows(stream_jobs.read_index(spark, paths["index"])) == rows(stream_jobs.index_rows(spark, folder))
    messages = tp.decode_messages(tp.read_records(spark, raw_topic(folder)), require_text=True)
    rejects = tp.rejected_records(tp.read_records(spark, raw_topic(folder)))
    assert spark.read.text(paths["events"]).count() == messages.count()
    assert rows(spark.read.parquet(paths["rejects"]).select(rejects.columns)) == rows(rejects)


def test_stages_over_json_topics_match_batch_mode_and_survive_a_replay(spark, folder, lookups, growing, tmp_path):
    run = f"{tmp_path}/run"
    processed = in_two_runs(
        growing, lambda: stream_jobs.run_stages(spark, growing.topic, run, lookups, "processed", max_files_per_trigger=1)
    )
    now = st.utc_now()
    messages = tp.decode_messages(tp.read_records(spark, raw_topic(folder)), require_text=True)
    translated = st.translate_batch(messages, lookups, now)
    scored = st.score_batch(st.prepare_batch(translated, lookups, now), lookups, now).select(*st.PROCESSED_COLUMNS)
    assert rows(st.topic_messages(spark, processed, st.PROCESSED_FIELDS).select(*st.PROCESSED_COLUMNS)) == rows(scored)

    hourly = rows(stream_jobs.count_hourly_flags(spark, processed, f"{run}/hourly"))
    expected = scored.where("created_at is not null").groupBy(F.window("created_at", "1 hour").alias("w")).agg(
        F.count("*").alias("messages"), F.count_if("is_propaganda").alias("flagged")
    )
    assert hourly == rows(expected.selectExpr("w.start window_start", "w.end window_end", "messages", "flagged"))
    # A replayed batch of the stage before comes back under new file names.
    batch = spark.read.schema(tp.TEXT_ARCHIVE_SCHEMA).options(**tp.RECORD_JSON_OPTIONS).json(f"{run}/topics/processed/batch_id=0")
    batch.write.options(**tp.RECORD_JSON_OPTIONS).json(f"{run}/topics/processed/batch_id=99")
    assert rows(stream_jobs.count_hourly_flags(spark, processed, f"{run}/hourly")) == hourly


def test_bursts_are_reported_again_when_older_messages_arrive(spark, lookups, growing, tmp_path):
    run = f"{tmp_path}/run"

    def watch(name, **options):
        processed = stream_jobs.run_stages(spark, growing.topic, run, lookups, "processed", max_files_per_trigger=1)
        return stream_jobs.watch_flag_bursts(spark, processed, f"{tmp_path}/{name}", threshold=2, **options)

    growing.add(older=False)
    watch("in steps", max_files_per_trigger=1)
    growing.add(older=True)
    in_steps = watch("in steps", max_files_per_trigger=1)
    at_once = watch("at once", delay=dt.timedelta(days=9))
    counts = ["network_type", "chat_id", "window_start", "window_end", "flagged", "alert"]
    assert rows(in_steps.select(counts)) == rows(at_once.select(counts)) != []
    assert in_steps.where("alert != (flagged >= 2)").count() == 0
    newest = in_steps.agg(F.max("window_end")).first()[0]
    assert in_steps.where(F.col("window_end") < newest - dt.timedelta(hours=3)).where("not complete").count() == 0


def test_language_counts_match_batch_mode(spark, folder, lookups, growing, tmp_path):
    counts = in_two_runs(
        growing, lambda: stream_jobs.count_languages(spark, growing.topic, f"{tmp_path}/work", lookups, max_files_per_trigger=1)
    )
    messages = tp.decode_messages(tp.read_records(spark, raw_topic(folder)), require_text=True)
    assert rows(counts) == rows(lookups.with_language(messages).groupBy("language").agg(F.count("*").alias("messages")))


def test_new_messages_after_rescoring_keep_the_latest_scores(spark, folder, growing, tmp_path):
    def run():
        return stream_jobs.run_message_chain(spark, folder, f"{tmp_path}/run", source=growing.topic)["index"]

    growing.add(older=False)
    index = run()
    # Made-up weights: the first flag nothing, the second flag everything.
    for bias in (-9.0, 9.0):
        weights = spark.createDataFrame([("<bias>", bias)], "term string, weight double")
        assert {r.is_propaganda for r in rescore_jobs.rescore(spark, index, weights).collect()} == {bias > 0}
    assert not rescore_jobs.rescore(spark, index, weights).where("changed").count()
    growing.add(older=True)
    run()
    scores = stream_jobs.read_index(spark, index)
    assert scores.count() == stream_jobs.index_rows(spark, folder).count()
    assert scores.where("propaganda < 0.999").count() == 0


def test_a_batch_repeated_after_rescoring_takes_its_own_place(spark, tmp_path):
    index, fields = f"{tmp_path}/index", T.StructType.fromDDL(stream_jobs.INDEX_SCHEMA)

    def message(id, offset, score):
        values = {"id": id, "offset": offset, "partition": 0, "propaganda": score}
        return spark.createDataFrame([tuple(values.get(f) for f in fields.names)], fields)

    for batch in range(3):
        stream_jobs.index_table(index, 0).write(message(f"m{batch}", batch, 0.1), batch)
    for score in (0.2, 0.3):
        stream_jobs.open_generation(spark, index, stream_jobs.current_index(spark, index).withColumn("propaganda", F.lit(score)))
    generation = stream_jobs.index_generation(spark, index)
    start = stream_jobs.index_start(spark, index, generation)
    # The stream stopped before it noted batch 2 as done: it repeats that one, then goes on.
    for batch in (2, 3):
        stream_jobs.index_table(index, generation).write(message(f"m{batch}", batch, 0.3), batch - start)
    found = sorted((r.id, r.propaganda) for r in stream_jobs.current_index(spark, index).collect())
    assert found == [("m0", 0.3), ("m1", 0.3), ("m2", 0.3), ("m3", 0.3)]


def test_word_lists_too_large_to_inline_give_the_same_languages(spark, folder, lookups):
    messages = tp.decode_messages(tp.read_records(spark, raw_topic(folder)), require_text=True)
    joined = st.Lookups(lookups.lexicon, None, lookups.memory, lookups.glossary, lookups.stop_words, lookups.weights)
    columns = [*tp.RECORD_KEY, "language"]
    assert rows(joined.with_language(messages).select(columns)) == rows(lookups.with_language(messages).select(columns))


def test_records_written_twice_under_new_offsets_are_processed_once(spark, folder, lookups, tmp_path):
    source, run = raw_topic(folder), f"{tmp_path}/run"
    once = stream_jobs.run_stages(spark, source, run, lookups, "processed")
    expected = rows(stream_jobs.deliveries(spark, once).withColumn("deliveries", F.lit(2)))
    for name, stage in stream_jobs.STAGES.items():
        target = stream_jobs.stage_topic(f"{tmp_path}/again", name)
        stage(spark, source, target, f"{tmp_path}/again/{name}", lookups)
        source = tp.written_batches(target)
        batch = spark.read.schema(tp.TEXT_ARCHIVE_SCHEMA).options(**tp.RECORD_JSON_OPTIONS).json(f"{target.path}/batch_id=0")
        moved = batch.withColumns({"offset": F.col("offset") + 1_000_000, "topic": F.lit("other")})
        moved.write.options(**tp.RECORD_JSON_OPTIONS).json(f"{target.path}/batch_id=7")
    assert rows(stream_jobs.deliveries(spark, source)) == expected
