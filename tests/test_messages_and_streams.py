"""Decoding laws, augmentation laws, model quality and stream restarts."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from chatsieve.operators import augment as aug
from chatsieve.operators import messages as msg
from chatsieve.plans import corpus_jobs, message_jobs, model_jobs, stream_jobs
from chatsieve.sources import topic as tp
from chatsieve.streaming import sinks


def _records(spark, values):
    # Made-up raw records for the test, including broken and odd values.
    rows = [("t", 0, i, f"k{i}".encode(), None if v is None else v.encode(), dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    return df.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "timestamp")


def test_decode_rejects_and_types(spark):
    values = [
        '{"id": -12, "chat_type": "group"}',
        "[1, 2]",
        '"scalar"',
        '{"id": 1, "text": "trunc',
        None,
        '{"id": 1,}',
        '{"id": "a", "text": "hi", "created_at": "2024-03-02T10:08:06+02:00", "extra": {"x": 1}}',
        '{"id": 2, "text": "", "created_at": "2024-03-02T10:08:06.5"}',
        '{"id": 3, "text": null, "created_at": "yesterday"}',
    ]
    recs = _records(spark, values)
    good = {r["offset"]: r for r in tp.decode_messages(recs).collect()}
    assert sorted(good) == [0, 6, 7, 8]
    assert good[0]["id"] == "-12" and good[0]["text"] is None
    assert good[6]["created_at"] == dt.datetime(2024, 3, 2, 8, 8, 6)
    assert good[7]["created_at"] == dt.datetime(2024, 3, 2, 10, 8, 6, 500000) and good[7]["text"] == ""
    assert good[8]["created_at"] is None
    reasons = {r["offset"]: r["reason"] for r in tp.rejected_records(recs).collect()}
    assert reasons == {0: "missing_text", 1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "null_value", 5: "bad_json", 8: "missing_text"}


def test_only_one_whole_json_object_is_a_message(spark):
    # Deliberately broken values, made up for the test.
    broken = ["{'id': 1}", '{"id": 1} trailing', '{"id": 1}{"id": 2}', '{"id": 1}, {"id": 2}', '{"id": 1}] {}', '{"id": NaN}', "", " ", "null", "{"]
    broken += ['{"id": 1},"x": 1', '{"id": 1, "text": "a"},"object":{"text": "b"}', '{"id": 1}]', '{"id": 1},"closed": true}', '{"id": 1},{}]', '{"id": 1},']
    whole = ['{"id": 1}', ' {"id": 1, "text": "}{"} \n', "{}"]
    recs = _records(spark, broken + whole)
    good = list(range(len(broken), len(broken + whole)))
    assert sorted(r.offset for r in tp.decode_messages(recs).collect()) == good
    assert sorted(r.offset for r in tp.rejected_records(recs).where("reason = 'bad_json'").collect()) == list(range(len(broken)))
    assert sorted(r.offset for r in msg.drop_transport_fields(recs).collect()) == good


def test_times_need_a_full_date_and_do_not_follow_the_session_zone(spark):
    times = {
        "2024-03-02": dt.datetime(2024, 3, 2),
        "2024-03-02T10:08": dt.datetime(2024, 3, 2, 10, 8),
        "2024-03-02T10:08+02:00": dt.datetime(2024, 3, 2, 8, 8),
        "2024-03-02 10:08:06-02": dt.datetime(2024, 3, 2, 12, 8, 6),
        "2024-03-02T10:08:06Z": dt.datetime(2024, 3, 2, 10, 8, 6),
        "10:08:06": None,
        "T10:08:06Z": None,
        "2024": None,
        "1709374086": None,
        "": None,
    }
    df = spark.createDataFrame([(t,) for t in times], "t string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = {r.t: r.s for r in df.select("t", F.unix_seconds(tp.parse_created_at(F.col("t"))).alias("s")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {t: v and int(v.replace(tzinfo=dt.timezone.utc).timestamp()) for t, v in times.items()}


def test_encode_round_trip(spark):
    recs = _records(spark, ['{"id": 5, "text": "a\\nb ü", "user_name": null, "created_at": "2024-01-02T03:04:05"}'])
    dec = tp.decode_messages(recs)
    enc = tp.encode_messages(dec)
    back = tp.decode_messages(enc.withColumn("topic", F.lit("t")).withColumn("timestamp", F.current_timestamp()))
    cols = tp.RAW_FIELDS
    assert dec.select(*cols).collect() == back.select(*cols).collect()
    assert '"user_name":null' in enc.collect()[0]["value"]


def test_swaps_keep_words_and_move_at_most_one(spark, data_root):
    docs = corpus_jobs.line_documents(spark, os.path.join(data_root, "sf0.01"), "propaganda_en")
    out = {(r["file"], r["line_no"]): r for r in aug.augment_swaps(docs).collect()}
    for d in docs.collect():
        words = d["text"].split()
        new = out[(d["file"], d["line_no"])]["text"].split()
        assert Counter(words) == Counter(new)
        moved = [i for i, w in enumerate(words) if new[i] != w]
        for i in moved:
            assert new[i] in words[max(0, i - 1): i + 2]
        swaps = out[(d["file"], d["line_no"])]["swaps"]
        assert (swaps == 0) if len(words) < 2 else (1 <= swaps <= len(words) // 2)


def test_synonym_variant_changes_exactly_replaced(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = corpus_jobs.line_documents(spark, folder, "propaganda_en")
    syn = model_jobs.read_table(spark, folder, "synonyms")
    out = {(r["file"], r["line_no"]): r for r in aug.augment_synonyms(docs, syn).collect()}
    for d in docs.collect():
        words = d["text"].split()
        r = out[(d["file"], d["line_no"])]
        new = r["text"].split()
        assert len(new) == len(words)
        assert sum(a != b for a, b in zip(words, new)) == r["replaced"]
        assert r["replaced"] <= min(10, max(1, -(-3 * len(words) // 10)))
    again = {(r["file"], r["line_no"]): r["text"] for r in aug.augment_synonyms(docs, syn).collect()}
    assert again == {k: v["text"] for k, v in out.items()}


def test_trained_model_beats_majority_and_reloads(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pred = model_jobs.train_propaganda_model(spark, folder).collect()
    acc = sum(r["prediction"] == r["target"] for r in pred) / len(pred)
    majority = max(Counter(r["target"] for r in pred).values()) / len(pred)
    assert acc >= 0.85 and acc > majority
    pm = model_jobs.persist_model(spark, folder).collect()
    assert all(abs(r["probability_before"] - r["probability_after"]) < 1e-9 for r in pm)


def test_stream_restart_adds_nothing_and_matches_batch(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    run = str(tmp_path / "chain")
    paths = stream_jobs.run_message_chain(spark, folder, run)
    first = stream_jobs.read_index(spark, paths["index"]).count()
    events = spark.read.text(paths["events"]).count()
    stream_jobs.run_message_chain(spark, folder, run)  # same checkpoint: nothing new to do
    assert stream_jobs.read_index(spark, paths["index"]).count() == first
    assert spark.read.text(paths["events"]).count() == events
    batch = stream_jobs.index_rows(spark, folder)
    cols = ["id", "text", "propaganda", "is_propaganda", "language"]
    stream_rows = stream_jobs.read_index(spark, paths["index"]).select(*cols)
    assert sorted(stream_rows.collect()) == sorted(batch.select(*cols).collect())


def test_replayed_batch_replaces_itself(spark, tmp_path):
    path = str(tmp_path / "table")
    # Made-up keyed rows for the test.
    a = spark.createDataFrame([("x", 1), ("y", 1)], "id string, v int")
    b = spark.createDataFrame([("x", 2)], "id string, v int")
    sinks.write_batch(a, path, 0)
    sinks.write_batch(b, path, 1)
    sinks.write_batch(b, path, 1)
    state = {r["id"]: r["v"] for r in sinks.read_keyed(spark, path, ["id"], []).collect()}
    assert state == {"x": 2, "y": 1}


def test_topic_stored_as_a_folder_reads_like_one_file(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/raw_messages.parquet").repartition(5).write.parquet(f"{tmp_path}/raw_messages.parquet")
    for job in (message_jobs.decode_messages, message_jobs.read_topic):
        one, many = (sorted(map(str, job(spark, d).collect())) for d in (source, str(tmp_path)))
        assert many == one != []
