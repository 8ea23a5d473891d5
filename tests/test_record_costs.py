"""The work for each record stays the same, however many fields or known offsets there are."""

import datetime as dt
import time

from chatsieve.functions import text as tx
from chatsieve.operators import language, scoring
from chatsieve.plans import stream_jobs
from chatsieve.sources import topic as tp
from chatsieve.streaming.offsets import without_known


def test_many_known_ranges_are_not_tried_one_by_one(spark):
    n = 300_000
    records = spark.range(n, numPartitions=8).selectExpr("'t' AS topic", "1 AS partition", "id AS offset")
    ranges = spark.range(n // 2).selectExpr("'t' AS topic", "1 AS partition", "2 * id AS first_offset", "2 * id AS last_offset")
    start = time.monotonic()
    assert without_known(records, ranges).where("offset % 2 = 1").count() == n // 2
    assert time.monotonic() - start < 20


def test_long_and_short_known_ranges(spark):
    records = spark.createDataFrame([(t, p, o) for t in "ab" for p in (0, 1) for o in (0, 255, 256, 300, 70_000, 1 << 40)], "topic string, partition int, offset long")
    ranges = spark.createDataFrame([("a", 0, 255, 256), ("a", 1, 300, 1 << 40), ("b", 0, 0, 0), ("b", 1, 256, 65_000)], "topic string, partition int, first_offset long, last_offset long")
    known = {(r.topic, r.partition): (r.first_offset, r.last_offset) for r in ranges.collect()}
    expected = sorted(tuple(r) for r in records.collect() if not known[r.topic, r.partition][0] <= r.offset <= known[r.topic, r.partition][1])
    assert sorted(map(tuple, without_known(records, ranges).collect())) == expected


def test_json_is_parsed_once_for_all_fields(spark, capsys):
    value = '{"id": 1, "text": "a", "created_at": "2024-03-01"}'  # made up for this test
    records = spark.createDataFrame([("t", 0, 0, "k", value, None)], "topic string, partition int, offset long, key string, value string, timestamp timestamp")
    messages = tp.decode_messages(records, require_text=True, fields=["id", "text", "created_at"]).where("created_at IS NOT NULL")
    capsys.readouterr()
    messages.explain()
    # Once as an object and once as an element of a list.
    assert capsys.readouterr().out.count("from_json(") == 2
    assert [(r.id, r.text) for r in messages.collect()] == [("1", "a")]


def test_scores_need_no_shuffle_with_a_small_weight_table(spark, capsys, monkeypatch):
    weights = spark.createDataFrame([("<bias>", -1.0), ("a", 0.75), ("b", -0.5), ("ж", 2.0)], "term string, weight double")
    texts = ["a b a", "", None, "a ж <bias>\x1cb", "A", "a" * 30, " a  a "]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    scored = scoring.score_keyed_rows(rows, weights, ["id"])
    capsys.readouterr()
    scored.explain()
    assert "Exchange" not in capsys.readouterr().out
    monkeypatch.setattr(scoring, "small_table", lambda table: None)
    joined = scoring.score_keyed_rows(rows.where("text IS NOT NULL"), weights, ["id"])
    found = {r.id: r for r in scored.collect()}
    assert len(found) == len(texts) and found[2].propaganda == found[1].propaganda
    assert {r.id: r for r in joined.collect()} == {i: r for i, r in found.items() if i != 2}


def test_glossary_words_are_replaced_in_place(spark, monkeypatch):
    schema = "language string, text string, translation string, translated_at timestamp"
    memory = spark.createDataFrame([("uk", "в дім", "home", dt.datetime(2024, 1, 1)), ("uk", "в дім", "into the house", dt.datetime(2024, 1, 2))], schema)
    glossary = spark.createDataFrame([("uk", "дім", "house"), ("de", "haus", "house"), ("de", "im", "")], "language string, word string, translation string")
    pairs = [("uk", "в дім"), ("uk", "Дім  в"), ("uk", "в"), ("de", "Im HAUS"), ("de", "дім"), ("en", "дім  x"), ("und", "haus"), ("uk", ""), ("uk", "в дім")]
    messages = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, language string, text string")
    own = {r.id: r for r in language.translate_messages(messages, memory, glossary).collect()}
    assert [(own[i].text, own[i].translation_status) for i in range(5)] == [("into the house", "memory"), ("house в", "glossary"), ("в", "none"), (" house", "glossary"), ("дім", "none")]
    assert own[5].text == "дім  x" and own[5].translation_status == "english" and own[1].original_text == "Дім  в"
    monkeypatch.setattr(language, "small_table", lambda table: None)
    joined = language.translate_messages(messages, memory, glossary).select(*own[0].asDict())
    assert {r.id: r for r in joined.collect()} == own


def test_records_between_stages_are_stored_compressed(spark, tmp_path):
    # Made-up messages.
    records = spark.range(2000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "'k' AS key", "repeat('some words ', 50) AS value", "timestamp_seconds(id) AS timestamp")
    topic = tp.Topic(path=f"{tmp_path}/topic", fmt="json")
    tp.write_record_batch(records, topic, 0)
    assert sum(f.stat().st_size for f in tmp_path.glob("topic/*/part-*")) < 2000 * 550 / 4
    read = tp.read_records(spark, tp.written_batches(topic)).select(records.columns)
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, records.collect()))


def test_content_words_are_left_out_where_no_report_reads_them(spark, data_root, capsys):
    for columns, needed in ((["user_id", "is_propaganda"], False), (["user_id", "text_words"], True)):
        rows = stream_jobs.index_rows(spark, f"{data_root}/sf0.001", columns=columns)
        capsys.readouterr()
        rows.explain()
        assert ("translate(" in capsys.readouterr().out) == needed
        assert rows.columns == columns


def test_content_words_are_split_without_a_regular_expression(spark):
    # Made-up texts: every kind of white space, punctuation inside and between words, stop words in capitals.
    texts = [f"One{c}{c}two-three{c}THE" for c in tx.WS_CHARS] + ["", None, " . ", "A~b, \"c\" \\ the", "\u200bx\u2060 y"]
    words = tx.content_words_sql("text", ["the", "a"])
    assert tx.sql_str(tx.WS)[1:-1] not in words
    found = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text", f"{words} AS words").collect()
    drop = str.maketrans("", "", tx.CONTENT_PUNCTUATION)
    for row in found:
        assert row.words == (None if row.text is None else [w for w in row.text.translate(drop).lower().split() if w not in ("the", "a")])
