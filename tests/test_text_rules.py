"""Edge cases of the cleaners, tokenizers and small-input operators."""

import math

import pytest
from pyspark.sql import functions as F

from chatsieve.functions import text as tx
from chatsieve.operators import messages as msg
from chatsieve.operators import news, profile, records
from chatsieve.operators.joins import join_small
from chatsieve.operators.scoring import score_distinct_texts
from chatsieve.session import text_bytes

# (input, message cleaner, news cleaner, record cleaner)
CLEANER_CASES = [
    ("", "", "", ""),
    ('"Hello"', "hell", "Hell", "Hell"),
    ('"Say ""hi"" now"\n', 'say "hi" now', 'Say "hi" now', 'Say "hi" now'),
    ("One\nTwo&nbsp;Three", "onetwothree", "OneTwoThree", "OneTwoThree"),
    ("See https://a.example/x now", "see now", "See now", "See https:a.examplex now"),
    ("HTTP://X y", "y", "HTTP:X y", "HTTP:X y"),
    ("a [...] (b) **c** [d]", "a b c d", "a b c d", "a (b) **c** [d]"),
    ("a \U0001F600 b", "a  b", "a  b", "a \U0001F600 b"),
    ("中文 Мир \U0001F923", "мир \U0001F923", "Мир \U0001F923", "中文 Мир \U0001F923"),
    ("UPDATE підписатися now", "update підписатися now", "ATE  now", "UPDATE підписатися now"),
    ("wait.... [--]", "wait.", "wait.", "wait. "),
    ("\ta ​b\t", "a b", "a b", "a ​b"),
    (None, None, None, None),
]


def test_cleaners(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEANER_CASES)], "i int, text string")
    out = (
        df.select(
            "i",
            tx.normalize_message_text("text").alias("m"),
            tx.normalize_news_text("text").alias("n"),
            tx.normalize_record_text("text").alias("r"),
        )
        .orderBy("i")
        .collect()
    )
    for row in out:
        _, m, n, r = CLEANER_CASES[row["i"]]
        assert (row["m"], row["n"], row["r"]) == (m, n, r), CLEANER_CASES[row["i"]][0]


def test_content_words(spark):
    cases = [
        ("The sky is BLUE, blue!", ["sky", "blue,", "blue"]),
        ("Don't re-use the, go go", ["dont", "reuse", "the,", "go", "go"]),
        ("https://a.example/x\n#Tag \U0001F600", ["httpsaexamplex", "tag", "\U0001F600"]),
        ("?! the", []),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "text string")
    got = {r["text"]: r["w"] for r in df.select("text", tx.content_words("text", ["the", "is", "don't"]).alias("w")).collect()}
    for text, words in cases:
        assert got[text] == words


def test_lengths_and_ngram_example(spark):
    docs = spark.createDataFrame([("A big, big cat",), ("big cat",), ("",), ("  \t ",)], "text string")
    lengths = docs.select(tx.n_words("text").alias("w")).collect()
    assert [r["w"] for r in lengths] == [4, 2, 0, 0]
    top = {(r["n"], r["gram"]): r["count"] for r in profile.top_ngrams(docs, sizes=(2,)).collect()}
    assert top == {(2, "big cat"): 2, (2, "big big"): 1}


def test_quantiles_interpolate(spark):
    docs = spark.createDataFrame([("a",), ("ab",), ("abc",), ("abcdefghij",)], "text string")
    got = {r["q"]: r["value"] for r in profile.length_quantiles(docs).where("measure = 'chars'").collect()}
    assert got[0.05] == pytest.approx(1.15) and got[0.5] == pytest.approx(2.5) and got[0.95] == pytest.approx(8.95)
    empty = profile.length_quantiles(docs.where("false")).collect()
    assert len(empty) == 6 and all(r["value"] is None for r in empty)


def test_histogram_integrates_to_one(spark):
    docs = spark.createDataFrame([("x" * n,) for n in (1, 2, 2, 3, 7, 9, 30)] + [("same",)] * 3, "text string")
    rows = profile.length_histogram(docs).collect()
    for measure in ("chars", "words"):
        bins = [r for r in rows if r["measure"] == measure]
        assert len(bins) == 30
        assert sum(r["density"] * (r["upper"] - r["lower"]) for r in bins) == pytest.approx(1.0)


def test_normality_nulls_for_small_or_constant(spark):
    few = spark.createDataFrame([("a b",)] * 5, "text string")
    assert profile.length_normality(few).collect()[0]["p_value"] is None
    const = spark.createDataFrame([("a b",)] * 20, "text string")
    assert const.count() == 20 and profile.length_normality(const).collect()[0]["k2"] is None
    varied = spark.createDataFrame([(" ".join(["w"] * n),) for n in range(1, 40)], "text string")
    p = profile.length_normality(varied).collect()[0]["p_value"]
    assert 0.0 < p <= 1.0


def test_scores_round_half_even_and_flag_unrounded(spark):
    cases = {"p1": 0.5, "p2": 0.5004, "p3": 0.0625, "p4": 0.9996}
    weights = spark.createDataFrame(
        [("<bias>", 0.0)] + [(t, math.log(p / (1 - p))) for t, p in cases.items()], "term string, weight double"
    )
    texts = spark.createDataFrame([(t,) for t in cases], "text string")
    got = {r["text"]: (r["propaganda"], r["is_propaganda"]) for r in score_distinct_texts(texts, weights).collect()}
    assert got == {"p1": (0.5, False), "p2": (0.5, True), "p3": (0.062, False), "p4": (1.0, True)}


def test_drop_commands_and_flatten(spark):
    updates = spark.createDataFrame(
        [(1, None, None, ""), (2, "", None, ""), (3, "/start", None, ""), (4, " /x", "", "News"), (5, "   ", None, "News")],
        "update_id long, text string, username string, title string",
    ).select(
        "update_id",
        "text",
        F.lit(7).cast("long").alias("message_id"),
        F.lit(None).cast("struct<id:bigint,is_bot:boolean,username:string,language_code:string>").alias("from_user"),
        F.struct(F.lit(9).cast("long").alias("id"), F.lit("group").alias("type"), "username", "title").alias("chat"),
        F.current_timestamp().alias("date"),
    )
    kept = [r["update_id"] for r in msg.drop_commands(updates).collect()]
    assert sorted(kept) == [4, 5]
    flat = {r["update_id"]: r for r in msg.flatten_chat_messages(updates).collect()}
    assert flat[4]["chat_name"] == "News" and flat[1]["chat_name"] == ""
    assert flat[4]["user_id"] is None and flat[4]["network_type"] == "telegram"


def test_post_filter_boundaries(spark):
    seven = "a b c d e f g"
    cases = [seven, seven + " h", "a b c  d e f g", seven + " тривога", seven + " Тривога"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    kept = {r["t"] for r in df.where(news.usable_text(F.col("t"))).collect()}
    assert kept == {seven + " h", "a b c  d e f g", seven + " Тривога"}


def test_record_repair_example(spark):
    lines = ["id,text", '1,"First part', "", ' second part"', "2,same  text", "3,same  text", "4,same text", "2014, a continuation"]
    df = spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    recs = records.reassemble_records(df)
    assert recs.count() == 5
    distinct = records.distinct_records(recs)
    assert distinct.count() == 4
    texts = sorted(r["text"] for r in records.repair_dump_corpus(df).collect())
    assert texts == ["First part second part", "a continuation", "same text", "same text"]


def test_orphan_lines_are_rejected(spark):
    lines = ["id,text", "orphan before any record", "5,real record", "more"]
    df = spark.createDataFrame([("g.csv", i, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    assert [r["line_no"] for r in records.orphan_lines(df).collect()] == [1]
    assert records.reassemble_records(df).collect()[0]["record"] == "real record\nmore\n"


def test_lookup_tables_are_broadcast_by_size(spark, capsys):
    big = spark.range(10).withColumn("word", F.lit("a"))
    small = spark.createDataFrame([("a", "x" * 5000), ("b", None)], "word string, long string")
    assert 5000 < text_bytes(small) < 5100 and text_bytes(small.limit(0)) == 0
    for limit in (100, 10_000):
        joined = join_small(big, small, "word", max_bytes=limit)
        assert joined.count() == 10
        joined.explain("extended")
        assert ("strategy=broadcast" in capsys.readouterr().out) == (limit == 10_000)
