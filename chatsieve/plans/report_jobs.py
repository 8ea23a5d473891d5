"""Reports over the keyed index of scored messages and the translated stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.functions.text import normalize_message_text, split_words
from chatsieve.functions.time import utc_date
from chatsieve.operators.joins import join_small
from chatsieve.operators.messages import message_identity
from chatsieve.operators.profile import top_ngrams
from chatsieve.operators.scoring import BIAS_TERM
from chatsieve.plans import message_jobs
from chatsieve.plans.common import read_table
from chatsieve.plans.corpus_jobs import TRAINING_CORPUS_SQL, labelled_corpus
from chatsieve.plans.stream_jobs import index_rows, translated_rows

CHAT = ["network_type", "chat_id"]


def propaganda_rate_by_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    idx = index_rows(spark, data_dir, columns=[*CHAT, "propaganda", "is_propaganda"])
    return idx.groupBy(*CHAT).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("is_propaganda"), 1)).alias("flagged"),
        (F.count(F.when(F.col("is_propaganda"), 1)) / F.count(F.lit(1))).alias("flagged_share"),
        F.avg("propaganda").alias("mean_propaganda"),
    )


def daily_flagged_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    idx = index_rows(spark, data_dir, columns=["network_type", "created_at", "is_propaganda"])
    return idx.groupBy("network_type", utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("is_propaganda"), 1)).alias("flagged")
    )


def language_mix_by_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per chat and language, with the language's share of the chat.

    The chat totals come from the per-language counts themselves (a window
    over at most a handful of languages per chat), not from a second pass.
    """
    idx = index_rows(spark, data_dir, columns=[*CHAT, "language"])
    counts = idx.groupBy(*CHAT, "language").agg(F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy(*CHAT))
    return counts.withColumn("share", F.col("messages") / total)


def top_flagged_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    idx = index_rows(spark, data_dir, columns=["network_type", "user_id", "is_propaganda"]).where(F.col("user_id").isNotNull())
    users = idx.groupBy("network_type", "user_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("is_propaganda"), 1)).alias("flagged")
    )
    order = [F.desc("flagged"), F.desc("messages"), F.asc_nulls_first("network_type"), F.asc_nulls_first("user_id")]
    top = users.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "network_type", "user_id", "messages", "flagged"
    )


def top_flagged_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    idx = index_rows(spark, data_dir, columns=["text", "is_propaganda"])
    return top_ngrams(idx.where(F.col("is_propaganda")), "text")


def score_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of newly indexed messages per day, beside the share of propaganda in the training corpus.

    A message is new on the UTC day on which its first copy reached the topic, so
    reading an archive again gives the same days.
    """
    arrivals = message_jobs.decoded(spark, data_dir, require_text=True).groupBy(
        message_identity("network_type", "chat_id", "id").alias("id")
    ).agg(F.min("timestamp").alias("first_arrival"))
    days = (
        index_rows(spark, data_dir, columns=["id", "propaganda", "is_propaganda"])
        .join(arrivals, "id")
        .groupBy(utc_date("first_arrival").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.avg("propaganda").alias("mean_propaganda"),
            F.avg(F.col("is_propaganda").cast("int")).alias("flagged_share"),
        )
    )
    # One row, so the join adds a column and no rows.
    training = labelled_corpus(spark, data_dir).agg(F.avg((F.col("target") == 1).cast("int")).alias("training_share"))
    return days.join(F.broadcast(training), how="left")


def explain_flagged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted terms of every flagged message, with what each added to or took from its score."""
    flagged = index_rows(spark, data_dir, columns=[*CHAT, "message_id", "text", "is_propaganda"]).where("is_propaganda")
    terms = (
        flagged.select(*CHAT, "message_id", F.explode(split_words("text")).alias("term"))
        .groupBy(*CHAT, "message_id", "term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    weights = read_table(spark, data_dir, "model_weights").where(F.col("term") != BIAS_TERM)
    return join_small(terms, weights, "term").select(
        *CHAT, "message_id", "term", "occurrences", (F.col("weight") * F.col("occurrences")).alias("contribution")
    )


def evaluate_on_known_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags of live messages against the labels of corpus documents with the same cleaned text.

    Target 0 with a flag are false alarms, target 1 without one are misses. A text
    that is labelled both ways says nothing and is left out.
    """
    labels = (
        labelled_corpus(spark, data_dir)
        .groupBy(normalize_message_text("text").alias("text"))
        .agg(F.min("target").alias("target"), F.max("target").alias("other"))
        .where("target = other and text != ''")
        .select("text", "target")
    )
    # Counted per text before the join, so that a text posted many times is one row of it.
    texts = index_rows(spark, data_dir, columns=["text", "language", "propaganda", "is_propaganda"]).groupBy("text", "language", "is_propaganda").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("propaganda").alias("total")
    )
    return (
        texts.join(labels, "text")
        .groupBy("language", "target", "is_propaganda")
        .agg(F.sum("messages").alias("messages"), (F.sum("total") / F.sum("messages")).alias("mean_propaganda"))
    )


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = translated_rows(spark, data_dir)
    return rows.groupBy("language", "translation_status").agg(F.count(F.lit(1)).alias("messages"))


# DuckDB SQL over the tables as views, stating the reports above.

_INDEX = message_jobs.SCORED_INDEX_CTE

CHAT_FLAG_RATES_SQL = f"""
WITH {_INDEX}
SELECT network_type, chat_id, count(*) AS messages, count(*) FILTER (WHERE is_propaganda) AS flagged,
       count(*) FILTER (WHERE is_propaganda) / count(*) AS flagged_share, avg(propaganda) AS mean_propaganda
FROM idx GROUP BY ALL
"""

DAILY_FLAGS_SQL = f"""
WITH {_INDEX}
SELECT network_type, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE is_propaganda) AS flagged
FROM idx GROUP BY ALL
"""

CHAT_LANGUAGE_SHARES_SQL = f"""
WITH {_INDEX}, c AS (SELECT network_type, chat_id, language, count(*) AS messages FROM idx GROUP BY ALL)
SELECT network_type, chat_id, language, messages,
       messages / sum(messages) OVER (PARTITION BY network_type, chat_id) AS share
FROM c
"""

MOST_FLAGGED_USERS_SQL = f"""
WITH {_INDEX},
u AS (SELECT network_type, user_id, count(*) AS messages, count(*) FILTER (WHERE is_propaganda) AS flagged
      FROM idx WHERE user_id IS NOT NULL GROUP BY ALL),
r AS (SELECT row_number() OVER (ORDER BY flagged DESC, messages DESC, network_type ASC NULLS FIRST,
                                       user_id ASC NULLS FIRST) AS rank, * FROM u)
SELECT CAST(rank AS INTEGER) AS rank, network_type, user_id, messages, flagged FROM r WHERE rank <= 20
"""

FLAGGED_PHRASES_SQL = f"""
WITH {_INDEX},
tokens AS (SELECT list_transform(regexp_extract_all(clean_text, '[\\p{{L}}\\p{{Nd}}\\p{{M}}_]{{2,}}'), lambda t: lower(t)) AS toks
           FROM idx WHERE is_propaganda),
grams AS (
  SELECT r.n, unnest(list_transform(range(1, greatest(len(toks) - r.n + 2, 1)),
                                    lambda i: array_to_string(toks[i:i + r.n - 1], ' '))) AS gram
  FROM tokens, (SELECT range AS n FROM range(1, 5)) r),
counted AS (SELECT n, gram, count(*) AS count FROM grams GROUP BY n, gram),
top AS (SELECT n, row_number() OVER (PARTITION BY n ORDER BY count DESC, gram) AS rank, gram, count FROM counted)
SELECT CAST(n AS INTEGER) AS n, CAST(rank AS INTEGER) AS rank, gram, count FROM top WHERE rank <= 30
"""

SCORE_DRIFT_SQL = f"""
WITH {_INDEX},
arrivals AS (SELECT network_type, chat_id, id, min("timestamp") AS first_arrival FROM dec WHERE text IS NOT NULL GROUP BY ALL),
training AS (SELECT avg(CASE WHEN target = 1 THEN 1.0 ELSE 0 END) AS training_share FROM ({TRAINING_CORPUS_SQL}))
SELECT CAST(timezone('UTC', a.first_arrival) AS DATE) AS day, count(*) AS messages, avg(idx.propaganda) AS mean_propaganda,
       avg(CASE WHEN idx.is_propaganda THEN 1.0 ELSE 0 END) AS flagged_share, any_value(training_share) AS training_share
FROM idx JOIN arrivals a ON idx.network_type IS NOT DISTINCT FROM a.network_type
  AND idx.chat_id IS NOT DISTINCT FROM a.chat_id AND idx.id IS NOT DISTINCT FROM a.id, training
GROUP BY ALL
"""

FLAGGED_TERMS_SQL = rf"""
WITH {_INDEX},
flagged_terms AS (SELECT network_type, chat_id, id AS message_id, unnest(regexp_split_to_array(clean_text, '{message_jobs._WS}+')) AS term
          FROM idx WHERE is_propaganda)
SELECT network_type, chat_id, message_id, t.term, count(*) AS occurrences, any_value(w.weight) * count(*) AS contribution
FROM flagged_terms t JOIN model_weights w ON t.term = w.term AND w.term <> '<bias>' GROUP BY ALL
"""
