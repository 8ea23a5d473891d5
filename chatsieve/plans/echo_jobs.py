"""Where chat messages come from: news posts that they repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import normalize_message_text
from chatsieve.operators.scoring import text_key
from chatsieve.plans import message_jobs
from chatsieve.plans.common import read_table
from chatsieve.streaming.sinks import latest_per_key

MESSAGE_KEY = ["network_type", "chat_id", "id"]


def news_echoes(messages: DataFrame, posts: DataFrame) -> DataFrame:
    """Messages whose cleaned text a channel has posted before, with the first such post and the delay.

    If any post of a text came before a message, the first post did too, so one post
    stands for all with its text, however often that was posted.
    """
    post = F.struct("posted_at", "channel", "post_id")
    cleaned = posts.where("text IS NOT NULL").withColumn("clean", normalize_message_text("text")).where("clean != ''")
    first = cleaned.groupBy(*text_key("clean")).agg(F.min(post).alias("post"))
    told = messages.where("created_at IS NOT NULL").withColumn("clean", normalize_message_text("text")).where("clean != ''")
    echoes = told.select(*MESSAGE_KEY, "created_at", *text_key("clean")).join(first, ["_k1", "_k2"]).where("post.posted_at <= created_at")
    delay = F.floor((F.unix_micros("created_at") - F.unix_micros("post.posted_at")) / 1_000_000).alias("delay_seconds")
    return echoes.select(*MESSAGE_KEY, "post.channel", "post.post_id", "post.posted_at", delay)


def news_echoes_in_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which channels feed which chats: current chat messages that repeat a news post."""
    order = ["timestamp", "partition", "offset"]
    messages = message_jobs.decoded(spark, data_dir, require_text=True).where("id IS NOT NULL")
    current = latest_per_key(messages.select(*MESSAGE_KEY, *order, "created_at", "text"), MESSAGE_KEY, order)
    return news_echoes(current, read_table(spark, data_dir, "channel_posts"))


# DuckDB SQL over the tables as views, stating the echoes above.
NEWS_ECHOES_SQL = f"""
WITH {message_jobs.DECODED_RECORDS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY network_type, chat_id, id
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM dec WHERE text IS NOT NULL AND id IS NOT NULL),
m0 AS (SELECT text AS src FROM ranked UNION SELECT text FROM channel_posts WHERE text IS NOT NULL),
{message_jobs.MESSAGE_CLEANING_CTE},
pairs AS (
  SELECT r.network_type, r.chat_id, r.id, p.channel, p.post_id, p.posted_at, r.created_at,
         row_number() OVER (PARTITION BY r.network_type, r.chat_id, r.id ORDER BY p.posted_at, p.channel, p.post_id) AS place
  FROM ranked r JOIN m6 a ON a.src = r.text JOIN m6 b ON b.x = a.x AND a.x <> '' JOIN channel_posts p ON p.text = b.src
  WHERE r.rn = 1 AND p.posted_at <= r.created_at)
SELECT network_type, chat_id, id, channel, post_id, posted_at,
       (epoch_us(created_at) - epoch_us(posted_at)) // 1000000 AS delay_seconds
FROM pairs WHERE place = 1
"""
