"""Discussions: what follows below a message, over the reply links of the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.operators.messages import message_identity
from chatsieve.plans import message_jobs
from chatsieve.plans.common import materialize
from chatsieve.plans.stream_jobs import index_rows
from chatsieve.sources import topic as tp

REPLY_FIELD = "reply_to_message_id"


def replies_below(links: DataFrame, roots: DataFrame) -> DataFrame:
    """``(root, id)`` for every message below a root, at any depth and once, never the root itself.

    ``links`` holds ``(id, parent)``, ``roots`` holds ``id``. Every round doubles the
    depth: the messages found so far are extended by the links between messages
    that lie as many steps apart as the rounds before have covered. A thread of a
    thousand levels takes ten rounds, and in a tree each pair is made only once.
    Loops end when a round finds nothing new.
    """
    jumps = materialize(links.select("id", "parent").distinct(), "replies", "jumps")
    found = roots.select(F.col("id").alias("root"), "id").distinct()
    size = -1
    while True:
        further = found.withColumnRenamed("id", "parent").join(jumps, "parent").select("root", "id")
        found = materialize(found.unionByName(further).distinct(), "replies", "found")
        before, size = size, found.count()
        if size == before:
            return found.where("root != id")
        upper = jumps.withColumnsRenamed({"id": "middle"})
        jumps = materialize(
            jumps.withColumnRenamed("parent", "middle").join(upper, "middle").select("id", "parent").distinct(), "replies", "jumps"
        )


def flagged_reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and reach of the discussion below every flagged message that drew replies."""
    messages = materialize(index_rows(spark, data_dir), "flagged_reply_threads", "messages")
    records = tp.decode_messages(
        message_jobs.records(spark, data_dir), require_text=True, fields=[*tp.RAW_FIELDS, REPLY_FIELD]
    ).where(F.col(REPLY_FIELD).isNotNull())
    links = records.select(
        message_identity("network_type", "chat_id", "id").alias("id"),
        message_identity("network_type", "chat_id", REPLY_FIELD).alias("parent"),
    ).where("id != parent")
    links = materialize(
        links.join(messages.select(F.col("id").alias("parent")), "parent", "left_semi").distinct(), "flagged_reply_threads", "links"
    )
    # Only messages that drew replies can head a thread.
    roots = messages.where("is_propaganda").join(links.select(F.col("parent").alias("id")), "id", "left_semi")
    below = (
        replies_below(links, roots)
        .join(messages.select("id", "user_id", "created_at", "is_propaganda"), "id")
        .groupBy(F.col("root").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("replies"),
            F.count_if("is_propaganda").alias("flagged_replies"),
            F.count_distinct("user_id").alias("users"),
            F.max("created_at").alias("last_reply_at"),
        )
    )
    direct = links.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("direct_replies"))
    return roots.join(direct, "id").join(below, "id").select(
        "network_type", "chat_id", "message_id", "direct_replies", "replies", "flagged_replies", "users", "last_reply_at"
    )


# DuckDB SQL over the tables as views, stating the result above.

REPLY_THREADS_SQL = f"""
WITH RECURSIVE {message_jobs.SCORED_INDEX_CTE},
m AS (SELECT CAST(row(network_type, chat_id, id) AS VARCHAR) AS k, * FROM idx),
links AS (
  SELECT DISTINCT CAST(row(network_type, chat_id, id) AS VARCHAR) AS k,
         CAST(row(network_type, chat_id, json_extract_string(v, '$.{REPLY_FIELD}')) AS VARCHAR) AS parent
  FROM dec WHERE text IS NOT NULL AND json_extract_string(v, '$.{REPLY_FIELD}') IS NOT NULL),
valid AS (SELECT * FROM links WHERE k <> parent AND parent IN (SELECT k FROM m)),
below AS (
  SELECT parent AS root, k FROM valid WHERE parent IN (SELECT k FROM m WHERE is_propaganda)
  UNION SELECT below.root, valid.k FROM below JOIN valid ON valid.parent = below.k),
direct AS (SELECT parent AS root, count(*) AS n FROM valid GROUP BY parent)
SELECT r.network_type, r.chat_id, r.id AS message_id, any_value(direct.n) AS direct_replies, count(*) AS replies,
       count(*) FILTER (WHERE m.is_propaganda) AS flagged_replies, count(DISTINCT m.user_id) AS users,
       max(m.created_at) AS last_reply_at
FROM below JOIN m ON m.k = below.k JOIN m r ON r.k = below.root JOIN direct ON direct.root = below.root
WHERE below.k <> below.root GROUP BY r.network_type, r.chat_id, r.id
"""
