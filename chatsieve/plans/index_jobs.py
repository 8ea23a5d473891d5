"""Keyed tables that take additions and edits, and totals over them that stay up to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve.functions.time import utc_date
from chatsieve.operators.messages import drop_commands
from chatsieve.operators.scoring import score_keyed_rows
from chatsieve.plans.common import read_table
from chatsieve.plans.stream_jobs import UPSERT_COLUMNS, UPSERT_KEY, UPSERT_ORDER, lookups
from chatsieve.session import new_run_dir
from chatsieve.sources import topic as tp
from chatsieve.sources.tables import raw_topic
from chatsieve.streaming import stages as st
from chatsieve.streaming.runs import RunTable
from chatsieve.streaming.sinks import latest_per_key, running_totals


def keyed_table(path: str, schema: T.StructType, key: list[str], order: list[str]) -> RunTable:
    """A table at ``path`` with one current row per ``key``, the greatest by ``order``, sorted by the key."""
    return RunTable(path, schema, lambda rows: latest_per_key(rows, key, order).sortWithinPartitions(*key))


def compact_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A message index written day by day and merged on the way, as two readers see it.

    ``early`` opened the index before the last day came in and reads it afterwards;
    ``late`` opened it at the end.
    """
    run = new_run_dir(spark, "compact_index")
    messages = tp.decode_messages(tp.read_records(spark, raw_topic(data_dir)), require_text=True).where(F.col("id").isNotNull())
    daily = messages.select(*UPSERT_COLUMNS, utc_date("timestamp").alias("day"))
    daily.write.partitionBy("day").parquet(f"{run}/days")
    stored = spark.read.parquet(f"{run}/days")
    days = [r.day for r in stored.select("day").distinct().orderBy("day").collect()]
    table = keyed_table(f"{run}/index", stored.drop("day").schema, UPSERT_KEY, UPSERT_ORDER)
    early = table.read(spark, 0)
    for number, day in enumerate(days):
        if number == len(days) - 1:
            early = table.read(spark, table.batches(spark))
        table.write(stored.where(F.col("day") == day), number)
    table.drop_merged(spark, needed=len(days) - 1)
    late = table.current(spark)
    columns = [*UPSERT_KEY, "partition", "offset", "text"]
    return early.select(F.lit("early").alias("reader"), *columns).union(late.select(F.lit("late"), *columns))


def scored_updates(updates: DataFrame, lk: st.Lookups) -> DataFrame:
    """``update_id, text, propaganda, is_propaganda`` of chat updates, by the rules of the live stages; null text counts as empty."""
    nothing = {c: F.lit(None).cast("string") for c in ("key", "network_type", "user_id", "user_name", "chat_id", "chat_name")}
    messages = updates.select(
        F.lit("chat_updates").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("update_id").alias("offset"),
        F.col("message_id").cast("string").alias("id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.col("date").alias("created_at"),
        F.col("date").alias("timestamp"),
        *[c.alias(name) for name, c in nothing.items()],
    )
    now = st.utc_now()
    scored = st.score_batch(st.prepare_batch(st.translate_batch(messages, lk, now), lk, now), lk, now)
    return scored.select(F.col("offset").alias("update_id"), "text", "propaganda", "is_propaganda")


def flags_changed_by_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits that turned a chat message into propaganda, or hid it."""
    updates = read_table(spark, data_dir, "chat_updates")
    versions = updates.select("update_id", F.col("chat.id").alias("chat_id"), "message_id")
    # Only messages that were edited can have a row; the others are not scored.
    edited = versions.groupBy("chat_id", "message_id").agg(F.min("update_id").alias("first"), F.max("update_id").alias("last")).where("first < last")
    same = F.col("v.chat_id").eqNullSafe(F.col("e.chat_id")) & F.col("v.message_id").eqNullSafe(F.col("e.message_id"))
    chosen = versions.alias("v").join(edited.alias("e"), same, "left_semi")
    scores = scored_updates(updates.join(chosen.select("update_id"), "update_id", "left_semi"), lookups(spark, data_dir))
    order = Window.partitionBy("chat_id", "message_id").orderBy("update_id")
    before = {f"old_{c}": F.lag(c).over(order) for c in ("propaganda", "is_propaganda")}
    changed = chosen.join(scores, "update_id").withColumns(before).where("is_propaganda != old_is_propaganda")
    return changed.select("update_id", "chat_id", "message_id", "old_propaganda", "propaganda", "is_propaganda")


MESSAGE_KEY = ["chat_id", "message_id"]
# The current version of a message and what it adds to its chat's totals.
MESSAGE_STATES = T.StructType(
    [
        T.StructField("chat_id", T.LongType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("update_id", T.LongType()),
        T.StructField("scoring", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("messages", T.LongType()),
        T.StructField("flagged", T.LongType()),
        T.StructField("thousandths", T.LongType()),
    ]
)
CHAT_TOTALS = T.StructType([f for f in MESSAGE_STATES if f.name in ("chat_id", "messages", "flagged", "thousandths")])
COUNTED = ["messages", "flagged", "thousandths"]


def _counted(kept: Column) -> dict[str, Column]:
    """What a scored message adds to the totals; nothing unless it is ``kept``. Scores have three decimals, so whole numbers hold them."""
    values = {"messages": F.lit(1), "flagged": F.col("is_propaganda"), "thousandths": F.round(F.col("propaganda") * 1000)}
    return {name: F.when(kept, value.cast("long")).otherwise(0) for name, value in values.items()}


class ChatTotals:
    """Messages and flagged messages per chat, corrected whenever a message is edited or scored anew.

    Next to the totals lies the current version of every message. A batch takes the
    versions that it replaces out of the totals and puts the new ones in, so the totals
    are read without scoring a message again. Batches are numbered without gaps and may
    come in any order of their updates; a repeated batch changes nothing.
    """

    def __init__(self, path: str):
        self.messages = keyed_table(f"{path}/messages", MESSAGE_STATES, MESSAGE_KEY, ["update_id", "scoring"])
        self.totals = running_totals(f"{path}/totals", CHAT_TOTALS, ["chat_id"])

    def update(self, updates: DataFrame, lk: st.Lookups, batch: int) -> None:
        """Takes in new and edited messages. Commands and empty texts only take the old version out."""
        version = F.struct("update_id", "text", "date")
        newest = updates.groupBy(F.col("chat.id").alias("chat_id"), "message_id").agg(F.max_by(version, "update_id").alias("new")).select(*MESSAGE_KEY, "new.*")
        scores = scored_updates(drop_commands(newest), lk)
        states = newest.drop("text").join(scores, "update_id", "left").withColumns(_counted(F.col("propaganda").isNotNull()))
        self._replace(states.withColumn("scoring", F.lit(0)), batch)

    def rescore(self, spark: SparkSession, weights: DataFrame, batch: int) -> None:
        """Scores every current message with new weights, as the batch with that number."""
        current = self.messages.read(spark, batch)
        scored = score_keyed_rows(current.drop(*COUNTED), weights, MESSAGE_KEY).withColumns(_counted(F.col("text").isNotNull()))
        self._replace(scored.withColumn("scoring", F.col("scoring") + 1), batch)

    def _replace(self, states: DataFrame, batch: int) -> None:
        spark = states.sparkSession
        self.messages.write(states, batch)
        new = self.messages.batch(spark, batch)
        same = F.col("old.chat_id").eqNullSafe(F.col("new.chat_id")) & F.col("old.message_id").eqNullSafe(F.col("new.message_id"))
        old = self.messages.merge(self.messages.rows(spark, batch).alias("old").join(new.alias("new"), same, "left_semi"))
        both = old.withColumn("was", F.lit(True)).unionByName(new.withColumn("was", F.lit(False)))
        row, order = F.struct(*COUNTED), F.struct("update_id", "scoring")
        found = both.groupBy(*MESSAGE_KEY).agg(F.max_by(row, order).alias("now"), F.max_by(F.when(F.col("was"), row), F.when(F.col("was"), order)).alias("before"))
        changes = [(F.col(f"now.{c}") - F.coalesce(F.col(f"before.{c}"), F.lit(0))).alias(c) for c in COUNTED]
        self.totals.write(found.select("chat_id", *changes).groupBy("chat_id").agg(*[F.sum(c).alias(c) for c in COUNTED]), batch)

    def current(self, spark: SparkSession) -> DataFrame:
        """``chat_id, messages, flagged, mean_propaganda`` of every chat that has messages."""
        mean = F.col("thousandths") / 1000 / F.col("messages")
        return self.totals.current(spark).where("messages > 0").select("chat_id", "messages", "flagged", mean.alias("mean_propaganda"))


def chat_totals_with_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat updates read as a stream into totals per chat."""
    run, lk = new_run_dir(spark, "chat_totals_with_edits"), lookups(spark, data_dir)
    totals = ChatTotals(run)
    # The table may be one file or a folder; a stream can only list the former by a pattern.
    updates = spark.readStream.schema(read_table(spark, data_dir, "chat_updates").schema).parquet(f"{data_dir}/chat_updates.parquet*")
    stream = updates.writeStream.foreachBatch(lambda batch, number: totals.update(batch, lk, number))
    stream.option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return totals.current(spark)
