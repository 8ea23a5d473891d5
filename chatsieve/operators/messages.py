"""Message operators: chat updates to raw messages, stable ids, replays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.sources.topic import WIRE_JSON_OPTIONS, json_object

# Fields that an event collector adds to every event before indexing.
TRANSPORT_FIELDS = ("@version", "@timestamp", "event")
# Chat updates carry the publish time with second precision and an offset.
CHAT_TIMESTAMP_OPTIONS = {**WIRE_JSON_OPTIONS, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssxxx"}


def stable_uuid(*parts: Column | str) -> Column:
    """A UUID-formatted identifier derived from the values given.

    Equal inputs give equal ids on every run and every task retry, so a
    recomputed partition republishes the same keys. Nulls are encoded
    distinctly from any string value.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.md5(F.to_json(F.array(*[c.cast("string") for c in cols])))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def message_identity(network_type: Column | str, chat_id: Column | str, message_id: Column | str) -> Column:
    """Id shared by every copy of one message: (network, chat, source id).

    Uses SHA-256 over an unambiguous JSON encoding of the three values
    (nulls included), so replays and republished copies collapse to one id.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (network_type, chat_id, message_id)]
    return F.substring(F.sha2(F.to_json(F.array(*[c.cast("string") for c in cols])), 256), 1, 32)


def drop_commands(updates: DataFrame, text: str = "text") -> DataFrame:
    """Keeps updates with non-empty text that does not start with '/'."""
    t = F.col(text)
    return updates.where(t.isNotNull() & (F.char_length(t) > 0) & ~t.startswith("/"))


def flatten_chat_messages(updates: DataFrame) -> DataFrame:
    """Nested chat updates to the flat raw-message fields.

    ``chat_name`` is the chat's username unless it is null or empty, then
    its title.
    """
    return updates.select(
        "update_id",
        F.col("message_id").alias("id"),
        F.lit("telegram").alias("network_type"),
        F.col("from_user.id").alias("user_id"),
        F.col("from_user.username").alias("user_name"),
        F.col("chat.id").alias("chat_id"),
        F.col("chat.type").alias("chat_type"),
        F.coalesce(F.nullif(F.col("chat.username"), F.lit("")), F.col("chat.title")).alias("chat_name"),
        "text",
        F.col("date").alias("created_at"),
    )


CHAT_MESSAGE_FIELDS = ["id", "network_type", "user_id", "user_name", "chat_id", "chat_type", "chat_name", "text", "created_at"]


def publish_chat_updates(updates: DataFrame) -> DataFrame:
    """Received chat messages as keyed raw messages ready to publish.

    Only new messages (not edits or channel posts) with usable text are
    kept. The key is derived from the update id, so it is unique and stays
    the same if a task is retried.
    """
    kept = drop_commands(updates.where(F.col("kind") == "message"))
    flat = flatten_chat_messages(kept)
    value = F.to_json(F.struct(*[F.col(c) for c in CHAT_MESSAGE_FIELDS]), CHAT_TIMESTAMP_OPTIONS)
    return flat.select(
        stable_uuid(F.lit("chat_update"), "update_id").alias("key"),
        value.alias("value"),
        *CHAT_MESSAGE_FIELDS,
    )


def rekey_messages(messages: DataFrame) -> DataFrame:
    """Moves ``id`` to ``message_id`` and sets a replay-stable ``id``."""
    return messages.withColumn("message_id", F.col("id")).withColumn(
        "id", message_identity("network_type", "chat_id", "message_id")
    )


def drop_transport_fields(records: DataFrame) -> DataFrame:
    """Event objects with the collector's transport fields removed.

    Every record whose value is a JSON object becomes an event; the fields
    ``@version``, ``@timestamp`` and ``event`` are dropped and all others
    are kept with their values (of any JSON type).
    """
    objects = records.where(json_object("value", ["id"]).isNotNull()).withColumn(
        "_obj", F.from_json("value", "map<string, variant>")
    )
    kept = F.map_filter("_obj", lambda k, v: ~k.isin(list(TRANSPORT_FIELDS)))
    return objects.select(
        "partition",
        "offset",
        F.array_sort(F.map_keys(kept)).alias("fields"),
        F.to_json(kept).alias("value"),
    )


def dedupe_replayed_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct message value: the first copy and copy counts.

    ``messages`` are decoded records that keep their raw ``value``. The
    first copy is the earliest by broker time, then partition and offset.
    """
    first = F.min_by(
        F.struct("partition", "offset", "id", "chat_id", "text", "created_at"),
        F.struct("timestamp", "partition", "offset"),
    )
    return (
        messages.groupBy("value")
        .agg(
            first.alias("_first"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select("_first.*", "first_seen", "last_seen", "copies")
    )
