"""Jobs over the raw message topic and received chat updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import content_words as content_words_expr
from chatsieve.functions.text import n_chars, normalize_message_text as normalize_message_expr
from chatsieve.functions.time import seconds_between
from chatsieve.operators import messages as msg
from chatsieve.operators.language import detect_language as detect_language_op
from chatsieve.operators.language import translate_pairs
from chatsieve.operators.news import position_within
from chatsieve.operators.profile import top_ngrams
from chatsieve.operators.quantiles import exact_quantiles
from chatsieve.operators.scoring import score_distinct_texts
from chatsieve.plans.common import materialize, read_table, stop_words
from chatsieve.session import new_run_dir
from chatsieve.sources import topic as tp
from chatsieve.sources.tables import language_lexicon, raw_topic
from chatsieve.streaming.stages import copy_topic


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived raw record once, key and value as text."""
    return tp.read_records(spark, raw_topic(data_dir))


def decoded(spark: SparkSession, data_dir: str, *, require_text: bool = False) -> DataFrame:
    return tp.decode_messages(records(spark, data_dir), require_text=require_text)


def distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text once; repeated records cannot change that, so they are not looked for."""
    every_copy = tp.read_records(spark, raw_topic(data_dir), distinct=False)
    return tp.decode_messages(every_copy, require_text=True).select("text").distinct()


RAW_COLUMNS = ["partition", "offset", "key", "id", "network_type", "user_id", "user_name", "chat_id", "chat_name", "text", "created_at"]


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the raw topic from its earliest record into a table, then reads it.

    The stream checkpoints its progress; restarting it over the same
    checkpoint resumes without losing or repeating records.
    """
    return copy_topic(spark, raw_topic(data_dir), new_run_dir(spark, "read_topic"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records parsed into typed message columns; bad records excluded."""
    return decoded(spark, data_dir).select(*RAW_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records the message stages cannot process, with the reason."""
    return tp.rejected_records(records(spark, data_dir)).select("partition", "offset", "key", "value", "reason")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages serialized back to JSON wire values."""
    return tp.encode_messages(decoded(spark, data_dir))


def republish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes every message with text to a raw topic folder under new keys.

    Keys derive from the source record, so a retried task publishes the
    same keys again instead of new ones.
    """
    dec = decoded(spark, data_dir, require_text=True)
    out = dec.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        msg.stable_uuid(F.lit("republish"), "topic", "partition", "offset").alias("key"),
        tp.encode_value().alias("value"),
    )
    published = materialize(out, "republish_messages", "published")
    topic = tp.Topic(path=f"{new_run_dir(spark, 'republish_messages')}/raw_topic", fmt="parquet")
    tp.write_records(published, topic)
    return published


def flatten_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.flatten_chat_messages(read_table(spark, data_dir, "chat_updates"))


def drop_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.drop_commands(read_table(spark, data_dir, "chat_updates")).select("update_id", "text")


def publish_chat_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages turned into keyed raw messages and written to a topic folder."""
    out = materialize(msg.publish_chat_updates(read_table(spark, data_dir, "chat_updates")), "publish_chat_updates")
    topic = tp.Topic(path=f"{new_run_dir(spark, 'publish_chat_updates')}/raw_topic", fmt="parquet")
    tp.write_records(out, topic)
    return out


def drop_transport_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.drop_transport_fields(records(spark, data_dir))


def rekey_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    dec = decoded(spark, data_dir, require_text=True)
    return msg.rekey_messages(dec).select("partition", "offset", "id", "message_id", "network_type", "chat_id")


def dedupe_replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.dedupe_replayed_messages(
        tp.decode_messages(records(spark, data_dir), require_text=True, keep_value=True)
    )


def normalize_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_texts(spark, data_dir).select("text", normalize_message_expr("text").alias("normalized"))


def content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = stop_words(spark, data_dir)
    return distinct_texts(spark, data_dir).select("text", content_words_expr("text", stop).alias("words"))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = distinct_texts(spark, data_dir)
    return detect_language_op(texts, language_lexicon(spark, data_dir)).select("text", "language", "hits")


def translate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = detect_language_op(distinct_texts(spark, data_dir), language_lexicon(spark, data_dir))
    done = translate_pairs(
        texts.select("language", "text"),
        read_table(spark, data_dir, "translation_memory"),
        read_table(spark, data_dir, "glossary"),
    )
    return done.select("language", "text", "translation", "status")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    normalized = distinct_texts(spark, data_dir).select(normalize_message_expr("text").alias("text"))
    return score_distinct_texts(normalized, read_table(spark, data_dir, "model_weights"))


def coordinated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized texts posted in at least three different chats."""
    dec = decoded(spark, data_dir, require_text=True)
    norm = dec.select("chat_id", "created_at", normalize_message_expr("text").alias("normalized"))
    return (
        norm.where(F.col("normalized") != "")
        .groupBy("normalized")
        .agg(
            F.count_distinct("chat_id").alias("chats"),
            F.count(F.lit(1)).alias("messages"),
            F.min("created_at").alias("first_seen"),
        )
        .where(F.col("chats") >= 3)
    )


def text_spread_by_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each cleaned text spread: one row per chat that posted it.

    For texts posted (with a known time) in at least two chats: the chat's
    first posting, how many of its messages carry the text, how long after
    the text's first appearance anywhere the chat first posted it, and the
    chat's place in that order (1 is where the text appeared first; ties by
    network and chat). Per-chat firsts and per-text firsts are combining
    aggregations, and the order is ranked within day blocks, so a text that
    reaches every chat is still ranked by many tasks.
    """
    dec = decoded(spark, data_dir, require_text=True).where(F.col("created_at").isNotNull())
    norm = dec.select("network_type", "chat_id", "created_at", normalize_message_expr("text").alias("normalized"))
    # Stored once: the per-text firsts, the join and the block ranks below
    # all read it, and it is far smaller than the raw topic.
    per_chat = materialize(
        norm.where(F.col("normalized") != "")
        .groupBy("normalized", "network_type", "chat_id")
        .agg(F.min("created_at").alias("first_seen"), F.count(F.lit(1)).alias("messages")),
        "text_spread_by_chat",
        "per_chat",
    )
    per_text = (
        per_chat.groupBy("normalized")
        .agg(F.min("first_seen").alias("_origin"), F.count(F.lit(1)).alias("_chats"))
        .where(F.col("_chats") >= 2)
    )
    spread = per_chat.join(per_text, "normalized")
    ranked = position_within(
        spread,
        "normalized",
        F.date_trunc("day", "first_seen"),
        ["first_seen", F.col("network_type").asc_nulls_first(), F.col("chat_id").asc_nulls_first()],
        out="adoption",
    )
    return ranked.select(
        "normalized",
        "network_type",
        "chat_id",
        "first_seen",
        "messages",
        F.col("adoption").cast("int"),
        seconds_between("first_seen", "_origin").alias("delay_seconds"),
    )


def message_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker time minus creation time, per network: quantiles, max, late share."""
    dec = decoded(spark, data_dir).where(F.col("created_at").isNotNull())
    lag = dec.select("network_type", seconds_between("timestamp", "created_at").alias("lag"))
    # Lags are continuous, so the quantiles use a distributed rank rather
    # than a per-network buffer of every distinct lag. The (network, lag)
    # counts are stored once and feed both the ranks and the other figures.
    counts = materialize(
        lag.groupBy("network_type", "lag").agg(F.count(F.lit(1)).alias("_c")), "message_arrival_lag", "lag_counts"
    )
    stats = counts.groupBy("network_type").agg(
        F.sum("_c").alias("n"),
        F.max("lag").alias("max_lag"),
        (F.sum(F.when(F.col("lag") > 3600, F.col("_c")).otherwise(0)) / F.sum("_c")).alias("late_share"),
    )
    quantiles = exact_quantiles(
        counts,
        ["network_type"],
        "lag",
        [0.5, 0.95],
        store=lambda df: materialize(df, "message_arrival_lag", "ranked_lags"),
        count="_c",
    )
    wide = quantiles.groupBy("network_type").agg(
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("q") == 0.95, F.col("value"))).alias("p95"),
    )
    joined = stats.alias("s").join(
        wide.alias("w"), F.col("s.network_type").eqNullSafe(F.col("w.network_type")), "left"
    )
    return joined.select(
        "s.network_type", F.col("s.n").cast("long").alias("n"), "w.p50", "w.p95", "s.max_lag", "s.late_share"
    )


def approx_distinct_users_per_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posting users per chat from mergeable HLL sketches.

    Partial sketches are built per partition and merged, so the hot chat
    costs no more shuffle than any other. Small chats stay in the sketch's
    exact list mode.
    """
    dec = decoded(spark, data_dir).where(F.col("user_id").isNotNull())
    return dec.groupBy("network_type", "chat_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).cast("double").alias("users")
    )


APPROX_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of message length with rank error below 0.1%."""
    dec = decoded(spark, data_dir).where(F.col("text").isNotNull())
    qs = list(APPROX_QUANTILES)
    agg = dec.agg(F.percentile_approx(n_chars("text"), qs, 10_000).alias("_v"))
    # Without any text there is no array of values, and each quantile is null.
    rows = [F.struct(F.lit(q).alias("q"), F.get("_v", F.lit(i)).cast("double").alias("value")) for i, q in enumerate(qs)]
    return agg.select(F.inline(F.array(*rows)))


def heavy_hitter_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most frequent content words.

    Counts are exact (a combining aggregation collapses each term per
    partition before the shuffle), so they are within any error bound; the
    global top-k keeps k candidates per partition.
    """
    stop = stop_words(spark, data_dir)
    dec = decoded(spark, data_dir).where(F.col("text").isNotNull())
    words = dec.select(F.explode(content_words_expr("text", stop)).alias("term"))
    counts = words.groupBy("term").agg(F.count(F.lit(1)).alias("count_estimate"))
    top = counts.orderBy(F.desc("count_estimate"), F.asc("term")).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("count_estimate"), F.asc("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "count_estimate")


def flagged_phrases(scored: DataFrame) -> DataFrame:
    return top_ngrams(scored.where(F.col("is_propaganda")), "text")


# DuckDB SQL over the tables as views, stating the results above.

FLAT_CHAT_MESSAGES_SQL = """
SELECT update_id, message_id AS id, 'telegram' AS network_type, from_user.id AS user_id,
       from_user.username AS user_name, chat.id AS chat_id, chat."type" AS chat_type,
       coalesce(nullif(chat.username, ''), chat.title) AS chat_name, text, "date" AS created_at
FROM chat_updates
"""

CHAT_TEXTS_WITHOUT_COMMANDS_SQL = """
SELECT update_id, text FROM chat_updates
WHERE text IS NOT NULL AND length(text) > 0 AND NOT starts_with(text, '/')
"""

_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NON_WS = "[^" + _WS[1:]
_EMOJI = r"[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}\x{2702}-\x{27B0}\x{24C2}-\x{1F251}]"

DECODED_RECORDS_CTE = r"""
rec AS (SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, decode(value) AS v, "timestamp" FROM raw_messages),
obj AS (SELECT * FROM rec WHERE v IS NOT NULL AND json_valid(v) AND json_type(CAST(v AS JSON)) = 'OBJECT'
        AND NOT regexp_matches(v, ',\s*\}\s*$')),
dec AS (
  SELECT "partition", "offset", key,
    json_extract_string(v, '$.id') AS id, json_extract_string(v, '$.network_type') AS network_type,
    json_extract_string(v, '$.user_id') AS user_id, json_extract_string(v, '$.user_name') AS user_name,
    json_extract_string(v, '$.chat_id') AS chat_id, json_extract_string(v, '$.chat_name') AS chat_name,
    json_extract_string(v, '$.text') AS text,
    CASE WHEN regexp_matches(json_extract_string(v, '$.created_at'), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
         THEN TRY_CAST(json_extract_string(v, '$.created_at') AS TIMESTAMPTZ)
         ELSE timezone('UTC', TRY_CAST(json_extract_string(v, '$.created_at') AS TIMESTAMP)) END AS created_at,
    "timestamp", v
  FROM obj)
"""

DECODED_MESSAGES_SQL = f"""
WITH {DECODED_RECORDS_CTE}
SELECT "partition", "offset", key, id, network_type, user_id, user_name, chat_id, chat_name, text, created_at FROM dec
"""

MESSAGE_CLEANING_CTE = f"""
m1 AS (SELECT src, lower(CASE WHEN starts_with(src, '"') THEN substr(src, 2, greatest(length(src) - 3, 0)) ELSE src END) AS x FROM m0),
m2 AS (SELECT src, replace(replace(regexp_replace(x, 'http{_NON_WS}*', '', 'g'), chr(10), ''), '&nbsp;', '') AS x FROM m1),
m3 AS (SELECT src, replace(replace(replace(translate(x, chr(160) || chr(8203), '  '), '""', '"'), '/', ''), '...', '') AS x FROM m2),
m4 AS (SELECT src, replace(replace(replace(replace(x, '[...]', ''), '[---]', ''), '[--]', ''), '[]', '') AS x FROM m3),
m5 AS (SELECT src, regexp_replace(replace(translate(x, '[]()', ''), '**', ''), '  +', ' ', 'g') AS x FROM m4),
m6 AS (SELECT src, regexp_replace(regexp_replace(x, '{_EMOJI}', '', 'g'), '^{_WS}+|{_WS}+$', '', 'g') AS x FROM m5)
"""

MESSAGE_CLEANING_SQL = f"""
WITH {DECODED_RECORDS_CTE}, m0 AS (SELECT DISTINCT text AS src FROM dec WHERE text IS NOT NULL), {MESSAGE_CLEANING_CTE}
SELECT src AS text, x AS normalized FROM m6
"""

CONTENT_WORDS_SQL = f"""
WITH {DECODED_RECORDS_CTE}, t AS (SELECT DISTINCT text FROM dec WHERE text IS NOT NULL),
stop AS (SELECT list(word) AS words FROM word_lists WHERE list = 'stop_en')
SELECT text, list_filter(regexp_split_to_array(lower(translate(text, '!#$%&''()*+-./:;<=>?@[]^_`{{|}}', '')), '{_WS}+'),
                         lambda w: w <> '' AND NOT list_contains(stop.words, w)) AS words
FROM t, stop
"""

LANGUAGE_BY_WORD_LISTS_SQL = f"""
WITH {DECODED_RECORDS_CTE}, t AS (SELECT DISTINCT text FROM dec WHERE text IS NOT NULL),
lex AS (SELECT DISTINCT language, word FROM word_lists WHERE starts_with(list, 'lang_')),
tok AS (SELECT text, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{Nd}}'']+')) AS w FROM t),
hits AS (SELECT tok.text, lex.language, count(*) AS hits FROM tok JOIN lex ON tok.w = lex.word GROUP BY ALL),
best AS (SELECT text, first(language ORDER BY hits DESC, language) AS language, max(hits) AS hits FROM hits GROUP BY text)
SELECT t.text, coalesce(best.language, 'und') AS language, CAST(coalesce(best.hits, 0) AS INTEGER) AS hits
FROM t LEFT JOIN best ON t.text = best.text
"""

TEXT_SCORES_SQL = f"""
WITH {DECODED_RECORDS_CTE}, m0 AS (SELECT DISTINCT text AS src FROM dec WHERE text IS NOT NULL), {MESSAGE_CLEANING_CTE},
n AS (SELECT DISTINCT x AS text FROM m6),
tok AS (SELECT text, unnest(regexp_split_to_array(text, '{_WS}+')) AS term FROM n),
z AS (SELECT tok.text, sum(w.weight) AS s FROM tok JOIN model_weights w ON tok.term = w.term AND w.term <> '<bias>' GROUP BY tok.text),
b AS (SELECT coalesce(max(weight), 0) AS bias FROM model_weights WHERE term = '<bias>'),
p AS (SELECT n.text, 1 / (1 + exp(-(b.bias + coalesce(z.s, 0)))) AS probability FROM n LEFT JOIN z ON n.text = z.text, b)
SELECT text, probability, round_even(probability, 3) AS propaganda, probability > 0.5 AS is_propaganda FROM p
"""

CROSS_CHAT_TEXTS_SQL = f"""
WITH {DECODED_RECORDS_CTE}, m0 AS (SELECT DISTINCT text AS src FROM dec WHERE text IS NOT NULL), {MESSAGE_CLEANING_CTE}
SELECT m6.x AS normalized, count(DISTINCT dec.chat_id) AS chats, count(*) AS messages, min(dec.created_at) AS first_seen
FROM dec JOIN m6 ON dec.text = m6.src
WHERE m6.x <> ''
GROUP BY m6.x HAVING count(DISTINCT dec.chat_id) >= 3
"""

REJECTED_RECORDS_SQL = r"""
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, decode(value) AS v FROM raw_messages),
kind AS (
  SELECT *, CASE WHEN v IS NULL THEN 'null_value'
                 WHEN NOT json_valid(v) OR regexp_matches(v, ',\s*\}\s*$') THEN 'bad_json'
                 WHEN json_type(CAST(v AS JSON)) <> 'OBJECT' THEN 'bad_json'
                 WHEN json_extract_string(v, '$.text') IS NULL THEN 'missing_text' END AS reason
  FROM rec)
SELECT "partition", "offset", key, v AS value, reason FROM kind WHERE reason IS NOT NULL
"""

FIRST_COPIES_SQL = f"""
WITH {DECODED_RECORDS_CTE}, ok AS (SELECT * FROM dec WHERE text IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY v ORDER BY "timestamp", "partition", "offset") AS rn,
         min("timestamp") OVER (PARTITION BY v) AS first_seen, max("timestamp") OVER (PARTITION BY v) AS last_seen,
         count(*) OVER (PARTITION BY v) AS copies
  FROM ok)
SELECT "partition", "offset", id, chat_id, text, created_at, first_seen, last_seen, copies FROM ranked WHERE rn = 1
"""

ARRIVAL_LAG_SQL = f"""
WITH {DECODED_RECORDS_CTE},
l AS (SELECT network_type, (epoch_us("timestamp") - epoch_us(created_at)) / 1000000.0 AS lag FROM dec WHERE created_at IS NOT NULL)
SELECT network_type, count(*) AS n, quantile_cont(lag, 0.5) AS p50, quantile_cont(lag, 0.95) AS p95, max(lag) AS max_lag,
       avg(CASE WHEN lag > 3600 THEN 1.0 ELSE 0.0 END) AS late_share
FROM l GROUP BY network_type
"""

_TRANSLATION_CTE = f"""
lex AS (SELECT DISTINCT language, word FROM word_lists WHERE starts_with(list, 'lang_')),
t AS (SELECT DISTINCT text FROM dec WHERE text IS NOT NULL),
tok AS (SELECT text, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{Nd}}'']+')) AS w FROM t),
hits AS (SELECT tok.text, lex.language, count(*) AS hits FROM tok JOIN lex ON tok.w = lex.word GROUP BY ALL),
best AS (SELECT text, first(language ORDER BY hits DESC, language) AS language FROM hits GROUP BY text),
pairs AS (SELECT t.text, coalesce(best.language, 'und') AS language FROM t LEFT JOIN best ON t.text = best.text),
mem AS (SELECT language, text, first(translation ORDER BY translated_at DESC, translation) AS translation
        FROM translation_memory GROUP BY language, text),
words AS (
  SELECT p.language, p.text, unnest(ws) AS word, unnest(range(1, len(ws) + 1)) AS pos
  FROM pairs p, LATERAL (SELECT list_filter(regexp_split_to_array(p.text, '{_WS}+'), lambda w: w <> '') AS ws)
  WHERE p.language <> 'en' AND NOT EXISTS (SELECT 1 FROM mem m WHERE m.language = p.language AND m.text = p.text)),
glossed AS (
  SELECT w.language, w.text, string_agg(coalesce(g.translation, w.word), ' ' ORDER BY w.pos) AS translation,
         count(g.translation) AS replaced
  FROM words w LEFT JOIN glossary g ON g.language = w.language AND g.word = lower(w.word)
  GROUP BY w.language, w.text),
translated AS (
  SELECT p.language, p.text,
         CASE WHEN p.language = 'en' THEN p.text WHEN m.translation IS NOT NULL THEN m.translation
              WHEN coalesce(g.replaced, 0) > 0 THEN g.translation ELSE p.text END AS translation,
         CASE WHEN p.language = 'en' THEN 'english' WHEN m.translation IS NOT NULL THEN 'memory'
              WHEN coalesce(g.replaced, 0) > 0 THEN 'glossary' ELSE 'none' END AS status
  FROM pairs p
  LEFT JOIN mem m ON p.language <> 'en' AND m.language = p.language AND m.text = p.text
  LEFT JOIN glossed g ON g.language = p.language AND g.text = p.text)
"""

TRANSLATIONS_SQL = f"""
WITH {DECODED_RECORDS_CTE}, {_TRANSLATION_CTE}
SELECT language, text, translation, status FROM translated
"""

TRANSLATION_STATUS_COUNTS_SQL = f"""
WITH {DECODED_RECORDS_CTE}, {_TRANSLATION_CTE}
SELECT tr.language, tr.status AS translation_status, count(*) AS messages
FROM dec JOIN translated tr ON dec.text = tr.text
GROUP BY ALL
"""

LANGUAGE_COUNTS_SQL = f"""
WITH {DECODED_RECORDS_CTE}, {_TRANSLATION_CTE}
SELECT p.language, count(*) AS messages FROM dec JOIN pairs p ON dec.text = p.text GROUP BY ALL
"""

# The keyed index of scored messages: translated, cleaned, scored, one row
# per (network_type, chat_id, id), the latest record winning. Records of the
# same key carry the same value here, so all but the time stamps are fixed.
SCORED_INDEX_CTE = f"""
{DECODED_RECORDS_CTE}, {_TRANSLATION_CTE},
m0 AS (SELECT DISTINCT translation AS src FROM translated), {MESSAGE_CLEANING_CTE},
terms AS (SELECT src, unnest(regexp_split_to_array(x, '{_WS}+')) AS term FROM m6),
z AS (SELECT terms.src, sum(w.weight) AS s FROM terms JOIN model_weights w ON terms.term = w.term AND w.term <> '<bias>'
      GROUP BY terms.src),
b AS (SELECT coalesce(max(weight), 0) AS bias FROM model_weights WHERE term = '<bias>'),
sc AS (SELECT m6.src, m6.x, 1 / (1 + exp(-(b.bias + coalesce(z.s, 0)))) AS p FROM m6 LEFT JOIN z ON m6.src = z.src, b),
scored AS (
  SELECT dec.*, tr.language, sc.x AS clean_text, round_even(sc.p, 3) AS propaganda, sc.p > 0.5 AS is_propaganda
  FROM dec JOIN translated tr ON dec.text = tr.text JOIN sc ON sc.src = tr.translation),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY network_type, chat_id, id ORDER BY "partition" DESC, "offset" DESC) AS rn
  FROM scored),
idx AS (SELECT * FROM ranked WHERE rn = 1)
"""

TEXT_SPREAD_SQL = f"""
WITH {DECODED_RECORDS_CTE}, m0 AS (SELECT DISTINCT text AS src FROM dec WHERE text IS NOT NULL), {MESSAGE_CLEANING_CTE},
per_chat AS (
  SELECT m6.x AS normalized, dec.network_type, dec.chat_id, min(dec.created_at) AS first_seen, count(*) AS messages
  FROM dec JOIN m6 ON dec.text = m6.src
  WHERE m6.x <> '' AND dec.created_at IS NOT NULL
  GROUP BY ALL),
spread AS (
  SELECT *, min(first_seen) OVER (PARTITION BY normalized) AS origin, count(*) OVER (PARTITION BY normalized) AS chats
  FROM per_chat)
SELECT normalized, network_type, chat_id, first_seen, messages,
       CAST(row_number() OVER (PARTITION BY normalized ORDER BY first_seen, network_type NULLS FIRST, chat_id NULLS FIRST)
            AS INTEGER) AS adoption,
       (epoch_us(first_seen) - epoch_us(origin)) / 1000000.0 AS delay_seconds
FROM spread WHERE chats >= 2
"""
