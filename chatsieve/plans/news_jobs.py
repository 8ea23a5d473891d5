"""Jobs over scraped news channel posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import normalize_news_text as normalize_news_expr
from chatsieve.operators import news
from chatsieve.operators.profile import top_ngrams
from chatsieve.plans.common import materialize, read_table
from chatsieve.session import new_run_dir
from chatsieve.sources.corpus import write_line_corpus


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "channel_posts")


def normalize_news_text(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _posts(spark, data_dir).where(F.col("text").isNotNull()).select("text").distinct()
    return texts.select("text", normalize_news_expr("text").alias("normalized"))


def select_channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.select_channel_history(_posts(spark, data_dir))


def filter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.filter_posts(_posts(spark, data_dir))


def extract_channel_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable posts since the start date; one line corpus per channel, oldest first."""
    usable = materialize(news.usable_recent_posts(_posts(spark, data_dir)), "extract_channel_news", "usable")
    kept = materialize(news.ranked_posts(usable), "extract_channel_news")
    run = new_run_dir(spark, "extract_channel_news")
    rejects = write_line_corpus(
        kept.select(F.col("channel").alias("corpus"), "text", "posted_at", "post_id"),
        f"{run}/corpus",
        order=["posted_at", "post_id"],
    )
    rejects.write.parquet(f"{run}/rejected_texts")
    return kept


def channel_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.channel_post_volume(_posts(spark, data_dir))


def usable_post_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top n-grams of the distinct cleaned, usable posts since the start date."""
    docs = news.usable_recent_posts(_posts(spark, data_dir)).select("text").distinct()
    return top_ngrams(docs, "text")


# DuckDB SQL over the tables as views, stating the results above.

# Unicode white space and the emoji ranges, as in chatsieve.functions.text.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_EMOJI = r"[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}\x{2702}-\x{27B0}\x{24C2}-\x{1F251}]"
_NON_WS = "[^" + _WS[1:]

NEWS_CLEANING_SQL = f"""
WITH t0 AS (SELECT DISTINCT text AS src FROM channel_posts WHERE text IS NOT NULL),
t1 AS (SELECT src, CASE WHEN starts_with(src, '"') THEN substr(src, 2, greatest(length(src) - 3, 0)) ELSE src END AS x FROM t0),
t2 AS (SELECT src, regexp_replace(x, 'http{_NON_WS}*', '', 'g') AS x FROM t1),
t3 AS (SELECT src, replace(replace(x, chr(10), ''), '&nbsp;', '') AS x FROM t2),
t4 AS (SELECT src, replace(translate(x, chr(160) || chr(8203), '  '), '""', '"') AS x FROM t3),
t5 AS (SELECT src, replace(replace(x, '/', ''), '...', '') AS x FROM t4),
t6 AS (SELECT src, replace(replace(replace(replace(x, '[...]', ''), '[---]', ''), '[--]', ''), '[]', '') AS x FROM t5),
t7 AS (SELECT src, replace(translate(x, '[]()', ''), '**', '') AS x FROM t6),
t8 AS (SELECT src, replace(replace(regexp_replace(x, '  +', ' ', 'g'), 'підписатися', ''), 'UPD', '') AS x FROM t7),
t9 AS (SELECT src, regexp_replace(regexp_replace(x, '{_EMOJI}', '', 'g'), '^{_WS}+|{_WS}+$', '', 'g') AS x FROM t8)
SELECT src AS text, x AS normalized FROM t9
"""

_LATEST_POSTS_SQL = """
latest AS (
  SELECT channel, post_id, arg_max(struct_pack(posted_at := posted_at, text := text, views := views),
                struct_pack(f := fetched_at, v := coalesce(views, -1), t := coalesce(text, ''))) AS p
  FROM channel_posts GROUP BY channel, post_id),
posts AS (SELECT channel, post_id, p.posted_at AS posted_at, p.text AS text, p.views AS views FROM latest)
"""

CHANNEL_HISTORY_SQL = f"""
WITH {_LATEST_POSTS_SQL}
SELECT channel, post_id, posted_at,
       row_number() OVER (PARTITION BY channel ORDER BY posted_at, post_id) AS position, views, text
FROM posts WHERE posted_at > TIMESTAMPTZ '2022-02-24 00:00:00+00'
"""

_USABLE = """(x IS NOT NULL AND x <> '' AND length(x) - length(replace(x, ' ', '')) + 1 >= 8
  AND NOT contains(x, 'на банку') AND NOT contains(x, 'тривог') AND NOT contains(x, 'загроз'))"""

USABLE_POSTS_SQL = f"""
WITH n AS ({NEWS_CLEANING_SQL})
SELECT DISTINCT normalized AS text FROM n, LATERAL (SELECT normalized AS x) WHERE {_USABLE}
"""

CHANNEL_NEWS_SQL = f"""
WITH {_LATEST_POSTS_SQL},
n AS ({NEWS_CLEANING_SQL}),
kept AS (
  SELECT p.channel, p.post_id, p.posted_at, n.normalized AS x
  FROM posts p JOIN n ON p.text = n.text
  WHERE p.posted_at > TIMESTAMPTZ '2022-02-24 00:00:00+00')
SELECT channel, post_id, posted_at,
       row_number() OVER (PARTITION BY channel ORDER BY posted_at, post_id) AS position, x AS text
FROM kept WHERE {_USABLE}
"""

CHANNEL_MONTHLY_VOLUME_SQL = f"""
WITH {_LATEST_POSTS_SQL},
n AS ({NEWS_CLEANING_SQL})
SELECT p.channel, CAST(date_trunc('month', timezone('UTC', p.posted_at)) AS DATE) AS month,
       count(*) AS posts, count(p.text) AS with_text,
       count(*) FILTER (WHERE (SELECT {_USABLE} FROM (SELECT n.normalized AS x))) AS usable
FROM posts p LEFT JOIN n ON p.text = n.text
GROUP BY ALL
"""

USABLE_POST_NGRAMS_SQL = f"""
WITH docs AS (SELECT DISTINCT text FROM ({CHANNEL_NEWS_SQL})),
tokens AS (SELECT list_transform(regexp_extract_all(text, '[\\p{{L}}\\p{{Nd}}\\p{{M}}_]{{2,}}'), lambda t: lower(t)) AS toks FROM docs),
grams AS (
  SELECT r.n, unnest(list_transform(range(1, greatest(len(toks) - r.n + 2, 1)),
                                    lambda i: array_to_string(toks[i:i + r.n - 1], ' '))) AS gram
  FROM tokens, (SELECT range AS n FROM range(1, 5)) r),
counted AS (SELECT n, gram, count(*) AS count FROM grams GROUP BY n, gram),
ranked AS (SELECT n, row_number() OVER (PARTITION BY n ORDER BY count DESC, gram) AS rank, gram, count FROM counted)
SELECT CAST(n AS INTEGER) AS n, CAST(rank AS INTEGER) AS rank, gram, count FROM ranked WHERE rank <= 30
"""
