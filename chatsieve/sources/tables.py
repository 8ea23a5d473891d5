"""Reading the project's Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatsieve.sources.topic import Topic

TABLES = (
    "raw_messages",
    "chat_updates",
    "channel_posts",
    "dump_lines",
    "corpus_lines",
    "corpora",
    "translation_progress",
    "translation_memory",
    "word_lists",
    "glossary",
    "synonyms",
    "model_weights",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_topic(data_dir: str) -> Topic:
    """The archived raw message topic inside a data folder.

    The table may be one file or a folder of part files; a stream can only list
    the former by a pattern.
    """
    return Topic(path=f"{data_dir.rstrip('/')}/raw_messages.parquet*")


def word_list(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Words of one list of ``word_lists`` (for example ``stop_en``)."""
    wl = read_table(spark, data_dir, "word_lists")
    return wl.where(wl["list"] == name).select("language", "word")


def language_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(language, word)`` rows of every ``lang_*`` list."""
    wl = read_table(spark, data_dir, "word_lists")
    return wl.where(wl["list"].startswith("lang_")).select("language", "word").distinct()
