"""News channel posts: latest fetch per post, history selection, usability."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.text import normalize_news_text
from chatsieve.functions.time import utc_month

# Posts from this instant on are the history of interest (UTC).
HISTORY_START = dt.datetime(2022, 2, 24, tzinfo=dt.timezone.utc)
# A usable post splits into at least this many pieces on single spaces.
MIN_PIECES = 8
# Case-sensitive substrings that mark alarm or fundraising posts: "to the
# bank card", "alarm" (stem) and "threat" (stem).
BLOCKED_PHRASES = ("на банку", "тривог", "загроз")


def latest_posts(posts: DataFrame) -> DataFrame:
    """One row per (channel, post_id): the most recently fetched copy.

    Copies fetched at the same instant are identical; should they differ,
    the one with more views, then the greater text, is kept.
    """
    order = F.struct("fetched_at", F.coalesce("views", F.lit(-1)), F.coalesce("text", F.lit("")))
    latest = F.max_by(F.struct("posted_at", "text", "views", "fetched_at"), order)
    return posts.groupBy("channel", "post_id").agg(latest.alias("_p")).select("channel", "post_id", "_p.*")


def position_within(df: DataFrame, group: str, block: Column, order: list[str | Column], out: str = "position") -> DataFrame:
    """Adds the 1-based rank of each row in its ``group`` by ``order``.

    ``block`` must be a coarse, order-preserving bucket of the first order
    column (for example the day). Ranks are computed within (group, block)
    and offset by the sizes of earlier blocks, so a very large group is
    still ranked by many tasks rather than one.
    """
    with_blk = df.withColumn("_blk", block)
    sizes = with_blk.groupBy(group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    w_blocks = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_blk", F.coalesce(F.sum("_n").over(w_blocks), F.lit(0)).alias("_off"))
    w_rows = Window.partitionBy(group, "_blk").orderBy(*order)
    return (
        with_blk.join(offsets, [group, "_blk"], "inner")
        .withColumn(out, (F.col("_off") + F.row_number().over(w_rows)).cast("long"))
        .drop("_blk", "_off")
    )


def usable_text(text: Column, min_pieces: int = MIN_PIECES, blocked=BLOCKED_PHRASES) -> Column:
    """True for a cleaned post long enough and free of blocked phrases.

    Length is counted in pieces between single spaces, empty pieces
    included, as the number of spaces plus one.
    """
    pieces = F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    ok = text.isNotNull() & (text != "") & (pieces >= min_pieces)
    for phrase in blocked:
        ok = ok & ~text.contains(phrase)
    return ok


def select_channel_history(posts: DataFrame, start: dt.datetime = HISTORY_START) -> DataFrame:
    """Each channel's posts after ``start``, latest fetch, ranked oldest first."""
    recent = latest_posts(posts).where(F.col("posted_at") > F.lit(start))
    ranked = position_within(recent, "channel", F.date_trunc("day", "posted_at"), ["posted_at", "post_id"])
    return ranked.select("channel", "post_id", "posted_at", "position", "views", "text")


def filter_posts(texts: DataFrame, column: str = "text") -> DataFrame:
    """Distinct cleaned post texts that are usable as training text."""
    cleaned = texts.where(F.col(column).isNotNull()).select(normalize_news_text(column).alias("text"))
    return cleaned.where(usable_text(F.col("text"))).distinct()


def usable_recent_posts(posts: DataFrame, start: dt.datetime = HISTORY_START) -> DataFrame:
    """Latest fetch of each post since ``start``, cleaned, kept when usable."""
    recent = latest_posts(posts).where(F.col("posted_at") > F.lit(start))
    return recent.withColumn("text", normalize_news_text("text")).where(usable_text(F.col("text")))


def ranked_posts(usable: DataFrame) -> DataFrame:
    """Posts ranked oldest first per channel. Reads them twice, so callers pass a stored table."""
    ranked = position_within(usable, "channel", F.date_trunc("day", "posted_at"), ["posted_at", "post_id"])
    return ranked.select("channel", "post_id", "posted_at", "position", "text")


def channel_post_volume(posts: DataFrame) -> DataFrame:
    """Posts per channel and month: all, with text, and usable."""
    latest = latest_posts(posts)
    usable = usable_text(normalize_news_text("text"))
    return (
        latest.withColumn("month", utc_month("posted_at"))
        .groupBy("channel", "month")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count("text").alias("with_text"),
            F.count(F.when(usable, 1)).alias("usable"),
        )
    )
