"""Language identification by word lists, and routing to English renderings.

Language identification counts each text's tokens found in per-language
word lists. Small lists are inlined as hash-set tests, so the work is a
narrow projection (no shuffle, usable inside a stream); large lists use an
explode-join-aggregate plan keyed by the caller's row key.

Translation is a lookup, not machine translation: a translation memory of
earlier renderings first, then a word-by-word glossary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.text import count_in_set, language_tokens, split_words
from chatsieve.operators.joins import join_small, small_table
from chatsieve.session import INLINE_MAX_WORDS, row_count_at_most

UNDETERMINED = "und"
ENGLISH = "en"


def lexicon_words(lexicon: DataFrame, limit: int = INLINE_MAX_WORDS * 10) -> dict[str, list[str]] | None:
    """``{language: words}`` of a small lexicon, or None when it is large."""
    if not row_count_at_most(lexicon, limit):
        return None
    words: dict[str, list[str]] = defaultdict(list)
    for row in lexicon.select("language", "word").distinct().collect():
        words[row["language"]].append(row["word"])
    return {lang: sorted(ws) for lang, ws in sorted(words.items())}


def language_of(text: Column, words_by_language: dict[str, list[str]]) -> Column:
    """Struct with ``language`` and ``hits`` for a text, given inlined word lists.

    ``hits`` counts tokens (repeats included) in a language's list; the most
    hits wins, ties go to the alphabetically lowest code and no hits gives
    ``und`` with 0.
    """
    every_word = sorted({w for words in words_by_language.values() for w in words})

    def best(tokens: Column) -> Column:
        # Compared field by field: hits, then rank.
        found = [(F.lit(0), 1, UNDETERMINED)]
        found += [(count_in_set(tokens, words).cast("int"), -i, lang) for i, (lang, words) in enumerate(sorted(words_by_language.items()))]
        ranked = [F.struct(hits.alias("hits"), F.lit(rank).alias("rank"), F.lit(lang).alias("language")) for hits, rank, lang in found]
        return F.greatest(*ranked, ranked[0])

    # As the element of an array, the listed words of a text are looked for once and not again for every language.
    listed = F.filter(language_tokens(text), lambda t: t.isin(every_word))
    return F.transform(F.array(listed), best)[0]


def detect_language(
    df: DataFrame,
    lexicon: DataFrame,
    text: str = "text",
    key: list[str] | None = None,
    inline_limit: int = INLINE_MAX_WORDS * 10,
) -> DataFrame:
    """Adds ``language`` and ``hits`` to every row of ``df``.

    Lexicons of at most ``inline_limit`` rows are inlined (a projection, no
    shuffle). Larger ones go through an explode-join-aggregate keyed by
    ``key``, the columns that identify a row; without one, a 128-bit hash
    of the text is the key, so tokens never carry the whole text.
    """
    words = lexicon_words(lexicon, inline_limit)
    if words is not None:
        lang = language_of(F.col(text), words)
        return df.withColumn("_lang", lang).withColumn("language", F.col("_lang.language")).withColumn(
            "hits", F.col("_lang.hits")
        ).drop("_lang")
    hashed = key is None
    if hashed:
        df = df.withColumns({"_k1": F.xxhash64(text), "_k2": F.xxhash64(F.lit("language"), text)})
        key = ["_k1", "_k2"]
    tokens = df.select(*key, F.explode(language_tokens(F.col(text))).alias("word"))
    hits = (
        join_small(tokens, lexicon.select("language", "word").distinct(), "word", "inner")
        .groupBy(*key, "language")
        .agg(F.count(F.lit(1)).cast("int").alias("hits"))
    )
    # Most hits wins; ties go to the lowest code (min of the negated count
    # first, then of the language).
    winner = (
        hits.groupBy(*key)
        .agg(F.min(F.struct(F.negative("hits").alias("neg"), F.col("language"))).alias("_w"))
        .select(*key, F.col("_w.language").alias("language"), F.negative("_w.neg").cast("int").alias("hits"))
    )
    out = (
        df.join(winner, key, "left")
        .withColumn("language", F.coalesce("language", F.lit(UNDETERMINED)))
        .withColumn("hits", F.coalesce("hits", F.lit(0)))
    )
    return out.drop("_k1", "_k2") if hashed else out


def best_memory(memory: DataFrame) -> DataFrame:
    """One translation per (language, text): latest, then the smallest text."""
    pick = F.min_by("translation", F.struct(F.negative(F.unix_micros("translated_at")), F.col("translation")))
    return memory.groupBy("language", "text").agg(pick.alias("translation"))


def pair_key(text: str = "text") -> list[Column]:
    """128 hash bits that stand for a (language, text) pair."""
    return [F.xxhash64("language", text).alias("_k1"), F.xxhash64(F.lit("pair"), "language", text).alias("_k2")]


def glossary_rendering(text: str, glossary: DataFrame) -> Column | None:
    """``text`` with the words that the glossary has for its ``language`` replaced.

    The column is null where no word is replaced. Returns None if the glossary is too large to copy.
    """
    rows = small_table(glossary.select("language", "word", "translation").where("translation IS NOT NULL"))
    if rows is None:
        return None
    words: dict[str, dict[str, str]] = defaultdict(dict)
    for language, word, translation in rows:
        words[language].setdefault(word, translation)
    shared = glossary.sparkSession.sparkContext.broadcast(dict(words))

    def rendered(language: str, text: str | None, lowered: str | None) -> str | None:
        own = shared.value.get(language)
        if own is None or text is None:
            return None
        found = [own.get(w) for w in lowered.split()]
        if not any(f is not None for f in found):
            return None
        return " ".join([w if f is None else f for w, f in zip(text.split(), found, strict=True)])

    @F.pandas_udf("string")
    def glossed(languages: pd.Series, texts: pd.Series, lowered: pd.Series) -> pd.Series:
        return pd.Series(list(map(rendered, languages, texts, lowered)), dtype=object)

    return glossed("language", text, F.lower(text))


def render_rows(rows: DataFrame, memory: DataFrame, glossary: DataFrame, text: str = "text") -> DataFrame | None:
    """Adds the English ``translation`` of ``text`` and its ``status`` to rows with a ``language``.

    Rows meet the translation memory by a 128-bit key of language and text, and each
    task looks words up in its own copy of the glossary. Returns None if the glossary is too large for that.
    """
    glossed = glossary_rendering("_unknown", glossary)
    if glossed is None:
        return None
    best = best_memory(memory).select(*pair_key(), F.col("translation").alias("_memory"))
    joined = rows.withColumns({"_k1": pair_key(text)[0], "_k2": pair_key(text)[1]}).join(best, ["_k1", "_k2"], "left")
    english = F.col("language") == ENGLISH
    unknown = joined.withColumn("_unknown", F.when(~english & F.col("_memory").isNull(), F.col(text)))
    found = unknown.withColumn("_glossed", glossed)
    status = (
        F.when(english, F.lit("english"))
        .when(F.col("_memory").isNotNull(), F.lit("memory"))
        .when(F.col("_glossed").isNotNull(), F.lit("glossary"))
        .when(F.col(text).isNotNull(), F.lit("none"))
    )
    translation = F.when(english, F.col(text)).otherwise(F.coalesce("_memory", "_glossed", text))
    return found.select(*rows.columns, translation.alias("translation"), status.alias("status"))


def translate_pairs(pairs: DataFrame, memory: DataFrame, glossary: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """English renderings of distinct ``(language, text)`` pairs, with the columns of their :func:`pair_key` in ``keep``.

    ``status`` is ``english`` (passed through), ``memory``, ``glossary`` or
    ``none`` (text kept as it is).

    The pairs are read once. With a large glossary, after the memory join each pair becomes one
    array: a header element holding its text and remembered translation,
    followed, only when the glossary is still needed, by its words. The
    arrays are exploded, the words meet the glossary in a size-checked
    join, and one aggregation on a 128-bit hash of the pair rebuilds the
    renderings. A text is copied once, not once per word, so long texts do
    not multiply the shuffle.
    """
    distinct = pairs.select("language", "text").distinct()
    rendered = render_rows(distinct.where("text IS NOT NULL"), memory, glossary)
    if rendered is not None:
        return rendered.select(*[k for k in pair_key() if keep], "language", "text", "translation", "status")
    remembered = distinct.join(best_memory(memory), ["language", "text"], "left")
    needs_glossary = (F.col("language") != ENGLISH) & F.col("translation").isNull()
    header = F.struct(F.lit(-1).alias("pos"), F.col("text").alias("word"), F.col("translation").alias("memory"))
    words = F.transform(
        split_words("text"),
        lambda w, i: F.struct(i.alias("pos"), w.alias("word"), F.lit(None).cast("string").alias("memory")),
    )
    items = F.when(needs_glossary, F.concat(F.array(header), words)).otherwise(F.array(header))
    flat = remembered.select(
        "language",
        *pair_key(),
        F.explode(items).alias("_it"),
    ).select("language", "_k1", "_k2", "_it.pos", "_it.word", "_it.memory")
    gl = glossary.select(
        "language", F.col("word").alias("_lower"), F.col("translation").alias("_tr")
    ).dropDuplicates(["language", "_lower"])
    is_word = F.col("pos") >= 0
    matched = join_small(flat.withColumn("_lower", F.when(is_word, F.lower("word"))), gl, ["language", "_lower"], "left")
    rebuilt = matched.groupBy("_k1", "_k2").agg(
        F.first("language").alias("language"),
        F.first(F.when(~is_word, F.col("word")), ignorenulls=True).alias("text"),
        F.first("memory", ignorenulls=True).alias("_memory"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.when(is_word, F.struct("pos", F.coalesce("_tr", "word").alias("_w"))))),
                lambda w: w["_w"],
            ),
            " ",
        ).alias("_glossed"),
        F.count("_tr").alias("_replaced"),
    )
    status = (
        F.when(F.col("language") == ENGLISH, F.lit("english"))
        .when(F.col("_memory").isNotNull(), F.lit("memory"))
        .when(F.col("_replaced") > 0, F.lit("glossary"))
        .otherwise(F.lit("none"))
    )
    translation = (
        F.when(F.col("language") == ENGLISH, F.col("text"))
        .when(F.col("_memory").isNotNull(), F.col("_memory"))
        .when(F.col("_replaced") > 0, F.col("_glossed"))
        .otherwise(F.col("text"))
    )
    return rebuilt.select(*keep, "language", "text", translation.alias("translation"), status.alias("status"))


def translate_messages(messages: DataFrame, memory: DataFrame, glossary: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``original_text``, the English ``text`` and ``translation_status``.

    With a large glossary, distinct (language, text) pairs are translated once and joined back.
    """
    rendered = render_rows(messages, memory, glossary, text)
    if rendered is not None:
        named = rendered.withColumn("original_text", F.col(text)).withColumn(text, F.col("translation"))
        return named.withColumnRenamed("status", "translation_status").drop("translation")
    pairs = messages.select("language", F.col(text).alias("text"))
    done = translate_pairs(pairs, memory, glossary, keep=["_k1", "_k2"]).drop("language", "text")
    joined = messages.select("*", *pair_key(text)).join(done, ["_k1", "_k2"], "left")
    return (
        joined.withColumn("original_text", F.col(text))
        .withColumn(text, F.coalesce("translation", text))
        .withColumnRenamed("status", "translation_status")
        .drop("_k1", "_k2", "translation")
    )


def translate_lines_from_memory(lines: DataFrame, memory: DataFrame, language: str) -> DataFrame:
    """Memory lookups for corpus lines of one source language.

    The lookup key is the line with outer white space removed, matched
    exactly. Adds ``translation`` (null when missing) and ``status``.
    """
    from chatsieve.sources.corpus import strip_outer_ws

    best = best_memory(memory.where(F.col("language") == language)).select(
        F.col("text").alias("_key"), "translation"
    )
    keyed = lines.withColumn("_key", strip_outer_ws("source" if "source" in lines.columns else "text"))
    return (
        keyed.join(best, "_key", "left")
        .withColumn("status", F.when(F.col("translation").isNotNull(), "memory").otherwise("none"))
        .drop("_key")
    )
