"""Seeded text augmentation: synonym replacement and neighbor swaps.

Both make one variant per document. How many words change is
``k = min(10, max(1, ceil(0.3 * n)))`` for a document of ``n`` words. Choices
are ranked by a hash of (seed, document key, position), so the same seed
gives the same rows on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.text import split_words
from chatsieve.operators.joins import join_small

DEFAULT_SEED = 42
KEY = ["file", "line_no"]


def changes_allowed(n_words: Column) -> Column:
    """``min(10, max(1, ceil(0.3 n)))``."""
    return F.least(F.lit(10), F.greatest(F.lit(1), F.ceil(n_words * F.lit(0.3)))).cast("int")


def augment_synonyms(docs: DataFrame, synonyms: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One variant per document with up to k words replaced by synonyms.

    A candidate is a word whose lower-cased form has synonyms; the first k
    candidates by seeded hash are replaced, each by the synonym with the
    smallest seeded hash among those that differ from the word. Adds
    ``replaced``, the number of positions changed.
    """
    words = docs.select(*KEY, "text", split_words("text").alias("_words"))
    syns = synonyms.groupBy("word").agg(F.collect_set("synonym").alias("_syns"))
    # Each position row carries the word count, not the word array, so a long
    # document is not copied once per word.
    positions = words.select(*KEY, F.size("_words").alias("_n"), F.posexplode("_words").alias("_pos", "_word"))
    cand = join_small(positions.withColumn("word", F.lower("_word")), syns, "word", "inner")
    cand = cand.withColumn("_syns", F.filter("_syns", lambda s: s != F.col("_word"))).where(F.size("_syns") > 0)
    ranked_syn = F.array_sort(
        F.transform(
            "_syns",
            lambda s: F.struct(F.xxhash64(F.lit(seed), *[F.col(c) for c in KEY], F.col("_pos"), s).alias("h"), s.alias("s")),
        )
    )
    chosen = cand.select(
        *KEY,
        F.struct(
            F.xxhash64(F.lit(seed), *[F.col(c) for c in KEY], F.col("_pos")).alias("h"),
            F.col("_pos").alias("pos"),
            ranked_syn[0]["s"].alias("syn"),
        ).alias("_c"),
        changes_allowed(F.col("_n")).alias("_k"),
    )
    picks = chosen.groupBy(*KEY).agg(
        F.slice(F.array_sort(F.collect_list("_c")), 1, F.first("_k")).alias("_picks")
    )
    joined = words.join(picks, KEY, "left").withColumn(
        "_map",
        F.map_from_entries(
            F.transform(F.coalesce("_picks", F.array().cast("array<struct<h:bigint,pos:int,syn:string>>")), lambda p: F.struct(p["pos"], p["syn"]))
        ),
    )
    text = F.array_join(F.transform("_words", lambda w, i: F.coalesce(F.element_at("_map", i), w)), " ")
    return joined.select(*KEY, text.alias("text"), F.size("_map").cast("int").alias("replaced"))


def augment_swaps(docs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One variant per document with disjoint neighbor pairs swapped.

    Candidate pairs are the word positions (0, 1), (2, 3), ...; the first
    ``min(k, n // 2)`` by seeded hash are swapped, so every word moves at
    most one place and the multiset of words is unchanged. Row-local: no
    shuffle. Adds ``swaps``.
    """
    words = split_words("text")
    n = F.size(words)
    pairs = F.floor(n / 2).cast("int")
    s = F.least(changes_allowed(n), pairs)
    ranked = F.array_sort(
        F.transform(
            F.sequence(F.lit(0), F.greatest(pairs - 1, F.lit(0))),
            lambda j: F.struct(F.xxhash64(F.lit(seed), *[F.col(c) for c in KEY], j).alias("h"), j.alias("j")),
        )
    )
    base = docs.select(*KEY, words.alias("_w"), s.alias("swaps"), ranked.alias("_r"))
    base = base.withColumn(
        "_chosen", F.when(F.col("swaps") > 0, F.transform(F.slice("_r", 1, F.greatest("swaps", F.lit(1))), lambda r: r["j"])).otherwise(F.array().cast("array<int>"))
    )

    def swapped(w, i):
        pair = F.floor(i / 2).cast("int")
        partner = F.when(i % 2 == 0, i + 1).otherwise(i - 1)
        return F.when(F.array_contains(F.col("_chosen"), pair), F.col("_w")[partner]).otherwise(w)

    return base.select(*KEY, F.array_join(F.transform("_w", swapped), " ").alias("text"), F.col("swaps").cast("int"))


def augment_corpus(docs: DataFrame, synonyms: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Originals plus one synonym and one swap variant of each: 3N rows."""
    original = docs.select(*KEY, F.lit("original").alias("variant"), "text")
    syn = augment_synonyms(docs, synonyms, seed).select(*KEY, F.lit("synonym").alias("variant"), "text")
    swap = augment_swaps(docs, seed).select(*KEY, F.lit("swap").alias("variant"), "text")
    return original.unionByName(syn).unionByName(swap)
