"""Corpus profiling: sizes, length statistics, n-grams and term weights.

All statistics are computed with distributed aggregations. Quantiles are
exact: document lengths take few distinct values, and Spark's exact
``percentile`` keeps one counter per distinct value, so its state stays
small however many documents there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.text import n_chars, n_words, ngram_tokens, term_tokens

QUANTILES = (0.05, 0.5, 0.95)
MEASURES = ("chars", "words")
HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
TOP_NGRAMS = 30
NGRAM_SIZES = (1, 2, 3, 4)
TOP_TERMS = 100


def text_lengths(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_chars`` (code points) and ``n_words`` (non-blank runs)."""
    return docs.withColumn("n_chars", n_chars(text)).withColumn("n_words", n_words(text))


def _long_lengths(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per (document, measure): ``measure, value``."""
    return docs.where(F.col(text).isNotNull()).select(
        F.inline(
            F.array(
                F.struct(F.lit("chars").alias("measure"), n_chars(text).cast("double").alias("value")),
                F.struct(F.lit("words").alias("measure"), n_words(text).cast("double").alias("value")),
            )
        )
    )


def corpus_size(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row: ``n_docs``, documents whose text is not null."""
    return docs.agg(F.count(text).alias("n_docs"))


def class_balance(docs: DataFrame) -> DataFrame:
    """Documents per class label."""
    return docs.groupBy("target").agg(F.count(F.lit(1)).alias("n_docs"))


def length_quantiles(docs: DataFrame, text: str = "text", qs: Iterable[float] = QUANTILES) -> DataFrame:
    """Linearly interpolated quantiles of both length measures."""
    qs = list(qs)
    spark = docs.sparkSession
    lengths = _long_lengths(docs, text)
    stats = lengths.groupBy("measure").agg(F.percentile("value", qs).alias("_v"))
    rows = [(m, i, q) for m in MEASURES for i, q in enumerate(qs)]
    grid = spark.createDataFrame(rows, "measure string, _i int, q double")
    return grid.join(F.broadcast(stats), "measure", "left").select(
        "measure", "q", F.get(F.col("_v"), F.col("_i")).cast("double").alias("value")
    )


def length_histogram(docs: DataFrame, text: str = "text", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width density histogram of both length measures, empty bins included."""
    lengths = _long_lengths(docs, text)
    stats = lengths.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("_min"), F.max("value").alias("_max")
    )
    stats = stats.select(
        "measure",
        "n",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    )
    binned = lengths.join(F.broadcast(stats), "measure").select(
        "measure",
        F.least(
            F.floor((F.col("value") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))) + 1, F.lit(bins)
        ).cast("int").alias("bin"),
    )
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("measure", "n", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    return grid.join(counts, ["measure", "bin"], "left").select(
        "measure",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("n") * width)).alias("density"),
    )


def length_density(docs: DataFrame, text: str = "text", points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of both length measures on a 200-point grid.

    Bandwidth is Scott's rule, ``stddev_samp * n^(-1/5)``. The kernel sum
    runs over distinct lengths weighted by their counts.
    """
    lengths = _long_lengths(docs, text)
    counts = lengths.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("c"))
    stats = lengths.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    grid = stats.select(
        "measure",
        "n",
        "h",
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
        "lo",
        "hi",
    ).withColumn("x", F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo")) / (points - 1))
    # Every distinct length contributes to every grid point of its measure.
    contrib = counts.join(F.broadcast(grid.select("measure", "point", "x", "n", "h")), "measure").select(
        "measure",
        "point",
        "x",
        (
            F.col("c")
            * F.exp(-F.pow(F.col("x") - F.col("value"), 2) / (2 * F.col("h") * F.col("h")))
            / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
        ).alias("d"),
    )
    return contrib.groupBy("measure", "point", "x").agg(F.sum("d").alias("density"))


def normality_columns(n: Column, g: Column, b: Column) -> list[Column]:
    """D'Agostino-Pearson K^2 and its p-value from n, skewness g, kurtosis b.

    Skewness test after D'Agostino (1970) and kurtosis test after Anscombe
    and Glynn (1983), combined as in D'Agostino, Belanger and D'Agostino
    (1990). ``b`` is the (non-excess) population kurtosis.
    """
    n = n.cast("double")
    y = g * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2 * (beta2 - 1)) - 1
    delta = 1 / F.sqrt(F.log(F.sqrt(w2)))
    alpha = F.sqrt(2 / (w2 - 1))
    z1 = delta * F.asinh(y / alpha)
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b - e) / F.sqrt(var)
    sqrt_beta1 = (
        6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + F.sqrt(1 + 4.0 / (sqrt_beta1 * sqrt_beta1)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * F.sqrt(2 / (a - 4.0))
    term2 = F.when(denom == 0, F.lit(None).cast("double")).otherwise(
        F.signum((1 - 2 / a) / denom) * F.pow(F.abs((1 - 2 / a) / denom), 1 / 3.0)
    )
    z2 = (term1 - term2) / F.sqrt(2 / (9.0 * a))
    k2 = z1 * z1 + z2 * z2
    return [k2.alias("k2"), F.exp(-k2 / 2).alias("p_value")]


def _moments(values: DataFrame, value: str) -> DataFrame:
    """n, population skewness and kurtosis (null when n < 8 or constant)."""
    stats = values.agg(
        F.count(value).alias("n"),
        F.skewness(F.col(value).cast("double")).alias("_g"),
        F.kurtosis(F.col(value).cast("double")).alias("_ek"),
        F.var_pop(F.col(value).cast("double")).alias("_var"),
    )
    ok = (F.col("n") >= 8) & (F.col("_var") > 0)
    return stats.select(
        "n",
        F.when(ok, F.col("_g")).alias("skewness"),
        F.when(ok, F.col("_ek") + 3.0).alias("kurtosis"),
    )


def length_normality(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row: n, skewness, kurtosis, K^2 and p-value of word counts."""
    words = docs.where(F.col(text).isNotNull()).select(n_words(text).cast("double").alias("w"))
    m = _moments(words, "w")
    return m.select("n", "skewness", "kurtosis", *normality_columns(F.col("n"), F.col("skewness"), F.col("kurtosis")))


def profile_corpus(docs: DataFrame, text: str = "text") -> DataFrame:
    """One-row profile: count, length quantiles and word-count normality."""
    present = docs.where(F.col(text).isNotNull()).select(
        n_chars(text).alias("c"), n_words(text).cast("double").alias("w")
    )
    qs = list(QUANTILES)
    agg = present.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.percentile("c", qs).alias("_cq"),
        F.percentile("w", qs).alias("_wq"),
        F.skewness("w").alias("_g"),
        F.kurtosis("w").alias("_ek"),
        F.var_pop("w").alias("_var"),
    )
    ok = (F.col("n_docs") >= 8) & (F.col("_var") > 0)
    g = F.when(ok, F.col("_g"))
    b = F.when(ok, F.col("_ek") + 3.0)
    p = normality_columns(F.col("n_docs"), g, b)[1]
    return agg.select(
        "n_docs",
        *[F.get("_cq", i).cast("double").alias(f"chars_q{int(q * 100):02d}") for i, q in enumerate(qs)],
        *[F.get("_wq", i).cast("double").alias(f"words_q{int(q * 100):02d}") for i, q in enumerate(qs)],
        p.alias("words_normality_p"),
    )


def ngrams(tokens: Column, n: int) -> Column:
    """The n-grams of a token array, joined by single spaces, in order."""
    return F.when(
        F.size(tokens) >= n,
        F.transform(F.sequence(F.lit(1), F.size(tokens) - n + 1), lambda i: F.array_join(F.slice(tokens, i, n), " ")),
    ).otherwise(F.array().cast("array<string>"))


def _tagged_ngrams(tokens: Column, n: int) -> Column:
    """Array of ``(n, gram)`` structs for one n-gram size."""
    return F.transform(ngrams(tokens, n), lambda g: F.struct(F.lit(n).alias("n"), g.alias("gram")))


def top_ngrams(docs: DataFrame, text: str = "text", k: int = TOP_NGRAMS, sizes: Iterable[int] = NGRAM_SIZES) -> DataFrame:
    """The ``k`` most frequent n-grams for each n, ties by gram ascending.

    Counts are occurrences over all documents. The per-n top-k uses a
    window limit that Spark applies partially before the shuffle, so only
    k candidates per partition travel to the final ranking.
    """
    toks = docs.where(F.col(text).isNotNull()).select(ngram_tokens(text).alias("_t"))
    grams = toks.select(F.inline(F.flatten(F.array(*[_tagged_ngrams(F.col("_t"), n) for n in sizes]))))
    counts = grams.groupBy("n", "gram").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("n").orderBy(F.desc("count"), F.asc("gram"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col("n").cast("int"), F.col("rank").cast("int"), "gram", "count")
    )


def term_counts(docs: DataFrame, stop_words: Iterable[str], text: str = "text", group: list[str] | None = None) -> DataFrame:
    """Word-cloud term counts with possessives stripped and plurals folded."""
    group = group or []
    stop = sorted(set(stop_words))
    toks = docs.where(F.col(text).isNotNull()).select(*group, F.explode(term_tokens(text)).alias("_t"))
    terms = toks.select(*group, F.lower(F.regexp_replace("_t", "'s$", "")).alias("term"))
    terms = terms.where(~F.col("term").rlike(r"^\p{Nd}+$") & (F.col("term") != ""))
    if stop:
        terms = terms.where(~F.col("term").isin(stop))
    counts = terms.groupBy(*group, "term").agg(F.count(F.lit(1)).alias("count"))
    # A plural "ws" (not ending in "ss") folds into "w" when "w" occurs:
    # both share the key "w", so one regroup by key does the folding.
    plural = F.col("term").endswith("s") & ~F.col("term").endswith("ss") & (F.char_length("term") > 1)
    keyed = counts.withColumn(
        "_key", F.when(plural, F.expr("substr(term, 1, char_length(term) - 1)")).otherwise(F.col("term"))
    )
    is_base = F.col("term") == F.col("_key")
    folded = keyed.groupBy(*group, "_key").agg(
        F.sum(F.when(is_base, F.col("count"))).alias("_base"),
        F.sum(F.when(~is_base, F.col("count"))).alias("_plural"),
    )
    return folded.select(
        *group,
        F.when(F.col("_base").isNotNull(), F.col("_key")).otherwise(F.concat("_key", F.lit("s"))).alias("term"),
        (F.coalesce("_base", F.lit(0)) + F.coalesce("_plural", F.lit(0))).alias("count"),
    )


def top_terms(docs: DataFrame, stop_words: Iterable[str], text: str = "text", k: int = TOP_TERMS, group: list[str] | None = None) -> DataFrame:
    """The ``k`` heaviest terms (per group), weight relative to the top count."""
    group = group or []
    counts = term_counts(docs, stop_words, text, group)
    order = [F.desc("count"), F.asc("term")]
    if not group:
        # A global top-k: each partition keeps its k best, then one merge.
        counts = counts.orderBy(*order).limit(k)
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = F.max("count").over(Window.partitionBy(*group))
    return ranked.select(
        *group, F.col("rank").cast("int"), "term", "count", (F.col("count") / top).alias("weight")
    )
