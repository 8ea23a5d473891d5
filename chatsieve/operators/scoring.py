"""Scoring texts with a linear term-weight model.

The model is a table ``(term, weight)`` with the intercept under the term
``<bias>``. A text's score is the bias plus the weights of its
white-space-separated tokens (repeats counted); the probability is the
logistic of the score. Every task looks tokens up in its own copy of the weight
table, so texts are neither taken apart into rows nor shuffled. A table that is too
large for that (checked) meets the tokens in a join.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.text import split_words
from chatsieve.operators.joins import join_small, small_table

BIAS_TERM = "<bias>"
THRESHOLD = 0.5


def bias_of(weights: DataFrame) -> float:
    """The intercept stored under ``<bias>`` (0 when absent)."""
    rows = weights.where(F.col("term") == BIAS_TERM).select("weight").limit(2).collect()
    if len(rows) > 1:
        raise ValueError("the weight table holds more than one <bias> row")
    return float(rows[0][0]) if rows else 0.0


def text_key(text: Column | str) -> list[Column]:
    """A compact 128-bit key for a text (two independent 64-bit hashes)."""
    col = F.col(text) if isinstance(text, str) else text
    return [F.xxhash64(col).alias("_k1"), F.xxhash64(F.lit("chatsieve"), col).alias("_k2")]


def probability_columns(z: Column) -> list[Column]:
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return [
        p.alias("probability"),
        F.bround(p, 3).alias("propaganda"),
        (p > F.lit(THRESHOLD)).alias("is_propaganda"),
    ]


def known_weights_sum(text: Column | str, weights: DataFrame) -> Column | None:
    """The summed weights of a text's tokens, bias included, or None if the weight table is too large to copy."""
    rows = small_table(weights.select("term", "weight").where("weight IS NOT NULL"))
    if rows is None:
        return None
    known: dict[str, float] = {}
    for term, weight in rows:
        known[term] = known.get(term, 0.0) + weight
    bias = known.pop(BIAS_TERM, 0.0)
    shared = weights.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf("double")
    def summed(texts: pd.Series) -> pd.Series:
        own = shared.value
        # White space is what split_words takes for it.
        return pd.Series([sum([own[t] for t in (text or "").split() if t in own], 0.0) for text in texts], dtype="float64")

    return F.lit(bias) + summed(text)


def score_distinct_texts(texts: DataFrame, weights: DataFrame, text: str = "text") -> DataFrame:
    """``text, probability, propaganda, is_propaganda`` for each distinct text.

    ``propaganda`` is the probability rounded half to even to 3 decimals;
    ``is_propaganda`` compares the unrounded probability with 0.5.
    """
    distinct = texts.select(F.col(text).alias("text")).where(F.col("text").isNotNull()).distinct()
    return score_keyed_rows(distinct.select("text", *text_key("text")), weights, ["_k1", "_k2"]).drop("_k1", "_k2")


def score_texts(df: DataFrame, weights: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``probability``, ``propaganda`` and ``is_propaganda`` to each row.

    Distinct texts are scored once and joined back on the text.
    """
    scores = score_distinct_texts(df.select(text), weights, text).withColumnRenamed("text", text)
    return df.join(scores, text, "left")


def score_keyed_rows(df: DataFrame, weights: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """Adds ``probability``, ``propaganda`` and ``is_propaganda`` to rows with a unique ``key``.

    With a large weight table each row becomes one array whose header element
    carries the whole row and whose other elements are the tokens of
    ``text``; tokens meet the weight table in a join and one
    aggregation on ``key`` sums their weights and restores the row. So the input is
    read once either way.
    """
    bias = bias_of(weights)
    known = known_weights_sum(text, weights)
    if known is not None:
        return df.select("*", *probability_columns(known))
    terms = weights.where(F.col("term") != BIAS_TERM).select(F.col("term").alias("_term"), "weight")
    row = F.struct(*[F.col(c) for c in df.columns])
    row_type = df.select(row.alias("r")).schema["r"].dataType.simpleString()
    header = F.array(F.struct(F.lit(None).cast("string").alias("tok"), row.alias("row")))
    tokens = F.transform(
        split_words(text), lambda t: F.struct(t.alias("tok"), F.lit(None).cast(row_type).alias("row"))
    )
    flat = df.select(*[F.col(k).alias(f"_key_{k}") for k in key], F.explode(F.concat(header, tokens)).alias("_it"))
    matched = join_small(flat.withColumn("_term", F.col("_it.tok")), terms, "_term", "left")
    sums = matched.groupBy(*[f"_key_{k}" for k in key]).agg(
        F.first("_it.row", ignorenulls=True).alias("_row"), F.sum("weight").alias("_z")
    )
    z = F.lit(bias) + F.coalesce(F.col("_z"), F.lit(0.0))
    return sums.select("_row.*", *probability_columns(z))
