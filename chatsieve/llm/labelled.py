"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text, label`` of about ``most`` labelled documents of each label value at most.

    Chosen by a hash of the id, so the same documents every time. Rows without a
    label or text are left out. As its size is bounded, the chosen part of
    ``labels`` is broadcast.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label).alias("label")).where(F.col("id").isNotNull() & F.col("label").isNotNull())
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = F.lit(False)
    for value, count in sizes.items():
        part = int(1_000_000 * min(1.0, most / count))
        chosen = chosen | ((F.col("label") == value) & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < part))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") > 0)
    return rows.join(F.broadcast(known.where(chosen).distinct()), "id")
