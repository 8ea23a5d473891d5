"""Grades how toxic a text is, by cumulative-link ordinal regression.

The model knows grades 0 (clean), 1 and 2 (severe). One weight per feature and one
threshold per step between grades give the chance that a text is beyond each step:
``sigmoid(weights . features - threshold)``. The expected severity is their sum.

Features are the few words, and word beginnings, that toxic documents hold far more
often than others. Labels only tell toxic from clean, so the grades of the toxic
documents come from how many different ones of those features they hold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.batches import text_groups
from chatsieve.llm.labelled import labelled_sample

# Documents of each label that the model is fitted on, and its features, at most.
SAMPLE_DOCUMENTS = 6_000
FEATURES = 400
# How surely, in standard errors, a feature must go with toxic documents, and in how many of them.
LEAST_Z = 5.0
LEAST_TOXIC = 5
BEGINNINGS = (4, 5, 6, 7)
WORD = re.compile(r"[^\W\d_]+")
PENALTY = 1e-3


def text_features(text: str) -> Iterator[str]:
    """Each distinct word, and for each its first letters followed by ``*`` where it is longer."""
    for word in set(WORD.findall(text.lower())):
        yield word
        for size in BEGINNINGS:
            if len(word) > size:
                yield word[:size] + "*"


@dataclass
class SeverityModel:
    """``weights`` by feature and the ascending ``thresholds`` between grades."""

    features: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def vector(self, text: str) -> tuple[list[int], list[float]]:
        """Numbers of the features that a text has, and the logarithm of how many distinct words have each."""
        found = Counter(self.features[n] for n in text_features(text) if n in self.features)
        return list(found), [log2(1 + n) for n in found.values()]

    def beyond(self, text: str | None) -> np.ndarray:
        """The chance of a grade above 0, above 1, ..."""
        places, values = self.vector(text or "")
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[places] @ np.array(values, float), -500, 500)))


def fit_ordinal(rows: np.ndarray, grades: np.ndarray, steps: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model with the highest penalised likelihood, by gradient steps."""
    levels = int(grades.max(initial=0))
    weights, first, gaps = np.zeros(rows.shape[1]), 1.0, np.zeros(max(levels - 1, 0))
    moments = [np.zeros(len(weights) + 1 + len(gaps)) for _ in range(2)]
    for step in range(1, steps + 1):
        # Thresholds ascend because each is the last one plus an exponential.
        thresholds = first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
        ends = np.concatenate(([np.inf], -thresholds, [-np.inf]))
        score = rows @ weights
        upper, lower = (1 / (1 + np.exp(-np.clip(ends[grades + i] + score, -500, 500))) for i in (0, 1))
        chance = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_threshold = np.array([d_lower[grades == k - 1].sum() - d_upper[grades == k].sum() for k in range(1, levels + 1)])
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate((rows.T @ (d_upper - d_lower), later[:1], later[1:] * np.exp(gaps))) / len(rows)
        gradient[: len(weights)] -= PENALTY * weights
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.999 * moments[1] + 0.001 * gradient**2
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, first, gaps = weights + move[: len(weights)], first + move[len(weights)], gaps + move[len(weights) + 1 :]
    return weights, first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))


def toxic_features(sample: DataFrame) -> list[str]:
    """Features that go with ``label`` 1 in ``sample``, the surest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in text_groups(batches, "text"):
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[label].update(set(text_features(text)))
        # What no toxic text of this task has can still lower the standing of what others have.
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in seen)], names=["name", "clean", "toxic"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    counts = sample.select("text", "label").mapInArrow(run, "name string, clean long, toxic long").groupBy("name").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
    odds = F.log((F.col("t") + 0.5) / (sizes.get(1, 0) - F.col("t") + 0.5)) - F.log((F.col("c") + 0.5) / (sizes.get(0, 0) - F.col("c") + 0.5))
    z = odds / F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    surest = counts.where(F.col("t") >= LEAST_TOXIC).withColumn("z", z).where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "name")
    return [r.name for r in surest.limit(FEATURES).select("name").collect()]


def fit_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """A model from ``labels`` (``doc_id, toxic``) of up to ``SAMPLE_DOCUMENTS`` documents of each label.

    Repeated texts count once. Without both labels the model knows no features and
    every text is clean.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_DOCUMENTS).dropDuplicates(["text"])
    model = SeverityModel({n: i for i, n in enumerate(toxic_features(sample))}, np.zeros(0), np.array([10.0, 20.0]))
    if not model.features:
        return model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            places, values = zip(*map(model.vector, batch.column(0).to_pylist()), strict=True)
            columns = [batch.column(1), pa.array(places, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["label", "places", "amounts"])

    kind = sample.schema["label"].dataType.simpleString()
    rows = sample.select("text", "label").mapInArrow(run, f"label {kind}, places array<int>, amounts array<double>").collect()
    matrix = np.zeros((len(rows), len(model.features)))
    for i, row in enumerate(rows):
        matrix[i, row.places] = row.amounts
    toxic, found = np.array([r.label for r in rows]), matrix.sum(axis=1)
    severe = found > np.median(found[toxic == 1])
    model.weights, model.thresholds = fit_ordinal(matrix, np.where(toxic == 1, 1 + severe, 0))
    return model


def grade_toxicity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, severity, toxic`` for every row: the expected grade, and whether a grade above 0 is likelier than not.

    A null or empty text is graded as one without any features. Repeated rows give
    repeated results; other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            beyond = [shared.value.beyond(t) for t in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array([float(b.sum()) for b in beyond], pa.float64()), pa.array([bool(b[0] > 0.5) for b in beyond], pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "severity", "toxic"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, severity double, toxic boolean")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of every document, learned from the labelled ones."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return grade_toxicity(docs, fit_severity(docs, labels))
