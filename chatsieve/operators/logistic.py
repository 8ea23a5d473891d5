"""Logistic regression on sparse vectors that reaches its optimum in few passes over the data.

The penalty is on the weights of raw counts, whose scales differ by orders of
magnitude. Steps along the gradient then need about a thousand passes, each of which
sends a vector as long as the vocabulary to the driver. Newton steps do not depend on
scales: each solves for its direction by conjugate gradients, preconditioned with the
diagonal of the Hessian. Of every pass only the summed vector reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

# The gradient's norm at which to stop; over the penalty, it bounds the distance to the optimum.
GRADIENT_NORM = 1e-8
MOST_STEPS = 100
# Vectors are summed up in parts of this length, so that no task adds up whole ones.
PART = 1 << 16
BLOCK_ROWS = 4096

# Labels, row and column of every entry, its value.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _blocks(rows: Iterator) -> Iterator[Block]:
    """Rows of ``(label, vector)`` as blocks of arrays. Column 0 is the intercept's."""
    held: list = []

    def packed() -> Block:
        sizes = [len(v.indices) + 1 for _, v in held]
        columns = np.concatenate([np.append(0, v.indices + 1) for _, v in held]).astype(np.int32)
        values = np.concatenate([np.append(1.0, v.values) for _, v in held])
        return np.array([y for y, _ in held], float), np.repeat(np.arange(len(held), dtype=np.int32), sizes), columns, values

    for label, vector in rows:
        held.append((label, vector))
        if len(held) == BLOCK_ROWS:
            yield packed()
            held = []
    if held:
        yield packed()


def _summed(blocks: RDD, length: int, each: Callable[[Block], np.ndarray]) -> np.ndarray:
    """The sum of the vectors of all blocks."""

    def parts(own: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
        total = np.zeros(length)
        for block in own:
            total += each(block)
        return ((i, total[i : i + PART]) for i in range(0, length, PART))

    out = np.zeros(length)
    for start, part in blocks.mapPartitions(parts).reduceByKey(np.add, -(-length // PART)).collect():
        out[start : start + PART] = part
    return out


def _margins(block: Block, weights: np.ndarray) -> np.ndarray:
    labels, rows, columns, values = block
    return np.bincount(rows, values * weights[columns], len(labels))


def _probabilities(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _optimum(blocks: RDD, width: int, penalty: float) -> np.ndarray:
    """Intercept and weights of least mean log loss plus ``penalty / 2`` times the sum of squared weights."""
    context = blocks.context
    count, positive = blocks.map(lambda b: np.array([len(b[0]), b[0].sum()])).fold(np.zeros(2), np.add)
    if not count:
        raise ValueError("there are no documents to learn from")
    weights = np.zeros(width)
    if positive in (0, count):  # a single class
        weights[0] = np.inf if positive else -np.inf
        return weights
    weights[0] = np.log(positive / (count - positive))
    ridge = np.full(width, penalty)
    ridge[0] = 0

    def at(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Objective, gradient and the Hessian's diagonal."""
        shared = context.broadcast(point)

        def each(block: Block) -> np.ndarray:
            labels, rows, columns, values = block
            margins = _margins(block, shared.value)
            p = _probabilities(margins)
            gradient = np.bincount(columns, values * (p - labels)[rows], width)
            diagonal = np.bincount(columns, values * values * (p * (1 - p))[rows], width)
            return np.concatenate([[np.sum(np.logaddexp(0, margins) - labels * margins)], gradient, diagonal])

        total = _summed(blocks, 2 * width + 1, each) / count
        shared.unpersist()
        return total[0] + ridge @ (point * point) / 2, total[1 : width + 1] + ridge * point, total[width + 1 :] + ridge

    def curvature(point: np.ndarray, direction: np.ndarray) -> np.ndarray:
        """The Hessian times ``direction``."""
        shared = context.broadcast((point, direction))

        def each(block: Block) -> np.ndarray:
            p = _probabilities(_margins(block, shared.value[0]))
            along = p * (1 - p) * _margins(block, shared.value[1])
            return np.bincount(block[2], block[3] * along[block[1]], width)

        total = _summed(blocks, width, each) / count
        shared.unpersist()
        return total + ridge * direction

    loss, gradient, diagonal = at(weights)
    for _ in range(MOST_STEPS):
        norm = np.linalg.norm(gradient)
        if norm <= GRADIENT_NORM:
            break
        # Far from the optimum a rough direction will do.
        enough = max(min(0.1, norm**0.5) * norm, GRADIENT_NORM / 2)
        step, rest = np.zeros(width), -gradient
        scaled = rest / diagonal
        direction, size = scaled, rest @ scaled
        while np.linalg.norm(rest) > enough:
            bent = curvature(weights, direction)
            length = size / (direction @ bent)
            step, rest = step + length * direction, rest - length * bent
            scaled = rest / diagonal
            size, before = rest @ scaled, size
            direction = scaled + size / before * direction
        share = 1.0
        while True:
            new = at(weights + share * step)
            # Close to the optimum the loss no longer changes in its last digits, but the gradient does.
            if new[0] <= loss + 1e-4 * share * (gradient @ step) or np.linalg.norm(new[1]) < norm / 2 or share < 1e-6:
                break
            share /= 2
        weights = weights + share * step
        loss, gradient, diagonal = new
    return weights


def fit_logistic(examples: DataFrame, width: int, penalty: float) -> LogisticRegressionModel:
    """Fits the labels (0 or 1) of ``examples`` by their sparse ``features`` of length ``width``; the intercept is not penalized."""
    blocks = examples.select("label", "features").rdd.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = _optimum(blocks, width + 1, penalty)
    finally:
        blocks.unpersist()
    return LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel", "logistic_regression", Vectors.dense(found[1:]), float(found[0])
    )
