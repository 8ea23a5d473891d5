"""The classifier's fit: exact, and in few passes over the documents."""

import numpy as np
from pyspark.sql import functions as F

from chatsieve.operators.model import L2_PENALTY
from chatsieve.plans.model_jobs import fit_weights


def test_the_fit_reaches_the_optimum_in_few_passes(spark):
    # Made-up texts: some words stand in all of them many times, others in one or two.
    draw = np.random.default_rng(7)
    texts = [" ".join(f"w{int(k)}" for k in draw.zipf(1.5, 12) if k < 5000) + " end" for _ in range(3000)]
    targets = [int(("w3" in t.split()) ^ (draw.random() < 0.2)) for t in texts]
    docs = spark.createDataFrame(list(zip(texts, targets, strict=True)), "text string, target int").repartition(4, F.col("text"))
    context = spark.sparkContext
    context.setJobGroup("fit", "counts the jobs of a fit")
    try:
        weights = {r.term: r.weight for r in fit_weights(docs).collect()}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("fit")) < 100

    terms = sorted(set(weights) - {"<bias>"})
    place = {t: i for i, t in enumerate(terms)}
    counts = np.zeros((len(texts), len(terms)))
    for row, text in enumerate(texts):
        for word in text.split():
            counts[row, place[word]] += 1
    fitted = np.array([weights[t] for t in terms])
    missed = 1 / (1 + np.exp(-(counts @ fitted + weights["<bias>"]))) - np.array(targets)
    assert np.abs(counts.T @ missed / len(texts) + L2_PENALTY * fitted).max() < 1e-7 and abs(missed.mean()) < 1e-7
