"""Promotion of scorers, training from sources, and checks on texts with a known label."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from chatsieve.functions.text import normalize_message_text
from chatsieve.operators import dense
from chatsieve.plans import corpus_jobs, model_jobs, report_jobs, stream_jobs
from chatsieve.streaming import sinks


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_the_better_scorer_is_put_into_use(spark, folder, tmp_path):
    docs = model_jobs.split_documents(spark, folder).cache()
    path = f"{tmp_path}/weights"
    # A made-up scorer that flags everything.
    sinks.write_batch(spark.createDataFrame([("<bias>", 5.0)], model_jobs.WEIGHTS), path, 0)
    first = {r.scorer: r for r in model_jobs.promote(docs, path).collect()}
    assert first["new"].promoted and not first["current"].promoted and first["new"].log_loss < first["current"].log_loss
    in_use = sorted(model_jobs.weights_in_use(spark, path).collect())
    assert len(in_use) > 100
    again = {r.scorer: r for r in model_jobs.promote(docs, path).collect()}
    assert again["current"].log_loss == pytest.approx(first["new"].log_loss, rel=1e-6)
    one_class = model_jobs.promote(docs.where("target = 1 or split = 'validation'"), path).collect()
    assert [(r.scorer, r.promoted) for r in one_class] == [("current", True)]
    nothing_held_out = {r.scorer: r for r in model_jobs.promote(docs.where("split = 'train'"), path).collect()}
    assert nothing_held_out["current"][1:] == (0, None, None, True) and not nothing_held_out["new"].promoted


def test_training_from_sources(spark, folder):
    rows = model_jobs.train_from_sources(spark, folder).collect()
    assert len({(r.origin, r.source, r.variant) for r in rows}) == len(rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.origin, r.source].append(r)
        assert r.prediction == (r.probability > 0.5) and r.target == (r.origin == "dump")
    for (origin, _), docs in by_source.items():
        assert sorted(d.variant for d in docs) == (["original", "swap", "synonym"] if origin == "dump" else ["original"])
        assert len({d.split for d in docs}) == 1
        original = next(d for d in docs if d.variant == "original").text
        assert {d.source_text for d in docs} == {original}
    held_out = [r for r in rows if r.split == "validation" and r.variant == "original"]
    accuracy = sum(r.prediction == r.target for r in held_out) / len(held_out)
    assert accuracy >= 0.85 and accuracy > max(Counter(r.target for r in held_out).values()) / len(held_out)


def test_flags_of_texts_with_a_known_label(spark, folder):
    targets = defaultdict(set)
    for r in corpus_jobs.labelled_corpus(spark, folder).select(normalize_message_text("text").alias("text"), "target").collect():
        targets[r.text].add(r.target)
    expected = defaultdict(list)
    for r in stream_jobs.index_rows(spark, folder).collect():
        if r.text and len(targets.get(r.text, ())) == 1:
            expected[r.language, *targets[r.text], r.is_propaganda].append(r.propaganda)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in report_jobs.evaluate_on_known_texts(spark, folder).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in expected.items()}


def test_hidden_layer_on_supplied_vectors(spark, data_root, tmp_path):
    rows = model_jobs.train_hidden_layer_classifier(spark, os.path.join(data_root, "sf0.1")).collect()
    known = [r for r in rows if r.has_vector]
    accuracy = sum(r.prediction == r.target for r in known) / len(known)
    assert accuracy >= 0.8 and accuracy > max(Counter(r.target for r in known).values()) / len(known)
    assert all(r.probability is None and r.prediction is None for r in rows if not r.has_vector)
    # Any column of numbers will do, with documents that have none.
    docs = spark.createDataFrame([(i % 2, None if i == 7 else [float(i % 2), 1.0]) for i in range(40)], "target int, own array<float>")
    found = dense.predict_vectors(dense.fit_hidden_layer(docs, "own"), docs, "own").collect()
    assert [r.prediction for r in found if r.own] == [r.target for r in found if r.own]
    assert [r.probability for r in found if not r.own] == [None]


def test_saved_encoder_and_hidden_layer_give_the_same_scores(spark, tmp_path):
    docs = spark.createDataFrame([(i % 2, f"word{i % 2} and {i}") for i in range(40)] + [(1, "https://x.y")], "target int, text string")
    encoder = dense.text_encoder(16).fit(docs)
    encoded = dense.encode(encoder, docs)
    model = dense.fit_hidden_layer(encoded)
    assert encoded.where("vector IS NULL").count() == 1
    PipelineModel([*encoder.stages, model]).write().save(f"{tmp_path}/model")
    again = PipelineModel.load(f"{tmp_path}/model").transform(docs).select("text", vector_to_array("probability")[1].alias("p"))
    scores = {r.text: r.p for r in again.collect()}
    assert all(r.probability == pytest.approx(scores[r.text]) for r in dense.predict_vectors(model, encoded).collect() if r.vector)
