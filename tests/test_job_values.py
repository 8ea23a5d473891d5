"""Values and laws of jobs whose results no SQL statement beside them states."""

import collections
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatsieve.operators.model import score_with_weights
from chatsieve.plans import corpus_jobs, message_jobs, model_jobs, stream_jobs
from chatsieve.sources import corpus as cs
from chatsieve.sources import topic as tp
from chatsieve.sources.tables import read_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def counted(df, *columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def test_line_corpus_files_have_one_header_and_come_back_whole(spark, data_dir, tmp_path):
    documents = counted(corpus_jobs.line_documents(spark, data_dir), "corpus", "text")
    assert {(r.corpus, r.text): r.copies for r in corpus_jobs.write_line_corpus(spark, data_dir).collect()} == documents

    rows = [("a", t) for t in ("text", "", "x", "x", "é, \"q\"", "two\nlines", "r\r", None)] + [("b", "text")]
    out = str(tmp_path / "corpora")
    rejects = cs.write_line_corpus(spark.createDataFrame(rows, "corpus string, text string").repartition(3), out)
    assert counted(rejects, "text") == {("two\nlines",): 1, ("r\r",): 1}
    written = collections.defaultdict(list)
    for file in (tmp_path / "corpora").glob("corpus=*/*.txt"):
        header, *lines = file.read_text("utf-8").removesuffix("\n").split("\n")
        assert header == "text"
        written[file.parent.name] += lines
    assert {k: sorted(v) for k, v in written.items()} == {"corpus=a": ["", "text", "x", "x", 'é, "q"'], "corpus=b": ["text"]}


def test_republished_messages_decode_to_the_same_fields(spark, data_dir):
    source = message_jobs.decoded(spark, data_dir, require_text=True)
    published = message_jobs.republish_messages(spark, data_dir)
    assert published.select("key").distinct().count() == published.count() == source.count()
    again = published.select("key", "value", F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"))
    columns = ["partition", "offset", *tp.RAW_FIELDS]
    again = tp.decode_messages(again.withColumns({"topic": F.lit("again"), "timestamp": F.current_timestamp()}))
    assert counted(again, *columns) == counted(source, *columns)


def test_new_ids_tell_messages_apart_and_keep_copies_together(spark, data_dir):
    rows = message_jobs.rekey_messages(spark, data_dir).collect()
    by_message = {(r.network_type, r.chat_id, r.message_id): r.id for r in rows}
    assert all(by_message[r.network_type, r.chat_id, r.message_id] == r.id for r in rows)
    assert len(set(by_message.values())) == len(by_message) > 1


def test_written_topic_holds_every_encoded_message_once(spark, data_dir):
    source = message_jobs.encode_messages(spark, data_dir)
    assert counted(stream_jobs.write_topic(spark, data_dir), "key", "value") == counted(source, "key", "value")


def test_only_documents_without_text_are_dropped(spark, data_dir):
    documents = counted(corpus_jobs.read_csv_corpus(spark, data_dir), "file", "record_no", "text")
    kept = {d: n for d, n in documents.items() if d[2] is not None}
    assert counted(corpus_jobs.drop_missing_text(spark, data_dir), "file", "record_no", "text") == kept
    assert corpus_jobs.corpus_size(spark, data_dir).first()[0] == sum(kept.values())


def test_corpus_is_tripled_by_the_two_variants(spark, data_dir):
    key = ("file", "line_no", "text")
    rows = model_jobs.augment_corpus(spark, data_dir)
    expected = {
        "original": corpus_jobs.line_documents(spark, data_dir, "propaganda_en"),
        "synonym": model_jobs.augment_synonyms(spark, data_dir),
        "swap": model_jobs.augment_swaps(spark, data_dir),
    }
    for variant, documents in expected.items():
        assert counted(rows.where(F.col("variant") == variant), *key) == counted(documents, *key)
    assert rows.count() == 3 * expected["original"].count()


def test_equal_texts_have_equal_vectors_of_word_counts(spark):
    texts = ["Tanks, tanks & peace", "tanks, TANKS & peace", "", "peace"]
    rows = model_jobs.ml.featurize(spark.createDataFrame(enumerate(texts), "id int, text string")).orderBy("id").collect()
    first, second, empty, peace = (r.features for r in rows)
    assert first == second and len({v.size for v in (first, empty, peace)}) == 1
    assert sorted(peace.values) == [1.0] and first[int(peace.indices[0])] >= 1.0


def test_metrics_and_report_match_numpy(spark, data_dir):
    docs = model_jobs.split_documents(spark, data_dir)
    scored = score_with_weights(docs, read_table(spark, data_dir, "model_weights")).toPandas()
    metrics = {r.split: r for r in model_jobs.validation_metrics(spark, data_dir).collect()}
    assert set(metrics) == set(scored.split)
    for split, part in scored.groupby("split"):
        y, p = part.target.to_numpy(), part.probability.to_numpy()
        q = np.clip(p, 1e-7, 1 - 1e-7)
        loss = -np.where(y == 1, np.log(q), np.log(1 - q)).mean()
        assert (metrics[split].n, metrics[split].log_loss, metrics[split].accuracy) == pytest.approx((len(y), loss, ((p > 0.5) == (y == 1)).mean()))

    part = scored[scored.split == "validation"]
    y, flag = part.target.to_numpy(), part.probability.to_numpy() > 0.5
    classes = []
    for label in (0, 1):
        hits, said, real = ((flag == label) & (y == label)).sum(), (flag == label).sum(), (y == label).sum()
        precision, recall = hits / said if said else 0.0, hits / real if real else 0.0
        classes.append((precision, recall, 2 * precision * recall / (precision + recall) if hits else 0.0, real))
    values = np.array(classes)
    report = {r.label: (r.precision, r.recall, r.f1, r.support) for r in model_jobs.classification_report(spark, data_dir).collect()}
    assert report["0"] == pytest.approx(classes[0]) and report["1"] == pytest.approx(classes[1])
    assert report["accuracy"] == (None, None, pytest.approx((flag == y).mean()), len(y))
    assert report["macro avg"] == pytest.approx((*values[:, :3].mean(0), len(y)))
    assert report["weighted avg"] == pytest.approx((*np.average(values[:, :3], axis=0, weights=values[:, 3]), len(y)))
