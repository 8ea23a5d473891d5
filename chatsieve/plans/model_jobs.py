"""Jobs that build the labelled corpus, train, evaluate and persist the scorer."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve.functions.text import normalize_message_text, split_words
from chatsieve.operators import augment as aug
from chatsieve.operators import dense
from chatsieve.operators import model as ml
from chatsieve.operators.language import translate_messages
from chatsieve.operators.scoring import BIAS_TERM
from chatsieve.plans.common import materialize, read_table
from chatsieve.plans.corpus_jobs import (
    SPLIT_SEED,
    VALIDATION_PERCENT,
    labelled_corpus,
    line_documents,
    repair_dump_corpus,
    split_column,
)
from chatsieve.plans.news_jobs import extract_channel_news
from chatsieve.session import new_run_dir
from chatsieve.sources.corpus import write_line_corpus
from chatsieve.streaming import sinks
from chatsieve.streaming.versions import newest_version, put_into_use


def split_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents with their seeded train/validation split."""
    return labelled_corpus(spark, data_dir).withColumn("split", split_column())


def featurize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed word-count vectors of the cleaned labelled documents."""
    docs = labelled_corpus(spark, data_dir)
    feats = ml.featurize(docs)
    return feats.select("file", "line_no", "features")


def fit_weights(train_docs: DataFrame) -> DataFrame:
    """L2 logistic regression on word counts of the cleaned text, as a weight table."""
    spark = train_docs.sparkSession
    # The name of the intercept is no term, also where a text holds it.
    words = F.array_remove(split_words(normalize_message_text("text")), BIAS_TERM)
    tokens = materialize(train_docs.select(words.alias("tokens"), F.col("target").cast("double").alias("label")), "fit_weights")
    cv = ml.vocabulary_stage().fit(tokens)
    vocabulary = cv.vocabulary
    return ml.weights_frame(spark, vocabulary, ml.fit_classifier(cv.transform(tokens), vocabulary))


def fit_linear_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the scorer fitted on the training split, saved as a table."""
    train_docs = split_documents(spark, data_dir).where(F.col("split") == "train")
    return materialize(fit_weights(train_docs), "fit_linear_scorer", "model_weights")


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = split_documents(spark, data_dir)
    scored = ml.score_with_weights(docs, read_table(spark, data_dir, "model_weights"))
    return ml.split_metrics(scored).select("split", "n", "log_loss", "accuracy")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = split_documents(spark, data_dir).where(F.col("split") == "validation")
    scored = ml.score_with_weights(docs, read_table(spark, data_dir, "model_weights"))
    return ml.classification_report(scored.withColumn("prediction", F.col("is_propaganda").cast("int")))


def _train_and_save(spark: SparkSession, data_dir: str, job: str):
    docs = materialize(split_documents(spark, data_dir), job, "documents")
    model = ml.train(docs.where(F.col("split") == "train"))
    path = f"{new_run_dir(spark, job)}/model"
    model.write().save(path)
    return docs, model, path


def train_propaganda_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on the training split, saves the model, and predicts validation rows.

    Log loss and accuracy per split are written next to the model.
    """
    docs, model, path = _train_and_save(spark, data_dir, "train_propaganda_model")
    scored = ml.predict(model, docs)
    ml.split_metrics(scored).write.parquet(f"{path}_metrics")
    validation = scored.where(F.col("split") == "validation")
    return validation.select("file", "line_no", F.col("target").cast("int"), "probability", F.col("prediction").cast("int"))


def persist_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities from the trained model, and from the saved one loaded in a session of its own."""
    docs, model, path = _train_and_save(spark, data_dir, "persist_model")
    validation = materialize(docs.where(F.col("split") == "validation"), "persist_model", "validation")
    before = ml.predict(model, validation).select("file", "line_no", F.col("probability").alias("probability_before"))
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(path)
    scored = ml.predict(loaded, fresh.read.parquet(*validation.inputFiles()))
    scored.select("file", "line_no", F.col("probability").alias("probability_after")).write.parquet(f"{path}_predictions")
    return before.join(spark.read.parquet(f"{path}_predictions"), ["file", "line_no"])


def train_hidden_layer_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains a hidden layer on frozen dense vectors of the texts and predicts the validation documents.

    Encoder and classifier are saved as one pipeline; log loss and accuracy per split
    and the report per class on the validation documents are written beside it.
    """
    run = new_run_dir(spark, "train_hidden_layer_classifier")
    docs = materialize(split_documents(spark, data_dir), "train_hidden_layer_classifier", "documents")
    encoder = dense.text_encoder().fit(docs)
    encoded = dense.encode(encoder, docs)
    model = dense.fit_hidden_layer(encoded.where("split = 'train'"))
    PipelineModel([*encoder.stages, model]).write().save(f"{run}/model")
    scored = dense.predict_vectors(model, encoded).withColumn("has_vector", F.col("vector").isNotNull()).drop("vector")
    scored.write.parquet(f"{run}/predictions")
    scored = spark.read.parquet(f"{run}/predictions")
    rated = scored.where("has_vector")
    ml.split_metrics(rated).write.parquet(f"{run}/metrics")
    ml.classification_report(rated.where("split = 'validation'")).write.parquet(f"{run}/report")
    columns = ["file", "line_no", F.col("target").cast("int"), "has_vector", "probability", "prediction"]
    return scored.where("split = 'validation'").select(columns)


WEIGHTS = T.StructType([T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType())])


def weights_in_use(spark: SparkSession, path: str) -> DataFrame:
    """The latest weights put into use at ``path``, where a scoring stage with versioned lookups finds them."""
    return sinks.read_one_batch(spark, path, newest_version(spark, path))


def promote(documents: DataFrame, path: str) -> DataFrame:
    """Fits a new scorer and puts it into use at ``path`` if it beats the one there.

    ``documents`` carry their ``split``. The new scorer learns from the training
    documents; the lower log loss on the validation documents wins, and a tie
    keeps the current one. Every scorer put into use stays in ``path`` as a
    numbered version, and a running scoring stage takes up the newest with its next
    micro-batch. Returns the figures of both.
    """
    spark = documents.sparkSession
    training = documents.where(F.col("split") == "train")
    validation = documents.where(F.col("split") == "validation")
    scorers = {"current": weights_in_use(spark, path)}
    if training.agg(F.count_distinct("target")).first()[0] == 2:
        scorers["new"] = materialize(fit_weights(training), "promote", "weights")
    figures = {
        name: ml.score_with_weights(validation, weights).agg(*ml.metric_columns()).first() for name, weights in scorers.items()
    }
    losses = {name: row.log_loss for name, row in figures.items()}
    promoted = "new" if losses.get("new") is not None and losses["new"] < losses["current"] else "current"
    if promoted == "new":
        put_into_use(scorers["new"], path)
    rows = [(name, *row, name == promoted) for name, row in figures.items()]
    return spark.createDataFrame(rows, "scorer string, n long, log_loss double, accuracy double, promoted boolean")


def promote_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts ``model_weights`` into use, then a scorer fitted anew if it is better on held-out documents."""
    path = f"{new_run_dir(spark, 'promote_scorer')}/weights"
    put_into_use(read_table(spark, data_dir, "model_weights").select(WEIGHTS.names), path)
    return promote(materialize(split_documents(spark, data_dir), "promote_scorer", "documents"), path)


def source_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents straight from their sources: dump records and their variants, news posts, social-media lines."""
    records = repair_dump_corpus(spark, data_dir).select(
        F.sha2("record", 256).alias("file"), F.lit(0).cast("long").alias("line_no"), "record", "text"
    )
    variants = aug.augment_corpus(records, read_table(spark, data_dir, "synonyms")).select("file", "variant", "text")
    originals = records.select("file", F.col("record").alias("source"), F.col("text").alias("source_text"))
    dump = variants.join(originals, "file").withColumns({"origin": F.lit("dump"), "target": F.lit(1)})

    posts = extract_channel_news(spark, data_dir).select(F.concat_ws("/", "channel", "post_id").alias("source"), "text")
    memory, glossary = (read_table(spark, data_dir, name) for name in ("translation_memory", "glossary"))
    news = translate_messages(posts.withColumn("language", F.lit("uk")), memory, glossary).withColumn("origin", F.lit("news"))
    social = line_documents(spark, data_dir, "tweets_en").select(F.concat_ws("/", "file", "line_no").alias("source"), "text")
    social = social.withColumn("origin", F.lit("social"))

    columns = ["origin", "source", "variant", "target", "source_text", "text"]
    single = {"variant": F.lit("original"), "target": F.lit(0), "source_text": F.col("text")}
    docs = dump.select(columns)
    for other in (news, social):
        docs = docs.unionByName(other.withColumns(single).select(columns))
    share = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), "origin", "source"), F.lit(100))
    return docs.withColumn("split", F.when(share < VALIDATION_PERCENT, "validation").otherwise("train"))


def train_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the training documents from their sources, trains and saves the classifier, and predicts every document.

    The documents, the model, log loss and accuracy per split, and the report
    per class on the validation documents are written side by side.
    """
    run = new_run_dir(spark, "train_from_sources")
    source_documents(spark, data_dir).write.parquet(f"{run}/documents")
    docs = spark.read.parquet(f"{run}/documents")
    model = ml.train(docs.where(F.col("split") == "train"))
    model.write().save(f"{run}/model")
    ml.predict(model, docs).drop("label").write.parquet(f"{run}/predictions")
    predictions = spark.read.parquet(f"{run}/predictions")
    ml.split_metrics(predictions).write.parquet(f"{run}/metrics")
    ml.classification_report(predictions.where(F.col("split") == "validation")).write.parquet(f"{run}/report")
    return predictions.select("origin", "source", "variant", "target", "source_text", "text", "split", "probability", "prediction")


def _propaganda_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_documents(spark, data_dir, "propaganda_en")


def augment_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    return aug.augment_synonyms(_propaganda_docs(spark, data_dir), read_table(spark, data_dir, "synonyms"))


def augment_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return aug.augment_swaps(_propaganda_docs(spark, data_dir))


def augment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tripled propaganda corpus, also written as a line corpus."""
    out = materialize(
        aug.augment_corpus(_propaganda_docs(spark, data_dir), read_table(spark, data_dir, "synonyms")), "augment_corpus"
    )
    run = new_run_dir(spark, "augment_corpus")
    rejects = write_line_corpus(out.select(F.lit("propaganda_en_augmented").alias("corpus"), "text"), f"{run}/corpus")
    rejects.write.parquet(f"{run}/rejected_texts")
    return out


