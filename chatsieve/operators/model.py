"""Training and evaluating the propaganda classifier with MLlib.

The text features are word counts of the cleaned message text (the same
cleaning the live scorer applies), so training and serving see the same
tokens. The saved model is one ``PipelineModel`` folder holding the cleaning
SQL, the tokenizer, the vocabulary and the classifier.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import WS, normalize_message_sql, normalize_message_text
from chatsieve.operators.logistic import fit_logistic
from chatsieve.operators.scoring import BIAS_TERM, score_keyed_rows

L2_PENALTY = 0.01
LOG_LOSS_CLIP = 1e-7
MAX_VOCABULARY = (1 << 31) - 1  # the longest vector there is, so that no term is left out
HASHED_FEATURES = 1 << 18


def cleaning_stage(input_col: str = "text", output_col: str = "clean_text") -> SQLTransformer:
    """The message cleaner as a saved pipeline step (plain SQL)."""
    return SQLTransformer(statement=f"SELECT *, {normalize_message_sql(input_col)} AS {output_col} FROM __THIS__")


def tokenizer_stage(input_col: str = "clean_text", output_col: str = "tokens") -> RegexTokenizer:
    """White-space tokens, case kept (the cleaner already lower-cases)."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=WS + "+", gaps=True, toLowercase=False, minTokenLength=1)


def vocabulary_stage(input_col: str = "tokens", output_col: str = "features") -> CountVectorizer:
    """Word counts over all terms of the training texts."""
    return CountVectorizer(inputCol=input_col, outputCol=output_col, minDF=1.0, vocabSize=MAX_VOCABULARY)


def fit_classifier(examples: DataFrame, vocabulary: list[str]) -> LogisticRegressionModel:
    """L2-regularized logistic regression on raw counts (``features``); the intercept is not penalized."""
    return fit_logistic(examples, len(vocabulary), L2_PENALTY)


def with_label(docs: DataFrame) -> DataFrame:
    return docs.withColumn("label", F.col("target").cast("double"))


def train(docs: DataFrame) -> PipelineModel:
    """Fits the pipeline on documents with ``text`` and ``target``."""
    docs = with_label(docs)
    counted = Pipeline(stages=[cleaning_stage(), tokenizer_stage(), vocabulary_stage()]).fit(docs)
    return PipelineModel([*counted.stages, fit_classifier(counted.transform(docs), counted.stages[-1].vocabulary)])


def predict(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """Adds ``probability`` of class 1 and ``prediction`` (probability > 0.5)."""
    out = model.transform(docs)
    p = vector_to_array("probability")[1]
    return out.withColumn("_p", p).drop("probability", "prediction", "rawPrediction", "features", "tokens", "clean_text").withColumn(
        "probability", F.col("_p")
    ).withColumn("prediction", (F.col("_p") > 0.5).cast("int")).drop("_p")


def weight_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The fitted model as a ``(term, weight)`` table with ``<bias>``.

    The vocabulary and coefficients live in the model on the driver (they
    are as large as the vocabulary, not the data).
    """
    return weights_frame(spark, model.stages[2].vocabulary, model.stages[3])


def weights_frame(spark: SparkSession, vocabulary: list[str], lr) -> DataFrame:
    """``(term, weight)`` rows of a fitted logistic regression, plus ``<bias>``.

    Built from one Arrow table, so a vocabulary of millions of terms is
    shipped in columnar batches rather than row by row.
    """
    terms = pa.array(list(vocabulary) + [BIAS_TERM], pa.string())
    weights = pa.array(np.append(lr.coefficients.toArray(), float(lr.intercept)), pa.float64())
    return spark.createDataFrame(pa.table({"term": terms, "weight": weights}))


def featurize(docs: DataFrame, num_features: int = HASHED_FEATURES) -> DataFrame:
    """Frozen text encoder: cleaned tokens hashed into a fixed-width vector."""
    pipeline = Pipeline(
        stages=[cleaning_stage(), tokenizer_stage(), HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)]
    )
    return pipeline.fit(docs).transform(docs).drop("clean_text", "tokens")


def metric_columns(probability: str = "probability") -> list[F.Column]:
    """Document count, log loss (clipped) and accuracy as aggregates."""
    q = F.least(F.greatest(F.col(probability), F.lit(LOG_LOSS_CLIP)), F.lit(1 - LOG_LOSS_CLIP))
    y = F.col("target").cast("double")
    loss = -(y * F.log(q) + (1 - y) * F.log(1 - q))
    correct = ((F.col(probability) > 0.5) == (F.col("target") == 1)).cast("double")
    return [F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"), F.avg(correct).alias("accuracy")]


def split_metrics(scored: DataFrame, probability: str = "probability") -> DataFrame:
    """Log loss (clipped) and accuracy per split."""
    return scored.groupBy("split").agg(*metric_columns(probability))


def classification_report(pred: DataFrame, target: str = "target", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    t = F.col(target).cast("int")
    p = F.col(prediction).cast("int")
    c = pred.agg(
        *[
            F.count(F.when((t == a) & (p == b), 1)).alias(f"n{a}{b}")
            for a in (0, 1)
            for b in (0, 1)
        ]
    )

    def ratio(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num / den)

    rows = []
    stats = {}
    for k in (0, 1):
        o = 1 - k
        tp_ = F.col(f"n{k}{k}")
        predicted = F.col(f"n{k}{k}") + F.col(f"n{o}{k}")
        actual = F.col(f"n{k}{k}") + F.col(f"n{k}{o}")
        prec = ratio(tp_, predicted)
        rec = ratio(tp_, actual)
        f1 = ratio(2 * prec * rec, prec + rec)
        stats[k] = (prec, rec, f1, actual)
        rows.append(F.struct(F.lit(str(k)).alias("label"), prec.alias("precision"), rec.alias("recall"), f1.alias("f1"), actual.alias("support")))
    total = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    acc = ratio(F.col("n00") + F.col("n11"), total)
    none = F.lit(None).cast("double")
    rows.append(F.struct(F.lit("accuracy").alias("label"), none.alias("precision"), none.alias("recall"), acc.alias("f1"), total.alias("support")))
    macro = [(stats[0][i] + stats[1][i]) / 2 for i in range(3)]
    rows.append(F.struct(F.lit("macro avg").alias("label"), *[m.alias(n) for m, n in zip(macro, ("precision", "recall", "f1"))], total.alias("support")))
    weighted = [ratio(stats[0][i] * stats[0][3] + stats[1][i] * stats[1][3], total) for i in range(3)]
    rows.append(F.struct(F.lit("weighted avg").alias("label"), *[m.alias(n) for m, n in zip(weighted, ("precision", "recall", "f1"))], total.alias("support")))
    return c.select(F.inline(F.array(*rows))).select(
        "label", "precision", "recall", "f1", F.col("support").cast("long").alias("support")
    )


def score_with_weights(docs: DataFrame, weights: DataFrame, key: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Scores documents' cleaned text with a weight table (keeps their columns).

    Documents are identified by ``key``, so they are scored in one pass
    over them rather than by joining scores back.
    """
    cleaned = docs.withColumn("_clean", normalize_message_text("text"))
    scored = score_keyed_rows(cleaned, weights, list(key), "_clean")
    return scored.drop("_clean")
