"""A classifier with a hidden layer on dense text vectors, from any encoder."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve.operators.model import cleaning_stage, tokenizer_stage, with_label

HIDDEN_UNITS = 128
VECTOR_WIDTH = 512
ROUNDS = 200
SEED = 42


def text_encoder(width: int = VECTOR_WIDTH) -> Pipeline:
    """A frozen encoder into the column ``features``: words of the cleaned text hashed into a vector of length 1.

    It learns nothing from the documents. Any other encoder may take its place.
    """
    hashed = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=width)
    return Pipeline(stages=[cleaning_stage(), tokenizer_stage(), hashed, Normalizer(inputCol="counts", outputCol="features")])


def encode(encoder: PipelineModel, docs: DataFrame, vector: str = "vector") -> DataFrame:
    """Adds the ``vector`` of every document's text; null where the cleaned text is empty."""
    encoded = encoder.transform(docs).withColumn(vector, F.when(F.size("tokens") > 0, F.col("features")))
    return encoded.select(*docs.columns, vector)


def _as_vector(docs: DataFrame, column: str) -> Column:
    """The column as an MLlib vector; arrays of numbers are taken as well."""
    is_array = isinstance(docs.schema[column].dataType, T.ArrayType)
    return array_to_vector(F.col(column).cast("array<double>")) if is_array else F.col(column)


def fit_hidden_layer(docs: DataFrame, vector: str = "vector", units: int = HIDDEN_UNITS) -> MultilayerPerceptronClassificationModel:
    """One hidden layer between the vectors and the two classes of ``target``. Documents without a vector are left out."""
    known = with_label(docs.where(F.col(vector).isNotNull())).withColumn("features", _as_vector(docs, vector))
    width = len(known.select(vector_to_array("features").alias("v")).first().v)
    layers = [width, units, 2]
    return MultilayerPerceptronClassifier(layers=layers, maxIter=ROUNDS, seed=SEED).fit(known.select("features", "label"))


def predict_vectors(model: MultilayerPerceptronClassificationModel, docs: DataFrame, vector: str = "vector") -> DataFrame:
    """Adds ``probability`` of class 1 and ``prediction`` to every document; both are null without a vector."""
    known = docs.where(F.col(vector).isNotNull()).withColumn("features", _as_vector(docs, vector))
    p = vector_to_array("probability")[1]
    scored = model.transform(known).select(*docs.columns, p.alias("probability"))
    unknown = docs.where(F.col(vector).isNull()).withColumn("probability", F.lit(None).cast("double"))
    return scored.unionByName(unknown).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
