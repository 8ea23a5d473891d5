"""Rescoring the keyed index with newly fitted weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.operators.scoring import score_keyed_rows
from chatsieve.plans.common import materialize
from chatsieve.plans.model_jobs import fit_weights, split_documents
from chatsieve.plans.stream_jobs import current_index, generation_weights_path, index_generation, open_generation, run_message_chain
from chatsieve.session import new_run_dir


def rescore(spark: SparkSession, index_path: str, weights: DataFrame) -> DataFrame:
    """Recomputes the scores of every indexed message, in a new generation of the index.

    Readers see the new generation's rows in place of older ones, and a stream
    that is started again goes on in it, with the same weights, which are kept
    beside the index. Rescoring again with the same weights changes no row.
    """
    generation = index_generation(spark, index_path) + 1
    kept_weights = generation_weights_path(index_path, generation)
    weights.write.mode("overwrite").parquet(kept_weights)
    current = current_index(spark, index_path)
    renamed = current.withColumnsRenamed({"propaganda": "old_propaganda", "is_propaganda": "old_is_propaganda"})
    scored = score_keyed_rows(renamed, spark.read.parquet(kept_weights), ["id"]).drop("probability", "old_propaganda")
    updated = materialize(scored, "rescore")
    open_generation(spark, index_path, updated)
    return updated.select(
        "id",
        "propaganda",
        "is_propaganda",
        "old_is_propaganda",
        (F.col("is_propaganda") != F.col("old_is_propaganda")).alias("changed"),
    )


def rescore_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the index from the raw topic, fits new weights, rescores in place."""
    run = new_run_dir(spark, "rescore_index")
    paths = run_message_chain(spark, data_dir, run)
    weights = fit_weights(split_documents(spark, data_dir).where(F.col("split") == "train"))
    return rescore(spark, paths["index"], weights)
