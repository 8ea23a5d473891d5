"""Moderators' verdicts on chat messages: labels, and how well the live scorer agrees with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.functions.text import normalize_message_text
from chatsieve.operators import model as ml
from chatsieve.operators.scoring import THRESHOLD, score_keyed_rows
from chatsieve.plans.common import materialize, read_table
from chatsieve.plans.corpus_jobs import labelled_corpus
from chatsieve.plans.message_jobs import SCORED_INDEX_CTE
from chatsieve.plans.stream_jobs import index_rows
from chatsieve.session import new_run_dir

MESSAGE = ["network_type", "chat_id", "message_id"]


def settled_labels(verdicts: DataFrame) -> DataFrame:
    """Votes and label per judged message: each moderator's last verdict counts, the majority decides, a tie gives null."""
    last = F.max_by("is_propaganda", F.struct("decided_at", "verdict_id")).alias("vote")
    votes = verdicts.groupBy(*MESSAGE, "moderator").agg(last).groupBy(*MESSAGE)
    counted = votes.agg(F.count_if("vote").alias("propaganda_votes"), F.count_if(~F.col("vote")).alias("other_votes"))
    more = F.col("propaganda_votes") > F.col("other_votes")
    return counted.withColumn("label", F.when(F.col("propaganda_votes") != F.col("other_votes"), more))


def judged_messages(index: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Indexed messages with the ``label`` that moderators settled on; undecided ones are left out."""
    labels = settled_labels(verdicts).where("label IS NOT NULL").select(*[F.col(c).alias(f"_{c}") for c in MESSAGE], "label")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MESSAGE]
    return index.join(labels, same[0] & same[1] & same[2]).drop(*[f"_{c}" for c in MESSAGE])


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def agreement(hits: Column, flagged: Column, propaganda: Column) -> list[Column]:
    """Precision, recall and F1; what cannot be divided is 0."""
    return [_share(hits, flagged).alias("precision"), _share(hits, propaganda).alias("recall"), _share(2 * hits, flagged + propaganda).alias("f1")]


def language_agreement(judged: DataFrame) -> DataFrame:
    """Counts, precision, recall and F1 of the flags per language, and for ``all`` languages together."""
    counts = judged.groupBy("language").agg(
        F.count("*").alias("messages"),
        F.count_if("is_propaganda").alias("flagged"),
        F.count_if("label").alias("propaganda"),
        F.count_if(F.col("is_propaganda") & F.col("label")).alias("hits"),
    )
    names = counts.columns[1:]
    # Every language adds to its own row and to that of all.
    both = counts.withColumn("language", F.explode(F.array("language", F.lit("all")))).groupBy("language").agg(*[F.sum(c).alias(c) for c in names])
    return both.select("*", *agreement(F.col("hits"), F.col("flagged"), F.col("propaganda")))


def threshold_choice(judged: DataFrame) -> DataFrame:
    """Precision, recall and F1 for every threshold that splits the scores differently, and for the usual one.

    Scores have three decimals, so there are about a thousand of them at most, however
    many messages were judged. ``picked`` marks the best F1, the highest threshold on a tie.
    """
    scores = judged.groupBy(F.col("propaganda").alias("threshold")).agg(F.count("*").alias("n"), F.count_if("label").alias("positive"))
    usual = scores.groupBy().agg(F.count("*").alias("found")).where("found > 0").select(F.lit(THRESHOLD).alias("threshold"), F.lit(0).alias("n"), F.lit(0).alias("positive"))
    steps = scores.union(usual).groupBy("threshold").agg(F.sum("n").alias("n"), F.sum("positive").alias("positive"))
    above = Window.orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, -1)
    sums = {"flagged": F.coalesce(F.sum("n").over(above), F.lit(0)), "hits": F.coalesce(F.sum("positive").over(above), F.lit(0))}
    rated = steps.withColumns(sums | {"all": F.sum("positive").over(Window.partitionBy())})
    rated = rated.select("threshold", "flagged", "hits", *agreement(F.col("hits"), F.col("flagged"), F.col("all")))
    best = F.row_number().over(Window.orderBy(F.desc("f1"), F.desc("threshold"))) == 1
    return rated.withColumn("picked", best)


def settle_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per judged message from the verdicts of several moderators."""
    return settled_labels(read_table(spark, data_dir, "message_verdicts"))


def evaluate_on_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live scorer against moderators' verdicts, per language."""
    return language_agreement(judged_messages(index_rows(spark, data_dir, columns=[*MESSAGE, "language", "is_propaganda"]), read_table(spark, data_dir, "message_verdicts")))


def pick_flag_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every possible flag threshold against moderators' verdicts."""
    return threshold_choice(judged_messages(index_rows(spark, data_dir, columns=[*MESSAGE, "propaganda"]), read_table(spark, data_dir, "message_verdicts")))


HELD_OUT_PERCENT = 20


def held_out(text: str = "text") -> Column:
    """A fixed fifth of all texts, so that no text is both learned from and tested on."""
    number = F.conv(F.substring(F.md5(F.concat(F.lit("42/"), F.col(text)).cast("binary")), 1, 8), 16, 10)
    return number.cast("long") % 100 < HELD_OUT_PERCENT


def retrain_on_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains a scorer on the labelled corpus and judged messages, and tests it on judged messages held back.

    The model and the reports of the old and the new scorer are saved side by side; the
    weights in use stay as they are.
    """
    run = new_run_dir(spark, "retrain_on_verdicts")
    judged = judged_messages(index_rows(spark, data_dir, columns=["id", *MESSAGE, "text"]), read_table(spark, data_dir, "message_verdicts"))
    judged = judged.select("id", *MESSAGE, "text", F.col("label").cast("int").alias("target"), held_out().alias("held_out"))
    judged = materialize(judged, "retrain_on_verdicts", "judged")
    corpus = labelled_corpus(spark, data_dir).select("target", normalize_message_text("text").alias("text")).where(~held_out())
    model = ml.train(judged.where("NOT held_out").select("target", "text").unionByName(corpus))
    model.write().save(f"{run}/model")
    tested = score_keyed_rows(judged.where("held_out"), read_table(spark, data_dir, "model_weights"), ["id"]).drop("propaganda")
    tested = ml.predict(model, tested.withColumnsRenamed({"probability": "old_probability", "is_propaganda": "old_flag"}))
    tested.write.parquet(f"{run}/predictions")
    tested = spark.read.parquet(f"{run}/predictions")
    for scorer, prediction in (("old", F.col("old_flag").cast("int")), ("new", F.col("prediction"))):
        ml.classification_report(tested.withColumn("prediction", prediction)).write.parquet(f"{run}/report/scorer={scorer}")
    return tested.select(*MESSAGE, "target", "old_probability", "probability", "prediction")


# DuckDB SQL over the tables as views, stating the labels above.
SETTLED_VERDICTS_SQL = """
WITH last AS (
  SELECT *, row_number() OVER (PARTITION BY network_type, chat_id, message_id, moderator
                               ORDER BY decided_at DESC, verdict_id DESC) AS rn
  FROM message_verdicts),
votes AS (
  SELECT network_type, chat_id, message_id, count(*) FILTER (WHERE is_propaganda) AS propaganda_votes,
         count(*) FILTER (WHERE NOT is_propaganda) AS other_votes
  FROM last WHERE rn = 1 GROUP BY ALL)
SELECT *, CASE WHEN propaganda_votes > other_votes THEN true WHEN propaganda_votes < other_votes THEN false END AS label
FROM votes
"""

JUDGED_INDEX_CTE = f"""
{SCORED_INDEX_CTE}, labels AS ({SETTLED_VERDICTS_SQL}),
judged AS (
  SELECT idx.*, labels.label FROM idx JOIN labels
    ON idx.network_type IS NOT DISTINCT FROM labels.network_type AND idx.chat_id IS NOT DISTINCT FROM labels.chat_id
   AND idx.id IS NOT DISTINCT FROM labels.message_id
  WHERE label IS NOT NULL)
"""

LANGUAGE_AGREEMENT_SQL = f"""
WITH {JUDGED_INDEX_CTE},
c AS (
  SELECT unnest([language, 'all']) AS language, is_propaganda AS f, label AS l FROM judged),
n AS (
  SELECT language, count(*) AS messages, count(*) FILTER (WHERE f) AS flagged, count(*) FILTER (WHERE l) AS propaganda,
         count(*) FILTER (WHERE f AND l) AS hits
  FROM c GROUP BY ALL)
SELECT *, CASE WHEN flagged > 0 THEN hits / flagged ELSE 0 END AS precision,
       CASE WHEN propaganda > 0 THEN hits / propaganda ELSE 0 END AS recall,
       CASE WHEN flagged + propaganda > 0 THEN 2 * hits / (flagged + propaganda) ELSE 0 END AS f1
FROM n
"""

FLAG_THRESHOLDS_SQL = f"""
WITH {JUDGED_INDEX_CTE},
steps AS (SELECT propaganda AS threshold FROM judged UNION SELECT 0.5 FROM judged),
counted AS (
  SELECT threshold, count(*) FILTER (WHERE propaganda > threshold) AS flagged,
         count(*) FILTER (WHERE propaganda > threshold AND label) AS hits, count(*) FILTER (WHERE label) AS positive
  FROM steps, judged GROUP BY threshold),
rated AS (
  SELECT threshold, flagged, hits, CASE WHEN flagged > 0 THEN hits / flagged ELSE 0 END AS precision,
         CASE WHEN positive > 0 THEN hits / positive ELSE 0 END AS recall,
         CASE WHEN flagged + positive > 0 THEN 2 * hits / (flagged + positive) ELSE 0 END AS f1
  FROM counted)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS picked FROM rated
"""
