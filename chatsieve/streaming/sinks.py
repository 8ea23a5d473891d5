"""Exactly-once sinks for micro-batch streams, on plain files.

A *batch table* is a folder with one sub-folder per micro-batch,
``batch_id=N``. Writing batch N overwrites that sub-folder, so a batch that
is replayed after a failure replaces its earlier output instead of adding
to it. Readers see the union of all batches; a *keyed* read keeps one row
per key, the one from the latest batch (then the caller's order columns),
which gives upsert semantics without MERGE support in the file format.

Sources can deliver a record more than once: archives hold copies, and a
replayed batch of an earlier stage appears under new file names. Streams
therefore store their new records first (:func:`store_new_records`) and work
on what was stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve.sources.topic import RECORD_KEY
from chatsieve.streaming.offsets import known_offsets, offset_ranges, without_known
from chatsieve.streaming.runs import RunTable

BATCH_COLUMN = "batch_id"
# Events are echoed as JSON lines with every field, nulls included.
JSON_LINE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC", "compression": "gzip"}


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Writes one micro-batch; a replay of the same batch id replaces it."""
    writer = df.write.mode("overwrite")
    if fmt == "json":
        writer.options(**JSON_LINE_OPTIONS).json(f"{path}/{BATCH_COLUMN}={batch_id}")
    else:
        writer.format(fmt).option("compression", "zstd").save(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows of a batch table, with the ``batch_id`` they came from.

    With a ``schema`` (without ``batch_id``) a table that has not been written yet is empty.
    """
    if schema is None:
        return spark.read.parquet(path)
    schema = T.StructType([*schema, T.StructField(BATCH_COLUMN, T.IntegerType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def store_new_records(records: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Stores the records of a micro-batch that no earlier batch holds, and returns them.

    A record is known by (topic, partition, offset). The offsets of earlier batches
    are kept beside the records as merged ranges, of which only those near this
    batch's own are read, so a batch costs the same in a new stream and in an old one.
    There is no time limit: a record that arrives years late is new, and a copy is
    found however old the first one is.
    """
    spark = records.sparkSession
    log = known_offsets(f"{path}_offsets")
    new = records.dropDuplicates(RECORD_KEY)
    if batch_id:
        lowest, highest = records.agg(F.min("offset"), F.max("offset")).first()
        near = (F.col("last_offset") >= lowest) & (F.col("first_offset") <= highest)
        new = without_known(new, log.rows(spark, batch_id).where(near))
    write_batch(new, path, batch_id)
    stored = read_one_batch(spark, path, batch_id)
    log.write(offset_ranges(stored), batch_id)
    return stored


def read_one_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_latest_batch(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of the latest batch (of those before ``before``), for tables that every batch writes anew."""
    batches = read_batches(spark, path, schema)
    if before is not None:
        batches = batches.where(F.col(BATCH_COLUMN) < before)
    latest = batches.agg(F.max(BATCH_COLUMN)).first()[0]
    return batches.where(F.col(BATCH_COLUMN) == latest).drop(BATCH_COLUMN)


def running_totals(path: str, schema: T.StructType, key: list[str]) -> RunTable:
    """A table at ``path`` that adds up the counts of all micro-batches per ``key``."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(*[F.sum(c).alias(c) for c in schema.names if c not in key])

    return RunTable(path, schema, merge)


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order``, or by batch and then ``order`` where rows name their batch.

    A combining aggregation: each partition keeps its best row per key
    before the shuffle, so a hot key costs one row per partition.
    """
    payload = [c for c in df.columns if c not in key]
    rank = F.struct(*[F.col(c) for c in [BATCH_COLUMN, *order] if c in df.columns])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), rank)
    return df.groupBy(*key).agg(best.alias("_row")).select(*key, "_row.*")


def read_keyed(spark: SparkSession, path: str, key: list[str], order: list[str]) -> DataFrame:
    """The current state of a keyed batch table (latest row per key)."""
    return latest_per_key(read_batches(spark, path), key, order).drop(BATCH_COLUMN)


def compact(spark: SparkSession, path: str, out: str, key: list[str], order: list[str]) -> DataFrame:
    """Writes the current state of a keyed table to a new folder, as batch 0."""
    state = read_keyed(spark, path, key, order)
    write_batch(state, out, 0)
    return read_batches(spark, out).drop(BATCH_COLUMN)
