"""Which records of a topic a stream has processed, as ranges of offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve.operators.joins import join_small
from chatsieve.streaming.runs import RunTable

OFFSET_RANGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("last_offset", T.LongType()),
    ]
)
# Offsets are put in order within blocks of this many, so that a busy partition takes many tasks.
BLOCK = 1 << 20
# Known ranges of fewer offsets than the first are looked up by blocks of the second.
LONG_RANGE, SMALL_BLOCK = 1 << 16, 1 << 8


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that overlap or follow each other without a gap, as one."""
    order = Window.partitionBy("topic", "partition").orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("starts", F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("long"))
    numbered = starts.withColumn("number", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    found = numbered.groupBy("topic", "partition", "number").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    return found.drop("number")


def offset_ranges(records: DataFrame) -> DataFrame:
    """The longest runs of consecutive offsets among ``records``, which may repeat."""
    key = ["topic", "partition", F.floor(F.col("offset") / BLOCK).alias("block")]
    offsets = records.select(*key, "offset").distinct()
    place = F.row_number().over(Window.partitionBy("topic", "partition", "block").orderBy("offset"))
    runs = offsets.withColumn("run", F.col("offset") - place).groupBy("topic", "partition", "block", "run")
    return merged_ranges(runs.agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")).drop("block", "run"))


def known_offsets(path: str) -> RunTable:
    """The table of processed ranges at ``path``."""
    return RunTable(path, OFFSET_RANGES, merged_ranges)


def without_known(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """``records`` whose offset is in none of the ``ranges``.

    A record meets the few long ranges of its partition, and of the short ones only
    those in its own small block of offsets.
    """
    known = ranges.toDF("known_topic", "known_partition", "first_offset", "last_offset")
    long = F.col("last_offset") - F.col("first_offset") >= LONG_RANGE
    blocks = F.sequence(*[F.floor(F.col(c) / SMALL_BLOCK) for c in ("first_offset", "last_offset")])
    short = known.where(~long).withColumn("known_block", F.explode(blocks))
    inside = (F.col("topic") == F.col("known_topic")) & (F.col("partition") == F.col("known_partition"))
    inside &= F.col("offset").between(F.col("first_offset"), F.col("last_offset"))
    rest = join_small(records, known.where(long), inside, "left_anti")
    return join_small(rest, short, inside & (F.floor(F.col("offset") / SMALL_BLOCK) == F.col("known_block")), "left_anti")


def gaps_before(ranges: DataFrame) -> DataFrame:
    """``ranges`` with ``missing_before``, the offsets between a range and the one before it in its partition."""
    order = Window.partitionBy("topic", "partition").orderBy("first_offset")
    return ranges.withColumn("missing_before", F.col("first_offset") - F.lag("last_offset").over(order) - 1)
