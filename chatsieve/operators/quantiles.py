"""Exact, linearly interpolated quantiles per group, without gathering a group.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which is fine for few distinct values (document lengths) but not for
continuous ones (time lags). Here the order statistics are found with a
distributed rank instead:

1. count each distinct (group, value): heavy values collapse before the
   shuffle;
2. range-partition those counts by (group, value) and store them, so every
   partition holds a balanced slice of the value order;
3. running counts within each partition plus the totals of earlier
   partitions give each value's cumulative count;
4. the values whose cumulative counts bracket the wanted ranks are picked
   with a join against a small table of targets.

With the n sorted values x(0..n-1) of a group and h = q (n - 1), the result
is x(floor h) + (h - floor h)(x(floor h + 1) - x(floor h)).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.operators.joins import join_small


def _same_group(left: str, right: str, group: list[str]):
    """Null-safe equality of the group columns of two aliased sides."""
    cond = F.lit(True)
    for g in group:
        cond = cond & F.col(f"{left}.{g}").eqNullSafe(F.col(f"{right}.{g}"))
    return cond


def exact_quantiles(
    df: DataFrame,
    group: list[str],
    value: str,
    qs: Iterable[float],
    store: Callable[[DataFrame], DataFrame],
    count: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``group..., q, value`` for each group present and each q in ``qs``.

    ``store`` writes a DataFrame to a table in the shared folder and returns
    it read back; the range-partitioned counts are stored once because two
    branches of the plan must see the same partition numbers. With ``count``
    the rows are already counted: each stands for that many copies of its
    value. Null values are ignored.
    """
    qs = list(qs)
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    present = df.where(F.col(value).isNotNull())
    if count is None:
        counts = present.groupBy(*group, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    else:
        counts = present.select(*group, F.col(value).alias("_v"), F.col(count).alias("_c"))
    ranged = store(
        counts.repartitionByRange(parts, *group, "_v").select(
            *group, "_v", "_c", F.spark_partition_id().alias("_pid")
        )
    )
    totals = ranged.groupBy("_pid", *group).agg(F.sum("_c").alias("_tot"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *group, F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off"), "_tot"
    )
    upto = Window.partitionBy("_pid", *group).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_offsets = ranged.alias("v").join(
        offsets.alias("o"), (F.col("v._pid") == F.col("o._pid")) & _same_group("v", "o", group), "inner"
    ).select("v.*", "o._off")
    cumulative = with_offsets.withColumn("_cum", F.col("_off") + F.sum("_c").over(upto)).select(
        *group, "_v", (F.col("_cum") - F.col("_c")).alias("_before"), "_cum"
    )
    sizes = offsets.groupBy(*group).agg(F.sum("_tot").alias("_n"))
    h = F.col("q") * (F.col("_n") - 1)
    targets = (
        sizes.select(*group, "_n", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
        .withColumn("_lo", F.floor(h).cast("long"))
        .withColumn("_frac", h - F.floor(h))
        .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
    )
    # Each target rank k is the value with _before <= k < _cum; the targets
    # are a few rows per group, broadcast to the value table when few groups.
    ranks = targets.select(*group, "q", F.explode(F.array("_lo", "_hi")).alias("_k")).distinct()
    cum = cumulative.alias("c")
    hit = join_small(
        cum,
        ranks.alias("r"),
        _same_group("c", "r", group) & (F.col("c._before") <= F.col("r._k")) & (F.col("r._k") < F.col("c._cum")),
        "inner",
    ).select(*[F.col(f"r.{g}").alias(g) for g in group], F.col("r.q").alias("q"), F.col("r._k").alias("_k"), F.col("c._v").alias("_x"))
    lo = hit.withColumnRenamed("_k", "_lo").withColumnRenamed("_x", "_x_lo").alias("l")
    hi = hit.withColumnRenamed("_k", "_hi").withColumnRenamed("_x", "_x_hi").alias("u")
    joined = (
        targets.alias("t")
        .join(lo, _same_group("t", "l", group) & (F.col("t.q") == F.col("l.q")) & (F.col("t._lo") == F.col("l._lo")), "left")
        .join(hi, _same_group("t", "u", group) & (F.col("t.q") == F.col("u.q")) & (F.col("t._hi") == F.col("u._hi")), "left")
        .select("t.*", "l._x_lo", "u._x_hi")
    )
    result = F.col("_x_lo") + F.col("_frac") * (F.col("_x_hi") - F.col("_x_lo"))
    return joined.select(*group, "q", result.alias("value"))
