"""Session-level helpers: where jobs may write, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables up to this size as text are shipped to executors whole
# (broadcast join); larger ones go through a shuffle join.
BROADCAST_MAX_BYTES = 64 << 20
# Word lists embedded as literal arrays inside expressions must stay small:
# membership tests on them are linear per token.
INLINE_MAX_WORDS = 2_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``). On a cluster jobs never fall back to
    a machine-local temporary folder: it would not survive the loss of an
    executor. Only a ``local`` master, where driver and executors share one
    machine, gets a scratch folder of its own when none is set.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, a laptop) has no shared folder;
        # its own scratch folder is as durable as the session itself.
        value = tempfile.mkdtemp(prefix="chatsieve-")
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir() or value
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running jobs "
            "that write intermediate tables or stream checkpoints"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/chatsieve/{job}/{uuid.uuid4().hex}"


def text_bytes(df: DataFrame) -> int:
    """The size of all values as text, with some bytes for each row."""
    values = [F.coalesce(F.octet_length(df[f"`{c}`"].cast("string")), F.lit(0)) for c in df.columns]
    return df.agg(F.sum(sum(values, F.lit(16)))).first()[0] or 0


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def small_values(df: DataFrame, column: str, limit: int = INLINE_MAX_WORDS) -> list | None:
    """Distinct values of a lookup column, or None when there are over ``limit``.

    Only for fixed lookup tables (word lists); callers fall back to a join
    when None is returned.
    """
    values = df.select(column).where(df[column].isNotNull()).distinct()
    if not row_count_at_most(values, limit):
        return None
    return sorted(r[0] for r in values.collect())
