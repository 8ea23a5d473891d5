"""Joins against lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chatsieve.session import BROADCAST_MAX_BYTES, text_bytes

# Every Python worker holds a copy of such a table, at several times its size as text.
COPIED_MAX_BYTES = 16 << 20


def small_table(table: DataFrame, max_bytes: int = COPIED_MAX_BYTES) -> list[Row] | None:
    """The rows of a lookup table, or None when its values take more than ``max_bytes`` as text."""
    return table.collect() if text_bytes(table) <= max_bytes else None


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", *, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Joins ``big`` with a lookup table.

    The lookup side is broadcast when its values take at most ``max_bytes`` as
    text, which one aggregation measures; otherwise the join is left
    to the planner, which shuffles both sides and lets adaptive execution
    split skewed keys.
    """
    if text_bytes(small) <= max_bytes:
        small = F.broadcast(small)
    return big.join(small, on, how)
