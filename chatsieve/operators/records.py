"""Repair of raw dump files whose records span several lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.text import WS, normalize_record_text
from chatsieve.sources.corpus import running_sum

RECORD_START = r"^[0-9]+,"


def _kept_lines(dump_lines: DataFrame) -> DataFrame:
    blank = F.col("line").rlike(r"\A" + WS + r"*\z")
    lines = dump_lines.where((F.col("line_no") >= 1) & ~blank).select("file", "line_no", "line")
    lines = lines.withColumn("_is_start", F.col("line").rlike(RECORD_START).cast("int"))
    return running_sum(lines, "file", "line_no", "_is_start", "_record")


def reassemble_records(dump_lines: DataFrame) -> DataFrame:
    """Records rebuilt from dump lines, one per record start.

    Line 0 (the header) and blank lines are skipped. A line starting with
    digits and a comma starts a record; other lines continue the latest
    record of the same file. The record is the text after the first comma
    and each continuation, every line followed by a line feed.
    """
    lines = _kept_lines(dump_lines).where(F.col("_record") > 0)
    piece = F.concat(
        F.when(F.col("_is_start") == 1, F.regexp_replace("line", RECORD_START, "")).otherwise(F.col("line")),
        F.lit("\n"),
    )
    return (
        lines.withColumn("_piece", piece)
        .groupBy("file", "_record")
        .agg(
            F.min("line_no").alias("start_line"),
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("line_no", "_piece"))), lambda s: s["_piece"]), ""
            ).alias("record"),
        )
        .select("file", "start_line", "record")
    )


def orphan_lines(dump_lines: DataFrame) -> DataFrame:
    """Kept lines that come before a file's first record start (rejects)."""
    return _kept_lines(dump_lines).where(F.col("_record") == 0).select("file", "line_no", "line")


def distinct_records(records: DataFrame) -> DataFrame:
    """Exact duplicates removed: one row per record string, with copies.

    The file and start line of the first occurrence are kept.
    """
    return (
        records.groupBy("record")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("file", "start_line")).alias("_first"))
        .select("record", "copies", "_first.file", "_first.start_line")
    )


def repair_dump_corpus(dump_lines: DataFrame) -> DataFrame:
    """Distinct repaired records and their cleaned text."""
    distinct = distinct_records(reassemble_records(dump_lines))
    return distinct.select("record", normalize_record_text("record").alias("text"))
