"""Line corpora and CSV corpora: reading them from line tables or files, and
writing line corpora.

A corpus file arrives as rows ``(file, line_no, line)``. Jobs that need
line order use running sums computed in two levels (within blocks of lines,
then across block totals), so one huge file never has to pass through a
single task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.functions.text import WS
from chatsieve.operators.joins import join_small

HEADER = "text"
LINE_BLOCK = 1 << 16
# A quoted CSV field up to its closing quote, with doubled quotes inside. Only
# possessive repeats, so that long fields need neither stack nor backtracking.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# A whole field. Quotes are plain text in a field that does not start with one,
# and so is what follows a closing quote; a quote left open runs to the end.
_FIELD = rf'{_QUOTED}"?+[^,]*+|[^",][^,]*+|'
# A line that ends inside a quoted field, when it starts outside of one.
_LEFT_OPEN = rf'\A(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+{_QUOTED}\z'


def strip_outer_ws(column) -> F.Column:
    """Removes leading and trailing Unicode white space."""
    col = F.col(column) if isinstance(column, str) else column
    return F.regexp_replace(col, r"\A" + WS + "+|" + WS + r"+\z", "")


def corpora_of_format(corpora: DataFrame, fmt: str) -> DataFrame:
    return corpora.where(F.col("format") == fmt)


def running_sum(df: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` up to this row of its group, by the integer ``order`` column.

    Sums are taken within blocks of ``LINE_BLOCK`` consecutive positions and
    then combined with those of earlier blocks, so a group larger than one
    task's memory is still processed in parallel.
    """
    with_blk = df.withColumn("_blk", F.floor(F.col(order) / LINE_BLOCK))
    totals = with_blk.groupBy(group, "_blk").agg(F.sum(value).alias("_blk_total"))
    before = F.coalesce(F.sum("_blk_total").over(_earlier(group, order="_blk")), F.lit(0))
    offsets = totals.select(group, "_blk", before.alias("_blk_offset"))
    within = F.coalesce(F.sum(value).over(_earlier(group, "_blk", order=order, last=Window.currentRow)), F.lit(0))
    return (
        with_blk.join(offsets, [group, "_blk"], "inner")
        .withColumn(out, F.col("_blk_offset") + within)
        .drop("_blk", "_blk_offset")
    )


def _earlier(*group: str, order: str, last: int = -1):
    """The rows of a group before this one (or up to ``last``)."""
    return Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, last)


def line_corpus(corpus_lines: DataFrame, corpora: DataFrame, corpus: str | None = None) -> DataFrame:
    """Documents of line corpora: one per line after the header, trimmed.

    No CSV parsing: quotes and commas stay. Blank lines are empty
    documents and repeated documents stay.
    """
    lines = corpus_lines
    if corpus is not None:
        lines = lines.where(F.col("corpus") == corpus)
    wanted = corpora_of_format(corpora, "lines").select("corpus")
    lines = join_small(lines, wanted, "corpus", "left_semi")
    return lines.where(F.col("line_no") >= 1).select("corpus", "file", "line_no", strip_outer_ws("line").alias("text"))


def csv_corpus_lines(corpus_lines: DataFrame, corpora: DataFrame) -> DataFrame:
    """``(file, line_no, line)`` of the corpora stored as quoted CSV files."""
    wanted = corpora_of_format(corpora, "csv").select("corpus")
    return join_small(corpus_lines, wanted, "corpus", "left_semi").select("file", "line_no", "line")


def _with_csv_states(rows: DataFrame, *group: str, order: str) -> DataFrame:
    """Adds ``_if_out`` and ``_if_in``: whether a row starts inside a quoted field if its group starts outside or inside of one.

    ``_out`` and ``_in`` say the same of the end of a row, given its start. So a
    row sets the state, keeps it or turns it over; before a row stands what
    the last setting row left, turned over once for every turning row since.
    """
    earlier = _earlier(*group, order=order)
    turns = (F.col("_out") & ~F.col("_in")).cast("long")
    rows = rows.withColumn("_turned", F.coalesce(F.sum(turns).over(earlier), F.lit(0)))
    # A setting row's state, less the turns before it.
    left = F.when(F.col("_out") == F.col("_in"), F.col("_out").cast("long") + F.col("_turned"))
    rows = rows.withColumn("_set", F.last(left, ignorenulls=True).over(earlier))
    states = {name: (F.coalesce("_set", F.lit(start)) + F.col("_turned")) % 2 == 1 for name, start in (("_if_out", 0), ("_if_in", 1))}
    return rows.withColumns(states).drop("_turned", "_set")


def with_csv_records(lines: DataFrame) -> DataFrame:
    """Adds each line's record, counted from 0 in its file, and whether the line ends inside a quoted field: ``_record``, ``_open``.

    Blocks of lines are read for both states that they may start in. One row
    a block then tells the next blocks its end state and number of records.
    """
    lines = lines.withColumns(
        {
            "_blk": F.floor(F.col("line_no") / LINE_BLOCK),
            "_out": F.col("line").rlike(_LEFT_OPEN),
            "_in": F.concat(F.lit('"'), F.col("line")).rlike(_LEFT_OPEN),
        }
    )
    lines = _with_csv_states(lines, "file", "_blk", order="line_no")
    # A line that starts outside of a quoted field starts a record.
    so_far = _earlier("file", "_blk", order="line_no", last=Window.currentRow)
    kinds = ("_if_out", "_if_in")
    lines = lines.withColumns({f"{k}_records": F.sum((~F.col(k)).cast("long")).over(so_far) for k in kinds})
    lines = lines.withColumns({f"{k}_open": F.when(F.col(k), F.col("_in")).otherwise(F.col("_out")) for k in kinds})

    ends = [F.max_by(f"{k}_open", "line_no").alias(end) for k, end in zip(kinds, ("_out", "_in"), strict=True)]
    blocks = lines.groupBy("file", "_blk").agg(*ends, *(F.max(f"{k}_records").alias(f"{k}_total") for k in kinds))
    blocks = _with_csv_states(blocks, "file", order="_blk").withColumnRenamed("_if_out", "_inside")
    total = F.when(F.col("_inside"), F.col("_if_in_total")).otherwise(F.col("_if_out_total"))
    before = F.coalesce(F.sum(total).over(_earlier("file", order="_blk")), F.lit(0))
    blocks = blocks.select("file", "_blk", "_inside", before.alias("_before"))

    def actual(suffix):
        return F.when(F.col("_inside"), F.col(f"_if_in{suffix}")).otherwise(F.col(f"_if_out{suffix}"))

    return lines.join(blocks, ["file", "_blk"]).select(
        "file", "line_no", "line", (F.col("_before") + actual("_records") - 1).alias("_record"), actual("_open").alias("_open")
    )


def csv_field_text(field: F.Column) -> F.Column:
    """The content of a field as it stands in the file; null for an empty one without quotes."""
    quoted = F.replace(F.regexp_extract(field, rf"\A({_QUOTED})", 1).substr(F.lit(2), F.length(field)), F.lit('""'), F.lit('"'))
    behind = F.regexp_replace(field, rf'\A{_QUOTED}"?+', "")
    return F.when(field.startswith('"'), F.concat(quoted, behind)).when(field != "", field)


def raw_csv_records(lines: DataFrame) -> DataFrame:
    """``(file, record_no, raw)`` of CSV files given as ``(file, line_no, line)`` rows.

    A line continues the record before it when it starts inside a quoted
    field. Record 0 of each file is its header. Lines may end in a carriage
    return, which belongs to no field.
    """
    line = F.when(F.col("_open"), F.col("line")).otherwise(F.regexp_replace("line", r"\r\z", ""))
    pieces = F.array_sort(F.collect_list(F.struct("line_no", line.alias("line"))))
    raw = F.array_join(F.transform(pieces, lambda s: s["line"]), "\n")
    return with_csv_records(lines).groupBy("file", F.col("_record").alias("record_no")).agg(raw.alias("raw"))


def csv_column(records: DataFrame, field: str = "text") -> DataFrame:
    """``(file, record_no, text)``: the header's ``field`` column of raw CSV records.

    ``text`` is null for an unquoted empty field, otherwise exactly the field
    content. ``records`` is read once more for the headers, so callers pass a
    stored table rather than a long plan.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("raw")), F.lit(f",({_FIELD})"), F.lit(1))
    headers = records.where(F.col("record_no") == 0).select(
        "file", F.array_position(F.transform(fields, csv_field_text), field).cast("int").alias("_pos")
    )
    found = join_small(records.where(F.col("record_no") > 0), headers, "file", "inner").select(
        "file", "record_no", F.when(F.col("_pos") > 0, F.get(fields, F.col("_pos") - 1)).alias("_field")
    )
    return found.select("file", "record_no", csv_field_text(F.col("_field")).alias("text"))


def parse_csv_lines(lines: DataFrame, field: str = "text") -> DataFrame:
    """The ``field`` column of CSV files given as ``(file, line_no, line)`` rows."""
    return csv_column(raw_csv_records(lines), field)


def csv_records(corpus_lines: DataFrame, corpora: DataFrame, field: str = "text") -> DataFrame:
    """Records of quoted CSV corpora whose fields may span lines."""
    return parse_csv_lines(csv_corpus_lines(corpus_lines, corpora), field)


def write_line_corpus(docs: DataFrame, path: str, order: list[str] | None = None) -> DataFrame:
    """Writes documents as line corpora, one folder per corpus.

    Every file starts with the header line ``text`` and holds one document
    per line. With ``order`` the documents are range-partitioned and sorted
    by it, so files in name order hold the corpus in that order. Documents
    containing a line feed or carriage return cannot be written as one line;
    they are returned as rejects and not written.
    """
    bad = F.col("text").contains("\n") | F.col("text").contains("\r")
    rejects = docs.where(bad)
    keep = ["corpus", "text"] + list(order or [])
    good = docs.where(~bad & F.col("text").isNotNull()).select(*keep)
    if order:
        good = good.repartitionByRange("corpus", *order).sortWithinPartitions("corpus", *order)
    else:
        good = good.sortWithinPartitions("corpus")
    header = HEADER

    def with_header_rows(batches):
        # Per partition: a header row before the first document of each
        # corpus; _seq keeps the incoming order through the writer's sort.
        seen: set = set()
        seq = 0
        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            for corpus, part in pdf.groupby("corpus", sort=False):
                if corpus not in seen:
                    seen.add(corpus)
                    out.append(pd.DataFrame({"corpus": [corpus], "text": [header], "_order": [0], "_seq": [0]}))
                n = len(part)
                out.append(
                    pd.DataFrame(
                        {
                            "corpus": part["corpus"].values,
                            "text": part["text"].values,
                            "_order": [1] * n,
                            "_seq": range(seq, seq + n),
                        }
                    )
                )
                seq += n
            yield pd.concat(out, ignore_index=True)

    with_headers = good.select("corpus", "text").mapInPandas(
        with_header_rows, "corpus string, text string, _order int, _seq long"
    )
    (
        with_headers.sortWithinPartitions("corpus", "_order", "_seq")
        .select("corpus", "text")
        .write.mode("errorifexists")
        .partitionBy("corpus")
        .text(path)
    )
    return rejects


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of line-corpus files written by :func:`write_line_corpus`.

    The first line of each file is its header and is skipped. Line order
    within a file is not kept.
    """
    lines = (
        spark.read.text(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    firsts = lines.where(F.col("_block") == 0).groupBy("_file").agg(F.min("_pos").alias("_pos"))
    return lines.join(firsts, ["_file", "_pos"], "left_anti").select(
        *[c for c in lines.columns if not c.startswith("_")], F.col("value").alias("text")
    ).drop("value")
