"""Jobs over dump files and line or CSV corpora."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import normalize_record_text as normalize_record_expr
from chatsieve.operators import profile, records
from chatsieve.operators.language import best_memory, translate_lines_from_memory
from chatsieve.operators.joins import join_small
from chatsieve.plans.common import materialize, read_table, stop_words
from chatsieve.session import new_run_dir
from chatsieve.sources import corpus as cs


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "corpus_lines"), read_table(spark, data_dir, "corpora")


def line_documents(spark: SparkSession, data_dir: str, corpus: str | None = None) -> DataFrame:
    lines, corpora = _lines(spark, data_dir)
    return cs.line_corpus(lines, corpora, corpus)


def csv_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the CSV corpora.

    The raw records are stored once, so lines are put together once however
    often the profiling jobs downstream read their input.
    """
    lines, corpora = _lines(spark, data_dir)
    return cs.csv_column(materialize(cs.raw_csv_records(cs.csv_corpus_lines(lines, corpora)), "csv_corpus", "records"))


def read_line_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_documents(spark, data_dir)


def read_csv_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_documents(spark, data_dir)


def write_line_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every line corpus to files and reads them back as (corpus, text, copies)."""
    out = f"{new_run_dir(spark, 'write_line_corpus')}/corpora"
    cs.write_line_corpus(line_documents(spark, data_dir), out)
    back = cs.read_line_files(spark, out)
    return back.groupBy("corpus", "text").agg(F.count(F.lit(1)).alias("copies"))


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = profile.text_lengths(line_documents(spark, data_dir))
    return docs.select("file", "line_no", F.col("n_chars").cast("int"), F.col("n_words").cast("int"))


def reassemble_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.reassemble_records(read_table(spark, data_dir, "dump_lines"))


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.distinct_records(records.reassemble_records(read_table(spark, data_dir, "dump_lines")))


def normalize_record_text(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = records.reassemble_records(read_table(spark, data_dir, "dump_lines")).select("record").distinct()
    return recs.select("record", normalize_record_expr("record").alias("normalized"))


def repair_dump_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired, deduplicated, cleaned records; written as a line corpus.

    Lines before a file's first record are written to a rejects table.
    """
    dump = read_table(spark, data_dir, "dump_lines")
    result = materialize(records.repair_dump_corpus(dump), "repair_dump_corpus")
    run = new_run_dir(spark, "repair_dump_corpus")
    records.orphan_lines(dump).write.parquet(f"{run}/rejected_lines")
    rejects = cs.write_line_corpus(result.select(F.lit("repaired").alias("corpus"), "text"), f"{run}/corpus")
    rejects.write.parquet(f"{run}/rejected_texts")
    return result


def label_corpus(spark: SparkSession, data_dir: str, corpus: str = "propaganda_en", label: int = 1) -> DataFrame:
    docs = line_documents(spark, data_dir, corpus)
    return docs.select("file", "line_no", "text", F.lit(label).cast("int").alias("target"))


def combine_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled line corpus, labelled by its class, as one union."""
    lines, corpora = _lines(spark, data_dir)
    labelled = corpora.where(F.col("target").isNotNull()).select("corpus", F.col("target").cast("int"))
    docs = cs.line_corpus(lines, corpora)
    return join_small(docs, labelled, "corpus", "inner").select("corpus", "file", "line_no", "text", "target")


def drop_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_documents(spark, data_dir).where(F.col("text").isNotNull())


def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents; non-English corpora rendered through the memory.

    One pass over the lines: every document meets the memory in one left
    join, and only non-English documents take the remembered translation.
    """
    lines, corpora = _lines(spark, data_dir)
    labelled = corpora.where(F.col("target").isNotNull()).select(
        "corpus", F.col("target").cast("int"), "language"
    )
    docs = join_small(cs.line_corpus(lines, corpora), labelled, "corpus", "inner")
    best = best_memory(read_table(spark, data_dir, "translation_memory")).select(
        "language", F.col("text").alias("_key"), "translation"
    )
    joined = docs.join(best, (docs["language"] == best["language"]) & (docs["text"] == best["_key"]), "left")
    text = F.when(docs["language"] == "en", docs["text"]).otherwise(F.col("translation"))
    return joined.select("corpus", "file", "line_no", text.alias("text"), "target").where(F.col("text").isNotNull())


def build_labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_corpus(spark, data_dir)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_balance(labelled_corpus(spark, data_dir))


SPLIT_SEED = 42
VALIDATION_PERCENT = 20


def split_column(seed: int = SPLIT_SEED, percent: int = VALIDATION_PERCENT):
    """'validation' for about ``percent``% of documents by a seeded MD5 of the key."""
    h = F.conv(F.substring(F.md5(F.concat_ws("/", F.lit(str(seed)), F.col("file"), F.col("line_no").cast("string"))), 1, 8), 16, 10).cast("long")
    return F.when(h % 100 < percent, F.lit("validation")).otherwise(F.lit("train"))


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = labelled_corpus(spark, data_dir)
    return docs.select("file", "line_no", "target", split_column().alias("split"))


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.corpus_size(csv_documents(spark, data_dir))


def length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.length_quantiles(csv_documents(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.length_histogram(csv_documents(spark, data_dir))


def length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.length_density(csv_documents(spark, data_dir))


def length_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.length_normality(csv_documents(spark, data_dir))


def profile_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_corpus(csv_documents(spark, data_dir))


def top_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_ngrams(csv_documents(spark, data_dir))


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_terms(csv_documents(spark, data_dir), stop_words(spark, data_dir))


def top_terms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = labelled_corpus(spark, data_dir)
    return profile.top_terms(docs, stop_words(spark, data_dir), k=50, group=["target"])


def translate_news_resumable(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Translates news lines not yet in the ledger and appends them with their key.

    The output table is its own ledger: a line is pending when its key is
    in neither the given progress table nor the output. Each run appends
    the new translations in one write, so progress and output commit
    together and a rerun adds nothing.
    """
    lines = read_table(spark, data_dir, "corpus_lines")
    news_lines = lines.where((F.col("corpus") == "news_uk") & (F.col("line_no") >= 1)).select(
        "file", (F.col("line_no") - 1).alias("line_idx"), F.col("line").alias("source")
    )
    ledger = read_table(spark, data_dir, "translation_progress").select("file", "line_idx").distinct()
    output = output or f"{new_run_dir(spark, 'translate_news_resumable')}/translations"
    pending = news_lines.join(ledger, ["file", "line_idx"], "left_anti")
    try:
        done = spark.read.parquet(output).select("file", "line_idx")
        pending = pending.join(done, ["file", "line_idx"], "left_anti")
    except AnalysisException:  # no output table before the first run
        pass
    memory = read_table(spark, data_dir, "translation_memory")
    out = translate_lines_from_memory(pending, memory, "uk").select("file", "line_idx", "source", "translation", "status")
    out.write.mode("append").parquet(output)
    return spark.read.parquet(output)


# DuckDB SQL over the tables as views, stating the results above.

_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NON_WS = "[^" + _WS[1:]

LINE_DOCUMENTS_SQL = f"""
SELECT l.corpus, l.file, l.line_no, regexp_replace(l.line, '^{_WS}+|{_WS}+$', '', 'g') AS text
FROM corpus_lines l JOIN corpora c ON l.corpus = c.corpus
WHERE c.format = 'lines' AND l.line_no >= 1
"""

DOCUMENT_LENGTHS_SQL = f"""
WITH d AS ({LINE_DOCUMENTS_SQL})
SELECT file, line_no, CAST(length(text) AS INTEGER) AS n_chars,
       CAST(len(regexp_extract_all(text, '{_NON_WS}+')) AS INTEGER) AS n_words
FROM d
"""

PROPAGANDA_LABELLED_SQL = f"""
WITH d AS ({LINE_DOCUMENTS_SQL})
SELECT file, line_no, text, CAST(1 AS INTEGER) AS target FROM d WHERE corpus = 'propaganda_en'
"""

ALL_LABELLED_SQL = f"""
WITH d AS ({LINE_DOCUMENTS_SQL})
SELECT d.corpus, file, line_no, text, CAST(c.target AS INTEGER) AS target
FROM d JOIN corpora c ON d.corpus = c.corpus WHERE c.target IS NOT NULL
"""

_BEST_MEMORY_SQL = """
best AS (SELECT language, text, first(translation ORDER BY translated_at DESC, translation ASC) AS translation
         FROM translation_memory GROUP BY language, text)
"""

TRAINING_CORPUS_SQL = f"""
WITH d AS ({LINE_DOCUMENTS_SQL}), {_BEST_MEMORY_SQL},
lab AS (SELECT d.corpus, d.file, d.line_no, d.text, CAST(c.target AS INTEGER) AS target, c.language
        FROM d JOIN corpora c ON d.corpus = c.corpus WHERE c.target IS NOT NULL)
SELECT corpus, file, line_no, text, target FROM (
  SELECT corpus, file, line_no, text, target FROM lab WHERE language = 'en'
  UNION ALL
  SELECT lab.corpus, lab.file, lab.line_no, best.translation AS text, lab.target
  FROM lab LEFT JOIN best ON lab.language = best.language AND lab.text = best.text
  WHERE lab.language <> 'en') WHERE text IS NOT NULL
"""

CLASS_COUNTS_SQL = f"""
SELECT target, count(*) AS n_docs FROM ({TRAINING_CORPUS_SQL}) GROUP BY target
"""

SEEDED_SPLIT_SQL = f"""
SELECT file, line_no, target,
  CASE WHEN CAST('0x' || substr(md5('42/' || file || '/' || CAST(line_no AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20
       THEN 'validation' ELSE 'train' END AS split
FROM ({TRAINING_CORPUS_SQL})
"""

DUMP_RECORDS_SQL = f"""
WITH kept AS (
  SELECT file, line_no, line, CASE WHEN regexp_matches(line, '^[0-9]+,') THEN 1 ELSE 0 END AS st
  FROM dump_lines WHERE line_no >= 1 AND NOT regexp_full_match(line, '{_WS}*')),
g AS (SELECT *, sum(st) OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec FROM kept)
SELECT file, min(line_no) AS start_line,
       string_agg(CASE WHEN st = 1 THEN regexp_replace(line, '^[0-9]+,', '') ELSE line END || chr(10), '' ORDER BY line_no) AS record
FROM g WHERE rec > 0 GROUP BY file, rec
"""

DISTINCT_DUMP_RECORDS_SQL = f"""
SELECT record, count(*) AS copies, min(struct_pack(f := file, s := start_line)).f AS file,
       min(struct_pack(f := file, s := start_line)).s AS start_line
FROM ({DUMP_RECORDS_SQL}) GROUP BY record
"""

_RECORD_CLEANING = f"""
r1 AS (SELECT record, CASE WHEN starts_with(record, '"') THEN substr(record, 2, greatest(length(record) - 3, 0)) ELSE record END AS x FROM r0),
r2 AS (SELECT record, regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g') AS x FROM r1),
r3 AS (SELECT record, replace(replace(replace(replace(x, chr(10), ''), '&nbsp;', ''), '""', '"'), '/', '') AS x FROM r2),
r4 AS (SELECT record, replace(replace(replace(replace(replace(x, '...', ''), '[...]', ''), '[---]', ''), '[--]', ''), '[]', '') AS x FROM r3),
r5 AS (SELECT record, regexp_replace(x, '  +', ' ', 'g') AS x FROM r4)
"""

RECORD_CLEANING_SQL = f"""
WITH r0 AS (SELECT DISTINCT record FROM ({DUMP_RECORDS_SQL})), {_RECORD_CLEANING}
SELECT record, x AS normalized FROM r5
"""

REPAIRED_CORPUS_SQL = f"""
WITH r0 AS (SELECT DISTINCT record FROM ({DUMP_RECORDS_SQL})), {_RECORD_CLEANING}
SELECT record, x AS text FROM r5
"""

PENDING_NEWS_TRANSLATIONS_SQL = f"""
WITH {_BEST_MEMORY_SQL},
lines AS (SELECT file, line_no - 1 AS line_idx, line AS source FROM corpus_lines WHERE corpus = 'news_uk' AND line_no >= 1),
pending AS (SELECT * FROM lines WHERE NOT EXISTS (
  SELECT 1 FROM translation_progress p WHERE p.file = lines.file AND p.line_idx = lines.line_idx))
SELECT p.file, p.line_idx, p.source, b.translation, CASE WHEN b.translation IS NULL THEN 'none' ELSE 'memory' END AS status
FROM pending p LEFT JOIN best b
  ON b.language = 'uk' AND b.text = regexp_replace(p.source, '^{_WS}+|{_WS}+$', '', 'g')
"""
