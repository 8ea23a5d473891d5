"""The named jobs. Each is a function of ``(spark, data_dir)`` that reads the
project tables from ``data_dir`` and returns its result as a DataFrame.
Jobs that write (corpora, topics, keyed tables, checkpoints) write under a
fresh folder inside the session's shared checkpoint folder."""
