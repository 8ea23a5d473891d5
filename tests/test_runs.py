"""Merged runs and offset ranges against plain lists, in any order of arrival."""

import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve.streaming import offsets, runs, sinks

TOTALS = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def totals(path):
    return sinks.running_totals(str(path), TOTALS, ["k"])


def counted(df):
    return {r.k: r.n for r in df.collect()}


def test_few_runs_hold_all_batches():
    table = totals("t")
    for batches in [*range(100), 10_000, 525_000]:
        held = [range(int(a), int(b) + 1) for a, b in (run.removeprefix("t/").split("-") for run in table.runs(batches))]
        assert [n for r in held for n in r] == list(range(batches)) if batches < 100 else sum(map(len, held)) == batches
        assert len(held) <= (runs.FAN - 1) * (1 + math.log(max(batches, 1), runs.FAN))


def test_merging_repeats_and_deletes_without_changing_what_readers_see(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "FAN", 2)
    table = totals(tmp_path / "t")
    assert table.batches(spark) == 0 and table.current(spark).count() == 0
    early = None
    for batch in range(6):
        rows = spark.createDataFrame([("all", 1), (f"k{batch % 2}", batch)], TOTALS)
        table.write(rows, batch)
        table.write(rows, batch)  # repeated after a failure
        if batch == 4:
            early = table.read(spark, table.batches(spark))
    assert counted(early) == {"all": 5, "k0": 6, "k1": 4}
    assert table.drop_merged(spark, needed=5) > 0
    assert counted(early) == {"all": 5, "k0": 6, "k1": 4}
    assert counted(totals(tmp_path / "t").current(spark)) == {"all": 6, "k0": 6, "k1": 9}


def test_an_interrupted_merge_is_not_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "FAN", 2)
    table = totals(tmp_path / "t")
    for batch in range(3):
        table.write(spark.createDataFrame([("all", 1)], TOTALS), batch)
    # The next batch is written, the merges that it asks for are not.
    spark.createDataFrame([("all", 1)], TOTALS).write.parquet(f"{tmp_path}/t/3-3")
    assert counted(table.current(spark)) == {"all": 3}
    table.write(spark.createDataFrame([("all", 1)], TOTALS), 3)
    assert counted(table.current(spark)) == {"all": 4}


def test_ranges_do_not_depend_on_order_batches_or_copies(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 8)
    monkeypatch.setattr(runs, "FAN", 2)
    draw = random.Random(4)
    records = [("t", p, o) for p in range(2) for o in range(60) if draw.random() < 0.8]
    expected = []
    for topic, partition, offset in records:
        if expected and expected[-1][:2] == (topic, partition) and expected[-1][3] == offset - 1:
            expected[-1] = (topic, partition, expected[-1][2], offset)
        else:
            expected.append((topic, partition, offset, offset))
    arriving = records + draw.sample(records, 30)
    draw.shuffle(arriving)
    stored = 0
    for batch in range(5):
        part = spark.createDataFrame(arriving[batch::5], "topic string, partition int, offset long")
        for _ in range(2 if batch == 3 else 1):
            new = sinks.store_new_records(part, f"{tmp_path}/records", batch).count()
        stored += new
    assert stored == len(records)
    found = offsets.known_offsets(f"{tmp_path}/records_offsets").current(spark)
    assert sorted(map(tuple, found.collect())) == expected
    gaps = offsets.gaps_before(found).orderBy("partition", "first_offset").collect()
    assert [g.missing_before for g in gaps] == [
        None if i == 0 or expected[i - 1][1] != r[1] else r[2] - expected[i - 1][3] - 1 for i, r in enumerate(expected)
    ]
    assert found.agg(F.sum(F.col("last_offset") - F.col("first_offset") + 1)).first()[0] == len(records)
