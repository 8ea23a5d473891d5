"""Keyed tables and totals that follow edits, against plain versions on whole tables."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chatsieve.operators.messages import drop_commands
from chatsieve.plans import index_jobs, stream_jobs
from chatsieve.plans.common import read_table
from chatsieve.streaming import runs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def lookups(spark, folder):
    return stream_jobs.lookups(spark, folder)


@pytest.fixture(scope="module")
def scored(spark, folder, lookups):
    """Every version of every chat message with its scores, in order."""
    updates = read_table(spark, folder, "chat_updates")
    kept = {r.update_id for r in drop_commands(updates).select("update_id").collect()}
    rows = updates.select("update_id", "chat.id", "message_id").join(index_jobs.scored_updates(updates, lookups), "update_id").orderBy("update_id")
    return [(*r, r.update_id in kept) for r in rows.collect()]


def plain_totals(versions, flag=None):
    last = {(chat, message): (score, flagged, kept) for _, chat, message, _, score, flagged, kept in versions}
    chats = defaultdict(list)
    for (chat, _), (score, flagged, kept) in last.items():
        if kept:
            chats[chat].append((score, flagged) if flag is None else flag)
    return {c: (len(m), sum(f for _, f in m), pytest.approx(sum(s for s, _ in m) / len(m))) for c, m in chats.items()}


def test_totals_follow_edits_in_any_batches_and_rescoring(spark, folder, lookups, scored, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "FAN", 2)
    totals = index_jobs.ChatTotals(str(tmp_path))
    updates = read_table(spark, folder, "chat_updates")
    # Late updates first, and one batch twice.
    for number, part in enumerate((2, 0, 1)):
        for _ in range(1 + (part == 0)):
            totals.update(updates.where(F.col("update_id") % 3 == part), lookups, number)
    assert {r[0]: tuple(r)[1:] for r in totals.current(spark).collect()} == plain_totals(scored)
    # Made-up weights that flag everything.
    totals.rescore(spark, spark.createDataFrame([("<bias>", 9.0)], "term string, weight double"), 3)
    assert {r[0]: tuple(r)[1:] for r in totals.current(spark).collect()} == plain_totals(scored, (1.0, True))


def test_totals_of_the_stream_match(spark, folder, scored):
    assert {r[0]: tuple(r)[1:] for r in index_jobs.chat_totals_with_edits(spark, folder).collect()} == plain_totals(scored)


def test_flags_changed_by_edits(spark, folder, scored):
    before, expected = {}, []
    for update, chat, message, _, score, flagged, _ in scored:
        old = before.get((chat, message))
        if old and old[1] != flagged:
            expected.append((update, chat, message, old[0], score, flagged))
        before[chat, message] = (score, flagged)
    assert sorted(map(tuple, index_jobs.flags_changed_by_edits(spark, folder).collect())) == expected


def test_both_readers_of_a_compacted_index_see_their_state(spark, folder):
    found = defaultdict(set)
    for r in index_jobs.compact_index(spark, folder).collect():
        found[r.reader].add(tuple(r)[1:])
    messages = read_table(spark, folder, "raw_messages")
    last = messages.agg(F.to_date(F.max("timestamp"))).first()[0]
    columns = [*stream_jobs.UPSERT_KEY, "partition", "offset", "text"]
    late = {tuple(r) for r in stream_jobs.upsert_by_id(spark, folder).select(columns).collect()}
    assert found["late"] == late
    days = {(r.partition, r.offset): r.day for r in messages.select("partition", "offset", F.to_date("timestamp").alias("day")).collect()}
    assert all(days[p, o] < last for *_, p, o, _ in found["early"])
    assert {r for r in late if days[r[3], r[4]] < last} <= found["early"] != late
