"""Replies at any depth, over made-up links with chains, hubs, several parents and loops."""

import random

from chatsieve.plans.thread_jobs import replies_below


def test_replies_below_match_a_plain_search(spark):
    rng = random.Random(3)
    links = {(f"c{i + 1}", f"c{i}") for i in range(20)}
    links |= {(f"h{i}", "c5") for i in range(50)} | {("l1", "l2"), ("l2", "l3"), ("l3", "l1"), ("l4", "l1")}
    links |= {(f"r{rng.randrange(30)}", f"r{rng.randrange(30)}") for _ in range(40)}
    links = sorted(link for link in links if link[0] != link[1])
    roots = ["c0", "c7", "l1", "l4", "h3", *(f"r{i}" for i in range(0, 30, 3))]
    expected = set()
    for root in roots:
        seen, todo = {root}, [root]
        while todo:
            parent = todo.pop()
            new = {child for child, p in links if p == parent} - seen
            seen |= new
            todo += new
        expected |= {(root, child) for child in seen - {root}}
    found = replies_below(
        spark.createDataFrame(links * 2, "id string, parent string"), spark.createDataFrame([(r,) for r in roots], "id string")
    )
    got = [(r.root, r.id) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_no_links(spark):
    roots = spark.createDataFrame([("a",)], "id string")
    assert replies_below(spark.createDataFrame([], "id string, parent string"), roots).count() == 0
