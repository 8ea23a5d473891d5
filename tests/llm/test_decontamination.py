"""Benchmark items found in texts, against a plain search of every text for every item."""

import numpy as np
import pytest

from chatsieve.llm import decontamination


def fewest_edits(item, text):
    """Edits between ``item`` and the closest part of ``text``, both lists of words."""
    cost = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        row = [i]
        for j, other in enumerate(text, 1):
            row.append(min(row[-1] + 1, cost[j] + 1, cost[j - 1] + (word != other)))
        cost = row
    return min(cost)


@pytest.mark.parametrize("common, listed", [(8, 1 << 20), (1, 5)])
def test_matches_equal_a_plain_search(monkeypatch, common, listed):
    # Questions made up for this test: a common opening, then words of a small vocabulary.
    monkeypatch.setattr(decontamination, "COMMON", common)
    monkeypatch.setattr(decontamination, "LISTED_RUNS", listed)
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(60)]
    opening = "which of the following is".split()
    items = [opening * (i % 3 > 0) + list(rng.choice(words, rng.integers(4, 25))) for i in range(60)]
    texts = []
    for i, item in enumerate(items):
        copy = [w for w in item if rng.random() > 0.08]
        for at in rng.integers(0, len(copy) + 1, i % 4):
            copy.insert(at, str(rng.choice(words)))
        texts.append([*rng.choice(words, i % 7), *opening, *copy, *opening, *items[i - 1][: i % 20], *rng.choice(words, 5)])
    expected = set()
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            allowed = int(decontamination.EDITS * len(item)) if len(item) >= decontamination.LEAST_WORDS else 0
            edits = fewest_edits(item, text)
            if edits <= allowed:
                expected.add((t, i, edits))
    found = decontamination.BenchmarkItems([(i, " ".join(item)) for i, item in enumerate(items)]).matches([" ".join(t) for t in texts])
    assert {(t, i, edits) for t, i, edits, _, _ in found} == expected and 40 < len(expected) == len(found)


def test_an_opening_shared_by_many_items_costs_no_more_than_rare_words():
    # Questions made up for this test.
    rng = np.random.default_rng(9)
    words = [f"w{i}" for i in range(5000)]
    opening = "which of the following statements is "
    items = decontamination.BenchmarkItems([(i, opening + " ".join(rng.choice(words, 20))) for i in range(2000)])
    hashes, _, _, offsets = decontamination.word_positions([opening * 200], punctuation=False)
    assert sum(len(runs[0]) for runs in items.shared_runs(hashes, offsets)) == 0
