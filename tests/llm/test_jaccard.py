"""Texts that share frequent n-grams by chance are not compared with each other."""

import numpy as np

from chatsieve.llm import jaccard


def test_frequent_phrases_do_not_connect_unlike_texts(spark, monkeypatch):
    compared = []
    exact_links = jaccard._exact_links

    def counted(docs, members, *rest):
        compared.append(members.count())
        return exact_links(docs, members, *rest)

    monkeypatch.setattr(jaccard, "_exact_links", counted)
    monkeypatch.setattr(jaccard, "PAIRED_SETS", 4)
    monkeypatch.setattr(jaccard, "COMPARED_SETS", 16)
    rng = np.random.default_rng(3)
    # Made-up texts: all of their phrases are frequent, their mixture is not.
    phrases = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(40)]
    texts = [" ".join(phrases[i] for i in rng.permutation(40)[:5]) for _ in range(300)]
    texts += [f"{text} more" for text in texts[:3]] + [f"{texts[0]} and more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.component_id for r in jaccard.similar_texts(docs, 3, 90).collect()}
    assert found == {i: {300: 0, 301: 1, 302: 2, 303: 0}.get(i, i) for i in range(304)}
    assert compared == [7]
